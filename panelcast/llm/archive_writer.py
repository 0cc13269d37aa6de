"""Write web pages as WACZ packages: ZIP files containing WARC records, their index and a page list.

Each task streams its partition into packages whose names are unique to the task attempt. Spark then commits the
manifest like any other table, so orphaned files from failed or speculative attempts are never read.
"""

import json
import re
import uuid
import zipfile
from base64 import b32encode
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from hashlib import sha256
from itertools import chain

import pyarrow as pa
from pyspark.sql import DataFrame

from panelcast.functions.expressions import aggregate, project, struct
from panelcast.llm import warc
from panelcast.llm.archive_reader import MANIFEST, resolve_filesystem
from panelcast.operators.skew import join_group_stats
from panelcast.runtime import files
from panelcast.runtime.workspace import Materializer, temporary_tables

_WARC_FILENAME = "data.warc.gz"
_PACKAGE_SCHEMA = "name string, n_records long, n_bytes long"


@dataclass(frozen=True)
class ArchiveConfig:
    """Crawl date, minimum payload size for deduplication, package size limits and compression level."""

    date: str = "1970-01-01T00:00:00Z"
    min_revisit_bytes: int = 0
    package_bytes: int = 2**28
    package_records: int = 100_000
    compression_level: int = 3


def write_packages(
    pages: DataFrame, folder: str, archiving: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per row of `page_id`, `url` and `html`, and return the `name` and size of each package.

    Identical payloads are deduplicated: the page with the largest ID is written as a response and the others as
    revisits. Null IDs sort first, and ties are broken by `url`. Duplicate rows are all written, with the same record
    type. Null `html` becomes an empty payload, and payloads are never truncated. Whitespace in a `url` is
    percent-encoded, and an empty `url` becomes null. Extra columns are ignored. Empty input produces no packages.

    Existing packages in `folder` are not deleted, but are dropped from the manifest.
    """
    spark = pages.sparkSession
    folder = files.qualify_path(spark, folder)
    page_expr = struct(
        page_id="bigint(page_id)", url="nullif(make_valid_utf8(string(url)), '')"
    )
    payloads_df = project(pages, page=page_expr, payload="coalesce(binary(html), X'')")
    hashed_df = project(
        payloads_df, "*", digest="unhex(sha1(payload))", size="length(payload)"
    )
    with temporary_tables(spark, "revisits") as materialize:
        revisits_df = _find_revisits(
            hashed_df.filter(f"size >= {archiving.min_revisit_bytes}").drop("payload"),
            materialize,
        )
        joined_df = hashed_df.join(revisits_df, ["page", "digest", "size"], "left")
        records_df = project(
            joined_df,
            "page",
            "digest",
            "response",
            payload="if(response IS NULL, payload, NULL)",
        )
        manifest_df = records_df.mapInArrow(
            partial(_write_partition, folder=folder, archiving=archiving),
            _PACKAGE_SCHEMA,
        )
        manifest_df.write.mode("overwrite").parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(_PACKAGE_SCHEMA).parquet(f"{folder}/{MANIFEST}")


def _find_revisits(pages: DataFrame, materialize: Materializer) -> DataFrame:
    """Return pages with duplicate payloads and the `response` each refers to, without shuffling any payloads.

    The result is materialized so Spark knows its size and, if it is small, can broadcast it to avoid shuffling
    the payloads in the subsequent join.
    """
    distinct_df = materialize(pages.distinct())
    groups_df = aggregate(
        distinct_df, "digest", "size", response="max(page)", group_rows="count(*)"
    )
    duplicates_df = join_group_stats(
        distinct_df, groups_df.filter("group_rows > 1"), ["digest", "size"], "page"
    )
    return materialize(duplicates_df.filter("page != response"))


def _write_partition(
    batches: Iterator[pa.RecordBatch], folder: str, archiving: ArchiveConfig
) -> Iterator[pa.RecordBatch]:
    captures = (
        capture
        for batch in batches
        for capture in _iter_captures(batch, archiving.date)
    )
    for first_capture in captures:
        name = f"{uuid.uuid4().hex}.wacz"
        filesystem, path = resolve_filesystem(folder)
        filesystem.create_dir(path)
        with filesystem.open_output_stream(f"{path}/{name}", buffer_size=2**20) as sink:
            n_records = _write_package(
                sink, chain([first_capture], captures), archiving
            )
            n_bytes = sink.tell()
        yield pa.record_batch(
            {"name": [name], "n_records": [n_records], "n_bytes": [n_bytes]}
        )


def _iter_captures(batch: pa.RecordBatch, date: str) -> Iterator[warc.Capture]:
    metadata_columns = (
        batch[name].to_pylist() for name in ("page", "digest", "response")
    )
    for page, digest, response, payload in zip(
        *metadata_columns, batch["payload"], strict=True
    ):
        capture = warc.Capture(
            *page.values(),
            date,
            "response",
            b32encode(digest).decode(),
            payload.as_py(),
        )
        if response is None:
            yield capture
        else:
            yield capture._replace(
                record_type="revisit",
                refers_to=response["page_id"],
                refers_to_url=response["url"],
            )


def _write_package(
    sink: pa.NativeFile, captures: Iterable[warc.Capture], archiving: ArchiveConfig
) -> int:
    """Stream captures until the package is full and return the count. Only index and page entries are buffered."""
    index_lines = []
    page_lines = [
        json.dumps({"format": "json-pages-1.0", "id": "pages", "title": "All Pages"})
    ]
    timestamp = re.sub(r"\D", "", archiving.date)[:14]

    def encode_records() -> Iterator[bytes]:
        offset = 0
        for capture in captures:
            record = warc.encode(capture, archiving.compression_level)
            url = warc.target(capture.url)
            entry = {
                "url": url,
                "mime": (
                    warc.REVISIT_MIME
                    if capture.record_type == "revisit"
                    else "text/html"
                ),
                "status": capture.status,
                "digest": f"sha1:{capture.digest}",
                "offset": offset,
                "length": len(record),
                "filename": _WARC_FILENAME,
            }
            index_lines.append(
                f"{warc.to_surt_key(url)} {timestamp} {json.dumps(entry)}"
            )
            page_lines.append(json.dumps({"url": url, "ts": archiving.date}))
            yield record
            offset += len(record)
            if (
                offset >= archiving.package_bytes
                or len(index_lines) >= archiving.package_records
            ):
                return

    with zipfile.ZipFile(sink, "w") as package:
        resources = [
            _add_member(
                package,
                f"archive/{_WARC_FILENAME}",
                encode_records(),
                zipfile.ZIP_STORED,
            )
        ]
        resources.append(
            _add_member(
                package,
                "indexes/index.cdx",
                _encode_lines(sorted(index_lines)),
                zipfile.ZIP_STORED,
            )
        )
        resources.append(
            _add_member(
                package,
                "pages/pages.jsonl",
                _encode_lines(page_lines),
                zipfile.ZIP_DEFLATED,
            )
        )
        descriptor = json.dumps(
            {"profile": "data-package", "wacz_version": "1.1.1", "resources": resources}
        )
        _add_member(
            package,
            "datapackage.json",
            _encode_lines([descriptor]),
            zipfile.ZIP_DEFLATED,
        )
    return len(index_lines)


def _add_member(
    package: zipfile.ZipFile, path: str, chunks: Iterable[bytes], compression: int
) -> dict:
    """Stream a member of unknown size into the package and return its resource descriptor."""
    info, digest = zipfile.ZipInfo(path), sha256()
    info.compress_type = compression
    with package.open(info, "w", force_zip64=True) as member:
        for chunk in chunks:
            member.write(chunk)
            digest.update(chunk)
    return {
        "name": path.split("/")[-1],
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": info.file_size,
    }


def _encode_lines(lines: Iterable[str]) -> Iterator[bytes]:
    return (f"{line}\n".encode() for line in lines)
