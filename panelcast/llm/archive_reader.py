"""Read web archives directly from WACZ (ZIP) packages, without extracting them.

The ZIP directory locates each member, and the CDXJ indexes give each record's offset within an uncompressed
(ZIP_STORED) WARC member. Adding the offsets locates the record's byte range in the package. The index is a
DataFrame, so it can be filtered before any record is fetched, and a package of any size can be read in parallel.

Tasks open packages with PyArrow, which supports mounted filesystems, HDFS, S3 and GCS.
"""

import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import groupby, islice

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.functions.expressions import aggregate, literal, project
from panelcast.llm import warc
from panelcast.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    Member,
    inflate,
    read_members,
    read_range,
    stream_member,
)
from panelcast.operators.skew import join_group_stats
from panelcast.runtime import files
from panelcast.runtime.workspace import materialize
from panelcast.sources.tables import InputError

# Manifest table in which the writer lists a folder's packages.
MANIFEST = "packages.parquet"

# Input split size. Records or index lines that start in the same span are read by the same task.
SPAN_BYTES = 2**22

# Maximum gap between adjacent records that are coalesced into a single range request.
MAX_GAP_BYTES = 2**16

# Rows per Arrow batch returned to Spark. Bounds task memory to this many of its largest records.
_BATCH_ROWS = 256

_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_INDEX_FIELDS = ("url", "mime", "status", "digest", "offset", "length", "filename")
_MEMBER_SCHEMA = (
    "package string, name string, method int, start long, length long, size long"
)
_RECORD_SCHEMA = (
    "package string, start long, page_id long, url string, date string, record_type string, payload_digest string, "
    "payload binary, status int, content_type string, refers_to long, refers_to_url string, problem string"
)


def find_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the `package` paths from the folder's manifest, or all of its `.wacz` files if it has no manifest."""
    if not files.exists(spark, folder):
        raise InputError(f"{folder} does not exist")
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        manifest_df = spark.read.schema("name string").parquet(f"{folder}/{MANIFEST}")
        return project(
            manifest_df,
            package=f"concat({literal(files.qualify_path(spark, folder))}, '/', name)",
        )
    files_df = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return project(files_df, package="path")


def list_members(packages: DataFrame) -> DataFrame:
    """List the members of each distinct `package`: `name`, ZIP `method`, on-disk `start` and `length`, and `size`.

    `size` is the uncompressed size. Null paths are ignored. An unreadable ZIP file fails the job with its path.
    """

    def iter_members(rows: Iterator[dict]) -> Iterator[tuple]:
        for row in rows:
            with _open_package(row["package"]) as package:
                yield from (
                    (row["package"], *member) for member in read_members(package)
                )

    return _map_rows(
        _repartition_for_reads(
            packages.select("package").dropna(), "package"
        ).distinct(),
        iter_members,
        _MEMBER_SCHEMA,
    )


def read_index(packages: DataFrame) -> DataFrame:
    """Return a materialized index with one row per record: `package`, `key`, `timestamp`, `url`, `mime`, `status`,
    `digest`, and the record's `start` and `length` within its package.

    `start` is null if the entry does not point into a ZIP_STORED archive member. Indexes may be deflated or gzipped;
    uncompressed indexes are split into spans. A package with archives but no index fails the job.
    """
    members_df = materialize(list_members(packages), "members")
    is_index = f"name RLIKE {literal(f'^{_INDEX_NAME.pattern}$')}"
    is_archive = "startswith(name, 'archive/')"
    status_df = aggregate(
        members_df,
        "package",
        is_unindexed=f"any({is_archive} AND size > 0) AND NOT any({is_index})",
    )
    if unindexed := status_df.filter("is_unindexed").first():
        raise InputError(f"{unindexed.package} has no index")

    span_expr = (
        f"if(method = {STORED} AND NOT endswith(name, '.gz'), {SPAN_BYTES}L, NULL)"
    )
    indexes_df = project(
        members_df.filter(f"{is_index} AND size > 0"), "*", span=span_expr
    )
    spans_df = project(
        indexes_df,
        "*",
        skip="explode(sequence(0L, length - 1, coalesce(span, length)))",
    )
    lines_df = _map_rows(
        _repartition_for_reads(spans_df, "package", "name", "skip"),
        _read_index_lines,
        "package string, line binary",
    )
    parts_df = project(
        lines_df, "package", parts="split(make_valid_utf8(string(line)), ' ', 3)"
    )
    fields_expr = f"from_json(get(parts, 2), '{', '.join(f'{name} string' for name in _INDEX_FIELDS)}')"
    entries_df = project(
        parts_df,
        "package",
        key="parts[0]",
        timestamp="get(parts, 1)",
        fields=fields_expr,
    )
    entries_df = project(
        entries_df.select("*", "fields.*"),
        *("package", "key", "timestamp", "url", "mime", "digest"),
        status="try_cast(status AS int)",
        offset="try_cast(offset AS bigint)",
        length="try_cast(length AS bigint)",
        name="concat('archive/', filename)",
    )
    uncompressed_df = members_df.filter(f"{is_archive} AND method = {STORED}")
    archives_df = aggregate(
        uncompressed_df, "package", "name", archive="max(struct(start, size))"
    )
    start_expr = "if(offset >= 0 AND length BETWEEN 1 AND archive.size - offset, archive.start + offset, NULL)"
    joined_df = _salted_left_join(
        materialize(entries_df, "index-lines"),
        archives_df,
        ["package", "name"],
        "offset",
    )
    return materialize(
        project(joined_df, "* EXCEPT (offset, name, archive)", start=start_expr),
        "index",
    )


def read_records(entries: DataFrame, index: DataFrame | None = None) -> DataFrame:
    """Fetch the WARC record for each row of `entries`, as returned by `read_index`.

    The result has `package`, `start`, `page_id`, `url`, `date`, `record_type`, `payload`, `payload_digest`, `status`,
    `content_type`, `refers_to` and `refers_to_url`. A revisit resolves to the payload of the first record in `index`
    with the same digest, across all packages. `index` defaults to `entries`.

    Returns one row per entry, including duplicates. If a record or its payload is unreadable, `problem` holds the
    error and `payload` is null. Payloads are never truncated. Extra columns are ignored, and empty input returns
    no rows.
    """
    is_revisit = f"mime <=> {literal(warc.REVISIT_MIME)}"
    ranges_df = project(
        entries, "package", "start", "length", digest=f"if({is_revisit}, digest, NULL)"
    )
    candidates_df = (entries if index is None else index).filter(
        f"NOT {is_revisit} AND start IS NOT NULL"
    )
    originals_df = aggregate(
        candidates_df, "digest", original="min(struct(package, start, length))"
    )
    revisits_df = _salted_left_join(
        ranges_df.filter("digest IS NOT NULL"),
        originals_df,
        ["digest"],
        "package, start",
    )
    requests_df = revisits_df.unionByName(
        ranges_df.filter("digest IS NULL"), allowMissingColumns=True
    )
    spans_df = project(
        requests_df,
        "package",
        "start",
        "length",
        "original",
        span=f"start div {SPAN_BYTES}",
    )
    return _map_rows(
        _repartition_for_reads(spans_df, "package", "span").sortWithinPartitions(
            "package", "start"
        ),
        _fetch_records,
        _RECORD_SCHEMA,
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all indexed records from the packages in `folder`. See `read_records` for the schema."""
    return read_records(read_index(find_packages(spark, folder)))


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style path (with a scheme, not percent-encoded) to a PyArrow filesystem and path."""
    scheme, authority, uri_path = re.fullmatch(
        r"(?:([a-z][a-z0-9+.-]*):)?(?://([^/]*))?(.*)", path, re.DOTALL
    ).groups()
    if scheme in (None, "file"):
        return fs.LocalFileSystem(), uri_path
    filesystem, root = fs.FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}://{authority or ''}/"
    )
    return filesystem, root.rstrip("/") + uri_path


def _salted_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: list[str], spread_by: str
) -> DataFrame:
    """Left join `df` to a lookup table with unique join keys, salting the skewed keys."""
    key_counts_df = aggregate(df, *keys, group_rows="count(*)")
    return join_group_stats(
        df, key_counts_df.join(lookup_df, keys, "left"), keys, spread_by
    )


def _repartition_for_reads(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition with an explicit partition count to prevent AQE coalescing, as the rows are small but I/O-heavy."""
    return df.repartition(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *map(col, keys)
    )


def _map_rows(
    df: DataFrame, func: Callable[[Iterator[dict]], Iterator[tuple]], schema_ddl: str
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = func(row for batch in batches for row in batch.to_pylist())
        while output_rows := list(islice(results, _BATCH_ROWS)):
            yield pa.record_batch(
                list(zip(*output_rows, strict=True)), schema=arrow_schema
            )

    return df.mapInArrow(map_batches, schema_ddl)


@contextmanager
def _open_package(path: str) -> Iterator[pa.NativeFile]:
    filesystem, resolved_path = resolve_filesystem(path)
    with filesystem.open_input_file(resolved_path) as package:
        try:
            yield package
        except (CorruptArchiveError, zlib.error) as error:
            raise CorruptArchiveError(f"{path} cannot be read: {error}") from error


def _read_index_lines(spans: Iterator[dict]) -> Iterator[tuple]:
    """Yield the index lines that start within each span, skipping blank lines and `!` metadata lines."""
    for row in spans:
        with _open_package(row["package"]) as package:
            position = max(row["skip"] - 1, 0)
            chunks = stream_member(
                package, Member(*map(row.get, Member._fields)), position
            )
            for line in _split_lines(
                inflate(chunks, warc.GZIP_WBITS)
                if row["name"].endswith(".gz")
                else chunks
            ):
                if row["span"] and position >= row["skip"] + row["span"]:
                    break
                if (
                    position >= row["skip"]
                    and line.strip()
                    and not line.startswith(b"!")
                ):
                    yield row["package"], line
                position += len(line) + 1


def _split_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    remainder = b""
    for chunk in chunks:
        *lines, remainder = (remainder + chunk).split(b"\n")
        yield from lines
    yield remainder


def _fetch_records(requests: Iterator[dict]) -> Iterator[tuple]:
    @lru_cache(maxsize=16)
    def read_original(package: str, start: int, length: int) -> warc.Capture:
        with _open_package(package) as file:
            return warc.decode(read_range(file, start, length))

    for request, data in _read_byte_ranges(requests):
        capture = warc.Capture(*[None] * len(warc.Capture._fields))
        error_message = None
        try:
            if data is None:
                raise CorruptArchiveError(
                    "its index line points into no stored archive"
                )
            capture = warc.decode(data)
            if capture.record_type == "revisit":
                if not request["original"]:
                    raise CorruptArchiveError("no indexed record holds its payload")
                original = read_original(**request["original"])
                capture = capture._replace(
                    payload=original.payload, digest=original.digest
                )
        except (ValueError, zlib.error) as error:
            error_message = str(error)
        yield request["package"], request["start"], *capture, error_message


def _read_byte_ranges(requests: Iterator[dict]) -> Iterator[tuple[dict, bytes | None]]:
    """Yield each request with the bytes in its range. Requests must be sorted by `package` and `start`."""
    for (path, span), span_requests in groupby(
        requests, lambda request: (request["package"], request["span"])
    ):
        if span is None:
            yield from ((request, None) for request in span_requests)
            continue
        with _open_package(path) as package:
            for batch in _coalesce_requests(span_requests):
                offset = batch[0]["start"]
                data = read_range(
                    package,
                    offset,
                    max(req["start"] + req["length"] for req in batch) - offset,
                )
                for request in batch:
                    yield request, data[
                        request["start"]
                        - offset : request["start"]
                        - offset
                        + request["length"]
                    ]


def _coalesce_requests(requests: Iterator[dict]) -> Iterator[list[dict]]:
    batch = [next(requests)]
    for request in requests:
        if request["start"] - batch[-1]["start"] - batch[-1]["length"] > MAX_GAP_BYTES:
            yield batch
            batch = []
        batch.append(request)
    yield batch
