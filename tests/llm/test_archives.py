"""Tests for ZIP-packaged web archives, using exact round trips and `zipfile` as a reference.

All pages are synthetic, and some packages are deliberately corrupted.
"""

import gzip
import io
import json
import zipfile
from base64 import b32encode
from hashlib import sha1, sha256
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from panelcast.llm import archive_reader, queries, warc, zip_directory
from panelcast.llm.archive_reader import (
    find_packages,
    read_archives,
    read_index,
    read_records,
)
from panelcast.llm.archive_writer import ArchiveConfig, write_packages
from panelcast.sources.tables import InputError
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    generate_text,
    make_partitioned_table,
    with_conflicting_columns,
)
from tests.support import to_records

PAGES = {"page_id": "bigint", "url": "string", "html": "string"}
FORMAT_MARKER_PAYLOADS = [
    "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    "HTTP/1.1 404 No\r\n\r\n",
    "PK\x05\x06",
    "\x1f\x8b",
]


def digest(payload: bytes) -> str:
    return b32encode(sha1(payload).digest()).decode()


def make_external_warc_record(block: bytes, *extra_headers: str) -> bytes:
    headers = [
        "WARC/1.0",
        "warc-type: response",
        "Content-Type: application/http;",
        "\tmsgtype=response",
        *extra_headers,
    ]
    return (
        "\r\n".join([*headers, f"content-length: {len(block)}", "", ""]).encode()
        + block
        + b"\r\n\r\n"
    )


def write_external_archive(
    path: Path,
    members: dict[str, list[bytes]],
    index: str,
    compression: int,
    extra_lines=(),
) -> None:
    lines = ['!meta 0 {"format": "cdxj"}', *extra_lines]
    with zipfile.ZipFile(path, "w") as package:
        for name, records in members.items():
            package.writestr(
                f"archive/{name}",
                b"".join(records),
                zipfile.ZIP_DEFLATED * ("deflated" in name),
            )
            for n, record in enumerate(records):
                entry = {
                    "filename": name,
                    "offset": str(sum(map(len, records[:n]))),
                    "length": str(len(record)),
                }
                lines.append(
                    f"test,site)/{name}/{n} 20200101000000 {json.dumps(entry)}"
                )
        encoded = [f"{line}\r\n".encode() for line in lines]
        package.writestr(
            index,
            b"".join(map(gzip.compress, encoded) if index.endswith("gz") else encoded),
            compression,
        )


@settings(deadline=None, database=None)
@given(
    contents=st.dictionaries(
        st.text("abé/.", min_size=1),
        st.tuples(st.binary(), st.sampled_from([0, 8])),
        max_size=6,
    ),
    comment=st.sampled_from([b"", b"note", b"x" * 65_535]),
    limit=st.sampled_from([-1, zipfile.ZIP64_LIMIT]),
)
def test_reads_members_written_by_zipfile(contents, comment, limit):
    buffer = io.BytesIO()
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(zipfile, "ZIP64_LIMIT", limit)
        patch.setattr(zip_directory, "_CHUNK_BYTES", 7)
        with zipfile.ZipFile(buffer, "w") as writer:
            writer.comment = comment
            for name, (content, compression) in contents.items():
                writer.writestr(f"x{name}x", content * 9, compression)
        package = pa.BufferReader(buffer.getvalue())
        members = zip_directory.read_members(package)
        actual = {
            member.name: (
                b"".join(zip_directory.stream_member(package, member)),
                member.size,
            )
            for member in members
        }
    assert actual == {
        f"x{name}x": (content * 9, len(content) * 9)
        for name, (content, _) in contents.items()
    }


def test_handles_offsets_beyond_4gb_and_eocd_signature_in_comment(tmp_path):
    # The file is sparse, so it uses almost no disk space.
    with (tmp_path / "far.wacz").open("wb") as file:
        file.seek(5 * 2**30)
        with zipfile.ZipFile(file, "w") as writer:
            writer.comment = b"PK\x05\x06" + bytes(30)
            writer.writestr("archive/far.warc", b"far away")
    with pa.OSFile(str(tmp_path / "far.wacz")) as package:
        (member,) = zip_directory.read_members(package)
        assert (
            member.start > 5 * 2**30
            and b"".join(zip_directory.stream_member(package, member)) == b"far away"
        )


def test_pages_round_trip_with_duplicates_as_revisits_of_max_id(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(archive_reader, "SPAN_BYTES", 700)
    texts = [
        *EDGE_CASE_TEXTS,
        *FORMAT_MARKER_PAYLOADS,
        *["<p>often</p>"] * 40,
        generate_text(400_000, 1),
    ]
    texts += [generate_text(50, n // 2) for n in range(30)]
    payloads = {
        page_id: (text or "").encode() for page_id, text in enumerate(texts, start=-3)
    }
    pages = make_partitioned_table(
        spark,
        [(n, f"https://é.test/{n}", text) for n, text in enumerate(texts, start=-3)],
        PAGES,
    )
    output_dir = str(tmp_path / "100% odd name")
    packages = write_packages(
        with_conflicting_columns(pages, "page digest size response"),
        output_dir,
        ArchiveConfig(package_records=9),
    )
    assert packages.count() > 8 and packages.groupBy().sum("n_records").first()[
        0
    ] == len(texts)

    actual = to_records(read_archives(spark, output_dir).orderBy("page_id"))
    for row, (page_id, payload) in zip(actual, payloads.items(), strict=True):
        max_id = max(other_id for other_id in payloads if payloads[other_id] == payload)
        assert (row["page_id"], row["url"], row["problem"]) == (
            page_id,
            f"https://é.test/{page_id}",
            None,
        )
        assert (row["payload"], row["payload_digest"]) == (payload, digest(payload))
        assert (row["record_type"], row["refers_to"]) == (
            ("revisit", max_id),
            ("response", None),
        )[page_id == max_id]


def test_handles_null_keys_duplicate_rows_small_payloads_and_unsafe_urls(
    spark, tmp_path
):
    rows = [
        (None, None, "same"),
        (1, "a", "same"),
        (1, "a", "same"),
        (2, "b", "same"),
        (2, "c", "same"),
    ]
    rows += [
        (2, "c", "same"),
        (3, "", "x"),
        (4, "a b\r\nWARC-Type: revisit", "x"),
        (None, None, "own"),
    ]
    write_packages(
        make_partitioned_table(spark, rows, PAGES),
        str(tmp_path),
        ArchiveConfig(min_revisit_bytes=2),
    )
    actual = read_archives(spark, str(tmp_path)).selectExpr(
        "page_id", "url", "string(payload) AS html", "refers_to"
    )
    assert list(map(tuple, actual.orderBy("page_id", "url", "html").collect())) == [
        (None, None, "own", None),
        (None, None, "same", 2),
        *[(1, "a", "same", 2)] * 2,
        (2, "b", "same", 2),
        *[(2, "c", "same", None)] * 2,
        (3, None, "x", None),
        (4, "a%20b%0D%0AWARC-Type:%20revisit", "x", None),
    ]


def test_packages_follow_wacz_format_and_unlisted_packages_are_ignored(spark, tmp_path):
    rows = [
        (1, "http://www.b.test/x?q=1", "same"),
        (2, "https://news.a.test:8080", "same"),
        (3, "c", "other"),
    ]
    (name,) = [
        row.name
        for row in write_packages(
            make_partitioned_table(spark, rows, PAGES).coalesce(1), str(tmp_path)
        ).collect()
    ]
    with zipfile.ZipFile(tmp_path / name) as package:
        assert (
            package.testzip() is None
            and package.getinfo("archive/data.warc.gz").compress_type
            == zipfile.ZIP_STORED
        )
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"]
                == f"sha256:{sha256(package.read(resource['path'])).hexdigest()}"
            )
        keys = [
            line.split()[0]
            for line in package.read("indexes/index.cdx").decode().splitlines()
        ]
        lines = (
            gzip.decompress(package.read("archive/data.warc.gz")).decode().splitlines()
        )
    assert (
        keys == ["c", "test,a,news:8080)/", "test,b)/x?q=1"]
        and lines.count("same") == 1
    )
    (refers_to_header,) = [line for line in lines if line.startswith("WARC-Refers-To:")]
    assert refers_to_header.replace("Refers-To", "Record-ID") in lines

    (tmp_path / "left-by-a-lost-executor.wacz").write_bytes(
        (tmp_path / name).read_bytes()[:100]
    )
    index = read_index(find_packages(spark, str(tmp_path)))
    filtered_index = index.filter("startswith(key, 'test,b)')")
    assert [
        (row["page_id"], row["payload"])
        for row in to_records(read_records(filtered_index, index))
    ] == [(1, b"same")]
    assert [row["problem"] for row in to_records(read_records(filtered_index))] == [
        "no indexed record holds its payload"
    ]


@pytest.mark.parametrize(
    "index", [("indexes/a.cdxj", 0), ("indexes/a.cdx", 8), ("indexes/a.cdx.gz", 0)]
)
def test_reads_packages_from_external_writers(spark, tmp_path, index):
    gzipped_body = gzip.compress(b"coded")
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\n\r\n3;x=1\r\nchu\r\n4\r\nnked\r\n0\r\n\r\n"
    plain_records = [
        make_external_warc_record(
            b"HTTP/1.0 404 Gone\n\nplain", "WARC-Target-URI: <http://a.test/>"
        ),
        make_external_warc_record(
            chunked_response,
            f"WARC-Payload-Digest: sha1:{digest(b'chunked')}",
            "WARC-Page-ID: not-a-number",
        ),
    ]
    gzipped_records = [
        gzip.compress(
            make_external_warc_record(
                b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + gzipped_body
            )
        )
    ]
    write_external_archive(
        tmp_path / "other.wacz",
        {"a.warc": plain_records, "b.warc.gz": gzipped_records},
        *index,
    )
    actual = (
        read_archives(spark, str(tmp_path))
        .orderBy("start")
        .select("url", "status", "payload", "problem")
    )
    expected = [
        ("http://a.test/", 404, b"plain", None),
        (None, 200, b"chunked", None),
        (None, 200, b"coded", None),
    ]
    assert list(map(tuple, actual.collect())) == expected


def test_reports_corrupt_records_and_reads_valid_records(spark, tmp_path):
    valid = make_external_warc_record(b"HTTP/1.1 200 OK\r\n\r\ngood")
    digest_mismatch = make_external_warc_record(
        b"HTTP/1.1 200 OK\r\n\r\nbad", f"WARC-Payload-Digest: sha1:{digest(b'good')}"
    )
    records = [
        digest_mismatch,
        valid[:-9],
        gzip.compress(valid)[:-9],
        gzip.compress(valid)[:-8] + bytes(8),
        b"junk",
        valid,
    ]
    invalid_index_lines = [
        "no json",
        'a 1 {"filename": "a.warc", "offset": 9999, "length": 5}',
        'a 1 {"filename": "gone"}',
    ]
    write_external_archive(
        tmp_path / "a.wacz",
        {"a.warc": records, "deflated.warc": [valid]},
        "indexes/a.cdx",
        0,
        invalid_index_lines,
    )
    actual = to_records(read_archives(spark, str(tmp_path)))
    assert len(actual) == 10 and all(
        (row["payload"] is None) == bool(row["problem"]) for row in actual
    )
    assert [row["payload"] for row in actual if not row["problem"]] == [b"good"]


def test_errors_identify_unreadable_packages(spark, tmp_path):
    with pytest.raises(InputError, match="does not exist"):
        read_archives(spark, str(tmp_path / "nowhere"))
    write_external_archive(tmp_path / "bare.wacz", {"a.warc": [b"x"]}, "notes.txt", 0)
    with pytest.raises(InputError, match="bare.wacz has no index"):
        read_archives(spark, str(tmp_path))
    (tmp_path / "cut.wacz").write_bytes((tmp_path / "bare.wacz").read_bytes()[:-5])
    with pytest.raises(PythonException, match="cut.wacz cannot be read"):
        read_archives(spark, str(tmp_path))


def test_coalesces_only_nearby_byte_ranges(tmp_path, monkeypatch):
    (tmp_path / "a.wacz").write_bytes(bytes(2**20))
    read_calls = []
    monkeypatch.setattr(
        archive_reader,
        "read_range",
        lambda _, *byte_range: read_calls.append(byte_range) or bytes(byte_range[1]),
    )
    requests = [
        {"package": str(tmp_path / "a.wacz"), "span": 0, "start": offset, "length": 10}
        for offset in (0, 30, 900_000)
    ]
    assert len(list(archive_reader._read_byte_ranges(iter(requests)))) == 3
    assert read_calls == [(0, 40), (900_000, 10)]


@settings(deadline=None, database=None)
@given(page_id=st.none() | st.integers(-(2**63), 2**63 - 1), payload=st.binary())
def test_warc_record_round_trips_any_payload(page_id, payload):
    capture = warc.Capture(
        page_id,
        "http://a.test/",
        "2020-01-01T00:00:00Z",
        "response",
        digest(payload),
        payload,
    )
    assert warc.decode(warc.encode(capture, 1)) == capture


def test_query_returns_size_and_digest_of_every_page(spark, sample_dir):
    pages = collect_by_key(queries.table(spark, sample_dir, "pages"), "page_id")
    actual = to_records(queries.archived_pages(spark, sample_dir))
    assert sorted(row["page_id"] for row in actual) == sorted(pages)
    for row in actual:
        payload = pages[row["page_id"]]["html"].encode()
        assert (row["payload_bytes"], row["payload_digest"]) == (
            len(payload),
            digest(payload),
        )


def test_empty_table_and_empty_directory(spark, tmp_path):
    assert to_records(read_archives(spark, str(tmp_path))) == []
    assert (
        to_records(
            write_packages(make_partitioned_table(spark, [], PAGES), str(tmp_path))
        )
        == []
    )
    assert to_records(read_archives(spark, str(tmp_path))) == []
