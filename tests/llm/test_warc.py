from __future__ import annotations

import gzip
from base64 import b32encode
from hashlib import sha1

import pytest
from pyspark import TaskContext
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.datasource import EqualTo, GreaterThan, StringEndsWith
from pyspark.sql.types import StructType

from caremart.llm.warc import source
from caremart.llm.warc.pages import archive_pages, list_archived_pages
from caremart.llm.warc.records import MalformedArchive, decode_block, format_record
from caremart.llm.warc.sink import write_warc
from caremart.llm.warc.source import DEFAULT_SCHEMA, WarcReader, read_warc
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_TEXTS,
    index_by_id,
    generate_text,
)

# Synthetic pages, some of which mimic WARC syntax.
PAGES = [
    *((page_id, None, html) for page_id, html in EDGE_CASE_TEXTS.items()),
    *((page_id, "http://example.org/same", "<p>same</p>") for page_id in range(10, 30)),
    (
        1,
        "http://é.example\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n",
    ),
    (2, "", generate_text(1, 60_000)),
]


@pytest.fixture(scope="module")
def crawl(tmp_path_factory):
    """Create a crawler output directory with plain, gzipped and incomplete WARC files."""

    def build_record(warc_type: str, uri: str | None, block: bytes) -> bytes:
        content_type = (
            "application/http" if warc_type in ("request", "response") else "text/plain"
        )
        headers = {
            "WARC-Type": warc_type,
            "WARC-Target-URI": uri,
            "Content-Type": content_type,
        }
        return format_record(headers, block)

    gzipped = gzip.compress(b"unpacked")
    chunked_response = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: chunked\r\nContent-Encoding: gzip\r\n\r\n"
    chunked_response += b"5;x\r\n%b\r\n%x\r\n%b\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    records = [
        b"WARC/1.0\nwarc-type: warcinfo\nX-Note: one\n\ttwo\nContent-Length: 4\n\ninfo\n\n",
        build_record("request", "http://a.example/", b"GET / HTTP/1.1\r\n\r\n"),
        build_record("response", "http://a.example/", chunked_response),
        build_record(
            "response", "https://b.example/x", b"HTTP/1.0 404 Gone\n\n" + b"?" * 200_000
        ),
    ]
    crawl_dir = tmp_path_factory.mktemp("crawl")
    (crawl_dir / "plain.warc").write_bytes(b"".join(records))
    (crawl_dir / "packed.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    (crawl_dir / "_unfinished.warc").write_bytes(records[0][:20])
    return crawl_dir


@pytest.mark.parametrize(("session", "revisit_from"), [("spark", 0), ("strained", 1)])
def test_archive_deduplicates_payloads_and_round_trips(
    request, tmp_path, session, revisit_from
):
    spark = request.getfixturevalue(session)
    rows = [*PAGES, PAGES[-1], (None, "http://example.org/", "no id")]
    pages_df = spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)
    pages_df = pages_df.withColumns({name: F.lit("x") for name in CONFLICTING_COLUMNS})
    archive_pages(pages_df, str(tmp_path), revisit_from)

    payloads = {page_id: (html or "").encode() for page_id, _, html in PAGES}
    expected = {}
    for page_id, payload in payloads.items():
        canonical_id = max(
            other_id for other_id in payloads if payloads[other_id] == payload
        )
        is_revisit = canonical_id != page_id and len(payload) >= revisit_from
        type_and_ref = ("revisit", canonical_id) if is_revisit else ("response", None)
        digest = b32encode(sha1(payload).digest()).decode()
        expected[page_id] = (page_id, len(payload), digest, *type_and_ref)
    actual = index_by_id(list_archived_pages(spark, str(tmp_path)), "page_id")
    assert {page_id: tuple(row) for page_id, row in actual.items()} == expected
    archive_bytes = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert archive_bytes.count(b"<p>same</p>") == 1
    assert (
        archive_bytes.count(f"WARC-Payload-Digest: sha1:{expected[10][2]}\r\n".encode())
        == 20
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    archive_pages(
        spark.createDataFrame([], "page_id long, url string, html string"),
        str(tmp_path),
    )
    assert list_archived_pages(spark, str(tmp_path)).count() == 0


def test_filter_pushdown_matches_spark_filtering(spark, crawl):
    records_df = read_warc(spark, str(crawl))
    all_rows = records_df.collect()
    assert [(row.http_status, row.payload[:8]) for row in all_rows] == 2 * [
        (None, b"info"),
        (None, b""),
        (200, b"unpacked"),
        (404, b"????????"),
    ]
    assert all_rows[0].headers["x_note"] == "one two"
    baseline_df = spark.createDataFrame(all_rows, records_df.schema).coalesce(1)
    for condition in (
        "warc_type IN ('response', 'request') AND warc_target_uri LIKE 'http:%'",
        "warc_target_uri != 'http://a.example/' AND file LIKE '%.gz' AND content_length > 9",
        "NOT warc_target_uri <=> 'http://a.example/' AND http_status IS NULL",
        "length(payload) = 4 OR warc_type = 'request'",
        "true",
    ):
        assert (
            records_df.filter(condition).collect()
            == baseline_df.filter(condition).collect()
        ), condition


def test_pruned_files_and_payloads_are_not_decoded(spark, crawl, monkeypatch):
    decoded_blocks = []
    monkeypatch.setattr(
        source, "decode_block", lambda _, block: (decoded_blocks.append(block), block)
    )

    def scan(schema: str, *filters) -> tuple[list, int]:
        options = {"path": str(crawl), "partition_bytes": "1"}
        reader = WarcReader(StructType.fromDDL(schema), options)
        residual_filters = list(reader.pushFilters(list(filters)))
        return residual_filters, [
            sum(map(len, reader.read(partition))) for partition in reader.partitions()
        ]

    assert scan("warc_type string") == ([], [4, 4])
    assert decoded_blocks == []
    payload_filter = GreaterThan(("http_status",), 200)
    header_filters = [
        EqualTo(("warc_type",), "warcinfo"),
        StringEndsWith(("file",), ".gz"),
    ]
    assert scan(DEFAULT_SCHEMA, payload_filter, *header_filters) == (
        [payload_filter],
        [1],
    )
    assert decoded_blocks == [b"info"]


def test_truncated_file_fails_unless_on_malformed_is_skip(spark, crawl, tmp_path):
    # Deliberately truncate each file within its last record.
    for name in ("plain.warc", "packed.warc.gz"):
        (tmp_path / name).write_bytes((crawl / name).read_bytes()[:-50])
    with pytest.raises(PythonException, match="MalformedArchive"):
        read_warc(spark, str(tmp_path / "plain.warc"), "warc_type string").collect()
    assert read_warc(spark, str(tmp_path), on_malformed="skip").count() == 6


def read_without_spark(path, schema: str, **options: str) -> list[dict]:
    reader = WarcReader(StructType.fromDDL(schema), {"path": str(path), **options})
    (partition,) = reader.partitions()
    return [row for batch in reader.read(partition) for row in batch.to_pylist()]


@pytest.mark.parametrize("length", ["9" * 17, "9" * 30, "9" * 5000], ids=len)
@pytest.mark.parametrize("schema", ["warc_type string", "payload binary"])
@pytest.mark.parametrize("name", ["plain.warc", "packed.warc.gz"])
def test_oversized_content_length_is_malformed(spark, tmp_path, name, schema, length):
    # The second record has a deliberately invalid Content-Length.
    content = format_record({"WARC-Type": "resource"}, b"sound")
    content += f"WARC/1.1\r\nContent-Length: {length}\r\n\r\nshort\r\n\r\n".encode()
    (tmp_path / name).write_bytes(
        gzip.compress(content) if name.endswith(".gz") else content
    )
    with pytest.raises(MalformedArchive):
        read_without_spark(tmp_path, schema)
    assert len(read_without_spark(tmp_path, schema, on_malformed="skip")) == 1


def test_invalid_or_overflowing_integer_header_is_null(spark, tmp_path):
    expected = {
        "-2147483648": -(2**31),
        "2147483648": None,
        "9" * 5000: None,
        "1e3": None,
        "": None,
    }
    records = [format_record({"X-Count": text}, b"") for text in expected]
    (tmp_path / "counts.warc").write_bytes(b"".join(records))
    assert [row["x_count"] for row in read_without_spark(tmp_path, "x_count int")] == [
        *expected.values()
    ]


def test_decompression_bomb_stays_compressed():
    bomb = gzip.compress(bytes(65 << 20), 1)
    block = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\n\r\n" + bomb
    assert len(decode_block({"content_type": "application/http"}, block)[1]) == len(
        bomb
    )


def test_task_retry_does_not_duplicate_records(spark, tmp_path):
    def fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("The executor is lost")

    records_df = spark.range(30, numPartitions=1).selectExpr(
        "id AS warc_page_id", "binary(repeat('x', 500000)) AS block"
    )
    flaky_df = records_df.mapInArrow(fail_once, records_df.schema)
    write_warc(flaky_df, str(tmp_path), gzip_level=None, file_bytes=5_000_000)
    assert len(list(tmp_path.glob("*.warc"))) == 3
    written_df = read_warc(spark, str(tmp_path), "warc_page_id long")
    assert sorted(page_id for (page_id,) in written_df.collect()) == list(range(30))
