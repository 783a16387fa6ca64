"""Write web pages to WARC archives with payload deduplication, and list archived pages."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from caremart.functions import alias_columns
from caremart.llm.corpus import deduplicate_by_id
from caremart.llm.warc.sink import write_warc
from caremart.llm.warc.source import read_warc
from caremart.operators.lookup import Lookup
from caremart.scratch import materialize, materialize_with_metrics, temporary_steps

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# The base-32 alphabets of Spark's `conv` and of RFC 4648, respectively.
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
# For broadcast size estimates, a row with two long strings counts as about this many narrow rows.
_WIDE_ROW = 8


def archive_pages(
    pages: DataFrame,
    path: str,
    revisit_from: int = 0,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per page (`page_id`, `url`, `html`) to a new directory.

    Identical payloads of at least `revisit_from` bytes are deduplicated: the page with the highest
    ID becomes a response record and the rest become revisit records that reference it. Null HTML
    is written as an empty payload, and a null or empty URL defaults to `urn:page:<page_id>`. Rows
    are deduplicated by ID, rows with a null ID are dropped, and extra columns are ignored.
    Payloads are never truncated. Empty input produces an empty directory.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html")
    pages = pages.select(
        F.col("page_id").cast("long"), F.col("url").cast("string"), html
    )
    pages = deduplicate_by_id(pages, "page_id", "html").select(
        "page_id",
        "url",
        *alias_columns(payload="binary(html)", content="unhex(sha2(html, 256))"),
    )
    duplicate_payloads = (
        pages.filter(F.length("payload") >= revisit_from)
        .groupBy("content")
        .agg(*alias_columns(original="max(page_id)", n_pages="count(*)"))
        .filter("n_pages > 1")
        .drop("n_pages")
    )
    is_revisit = F.coalesce(F.col("original") != F.col("page_id"), F.lit(False))
    http_head = F.format_string(_HTTP_HEAD, F.length("payload")).cast("binary")
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    columns = alias_columns(
        warc_type=F.when(is_revisit, "revisit").otherwise("response"),
        warc_record_id=_record_id("page_id", captured_at_utc),
        warc_date=F.lit(f"{captured_at_utc:%Y-%m-%dT%H:%M:%SZ}"),
        warc_target_uri="coalesce(nullif(make_valid_utf8(url), ''), 'urn:page:' || page_id)",
        warc_page_id="page_id",
        warc_payload_digest=F.concat(F.lit("sha1:"), base32_sha1("payload")),
        warc_profile=F.when(is_revisit, _REVISIT_PROFILE),
        warc_refers_to=F.when(is_revisit, _record_id("original", captured_at_utc)),
        content_type=F.lit("application/http; msgtype=response"),
        block=F.when(is_revisit, http_head).otherwise(F.concat(http_head, "payload")),
    )
    with temporary_steps(pages.sparkSession):
        originals = Lookup.materialized(duplicate_payloads)
        joined = originals.join(pages, "content", how="left", spread_by=["page_id"])
        write_warc(joined.select(*columns), path)


def list_archived_pages(spark: SparkSession, path: str) -> DataFrame:
    """List an archive: `page_id`, `payload_bytes`, `payload_digest`, `record_type`, `refers_to`.

    Sizes and digests are computed from the stored payloads. A revisit inherits them from the
    referenced response, whose page ID is `refers_to`. They are null if that response is not in
    the archive.
    """

    def read_by_type(record_type: str, extra_schema: str) -> DataFrame:
        records = read_warc(
            spark, path, f"warc_type string, warc_page_id long, {extra_schema}"
        )
        renames = {"warc_page_id": "page_id", "warc_type": "record_type"}
        return records.filter(F.col("warc_type") == record_type).withColumnsRenamed(
            renames
        )

    payload_columns = alias_columns(
        payload_bytes="bigint(length(payload))", payload_digest=base32_sha1("payload")
    )
    responses, metrics = materialize_with_metrics(
        read_by_type("response", "warc_record_id string, payload binary").select(
            "warc_record_id", "page_id", *payload_columns, "record_type"
        )
    )
    originals = responses.withColumnRenamed("page_id", "refers_to").drop("record_type")
    revisits = Lookup(originals, _WIDE_ROW * metrics["row_count"]).join(
        materialize(read_by_type("revisit", "warc_refers_to string")),
        "warc_refers_to",
        how="left",
        spread_by=["page_id"],
    )
    return responses.drop("warc_record_id").unionByName(
        revisits.drop("warc_refers_to"), allowMissingColumns=True
    )


def base32_sha1(column: str) -> Column:
    """Return the base-32 SHA-1 digest used in WARC. Ten hex digits map to eight base-32 digits."""
    hex_chunks = F.regexp_extract_all(F.sha1(column), F.lit(".{10}"), 0)
    base32_chunks = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    return F.translate(F.concat_ws("", base32_chunks), _DIGITS, _BASE32)


def _record_id(id_column: str, captured_at: datetime) -> Column:
    """Build a name-based UUID, so revisits can derive response IDs and retries are idempotent."""
    digest = F.md5(F.concat_ws("/", F.lit(captured_at.isoformat()), id_column))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(digest, uuid_pattern, "<urn:uuid:$1-$2-3$3-a$4-$5>")
