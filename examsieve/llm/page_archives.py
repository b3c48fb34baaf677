"""Store web pages as WARC records, deduplicating large payloads."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    sha1,
    when,
)

from examsieve.llm.execution import releasing_shuffles
from examsieve.llm.rows import to_utf8_bytes
from examsieve.operators.grouping import attach, summarize
from examsieve.sources.scratch import stage

# Below this size, a revisit record saves too little space to justify the extra lookup.
MIN_REVISIT_BYTES = 1000
PAGE_ID_HEADER = "X-Page-ID"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
NO_URL = "about:blank"


def write_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> None:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new directory.

    Spark gzips each archive as a whole, so run ``warc.normalise_archives`` on the output to make it
    splittable. When pages share a payload of at least ``min_revisit_bytes``, the page with the
    largest id is written as a response and the rest as revisit records that refer to it.
    ``captured_at`` defaults to the current time.

    Null html becomes an empty payload, a null or blank URL becomes ``NO_URL``, and line breaks in
    URLs are percent-encoded. Null ids sort lowest. Duplicate rows produce duplicate records with
    the same record id. Other columns are ignored, and empty input produces no records.
    """
    payloads = pages.select("page_id", "url", to_utf8_bytes("html").alias("payload"))
    payloads = payloads.withColumn("digest", sha1("payload"))
    large_payloads = payloads.filter(length("payload") >= min_revisit_bytes)
    digest_stats = summarize(
        large_payloads, ["digest"], original="max(page_id)", copies="count(*)"
    )
    originals = stage(
        digest_stats.filter("copies > 1").drop("copies"), "shared-payloads"
    )
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    records = attach(payloads, originals, ["digest"], "left").select(
        _format_record(warc_date)
    )
    with releasing_shuffles(pages.sparkSession):
        # These files are decompressed only once, so favour speed over compression ratio.
        writer = records.write.option("zlib.compress.level", "BEST_SPEED")
        writer.text(output_dir, compression="gzip", lineSep="\r\n\r\n")


def describe_pages(records: DataFrame) -> DataFrame:
    """Return one row per response or revisit from ``warc.read_records``, resolving revisits.

    The columns are ``page_id``, the ``payload_bytes`` and SHA-1 ``payload_digest`` of the stored
    payload, ``record_type``, ``refers_to`` (the page a revisit references) and ``url``. If a
    referenced response is missing from ``records``, the columns derived from it are null.
    """
    headers = col("headers")
    metadata = records.select(
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response_id"
        ),
    )
    metadata = stage(
        metadata.filter("record_type IN ('response', 'revisit')"), "records"
    )
    responses = metadata.filter("record_type = 'response'")
    payload_lookup = responses.selectExpr(
        "response_id", "payload_bytes", "payload_digest", "page_id AS refers_to"
    )
    revisits = metadata.filter("record_type = 'revisit'").drop(
        "payload_bytes", "payload_digest"
    )
    resolved_revisits = attach(
        revisits, payload_lookup.distinct(), ["response_id"], "left"
    )
    return responses.unionByName(resolved_revisits, allowMissingColumns=True).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )


def _format_record(warc_date: str) -> Column:
    """Format a WARC record without its two trailing CRLFs."""
    is_revisit = expr("original IS NOT NULL AND NOT (page_id <=> original)")
    http_headers = _format_headers(
        "HTTP/1.1 200 OK",
        {
            "Content-Type": lit("text/html; charset=utf-8"),
            "Content-Length": length("payload"),
        },
    )
    body = when(is_revisit, "").otherwise(col("payload").cast("string"))
    url = expr(r"nullif(trim(replace(replace(url, '\r', '%0D'), '\n', '%0A')), '')")
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id"),
        "WARC-Date": lit(warc_date),
        "WARC-Target-URI": coalesce(url, lit(NO_URL)),
        "WARC-Payload-Digest": concat(lit("sha1:"), "digest"),
        "WARC-Profile": when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original")),
        PAGE_ID_HEADER: col("page_id"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": octet_length(http_headers) + octet_length(body),
    }
    return concat(_format_headers("WARC/1.1", fields), http_headers, body)


def _format_headers(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block, omitting null fields."""
    lines = (
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    )
    return concat_ws("\r\n", lit(first_line), *lines, lit("\r\n"))


def _record_id(page_id_col: str) -> Column:
    """Build a name-based UUID, so revisits can derive their response's id and retries reuse it."""
    name_hash = md5(concat_ws(" ", col(page_id_col).cast("string"), "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>")
