"""Write pages to WARC 1.1 files with payload deduplication, and list archive contents."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.functions.sql_text import quote_identifier
from riskframe.llm.frames import text_or_empty
from riskframe.llm.warc_format import RECORD_END
from riskframe.operators.joins import is_broadcastable, salted_join
from riskframe.session import materialize

MIN_REVISIT_BYTES = 100

_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def write_warc(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> None:
    """Write one record per row to a new directory, using Spark's built-in writer and commit protocol.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the smallest id is
    written as a response and the others as revisits of it. Rows tied for that id are all responses, and
    a revisit never refers to a null id. Null HTML is written as an empty payload, and a null URL as
    ``about:blank``. The id is stored in the ``Page-ID`` header field.
    """
    uri = F.replace(
        F.replace(text_or_empty(url_col), F.lit("\r"), F.lit("%0D")),
        F.lit("\n"),
        F.lit("%0A"),
    )
    records = pages.select(
        F.col(quote_identifier(id_col)),
        F.coalesce(F.nullif(uri, F.lit("")), F.lit("about:blank")),
        text_or_empty(html_col),
    )
    records = records.toDF("id", "uri", "payload").withColumn(
        "digest", F.sha2("payload", 256)
    )

    candidates = records.where(F.octet_length("payload") >= min_revisit_bytes)
    first_page = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "uri"))).alias(
        "first"
    )
    duplicates = (
        candidates.select("digest", "id", "uri")
        .groupBy("digest")
        .agg(first_page, F.count("*").alias("n"))
        .where("n > 1")
    )
    originals = materialize(
        duplicates.selectExpr(
            "digest", "first.id AS original_id", "first.uri AS original_uri"
        )
    )
    if is_broadcastable(originals):
        records = records.join(F.broadcast(originals), "digest", "left")
    else:
        records = salted_join(records, originals, ["digest"], "left")
    records.select(_format_record(captured_at or datetime.now(UTC))).write.text(
        output_dir, lineSep=RECORD_END.decode()
    )


def list_archived_pages(records: DataFrame) -> DataFrame:
    """List the response and revisit records in the output of ``read_warc``.

    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (hex SHA-256), ``record_type``, ``refers_to``
    (a revisit's original page) and ``url``. Ids are strings. Size and digest are computed from the bytes
    read. A revisit takes both from its response, or gets nulls if that response is missing from ``records``.
    """
    headers = F.col("headers")
    pages = records.where(headers["warc-type"].isin("response", "revisit")).select(
        headers["page-id"].alias("page_id"),
        headers["warc-type"].alias("record_type"),
        headers["warc-target-uri"].alias("url"),
        F.coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "response"
        ),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha2("payload", 256).alias("payload_digest"),
    )
    pages, payload_cols = materialize(pages), ["payload_bytes", "payload_digest"]
    responses, revisits = (
        pages.where(F.col("record_type") == record_type)
        for record_type in ("response", "revisit")
    )
    originals = responses.select(
        "response", *payload_cols, F.col("page_id").alias("refers_to")
    ).dropDuplicates(["response"])
    resolved_revisits = salted_join(
        revisits.drop(*payload_cols), originals, ["response"], "left"
    )
    all_pages = resolved_revisits.unionByName(responses, allowMissingColumns=True)
    return all_pages.select("page_id", *payload_cols, "record_type", "refers_to", "url")


def _record_id(id_col: str, uri_col: str) -> Column:
    """Build a name-based UUID, so a revisit can derive its response's id without a lookup."""
    hex_digest = F.md5(
        F.concat_ws(" ", F.col(id_col).cast("string"), uri_col, "digest")
    )
    return F.regexp_replace(
        hex_digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _format_record(captured_at: datetime) -> Column:
    """Serialize a record without its terminating blank lines. Null header fields are omitted."""
    is_revisit = F.expr("original_id IS NOT NULL AND NOT original_id <=> id")
    http_header = F.format_string(_HTTP_HEADER, F.octet_length("payload"))
    body = F.when(is_revisit, "").otherwise(F.col("payload"))
    fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("id", "uri"),
        "WARC-Date": F.lit(captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")),
        "WARC-Target-URI": F.col("uri"),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id("original_id", "original_uri")),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original_uri")),
        "Page-ID": F.translate(F.col("id").cast("string"), "\r\n", "  "),
        "Content-Type": F.lit("application/http; msgtype=response"),
        "Content-Length": (F.octet_length(http_header) + F.octet_length(body)).cast(
            "string"
        ),
    }
    lines = (F.concat(F.lit(f"{name}: "), value) for name, value in fields.items())
    return F.concat(
        F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines),
        F.lit("\r\n\r\n"),
        http_header,
        body,
    )
