"""Build WARC records from web pages as rows with binary ``head`` and ``payload`` columns.

The head is everything before the payload: the WARC header and, if present, the HTTP header.
A serialized record is the concatenation of its head, its payload and ``RECORD_END``.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    count,
    format_string,
    length,
    lit,
    lpad,
    md5,
    nullif,
    regexp_extract,
    regexp_replace,
    replace,
    sha1,
    sha2,
    substring,
    substring_index,
    translate,
    unhex,
    when,
)

from deskroute.llm.corpus import broadcast_or_salted_join, bind_once
from deskroute.sources.storage import materialize

RECORD_END = b"\r\n\r\n"
PAGE_ID_FIELD = "WARC-Page-ID"

# WARC 1.1 header constants, and the base32 alphabets used by ``conv`` and by RFC 4648.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_CONV_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def content_address(payload: Column) -> Column:
    """Return the payload's 32-byte SHA-256 digest."""
    return unhex(sha2(payload, 256))


def base32_sha1(payload: Column) -> Column:
    """Return the payload's base32 SHA-1 digest for WARC headers. Every 10 hex digits map to 8 base32 digits."""

    def hex_to_base32(digest: Column) -> Column:
        chunks = (
            lpad(conv(substring(digest, start, 10), 16, 32), 8, "0")
            for start in range(1, 41, 10)
        )
        return translate(concat(*chunks), _CONV_DIGITS, _BASE32_DIGITS)

    return bind_once(sha1(payload), hex_to_base32)


def extract_header_field(head: Column, name: str) -> Column:
    """Return the value of a WARC header field, or null if it is missing or empty."""
    warc_header = substring_index(head.cast("string"), "\r\n\r\n", 1)
    return nullif(
        regexp_extract(warc_header, f"(?i)\r\n{name}:[ \t]*([^\r\n]*)", 1), lit("")
    )


def _record_id(page_id: Column, content_hash: Column) -> Column:
    """Build a name-based UUID so revisits can reference their response and task retries write identical bytes."""
    digest = md5(concat_ws(":", page_id, F.hex(content_hash)))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    for character in "\r\n\t ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = 0
) -> DataFrame:
    """Build one WARC record per row of ``pages`` (``page_id``, ``url``, ``html``), with a UTF-8 HTML payload.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID becomes a
    response record, and the others become revisit records that reference it and have no payload. Rows tied for
    the highest ID are all responses, and null IDs sort lowest.

    Null HTML becomes an empty payload, and long HTML is not truncated. A null or empty URL becomes ``about:blank``,
    and whitespace in URLs is percent-encoded. Empty input produces no records. Other columns are ignored.
    """
    payload = col("payload")
    page_id = col("page_id")
    content_hash = col("address")
    html = coalesce(col("html").cast("string"), lit("")).cast("binary")
    df = pages.select(
        page_id.cast("long"), col("url").cast("string"), html.alias("payload")
    )
    df = df.withColumn("address", content_address(payload))
    groups = df.filter(length(payload) >= min_revisit_bytes).groupBy("address")
    groups = groups.agg(F.max(page_id).alias("response_id"), count("*").alias("copies"))
    duplicates = materialize(groups.filter("copies > 1"))
    df = broadcast_or_salted_join(
        df,
        duplicates.drop("copies"),
        "address",
        ["page_id"],
        "left",
        duplicates.drop("response_id"),
    )

    response_id = col("response_id")
    is_revisit = response_id.isNotNull() & ~response_id.eqNullSafe(page_id)
    http_header = format_string(_HTTP_HEADER, length(payload))
    fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id(page_id, content_hash),
        "WARC-Date": lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": _target_uri(col("url")),
        PAGE_ID_FIELD: page_id.cast("string"),
        "WARC-Payload-Digest": concat(lit("sha1:"), base32_sha1(payload)),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(response_id, content_hash)),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (
            length(http_header) + when(is_revisit, 0).otherwise(length(payload))
        ).cast("string"),
    }
    header_lines = (concat(lit(f"{name}: "), value) for name, value in fields.items())
    head = concat_ws("\r\n", lit("WARC/1.1"), *header_lines, lit(""), http_header).cast(
        "binary"
    )
    return df.select(
        head.alias("head"),
        when(is_revisit, lit(b"")).otherwise(payload).alias("payload"),
    )
