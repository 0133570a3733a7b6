"""A content-addressed archive of WARC records, stored as two tables that join to restore every record byte for byte.

payloads   deduplicated payloads, keyed by SHA-256
heads      the raw headers of every record, with the SHA-256 of its payload
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    length,
    lit,
    lower,
    raise_error,
    when,
)

from deskroute.llm.corpus import salted_join, broadcast_or_salted_join
from deskroute.llm.warc_records import (
    PAGE_ID_FIELD,
    RECORD_END,
    base32_sha1,
    content_address,
    extract_header_field,
)
from deskroute.operators.skew import salted_lookup
from deskroute.sources.storage import materialize, read_table

_HEADS_SCHEMA = "head binary, address binary"
_PAYLOADS_SCHEMA = "address binary, payload binary"


def write_archive(records: DataFrame, folder: str) -> None:
    """Write records (``head``, ``payload``) to ``folder``, which must not already contain an archive.

    Null heads and payloads are stored as empty bytes; long ones are not truncated. Duplicate records each keep a row
    in ``heads``. Empty input produces an empty archive. Other columns are ignored.
    """
    rows = records.select(
        *(coalesce(name, lit(b"")).alias(name) for name in ("head", "payload"))
    )
    rows = rows.withColumn("address", content_address(col("payload")))
    rows.select("head", "address").write.parquet(f"{folder}/heads", compression="zstd")
    heads = read_table(records.sparkSession, f"{folder}/heads", _HEADS_SCHEMA)
    duplicates = materialize(heads.groupBy("address").count().filter("count > 1"))

    def select_payloads(how: str) -> DataFrame:
        return broadcast_or_salted_join(
            rows, duplicates, "address", ["head"], how, counts=duplicates
        ).select("address", "payload")

    # Most payloads are unique and can be written directly; only the rest need a shuffle for deduplication.
    select_payloads("anti").union(select_payloads("semi").distinct()).write.parquet(
        f"{folder}/payloads", compression="zstd"
    )


def read_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Return every stored record as ``head``, ``payload`` and the reassembled ``record``.

    Each payload is rehashed on read. The read fails if a payload is missing or does not match its content address.
    """
    heads = read_table(spark, f"{folder}/heads", _HEADS_SCHEMA)
    payloads = read_table(spark, f"{folder}/payloads", _PAYLOADS_SCHEMA)
    joined = salted_join(heads, payloads, "address", ["head"], "left")
    error_msg = concat(
        lit("The archive lacks an intact payload with SHA-256 "),
        lower(F.hex("address")),
    )
    is_valid = content_address(col("payload")) == col("address")
    verified = joined.select(
        "head",
        when(is_valid, col("payload"))
        .otherwise(raise_error(error_msg))
        .alias("payload"),
    )
    return verified.withColumn("record", concat("head", "payload", lit(RECORD_END)))


def describe_pages(records: DataFrame) -> DataFrame:
    """Extract page metadata from restored ``build_page_records`` output, resolving revisits to their original response.

    Returns ``page_id``, ``payload_bytes`` and ``payload_digest`` (base-32 SHA-1) of the full payload, ``record_type``,
    ``refers_to`` (the response's page id, for a revisit) and ``record_bytes``. If a revisit's response is missing from
    ``records``, the columns derived from the response are null.
    """
    head = col("head")
    parsed = materialize(
        records.select(
            extract_header_field(head, PAGE_ID_FIELD).try_cast("long").alias("page_id"),
            length("payload").cast("long").alias("payload_bytes"),
            base32_sha1(col("payload")).alias("payload_digest"),
            extract_header_field(head, "WARC-Type").alias("record_type"),
            length("record").cast("long").alias("record_bytes"),
            coalesce(
                extract_header_field(head, "WARC-Refers-To"),
                extract_header_field(head, "WARC-Record-ID"),
            ).alias("response"),
        )
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    responses = parsed.filter(~is_revisit)
    revisits = parsed.filter(is_revisit).drop("payload_bytes", "payload_digest")
    originals = responses.select(
        "response", col("page_id").alias("refers_to"), "payload_bytes", "payload_digest"
    )
    resolved = salted_lookup(revisits, originals.distinct(), ["response"], "page_id")
    return responses.unionByName(resolved, allowMissingColumns=True).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "record_bytes",
    )
