"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    crc32,
    explode,
    lit,
    pmod,
    replace,
    sequence,
    split,
    transform,
    xxhash64,
)

from deskroute.session import set_default_arrow_batch_size
from deskroute.sources.storage import materialize

# Broadcast threshold in rows: tens of megabytes for a table with a few numeric columns.
BROADCAST_ROWS = 1_000_000

# Target rows per salt bucket for a hot key. Buckets grow if too many keys would otherwise be salted.
ROWS_PER_SLICE = 1_000
_MOST_SLICED_KEYS = 100_000

_WHITE_SPACE = "\t\n\x0b\x0c\r"


def read_corpus_table(spark: SparkSession, input_dir: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from the input directory."""
    return spark.read.parquet(f"{input_dir}/{table}.parquet")


def text_or_empty(docs: DataFrame) -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(docs["text"].cast("string"), lit(""))


def text_key(docs: DataFrame) -> Column:
    """Hash the text to form a composite join key with ``doc_id`` that works even for null or duplicate IDs."""
    return xxhash64(text_or_empty(docs)).alias("text_key")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select ``doc_id``, non-null ``text`` and ``extra_cols``, and default the session to small Arrow batches."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(
        docs["doc_id"].cast("long").alias("doc_id"),
        text_or_empty(docs).alias("text"),
        *extra_cols,
    )


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of ``doc_id`` as a string maps to ``fold``. Null IDs are never held out."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def broadcast_if_small(table: DataFrame, num_entries: int | None = None) -> DataFrame:
    """Add a broadcast hint to a materialized numeric table of at most ``BROADCAST_ROWS`` rows; larger tables shuffle.

    For a table with array columns, pass the total element count as ``num_entries`` to use instead of the row count.
    """
    return (
        broadcast(table)
        if (table.count() if num_entries is None else num_entries) <= BROADCAST_ROWS
        else table
    )


def salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Run a salted ``inner``, ``left``, ``semi`` or ``anti`` shuffle join on a potentially skewed key.

    Rows of ``df`` with a hot key are salted by a hash of ``salt_cols``, and the matching rows of ``table`` are
    replicated for every salt value. Passing materialized ``counts`` (key and row count, covering at least the hot keys)
    avoids a scan of ``df``. The counts only affect partitioning; the result always equals that of a regular join.
    """
    count = col("count")
    if counts is None:
        counts = materialize(df.groupBy(key).count().filter(count > ROWS_PER_SLICE))
    counts = counts.toDF(key, "count")
    # Fewer than n keys can each have more than 1/n of the rows, which bounds the broadcast size.
    bucket_size = max(
        ROWS_PER_SLICE, (counts.agg(F.sum(count)).first()[0] or 0) / _MOST_SLICED_KEYS
    )
    hot_keys = broadcast(
        counts.filter(count > bucket_size).select(
            key, ceil(count / bucket_size).alias("key_slices")
        )
    )
    num_buckets = coalesce("key_slices", lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        return (
            input_df.join(hot_keys, key, "left")
            .withColumn("key_slice", salt)
            .drop("key_slices")
        )

    salted_df = add_salt(df, pmod(xxhash64(*salt_cols), num_buckets))
    replicated_df = add_salt(table, explode(sequence(lit(0), num_buckets - 1)))
    return salted_df.join(replicated_df, [key, "key_slice"], how).drop("key_slice")


def broadcast_or_salted_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    salt_cols: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join with a materialized numeric table, using a broadcast join if it is small and ``salted_join`` otherwise."""
    if table.count() <= BROADCAST_ROWS:
        return df.join(broadcast(table), key, how)
    return salted_join(df, table, key, salt_cols, how, counts)


def document_join_condition(docs: DataFrame, keys: DataFrame) -> Column:
    """Build the join condition between documents and a materialized table of ``doc_id`` and ``text_key``."""
    return docs["doc_id"].eqNullSafe(keys["doc_id"]) & (
        text_key(docs) == keys["text_key"]
    )


def filter_documents_by_keys(docs: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Keep (``semi``) or drop (``anti``) the documents whose ``doc_id`` and ``text_key`` appear in ``keys``."""
    distinct_keys = broadcast_if_small(
        materialize(keys.select("doc_id", "text_key").distinct())
    )
    return docs.join(distinct_keys, document_join_condition(docs, distinct_keys), how)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, label: str, max_rows: int
) -> DataFrame:
    """Sample up to ``max_rows`` IDs by hash and return a materialized DataFrame of ``text`` and boolean ``label``.

    Null IDs and labels are excluded. If an ID has several labels or texts, the maximum of each is used.
    The result is deduplicated so that repeated texts do not outweigh the other examples.
    """
    valid_labels = labels.filter(col("doc_id").isNotNull() & col(label).isNotNull())
    labels_by_id = valid_labels.groupBy("doc_id").agg(
        F.max(col(label).cast("int") > 0).alias("label")
    )
    sampled_labels = labels_by_id.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    sample_df = select_texts(docs).join(
        broadcast_if_small(sampled_labels, max_rows), "doc_id"
    )
    return materialize(
        sample_df.groupBy("doc_id", "label")
        .agg(F.max("text").alias("text"))
        .drop("doc_id")
        .distinct()
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row even if ``func`` references it inside a lambda."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Splitting on a literal space avoids the regex engine."""
    for character in _WHITE_SPACE:
        text = replace(text, lit(character), lit(" "))
    return array_remove(split(text, " "), "")
