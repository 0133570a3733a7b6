"""Keeping one very large team from ending up in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from deskroute.session import get_shuffle_partitions

_SALTS_PER_PARTITION = 4


def salt(rows: DataFrame, row_id: str) -> Column:
    """A number that cuts any group of rows into enough slices to reach every shuffle partition."""
    return pmod(
        xxhash64(row_id),
        lit(_SALTS_PER_PARTITION * get_shuffle_partitions(rows.sparkSession)),
    )


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on equally named columns, where null matches null. The keys come from the left side."""
    renamed = {key: f"right_{key}" for key in keys}
    matches = [col(key).eqNullSafe(col(other)) for key, other in renamed.items()]
    return left.join(right.withColumnsRenamed(renamed), matches, how).drop(
        *renamed.values()
    )


def salted_lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    row_id: str,
    how: str = "left",
) -> DataFrame:
    """Join rows with a table that is too large to broadcast, on keys of which a few are very frequent.

    Rows are salted by their id. A table entry is copied only to the salts that its rows have, so a hot key
    spreads over the whole cluster while a key with three rows costs three copies at most.
    """
    salted = rows.withColumn("salt", salt(rows, row_id))
    copies = null_safe_join(salted.select(*keys, "salt").distinct(), table, keys)
    return null_safe_join(salted, copies, [*keys, "salt"], how).drop("salt")
