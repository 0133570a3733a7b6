"""Lookup expressions for in-memory mappings that are too small to justify a join."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col, create_map, lit


def map_lookup(key_col: str, mapping: Mapping[str, object]) -> Column:
    """Look up ``key_col`` in ``mapping``, returning the mapped value or list, or null if the key is missing."""
    return create_map(*(lit(item) for pair in mapping.items() for item in pair))[
        col(key_col)
    ]
