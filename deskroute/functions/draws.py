"""Deterministic pseudo-random values derived from a seeded hash of the row key.

``rand()`` depends on partitioning and row order. Hashing the key gives the same value across clusters,
duplicate rows and task retries.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, get, lit, shiftrightunsigned, size, xxhash64

DEFAULT_SEED = 42

_MANTISSA_BITS = 53


def uniform(key: Column | str, salt: str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts give independent values."""
    bits = shiftrightunsigned(xxhash64(lit(seed), lit(salt), key), 64 - _MANTISSA_BITS)
    return bits / float(2**_MANTISSA_BITS)


def uniform_to_index(count: Column | int, uniform_value: Column) -> Column:
    """Map a uniform value to an index from 0 to ``count - 1``."""
    return floor(uniform_value * count).cast("int")


def uniform_to_choice(options: Column | Sequence[str], uniform_value: Column) -> Column:
    """Map a uniform value to an element of ``options``."""
    options = options if isinstance(options, Column) else lit(list(options))
    return get(options, uniform_to_index(size(options), uniform_value))
