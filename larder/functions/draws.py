"""Deterministic random values generated by hashing a row key.

Unlike ``rand(seed)``, the values do not depend on partitioning, row order or task retries.
Different salts produce independent values.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BITS = 52


def uniform(seed: int, salt: str, row_key: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = F.shiftrightunsigned(
        F.xxhash64(F.lit(f"{seed}/{salt}"), row_key), 64 - _BITS
    )
    return (bits + 0.5) / 2.0**_BITS


def random_normal(seed: int, salt: str, row_key: Column | str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2.0 * F.log(uniform(seed, f"{salt}/radius", row_key)))
    return radius * F.cos(math.tau * uniform(seed, f"{salt}/angle", row_key))


def random_integer(
    seed: int, salt: str, row_key: Column | str, low: int, high: int
) -> Column:
    """Sample an integer between ``low`` and ``high``, inclusive."""
    return F.floor(uniform(seed, salt, row_key) * (high - low + 1)).cast("int") + low


def choice(
    seed: int, salt: str, row_key: Column | str, options: Sequence[str]
) -> Column:
    """Select one of the options uniformly at random."""
    return F.element_at(
        F.lit(list(options)), random_integer(seed, salt, row_key, 1, len(options))
    )
