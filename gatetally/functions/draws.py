"""Deterministic, hash-based random values.

``rand(seed)`` depends on how rows are partitioned. These functions hash the seed, a salt and a row
key, so results are stable across repartitioning and task retries. Different salts give independent values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from gatetally.functions.columns import ColumnOrName

_FRACTION_STEPS = 2**53


def random_int(
    row_key: ColumnOrName, seed: int, salt: str, low: int, high: int
) -> Column:
    """Return a uniformly distributed integer from ``low`` to ``high``, inclusive."""
    hash_value = F.xxhash64(F.lit(f"{seed}:{salt}"), row_key)
    return F.pmod(hash_value, F.lit(high - low + 1)) + low


def random_choice(
    row_key: ColumnOrName, seed: int, salt: str, values: Sequence[str]
) -> Column:
    """Select one of ``values`` uniformly at random."""
    index = random_int(row_key, seed, salt, 0, len(values) - 1)
    return F.get(F.lit(list(values)), index.cast("int"))


def random_timestamp(
    row_key: ColumnOrName, seed: int, salt: str, start_epoch: int, end_epoch: int
) -> Column:
    """Return a random whole-second timestamp in an inclusive range of epoch seconds."""
    return F.timestamp_seconds(random_int(row_key, seed, salt, start_epoch, end_epoch))


def random_fraction(row_key: ColumnOrName, seed: int, salt: str) -> Column:
    """Return a uniformly distributed number in [0, 1)."""
    return random_int(row_key, seed, salt, 0, _FRACTION_STEPS - 1) / _FRACTION_STEPS
