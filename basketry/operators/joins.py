"""Lookup joins whose small side is broadcast only after its size is checked.

A skewed key (one item on a third of all baskets) would send a third of the
large side to one task in a shuffle join.  When the lookup side is small
enough it is broadcast, so no shuffle happens at all; beyond the limit the
large side is salted on a hash of its own columns and the lookup side is
replicated once per salt, which spreads any hot key over ``salt_buckets`` tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_MAX_BROADCAST_ROWS = 2_000_000
DEFAULT_SALT_BUCKETS = 32


def lookup_join(
    big: DataFrame,
    small: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
    max_broadcast_rows: int = DEFAULT_MAX_BROADCAST_ROWS,
    salt_buckets: int = DEFAULT_SALT_BUCKETS,
) -> DataFrame:
    """Join ``big`` to the lookup table ``small`` on ``on`` (inner, left, left_semi or left_anti).

    The row count of ``small`` is checked with one action, so ``small``
    should be cheap to count: a stored table, or a frame over one.
    """
    on = list(on)
    if small.count() <= max_broadcast_rows:
        return big.join(F.broadcast(small), on, how)
    salt_cols = list(salt_by) if salt_by else [c for c in big.columns if c not in on]
    salted_big = big.withColumn("_salt", F.pmod(F.xxhash64(*[F.col(c) for c in salt_cols]), F.lit(salt_buckets)))
    salted_small = small.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(salt_buckets - 1).cast("long"))))
    return salted_big.join(salted_small, on + ["_salt"], how).drop("_salt")
