"""Approximate summaries with stated error bounds.

* ``heavy_hitters``: Spark's ``approx_top_k`` with enough tracked items for the bound.
* ``basket_size_quantiles``: Spark's ``percentile_approx`` (Greenwald-Khanna)
  with a rank error of 1 / accuracy.
* ``approx_distinct``: HyperLogLog++ via ``approx_count_distinct``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.arrays import item_set


def heavy_hitters(df: DataFrame, col: str, phi: float = 0.005, eps: float = 0.0005) -> DataFrame:
    """Values whose count may exceed phi * M, with estimates within eps * M (M = non-null rows).

    Every value with a true count above phi * M is returned; none below (phi - eps) * M is.
    Null values are never returned.  The data is read once.
    """
    if not 0 < eps < phi:
        raise ValueError("need 0 < eps < phi")
    # The summary overcounts by at most 3.5 * M / (4/3 * tracked).
    tracked, most = math.ceil(4 / eps), math.ceil(1 / (phi - eps)) + 1
    found = df.where(F.col(col).isNotNull()).agg(F.expr(f"approx_top_k(`{col}`, {most}, {tracked})").alias("top"), F.count(F.lit(1)).alias("m"))
    return found.select("m", F.inline("top").alias("value", "est_count")).where(F.col("est_count") >= F.lit(phi) * F.col("m")).select(
        F.col("value").alias(col), "est_count"
    )


def basket_size_quantiles(
    baskets: DataFrame,
    quantiles: Sequence[float] = (0.5, 0.9, 0.99, 0.999),
    accuracy: int = 10_000,
    items: str = "product_codes",
) -> DataFrame:
    """Approximate quantiles of the number of distinct non-null items per non-null list."""
    sizes = baskets.where(F.col(items).isNotNull()).select(F.size(item_set(items)).alias("size"))
    qs = [float(q) for q in quantiles]
    values = sizes.agg(F.percentile_approx("size", qs, accuracy).alias("_v"))
    return values.select(
        F.inline(F.arrays_zip(F.array(*[F.lit(q) for q in qs]).alias("q"), F.col("_v").alias("size")))
    ).select(F.col("q").cast("double"), F.col("size").cast("int"))
