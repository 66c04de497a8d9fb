"""Mixing of sources to target weights by Poisson replication.

A document of a source with target rate r appears k times with the Poisson probability of
k at mean r.  k comes from inverting that distribution at a number in [0, 1) hashed from
the document, so a rerun repeats it and no state is kept.  Copies are then dealt out
over all partitions in hashed order.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _poisson_count(rate: Column, uniform: Column) -> Column:
    """The smallest k whose cumulative Poisson probability exceeds ``uniform``.

    A rate is split in equal parts of at most 16, drawn apart, as exp(-rate) would vanish for
    large ones; sums of Poisson counts are Poisson.
    """
    most = 16.0
    parts = F.greatest(F.lit(1), F.ceil(rate / most)).cast("int")
    mean = rate / parts
    log_factorial = F.array(*(F.lit(math.lgamma(k + 1)) for k in range(81)))

    def draw(part: Column) -> Column:
        u = F.when(part == 1, uniform).otherwise((F.xxhash64(uniform, part) / F.lit(2.0**64)) + 0.5)
        terms = F.transform(F.sequence(F.lit(0), F.lit(80)), lambda k: F.exp(k * F.log(mean) - mean - F.element_at(log_factorial, k + 1)))
        reached = F.aggregate(terms, F.struct(F.lit(0.0).alias("sum"), F.lit(0).alias("k")), lambda a, p: F.struct((a.sum + p).alias("sum"), (a.k + F.when(a.sum + p <= u, 1).otherwise(0)).alias("k")))
        return reached.k

    total = F.aggregate(F.transform(F.sequence(F.lit(1), parts), draw), F.lit(0), lambda a, k: a + k)
    return F.when(rate > 0, total).otherwise(0)


def mix_sources(docs: DataFrame, weights: Mapping[str, float] | None = None, exponent: float = 0.5, size: float = 1.0, seed: int = 1) -> DataFrame:
    """Repeat or drop documents so that sources make up target shares of the characters.

    ``weights`` gives each source's share; sources that it doesn't name are left out.
    Without it a source's share is its size to the power ``exponent``, which lifts small
    sources.  ``size`` is the expected output size as a multiple of the input.  Returns the
    input's columns and ``copy_no``, from 1; an input column of that name is replaced.  A null
    source is a source of its own; null and empty texts count as one character; rows that
    agree in id and text get the same number of copies.
    """
    chars = F.greatest(F.lit(1), F.coalesce(F.length("text"), F.lit(0)))
    sizes = docs.groupBy(F.col("source").alias("of_source")).agg(F.sum(chars).cast("double").alias("chars"))
    if weights is None:
        sizes = sizes.withColumn("weight", F.pow("chars", F.lit(exponent)))
    else:
        named = F.map_from_arrays(F.array(*(F.lit(k) for k in weights)), F.array(*(F.lit(float(v)) for v in weights.values())))
        sizes = sizes.withColumn("weight", F.coalesce(named[F.col("of_source")], F.lit(0.0)))
    total = sizes.agg(F.sum("chars").alias("all_chars"), F.sum("weight").alias("all_weight"))
    rates = sizes.join(total, F.lit(True)).select(
        "of_source", (F.col("weight") / F.col("all_weight") * F.col("all_chars") * size / F.col("chars")).alias("rate")
    )
    uniform = F.xxhash64(F.lit(seed), "doc.doc_id", "doc.text") / F.lit(2.0**64) + 0.5
    rows = docs.drop("copy_no").select(F.struct("*").alias("doc"))  # one column, so no name of the input clashes
    rated = rows.join(rates, F.col("doc.source").eqNullSafe(F.col("of_source")))
    order = F.xxhash64(F.lit(seed), "copy_no", "doc_id", "text")
    return (
        rated.select("doc", F.posexplode(F.array_repeat(F.lit(True), _poisson_count(F.col("rate"), uniform))).alias("before", "drawn"))
        .select("doc.*", (F.col("before") + 1).alias("copy_no"))
        .repartition(order)
        .sortWithinPartitions(order)
    )
