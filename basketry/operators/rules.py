"""Association rules from itemset tables.

Rule generation joins each split of an itemset to the count of its
antecedent.  A given antecedent meets at most one row per frequent superset,
and the itemset side holds one row per key, so the join is a many-to-one
lookup that AQE can split if one antecedent is hot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.arrays import mask_subset, proper_subset_masks
from basketry.operators.steps import cut

# Splitting an itemset of k items makes 2^k - 2 rules; larger itemsets are
# refused instead of silently truncated.
MAX_SPLIT_SIZE = 24


def _n_col(n: Column | DataFrame | int | None, group: list[str]):
    """Attach N: a literal, a scalar column, or a per-group table (group..., n)."""
    if isinstance(n, DataFrame):
        return lambda df: df.join(F.broadcast(n.select(*group, F.col("n").alias("_n"))), group)
    col = F.lit(n) if isinstance(n, int) else n
    return lambda df: df.withColumn("_n", col)


def single_consequent_rules(
    itemsets: DataFrame,
    n: Column | DataFrame | int,
    min_confidence: float,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Many-to-one rules: for every itemset X of 2+ items and every c in X, X - c -> [c].

    confidence = freq(X) / freq(X - c); lift = confidence * N / freq([c]);
    support = freq(X) / N.  ``n`` is N as a number or column, or a table
    (group_cols..., n) when rules are mined per group.
    """
    group = list(group_cols)
    big = itemsets.where(F.size("items") >= 2)
    splits = big.select(*group, "items", F.col("freq").alias("_fx"), F.explode("items").alias("_c")).select(
        *group,
        F.array_remove("items", F.col("_c")).alias("antecedent"),
        F.array("_c").alias("consequent"),
        "_fx",
    )
    ante = itemsets.select(*group, F.col("items").alias("antecedent"), F.col("freq").alias("_fa"))
    cons = itemsets.where(F.size("items") == 1).select(*group, F.col("items").alias("consequent"), F.col("freq").alias("_fc"))
    joined = _n_col(n, group)(splits.join(ante, group + ["antecedent"]).join(cons, group + ["consequent"]))
    confidence = F.col("_fx") / F.col("_fa")
    return (
        joined.withColumn("confidence", confidence)
        .where(F.col("confidence") >= F.lit(float(min_confidence)))
        .select(
            *group,
            "antecedent",
            "consequent",
            "confidence",
            (F.col("confidence") / (F.col("_fc") / F.col("_n"))).alias("lift"),
            (F.col("_fx") / F.col("_n")).alias("support"),
        )
    )


def _fraction(part: str, whole: str) -> Column:
    """A value of part / whole (1 at most) that orders and compares like the exact fraction.

    Two different fractions of counts below 10^17 differ within the 36 decimals that it holds.
    """
    scaled = lambda x: F.col(x).cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)")
    rest = (scaled(part) % F.col(whole).cast("decimal(19,0)")).cast("decimal(19,0)") * F.lit(10**18).cast("decimal(19,0)")
    divided = lambda x: F.call_function("div", x, F.col(whole).cast("decimal(19,0)"))
    return F.struct(divided(scaled(part)).alias("first"), divided(rest).alias("then"))


def nonredundant_rules(itemsets: DataFrame, n: Column | int, min_confidence: float) -> DataFrame:
    """The rules of ``single_consequent_rules`` that no simpler rule covers.

    A rule is covered by one with the same consequent, some of its antecedent's items and at least its
    confidence.  Instead of comparing rules with each other, the best confidence that any part of an
    antecedent reaches is carried upward one item at a time, over all itemsets.  A part below
    ``min_confidence`` can't cover a rule above it, so all parts may take part.
    """
    freq = lambda name, count: itemsets.select(F.col("items").alias(name), F.col("freq").alias(count))
    split = itemsets.where(F.size("items") >= 2).select(F.col("freq").alias("_fx"), "items", F.explode("items").alias("item"))
    split = split.select(F.array_remove("items", F.col("item")).alias("antecedent"), "item", "_fx").join(freq("antecedent", "_fa"), "antecedent")
    known = cut(lambda: split.select("antecedent", "item", _fraction("_fx", "_fa").alias("own")))
    longest = known.agg(F.max(F.size("antecedent"))).first()[0] or 0
    best = known.where(F.size("antecedent") == 1).withColumnRenamed("own", "best")
    covered = None
    for size in range(2, longest + 1):
        rules = known.where(F.size("antecedent") == size)
        parts = rules.select("antecedent", "item", "own", F.explode("antecedent").alias("_out"))
        parts = parts.withColumn("_part", F.array_remove("antecedent", F.col("_out")))
        below = best.select(F.col("antecedent").alias("_part"), "item", "best")
        inner = parts.join(below, ["_part", "item"]).groupBy("antecedent", "item", "own").agg(F.max("best").alias("inner"))
        level = cut(lambda: inner.select("antecedent", "item", (F.col("inner") >= F.col("own")).alias("covered"), F.greatest("inner", "own").alias("best")))
        best = level.drop("covered")
        more = level.where("covered").select("antecedent", F.array("item").alias("consequent"))
        covered = more if covered is None else covered.unionByName(more)
    rules = single_consequent_rules(itemsets, n, min_confidence)
    return rules if covered is None else rules.join(covered, ["antecedent", "consequent"], "left_anti")


def all_split_rules(
    itemsets: DataFrame,
    min_confidence: float = 0.1,
    n: Column | int | None = None,
) -> DataFrame:
    """Many-to-many rules: every non-empty proper subset A of each itemset X of 2+ items.

    confidence = freq(X) / freq(A), with freq(A) read from the same table.
    When ``n`` is given, support = freq(X) / N and lift = confidence * N /
    freq(X - A) are added.  Itemsets above ``MAX_SPLIT_SIZE`` raise an error.
    """
    big = itemsets.where(F.size("items") >= 2)
    guarded = F.when(
        F.size("items") > MAX_SPLIT_SIZE,
        F.raise_error(F.lit(f"itemset larger than {MAX_SPLIT_SIZE} items; splitting it is infeasible")),
    ).otherwise(F.size("items"))
    splits = big.select("items", F.col("freq").alias("_fx"), F.explode(proper_subset_masks(guarded)).alias("_mask"))
    splits = splits.select(
        mask_subset("items", "_mask").alias("antecedent"), "items", "_fx"
    ).select("antecedent", F.array_except("items", "antecedent").alias("consequent"), "_fx")
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("_fa"))
    rules = splits.join(ante, "antecedent").withColumn("confidence", F.col("_fx") / F.col("_fa"))
    rules = rules.where(F.col("confidence") >= F.lit(float(min_confidence)))
    if n is None:
        return rules.select("antecedent", "consequent", "confidence")
    cons = itemsets.select(F.col("items").alias("consequent"), F.col("freq").alias("_fc"))
    n_col = F.lit(n) if isinstance(n, int) else n
    return rules.join(cons, "consequent").select(
        "antecedent",
        "consequent",
        "confidence",
        (F.col("_fx") / n_col).alias("support"),
        (F.col("confidence") * n_col / F.col("_fc")).alias("lift"),
    )


def preview_rules(rules: DataFrame, n: int = 100) -> DataFrame:
    """The first n rules by confidence descending, then antecedent and consequent; ranked from 1."""
    order = [F.col("confidence").desc(), F.col("antecedent").asc(), F.col("consequent").asc()]
    top = rules.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *rules.columns)
