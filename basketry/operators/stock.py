"""Products that stayed unsold while the shop kept selling, and products that can stand in for them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.operators.joins import lookup_join
from basketry.operators.steps import cut
from basketry.operators.succession import numbered, with_next

#: Similarities closer than this are equal but for rounding.
TIE = 1e-9


def stock_outs(receipts: DataFrame, min_expected: float = 5.0) -> DataFrame:
    """Runs of receipts without a product that would have sold ``min_expected`` times at its usual rate.

    ``receipts`` has one row per ``transaction_id`` with ``issued`` and distinct ``product_codes``.
    Silence is counted in receipts, so closing hours are none.  The time before a product's first
    sale is no gap; the time after its last one is, with a null ``sold_again``.
    """
    placed = numbered(receipts.select("issued", "transaction_id", "product_codes"), ["issued", "transaction_id"], "place")
    n = placed.select(F.count("*")).scalar()
    sales = placed.select(F.explode("product_codes").alias("item"), "place", "issued", "transaction_id")
    following = with_next(sales, "item", ["place"], ["place", "issued"])
    gaps = following.withColumn("n_receipts", F.coalesce("next.place", n) - F.col("place") - 1).where(F.col("n_receipts") >= min_expected)
    counts = cut(lambda: sales.groupBy("item").agg(F.count("*").alias("n_sales")))
    expected = F.col("n_sales").cast("double") * F.col("n_receipts") / n
    return (
        lookup_join(gaps, counts, ["item"], salt_by=["place"])
        .withColumn("expected_sales", expected)
        .where(F.col("expected_sales") >= min_expected)
        .select(
            "item",
            F.col("transaction_id").alias("last_transaction_id"),
            F.col("issued").alias("last_sold"),
            F.col("next.issued").alias("sold_again"),
            "n_receipts",
            "expected_sales",
        )
    )


def substitutes(pairs: DataFrame, n_baskets: Column, catalog: DataFrame, k: int = 5) -> DataFrame:
    """Each product's ``k`` best replacements: bought with the same partners, but not with the product.

    ``pairs`` is a ``pair_lift_table`` of ``n_baskets`` baskets.  Partners are pairs with a lift above 1,
    weighted by its logarithm; the similarity of two products is the cosine of their weights.  Pairs
    must be held by a fixed share of all baskets, so their number, and that of the products compared
    here, stays the same however many baskets there are.
    """
    whole = {c: F.col(c).cast("decimal(19,0)") for c in ("n_ab", "n_a", "n_b")}
    together = pairs.where(whole["n_ab"] * n_baskets.cast("decimal(19,0)") > whole["n_a"] * whole["n_b"])
    both = F.array(*(F.struct(F.col(a).alias("item"), F.col(b).alias("partner"), F.log("lift").alias("weight")) for a, b in (("item_a", "item_b"), ("item_b", "item_a"))))
    profiles = cut(lambda: together.select(F.inline(both)))
    lengths = profiles.groupBy("item").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    other = profiles.select(F.col("item").alias("replacement"), "partner", F.col("weight").alias("other"))
    shared = (
        profiles.join(other, "partner")
        .where(F.col("item") < F.col("replacement"))
        .groupBy("item", "replacement")
        .agg(F.sum(F.col("weight") * F.col("other")).alias("product"), F.count("*").alias("n_shared"))
        .where("n_shared >= 2")
        .join(profiles.select("item", F.col("partner").alias("replacement")), ["item", "replacement"], "left_anti")
        .join(lengths, "item")
        .join(lengths.select(F.col("item").alias("replacement"), F.col("length").alias("other_length")), "replacement")
        .withColumn("similarity", F.col("product") / (F.col("length") * F.col("other_length")))
    )
    ways = F.array(*(F.struct(F.col(a).alias("item"), F.col(b).alias("replacement"), "similarity", "n_shared") for a, b in (("item", "replacement"), ("replacement", "item"))))
    falling = Window.partitionBy("item").orderBy(F.desc("similarity"), "replacement")
    drop = F.coalesce(F.lag("similarity").over(falling) - F.col("similarity") >= TIE, F.lit(False)).cast("int")
    ranked = (
        shared.select(F.inline(ways))
        .withColumn("drop", drop)
        .withColumn("level", F.sum("drop").over(falling))
        .withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy("level", "replacement")))
        .where(F.col("rank") <= k)
    )
    names = catalog.select(F.col("product_code").alias("replacement"), F.col("product_name").alias("replacement_name"))
    return ranked.join(names, "replacement", "left").select("item", "rank", "replacement", "replacement_name", "similarity", "n_shared")
