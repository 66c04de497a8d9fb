"""What an order says about the same customer's next one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.operators.itemsets import fpgrowth_itemsets
from basketry.operators.succession import with_next

#: Marks that keep a brand of this order and the same brand of the next order apart, in this order.
NOW, NEXT = "0", "1"


def _marked(brands: str, mark: str) -> Column:
    return F.transform(brands, lambda brand: F.concat(F.lit(mark), brand))


def next_order_rules(orders: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Rules from any set of brands in an order to one brand in the customer's next order.

    ``orders`` has unique ``order_id``, ``customer``, ``ordered`` and the distinct ``brands`` of each
    order.  Every order that has a successor is a case, mined as one set of marked brands, of which an
    itemset holds one of the next order at most.
    """
    cases = with_next(orders, "customer", ["ordered", "order_id"], ["brands"]).where("next is not null")
    sets = cases.select(F.concat(_marked("brands", NOW), _marked("next.brands", NEXT)).alias("items"))
    n = sets.select(F.count("*")).scalar()
    n_next = F.size(F.filter("items", lambda x: x.startswith(NEXT)))
    found = fpgrowth_itemsets(sets, min_support, single=lambda item: item.startswith(NEXT)).select("*", F.element_at("items", -1).alias("last"), n_next.alias("n_next"))
    held = found.where("n_next = 0").select(F.col("items").alias("bought"), F.col("freq").alias("n_antecedent"))
    follows = found.where("n_next = 1 and size(items) = 1").select("last", F.col("freq").alias("n_consequent"))
    both = found.where("n_next = 1 and size(items) > 1").select(F.expr("slice(items, 1, size(items) - 1)").alias("bought"), "last", F.col("freq").alias("n_both"))
    return (
        both.join(held, "bought")
        .join(follows, "last")
        .withColumn("confidence", F.col("n_both") / F.col("n_antecedent"))
        .where(F.col("confidence") >= min_confidence)
        .select(
            F.transform("bought", lambda b: F.substring(b, 2, 2**31 - 1)).alias("antecedent"),
            F.array(F.expr("substring(last, 2)")).alias("consequent"),
            "n_antecedent",
            "n_both",
            "confidence",
            (F.col("confidence") / (F.col("n_consequent") / n)).alias("lift"),
        )
    )
