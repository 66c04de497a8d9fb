"""The library job and the jobs built on its itemsets and rules.

The library job mines frequent itemsets with MLlib's parallel FP-Growth,
derives many-to-one rules with confidence, lift and support, appends them to
the rule store and suggests items for every stored basket.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import baskets as B
from basketry.operators.catalog import product_catalog_clean
from basketry.operators.itemsets import fpgrowth_itemsets, levelwise_itemsets, mining_baskets
from basketry.operators.joins import lookup_join
from basketry.operators.recommend import recommend, recommend_ranked
from basketry.operators.rule_maintenance import dedup_rules, upsert_rules
from basketry.operators.rules import all_split_rules as split_rules
from basketry.operators.rules import nonredundant_rules as simplest_rules
from basketry.operators.rules import preview_rules as preview
from basketry.operators.rules import single_consequent_rules
from basketry.operators.sketches import basket_size_quantiles
from basketry.operators.items import item_occurrences
from basketry.plans.common import LIBRARY_CONFIDENCE, LIBRARY_SUPPORT
from basketry.session import scratch_path
from basketry.sources import rule_store, tables

BRAND_SUPPORT = 0.002
BRAND_CONFIDENCE = 0.15


def _sets(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    return mining_baskets(tables.basket_docs(spark, data_dir), keep=keep)


def library_itemsets(sets: DataFrame, min_support: float) -> DataFrame:
    return fpgrowth_itemsets(sets, min_support)


def library_rules(sets: DataFrame, min_support: float, min_confidence: float = LIBRARY_CONFIDENCE) -> DataFrame:
    """Many-to-one rules of the sets' frequent itemsets, with lift and support."""
    itemsets = fpgrowth_itemsets(sets, min_support)
    n = sets.select(F.count(F.lit(1))).scalar()
    return single_consequent_rules(itemsets, n, min_confidence)


def library_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = LIBRARY_SUPPORT) -> DataFrame:
    """Every itemset held by at least ceil(min_support * N) stored baskets."""
    sets = _sets(spark, data_dir)
    return fpgrowth_itemsets(sets, min_support)


def library_association_rules(
    spark: SparkSession,
    data_dir: str,
    min_support: float = LIBRARY_SUPPORT,
    min_confidence: float = LIBRARY_CONFIDENCE,
    rule_store_path: str | None = None,
) -> DataFrame:
    """Mine rules and append them to the rule store; returns the rules this run wrote."""
    sets = _sets(spark, data_dir)
    rules = library_rules(sets, min_support, min_confidence)
    store = rule_store_path or scratch_path(spark, "rule-store")
    run = scratch_path(spark, "library-run")
    rules.write.parquet(run)
    written = spark.read.parquet(run)
    rule_store.append_rules(written, store)
    return written


def nonredundant_rules(
    spark: SparkSession, data_dir: str, min_support: float = LIBRARY_SUPPORT, min_confidence: float = LIBRARY_CONFIDENCE
) -> DataFrame:
    """The library job's rules without those that a simpler rule of at least their confidence covers."""
    sets = _sets(spark, data_dir)
    return simplest_rules(fpgrowth_itemsets(sets, min_support), sets.select(F.count(F.lit(1))).scalar(), min_confidence)


def library_basket_predictions(
    spark: SparkSession, data_dir: str, min_support: float = LIBRARY_SUPPORT, min_confidence: float = LIBRARY_CONFIDENCE
) -> DataFrame:
    """Suggestions for every stored basket from the library job's rules."""
    docs = tables.basket_docs(spark, data_dir)
    sets = mining_baskets(docs)
    rules = library_rules(sets, min_support, min_confidence)
    return recommend(
        docs, rules, key_cols=("doc_id",), keep_cols=("transaction_id", "product_codes"), item_freq=item_occurrences(docs)
    ).select("doc_id", "transaction_id", "product_codes", "prediction")


def preview_rules(spark: SparkSession, data_dir: str, n: int = 100, min_support: float = LIBRARY_SUPPORT) -> DataFrame:
    """The n most confident library rules."""
    sets = _sets(spark, data_dir)
    return preview(library_rules(sets, min_support), n)


def all_split_rules(
    spark: SparkSession, data_dir: str, min_support: float = LIBRARY_SUPPORT, min_confidence: float = 0.1
) -> DataFrame:
    """Many-to-many rules from every split of every library itemset."""
    sets = _sets(spark, data_dir)
    itemsets = fpgrowth_itemsets(sets, min_support)
    n = sets.select(F.count(F.lit(1))).scalar()
    return split_rules(itemsets, min_confidence, n=n).select(
        "antecedent", "consequent", "confidence", "support", "lift"
    )


def frequent_itemsets_levelwise(
    spark: SparkSession, data_dir: str, min_support: float = LIBRARY_SUPPORT, max_len: int = 3
) -> DataFrame:
    """Frequent itemsets of up to ``max_len`` items, mined level by level."""
    sets = _sets(spark, data_dir, keep=("doc_id",)).withColumnRenamed("doc_id", "basket_id")
    min_count = int(sets.select(F.ceil(F.lit(min_support) * F.count(F.lit(1)))).first()[0])
    found = levelwise_itemsets(sets, max(min_count, 1), max_len=max_len)
    return found.select("items", "freq", F.size("items").alias("size"))


def sampled_frequent_itemsets(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.2,
    min_support: float = 0.01,
    slack: float = 0.8,
    seed: int = 7,
    min_sample_count: int = 5,
) -> DataFrame:
    """Itemsets estimated from a repeatable sample of baskets.

    Baskets are sampled by a hash of their id (so the sample does not depend
    on partitioning), mined at ``slack * min_support`` to limit misses near
    the threshold, and reported with the sample count, the estimated support
    and the estimated count over all baskets.  The sample threshold never
    drops below ``min_sample_count`` baskets: at a count of one every subset
    of every sampled basket would be "frequent".
    """
    sets = _sets(spark, data_dir, keep=("doc_id",))
    bucket = F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1_000_000)) < F.lit(int(fraction * 1_000_000))
    sample = sets.where(bucket).select("items")
    n_all = sets.select(F.count(F.lit(1))).scalar()
    n_sample = sample.count()
    if n_sample == 0:
        return sample.select("items", F.lit(0).cast("long").alias("sample_freq"),
                             F.lit(0.0).alias("est_support"), F.lit(0).cast("long").alias("est_freq"))
    sample_support = max(min_support * slack, min_sample_count / n_sample)
    found = fpgrowth_itemsets(sample, sample_support)
    est = F.col("freq") / F.lit(n_sample)
    return found.select(
        "items",
        F.col("freq").alias("sample_freq"),
        est.alias("est_support"),
        F.round(est * n_all).cast("long").alias("est_freq"),
    )


def rule_holdout_hit_rate(
    spark: SparkSession, data_dir: str, min_support: float = 0.01, min_confidence: float = 0.05
) -> DataFrame:
    """Fit rules on even transactions, hide each item of odd ones and check the suggestion.

    Every (held-out basket, hidden item) case becomes a row holding the
    basket without that item; the recommender scores all cases in one
    distributed join.
    """
    sets = _sets(spark, data_dir, keep=("doc_id", "transaction_id"))
    train = sets.where(F.col("transaction_id") % 2 == 0).select("items")
    rules = library_rules(train, min_support, min_confidence)
    rules_path = scratch_path(spark, "holdout-rules")
    rules.write.parquet(rules_path)
    rules = spark.read.parquet(rules_path)
    held = sets.where((F.col("transaction_id") % 2 == 1) & (F.size("items") >= 2))
    cases = held.select("doc_id", "items", F.explode("items").alias("hidden")).select(
        "doc_id", "hidden", F.array_remove("items", F.col("hidden")).alias("product_codes")
    )
    scored = recommend(cases, rules, key_cols=("doc_id", "hidden"))
    hits = scored.select(F.array_contains("prediction", F.col("hidden")).alias("hit"))
    summary = hits.agg(F.count(F.lit(1)).alias("n_cases"), F.count(F.when(F.col("hit"), 1)).alias("n_hits"))
    return summary.select(
        "n_cases", "n_hits", F.try_divide(F.col("n_hits"), F.col("n_cases")).alias("hit_rate"),
        F.lit(rules.count()).cast("long").alias("n_rules"),
    )


def approx_basket_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantiles 0.5, 0.9, 0.99 and 0.999 of basket size with rank error below 0.001."""
    return basket_size_quantiles(tables.basket_docs(spark, data_dir))


def recommend_from_stored_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggestions for every stored basket from the rule store."""
    docs = tables.basket_docs(spark, data_dir)
    rules = tables.rule_docs(spark, data_dir).select("antecedent", "consequent")
    return recommend(docs, rules, key_cols=("doc_id",), keep_cols=("transaction_id",), item_freq=item_occurrences(docs)).select(
        "doc_id", "transaction_id", "prediction"
    )


def ranked_basket_suggestions(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` best suggestions of the stored rules for every stored basket, with product names."""
    docs = tables.basket_docs(spark, data_dir)
    best = recommend_ranked(docs, dedup_rules(tables.rule_docs(spark, data_dir)), k, keep_cols=("transaction_id",), item_freq=item_occurrences(docs))
    names = product_catalog_clean(tables.products(spark, data_dir)).select(F.col("product_code").alias("item"), "product_name")
    return lookup_join(best, names, ["item"], "left", salt_by=["doc_id"]).select("doc_id", "transaction_id", "rank", "item", "product_name", "score")


def rule_store_dedup(spark: SparkSession, data_dir: str, store_path: str | None = None) -> DataFrame:
    """The rule store without rerun copies, written as the new store."""
    cleaned = dedup_rules(tables.rule_docs(spark, data_dir))
    store = store_path or scratch_path(spark, "rule-store-clean")
    cleaned.write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def rule_store_upsert(
    spark: SparkSession, data_dir: str, min_support: float = LIBRARY_SUPPORT, store_path: str | None = None
) -> DataFrame:
    """Merge a fresh library run into the deduplicated rule store and write the result."""
    stored = dedup_rules(tables.rule_docs(spark, data_dir))
    sets = _sets(spark, data_dir)
    fresh = library_rules(sets, min_support)
    merged = upsert_rules(stored, fresh)
    store = store_path or scratch_path(spark, "rule-store-merged")
    merged.write.mode("overwrite").parquet(store)
    return spark.read.parquet(store)


def rule_confidence_drift(spark: SparkSession, data_dir: str, min_support: float = LIBRARY_SUPPORT) -> DataFrame:
    """How far each stored rule's confidence has moved against a fresh library run.

    Stored rules are the rule store without rerun copies.  One row per rule
    key in either: both confidences, ``delta`` = fresh - stored, and
    ``status``: 'kept' (in both), 'dropped' (no longer mined) or 'new'.
    """
    stored = dedup_rules(tables.rule_docs(spark, data_dir)).select(
        "antecedent", "consequent", F.col("confidence").alias("stored_confidence")
    )
    sets = _sets(spark, data_dir)
    fresh = library_rules(sets, min_support).select(
        "antecedent", "consequent", F.col("confidence").alias("fresh_confidence")
    )
    joined = stored.join(fresh, ["antecedent", "consequent"], "full_outer")
    status = (
        F.when(F.col("stored_confidence").isNull(), F.lit("new"))
        .when(F.col("fresh_confidence").isNull(), F.lit("dropped"))
        .otherwise(F.lit("kept"))
    )
    return joined.select(
        "antecedent", "consequent", "stored_confidence", "fresh_confidence",
        (F.col("fresh_confidence") - F.col("stored_confidence")).alias("delta"), status.alias("status"),
    )


# ---------------------------------------------------------------- brand baskets


def _brand_sets(lines: DataFrame) -> DataFrame:
    return B.build_baskets(lines, item="brand", out="items").select("items")


def brand_frequent_itemsets(spark: SparkSession, data_dir: str, min_support: float = BRAND_SUPPORT) -> DataFrame:
    """Sets of brands bought together on one receipt of the sales export."""
    return fpgrowth_itemsets(_brand_sets(tables.store_lines(spark, data_dir)), min_support)


def brand_association_rules(
    spark: SparkSession, data_dir: str, min_support: float = BRAND_SUPPORT, min_confidence: float = BRAND_CONFIDENCE
) -> DataFrame:
    """Brands that predict another brand on the same receipt."""
    return library_rules(_brand_sets(tables.store_lines(spark, data_dir)), min_support, min_confidence)


def shared_brand_rules_top100(
    spark: SparkSession, data_dir: str, min_support: float = BRAND_SUPPORT, min_confidence: float = BRAND_CONFIDENCE
) -> DataFrame:
    """Brand rules of orders (order lines joined to parts), the 100 most confident."""
    sets = _brand_sets(tables.order_brand_lines(spark, data_dir))
    return preview(library_rules(sets, min_support, min_confidence), 100)


# ---------------------------------------------------------------- DuckDB statements of the results

# At the support 0.005.
_LIBRARY_CUTOFF_CTE = """
sets AS (SELECT doc_id, list_distinct(product_codes) AS s FROM basket_docs WHERE product_codes IS NOT NULL),
n AS (SELECT count(*)::DOUBLE AS n FROM sets),
cutoff AS (SELECT ceil(0.005::DOUBLE * n) AS m FROM n)
"""

FREQUENT_ITEMSETS_LEVELWISE_SQL = f"""
WITH {_LIBRARY_CUTOFF_CTE},
members AS (SELECT doc_id, unnest(s) AS item FROM sets),
l1 AS (SELECT item, count(*) AS freq FROM members GROUP BY item HAVING count(*) >= (SELECT m FROM cutoff)),
fm AS (SELECT * FROM members WHERE item IN (SELECT item FROM l1)),
l2 AS (
  SELECT a.item AS i1, b.item AS i2, count(*) AS freq FROM fm a JOIN fm b ON a.doc_id = b.doc_id AND a.item < b.item
  GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM cutoff)),
p2 AS (
  SELECT a.doc_id, a.item AS i1, b.item AS i2 FROM fm a JOIN fm b ON a.doc_id = b.doc_id AND a.item < b.item
  WHERE (a.item, b.item) IN (SELECT (i1, i2) FROM l2)),
l3 AS (
  SELECT p2.i1, p2.i2, c.item AS i3, count(*) AS freq FROM p2 JOIN fm c ON c.doc_id = p2.doc_id AND c.item > p2.i2
  GROUP BY 1, 2, 3 HAVING count(*) >= (SELECT m FROM cutoff))
SELECT [item] AS items, freq, 1 AS size FROM l1
UNION ALL SELECT [i1, i2], freq, 2 FROM l2
UNION ALL SELECT [i1, i2, i3], freq, 3 FROM l3
"""

RECOMMEND_FROM_STORED_RULES_SQL = """
WITH baskets AS (SELECT doc_id, transaction_id, coalesce(list_distinct(product_codes), []::BIGINT[]) AS s FROM basket_docs),
rules AS (SELECT DISTINCT antecedent, consequent FROM rule_docs),
hits AS (
  SELECT b.doc_id, unnest(r.consequent) AS c FROM baskets b JOIN rules r ON list_has_all(b.s, r.antecedent))
SELECT b.doc_id, b.transaction_id,
       coalesce(list_sort(list_distinct(list(h.c) FILTER (WHERE h.c IS NOT NULL AND NOT list_contains(b.s, h.c)))),
                []::BIGINT[]) AS prediction
FROM baskets b LEFT JOIN hits h USING (doc_id) GROUP BY b.doc_id, b.transaction_id
"""

RULE_STORE_DEDUP_SQL = """
SELECT doc_id, antecedent, consequent, confidence, lift, support FROM (
  SELECT *, row_number() OVER (PARTITION BY antecedent, consequent ORDER BY doc_id DESC) AS rn FROM rule_docs)
WHERE rn = 1
"""

# Brand rules of orders: every subset of every brand basket is enumerated by a
# recursive CTE (brand baskets are short), then counted and split.
SHARED_BRAND_RULES_TOP100_SQL = """
WITH RECURSIVE
brand_lines AS (
  SELECT l.l_orderkey AS tid, p.p_brand AS brand FROM lineitem l JOIN part p ON l.l_partkey = p.p_partkey),
members AS (SELECT DISTINCT tid, brand FROM brand_lines WHERE brand IS NOT NULL),
n AS (SELECT count(DISTINCT tid)::DOUBLE AS n FROM brand_lines),
cutoff AS (SELECT ceil(0.002::DOUBLE * n) AS m FROM n),
singles AS (SELECT brand FROM members GROUP BY brand HAVING count(*) >= (SELECT m FROM cutoff)),
fm AS (SELECT * FROM members WHERE brand IN (SELECT brand FROM singles)),
subsets(tid, items, last) AS (
  SELECT tid, [brand], brand FROM fm
  UNION ALL
  SELECT s.tid, list_append(s.items, f.brand), f.brand FROM subsets s JOIN fm f ON f.tid = s.tid AND f.brand > s.last),
itemsets AS (SELECT items, count(*) AS freq FROM subsets GROUP BY items HAVING count(*) >= (SELECT m FROM cutoff)),
splits AS (
  SELECT items, freq, unnest(items) AS c FROM itemsets WHERE len(items) >= 2),
rules AS (
  SELECT list_filter(s.items, lambda x: x <> s.c) AS antecedent, [s.c] AS consequent,
         s.freq / a.freq AS confidence, (s.freq / a.freq) / (k.freq / (SELECT n FROM n)) AS lift,
         s.freq / (SELECT n FROM n) AS support
  FROM splits s JOIN itemsets a ON a.items = list_filter(s.items, lambda x: x <> s.c) JOIN itemsets k ON k.items = [s.c])
SELECT CAST(row_number() OVER (ORDER BY confidence DESC, antecedent, consequent) AS INTEGER) AS rank, *
FROM rules WHERE confidence >= 0.15::DOUBLE ORDER BY rank LIMIT 100
"""
