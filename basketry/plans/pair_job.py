"""The pair miner: frequent items, ordered baskets, pair counts and one-to-one rules."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import baskets as B
from basketry.operators import items as I
from basketry.operators import pairs as P
from basketry.plans.items import ordered_baskets_cte
from basketry.plans.common import PAIR_CONFIDENCE, PAIR_SUPPORT, TREE_CONFIDENCE
from basketry.session import scratch_path
from basketry.sources import rule_store, tables


def _ordered(docs: DataFrame, min_support: float) -> tuple[DataFrame, DataFrame]:
    header = I.header_table(docs, min_support)
    return header, B.order_baskets(docs, header)


def basket_prefixes(spark: SparkSession, data_dir: str, min_support: float = PAIR_SUPPORT) -> DataFrame:
    """For each item of each ordered basket, the higher-ranked items before it."""
    _, ordered = _ordered(tables.basket_docs(spark, data_dir), min_support)
    return P.basket_prefixes(ordered)


def pair_counts(
    spark: SparkSession, data_dir: str, min_support: float = PAIR_SUPPORT, min_count: int | None = None
) -> DataFrame:
    """Ordered baskets holding each pair of frequent items, at least the cutoff."""
    docs = tables.basket_docs(spark, data_dir)
    _, ordered = _ordered(docs, min_support)
    cutoff = min_count if min_count is not None else P.pair_min_count(docs, min_support)
    return P.pair_counts(ordered, cutoff)


def _pair_rules(docs: DataFrame, min_support: float, min_count, min_confidence: float, denominator: str) -> DataFrame:
    header, ordered = _ordered(docs, min_support)
    cutoff = min_count if min_count is not None else P.pair_min_count(docs, min_support)
    pairs = P.pair_counts(ordered, cutoff)
    return P.pair_rules(pairs, header.select("item", "freq"), min_confidence, denominator)


def pair_rules_job(
    spark: SparkSession,
    data_dir: str,
    min_support: float = PAIR_SUPPORT,
    min_count: int | None = None,
    min_confidence: float = PAIR_CONFIDENCE,
    rule_store_path: str | None = None,
) -> DataFrame:
    """One-to-one rules scored by the suggested item's count, replacing the rule store."""
    rules = _pair_rules(tables.basket_docs(spark, data_dir), min_support, min_count, min_confidence, "consequent")
    store = rule_store_path or scratch_path(spark, "pair-rule-store")
    rule_store.overwrite_rules(rules, store)
    return spark.read.parquet(store).select("antecedent", "consequent", "confidence")


def pair_rules_standard(
    spark: SparkSession,
    data_dir: str,
    min_support: float = PAIR_SUPPORT,
    min_count: int | None = None,
    min_confidence: float = PAIR_CONFIDENCE,
) -> DataFrame:
    """One-to-one rules with standard confidence (divided by the bought item's count)."""
    return _pair_rules(tables.basket_docs(spark, data_dir), min_support, min_count, min_confidence, "antecedent")


def product_groups(spark: SparkSession, data_dir: str, min_pair: int | None = None, min_confidence: float = TREE_CONFIDENCE) -> DataFrame:
    """Groups of products bought together, directly or through others."""
    return P.product_groups(P.pair_lift_table(tables.basket_docs(spark, data_dir), min_pair), min_confidence)


def pair_lift_table(spark: SparkSession, data_dir: str, min_pair: int | None = None) -> DataFrame:
    """Co-occurrence, confidences and lift of frequently co-bought pairs."""
    return P.pair_lift_table(tables.basket_docs(spark, data_dir), min_pair)


# ---------------------------------------------------------------- DuckDB statements of the results

_PAIRS_CTE = f"""
{ordered_baskets_cte(PAIR_SUPPORT)},
positions AS (SELECT doc_id, transaction_id, o, unnest(range(2, len(o) + 1)) AS p FROM ordered),
prefixes AS (SELECT doc_id, transaction_id, o[p] AS item, o[1:p - 1] AS prefix FROM positions),
pairs AS (
  SELECT item, co_item, count(*) AS freq
  FROM (SELECT item, unnest(prefix) AS co_item FROM prefixes) GROUP BY item, co_item
  HAVING count(*) >= greatest(round_even({PAIR_SUPPORT!r}::DOUBLE * (SELECT n FROM n_baskets), 0), 1)),
both_ways AS (
  SELECT co_item AS a, item AS b, freq FROM pairs UNION ALL SELECT item AS a, co_item AS b, freq FROM pairs)
"""

BASKET_PREFIXES_SQL = f"WITH {_PAIRS_CTE} SELECT doc_id, transaction_id, item, prefix FROM prefixes"

PAIR_COUNTS_SQL = f"WITH {_PAIRS_CTE} SELECT item, co_item, freq FROM pairs"

PAIR_RULES_JOB_SQL = f"""
WITH {_PAIRS_CTE}
SELECT [a] AS antecedent, [b] AS consequent, w.freq / r.freq AS confidence
FROM both_ways w JOIN ranked r ON r.item = w.b WHERE w.freq / r.freq >= {PAIR_CONFIDENCE!r}::DOUBLE
"""

PAIR_RULES_STANDARD_SQL = f"""
WITH {_PAIRS_CTE}
SELECT [a] AS antecedent, [b] AS consequent, w.freq / r.freq AS confidence
FROM both_ways w JOIN ranked r ON r.item = w.a WHERE w.freq / r.freq >= {PAIR_CONFIDENCE!r}::DOUBLE
"""

PAIR_LIFT_TABLE_SQL = """
WITH sets AS (SELECT doc_id, list_distinct(product_codes) AS s FROM basket_docs WHERE product_codes IS NOT NULL),
n AS (SELECT count(*) AS n FROM sets),
cutoff AS (SELECT ceil(0.0002::DOUBLE * n) AS m FROM n),
members AS (SELECT doc_id, unnest(s) AS item FROM sets),
singles AS (SELECT item, count(*) AS n_x FROM members GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS n_ab
  FROM members a JOIN members b ON a.doc_id = b.doc_id AND a.item < b.item
  WHERE a.item IN (SELECT item FROM singles WHERE n_x >= (SELECT m FROM cutoff))
    AND b.item IN (SELECT item FROM singles WHERE n_x >= (SELECT m FROM cutoff))
  GROUP BY 1, 2 HAVING count(*) >= (SELECT m FROM cutoff))
SELECT item_a, item_b, n_ab, sa.n_x AS n_a, sb.n_x AS n_b,
       n_ab / (SELECT n FROM n)::DOUBLE AS support, n_ab / sa.n_x AS confidence_ab, n_ab / sb.n_x AS confidence_ba,
       n_ab * (SELECT n FROM n)::DOUBLE / (sa.n_x * sb.n_x) AS lift
FROM pairs JOIN singles sa ON sa.item = item_a JOIN singles sb ON sb.item = item_b
"""
