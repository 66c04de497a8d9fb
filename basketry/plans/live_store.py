"""Jobs that keep a basket store current: corrected receipts from a stream, repeatable loads, the nightly refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.ids import with_doc_id
from basketry.operators.baskets import build_baskets
from basketry.operators.itemsets import mining_baskets
from basketry.operators.items import item_occurrences
from basketry.operators.recommend import recommend
from basketry.plans.common import LIBRARY_CONFIDENCE, LIBRARY_SUPPORT
from basketry.plans.library import library_rules
from basketry.session import scratch_path
from basketry.sources import tables
from basketry.sources.basket_store import load_sales_lines, read_loaded_baskets
from basketry.sources.commits import commit, committed, read_committed
from basketry.sources.rule_store import as_rule_rows
from basketry.streaming.receipts import read_receipt_store, start_receipt_store
from basketry.streaming.source import read_message_stream

RULE_SCHEMA = "doc_id string, antecedent array<bigint>, consequent array<bigint>, confidence double, lift double, support double"


def stream_receipt_corrections(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The newest version of every receipt on the topic, kept in a store by a stream."""
    store = store or scratch_path(spark, "receipts")
    messages = read_message_stream(spark, tables.table_path(data_dir, "receipt_topic"))
    start_receipt_store(messages, f"{store}/baskets", f"{store}/dead-letters", f"{store}/checkpoint", {"availableNow": True}).awaitTermination()
    return read_receipt_store(spark, f"{store}/baskets")


def load_store(spark: SparkSession, data_dir: str, store: str | None = None, **how) -> DataFrame:
    """Load the sales lines in steps that can be repeated and read the store; ``how`` is for ``load_sales_lines``."""
    store = store or scratch_path(spark, "loaded-baskets")
    load_sales_lines(tables.store_lines(spark, data_dir), store, **how)
    return read_loaded_baskets(spark, store)


def refreshed_baskets(docs: DataFrame, *lines: DataFrame) -> DataFrame:
    """One basket per transaction of the stored documents and all ``lines``: its distinct codes, ascending."""
    found = docs.select("transaction_id", F.explode_outer("product_codes").alias("product_code"))
    for more in lines:
        found = found.unionByName(more.select("transaction_id", "product_code"))
    return build_baskets(found)


def refresh_store(
    baskets: DataFrame, root: str, version: str, min_support: float = LIBRARY_SUPPORT, min_confidence: float = LIBRARY_CONFIDENCE
) -> bool:
    """Publish baskets, the rules mined from them and each basket's suggestions as one version.

    Readers see the version only when all three are written; until then they get the last one whole.
    A version that is published already is left alone (false is returned).
    """
    spark = baskets.sparkSession

    def write(folder: str) -> None:
        with_doc_id(baskets, "transaction_id").write.parquet(f"{folder}/baskets")
        stored = spark.read.parquet(f"{folder}/baskets")
        as_rule_rows(library_rules(mining_baskets(stored), min_support, min_confidence)).write.parquet(f"{folder}/rules")
        rules = spark.read.schema(RULE_SCHEMA).parquet(f"{folder}/rules")
        suggested = recommend(
            stored, rules, key_cols=("transaction_id",), keep_cols=("product_codes",), item_freq=item_occurrences(stored)
        )
        suggested.select("transaction_id", "product_codes", "prediction").write.parquet(f"{folder}/suggestions")

    return commit(spark, root, version, write)


def read_newest(spark: SparkSession, root: str, output: str) -> DataFrame:
    """``baskets``, ``rules`` or ``suggestions`` of the newest version, the one whose name sorts last."""
    return spark.read.parquet(f"{list(committed(spark, root).values())[-1]}/{output}")


def read_rule_history(spark: SparkSession, root: str) -> DataFrame:
    """The rules of all versions: the rule store to which each refresh appends."""
    return read_committed(spark, root, RULE_SCHEMA, "rules")


def nightly_store_refresh_job(
    spark: SparkSession, data_dir: str, min_support: float = LIBRARY_SUPPORT, root: str | None = None, version: str = "1"
) -> DataFrame:
    """Bring the baskets up to date with sales and late lines, mine them afresh and suggest products for each."""
    root = root or scratch_path(spark, "nightly")
    docs, lines, late = (read(spark, data_dir) for read in (tables.basket_docs, tables.store_lines, tables.late_lines))
    refresh_store(refreshed_baskets(docs, lines, late), root, version, min_support)
    return read_newest(spark, root, "suggestions")
