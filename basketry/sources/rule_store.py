"""The rule store: association rules written by the miners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.ids import with_doc_id

RULE_COLUMNS = ["antecedent", "consequent", "confidence", "lift", "support"]


def as_rule_rows(rules: DataFrame) -> DataFrame:
    """Rules in the store's shape, each with an id; miners that give no lift or support write nulls."""
    cols = []
    for name in RULE_COLUMNS:
        if name in rules.columns:
            cols.append(F.col(name))
        else:
            cols.append(F.lit(None).cast("double").alias(name))
    return with_doc_id(rules.select(*cols), "antecedent", "consequent")


def read_rule_store(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    return spark.read.format(fmt).schema(schemas.RULE_DOCS).options(**(options or {})).load(path)


def overwrite_rules(rules: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the stored rules (the pair miner's way)."""
    as_rule_rows(rules).write.format(fmt).mode("overwrite").options(**(options or {})).save(path)


def append_rules(rules: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Add rules to the store (the library job's way); a rerun adds them again."""
    as_rule_rows(rules).write.format(fmt).mode("append").options(**(options or {})).save(path)
