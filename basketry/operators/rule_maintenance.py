"""Keeping the rule store clean: drop rerun copies, merge a fresh run by rule key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KEY = ["antecedent", "consequent"]
VALUES = ["confidence", "lift", "support"]


def dedup_rules(rule_docs: DataFrame) -> DataFrame:
    """One row per (antecedent, consequent): the latest write, i.e. the greatest doc_id."""
    latest = F.max_by(F.struct("doc_id", *VALUES), "doc_id")
    return rule_docs.groupBy(*KEY).agg(latest.alias("_r")).select(
        F.col("_r.doc_id").alias("doc_id"), *KEY, *[F.col(f"_r.{c}").alias(c) for c in VALUES]
    )


def upsert_rules(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """Merge a fresh run into the stored rules by key.

    The run's values win where it produced the key (``from_run`` true); other
    stored rules are kept.  Merging the same inputs again gives the same rows.
    """
    new = fresh.select(*KEY, *[F.col(c).alias(f"_new_{c}") for c in VALUES], F.lit(True).alias("_hit"))
    old = stored.select(*KEY, *[F.col(c).alias(f"_old_{c}") for c in VALUES])
    merged = old.join(new, KEY, "full_outer")
    from_run = F.coalesce(F.col("_hit"), F.lit(False))
    return merged.select(
        *KEY,
        *[F.when(from_run, F.col(f"_new_{c}")).otherwise(F.col(f"_old_{c}")).alias(c) for c in VALUES],
        from_run.alias("from_run"),
    )
