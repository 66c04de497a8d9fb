"""Exactly-once sinks for streaming aggregates.

``foreachBatch`` hands each micro-batch to ``write_changelog``, which writes it
to its own ``batch_id`` partition with dynamic partition overwrite.  A batch
replayed after a failure rewrites the same partition, so the sink never holds
a batch twice.  Readers take the latest row per key (``read_latest``), which
turns the update-mode changelog into the current result table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_changelog(batch: DataFrame, batch_id: int, path: str, partition_cols: Sequence[str] = ()) -> None:
    (
        batch.withColumn("batch_id", F.lit(int(batch_id)).cast("long"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols, "batch_id")
        .parquet(path)
    )


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def read_changelog(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """All changelog rows, or an empty frame of ``schema`` plus batch_id when nothing was written."""
    if path_exists(spark, path):
        return spark.read.parquet(path)
    return spark.createDataFrame([], f"{schema}, batch_id long")


def read_latest(spark: SparkSession, path: str, key_cols: Sequence[str], schema: str) -> DataFrame:
    """The newest row per key of a changelog written by ``write_changelog``."""
    log = read_changelog(spark, path, schema)
    values = [c for c in log.columns if c not in key_cols and c != "batch_id"]
    latest = F.max_by(F.struct(*values), "batch_id")
    return log.groupBy(*key_cols).agg(latest.alias("_v")).select(
        *key_cols, *[F.col(f"_v.{c}").alias(c) for c in values]
    )


def read_latest_groups(spark: SparkSession, path: str, group_cols: Sequence[str], schema: str) -> DataFrame:
    """All rows of the newest batch that wrote each group (for results replaced group by group)."""
    log = read_changelog(spark, path, schema)
    newest = log.groupBy(*group_cols).agg(F.max("batch_id").alias("batch_id"))
    return log.join(newest, [*group_cols, "batch_id"], "left_semi").drop("batch_id")
