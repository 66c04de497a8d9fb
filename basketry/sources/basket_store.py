"""The basket store: one document per loaded transaction."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas
from basketry.functions.ids import with_doc_id
from basketry.operators.baskets import build_baskets
from basketry.session import default_parallelism
from basketry.sources.commits import commit, read_committed

# The loader writes at most this many baskets per file, as the bulk loader
# inserts at most this many documents per batch.
BASKETS_PER_FILE = 100_000


def read_basket_store(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Scan a whole basket collection with the declared document schema.

    ``fmt`` and ``options`` select the connector: Parquet or JSON files here, a
    document-store connector where one is installed.
    """
    return spark.read.format(fmt).schema(schemas.BASKET_DOCS).options(**(options or {})).load(path)


def malformed_basket(items: str = "product_codes"):
    """True for a document whose list is null or holds a null element."""
    col = F.col(items)
    return col.isNull() | F.exists(col, lambda x: x.isNull())


def split_malformed(docs: DataFrame, items: str = "product_codes") -> tuple[DataFrame, DataFrame]:
    bad = malformed_basket(items)
    return docs.where(~bad), docs.where(bad)


def clean_basket_store(docs: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Pass on well-formed documents unchanged; write malformed ones to ``quarantine_path``."""
    good, bad = split_malformed(docs)
    if quarantine_path is not None:
        bad.write.mode("overwrite").parquet(quarantine_path)
    return good


def append_baskets(baskets: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Append baskets to the store in files of at most ``BASKETS_PER_FILE`` rows; baskets without an id get one."""
    (
        with_doc_id(baskets, "transaction_id").write.format(fmt)
        .mode("append")
        .option("maxRecordsPerFile", BASKETS_PER_FILE)
        .options(**(options or {}))
        .save(path)
    )


def replace_baskets(baskets: DataFrame, path: str, fmt: str = "parquet", options: dict | None = None) -> None:
    """Replace the whole store with ``baskets``; baskets without an id get one."""
    (
        with_doc_id(baskets, "transaction_id").write.format(fmt)
        .mode("overwrite")
        .option("maxRecordsPerFile", BASKETS_PER_FILE)
        .options(**(options or {}))
        .save(path)
    )


def load_sales_lines(
    lines: DataFrame,
    store: str,
    load: str = "sales",
    per_batch: int = BASKETS_PER_FILE,
    batches_per_step: int | None = None,
    before_commit: Callable[[DataFrame], None] | None = None,
) -> int:
    """Load exported sales lines into a store that only shows whole steps; returns the steps written now.

    Baskets are written in batches (files) of at most ``per_batch``, several at once, and each such
    step is committed on its own.  A load that stops can be run again with the same ``lines`` and
    the same name ``load``: it keeps to the steps planned at first and writes those that are missing,
    so no transaction is lost, stored twice or stored in part.  ``before_commit`` sees the rows of
    each step and may raise an error to stop the load.

    Steps are ranges of transaction ids, which Parquet files in order of their ids needn't be read
    whole for.  Lines without a transaction id are left out.
    """
    spark = lines.sparkSession
    size = per_batch * (batches_per_step or default_parallelism(spark))
    lines = lines.where("transaction_id is not null").select("transaction_id", "product_code")

    # Every so many ids, in order, a step starts; none reaches across two partitions of the sorted ids.
    ids = lines.select("transaction_id").distinct().repartitionByRange("transaction_id").sortWithinPartitions("transaction_id")
    place = ids.select("transaction_id", F.monotonically_increasing_id().alias("place"))
    starts = place.where(F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) % size == 0).select("transaction_id")
    commit(spark, f"{store}/plans", load, lambda folder: starts.write.parquet(folder))
    plan = read_committed(spark, f"{store}/plans", "transaction_id bigint").select(F.input_file_name().alias("file"), "transaction_id")
    bounds = sorted(r.transaction_id for r in plan.where(F.col("file").contains(f"/{load}-")).collect())

    written = 0
    for step, start in enumerate(bounds):
        chosen = lines.where(F.col("transaction_id") >= start)
        if step + 1 < len(bounds):
            chosen = chosen.where(F.col("transaction_id") < bounds[step + 1])

        def write(folder: str) -> None:
            baskets = with_doc_id(build_baskets(chosen), "transaction_id")
            baskets.write.option("maxRecordsPerFile", per_batch).parquet(folder)
            if before_commit is not None:
                before_commit(spark.read.schema(schemas.BASKET_DOCS).parquet(folder))

        written += commit(spark, store, f"{load}-{step:08d}", write)
    return written


def read_loaded_baskets(spark: SparkSession, store: str) -> DataFrame:
    """The baskets of all committed steps of a store written by ``load_sales_lines``."""
    return read_committed(spark, store, "doc_id string, transaction_id bigint, product_codes array<bigint>")
