"""Sales exports: headerless CSV from the tills, or the same lines as Parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry import schemas


def read_sales_csv(spark: SparkSession, path: str, with_brand: bool = True) -> DataFrame:
    """Read a headerless, comma-separated export of sales lines with a declared schema.

    Columns are transaction id, product code, product name and (``with_brand``)
    brand.  Quoted fields may hold commas.  Unreadable numbers become nulls.
    """
    fields = schemas.SALES_CSV.fields if with_brand else schemas.SALES_CSV.fields[:3]
    schema = schemas.SALES_CSV.__class__(fields)
    df = (
        spark.read.schema(schema)
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    if not with_brand:
        df = df.withColumn("brand", F.lit(None).cast("string"))
    return df


def write_sales_csv(lines: DataFrame, path: str) -> None:
    """Write sales lines in the export's headerless CSV layout."""
    (
        lines.select("transaction_id", "product_code", "product_name", "brand")
        .write.mode("overwrite")
        .option("header", "false")
        .option("quote", '"')
        .option("escape", '"')
        .csv(path)
    )


def split_valid_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with a product code, and the lines without one (the quarantine)."""
    valid = lines.where(F.col("product_code").isNotNull())
    quarantined = lines.where(F.col("product_code").isNull())
    return valid, quarantined


def read_sales_lines(lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Pass on lines that carry a product code; write the others to ``quarantine_path``.

    Nothing is trimmed or normalised, and exact copies stay separate rows.
    """
    valid, quarantined = split_valid_lines(lines)
    if quarantine_path is not None:
        quarantined.write.mode("overwrite").parquet(quarantine_path)
    return valid
