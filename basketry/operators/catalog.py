"""Catalogue cleaning and sales-line checks.

The catalogue holds repeated, unevenly written documents per product code.
Names are compared in a clean form (NFC, outer white space removed, inner runs
collapsed); the only Python on this path is the vectorised NFC step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.text import clean_name
from basketry.operators.joins import lookup_join


def _most_common(kind: str) -> F.Column:
    """Most frequent clean value of one kind, ties by the smallest; null when there is none."""
    pick = F.when((F.col("_kind") == kind) & F.col("_value").isNotNull(), F.struct(-F.col("_n"), F.col("_value")))
    return F.min(pick).getField("_value")


def product_catalog_clean(products: DataFrame) -> DataFrame:
    """One row per product code with its most common clean name and brand."""
    values = products.select(
        "product_code",
        F.inline(
            F.array(
                F.struct(F.lit("name").alias("_kind"), clean_name("product_name").alias("_value")),
                F.struct(F.lit("brand").alias("_kind"), clean_name("brand").alias("_value")),
            )
        ),
    )
    counted = values.groupBy("product_code", "_kind", "_value").agg(F.count(F.lit(1)).alias("_n"))
    return counted.groupBy("product_code").agg(
        _most_common("name").alias("product_name"), _most_common("brand").alias("brand")
    )


def product_name_conflicts(products: DataFrame) -> DataFrame:
    """Codes written with two or more names, with the number of distinct clean and case-folded forms."""
    named = products.where(F.col("product_name").isNotNull()).select(
        "product_code", "product_name", clean_name("product_name").alias("_clean")
    )
    return (
        named.groupBy("product_code")
        .agg(
            F.count_distinct("product_name").alias("n_names"),
            F.count_distinct("_clean").alias("n_clean"),
            F.count_distinct(F.lower("_clean")).alias("n_folded"),
        )
        .where(F.col("n_names") >= 2)
    )


def find_products(products: DataFrame, codes: DataFrame) -> DataFrame:
    """The catalogue entry of each code in ``codes`` (column product_code): the smallest non-null name."""
    wanted = codes.where(F.col("product_code").isNotNull()).select("product_code").distinct()
    found = products.join(wanted, "product_code", "left_semi")
    return found.groupBy("product_code").agg(F.min("product_name").alias("product_name"))


def unknown_product_lines(lines: DataFrame, products: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """Lines whose non-null code is missing from the catalogue, copies kept."""
    known = products.select("product_code").distinct()
    unknown = lookup_join(
        lines.where(F.col("product_code").isNotNull()), known, ["product_code"], how="left_anti"
    ).select(*lines.columns)
    if quarantine_path is not None:
        unknown.write.mode("overwrite").parquet(quarantine_path)
    return unknown


def sales_item_counts(lines: DataFrame) -> DataFrame:
    """Per product code (null included): sales lines and distinct receipts."""
    return lines.groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("transaction_id").alias("n_transactions")
    )


def repeated_item_lines(lines: DataFrame) -> DataFrame:
    """Products on two or more lines of one receipt: lines, distinct line numbers and exact copies.

    Lines are shuffled once, by receipt and product; copies, line numbers and products are then
    counted one after the other within the partitions.
    """
    pair = ["transaction_id", "product_code"]
    sold = lines.where(F.col("product_code").isNotNull()).repartition(*pair)
    rows = sold.groupBy(*pair, "line_no", "product_name", "brand").agg(F.count("*").alias("_n"))
    numbers = rows.groupBy(*pair, "line_no").agg(F.sum("_n").alias("_n"), F.count("*").alias("_rows"))
    return (
        numbers.groupBy(*pair)
        .agg(
            F.sum("_n").alias("n_lines"),
            F.count("line_no").alias("n_line_numbers"),
            F.sum("_rows").alias("_distinct_rows"),
        )
        .where(F.col("n_lines") >= 2)
        .select(
            "transaction_id",
            "product_code",
            "n_lines",
            "n_line_numbers",
            (F.col("n_lines") - F.col("_distinct_rows")).alias("exact_copies"),
        )
    )


def top_items_per_brand(lines: DataFrame, catalog: DataFrame, k: int = 3) -> DataFrame:
    """Each brand's k codes with the most sales lines (ties by code), ranked from 1.

    Lines are counted per code first, so the per-brand window sees one row
    per product, never one row per sale.
    """
    per_code = lines.where(F.col("product_code").isNotNull()).groupBy("product_code").agg(
        F.count(F.lit(1)).alias("n_lines")
    )
    brands = catalog.where(F.col("brand").isNotNull()).select("product_code", "brand")
    ranked = per_code.join(brands, "product_code").withColumn(
        "rank",
        F.row_number().over(Window.partitionBy("brand").orderBy(F.col("n_lines").desc(), F.col("product_code").asc())),
    )
    return ranked.where(F.col("rank") <= k).select("brand", F.col("rank").cast("int"), "product_code", "n_lines")


def named_rules(rules: DataFrame, catalog: DataFrame) -> DataFrame:
    """Rules with the clean name of each antecedent and consequent code, position by position."""
    names = catalog.select(F.col("product_code").alias("_code"), F.col("product_name").alias("_name"))

    def names_of(side: str) -> DataFrame:
        exploded = rules.select("doc_id", F.posexplode(side).alias("_pos", "_code"))
        joined = lookup_join(exploded, names, ["_code"], how="left", salt_by=["doc_id", "_pos"])
        return joined.groupBy("doc_id").agg(
            F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_name"))), lambda s: s.getField("_name")).alias(
                f"{side}_names"
            )
        )

    return (
        rules.select("doc_id", "antecedent", "consequent", "confidence")
        .join(names_of("antecedent"), "doc_id", "left")
        .join(names_of("consequent"), "doc_id", "left")
    )
