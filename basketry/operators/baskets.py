"""Basket building, cleaning, ordering and lookups.

Baskets are rows of (id columns, array of item codes).  Building them from
sales lines is one aggregation keyed by transaction; ordering them by the
header table is a broadcast join of the (bounded) header followed by one
aggregation keyed by basket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.arrays import item_set, list_size, non_null_items

ITEMS = "product_codes"


def empty_items() -> Column:
    return F.array().cast("array<bigint>")


# ---------------------------------------------------------------- building


def build_baskets(lines: DataFrame, item: str = "product_code", out: str = ITEMS) -> DataFrame:
    """One basket per transaction: its distinct non-null items, ascending.

    Lines may sit anywhere in the input; repeats and copied lines add nothing.
    A transaction whose items are all null gets an empty array.
    """
    return lines.groupBy("transaction_id").agg(F.array_sort(F.collect_set(item)).alias(out))


def build_basket_lists(
    lines: DataFrame, item: str = "product_code", order_col: str = "line_no", out: str = ITEMS
) -> DataFrame:
    """One basket per transaction keeping every non-null item, repeats included.

    Items are ordered by ``order_col``, ties by item.
    """
    entry = F.when(F.col(item).isNotNull(), F.struct(F.col(order_col).alias("o"), F.col(item).alias("i")))
    return lines.groupBy("transaction_id").agg(
        F.transform(F.sort_array(F.collect_list(entry)), lambda s: s.getField("i")).alias(out)
    )


def transaction_ids(lines: DataFrame) -> DataFrame:
    """Distinct transaction ids, ascending."""
    return lines.select("transaction_id").distinct().orderBy("transaction_id")


def with_constant(df: DataFrame, name: str, value) -> DataFrame:
    """Append a literal column."""
    return df.withColumn(name, F.lit(value))


# ---------------------------------------------------------------- shape and size


def basket_sizes(baskets: DataFrame, items: str = ITEMS, out: str = "n_items") -> DataFrame:
    """List length counting repeats and null elements; null for a null list."""
    keep = [c for c in baskets.columns if c != items]
    return baskets.select(*keep, list_size(items).alias(out))


def basket_size_histogram(baskets: DataFrame, items: str = ITEMS) -> DataFrame:
    """Number of baskets per list length (null length for null lists)."""
    return baskets.groupBy(list_size(items).alias("n_items")).agg(F.count(F.lit(1)).alias("n_baskets"))


def drop_short_baskets(baskets: DataFrame, min_size: int = 2, items: str = ITEMS) -> DataFrame:
    """Baskets with at least ``min_size`` elements; null lists are dropped."""
    return baskets.where(F.size(items) >= min_size)


def distinct_baskets(baskets: DataFrame, items: str = ITEMS) -> DataFrame:
    """Distinct baskets compared as sets; null lists give no set."""
    return baskets.where(F.col(items).isNotNull()).select(item_set(items).alias("items")).distinct()


def distinct_basket_item_counts(baskets: DataFrame, min_count: int = 3, items: str = ITEMS) -> DataFrame:
    """Per item, the number of distinct basket sets holding it, kept when at least ``min_count``."""
    sets = distinct_baskets(baskets, items)
    return (
        sets.select(F.explode("items").alias("item"))
        .groupBy("item")
        .agg(F.count(F.lit(1)).alias("freq"))
        .where(F.col("freq") >= min_count)
    )


# ---------------------------------------------------------------- ordering by the header table
#
# The header table holds only frequent items: fewer than (mean basket length)
# / min_support rows at any data size, so it is broadcast to the tasks.
# (A map column would be smaller to ship, but Spark looks keys up in a map
# column by a linear scan, which costs more than the join.)


def keep_frequent_items(baskets: DataFrame, header: DataFrame, items: str = ITEMS) -> DataFrame:
    """One row per list element whose item is in the header table, repeats kept."""
    keep = [c for c in baskets.columns if c != items]
    exploded = baskets.select(*keep, F.explode(non_null_items(items)).alias("item"))
    return exploded.join(F.broadcast(header.select("item")), "item", "left_semi").select(*keep, "item")


def order_baskets(
    baskets: DataFrame, header: DataFrame, items: str = ITEMS, out: str = "ordered_items", min_size: int = 2
) -> DataFrame:
    """Each basket as its distinct frequent items in header order; shorter than ``min_size`` dropped.

    ``baskets`` must have a unique key among its other columns (doc_id).
    """
    keep = [c for c in baskets.columns if c != items]
    exploded = baskets.select(*keep, F.explode(F.array_distinct(non_null_items(items))).alias("item"))
    ranked = exploded.join(F.broadcast(header.select("item", "rank")), "item")
    grouped = ranked.groupBy(*keep).agg(F.array_sort(F.collect_list(F.struct("rank", "item"))).alias("_r"))
    return grouped.where(F.size("_r") >= min_size).select(
        *keep, F.transform("_r", lambda s: s.getField("item")).alias(out)
    )


# ---------------------------------------------------------------- store maintenance and lookups


def first_document_per_transaction(docs: DataFrame, items: str = ITEMS) -> DataFrame:
    """Per transaction, its document with the smallest doc_id, unchanged."""
    first = F.min_by(F.struct("doc_id", items), "doc_id")
    return (
        docs.groupBy("transaction_id")
        .agg(first.alias("_d"))
        .select(F.col("_d.doc_id").alias("doc_id"), "transaction_id", F.col(f"_d.{items}").alias(items))
    )


def find_transactions(docs: DataFrame, ids: DataFrame, items: str = ITEMS) -> DataFrame:
    """The first stored document of every transaction id in ``ids``; unknown ids give no row."""
    wanted = ids.select("transaction_id").distinct()
    found = docs.join(wanted, "transaction_id", "left_semi")
    return first_document_per_transaction(found, items).select("transaction_id", "doc_id", items)


def new_codes_per_transaction(lines: DataFrame) -> DataFrame:
    """Late lines folded into one ordered list per transaction.

    Exact copy rows count once; codes are ordered by arrival time, then line
    number, then code; null codes are ignored.
    """
    entry = F.when(
        F.col("product_code").isNotNull(), F.struct("arrived_at", "line_no", "product_code")
    )
    return lines.groupBy("transaction_id").agg(
        F.transform(F.array_sort(F.collect_set(entry)), lambda s: s.getField("product_code")).alias("new_codes")
    ).where(F.size("new_codes") > 0)


def merge_codes(stored: DataFrame, new: DataFrame, items: str = ITEMS) -> DataFrame:
    """Full outer merge of stored lists and new codes by transaction."""
    merged = F.when(F.col("new_codes").isNull(), F.col(items)).otherwise(
        F.concat(F.coalesce(F.col(items), empty_items()), F.col("new_codes"))
    )
    return stored.join(new, "transaction_id", "full_outer").select("transaction_id", merged.alias(items))


def upsert_lines(docs: DataFrame, lines: DataFrame, items: str = ITEMS) -> DataFrame:
    """Append late lines to stored baskets and start baskets for new transactions.

    The stored basket of a transaction is its first document.  Its list is kept
    as it is; the new codes follow it.  Transactions without new lines keep
    their list unchanged.
    """
    stored = first_document_per_transaction(docs, items).select("transaction_id", items)
    return merge_codes(stored, new_codes_per_transaction(lines), items)


def sample_baskets(baskets: DataFrame, n: int = 1000, seed: int = 42, key: str = "doc_id") -> DataFrame:
    """A repeatable sample of n distinct rows: smallest md5("seed:key"), ties by key.

    The ordered limit runs as a per-partition top-n followed by one merge.
    """
    h = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return baskets.orderBy(h, F.col(key)).limit(n)
