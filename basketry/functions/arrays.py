"""Array expressions for baskets and itemsets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def non_null_items(items: str | Column) -> Column:
    """The list without its null elements (null stays null)."""
    return F.filter(_col(items), lambda x: x.isNotNull())


def item_set(items: str | Column) -> Column:
    """Distinct non-null elements in ascending order: a basket compared as a set."""
    return F.array_sort(F.array_distinct(non_null_items(items)))


def list_size(items: str | Column) -> Column:
    """Length counting repeats and null elements; null for a null list."""
    col = _col(items)
    return F.when(col.isNotNull(), F.size(col))


def item_label(item: str | Column, freq: str | Column) -> Column:
    """The printable label ("CODE",FREQ) of an item and its count."""
    return F.concat(
        F.lit('("'), _col(item).cast("string"), F.lit('",'), _col(freq).cast("string"), F.lit(")")
    )


def is_subset(small: str | Column, big: str | Column) -> Column:
    """True when every element of ``small`` is in ``big``."""
    return F.size(F.array_except(_col(small), _col(big))) == 0


def mask_subset(items: str | Column, mask: str | Column) -> Column:
    """Elements of ``items`` at the positions whose bit is set in the long ``mask``."""
    m = _col(mask)
    return F.filter(_col(items), lambda x, i: F.getbit(m, i) == 1)


def proper_subset_masks(size: str | Column) -> Column:
    """Masks 1 .. 2^k - 2 of a k-element array (k >= 2): every non-empty proper subset."""
    k = _col(size)
    return F.sequence(F.lit(1).cast("long"), F.pow(F.lit(2), k).cast("long") - 2)
