"""Places in one global order, and what comes next, without bringing a whole group into one task.

A window over one very common key would sort all its rows in a single task.  Here rows are
range-partitioned by the full order, so such a key spreads over many partitions, and the last row of
a partition meets its successor in another one.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructField, StructType

from basketry.operators.steps import cut
from basketry.session import default_parallelism

#: Spark numbers rows within a partition in the lower bits of ``monotonically_increasing_id``.
ROW_BITS = 33


def numbered(rows: DataFrame, order: Sequence[str], name: str = "position") -> DataFrame:
    """Rows with their place, from 0, in the order of columns that together are unique."""
    parts = default_parallelism(rows.sparkSession)
    ordered = rows.repartitionByRange(parts, *order).sortWithinPartitions(*order)
    placed = cut(lambda: ordered.withColumn("_id", F.monotonically_increasing_id()))
    placed = placed.withColumn("_part", F.shiftright("_id", ROW_BITS))
    before = F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")
    firsts = placed.groupBy("_part").agg(F.count("*").alias("_n")).select("_part", before.alias("_first"))
    place = F.col("_first") + F.col("_id") - F.shiftleft("_part", ROW_BITS)  # one row of firsts for each partition
    return placed.join(F.broadcast(firsts), "_part").withColumn(name, place).drop("_part", "_first", "_id")


def _pair_up(group: str, taken: Sequence[str]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give each row of a sorted partition what it takes from the next one, and mark the first and the last row."""

    def rows(now: pa.Table, after: pa.Table, first: bool, last: bool) -> Iterator[pa.RecordBatch]:
        other = pc.not_equal(now[group], after[group]).combine_chunks()
        values = [after[c].combine_chunks() for c in taken]
        following = pa.StructArray.from_arrays(values, fields=[after.schema.field(c) for c in taken], mask=other)
        place = np.arange(now.num_rows)
        marked = now.append_column("next", following).append_column("_first", pa.array((place == 0) & first))
        yield from marked.append_column("_last", pa.array((place == now.num_rows - 1) & last)).to_batches()

    def pair_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, first = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            if held is not None:
                table = pa.concat_tables([held, table])
            if table.num_rows > 1:
                yield from rows(table.slice(0, table.num_rows - 1), table.slice(1), first, False)
                first = False
            held = table.slice(table.num_rows - 1)
        if held is not None:
            yield from rows(held, held, first, True)

    return pair_up


def with_next(rows: DataFrame, group: str, order: Sequence[str], taken: Sequence[str]) -> DataFrame:
    """Add ``next``: the columns ``taken`` of the row that follows in the same group, null after its last row.

    ``group`` and ``order`` together are unique, and ``group`` is never null.  Rows are shuffled once;
    only the last row of each sorted partition finds its successor in another one.
    """
    columns = rows.columns
    following = StructType([rows.schema[c] for c in taken])
    schema = StructType([*rows.schema, StructField("next", following), StructField("_first", BooleanType()), StructField("_last", BooleanType())])
    rows = cut(lambda: rows)  # sorting into ranges reads them twice
    ordered = rows.repartitionByRange(default_parallelism(rows.sparkSession), group, *order).sortWithinPartitions(group, *order)
    placed = cut(lambda: ordered.mapInArrow(_pair_up(group, taken), schema).withColumn("_part", F.spark_partition_id()))
    firsts = placed.where("_first").select(
        F.lag("_part").over(Window.orderBy("_part")).alias("_part"), F.col(group).alias("_group"), F.struct(*taken).alias("_after")
    )
    across = F.when(F.col(group) == F.col("_group"), F.col("_after"))
    joined = placed.join(F.broadcast(firsts), "_part", "left")
    return joined.select(*columns, F.when(F.col("_last"), across).otherwise(F.col("next")).alias("next"))
