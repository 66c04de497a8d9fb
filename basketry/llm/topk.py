"""Exact top-k search by integer inner product, pruned by score bounds (MaxScore).

Vectors are packed in blocks, and every block of queries meets every block of candidates.
In a block each dimension is a term of the query, and the extreme values of the dimension
bound what it can add to a score.  The terms with the widest bounds are essential: they are
scored for every candidate.  The others are looked up only for candidates that could still
enter the top k.  The best k of each block are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Terms scored in one step.
STEP = 16
#: Groups of query blocks; each takes a copy of the candidates.
LANES = 4
_PACK = "ids array<bigint>, size int, numbers array<bigint>"


def usable(vector: Column) -> Column:
    """True for vectors without null, infinite or undefined components."""
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce(~F.exists(vector, odd), F.lit(False))


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each batch as one row for each vector length: ids, length and all numbers."""
    for batch in batches:
        if not len(batch):
            continue
        lists, ids = batch.column(1), batch.column(0).to_numpy()
        offsets, values = lists.offsets.to_numpy(), lists.values.to_numpy()
        sizes = np.diff(offsets)
        rows = [(np.flatnonzero(sizes == n), n) for n in np.unique(sizes)]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array([ids[at] for at, _ in rows], pa.list_(pa.int64())),
                pa.array([n for _, n in rows], pa.int32()),
                pa.array([values[(offsets[at][:, None] + np.arange(n)).ravel()] for at, n in rows], pa.list_(pa.int64())),
            ],
            ["ids", "size", "numbers"],
        )


def _best(queries: np.ndarray, own: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query its number, and ids and scores of its best k of one block."""
    most = np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(vectors.shape[1], 1)
    kind = float if most < 2**53 else object  # exact either way
    queries, vectors = queries.astype(kind), vectors.astype(kind)
    low, high = vectors.min(0, initial=None) if len(vectors) else 0, vectors.max(0, initial=None) if len(vectors) else 0
    order = np.argsort(-((high - low) * np.abs(queries).max(0)).astype(float), kind="stable")
    queries, vectors, low, high = queries[:, order], vectors[:, order], low[order], high[order]
    bounds = np.maximum(queries * low, queries * high)
    rest = np.concatenate([np.cumsum(bounds[:, ::-1], 1)[:, ::-1], np.zeros((len(queries), 1), kind)], 1)
    essential = vectors[:, :STEP] @ queries[:, :STEP].T
    for q, query in enumerate(queries):
        left = np.flatnonzero(ids != own[q])
        score = essential[left, q]
        if len(left) > k:
            first = left[np.argpartition(-score.astype(float), k)[:k]]
            least = (vectors[first] @ query).min()
            for at in range(STEP, vectors.shape[1], STEP):
                stay = score + rest[q, at] >= least
                left = left[stay]
                score = score[stay] + vectors[left, at : at + STEP] @ query[at : at + STEP]
        else:
            score = vectors[left] @ query
        top = np.lexsort((ids[left], -score))[:k]
        yield q, ids[left[top]], score[top]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256) -> DataFrame:
    """The ``k`` rows with the greatest inner product for every row of ``vectors`` that ``is_query`` picks.

    Components x count as floor(scale * x).  Returns ``query_id``, ``rank``, ``vec_id`` and
    ``score``; ties go to the smaller id and a row never finds its own id.  Vectors that are null
    or hold null or non-finite components take no part; vectors of different length don't
    meet.  Repeated rows with other ids each count; other columns are ignored.
    """
    numbers = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(usable(F.col("embedding")))
    packed = rows.select("vec_id", numbers.alias("numbers")).mapInArrow(_pack, _PACK)
    queries = (
        rows.where(is_query)
        .select("vec_id", numbers.alias("numbers"))
        .mapInArrow(_pack, _PACK)
        .select(F.col("ids").alias("query_ids"), "size", F.col("numbers").alias("query_numbers"), F.pmod(F.hash("ids"), F.lit(LANES)).alias("lane"))
    )
    lanes = packed.withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(LANES - 1))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                own, asked, ids, values = (batch.column(c)[i].values.to_numpy() for c in range(4))
                found = list(_best(asked.reshape(len(own), -1), own, values.reshape(len(ids), -1), ids, k))
                count = [len(x[1]) for x in found]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(own[[x[0] for x in found]], count)),
                        pa.array(np.concatenate([x[1] for x in found])),
                        pa.array(np.concatenate([x[2] for x in found]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    best = (
        lanes.join(queries, ["lane", "size"])
        .select("query_ids", "query_numbers", "ids", "numbers")
        .mapInArrow(search, "query_id bigint, vec_id bigint, score bigint")
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
