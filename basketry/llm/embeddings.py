"""Near-duplicate embeddings by Euclidean p-stable hashing with exact cosine checks.

Vectors of length one are projected on random normal directions, and the projections are
shifted and cut into cells.  Near vectors tend to share all cells of a table, so only
vectors that do so in one of several tables are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.arrays import mix
from basketry.llm.topk import usable
from basketry.operators.components import connected_components
from basketry.operators.steps import cut

#: At cosine 0.93 two vectors share a cell of this width with probability 0.8, so all of a table's with 0.17; 32 tables miss 0.3% of such pairs and far fewer of nearer ones.
TABLES, PROJECTIONS, WIDTH = 32, 8, 1.5


def _matrix(lists: pa.Array, size: int) -> np.ndarray:
    return lists.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, size)


def _buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(batch.column(2).offsets.to_numpy())
        for size in np.unique(sizes):
            rng = np.random.default_rng(int(size))
            directions = rng.standard_normal((size, TABLES * PROJECTIONS))
            shift = rng.random(TABLES * PROJECTIONS) * WIDTH
            part = batch.filter(pa.array(sizes == size))
            vectors = _matrix(part.column(2), size)
            vectors /= np.abs(vectors).max(1, keepdims=True)
            vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
            cells = np.floor((vectors @ directions + shift) / WIDTH).astype(np.int64).view(np.uint64).reshape(-1, TABLES, PROJECTIONS)
            keys = np.broadcast_to(np.arange(TABLES, dtype=np.uint64), cells.shape[:2])
            for j in range(PROJECTIONS):
                keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + cells[:, :, j])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(part.column(0).to_numpy(), TABLES)), part.column(1).take(pa.array(np.repeat(np.arange(len(part)), TABLES))), pa.array(keys.ravel().view(np.int64))],
                ["id", "label", "bucket"],
            )


@F.arrow_udf(T.DoubleType())
def _cosine(left: pa.Array, right: pa.Array) -> pa.Array:
    sizes = np.diff(left.offsets.to_numpy())
    out = np.full(len(left), -2.0)
    same = sizes == np.diff(right.offsets.to_numpy())
    for size in np.unique(sizes[same]):
        at = same & (sizes == size)
        a, b = (_matrix(x.filter(pa.array(at)), size) for x in (left, right))
        a, b = (x / np.abs(x).max(1, keepdims=True) for x in (a, b))
        out[at] = (a * b).sum(1) / np.sqrt((a * a).sum(1) * (b * b).sum(1))
    return pa.array(out)


def link_embeddings(vectors: DataFrame, cosine: float = 0.93) -> DataFrame:
    """Link vectors of one label whose cosine is at least ``cosine``.

    Returns for each row of ``vectors`` its ``vec_id``, ``n_links`` (other vectors linked to it),
    ``component_id`` (the smallest id reachable) and ``kept`` (it is that one).  Equal vectors
    are compared as one and counted as many.  Vectors that are null or all zero, hold null or
    non-finite components or have no label link with nothing, nor do vectors of different
    length.  Other columns are ignored.
    """
    good = F.col("label").isNotNull() & usable(F.col("embedding")) & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
    classes = vectors.where(good).groupBy("label", "embedding").agg(F.min("vec_id").alias("id"), F.count("*").alias("n"))
    kind = vectors.schema["label"].dataType.simpleString()
    buckets = classes.select("id", "label", "embedding").mapInArrow(_buckets, f"id bigint, label {kind}, bucket bigint")
    other = buckets.select(F.col("id").alias("b"), "label", "bucket")
    pairs = buckets.withColumnRenamed("id", "a").join(other, ["label", "bucket"]).where("a < b").select("a", "b").distinct()
    side = lambda name: classes.select(F.col("id").alias(name), F.col("embedding").alias(f"vector_{name}"), F.col("n").alias(f"n_{name}"))
    near = pairs.join(side("a"), "a").join(side("b"), "b").where(_cosine("vector_a", "vector_b") >= cosine)
    links = cut(lambda: near.select("a", "b", "n_a", "n_b"))
    ends = links.select(F.col("a").alias("node"), F.col("n_b").alias("n")).union(links.select("b", "n_a"))
    degree = ends.groupBy("node").agg(F.sum("n").alias("linked"))
    found = connected_components(links.select("a", "b")).join(degree, "node")
    members = vectors.where(good).select("vec_id", "label", "embedding").join(classes, ["label", "embedding"]).select(F.col("vec_id").alias("member"), "id", "n")
    members = members.join(found, F.col("id") == F.col("node"), "left").select(
        "member", (F.coalesce("linked", F.lit(0)) + F.col("n") - 1).alias("linked"), F.coalesce("component", "id").alias("component")
    )
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(members, F.col("vec_id") == F.col("member"), "left").select(
        "vec_id", F.coalesce("linked", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
