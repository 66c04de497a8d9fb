"""Near-duplicate documents by MinHash with banding, confirmed on full shingle sets.

Documents with the same set of shingles form a class, and one of them stands for it.  For
each of many universal hash functions a document keeps its smallest shingle hash.  Documents
that share a whole band of these minima are candidates.  Candidates with like signatures are
compared on their full sets.  In a band's bucket documents are first compared with one hub
only, so a group of copies needs few comparisons.  Buckets that still hold documents which no
chain of links joins are then compared whole, in blocks: a task gets two blocks of documents,
counts the shingles that each pair shares and returns one link at most for each document.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.arrays import Hasher, mix, owners, slices, split_words, text_bytes
from basketry.operators.components import connected_components
from basketry.operators.steps import cut

SHINGLE = 5
#: Two sets of similarity 0.85 share one of 24 bands of 5 minima but for a probability of 1e-6.
BANDS, ROWS = 24, 5
#: Signatures of sets at the threshold agree in fewer minima than this margin allows but for a probability of 1e-8.
MARGIN = 0.2
#: Times that buckets are compared with a hub before the remaining ones are compared whole.
HUB_ROUNDS = 2
#: Documents in a block, about, and shingles that are counted at once.
BLOCK, WIDTH = 256, 8192
_WORDS, _SHINGLES = Hasher(11), Hasher(12)
_RNG = np.random.default_rng(13)
_FACTORS = _RNG.integers(0, 2**63, BANDS * ROWS, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _RNG.integers(0, 2**64, BANDS * ROWS, np.uint64)
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def _shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of every text and the text that each belongs to, in order."""
    words = split_words(*text_bytes(column), _WORDS, lower=True)
    counts = np.diff(words.first)
    room = np.repeat(words.first[1:], counts) - np.arange(words.first[-1])
    starts = np.flatnonzero(room >= SHINGLE)
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE))
    starts, ends = np.concatenate([starts, words.first[short]]), np.concatenate([starts + SHINGLE, words.first[short + 1]])
    hashes, owner = _SHINGLES.spans(words.hashes, starts, ends), owners(words.first[1:], starts) + 1
    _, once = np.unique(mix(hashes + owner.astype(np.uint64) * _GOLD), return_index=True)
    once = once[np.argsort(owner[once], kind="stable")]
    return hashes[once], owner[once]


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j in slices(batch.column(1)):
            hashes, owner = _shingles(batch.column(1).slice(i, j - i))
            counts = np.bincount(owner, minlength=j - i)
            some = np.flatnonzero(counts)
            minima = np.zeros((BANDS * ROWS, j - i), np.uint32)
            digest = np.zeros((2, j - i), np.uint64)
            if len(some):
                at = np.searchsorted(owner, some)
                for k in range(BANDS * ROWS):
                    minima[k, some] = np.minimum.reduceat(((hashes * _FACTORS[k] + _SHIFTS[k]) >> np.uint64(32)).astype(np.uint32), at)
                for k in range(2):  # sums don't depend on order
                    digest[k, some] = np.add.reduceat(mix(hashes ^ _SHIFTS[k]), at)
            signature = np.ascontiguousarray(minima.T)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(i, j - i),
                    pa.array(counts, pa.int64()),
                    pa.array(digest[0].view(np.int64)),
                    pa.array(digest[1].view(np.int64)),
                    pa.array([row.tobytes() for row in signature], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )


@F.arrow_udf(T.ArrayType(T.LongType()))
def _bands(signatures: pa.Array) -> pa.Array:
    minima = np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(-1, BANDS, ROWS).astype(np.uint64)
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), minima.shape[:2])
    for row in range(ROWS):
        keys = mix(keys * _GOLD + minima[:, :, row])
    offsets = pa.array(np.arange(len(minima) + 1, dtype=np.int32) * BANDS)
    return pa.ListArray.from_arrays(offsets, pa.array(keys.ravel().view(np.int64)))


@F.arrow_udf(T.DoubleType())
def _agreement(left: pa.Array, right: pa.Array) -> pa.Array:
    a, b = (np.frombuffer(b"".join(x.to_pylist()), np.uint32).reshape(len(x), -1) for x in (left, right))
    return pa.array((a == b).mean(1) if len(a) else np.zeros(0))


@functools.cache
def _similar(percent: int):
    """A column function: whether two texts share at least ``percent`` per cent of their shingles."""

    @F.arrow_udf(T.BooleanType())
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for i, j in slices(left):
            (a, of_a), (b, of_b) = (_shingles(x.slice(i, j - i)) for x in (left, right))
            sizes = np.bincount(of_a, minlength=j - i) + np.bincount(of_b, minlength=j - i)
            owner = np.concatenate([of_a, of_b])
            _, once = np.unique(mix(np.concatenate([a, b]) + owner.astype(np.uint64) * _GOLD), return_index=True)
            union = np.bincount(owner[once], minlength=j - i)
            out.append(100 * (sizes - union) >= percent * union)
        return pa.array(np.concatenate(out) if out else np.zeros(0, bool))

    return similar


def _block_links(percent: int):
    """A function that links the similar documents of a group: each to the first one that a chain of links reaches."""

    def links(table: pa.Table) -> pa.Table:
        n, ids = len(table), table["id"].combine_chunks()
        hashes, owner = _shingles(table["text"].combine_chunks())
        sizes = np.bincount(owner, minlength=n)
        _, codes, counts = np.unique(hashes, return_inverse=True, return_counts=True)
        codes = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[codes]  # a shingle of one document is never shared
        order = np.argsort(codes, kind="stable")
        codes, owner = codes[order], owner[order]
        common = np.zeros((n, n), np.float32)
        for start in range(0, int(codes[-1]) + 1 if len(codes) else 0, WIDTH):
            part = slice(*np.searchsorted(codes, [start, start + WIDTH]))
            held = np.zeros((n, WIDTH), np.float32)
            held[owner[part], codes[part] - start] = 1
            common += held @ held.T
        common = common.astype(np.int64)
        linked = (100 * common >= percent * (sizes[:, None] + sizes - common)) | np.eye(n, dtype=bool)
        first, last = np.arange(n), None
        while not np.array_equal(first, last):
            first, last = np.where(linked, first, n).min(1), first
        moved = np.flatnonzero(first != np.arange(n))
        return pa.table([ids.take(pa.array(moved)), ids.take(pa.array(first[moved]))], ["a", "b"])

    return links


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` of their 5-word shingles.

    Words are compared with A-Z in lower case; a text of fewer words is one shingle.  Returns
    ``doc_id``, ``n_shingles``, ``component_id`` (the smallest id reachable) and ``kept`` (it is that
    one).  Null texts and texts without words have no shingles and stand alone.  Rows with the same
    id and text give equal rows; other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    kinds = f"doc_id {key}, n_shingles bigint, set_a bigint, set_b bigint, signature binary"
    signed = cut(lambda: docs.select("doc_id", "text").mapInArrow(_signatures, kinds))
    same = ["n_shingles", "set_a", "set_b"]
    classes = signed.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("id"), F.min("signature").alias("signature"))
    banded = classes.select("id", F.explode(_bands("signature")).alias("band"))
    shared = banded.groupBy("band").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last").select(F.col("band").alias("of_band"))
    buckets = cut(lambda: banded.join(shared, F.col("band") == F.col("of_band"), "left_semi"))

    # Only documents that share a band take part from here on.
    involved = buckets.select("id").distinct()
    sides = cut(
        lambda: involved.join(classes.select("id", "signature"), "id")
        .join(docs.select(F.col("doc_id").alias("id"), "text").where("text is not null"), "id")
        .dropDuplicates(["id"])
    )
    side = lambda x: sides.select(F.col("id").alias(x), F.col("signature").alias(f"signature_{x}"), F.col("text").alias(f"text_{x}"))

    def confirmed(pairs: DataFrame) -> DataFrame:
        like = pairs.join(side("a").drop("text_a"), "a").join(side("b").drop("text_b"), "b")
        like = like.where(_agreement("signature_a", "signature_b") >= percent / 100 - MARGIN).select("a", "b")
        texts = like.join(side("a").drop("signature_a"), "a").join(side("b").drop("signature_b"), "b")
        return cut(lambda: texts.where(_similar(percent)("text_a", "text_b")).select("a", "b"))

    grouped = buckets.withColumn("component", F.col("id"))
    links = None
    for turn in range(HUB_ROUNDS + 1):
        # Buckets whose documents are in one component already have nothing more to tell.
        open_bands = grouped.groupBy("band").agg(
            F.count("*").alias("size"), F.min("component").alias("least"), F.max("component").alias("most"), F.min(F.struct(F.xxhash64("id", F.lit(turn)), "id", "component")).alias("hub")
        ).where("least < most").select(F.col("band").alias("of_band"), F.ceil(F.col("size") / BLOCK).alias("blocks"), F.col("hub.id").alias("hub"), F.col("hub.component").alias("hub_component"))
        rest = grouped.join(open_bands, F.col("band") == F.col("of_band"))
        if turn < HUB_ROUNDS:
            pairs = rest.where("component != hub_component").select(F.least("id", "hub").alias("a"), F.greatest("id", "hub").alias("b"))
            found = confirmed(pairs.distinct())
        else:
            # Every two blocks of a bucket meet in one group, so each document is sent once for each block.
            own = F.pmod(F.xxhash64("id"), "blocks")
            dealt = rest.select("band", "id", own.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
            dealt = dealt.select("id", "band", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"))
            texts = dealt.join(sides.select("id", "text"), "id")
            found = cut(lambda: texts.groupBy("band", "left", "right").applyInArrow(_block_links(percent), f"a {key}, b {key}"))
        links = found if links is None else links.union(found)
        components = connected_components(links)
        grouped = buckets.join(components, F.col("id") == F.col("node"), "left").select("band", "id", F.coalesce("component", "id").alias("component"))
    classes = classes.select(*same, "id").join(components, F.col("id") == F.col("node"), "left")
    named = classes.select(*(F.col(c).alias(f"of_{c}") for c in same), F.coalesce("component", "id").alias("component"))
    match = functools.reduce(lambda x, y: x & y, [F.col(c) == F.col(f"of_{c}") for c in same])
    component = F.coalesce("component", "doc_id")
    return signed.join(named, match, "left").select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))
