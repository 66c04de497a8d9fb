"""Removal of long word sequences that an earlier text already holds.

Hashing every window of 20 words would move the whole corpus many times over.  Instead,
shorter anchors are hashed at the positions of a difference cover: for any two positions
some shift of both lies in the cover, so two equal windows always share an anchor at the
same place inside them.  Only windows around anchors that occur twice are extended to their
full length, and of equal windows the first one stays.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import Hasher, Words, owners, ranges, slices, split_words, text_array, text_bytes, windows
from basketry.operators.steps import cut

#: Difference covers by period: every difference modulo the period is that of two members.
COVERS = {7: (1, 2, 4), 13: (0, 1, 3, 9), 31: (1, 5, 11, 24, 25, 27)}
_WORDS, _ANCHORS, _FIRST, _SECOND = Hasher(21), Hasher(22), Hasher(23), Hasher(24)


def _period(window: int) -> int:
    """The sparsest cover that leaves anchors of at least a third of the window."""
    return max((p for p in COVERS if 3 * (window - p + 1) >= window), default=0)


def _anchors(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Word positions and hashes of the anchors of all texts."""
    period = _period(window)
    starts, hashes = windows(words.hashes, words.first, window - period + 1 if period else window, _ANCHORS)
    if period:
        inside = starts - words.first[owners(words.first, starts)]
        at = np.isin(np.arange(period), COVERS[period])[inside % period]
        starts, hashes = starts[at], hashes[at]
    return starts, hashes


def _candidates(words: Words, known: np.ndarray, known_first: np.ndarray, window: int) -> np.ndarray:
    """Starts of the windows that hold an anchor listed for their text."""
    starts, hashes = _anchors(words, window)
    salt = np.uint64(0x9E3779B97F4A7C15)
    listed = known + owners(known_first, np.arange(len(known))).astype(np.uint64) * salt
    found = starts[np.isin(hashes + owners(words.first, starts).astype(np.uint64) * salt, listed)]
    # An anchor may stand anywhere in a window, so it marks the window starts before it.
    marks = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(marks, found + 1, -1)
    np.add.at(marks, np.maximum(found - max(_period(window) - 1, 0), 0), 1)
    possible = np.cumsum(marks)[:-1] > 0
    room = np.repeat(words.first[1:], np.diff(words.first)) - np.arange(len(words.hashes))
    return np.flatnonzero(possible & (room >= window))


def list_values(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Values and offsets of a list column; null counts as empty."""
    sizes = np.array([0 if x is None else x for x in column.value_lengths().to_pylist()], np.int64)
    return column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(sizes)])


def shared_anchors(found: DataFrame) -> DataFrame:
    """For each document of ``found`` (anchor, doc_id) its anchors that have another row: ``of_doc``, ``anchors``."""
    twice = found.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    return found.join(twice, "anchor", "left_semi").groupBy(F.col("doc_id").alias("of_doc")).agg(F.collect_set("anchor").alias("anchors"))


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word of a ``window``-word sequence that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; sequences are
    judged on the input.  Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text``, the words
    that stay with one space between them.  Null and empty texts have no words.  Rows with the
    same id count as one document; other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", "text")

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                words = split_words(*text_bytes(batch.column(1).slice(i, j - i)), _WORDS)
                starts, hashes = _anchors(words, window)
                ids = batch.column(0).slice(i, j - i).take(pa.array(owners(words.first, starts)))
                yield pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids], ["anchor", "doc_id"])

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                part = batch.slice(i, j - i)
                words = split_words(*text_bytes(part.column(1)), _WORDS)
                known, first = list_values(part.column(2))
                starts = _candidates(words, known.view(np.uint64), first, window)
                owner = owners(words.first, starts)
                digests = [pa.array(h.spans(words.hashes, starts, starts + window).view(np.int64)) for h in (_FIRST, _SECOND)]
                at = pa.array(starts - words.first[owner], pa.int32())
                yield pa.RecordBatch.from_arrays([*digests, part.column(0).take(pa.array(owner)), at], ["a", "b", "doc_id", "start"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                part = batch.slice(i, j - i)
                data, offsets = text_bytes(part.column(1))
                words = split_words(data, offsets, _WORDS)
                known, first = list_values(part.column(2))
                starts = _candidates(words, known.view(np.uint64), first, window)
                keep, keep_first = list_values(part.column(3))
                repeated = np.setdiff1d(starts, keep + words.first[owners(keep_first, np.arange(len(keep)))])
                marks = np.bincount(repeated, minlength=len(words.hashes) + 1) - np.bincount(repeated + window, minlength=len(words.hashes) + 1)
                removed = np.cumsum(marks)[:-1] > 0
                kept = np.concatenate([[0], np.cumsum(~removed)])[words.first]
                # Each kept word is copied with the byte after it, which becomes the space.
                sizes = (words.ends - words.starts)[~removed] + 1
                text = np.append(data, np.uint8(32))[ranges(words.starts[~removed], sizes)]
                ends = np.concatenate([[0], np.cumsum(sizes)])
                text[ends[1:] - 1] = 32
                last = ends[kept[1:]][np.diff(kept) > 0] - 1
                text = np.delete(text, last)
                lengths = np.diff(ends[kept]) - (np.diff(kept) > 0)
                counts = np.diff(words.first)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(counts), pa.array(counts - np.diff(kept)), text_array(text, np.concatenate([[0], np.cumsum(lengths)]))],
                    ["doc_id", "n_words", "n_removed", "text"],
                )

    found = texts.mapInArrow(anchors, f"anchor bigint, doc_id {key}")
    shared = cut(lambda: shared_anchors(found))
    marked = texts.join(shared.hint("shuffle_hash"), F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "anchors")
    # No filter here: both uses of the marked texts then share one shuffle.
    first = (
        marked.mapInArrow(extend, f"a bigint, b bigint, doc_id {key}, start int")
        .groupBy("a", "b")
        .agg(F.min(F.struct("doc_id", "start")).alias("first"))
        .groupBy(F.col("first.doc_id").alias("of_doc"))
        .agg(F.collect_list("first.start").alias("starts"))
    )
    return (
        marked.join(first.hint("shuffle_hash"), F.col("doc_id") == F.col("of_doc"), "left")
        .select("doc_id", "text", "anchors", "starts")
        .mapInArrow(remove, f"doc_id {key}, n_words bigint, n_removed bigint, text string")
    )


def repeat_digests(docs: DataFrame) -> DataFrame:
    """Per document the words found and removed, and a digest of those kept."""
    return remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
