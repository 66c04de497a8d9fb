"""Removal of byte strings that a document with a smaller id already holds, by merging sorted suffixes.

Every 50-byte string has an anchor, the 16 bytes in it with the smallest hash, and
neighbouring strings mostly share it; together they are one suffix, cut after the last of them.
Only suffixes whose anchor stands in two documents are sorted.  Each task sorts its own,
writes them front-coded (the length of the prefix shared with the one before, then the rest) and
deals the runs out by anchor range.  A loser tree merges the runs of a range.  It knows how much
each head shares with the last winner, so it never compares a known prefix again.
Where different suffixes have one anchor, their 50-byte strings are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import Hasher, mix, owners, ranges, slices, text_bytes
from basketry.llm.repeats import list_values, shared_anchors
from basketry.operators.steps import cut
from basketry.session import default_parallelism

LENGTH, GRAM = 50, 16
#: Strings of one suffix; the kept ones are bits of a long.
MOST = 60
#: Anchor ranges for each shuffle partition; a task holds one at a time.
RANGES = 32
_GRAMS, _SUFFIXES = Hasher(31), Hasher(32)
_GOLD = np.uint64(0x9E3779B97F4A7C15)


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest value of each ``width`` neighbours."""
    n = len(values) - width + 1
    if n <= 0:
        return values[:0]
    blocks = np.full((-(-len(values) // width), width), np.uint64(2**64 - 1))
    blocks.ravel()[: len(values)] = values
    ahead = np.minimum.accumulate(blocks, 1).ravel()
    behind = np.minimum.accumulate(blocks[:, ::-1], 1)[:, ::-1].ravel()
    return np.minimum(behind[:n], ahead[width - 1 : width - 1 + n])


def _suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, start, number of strings and text of every suffix, in order."""
    anchors = _least(_GRAMS.rolling(_GRAMS.values[data], GRAM), LENGTH - GRAM + 1)
    if not len(anchors):
        return anchors, *[np.zeros(0, np.int64)] * 3
    sizes = np.maximum(np.diff(offsets) - LENGTH + 1, 0)
    starts = ranges(offsets[:-1], sizes)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    anchors = anchors[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(new)
    count = np.diff(np.append(begin, len(starts)))
    parts = -(-count // MOST)  # long runs of one anchor, as in repetitive text, are cut
    shift = MOST * ranges(np.zeros(len(parts), np.int64), parts)
    begin, count = np.repeat(begin, parts) + shift, np.minimum(np.repeat(count, parts) - shift, MOST)
    return anchors[begin], starts[begin], count, owner[begin]


def _shared(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, tuple[np.ndarray, ...]]:
    """Text bytes, offsets and the suffixes whose anchors are listed for their text."""
    data, offsets = text_bytes(part.column(1))
    anchor, start, count, owner = _suffixes(data, offsets)
    known, first = list_values(part.column(2))
    listed = known.view(np.uint64) + owners(first, np.arange(len(known))).astype(np.uint64) * _GOLD
    at = np.isin(anchor + owner.astype(np.uint64) * _GOLD, listed)
    return data, offsets, (anchor[at], start[at], count[at], owner[at])


def _front_code(keys: list[bytes]) -> tuple[bytes, bytes, bytes]:
    """Shared prefix lengths, rest lengths and rests of sorted keys."""
    sizes = np.array([len(k) for k in keys])
    table = np.zeros((len(keys), sizes.max() + 1), np.uint8)
    table[np.repeat(np.arange(len(keys)), sizes), ranges(np.zeros(len(keys), np.int64), sizes)] = np.frombuffer(b"".join(keys), np.uint8)
    table[np.arange(len(keys)), sizes] = 1
    shared = np.zeros(len(keys), np.int64)
    shared[1:] = np.minimum((table[1:] != table[:-1]).argmax(1), np.minimum(sizes[1:], sizes[:-1]))
    same = (table[1:] == table[:-1]).all(1)
    shared[1:][same] = sizes[1:][same]
    return shared.astype(np.uint8).tobytes(), (sizes - shared).astype(np.uint8).tobytes(), b"".join(k[s:] for k, s in zip(keys, shared.tolist()))


def _read_run(shared: bytes, sizes: bytes, rests: bytes, docs: list) -> Iterator[tuple[bytes, int, object]]:
    """Key, length shared with the key before, and document."""
    key, at = b"", 0
    for s, n, doc in zip(shared, sizes, docs):
        key = key[:s] + rests[at : at + n]
        at += n
        yield key, s, doc


def _common(a: bytes, b: bytes, known: int) -> int:
    """Length of the common prefix of two keys that is at least ``known``."""
    most = min(len(a), len(b))
    x = int.from_bytes(a[known:most]) ^ int.from_bytes(b[known:most])
    return most - (x.bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[bytes, int, object]]]) -> Iterator[tuple[bytes, int, object]]:
    """Merge sorted runs; each key comes with the length of the prefix shared with the key before."""
    n = len(runs)
    heads: list = [next(r, None) for r in runs]
    known = [0] * n  # what each head shares with the key that last beat it
    losers = [-1] * n

    def play(i: int) -> int:
        """Let run ``i`` play up to the root; the losers stay on the way."""
        node = (i + n) // 2
        while node:
            other = losers[node]
            if other < 0:  # the first to come waits for its match
                losers[node] = i
                return -1
            mine, theirs = heads[i], heads[other]
            if mine is None or theirs is not None and known[other] > known[i]:
                losers[node], i = i, other
            elif theirs is not None and known[other] == known[i]:
                k = _common(mine[0], theirs[0], known[i])
                if theirs[0][k:] < mine[0][k:]:
                    losers[node], i = i, other
                known[losers[node]] = k
            node //= 2
        return i

    winner = -1
    for i in range(n):
        winner = play(i)
    while n and heads[winner] is not None:
        key, _, doc = heads[winner]
        yield key, known[winner], doc
        heads[winner] = next(runs[winner], None)
        known[winner] = heads[winner][1] if heads[winner] else 0
        winner = play(winner)


def _first_owners(merged: Iterator[tuple[bytes, int, object]]) -> Iterator[tuple[object, bytes, int]]:
    """Of each different suffix its first document and the strings that no earlier document holds, as bits."""

    def close(group: list[list]) -> Iterator[tuple[object, bytes, int]]:
        best: dict[bytes, object] = {}
        if len(group) > 1:
            for text, doc in group:
                for i in range(len(text) - LENGTH + 1):
                    string = text[i : i + LENGTH]
                    if string not in best or doc < best[string]:
                        best[string] = doc
        for text, doc in group:
            bits = range(len(text) - LENGTH + 1)
            yield doc, text, sum(1 << i for i in bits if not best or best[text[i : i + LENGTH]] == doc)

    group: list[list] = []
    last = -1
    for key, shared, doc in merged:
        if group and shared == len(key) == last:
            group[-1][1] = min(group[-1][1], doc)
            continue
        if shared < 8:
            yield from close(group)
            group = []
        group.append([key[8:], doc])
        last = len(key)
    yield from close(group)


def remove_copied_bytes(docs: DataFrame) -> DataFrame:
    """Remove each byte of a 50-byte string that also starts in a document with a smaller id.

    Texts count as UTF-8 bytes and strings are judged on the input.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (longest runs of removed bytes) and ``kept``, the other bytes, which
    need not be valid UTF-8.  Null and empty texts have no bytes.  Rows with the same id count as
    one document; other columns are ignored.
    """
    spark, key = docs.sparkSession, docs.schema["doc_id"].dataType.simpleString()
    texts, n_ranges = docs.select("doc_id", "text"), RANGES * default_parallelism(spark)

    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                anchor, _, _, owner = _suffixes(*text_bytes(batch.column(1).slice(i, j - i)))
                _, once = np.unique(mix(anchor + owner.astype(np.uint64) * _GOLD), return_index=True)
                once.sort()
                ids = batch.column(0).slice(i, j - i).take(pa.array(owner[once]))
                yield pa.RecordBatch.from_arrays([pa.array(anchor[once].view(np.int64)), ids], ["anchor", "doc_id"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                part = batch.slice(i, j - i)
                data, _, (anchor, start, count, owner) = _shared(part)
                raw, ids, first = data.tobytes(), part.column(0).to_pylist(), {}
                for a, s, c, o in zip(anchor.tolist(), start.tolist(), count.tolist(), owner.tolist()):
                    suffix = a.to_bytes(8) + raw[s : s + c + LENGTH - 1]
                    if suffix not in first or ids[o] < first[suffix]:
                        first[suffix] = ids[o]
                runs: dict[int, list[bytes]] = {}
                for suffix in sorted(first):
                    runs.setdefault(int.from_bytes(suffix[:8]) * n_ranges >> 64, []).append(suffix)
                if runs:
                    coded = [_front_code(keys) for keys in runs.values()]
                    owned = [[first[k] for k in keys] for keys in runs.values()]
                    columns = [pa.array(list(runs), pa.int32()), *(pa.array(x, pa.binary()) for x in zip(*coded))]
                    yield pa.RecordBatch.from_arrays([*columns, pa.array(owned, pa.list_(part.column(0).type))], ["part", "shared", "sizes", "rests", "docs"])

    def merge(table: pa.Table) -> pa.Table:
        runs = [_read_run(*(table.column(c)[i].as_py() for c in ("shared", "sizes", "rests", "docs"))) for i in range(len(table))]
        owner, text, kept = zip(*_first_owners(merge_runs(runs)))
        ends = np.cumsum([len(t) for t in text])
        digests = _SUFFIXES.spans(_SUFFIXES.values[np.frombuffer(b"".join(text), np.uint8)], np.append(0, ends[:-1]), ends)
        return pa.table({"doc_id": pa.array(owner, table.column("docs").type.value_type), "suffix": digests.view(np.int64), "kept": pa.array(kept, pa.int64())})

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j in slices(batch.column(1)):
                part = batch.slice(i, j - i)
                data, offsets, (_, start, count, owner) = _shared(part)
                (mine, first), (bits, _) = list_values(part.column(3)), list_values(part.column(4))
                mine = mine.view(np.uint64) + owners(first, np.arange(len(mine))).astype(np.uint64) * _GOLD
                order = np.argsort(mine)
                digests = _SUFFIXES.spans(_SUFFIXES.values[data], start, start + count + LENGTH - 1) + owner.astype(np.uint64) * _GOLD
                at = np.searchsorted(mine[order], digests)
                found = np.append(mine[order], np.uint64(0))[at] == digests
                found &= at < len(mine)
                kept = np.where(found, np.append(bits[order], 0)[at], 0)
                string = ranges(np.zeros(len(count), np.int64), count)
                copied = (np.repeat(start, count) + string)[(np.repeat(kept, count) >> string) & 1 == 0]
                marks = np.bincount(copied, minlength=len(data) + 1) - np.bincount(copied + LENGTH, minlength=len(data) + 1)
                removed = np.cumsum(marks)[:-1] > 0
                edge = np.zeros(len(data) + 1, bool)
                edge[offsets] = True
                begins = removed & (edge[:-1] | ~np.concatenate([[False], removed[:-1]]))
                total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])
                left = np.concatenate([[0], np.cumsum(~removed)])[offsets]
                kept_bytes = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(part), [None, pa.py_buffer(left), pa.py_buffer(data[~removed])])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(np.diff(offsets)), pa.array(total(removed)), pa.array(total(begins)), kept_bytes.cast(pa.binary())],
                    ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"],
                )

    shared = cut(lambda: shared_anchors(texts.mapInArrow(anchors, f"anchor bigint, doc_id {key}")))
    marked = texts.join(shared.hint("shuffle_hash"), F.col("doc_id") == F.col("of_doc"), "left").select("doc_id", "text", "anchors")
    # No filter here: both uses of the marked texts then share one shuffle.
    first = (
        marked.mapInArrow(sort, f"part int, shared binary, sizes binary, rests binary, docs array<{key}>")
        .groupBy("part")
        .applyInArrow(merge, f"doc_id {key}, suffix bigint, kept bigint")
        .groupBy(F.col("doc_id").alias("of_doc"))
        .agg(F.collect_list(F.struct("suffix", "kept")).alias("first"))
    )
    return (
        marked.join(first.hint("shuffle_hash"), F.col("doc_id") == F.col("of_doc"), "left")
        .select("doc_id", "text", "anchors", "first.suffix", "first.kept")
        .mapInArrow(remove, f"doc_id {key}, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary")
    )


def copied_byte_digests(docs: DataFrame) -> DataFrame:
    """Per document the bytes found and removed, the removed runs and a digest of what stays."""
    return remove_copied_bytes(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
