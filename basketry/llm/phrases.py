"""Phrases whose words stand together far more often than chance, from exact counts.

A task counts the phrases of its texts in hash tables that hang under a shallow trie of word
ids.  A table that grows too large bursts into one table for each next word, and when the trie
is full, whole subtrees leave it as runs sorted by phrase.  The runs of all tasks are dealt out
by ranges of phrases, so phrases with the same first words meet in one partition, and a prefix
with very many phrases gets several.

A phrase can't be more frequent than the phrases inside it.  So words are counted first, then
pairs of frequent words, then longer phrases of frequent pairs.  Tasks know the frequent ones
from a bit table of fixed size; it may let a rare phrase through, but never loses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.arrays import Hasher, mix, owners, slices, text_array, text_bytes
from basketry.operators.joins import lookup_join
from basketry.operators.steps import cut

LONGEST = 5
MIN_COUNT = 100
TOP = 2000
#: Phrases that a hash table holds before it bursts, and that a task's trie holds before subtrees leave it.
BURST, FULL = 4096, 400_000
#: Words that a task numbers before it starts anew.
MAX_WORDS = 1_000_000
#: The bit table takes 8 MB; beyond some ten million frequent phrases it lets more and more rare ones through.
FILTER_BITS = 1 << 26
#: The phrases of a first word that makes up more than one in ``HOT`` words are spread over so many branches.
HOT, BRANCHES = 1000, 64
ID = 4  # bytes of a word id
UNKNOWN = "und"

_BREAK = np.isin(np.arange(256), list(b".,;:!?\n\v\f\r"))
_GAP = _BREAK | np.isin(np.arange(256), [9, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_WORDS = Hasher(41)
_GOLD = np.uint64(0x9E3779B97F4A7C15)


class _Node(dict):
    """Children of a place in the trie by the next word id."""


class PhraseTrie:
    """Counts of phrases, each given as the joined ids of its words."""

    def __init__(self, burst: int = BURST):
        self.root, self.burst, self.size = _Node(), burst, 0

    def add(self, phrases: list[bytes], counts: list[int]) -> None:
        """Add counts; phrases in order are fastest, since neighbours then share a table."""
        node = head = prefix = None
        table, before = {}, 0
        for phrase, count in zip(phrases, counts):
            if prefix is None or not phrase.startswith(prefix):
                self._grown(node, head, table, before)
                table, depth = self.root, 0
                while type(table) is _Node:
                    node, head, depth = table, phrase[depth : depth + ID], depth + ID
                    table = node.setdefault(head, {})
                # A phrase that ends at a node shares its table with no other.
                prefix, before = phrase[:depth] if depth <= len(phrase) else None, len(table)
            rest = phrase[depth:]
            table[rest] = table.get(rest, 0) + count
        self._grown(node, head, table, before)

    def _grown(self, node: _Node | None, head: bytes | None, table: dict[bytes, int], before: int) -> None:
        self.size += len(table) - before
        if len(table) > self.burst:
            node[head] = parts = _Node()
            for rest, count in table.items():
                parts.setdefault(rest[:ID], {})[rest[ID:]] = count

    def take(self, keep: int = 0) -> dict[bytes, int]:
        """Remove the largest subtrees under the root until at most ``keep`` phrases are left."""
        sizes = {head: _size(table) for head, table in self.root.items()}
        taken = {}
        for head in sorted(sizes, key=sizes.get, reverse=True):
            if self.size <= keep:
                break
            _gather(self.root.pop(head), head, taken)
            self.size -= sizes[head]
        return taken


def _size(table: dict) -> int:
    return sum(map(_size, table.values())) if type(table) is _Node else len(table)


def _gather(table: dict, prefix: bytes, taken: dict[bytes, int]) -> None:
    if type(table) is _Node:
        for head, part in table.items():
            _gather(part, prefix + head, taken)
    else:
        taken.update(zip([prefix + rest for rest in table], table.values()))


def _split(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts and ends of all words, and the piece that each stands in; no piece reaches across texts."""
    solid = ~_GAP[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    starts = np.flatnonzero(solid & (edge[:-1] | np.concatenate([[True], ~solid[:-1]])))
    ends = np.flatnonzero(solid & (edge[1:] | np.concatenate([~solid[1:], [True]]))) + 1
    return starts, ends, np.cumsum(_BREAK[data] + edge[:-1].astype(np.int64))[starts]


def _word_array(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    keep = np.zeros(len(data) + 1, np.int8)
    keep[starts] = 1
    keep[ends] -= 1
    return text_array(data[np.cumsum(keep[:-1], dtype=np.int8) > 0], np.concatenate([[0], np.cumsum(ends - starts)]))


def _extend(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Hashes of phrases made one word longer."""
    return mix(hashes * _GOLD + words)


def _in_filter(bits: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    found = np.ones(len(hashes), bool)
    for at in (hashes, hashes >> np.uint64(32)):
        at = at % np.uint64(FILTER_BITS)
        found &= (bits[(at >> np.uint64(6)).astype(np.int64)] >> (at & np.uint64(63))) & np.uint64(1) == 1
    return found


@F.arrow_udf(T.ArrayType(T.LongType()))
def _filter_places(langs: pa.Array, phrases: pa.Array) -> pa.Array:
    """The two bit positions of each phrase."""
    data, offsets = text_bytes(phrases)
    starts, ends, _ = _split(data, offsets)
    words, first = _WORDS.spans(_WORDS.values[data], starts, ends), np.searchsorted(starts, offsets)
    hashes = _hash_texts(langs)
    for k in range(int(np.diff(first).max(initial=0))):
        longer = np.flatnonzero(np.diff(first) > k)
        hashes[longer] = _extend(hashes[longer], words[first[longer] + k])
    places = np.stack([hashes % np.uint64(FILTER_BITS), (hashes >> np.uint64(32)) % np.uint64(FILTER_BITS)], 1)
    return pa.ListArray.from_arrays(pa.array(np.arange(len(hashes) + 1) * 2, pa.int32()), pa.array(places.ravel().view(np.int64)))


def _hash_texts(column: pa.Array) -> np.ndarray:
    data, offsets = text_bytes(column)
    return _WORDS.spans(_WORDS.values[data], offsets[:-1], offsets[1:])


def _frequent_filter(frequent: DataFrame) -> np.ndarray:
    """The bit table of all phrases of ``frequent``; its size doesn't depend on their number."""
    at = frequent.select(F.explode(_filter_places("lang", "phrase")).alias("at"))
    bit = F.expr("shiftleft(1L, cast(at & 63 as int))")
    table = at.groupBy(F.shiftright("at", 6).alias("place")).agg(F.bit_or(bit).alias("bits")).toArrow()
    bits = np.zeros(FILTER_BITS // 64, np.uint64)
    bits[table["place"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return bits


class _Counter:
    """Counts phrases of ``low`` (2 or more) to ``high`` words over the texts of one task."""

    def __init__(self, low: int, high: int, known: np.ndarray, hot: set[tuple[str, str]]):
        self.low, self.high, self.known, self.hot = low, high, known, hot
        self.trie, self.ids, self.words = PhraseTrie(), {}, []

    def _number(self, words: pa.Array, langs: pa.Array, owner: np.ndarray) -> np.ndarray:
        """An id for each word; the same word of another language has another id."""
        words, langs = words.dictionary_encode(), langs.dictionary_encode()
        codes = words.indices.to_numpy().astype(np.int64) * len(langs.dictionary) + langs.indices.to_numpy()[owner]
        codes, inverse = np.unique(codes, return_inverse=True)
        values, names = words.dictionary.take(pa.array(codes // len(langs.dictionary))).to_pylist(), langs.dictionary.to_pylist()
        numbers = []
        for value, lang in zip(values, (codes % len(names)).tolist()):
            key = (names[lang], value)
            number = self.ids.get(key)
            if number is None:
                number = self.ids[key] = len(self.words)
                self.words.append(key)
            numbers.append(number)
        return np.array(numbers, np.int64)[inverse]

    def add(self, langs: pa.Array, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        data = _LOWER[data]
        starts, ends, piece = _split(data, offsets)
        if not len(starts):
            return
        # Each phrase needs all its parts of low - 1 words to be frequent.
        owner, size = owners(offsets, starts), self.low - 1
        last = np.append(np.flatnonzero(np.diff(piece)), len(piece) - 1)
        room = last[np.searchsorted(last, np.arange(len(piece)))] - np.arange(len(piece)) + 1
        words, part = _WORDS.spans(_WORDS.values[data], starts, ends), _hash_texts(langs)[owner]
        for k in range(size):
            part = _extend(part, np.append(words[k:], np.zeros(k, np.uint64)))
        rare = np.append(np.flatnonzero(~_in_filter(self.known, part) | (room < size)), len(part))
        run = rare[np.searchsorted(rare, np.arange(len(part)))] - np.arange(len(part))
        room = np.minimum(room, np.where(run > 0, run + size - 1, 0))

        # Only words of such phrases get an id.
        used = np.flatnonzero(np.maximum.accumulate(np.where(room >= self.low, np.arange(len(room)) + room, 0)) > np.arange(len(room)))
        if not len(used):
            return
        room, ids = room[used], self._number(_word_array(data, starts[used], ends[used]), langs, owner[used])
        codes = ids
        for length in range(2, self.high + 1):
            at = np.flatnonzero(room >= length)
            if not len(at):
                break
            _, codes = np.unique(codes, return_inverse=True)
            longer = np.zeros(len(ids), np.int64)
            longer[at] = codes[at] << 32 | ids[at + length - 1]
            codes = longer
            if length >= self.low:
                _, first, counts = np.unique(codes[at], return_index=True, return_counts=True)
                rows = np.ascontiguousarray(ids[at[first][:, None] + np.arange(length)], ">u4")
                self.trie.add(rows.view(f"V{ID * length}").ravel().tolist(), counts.tolist())

    def run(self, keep: int = 0) -> Iterator[pa.RecordBatch]:
        """Subtrees that leave the trie, as sorted runs: a row holds the phrases of one prefix and branch."""
        sizes = {}
        for phrase, count in self.trie.take(keep).items():
            phrases, counts = sizes.setdefault(len(phrase) // ID, ([], []))
            phrases.append(phrase)
            counts.append(count)
        table = pa.table([pa.array(x, pa.string()) for x in (zip(*self.words) if self.words else ((), ()))], ["lang", "word"])
        rank = np.argsort(pc.sort_indices(table, [("lang", "ascending"), ("word", "ascending")]).to_numpy())
        langs, words = (table[c].combine_chunks() for c in ("lang", "word"))
        hot = np.array([key in self.hot for key in self.words], bool)
        branches = np.where(hot, BRANCHES, 1).astype(np.uint64)
        hashes = _hash_texts(words)
        for size, (phrases, counts) in sizes.items():
            ids = np.frombuffer(b"".join(phrases), ">u4").reshape(-1, size).astype(np.int64)
            branch = (hashes[ids[:, 1]] % branches[ids[:, 0]]).astype(np.int32)
            order = np.lexsort([*rank[ids[:, :0:-1]].T, branch, rank[ids[:, 0]]])
            ids, branch = ids[order], branch[order]
            first = np.flatnonzero((np.diff(ids[:, 0], prepend=-1) != 0) | (np.diff(branch, prepend=-1) != 0))
            offsets = pa.array(np.append(first, len(ids)), pa.int32())
            rest = pc.binary_join_element_wise(*(words.take(pa.array(ids[:, k])) for k in range(1, size)), " ")
            yield pa.RecordBatch.from_arrays(
                [
                    langs.take(pa.array(ids[first, 0])),
                    words.take(pa.array(ids[first, 0])),
                    pa.array(branch[first]),
                    pc.binary_join(pa.ListArray.from_arrays(offsets, rest), "\n"),
                    pa.ListArray.from_arrays(offsets, pa.array(np.array(counts)[order])),
                ],
                ["lang", "prefix", "branch", "rest", "freq"],
            )
        if not keep:
            self.ids, self.words = {}, []


def _count_words(texts: DataFrame) -> DataFrame:
    """Runs of ``lang``, ``phrase`` (one word) and ``freq`` from every task, stored."""

    def merge(tables: list[pa.Table]) -> pa.Table:
        return pa.concat_tables(tables).group_by(["lang", "phrase"]).aggregate([("freq", "sum")]).rename_columns(["lang", "phrase", "freq"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables, size = [], 0
        for batch in batches:
            for i, j in slices(batch.column(1)):
                data, offsets = text_bytes(batch.column(1).slice(i, j - i))
                data = _LOWER[data]
                starts, ends, _ = _split(data, offsets)
                langs = batch.column(0).slice(i, j - i).take(pa.array(owners(offsets, starts)))
                words = pa.table([langs, _word_array(data, starts, ends), pa.array(np.ones(len(starts), np.int64))], ["lang", "phrase", "freq"])
                tables.append(merge([words]))
                size += len(tables[-1])
                if size > MAX_WORDS:
                    tables = [merge(tables)]
                    size = len(tables[0])
                    if size > MAX_WORDS // 2:
                        yield from tables.pop().to_batches()
                        size = 0
        if tables:
            yield from merge(tables).to_batches()

    return cut(lambda: texts.mapInArrow(count, "lang string, phrase string, freq bigint"))


def _count_phrases(texts: DataFrame, low: int, high: int, known: np.ndarray, hot: set[tuple[str, str]]) -> DataFrame:
    """The runs of all tasks, merged per prefix: ``lang``, ``phrase`` and ``freq``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _Counter(low, high, known, hot)
        for batch in batches:
            for i, j in slices(batch.column(1)):
                counter.add(batch.column(0).slice(i, j - i), batch.column(1).slice(i, j - i))
                if len(counter.words) > MAX_WORDS:
                    yield from counter.run()
                elif counter.trie.size > FULL:
                    yield from counter.run(FULL // 2)
        yield from counter.run()

    runs = texts.mapInArrow(count, "lang string, prefix string, branch int, rest string, freq array<bigint>").repartition("lang", "prefix", "branch")
    phrases = runs.select("lang", "prefix", "branch", F.inline(F.arrays_zip(F.split("rest", "\n").alias("rest"), "freq")))
    merged = phrases.groupBy("lang", "prefix", "branch", "rest").agg(F.sum("freq").alias("freq"))
    return merged.select("lang", F.concat_ws(" ", "prefix", "rest").alias("phrase"), "freq")


def phrase_counts(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT) -> tuple[DataFrame, DataFrame]:
    """Exact counts of all phrases of up to ``longest`` words that occur ``min_count`` times in a language.

    Texts are cut at ``.,;:!?`` and line breaks, A-Z count as a-z, and phrases may overlap.  Returns
    ``lang``, ``phrase`` (words joined by a space), ``size`` and ``freq``; and the number ``n`` of all
    words of each ``lang``.  A null language counts as ``und``, a null text as empty.
    """
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN)).alias("lang"), "text").where("text is not null")

    frequent = lambda counted: cut(lambda: counted.where(F.col("freq") >= min_count))
    words = _count_words(texts)
    totals = words.groupBy("lang").agg(F.sum("freq").alias("n"))
    counts = level = frequent(words.groupBy("lang", "phrase").agg(F.sum("freq").alias("freq")))
    n = totals.agg(F.sum("n")).first()[0] or 0
    hot = {(r.lang, r.phrase) for r in counts.where(F.col("freq") * HOT > n).select("lang", "phrase").collect()}
    for low, high in ((2, 2), (3, longest)):
        if low <= longest:
            level = frequent(_count_phrases(texts, low, high, _frequent_filter(level), hot))
            counts = counts.unionByName(level)
    return counts.select("lang", "phrase", F.size(F.split("phrase", " ")).alias("size"), "freq"), totals


def collocations(docs: DataFrame, longest: int = LONGEST, min_count: int = MIN_COUNT, top: int = TOP) -> DataFrame:
    """Each language's ``top`` phrases of 2 to ``longest`` words by how much they exceed chance.

    A phrase of count ``a`` is cut after its first words into parts of counts ``l`` and ``r``; with ``n``
    words in all its score is 1000 a n / (l r), rounded down, for the cut that gives the least.  Phrases
    that nearly always stand inside one longer phrase are left out.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``; ties go to the higher count, then in order of
    the phrase's bytes.  See ``phrase_counts`` for odd input; without phrases the result is empty.
    """
    counts, totals = phrase_counts(docs, longest, min_count)
    words = F.split("phrase", " ")
    part = lambda start, size: F.array_join(F.slice(words, start, size), " ")

    # A longer phrase that covers another one covers all phrases between them too, so one more word is enough.
    longer = counts.where("size > 2").select("lang", F.explode(F.array(part(1, F.col("size") - 1), part(2, F.col("size") - 1))).alias("phrase"), "freq")
    covered = longer.groupBy("lang", "phrase").agg(F.max("freq").alias("covered"))
    phrases = counts.where("size > 1").join(covered, ["lang", "phrase"], "left").where("covered is null or 100 * covered < 100 * freq")

    cuts = phrases.select("lang", "phrase", "size", F.col("freq").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(1, F.col("k")).alias("left"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("right"))
    known = lambda side, name: counts.select("lang", F.col("phrase").alias(side), F.col("freq").alias(name))
    cuts = lookup_join(lookup_join(cuts, known("left", "l"), ["lang", "left"]), known("right", "r"), ["lang", "right"]).join(totals, "lang")
    wide = lambda name: F.col(name).cast("decimal(19,0)")
    score = F.call_function("div", F.lit(1000).cast("decimal(4,0)") * wide("a") * wide("n"), wide("l") * wide("r"))
    least = F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("least")
    scored = cuts.groupBy("lang", "phrase", "a", "n").agg(least).select("lang", "phrase", "a", "n", "least.l", "least.r", "least.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
