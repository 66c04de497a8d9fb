"""Quality rules for documents, with lines that a host repeats across its documents.

A line is compared by its words, with A-Z in lower case and every digit as 0, so menus,
dates and counters look alike wherever they stand.  Only hashes of lines are shuffled, never
texts, and each document counts once for a line however often it repeats it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.arrays import WHITE, Hasher, mix, owners, ranges, slices, split_words, text_array, text_bytes, windows
from basketry.operators.joins import lookup_join
from basketry.operators.steps import cut

MIN_WORDS = 50
#: A text fails when more than this percentage of its words stands in repeated windows.
MAX_REPEATED_PERCENT = 50
REPEATED_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
#: A line is common when more documents of its host hold it than either limit allows.
MAX_DOCUMENTS, MAX_PERCENT = 10, 1
#: A document is depleted when common lines leave less than this percentage of its characters.
MIN_LEFT_PERCENT = 50

_WORDS, _LINES, _WINDOWS = Hasher(31), Hasher(32), Hasher(33)
_ALIKE = _WORDS.lower_values.copy()
_ALIKE[48:58] = _ALIKE[48]
_SYMBOL = np.isin(np.arange(256), list(SYMBOLS))
_GOLD = np.uint64(0x9E3779B97F4A7C15)
_MEASURES = "n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint, n_repeat_words bigint"


def _lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of all lines; the line break belongs to none."""
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    breaks = np.flatnonzero(data == 10)
    starts = np.union1d(offsets[:-1][np.diff(offsets) > 0], breaks[~edge[breaks + 1]] + 1)
    following = np.append(breaks, len(data))[np.searchsorted(breaks, starts)]
    return starts, np.minimum(following, offsets[1:][owners(offsets, starts)])


def _line_hashes(data: np.ndarray, offsets: np.ndarray, words, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word: their index, the hash of their normalised words, and their first words (and one more)."""
    line = np.searchsorted(starts, words.starts, "right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))
    alike = _WORDS.spans(_ALIKE[data], words.starts, words.ends)
    bounds = np.append(first, len(line))
    return line[first], _LINES.spans(alike, bounds[:-1], bounds[1:]), bounds


def _repeats(hashes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: whether an equal one of its text comes earlier, and whether there is another at all."""
    _, first, inverse, counts = np.unique(mix(hashes + owner.astype(np.uint64) * _GOLD), return_index=True, return_inverse=True, return_counts=True)
    return first[inverse] != np.arange(len(hashes)), counts[inverse] > 1


def _measure(column: pa.Array) -> list[pa.Array]:
    """The measures of each text and its distinct lines with their characters."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets, _WORDS)
    n = len(column)
    total = lambda marks: np.diff(np.concatenate([[0], np.cumsum(marks)])[offsets])
    chars = ~WHITE[data] & ((data & 0xC0) != 0x80)

    starts, ends = _lines(data, offsets)
    index, lines, bounds = _line_hashes(data, offsets, words, starts)
    owner = owners(offsets, starts[index])
    earlier, _ = _repeats(_LINES.spans(_LINES.values[data], starts[index], ends[index]), owner)

    at, found = windows(words.hashes, words.first, REPEATED_WINDOW, _WINDOWS)
    _, repeated = _repeats(found, owners(words.first, at))
    marks = np.bincount(at[repeated], minlength=len(words.hashes) + 1) - np.bincount(at[repeated] + REPEATED_WINDOW, minlength=len(words.hashes) + 1)
    covered = np.concatenate([[0], np.cumsum(np.cumsum(marks)[:-1] > 0)])

    sums = np.concatenate([[0], np.cumsum(chars)])
    sizes = sums[ends[index]] - sums[starts[index]]
    keys, first, inverse = np.unique(mix(lines + owner.astype(np.uint64) * _GOLD), return_index=True, return_inverse=True)
    order = np.argsort(first)  # distinct lines in the order of the text
    items = pa.StructArray.from_arrays(
        [pa.array(lines[first[order]].view(np.int64)), pa.array(np.bincount(inverse, sizes, len(keys))[order].astype(np.int64))], ["line", "chars"]
    )
    counts = np.bincount(owner[first], minlength=n)
    return [
        pa.array(np.diff(words.first)),
        pa.array(total(chars)),
        pa.array(total(_SYMBOL[data])),
        pa.array(np.bincount(owner[earlier], minlength=n)),
        pa.array(np.diff(covered[words.first])),
        pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), items),
    ]


def judge_documents(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether it stays.

    Returns per row of ``docs``: ``doc_id``, ``text_key`` (a hash of the text), ``n_words``,
    ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (too few
    words, or too many in repeated windows), ``common_lines`` (hashes of its lines that its host,
    ``source``, repeats in too many documents), ``common_chars`` and ``kept``: false if the base
    rules fail or too little is left without common lines.

    Null and empty texts have no words and fail.  Rows with the same id count as one document of
    their host; rows without a ``source`` share one host.  Other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "host", "text_key", *(m.split()[0] for m in _MEASURES.split(", ")), "lines"]
        for batch in batches:
            for i, j in slices(batch.column(3)):
                part = batch.slice(i, j - i)
                yield pa.RecordBatch.from_arrays([*part.columns[:3], *_measure(part.column(3))], names)

    rows = docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("host"), F.xxhash64("text").alias("text_key"), "text")
    kinds = f"doc_id {key}, host string, text_key bigint, {_MEASURES}, lines array<struct<line: bigint, chars: bigint>>"
    measured = cut(lambda: rows.mapInArrow(measure, kinds).withColumn("row", F.monotonically_increasing_id()))

    lines = measured.select("row", "host", "doc_id", F.explode("lines").alias("of")).select("row", "host", "doc_id", "of.line", "of.chars")
    held = lines.groupBy("host", "line").agg(F.count_distinct(F.struct("doc_id")).alias("n_documents")).where(F.col("n_documents") > MAX_DOCUMENTS)
    hosts = measured.groupBy("host").agg(F.count_distinct(F.struct("doc_id")).alias("n_host"))
    common = cut(
        lambda: lookup_join(held, hosts, ["host"]).where(100 * F.col("n_documents") > MAX_PERCENT * F.col("n_host")).select("host", "line")
    )
    lost = lookup_join(lines, common, ["host", "line"], salt_by=["row"]).groupBy(F.col("row").alias("of_row"))
    lost = lost.agg(F.collect_list("line").alias("lines_lost"), F.sum("chars").alias("lost"))
    common_chars = F.coalesce("lost", F.lit(0).cast("long"))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    left = 100 * (F.col("word_chars") - common_chars) >= MIN_LEFT_PERCENT * F.col("word_chars")
    return measured.join(lost, F.col("row") == F.col("of_row"), "left").select(
        "doc_id", "text_key", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"),
        F.coalesce("lines_lost", F.array().cast("array<bigint>")).alias("common_lines"),
        common_chars.alias("common_chars"),
        (~failed & left).alias("kept"),
    )


@F.arrow_udf(T.StringType())
def _without(texts: pa.Array, lost: pa.Array) -> pa.Array:
    """Each text without the lines whose hashes are listed for it."""
    parts = []
    for i, j in slices(texts):
        data, offsets = text_bytes(texts.slice(i, j - i))
        words = split_words(data, offsets, _WORDS)
        starts, ends = _lines(data, offsets)
        index, lines, _ = _line_hashes(data, offsets, words, starts)
        listed = lost.slice(i, j - i)
        counts = np.array([len(x) for x in listed.to_pylist()], np.int64)
        known = listed.flatten().to_numpy(zero_copy_only=False).view(np.uint64) + np.repeat(np.arange(j - i), counts).astype(np.uint64) * _GOLD
        gone = index[np.isin(lines + owners(offsets, starts[index]).astype(np.uint64) * _GOLD, known)]
        drop = ranges(starts[gone], np.minimum(ends[gone] + 1, offsets[1:][owners(offsets, starts[gone])]) - starts[gone])
        keep = np.ones(len(data), bool)
        keep[drop] = False
        parts.append(text_array(data[keep], np.concatenate([[0], np.cumsum(keep)])[offsets]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.string())


def clean_documents(docs: DataFrame) -> DataFrame:
    """The documents that ``judge_documents`` keeps, all columns, with common lines cut from ``text``."""
    judged = judge_documents(docs).where("kept").select(F.col("doc_id").alias("of_doc"), F.col("text_key").alias("of_text"), "common_lines")
    judged = judged.dropDuplicates(["of_doc", "of_text"]).select(F.struct("*").alias("_judged"))
    same = docs["doc_id"].eqNullSafe(F.col("_judged.of_doc")) & (F.xxhash64(docs["text"]) == F.col("_judged.of_text"))
    return docs.join(judged, same).withColumn("text", _without("text", "_judged.common_lines")).drop("_judged")


def quality_report(docs: DataFrame) -> DataFrame:
    """Per document its measures, what common lines take from it and whether it stays."""
    return judge_documents(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        F.size("common_lines").cast("long").alias("n_common_lines"), "common_chars",
    )
