"""Fill-in-the-middle training texts: prefix, suffix and middle in another order, and back.

Texts are cut into pieces that are keyed by document and output position.  One shuffle brings
the pieces of a document together, sorted by that key, so a task streams them one after another
and holds one piece at a time, however long a text is.  To restore a text, the same partitions
are sorted again by the place that each piece has between the marks of the output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import slices, text_bytes

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: The marks of each form in output order; a plain text has none.
FORMS = {"plain": (), "psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}
#: Of 100 texts so many are rearranged, and of 100 of those so many start with the suffix.
REARRANGED_PERCENT, SUFFIX_FIRST_PERCENT = 90, 20
#: Bytes of a piece at most, but for the few that complete a character.
PIECE_BYTES = 1 << 13

_LETTER = np.zeros(256, bool)
_LETTER[65:91] = _LETTER[97:123] = True
_ORDER = {PREFIX: 0, MIDDLE: 1, SUFFIX: 2}


def _unit_starts(data: np.ndarray) -> np.ndarray:
    """Byte positions at which a unit starts: a run of the letters A-Z and a-z, or any other character."""
    letter = _LETTER[data]
    inside = np.concatenate([[False], letter[:-1]]) & letter
    return np.flatnonzero(((data & 0xC0) != 0x80) & ~inside)


def _pieces(data: bytes, starts: np.ndarray, chars: np.ndarray, draws: list[int]) -> tuple[str, int | None, int | None, list[bytes]]:
    """Form, characters of prefix and middle, and the output pieces of one text."""
    n = len(starts)
    plain = n == 0 or any(mark.encode() in data for mark in _ORDER) or draws[2] % 100 >= REARRANGED_PERCENT
    form = "plain" if plain else "spm" if draws[3] % 100 < SUFFIX_FIRST_PERCENT else "psm"
    if plain:
        return form, None, None, list(_cut(data)) or [b""]
    bounds = np.append(starts, len(data))
    first, second = (int(bounds[x]) for x in sorted((draws[0] % (n + 1), draws[1] % (n + 1))))
    parts = {PREFIX: data[:first], MIDDLE: data[first:second], SUFFIX: data[second:]}
    pieces = [piece for mark in FORMS[form] for piece in _cut(mark.encode() + parts[mark])]
    return form, int(chars[first]), int(chars[second] - chars[first]), pieces


def _cut(data: bytes) -> Iterator[bytes]:
    start = 0
    while start < len(data):
        end = start + PIECE_BYTES
        while end < len(data) and data[end] & 0xC0 == 0x80:
            end += 1
        yield data[start:end]
        start = end


def infill_pieces(docs: DataFrame) -> DataFrame:
    """The output pieces of every document, partitioned by document and sorted by output position.

    Where a text is cut and which form it takes follows from the SHA-256 of its ``doc_id`` alone.
    Returns ``doc_id``, ``row`` (one number for each row of ``docs``, since ids may repeat), ``n``
    units, ``form``, ``prefix_chars``, ``middle_chars`` (null if plain), ``position``, ``last`` and
    ``piece``.  Joined in order, the pieces of a row are its output.  Null counts as empty and
    gives one empty piece; texts that hold a mark stay plain.  Other columns are ignored.
    """
    key = docs.schema["doc_id"].dataType.simpleString()
    digest = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)]
    names = ["doc_id", "row", "deal", "n", "form", "prefix_chars", "middle_chars", "position", "last", "piece"]

    def cut_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 33
        for batch in batches:
            for i, j in slices(batch.column(3)):
                part = batch.slice(i, j - i)
                data, offsets = text_bytes(part.column(3))
                raw, chars = data.tobytes(), np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
                starts = np.union1d(_unit_starts(data), offsets[:-1][np.diff(offsets) > 0])
                first = np.searchsorted(starts, offsets)
                columns = [[] for _ in names[3:]]
                sizes = []
                for k, drawn in enumerate(part.column(2).to_pylist()):
                    a, b = int(offsets[k]), int(offsets[k + 1])
                    form, *lengths, pieces = _pieces(raw[a:b], starts[first[k] : first[k + 1]] - a, chars[a : b + 1] - chars[a], drawn)
                    sizes.append(len(pieces))
                    for at, piece in enumerate(pieces):
                        for column, value in zip(columns, (first[k + 1] - first[k], form, *lengths, at, at == len(pieces) - 1, piece)):
                            column.append(value)
                of = np.repeat(np.arange(j - i), sizes)
                kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.bool_(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(of)), pa.array(row + of), part.column(1).take(pa.array(of)), *map(pa.array, columns, kinds)], names
                )
                row += j - i

    kinds = f"doc_id {key}, row bigint, deal bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, position bigint, last boolean, piece binary"
    pieces = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("deal"), F.array(*draws).alias("draws"), "text").mapInArrow(cut_texts, kinds)
    return pieces.repartition("deal").sortWithinPartitions("deal", "row", "position").drop("deal")


def restore_pieces(pieces: DataFrame) -> DataFrame:
    """The pieces of ``infill_pieces`` in the order of the original texts, without marks, and a digest of each output.

    The pieces are read in output order.  A mark can only stand where a piece starts, and it tells
    where that piece and those after it belong.  The last row of each text has no piece but
    ``output_sha256``.
    """
    schema = pieces.schema
    names = [f.name for f in schema if f.name not in ("position", "last", "piece")]
    kinds = ", ".join(f"{n} {schema[n].dataType.simpleString()}" for n in names) + ", part int, position bigint, piece binary, output_sha256 string"

    def follow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, output = 0, hashlib.sha256()
        for batch in batches:
            index, parts, texts, digests = [], [], [], []
            columns = (batch.column(n).to_pylist() for n in ("form", "last", "piece"))
            for k, (form, last, piece) in enumerate(zip(*columns)):
                output.update(piece)
                mark = piece[:3].decode("latin-1")
                if mark in FORMS[form]:
                    part, piece = _ORDER[mark], piece[3:]
                index.append(k)
                parts.append(part)
                texts.append(piece)
                digests.append(None)
                if last:
                    index.append(k)
                    parts.append(len(_ORDER))
                    texts.append(None)
                    digests.append(output.hexdigest())
                    part, output = 0, hashlib.sha256()
            rows = batch.take(pa.array(index, pa.int64()))
            added = [pa.array(parts, pa.int32()), rows.column("position"), pa.array(texts, pa.binary()), pa.array(digests, pa.string())]
            yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), *added], [*names, "part", "position", "piece", "output_sha256"])

    return pieces.mapInArrow(follow, kinds).sortWithinPartitions("row", "part", "position")


def infill_digests(docs: DataFrame) -> DataFrame:
    """Per document its form and lengths, and digests of the output and of the text restored from it."""
    restored = restore_pieces(infill_pieces(docs))
    names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256"]
    kinds = ", ".join(f"{n} {restored.schema[n].dataType.simpleString()}" for n in names) + ", restored_sha256 string"

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text = hashlib.sha256()
        for batch in batches:
            ends, digests = [], []
            for k, piece in enumerate(batch.column("piece").to_pylist()):
                if piece is None:
                    ends.append(k)
                    digests.append(text.hexdigest())
                    text = hashlib.sha256()
                else:
                    text.update(piece)
            rows = batch.take(pa.array(ends, pa.int64()))
            yield pa.RecordBatch.from_arrays([*(rows.column(n) for n in names), pa.array(digests, pa.string())], [*names, "restored_sha256"])

    return restored.mapInArrow(digest, kinds)


def infill_documents(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``form`` and ``text``, the rearranged text, for every row; a text must fit one value."""
    ordered = F.array_sort(F.collect_list(F.struct("position", "piece")))
    joined = infill_pieces(docs).groupBy("row").agg(F.first("doc_id").alias("doc_id"), F.first("form").alias("form"), ordered.alias("pieces"))
    text = F.aggregate("pieces", F.lit(b"").cast("binary"), lambda done, p: F.concat(done, p.getField("piece")))
    return joined.select("doc_id", "form", text.cast("string").alias("text"))
