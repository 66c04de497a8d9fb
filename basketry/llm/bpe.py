"""Byte-pair encoding that encodes text shared across documents once.

A rolling hash over the bytes before a place decides whether a text is cut there, so passages
that documents share give the same chunks wherever they stand.  A worker encodes each chunk it
meets once and copies the ids from then on.  A cut may fall inside a word, so every join is
repaired: the text around it is encoded again, from the last place before the cut at which the ids
can't depend on what follows, to the first such place after it.  The ids so equal those of the
whole text; chunks without such a place become part of the join.
"""

from __future__ import annotations

import functools
import os
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import Hasher, slices, text_bytes

#: Bytes of a chunk on average, and bytes that the rolling hash covers.
CHUNK, WINDOW = 1024, 16
#: Memory for chunks, words and their ids that a worker fills before it starts anew, and what an entry takes beside them.
KEPT_BYTES, ENTRY_BYTES = 32 << 20, 200
_ROLLING = Hasher(17)
_WHITE = b" \t\n\v\f\r"


def _byte_of_character() -> dict[str, int]:
    """The printable characters by which byte-level vocabularies write bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class ChunkEncoder:
    """Encodes and decodes with a byte-level vocabulary file, reusing chunks and words."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker on each core

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.known, self.kept = {}, 0
        added, as_byte = self.tokenizer.get_added_tokens_decoder(), _byte_of_character()
        self.token_bytes = [
            added[i].content.encode() if i in added else bytes(as_byte[c] for c in self.tokenizer.id_to_token(i) or "")
            for i in range(self.tokenizer.get_vocab_size())
        ]
        self.sizes = np.array([len(x) for x in self.token_bytes])

    def ids(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text, encoded as a whole."""
        return [np.array(x.ids, np.int32) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts and the offset of each text's first id."""
        raw, places = data.tobytes(), _ordered(len(data), word_ends(data, offsets), offsets)
        cuts = _ordered(len(data), chunk_cuts(data, offsets), offsets)
        # The ids between the first and the last place of a chunk are its own; the rest belongs to a join.
        after = places[np.minimum(np.searchsorted(places, cuts), len(places) - 1)]
        before = places[np.searchsorted(places, cuts, "right") - 1]
        bounds = _ordered(len(data), after, before)
        parts = [raw[i:j] for i, j in pairwise(bounds.tolist())]
        if self.kept > KEPT_BYTES:
            self.known, self.kept = {}, 0
        new = {part: k for k, part in enumerate(parts) if part not in self.known}
        if new:
            # Within a new part, words that stood elsewhere aren't encoded again either.
            steps = np.searchsorted(places, bounds)
            words = [[raw[i:j] for i, j in pairwise(places[steps[k] : steps[k + 1] + 1].tolist())] for k in new.values()]
            self._keep(list({word for part in words for word in part if word not in self.known}))
            for part, own in zip(new, words):
                if len(own) > 1:
                    self.known[part] = b"".join([self.known[word] for word in own])
                    self.kept += len(part) + len(self.known[part]) + ENTRY_BYTES
        found = [self.known[part] for part in parts]
        starts = np.concatenate([[0], np.cumsum([len(ids) // 4 for ids in found], dtype=np.int64)])
        return np.frombuffer(b"".join(found), np.int32), starts[np.searchsorted(bounds, offsets)]

    def _keep(self, words: list[bytes]) -> None:
        """Encode words; those that start with white space and end in visible ASCII can't affect each other, so many go in one text."""
        alike = [w for w in words if w[0] in _WHITE and 32 < w[-1] < 127]
        single = [w for w in words if not (w[0] in _WHITE and 32 < w[-1] < 127)]
        groups = [alike[i : i + 1000] for i in range(0, len(alike), 1000)]
        for group, ids in zip(groups, self.ids([b"".join(group).decode() for group in groups])):
            ends = np.searchsorted(np.cumsum(self.sizes[ids]), np.cumsum([len(w) for w in group]), "right") * 4
            raw = ids.tobytes()
            self.known.update(zip(group, [raw[i:j] for i, j in pairwise([0, *ends.tolist()])]))
        self.known.update(zip(single, [ids.tobytes() for ids in self.ids([w.decode() for w in single])]))
        self.kept += sum(map(len, words)) + ENTRY_BYTES * len(words)

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.token_bytes.__getitem__, ids.tolist())).decode("utf-8", "replace")


def _ordered(size: int, *places: np.ndarray) -> np.ndarray:
    """All the given places from 0 to ``size``, once and in order."""
    marks = np.zeros(size + 1, bool)
    for at in places:
        marks[at] = True
    return np.flatnonzero(marks)


def chunk_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places inside texts, between characters, at which the hash of the bytes before them says to cut."""
    if len(data) <= WINDOW:
        return np.empty(0, np.int64)
    hashes = _ROLLING.rolling(_ROLLING.values[data], WINDOW)[:-1]
    at = np.flatnonzero(hashes % np.uint64(CHUNK) == 0) + WINDOW
    at = at[(data[at] & 0xC0) != 0x80]
    return at[at - offsets[np.searchsorted(offsets, at, "right") - 1] >= WINDOW]


def word_ends(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places before white space at which the ids on one side don't depend on the other side.

    The character before such a place is visible ASCII or a letter of U+00C0 to U+07FF or U+4000
    to U+DFFF, since white space outside ASCII would join with the space that follows it.
    """
    white = (data == 32) | ((data >= 9) & (data <= 13))
    at = np.flatnonzero(white[1:] & ~white[:-1]) + 1
    one, two, three = data[at - 1], data[np.maximum(at - 2, 0)], data[np.maximum(at - 3, 0)]
    tail = (one >= 0x80) & (one < 0xC0)
    safe = ((one > 32) & (one < 127)) | (tail & (two >= 0xC3) & (two < 0xE0))
    safe |= tail & (two >= 0x80) & (two < 0xC0) & (three >= 0xE4) & (three < 0xEE)
    inside = np.ones(len(data) + 1, bool)
    inside[offsets] = False
    return at[safe & inside[at]]


@functools.lru_cache(2)
def encoder(path: str) -> ChunkEncoder:
    """One encoder for each worker process and vocabulary file."""
    return ChunkEncoder(path)


def _encoded(column: pa.Array, path: str) -> pa.ListArray:
    parts = [encoder(path).encode(*text_bytes(column.slice(i, j - i))) for i, j in slices(column)]
    sizes = np.concatenate([[0], *(np.diff(first) for _, first in parts)])
    ids = np.concatenate([np.empty(0, np.int32), *(ids for ids, _ in parts)])
    return pa.ListArray.from_arrays(pa.array(np.cumsum(sizes), pa.int32()), pa.array(ids, pa.int32()))


def _decoded(column: pa.ListArray, path: str) -> pa.Array:
    own, offsets, ids = encoder(path), column.offsets.to_numpy(), column.values.to_numpy(zero_copy_only=False)
    return pa.array([own.decode(ids[i:j]) for i, j in pairwise(offsets.tolist())], pa.string())


def bpe_encode(text: Column, path: str) -> Column:
    """Token ids of a text as ``array<int>``; null counts as empty.  ``path`` names a byte-level vocabulary file."""

    @F.arrow_udf("array<int>")
    def encode(column: pa.Array) -> pa.Array:
        return _encoded(column, path)

    return encode(text)


def bpe_decode(tokens: Column, path: str) -> Column:
    """The text that token ids stand for, special tokens included."""

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        return _decoded(column, path)

    return decode(tokens)


def bpe_round_trip(text: Column, path: str) -> Column:
    """``struct<tokens, decoded>``: the token ids of a text and the text that they decode to.

    Decoding the column of ``bpe_encode`` in the same query would make Spark encode every text twice.
    """

    @F.arrow_udf("struct<tokens:array<int>,decoded:string>")
    def round_trip(column: pa.Array) -> pa.Array:
        tokens = _encoded(column, path)
        return pa.StructArray.from_arrays([tokens, _decoded(tokens, path)], ["tokens", "decoded"])

    return round_trip(text)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """Add ``tokens`` and ``decoded`` to documents, replacing columns of these names.

    Null and empty texts get no tokens and an empty decoded text.
    """
    both = bpe_round_trip(F.col("text"), path)
    return docs.withColumns({"tokens": both["tokens"], "decoded": both["decoded"]})


def token_digests(docs: DataFrame, path: str) -> DataFrame:
    """Per document the number of tokens and digests of the ids (decimal, comma-joined) and of the decoded text."""
    encoded = encode_documents(docs.select("doc_id", "text"), path)
    return encoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("tokens").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
