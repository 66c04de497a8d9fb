"""Conversations as training text with a loss mask.

Each turn becomes ``<|im_start|>ROLE<|im_sep|>TEXT<|im_end|>``.  A control string
inside a role or text gets a word joiner (U+2060) after its first character, and one
that already has word joiners there gets one more, so removing one restores the input.

The bytes of a whole batch are assembled at once: segment lengths give cumulative
offsets, offsets give scatter indices, and every header and text is copied into one
preallocated buffer that becomes the output column.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.llm.arrays import ranges, text_array, text_bytes

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
#: Control strings of common chat templates; none of them may appear unescaped inside a text.
CONTROL = [START, SEPARATOR, END, "<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]"]
JOINER = "\u2060"
_REST = "|".join(re.escape(c[1:]) for c in CONTROL)
_PLAIN = rf"([<\[])({JOINER}*)({_REST})"
_ESCAPED = re.compile(rf"([<\[]){JOINER}({JOINER}*(?:{_REST}))")
_TURN = re.compile(f"{re.escape(START)}(.*?){re.escape(SEPARATOR)}(.*?){re.escape(END)}", re.S)
BATCH_BYTES = 16 << 20


def escape(texts: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(texts.fill_null(""), _PLAIN, rf"\1{JOINER}\2\3")


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2", text)


def _assemble(turns: pa.ListArray, trained_role: str) -> tuple[pa.Array, pa.Array]:
    first = turns.offsets.to_numpy().astype(np.int64)
    first, rows = first - first[0], turns.flatten()
    role, text = rows.field("role").fill_null(""), escape(rows.field("text"))
    trained = pc.equal(role, trained_role).to_numpy(zero_copy_only=False)
    role = escape(role)

    # Sources lie one after another in one buffer: the three control strings, all roles, all texts.
    parts = [text_bytes(x) for x in (pa.array([START, SEPARATOR, END]), role, text)]
    source = np.concatenate([data for data, _ in parts])
    base = np.cumsum([0] + [len(data) for data, _ in parts])
    (control, roles, texts) = (offsets + b for (_, offsets), b in zip(parts, base))
    n = len(rows)
    begins, lengths = np.empty((n, 5), np.int64), np.empty((n, 5), np.int64)
    for column, offsets in ((1, roles), (3, texts)):
        begins[:, column], lengths[:, column] = offsets[:-1], np.diff(offsets)
    for column, k in ((0, 0), (2, 1), (4, 2)):
        begins[:, column], lengths[:, column] = control[k], control[k + 1] - control[k]
    out = source[ranges(begins.ravel(), lengths.ravel())]
    turn_ends = np.concatenate([[0], np.cumsum(lengths.sum(1))])

    # The mask holds code points, counted from the start of each conversation.
    sizes = np.stack([pc.utf8_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (role, text)], 1)
    before = np.concatenate([[0], np.cumsum(sizes.sum(1) + len(START) + len(SEPARATOR) + len(END))])
    conversation = np.repeat(np.arange(len(turns)), np.diff(first))
    start = before[:-1] - before[first[conversation]] + len(START) + sizes[:, 0] + len(SEPARATOR)
    spans = pa.StructArray.from_arrays(
        [pa.array(start[trained]), pa.array((start + sizes[:, 1])[trained])], ["start", "end"]
    )
    kept = np.concatenate([[0], np.cumsum(trained)])[first]
    return text_array(out, turn_ends[first]), pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), spans)


def format_conversations(rows: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """Format ``rows`` (conv_id, turn, role, text) as one text per conversation.

    Returns ``conv_id``, ``formatted`` and ``loss_spans``, the code points ``[start, end)``
    of the texts of ``trained_role``.  Rows are ordered by turn, then role and text; null
    turns come first, null roles and texts count as empty, repeated rows stay, other
    columns are ignored.  A table without rows gives none.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            step = max(1, len(batch) * BATCH_BYTES // max(batch.nbytes, 1))
            for i in range(0, len(batch), step):
                part = batch.slice(i, step)
                formatted, spans = _assemble(part.column(1), trained_role)
                yield pa.RecordBatch.from_arrays([part.column(0), formatted, spans], ["conv_id", "formatted", "loss_spans"])

    key = rows.schema["conv_id"].dataType.simpleString()
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (
        rows.groupBy("conv_id")
        .agg(F.array_sort(F.collect_list(turn)).alias("turns"))
        .mapInArrow(assemble, f"conv_id {key}, formatted string, loss_spans array<struct<start:bigint,end:bigint>>")
    )


def read_conversations(formatted: DataFrame) -> DataFrame:
    """Read formatted conversations back: ``conv_id``, ``turns`` (role, text), ``loss_text`` and ``formatted_chars``."""

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turns, masked = [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                turns.append([{"role": unescape(r), "text": unescape(t)} for r, t in _TURN.findall(text)])
                masked.append("".join(unescape(text[s["start"] : s["end"]]) for s in spans))
            sizes = pc.utf8_length(batch.column(1)).cast(pa.int64())
            kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(turns, kind), pa.array(masked, pa.string()), sizes], ["conv_id", "turns", "loss_text", "formatted_chars"])

    key = formatted.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "formatted", "loss_spans").mapInArrow(
        parse, f"conv_id {key}, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars bigint"
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read, to prove the round trip.

    ``turns_sha256`` covers role, newline, text, newline of each turn and ``loss_sha256`` the
    text under the loss mask.
    """
    return read_conversations(format_conversations(rows)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), ""), 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
