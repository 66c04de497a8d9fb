"""Removal of personal data and of words that give it away.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  All other
words and numbers of a text with such an entity are terms: over the whole corpus, the pointwise mutual information
of term and entity, as a share of the entity's own information, says how much of the
entity a reader learns from the term.  Terms above the disclosure threshold are
generalised in the documents that mention the entity.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.arrays import Hasher, mix, owners, slices, split_words, text_bytes
from basketry.operators.steps import cut

KINDS = ["email", "ip", "card", "phone"]
TERM = "term"
#: Share of an entity's information that a term may give away; it must do so in so many different texts.
DISCLOSURE, EVIDENCE = 0.9, 2

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WORD = re.compile(r"[^ \t-\r]+")
_TERMS = Hasher(7)
_PLACE = [T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())]
_SPANS = T.ArrayType(T.StructType([T.StructField("kind", T.StringType()), *_PLACE]))
#: White space, and bytes that may begin or end a term: letters, digits and all beyond ASCII.
_WHITE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])
_SOLID = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        name = at - free - len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if name else None
        free = domain.end() if domain else at + 1
        if domain:
            yield at - name, free
        at = text.find("@", free)


def _luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def find_personal(text: str) -> list[tuple[int, int, int]]:
    """Spans ``(start, kind, end)`` in order; ``kind`` indexes KINDS."""
    found = [(i, 0, j) for i, j in _emails(text)]
    for m in _IP.finditer(text):
        if all(len(p) <= 3 and int(p) <= 255 for p in (x.lstrip("0") or "0" for x in m[0].split("."))):
            found.append((m.start(), 1, m.end()))
    for m in _CARD.finditer(text):
        if len(m[0]) >= 12 and 12 <= len(digits := re.sub("[ -]", "", m[0])) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= sum(map(str.isdigit, m[0])) <= 15:
                found.append((m.start(), 3, m.end()))
    return sorted(found)


def _bare(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The bytes with spaces for punctuation at the edges of words, so that a name before a comma is the same name."""
    solid = _SOLID[data]
    for lead in (data[:-1] == 0xC2, (data[:-2] == 0xE2) & (data[1:-1] == 0x80)):  # as in « and “
        at = np.flatnonzero(lead)
        for k in range(len(data) - len(lead) + 1):
            solid[at + k] = False
    before = np.zeros(len(data) + 1, np.int32)
    np.cumsum(solid, out=before[1:])
    open_gap = np.zeros(before[-1] + 1, bool)  # gaps between solid bytes that hold white space or an end of a text
    open_gap[before[offsets]] = True
    open_gap[before[:-1][_WHITE[data]]] = True
    return np.where(~solid & open_gap[before[:-1]], np.uint8(32), data)


def _terms(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words and their places in code points."""
    data, offsets = text_bytes(pa.array([text], pa.string()))
    words = split_words(_bare(data, offsets), offsets, _TERMS, lower=True)
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    return words.hashes.view(np.int64), points[words.starts], points[words.ends]


def _taken(starts: np.ndarray, ends: np.ndarray, spans: list[dict]) -> np.ndarray:
    """Which words overlap a span."""
    change = np.zeros(len(starts) + 1, np.int64)
    np.add.at(change, np.searchsorted(ends, [s["start"] for s in spans], "right"), 1)
    np.add.at(change, np.searchsorted(starts, [s["end"] for s in spans]), -1)
    return np.cumsum(change[:-1]) > 0


@F.arrow_udf(T.StructType([T.StructField("spans", _SPANS), T.StructField("entities", T.ArrayType(T.StringType()))]))
def _scan(column: pa.Array) -> pa.Array:
    spans, entities = [], []
    for text in column:
        text = text.as_py() or ""
        found = find_personal(text)
        spans.append([{"kind": KINDS[k], "start": i, "end": j} for i, k, j in found])
        entities.append(sorted({f"{KINDS[k]}:{re.sub('[^a-z0-9@]', '', text[i:j].lower())}" for i, k, j in found}))
    kind = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])
    return pa.StructArray.from_arrays([pa.array(spans, pa.list_(kind)), pa.array(entities, pa.list_(pa.string()))], ["spans", "entities"])


def _text_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different words of each text, but for those in its entities."""
    for batch in batches:
        for text_id, text, spans in zip(*(c.to_pylist() for c in batch.columns)):
            hashes, starts, ends = _terms(text)
            terms = np.unique(hashes[~_taken(starts, ends, spans)])
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(terms), text_id, np.int64)), pa.array(terms)], ["text_id", "term"])


@F.arrow_udf(_SPANS)
def _places(texts: pa.Array, spans: pa.Array, terms: pa.Array) -> pa.Array:
    """Every place of the given terms in each text, but for those that a span covers already."""
    out = []
    for text, found, wanted in zip(texts, spans, terms):
        places = []
        if wanted.is_valid and text.is_valid:
            hashes, starts, ends = _terms(text.as_py())
            chosen = np.isin(hashes, np.array(wanted.as_py(), np.int64)) & ~_taken(starts, ends, found.as_py())
            places = [{"kind": TERM, "start": i, "end": j} for i, j in zip(starts[chosen].tolist(), ends[chosen].tolist())]
        out.append(places)
    return pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))


def _term_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each stretch hold each word."""
    for batch in batches:
        column = batch.column(0)
        for i, j in slices(column, 1 << 20):
            data, offsets = text_bytes(column.slice(i, j - i))
            words = split_words(_bare(data, offsets), offsets, _TERMS, lower=True)
            if len(words.hashes):
                owner = owners(words.first, np.arange(len(words.hashes))).astype(np.uint64)
                _, once = np.unique(mix(words.hashes + owner * np.uint64(0x9E3779B97F4A7C15)), return_index=True)
                terms, counts = np.unique(words.hashes[once], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(counts)], ["term", "n"])


def personal_spans(docs: DataFrame, disclosure: float = DISCLOSURE, evidence: int = EVIDENCE) -> DataFrame:
    """Spans of personal data and of revealing terms in each document's text.

    Returns ``doc_id``, ``text_id`` (a hash of the text) and ``spans``, in order of start and
    kind, as code points with the end exclusive.  Null and empty texts have none.  A revealing
    term is marked wherever it stands in a text that holds its entity.  Shares are of rows, so
    a copied text weighs as often as it occurs, but equal texts count as one piece of evidence.
    The terms are judged on all rows, so they depend on the corpus.
    """
    text_id = F.xxhash64("text")
    found = cut(
        lambda: docs.select("doc_id", "text", text_id.alias("text_id"), _scan("text").alias("found")).select(
            "doc_id", "text_id", "found.*", F.when(F.size("found.spans") > 0, F.col("text")).alias("text")
        )
    )
    held = found.select("text_id", F.explode("entities").alias("entity")).groupBy("text_id", "entity").agg(F.count("*").alias("copies"))
    # Entities that stand in the same texts reveal alike, so one key serves them all.
    entities = held.groupBy("entity").agg(
        F.sum("copies").alias("n_entity"), F.count("*").alias("n_texts"), F.bit_xor(F.xxhash64("text_id")).alias("group")
    )
    information = -F.log2(F.col("n_entity") / F.lit(float(max(found.count(), 2))))
    # A term in more rows than ``most`` can't reach the threshold, even if it stands beside the entity each time.
    most = F.col("n_entity") * F.pow(F.lit(2.0), (1 - disclosure) * information) * (1 + 1e-9)
    entities = entities.where((F.col("n_texts") >= evidence) & (information > 0)).select("entity", "group", "n_entity", most.alias("most"))
    shared = cut(lambda: held.join(entities, "entity").select("text_id", "copies", "group", "n_entity", "most").distinct())
    highest = shared.agg(F.max("most")).first()[0] or 0.0
    terms = docs.select("text").mapInArrow(_term_documents, "term bigint, n bigint").groupBy("term").agg(F.sum("n").alias("n_term"))
    rare = terms.where(F.col("n_term").between(evidence, highest))
    words = found.where("text is not null").select("text_id", "text", "spans").mapInArrow(_text_terms, "text_id bigint, term bigint")
    pairs = cut(lambda: words.join(rare, "term").distinct().join(shared, "text_id").where("n_term <= most"))
    told = 1 + F.log2(F.col("n_both") / F.col("n_term")) / information
    revealing = (
        pairs.groupBy("group", "term", "n_entity", "n_term")
        .agg(F.count("*").alias("n_texts"), F.sum("copies").alias("n_both"))
        .where((F.col("n_texts") >= evidence) & (told >= disclosure))
        .select("group", "term")
    )
    added = pairs.join(revealing, ["group", "term"]).groupBy(F.col("text_id").alias("of_text")).agg(F.collect_set("term").alias("terms"))
    kinds = F.array(*(F.lit(k) for k in [*KINDS, TERM]))
    place = lambda s: F.struct(s.start, F.array_position(kinds, s.kind), s.end, s.kind.alias("kind"))
    marked = found.join(added, F.col("text_id") == F.col("of_text"), "left").withColumn("added", _places("text", "spans", "terms"))
    joined = F.array_sort(F.transform(F.concat("spans", "added"), place))
    return marked.select(
        "doc_id", "text_id", F.transform(joined, lambda s: F.struct(s.kind.alias("kind"), s.start.alias("start"), s.end.alias("end"))).alias("spans")
    )


@F.arrow_udf(T.StringType())
def _redact(texts: pa.Array, spans: pa.Array) -> pa.Array:
    out = []
    for text, found in zip(texts, spans):
        text, found = text.as_py(), found.as_py()
        if text is not None and found:
            parts, end = [], 0
            for s in found:
                if s["start"] >= end:
                    parts += [text[end : s["start"]], f"[{s['kind'].upper()}]"]
                end = max(end, s["end"])
            text = "".join(parts) + text[end:]
        out.append(text)
    return pa.array(out, pa.string())


def remove_personal(docs: DataFrame, disclosure: float = DISCLOSURE) -> DataFrame:
    """Documents with each span of ``personal_spans`` replaced by its kind, as in ``[EMAIL]``.

    Rows and other columns stay as they are.
    """
    spans = personal_spans(docs, disclosure).where(F.size("spans") > 0).distinct()
    rows = docs.select(F.struct("*").alias("doc"))  # one column, so no name of the input clashes with the spans
    same = F.col("doc.doc_id").eqNullSafe(F.col("doc_id")) & (F.xxhash64("doc.text") == F.col("text_id"))
    text = F.when(F.size("spans") > 0, _redact("doc.text", "spans")).otherwise(F.col("doc.text"))
    return rows.join(spans, same, "left").select(*((text if c == "text" else F.col("doc")[c]).alias(c) for c in docs.columns))


def personal_report(docs: DataFrame) -> DataFrame:
    """Counts of each kind per document, a digest of the pattern matches, and all spans as ``kind:start:end``."""
    show = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    return personal_spans(docs).select(
        "doc_id",
        *map(count, KINDS),
        F.sha2(show(F.filter("spans", lambda s: s.kind != TERM)), 256).alias("base_sha256"),
        show(F.col("spans")).alias("spans"),
        count(TERM),
    )
