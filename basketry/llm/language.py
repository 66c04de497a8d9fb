"""Language of mixed-language text by a linear-chain conditional random field.

Every word gets a score for each language from character n-grams, prefixes, suffixes and
the word itself as lexicon entry; learned transition weights link neighbouring words.
Forward-backward turns them into the probability of each language at each word, and a
document gets the language with the greatest mean over its words.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.llm.arrays import Hasher, mix, owners, ranges, slices, split_words, text_bytes

UNKNOWN = "und"
#: Documents of each language that the model is fitted on: first those of MIN_CHARS to MAX_CHARS, then longer, then shorter ones.
SAMPLE_PER_LANGUAGE = 400
MIN_CHARS, MAX_CHARS = 40, 4000
FEATURES = 1 << 17
#: Words of one chain; a longer text is several chains.
CHAIN = 128
_WORDS = Hasher(5)
_LETTER = np.zeros(256, np.uint8)
_LETTER[65:91] = _LETTER[97:123] = _LETTER[128:] = 1


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray
    transitions: np.ndarray


def _features(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Feature numbers of each word, word after word, and the number of features of each word."""
    n = len(starts)
    sizes = ends - starts
    padded = np.full(int((sizes + 2).sum()), 1, np.uint64)
    begin = np.cumsum(sizes + 2) - sizes - 2
    letters = data[ranges(starts, sizes)].astype(np.uint64)
    letters += np.uint64(32) * ((letters >= 65) & (letters <= 90))
    padded[ranges(begin + 1, sizes)] = letters
    after = np.concatenate([padded[1:], [0, 0, 0]]).astype(np.uint64)
    pairs = padded << np.uint64(8) | after[: len(padded)]
    triples = pairs << np.uint64(8) | after[1 : len(padded) + 1]
    last = begin + sizes + 1
    affixes = np.stack(
        [
            np.uint64(1 << 40) | triples[begin],
            np.uint64(2 << 40) | triples[begin] << np.uint64(8) | padded[np.minimum(begin + 3, last)],
            np.uint64(3 << 40) | triples[np.maximum(last - 2, begin)],
            np.uint64(4 << 40) | triples[np.maximum(last - 3, begin)] << np.uint64(8) | padded[np.maximum(last - 3, begin) + 2],
            hashes,
        ],
        1,
    )
    counts = 2 * (sizes + 1) + affixes.shape[1]
    out = np.empty(int(counts.sum()), np.uint64)
    at = np.cumsum(counts) - counts
    grams = ranges(begin, sizes + 1)
    out[ranges(at, sizes + 1)] = pairs[grams]
    out[ranges(at + sizes + 1, sizes + 1)] = triples[grams] | np.uint64(5 << 40)
    out[(at + 2 * (sizes + 1))[:, None] + np.arange(affixes.shape[1])] = affixes
    return (mix(out) % np.uint64(FEATURES)).astype(np.int64), counts if n else np.zeros(0, np.int64)


def _marginals(scores: np.ndarray, real: np.ndarray, transitions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Label probabilities of padded chains (chains, words, labels), and expected transition counts."""
    local = np.exp(scores - scores.max(2, keepdims=True))
    step, n = np.exp(transitions - transitions.max()), scores.shape[1]
    forward, backward = np.empty_like(local), np.empty_like(local)
    forward[:, 0] = local[:, 0] / local[:, 0].sum(1, keepdims=True)
    backward[:, -1] = 1
    for t in range(1, n):
        forward[:, t] = (forward[:, t - 1] @ step) * local[:, t]
        forward[:, t] /= forward[:, t].sum(1, keepdims=True)
    for t in range(n - 2, -1, -1):
        moved = (local[:, t + 1] * backward[:, t + 1]) @ step.T
        backward[:, t] = np.where(real[:, t + 1, None], moved / moved.sum(1, keepdims=True), 1)
    both = forward * backward
    both /= both.sum(2, keepdims=True)
    pairs = np.zeros_like(step)
    if n > 1:
        joint = forward[:, :-1, :, None] * step * (local * backward)[:, 1:, None, :]
        joint *= real[:, 1:, None, None] / joint.sum((2, 3), keepdims=True)
        pairs = joint.sum((0, 1))
    return both, pairs


def _emissions(features: np.ndarray, counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.add.reduceat(weights[features], np.cumsum(counts) - counts, axis=0)


def fit_language_model(labelled: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, epochs: int = 6) -> LanguageModel:
    """Fit on ``text`` and ``lang`` of at most ``sample`` documents of each language.

    Chains for the fit join stretches of documents in different languages, so transitions
    are learned from text that switches.  Rows with null text or language are left out;
    without any other row the model knows no language.
    """
    size = F.length("text")
    rank = F.when(size.between(MIN_CHARS, MAX_CHARS), 0).when(size > MAX_CHARS, 1).otherwise(2)
    order = Window.partitionBy("lang").orderBy(rank, F.xxhash64("text"))
    rows = (
        labelled.select("text", "lang")
        .where((F.length("text") > 0) & F.col("lang").isNotNull())
        .withColumn("n", F.row_number().over(order))
        .where(F.col("n") <= sample)
        .collect()
    )
    rows.sort(key=lambda r: (r["n"], r["lang"]))
    languages = sorted({r["lang"] for r in rows})
    k = len(languages)
    weights, transitions = np.zeros((FEATURES, k), np.float32), np.zeros((k, k))
    if k < 2:
        return LanguageModel(languages, weights, transitions)
    data, offsets = text_bytes(pa.array([r["text"] for r in rows], pa.string()))
    words = split_words(data, offsets, _WORDS)
    label = np.array([languages.index(r["lang"]) for r in rows])[owners(words.first, np.arange(len(words.starts)))]
    features, counts = _features(data, words.starts, words.ends, words.hashes)
    at = np.cumsum(counts) - counts

    rng = np.random.default_rng(1)
    stretch = np.arange(0, len(label) - 8, 8)
    chain, batch = 32, 64
    grown, moved = np.full((FEATURES, k), 1e-6, np.float32), np.full((k, k), 1e-6)
    for _ in range(epochs):
        rng.shuffle(stretch)
        chains = (stretch[: len(stretch) // 4 * 4].reshape(-1, 4, 1) + np.arange(8)).reshape(-1, chain)
        for i in range(0, len(chains), batch):
            at_word = chains[i : i + batch]
            flat = at_word.ravel()
            f, c = features[ranges(at[flat], counts[flat])], counts[flat]
            scores = _emissions(f, c, weights).reshape(*at_word.shape, k).astype(float)
            found, pairs = _marginals(scores, np.ones(at_word.shape, bool), transitions)
            truth = np.eye(k)[label[at_word]]
            slope = np.repeat((truth - found).reshape(-1, k), c, axis=0)
            used, where = np.unique(f, return_inverse=True)
            step = np.stack([np.bincount(where, slope[:, j]) for j in range(k)], 1) - 1e-3 * weights[used]
            grown[used] += step**2
            weights[used] += 0.2 * step / np.sqrt(grown[used])
            step = np.einsum("ctx,cty->xy", truth[:, :-1], truth[:, 1:]) - pairs - 1e-3 * transitions
            moved += step**2
            transitions += 0.2 * step / np.sqrt(moved)
    return LanguageModel(languages, weights, transitions)


def _label(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """The most probable language of each text, -1 if it has no letter, and its mean probability."""
    data, offsets = text_bytes(column)
    words = split_words(data, offsets, _WORDS)
    n, k = len(words.starts), len(model.languages)
    best, score = np.full(len(column), -1), np.zeros(len(column))
    if not n or not k:
        return best, score
    _, index, inverse = np.unique(words.hashes, return_index=True, return_inverse=True)
    emitted = _emissions(*_features(data, words.starts[index], words.ends[index], words.hashes[index]), model.weights)[inverse]
    lettered = np.add.reduceat(_LETTER[data], words.starts, dtype=np.int64) > 0
    emitted[~lettered] = 0

    sizes = np.diff(words.first)
    chains = -(-sizes // CHAIN)
    begin = np.repeat(words.first[:-1], chains) + CHAIN * ranges(np.zeros(len(chains), np.int64), chains)
    length = np.minimum(np.repeat(words.first[1:], chains) - begin, CHAIN)
    found = np.empty((n, k))
    order = np.argsort(length)
    for part in np.array_split(order, max(1, len(order) // 256)):  # chains of like length share a block
        step = np.arange(length[part].max())
        real = step < length[part, None]
        at = np.where(real, begin[part, None] + step, 0)
        scores = np.where(real[..., None], emitted[at], 0).astype(float)
        found[at[real]] = _marginals(scores, real, model.transitions)[0][real]

    owner = np.repeat(np.arange(len(column)), sizes)
    total = np.stack([np.bincount(owner, found[:, j] * lettered, len(column)) for j in range(k)], 1)
    count = np.bincount(owner, lettered, len(column))
    some = count > 0
    best[some] = total[some].argmax(1)
    score[some] = np.minimum(total[some].max(1) / count[some], 1)
    for i in np.flatnonzero(some):  # symbols outside ASCII count as letters above; look closely where there is nothing else
        text = data[offsets[i] : offsets[i + 1]]
        if not (_LETTER[text] & (text < 128)).any() and not any(map(str.isalpha, text.tobytes().decode())):
            best[i], score[i] = -1, 0
    return best, score


def language(text: Column, model: LanguageModel) -> Column:
    """``struct<lang_pred, score>`` of a text: ``und`` and 0 for null and for text without a letter."""

    @F.arrow_udf("struct<lang_pred:string,score:double>")
    def label(column: pa.Array) -> pa.Array:
        parts = [_label(column.slice(i, j - i), model) for i, j in slices(column)]
        names = np.array([*model.languages, UNKNOWN], object)
        best, score = (np.concatenate(x) for x in zip(*parts))
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    # Otherwise a filter on the result makes Spark label every text once for the filter and once more for the result.
    return label.asNondeterministic()(text)


def document_languages(docs: DataFrame) -> DataFrame:
    """Predict the language of every document with a model that a quarter of the documents never touch.

    ``held_out`` marks that quarter, where crc32 of the id leaves remainder 2 by 4.
    """
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_language_model(docs.where(~held_out))
    return docs.select("doc_id", held_out.alias("held_out"), language(F.col("text"), model).alias("found")).select("doc_id", "held_out", "found.*")
