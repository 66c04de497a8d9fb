"""Corpus operators on small made-up texts, against brute force or an exact round trip."""

import hashlib
import os
import random
import re

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from basketry.llm import bpe, minhash
from basketry.llm.arrays import text_bytes
from basketry.llm.bpe import encode_documents
from basketry.llm.chat import conversation_digests
from basketry.llm.language import document_languages, fit_language_model, language
from basketry.llm.minhash import near_duplicates
from basketry.llm.mixing import mix_sources
from basketry.llm.personal import find_personal, personal_report, remove_personal
from basketry.llm.repeats import remove_repeats
from basketry.llm.suffixes import remove_copied_bytes
from corpus_pipeline import drop_near_duplicates

SCHEMA = "doc_id long, text string, lang string, source string, label string, rate double"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def texts() -> list:
    """Made-up texts: copies, near copies, shared passages, odd white space, null and empty ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    write = lambda n: " ".join(rng.choices(words, k=n))
    shared, long = write(60), write(700)
    edited = long.split()
    edited[50] = "other"
    return [
        None, "", " \n ", "one", "Two words", long, long, " ".join(edited), f"{write(30)}  {shared}\n{write(9)}", shared.upper(),
        f"{shared}\t{write(40)} {shared}", "x " * 300, "x " * 300, "  a　  b", write(2000), long[:1500], "<|endoftext|> " + shared,
    ]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, None if i % 5 == 0 else f"s{i % 3}", "clash", 0.5) for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


def test_repeated_words_go(docs):
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs).collect()}
    seen = set()
    for i, text in enumerate(texts()):
        words = WORD.findall(text or "")
        gone = set()
        for k in range(len(words) - 19):
            window = tuple(words[k : k + 20])
            if window in seen:
                gone.update(range(k, k + 20))
            seen.add(window)
        assert got[i] == (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))


def test_copied_bytes_go(docs):
    got = {r.doc_id: (r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_copied_bytes(docs).collect()}
    seen = set()
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone, own = bytearray(len(data)), {data[k : k + 50] for k in range(len(data) - 49)}
        for k in range(len(data) - 49):
            if data[k : k + 50] in seen:
                gone[k : k + 50] = b"\1" * 50
        seen |= own
        assert got[i] == (sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))


@pytest.mark.parametrize("hubs, block", [(2, 256), (0, 256), (0, 2)])
def test_near_duplicates_equal_all_pairs(docs, monkeypatch, hubs, block):
    monkeypatch.setattr(minhash, "HUB_ROUNDS", hubs)
    monkeypatch.setattr(minhash, "BLOCK", block)
    sets = []
    for text in texts():
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(sets)))
    for _ in sets:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 85 * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_duplicates(docs).collect()}
    assert got == {i: (len(s), g, g == i) for i, (s, g) in enumerate(zip(sets, group))}


def test_near_copies_that_differ_from_each_other(spark):
    # Made-up edits: each copy is near the original, but no two copies are near each other.
    words = [f"w{k}" for k in range(204)]
    edit = lambda *places: " ".join("other" if k in places else w for k, w in enumerate(words))
    rows = [(k, edit(10 + 5 * k, 190 - 7 * k)) for k in range(1, 13)] + [(50, edit())]
    frame = spark.createDataFrame(rows, "doc_id long, text string")
    sets = {i: {tuple(t.split()[k : k + 5]) for k in range(200)} for i, t in rows}
    near = lambda a, b, p: 100 * len(sets[a] & sets[b]) >= p * len(sets[a] | sets[b])
    assert all(near(i, 50, 90) for i, _ in rows) and not any(near(a, b, 90) for a in range(1, 13) for b in range(1, a))
    assert {r.component_id for r in near_duplicates(frame, 90).collect()} == {1}
    assert {r.component_id for r in near_duplicates(frame.where("doc_id < 50"), 90).collect()} == set(range(1, 13))


def test_long_words_that_mirror_each_other_stay_apart(spark):
    # Made-up words whose polynomial hashes are equal modulo any power of two.
    word = "a"
    for _ in range(10):
        word += word.translate(str.maketrans("ab", "ba"))
    mirrored, rest = word.translate(str.maketrans("ab", "ba")), " ".join(f"w{k}" for k in range(19))
    frame = spark.createDataFrame([(1, f"{word} {rest}"), (2, f"{mirrored} {rest}"), (3, word), (4, mirrored)], "doc_id long, text string")
    assert {r.n_removed for r in remove_repeats(frame).collect()} == {0}
    assert {r.component_id for r in near_duplicates(frame.where("doc_id > 2")).collect()} == {3, 4}
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    assert all(r.decoded == r.text for r in encode_documents(frame.coalesce(1), path).collect())


def test_training_data_has_no_documents_that_share_four_fifths(spark):
    words = [f"w{k}" for k in range(104)]
    edit = lambda *places: " ".join("other" if k in places else w for k, w in enumerate(words))
    # 100 shingles each; an edit replaces five: 90 of 110 are shared (82%), then 85 of 115 (74%).
    rows = [(1, edit()), (2, edit(30, 60)), (3, edit(20, 50, 80))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in drop_near_duplicates(spark, docs, "").collect()) == [1, 3]


def test_documents_without_an_id_stay(spark):
    rows = [(None, "a text of its own that nobody copied"), (None, "one two three four five six"), (1, "one two three four five six"), (2, "one two three four five six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted(rows[:3], key=str)


def test_tokens_equal_the_tokenizer(docs):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole = tokenizers.Tokenizer.from_file(path)
    for r in encode_documents(docs, path).collect():
        assert r.tokens == whole.encode(r.text or "", add_special_tokens=False).ids
        assert r.decoded == (r.text or "")


def test_encoding_and_decoding_alone_equal_the_round_trip(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    both = bpe.bpe_round_trip(F.col("text"), path)
    encoded = docs.select(both["tokens"].alias("a"), both["decoded"].alias("b"), bpe.bpe_encode(F.col("text"), path).alias("c"))
    rows = encoded.select("*", bpe.bpe_decode(F.col("c"), path).alias("d")).collect()
    assert rows and all(r.a == r.c and r.b == r.d for r in rows)


def test_every_text_is_labelled_once_even_behind_a_filter(spark):
    docs = spark.createDataFrame([(1, "the red house", "en"), (2, "das rote Haus", "de")], "doc_id long, text string, lang string")
    model = fit_language_model(docs)
    found = docs.select("doc_id", language(F.col("text"), model).alias("found")).where("found.score > 0.5").select("doc_id", "found.lang_pred")
    assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_tokens_of_texts_cut_anywhere_equal_the_tokenizer(monkeypatch):
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    whole, own = tokenizers.Tokenizer.from_file(path), bpe.ChunkEncoder(path)
    monkeypatch.setattr(bpe, "CHUNK", 5)
    monkeypatch.setattr(bpe, "KEPT_BYTES", 20_000)
    rng = random.Random(1)
    alphabets = ["abc  \n", "ab本語é ", "本語文字", "a'st1 2!\t\r ", "x\u00a0\u3000\u2028 b", "né à\u0301 ", "<|endoftext|> a", "🙂👍🏽 a"]
    texts = ["".join(rng.choices(rng.choice(alphabets), k=rng.randint(0, 300))) for _ in range(1500)]
    texts += ["hello <|endoftext|> there  <|endoftext|>\n", "", "本" * 5000, "  " * 700, " we'll  they're\t'd " * 40]
    for i in range(0, len(texts), 100):
        part = texts[i : i + 100]
        ids, first = own.encode(*text_bytes(pa.array(part)))
        for k, text in enumerate(part):
            assert ids[first[k] : first[k + 1]].tolist() == whole.encode(text, add_special_tokens=False).ids, text


def test_personal_data_is_found_and_replaced(spark):
    # All personal data here is made up.
    text = "write to a.b@mail.example or +44 20 7946 0958 now; 10.0.0.255 and 10.0.0.256; card 4111 1111 1111 1111, not 4111 1111 1111 1112; a@b"
    assert [(k, text[i:j]) for i, k, j in find_personal(text)] == [
        (0, "a.b@mail.example"), (3, "+44 20 7946 0958"), (1, "10.0.0.255"), (2, "4111 1111 1111 1111"),
    ]
    rows = [(i, f"{i} Zorblatt kim@mail.example came {i}", 0) for i in range(3)] + [(i, f"nothing here came {i}", 0) for i in range(3, 60)]
    docs = spark.createDataFrame([*rows, (60, None, 0), (61, "", 0)], "doc_id long, text string, spans int")
    got = {r.doc_id: r.text for r in remove_personal(docs).collect()}
    assert got[1] == "1 [TERM] [EMAIL] came 1" and got[5] == "nothing here came 5" and got[60] is None and len(got) == 62
    assert {r.n_email for r in personal_report(docs).where("doc_id > 2").collect()} == {0}


def test_revealing_terms_go_wherever_they_stand(spark):
    # All personal data here is made up.
    far = "then they went on to talk of other things for a while"
    rows = [(i, f"{i} Zorblatt kim@mail.example {far} with “zorblatt”, {far} ZORBLATT. é") for i in range(3)] + [(i, f"{far} é with {i}") for i in range(3, 60)]
    got = {r.doc_id: r.text for r in remove_personal(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == f"1 [TERM] [EMAIL] {far} with “[TERM]”, {far} [TERM]. é" and got[5] == rows[5][1]


def test_terms_far_from_the_entity_and_numbers_are_judged(spark):
    # All personal data here is made up.
    far = "then they went on to talk of other things for a while"
    long = "Quimby" * 8
    rows = [(i, f"{i} Bo, {long} {far} {far} kim@mail.example {far} no 48-213") for i in range(3)] + [(i, f"{far} no {i}") for i in range(3, 60)]
    got = {r.doc_id: r.text for r in remove_personal(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1] == f"1 [TERM], [TERM] {far} {far} [EMAIL] {far} no [TERM]" and got[5] == rows[5][1]


def test_mixing_repeats_itself_and_meets_the_weights(spark):
    docs = spark.range(6000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), F.when(F.col("id") % 6 > 0, "big").alias("source"), F.lit(1).alias("rate"))
    mixed = mix_sources(docs, exponent=0.0)
    counts = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert abs(counts[None] - 3000) < 250 and abs(counts["big"] - 3000) < 250
    assert mixed.exceptAll(mix_sources(docs.repartition(5), exponent=0.0)).isEmpty()
    assert {r.source for r in mix_sources(docs, {"big": 1.0}).select("source").distinct().collect()} == {"big"}


def test_empty_tables_give_empty_results(docs):
    none = docs.limit(0)
    for run in (remove_repeats, remove_copied_bytes, near_duplicates, personal_report, remove_personal, mix_sources, document_languages):
        assert run(none).count() == 0


def test_language_of_held_out_documents(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01", "documents.parquet"))
    found = document_languages(docs).where("held_out").join(docs.select("doc_id", "lang"), "doc_id")
    assert found.select(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98
    model = fit_language_model(docs)
    odd = spark.createDataFrame([(None,), ("",), ("12 – !",)], "text string").select(language(F.col("text"), model).alias("x"))
    assert {tuple(r.x) for r in odd.collect()} == {("und", 0.0)}


def test_languages_are_learned_from_short_texts_alone(spark):
    # Made-up texts of a few words each.
    rng = random.Random(7)
    words = {"en": "the house and their other thing with that".split(), "de": "das haus und ihre andere sache mit dieser".split()}
    rows = [(i, " ".join(rng.sample(words[lang], 3)), lang) for i, lang in enumerate(["en", "de"] * 100)]
    found = document_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    right = {i: lang for i, _, lang in rows}
    assert sum(r.lang_pred == right[r.doc_id] for r in found) > 190
    few = document_languages(spark.createDataFrame([(1, "a b", "en"), (3, "ß", "de"), (4, " ", "de")], "doc_id long, text string, lang string"))
    assert len(few.collect()) == 3


def test_conversations_survive_formatting(spark):
    # Made-up turns that hold control strings, escaped ones, nulls and ties.
    rows = [
        (1, 1, "assistant", "</s>[INST] <⁠s> <|im_end|>"), (1, 0, "user", "<|im_sep|>é"), (1, 2, "assistant", None), (1, 2, "assistant", "b"),
        (2, 0, None, ""), (3, None, "x<|im_sep|>y", "\n"),
    ]
    got = {r.conv_id: r for r in conversation_digests(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    loss = "</s>[INST] <⁠s> <|im_end|>b"
    assert got[1].turns_sha256 == sha(f"user\n<|im_sep|>é\nassistant\n{loss[:-1]}\nassistant\n\nassistant\nb\n")
    assert (got[1].loss_chars, got[1].loss_sha256) == (len(loss), sha(loss))
    assert got[2].turns_sha256 == sha("\n\n") and got[3].turns_sha256 == sha("x<|im_sep|>y\n\n\n") and got[3].loss_chars == 0
