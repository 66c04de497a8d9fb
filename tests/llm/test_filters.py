"""Quality rules, phrases and fill-in-the-middle texts against plain Python on small made-up rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import pytest

from basketry.llm.infill import infill_digests, infill_documents
from basketry.llm.phrases import PhraseTrie, collocations
from basketry.llm.quality import clean_documents, quality_report

SCHEMA = "doc_id long, text string, lang string, source string, n_words string, row double, rank int, part int"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
MENU = "Home | Shop  | 12 new offers"


def rows() -> list:
    """Made-up texts with shared lines, repeated words, marks, odd white space, null and empty ones."""
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéABñ本", k=rng.randint(1, 4))) for _ in range(60)]
    write = lambda n: " ".join(rng.choices(words, k=n))
    texts = [
        None, "", "\n", " \n \n", "one", "a\nb\na\n\nb", "\na\r\n a\na", "x y z " * 30, "spam " * 80, "<P> stays plain", "a <S", "M> b <M", "é" * 20000,
        "a.b,c;d e!f?g\vh", write(9000), "letters" * 4000,
    ]  # the last two are longer than one piece
    texts += [f"{write(70)}\n{MENU.replace('12', str(i))}\n{write(5)} {{$5}}\n{MENU}" for i in range(30)]
    texts += [f"{MENU}\n" * 9 + write(8) + f"\n{i} " + write(60) for i in range(12)]
    texts += ["\n".join([MENU] + ["Read all about it in our daily letter to you"] * 7) for _ in range(12)]
    made = [(i, t, ("en", "fr", None)[i % 3], ("a", None)[i % 20 == 0], "clash", 0.5, 1, 2) for i, t in enumerate(texts)]
    return made + [made[8], made[-1], made[20], (14, "same id, other text", "en", "a", "", 0.0, 0, 0)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(rows(), SCHEMA).repartition(4).cache()


def normal(line: str) -> tuple:
    return tuple(re.sub("[0-9]", "0", re.sub("[A-Z]", lambda m: m[0].lower(), w)) for w in WORD.findall(line))


def judged() -> list:
    """What the quality rules say of each row, and its text without common lines, by plain counting."""
    holders, hosts = defaultdict(set), defaultdict(set)
    for i, text, _, host, *_ in rows():
        hosts[host].add(i)
        for line in (text or "").split("\n"):
            if normal(line):
                holders[host, normal(line)].add(i)
    out = []
    for i, text, _, host, *_ in rows():
        text = text or ""
        words, lines = WORD.findall(text), text.split("\n")
        full = [x for x in lines if WORD.search(x)]
        windows = Counter(zip(words, words[1:], words[2:]))
        again = {k + j for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for j in range(3)}
        common = [x for x in full if len(holders[host, normal(x)]) > 10 and 100 * len(holders[host, normal(x)]) > len(hosts[host])]
        chars = lambda x: sum(map(len, WORD.findall(x)))
        failed = len(words) < 50 or 100 * len(again) > 50 * len(words)
        kept = not failed and 100 * (chars(text) - sum(map(chars, common))) >= 50 * chars(text)
        numbers = (len(words), chars(text), sum(map(text.count, "#*$%&|<>")), len(full) - len(set(full)), len(again))
        left = "".join(x for x in re.findall(r"[^\n]*\n|[^\n]+$", text) if x.rstrip("\n") not in common)
        out.append(((i, *numbers, failed, kept, len(set(map(normal, common))), sum(map(chars, common))), left))
    return out


def test_quality_rules_equal_plain_counting(docs):
    want = judged()
    assert sorted(tuple(r) for r in quality_report(docs).collect()) == sorted(x for x, _ in want)
    assert {x[7] for x, _ in want} == {True, False} and any(x[-1] and x[7] for x, _ in want)
    cleaned = clean_documents(docs)
    assert cleaned.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in cleaned.collect()) == sorted((x[0], left) for x, left in want if x[7])


def phrase_table(longest: int, least: int, top: int) -> set:
    counts, totals = defaultdict(Counter), Counter()
    for _, text, lang, *_ in rows():
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in range(1, longest + 1):
                counts[lang].update(tuple(words[k : k + size]) for k in range(len(words) - size + 1))
    found = set()
    for lang, of in counts.items():
        frequent = {p: a for p, a in of.items() if a >= least}
        inside = {p[i:j]: a for p, a in sorted(frequent.items(), key=lambda x: x[1]) for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p)}
        scored = []
        for p, a in frequent.items():
            if len(p) > 1 and inside.get(p, 0) < a:
                score, _, l, r = min((1000 * a * totals[lang] // (of[p[:k]] * of[p[k:]]), k, of[p[:k]], of[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        found |= {(lang, n, p.decode(), -a, l, r, totals[lang], -s) for n, (s, a, p, l, r) in enumerate(sorted(scored)[:top], 1)}
    return found


@pytest.mark.parametrize("longest, least, top", [(5, 3, 2000), (3, 8, 7), (2, 5, 50)])
def test_phrases_equal_plain_counting(docs, longest, least, top):
    want = phrase_table(longest, least, top)
    assert want and {tuple(r) for r in collocations(docs, longest, least, top).collect()} == want


def test_trie_bursts_and_gives_up_whole_subtrees():
    rng = random.Random(2)
    phrases = [b"".join(rng.choice([b"aaaa", b"bbbb", b"cccc"]) for _ in range(rng.randint(1, 5))) for _ in range(3000)]
    trie, got = PhraseTrie(burst=8), Counter()
    for k in range(0, len(phrases), 100):
        trie.add(phrases[k : k + 100], [1] * 100)
        if trie.size > 150:
            taken = trie.take(keep=100)
            assert trie.size <= 100 and not {p[:4] for p in taken} & set(trie.root)
            got.update(taken)
    got.update(trie.take())
    assert got == Counter(phrases) and trie.size == 0


def infilled(i: int, text: str) -> tuple:
    digest = hashlib.sha256(f"1:{i}".encode()).hexdigest()
    h = [int(digest[k : k + 8], 16) for k in range(0, 32, 8)]
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    n = len(units)
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_move_and_texts_come_back(docs):
    sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
    made = [(i, text or "", *infilled(i, text or "")) for i, text, *_ in rows()]
    key = lambda r: tuple(map(str, r))
    want = sorted(((i, *values, sha(out), sha(text)) for i, text, *values, out in made), key=key)
    assert sorted((tuple(r) for r in infill_digests(docs).collect()), key=key) == want
    assert {r[2] for r in want} == {"plain", "psm", "spm"}
    assert sorted(tuple(r) for r in infill_documents(docs).collect()) == sorted((i, form, out) for i, _, _, form, _, _, out in made)


def test_empty_tables_and_texts(docs):
    none, blank = docs.limit(0), docs.where("text is null or text = ''")
    for run in (quality_report, clean_documents, collocations, infill_digests, infill_documents):
        assert run(none).collect() == []
    assert {r.n_words for r in quality_report(blank).collect()} == {0}
    assert collocations(blank).collect() == [] and clean_documents(blank).collect() == []
