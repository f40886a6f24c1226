"""Vocabulary divergence and lexical search against brute force.

All texts are made up for the tests.
"""

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from gridcast.llm import divergence, lexical_search


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def write(spark, folder, name, rows, schema):
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(4)
    words = ["Sol", "Été", "mar", "x9y", "don't", "ÀÉ", "über", "中文", "I", "\U0001f642ok"] + ["w" + chr(97 + i % 26) + chr(97 + i // 26) for i in range(60)]
    weights = [1 / (1 + i) for i in range(len(words))]
    made = [rng.choice([" ", ", ", "\n", "\x00"]).join(rng.choices(words, weights, k=rng.choice([1, 5, 40, 200]))) for _ in range(300)]
    return made + [None, "", " \n", "--", "sol " * 20000, made[0], made[0]]


def test_divergence_equals_brute_force(spark, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(divergence, "SOURCES_AT_ONCE", 2)
    monkeypatch.setattr(divergence, "BITMAP_TERMS", 64)
    rng = random.Random(1)
    rows = [(i, t, rng.choice(["en", "fr", None]), rng.choice(["a", "b", "c", "é", None]), "x", 1) for i, t in enumerate(texts)]
    rows += [(900, None, "en", "silent", "x", 1), (901, "lonely words", "xx", "a", "x", 1), (902, "more", "xx", "b", "x", 1), (903, "only", "yy", "a", "x", 1)]
    write(spark, tmp_path, "documents", rows, "doc_id long, text string, lang string, source string, term string, count int")
    found = {tuple(r) for r in divergence.source_divergence(spark, str(tmp_path)).collect()}

    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    want = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= 30]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        groups = {s: shares(c) for (group, s), c in counts.items() if group == lang}
        everything = shares(sum((c for (group, _), c in counts.items() if group == lang), Counter()))
        for source, p in groups.items():
            pairs = [(-sum(abs(p[t] - q[t]) for t in kept), other.encode()) for other, q in groups.items() if other != source]
            terms = [(everything[t] - p[t], t.encode()) for t in kept if counts[lang, source][t] and p[t] > everything[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(terms)[:50])):
                want |= {(lang, source, part, item.decode(), -value, i) for i, (value, item) in enumerate(ranked, 1)}
    assert any(r[2] == "term" for r in want) and ("xx", "a", "pair", "b", 0, 1) in want
    assert found == want


def test_shares_are_exact_for_large_counts(spark):
    count, total, n = 10**15 + 1, 9 * 10**15 + 7, 12345
    row = spark.createDataFrame([(count, total, n)], "c long, t long, n long").select(divergence.share("c", "t", "n"))
    assert row.first()[0] == 1 + 10**9 * (count + 5) // (total + 5 * n)


@pytest.mark.parametrize("block_bytes", [1 << 24, 400])
def test_search_equals_brute_force(spark, texts, tmp_path, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    docs = [(i, t, "x", 1) for i, t in enumerate(texts)]
    rng = random.Random(8)
    items = [(i, " ".join(rng.choices(texts[i].split() or ["-"], k=12)), 0) for i in range(25)]
    items += [(50, None, 0), (51, "", 0), (52, "sol sol SOL nowhere", 0), (53, "nowhere", 0), (52, "sol sol SOL nowhere", 1)]
    write(spark, tmp_path, "documents", docs, "doc_id long, text string, item_id string, rank int")
    write(spark, tmp_path, "benchmark", items, "item_id long, text string, doc_id int")
    found = {tuple(r) for r in lexical_search.benchmark_search(spark, str(tmp_path)).collect()}

    terms_of = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
    counts = {i: Counter(terms_of(t)) for i, t, *_ in docs}
    n_docs, n_terms = sum(map(bool, counts.values())), sum(c.total() for c in counts.values())
    holding = Counter(t for c in counts.values() for t in c)
    want = set()
    for item, text in {(i, t) for i, t, _ in items}:
        scores = []
        for doc, c in counts.items():
            m = 75 + 25 * c.total() * n_docs // n_terms
            weight = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
            scores.append((-sum(weight(t) * (10**9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms_of(text) if c[t]), doc))
        want |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:20], 1) if score < 0}
    assert len(want) > 400 and found == want


def test_empty_and_unnamed_rows(spark):
    docs = "doc_id long, text string, lang string, source string"
    items = spark.createDataFrame([(1, "some words")], "item_id long, text string")
    assert divergence.vocabulary_divergence(spark.createDataFrame([], docs)).count() == 0
    assert lexical_search.best_documents(spark.createDataFrame([], docs), items).count() == 0
    rows = spark.createDataFrame([(None, "some words", "a", "b"), (2, "some words", "a", "b"), (3, "other", "a", "b")], docs)
    assert [r.doc_id for r in lexical_search.best_documents(rows, items).collect()] == [2]
    assert lexical_search.best_documents(rows, items.where("item_id = 0")).count() == 0
