"""Repeated passages against brute force. All texts are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest

from gridcast.llm import repeated_text


def expected(rows, length=50):
    """By brute force: (doc_id, n_bytes, n_removed, n_spans, kept_sha256) of rows (doc_id, text)."""
    first = {}
    texts = [(i if i is not None else float("inf"), (t or "").encode()) for i, t in rows]
    for i, text in texts:
        for at in range(len(text) - length + 1):
            first[text[at : at + length]] = min(first.get(text[at : at + length], i), i)
    result = []
    for (doc_id, _), (i, text) in zip(rows, texts):
        gone = np.zeros(len(text) + 2, bool)
        for at in range(len(text) - length + 1):
            if first[text[at : at + length]] < i:
                gone[1 + at : 1 + at + length] = True
        kept = bytes(b for b, g in zip(text, gone[1:]) if not g)
        result.append((doc_id, len(text), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(result, key=str)


@pytest.mark.parametrize("run_contexts, part_bytes, alphabet", [(400_000, 1 << 25, 26), (50, 3000, 26), (200, 10_000, 2)])
def test_repeats_equal_brute_force(spark, tmp_path, monkeypatch, run_contexts, part_bytes, alphabet):
    monkeypatch.setattr(repeated_text, "RUN_CONTEXTS", run_contexts)
    monkeypatch.setattr(repeated_text, "PART_BYTES", part_bytes)
    monkeypatch.setattr(repeated_text, "SLICE", 300)
    monkeypatch.setattr(repeated_text, "RUN_PLACES", run_contexts)
    monkeypatch.setattr(repeated_text, "HASH_PART_BYTES", part_bytes)
    rng = random.Random(alphabet)
    letters = "abcdefghijklmnopqrstuvwxyz"[:alphabet] + "é\x00 "
    prose = lambda n: "".join(rng.choices(letters, k=n))
    texts = [prose(rng.choice([10, 49, 50, 51, 200, 900])) for _ in range(60)]
    texts += [texts[5 * i] for i in range(8)]
    passages = [prose(n) for n in (30, 48, 49, 50, 51, 60, 90, 140)]
    for _ in range(60):
        texts.append("".join(rng.choice([prose(rng.randint(0, 60)), rng.choice(passages), rng.choice(texts)[:120]]) for _ in range(5)))
    texts += ["a" * 700, "a" * 300, "ab" * 200, "b" + "ab" * 90, None, "", "x", passages[7] * 3]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    rows += [rows[3], (7, texts[9]), (7, prose(80) + passages[6]), (None, texts[11]), (None, passages[7] + prose(20))]
    spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, key int").repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted(map(tuple, repeated_text.repeated_passages(spark, str(tmp_path)).collect()), key=str)
    assert found == expected(rows)


def test_merge_sorts_runs_and_knows_shared_prefixes():
    rng = random.Random(6)
    contexts = ["".join(rng.choices("ab", k=rng.randint(16, 40))).encode() for _ in range(700)]
    runs = []
    for i in range(7):
        own = sorted(contexts[i::7])
        numbers = np.arange(len(own))
        runs.append(repeated_text.Run(repeated_text.packed_run(own, np.stack([numbers, numbers]), numbers, numbers)))
    merged = [(shared, run.context) for shared, run in repeated_text.merged(runs)]
    assert [c for _, c in merged] == sorted(contexts)
    for (_, before), (shared, context) in zip(merged, merged[1:]):
        assert before[:shared] == context[:shared] and before[shared : shared + 1] != context[shared : shared + 1] or before == context


def test_no_documents(spark):
    assert repeated_text.without_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
