"""All stages of the corpus pipeline in a row. All texts are made up for the tests."""

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars int, row long, doc string, shard string"


def write(spark, folder, docs, items):
    tables = {
        "documents": (docs, DOCS),
        "labels": ([], "doc_id long, quality int, toxic int"),
        "benchmark": (items, "item_id long, text string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")


def test_pipeline_on_odd_rows(spark, tmp_path):
    rng = random.Random(5)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 9))) for _ in range(3000)]
    prose = lambda n: " ".join(rng.choices(words, k=n))
    item, copied = prose(20), prose(120)
    good = [prose(100 + i % 50) for i in range(120)]
    texts = [*good, copied, copied, copied, prose(80) + " " + item, None, "", "too short", "same " * 400]
    rows = [(i, t, "en", "ab"[i % 2], 0, -1, "x", "y") for i, t in enumerate(texts)]
    rows += [(None, prose(130), None, None, None, None, None, None), rows[0], (0, prose(140), "en", "a", 0, -1, "x", "y")]
    write(spark, tmp_path, rows, [(1, item), (2, None)])
    found = corpus_pipeline.run(spark, str(tmp_path)).collect()
    texts_found = {r.text for r in found}
    # A mix that wants less of a source leaves documents out, but takes none that a stage has dropped.
    assert texts_found <= {*good, copied, rows[-1][1], rows[-3][1]} and len(texts_found) > 60
    assert {(r.row, r.doc) for r in found} <= {(-1, "x"), (None, None)}
    slots = {}
    for r in found:
        slots.setdefault(r.shard, []).append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_pipeline_without_documents(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
