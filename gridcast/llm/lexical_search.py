"""Ranked lexical search without an index: an automaton of all query terms reads the documents.

The terms of all queries form one Aho-Corasick automaton, each between two guards so that
only whole terms match. It counts every query term of a document in one pass over its
text, and each term leads to the queries that contain it. A first reading gives the
statistics that the weights need, a second one the scores.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridcast.llm.tables import read_table, stored

TOP_DOCUMENTS = 20

# Longer query tables are searched for in blocks of about this size, each with its own automaton.
BLOCK_BYTES = 1 << 24

# Terms are made of ASCII letters and digits and of all bytes beyond ASCII; all else becomes a guard.
GUARD = b" "
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else GUARD[0] for b in range(256)).lower()

# The weight of a document's length, and how soon further uses of a term stop to count.
LENGTH_SHARE, SATURATION = 25, 12

N_DOCUMENTS, N_TERMS = -1, -2
_term_number = itemgetter(1)


def guarded(text: bytes | None) -> bytes:
    """The terms of a text, A to Z in lower case, with guards before, between and after them."""
    return GUARD + (text or b"").translate(TERM_BYTES) + GUARD


def automaton_of(terms: list[bytes]) -> ahocorasick.Automaton:
    """Finds each term between guards and gives its number. One character stands for one byte."""
    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word((GUARD + term + GUARD).decode("latin-1"), number)
    automaton.make_automaton()
    return automaton


def _read(automaton: ahocorasick.Automaton, text: bytes | None) -> tuple[int, np.ndarray, np.ndarray]:
    """(n, terms, uses): how many terms a text has, and how often it uses which query terms."""
    text = guarded(text)
    found = Counter(map(_term_number, automaton.iter(text.decode("latin-1"))))
    return len(text.split()), np.fromiter(found, np.int64, len(found)), np.fromiter(found.values(), np.int64, len(found))


def _best(rows: np.ndarray, top: int) -> np.ndarray:
    """The `top` rows of each query, of (query, score, doc_id): highest score first, then lowest id."""
    rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
    starts = np.flatnonzero(np.r_[True, rows[0, 1:] != rows[0, :-1]])
    place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.r_[starts, rows.shape[1]]))
    return rows[:, place < top]


def _search(docs: DataFrame, queries: list[bytes], top: int) -> DataFrame:
    """(query, score, doc_id): candidates for the best documents of each query, by its number."""
    spark = docs.sparkSession
    uses = [Counter(guarded(q).split()) for q in queries]
    terms = sorted(set().union(*uses))
    numbers = {term: i for i, term in enumerate(terms)}
    automaton = spark.sparkContext.broadcast(automaton_of(terms)) if terms else None

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_terms = 0
        holding = np.zeros(len(terms), np.int64)
        for batch in batches:
            for text in batch.column(1):
                n, found, _ = _read(automaton.value, text.as_py())
                n_docs, n_terms = n_docs + (n > 0), n_terms + n
                holding[found] += 1
        some = np.flatnonzero(holding)
        yield pa.record_batch(
            [pa.array(np.r_[N_DOCUMENTS, N_TERMS, some]), pa.array(np.r_[n_docs, n_terms, holding[some]])], names=["term", "n"]
        )

    schema = "query long, score long, doc_id long"
    if not terms:
        return spark.createDataFrame([], schema)
    counted = docs.mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n"))
    statistics = dict(map(tuple, counted.collect()))  # a row for each query term at most
    n_docs, n_terms = statistics.get(N_DOCUMENTS, 0), statistics.get(N_TERMS, 0)
    if not n_terms:
        return spark.createDataFrame([], schema)
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * statistics.get(i, 0) + 1))) for i in range(len(terms))]
    # What each term leads to: the queries with it, and its weight times its uses there.
    outputs = sorted((numbers[t], q, weight[numbers[t]] * k) for q, of_query in enumerate(uses) for t, k in of_query.items())
    leads = spark.sparkContext.broadcast(np.array(outputs, np.int64).T)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        term, query, worth = leads.value
        first = np.searchsorted(term, np.arange(len(terms) + 1))
        least = np.ones(len(queries), np.int64)  # what still gets a document among the best so far
        best, new, n_new = np.zeros((3, 0), np.int64), [], 0

        def keep_best() -> np.ndarray:
            kept = _best(np.concatenate([best, *new], axis=1), top)
            last = np.flatnonzero(np.bincount(kept[0], minlength=len(queries)) == top)
            ends = np.searchsorted(kept[0], last, side="right") - 1
            least[last] = kept[1, ends]
            return kept

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                n, found, tf = _read(automaton.value, text.as_py())
                if not len(found) or not doc_id.is_valid:
                    continue
                length = 100 - LENGTH_SHARE + LENGTH_SHARE * n * n_docs // n_terms
                gain = 1_000_000_000 * tf // (1000 * tf + SATURATION * length)
                sizes = first[found + 1] - first[found]
                at = np.arange(sizes.sum()) + np.repeat(first[found] - np.cumsum(sizes) + sizes, sizes)
                scores = np.zeros(len(queries), np.int64)
                np.add.at(scores, query[at], worth[at] * np.repeat(gain, sizes))
                good = np.flatnonzero(scores >= least)
                new.append(np.stack([good, scores[good], np.full(len(good), doc_id.as_py())]))
                n_new += len(good)
                if n_new > 4 * top * len(queries):
                    best, new, n_new = keep_best(), [], 0
        best = keep_best()
        yield pa.record_batch([pa.array(x) for x in best], names=["query", "score", "doc_id"])

    return docs.mapInArrow(score, schema)


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP_DOCUMENTS) -> DataFrame:
    """(item_id, rank, doc_id, score): the `top` documents for each item, of those that score at all.

    `docs` needs doc_id and text, `items` needs item_id and text; other columns are
    ignored. Equal scores rank by doc_id. Null and empty texts have no terms: such
    documents are never found, such items find none. Documents without an id count in
    the statistics and aren't ranked; repeated rows are documents of their own. Items
    that share an id are one item with the terms of all its different texts.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("binary").alias("text"))
    items = stored(
        items.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
        .groupBy("item_id")
        .agg(F.array_join(F.array_sort(F.collect_set("text")), " ").cast("binary").alias("text")),
        "search-items",
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + size // BLOCK_BYTES
    found = None
    for block in range(n_blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(n_blocks)) == block).collect()
        ids = docs.sparkSession.createDataFrame(
            [(i, r.item_id) for i, r in enumerate(rows)], f"query long, item_id {items.schema['item_id'].dataType.simpleString()}"
        )
        part = _search(docs, [bytes(r.text) for r in rows], top).join(ids, "query").drop("query")
        found = part if found is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item_id", "rank", "doc_id", "score")


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents that match each benchmark item best."""
    return best_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
