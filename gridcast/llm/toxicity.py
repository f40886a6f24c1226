"""Toxic documents, found by a support vector machine on a subsequence string kernel.

Insults are disguised by inserted characters and gaps. The kernel compares two words by
the character subsequences they share, each weighted by how tightly it is packed in
both, so a disguised word stays close to the plain one. The kernel is approximated by
its values at landmark words (Nyström), which makes the machine linear and, as the
kernel is a sum over subsequences, gives each subsequence a fixed weight: a word is
scored by looking up its own subsequences, whatever the number of landmarks.

The machine learns from labelled texts, whose labels don't say which words are insults. A
first machine is trained on words that toxic texts hold far more often than others. It
picks the most toxic word of each labelled text, and the machine is trained again with
these words too, each with the label of its text. So it learns rare insults from toxic
texts, and from clean ones the words it had mistaken for insults. A document's score is a
logistic function of what the machine finds in it.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import read_table, stored

# Labelled documents of each class that the model is trained on, at most.
TRAINING_DOCUMENTS = 4000
# Example words at most, and landmarks of each class.
POSITIVE_WORDS, NEGATIVE_WORDS, LANDMARKS = 2000, 8000, 150

# Subsequences of this length within this many characters; each further character costs DECAY.
LENGTH, SPAN, DECAY = 4, 6, 0.6

# Longer words are judged piece by piece.
PIECE, OVERLAP = 32, 6

# a to z have codes of their own, other letters share a few; BEGIN precedes each word; 0 never matches.
LETTERS, SHARED, BEGIN, CODES = 26, 8, 35, 36

PENALTY = 0.01

TOXIC_SCORE = 0.7

# Letters set apart, as in "s t u p i d".
SPACED = re.compile(r"(?<!\S)(?:\w[ .*_-]){3,}\w(?!\S)")
TRIM = ".,;:!?\"'()[]{}#*$%&|<>-_/"
KNOWN_TOKENS, TEXTS_AT_ONCE = 300_000, 500

# Where a subsequence's characters are, from its first one; its weight; what it adds to a word's length.
OFFSETS = [(0, *rest) for rest in combinations(range(1, SPAN), LENGTH - 1)]
WEIGHTS = [DECAY ** (offsets[-1] - LENGTH + 1) for offsets in OFFSETS]
NORMS = np.sqrt([1 + sum(w * w * max(0, n - o[-1]) for o, w in zip(OFFSETS, WEIGHTS)) for n in range(PIECE + 2)])

# Codes of all characters up to the last one with a code of its own kind.
_POINTS = np.arange(0x3000)
CODE_OF = np.where(_POINTS > 191, LETTERS + 1 + _POINTS % SHARED, 0).astype(np.int32)
CODE_OF[ord("a") : ord("z") + 1] = np.arange(1, LETTERS + 1)


def tokens_of(text: str) -> list[str]:
    """Lower-case words as written; spaced-out letters become one more word."""
    return text.lower().split() + [re.sub(r"\W|_", "", s).lower() for s in SPACED.findall(text)]


def pieces_of(token: str) -> list[str]:
    """A token without surrounding punctuation, in overlapping pieces if it is long."""
    word = token.strip(TRIM)
    return [word[at : at + PIECE] for at in range(0, max(1, len(word) - OVERLAP), PIECE - OVERLAP)]


def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(codes, norms): a row of character codes for each word, and what scales it to its length."""
    flat = np.array(words, dtype=np.str_)
    width = max(1, flat.dtype.itemsize // 4)
    points = np.zeros((len(words), width), np.uint32)
    if any(words):
        points[:] = flat.view(np.uint32).reshape(len(words), -1)
    codes = np.zeros((len(words), 1 + width + SPAN), np.int32)
    codes[:, 0] = BEGIN
    codes[:, 1 : width + 1] = CODE_OF[np.minimum(points, len(CODE_OF) - 1)]
    return codes, NORMS[np.count_nonzero(points, axis=1) + 1]


def subsequences(codes: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
    """(keys, weight) for each way to pick a subsequence from each place of each word."""
    width = codes.shape[1] - SPAN
    for offsets, weight in zip(OFFSETS, WEIGHTS):
        keys = codes[:, :width].copy()
        for place, o in enumerate(offsets[1:], 1):
            keys += codes[:, o : o + width] * np.int32(CODES**place)
        yield keys, weight


def look_up(table: np.ndarray, codes: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """The sum of each word's subsequences in a table of weights."""
    return sum(table[keys].sum(axis=1) * weight for keys, weight in subsequences(codes)) / norms


def weigh(landmarks: list[str], shares: np.ndarray) -> np.ndarray:
    """The weight of each subsequence in a sum of landmarks; 0 if it has a character that never matches."""
    table = np.zeros(CODES**LENGTH, np.float32)
    codes, norms = encode(landmarks)
    for keys, weight in subsequences(codes):
        valid = np.all([keys // CODES**place % CODES > 0 for place in range(LENGTH)], axis=0)
        np.add.at(table, keys[valid], np.broadcast_to((weight * shares / norms)[:, None], keys.shape)[valid])
    return table


def kernel(words: list[str], landmarks: list[str]) -> np.ndarray:
    """The kernel's value for each word and landmark."""
    codes, norms = encode(words)
    return np.stack([look_up(weigh([x], np.ones(1)), codes, norms) for x in landmarks], axis=1)


def fit_machine(landmarks: list[str], words: list[str], y: np.ndarray, importance: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """(keys, weights, bias): the weight of each subsequence in the machine trained on `words`.

    `y` is 1 for insults and -1 for others. The squared hinge loss is minimised by solving
    for the examples within the margin until these no longer change. Both classes weigh the
    same; `importance` is that of the words of one class among each other.
    """
    values, vectors = np.linalg.eigh(kernel(landmarks, landmarks))
    keep = values > 1e-6 * values[-1]
    projection = vectors[:, keep] / np.sqrt(values[keep])
    examples = np.hstack([kernel(words, landmarks) @ projection, np.ones((len(words), 1))])
    cost = 0.5 * importance / np.where(y > 0, importance[y > 0].sum(), importance[y < 0].sum())
    ridge = PENALTY * np.eye(examples.shape[1]) * np.r_[np.ones(examples.shape[1] - 1), 1e-3]
    w, active = np.zeros(examples.shape[1]), np.ones(len(y), bool)
    for _ in range(50):
        weighted = examples[active] * cost[active, None]
        w = np.linalg.solve(weighted.T @ examples[active] + ridge, weighted.T @ y[active])
        inside = y * (examples @ w) < 1
        if (inside == active).all():
            break
        active = inside
    table = weigh(landmarks, projection @ w[:-1])
    used = np.flatnonzero(table)
    return used, table[used], float(w[-1])


def fit_logistic(features: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression; the last one is the constant."""
    x = np.hstack([features, np.ones((len(features), 1))])
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.eye(len(w)) * 1e-2, x.T @ (p - y) + 1e-2 * w)
    return w


@dataclass
class TokenScorer:
    """Scores tokens with a trained machine, each distinct one once as long as it is remembered."""

    keys: np.ndarray
    weights: np.ndarray
    bias: float

    def __post_init__(self) -> None:
        self.table = np.zeros(CODES**LENGTH, np.float32)
        self.table[self.keys] = self.weights
        self.known: dict[str, float] = {}

    def score(self, tokens: list[str]) -> np.ndarray:
        """Each token's score: that of its most toxic piece."""
        if len(self.known) > KNOWN_TOKENS:
            self.known.clear()
        pieces = sorted(((p, t) for t in set(tokens).difference(self.known) for p in pieces_of(t)), key=lambda x: len(x[0]))
        for at in range(0, len(pieces), 2000):
            part = pieces[at : at + 2000]
            for (_, token), score in zip(part, (look_up(self.table, *encode([p for p, _ in part])) + self.bias).tolist()):
                self.known[token] = max(score, self.known.get(token, score))
        return np.fromiter(map(self.known.__getitem__, tokens), float, len(tokens))

    def clearest(self, text: str | None) -> str:
        """The most toxic word of a text, or the piece of it that makes it so."""
        pieces = sorted({p for t in tokens_of(text or "") for p in pieces_of(t)}) or [""]
        return pieces[int(self.score(pieces).argmax())]

    def features(self, texts: list[str | None]) -> np.ndarray:
        """What each document is judged by: its insults, their share of the words, and the clearest one."""
        tokens = [tokens_of(t or "") or [""] for t in texts]
        scores = self.score([t for of_text in tokens for t in of_text])
        sizes = np.array([len(t) for t in tokens])
        starts = np.cumsum(sizes) - sizes
        total = np.add.reduceat(np.clip(scores, 0, 1), starts)
        clearest = np.clip(np.maximum.reduceat(scores, starts), -1, 1)
        return np.stack([np.log1p(total), np.log1p(1000 * total / sizes), clearest], axis=1)


def _features(docs: DataFrame, machine: tuple) -> DataFrame:
    """Adds `features` to (doc_id, ..., text) and drops the text."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TokenScorer(*machine)
        for whole in batches:
            for at in range(0, whole.num_rows, TEXTS_AT_ONCE):
                batch = whole.slice(at, TEXTS_AT_ONCE)
                found = scorer.features(batch.column(batch.num_columns - 1).to_pylist())
                columns = [*batch.columns[:-1], pa.array(found.tolist(), pa.list_(pa.float64()))]
                yield pa.record_batch(columns, names=[*batch.schema.names[:-1], "features"])

    kept = "".join(f"{f.name} {f.dataType.simpleString()}, " for f in docs.schema.fields[:-1])
    return docs.mapInArrow(measure, f"{kept}features array<double>")


def example_words(labelled: DataFrame) -> tuple[list[str], np.ndarray, list[str]]:
    """The words that tell documents labelled toxic from the others, how many have each, and others' words."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, toxic = [], []
            for label, text in zip(*(batch.column(c).to_pylist() for c in ("toxic", "text"))):
                words = {p for t in set(tokens_of(text or "")) for p in pieces_of(t) if len(p) > 1}
                found += words
                toxic += [label] * len(words)
            yield pa.record_batch([pa.array(found, pa.string()), pa.array(toxic, pa.int32())], names=["word", "toxic"])

    sizes = {toxic: n for toxic, n in labelled.groupBy("toxic").count().collect()}
    counts = stored(
        labelled.mapInArrow(split, "word string, toxic int")
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")),
        "word-counts",
    )
    # A word counts if chance would hardly put so many of its documents among the toxic ones.
    share = sizes.get(1, 0) / max(1, sum(sizes.values()))
    expected = (F.col("toxic") + F.col("clean")) * share
    surprise = (F.col("toxic") - expected) / F.sqrt(expected * (1 - share) + 0.25)
    positive = counts.where((surprise > 4) & (F.col("toxic") >= 4) & (F.col("toxic") > 5 * F.col("clean"))).orderBy(surprise.desc(), "word").limit(POSITIVE_WORDS)
    negative = counts.where("clean > 0 and toxic <= 2 * clean").orderBy(F.xxhash64("word"), "word").limit(NEGATIVE_WORDS)
    chosen = positive.collect()
    return [r.word for r in chosen], np.array([r.toxic for r in chosen], float), [r.word for r in negative.collect()]


def clearest_words(labelled: DataFrame, machine: tuple) -> DataFrame:
    """(word, toxic, texts): the clearest words of the labelled texts, and how many texts of that label have each."""

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TokenScorer(*machine)
        for batch in batches:
            words = [scorer.clearest(text) for text in batch.column("text").to_pylist()]
            # A toxic text without any likely insult has nothing to teach.
            taught = pa.array((scorer.score(words) > 0) | (np.array(batch.column("toxic")) == 0))
            yield pa.record_batch([pa.array(words, pa.string()), batch.column("toxic")], names=["word", "toxic"]).filter(taught)

    return labelled.mapInArrow(pick, "word string, toxic int").groupBy("word", "toxic").agg(F.count("*").alias("texts"))


def trained_machine(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray, float] | None:
    """The machine trained on labelled texts (toxic, text); None if they hold no telling words."""
    positive, importance, negative = example_words(labelled)
    if not positive or not negative:
        return None
    landmarks = positive[:LANDMARKS] + negative[:LANDMARKS]
    words = positive + negative
    y = np.r_[np.ones(len(positive)), -np.ones(len(negative))]
    importance = np.r_[importance, np.ones(len(negative))]
    machine = fit_machine(landmarks, words, y, importance)
    # One word for each training text at most. The first examples stay, so that no ordinary word becomes an insult.
    picked = clearest_words(labelled, machine).orderBy("word", "toxic").collect()
    return fit_machine(
        landmarks,
        words + [r.word for r in picked],
        np.r_[y, [1.0 if r.toxic else -1.0 for r in picked]],
        np.r_[importance, [float(r.texts) for r in picked]],
    )


def scored(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, score): how likely each document is toxic, from 0 to 1.

    `docs` needs doc_id and text, `labels` doc_id and toxic (1 or 0); other columns are
    ignored. Learns from at most TRAINING_DOCUMENTS labelled documents of each class.
    Null and empty texts are scored as documents without insults. If the labels hold no
    telling words, all documents get the share of toxic labels, or 0 without labels.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").select("doc_id", F.col("toxic").cast("int")).distinct()
    of_class = lambda k: usable.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCUMENTS)
    chosen = stored(of_class(1).union(of_class(0)), "chosen-labels")
    labelled = stored(docs.select("doc_id", "text").join(chosen, "doc_id").select("toxic", "text"), "labelled-texts")
    machine = trained_machine(labelled)
    prior = usable.agg(F.avg("toxic")).first()[0] or 0.0
    if machine is None:
        return docs.select("doc_id", F.lit(prior).alias("score"))
    rows = _features(labelled, machine).collect()  # three numbers for each training document
    weights = fit_logistic(np.array([r.features for r in rows]), np.array([r.toxic for r in rows]))
    # Training takes as many documents of either class; set the constant back to the real share.
    share = sum(r.toxic for r in rows) / len(rows)
    if 0 < share < 1 and 0 < prior < 1:
        weights[-1] += np.log(prior / (1 - prior)) - np.log(share / (1 - share))
    terms = sum((F.get("features", F.lit(k)) * float(w) for k, w in enumerate(weights[:-1])), F.lit(float(weights[-1])))
    return _features(docs.select("doc_id", "text"), machine).select("doc_id", (1 / (1 + F.exp(-terms))).alias("score"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity of all documents; a third of the labels is held out from training, none without a doc_id."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    return scored(read_table(spark, data_dir, "documents"), labels).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= TOXIC_SCORE).cast("int").alias("predicted")
    )
