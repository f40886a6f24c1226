"""Secrets in documents: keys and passwords found by their form and by their randomness.

Base rules find values assigned to telling names, access keys and long hexadecimal
strings. Secrets without such a form are found by two character Markov models, one of
random strings and one of ordinary text, trained on labelled samples: a string counts as
a secret if the first explains it better than the second by a margin of likelihood.
"""

from __future__ import annotations

import base64
import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import read_table

KINDS = ("assign", "access", "hex", "random")

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
)
ACCESS = re.compile("AKIA[A-Z0-9]+")
HEXADECIMAL = re.compile("(?<![0-9a-f])[0-9a-f]{32,}")
MIN_ASSIGNED, MIN_ACCESS = 8, 16

# What the models judge: long strings of the characters that encodings use.
CANDIDATE = re.compile("(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# A secret is likelier to be random by this factor, in nats, for the string and for each character.
MIN_MARGIN, MIN_CHARACTER_MARGIN = 20.0, 0.7

# How many observations the overall frequency of characters stands for.
PRIOR_WEIGHT = 10.0

# Characters with a state of their own; all others share one.
CHARACTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
STATES = len(CHARACTERS) + 1
STATE_OF = np.zeros(256, np.int64)
STATE_OF[np.frombuffer(CHARACTERS.encode(), np.uint8)] = np.arange(1, STATES)

Span = tuple[int, int, str]


def base_spans(text: str) -> list[Span]:
    """(start, end, kind) of what the base rules find."""
    spans = [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    spans += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if len(m[0]) >= MIN_ACCESS]
    return spans + [(m.start(), m.end(), "hex") for m in HEXADECIMAL.finditer(text)]


def _transitions(text: bytes) -> np.ndarray:
    """How often each character state follows each other one."""
    states = STATE_OF[np.frombuffer(text, np.uint8)]
    return np.bincount(states[:-1] * STATES + states[1:], minlength=STATES * STATES)


def _random_samples(value: str) -> bytes:
    """A secret and other random strings made of it, in the usual encodings."""
    digest = hashlib.sha512(value.encode("utf-8", "surrogatepass")).digest()
    forms = [base64.b64encode(digest[:48]), base64.urlsafe_b64encode(digest[16:]), base64.b32encode(digest[:40]), digest.hex().encode()]
    return b" ".join([value.encode("utf-8", "surrogatepass"), *forms])


def train_models(docs: DataFrame) -> np.ndarray:
    """For each pair of characters, how much likelier it is in a random string than in text.

    Documents in which a base rule finds a secret are the labelled samples: what the
    rules find is random, all the rest is ordinary. Without such documents all pairs are
    as likely, and only the base rules find secrets.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((2, STATES * STATES), np.int64)
        for batch in batches:
            for value in batch.column(0):
                text, end = value.as_py(), 0
                for start, stop, kind in sorted(base_spans(text)):
                    secret = text[start:stop].rpartition("=")[2].strip(" '\"") if kind == "assign" else text[start:stop]
                    totals[1] += _transitions(_random_samples(secret))
                    totals[0] += _transitions(text[end:start].encode("utf-8", "surrogatepass"))
                    end = max(end, stop)
                totals[0] += _transitions(text[end:].encode("utf-8", "surrogatepass"))
        pairs = np.flatnonzero(totals.any(axis=0))
        yield pa.record_batch([pa.array(pairs), pa.array(totals[0, pairs]), pa.array(totals[1, pairs])], names=["pair", "ordinary", "random"])

    telling = rf"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|(?-i:AKIA[A-Z0-9]{{12}}|[0-9a-f]{{32}})"
    rows = (
        docs.select("text")
        .where(F.col("text").rlike(telling))
        .mapInArrow(count, "pair long, ordinary long, random long")
        .groupBy("pair")
        .agg(F.sum("ordinary"), F.sum("random"))
        .collect()  # a row for each pair of characters at most
    )
    counts = np.zeros((2, STATES * STATES))
    for pair, ordinary, random in rows:
        counts[:, pair] = ordinary, random
    counts = counts.reshape(2, STATES, STATES)
    # After a rare character, the next one is as likely as it is anywhere.
    anywhere = counts.sum(axis=1, keepdims=True) + 0.5
    anywhere /= anywhere.sum(axis=2, keepdims=True)
    ordinary, random = np.log(
        (counts + PRIOR_WEIGHT * anywhere) / (counts.sum(axis=2, keepdims=True) + PRIOR_WEIGHT)
    )
    return random - ordinary


def random_spans(text: str, margins: np.ndarray) -> list[Span]:
    """(start, end, "random") of the strings that the models take for secrets."""
    found = []
    for m in CANDIDATE.finditer(text):
        states = STATE_OF[np.frombuffer(m[0].encode(), np.uint8)]
        margin = margins[states[:-1], states[1:]].sum()
        if margin >= max(MIN_MARGIN, MIN_CHARACTER_MARGIN * len(states)):
            found.append((m.start(), m.end(), "random"))
    return found


def apart_from(base: list[Span], more: list[Span]) -> list[Span]:
    """Those spans of `more` that touch no character of a base span."""
    base = sorted(base)
    starts, reach = [x[0] for x in base], list(accumulate((x[1] for x in base), max))
    before = ((x, bisect_left(starts, x[1])) for x in more)  # base spans that begin before the end of x
    return [x for x, n in before if not n or reach[n - 1] <= x[0]]


def find_secrets(docs: DataFrame) -> DataFrame:
    """(doc_id, spans): the secrets in each document, as structs of start, end and kind.

    Needs doc_id and text; other columns are ignored. Positions are in code points, the
    end is exclusive, and spans are sorted by start, then by the order of KINDS. A random
    string that a base rule has found already, even in part, is not listed again. Null
    and empty texts have no spans; repeated rows give repeated results.
    """
    margins = train_models(docs)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = []
            for value in batch.column(1):
                text = value.as_py() or ""
                base = base_spans(text)
                more = apart_from(base, random_spans(text, margins))
                ordered = sorted(base + more, key=lambda x: (x[0], KINDS.index(x[2])))
                spans.append([{"start": a, "end": b, "kind": kind} for a, b, kind in ordered])
            kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))
            yield pa.record_batch([batch.column(0), pa.array(spans, kind)], names=["doc_id", "spans"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {id_type}, spans array<struct<start:bigint,end:bigint,kind:string>>"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in all documents: counts, a digest of what the base rules find, and all spans."""
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(count(kind).alias(f"n_{kind}") for kind in KINDS),
        F.sha2(written(F.filter("spans", lambda s: s["kind"] != "random")), 256).alias("base_sha256"),
        written("spans").alias("spans"),
    )
