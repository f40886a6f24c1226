"""Near-duplicate documents by SimHash fingerprints compared around anchor points.

A fingerprint summarises a document's word shingles in 64 bits. Two fingerprints
that differ in at most two bits must be found without comparing all of them. A
covering code supplies anchors: every fingerprint has a nearest anchor, its home,
within the covering radius. A fingerprint within two bits of it lies within that
radius plus two of the same anchor, so it visits every such anchor, and only
fingerprints that meet at somebody's home are compared.

The anchors are pairs of words of the perfect binary Golay code (23 bits, covering
radius 3) over the lower 46 bits. A fingerprint visits about 61 of the 2**24 anchors.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.components import connected_components
from gridcast.llm.tables import read_table, stored

SHINGLE_WORDS = 3
MAX_BITS = 2

BLOCK_BITS = 23
COVERING_RADIUS = 3
GOLAY_POLYNOMIAL = 0b101011100011
HASH_SEED = 42
SLICE = 1 << 18
ROWS_COMPARED = 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of one text, as an unsigned number.

    A bit is set if it is set in over half the shingles' hashes. Texts with fewer
    words than a shingle hash their whole word sequence; without words it is 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    ends = np.cumsum([len(w) + 1 for w in words]).tolist()
    starts = [0, *ends]
    joined = b" ".join(words)
    last = max(1, len(words) - shingle_words + 1)
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(64, np.int64)
    for at in range(0, last, SLICE):
        hashes = np.array(
            [digest(joined[starts[i] : ends[i + width - 1] - 1], HASH_SEED) for i in range(at, min(last, at + SLICE))],
            dtype="<u8",
        )
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > last, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, bits): every document's fingerprint, as a signed 64-bit number."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(1)], dtype=np.uint64)
            yield pa.record_batch([batch.column(0), pa.array(found.view(np.int64))], names=["doc_id", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(of_batches, f"doc_id {kind}, bits bigint")


def _syndromes(values: np.ndarray) -> np.ndarray:
    """Remainders by the code's polynomial; 0 for codewords."""
    rest = values.astype(np.int64)
    for bit in range(BLOCK_BITS - 1, 10, -1):
        rest = np.where(rest >> bit & 1, rest ^ (GOLAY_POLYNOMIAL << (bit - 11)), rest)
    return rest


@lru_cache(maxsize=4)
def _offsets(extra: int) -> tuple[np.ndarray, np.ndarray]:
    """By syndrome and number of bits beyond the covering radius: what leads to an anchor.

    Returns the offsets, grouped, and the bounds of the groups: those of syndrome s
    with e extra bits lie between bounds[s * (extra + 1) + e] and the next bound.
    """
    patterns = np.array(
        [sum(1 << b for b in bits) for n in range(COVERING_RADIUS + extra + 1) for bits in combinations(range(BLOCK_BITS), n)]
    )
    beyond = np.maximum(0, np.bitwise_count(patterns).astype(np.int64) - COVERING_RADIUS)
    group = _syndromes(patterns) * (extra + 1) + beyond
    order = np.argsort(group, kind="stable")
    return patterns[order], np.searchsorted(group[order], np.arange(2048 * (extra + 1) + 1))


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """All numbers of the ranges that begin at `starts`, one range after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def anchors(bits: np.ndarray, max_bits: int = MAX_BITS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, anchor, home): every anchor that each fingerprint visits, and if it is its nearest."""
    offsets, bounds = _offsets(max_bits)
    mask = (1 << BLOCK_BITS) - 1
    low, high = bits & mask, bits >> BLOCK_BITS & mask
    low_group, high_group = (_syndromes(x) * (max_bits + 1) for x in (low, high))
    rows, found, home = [], [], []
    for i in range(max_bits + 1):
        for j in range(max_bits + 1 - i):
            first, second = bounds[low_group + i], bounds[high_group + j]
            n_first, n_second = bounds[low_group + i + 1] - first, bounds[high_group + j + 1] - second
            row = np.repeat(np.arange(len(bits)), n_first * n_second)
            nth = _ranges(np.zeros(len(bits), np.int64), n_first * n_second)
            a = low[row] ^ offsets[first[row] + nth // n_second[row]]
            b = high[row] ^ offsets[second[row] + nth % n_second[row]]
            rows.append(row)
            found.append(b << BLOCK_BITS | a)
            home.append(np.full(len(row), i == j == 0))
    return np.concatenate(rows), np.concatenate(found), np.concatenate(home)


def _tree(members: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members within `max_bits` of each other, fewer than members."""
    left, ends = members, ([], [])
    while len(left) > 1:
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            part, front = front[:ROWS_COMPARED], front[ROWS_COMPARED:]
            near = np.bitwise_count(part[:, None] ^ left[None, :]) <= max_bits
            reached = near.any(axis=0)
            ends[0].append(part[near.argmax(axis=0)[reached]])
            ends[1].append(left[reached])
            front, left = np.concatenate([front, left[reached]]), left[~reached]
    none = members[:0]
    return np.concatenate([none, *ends[0]]), np.concatenate([none, *ends[1]])


def _meet(anchor: np.ndarray, bits: np.ndarray, home: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between the fingerprints of each anchor; rows of one anchor lie together."""
    starts = np.flatnonzero(np.r_[True, anchor[1:] != anchor[:-1]])
    sizes = np.diff(np.r_[starts, len(anchor)])
    homes = np.add.reduceat(home.astype(np.int64), starts)
    single = np.repeat((homes == 1) & (sizes > 1), sizes)
    owner = np.repeat(bits[single & home], sizes[(homes == 1) & (sizes > 1)])
    others = bits[single]
    near = (np.bitwise_count(owner ^ others) <= max_bits) & (owner != others)
    links = [(owner[near], others[near])]
    for k in np.flatnonzero(homes > 1):
        links.append(_tree(bits[starts[k] : starts[k] + sizes[k]], max_bits))
    return np.concatenate([a for a, _ in links]), np.concatenate([b for _, b in links])


def near_links(distinct_bits: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints at `max_bits` or fewer differing bits.

    `distinct_bits` has one column of distinct fingerprints. Not every close pair is
    returned, but every one is connected through links between close pairs.
    """

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            everything = batch.column(0).to_numpy()
            for at in range(0, len(everything), 4096):
                bits = everything[at : at + 4096]
                row, anchor, home = anchors(bits, max_bits)
                yield pa.record_batch([pa.array(anchor), pa.array(bits[row]), pa.array(home)], names=["anchor", "bits", "home"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, bool)]
        for batch in batches:
            rows = [np.concatenate([old, batch.column(i).to_numpy(zero_copy_only=False)]) for i, old in enumerate(kept)]
            if not len(rows[0]):
                continue
            last = np.searchsorted(rows[0], rows[0][-1])  # the last anchor may go on in the next batch
            kept = [x[last:] for x in rows]
            if last:
                yield _links(*_meet(*(x[:last] for x in rows), max_bits))
        if len(kept[0]):
            yield _links(*_meet(*kept, max_bits))

    def _links(a: np.ndarray, b: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(a), pa.array(b)], names=["a", "b"])

    return (
        distinct_bits.mapInArrow(visit, "anchor bigint, bits bigint, home boolean")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(compare, "a bigint, b bigint")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Each document's fingerprint and group of near-duplicates.

    Needs the columns doc_id and text; others are ignored. Returns (doc_id,
    fingerprint, component_id): 16 hex digits, and the smallest doc_id that links of
    `max_bits` or fewer differing bits reach. Null and empty texts have fingerprint
    zero, so they form one group. A repeated doc_id gives a row each time; a null one
    never names a group unless no other member has an id.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = prints.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    roots = stored(connected_components(near_links(first.select("bits"), max_bits)), "components")
    linked = first.join(roots, F.col("bits") == F.col("node"))
    lowest = linked.groupBy("root").agg(F.min("first_id").alias("lowest_id"))
    groups = (
        first.join(roots, F.col("bits") == F.col("node"), "left")
        .join(lowest, "root", "left")
        .select("bits", F.coalesce("lowest_id", "first_id").alias("component_id"))
    )
    return prints.join(groups, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
