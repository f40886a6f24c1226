"""Text that repeats across documents, found by a distributed merge sort of suffixes.

A string of a given length repeats if it also starts in a document with a smaller id.
Equal strings have equal suffixes at every place inside them, so only the suffixes at
chosen places need sorting: in every window of that length, the place whose next bytes
have the smallest hash. A suffix is sorted by what follows its place inside the windows
that chose it, then by what precedes it there; together these are its context.

Strings that repeat choose places of equal hashes, and most hashes occur in one document
only. So the hashes are exchanged first, at four bytes each, and the sort leaves out all
places whose hash no other document has.

Tasks sort the contexts of their documents into runs. A run is exchanged front-coded: each
context as the length of the prefix it shares with the one before, and its other bytes. A
loser tree merges the runs; it knows how much every context shares with the last one that
left the tree, so it never compares these bytes again. Neighbours that share their first
bytes then show which windows they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridcast.llm.tables import read_table

REPEAT_BYTES = 50

# Bytes that choose a place by their hash; a power of two.
ANCHOR_BYTES = 16
HASH_FACTOR = 0x9E3779B97F4A7C15
PLACE_BITS = 24

# Windows whose places are chosen at once, contexts in a run, and text for each part of the exchange.
SLICE, RUN_CONTEXTS, PART_BYTES = 1 << 19, 150_000, 1 << 24
# Contexts of a run that are unpacked at a time.
UNPACKED = 1024

# Places whose hashes a task compares at once, and text for each part of their exchange.
RUN_PLACES, HASH_PART_BYTES = 1 << 21, 1 << 26

NO_ID = (1 << 63) - 1
FOUND = "doc long, key long, span long"


def chosen_places(text: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(place, first, last, hash): the chosen places, the windows that chose each, and its hash.

    Equal windows choose the same place within them: of equal hashes, the first one.
    """
    hashes, width = (text.astype(np.uint64) + np.uint64(1)) * np.uint64(HASH_FACTOR), 1
    while width < ANCHOR_BYTES:
        hashes = (hashes[:-width] ^ hashes[:-width] >> np.uint64(29)) * np.uint64(HASH_FACTOR + 2 * width) + hashes[width:]
        width *= 2
    hashes ^= hashes >> np.uint64(32)
    hashes *= np.uint64(HASH_FACTOR)
    least = hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    width, wanted = 1, length - ANCHOR_BYTES + 1
    while width < wanted:
        step = min(width, wanted - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    places = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, places[1:] != places[:-1]])
    places = places[first]
    return places, first, np.r_[first[1:], len(least)] - 1, hashes[places]


def _shared(a: bytes, b: bytes, known: int) -> int:
    """How many bytes two strings share at the start, given that they share `known`."""
    end = min(len(a), len(b))
    while known + 8 <= end and a[known : known + 8] == b[known : known + 8]:
        known += 8
    while known < end and a[known] == b[known]:
        known += 1
    return known


class Run:
    """Contexts in sorted order; `numbers` has the document, its key, the start, and the bytes after the place."""

    def __init__(self, packed: bytes) -> None:
        n = int.from_bytes(packed[:8], "little")
        n_docs, raw_size = np.frombuffer(packed, np.int64, 2, 8).tolist()
        raw = pa.decompress(packed[24:], raw_size, "zstd", asbytes=True)
        docs = np.frombuffer(raw, np.int64, 2 * n_docs).reshape(2, -1)
        at = 16 * n_docs
        doc, start = np.frombuffer(raw, np.int32, 2 * n, at).reshape(2, -1)
        at += 8 * n
        shared, lengths, after = np.frombuffer(raw, np.uint8, 3 * n, at).reshape(3, -1)
        self.bytes = raw
        ends = at + 3 * n + np.cumsum(lengths.astype(np.int64) - shared)
        self.rows = (
            row
            for i in range(0, n, UNPACKED)
            for row in zip(*(x[i : i + UNPACKED].tolist() for x in (shared, ends)), *docs[:, doc[i : i + UNPACKED]].tolist(), *(x[i : i + UNPACKED].tolist() for x in (start, after)))
        )
        self.at, self.context, self.shared, self.row = at + 3 * n, b"", 0, None

    def step(self) -> bool:
        """Go to the next context; false at the end."""
        self.row = next(self.rows, None)
        if self.row is None:
            return False
        self.shared, end = self.row[:2]
        self.context = self.context[: self.shared] + self.bytes[self.at : end]
        self.at = end
        return True


def packed_run(contexts: list[bytes], docs: np.ndarray, starts: np.ndarray, after: np.ndarray) -> bytes:
    """A sorted run, front-coded; the documents, (id, key) in columns, are listed once."""
    lengths = np.fromiter(map(len, contexts), np.int64, len(contexts))
    width = int(lengths.max())
    letters = np.array(contexts, f"S{width}").view(np.uint8).reshape(-1, width)
    differ = np.hstack([letters[1:] != letters[:-1], np.ones((len(contexts) - 1, 1), bool)])
    shared = np.r_[0, np.minimum(differ.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))]
    listed, number = np.unique(docs, axis=1, return_inverse=True)
    tails = b"".join([c[s:] for c, s in zip(contexts, shared.tolist())])
    raw = b"".join([
        listed.astype(np.int64).tobytes(), number.astype(np.int32).tobytes(), starts.astype(np.int32).tobytes(),
        shared.astype(np.uint8).tobytes(), lengths.astype(np.uint8).tobytes(), after.astype(np.uint8).tobytes(), tails,
    ])
    head = np.array([len(contexts), listed.shape[1], len(raw)], np.int64).tobytes()
    return head + pa.Codec("zstd", compression_level=3).compress(raw, asbytes=True)


def merged(runs: list[Run]) -> Iterator[tuple[int, Run]]:
    """(shared, run) in sorted order: the run that is at the next context, and what that shares with the last one.

    A loser tree. Of two contexts, the one that shares more with the last winner is the
    smaller one; only if they share equally much are further bytes compared.
    """
    runs = [run for run in runs if run.step()]
    size = 1 << max(0, len(runs) - 1).bit_length()
    losers: list[Run | None] = [None] * size

    def play(node: int) -> Run | None:
        if node >= size:
            return runs[node - size] if node - size < len(runs) else None
        a, b = play(2 * node), play(2 * node + 1)
        if b is None:
            return a
        a.shared = b.shared = _shared(a.context, b.context, 0)
        if b.context[b.shared :] < a.context[a.shared :]:
            a, b = b, a
        losers[node] = b
        return a

    leaf = {id(run): size + i for i, run in enumerate(runs)}
    winner = play(1) if runs else None
    if winner:
        winner.shared = 0
    while winner is not None:
        yield winner.shared, winner
        node = leaf[id(winner)] >> 1
        if not winner.step():
            winner = None
        while node:
            other = losers[node]
            if other is not None:
                if winner is None:
                    winner, losers[node] = other, None
                elif winner.shared < other.shared:
                    winner, losers[node] = other, winner
                elif winner.shared == other.shared:
                    known = _shared(winner.context, other.context, winner.shared)
                    if other.context[known : known + 1] < winner.context[known : known + 1]:
                        winner, other = other, winner
                        losers[node] = other
                    other.shared = known
            node >>= 1


Context = tuple[bytes, int, int, int, int]  # context, bytes after the place, document, key, start


def _repeats(group: list[Context], length: int) -> Iterator[tuple[int, int, int, int]]:
    """(doc, key, start, end) of what repeats among contexts that share their place's bytes."""
    first: dict[tuple[bytes, int], int] = {}
    for context, after, doc, _, _ in group:
        first[context, after] = min(first.get((context, after), doc), doc)
    windows: dict[bytes, int] = {}
    if len(first) > 1:
        for (context, after), doc in first.items():
            text = context[after:] + context[:after]
            for i in range(len(text) - length + 1):
                window = text[i : i + length]
                windows[window] = min(windows.get(window, doc), doc)
    for context, after, doc, key, start in group:
        if first[context, after] < doc:
            yield doc, key, start, start + len(context)
        elif windows:
            text = context[after:] + context[:after]
            repeats = [i for i in range(len(text) - length + 1) if windows[text[i : i + length]] < doc]
            for n, i in enumerate(repeats):
                # Windows that follow each other make one span.
                begin = i if not n or repeats[n - 1] != i - 1 else begin
                if repeats[n + 1 : n + 2] != [i + 1]:
                    yield doc, key, start + begin, start + i + length


def _spans(doc: np.ndarray, key: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """(doc, key, span) in columns, by document."""
    order = np.lexsort((start, key, doc))
    return np.stack([doc, key, start << 32 | end])[:, order]


def _found(spans: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(column) for column in spans], names=["doc", "key", "span"])


def _places(text: bytes, length: int) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]]:
    """The chosen places of a text, with the offset of each slice of it."""
    letters = np.frombuffer(text, np.uint8)
    for at in range(0, len(text) - length + 1, SLICE):
        yield at, chosen_places(letters[at : at + SLICE + length - 1], length)


def shared_hashes(docs: DataFrame, length: int, total: int) -> DataFrame:
    """(key, hashes): per document, the hashes of places that another document may share.

    A hash is given by its lower half. The upper half deals the hashes into parts of about
    equal size, so the lower half tells nearly all of a part's hashes apart; where it
    doesn't, a place is sorted for nothing.
    """
    parts = 1 + total // HASH_PART_BYTES

    def packed(part: int, known: bool, keys: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        """One row; hashes of one key stand together."""
        first = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        sizes = np.diff(np.r_[first, len(keys)]).astype(np.int32)
        lists = [pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in (keys[first], sizes, hashes)]
        return pa.record_batch([pa.array([part]), pa.array([known]), *lists], names=["part", "known", "keys", "sizes", "hashes"])

    def by_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[int] = []
        found: list[np.ndarray] = []

        def run() -> Iterator[pa.RecordBatch]:
            key, hashes = np.repeat(np.array(keys, np.int64), [len(x) for x in found]), np.concatenate(found)
            order = np.argsort(hashes, kind="stable")
            key, hashes = key[order], hashes[order]
            low = hashes.astype(np.uint32).view(np.int32)
            first = np.flatnonzero(np.r_[True, hashes[1:] != hashes[:-1]])
            # What several documents of a run share is known here; the other runs need it once.
            several = np.minimum.reduceat(key, first) != np.maximum.reduceat(key, first)
            known = np.flatnonzero(np.repeat(several, np.diff(np.r_[first, len(key)])))
            if len(known):
                known = known[np.argsort(key[known], kind="stable")]
                yield packed(int(key[known[0]] % parts), True, key[known], low[known])
            part = (hashes[first] >> np.uint64(32)) % np.uint64(parts)
            order = np.lexsort((key[first], part))
            first, bounds = first[order], np.searchsorted(part[order], np.arange(parts + 1, dtype=np.uint64))
            for p in np.flatnonzero(np.diff(bounds)).tolist():
                own = first[bounds[p] : bounds[p + 1]]
                yield packed(p, False, key[own], low[own])
            keys.clear(), found.clear()

        waiting = 0
        for batch in batches:
            for key, text in zip(batch["key"].to_pylist(), batch["text"]):
                for _, (_, _, _, hashes) in _places(text.as_py(), length):
                    keys.append(key)
                    found.append(hashes)
                    waiting += len(hashes)
                    if waiting > RUN_PLACES:
                        yield from run()
                        waiting = 0
        if found:
            yield from run()

    def rows(keys: np.ndarray, hashes: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(keys), pa.array(hashes)], names=["key", "hash"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs = None, []

        def repeated() -> pa.RecordBatch:
            keys, hashes = (np.concatenate(x) for x in zip(*runs))
            order = np.argsort(hashes, kind="stable")
            same = hashes[order][1:] == hashes[order][:-1]
            shared = order[np.r_[same, False] | np.r_[False, same]]
            return rows(keys[shared], hashes[shared])

        for batch in batches:
            for row in range(len(batch)):
                part, known = batch["part"][row].as_py(), batch["known"][row].as_py()
                keys, sizes, hashes = (batch[c][row].values.to_numpy() for c in ("keys", "sizes", "hashes"))
                keys = np.repeat(keys, sizes)
                if known:
                    yield rows(keys, hashes)
                    continue
                if part != current and runs:
                    yield repeated()
                    runs.clear()
                current = part
                runs.append((keys, hashes))
        if runs:
            yield repeated()

    return (
        docs.select("key", "text")
        .mapInArrow(by_part, "part long, known boolean, keys array<long>, sizes array<int>, hashes array<int>")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(compare, "key long, hash int")
        .groupBy("key")
        .agg(F.collect_list("hash").alias("hashes"))
    )


def repeated_spans(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """(doc, key, span): the bytes of each document that strings of smaller documents cover.

    `docs` has doc, key and text: the document's number, a hash of that and its text, and
    its bytes. A span is start << 32 | end; spans of one document may overlap.
    """
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + total // PART_BYTES

    def sort_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contexts: list[bytes] = []
        numbers: list[np.ndarray] = []

        def row(part: int, known: bool, content: bytes) -> pa.RecordBatch:
            return pa.record_batch([pa.array([part]), pa.array([known]), pa.array([content], pa.binary())], names=["part", "known", "run"])

        def run() -> Iterator[pa.RecordBatch]:
            order = np.array(sorted(range(len(contexts)), key=contexts.__getitem__))
            doc, key, start, after, hashes = np.concatenate(numbers, axis=1)[:, order]
            part = (hashes.view(np.uint64) >> np.uint64(8)) % np.uint64(parts)
            by_part = np.argsort(part, kind="stable")
            texts = [contexts[i] for i in order[by_part].tolist()]
            doc, key, start, after, part = (x[by_part] for x in (doc, key, start, after, part.astype(np.int64)))
            # Of equal contexts only those of the smallest document go on; the others repeat for certain.
            new = np.fromiter(map(bytes.__ne__, texts[1:], texts), bool, len(texts) - 1)
            new = np.r_[True, new | (after[1:] != after[:-1]) | (part[1:] != part[:-1])]
            smallest = np.minimum.reduceat(doc, np.flatnonzero(new))[np.cumsum(new) - 1]
            repeats = np.flatnonzero(doc > smallest)
            ends = start[repeats] + np.fromiter((len(texts[i]) for i in repeats.tolist()), np.int64, len(repeats))
            if len(repeats):
                spans = _spans(doc[repeats], key[repeats], start[repeats], ends)
                yield row(int(spans[0, 0] % parts), True, spans.tobytes())
            kept = np.flatnonzero(doc == smallest)
            bounds = np.searchsorted(part[kept], np.arange(parts + 1))
            for p in np.flatnonzero(np.diff(bounds)).tolist():
                own = kept[bounds[p] : bounds[p + 1]]
                packed = packed_run([texts[i] for i in own.tolist()], np.stack([doc[own], key[own]]), start[own], after[own])
                yield row(p, False, packed)
            contexts.clear(), numbers.clear()

        for batch in batches:
            for doc, key, text, shared in zip(*(batch[c] for c in ("doc", "key", "text", "hashes"))):
                doc, key, text, shared = doc.as_py(), key.as_py(), text.as_py(), np.unique(shared.values.to_numpy())
                for at, chosen in _places(text, length):
                    low = chosen[3].astype(np.uint32).view(np.int32)
                    kept = shared[np.minimum(np.searchsorted(shared, low), len(shared) - 1)] == low
                    place, first, last, hashes = (x[kept] for x in chosen)
                    starts, places, ends = first + at, place + at, last + at + length
                    contexts += [text[b:c] + text[a:b] for a, b, c in zip(starts.tolist(), places.tolist(), ends.tolist())]
                    numbers.append(np.stack([np.full(len(place), doc), np.full(len(place), key), starts, ends - places, hashes.view(np.int64)]))
                    if len(contexts) > RUN_CONTEXTS:
                        yield from run()
        if contexts:
            yield from run()

    def merge(runs: list[Run]) -> Iterator[pa.RecordBatch]:
        found: list[tuple[int, int, int, int]] = []
        group: list[Context] = []
        for shared, run in merged(runs):
            if shared < ANCHOR_BYTES and group:
                if len(group) > 1:
                    found += _repeats(group, length)
                group = []
            _, _, doc, key, start, after = run.row
            group.append((run.context, after, doc, key, start))
        found += _repeats(group, length)
        if found:
            yield _found(_spans(*np.array(found, np.int64).T))

    def merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, runs = None, []
        for batch in batches:
            for part, known, packed in zip(*(column.to_pylist() for column in batch.columns)):
                if known:
                    yield _found(np.frombuffer(packed, np.int64).reshape(3, -1))
                    continue
                if part != current and runs:
                    yield from merge(runs)
                    runs = []
                current = part
                runs.append(Run(packed))
        if runs:
            yield from merge(runs)

    return (
        docs.join(shared_hashes(docs, length, total), "key")
        .mapInArrow(sort_runs, "part long, known boolean, run binary")
        .repartition("part")
        .sortWithinPartitions("part")
        .mapInArrow(merge_parts, FOUND)
    )


def without_repeats(docs: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """(doc_id, n_bytes, removed, kept): each text without what repeats from smaller documents.

    Needs doc_id and text; other columns are ignored. A byte is removed if a string of
    `length` bytes covers it that also starts in a document with a smaller doc_id.
    `removed` lists the removed runs as structs of start and end, in bytes and end
    exclusive; `kept` holds the remaining bytes, which may cut a character in two. Null
    texts are empty. Rows without an id come after all others; rows that share an id
    don't take text from each other.
    """
    keyed = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(NO_ID)).cast("long").alias("doc"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    ).withColumn("key", F.xxhash64("doc", "text"))
    # Both joins with the texts are on this key, so that one shuffle of them serves both.
    found = repeated_spans(keyed, length).groupBy("key").agg(F.collect_list(F.struct("doc", "span")).alias("found"))
    spans = F.sort_array(F.filter("found", lambda x: x["doc"] == F.col("doc"))["span"])

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ends = pa.struct([("start", pa.int64()), ("end", pa.int64())])
        for batch in batches:
            removed, kept = [], []
            for text, packed in zip(batch["text"].to_pylist(), batch["spans"]):
                runs: list[dict[str, int]] = []
                for start, end in ((x >> 32, x & 0xFFFFFFFF) for x in packed.as_py() or ()):
                    if runs and start <= runs[-1]["end"]:
                        runs[-1]["end"] = max(end, runs[-1]["end"])
                    else:
                        runs.append({"start": start, "end": end})
                removed.append(runs)
                starts = [0, *(r["end"] for r in runs)]
                kept.append(b"".join(text[a:b] for a, b in zip(starts, [*(r["start"] for r in runs), len(text)])))
            sizes = pa.array([len(t) for t in batch["text"].to_pylist()], pa.int64())
            yield pa.record_batch(
                [batch["doc_id"], sizes, pa.array(removed, pa.list_(ends)), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"],
            )

    return (
        keyed.join(found, "key", "left")
        .select("doc_id", "text", spans.alias("spans"))
        .mapInArrow(
            remove,
            f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, removed array<struct<start:long,end:long>>, kept binary",
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What goes from each document as passages that repeat from smaller ones are removed."""
    return without_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
