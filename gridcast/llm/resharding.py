"""Resharding that moves the fewest bytes.

Documents lie in old shards and are to fill new ones of given capacities. A minimum-cost
flow from old to new shards, where a byte costs nothing if it stays and its price if it
moves, says how much goes where. The documents of each old shard form blocks; whole
blocks are then sent along the flow, and only shards that gain or lose a block are
written again.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from gridcast.llm.tables import read_table, stored
from gridcast.session import checkpoint_root

OLD_SHARDS = 32
NEW_SHARDS = 40

# What a document takes besides its text.
HEADER_BYTES = 16

# Blocks in an old shard. A block over this share of a new shard is split further.
BLOCKS_PER_SHARD = 256
LARGEST_BLOCK = 0.05

# Documents are dealt into lots by their doc_id. Without an order of their own they are
# numbered by lot, so many lots at a time.
LOTS = 1 << 20
LOTS_PER_STRETCH = 1 << 12


@dataclass
class Block:
    old: int
    bucket: int
    piece: int
    size: int
    new: int = -1


def min_cost_flow(supply: np.ndarray, capacity: np.ndarray, cost: np.ndarray) -> np.ndarray:
    """The cheapest amounts flow[i, j] that take all of `supply` to places with `capacity`.

    Sends as much as possible along the cheapest remaining path until nothing is left.
    """
    flow = np.zeros(cost.shape, np.int64)
    left, room = supply.astype(np.int64), capacity.astype(np.int64)
    if left.sum() > room.sum():
        raise ValueError("the new shards can't hold all bytes")
    while left.any():
        price, back = np.where(left > 0, 0.0, np.inf), np.full(cost.shape[0], -1)
        reach, via = np.full(cost.shape[1], np.inf), np.full(cost.shape[1], -1)
        while True:
            forth = price[:, None] + cost
            nearer = forth.min(axis=0) < reach - 1e-9
            via = np.where(nearer, forth.argmin(axis=0), via)
            reach = np.where(nearer, forth.min(axis=0), reach)
            undo = np.where(flow > 0, reach[None, :] - cost, np.inf)
            cheaper = undo.min(axis=1) < price - 1e-9
            back = np.where(cheaper, undo.argmin(axis=1), back)
            price = np.where(cheaper, undo.min(axis=1), price)
            if not nearer.any() and not cheaper.any():
                break
        end = int(np.where(room > 0, reach, np.inf).argmin())
        path, at = [], end
        while True:
            start = int(via[at])
            path.append((start, at, 1))
            if back[start] < 0:
                break
            at = int(back[start])
            path.append((start, at, -1))
        amount = min([left[start], room[end], *(flow[i, j] for i, j, sign in path if sign < 0)])
        for i, j, sign in path:
            flow[i, j] += sign * amount
        left[start] -= amount
        room[end] -= amount
    return flow


def send_blocks(blocks: list[Block], capacity: np.ndarray, cost: np.ndarray | None = None) -> None:
    """Set each block's new shard, along the flow and with every shard near its capacity."""
    n_old, n_new = 1 + max((b.old for b in blocks), default=0), len(capacity)
    supply = np.zeros(n_old, np.int64)
    for b in blocks:
        supply[b.old] += b.size
    rest = min_cost_flow(supply, capacity, 1.0 - np.eye(n_old, n_new) if cost is None else cost)
    load = np.zeros(n_new, np.int64)
    for b in sorted(blocks, key=lambda b: (-b.size, b.old, b.bucket, b.piece)):
        b.new = int(rest[b.old].argmax())
        rest[b.old, b.new] -= b.size
        load[b.new] += b.size
    _even_out(blocks, load, capacity)


def _even_out(blocks: list[Block], load: np.ndarray, capacity: np.ndarray) -> None:
    """Whole blocks rarely fit the flow exactly: pass on from the fullest to the emptiest shard."""
    held: list[list[Block]] = [[] for _ in capacity]
    for b in blocks:
        held[b.new].append(b)
    for _ in range(len(blocks)):
        over = load - capacity
        full, empty = int(over.argmax()), int(over.argmin())
        gap = over[full] - over[empty]
        fitting = [b for b in held[full] if 0 < b.size < gap]
        if not fitting:
            break
        b = min(fitting, key=lambda b: (abs(2 * b.size - gap), b.old, b.bucket, b.piece))
        held[full].remove(b)
        held[empty].append(b)
        b.new = empty
        load[full] -= b.size
        load[empty] += b.size


def document_bytes(text: Column) -> Column:
    return (F.octet_length(F.coalesce(text, F.lit(""))) + HEADER_BYTES).cast("long")


def _blocks(placed: DataFrame, n_shards: int) -> tuple[list[Block], DataFrame, DataFrame]:
    """The blocks of all old shards, the number of pieces of each bucket, and the rows of each lot.

    There are at most BLOCKS_PER_SHARD blocks for each old shard and 1 / LARGEST_BLOCK
    more for each new one, however many documents there are.
    """
    lots = stored(
        placed.groupBy("old_shard", "bucket", "lot", "stretch").agg(F.sum("size").alias("size"), F.count("*").alias("rows")),
        "shard-lots",
    )
    total = lots.agg(F.sum("size")).first()[0] or 0
    largest = max(1, int(total / n_shards * LARGEST_BLOCK))
    pieces = lots.groupBy("old_shard", "bucket").agg(F.ceil(F.sum("size") / largest).cast("int").alias("pieces"))
    lots = lots.join(F.broadcast(pieces), ["old_shard", "bucket"]).withColumn("piece", F.pmod("lot", "pieces"))
    blocks = lots.groupBy("old_shard", "bucket", "piece").agg(F.sum("size")).collect()
    return [Block(*row) for row in blocks], pieces, lots


def _first_slots(lots: DataFrame, plan: DataFrame) -> DataFrame:
    """(shard, stretch, first_slot): where each stretch begins in each new shard."""
    before = Window.partitionBy("shard").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    return (
        lots.join(F.broadcast(plan), ["old_shard", "bucket", "piece"])
        .groupBy("shard", "stretch")
        .agg(F.sum("rows").alias("rows"))
        .select("shard", "stretch", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first_slot"))
    )


def stored_order(docs: DataFrame) -> tuple[Column, Column]:
    """The order in which the rows of `docs`, read from files, were written: by file, then by row.

    Of two names that number the files of one table, the longer one has the larger number.
    """
    name = docs.metadataColumn("_metadata")["file_name"]
    return F.struct(F.length(name).alias("length"), name.alias("name")), docs.metadataColumn("_metadata")["row_index"]


def reshard(
    docs: DataFrame, old_shard: Column, n_shards: int = NEW_SHARDS, order: tuple[Column, Column] | None = None
) -> DataFrame:
    """Spread documents evenly by bytes over `n_shards`, moving as few bytes as possible.

    `docs` needs doc_id and text; `old_shard` is an expression on it, a number from 0.
    Shards that gain or lose documents are written again, a folder each, in the shared
    checkpoint folder; the others are left as they are. Returns all documents with
    old_shard, shard and slot, which counts from 0 in each shard; input columns of these
    names are replaced. Equal texts of one old shard stay together unless they outgrow a
    block. A null text takes its header alone; repeated rows are documents of their own.

    Slots follow `order`, two expressions on `docs`: a stretch, and the place within it.
    What a shard gets of one stretch is sorted in one task. Without an order, slots
    follow a hash of the doc_id.
    """
    spark = docs.sparkSession
    columns = [c for c in docs.columns if c not in ("old_shard", "shard", "slot")]
    text = F.coalesce("doc.text", F.lit(""))
    lot = F.pmod(F.xxhash64("doc_id", F.lit("lot")), F.lit(LOTS)).cast("int")
    stretch, place = order or (F.floor(lot / LOTS_PER_STRETCH).cast("int"), F.struct(lot.alias("lot"), "doc_id"))
    placed = docs.select(
        F.struct(*columns).alias("doc"),
        old_shard.cast("int").alias("old_shard"),
        lot.alias("lot"),
        stretch.alias("stretch"),
        place.alias("place"),
    ).select(
        "*",
        F.pmod(F.xxhash64(text), F.lit(BLOCKS_PER_SHARD)).cast("int").alias("bucket"),
        document_bytes(text).alias("size"),
    )
    blocks, pieces, lots = _blocks(placed, n_shards)
    send_blocks(blocks, np.full(n_shards, -(-sum(b.size for b in blocks) // n_shards)))
    plan = spark.createDataFrame(
        [(b.old, b.bucket, b.piece, b.new) for b in blocks], "old_shard int, bucket int, piece int, shard int"
    )
    first_slots = stored(_first_slots(lots, plan), "first-slots")
    within = Window.partitionBy("shard", "stretch").orderBy("place")
    moved = (
        placed.join(F.broadcast(pieces), ["old_shard", "bucket"])
        .withColumn("piece", F.pmod("lot", "pieces"))
        .join(F.broadcast(plan), ["old_shard", "bucket", "piece"])
        .join(first_slots, ["shard", "stretch"])
        .repartitionByRange("shard", "stretch")
        .withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1)
        .select("doc.*", "old_shard", "slot", "shard")
    )
    affected = sorted({shard for b in blocks if b.old != b.new for shard in (b.old, b.new)})
    folder = f"{checkpoint_root(spark)}/shards-{uuid.uuid4().hex}"
    is_affected = F.col("shard").isin(affected)
    moved.where(is_affected).write.partitionBy("shard").parquet(folder)
    written = spark.read.schema(moved.schema).parquet(folder)
    if {b.new for b in blocks} <= set(affected):
        return written
    return written.union(moved.where(~is_affected))


def hashed_shard(n_shards: int = OLD_SHARDS) -> Column:
    """The shard of a document where texts are dealt by their hash."""
    return F.pmod(F.xxhash64(F.coalesce("text", F.lit("")), F.lit("shard")), F.lit(n_shards))


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document goes as 32 shards by text hash become 40 of equal size.

    The rows are read from the new shards' files.
    """
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return reshard(docs, hashed_shard()).select(
        "doc_id",
        document_bytes(F.col("text")).alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
