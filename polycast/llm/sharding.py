"""Sharding through fixed virtual slots.

Records hash into thousands of slots that never change.  A small versioned map says which shard holds
each slot; rebalancing edits the map, so only the records of the moved slots travel.  Records are hashed
by content, which keeps equal texts in one shard.  A slot that alone outweighs a good part of a shard
(a text with very many copies) is cut into parts by record id, and its parts may go to different shards.
"""

from __future__ import annotations

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polycast.session import read_table

SLOTS = 4096
SHARDS = 16
#: Slots over this multiple of the mean, in bytes or rows, are numbered in parts.
PART_OF_MEAN = 4
#: Share of an even shard from which a slot's parts may be spread over shards.
SPREAD_FROM = 0.5
#: Rebalancing stops when the fullest shard exceeds the mean by no more than this share.
TOLERANCE = 0.001


class Part(NamedTuple):
    """A slot, or one part of a heavy slot."""

    slot: int
    part: int
    parts: int
    size: int
    rows: int


def slot_of(text: Column, slots: int = SLOTS) -> Column:
    return F.pmod(F.xxhash64(F.coalesce(text, F.lit(""))), F.lit(slots)).cast("int")


def part_of(doc_id: Column, parts: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit("part"), doc_id), parts).cast("int")


def measure(records: DataFrame, slots: int = SLOTS) -> list[Part]:
    """Bytes and rows of every slot; ``records`` has doc_id, slot and size.

    The driver gets at most ``slots`` rows, and a few more for the parts of heavy slots.
    """
    totals = [F.sum("size").alias("size"), F.count("*").alias("rows")]
    found = {r["slot"]: r for r in records.groupBy("slot").agg(*totals).collect()}
    limits = [PART_OF_MEAN * sum(r[k] for r in found.values()) / slots for k in ("size", "rows")]
    parts = {s: math.ceil(max(r["size"] / limits[0], r["rows"] / limits[1])) for s, r in found.items() if r["rows"] > 1}
    heavy = {s: n for s, n in parts.items() if n > 1}
    out = [Part(s, 0, 1, r["size"], r["rows"]) for s, r in found.items() if s not in heavy]
    if heavy:
        count = F.element_at(F.create_map(*[F.lit(x) for pair in heavy.items() for x in pair]), F.col("slot"))
        cut = records.where(F.col("slot").isin(*heavy)).withColumn("part", part_of(F.col("doc_id"), count))
        out += [Part(r["slot"], r["part"], heavy[r["slot"]], r["size"], r["rows"])
                for r in cut.groupBy("slot", "part").agg(*totals).collect()]
    return sorted(out)


def assign(parts: Iterable[Part], shards: int, current: dict[tuple[int, int], int] | None = None) -> dict[tuple[int, int], int]:
    """Shard of every (slot, part), near equal in bytes.

    Without a ``current`` map, the largest groups of parts go first, each to the emptiest shard.  With one,
    its entries stay where they are, except that groups move from the fullest shard to the emptiest while
    that evens the two out.  New slots go to the emptiest shard.
    """
    parts = list(parts)
    by_slot = defaultdict(list)
    for p in parts:
        by_slot[p.slot].append(p)
    even = sum(p.size for p in parts) / shards
    groups = []
    for own in by_slot.values():
        groups += [own] if sum(p.size for p in own) <= SPREAD_FROM * even else [[p] for p in own]
    weight = {id(g): sum(p.size for p in g) for g in groups}
    groups.sort(key=lambda g: (-weight[id(g)], g[0]))

    held: list[list] = [[] for _ in range(shards)]
    load = [0] * shards
    new = []
    for g in groups:
        at = (current or {}).get((g[0].slot, g[0].part))
        if at is None or at >= shards:
            new.append(g)
        else:
            held[at].append(g)
            load[at] += weight[id(g)]
    emptiest = [(size, s) for s, size in enumerate(load)]
    heapq.heapify(emptiest)
    for g in new:
        size, s = heapq.heappop(emptiest)
        held[s].append(g)
        load[s] = size + weight[id(g)]
        heapq.heappush(emptiest, (load[s], s))
    while current:
        full, empty = max(range(shards), key=load.__getitem__), min(range(shards), key=load.__getitem__)
        gap = load[full] - load[empty]
        if load[full] <= even * (1 + TOLERANCE):
            break
        moves = [g for g in held[full] if 0 < weight[id(g)] < gap]
        if not moves:
            break
        g = min(moves, key=lambda g: (abs(gap / 2 - weight[id(g)]), g[0]))
        held[full].remove(g)
        held[empty].append(g)
        load[full] -= weight[id(g)]
        load[empty] += weight[id(g)]
    return {(p.slot, p.part): s for s, own in enumerate(held) for g in own for p in g}


MAP_SCHEMA = "version int, slot int, part int, parts int, shard int, first_place long"


def slot_map(spark: SparkSession, parts: list[Part], shards: int = SHARDS, previous: DataFrame | None = None) -> DataFrame:
    """The next version of the slot map: version, slot, part, parts, shard, first_place.

    ``previous`` is an earlier map, whose newest version is edited.  Callers store maps by appending
    versions to a table.  first_place is where the slot's records begin in their shard.
    """
    current, version = None, 0
    if previous is not None:
        rows = previous.collect()
        version = max((r["version"] for r in rows), default=0)
        current = {(r["slot"], r["part"]): r["shard"] for r in rows if r["version"] == version}
    shard = assign(parts, shards, current)
    place, rows = [0] * shards, []
    for p in parts:
        s = shard[p.slot, p.part]
        rows.append((version + 1, p.slot, p.part, p.parts, s, place[s]))
        place[s] += p.rows
    return spark.createDataFrame(rows, MAP_SCHEMA)


def place(records: DataFrame, slots: DataFrame) -> DataFrame:
    """Give each of ``records`` (doc_id, slot, size and more) its shard and its place there, gapless from 0.

    The map has a few thousand rows and goes to every task.  Places are ranks inside a slot's part, by
    doc_id, after the map's first_place, so no task sorts a whole shard.
    """
    counts = slots.groupBy("slot").agg(F.max("parts").alias("parts"))
    parted = records.join(F.broadcast(counts), "slot").withColumn("part", part_of(F.col("doc_id"), F.col("parts")))
    placed = parted.drop("parts").join(F.broadcast(slots.select("slot", "part", "shard", "first_place")), ["slot", "part"])
    own = F.row_number().over(Window.partitionBy("slot", "part").orderBy("doc_id")) - 1
    return placed.withColumn("place", F.col("first_place") + own).drop("first_place")


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, slot, size (UTF-8 bytes and one) and checksum of every row of ``docs`` (doc_id, text)."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select("doc_id", slot_of(text).alias("slot"), (F.octet_length(text) + 1).cast("long").alias("size"),
                       F.crc32(text.cast("binary")).alias("text_crc32"))


def shard(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """Spread ``docs`` (doc_id, text) over ``shards`` near equal in bytes, by a first slot map.

    A null text counts as empty.  Repeated rows are each placed; an empty table gives no rows.
    """
    records = measured(docs)
    return place(records, slot_map(docs.sparkSession, measure(records), shards))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and place of every row of the ``documents`` table."""
    return shard(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"))
