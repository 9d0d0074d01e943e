"""Near duplicates by an LSH forest of MinHash signatures.

A signature holds the smallest value of each of many hash functions over a text's word shingles.  The
forest sorts all signatures in several orders, each beginning with other hash functions.  Texts that share
a long prefix in some order are candidates; regions where many share one are compared at greater depth.
Candidates only form clusters; inside each, links are decided on the full shingle sets.  Pairs that the greater depth
or a cluster's size keeps apart are compared afterwards, unless other links join them already.

Texts with the same shingle set are one text to all of this, so copies in any number cost nothing more.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast.llm.components import Sets, components
from polycast.llm.joins import small_side
from polycast.llm.words import WordTable, chunks
from polycast.session import materialize, read_table

WIDTH, PERCENT = 5, 80
#: Orders of the forest, and hash values by which texts of one region agree at least.  A pair of exactly 80 %
#: similarity shares no region with a probability of (1 - 0.8 ** 4) ** 32, under one in ten million.
ORDERS, DEPTH = 32, 4
HASHES = ORDERS * DEPTH
#: Regions of more texts than this are cut at greater depth.  Pairs cut apart are compared later, see ``_crowd_links``.
CROWD = 1024
#: Rows of one region that a task holds at a time.
HELD = 32_768
#: Standard errors below the wanted similarity at which a pair of signatures still counts as a candidate.  A pair
#: of exactly 80 % similarity falls below that with a probability under one in ten million.
MARGIN = 5.7
#: Texts, and shingles of texts, that are compared with each other in one task; larger clusters are cut into blocks.
BLOCK, BLOCK_SHINGLES = 4096, 4_000_000
#: Texts of a cut cluster that every one of its blocks compares with its own, about this many.
HUBS = 32

_RANDOM = np.random.default_rng(20)
_FACTORS = _RANDOM.integers(0, 1 << 31, HASHES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 1 << 32, HASHES, np.uint32)
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _word_hashes() -> WordTable:
    return WordTable(lambda words: np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64), limit=100_000)


def _lower_words(text: bytes) -> list[bytes]:
    return text.lower().split()


def shingle_sets(texts: pa.Array, width: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Hashes of the distinct shingles of each text, as runs of (values, starts).

    A-Z count as a-z.  A text with fewer than ``width`` words has its whole sequence as one shingle; a text
    without words has none.
    """
    table = _word_hashes()
    for first, last, words, starts in chunks(texts, _lower_words):
        h = table(words)
        runs = np.zeros(max(0, len(h) - width + 1), np.uint64)
        for k in range(width):
            runs = (runs ^ (runs >> np.uint64(29))) * _MIX + h[k : k + len(runs)]
        sets = []
        for begin, end in zip(starts[:-1], starts[1:]):
            if end - begin >= width:
                sets.append(np.unique(runs[begin : end - width + 1]))
            elif end > begin:
                sets.append(np.array([xxhash.xxh3_64_intdigest(h[begin:end].tobytes())], np.uint64))
            else:
                sets.append(np.zeros(0, np.uint64))
        yield np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """MinHash values of each non-empty set, a row of ``HASHES`` for each."""
    out = np.empty((len(starts) - 1, HASHES), ">u4")
    low = (values ^ (values >> np.uint64(32))).astype(np.uint32)
    for k in range(HASHES):
        out[:, k] = np.minimum.reduceat(low * _FACTORS[k] + _SHIFTS[k], starts[:-1])
    return out


SIGNED = "doc_id long, n_shingles long, set_hash binary, signature binary"


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for values, starts in shingle_sets(batch.column(1), width):
            sizes = np.diff(starts)
            full = np.flatnonzero(sizes)
            hashes, signed = np.empty((2, len(sizes)), object)
            if len(full):
                own = np.append(starts[full], starts[-1])
                hashes[full] = [xxhash.xxh3_128_digest(values[a:b].tobytes()) for a, b in zip(own[:-1], own[1:])]
                signed[full] = [row.tobytes() for row in signatures(values, own)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0)[at : at + len(sizes)], pa.array(sizes), pa.array(hashes, pa.binary()), pa.array(signed, pa.binary())],
                names=["doc_id", "n_shingles", "set_hash", "signature"])
            at += len(sizes)


def _parts(rows: np.ndarray, first: int, crowd: int) -> list[tuple[int, int]]:
    """Cut a region's sorted rows where they agree least until no part holds over ``crowd``."""
    open_parts, done = [(0, len(rows), first)], []
    while open_parts:
        begin, end, depth = open_parts.pop()
        if end - begin <= crowd:
            done.append((begin, end))
        elif depth == HASHES:
            done += [(b, min(end, b + crowd)) for b in range(begin, end, crowd)]
        else:
            cuts = begin + 1 + np.flatnonzero(rows[begin + 1 : end, depth] != rows[begin : end - 1, depth])
            edges = [begin, *cuts.tolist(), end]
            open_parts += [(b, e, depth + 1) for b, e in zip(edges[:-1], edges[1:])]
    return done


def _candidates(ids: np.ndarray, regions: np.ndarray, rows: np.ndarray, least: float, crowd: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all rows of a region whose signatures agree in a share of ``least`` or more."""
    edges = np.flatnonzero(np.diff(regions)) + 1
    ends = np.empty(len(ids), np.int64)
    for begin, end in zip([0, *edges.tolist()], [*edges.tolist(), len(ids)]):
        if end - begin <= crowd:
            ends[begin:end] = end
        else:
            for b, e in _parts(rows[begin:end], DEPTH, crowd):
                ends[begin + b : begin + e] = begin + e
            ends[begin : end - 1] = np.maximum(ends[begin : end - 1], np.arange(begin + 2, end + 1))
    sets = Sets(len(ids))
    step, here = 1, np.arange(len(ids))
    while len(here := here[here + step < ends[here]]):
        for part in np.array_split(here, len(here) * HASHES // 4_000_000 + 1):
            alike = (rows[part] == rows[part + step]).mean(axis=1) >= least
            for i in part[alike].tolist():
                sets.join(i, i + step)
        step += 1
    lead = np.array([sets.lead(i) for i in range(len(ids))], np.int64)
    linked = np.flatnonzero(lead != np.arange(len(ids)))
    return ids[linked], ids[lead[linked]]


def _region_links(batches: Iterator[pa.RecordBatch], least: float, crowd: int, most: int) -> Iterator[pa.RecordBatch]:
    """Work through rows sorted by region and rotated signature; a region goes on in the next batch."""
    held: list[np.ndarray] = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, HASHES), np.uint32)]

    def links(upto: int) -> pa.RecordBatch:
        a, b = _candidates(*(x[:upto] for x in (held[0], held[1], held[2])), least, crowd)
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    for batch in batches:
        rows = np.frombuffer(b"".join(batch.column("key").to_pylist()), np.uint32).reshape(-1, HASHES)
        new = [batch.column("doc_id").to_numpy(), batch.column("region").to_numpy(), rows]
        held = [np.concatenate(x) for x in zip(held, new)]
        last = int(np.searchsorted(held[1], held[1][-1])) if len(held[1]) else 0
        if last:
            yield links(last)
            held = [x[last:] for x in held]
        elif len(held[0]) > most:
            yield links(len(held[0]))
            held = [x[-1:] for x in held]
    if len(held[0]) > 1:
        yield links(len(held[0]))


def least_agreement(share: float) -> float:
    """Share of hash values in which two signatures agree at least, if their sets may be similar by ``share``."""
    return share - MARGIN * (share * (1 - share) / HASHES) ** 0.5


def _link_block(table: pa.Table, width: int, percent: int) -> pa.Table:
    """Links from ``late`` texts to any text of their cell whose full shingle set is similar enough, as few as join them."""
    table = table.combine_chunks().sort_by("late")
    ids = table.column("doc_id").to_numpy()
    found = list(shingle_sets(table.column("text").combine_chunks() if table.num_rows else pa.array([], pa.string()), width))
    values = np.concatenate([v for v, _ in found])
    sizes = np.concatenate([np.diff(s) for _, s in found])
    owner = np.repeat(np.arange(len(ids)), sizes)
    _, shingle = np.unique(values, return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    posts, begins = owner[order], np.searchsorted(shingle[order], np.arange(shingle.max(initial=-1) + 2))
    starts = np.cumsum([0, *sizes])
    sets = Sets(len(ids))
    for i in np.flatnonzero(table.column("late").to_numpy()).tolist():
        own = shingle[starts[i] : starts[i + 1]]
        own = own[begins[own + 1] - begins[own] > 1]
        shared = np.zeros(len(ids), np.int64)
        for part in np.array_split(own, len(own) // 1000 + 1):
            shared += np.bincount(np.concatenate([posts[:0], *(posts[begins[s] : begins[s + 1]] for s in part)]), minlength=len(ids))
        for j in np.flatnonzero(100 * shared[:i] >= percent * (sizes[i] + sizes[:i] - shared[:i])).tolist():
            sets.join(i, j)
    lead = np.array([sets.lead(i) for i in range(len(ids))], np.int64)
    linked = np.flatnonzero(lead != np.arange(len(ids)))
    return pa.Table.from_arrays([pa.array(ids[linked]), pa.array(ids[lead[linked]])], names=["a", "b"])


def _compare(docs: DataFrame, cells: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between the texts of each cell in ``cells`` (doc_id, component, row, column, late)."""
    cell = ["component", "row", "column"]
    texts = docs.join(small_side(materialize(cells, "cells")), "doc_id").dropDuplicates(["doc_id", *cell])
    return materialize(texts.groupBy(*cell).applyInArrow(lambda table: _link_block(table, width, percent), "a long, b long"), "near-links")


def _blocks(weight: str = "true") -> Column:
    """Number of blocks for those texts of a group that fulfil ``weight``."""
    return F.expr(f"""cast(ceil(greatest(count_if({weight}) / {BLOCK},
        coalesce(sum(n_shingles) FILTER (WHERE {weight}), 0) / {BLOCK_SHINGLES})) AS int)""")


def _own_block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _every_block(blocks: str) -> Column:
    return F.sequence(F.lit(0), F.col(blocks) - 1)


def _cluster_cells(clusters: DataFrame) -> DataFrame:
    """Each text in its own block of its cluster, and a few texts of each cluster in all of its blocks."""
    hub = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit("hub")), F.col("texts")) < HUBS)
    row = F.explode(F.when(hub, _every_block("blocks")).otherwise(F.array(_own_block("blocks"))))
    return clusters.select("doc_id", "component", row.alias("row"), F.lit(0).alias("column"), F.lit(True).alias("late"))


def _crowd_cells(crowds: DataFrame, joined: DataFrame) -> DataFrame:
    """Cells in which texts of a crowd meet all those that no link joins with them yet.

    ``crowds`` (doc_id, component, n_shingles) holds texts of which any two may be similar, ``joined`` (node,
    component) the links found so far.  Most texts of a crowd are usually joined to one large piece, whose texts need
    no further comparison with each other.  Only the texts outside it are ``late``: they meet every text of the crowd.
    """
    piece = joined.select(F.col("node").alias("doc_id"), F.col("component").alias("piece"))
    texts = crowds.join(piece, "doc_id", "left").withColumn("piece", F.coalesce("piece", "doc_id"))
    largest = texts.groupBy("component", "piece").agg(F.count("*").alias("n")).groupBy("component").agg(
        F.max(F.struct("n", "piece"))["piece"].alias("largest"))
    texts = materialize(texts.join(largest, "component").withColumn("late", F.expr("piece != largest")).drop("piece", "largest"), "crowds")
    blocks = texts.groupBy("component").agg(_blocks().alias("all"), _blocks("late").alias("apart")).where("apart > 0")
    texts = texts.join(blocks, "component")
    here = texts.select("doc_id", "component", _own_block("all").alias("row"), F.explode(_every_block("apart")).alias("column"), F.lit(False).alias("late"))
    late = texts.where("late").select("doc_id", "component", F.explode(_every_block("all")).alias("row"), _own_block("apart").alias("column"), "late")
    return here.unionByName(late).groupBy("doc_id", "component", "row", "column").agg(F.max("late").alias("late"))


def group_near(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """Groups of near duplicates in ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Two texts are linked if their sets of ``width``-word shingles share at least ``percent`` % of their
    union; component_id is the smallest doc_id that links lead to, kept marks that document.  Null, empty
    and blank texts have no shingles and are linked with nothing.  Rows with a null doc_id are left out;
    rows that repeat an id and text are marked alike.  An empty table gives no rows.
    """
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = materialize(docs.mapInArrow(lambda it: _sign(it, width), SIGNED), "signatures")
    first = signed.where("n_shingles > 0").groupBy("set_hash").agg(F.min("doc_id").alias("first_id"), F.max("n_shingles").alias("n_shingles"))
    first = materialize(first, "distinct-sets")
    distinct = signed.select("doc_id", "set_hash", "signature").join(
        first.select(F.col("first_id").alias("doc_id"), "set_hash"), ["doc_id", "set_hash"]).select("doc_id", "signature")

    region = F.array(*[F.xxhash64(F.lit(t), F.substring("signature", 4 * DEPTH * t + 1, 4 * DEPTH)) for t in range(ORDERS)])
    placed = distinct.select("doc_id", F.posexplode(region).alias("order", "region"))
    regions = placed.groupBy("region").agg(F.count("*").alias("texts"), F.min("doc_id").alias("lead")).where("texts > 1")
    together = materialize(placed.join(small_side(materialize(regions, "regions")), "region"), "shared-regions")
    key = F.concat(F.expr(f"substring(signature, {4 * DEPTH} * order + 1)"), F.expr(f"substring(signature, 1, {4 * DEPTH} * order)"))
    keyed = together.join(distinct, "doc_id").select("doc_id", "region", key.alias("key"))
    least = least_agreement(percent / 100)
    candidates = keyed.repartition("region").sortWithinPartitions("region", "key").mapInArrow(
        lambda it: _region_links(it, least, CROWD, HELD), "a long, b long")

    sizes = first.select(F.col("first_id").alias("doc_id"), "n_shingles")
    clusters = components(candidates).withColumnRenamed("node", "doc_id").join(sizes, "doc_id")
    blocks = clusters.groupBy("component").agg(F.count("*").alias("texts"), _blocks().alias("blocks"))
    clusters = materialize(clusters.join(blocks, "component"), "clusters")
    joined = components(_compare(docs, _cluster_cells(clusters), width, percent))

    crowded = together.where(F.col("texts") > CROWD).select(F.col("doc_id").alias("a"), F.col("lead").alias("b")).unionByName(
        clusters.where("blocks > 1").select(F.col("doc_id").alias("a"), F.col("component").alias("b")))
    crowds = components(crowded).withColumnRenamed("node", "doc_id").join(sizes, "doc_id")
    links = _compare(docs, _crowd_cells(crowds, joined), width, percent)

    groups = components(links.unionByName(joined.toDF("a", "b"))).select(F.col("node").alias("first_id"), "component")
    first = first.join(groups, "first_id", "left").select("set_hash", F.coalesce("component", "first_id").alias("component"))
    component = F.coalesce("component", "doc_id")
    return signed.select("doc_id", "n_shingles", "set_hash").join(first, "set_hash", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with the smallest doc_id of each group of near duplicates left, and all its columns.

    Rows with a null doc_id cannot be told apart and stay.
    """
    dropped = group_near(docs, width, percent).where("NOT kept").select(F.col("doc_id").alias("_dropped"))
    dropped = small_side(materialize(dropped, "near-copies"))
    return docs.join(dropped, docs["doc_id"] == dropped["_dropped"], "left_anti")


def group_near_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near duplicates of the ``documents`` table on four-word shingles."""
    return group_near(read_table(spark, data_dir, "documents"), width=4)
