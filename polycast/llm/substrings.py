"""Removing long repeated passages with suffix arrays.

A byte goes if it lies in a string of ``LENGTH`` bytes that also starts earlier in the corpus.  Sorting
every suffix of a large corpus is out of reach, and needless: strings that occur once have nothing to match.

1. *Anchors.*  Each string of LENGTH bytes has an anchor, the short piece in it with the smallest hash.
   Equal strings have equal anchors, so strings whose anchor occurs once in the corpus are out.
2. *Shards.*  The stretches around repeated anchors are dealt out by anchor: equal strings meet in one task.
   Identical stretches are settled at once; of the others each shard builds a suffix array by
   Larsson-Sadakane refinement and finds equal strings by Kasai's common prefixes.
3. *Crowds.*  An anchor with more stretches than a suffix array covers is that of a very common line.  Its
   strings are dealt out by the hash of the whole string instead: equal ones still meet, in constant memory.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polycast.session import read_table

LENGTH = 100
ANCHOR = 24
#: Bytes of text that are hashed together, and that a suffix array covers, about.
CHUNK_BYTES, SHARD_BYTES = 1 << 16, 1 << 20
#: Rows that a task collects before it passes them on, and strings of crowds that it remembers (about 50 MB each).
MOST_ROWS = 150_000

_TABLE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_MIX = np.uint64(0x9E3779B97F4A7C15)
_LOW = np.uint64((1 << 32) - 1)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """Hash of the ANCHOR = 16 + 8 bytes from each position on."""
    h, by_width = _TABLE[text], {}
    for width in (1, 2, 4, 8):
        h = (h[:-width] * _MIX) ^ (h[width:] + (h[:-width] >> np.uint64(31)))
        by_width[2 * width] = h
    return (h[:-8] * _MIX) ^ (by_width[8][16:] + (h[:-8] >> np.uint64(31)))


def anchored_runs(text: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of starts with one anchor, for texts laid end to end: (anchor, first start, last start + 1).

    ``ends`` are where the texts end; each has at least ``length`` bytes.
    """
    hashes = _gram_hashes(text)
    keys = (hashes & ~_LOW) | np.arange(len(hashes), dtype=np.uint64)
    left, width = length - ANCHOR, 1
    while width <= left:
        keys = np.minimum(keys[:-width], keys[width:])
        left, width = left - width, 2 * width
    if left:
        keys = np.minimum(keys[:-left], keys[left:])
    at = (keys & _LOW).astype(np.int64)
    begins = np.concatenate([[0], ends[:-1]])
    first = np.union1d(np.flatnonzero(np.diff(at)) + 1, begins)
    last = np.append(first[1:], ends[-1])
    last = np.minimum(last, ends[np.searchsorted(ends, first, "right")] - length + 1)
    kept = first < last
    first, last = first[kept], last[kept]
    return hashes[at[first]].astype(np.int64), first, last


def _runs(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, out = batch.column(0).to_numpy(), []
        texts, own, size = [], [], 0
        for i, text in enumerate([*batch.column(1), None]):
            body = text.as_py() if text is not None else b""
            if len(body) >= length:
                texts.append(body)
                own.append(i)
                size += len(body)
            if own and (size >= CHUNK_BYTES or text is None):
                ends = np.cumsum([len(t) for t in texts])
                anchor, first, last = anchored_runs(np.frombuffer(b"".join(texts), np.uint8), ends, length)
                doc = np.searchsorted(ends, first, "right")
                before = np.append(0, ends)[doc]
                out.append((ids[np.array(own)[doc]], anchor, first - before, last - before))
                texts, own, size = [], [], 0
        if out:
            columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "anchor", "first", "last"])


STRETCH = "anchor long, doc_id long, begin long, end long, stretch binary"


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [()] * 5
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary())
    names = ["anchor", "doc_id", "begin", "end", "stretch"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _stretches(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The text around each repeated anchor.  What an earlier row of the batch also has is settled here.

    Settled stretches have no text; they go on under an even spread of anchors.  A run without anchor belongs
    to a crowd: each of its strings goes on by itself, as a digest, under a part of that digest.
    """
    for batch in batches:
        ids, texts = batch.column("doc_id").to_pylist(), batch.column("text")
        runs = batch.column("runs")
        offsets, flat = runs.offsets.to_numpy(), runs.values
        anchor, first, last = (flat.field(k).to_pylist() for k in ("anchor", "first", "last"))
        seen: dict[int, tuple[int, int]] = {}
        strings: dict[bytes, tuple[int, int]] = {}
        rows = []
        for i in sorted(range(len(ids)), key=ids.__getitem__):
            text = texts[i].as_py()
            for r in sorted(range(offsets[i], offsets[i + 1]), key=first.__getitem__):
                begin, end = first[r], last[r] + length - 1
                stretch = text[begin:end]
                at = seen.setdefault(xxhash.xxh3_128_intdigest(stretch), (ids[i], begin))
                if at != (ids[i], begin):
                    rows.append((ids[i] * 0x9E3779B1 + begin, ids[i], begin, end, None))
                elif anchor[r] is not None:
                    rows.append((anchor[r], ids[i], begin, end, stretch))
                else:
                    late = []
                    for start in range(begin, last[r]):
                        digest = xxhash.xxh3_128_digest(text[start : start + length])
                        if strings.setdefault(digest, (ids[i], start)) == (ids[i], start):
                            rows.append((int.from_bytes(digest[:8], "little", signed=True), ids[i], start, start + length, digest))
                        else:
                            late.append(start)
                    spans = _late_spans(np.full(len(late), ids[i]), np.array(late), length)
                    rows += [(doc * 0x9E3779B1 + b, doc, b, e, None) for doc, b, e in spans]
                    if len(strings) > MOST_ROWS:
                        strings.clear()
                if len(rows) > MOST_ROWS:
                    yield _batch(rows)
                    rows = []
        yield _batch(rows)


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions of ``text`` in the order of their first ``depth`` bytes or more.

    Positions start out sorted by eight bytes.  Each round doubles the sorted depth h: within groups that
    are still equal, position i is ordered by the group of i + h.  Only such groups are touched again.
    """
    n = len(text)
    padded = np.append(text, np.zeros(8, np.uint8)).astype(np.uint64)
    key = np.zeros(n, np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k : k + n]
    order = np.argsort(key)
    fresh = np.append(True, np.diff(key[order]) != 0)
    group = np.empty(n + 1, np.int64)
    group[n] = 0
    group[order] = np.maximum.accumulate(np.where(fresh, np.arange(1, n + 1), 0))
    h = 8
    while h < depth:
        alone = fresh & np.append(fresh[1:], True)
        at = np.flatnonzero(~alone)
        if not len(at):
            break
        rows = order[at]
        pair = (group[rows] << 32) | group[np.minimum(rows + h, n)]
        by = np.argsort(pair)
        order[at], pair = rows[by], pair[by]
        fresh[at] = np.append(True, np.diff(pair) != 0)
        group[order[at]] = np.maximum.accumulate(np.where(fresh[at], at + 1, 0))
        h *= 2
    return order


def common_prefixes(text: bytes, order: np.ndarray, begins: np.ndarray, counts: np.ndarray, most: int) -> np.ndarray:
    """Kasai: common prefix, up to ``most`` bytes, of each start with the one before it in ``order``.

    Starts run from each of ``begins`` for ``counts`` positions, and ``order`` holds these only.  If i shares
    h bytes with its forerunner j, then i + 1 shares h - 1 or more with its own, provided that j + 1 is a
    start too and that the two were told apart; so bytes are hardly compared twice.
    """
    before = np.full(len(text) + 1, -1, np.int64)
    before[order] = -2
    is_start = (before == -2).tolist()
    before[order[0]] = -1
    before[order[1:]] = order[:-1]
    shared = np.zeros(len(text), np.int64)
    before = before.tolist()
    for begin, count in zip(begins.tolist(), counts.tolist()):
        h = 0
        for i in range(begin, begin + count):
            j = before[i]
            if j < 0:
                h = 0
                continue
            if text[i : i + most] == text[j : j + most]:
                h = most
            else:
                while h < most and text[i + h] == text[j + h]:
                    h += 1
            shared[i] = h
            h = h - 1 if 0 < h < most and is_start[j + 1] else 0
    return shared[order]


class Shard:
    """Different stretches of one task, to be searched for equal strings."""

    def __init__(self, length: int) -> None:
        self.length = length
        self.clear()

    def clear(self) -> None:
        self.texts: list[bytes] = []
        self.docs: list[int] = []
        self.begins: list[int] = []
        self.size = 0

    def add(self, text: bytes, doc: int, begin: int) -> None:
        self.texts.append(text)
        self.docs.append(doc)
        self.begins.append(begin)
        self.size += len(text)

    def search(self) -> tuple[np.ndarray, np.ndarray]:
        """(doc_id, start) of all strings that also start earlier."""
        sizes = np.array([len(t) for t in self.texts])
        begins = np.cumsum(sizes) - sizes
        counts = sizes - self.length + 1
        text = b"".join(self.texts)
        order = suffix_array(np.frombuffer(text, np.uint8), self.length)
        owner = np.repeat(np.arange(len(sizes)), sizes)
        offset = np.arange(len(text)) - begins[owner]
        order = order[offset[order] < counts[owner[order]]]
        new = common_prefixes(text, order, begins, counts, self.length) < self.length
        doc, start = np.array(self.docs)[owner[order]], (np.array(self.begins)[owner] + offset)[order]
        heads = np.flatnonzero(new)
        group = np.cumsum(new) - 1
        rank = np.empty(len(order), np.int64)
        by = np.lexsort((start, doc))
        rank[by] = np.arange(len(by))
        first = by[np.minimum.reduceat(rank, heads)]
        late = np.ones(len(order), bool)
        late[first] = False
        late &= (doc != doc[first][group]) | (start != start[first][group])
        return doc[late], start[late]


def _late_spans(doc: np.ndarray, start: np.ndarray, length: int) -> list[tuple]:
    """Repeated strings as spans of bytes; neighbouring starts make one span."""
    if not len(doc):
        return []
    by = np.lexsort((start, doc))
    doc, start = doc[by], start[by]
    cut = np.flatnonzero((np.diff(doc) != 0) | (np.diff(start) > 1)) + 1
    first, last = np.append(0, cut), np.append(cut, len(doc)) - 1
    return list(zip(doc[first].tolist(), start[first].tolist(), (start[last] + length).tolist()))


def _spans(batches: Iterator[pa.RecordBatch], length: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Spans to remove, from stretches sorted by anchor, text, document and place."""
    def out(rows: list[tuple]) -> pa.RecordBatch:
        columns = zip(*rows) if rows else [()] * 3
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["doc_id", "begin", "end"])

    shard, stretches = Shard(length), []
    now = last = place = None

    def close_anchor() -> None:
        if len(stretches) > 1:
            for s in stretches:
                shard.add(*s)
        stretches.clear()

    for batch in batches:
        rows = []
        for anchor, doc, begin, end, text in zip(*(c.to_pylist() for c in batch.columns)):
            if text is None:
                rows.append((doc, begin, end))
                continue
            if anchor != now:
                close_anchor()
                if shard.size >= shard_bytes:
                    rows += _late_spans(*shard.search(), length)
                    shard.clear()
                now, last = anchor, None
            if text == last:
                if (doc, begin) != place:
                    rows.append((doc, begin, end))
                continue
            last, place = text, (doc, begin)
            if len(text) >= length:
                stretches.append((text, doc, begin))
        yield out(rows)
    close_anchor()
    if shard.texts:
        yield out(_late_spans(*shard.search(), length))


CLEANED = "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, whole, spans in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "text", "is_copy", "spans"))):
            removed = count = at = 0
            kept = []
            for begin, end in sorted((s["begin"], s["end"]) for s in spans or ()) if not whole else [(0, len(text))]:
                if begin > at or not count:
                    kept.append(text[at:begin])
                    count += 1
                    at = begin
                removed += max(0, end - at)
                at = max(at, end)
            kept.append(text[at:])
            rows.append((doc_id, len(text), removed, count, b"".join(kept)))
        columns = zip(*rows) if rows else [()] * 5
        kinds = [pa.int64()] * 4 + [pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                         names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def shared_stretches(texts: DataFrame, searched: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Stretches of ``texts`` around the anchors that ``searched``, all or some of its rows, has repeatedly.

    Those of one anchor that have text hold no more than ``shard_bytes`` together, but for equal ones.
    """
    runs = searched.select("doc_id", "text").mapInArrow(
        lambda it: _runs(it, length), "doc_id long, anchor long, first long, last long")
    repeated = runs.withColumn("places", F.count("*").over(Window.partitionBy("anchor"))).where("places > 1")
    anchor = F.when(F.col("places") <= shard_bytes // (2 * length - ANCHOR), F.col("anchor")).alias("anchor")
    by_doc = repeated.groupBy("doc_id").agg(F.collect_list(F.struct(anchor, "first", "last")).alias("runs"))
    return texts.join(by_doc, "doc_id").mapInArrow(lambda it: _stretches(it, length), STRETCH)


def remove_repeats(docs: DataFrame, length: int = LENGTH, shard_bytes: int = SHARD_BYTES) -> DataFrame:
    """Cut from every text of ``docs`` (doc_id, text) what an earlier text, or an earlier place in it, also has.

    Texts are UTF-8 bytes in the order of doc_id.  Every byte goes that lies in a string of ``length`` bytes
    which also starts earlier; strings are judged on the texts as given and never run on into the next text.
    Returns doc_id, n_bytes, n_removed, n_spans (runs of removed bytes) and kept, the bytes that stay.
    A null text counts as empty.  Rows that repeat an id and text are one text and get equal results; a row
    without doc_id is left whole.  An empty table gives no rows.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("text"))
    known = texts.where("doc_id IS NOT NULL")
    hashed = known.select("doc_id", F.sha2("text", 256).alias("hash"), F.length("text").alias("n"))
    hashed = hashed.where(F.col("n") >= length)
    firsts = hashed.groupBy("hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("rows"))
    copies = hashed.join(firsts.where("rows > 1"), "hash").where("doc_id != first_id").select("doc_id", F.lit(True).alias("is_copy")).distinct()
    marked = known.join(copies, "doc_id", "left")

    stretches = shared_stretches(known, marked.where("is_copy IS NULL"), length, shard_bytes)
    spans = stretches.repartition("anchor").sortWithinPartitions("anchor", "stretch", "doc_id", "begin").mapInArrow(
        lambda it: _spans(it, length, shard_bytes), "doc_id long, begin long, end long")
    spans = spans.groupBy("doc_id").agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
    cleaned = marked.join(spans, "doc_id", "left").mapInArrow(_remove, CLEANED)
    nameless = texts.where("doc_id IS NULL").select(
        "doc_id", F.length("text").cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.col("text").alias("kept"))
    return cleaned.unionByName(nameless)


def remove_document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated passages of the ``documents`` table, with the hash of what stays instead of the text."""
    cleaned = remove_repeats(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
