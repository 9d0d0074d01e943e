"""Exact duplicates by Patricia tries.

Texts are spread by length and content hash, so equal texts meet in one task.  There, whole texts are
inserted into a compressed radix trie whose terminal nodes hold the smallest id and the number of rows.
Copies within an input task are merged the same way before anything is shuffled: a text with very many
copies reaches its owner once per task, not once per row.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast.llm.joins import small_side
from polycast.session import materialize, read_table

#: Text bytes that a trie holds before its heaviest subtree goes to disk.
TRIE_BYTES = 128 << 20
#: Stands for a null id, and comes after all others.
NO_ID = (1 << 63) - 1


class _Node:
    __slots__ = ("edge", "children", "terminal", "spill")

    def __init__(self, edge: bytes, terminal: int = -1) -> None:
        self.edge, self.terminal = edge, terminal
        self.children: dict[int, _Node] = {}
        self.spill = None


def _common(a: bytes, b: bytes, at: int) -> int:
    """Length of the common beginning of ``a`` and ``b[at:]``."""
    low, high = 0, min(len(a), len(b) - at)
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[at + low : at + middle]:
            low = middle
        else:
            high = middle - 1
    return low


class PatriciaTrie:
    """Byte strings with a terminal number each; equal strings share it.

    ``add`` returns the terminal number, or -1 if the string's subtree is on disk; such strings get their
    numbers from ``finish``, which calls back for each with the string's own tag.
    """

    def __init__(self, most: int = TRIE_BYTES, first: int = 0) -> None:
        self.most, self.held, self.terminals = most, 0, first
        self.root = _Node(b"")

    def add(self, text: bytes, tag: int) -> int:
        node, at = self.root, 0
        while True:
            if node.spill is not None:
                self._write(node.spill, text, tag)
                return -1
            if at == len(text):
                if node.terminal < 0:
                    node.terminal = self._new()
                return node.terminal
            child = node.children.get(text[at])
            if child is None:
                terminal = self._new()
                node.children[text[at]] = _Node(text[at:], terminal)
                self.held += len(text) - at + 200
                if self.held > self.most:
                    self._spill()
                return terminal
            if not text.startswith(child.edge, at):
                shared = _common(child.edge, text, at)
                upper = _Node(child.edge[:shared])
                child.edge = child.edge[shared:]
                upper.children[child.edge[0]] = child
                node.children[text[at]] = child = upper
            at += len(child.edge)
            node = child

    def _new(self) -> int:
        self.terminals += 1
        return self.terminals - 1

    @staticmethod
    def _write(file, text: bytes, tag: int, terminal: int = -1) -> None:
        file.write(np.array([len(text), tag, terminal], np.int64).tobytes() + text)

    @staticmethod
    def _size(node: _Node) -> int:
        total, open_nodes = 0, [node]
        while open_nodes:
            n = open_nodes.pop()
            total += len(n.edge) + 200
            open_nodes += n.children.values()
        return total

    def _spill(self) -> None:
        """Write the heaviest subtree below the first branching to a temporary file and drop it."""
        node, path = self.root, b""
        while len(node.children) == 1 and node.terminal < 0:
            node = next(iter(node.children.values()))
            path += node.edge
        there = [c for c in node.children.values() if c.spill is None and (c.children or c.terminal < 0)] or [
            c for c in node.children.values() if c.spill is None]
        if not there:
            return
        heaviest = max(there, key=self._size)
        self.held -= self._size(heaviest)
        file = tempfile.TemporaryFile()
        below = [(path, heaviest)]
        while below:
            before, n = below.pop()
            text = before + n.edge
            if n.spill is not None:
                n.spill.seek(0)
                while block := n.spill.read(1 << 20):
                    file.write(block)
                n.spill.close()
            if n.terminal >= 0:
                self._write(file, text, -1, n.terminal)
            below += [(text, c) for c in n.children.values()]
        heaviest.children, heaviest.terminal, heaviest.spill = {}, -1, file
        # The node keeps its edge so that later texts still find it; those that leave the edge branch off above.

    def finish(self, found: Callable[[int, int], None]) -> int:
        """Work off all subtrees on disk: ``found(tag, terminal)`` for every string written there.

        Strings that had a terminal before they went to disk are tagged -2 - terminal on their way down.
        """
        open_nodes = [self.root]
        while open_nodes:
            node = open_nodes.pop()
            open_nodes += node.children.values()
            if node.spill is None:
                continue
            below = PatriciaTrie(self.most, self.terminals)
            before: dict[int, int] = {}
            waiting: list[tuple[int, int]] = []

            def settle(tag: int, at: int, before: dict[int, int] = before, waiting: list = waiting) -> None:
                if tag <= -2:
                    before[at] = -2 - tag
                else:
                    waiting.append((tag, at))

            node.spill.seek(0)
            while head := node.spill.read(24):
                length, tag, terminal = np.frombuffer(head, np.int64).tolist()
                tag = tag if terminal < 0 else -2 - terminal
                at = below.add(node.spill.read(length), tag)
                if at >= 0:
                    settle(tag, at)
            node.spill.close()
            self.terminals = below.finish(settle)
            for tag, at in waiting:
                found(tag, before.get(at, at))
        return self.terminals


def _merge(ids: np.ndarray, sizes: np.ndarray, terminal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smallest id and summed size over each row's terminal."""
    count = int(terminal.max(initial=-1)) + 1
    smallest, total = np.full(count, np.iinfo(np.int64).max), np.zeros(count, np.int64)
    np.minimum.at(smallest, terminal, ids)
    np.add.at(total, terminal, sizes)
    return smallest[terminal], total[terminal]


def _ids(column: pa.Array) -> np.ndarray:
    return column.fill_null(NO_ID).to_numpy()


class _Owners:
    """Terminal of every row that a task has read."""

    def __init__(self, most: int) -> None:
        self.trie, self.terminal = PatriciaTrie(most), []

    def read(self, texts: pa.Array) -> None:
        for text in texts:
            self.terminal.append(self.trie.add(text.as_py(), len(self.terminal)))

    def result(self) -> np.ndarray:
        self.trie.finish(self.terminal.__setitem__)
        return np.array(self.terminal, np.int64)


def _merge_in_task(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    """Each row with the number of its text's first row in the batch, its owner; only owners keep the text."""
    row = TaskContext.get().partitionId() << 33
    for batch in batches:
        owners = _Owners(most)
        owners.read(batch.column("body"))
        terminal = owners.result()
        _, first, back = np.unique(terminal, return_index=True, return_inverse=True)
        smallest, total = _merge(_ids(batch.column("doc_id")), np.ones(len(terminal), np.int64), terminal)
        is_owner = np.zeros(len(terminal), bool)
        is_owner[first] = True
        body = pc.if_else(pa.array(is_owner), batch.column("body"), pa.scalar(None, pa.binary()))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("digest"), pa.array(row + first[back]), pa.array(smallest), pa.array(total), body],
            names=["doc_id", "digest", "owner", "smallest", "rows", "body"])
        row += len(terminal)


def _merge_owners(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.RecordBatch]:
    owners, kept = _Owners(most), []
    for batch in batches:
        owners.read(batch.column("body"))
        kept.append([batch.column(k).to_numpy() for k in ("owner", "smallest", "rows")])
    if kept:
        owner, smallest, rows = (np.concatenate(x) for x in zip(*kept))
        keep, size = _merge(smallest, rows, owners.result())
        yield pa.RecordBatch.from_arrays([pa.array(owner), pa.array(keep), pa.array(size)], names=["owner", "keep_id", "group_size"])


def normalised(text: Column) -> Column:
    """Each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def digest(text: Column) -> Column:
    return F.sha2(normalised(text).cast("binary"), 256)


def mark_copies(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """Find equal texts in ``docs`` (doc_id, text): doc_id, keep_id, group_size, kept and the text's digest.

    Texts are equal if they are identical once runs of white space count as one space; null counts as
    empty.  keep_id is the smallest doc_id of equal texts, a null id coming last.  Rows that repeat an
    id and its text count each in group_size and are marked alike.  An empty table gives no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), normalised(F.col("text")).cast("binary").alias("body"))
    rows = rows.withColumn("digest", F.sha2("body", 256))
    merged = materialize(rows.mapInArrow(
        lambda it: _merge_in_task(it, trie_bytes), "doc_id long, digest string, owner long, smallest long, rows long, body binary"), "owners")
    owners = merged.where("body IS NOT NULL").withColumn("length", F.length("body")).repartition("length", "digest")
    owners = owners.select("owner", "smallest", "rows", "body").mapInArrow(
        lambda it: _merge_owners(it, trie_bytes), "owner long, keep_id long, group_size long")
    keep_id = F.nullif(F.col("keep_id"), F.lit(NO_ID))
    return merged.select("doc_id", "digest", "owner").join(owners, "owner").select(
        "doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "digest")


def drop_copies(docs: DataFrame, trie_bytes: int = TRIE_BYTES) -> DataFrame:
    """``docs`` with one row of equal texts left, the one with the smallest doc_id, and all its columns."""
    marks = materialize(mark_copies(docs, trie_bytes), "marked-copies")
    dropped = marks.where("NOT kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_dropped")).distinct()
    keyed = docs.withColumn("_digest", digest(F.col("text")))
    same = keyed["doc_id"].eqNullSafe(dropped["_id"]) & (keyed["_digest"] == dropped["_dropped"])
    left = keyed.join(small_side(dropped), same, "left_anti")
    repeated = marks.where("kept").groupBy("doc_id", "digest").count().where("count > 1")
    if not repeated.isEmpty():
        left = left.dropDuplicates(["doc_id", "_digest"])
    return left.select(*docs.columns)


def mark_document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Equal texts of the ``documents`` table, a row for each document, dropped ones too."""
    return mark_copies(read_table(spark, data_dir, "documents")).withColumnRenamed("digest", "text_sha256")
