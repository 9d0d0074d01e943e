"""Token counts of texts under a unigram model, sharing work between words with a common beginning.

The distinct words of a task are inserted into a trie.  A node holds the best score with which the bytes
on its path can be cut into pieces, and how many pieces that takes, so a beginning that many words share
is worked out once.  A word's token count is read at its last node.
"""

from __future__ import annotations

import base64
import math
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast.llm.words import WordTable, chunks, sums
from polycast.session import read_table

VOCABULARY_FILE = "byte_bpe_50k.tiktoken"
#: Nodes, and those of one word more, that a task keeps before it starts a new trie (about 150 MB).
MAX_NODES = 600_000


def piece_scores(vocabulary_file: str) -> dict[bytes, float]:
    """Log probability of each piece: its rank in the vocabulary under Zipf's law.

    The single bytes come first in such vocabularies whatever their frequency; they are ranked last here.
    """
    with open(vocabulary_file, "rb") as lines:
        pieces = [base64.b64decode(line.split()[0]) for line in lines if line.strip()]
    pieces = [p for p in pieces if len(p) > 1] + [bytes([b]) for b in range(256)]
    norm = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(rank) - norm for rank, piece in enumerate(pieces, 1)}


class UnigramTrie:
    """Best unigram segmentation of every path from the root."""

    def __init__(self, scores: dict[bytes, float], max_nodes: int = MAX_NODES) -> None:
        self.scores, self.max_nodes = scores, max_nodes
        self.sizes = sorted(set(map(len, scores)))
        self._clear()

    def _clear(self) -> None:
        self.children: dict[tuple[int, int], int] = {}
        self.best, self.count = [0.0], [0]

    def insert(self, word: bytes) -> tuple[int, float]:
        """Add a word; its number of tokens and their log probability."""
        children, best, count = self.children, self.best, self.count
        node, path = 0, [0]
        for end, byte in enumerate(word, 1):
            below = children.get((node, byte))
            if below is None:
                top, pieces = -math.inf, 0
                for size in self.sizes:
                    if size > end:
                        break
                    begin = end - size
                    score = self.scores.get(word[begin:end])
                    if score is not None and best[path[begin]] + score >= top:
                        top, pieces = best[path[begin]] + score, count[path[begin]] + 1
                below = children[(node, byte)] = len(best)
                best.append(top)
                count.append(pieces)
            node = below
            path.append(node)
        return count[node], best[node]

    def __call__(self, words: list[bytes]) -> np.ndarray:
        found = np.empty((len(words), 2))
        for i, word in enumerate(words):
            if len(self.best) > self.max_nodes:
                self._clear()
            found[i] = self.insert(b" " + word)
        return found


def count_tokens(docs: DataFrame, vocabulary_file: str) -> DataFrame:
    """Words and tokens of every text of ``docs`` (doc_id, text), and the tokens' log probability.

    Words end at white space and take the space before them.  A null or empty text has no tokens and
    log probability 0; repeated rows are counted each; an empty table gives no rows.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(UnigramTrie(piece_scores(vocabulary_file)))
        for batch in batches:
            words, totals = [], []
            for _, _, own, starts in chunks(batch.column(1)):
                words.append(np.diff(starts))
                totals.append(sums(table(own), starts))
            if totals:
                total = np.concatenate(totals)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0), pa.array(np.concatenate(words)), pa.array(total[:, 0].astype(np.int64)), pa.array(total[:, 1])],
                    names=["doc_id", "words", "tokens", "log_probability"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(count, "doc_id long, words long, tokens long, log_probability double")


def count_document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the ``documents`` table."""
    vocabulary_file = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    return count_tokens(read_table(spark, data_dir, "documents"), vocabulary_file)
