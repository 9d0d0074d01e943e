"""Harmonic packing of token sequences.

A sequence of capacity C holds exactly k pieces of length floor(C / k).  Every document is cut into
such reciprocal lengths, so each class fills its sequences with a fixed count of equal pieces, and
where a piece goes follows from its rank in its class alone: ranks are counted inside each task and
shifted by the counts of earlier tasks.  No piece is compared with another and no text is shuffled.
"""

from __future__ import annotations

import os
from array import array
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import punctuation
from unicodedata import is_normalized

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polycast.llm.joins import small_side
from polycast.llm.words import WordTable, chunks
from polycast.session import materialize, read_table

CAPACITY = 2048
#: Written after each document's own tokens.
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"

PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary, count int, task int, rank long"


@lru_cache(maxsize=4)
def class_sizes(capacity: int) -> list[int]:
    """The lengths floor(capacity / k), longest first; they end in 1."""
    return sorted({capacity // k for k in range(1, capacity + 1)}, reverse=True)


@lru_cache(maxsize=100_000)
def cuts(length: int, capacity: int = CAPACITY) -> tuple[int, ...]:
    """Class lengths that add up to ``length``, each the longest that still fits."""
    sizes = class_sizes(capacity)
    parts = [capacity] * (length // capacity)
    left, i = length % capacity, 0
    while left:
        while sizes[i] > left:
            i += 1
        parts.append(sizes[i])
        left -= sizes[i]
    return tuple(parts)


#: ASCII marks that the tokenizer keeps together in one piece; an apostrophe may begin an English ending.
_MARKS = punctuation.replace("'", "").encode("ascii")


def _plain(word: bytes) -> bytes | None:
    """A word of letters, perhaps with marks behind it, in the form that the tokenizer's model takes.

    Other words are left to the tokenizer's own clean-up, which costs more than the model itself.
    """
    low = word.lower() if word.isascii() else word.decode("utf-8").lower().encode("utf-8")
    core = low.rstrip(_MARKS)
    if not core.isalpha():
        # bytes count ASCII letters only
        text = core.decode("utf-8")
        if core.isascii() or not text.isalpha() or "\u03c2" in text or not is_normalized("NFC", text):
            return None
    return core if len(core) == len(low) else core + b" " + low[len(core):]


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> WordTable:
    """Token ids of words, each word encoded once: white space always ends a token here."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer, pre_tokenizers
    from tokenizers.normalizers import Sequence

    full, bare = Tokenizer.from_file(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    bare.normalizer = Sequence([])
    bare.pre_tokenizer = pre_tokenizers.Sequence(
        [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])

    ends_word = np.zeros(max(full.get_vocab().values()) + 1, bool)
    ends_word[[i for piece, i in full.get_vocab().items() if piece.endswith("</w>")]] = True

    def encode(words: list[bytes]) -> np.ndarray:
        ids = np.empty(len(words), object)
        # most words are ASCII letters alone and need no closer look
        plain = [w.lower() if w.isalpha() else _plain(w) for w in words]
        others = [i for i, p in enumerate(plain) if p is None]
        found = full.encode_batch_fast([words[i].decode("utf-8") for i in others], add_special_tokens=False)
        for i, e in zip(others, found):
            ids[i] = array("I", e.ids).tobytes()
        at = [i for i, p in enumerate(plain) if p is not None]
        if at:
            # words that differ in case or in the marks behind them share their parts, each of which is encoded once
            parts = [plain[i].split() for i in at]
            own = dict.fromkeys(chain.from_iterable(parts))
            joined = np.array(bare.encode_batch_fast([b" ".join(own).decode("utf-8")], add_special_tokens=False)[0].ids, "<u4")
            ends = (4 * (np.flatnonzero(ends_word[joined]) + 1)).tolist()
            joined = joined.tobytes()
            for part, begin, end in zip(own, [0, *ends], ends):
                own[part] = joined[begin:end]
            for i, p in zip(at, parts):
                ids[i] = own[p[0]] if len(p) == 1 else own[p[0]] + own[p[1]]
        return ids

    return WordTable(encode)


def _cut(batches: Iterator[pa.RecordBatch], tokenizer_file: str, capacity: int) -> Iterator[pa.RecordBatch]:
    table = _word_ids(tokenizer_file)
    task, ranks = TaskContext.get().partitionId(), Counter()
    end = np.array([END_ID], "<u4").tobytes()
    for batch in batches:
        doc_ids = batch.column(0)
        for first, last, words, starts in chunks(batch.column(1)):
            ids = table(words)
            out = []
            for i in range(first, last):
                own = b"".join(ids[starts[i - first] : starts[i - first + 1]]) + end
                doc_id, at = doc_ids[i].as_py(), 0
                for size in cuts(len(own) // 4, capacity):
                    count = capacity // size
                    out.append((doc_id, at, size, len(own) // 4, own[4 * at : 4 * (at + size)], count, task, ranks[count]))
                    ranks[count] += 1
                    at += size
            columns = zip(*out)
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int32(), pa.int64())
            names = ("doc_id", "start", "length", "doc_tokens", "ids", "count", "task", "rank")
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)


def _join_rest(pieces: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Lay the pieces end to end and cut the row into full sequences, then into powers of two."""
    pieces = pieces.sort_values(["length", "doc_id", "start", "rank", "task"], ascending=[False, True, True, True, True])
    total = int(pieces["length"].sum())
    ends = list(range(capacity, total + 1, capacity))
    left = total % capacity
    for bit in reversed(range(capacity.bit_length())):
        if left >> bit & 1:
            ends.append((ends[-1] if ends else 0) + (1 << bit))
    out, sequence, begin, at = [], 0, 0, 0
    for p in pieces.itertuples():
        done = 0
        while done < p.length:
            take = min(p.length - done, ends[sequence] - at)
            out.append((p.doc_id, p.start + done, take, p.doc_tokens, p.ids[4 * done : 4 * (done + take)], sequence, at - begin))
            done, at = done + take, at + take
            if at == ends[sequence]:
                sequence, begin = sequence + 1, at
    return pd.DataFrame(out, columns=["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"])


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise ``docs`` (doc_id, text) and pack all tokens into sequences of ``capacity``.

    Returns one row per piece: doc_id, start (its document's tokens before it), length, doc_tokens,
    ids (little-endian unsigned 32-bit), sequence_id and offset in the sequence.  Every token lies in
    exactly one piece.  A null or empty text is packed as its end id alone; repeated rows are packed
    once for each row; an empty table gives no rows; other columns are ignored.

    Each class leaves at most one unfilled sequence.  Those rests hold under ``len(class_sizes)``
    sequences whatever the input size; one small task lays them end to end without padding.
    """
    source = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    pieces = materialize(source.mapInArrow(lambda it: _cut(it, tokenizer_file, capacity), PIECES), "packed-pieces")

    by_task = pieces.groupBy("count", "task").agg((F.max("rank") + 1).alias("own"))
    in_class = Window.partitionBy("count")
    before = in_class.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    by_task = by_task.select("count", "task", F.coalesce(F.sum("own").over(before), F.lit(0)).alias("shift"),
                             F.sum("own").over(in_class).alias("total"))
    classes = by_task.groupBy("count").agg(F.expr("max(total) div count").alias("full"))
    earlier = Window.orderBy("count").rowsBetween(Window.unboundedPreceding, -1)
    classes = classes.select("count", "full", F.coalesce(F.sum("full").over(earlier), F.lit(0)).alias("first_sequence"))

    # One row for each task and class.
    shifts = materialize(by_task.join(classes, "count"), "class-shifts")
    used = shifts.select("count", "full").distinct().agg(F.sum("full")).first()[0] or 0
    placed = (
        pieces.join(small_side(shifts), ["count", "task"])
        .withColumn("place", F.col("rank") + F.col("shift"))
        .withColumn("sequence_id", F.col("first_sequence") + F.expr("place div count"))
        .withColumn("offset", F.col("place") % F.col("count") * F.col("length"))
    )
    columns = ["doc_id", "start", "length", "doc_tokens", "ids", "sequence_id", "offset"]
    is_full = F.col("place") < F.col("full") * F.col("count")
    schema = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
    rest = placed.where(~is_full).select(*columns[:5], "rank", "task").groupBy().applyInPandas(
        lambda pdf: _join_rest(pdf, capacity), schema)
    rest = rest.withColumn("sequence_id", F.col("sequence_id") + used)
    return placed.where(is_full).select(*columns).unionByName(rest.select(*columns))


def pack_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack the ``documents`` table; each piece carries the CRC-32 of its ids instead of the ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    return with_checksums(pack(read_table(spark, data_dir, "documents"), tokenizer_file))


def with_checksums(packed: DataFrame) -> DataFrame:
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
