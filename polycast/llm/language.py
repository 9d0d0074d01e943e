"""Language identification by segmentation-marginalised unigrams.

Each language gives every piece of a fixed public vocabulary a probability.  The probability of a word
is the sum over all ways to cut it into pieces, found by a forward pass; a text's score is the product
over its words.  The piece probabilities are fitted by expectation-maximisation on labelled texts.
"""

from __future__ import annotations

import base64
import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from polycast.llm.words import WordTable, chunks, sums
from polycast.session import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
UNKNOWN = "und"
#: Labelled documents of each language that are read for fitting, about.  More only sharpen the model.
LABELLED_PER_LANGUAGE = 3000
ROUNDS = 2
#: Longer words are scored in runs of this many bytes, longer pieces are not used.
RUN_BYTES, PIECE_BYTES = 32, 10
#: Expected uses that every piece gets beforehand, so that no word is impossible.
PRIOR = 0.01

_KEEP_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)


def letters(text: bytes) -> list[bytes]:
    """Lower-case letter runs of a text, each after a space as in the vocabulary."""
    out = []
    for word in text.decode("utf-8").lower().encode("utf-8").translate(_KEEP_LETTERS).split():
        word = b" " + word
        out += [word] if len(word) <= RUN_BYTES else [word[i : i + RUN_BYTES] for i in range(0, len(word), RUN_BYTES)]
    return out


def _fold(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    return (hashes + values.astype(np.uint64) + np.uint64(1)) * _MIX


class Pieces:
    """The vocabulary's lower-case pieces, looked up by hash for many words at once."""

    def __init__(self, vocabulary_file: str) -> None:
        with open(vocabulary_file, "rb") as lines:
            pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
        usable = {p for p in pieces if len(p) <= PIECE_BYTES and p == p.lower()} | {bytes([b]) for b in range(256)}
        self.hashes = np.unique(np.array([self._hash(p) for p in usable], np.uint64))

    @staticmethod
    def _hash(piece: bytes) -> np.uint64:
        h = np.zeros(1, np.uint64)
        for b in piece:
            h = _fold(h, np.array([b]))
        return h[0]

    def __len__(self) -> int:
        return len(self.hashes)

    def lattice(self, words: np.ndarray) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """All pieces inside equally long words: (begin, end, rows of the words, piece numbers)."""
        n, length = words.shape
        for begin in range(length):
            h = np.zeros(n, np.uint64)
            for end in range(begin + 1, min(length, begin + PIECE_BYTES) + 1):
                h = _fold(h, words[:, end - 1])
                at = np.minimum(np.searchsorted(self.hashes, h), len(self.hashes) - 1)
                rows = np.flatnonzero(self.hashes[at] == h)
                if len(rows):
                    yield begin, end, rows, at[rows]


def by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of equally long words, and their bytes as a matrix."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        yield at, np.frombuffer(b"".join([words[i] for i in at]), np.uint8).reshape(len(at), length)


def word_scores(pieces: Pieces, probabilities: np.ndarray, words: list[bytes]) -> np.ndarray:
    """Log probability of each word in each language, summed over all segmentations."""
    scores = np.zeros((len(words), probabilities.shape[1]))
    for at, matrix in by_length(words):
        forward = np.zeros((matrix.shape[1] + 1, len(at), probabilities.shape[1]))
        forward[0] = 1
        for begin, end, rows, found in pieces.lattice(matrix):
            forward[end, rows] += forward[begin, rows] * probabilities[found]
        scores[at] = np.log(forward[-1])
    return scores


def expected_uses(pieces: Pieces, probabilities: np.ndarray, words: list[bytes], counts: np.ndarray) -> np.ndarray:
    """How often each piece is used in all segmentations of ``words``, under one language's probabilities."""
    uses = np.zeros(len(pieces))
    for at, matrix in by_length(words):
        steps = list(pieces.lattice(matrix))
        length = matrix.shape[1]
        forward, backward = np.zeros((2, length + 1, len(at)))
        forward[0] = backward[-1] = 1
        for begin, end, rows, found in steps:
            forward[end, rows] += forward[begin, rows] * probabilities[found]
        for begin, end, rows, found in reversed(steps):
            backward[begin, rows] += backward[end, rows] * probabilities[found]
        share = counts[at] / forward[-1]
        for begin, end, rows, found in steps:
            weight = forward[begin, rows] * backward[end, rows] * probabilities[found] * share[rows]
            uses += np.bincount(found, weight, len(pieces))
    return uses


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts: Counter = Counter()
        langs = batch.column(0).to_pylist()
        for first, last, words, starts in chunks(batch.column(1), letters):
            for i in range(first, last):
                counts.update((langs[i], w) for w in words[starts[i - first] : starts[i - first + 1]])
        if counts:
            lang, word = zip(*counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array(lang), pa.array(word, pa.binary()), pa.array(counts.values(), pa.int64())], names=["lang", "word", "n"])


def fit(labelled: DataFrame, vocabulary_file: str, per_language: int = LABELLED_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages (sorted) and their piece probabilities, from ``labelled`` (doc_id, text, lang).

    About ``per_language`` documents of each language are read, chosen by a hash of doc_id; rows with
    a null text or language are left out.  Only the model, vocabulary size x languages, reaches the driver.
    """
    pieces = Pieces(vocabulary_file)
    labelled = labelled.where("text IS NOT NULL AND lang IS NOT NULL").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return [], np.zeros((len(pieces), 0))
    share = F.element_at(F.create_map(*[F.lit(x) for k in languages for x in (k, per_language / sizes[k])]), F.col("lang"))
    chosen = labelled.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) < share * (1 << 20))
    counted = chosen.select("lang", "text").mapInArrow(_count_words, "lang string, word binary, n long")
    counted = counted.groupBy("lang", "word").agg(F.sum("n").alias("n")).persist()

    probabilities = np.full((len(pieces), len(languages)), 1 / len(pieces))
    for _ in range(ROUNDS):
        def expect(batches: Iterator[pa.RecordBatch], now: np.ndarray = probabilities) -> Iterator[pa.RecordBatch]:
            uses = np.zeros((len(pieces), len(languages)))
            for batch in batches:
                lang, words = np.array(batch.column(0).to_pylist()), batch.column(1).to_pylist()
                n = batch.column(2).to_numpy()
                for k, language in enumerate(languages):
                    own = np.flatnonzero(lang == language)
                    uses[:, k] += expected_uses(pieces, now[:, k], [words[i] for i in own], n[own])
            piece, k = np.nonzero(uses)
            yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(k), pa.array(uses[piece, k])], names=["piece", "k", "uses"])

        uses = counted.mapInArrow(expect, "piece long, k long, uses double").groupBy("piece", "k").agg(F.sum("uses").alias("uses"))
        summed = uses.toPandas()
        total = np.full(probabilities.shape, PRIOR)
        total[summed["piece"], summed["k"]] += summed["uses"]
        probabilities = total / total.sum(axis=0)
    counted.unpersist()
    return languages, probabilities


def identify(docs: DataFrame, languages: list[str], probabilities: np.ndarray, vocabulary_file: str) -> DataFrame:
    """The language of every row of ``docs`` (text and any other columns): row, lang_pred and score.

    row holds the columns of ``docs``.  score is the posterior of the predicted language under equal priors.
    A text that is null, empty or without a letter, and every text if no language was learned, gets ``und``
    with score 0.  Repeated rows get equal answers; ties go to the language that sorts first.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = Pieces(vocabulary_file)
        table = WordTable(lambda words: word_scores(pieces, probabilities, words))
        for batch in batches:
            if not batch.num_rows:
                continue
            rows, readable = batch.column(0), batch.column(1).to_numpy(zero_copy_only=False)
            totals = np.concatenate([sums(table(w), starts) for _, _, w, starts in chunks(rows.field("text"), letters)])
            odds = np.exp(totals - totals.max(axis=1, keepdims=True))
            best = odds.argmax(axis=1)
            yield pa.RecordBatch.from_arrays([
                rows, pa.array([languages[k] if ok else UNKNOWN for k, ok in zip(best, readable)]),
                pa.array(np.where(readable, 1 / odds.sum(axis=1), 0.0))], names=["row", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.struct("*").alias("row"), has_letter.alias("readable"))
    if not languages:
        return rows.select("row", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    schema = StructType([rows.schema["row"], StructField("lang_pred", StringType()), StructField("score", DoubleType())])
    return rows.mapInArrow(score, schema)


def is_held_out(doc_id: str | Column = "doc_id") -> Column:
    """A third of all documents, by a checksum of the id, that fitting never sees."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def predict(docs: DataFrame, vocabulary_dir: str | None = None) -> DataFrame:
    """Fit on the labelled two thirds of ``docs`` and predict the language of all of them, as ``identify`` does."""
    vocabulary_file = os.path.join(vocabulary_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    languages, probabilities = fit(docs.where(~is_held_out()), vocabulary_file)
    return identify(docs, languages, probabilities, vocabulary_file)


def keep_known_languages(docs: DataFrame) -> DataFrame:
    """``docs`` without the texts in no language, or in none that is likelier than all others together.

    A missing lang is filled with the prediction.
    """
    known = predict(docs).where((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= 0.5))
    found = F.coalesce(F.col("row.lang"), F.col("lang_pred"))
    return known.select(*[found.alias(c) if c == "lang" else F.col("row")[c].alias(c) for c in docs.columns])


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every text of the ``documents`` table, with the fold that fitting did not see marked."""
    found = predict(read_table(spark, data_dir, "documents").select("doc_id", "text", "lang"))
    doc_id = F.col("row.doc_id")
    return found.select(doc_id.alias("doc_id"), is_held_out(doc_id).alias("held_out"), "lang_pred", "score")
