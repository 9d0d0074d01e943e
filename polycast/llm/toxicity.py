"""Toxic passages found by a linear-chain conditional random field.

Labels say which documents are toxic, not which of their words.  So words are labelled first: those of a toxic
document that are, whole or by their beginning, far commoner in toxic documents than chance allows.  The
field learns from these how sure a sign each of them is and how toxic words follow each other.  Its
forward-backward marginals give every word of a text a probability; their sum, the expected number of
toxic words, gives the probability that a reader would label the text toxic.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast.llm.words import WordTable, chunks, sums
from polycast.session import materialize, read_table

#: Labelled documents that are read for fitting, about.  More only sharpen the model.
LABELLED = 10_000
#: Beginnings of words, in letters, that may give them away.
BEGINNINGS = (3, 4, 5, 6)
#: Strength of the pull of all weights towards 0, and when the fit ends.
PENALTY, SETTLED, MOST_STEPS = 0.1, 0.05, 30
#: Words less likely toxic than this count as clean, however many there are, and so does a text that expects no more.
TRACE = 0.01
SPANS = "array<struct<start: int, end: int, probability: double>>"

_KEEP_LETTERS = bytes(c if chr(c).isalpha() or c > 127 else 32 for c in range(256))


def letters(text: bytes) -> list[bytes]:
    """Letter runs of a text in UTF-8; marks outside ASCII stay with the word that they touch."""
    return text.translate(_KEEP_LETTERS).split()


@lru_cache(maxsize=100_000)
def signs(word: bytes) -> tuple[str, ...]:
    """What the field may know a word by: the whole word in lower case, marked by a space, and its beginnings."""
    word = re.sub(r"^\W+|\W+$", "", word.decode("utf-8", "replace").lower())
    return (word + " ", *(word[:n] for n in BEGINNINGS if len(word) >= n))


@dataclass(frozen=True)
class Field:
    """Signs with their numbers from 1 and strengths, and weights in logarithms: of a toxic word by its sign
    (0: none), of the first word being toxic, and of the steps clean-toxic, toxic-clean and toxic-toxic.
    ``line`` turns a text's expected number of toxic words into the odds of the text."""

    numbers: dict[str, int]
    strengths: np.ndarray
    emission: np.ndarray
    start: float = 0.0
    steps: np.ndarray = field(default_factory=lambda: np.zeros(3))
    line: tuple[float, float] = (0.0, 1.0)

    def text_scores(self, expected: np.ndarray) -> np.ndarray:
        """Probability of the label 1 for texts that expect so many toxic words."""
        return 1 / (1 + np.exp(-self.line[0] - self.line[1] * np.log(expected + TRACE)))

    def sign_numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word's strongest sign."""
        known = [[n for s in signs(w) if (n := self.numbers.get(s))] for w in words]
        return np.array([max(k, key=lambda n: self.strengths[n]) if k else 0 for k in known], np.int64)


def _scan(p: np.ndarray, q: np.ndarray, s: np.ndarray, u: np.ndarray) -> np.ndarray:
    """r[t] = (p[t] + q[t] r[t - 1]) / (s[t] + u[t] r[t - 1]) with r[-1] = 1, for all t.

    Runs of equal length go in step: first each run's steps are joined into one, then the runs are walked in
    order, and last each run is filled in from its known beginning.
    """
    n = len(p)
    length = max(1, math.isqrt(n))
    runs = -(-n // length)
    p, q, s, u = (np.concatenate([x, np.full(runs * length - n, fill)]).reshape(runs, length).T.copy()
                  for x, fill in ((p, 0.0), (q, 1.0), (s, 1.0), (u, 0.0)))
    a, b, c, d = q[0], p[0], u[0], s[0]
    for k in range(1, length):
        a, b, c, d = q[k] * a + p[k] * c, q[k] * b + p[k] * d, u[k] * a + s[k] * c, u[k] * b + s[k] * d
        size = a + b + c + d
        a, b, c, d = a / size, b / size, c / size, d / size
    now, begins = 1.0, np.empty(runs)
    for run, (a1, b1, c1, d1) in enumerate(zip(a.tolist(), b.tolist(), c.tolist(), d.tolist())):
        begins[run] = now
        now = (a1 * now + b1) / (c1 * now + d1)
    out = np.empty((length, runs))
    for k in range(length):
        begins = out[k] = (p[k] + q[k] * begins) / (s[k] + u[k] * begins)
    return out.T.ravel()[:n]


def marginals(model: Field, numbers: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each word being toxic, and of each kind of step (in the order of ``Field.steps``) into it.

    ``numbers`` are the words' signs, text after text; ``starts`` says where texts begin and ends with their sum.
    """
    n = len(numbers)
    firsts, lasts = (np.zeros(n, bool) for _ in range(2))
    filled = starts[:-1][np.diff(starts) > 0]
    firsts[filled] = True
    lasts[np.append(filled[1:], n)[: len(filled)] - 1] = True
    odds = np.exp(model.emission)[numbers]
    into, out_of, stay = np.exp(model.steps)
    ahead = _scan(odds * np.where(firsts, math.exp(model.start), into), np.where(firsts, 0.0, odds * stay),
                  np.ones(n), np.where(firsts, 0.0, out_of))
    later = np.append(odds[1:], 1.0)
    back = _scan(*(x[::-1] for x in (np.where(lasts, 1.0, out_of), np.where(lasts, 0.0, stay * later),
                                     np.ones(n), np.where(lasts, 0.0, into * later))))[::-1]
    toxic = ahead * back / (1 + ahead * back)
    before, here = np.append(1.0, ahead[:-1]), odds * back
    paths = np.stack([into * here, before * out_of, before * stay * here])
    return toxic, np.where(firsts, 0.0, paths / (1 + paths.sum(axis=0)))


def toxic_words(chances: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Expected number of toxic words of every text."""
    return sums(np.where(chances < TRACE, 0.0, chances), starts)


def _count_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = Counter(), Counter()
        toxic = batch.column(1).to_pylist()
        for first, last, words, starts in chunks(batch.column(0), letters):
            for i in range(first, last):
                own = set(words[starts[i - first] : starts[i - first + 1]])
                found[toxic[i]].update({s for w in own for s in signs(w)})
        names = list(found[0] | found[1])
        yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), *(pa.array([f[s] for s in names], pa.int64()) for f in found)],
                                         names=["sign", "clean", "toxic"])


def telling_signs(labelled: DataFrame) -> list[tuple[str, float]]:
    """Signs that are commoner in toxic documents than chance allows, with the strength of that evidence.

    ``labelled`` holds text and toxic (0 or 1).  The strength is twice the log-likelihood ratio against an even
    spread.  It must exceed what the strongest of that many signs would reach by chance, and most documents with the
    sign must be toxic.
    """
    sizes = {r["toxic"]: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return []
    share = sizes[1] / (sizes[0] + sizes[1])
    found = materialize(labelled.select("text", "toxic").mapInArrow(_count_signs, "sign string, clean long, toxic long")
                        .groupBy("sign").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")), "signs")
    chance = 2 * math.log(max(2, found.count()))
    n = F.col("clean") + F.col("toxic")
    clean = F.when(F.col("clean") > 0, F.col("clean") * F.log(F.col("clean") / (n * (1 - share)))).otherwise(0.0)
    strength = 2 * (F.col("toxic") * F.log(F.col("toxic") / (n * share)) + clean)
    strong = found.where((F.col("toxic") > n * share) & (F.col("toxic") > F.col("clean"))).withColumn("strength", strength).where(F.col("strength") > chance)
    return [(r["sign"], r["strength"]) for r in strong.orderBy(F.desc("strength"), "sign").collect()]


def _encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Labels of texts, the sign numbers of all their words, and where each text starts."""
    for batch in batches:
        lists = batch.column(1)
        if len(lists.flatten()):
            starts = np.append(0, np.cumsum(lists.value_lengths().to_numpy()))
            yield batch.column(0).to_numpy(zero_copy_only=False), lists.flatten().to_numpy(), starts


def _fit_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Bias and slope of a logistic regression by Newton's method, with a light pull towards 0 and 1."""
    design, weights, pull = np.stack([np.ones(len(x)), x]), np.array([0.0, 1.0]), np.array([0.0, 1.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-weights @ design))
        steep = (design * (p * (1 - p))) @ design.T + np.eye(2)
        weights = weights + np.linalg.solve(steep, design @ (y - p) - (weights - pull))
    return float(weights[0]), float(weights[1])


def _slopes(model: Field, numbers: np.ndarray, starts: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Slope of the log likelihood by every weight, then its steepness: emission, start and steps in one row each."""
    chance, steps = marginals(model, numbers, starts)
    labels = np.repeat(toxic, np.diff(starts)) & (numbers > 0)
    filled = starts[:-1][np.diff(starts) > 0]
    before = np.append(False, labels[:-1])
    inner = np.ones(len(numbers), bool)
    inner[filled] = False
    seen = np.stack([~before & labels, before & ~labels, before & labels]) & inner
    size = len(model.emission)
    slope = [np.bincount(numbers, labels - chance, size), [(labels - chance)[filled].sum()], (seen - steps).sum(axis=1)]
    steep = [np.bincount(numbers, chance * (1 - chance), size), [(chance * (1 - chance))[filled].sum()], (steps * (1 - steps)).sum(axis=1)]
    return np.stack([np.concatenate(slope), np.concatenate(steep)])


def fit(labelled: DataFrame) -> Field | None:
    """A field fitted to ``labelled`` (text, toxic 0 or 1, neither null); None if no sign tells toxic documents.

    Every step is one pass that sums slopes on the executors; only the weights, one for each sign, reach the driver.
    """
    found = telling_signs(labelled)
    if not found:
        return None
    numbers = {s: n for n, (s, _) in enumerate(found, 1)}
    strengths = np.array([0.0, *(v for _, v in found)])
    model = Field(numbers, strengths, np.zeros(len(strengths)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.sign_numbers)
        for batch in batches:
            for first, last, words, starts in chunks(batch.column(0), letters):
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, last - first),
                                                  pa.ListArray.from_arrays(pa.array(starts, pa.int32()), pa.array(table(words)))],
                                                 names=["toxic", "numbers"])

    texts = materialize(labelled.select("text", F.col("toxic") == 1).mapInArrow(encode, "toxic boolean, numbers array<long>"), "sign-numbers")
    seen = texts.select("toxic", F.explode("numbers").alias("number")).groupBy("number").agg(
        F.count_if(F.col("toxic") & (F.col("number") > 0)).alias("toxic"), F.count("*").alias("all")).toPandas()
    # A sign that always comes with a stronger one says nothing of its own.
    used = set(seen["number"])
    model = replace(model, numbers={s: n for s, n in numbers.items() if n in used})
    model.emission[seen["number"]] = np.log((seen["toxic"] + 0.5) / (seen["all"] - seen["toxic"] + 0.5))
    for _ in range(MOST_STEPS):
        def slopes(batches: Iterator[pa.RecordBatch], now: Field = model) -> Iterator[pa.RecordBatch]:
            total = np.zeros((2, len(now.emission) + 4))
            for toxic, numbers, starts in _encoded(batches):
                total += _slopes(now, numbers, starts, toxic)
            yield pa.RecordBatch.from_arrays([pa.array(range(total.shape[1])), *map(pa.array, total)], names=["at", "slope", "steep"])

        total = texts.mapInArrow(slopes, "at long, slope double, steep double").groupBy("at").agg(
            F.sum("slope").alias("slope"), F.sum("steep").alias("steep")).orderBy("at").toPandas()
        weights = np.concatenate([model.emission, [model.start], model.steps])
        # Three weights meet in every word, so a third of each one's own Newton step never goes too far.
        change = ((total["slope"] - PENALTY * weights) / (3 * total["steep"] + PENALTY)).clip(-1, 1).to_numpy()
        weights = weights + change
        model = replace(model, emission=weights[:-4], start=weights[-4], steps=weights[-3:])
        if np.abs(change).max() < SETTLED:
            break

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for toxic, numbers, starts in _encoded(batches):
            yield pa.RecordBatch.from_arrays([pa.array(toxic_words(marginals(model, numbers, starts)[0], starts)), pa.array(toxic)],
                                             names=["expected", "toxic"])

    whole = texts.mapInArrow(expect, "expected double, toxic boolean").toPandas()
    return replace(model, line=_fit_line(np.log(whole["expected"].to_numpy() + TRACE), whole["toxic"].to_numpy(float)))


def _spans(text: str, toxic: np.ndarray) -> list[dict]:
    """Runs of words that are likelier toxic than not, as offsets in characters with the highest probability in each."""
    raw, found = text.encode("utf-8", "replace"), []
    words = list(re.finditer(rb"\S+", raw.translate(_KEEP_LETTERS)))
    for i in np.flatnonzero(toxic >= 0.5).tolist():
        begin = len(raw[: words[i].start()].decode("utf-8", "ignore"))
        end = begin + len(words[i][0].decode("utf-8", "ignore"))
        if found and toxic[i - 1] >= 0.5:
            found[-1] |= {"end": end, "probability": max(found[-1]["probability"], float(toxic[i]))}
        else:
            found.append({"start": begin, "end": end, "probability": float(toxic[i])})
    return found


def score(docs: DataFrame, model: Field | None) -> DataFrame:
    """doc_id, score and toxic spans of every row of ``docs`` (doc_id, text; other columns are not used).

    score is the probability of the label 1.  A text that is null, empty or without a letter gets the score of texts
    without toxic words and no spans; without a model every text gets 0.  Repeated rows get equal answers.
    """
    if model is None:
        return docs.select("doc_id", F.lit(0.0).alias("score"), F.array().cast(SPANS).alias("spans"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = WordTable(model.sign_numbers)
        for batch in batches:
            scores, spans = np.full(batch.num_rows, model.text_scores(np.zeros(1))), [[] for _ in range(batch.num_rows)]
            for first, last, words, starts in chunks(batch.column(1), letters):
                if not words:
                    continue
                toxic = marginals(model, table(words), starts)[0]
                scores[first:last] = model.text_scores(toxic_words(toxic, starts))
                texts = np.searchsorted(starts, np.flatnonzero(toxic >= 0.5), side="right") - 1
                for i in np.unique(texts).tolist():
                    spans[first + i] = _spans(batch.column(1)[first + i].as_py(), toxic[starts[i] : starts[i + 1]])
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("probability", pa.float64())]))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(spans, kind)],
                                             names=["doc_id", "score", "spans"])

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {doc_id}, score double, spans {SPANS}")


def is_held_out(doc_id: str = "doc_id") -> Column:
    """A fifth of all documents, by a checksum of the id, whose labels fitting never sees."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def _one_of_alike(docs: DataFrame) -> DataFrame:
    """One row of each group of copies and near copies, which would make all their words look telling.

    Texts that share the least hash of their runs of three words are probably near copies; three hashes are tried in turn.
    """
    words = F.split(F.lower("text"), r"\s+")
    runs = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 2, F.lit(1))), lambda i: F.slice("words", i, 3))
    docs = docs.withColumn("words", words).withColumn("runs", F.transform(runs, lambda r: F.xxhash64(r))).drop("words")
    for seed in range(3):
        key = F.array_min(F.transform("runs", lambda h: F.xxhash64(h, F.lit(seed))))
        docs = docs.groupBy(key.alias("key")).agg(F.min_by(F.struct(*docs.columns), "doc_id").alias("row")).select("row.*")
    return docs.drop("runs")


def labelled_sample(docs: DataFrame, labels: DataFrame, most: int = LABELLED) -> DataFrame:
    """text and toxic of at most about ``most`` different documents with a label that are not held out.

    They are chosen by a hash of doc_id.
    """
    usable = labels.where(F.col("toxic").isin(0, 1) & ~is_held_out()).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = most / max(usable.count(), 1)
    chosen = usable.where(F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return _one_of_alike(texts).select("text", "toxic")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every text of the ``documents`` table, learned from the ``labels`` table."""
    docs = read_table(spark, data_dir, "documents")
    model = fit(materialize(labelled_sample(docs, read_table(spark, data_dir, "labels")), "labelled"))
    return score(docs, model).select("doc_id", is_held_out().alias("held_out"), "score",
                                     (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")
