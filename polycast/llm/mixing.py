"""Mixing sources to target weights by repeating documents.

Every source's rate is its target over its size.  A document is taken floor(rate) times, and once more
if a hash of its id, drawn evenly from 0 to 1, falls below the rate's fraction.  With few or very uneven
documents, plain draws can miss the target widely; each source's threshold is therefore set at the hash
value nearest the fraction's share of its words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polycast.llm.joins import small_side
from polycast.session import materialize, read_table

WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
SEED = 17
#: Steps in which a source's threshold is set.
STEPS = 4096

WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_REPEATS) -> DataFrame:
    """Share the total of ``sizes`` (source, source_size) among the sources by weight.

    Sources in code-point order, null last, take the weights in turn.  No target exceeds ``most`` times
    its source's size; what such sources leave goes to the others by weight.  In the order of size over
    weight, level i is what a unit of weight gets if exactly the sources before i are at their limit;
    the highest level is the one at which everything is shared out.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
    ranked = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = ranked.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - most * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    levels = weighted.withColumn("level", level)
    target = F.least(F.col("source_size") * F.lit(float(most)), F.col("weight") * F.max("level").over(everything))
    return levels.select("source", "source_size", target.alias("target"))


def _rated(docs: DataFrame, weights: tuple[float, ...], most: float, seed: int) -> DataFrame:
    """Each row of ``docs``, whole as ``row``, with its size, its source's size and target, and its copies."""
    draw = F.pmod(F.xxhash64(F.lit(seed), F.col("doc_id")), F.lit(STEPS))
    sized = docs.select(F.struct("*").alias("row"), "doc_id", "source", word_count().alias("size"), draw.alias("draw"))
    drawn = sized.groupBy("source", "draw").agg(F.sum("size").alias("size"))
    targets = source_targets(drawn.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("whole", F.floor(rate)).withColumn("wanted", (rate - F.floor(rate)) * F.col("source_size"))

    same_source = F.col("drawn.source").eqNullSafe(F.col("targets.source"))
    reached = F.sum("size").over(Window.partitionBy("drawn.source").orderBy("draw"))
    steps = drawn.alias("drawn").join(targets.alias("targets"), same_source).select(
        "targets.*", "draw", F.abs(reached - F.col("wanted")).alias("miss"))
    rates = steps.groupBy("source", "source_size", "target", "whole", "wanted").agg(F.min(F.struct("miss", "draw")).alias("nearest"))
    last = F.when(F.col("nearest.miss") < F.col("wanted"), F.col("nearest.draw")).otherwise(-1)
    rates = rates.select("source", "source_size", "target", "whole", last.alias("last_draw"))
    rates = small_side(materialize(rates, "mixing-rates"))

    copies = F.col("whole") + F.when(F.col("draw") <= F.col("last_draw"), 1).otherwise(0)
    same_source = F.col("sized.source").eqNullSafe(F.col("rates.source"))
    return sized.alias("sized").join(rates.alias("rates"), same_source).select(
        "row", "doc_id", "size", "source_size", "target", copies.cast("int").alias("copies"))


def repeats(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """How often the mix takes each row of ``docs`` (doc_id, text, source): doc_id, size, source_size, target, copies.

    size counts words; a null or empty text has none.  A null source is a source of its own.  Rows with
    equal doc_id and source share their draw, and reruns agree.  An empty table gives no rows.
    """
    return _rated(docs, weights, most, seed).drop("row")


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: float = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: every row of ``docs`` as often as ``repeats`` says, with all its columns."""
    taken = _rated(docs, weights, most, seed).where("copies > 0")
    return taken.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each row of the ``documents`` table the mix takes, repeats counted."""
    plan = repeats(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
