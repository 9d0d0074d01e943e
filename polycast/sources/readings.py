"""The gauge reading feed: parse days, collapse re-sends and corrections, upsert a daily table.

A reading row is as received.  The clean daily series keeps, per ``(station_id, ts)``,
the one reading with the latest ``received_at`` and, among equal receipts, the highest
``reading_id``.  Because that choice is a maximum, it is associative, commutative and
idempotent: merging batches in any order, or a batch twice, gives the same table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast import session

MEASURES = [
    "level_m",
    "inflow_m3s",
    "outflow_m3s",
    "rain_mm",
    "evaporation_mm",
    "humidity_pct",
    "evaporated_volume_hm3",
]

DAILY_COLUMNS = ["station_id", "ts", "basin_code", *MEASURES, "source", "remark", "reading_id", "received_at"]

PARTITION_COLUMN = "ts_month"
# written into the table folder once the first commit has finished
_MARKER = "_daily_table"


def parse_day(c) -> F.Column:
    """`M/d/yyyy` text with surrounding white space removed, as a date (NULL if unparseable)."""
    text = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.try_to_date(text, "M/d/yyyy")


def _pick_latest(keyed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One row per (station_id, ts) with ``columns``: the maximum of (received_at, reading_id, ...).

    A max over a struct is a plain aggregate, so Spark combines map-side before the
    shuffle; repeats of a hot key never travel or meet in one task as a group.
    """
    payload = [c for c in columns if c not in ("received_at", "reading_id")]
    best = F.max(F.struct("received_at", "reading_id", *payload)).alias("best")
    return keyed.groupBy("station_id", "ts").agg(best).select(
        "station_id", "ts", *[F.col(f"best.{c}").alias(c) for c in columns]
    )


def latest_readings(readings: DataFrame, columns: Sequence[str] = DAILY_COLUMNS[2:]) -> DataFrame:
    """Clean daily series: one row per station and day from the raw reading feed, with the given columns."""
    keyed = readings.withColumn("ts", parse_day(F.col("day"))).where(F.col("ts").isNotNull())
    return _pick_latest(keyed, columns)


def daily_series(spark: SparkSession, data_dir: str, columns: Sequence[str]) -> DataFrame:
    """The clean daily series of the stored reading feed; only ``columns`` are read besides the keys.

    It is partitioned by station, as windows over a series need it, so the feed is shuffled once.
    """
    return latest_readings(session.deal_out(session.read_table(spark, data_dir, "gauge_readings"), ["station_id"]), columns)


def stored_version(spark: SparkSession, data_dir: str) -> str:
    """Changes whenever the stored reading feed does."""
    return session.content_version(spark, f"{data_dir.rstrip('/')}/gauge_readings.parquet")


def upsert_daily(spark: SparkSession, batch: DataFrame, table_path: str) -> None:
    """Merge a batch of raw readings into the daily table at ``table_path``.

    The table is Parquet partitioned by ``ts_month``.  Only months the batch touches are
    read, merged and rewritten (dynamic partition overwrite).  The merged months are
    first written to a staging folder, and a marker names that folder until the commit
    has finished, so a run stopped at any point is completed by the next call.
    Re-applying a batch leaves the table unchanged.
    """
    _finish_interrupted_commit(spark, table_path)
    latest = latest_readings(batch).withColumn(PARTITION_COLUMN, F.date_format("ts", "yyyy-MM"))
    # months are bounded by the calendar span, so this list is small whatever the batch size
    months = [r[0] for r in latest.select(PARTITION_COLUMN).distinct().collect()]
    if not months:
        return
    if session.path_exists(spark, f"{table_path}/{_MARKER}"):
        existing = spark.read.parquet(table_path).where(F.col(PARTITION_COLUMN).isin(months))
        merged = _pick_latest(existing.select(*DAILY_COLUMNS).unionByName(latest.select(*DAILY_COLUMNS)), DAILY_COLUMNS[2:])
        merged = merged.withColumn(PARTITION_COLUMN, F.date_format("ts", "yyyy-MM"))
    else:
        merged = latest
    stage = session.scratch_path(spark, "daily_stage")
    # months of many stations are split over several tasks
    merged.hint("rebalance", PARTITION_COLUMN).write.partitionBy(PARTITION_COLUMN).parquet(stage)
    session.write_text(spark, f"{table_path}.committing", stage)
    _commit(spark, stage, table_path)


def _commit(spark: SparkSession, stage: str, table_path: str) -> None:
    staged = spark.read.parquet(stage)
    (
        staged.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(PARTITION_COLUMN)
        .parquet(table_path)
    )
    session.write_text(spark, f"{table_path}/{_MARKER}", "daily series table\n")
    session.remove_own_path(spark, f"{table_path}.committing")
    session.remove_own_path(spark, stage)


def _finish_interrupted_commit(spark: SparkSession, table_path: str) -> None:
    stage = session.read_text(spark, f"{table_path}.committing")
    if stage and session.path_exists(spark, f"{stage}/_SUCCESS"):
        _commit(spark, stage, table_path)
    elif stage is not None:
        session.remove_own_path(spark, f"{table_path}.committing")


def read_daily(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the daily table back with the columns of the clean series."""
    return spark.read.parquet(table_path).select(*DAILY_COLUMNS)
