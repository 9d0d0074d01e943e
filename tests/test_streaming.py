from conftest import sf_dir
from pyspark.sql import functions as F

from polycast import session
from polycast.sources import readings


def _split_into_files(spark, table: str, parts: int, order: str) -> str:
    """Copy a stored table into several files so a stream sees several micro-batches."""
    src = spark.read.parquet(f"{sf_dir('odd')}/{table}.parquet")
    folder = session.scratch_path(spark, "stream_input")
    src.repartitionByRange(parts, order).write.parquet(folder)
    return folder


def test_replaying_a_batch_changes_nothing(spark):
    raw = spark.read.parquet(f"{sf_dir('odd')}/gauge_readings.parquet")
    path = session.scratch_path(spark, "upsert_test")
    late = raw.where(F.col("remark") == "correction")
    readings.upsert_daily(spark, raw.subtract(late), path)
    readings.upsert_daily(spark, late, path)
    want = readings.latest_readings(raw)
    once = readings.read_daily(spark, path)
    assert once.exceptAll(want).count() == 0 and want.exceptAll(once).count() == 0
    readings.upsert_daily(spark, late, path)
    readings.upsert_daily(spark, raw, path)
    twice = readings.read_daily(spark, path)
    assert twice.exceptAll(want).count() == 0 and want.exceptAll(twice).count() == 0
