import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from pyspark.sql import SparkSession


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(name: str = "sf0.001") -> str:
    return os.path.join(data_root(), name)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .appName("polycast-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "4g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if session.sparkContext.getCheckpointDir() is None:
        import tempfile

        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="polycast-test-"))
    yield session


def write_feed(spark, folder) -> None:
    """Store a feed made up for tests: 100 stations with a reading on each of 20 days."""
    feed = spark.range(2000).selectExpr(
        "id AS reading_id", "id % 100 AS station_id", "concat('1/', 1 + id div 100, '/2001') AS day", "timestamp'2001-02-01 00:00:00' AS received_at",
        *[f"1.0D + id % 7 AS {v}" for v in ("rain_mm", "evaporation_mm", "humidity_pct", "inflow_m3s")])
    feed.write.parquet(f"{folder}/gauge_readings.parquet")
