"""Exploration jobs over the clean daily series: bootstrap intervals, principal and independent components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast.operators import diagnostics, ica
from polycast.plans.gauges import PAIR_VARIABLES
from polycast.sources import readings


def group_mean_interval(spark: SparkSession, data_dir: str, seed: int = 42, replicates: int = 1000) -> DataFrame:
    """Mean inflow by day of month per station with a 95% percentile-bootstrap interval."""
    daily = readings.daily_series(spark, data_dir, ["inflow_m3s"]).select(
        "station_id", F.dayofmonth("ts").alias("day_of_month"), "inflow_m3s")
    return diagnostics.bootstrap_mean_interval(daily, ["station_id", "day_of_month"], "inflow_m3s", seed, replicates)


def pca_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal component scores of rain, evaporation, humidity and inflow per station."""
    daily = readings.daily_series(spark, data_dir, PAIR_VARIABLES)
    return diagnostics.pca_scores(daily, ["station_id"], "ts", PAIR_VARIABLES)


def _station_ica(spark: SparkSession, data_dir: str) -> ica.FastICAResult:
    daily = readings.daily_series(spark, data_dir, PAIR_VARIABLES)
    return ica.fast_ica(daily, ["station_id"], "ts", PAIR_VARIABLES)


def ica_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Independent sources of rain, evaporation, humidity and inflow per station, with each mixing column.

    One row per station, day and component: the unit-variance source value and the
    component's column of the mixing matrix (its loading on each of the four measures).
    """
    return _station_ica(spark, data_dir).long_sources()


def component_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure / independent-component pairs per station with |Pearson r| above 0.7."""
    return ica.component_correlation(_station_ica(spark, data_dir), 0.7)
