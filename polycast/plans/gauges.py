"""Jobs over the gauge reading feed and its clean daily series.

Each job takes ``(spark, data_dir)`` where ``data_dir`` holds the stored tables, and
returns a DataFrame.  The ``*_SQL`` constants state the same results in plain SQL over
the stored tables; the test suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from polycast import session
from polycast.functions.stats import div
from polycast.operators import series
from polycast.sources import readings
from polycast.sources.readings import MEASURES

KEYS = ["station_id"]
PAIR_VARIABLES = ["rain_mm", "evaporation_mm", "humidity_pct", "inflow_m3s"]

# the clean daily series in SQL: latest receipt, then highest reading id, per station and day
MERGED_CTE = r"""
keyed AS (
  SELECT *, CAST(try_strptime(regexp_replace(day, '^\s+|\s+$', '', 'g'), '%-m/%-d/%Y') AS DATE) AS ts
  FROM gauge_readings
),
merged AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY station_id, ts ORDER BY received_at DESC, reading_id DESC) AS rn
    FROM keyed WHERE ts IS NOT NULL
  ) WHERE rn = 1
)
"""


def merge_gauge_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the whole reading feed into a daily table keyed by station and day and read it back."""
    table = session.scratch_path(spark, "daily_series")
    readings.upsert_daily(spark, session.read_table(spark, data_dir, "gauge_readings"), table)
    return readings.read_daily(spark, table)


MERGE_GAUGE_READINGS_SQL = f"""
WITH {MERGED_CTE}
SELECT station_id, ts, basin_code, level_m, inflow_m3s, outflow_m3s, rain_mm, evaporation_mm, humidity_pct,
       evaporated_volume_hm3, source, remark, reading_id, received_at
FROM merged
"""


def fill_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Linear interpolation by row position of all seven measures, per station."""
    daily = readings.daily_series(spark, data_dir, MEASURES)
    return series.interpolate_linear(daily, KEYS, "ts", MEASURES, count_col="filled_count")


def _fill_sql(columns: list[str], source: str) -> str:
    """SQL for position-based linear interpolation of ``columns`` of the relation ``source``."""
    parts = []
    for c in columns:
        parts.append(f"""
  CASE WHEN {c} IS NOT NULL THEN {c}
       WHEN pv_{c} IS NULL THEN NULL
       WHEN nv_{c} IS NULL THEN pv_{c}
       ELSE pv_{c} + (nv_{c} - pv_{c}) * (pos - pp_{c}) / (np_{c} - pp_{c}) END AS f_{c}""")
    windows = []
    for c in columns:
        windows.append(f"""
  last_value({c} IGNORE NULLS) OVER fwd AS pv_{c},
  last_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER fwd AS pp_{c},
  first_value({c} IGNORE NULLS) OVER bwd AS nv_{c},
  first_value(CASE WHEN {c} IS NOT NULL THEN pos END IGNORE NULLS) OVER bwd AS np_{c}""")
    return f"""
positioned AS (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY ts) AS pos FROM {source}),
neighbours AS (
  SELECT *, {",".join(windows)}
  FROM positioned
  WINDOW fwd AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         bwd AS (PARTITION BY station_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
),
filled AS (SELECT *, {",".join(parts)} FROM neighbours)
"""


FILL_GAPS_SQL = f"""
WITH {MERGED_CTE}, {_fill_sql(MEASURES, "merged")}
SELECT station_id, ts, {", ".join(f"f_{c} AS {c}" for c in MEASURES)},
       CAST({" + ".join(f"CAST({c} IS NULL AND f_{c} IS NOT NULL AS INTEGER)" for c in MEASURES)} AS INTEGER)
         AS filled_count
FROM filled
"""


def calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year, month, day, day of year and weekday name of every day of the daily series."""
    daily = readings.daily_series(spark, data_dir, [])
    return series.calendar_parts(daily)


CALENDAR_PARTS_SQL = f"""
WITH {MERGED_CTE}
SELECT station_id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(dayofyear(ts) AS INTEGER) AS day_of_year,
       strftime(ts, '%A') AS weekday
FROM merged
"""


def volume_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily net volume change (outflow - inflow) x 86400 s."""
    daily = readings.daily_series(spark, data_dir, ["outflow_m3s", "inflow_m3s"])
    return daily.select("station_id", "ts",
                        series.volume_balance(F.col("outflow_m3s"), F.col("inflow_m3s")).alias("balance_m3"))


VOLUME_BALANCE_SQL = f"""
WITH {MERGED_CTE}
SELECT station_id, ts, (outflow_m3s - inflow_m3s) * 86400.0 AS balance_m3 FROM merged
"""


def drop_incomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily rows with all seven measures present."""
    daily = readings.daily_series(spark, data_dir, MEASURES)
    return series.drop_incomplete(daily, MEASURES)


DROP_INCOMPLETE_SQL = f"""
WITH {MERGED_CTE}
SELECT station_id, ts, {", ".join(MEASURES)} FROM merged
WHERE {" AND ".join(f"{c} IS NOT NULL" for c in MEASURES)}
"""


def _rolling(spark, data_dir, agg, column, rows, alias):
    daily = readings.daily_series(spark, data_dir, [column])
    return series.rolling(daily, KEYS, "ts", agg, column, rows, alias).select("station_id", "ts", alias)


def rolling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-row accumulated rainfall per station."""
    return _rolling(spark, data_dir, "sum", "rain_mm", 5, "rain_5")


def rolling_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row moving mean of inflow per station."""
    return _rolling(spark, data_dir, "avg", "inflow_m3s", 7, "inflow_mean_7")


def rolling_min(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven-row low flow per station."""
    return _rolling(spark, data_dir, "min", "inflow_m3s", 7, "low_flow_7")


def _rolling_sql(agg: str, column: str, rows: int, alias: str) -> str:
    return f"""
WITH {MERGED_CTE}
SELECT station_id, ts,
       {agg}({column}) OVER (PARTITION BY station_id ORDER BY ts ROWS BETWEEN {rows - 1} PRECEDING AND CURRENT ROW)
         AS {alias}
FROM merged
"""


ROLLING_SUM_SQL = _rolling_sql("sum", "rain_mm", 5, "rain_5")
ROLLING_MEAN_SQL = _rolling_sql("avg", "inflow_m3s", 7, "inflow_mean_7")
ROLLING_MIN_SQL = _rolling_sql("min", "inflow_m3s", 7, "low_flow_7")


def seasonal_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the daily measures by day of year, per station."""
    daily = readings.daily_series(spark, data_dir, PAIR_VARIABLES)
    return daily.groupBy("station_id", F.dayofyear("ts").alias("day_of_year")).agg(
        F.count("*").alias("n_days"),
        F.avg("inflow_m3s").alias("inflow_mean"),
        F.avg("rain_mm").alias("rain_mean"),
        F.avg("evaporation_mm").alias("evaporation_mean"),
        F.avg("humidity_pct").alias("humidity_mean"),
    )


SEASONAL_PROFILE_SQL = f"""
WITH {MERGED_CTE}
SELECT station_id, CAST(dayofyear(ts) AS INTEGER) AS day_of_year, count(*) AS n_days,
       avg(inflow_m3s) AS inflow_mean, avg(rain_mm) AS rain_mean, avg(evaporation_mm) AS evaporation_mean,
       avg(humidity_pct) AS humidity_mean
FROM merged GROUP BY ALL
"""


def monthly_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly inflow mean and sample deviation, dated the 15th."""
    daily = readings.daily_series(spark, data_dir, ["inflow_m3s"]).where(F.col("inflow_m3s").isNotNull())
    out = daily.groupBy("station_id", F.year("ts").alias("y"), F.month("ts").alias("m")).agg(
        F.count("*").alias("n"), F.avg("inflow_m3s").alias("mean"), F.stddev_samp("inflow_m3s").alias("std"))
    return out.select("station_id", F.make_date("y", "m", F.lit(15)).alias("ts"), "n", "mean", "std")


MONTHLY_RESAMPLE_SQL = f"""
WITH {MERGED_CTE}
SELECT station_id, make_date(year(ts), month(ts), 15) AS ts, count(*) AS n, avg(inflow_m3s) AS mean,
       stddev_samp(inflow_m3s) AS std
FROM merged WHERE inflow_m3s IS NOT NULL GROUP BY ALL
"""


def basin_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily basin totals of the clean series.

    The daily series is unique on (station_id, ts), so the row count of a (basin, day)
    group is its number of distinct reporting stations.
    """
    daily = readings.daily_series(spark, data_dir, ["basin_code", *MEASURES[1:5]])
    return daily.groupBy("basin_code", "ts").agg(
        F.count("*").alias("n_stations"),
        F.count("inflow_m3s").alias("n_inflow"),
        F.sum("inflow_m3s").alias("inflow_total"),
        F.sum("outflow_m3s").alias("outflow_total"),
        F.avg("rain_mm").alias("rain_mean"),
        F.avg("evaporation_mm").alias("evaporation_mean"),
    )


BASIN_DAILY_ROLLUP_SQL = f"""
WITH {MERGED_CTE}
SELECT basin_code, ts, count(DISTINCT station_id) AS n_stations, count(inflow_m3s) AS n_inflow,
       sum(inflow_m3s) AS inflow_total, sum(outflow_m3s) AS outflow_total, avg(rain_mm) AS rain_mean,
       avg(evaporation_mm) AS evaporation_mean
FROM merged GROUP BY ALL
"""


def reading_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-station quality of the feed in one pass: re-sends, corrections, coverage, gaps.

    A first aggregate per (station, day) counts rows and distinct readings and keeps the
    winning reading's inflow; a second, over at most one row per day, rolls up per station.
    """
    raw = session.read_table(spark, data_dir, "gauge_readings").withColumn("ts", readings.parse_day(F.col("day")))
    per_day = raw.groupBy("station_id", "ts").agg(
        F.count("*").alias("rows"),
        F.count_distinct("reading_id").alias("readings"),
        F.max(F.struct("received_at", "reading_id", "inflow_m3s")).alias("best"),
    )
    dated = F.col("ts").isNotNull()
    out = per_day.groupBy("station_id").agg(
        F.sum("rows").alias("n_rows"),
        F.sum("readings").alias("n_readings_upper"),
        F.count("ts").alias("n_days"),
        F.count_if(dated & (F.col("readings") > 1)).alias("n_corrected_days"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count_if(dated & F.col("best.inflow_m3s").isNull()).alias("null_inflow_days"),
    )
    # a reading id belongs to one (station, day), so per-day distinct counts add up
    return out.select(
        "station_id",
        F.col("n_rows").cast("bigint").alias("n_rows"),
        F.col("n_readings_upper").cast("bigint").alias("n_readings"),
        "n_days",
        "n_corrected_days",
        "first_ts",
        "last_ts",
        (F.date_diff("last_ts", "first_ts") + 1 - F.col("n_days")).cast("bigint").alias("missing_days"),
        div(F.col("null_inflow_days").cast("double"), F.col("n_days").cast("double")).alias("inflow_null_share"),
    )


READING_QUALITY_REPORT_SQL = f"""
WITH {MERGED_CTE},
raw AS (
  SELECT station_id, count(*) AS n_rows, count(DISTINCT reading_id) AS n_readings, count(DISTINCT ts) AS n_days,
         min(ts) AS first_ts, max(ts) AS last_ts
  FROM keyed GROUP BY station_id
),
corrected AS (
  SELECT station_id, count(*) AS n_corrected_days FROM (
    SELECT station_id, ts FROM keyed WHERE ts IS NOT NULL GROUP BY station_id, ts
    HAVING count(DISTINCT reading_id) > 1
  ) GROUP BY station_id
),
nulls AS (
  SELECT station_id, avg(CASE WHEN inflow_m3s IS NULL THEN 1.0 ELSE 0.0 END) AS inflow_null_share
  FROM merged GROUP BY station_id
)
SELECT r.station_id, r.n_rows, r.n_readings, r.n_days, coalesce(c.n_corrected_days, 0) AS n_corrected_days,
       r.first_ts, r.last_ts, CAST(date_diff('day', r.first_ts, r.last_ts) + 1 - r.n_days AS BIGINT) AS missing_days,
       n.inflow_null_share
FROM raw r LEFT JOIN corrected c USING (station_id) LEFT JOIN nulls n USING (station_id)
"""


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings per source and year, how many came more than a week late, and the longest delay."""
    raw = session.read_table(spark, data_dir, "gauge_readings")
    # copies share reading_id and every value, so any one of them stands for the reading
    distinct = raw.select("reading_id", "day", "source", "received_at").dropDuplicates(["reading_id"])
    ts = readings.parse_day(F.col("day"))
    delay_us = F.expr("timestampdiff(MICROSECOND, CAST(__ts AS TIMESTAMP_NTZ), received_at)")
    dated = distinct.withColumn("__ts", ts).withColumn("delay_us", delay_us)
    return dated.groupBy("source", F.year("__ts").alias("year")).agg(
        F.count("*").alias("n"),
        F.count_if(F.col("delay_us") > F.lit(604800 * 1_000_000)).alias("n_late"),
        (F.max("delay_us") / F.lit(86400.0 * 1e6)).alias("max_delay_days"),
    )


LATE_ARRIVAL_REPORT_SQL = f"""
WITH {MERGED_CTE},
distinct_readings AS (SELECT DISTINCT ON (reading_id) reading_id, ts, source, received_at FROM keyed)
SELECT source, CAST(year(ts) AS INTEGER) AS year, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(CAST(ts AS TIMESTAMP)) > 604800000000) AS n_late,
       max(epoch_us(received_at) - epoch_us(CAST(ts AS TIMESTAMP))) / 86400e6 AS max_delay_days
FROM distinct_readings GROUP BY ALL
"""


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every measure of every station rescaled to [0, 1]."""
    daily = readings.daily_series(spark, data_dir, MEASURES)
    return series.minmax_scale(daily, KEYS, MEASURES)


MINMAX_SCALE_SQL = f"""
WITH {MERGED_CTE},
stats AS (
  SELECT station_id, {", ".join(f"min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in MEASURES)}
  FROM merged GROUP BY station_id
)
SELECT station_id, ts, {", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN mx_{c} = mn_{c} THEN 0.0 ELSE ({c} - mn_{c}) / (mx_{c} - mn_{c}) END AS {c}"
    for c in MEASURES)}
FROM merged JOIN stats USING (station_id)
"""


def pair_histograms(spark: SparkSession, data_dir: str, bins: int = 10) -> DataFrame:
    """Binned joint (x before y) and marginal (x = y) counts of the four model variables per station."""
    daily = readings.daily_series(spark, data_dir, PAIR_VARIABLES).select("station_id", *PAIR_VARIABLES)
    stats = daily.groupBy("station_id").agg(*[F.min(c).alias(f"__mn_{c}") for c in PAIR_VARIABLES],
                                            *[F.max(c).alias(f"__mx_{c}") for c in PAIR_VARIABLES])
    binned = daily.join(stats, "station_id").select(
        "station_id",
        *[series.equal_width_bin(F.col(c), F.col(f"__mn_{c}"), F.col(f"__mx_{c}"), bins).alias(c)
          for c in PAIR_VARIABLES])
    pairs = [F.struct(F.lit(x).alias("var_x"), F.lit(y).alias("var_y"), F.col(x).alias("bin_x"), F.col(y).alias("bin_y"))
             for i, x in enumerate(PAIR_VARIABLES) for y in PAIR_VARIABLES[i:]]
    cells = binned.select("station_id", F.explode(F.array(*pairs)).alias("p")).where(
        F.col("p.bin_x").isNotNull() & F.col("p.bin_y").isNotNull())
    return cells.groupBy("station_id", "p.var_x", "p.var_y", "p.bin_x", "p.bin_y").agg(F.count("*").alias("n"))


def _pair_histograms_sql(bins: int = 10) -> str:
    binned = ", ".join(
        f"CASE WHEN {c} IS NULL THEN NULL WHEN mx_{c} = mn_{c} THEN 1 "
        f"ELSE least(CAST(floor(({c} - mn_{c}) / (mx_{c} - mn_{c}) * {bins}) AS INTEGER) + 1, {bins}) END AS b_{c}"
        for c in PAIR_VARIABLES)
    unions = " UNION ALL ".join(
        f"SELECT station_id, '{x}' AS var_x, '{y}' AS var_y, b_{x} AS bin_x, b_{y} AS bin_y FROM binned "
        f"WHERE b_{x} IS NOT NULL AND b_{y} IS NOT NULL"
        for i, x in enumerate(PAIR_VARIABLES) for y in PAIR_VARIABLES[i:])
    return f"""
WITH {MERGED_CTE},
stats AS (
  SELECT station_id, {", ".join(f"min({c}) AS mn_{c}, max({c}) AS mx_{c}" for c in PAIR_VARIABLES)}
  FROM merged GROUP BY station_id
),
binned AS (SELECT station_id, {binned} FROM merged JOIN stats USING (station_id)),
cells AS ({unions})
SELECT station_id, var_x, var_y, CAST(bin_x AS INTEGER) AS bin_x, CAST(bin_y AS INTEGER) AS bin_y, count(*) AS n
FROM cells GROUP BY ALL
"""


PAIR_HISTOGRAMS_SQL = _pair_histograms_sql()
