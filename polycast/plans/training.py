"""The lagged one-step-ahead inflow training table per station and the jobs built on it.

Preparation chain: clean daily series -> linear fill of rain, evaporation, humidity and
inflow by row position -> keep days before 2011-12-31 -> inflow in thousands of m3/s
-> seven lags of every variable -> chronological phase (train up to 2009-06-30).
The cut comes after the fill, so the last kept days are filled from later readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from polycast import session
from polycast.functions.stats import pearson
from polycast.operators import series
from polycast.operators import supervised as sv
from polycast.plans.gauges import MERGED_CTE, _fill_sql
from polycast.sources import readings

VARIABLES = ["rain_mm", "evaporation_mm", "humidity_pct", "inflow_m3s"]
TARGET = "inflow_m3s"
LOOK_BACK = 7
KEEP_BEFORE = "2011-12-31"
TRAIN_UNTIL = "2009-06-30"
FEATURES = sv.lag_names(VARIABLES, LOOK_BACK)
KEYS = ["station_id"]


def prepared_series(daily: DataFrame, keep_before: str = KEEP_BEFORE) -> DataFrame:
    """The model variables of a clean daily series, filled, cut and in the model's units."""
    filled = series.interpolate_linear(daily.select(*KEYS, "ts", *VARIABLES), KEYS, "ts", VARIABLES)
    return filled.where(F.col("ts") < F.lit(keep_before).cast("date")).withColumn(TARGET, F.col(TARGET) / 1000.0)


def build_supervised(daily: DataFrame, look_back: int = LOOK_BACK, keep_before: str = KEEP_BEFORE,
                     train_until: str = TRAIN_UNTIL) -> DataFrame:
    """Training table of a clean daily series (see the module docstring)."""
    table = sv.lag_table(prepared_series(daily, keep_before), KEYS, "ts", VARIABLES, TARGET, look_back)
    return table.withColumn("phase", sv.phase_by_date("target_ts", train_until))


def supervised_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_supervised(readings.daily_series(spark, data_dir, VARIABLES))


def write_training_table(table: DataFrame, path: str) -> None:
    """Store a training table partitioned by phase."""
    table.write.mode("overwrite").partitionBy("phase").parquet(path)


def read_training_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(*KEYS, "target_ts", *FEATURES, "label", "phase")


def supervised_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training table, store it partitioned by phase and read it back."""
    path = session.scratch_path(spark, "training_table")
    write_training_table(supervised_frame(spark, data_dir), path)
    return read_training_table(spark, path)


_LAGS_SQL = ", ".join(
    f"lag(f_{v}{' / 1000.0' if v == TARGET else ''}, {k + 1}) OVER w AS {sv.short_name(v)}_lag{k}"
    for v in VARIABLES for k in range(LOOK_BACK))

SUPERVISED_CTE = f"""
WITH {MERGED_CTE}, {_fill_sql(VARIABLES, "merged")},
cut AS (SELECT * FROM filled WHERE ts < DATE '{KEEP_BEFORE}'),
lagged AS (
  SELECT station_id, ts AS target_ts, {_LAGS_SQL}, f_{TARGET} / 1000.0 AS label,
         row_number() OVER w AS rn
  FROM cut WINDOW w AS (PARTITION BY station_id ORDER BY ts)
),
sup AS (
  SELECT * EXCLUDE (rn), CASE WHEN target_ts <= DATE '{TRAIN_UNTIL}' THEN 'train' ELSE 'test' END AS phase
  FROM lagged WHERE rn > {LOOK_BACK}
)
"""

SUPERVISED_TABLE_SQL = SUPERVISED_CTE + "SELECT * FROM sup"


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of every lag (and the label itself) with the label over the train phase, ranked."""
    train = supervised_frame(spark, data_dir).where(F.col("phase") == "train")
    cols = [*FEATURES, "label"]
    # the label against itself is exactly 1 wherever it is not constant
    label_r = F.when(F.regr_sxx("label", "label") > 0, F.lit(1.0))
    wide = train.groupBy(*KEYS).agg(*[pearson(F.col(c), F.col("label")).alias(c) for c in FEATURES],
                                    label_r.alias("label"))
    long = wide.unpivot(KEYS, cols, "feature", "r")
    # rank on r rounded to 12 digits so that rounding noise cannot reorder exact ties
    rank = F.row_number().over(Window.partitionBy(*KEYS).orderBy(F.round("r", 12).desc_nulls_last(), "feature"))
    return long.select(*KEYS, "feature", "r", rank.alias("rank"))


TARGET_CORRELATION_SQL = SUPERVISED_CTE + f""",
train AS (SELECT *, label AS y FROM sup WHERE phase = 'train'),
long AS (SELECT station_id, feature, value, y FROM train
         UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join([*FEATURES, "label"])}))),
c AS (
  SELECT station_id, feature,
         CASE WHEN regr_sxx(value, y) * regr_syy(value, y) > 0
              THEN CASE WHEN feature = 'label' THEN 1.0
                        ELSE regr_sxy(value, y) / sqrt(regr_sxx(value, y) * regr_syy(value, y)) END END AS r
  FROM long GROUP BY station_id, feature
)
SELECT station_id, feature, r,
       CAST(row_number() OVER (PARTITION BY station_id ORDER BY round(r, 12) DESC NULLS LAST, feature) AS INTEGER)
         AS rank
FROM c
"""


def expand_unary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sine and mirrored logistic 1/(1+exp(x)) of every lag of every sample."""
    long = sv.long_features(supervised_frame(spark, data_dir), [*KEYS, "target_ts"], FEATURES)
    return long.select(*KEYS, "target_ts", "feature", "value", F.sin("value").alias("sin_value"),
                       (1.0 / (1.0 + F.exp("value"))).alias("sig_value"))


EXPAND_UNARY_SQL = SUPERVISED_CTE + f""",
long AS (SELECT station_id, target_ts, feature, value FROM sup
         UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)})))
SELECT station_id, target_ts, feature, value, sin(value) AS sin_value, 1 / (1 + exp(value)) AS sig_value FROM long
"""


def expand_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product and both powers for the 378 lag pairs of every sample."""
    return sv.pair_expansions(supervised_frame(spark, data_dir), [*KEYS, "target_ts"], FEATURES)


EXPAND_PAIRS_SQL = SUPERVISED_CTE + f""",
arr AS (SELECT station_id, target_ts, [{", ".join(FEATURES)}] AS v FROM sup),
names AS (SELECT [{", ".join(repr(c) for c in FEATURES)}] AS n),
pairs AS (SELECT a.i, b.j FROM range(1, {len(FEATURES) + 1}) a(i), range(1, {len(FEATURES) + 1}) b(j) WHERE a.i < b.j)
SELECT station_id, target_ts, n[i] AS feature_a, n[j] AS feature_b,
       CASE WHEN isfinite(v[i] * v[j]) THEN v[i] * v[j] END AS prod,
       CASE WHEN isfinite(pow(v[i], v[j])) THEN pow(v[i], v[j]) END AS pow_ab,
       CASE WHEN isfinite(pow(v[j], v[i])) THEN pow(v[j], v[i]) END AS pow_ba
FROM arr, names, pairs
"""


def check_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per station: complete train rows, mode1 role counts and whether a network can be fitted."""
    stations = readings.daily_series(spark, data_dir, []).select(*KEYS).distinct()
    complete = F.col("label").isNotNull()
    for c in FEATURES:
        complete = complete & F.col(c).isNotNull()
    rows = supervised_frame(spark, data_dir).where((F.col("phase") == "train") & complete)
    role = sv.interleaved_role(sv.reverse_position(KEYS, "target_ts"), "mode1")
    counts = rows.select(*KEYS, role.alias("role")).groupBy(*KEYS).agg(
        F.count("*").alias("n_rows"), F.count_if(F.col("role") == "train").alias("n_train"),
        F.count_if(F.col("role") == "validate").alias("n_validate"))
    out = stations.join(counts, KEYS, "left").select(
        *KEYS, *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_train", "n_validate")])
    ok = (F.col("n_rows") >= 2) & (F.col("n_train") >= 1) & (F.col("n_validate") >= 1)
    return out.select("*", F.lit(len(FEATURES)).alias("n_features"), ok.alias("ok"))


CHECK_TRAINING_TABLE_SQL = SUPERVISED_CTE + f""",
complete AS (SELECT * FROM sup WHERE phase = 'train' AND label IS NOT NULL AND
             {" AND ".join(f"{c} IS NOT NULL" for c in FEATURES)}),
r AS (SELECT station_id, row_number() OVER (PARTITION BY station_id ORDER BY target_ts DESC) - 1 AS r FROM complete),
c AS (SELECT station_id, count(*) AS n_rows, count(*) FILTER (WHERE r % 2 = 1) AS n_train,
             count(*) FILTER (WHERE r % 2 = 0) AS n_validate FROM r GROUP BY station_id),
s AS (SELECT DISTINCT station_id FROM merged)
SELECT s.station_id, coalesce(n_rows, 0) AS n_rows, coalesce(n_train, 0) AS n_train,
       coalesce(n_validate, 0) AS n_validate, {len(FEATURES)} AS n_features,
       coalesce(n_rows, 0) >= 2 AND coalesce(n_train, 0) >= 1 AND coalesce(n_validate, 0) >= 1 AS ok
FROM s LEFT JOIN c USING (station_id)
"""

WINDOW_LOOK_BACK = 21
WINDOW_HORIZON = 7


def sliding_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-row windows of the four variables with the next 7 inflow values, per station."""
    daily = readings.daily_series(spark, data_dir, VARIABLES)
    return sv.windows(daily, KEYS, "ts", VARIABLES, TARGET, WINDOW_LOOK_BACK, WINDOW_HORIZON)


def exogenous_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """21-row windows of rain, evaporation and humidity only, with the next 7 inflow values."""
    daily = readings.daily_series(spark, data_dir, VARIABLES)
    return sv.windows(daily, KEYS, "ts", VARIABLES[:-1], TARGET, WINDOW_LOOK_BACK, WINDOW_HORIZON)


def _windows_sql(inputs: list[str]) -> str:
    row = "[" + ", ".join(inputs) + "]"
    xs = ", ".join(f"lead({row}, {j}) OVER w" for j in range(WINDOW_LOOK_BACK))
    ys = ", ".join(f"lead({TARGET}, {WINDOW_LOOK_BACK + h}) OVER w" for h in range(WINDOW_HORIZON))
    return f"""
WITH {MERGED_CTE},
win AS (
  SELECT station_id, ts AS start_ts, [{xs}] AS x, [{ys}] AS y,
         lead(1, {WINDOW_LOOK_BACK + WINDOW_HORIZON - 1}) OVER w AS last
  FROM merged WINDOW w AS (PARTITION BY station_id ORDER BY ts)
)
SELECT station_id, start_ts, x, y FROM win WHERE last IS NOT NULL
"""


SLIDING_WINDOWS_SQL = _windows_sql(VARIABLES)
EXOGENOUS_WINDOWS_SQL = _windows_sql(VARIABLES[:-1])


def _train_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return supervised_frame(spark, data_dir).where(F.col("phase") == "train")


def split_interleaved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/validate roles of train-phase samples under the six interleaved modes."""
    r = sv.reverse_position(KEYS, "target_ts")
    ranked = _train_samples(spark, data_dir).select(*KEYS, "target_ts", r.alias("r"))
    modes = F.array(*[F.struct(F.lit(m).alias("mode"), sv.interleaved_role(F.col("r"), m).alias("role"))
                      for m in sv.INTERLEAVED_MODES])
    return ranked.select(*KEYS, "target_ts", F.explode(modes).alias("m")).select(*KEYS, "target_ts", "m.mode", "m.role")


def _mode_case(mode: str) -> str:
    n, hit, miss = sv.INTERLEAVED_MODES[mode]
    return f"SELECT station_id, target_ts, '{mode}' AS mode, CASE WHEN r % {n} = 0 THEN '{hit}' ELSE '{miss}' END AS role FROM rr"


SPLIT_INTERLEAVED_SQL = SUPERVISED_CTE + """,
rr AS (SELECT station_id, target_ts, row_number() OVER (PARTITION BY station_id ORDER BY target_ts DESC) - 1 AS r
       FROM sup WHERE phase = 'train')
""" + " UNION ALL ".join(_mode_case(m) for m in sv.INTERLEAVED_MODES)


def split_random(spark: SparkSession, data_dir: str, seed: int = 10) -> DataFrame:
    """Repeatable fair-coin roles of train-phase samples from a seed."""
    return _train_samples(spark, data_dir).select(*KEYS, "target_ts",
                                                  sv.random_role(seed, "station_id", "target_ts").alias("role"))


def split_explicit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train-phase samples as 'train' and test-phase samples as the caller-given 'validate' set."""
    role = F.when(F.col("phase") == "train", "train").otherwise("validate")
    return supervised_frame(spark, data_dir).withColumn("role", role)


SPLIT_EXPLICIT_SQL = SUPERVISED_CTE + """
SELECT *, CASE WHEN phase = 'train' THEN 'train' ELSE 'validate' END AS role FROM sup
"""


def split_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two thirds (p <= floor(2N/3)) of each station's train-phase samples as train."""
    return _train_samples(spark, data_dir).select(*KEYS, "target_ts", sv.prefix_role(KEYS, "target_ts").alias("role"))


SPLIT_PREFIX_SQL = SUPERVISED_CTE + """,
p AS (SELECT station_id, target_ts, row_number() OVER (PARTITION BY station_id ORDER BY target_ts) - 1 AS p,
             count(*) OVER (PARTITION BY station_id) AS n FROM sup WHERE phase = 'train')
SELECT station_id, target_ts, CASE WHEN p <= floor(2 * n / 3) THEN 'train' ELSE 'validate' END AS role FROM p
"""


def with_mode1_roles(sup: DataFrame) -> DataFrame:
    """Adds ``role`` to train-phase samples (mode1, counted from the latest); test samples get NULL."""
    in_train = F.col("phase") == "train"
    # counted in the order of the lags' window, so that samples are not sorted again
    back = Window.partitionBy(*KEYS).orderBy(F.col("target_ts").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return sup.withColumn("role", F.when(in_train, sv.interleaved_role(F.count_if(in_train).over(back) - 1, "mode1")))


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of every lag with train-role statistics, for all samples, in long form."""
    sup = with_mode1_roles(supervised_frame(spark, data_dir))
    z = sv.standardize(sup, KEYS, FEATURES, F.col("role") == "train")
    return sv.long_features(z, [*KEYS, "target_ts"], FEATURES, "z")


STANDARDIZE_SQL = SUPERVISED_CTE + f""",
rr AS (SELECT station_id, target_ts, row_number() OVER (PARTITION BY station_id ORDER BY target_ts DESC) - 1 AS r
       FROM sup WHERE phase = 'train'),
long AS (SELECT station_id, target_ts, feature, value FROM sup
         UNPIVOT INCLUDE NULLS (value FOR feature IN ({", ".join(FEATURES)}))),
st AS (SELECT station_id, feature, avg(value) AS m, stddev_pop(value) AS s
       FROM long JOIN rr USING (station_id, target_ts) WHERE r % 2 = 1 GROUP BY ALL)
SELECT l.station_id, l.target_ts, l.feature,
       (l.value - st.m) / CASE WHEN st.s IS NULL OR st.s = 0 THEN 1.0 ELSE st.s END AS z
FROM long l LEFT JOIN st USING (station_id, feature)
"""


def rise_fall(sup: DataFrame) -> DataFrame:
    """Samples with a 'rise'/'fall' class: rise when the label exceeds the latest inflow."""
    known = sup.where(F.col("label").isNotNull() & F.col("inflow_lag0").isNotNull())
    return known.withColumn("class", F.when(F.col("label") > F.col("inflow_lag0"), "rise").otherwise("fall"))


def encoded_labels(sup: DataFrame) -> DataFrame:
    """rise_fall samples with the code of their class (NULL when unseen in the train phase)."""
    return sv.encode_two_classes(rise_fall(sup), KEYS, "class", F.col("phase") == "train")


def encode_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rise/fall classes coded 0/1 from the sorted train classes; unseen classes go to a side table."""
    coded = encoded_labels(supervised_frame(spark, data_dir)).select(*KEYS, "target_ts", "phase", "class", "code")
    side = session.scratch_path(spark, "unseen_classes")
    coded.where(F.col("code").isNull()).write.parquet(side)
    return coded.where(F.col("code").isNotNull())


ENCODE_LABELS_SQL = SUPERVISED_CTE + """,
c AS (SELECT station_id, target_ts, phase, CASE WHEN label > inflow_lag0 THEN 'rise' ELSE 'fall' END AS class
      FROM sup WHERE label IS NOT NULL AND inflow_lag0 IS NOT NULL),
k AS (SELECT station_id, list_sort(list_distinct(list(class))) AS classes FROM c WHERE phase = 'train'
      GROUP BY station_id)
SELECT station_id, target_ts, phase, class, CAST(list_position(classes, class) - 1 AS DOUBLE) AS code
FROM c JOIN k USING (station_id) WHERE list_position(classes, class) IS NOT NULL
"""
