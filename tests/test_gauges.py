import pytest
from conftest import sf_dir
from oracle import assert_same, duck

from polycast.plans import gauges

CASES = [
    (gauges.merge_gauge_readings, gauges.MERGE_GAUGE_READINGS_SQL, ["station_id", "ts"]),
    (gauges.fill_gaps, gauges.FILL_GAPS_SQL, ["station_id", "ts"]),
    (gauges.calendar_parts, gauges.CALENDAR_PARTS_SQL, ["station_id", "ts"]),
    (gauges.volume_balance, gauges.VOLUME_BALANCE_SQL, ["station_id", "ts"]),
    (gauges.drop_incomplete, gauges.DROP_INCOMPLETE_SQL, ["station_id", "ts"]),
    (gauges.rolling_sum, gauges.ROLLING_SUM_SQL, ["station_id", "ts"]),
    (gauges.rolling_mean, gauges.ROLLING_MEAN_SQL, ["station_id", "ts"]),
    (gauges.rolling_min, gauges.ROLLING_MIN_SQL, ["station_id", "ts"]),
    (gauges.seasonal_profile, gauges.SEASONAL_PROFILE_SQL, ["station_id", "day_of_year"]),
    (gauges.monthly_resample, gauges.MONTHLY_RESAMPLE_SQL, ["station_id", "ts"]),
    (gauges.basin_daily_rollup, gauges.BASIN_DAILY_ROLLUP_SQL, ["basin_code", "ts"]),
    (gauges.reading_quality_report, gauges.READING_QUALITY_REPORT_SQL, ["station_id"]),
    (gauges.late_arrival_report, gauges.LATE_ARRIVAL_REPORT_SQL, ["source", "year"]),
    (gauges.minmax_scale, gauges.MINMAX_SCALE_SQL, ["station_id", "ts"]),
    (gauges.pair_histograms, gauges.PAIR_HISTOGRAMS_SQL, ["station_id", "var_x", "var_y", "bin_x", "bin_y"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, keys):
    data = sf_dir(folder)
    assert_same(job(spark, data), duck(data, sql), keys)
