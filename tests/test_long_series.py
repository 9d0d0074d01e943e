"""A series cut into pieces of any size gives what one pass over it gives."""

import pytest
from conftest import sf_dir, write_feed
from oracle import assert_same, duck

from polycast import session
from polycast.plans import long_series
from polycast.plans.training import VARIABLES
from polycast.sources import readings


@pytest.mark.parametrize("folder,size", [("sf0.001", 7), ("sf0.001", 500), ("odd", 3000), ("odd", 10**6)])
def test_pieces_do_not_change_values(spark, folder, size):
    data = sf_dir(folder)
    daily = readings.daily_series(spark, data, VARIABLES)
    assert_same(long_series.training_samples(daily, ["station_id", "ts"], size), duck(data, long_series.LONG_SERIES_TRAINING_TABLE_SQL), ["pos"])


def test_short_series(spark):
    daily = readings.daily_series(spark, sf_dir(), VARIABLES)
    assert long_series.training_samples(daily.limit(0), ["station_id", "ts"]).count() == 0
    assert long_series.training_samples(daily.limit(8), ["station_id", "ts"]).count() == 1
    with pytest.raises(ValueError, match="too short"):
        long_series.training_samples(daily, ["station_id", "ts"], 3)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_skill_of_one_long_series(spark, folder):
    assert_same(long_series.long_series_skill(spark, sf_dir(folder)), duck(sf_dir(folder), long_series.LONG_SERIES_SKILL_SQL), ["metric", "lag"])


def test_longer_series_are_dealt_to_more_tasks(spark, tmp_path, monkeypatch):
    write_feed(spark, tmp_path)
    monkeypatch.setattr(session, "ROWS_PER_TASK", 50)
    daily = readings.daily_series(spark, str(tmp_path), VARIABLES)
    assert long_series.training_samples(daily, ["station_id", "ts"], 10).rdd.getNumPartitions() == 40
