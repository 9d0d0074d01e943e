import pytest
from conftest import sf_dir
from oracle import assert_same, duck

from polycast.plans import oxygen


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_matches_sql(spark, folder):
    data = sf_dir(folder)
    got = oxygen.oxygen_training_table(spark, data)
    assert_same(got, duck(data, oxygen.OXYGEN_TRAINING_TABLE_SQL), ["sample_id"])
    assert got.where("n_days = 0").count() > 0
