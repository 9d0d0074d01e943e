import math

import pytest
from conftest import sf_dir
from oracle import assert_same, duck
from polycast.plans import forecasts

SERIES = forecasts.SERIES
CASES = [
    (forecasts.all_metrics, forecasts.ALL_METRICS_SQL, SERIES + ["metric"]),
    (forecasts.kge_components, forecasts.KGE_COMPONENTS_SQL, SERIES),
    (forecasts.decomposed_mse_parts, forecasts.DECOMPOSED_MSE_PARTS_SQL, SERIES),
    (forecasts.spearman_ordinal, forecasts.SPEARMAN_ORDINAL_SQL, SERIES),
    (forecasts.kge_nonparametric, forecasts.KGE_NONPARAMETRIC_SQL, SERIES),
    (forecasts.mape_by_series, forecasts.MAPE_BY_SERIES_SQL, SERIES),
    (forecasts.forecast_skill_by_lead, forecasts.FORECAST_SKILL_BY_LEAD_SQL, ["model_tag", "lead_days", "phase"]),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql,keys", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, folder, job, sql, keys):
    data = sf_dir(folder)
    assert_same(job(spark, data), duck(data, sql), keys, tol=1e-7)


EXPECTED = {
    "bias": -0.2, "percent_bias": 6.666666667, "nse": 0.85, "log_nse": 0.843809056,
    "log_probability": -2.585605200, "pearson_r": 0.940720868, "r_squared": 0.884955752, "mse": 0.3,
    "rmse": 0.547722558, "mae": 0.52, "relative_rmse": 0.182574186, "agreement_index": 0.963855422,
    "covariance": 2.0, "decomposed_mse": 0.3, "kge": 0.890778677, "rsr": 0.387298335, "volume_error": 0.066666667,
}
