import pytest
from oracle import assert_matches

from agriprice.plans import requests
from agriprice.plans import requests_sql as R

CASES = [
    ("normalize_requests", R.NORMALIZE_REQUESTS_SQL),
    ("resolve_request_model", R.RESOLVE_REQUEST_MODEL_SQL),
    ("request_stats_lookup", R.REQUEST_STATS_LOOKUP_SQL),
    ("request_features", R.REQUEST_FEATURES_SQL),
    ("score_price_requests", R.SCORE_PRICE_REQUESTS_SQL),
    ("year_outlook", R.YEAR_OUTLOOK_SQL),
    ("outlook_best_worst", R.OUTLOOK_BEST_WORST_SQL),
    ("history_with_forecast", R.HISTORY_WITH_FORECAST_SQL),
    ("display_amounts", R.DISPLAY_AMOUNTS_SQL),
    ("catalog_lookup", R.CATALOG_LOOKUP_SQL),
    ("selling_period_lookup", R.SELLING_PERIOD_LOOKUP_SQL),
    ("farmer_advice", R.FARMER_ADVICE_SQL),
    ("model_info_lookup", R.MODEL_INFO_LOOKUP_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_request_jobs_match_reference_sql(spark, odd_dir, name, sql):
    assert_matches(getattr(requests, name)(spark, odd_dir), sql, odd_dir, rel=1e-5)
