import datetime as dt

import pytest
from oracle import assert_matches

from agriprice.operators import features
from agriprice.plans import series
from agriprice.plans import series_sql as S

CASES = [
    ("series_features", S.SERIES_FEATURES_SQL),
    ("observation_monthly_series", S.OBSERVATION_MONTHLY_SERIES_SQL),
    ("read_price_observations", S.READ_PRICE_OBSERVATIONS_SQL),
    ("series_history_gate", S.SERIES_HISTORY_GATE_SQL),
    ("per_series_split", S.PER_SERIES_SPLIT_SQL),
    ("minmax_scaled_series", S.MINMAX_SCALED_SERIES_SQL),
    ("lookback_sequences", S.LOOKBACK_SEQUENCES_SQL),
    ("monthly_price_changes", S.MONTHLY_PRICE_CHANGES_SQL),
    ("price_trends", S.PRICE_TRENDS_SQL),
    ("series_summary", S.SERIES_SUMMARY_SQL),
    ("series_span", S.SERIES_SPAN_SQL),
    ("price_distribution", S.PRICE_DISTRIBUTION_SQL),
    ("seasonal_profile", S.SEASONAL_PROFILE_SQL),
    ("month_labels", S.MONTH_LABELS_SQL),
    ("state_commodity_check", S.STATE_COMMODITY_CHECK_SQL),
    ("catalog_coverage", S.CATALOG_COVERAGE_SQL),
    ("recent_crop_stats", S.RECENT_CROP_STATS_SQL),
    ("stats_json_round_trip", S.RECENT_CROP_STATS_SQL),
    ("commodity_name_forms", S.COMMODITY_NAME_FORMS_SQL),
    ("causal_series_features", S.CAUSAL_SERIES_FEATURES_SQL),
    ("unit_rule_audit", S.UNIT_RULE_AUDIT_SQL),
    ("train_scaled_sequences", S.TRAIN_SCALED_SEQUENCES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_series_jobs_match_reference_sql(spark, odd_dir, name, sql):
    assert_matches(getattr(series, name)(spark, odd_dir), sql, odd_dir)


@pytest.mark.parametrize("name,sql", CASES[:5], ids=[c[0] for c in CASES[:5]])
def test_series_jobs_on_small_tables(spark, small_dir, name, sql):
    assert_matches(getattr(series, name)(spark, small_dir), sql, small_dir)


def test_held_out_prices_do_not_reach_scaled_training_rows(spark):
    months = [("s", "c", dt.date(2020 + i // 12, 1 + i % 12, 1), float(100 + 7 * i % 31)) for i in range(40)]
    schema = "state string, commodity string, date date, avg_price double"
    rows = lambda data: {r.date: r for r in features.train_scaled_sequences(spark.createDataFrame(data, schema)).collect()}
    before = rows(months)
    first = min(d for d, r in before.items() if r.split == "test")
    after = rows([(s, c, d, p * 9 if d >= first else p) for s, c, d, p in months])
    assert len(before) == 28 and sum(r.split == "train" for r in before.values()) == 22
    assert all(before[d] == after[d] and 0 <= before[d].label <= 1 for d in before if d < first)
    assert any(after[d].label > 1 for d in after if d >= first)
