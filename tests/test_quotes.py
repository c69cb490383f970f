import pytest
from oracle import assert_matches, duck_over

from agriprice.plans import quotes
from agriprice.plans import quotes_sql as Q

CASES = [
    ("clean_market_quotes", Q.CLEAN_MARKET_QUOTES_SQL),
    ("quote_cleaning_audit", Q.QUOTE_CLEANING_AUDIT_SQL),
    ("market_monthly_series", Q.MARKET_MONTHLY_SERIES_SQL),
    ("market_features", Q.MARKET_FEATURES_SQL),
    ("pooled_split", Q.POOLED_SPLIT_SQL),
    ("state_market_counts", Q.STATE_MARKET_COUNTS_SQL),
    ("quote_preview", Q.QUOTE_PREVIEW_SQL),
    ("explore_raw_sources", Q.EXPLORE_RAW_SOURCES_SQL),
    ("raw_null_counts", Q.RAW_NULL_COUNTS_SQL),
    ("commodity_list", Q.COMMODITY_LIST_SQL),
    ("commodity_table_profile", Q.COMMODITY_TABLE_PROFILE_SQL),
    ("market_price_distribution", Q.MARKET_PRICE_DISTRIBUTION_SQL),
    ("compare_price_sources", Q.COMPARE_PRICE_SOURCES_SQL),
    ("quote_monthly_changes", Q.QUOTE_MONTHLY_CHANGES_SQL),
]


@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_quote_jobs_match_reference_sql(spark, odd_dir, name, sql):
    assert_matches(getattr(quotes, name)(spark, odd_dir), sql, odd_dir)


def test_approximate_quartiles_are_ranked_prices(spark, odd_dir):
    got = quotes.approx_quote_price_quartiles(spark, odd_dir).toPandas()
    con = duck_over(odd_dir)
    prices = con.execute(
        "WITH " + Q.CLEAN_QUOTES_CTE + " SELECT state_name, commodity_name, p_modal FROM clean"
    ).df()
    groups = {k: sorted(g["p_modal"].tolist()) for k, g in prices.groupby(["state_name", "commodity_name"])}
    assert len(got) == len(groups)
    for rec in got.itertuples(index=False):
        vals = groups[(rec.state_name, rec.commodity_name)]
        n = len(vals)
        assert rec.n == n
        assert rec.q1 <= rec.median <= rec.q3
        for p, q in ((0.25, rec.q1), (0.5, rec.median), (0.75, rec.q3)):
            ranks = [i + 1 for i, v in enumerate(vals) if v == q]
            assert ranks, (q, vals[:5])
            assert min(abs(r - p * n) for r in ranks) <= 0.01 * n + 1


def test_cleaning_audit_sums_to_cleaned_rows(spark, odd_dir, scratch):
    res = quotes.clean_and_audit(spark, odd_dir, scratch)
    total_after = res.audit.agg({"rows_after": "sum"}).first()[0]
    assert total_after == res.cleaned.count()
