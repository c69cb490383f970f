"""Sorted history, trailing bands and best-paying markets."""

import glob
import os
from bisect import bisect_left, bisect_right
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from oracle import assert_matches, duck_over
from pyspark.sql import functions as F

from agriprice.plans import markets, quotes
from agriprice.plans import markets_sql as M
from agriprice.plans.quotes_sql import CLEAN_QUOTES_CTE
from agriprice.sources import current_table, replace_table


def test_sorted_history_in_files(spark, odd_dir, scratch):
    got = quotes.sorted_quote_history(spark, odd_dir, scratch)
    assert_matches(got, M.SORTED_QUOTE_HISTORY_SQL, odd_dir)
    files = sorted(glob.glob(os.path.join(scratch, "quotes", "data", "*", "*.parquet")))
    positions = [p for f in files for p in pq.read_table(f, columns=["position"]).column(0).to_pylist()]
    assert len(files) > 1 and positions == list(range(1, got.count() + 1))


def test_best_paying_markets(spark, odd_dir):
    assert_matches(markets.best_paying_markets(spark, odd_dir), M.BEST_PAYING_MARKETS_SQL, odd_dir)


def test_trailing_bands_are_within_the_sketches_error(spark, odd_dir, scratch):
    got = markets.trailing_price_bands(spark, odd_dir, out_dir=scratch).toPandas()
    clean = duck_over(odd_dir).execute("WITH " + CLEAN_QUOTES_CTE + """
        SELECT state_name, commodity_name, strftime(date, '%Y-%m-01') AS month, market_name, p_modal FROM clean""").fetchall()
    series = defaultdict(lambda: defaultdict(list))
    for state, commodity, month, market, price in clean:
        series[state, commodity][month].append((price, market))
    assert len(got) == sum(map(len, series.values()))
    for r in got.itertuples():
        own = series[r.state_name, r.commodity_name]
        inside = sorted(q for m in sorted(m for m in own if m <= str(r.date))[-12:] for q in own[m])
        different = len({m for _, m in inside})
        assert r.quotes == len(inside) and abs(r.markets - different) <= max(1, 0.05 * different)
        assert r.low <= r.median <= r.high
        prices = [p for p, _ in inside]
        for share, price in ((0.1, r.low), (0.5, r.median), (0.9, r.high)):
            first, last = bisect_left(prices, price) + 1, bisect_right(prices, price)
            off = max(first - share * len(prices), share * len(prices) - last, 0)
            assert first <= last and off <= 0.02 * len(prices) + 1


def test_a_replaced_table_has_one_current_version(spark, scratch):
    assert current_table(spark, scratch) is None
    first = replace_table(spark.range(5), scratch)
    second = replace_table(spark.range(7), scratch)
    assert (first.count(), second.count(), current_table(spark, scratch).count()) == (5, 7, 7)


@pytest.mark.parametrize("extra", ["note", "odd `name`.x"])
def test_profiles_count_the_tables_own_columns(spark, odd_dir, scratch, extra):
    widths = {}
    for name in quotes.RAW_SOURCES:
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet").withColumn(extra, F.lit(None).cast("int"))
        table.write.parquet(f"{scratch}/{name}.parquet")
        widths[name] = len(table.columns)
    assert {r.source: r["columns"] for r in quotes.explore_raw_sources(spark, scratch).collect()} == widths
    missing = quotes.raw_null_counts(spark, scratch).where(F.col("column_name") == extra).collect()
    assert {r.source for r in missing} == set(quotes.RAW_SOURCES)
