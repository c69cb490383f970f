"""Model features, history gates, chronological splits and scaling.

Every window here runs over MONTHLY rows partitioned by the series key, so a
partition holds at most one row per calendar month of one series; none runs
over raw quotes. Lags and rolling frames count rows, not calendar months: a gap
month is simply absent.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OBS_KEYS = ["state", "commodity"]

# Ordered feature sets.
SERIES8 = ["month", "quarter", "price_lag_1", "price_lag_2", "price_rolling_3",
           "min_price", "max_price", "std_price"]
SERIES9 = ["year"] + SERIES8
MARKET9 = ["month", "quarter", "state_encoded", "price_lag_1", "price_lag_2",
           "price_rolling_3", "avg_min", "avg_max", "std_price"]
MARKET10 = ["year"] + MARKET9

# Pooled wheat model's state codes; any other state text has no code.
STATE_CODES = {"Punjab": 0, "Haryana": 1}


def _w(keys: Sequence[str], order: str = "date"):
    return Window.partitionBy(*keys).orderBy(order)


def rolling_mean(value: str, keys: Sequence[str], n: int = 3, strict: bool = True) -> Column:
    """Mean over the current and n-1 previous rows.

    strict: NULL unless all n values exist and are non-NULL; otherwise one value suffices.
    """
    frame = _w(keys).rowsBetween(-(n - 1), 0)
    mean = F.avg(value).over(frame)
    if strict:
        return F.when(F.count(value).over(frame) == n, mean)
    return mean


def calendar_columns(date: str = "date") -> list[Column]:
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.quarter(date).alias("quarter"),
    ]


def series_features(monthly: DataFrame, keys: Sequence[str] = OBS_KEYS) -> DataFrame:
    """Calendar parts, two lags, strict 3-month mean and monthly statistics.

    Windows are computed first; then any row with a NULL output column is dropped,
    so a one-price month (NULL std) is dropped but still feeds later lags.
    """
    w = _w(keys)
    out = monthly.select(
        *keys, "date",
        *calendar_columns(),
        F.lag("avg_price", 1).over(w).alias("price_lag_1"),
        F.lag("avg_price", 2).over(w).alias("price_lag_2"),
        rolling_mean("avg_price", keys, 3, strict=True).alias("price_rolling_3"),
        "min_price", "max_price", "std_price", "avg_price",
    )
    return out.dropna(how="any")


def causal_columns(keys: Sequence[str] = OBS_KEYS) -> list[Column]:
    """Features of a month that were known before it began: all prices come from earlier rows."""
    w = _w(keys)
    three = w.rowsBetween(-3, -1)
    return [
        *calendar_columns(),
        F.lag("avg_price", 1).over(w).alias("price_lag_1"),
        F.lag("avg_price", 2).over(w).alias("price_lag_2"),
        F.when(F.count("avg_price").over(three) == 3, F.avg("avg_price").over(three)).alias("price_rolling_3"),
        *[F.lag(c, 1).over(w).alias(c) for c in ("min_price", "max_price", "std_price")],
    ]


def causal_features(monthly: DataFrame, keys: Sequence[str] = OBS_KEYS) -> DataFrame:
    """:func:`series_features` without the month's own prices, which remain only as the label ``avg_price``.

    Rows with a NULL output column are dropped after the windows are computed.
    """
    return monthly.select(*keys, "date", *causal_columns(keys), "avg_price").dropna(how="any")


def encode_state(c: Column | str, codes: dict | None = None) -> Column:
    """Integer state code from a fixed mapping; other states give NULL."""
    codes = codes or STATE_CODES
    m = F.create_map(*[x for k, v in codes.items() for x in (F.lit(k), F.lit(v))])
    col = F.col(c) if isinstance(c, str) else c
    return F.try_element_at(m, col).cast("int")


def market_features(monthly_quotes: DataFrame, commodity: str = "Wheat",
                    codes: dict | None = None, with_year: bool = False) -> DataFrame:
    """Pooled features of one commodity's monthly quotes across coded states.

    Per state ordered by date: two lags and a partial 3-month mean (one value
    suffices). Rows with any NULL output are dropped afterwards. States without
    a code would be dropped by that rule, so they are filtered before the window
    (the window is per state, so the result is the same) to save the shuffle.
    """
    codes = codes or STATE_CODES
    keys = ["state_name"]
    w = _w(keys)
    base = monthly_quotes.filter(
        (F.col("commodity_name") == commodity) & F.col("state_name").isin(*codes.keys())
    )
    cols = [
        "state_name", "date",
        *([F.year("date").alias("year")] if with_year else []),
        F.month("date").alias("month"),
        F.quarter("date").alias("quarter"),
        encode_state("state_name", codes).alias("state_encoded"),
        F.lag("avg_price", 1).over(w).alias("price_lag_1"),
        F.lag("avg_price", 2).over(w).alias("price_lag_2"),
        rolling_mean("avg_price", keys, 3, strict=False).alias("price_rolling_3"),
        "avg_min", "avg_max", "std_price", "avg_price",
    ]
    return base.select(*cols).dropna(how="any")


def history_gate(monthly: DataFrame, features: DataFrame, keys: Sequence[str] = OBS_KEYS,
                 raw_min: int = 50, feature_min: int = 30) -> DataFrame:
    """Which series have enough raw rows and complete feature rows to be modelled.

    raw_rows sums the monthly ``row_count`` (every typed price-survey row, NULL prices and
    repeats included); feature_rows counts complete feature rows (0 when none).
    """
    raw = monthly.groupBy(*keys).agg(F.sum("row_count").cast("bigint").alias("raw_rows"))
    feat = features.groupBy(*keys).agg(F.count(F.lit(1)).alias("feature_rows"))
    j = raw.join(feat, on=list(keys), how="left")
    fr = F.coalesce(F.col("feature_rows"), F.lit(0)).cast("bigint")
    return j.select(
        *keys, "raw_rows", fr.alias("feature_rows"),
        ((F.col("raw_rows") >= raw_min) & (fr >= feature_min)).alias("passes"),
    )


def modellable(features: DataFrame, gate: DataFrame, keys: Sequence[str] = OBS_KEYS) -> DataFrame:
    """Feature rows of series that pass the gate (semi-join: one row per series on the right)."""
    # The gate has one row per series.
    return features.join(F.broadcast(gate.filter("passes").select(*keys)), on=list(keys), how="left_semi")


def chronological_split(df: DataFrame, keys: Sequence[str], test: float = 0.2,
                        validation: float = 0.2) -> DataFrame:
    """Label rows 'train' / 'validation' / 'test' per series in date order.

    t = floor((1 - test) n) rows form the training side, the rest are 'test';
    within it the first floor((1 - validation) t) are 'train'. Fractions are
    applied as 4n/5 in exact integer arithmetic for the default 0.2.
    """
    w = _w(keys)
    g = Window.partitionBy(*keys)
    keep_num = round((1 - test) * 100)
    val_num = round((1 - validation) * 100)
    rn = F.row_number().over(w)
    n = F.count(F.lit(1)).over(g)
    out = df.withColumn("row_number", rn.cast("int")).withColumn("_n", n)
    t = F.floor(F.col("_n") * keep_num / 100)
    v = F.floor(t * val_num / 100)
    split = (F.when(F.col("row_number") > t, F.lit("test"))
             .when(F.col("row_number") > v, F.lit("validation"))
             .otherwise(F.lit("train")))
    return out.withColumn("split", split).drop("_n")


def pooled_split(df: DataFrame, order_key: str = "state_name", test: float = 0.2) -> DataFrame:
    """One chronological cut across all rows ordered by (order_key, date).

    Instead of a single-partition window over the data, each key's rows are
    numbered within the key and shifted by the number of rows of all earlier
    keys, taken from a per-key count table (one row per key).
    """
    counts = df.groupBy(order_key).agg(F.count(F.lit(1)).alias("_cnt"))
    before = F.sum("_cnt").over(Window.orderBy(order_key).rowsBetween(Window.unboundedPreceding, -1))
    offsets = counts.select(
        order_key,
        F.coalesce(before, F.lit(0)).alias("_offset"),
        F.sum("_cnt").over(Window.partitionBy(F.lit(1))).alias("_total"),
    )
    keep_num = round((1 - test) * 100)
    numbered = df.withColumn("_rn", F.row_number().over(_w([order_key])))
    j = numbered.join(F.broadcast(offsets), on=order_key, how="inner")
    pos = (F.col("_offset") + F.col("_rn")).cast("bigint")
    cut = F.floor(F.col("_total") * keep_num / 100)
    return (j.withColumn("position", pos)
            .withColumn("split", F.when(F.col("position") <= cut, F.lit("train")).otherwise(F.lit("test")))
            .drop("_rn", "_offset", "_total"))


def minmax_bounds(df: DataFrame, keys: Sequence[str], value: str = "avg_price") -> DataFrame:
    """Add lo and hi, the series' minimum and maximum of ``value``."""
    g = Window.partitionBy(*keys)
    return df.withColumn("lo", F.min(value).over(g)).withColumn("hi", F.max(value).over(g))


def minmax_scale(value: Column | str, lo: str = "lo", hi: str = "hi") -> Column:
    """(x - lo) / (hi - lo), or 0 for a constant series."""
    x = F.col(value) if isinstance(value, str) else value
    return F.when(F.col(hi) == F.col(lo), F.lit(0.0)).otherwise((x - F.col(lo)) / (F.col(hi) - F.col(lo)))


def minmax_inverse(scaled: Column | str, lo: str = "lo", hi: str = "hi") -> Column:
    s = F.col(scaled) if isinstance(scaled, str) else scaled
    return s * (F.col(hi) - F.col(lo)) + F.col(lo)


def lookback_sequences(monthly: DataFrame, keys: Sequence[str] = OBS_KEYS, lookback: int = 12,
                       value: str = "avg_price") -> DataFrame:
    """Windows of the previous ``lookback`` scaled values (oldest first) and the label.

    Built from ``lag`` so a window is exact row arithmetic; a series with
    ``lookback`` months or fewer gives no rows.
    """
    w = _w(keys)
    base = minmax_bounds(monthly.filter(F.col(value).isNotNull()), keys, value)
    base = base.withColumn("_scaled", minmax_scale(value))
    window = F.array(*[F.lag("_scaled", k).over(w) for k in range(lookback, 0, -1)])
    out = base.select(
        *keys, "date", window.alias("window"), F.col("_scaled").alias("label"), "lo", "hi",
        F.row_number().over(w).alias("_rn"), value,
    )
    return out.filter(F.col("_rn") > lookback).drop("_rn")


def train_scaled_sequences(monthly: DataFrame, keys: Sequence[str] = OBS_KEYS, lookback: int = 12, value: str = "avg_price") -> DataFrame:
    """:func:`lookback_sequences` with a split, scaled by the months before the first test month only.

    So no held-out price reaches a training row; test values may lie outside 0 to 1.
    """
    w, series = _w(keys), Window.partitionBy(*keys)
    rows = monthly.filter(F.col(value).isNotNull()).select(*keys, "date", value, F.row_number().over(w).alias("_at"), F.count("*").over(series).alias("_n"))
    known = F.col("_at") <= lookback + F.floor((F.col("_n") - lookback) * 4 / 5)
    rows = rows.withColumn("_known", known).withColumns({
        "lo": F.min(F.when(F.col("_known"), F.col(value))).over(series), "hi": F.max(F.when(F.col("_known"), F.col(value))).over(series)})
    spread = F.col("hi") - F.col("lo")
    above = F.col(value) - F.col("lo")
    rows = rows.withColumn("label", F.when(spread <= 1e-9 * F.abs("hi"), above).otherwise(F.try_divide(above, spread)))
    window = F.array(*[F.lag("label", k).over(w) for k in range(lookback, 0, -1)])
    split = F.when(F.col("_known"), "train").otherwise("test")
    return rows.select(*keys, "date", split.alias("split"), window.alias("window"), "label", "lo", "hi", "_at").filter(
        F.col("_at") > lookback).drop("_at")


def price_changes(monthly: DataFrame, keys: Sequence[str] = OBS_KEYS, value: str = "avg_price") -> DataFrame:
    """First difference of ``value`` within each series (previous observed month)."""
    return monthly.select(*keys, "date", value,
                          (F.col(value) - F.lag(value, 1).over(_w(keys))).alias("change"))
