"""Price requests to forecasts and sell-or-wait advice.

Requests can be many; everything they are joined with is a small dimension
(catalog: one row per state; registry: one row per model; recent statistics:
one row per crop; seasonal factors: crops x 12 months), so every join here is a
broadcast hash join and the request table is never shuffled except to drop
redelivered copies by request_id (a uniformly spread key, unlike the crop).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agriprice.functions.calendar import quarter_of_month
from agriprice.functions.names import base_commodity, commodity_slug

DEFAULT_STATE = "Tamil Nadu"
DEFAULT_PREFIX = "tn"
DEFAULT_STATS_CROP = "Rice"
DEFAULT_AS_OF = dt.date(2026, 1, 15)

# Recommendation band: a change above +5 % means WAIT, below -5 % SELL.
BAND_PCT = 5.0
STAT_FIELDS = ["lag_1", "lag_2", "min_price", "max_price", "std_price"]


def normalize_requests(requests: DataFrame, as_of: dt.date | Column = DEFAULT_AS_OF, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per request_id with defaults applied and an error for zero prices.

    Missing state becomes the default state; a missing or zero month / year
    becomes as_of's, a date or a column of dates. Month 13 and negative prices pass unchecked.
    The columns ``keep`` stay.
    """
    d = F.lit(as_of)
    one = requests.dropDuplicates(["request_id"])
    month = F.when(F.col("month").isNull() | (F.col("month") == 0), F.month(d)).otherwise(F.col("month"))
    year = F.when(F.col("year").isNull() | (F.col("year") == 0), F.year(d)).otherwise(F.col("year"))
    return one.select(
        "request_id", "crop_name",
        F.coalesce(F.col("state"), F.lit(DEFAULT_STATE)).alias("state"),
        F.col("current_price").cast("double").alias("current_price"),
        month.cast("int").alias("month"), year.cast("int").alias("year"), *keep,
    ).withColumn("quarter", quarter_of_month("month")).withColumn(
        "error", F.when(F.col("current_price") == 0, F.lit("zero price")))


def resolve_models(norm: DataFrame, catalog: DataFrame, registry: DataFrame) -> DataFrame:
    """prefix (catalog, else 'tn'), slug, model_id (prefix model, else the 'tn' one) and error."""
    cat = F.broadcast(catalog.select("state", F.col("model_prefix").alias("_prefix")))
    ids = registry.select(F.col("model_id").alias("_mid"))
    r = norm.join(cat, "state", "left").withColumn(
        "prefix", F.coalesce(F.col("_prefix"), F.lit(DEFAULT_PREFIX))).withColumn(
        "slug", commodity_slug("crop_name"))
    cand1 = F.concat(F.col("prefix"), F.lit("_"), F.col("slug"))
    cand2 = F.concat(F.lit(DEFAULT_PREFIX + "_"), F.col("slug"))
    r = r.withColumn("_c1", cand1).withColumn("_c2", cand2)
    r = r.join(F.broadcast(ids.withColumnRenamed("_mid", "_m1")), F.col("_c1") == F.col("_m1"), "left")
    r = r.join(F.broadcast(ids.withColumnRenamed("_mid", "_m2")), F.col("_c2") == F.col("_m2"), "left")
    mid = F.coalesce(F.col("_m1"), F.col("_m2"))
    return r.withColumn("model_id", mid).withColumn(
        "model_error", F.when(mid.isNull(), F.lit("model not found"))).drop(
        "_prefix", "_c1", "_c2", "_m1", "_m2")


def lookup_stats(norm: DataFrame, stats: DataFrame, default: str = DEFAULT_STATS_CROP) -> DataFrame:
    """stats_key: exact crop, else its base name, else the default crop, else NULL; then its five values."""
    keys = stats.select(F.col("crop").alias("_k"))
    j = norm.withColumn("_base", base_commodity("crop_name"))
    j = j.join(F.broadcast(keys.withColumnRenamed("_k", "_k1")), F.col("crop_name") == F.col("_k1"), "left")
    j = j.join(F.broadcast(keys.withColumnRenamed("_k", "_k2")), F.col("_base") == F.col("_k2"), "left")
    # The statistics table has one row per crop, so testing for the default crop is a tiny lookup.
    has_default = not stats.filter(F.col("crop") == default).isEmpty()
    fallback = F.lit(default) if has_default else F.lit(None).cast("string")
    j = j.withColumn("stats_key", F.coalesce("_k1", "_k2", fallback)).drop("_base", "_k1", "_k2")
    vals = stats.select(F.col("crop").alias("stats_key"), *[F.col(c).alias(f"s_{c}") for c in STAT_FIELDS])
    return j.join(F.broadcast(vals), "stats_key", "left")


def lookup_stats_as_of(norm: DataFrame, stats: DataFrame, asked: str, default: str = DEFAULT_STATS_CROP) -> DataFrame:
    """:func:`lookup_stats` among the statistics known in the month ``asked``, with their ``stats_month``.

    A month's statistics, one entry per crop, are looked up in a map, so each request meets one row.
    """
    entry = F.struct("crop", F.struct("crop", "stats_month", *STAT_FIELDS))
    by_month = stats.groupBy(F.col("known_in").alias(asked)).agg(F.map_from_entries(F.collect_list(entry)).alias("_known"))
    found = F.coalesce(*[F.try_element_at("_known", c) for c in (F.col("crop_name"), base_commodity("crop_name"), F.lit(default))])
    return norm.join(by_month, asked, "left").withColumn("_found", found).withColumns(
        {"stats_key": F.col("_found.crop"), "stats_month": F.col("_found.stats_month"), **{f"s_{c}": F.col(f"_found.{c}") for c in STAT_FIELDS}}
    ).drop("_known", "_found")


def _seasonal_factor(df: DataFrame, factors: DataFrame, month: Column) -> DataFrame:
    """Seasonal factor of (base crop, month); unknown crops use Rice's, unknown months 1.0."""
    crops = factors.select(F.col("crop").alias("_fc")).distinct()
    d = df.withColumn("_base", base_commodity("crop_name"))
    d = d.join(F.broadcast(crops), F.col("_base") == F.col("_fc"), "left").withColumn(
        "_season_crop", F.when(F.col("_fc").isNotNull(), F.col("_base")).otherwise(F.lit(DEFAULT_STATS_CROP)))
    f = factors.select(F.col("crop").alias("_season_crop"), F.col("month").alias("_fm"),
                       F.col("factor").alias("_f")).dropDuplicates(["_season_crop", "_fm"])
    d = d.join(F.broadcast(f), (d["_season_crop"] == f["_season_crop"]) & (month == F.col("_fm")), "left")
    return d.drop(f["_season_crop"]).withColumn("season_factor", F.coalesce(F.col("_f"), F.lit(1.0))).drop(
        "_base", "_fc", "_season_crop", "_fm", "_f")


def request_features(with_stats: DataFrame, factors: DataFrame, month: str = "month",
                     quarter: str = "quarter") -> DataFrame:
    """The eight model features of each request, from recent stats or cold-start rules."""
    d = _seasonal_factor(with_stats, factors, F.col(month))
    c = F.col("current_price")
    has = F.col("stats_key").isNotNull()
    lag1 = F.col("s_lag_1")
    ratio = F.when(lag1 > 0, c / lag1).otherwise(F.lit(1.0))
    f = F.col("season_factor")
    cols = {
        "source": F.when(has, F.lit("stats")).otherwise(F.lit("cold_start")),
        "price_lag_1": F.when(has, c).otherwise(c * f),
        "price_lag_2": F.when(has, lag1).otherwise(0.97 * c * f),
        "price_rolling_3": F.when(has, (2 * c + lag1) / 3).otherwise((c + c * f + 0.97 * c * f) / 3),
        "min_price": F.when(has, F.col("s_min_price") * ratio).otherwise(0.85 * c),
        "max_price": F.when(has, F.col("s_max_price") * ratio).otherwise(1.15 * c),
        "std_price": F.when(has, F.col("s_std_price") * ratio).otherwise(0.08 * c),
    }
    for name, expr in cols.items():
        d = d.withColumn(name, expr)
    if month != "month":
        d = d.withColumn("month", F.col(month)).withColumn("quarter", F.col(quarter))
    return d


def clamp_prediction(c: Column) -> Column:
    """Negative predictions become 0 (a NULL prediction stays NULL)."""
    return F.when(c < 0, F.lit(0.0)).otherwise(c)


def recommendation(current: Column, predicted: Column, band: float = BAND_PCT) -> dict[str, Column]:
    """change_amount, change_pct and status (WAIT above +band %, SELL below -band %, else NEUTRAL)."""
    amount = predicted - current
    pct = F.lit(100.0) * amount / current
    status = (F.when(pct > band, F.lit("WAIT")).when(pct < -band, F.lit("SELL"))
              .otherwise(F.lit("NEUTRAL")))
    return {"change_amount": amount, "change_pct": pct, "status": status}


def advice_texts(status: Column, change_pct: Column) -> dict[str, Column]:
    """Headline and sentence a farmer reads for a recommendation."""
    size = F.format_string("%.1f", F.abs(change_pct))
    sign = F.when(change_pct < 0, F.lit("-")).otherwise(F.lit("+"))
    message = (F.when(status == "WAIT", F.lit("Wait to Sell - Prices Expected to Rise"))
               .when(status == "SELL", F.lit("Sell Now - Prices May Drop"))
               .when(status == "NEUTRAL", F.lit("Stable Market - Your Choice")))
    sentence = (
        F.when(status == "WAIT", F.concat(F.lit("Prices are projected to increase by "), size, F.lit(
            "%. Consider holding your produce for better returns.")))
        .when(status == "SELL", F.concat(F.lit("Prices are projected to decrease by "), size, F.lit(
            "%. Consider selling now to avoid losses.")))
        .when(status == "NEUTRAL", F.concat(F.lit("Prices are relatively stable (change: "), sign, size, F.lit(
            "%). Decision depends on your storage capacity and immediate needs."))))
    return {"message": message, "advice": sentence}


def months_in_row(outlook: DataFrame, shared: tuple[str, ...] = ()) -> DataFrame:
    """One row per request: ``predictions`` of months 1 to 12, ``best_month`` and ``worst_month`` (earliest wins ties).

    The columns ``shared`` have one value per request and stay. Only numbers are grouped, so a task holds one short
    row for each of its requests and never sorts their months. A missing prediction ranks lowest.
    """
    months = [F.max(F.when(F.col("month") == m, F.col("prediction"))).alias(f"_{m}") for m in range(1, 13)]
    year = outlook.groupBy("request_id").agg(*months, *[F.first(c).alias(c) for c in shared])
    ranked = F.array(*[F.coalesce(f"_{m}", F.lit(float("-inf"))) for m in range(1, 13)])
    return year.select(
        "request_id", *shared, F.array(*[f"_{m}" for m in range(1, 13)]).alias("predictions"),
        F.array_position(ranked, F.array_max(ranked)).cast("int").alias("best_month"),
        F.array_position(ranked, F.array_min(ranked)).cast("int").alias("worst_month"))


def best_worst(outlook: DataFrame, shared: tuple[str, ...] = ()) -> DataFrame:
    """Label each request's best and worst month (earliest wins ties; Best over Worst) and range.

    ``outlook`` has the twelve months of every request; the columns ``shared`` have one value per request and stay.
    """
    label = F.when(F.col("month") == F.col("best_month"), F.lit("Best")).when(F.col("month") == F.col("worst_month"), F.lit("Worst"))
    price_range = F.array_max("predictions") - F.array_min("predictions")
    return (months_in_row(outlook, shared)
            .select("request_id", *shared, "best_month", "worst_month", price_range.alias("price_range"),
                    F.posexplode("predictions").alias("_at", "prediction"))
            .withColumn("month", F.col("_at") + 1)
            .select("request_id", *shared, "month", "prediction", label.alias("label"), "price_range"))


def months_of_year(df: DataFrame) -> DataFrame:
    """Repeat each row for target months 1 to 12 (a generator, not a join)."""
    return df.withColumn("_m", F.explode(F.sequence(F.lit(1), F.lit(12)))).withColumn(
        "_q", quarter_of_month("_m"))
