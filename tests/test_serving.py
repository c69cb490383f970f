"""Requests answered as of their arrival, by saved models and by model versions trained here."""

import datetime as dt
import os

from oracle import assert_matches
from pyspark.sql import functions as F

from agriprice.operators import features
from agriprice.plans import inputs, serving
from agriprice.plans import serving_sql as S


def test_requests_as_of_their_arrival(spark, odd_dir, scratch):
    assert_matches(serving.score_requests_as_of(spark, odd_dir, scratch), S.SCORE_REQUESTS_AS_OF_SQL, odd_dir)


def test_models_to_train_next(spark, odd_dir):
    assert_matches(serving.models_to_train_next(spark, odd_dir), S.MODELS_TO_TRAIN_NEXT_SQL, odd_dir)


def test_versions_serve_their_quarter_and_never_see_later_prices(spark, odd_dir, scratch, monkeypatch):
    # Made-up future: every price from the middle of the year on is ten times as high.
    tables = os.path.join(scratch, "tables")
    for name in ("price_requests", "price_observations", "seasonal_factors"):
        table = spark.read.parquet(f"{odd_dir}/{name}.parquet")
        if name == "price_observations":
            table = table.withColumn("price", F.when(F.col("date") >= "2025-07-01", F.concat("price", F.lit("0"))).otherwise(F.col("price")))
        elif name == "price_requests":
            table = table.where("received_at >= '2025-04-01' and received_at < '2025-10-01'")
        table.write.parquet(f"{tables}/{name}.parquet")
    store = os.path.join(scratch, "store")
    got = serving.serve_trained_models(spark, tables, store).toPandas()
    assert got["request_id"].is_unique and set(got["model_version"].dropna()) <= {dt.date(2025, 4, 1), dt.date(2025, 7, 1)}
    answered = got[got["error"].isna()]
    assert len(answered) and (answered["trained_to"] < answered["model_version"]).all()
    assert set(got["error"].dropna()) <= {"zero price", "model not found"}
    monthly = inputs.observation_monthly(spark, odd_dir).where("date < '2025-07-01'")
    rows = features.causal_features(monthly, inputs.OBS_KEYS)
    low, high = rows.agg(F.min("avg_price"), F.max("avg_price")).first()
    assert answered["predicted_price"].between(low - 0.01, high + 0.01).all()

    # A second run with the store trains nothing and answers alike.
    monkeypatch.setattr(serving, "train_version", None)
    again = serving.serve_trained_models(spark, tables, store).toPandas()
    key = lambda df: df.sort_values("request_id").reset_index(drop=True)
    assert key(again).equals(key(got))
