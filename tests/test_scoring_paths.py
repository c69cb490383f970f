"""Both scoring strategies give the same predictions, whatever the size of the model table."""

import pytest

from agriprice.operators import trees


def test_strategies_agree_on_unusual_models(spark):
    node = lambda m, n, f=None, t=None, left=None, right=None, v=0.0: (m, 0, 1.0, n, f, t, left, right, v, 1.0, None)
    deep = [node("deep", i, "x", 0.0, 70 * 2, i + 1, float(i)) for i in range(70)] + [node("deep", 70, v=47.0)]
    rows = [node("unlisted", 0, "y", 5.0, 1, 2, 50.0), node("unlisted", 1, v=10.0), node("unlisted", 2, v=90.0),
            node("childless", 0, "x", 0.0, 1, 2, 3.0), node("childless", 1, v=4.0), *deep]
    nodes = spark.createDataFrame(rows, "model_id string, tree int, weight double, node int, feature string, threshold double, "
                                        "left_node int, right_node int, value double, cover double, gain double")
    registry = spark.createDataFrame([(m, 0.0 if m != "treeless" else 7.0, ["x"]) for m in ("unlisted", "childless", "deep", "treeless")],
                                     "model_id string, base double, features array<string>")
    asked = spark.createDataFrame([(i, m, 1.0, 2.0) for i, m in enumerate(("unlisted", "childless", "deep", "treeless", "unknown"))],
                                  "id int, model_id string, x double, y double")
    want = {"unlisted": 10.0, "childless": 3.0, "deep": 47.0, "treeless": 7.0, "unknown": None}
    for most in (10**6, 0):
        got = trees.score(asked, nodes, registry, ["id"], max_broadcast_nodes=most).toPandas()
        assert {m: None if p != p else p for m, p in zip(got["model_id"], got["prediction"], strict=True)} == pytest.approx(want)


def test_numbers_and_factor_texts(spark):
    from agriprice.functions.parse import parse_iso_date, parse_number
    from agriprice.plans.models import factor_text

    texts = spark.createDataFrame([("1450",), ("1450\n",), ("1e999",), (" 12.5 ",)], "t string")
    assert [r[0] for r in texts.select(parse_number("t")).collect()] == [1450.0, None, None, 12.5]
    days = spark.createDataFrame([("2020-02-29",), ("2020-02-29\n",)], "t string")
    assert [r[0] is None for r in days.select(parse_iso_date("t")).collect()] == [False, True]
    factors = spark.createDataFrame([("avg_min", 3308.13), ("avg_max", 3400.5)], "feature string, value double")
    assert [r[0] for r in factors.select(factor_text()).collect()] == ["Minimum market price was ₹3308.13", "Maximum market price was ₹3400.50"]
