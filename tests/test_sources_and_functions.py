import os

from pyspark.sql import functions as F

from agriprice.functions import (
    base_commodity,
    commodity_category,
    commodity_slug,
    parse_iso_date,
    parse_number,
)
from agriprice.operators import monthly
from agriprice.sources import (
    read_market_quotes,
    read_stats_json,
    read_text_source,
    write_stats_json,
    write_table,
)


def test_parse_number_accepts_only_plain_decimals(spark):
    texts = ["1450", " 12.5 ", "-3.5e2", "+7", "0.", ".5", "NaN", "nan", "1,450", "1450d", "Rs 1200",
             "0..5", "1e", "", "-", "NA", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number("t")).collect()]
    assert got == [1450.0, 12.5, -350.0, 7.0, 0.0, 0.5] + [None] * 11


def test_parse_iso_date_requires_an_existing_day(spark):
    texts = ["2019-02-28", "2019-02-30", "2020-02-29", "31-04-2021", "2023-13-01", "0000-00-00",
             "NA", "", "2019-2-3", " 2019-02-03", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_iso_date("t")).collect()]
    assert [str(g) if g else None for g in got] == ["2019-02-28", None, "2020-02-29"] + [None] * 8


def test_name_forms(spark):
    names = ["Oil (Groundnut)", " Onions", "Rice", "rice", "Tomatoes ", "Lentils (moong)", "Chickpeas",
             "Oil (groundnut)", "Sugar", ""]
    df = spark.createDataFrame([(n,) for n in names], "n string")
    rows = df.select(commodity_slug("n"), base_commodity("n"), commodity_category("n")).collect()
    assert [tuple(r) for r in rows] == [
        ("oil_groundnut", "Oil", "Oil"), ("_onions", "Onions", "Other"), ("rice", "Rice", "Food Grain"),
        ("rice", "rice", "Other"), ("tomatoes_", "Tomatoes", "Other"), ("lentils_moong", "Lentils", "Pulse"),
        ("chickpeas", "Chickpeas", "Pulse"), ("oil_groundnut", "Oil", "Oil"), ("sugar", "Sugar", "Other"),
        ("", "", "Other"),
    ]


def test_unit_rule(spark):
    df = spark.createDataFrame([(99.5,), (100.0,), (None,)], "p double")
    got = [r[0] for r in df.select(monthly.normalize_price_unit("p")).collect()]
    assert got == [9950.0, 100.0, None]


def test_csv_reader_keeps_text_and_selects_by_header(spark, scratch):
    # Made-up quote lines with dirty values, columns in an unusual order plus an extra column.
    path = os.path.join(scratch, "quotes.csv")
    with open(path, "w") as fh:
        fh.write("extra,p_modal,t,state_name,district_name,market_name,commodity_name,variety,p_min,p_max\n")
        fh.write('x,"1,450",2019-02-30,Punjab ,D,M,Wheat,V,,NA\n')
        fh.write("y,1200,2019-02-03,PUNJAB,D,M  Yard,Wheat,V,1100,1300\n")
    df = read_market_quotes(spark, [path])
    rows = df.orderBy("p_modal").collect()
    assert df.columns[:3] == ["t", "state_name", "district_name"]
    assert rows[0].p_modal == "1,450" and rows[0].t == "2019-02-30" and rows[0].state_name == "Punjab "
    assert rows[1].market_name == "M  Yard"
    assert rows[0].source_file == "quotes.csv"


def test_csv_stage_round_trip_keeps_spaces(spark, scratch):
    df = spark.createDataFrame([("Punjab ", 1.5), (" Haryana", None)], "s string, v double")
    write_table(df, os.path.join(scratch, "stage"), "csv")
    back = read_text_source(spark, os.path.join(scratch, "stage"), ["s", "v"], "csv")
    assert sorted(r.s for r in back.collect()) == [" Haryana", "Punjab "]


def test_stats_json_round_trip_is_exact_and_missing_is_empty(spark, scratch):
    stats = spark.createDataFrame(
        [("Lentils (moong)", 6327.123456789012, 5357.0, 4530.1, 6327.0, 489.42319173294254),
         ("Rice", 2331.42, 2281.66, 1792.0000000000002, 2513.05, 0.0)],
        "crop string, lag_1 double, lag_2 double, min_price double, max_price double, std_price double")
    path = os.path.join(scratch, "stats.json")
    write_stats_json(stats, path)
    files = [f for f in os.listdir(path) if f.startswith("part-")]
    with open(os.path.join(path, files[0])) as fh:
        text = fh.read().strip()
    assert text.startswith("{") and text.count("\n") == 0
    back = read_stats_json(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, stats.collect()))
    assert read_stats_json(spark, os.path.join(scratch, "nowhere.json")).count() == 0
    write_stats_json(stats.filter("crop = 'Rice'"), path)
    assert [r.crop for r in read_stats_json(spark, path).collect()] == ["Rice"]


def test_quarantine_law(spark, odd_dir, scratch):
    from agriprice.plans import series

    typed = series.read_price_observations(spark, odd_dir, scratch)
    quarantined = spark.read.parquet(os.path.join(scratch, "quarantine"))
    raw = spark.read.parquet(os.path.join(odd_dir, "price_observations.parquet"))
    tags = raw.filter(F.col("date") == "#date").count()
    assert typed.count() + quarantined.count() + tags == raw.count()
    assert quarantined.count() > 0
