"""agriprice: commodity price analytics and forecasting on Spark.

The package cleans and profiles raw market quotes and price surveys, builds
monthly price series and model features for every series at once, trains and
backtests tree models per series, explains their predictions with Shapley
values, and turns tables or streams of price requests into forecasts with
sell-or-wait advice.

Layout:
    sources/    readers for raw CSV/Parquet inputs, table writers, stats JSON
    functions/  Column-level helpers (parsing, names, calendar, formatting)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs, each a function of (spark, tables_dir)
    streaming/  the streaming request scorer
"""

__version__ = "0.1.0"
