import os

import pyarrow.parquet as pq
from oracle import assert_matches, rows_of

from agriprice.plans import requests as request_jobs
from agriprice.plans.quotes_sql import MARKET_MONTHLY_SERIES_SQL
from agriprice.streaming import monthly as monthly_stream
from agriprice.streaming import requests as stream


def _write_parts(table, folder, parts):
    os.makedirs(folder, exist_ok=True)
    for name, idx in parts:
        pq.write_table(table.take(idx), os.path.join(folder, name))


def test_stream_equals_batch_across_restarts(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "price_requests.parquet"))
    n = table.num_rows
    order = list(range(n))
    # Files arrive out of order; the last file redelivers rows already seen in earlier files.
    chunks = [order[i::4] for i in range(4)]
    redelivered = order[: n // 10]
    source = os.path.join(scratch, "incoming")
    out_dir = os.path.join(scratch, "responses")
    ckpt = os.path.join(scratch, "ckpt")

    _write_parts(table, source, [("part-2.parquet", chunks[2]), ("part-0.parquet", chunks[0])])
    q = stream.start_request_stream(spark, odd_dir, source, out_dir, ckpt, max_files_per_trigger=1)
    q.awaitTermination()
    first = stream.read_responses(spark, out_dir).count()
    assert first > 0

    # Restart with more files, including redelivered copies.
    _write_parts(table, source, [("part-3.parquet", chunks[3]), ("part-1.parquet", chunks[1]),
                                 ("part-9.parquet", redelivered)])
    q = stream.start_request_stream(spark, odd_dir, source, out_dir, ckpt, max_files_per_trigger=2)
    q.awaitTermination()
    # A restart with nothing new changes nothing.
    q = stream.start_request_stream(spark, odd_dir, source, out_dir, ckpt)
    q.awaitTermination()

    got = stream.read_responses(spark, out_dir)
    assert got.count() == got.select("request_id").distinct().count()
    whole = spark.read.parquet(os.path.join(odd_dir, "price_requests.parquet"))
    want = request_jobs.score_requests_frame(spark, odd_dir, whole)
    cols = request_jobs.RESPONSE_COLUMNS
    g = sorted(rows_of(got.toPandas(), cols), key=lambda r: r[0])
    w = sorted(rows_of(want.toPandas(), cols), key=lambda r: r[0])
    assert g == w


def test_monthly_prices_from_files_equal_one_run_over_all(spark, odd_dir, scratch):
    table = pq.read_table(os.path.join(odd_dir, "market_quotes.parquet"))
    shares = [list(range(i, table.num_rows, 5)) for i in range(5)]
    source, out_dir, ckpt = (os.path.join(scratch, d) for d in ("incoming", "changes", "ckpt"))
    run = lambda **options: monthly_stream.start_quote_stream(spark, source, out_dir, ckpt, **options).awaitTermination()

    _write_parts(table, source, [("part-4.parquet", shares[4]), ("part-1.parquet", shares[1])])
    run(max_files_per_trigger=1)
    _write_parts(table, source, [("part-0.parquet", shares[0]), ("part-2.parquet", shares[2]), ("part-3.parquet", shares[3])])
    run()
    run()

    progress = spark.read.parquet(out_dir).select("batch_id").distinct().count()
    assert progress == 3, "one output per batch that had files"
    assert_matches(monthly_stream.read_monthly(spark, out_dir), MARKET_MONTHLY_SERIES_SQL, odd_dir)


def test_a_batch_of_requests_does_not_read_earlier_answers(spark, odd_dir, scratch):
    """Answers are moved away between two runs: copies of answered requests still get no second answer."""
    table = pq.read_table(os.path.join(odd_dir, "price_requests.parquet"))
    half = list(range(table.num_rows // 2))
    source, ckpt = os.path.join(scratch, "incoming"), os.path.join(scratch, "ckpt")
    _write_parts(table, source, [("part-0.parquet", half)])
    stream.start_request_stream(spark, odd_dir, source, os.path.join(scratch, "a"), ckpt).awaitTermination()
    _write_parts(table, source, [("part-1.parquet", list(range(table.num_rows)))])
    stream.start_request_stream(spark, odd_dir, source, os.path.join(scratch, "b"), ckpt).awaitTermination()
    first, second = (stream.read_responses(spark, os.path.join(scratch, d)).select("request_id") for d in "ab")
    assert first.intersect(second).count() == 0
    assert first.count() + second.count() == len(set(table.column("request_id").to_pylist()))
