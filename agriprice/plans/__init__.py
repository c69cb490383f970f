"""End-to-end jobs, each a function of (spark, tables_dir) returning a DataFrame.

Modules ending in ``_sql`` hold reference SQL stating what the deterministic jobs
beside them return; the tests run both and compare.
"""
