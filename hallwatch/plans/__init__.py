"""Examination domain logic: the star schema and the reports and models built on it.

Functions that take ``(spark, data_dir)`` are end-to-end queries. Each companion ``*_sql`` module computes the same
results in plain SQL over the extracts; the tests run that SQL in DuckDB and compare the outputs.
"""
