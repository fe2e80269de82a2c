"""Runnable jobs. Each takes ``(spark, data_dir)``, composes operators and returns a DataFrame.

Jobs that write output also take ``output_dir``. Each module has a companion ``_sql`` module with
a reference implementation in plain DuckDB SQL, which the tests compare the jobs against.
"""
