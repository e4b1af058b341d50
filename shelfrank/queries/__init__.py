"""Predefined queries over a folder of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame, using the default settings.
Intermediate output goes to the scratch directory; the jobs in ``plans`` and ``streaming`` take an
output folder instead. Each ``<topic>_sql`` module holds reference DuckDB SQL for queries in
``<topic>``, and the tests check that their results match.
"""
