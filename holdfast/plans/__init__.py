"""Predefined queries over a directory of landed tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that also write output, such
as extracts, a quarantine table or a model, accept an ``output_dir`` keyword argument. It defaults
to the shared scratch directory, which is cleared when the application ends.

Each module has a companion ``*_sql`` module with a reference implementation in plain DuckDB SQL.
It is written independently of the Spark code, and the tests compare the two.
"""
