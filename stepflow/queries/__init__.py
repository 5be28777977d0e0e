"""Predefined queries over a folder of input tables.

Every query takes ``(spark, folder)`` and returns a DataFrame. Companion ``*_sql`` modules provide
equivalent DuckDB SQL, which the tests use as a reference.
"""
