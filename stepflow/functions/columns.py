"""Helpers for column names and string literals supplied by files or callers."""

import json
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a name as a SQL identifier, handling dots, spaces and backticks."""
    return "`" + name.replace("`", "``") + "`"


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it matches no existing column, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a constant string array from a single literal, even for thousands of values."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<string>")
