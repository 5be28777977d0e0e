"""Detect missing values and normalize them to null."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepflow.functions.columns import quoted

# Strings that represent missing values in an export. The entire field must match exactly.
MISSING_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "NULL",
    "null",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)
_MARKER_LIST = ", ".join(f"'{marker}'" for marker in MISSING_MARKERS)


def null_if_missing(name: str) -> Column:
    """Replace empty strings and missing-value markers in a string column with null."""
    return F.expr(
        f"CASE WHEN {quoted(name)} NOT IN ({_MARKER_LIST}) THEN {quoted(name)} END"
    )


def is_finite(name: str) -> Column:
    """Check whether a value is finite, returning null for null input.

    The comparison also rejects NaN, which Spark orders above infinity.
    """
    return F.expr(f"abs({quoted(name)}) < double('inf')")


def finite(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return F.expr(
        f"CASE WHEN abs(double({quoted(name)})) < double('inf') THEN double({quoted(name)}) END"
    )
