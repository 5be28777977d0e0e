"""Numeric column expressions that safely handle extreme logits and zero or null denominators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def sigmoid(logit: Column) -> Column:
    """Convert a logit to a probability."""
    return 1.0 / (1.0 + F.exp(-logit))


def softplus(logit: Column) -> Column:
    """Compute ``ln(1 + e^logit)`` without overflow."""
    return F.greatest(logit, F.lit(0.0)) + F.log1p(F.exp(-F.abs(logit)))


def log_loss(logit: Column, is_positive: Column) -> Column:
    """Compute binary cross-entropy from a logit and a boolean label."""
    return softplus(F.when(is_positive, -logit).otherwise(logit))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is 0 or either input is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(value), F.lit(0))


def sum_over(values: Column | str, term_fn: Callable[[Column], Column]) -> Column:
    """Apply ``term_fn`` to each array element and sum the results."""
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + term_fn(value))
