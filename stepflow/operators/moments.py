"""Incremental mean and standard deviation of an integer column, with merge and retraction."""

from dataclasses import astuple, dataclass
from math import sqrt
from operator import add, sub

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions.columns import quoted
from stepflow.operators.features import Scaler


@dataclass(frozen=True)
class Moments:
    """The count, sum and sum of squares as exact integers.

    Integer arithmetic means repeated merges and retractions accumulate no rounding error, and
    retracting a very large value loses no precision.
    """

    n_values: int = 0
    total: int = 0
    squares: int = 0

    @classmethod
    def of(cls, df: DataFrame, column: str) -> "Moments":
        """Compute the moments of a column's non-null values, which may have up to 18 digits."""
        value = F.col(quoted(column)).cast("decimal(18,0)")
        stats = df.agg(F.count(value), F.sum(value), F.sum(value * value)).first()
        return cls(*(int(stat or 0) for stat in stats))

    def __add__(self, other: "Moments") -> "Moments":
        return Moments(*map(add, astuple(self), astuple(other)))

    def __sub__(self, other: "Moments") -> "Moments":
        return Moments(*map(sub, astuple(self), astuple(other)))

    def scaler(self, column: str) -> Scaler:
        """Return the scaler that ``Scaler.fit`` would produce from the underlying values."""
        n = self.n_values or 1
        stddev = sqrt((n * self.squares - self.total**2) / n**2)
        return Scaler(self.n_values, {column: self.total / n}, {column: stddev or 1.0})
