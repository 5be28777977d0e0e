"""Fixed-point integer embeddings for duplicate detection and exact sums."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.sizing import collect_model_part


def quantize(vector: Column, scale: int) -> Column:
    """Multiply each element by ``scale`` and round down to an integer."""
    return F.transform(vector, lambda value: F.floor(value.cast("double") * scale))


def scaled_squared_distance(
    vector: Column, population: DataFrame, n_rows: int
) -> Column:
    """Return the exact squared distance from the ``population`` mean, times ``n_rows`` squared.

    ``vector`` must also be a column of ``population``. Shorter vectors are zero-padded. The result
    is null on 64-bit overflow.
    """
    elements = population.select(F.posexplode(vector).alias("dimension", "entry"))
    totals = elements.groupBy("dimension").agg(
        F.sum(F.col("entry").cast("decimal(20,0)"))
    )
    sums = [
        str(total)
        for _, total in sorted(collect_model_part(totals, "the sum of the vectors"))
    ]
    zero = F.lit(0).cast("long")

    def squared_deviation(value: Column, total: Column) -> Column:
        deviation = F.try_subtract(
            F.try_multiply(F.coalesce(value, zero), F.lit(n_rows)), total
        )
        return F.try_multiply(deviation, deviation)

    squares = F.zip_with(vector, F.lit(sums).try_cast("array<long>"), squared_deviation)
    return F.aggregate(squares, zero, F.try_add)
