"""Parse treatment histories stored as delimited strings.

In ``drug_sequence``, steps are separated by ``-`` and drugs within a step by ``*``. In
``drug_time``, step durations in days are separated by ``+``.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stepflow.functions.columns import string_array_literal

STEP_SEPARATOR = "-"
DRUG_SEPARATOR = "*"
TIME_SEPARATOR = "+"

_DECIMAL_NUMBER = r"\A-?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE]-?[0-9]++)?\z"
_DURATION_LIMIT_DAYS = 1e9
_PREFIX_SUM_BLOCK_SIZE = 64


def pieces(text: Column, separators: str) -> Column:
    """Split text on any separator into non-empty tokens. Null input yields an empty array.

    Tokens are trimmed of Unicode whitespace and the separator control characters U+001C to U+001F.
    """
    escaped_separators = re.escape(separators)
    boundary_pattern = rf"[^{escaped_separators}\p{{IsWhite_Space}}\x1C-\x1F]"
    token_pattern = (
        rf"{boundary_pattern}(?:[^{escaped_separators}]*{boundary_pattern})?"
    )
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(token_pattern), 0)


def whole_days(piece: Column) -> Column:
    """Parse a decimal string as a number of days, truncating toward zero.

    Returns null for non-numeric text or a magnitude of one billion days or more.
    """
    days = piece.try_cast("double")
    is_valid = piece.rlike(_DECIMAL_NUMBER) & (F.abs(days) < _DURATION_LIMIT_DAYS)
    return F.when(is_valid, days).cast("long")


def exclusive_prefix_sums(values: str) -> Column:
    """Return the sum of all preceding elements at each array position.

    Appending to an array copies it, so long arrays are accumulated in short blocks.
    """
    return F.expr(f"""
        slice(flatten(transform(sequence(0, size({values}), {_PREFIX_SUM_BLOCK_SIZE}), start -> aggregate(
            slice({values}, start + 1, {_PREFIX_SUM_BLOCK_SIZE - 1}),
            array(aggregate(slice({values}, 1, start), 0L, (so_far, value) -> so_far + value)),
            (sums, value) -> array_append(sums, element_at(sums, -1) + value)
        ))), 1, size({values}))""")


def encode_drug_indices(drugs: Column, vocabulary: Sequence[str]) -> Column:
    """Map an array of drugs to sorted, distinct vocabulary indices, dropping unknown drugs."""
    vocabulary_array = string_array_literal(vocabulary)
    indices = F.transform(
        drugs, lambda drug: F.array_position(vocabulary_array, drug).cast("int") - 1
    )
    return F.sort_array(F.array_remove(F.array_distinct(indices), -1))


def multi_hot(indices: str, width: int) -> Column:
    """Encode ascending indices as a multi-hot array of length ``width``.

    The array is built by emitting a run of zeros followed by a 1 for each index.
    """
    return F.expr(
        f"""slice(flatten(transform(array_append({indices}, {width}), (number, nth) ->
        array_append(array_repeat(0, number - coalesce(get({indices}, nth - 1) + 1, 0)), 1)
    )), 1, {width})"""
    )
