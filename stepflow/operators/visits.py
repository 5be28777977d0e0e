"""Order visits within each patient and convert their codes to long and one-hot formats."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.domain import CODE_LISTS, KINDS, VISIT_ORDER
from stepflow.functions.codes import explode_by_kind, code_list, known_codes
from stepflow.functions.sequences import multi_hot
from stepflow.operators.ordering import (
    OrderedRows,
    first_value,
    add_row_index,
    position,
    previous_value,
    running_set,
    running_sum,
)

MAX_WIDE_COLUMNS = 16_000


def get_vocabulary_sizes(vocab: DataFrame) -> dict[str, int]:
    """Return the vocabulary size for each kind; codes range from 0 to ``size - 1``."""
    vocab_sizes = (
        vocab.filter(F.col("kind").isin(*KINDS, "Mole"))
        .groupBy("kind")
        .agg(F.max("code") + 1)
    )
    return dict.fromkeys((*KINDS, "Mole"), 0) | dict(vocab_sizes.collect())


def explode_codes(visits: DataFrame) -> DataFrame:
    """Return one ``(visit_id, kind, code, n_listed)`` row per distinct code in each visit."""
    code_counts = F.expr(
        """inline(transform(array_distinct(codes), code ->
        named_struct('code', code, 'n_listed', size(codes) - size(array_remove(codes, code)))))"""
    )
    return visits.select("visit_id", explode_by_kind(code_list)).select(
        "visit_id", "kind", code_counts
    )


def explode_codes_with_names(visits: DataFrame, vocab: DataFrame) -> DataFrame:
    """Run ``explode_codes`` and look up each code's ``word`` (null if out of vocabulary)."""
    return (
        explode_codes(visits)
        .join(vocab.select("kind", "code", "word"), ["kind", "code"], "left")
        .select("visit_id", "kind", "code", "n_listed", "word")
    )


def add_visit_indices(visits: DataFrame) -> DataFrame:
    """Add zero-based global (``visit_no``) and per-patient (``visit_seq``) visit indices."""
    ordered = OrderedRows.of(visits, VISIT_ORDER)
    return ordered.scan(visit_no=position()).scan_groups(visit_seq=position()).rows


def with_previous_visit(visits: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    """Add ``prev_visit_id`` and ``prev_med_codes`` (null and empty for a patient's first visit).

    A lagged ``prev_<name>`` column is added for each column in ``also`` as well.
    """
    current_visit = F.struct("visit_id", "med_codes", *also)
    ordered = OrderedRows.of(visits, VISIT_ORDER).scan_groups(
        _previous=previous_value(current_visit)
    )
    lag_cols = {
        f"prev_{name}": F.col(f"_previous.{name}") for name in ("visit_id", *also)
    }
    lag_cols["prev_med_codes"] = code_list("_previous.med_codes")
    return ordered.rows.withColumns(lag_cols).drop("_previous")


def summarize_history(visits: DataFrame) -> DataFrame:
    """Compute each patient's running totals and distinct drugs up to and including each visit."""
    running_counts = {
        f"n_{kind.lower()}": running_sum(F.size(code_list(codes_col)))
        for kind, codes_col in CODE_LISTS.items()
    }
    history = (
        OrderedRows.of(visits, VISIT_ORDER)
        .scan_groups(
            first_visit_id=first_value("visit_id"),
            n_visits=running_sum(F.lit(1)),
            **running_counts,
        )
        .expand(F.posexplode_outer("med_codes").alias("entry_no", "med_code"))
        .scan_groups(meds_so_far=running_set("med_code"))
    )
    return history.rows.filter("coalesce(entry_no, 0) = 0").select(
        "visit_id",
        "patient_id",
        "first_visit_id",
        "n_visits",
        *running_counts,
        "meds_so_far",
    )


def compute_column_offsets(vocab_sizes: Mapping[str, int]) -> dict[str, int]:
    """Return each kind's start offset in the combined index of diagnoses, procedures and drugs."""
    return dict(
        zip(KINDS, accumulate((vocab_sizes[kind] for kind in KINDS), initial=0))
    )


def encode_one_hot_sparse(
    visits: DataFrame, vocab_sizes: Mapping[str, int]
) -> DataFrame:
    """Build a sparse binary visit-by-code matrix, storing each row's sorted nonzero indices."""
    indices = [
        known_codes(kind, vocab_sizes[kind], offset)
        for kind, offset in compute_column_offsets(vocab_sizes).items()
    ]
    return add_row_index(visits, VISIT_ORDER, "row_no").select(
        "visit_id",
        "row_no",
        F.lit(sum(vocab_sizes[kind] for kind in KINDS)).alias("n_columns"),
        F.sort_array(F.concat(*indices)).alias("ones"),
    )


def build_one_hot_labels(vocab: DataFrame, vocab_sizes: Mapping[str, int]) -> DataFrame:
    """Return ``(column_no, label)`` for each ``encode_one_hot_sparse`` column, e.g. 'Proc_7'."""
    offset_cases = " ".join(
        f"WHEN '{kind}' THEN {offset}"
        for kind, offset in compute_column_offsets(vocab_sizes).items()
    )
    return vocab.filter(F.col("kind").isin(*KINDS)).selectExpr(
        f"CASE kind {offset_cases} END + code AS column_no",
        "concat(kind, '_', code) AS label",
    )


def expand_one_hot(matrix: DataFrame, vocab_sizes: Mapping[str, int]) -> DataFrame:
    """Expand ``encode_one_hot_sparse`` output to a named 0/1 column per code for external tools."""
    labels = [f"{kind}_{code}" for kind in KINDS for code in range(vocab_sizes[kind])]
    if len(labels) > MAX_WIDE_COLUMNS:
        raise ValueError(
            f"{len(labels)} codes are too many for a column each; use the sparse rows"
        )
    flag_exprs = [
        f"tinyint(flags[{index}]) AS {label}" for index, label in enumerate(labels)
    ]
    dense_matrix = matrix.withColumn("flags", multi_hot("ones", len(labels)))
    return dense_matrix.selectExpr("visit_id", "row_no", *flag_exprs)
