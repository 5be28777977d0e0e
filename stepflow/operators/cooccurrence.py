"""Co-occurrence of diagnoses and procedures with drugs: relevance and risk-difference effects.

Code-drug pairs are generated within each visit's row and aggregated map-side, so shuffle size is
bounded by the vocabulary regardless of the number of visits or code skew. A single scan yields
both joint and marginal counts: a null code or drug means "any".
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepflow.domain import SOURCE_KINDS
from stepflow.functions.codes import explode_by_kind, code_list, code_set
from stepflow.operators.joins import lookup
from stepflow.operators.quantiles import compute_exact_quantiles
from stepflow.sizing import task_count

CELL_KEY = ["kind", "code", "med_code"]
# Within a matrix, effects below the low quantile are weak and those above the high one are strong.
LOW_QUANTILE = 0.90
HIGH_QUANTILE = 0.97


def _explode_with_margin(codes: Column | str) -> Column:
    return F.explode(F.array_append(codes, F.expr("int(NULL)")))


def _explode_code_drug_pairs(
    visits: DataFrame, get_codes: Callable[[str], Column], weight: str = "1"
) -> DataFrame:
    return (
        visits.withColumns(
            {"n": F.expr(f"bigint({weight})"), "meds": get_codes("med_codes")}
        )
        .select("n", "meds", explode_by_kind(get_codes, SOURCE_KINDS))
        .select("n", "meds", "kind", _explode_with_margin("codes").alias("code"))
        .select("kind", "code", _explode_with_margin("meds").alias("med_code"), "n")
    )


def _build_zero_grid(spark: SparkSession, sizes: Mapping[str, int]) -> DataFrame:
    """Build a zero-count row for every matrix cell, including the marginals."""
    n_cols = sizes["Med"] + 1
    grids = [
        spark.range((sizes[kind] + 1) * n_cols).selectExpr(
            f"'{kind}' AS kind",
            f"nullif(int(id div {n_cols}), {sizes[kind]}) AS code",
            f"nullif(int(pmod(id, {n_cols})), {sizes['Med']}) AS med_code",
            "0L AS n",
        )
        for kind in SOURCE_KINDS
    ]
    return reduce(DataFrame.union, grids)


def _densify_counts(pairs: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    size_cases = " ".join(f"WHEN '{kind}' THEN {sizes[kind]}" for kind in SOURCE_KINDS)
    in_vocab = pairs.filter(f"""
        (code IS NULL OR (code >= 0 AND code < CASE kind {size_cases} END))
        AND (med_code IS NULL OR (med_code >= 0 AND med_code < {sizes["Med"]}))""")
    return _sum_pair_counts(in_vocab.union(_build_zero_grid(pairs.sparkSession, sizes)))


def _sum_pair_counts(pairs: DataFrame) -> DataFrame:
    return pairs.groupBy(*CELL_KEY).agg(F.sum("n").alias("n"))


def _repartition_for_margin(
    cells: DataFrame, per: str, sizes: Mapping[str, int]
) -> DataFrame:
    """Repartition for ``_marginal_count``.

    Grids compress so well that Spark would otherwise use a single task.
    """
    return cells.repartition(
        task_count(cells.sparkSession, count_grid_cells(sizes)), "kind", per
    )


def _marginal_count(count_col: str, marginalized_col: str, per: str) -> Column:
    """Return the marginal ("any") count, using a window over a single matrix row or column."""
    return F.max(F.when(F.isnull(marginalized_col), F.col(count_col))).over(
        Window.partitionBy("kind", per)
    )


def count_cooccurrences(visits: DataFrame) -> DataFrame:
    """Count observed pairs and marginals as ``(kind, code, med_code, n)``. Supports streaming."""
    return _sum_pair_counts(_explode_code_drug_pairs(visits, code_list))


def relevance_from_counts(counts: DataFrame) -> DataFrame:
    """Convert counts with marginals to ``(kind, code, med_code, n_code, n_joint, relevance)``."""
    cells = counts.select(
        *CELL_KEY,
        _marginal_count("n", "med_code", per="code").alias("n_code"),
        F.col("n").alias("n_joint"),
    ).filter("code IS NOT NULL AND med_code IS NOT NULL")
    return _with_relevance(cells)


def _with_relevance(cells: DataFrame) -> DataFrame:
    return cells.withColumn("relevance", F.try_divide("n_joint", "n_code"))


def compute_code_drug_relevance(
    visits: DataFrame, sizes: Mapping[str, int], weight: str = "1"
) -> DataFrame:
    """Compute each drug's co-occurrences per occurrence of each diagnosis or procedure code.

    Duplicates within a list are counted, and each visit is weighted by the SQL expression
    ``weight``. Relevance is null for a code that never occurs.
    """
    counts = _densify_counts(_explode_code_drug_pairs(visits, code_list, weight), sizes)
    return relevance_from_counts(
        counts.transform(_repartition_for_margin, "code", sizes)
    )


def update_relevance(
    relevance: DataFrame, removed: DataFrame, added: DataFrame, sizes: Mapping[str, int]
) -> DataFrame:
    """Update relevance incrementally with the counts of ``removed`` and ``added`` visits."""
    signed_visits = removed.withColumn("sign", F.lit(-1)).unionByName(
        added.withColumn("sign", F.lit(1))
    )
    delta = compute_code_drug_relevance(signed_visits, sizes, weight="sign")
    counts = (
        relevance.unionByName(delta)
        .groupBy(*CELL_KEY)
        .agg(F.sum("n_code").alias("n_code"), F.sum("n_joint").alias("n_joint"))
    )
    return _with_relevance(counts)


def compute_risk_differences(visits: DataFrame, sizes: Mapping[str, int]) -> DataFrame:
    """Compute ``P(drug | code) - P(drug | no code)`` over visits for every code and drug.

    This equals the estimate from a binomial regression of the drug on the code's presence, computed
    for all pairs in one aggregation. The effect is 0 for a code present in no visits or in all.
    """
    counts = _densify_counts(_explode_code_drug_pairs(visits, code_set), sizes)
    cells = (
        counts.transform(_repartition_for_margin, "code", sizes)
        .withColumn("n_code", _marginal_count("n", "med_code", per="code"))
        .transform(_repartition_for_margin, "med_code", sizes)
        .select(
            *CELL_KEY,
            _marginal_count("n_code", "code", per="med_code").alias("n_visits"),
            "n_code",
            _marginal_count("n", "code", per="med_code").alias("n_med"),
            F.col("n").alias("n_both"),
        )
        .filter("code IS NOT NULL AND med_code IS NOT NULL")
    )
    risk_difference = (
        "try_divide(n_both, n_code) - try_divide(n_med - n_both, n_visits - n_code)"
    )
    return cells.withColumn("effect", F.expr(f"coalesce({risk_difference}, 0d)"))


def count_grid_cells(sizes: Mapping[str, int]) -> int:
    """Return the row count of a dense relevance or effect table."""
    return sum(sizes[kind] for kind in SOURCE_KINDS) * sizes["Med"]


def to_matrix_rows(cells: DataFrame, value_col: str) -> DataFrame:
    """Convert a dense grid to ``(kind, code, cells)``, with ``cells`` indexed by drug code."""
    sorted_by_drug = F.sort_array(F.collect_list(F.struct("med_code", value_col)))
    return cells.groupBy("kind", "code").agg(sorted_by_drug[value_col].alias("cells"))


def to_wide_matrix(cells: DataFrame, value_col: str, n_drugs: int) -> DataFrame:
    """Pivot a dense grid to ``kind``, a ``row_label`` such as 'Diag_7', and ``Med_<i>`` columns."""
    columns = [f"cells[{drug}] AS Med_{drug}" for drug in range(n_drugs)]
    return to_matrix_rows(cells, value_col).selectExpr(
        "kind", "concat(kind, '_', code) AS row_label", *columns
    )


class EffectThresholds(NamedTuple):
    """Thresholds for weak and strong effects within one kind's matrix."""

    n_cells: int
    low_limit: float | None
    high_limit: float | None


def compute_effect_thresholds(effects: DataFrame) -> dict[str, EffectThresholds]:
    """Compute exact quantiles of each kind's effects, including zeros. This takes a few scans."""
    per_kind = effects.selectExpr(
        *[f"if(kind = '{k}', effect, NULL) AS {k}" for k in SOURCE_KINDS]
    )
    return {
        kind: EffectThresholds(
            stats.n_values, stats.quantile(LOW_QUANTILE), stats.quantile(HIGH_QUANTILE)
        )
        for kind, stats in compute_exact_quantiles(
            per_kind, [LOW_QUANTILE, HIGH_QUANTILE]
        ).items()
    }


def approximate_effect_thresholds(
    effects: DataFrame, rank_error: float = 0.0005
) -> DataFrame:
    """Estimate ``(kind, n_cells, low_limit, high_limit)`` in one pass with mergeable sketches."""
    thresholds = F.percentile_approx(
        "effect", [LOW_QUANTILE, HIGH_QUANTILE], int(2 / rank_error)
    )
    return effects.groupBy("kind").agg(
        F.count("*").alias("n_cells"),
        thresholds[0].alias("low_limit"),
        thresholds[1].alias("high_limit"),
    )


def look_up_effects(
    visits: DataFrame,
    effects: DataFrame,
    sizes: Mapping[str, int],
    source_kinds: Sequence[str] = SOURCE_KINDS,
    target_kind: str = "Med",
) -> DataFrame:
    """Look up the effect of each code-drug pair in each visit; null if out of vocabulary."""
    invalid_kinds = [
        kind
        for kind in source_kinds
        if kind not in SOURCE_KINDS or target_kind != "Med"
    ]
    if invalid_kinds:
        raise ValueError(
            f"effects lead from Diag or Proc to Med, not {invalid_kinds[0]} to {target_kind}"
        )
    visit_pairs = (
        visits.withColumn("meds", code_set("med_codes"))
        .select("visit_id", "meds", explode_by_kind(code_set, source_kinds))
        .select("visit_id", "meds", "kind", F.explode("codes").alias("code"))
        .select("visit_id", "kind", "code", F.explode("meds").alias("med_code"))
    )
    lookup_table = effects.select(*CELL_KEY, "effect")
    n_cells = count_grid_cells(sizes) * len(lookup_table.columns)
    joined = lookup(visit_pairs, lookup_table, CELL_KEY, F.col("visit_id"), n_cells)
    return joined.select("visit_id", *CELL_KEY, "effect")
