"""DuckDB reference SQL for the treatment record queries."""

from stepflow.domain import NAMED_FEATURES
from stepflow.functions.missing import MISSING_MARKERS

ALL_FEATURES = (
    *NAMED_FEATURES,
    "age",
    "bmi",
    "stay_cost",
    "gene_score",
    "sex",
    "home_district",
)
TEXT_FEATURES = ("out_diagnosis_code", "sex", "home_district")


def present(column: str) -> str:
    """Build SQL that normalizes missing values in a string or numeric column to null."""
    if column in ALL_FEATURES and column not in TEXT_FEATURES:
        return f"CASE WHEN isfinite({column}) THEN {column} END"
    return f"CASE WHEN {column} NOT IN {MISSING_MARKERS} THEN {column} END"


def _split_sql(expr: str, separator: str) -> str:
    whitespace = r"[\t-\r\x1C-\x1F\x{85}\p{Z}]+"
    stripped = f"regexp_replace(piece, '^{whitespace}|{whitespace}$', '', 'g')"
    return f"""list_filter(
        list_transform(string_split(coalesce({expr}, ''), '{separator}'), lambda piece: {stripped}),
        lambda piece: piece != '')"""


def cleaned_features_sql(fallback_value: str = "0") -> str:
    """Build the select list that imputes all features and label-encodes the categorical ones."""
    return ", ".join(
        (
            f"(dense_rank() OVER (ORDER BY coalesce({present(name)}, 'Unknown')) - 1)::INT AS {name}"
            if name in TEXT_FEATURES
            else f"coalesce({present(name)}, median({present(name)}) OVER (), {fallback_value}) AS {name}"
        )
        for name in ALL_FEATURES
    )


def z_score_sql(column: str) -> str:
    """Build SQL for a column's z-score over all rows, or 0 if the column is constant."""
    return f"""CASE WHEN min({column}) OVER () = max({column}) OVER () THEN 0
        ELSE ({column} - avg({column}) OVER ()) / stddev_pop({column}) OVER () END"""


WITH_STEPS = rf"""
WITH pieces AS (
    SELECT *, {_split_sql(present("drug_sequence"), "-")} AS combos,
        list_transform({_split_sql(present("drug_time"), "+")}, lambda days: CASE
            WHEN regexp_full_match(days, '-?([0-9]+\.?[0-9]*|\.[0-9]+)([eE]-?[0-9]+)?')
                AND abs(try_cast(days AS DOUBLE)) < 1e9
            THEN trunc(days::DOUBLE)::BIGINT END) AS times
    FROM treatment_records
), parsed AS (
    SELECT *, list_transform(combos, lambda combo: {_split_sql("combo", "*")}) AS drugs,
        CASE WHEN list_count(times) < len(times) THEN 'bad time token'
             WHEN len(combos) = 0 OR len(times) = 0 THEN 'empty sequence/time'
             WHEN len(combos) != len(times)
                THEN 'length mismatch: seq=' || len(combos) || ', time=' || len(times)
        END AS reason
    FROM pieces
), vocabulary AS (
    SELECT drug, (row_number() OVER (ORDER BY drug) - 1)::INT AS drug_no
    FROM (SELECT DISTINCT unnest(flatten(drugs)) AS drug FROM parsed)
), unfolded AS (
    SELECT record_id, unnest(range(len(combos)))::INT AS step,
        coalesce({present("padmno")}, 'nan') AS padmno, {present("drug_path")} AS drug_path_value,
        unnest(combos) AS drug_combo_raw, unnest(drugs) AS drugs, unnest(times) AS step_time
    FROM parsed WHERE reason IS NULL
), steps AS (
    SELECT *, coalesce(array_to_string(drugs, '|'), '') AS drug_list,
        coalesce(lag(drug_combo_raw) OVER record, 'START') AS prev_combo_raw,
        coalesce(lag(drugs) OVER record, []) AS prev_drugs,
        coalesce(array_to_string(lag(drugs) OVER record, '|'), '') AS prev_drug_list,
        coalesce(lag(step_time) OVER record, 0) AS prev_step_time,
        (sum(step_time) OVER record - step_time)::BIGINT AS cumulative_time_before_step,
        {z_score_sql("step_time")} AS step_time_scaled
    FROM unfolded WINDOW record AS (PARTITION BY record_id ORDER BY step)
), flags AS (
    SELECT record_id, step,
        list_transform(names, lambda name: list_contains(drugs, name)::INT) AS target_flags,
        list_transform(names, lambda name: list_contains(prev_drugs, name)::INT) AS prev_flags
    FROM (SELECT *, (SELECT coalesce(list(drug ORDER BY drug), []) FROM vocabulary) AS names
          FROM steps)
), cleaned AS (
    SELECT record_id, {cleaned_features_sql()} FROM treatment_records
), standardized AS (
    SELECT record_id, step, {", ".join(f"{z_score_sql(name)} AS {name}" for name in NAMED_FEATURES)}
    FROM steps JOIN cleaned USING (record_id)
)"""

SEQUENCE_PARSE = f"{WITH_STEPS} SELECT record_id, combos, drugs, times FROM parsed"

RECORD_QUARANTINE = f"""{WITH_STEPS}
SELECT record_id, row_number() OVER (ORDER BY record_id) - 1 AS row_index, reason
FROM parsed QUALIFY reason IS NOT NULL"""

RECORD_ACCEPTED = f"""{WITH_STEPS}
SELECT * EXCLUDE (combos, times, drugs, reason) FROM parsed WHERE reason IS NULL"""

DRUG_VOCABULARY = f"{WITH_STEPS} SELECT * FROM vocabulary"

RECORD_FEATURES_CLEAN = f"""
SELECT record_id, coalesce({present("padmno")}, 'nan') AS padmno, {cleaned_features_sql()}
FROM treatment_records"""

CATEGORY_MAPPINGS = " UNION ALL ".join(f"""SELECT '{name}' AS feature, category,
        (row_number() OVER (ORDER BY category) - 1)::INT AS code
    FROM (SELECT DISTINCT coalesce({present(name)}, 'Unknown') AS category
          FROM treatment_records)""" for name in TEXT_FEATURES)

FEATURE_STANDARDIZE = f"{WITH_STEPS} SELECT * FROM standardized"

STEP_DRUG_TARGETS = f"""{WITH_STEPS}
SELECT DISTINCT record_id, step, drug, drug_no
FROM (SELECT record_id, step, unnest(drugs) AS drug FROM steps) JOIN vocabulary USING (drug)"""

STEP_MULTIHOT = f"{WITH_STEPS} SELECT * FROM flags"

STEP_MODEL_INPUTS = f"""{WITH_STEPS}
SELECT record_id, step, prev_step_time, cumulative_time_before_step, {", ".join(ALL_FEATURES)},
    prev_flags
FROM steps JOIN flags USING (record_id, step) JOIN cleaned USING (record_id)"""

STEP_ALIGNMENT_CHECK = f"""{WITH_STEPS},
score_keys AS (SELECT DISTINCT record_id, step FROM step_scores),
findings AS (
    SELECT unnest(['x', 'y', 'time']) AS artifact, count(*) AS n_rows, count(*) AS n_keys,
        0::BIGINT AS n_absent, 0::BIGINT AS n_extra
    FROM steps
    UNION ALL
    SELECT 'scores', (SELECT count(*) FROM step_scores), (SELECT count(*) FROM score_keys),
        (SELECT count(*) FROM steps ANTI JOIN score_keys USING (record_id, step)),
        (SELECT count(*) FROM score_keys ANTI JOIN steps USING (record_id, step))
)
SELECT *, n_rows = n_keys AND n_absent = 0 AND n_extra = 0 AS aligned FROM findings"""

STORED_STEPS = f"""{WITH_STEPS}
SELECT record_id, step, padmno, drug_combo_raw, drug_list, step_time, prev_combo_raw,
    prev_drug_list, prev_step_time, cumulative_time_before_step, drug_path_value, step_time_scaled
FROM steps"""


def _multihot_headers_sql(prefix: str, drugs_column: str) -> str:
    return f"list_transform(list_sort(list_distinct({drugs_column})), lambda drug: '{prefix}_' || drug)"


EXPORTED_STEPS = f"""{WITH_STEPS}
SELECT record_id, step, padmno, drug_path_value, step_time, step_time_scaled,
    {_multihot_headers_sql("target", "drugs")} AS target_columns,
    {_multihot_headers_sql("prev", "prev_drugs")} AS prev_columns,
    (SELECT count(*) FROM vocabulary)::INT AS n_target_columns
FROM steps"""
