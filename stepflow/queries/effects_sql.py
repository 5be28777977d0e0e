"""DuckDB reference SQL for the relevance, effect and dependency queries."""

from stepflow.queries.visits_sql import WITH_DELIVERIES, WITH_VISITS, explode_codes_sql

_CODE_DRUG_GRID = """
    SELECT kind, code, unnest((SELECT list(code) FROM code_vocab WHERE kind = 'Med')) AS med_code
    FROM code_vocab WHERE kind IN ('Diag', 'Proc')"""


def _relevance_sql(table: str) -> str:
    return f"""
    WITH entries AS ({explode_codes_sql(table)}),
    codes AS (SELECT kind, code, count(*) AS n FROM entries GROUP BY ALL),
    joint AS (
        SELECT source.kind, source.code, drug.code AS med_code, count(*) AS n
        FROM entries source JOIN entries drug USING (visit_id) WHERE drug.kind = 'Med' GROUP BY ALL
    )
    SELECT kind, code, med_code, coalesce(codes.n, 0) AS n_code, coalesce(joint.n, 0) AS n_joint,
        n_joint / codes.n AS relevance
    FROM ({_CODE_DRUG_GRID})
    LEFT JOIN codes USING (kind, code) LEFT JOIN joint USING (kind, code, med_code)"""


VISIT_RELEVANCE_BUILD = _relevance_sql("patient_visits")

VISIT_RELEVANCE_REFRESH = f"""{WITH_DELIVERIES}
SELECT kind, code, med_code, earlier.relevance AS old_relevance, later.n_code, later.n_joint,
    later.relevance
FROM ({VISIT_RELEVANCE_BUILD}) earlier
JOIN ({_relevance_sql("merged")}) later USING (kind, code, med_code)"""

RELEVANCE_WIDE_EXPORT = f"""
SELECT kind || '_' || code AS row_label, list(relevance ORDER BY med_code) AS cells
FROM ({VISIT_RELEVANCE_BUILD}) GROUP BY kind, code"""

WITH_EFFECTS = f"""{WITH_VISITS},
training_codes AS (SELECT * FROM visit_codes SEMI JOIN training_visits USING (visit_id)),
presence AS (SELECT kind, code, count(*) AS n FROM training_codes GROUP BY ALL),
together AS (
    SELECT source.kind, source.code, drug.code AS med_code, count(*) AS n
    FROM training_codes source JOIN training_codes drug USING (visit_id)
    WHERE drug.kind = 'Med' GROUP BY ALL
), effect_counts AS (
    SELECT kind, code, med_code, (SELECT count(*) FROM training_visits) AS n_visits,
        coalesce(presence.n, 0) AS n_code, coalesce(drugs.n, 0) AS n_med,
        coalesce(together.n, 0) AS n_both
    FROM ({_CODE_DRUG_GRID}) LEFT JOIN presence USING (kind, code)
    LEFT JOIN (SELECT code AS med_code, n FROM presence WHERE kind = 'Med') drugs USING (med_code)
    LEFT JOIN together USING (kind, code, med_code)
), effects AS (
    SELECT *, CASE WHEN n_code IN (0, n_visits) THEN 0
        ELSE n_both / n_code - (n_med - n_both) / (n_visits - n_code) END AS effect
    FROM effect_counts
), limits AS (
    SELECT kind, count(*) AS n_cells, quantile_cont(effect, 0.90::DOUBLE) AS low_limit,
        quantile_cont(effect, 0.97::DOUBLE) AS high_limit
    FROM effects GROUP BY kind
)"""

VISIT_EFFECTS_BUILD = f"{WITH_EFFECTS} SELECT * FROM effects"

EFFECT_THRESHOLDS = f"{WITH_EFFECTS} SELECT * FROM limits"

VISIT_EFFECT_LOOKUP = f"""{WITH_EFFECTS}
SELECT visit_id, kind, code, med_code, effect
FROM visit_codes
JOIN (SELECT visit_id, code AS med_code FROM visit_codes WHERE kind = 'Med') USING (visit_id)
LEFT JOIN effects USING (kind, code, med_code)
WHERE kind != 'Med'"""

WITH_DEPENDENCIES = f"""{WITH_EFFECTS},
visit_pairs AS (
    SELECT visit_id, a.kind AS kind_a, a.code AS code_a, b.kind AS kind_b, b.code AS code_b
    FROM visit_codes a JOIN visit_codes b USING (visit_id)
    WHERE (a.kind_no, a.code) < (b.kind_no, b.code)
), pair_counts AS (
    SELECT kind_a, code_a, kind_b, code_b, a.n AS n_a, b.n AS n_b, count(patient_id) AS n_both
    FROM visit_pairs LEFT JOIN training_visits USING (visit_id)
    JOIN presence a ON a.kind = kind_a AND a.code = code_a
    JOIN presence b ON b.kind = kind_b AND b.code = code_b
    GROUP BY ALL
), moments AS (
    SELECT *, n * n_both - n_a * n_b AS covariance, n_a * (n - n_a) * n_b * (n - n_b) AS variances
    FROM (SELECT *, (SELECT count(*) FROM training_visits)::HUGEINT AS n FROM pair_counts)
    WHERE n_a < n AND n_b < n
), dependent AS (
    SELECT kind_a, code_a, kind_b, code_b, n_a, n_b, n_both, covariance / sqrt(variances) AS r,
        CASE WHEN covariance * covariance < variances THEN -n / 2 * ln(1 - r * r) - ln(n) / 2
        END AS gain
    FROM moments WHERE gain > 0 OR gain IS NULL
)"""

CODE_PAIR_DEPENDENCY = f"{WITH_DEPENDENCIES} SELECT * FROM dependent"

VISIT_DEPENDENT_PAIRS = f"""{WITH_DEPENDENCIES}
SELECT visit_pairs.*, r, gain
FROM visit_pairs JOIN dependent USING (kind_a, code_a, kind_b, code_b)"""
