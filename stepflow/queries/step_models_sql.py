"""DuckDB reference SQL for the step modeling queries that can be expressed in SQL."""

from stepflow.domain import DIAGNOSTIC_FEATURES, NAMED_FEATURES, TIME_CONTEXT
from stepflow.queries.records_sql import (
    ALL_FEATURES,
    TEXT_FEATURES,
    WITH_STEPS,
    present,
)

WITH_STEP_RELEVANCE = f"""{WITH_STEPS},
feature_values AS (
    SELECT record_id, unnest({list(ALL_FEATURES)}) AS feature,
        unnest([{", ".join(ALL_FEATURES)}]) AS value
    FROM cleaned
), feature_steps AS (
    SELECT feature, drugs FROM steps JOIN feature_values USING (record_id) WHERE value > 0
), step_relevance AS (
    SELECT feature, drug,
        CASE WHEN feature IN {DIAGNOSTIC_FEATURES} THEN 'Diag' ELSE 'Proc' END AS feature_group,
        count(drugs) AS n_steps, count(*) FILTER (list_contains(drugs, drug)) AS n_with_drug,
        coalesce(avg(list_contains(drugs, drug)::INT), 0) AS relevance
    FROM (SELECT unnest({list(NAMED_FEATURES)}) AS feature, drug FROM vocabulary)
    LEFT JOIN feature_steps USING (feature)
    GROUP BY feature, drug
)"""

STEP_RELEVANCE_BUILD = f"{WITH_STEP_RELEVANCE} SELECT * FROM step_relevance"

_NUMERIC_FEATURES = [name for name in ALL_FEATURES if name not in TEXT_FEATURES]

_WITH_DATED_CATEGORIES = f"""{WITH_STEPS},
dated AS (
    SELECT *, (discharged_at < '2024-01-01') IS TRUE AS is_earlier FROM parsed
), categories AS (
    SELECT record_id, is_earlier, unnest({list(TEXT_FEATURES)}) AS feature,
        unnest([{", ".join(f"coalesce({present(n)}, 'Unknown')" for n in TEXT_FEATURES)}]) AS value
    FROM dated
)"""

EXPORT_UNSEEN_VALUES = f"""{_WITH_DATED_CATEGORIES}
SELECT feature, value, count(*) AS n_records, min(record_id) AS first_record_id
FROM (
    FROM categories
    UNION SELECT record_id, is_earlier, 'drug_sequence', unnest(flatten(drugs)) FROM dated
) GROUP BY feature, value HAVING NOT bool_or(is_earlier)"""

EXPORT_INPUT_SHIFTS = f"""{_WITH_DATED_CATEGORIES},
earlier_codes AS (
    SELECT feature, value, rank() OVER (PARTITION BY feature ORDER BY value) - 1 AS code
    FROM (SELECT DISTINCT feature, value FROM categories WHERE is_earlier)
), numbers AS (
    SELECT record_id, is_earlier, unnest({_NUMERIC_FEATURES}) AS feature,
        unnest([{", ".join(map(present, _NUMERIC_FEATURES))}]) AS value
    FROM dated
), encoded AS (
    SELECT record_id, is_earlier, feature,
        coalesce(value, median(value) FILTER (is_earlier) OVER (PARTITION BY feature), 0) AS value
    FROM numbers
    UNION ALL
    SELECT record_id, is_earlier, feature, code
    FROM categories LEFT JOIN earlier_codes USING (feature, value)
), step_inputs AS (
    SELECT is_earlier, feature, value FROM steps JOIN encoded USING (record_id)
    UNION ALL
    SELECT is_earlier, unnest({list(TIME_CONTEXT)}), unnest([{", ".join(TIME_CONTEXT)}])
    FROM steps JOIN dated USING (record_id)
), earlier_scales AS (
    SELECT feature, avg(value) AS centre,
        CASE WHEN min(value) < max(value) THEN stddev_pop(value) END AS spread
    FROM step_inputs WHERE is_earlier GROUP BY feature
)
SELECT feature, count(*) AS n_steps, count(*) - count(z) AS n_unseen,
    count(*) FILTER (abs(z) > 4.5) AS n_outlying, avg(z) AS mean_z, stddev_pop(z) AS std_z
FROM (
    SELECT feature, (value - coalesce(centre, 0)) / coalesce(spread, 1) AS z
    FROM step_inputs LEFT JOIN earlier_scales USING (feature) WHERE NOT is_earlier
) GROUP BY feature"""
