"""DuckDB SQL reference implementations of the visit and delivery queries."""

from stepflow.domain import CODE_LISTS


def compact_list_sql(list_expr: str) -> str:
    """Build SQL that removes null elements from a list, treating a null list as empty."""
    return f"list_filter(coalesce({list_expr}, []), lambda code: code IS NOT NULL)"


def explode_codes_sql(table: str, key: str = "visit_id") -> str:
    """Build SQL that explodes the code lists into non-null codes with kind index and position."""
    union_sql = " UNION ALL ".join(
        f"""SELECT {key}, '{kind}' AS kind, {kind_no} AS kind_no, unnest({column}) AS code,
            unnest(range(len({column}))) AS place FROM {table}"""
        for kind_no, (kind, column) in enumerate(CODE_LISTS.items())
    )
    return f"SELECT * FROM ({union_sql}) WHERE code IS NOT NULL"


WITH_VISITS = f"""
WITH RECURSIVE listings AS ({explode_codes_sql("patient_visits")}),
visit_codes AS (
    SELECT visit_id, kind, kind_no, code, count(*) AS n_listed,
        (row_number() OVER (PARTITION BY visit_id, kind ORDER BY min(place)) - 1)::INT AS node_no
    FROM listings GROUP BY visit_id, kind, kind_no, code
), patients AS (
    SELECT patient_id, row_number() OVER (ORDER BY patient_id) - 1 AS patient_no,
        count(*) AS n_visits,
        CASE WHEN patient_no < 2 * count(*) OVER () // 3 THEN 'train' ELSE 'held_out' END AS split
    FROM patient_visits GROUP BY patient_id
), training_visits AS (
    SELECT patient_visits.* FROM patient_visits JOIN patients USING (patient_id)
    WHERE split = 'train'
), previous AS (
    SELECT visit_id, patient_id, lag(visit_id) OVER history AS prev_visit_id,
        {compact_list_sql("lag(med_codes) OVER history")} AS prev_med_codes
    FROM patient_visits WINDOW history AS (PARTITION BY patient_id ORDER BY admitted_at, visit_id)
)"""

WITH_DELIVERIES = f"""{WITH_VISITS},
versions AS (
    SELECT delivery_id, entry_no, patient_id, sent_at, visit IS NULL AS is_null, visit.*
    FROM (SELECT *, unnest(visits) AS visit, unnest(range(len(visits)))::INT AS entry_no
          FROM (SELECT DISTINCT * FROM record_deliveries))
), unknown_codes AS (
    SELECT * FROM ({explode_codes_sql("versions", "delivery_id, entry_no")})
    ANTI JOIN code_vocab USING (kind, code)
), winners AS (
    SELECT * FROM versions ANTI JOIN unknown_codes USING (delivery_id, entry_no)
    WHERE visit_id IS NOT NULL AND admitted_at IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY visit_id ORDER BY sent_at DESC, delivery_id DESC, entry_no DESC) = 1
), merged AS (
    SELECT visit_id, patient_id, admitted_at, diag_codes, proc_codes, med_codes,
        CASE WHEN visit_id IN (SELECT visit_id FROM patient_visits) THEN 'updated' ELSE 'inserted'
        END AS origin, delivery_id
    FROM winners
    UNION ALL
    SELECT *, 'kept', NULL FROM patient_visits ANTI JOIN winners USING (visit_id)
)"""

VISIT_RECORDS_FLATTEN = f"""{WITH_DELIVERIES}
SELECT delivery_id, entry_no, patient_id, visit_id, admitted_at,
    {compact_list_sql("diag_codes")} AS diag_codes,
    {compact_list_sql("proc_codes")} AS proc_codes, {compact_list_sql("med_codes")} AS med_codes
FROM versions WHERE NOT is_null"""

VISIT_CODE_ROWS = f"""{WITH_VISITS}
SELECT visit_id, kind, code, n_listed::INT AS n_listed, word
FROM visit_codes LEFT JOIN code_vocab USING (kind, code)"""

VISIT_NUMBERING = """
SELECT visit_id, patient_id,
    row_number() OVER (PARTITION BY patient_id ORDER BY admitted_at, visit_id) - 1 AS visit_seq,
    row_number() OVER (ORDER BY patient_id, admitted_at, visit_id) - 1 AS visit_no
FROM patient_visits"""

VISIT_HISTORY = f"""{WITH_VISITS},
totals AS (
    SELECT visit_id, patient_id, first(visit_id) OVER history AS first_visit_id,
        count(*) OVER history AS n_visits,
        (sum(len({compact_list_sql("diag_codes")})) OVER history)::BIGINT AS n_diag,
        (sum(len({compact_list_sql("proc_codes")})) OVER history)::BIGINT AS n_proc,
        (sum(len({compact_list_sql("med_codes")})) OVER history)::BIGINT AS n_med
    FROM patient_visits WINDOW history AS (PARTITION BY patient_id ORDER BY admitted_at, visit_id)
), first_given AS (
    SELECT patient_id AS given_to, code, min(n_visits) AS since
    FROM totals JOIN visit_codes USING (visit_id) WHERE kind = 'Med' GROUP BY ALL
)
SELECT totals.*, coalesce(list(code ORDER BY code) FILTER (code IS NOT NULL), []) AS meds_so_far
FROM totals LEFT JOIN first_given ON given_to = patient_id AND since <= n_visits GROUP BY ALL"""

PREVIOUS_VISIT_MEDS = f"{WITH_VISITS} SELECT * FROM previous"

PATIENT_HEAD_SPLIT = f"{WITH_VISITS} SELECT * FROM patients"

VISIT_MATRIX_BUILD = f"""{WITH_VISITS},
matrix_columns AS (
    SELECT kind, code,
        (row_number() OVER (ORDER BY kind != 'Diag', kind != 'Proc', code) - 1)::INT AS column_no
    FROM code_vocab WHERE kind IN ('Diag', 'Proc', 'Med')
), set_columns AS (
    SELECT visit_id, list(column_no ORDER BY column_no) AS ones
    FROM visit_codes JOIN matrix_columns USING (kind, code) GROUP BY visit_id
)
SELECT visit_id, row_number() OVER (ORDER BY patient_id, admitted_at, visit_id) - 1 AS row_no,
    (SELECT count(*) FROM matrix_columns)::INT AS n_columns, coalesce(ones, []) AS ones
FROM training_visits LEFT JOIN set_columns USING (visit_id)"""

VISIT_DELIVERIES_MERGE = f"{WITH_DELIVERIES} SELECT * FROM merged"
