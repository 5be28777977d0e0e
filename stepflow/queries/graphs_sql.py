"""DuckDB reference SQL for the causal graph queries that can be expressed in SQL."""

from stepflow.queries.visits_sql import WITH_VISITS

WITH_EDGES = f"""{WITH_VISITS},
allowed AS (
    SELECT DISTINCT * FROM visit_edges
    SEMI JOIN (SELECT visit_id, kind AS src_kind, code AS src_code FROM visit_codes)
        USING (visit_id, src_kind, src_code)
    SEMI JOIN (SELECT visit_id, kind AS dst_kind, code AS dst_code FROM visit_codes)
        USING (visit_id, dst_kind, dst_code)
    WHERE src_kind != 'Med' OR dst_kind = 'Med'
)"""

VISIT_EDGE_FILTER = f"{WITH_EDGES} SELECT * FROM allowed"

VISIT_CYCLE_AUDIT = f"""{WITH_EDGES},
links AS (SELECT visit_id, src_kind || src_code AS src, dst_kind || dst_code AS dst FROM allowed),
reach AS (
    SELECT * FROM links
    UNION
    SELECT reach.visit_id, reach.src, links.dst
    FROM reach JOIN links ON links.visit_id = reach.visit_id AND links.src = reach.dst
)
SELECT patient_visits.visit_id, count(links.src)::INT AS n_edges,
    count(reach.src)::INT AS n_cyclic_edges, count(reach.src) = 0 AS is_acyclic
FROM patient_visits LEFT JOIN links USING (visit_id)
LEFT JOIN reach
    ON reach.visit_id = links.visit_id AND reach.src = links.dst AND reach.dst = links.src
GROUP BY patient_visits.visit_id"""
