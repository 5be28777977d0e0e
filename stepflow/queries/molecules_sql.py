"""DuckDB reference SQL for the molecule queries."""

from stepflow.queries.visits_sql import WITH_VISITS

WITH_MOLECULES = f"""{WITH_VISITS},
molecules AS (SELECT code AS mole_code, embedding FROM code_vocab WHERE kind = 'Mole'),
entities AS (SELECT * FROM visit_codes WHERE kind != 'Med'),
weighted AS (
    SELECT * FROM entities JOIN molecule_relevance USING (kind, code)
    SEMI JOIN molecules USING (mole_code) WHERE weight != 0
), molecule_edges AS (
    SELECT visit_id, kind, code, node_no, mole_code,
        len(list_filter(range(1, 6), lambda level: weight > level / 6))::INT AS edge_level
    FROM weighted WHERE weight > 1 / 6
    UNION ALL
    SELECT visit_id, kind, code, node_no, unnest((SELECT list(mole_code) FROM molecules)), 0
    FROM entities ANTI JOIN weighted USING (visit_id, kind)
), shares AS (
    SELECT code AS med_code, mole_code, exp(weight) / sum(exp(weight)) OVER drug AS share,
        (row_number() OVER (drug ORDER BY mole_code) - 1)::INT AS member_no
    FROM molecule_relevance WHERE kind = 'Med' AND weight != 0 WINDOW drug AS (PARTITION BY code)
), drug_vectors AS (
    SELECT med_code, dim, coalesce(sum(embedding[dim + 1]), 0) AS plain_sum,
        coalesce(sum(embedding[dim + 1] * share), 0) AS weighted_sum
    FROM (SELECT code AS med_code, unnest(range(16))::INT AS dim FROM code_vocab WHERE kind = 'Med')
    LEFT JOIN shares USING (med_code) LEFT JOIN molecules USING (mole_code)
    GROUP BY ALL
)"""

VISIT_MOLECULE_EDGES = (
    f"{WITH_MOLECULES} SELECT * EXCLUDE (node_no) FROM molecule_edges"
)

VISIT_MOLECULE_GRAPHS = f"""{WITH_MOLECULES},
blocks AS (SELECT visit_id, kind, count(*)::INT AS n_entities FROM entities GROUP BY ALL),
gathered AS (
    SELECT visit_id, kind, list_sort(list([edge_level, node_no, mole_code])) AS edges
    FROM molecule_edges GROUP BY ALL
)
SELECT visit_id, kind, n_entities,
    list_transform(coalesce(edges, []), lambda edge: n_entities + edge[3]) AS edge_src,
    list_transform(coalesce(edges, []), lambda edge: edge[2]) AS edge_dst,
    list_transform(coalesce(edges, []), lambda edge: edge[1]) AS edge_type
FROM blocks LEFT JOIN gathered USING (visit_id, kind)"""

DRUG_MOLECULE_PROJECTION = """
SELECT (row_number() OVER (ORDER BY med_code, list_no) - 1)::INT AS column_no, med_code, smiles,
    1 / count(*) OVER (PARTITION BY med_code) AS weight
FROM drug_molecules WHERE is_valid"""

DRUG_MOLECULE_SOFTMAX = (
    f"{WITH_MOLECULES} SELECT med_code, mole_code, share FROM shares"
)

DRUG_MOLECULE_CLIQUES = f"""{WITH_MOLECULES}
SELECT med_code, src.member_no AS src_no, dst.member_no AS dst_no, src.mole_code AS src_mole,
    dst.mole_code AS dst_mole
FROM shares src JOIN shares dst USING (med_code) WHERE src.member_no != dst.member_no"""

DRUG_EMBEDDING_POOL = f"{WITH_MOLECULES} SELECT * FROM drug_vectors"

VISIT_INPUT_VECTORS = f"""{WITH_MOLECULES},
elements AS (
    SELECT visit_id, kind, unnest(range(16))::INT AS dim, unnest(embedding) AS element
    FROM listings JOIN code_vocab USING (kind, code) WHERE kind != 'Med'
    UNION ALL
    SELECT visit_id, 'Med', dim, weighted_sum
    FROM (SELECT visit_id, unnest(prev_med_codes) AS med_code FROM previous)
    JOIN drug_vectors USING (med_code)
)
SELECT visit_id, dim, coalesce(sum(element) FILTER (kind = 'Diag'), 0) AS diag_sum,
    coalesce(sum(element) FILTER (kind = 'Proc'), 0) AS proc_sum,
    coalesce(sum(element) FILTER (kind = 'Med'), 0) AS prev_med_sum
FROM (SELECT visit_id, unnest(range(16))::INT AS dim FROM patient_visits)
LEFT JOIN elements USING (visit_id, dim) GROUP BY ALL"""

MOLECULE_RELEVANCE_BUILD = f"""{WITH_VISITS},
holdings AS (
    SELECT DISTINCT med_code, code AS mole_code
    FROM drug_molecules JOIN code_vocab ON kind = 'Mole' AND word = smiles
    WHERE is_valid AND med_code IN (SELECT code FROM code_vocab WHERE kind = 'Med')
), received AS (
    SELECT DISTINCT visit_id, mole_code
    FROM visit_codes JOIN holdings ON kind = 'Med' AND code = med_code
), listed_codes AS (
    SELECT visit_id, kind, code, count(*) OVER (PARTITION BY kind, code) AS n_code
    FROM visit_codes SEMI JOIN code_vocab USING (kind, code) WHERE kind != 'Med'
)
SELECT kind, code, mole_code, n_code, count(*) AS n_both, count(*) / n_code AS weight
FROM listed_codes JOIN received USING (visit_id) GROUP BY kind, code, mole_code, n_code
UNION ALL
SELECT 'Med', med_code, mole_code, NULL, NULL, 1 FROM holdings"""
