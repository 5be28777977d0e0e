"""DuckDB reference SQL for the visit score queries that can be expressed in SQL."""

from stepflow.queries.effects_sql import WITH_EFFECTS
from stepflow.queries.step_scores_sql import LOG_LOSS


def _pair_counts_sql(subquery: str) -> str:
    """Build SQL counting all and interacting pairs per visit from ``(visit_id, med_code)`` rows."""
    return f"""
    SELECT a.visit_id, count(*) AS n_pairs, count(med_a) AS n_interacting
    FROM ({subquery}) a JOIN ({subquery}) b ON a.visit_id = b.visit_id AND a.med_code < b.med_code
    LEFT JOIN interacting ON med_a = a.med_code AND med_b = b.med_code
    GROUP BY a.visit_id"""


def _visit_metrics_sql(table: str) -> str:
    """Build SQL for per-visit set metrics, average precision and drug pair counts.

    ``table`` must hold scores and labels in the format of the ``labelled`` CTE.
    """
    return f"""
    SELECT *, tp / greatest(tp + fp, 1) AS set_precision, tp / greatest(tp + fn, 1) AS set_recall,
        2 * tp / greatest(2 * tp + fp + fn, 1) AS f1, tp / greatest(tp + fp + fn, 1) AS jaccard,
        fp / greatest(fp + tn, 1) AS fp_rate, fn / greatest(fn + tp, 1) AS fn_rate,
        list_avg([2 * tp / nullif(2 * tp + fp + fn, 0), 2 * tn / nullif(2 * tn + fp + fn, 0)])
            AS macro_f1
    FROM (
        SELECT visit_id, patient_id, (count(*) FILTER (is_true AND logit >= 0))::INT AS tp,
            (count(*) FILTER (NOT is_true AND logit >= 0))::INT AS fp,
            (count(*) FILTER (is_true AND logit < 0))::INT AS fn,
            (count(*) FILTER (NOT is_true AND logit < 0))::INT AS tn,
            coalesce(avg(true_share) FILTER (is_true), 0) AS average_precision
        FROM (SELECT *, avg(is_true::INT) OVER (PARTITION BY visit_id ORDER BY logit DESC)
                  AS true_share FROM {table})
        GROUP BY ALL
    ) LEFT JOIN ({_pair_counts_sql(f"SELECT * FROM {table} WHERE logit >= 0")}) USING (visit_id)"""


def _evaluation_report_sql(table: str) -> str:
    return f"""
    SELECT count(*) AS n_patients, coalesce(sum(visits), 0)::BIGINT AS n_visits,
        coalesce(sum(n_interacting) / sum(n_pairs), 0) AS ddi_rate, avg(ja) AS ja,
        avg(prauc) AS prauc, avg(p) AS avg_p, avg(r) AS avg_r, avg(f1) AS avg_f1,
        sum(drugs) / sum(visits) AS avg_med, avg(fp_rate) AS avg_fp, avg(fn_rate) AS avg_fn
    FROM (
        SELECT count(*) AS visits, sum(n_interacting) AS n_interacting, sum(n_pairs) AS n_pairs,
            avg(jaccard) AS ja, avg(average_precision) AS prauc, avg(set_precision) AS p,
            avg(set_recall) AS r, avg(f1) AS f1, sum(tp + fp) AS drugs, avg(fp_rate) AS fp_rate,
            avg(fn_rate) AS fn_rate
        FROM ({_visit_metrics_sql(table)}) GROUP BY patient_id
    )"""


WITH_SCORES = f"""{WITH_EFFECTS},
usable AS (
    SELECT DISTINCT visit_id, med_code, logit, 1 / (1 + exp(-logit)) AS p
    FROM visit_scores WHERE isfinite(logit)
), labelled AS (
    SELECT usable.*, patient_id, coalesce(list_contains(med_codes, med_code), false) AS is_true
    FROM usable JOIN patient_visits USING (visit_id)
), interacting AS (
    SELECT med_a, med_b FROM drug_interactions UNION SELECT med_b, med_a FROM drug_interactions
), measured AS ({_visit_metrics_sql("labelled")}),
contests AS (
    SELECT visit_id, avg((sign(yes.logit - no.logit) + 1) / 2) AS area,
        sum(greatest(0, 1 - (yes.p - no.p))) AS margins
    FROM labelled yes JOIN labelled no USING (visit_id)
    WHERE yes.is_true AND NOT no.is_true GROUP BY ALL
), margin_losses AS (
    SELECT visit_id, tp + fp + fn + tn AS n_scored, tp + fn AS n_true,
        coalesce(margins, 0) / n_scored AS margin_loss
    FROM measured LEFT JOIN contests USING (visit_id)
), penalties AS (
    SELECT a.visit_id, 0.0005 * coalesce(sum(a.p * b.p), 0) AS penalty
    FROM usable a LEFT JOIN drug_interactions ON med_a = a.med_code
    LEFT JOIN usable b ON b.visit_id = a.visit_id AND b.med_code = med_b
    GROUP BY a.visit_id
), strongest AS (
    SELECT visit_id, patient_id, med_code, logit, is_true,
        greatest(max(effect) FILTER (kind = 'Diag'), 0) AS max_diag,
        greatest(max(effect) FILTER (kind = 'Proc'), 0) AS max_proc
    FROM labelled LEFT JOIN (SELECT * FROM visit_codes WHERE kind != 'Med') USING (visit_id)
    LEFT JOIN effects USING (kind, code, med_code) GROUP BY ALL
), reviewed AS (
    SELECT *, CASE
        WHEN max_diag < (SELECT low_limit FROM limits WHERE kind = 'Diag') - 1e-12
         AND max_proc < (SELECT low_limit FROM limits WHERE kind = 'Proc') - 1e-12 THEN -0.01
        WHEN max_diag > (SELECT high_limit FROM limits WHERE kind = 'Diag') + 1e-12
          OR max_proc > (SELECT high_limit FROM limits WHERE kind = 'Proc') + 1e-12 THEN 0.01
        ELSE 0 END::DOUBLE AS adjustment
    FROM strongest
), slots AS (
    SELECT visit_id, row_number() OVER (PARTITION BY visit_id ORDER BY slot) AS turn,
        list_sort(list(DISTINCT {{'score': score, 'token': token_code}}), 'DESC') AS candidates
    FROM decoder_scores WHERE isfinite(score) GROUP BY visit_id, slot
), decoding AS (
    SELECT DISTINCT visit_id, 0::BIGINT AS turn, candidates[1:0] AS picks, false AS stopped
    FROM slots
    UNION ALL
    SELECT visit_id, turn,
        CASE WHEN best.token NOT IN (131, 132) THEN list_append(picks, best) ELSE picks END,
        coalesce(best.token IN (131, 132), false)
    FROM (
        SELECT slots.visit_id, slots.turn, picks, list_filter(candidates, lambda candidate: NOT
            list_contains(list_transform(picks, lambda pick: pick.token), candidate.token)
        )[1] AS best
        FROM decoding
        JOIN slots ON slots.visit_id = decoding.visit_id AND slots.turn = decoding.turn + 1
        WHERE NOT stopped
    )
), decoded AS (
    SELECT visit_id, list_transform(picks, lambda pick: pick.token) AS decoded,
        list_transform(list_sort(picks, 'DESC'), lambda pick: pick.token) AS by_score, stopped
    FROM decoding QUALIFY turn = max(turn) OVER (PARTITION BY visit_id)
)"""

PREDICTED_SETS = f"""{WITH_SCORES}
SELECT visit_id, coalesce(list(med_code ORDER BY med_code) FILTER (logit >= 0), []) AS predicted,
    (count(*) FILTER (logit >= 0))::INT AS n_predicted, sum(p) AS probability_sum
FROM usable GROUP BY visit_id"""

GREEDY_DECODE = f"{WITH_SCORES} SELECT * FROM decoded"

VISIT_SET_METRICS = f"""{WITH_SCORES}
SELECT * EXCLUDE (average_precision, n_pairs, n_interacting) FROM measured"""

VISIT_AVERAGE_PRECISION = f"""{WITH_SCORES}
SELECT visit_id, tp + fn AS n_true, average_precision FROM measured"""

PATIENT_ROC_AUC = f"""{WITH_SCORES}
SELECT patient_id, count(*) AS n_visits, count(*) - count(area) AS n_one_class,
    CASE WHEN n_one_class > 0 THEN 0 ELSE avg(area) END AS roc_auc, avg(area) AS defined_auc
FROM measured LEFT JOIN contests USING (visit_id) GROUP BY patient_id"""

PATIENT_PRECISION_AT_K = f"""{WITH_SCORES},
ranked AS (
    SELECT *,
        row_number() OVER (PARTITION BY visit_id ORDER BY logit DESC, med_code DESC) AS rank_no
    FROM labelled
), per_visit AS (
    SELECT patient_id, avg(is_true::INT) FILTER (rank_no <= 1) AS at_1,
        avg(is_true::INT) FILTER (rank_no <= 3) AS at_3,
        avg(is_true::INT) FILTER (rank_no <= 5) AS at_5
    FROM ranked GROUP BY visit_id, patient_id
)
SELECT patient_id, count(*) AS n_visits,
    avg(at_1) AS p_at_1, avg(at_3) AS p_at_3, avg(at_5) AS p_at_5
FROM per_visit GROUP BY patient_id"""

DECODED_LIST_METRICS = f"""{WITH_SCORES},
compared AS (
    SELECT patient_id, by_score, list_distinct(coalesce(med_codes, [])) AS truth,
        len(list_intersect(by_score, truth)) AS hits
    FROM decoded JOIN patient_visits USING (visit_id)
)
SELECT patient_id, count(*) AS n_visits, avg(hits / greatest(len(by_score), 1)) AS set_precision,
    avg(hits / greatest(len(truth), 1)) AS set_recall,
    avg(2 * hits / greatest(len(by_score) + len(truth), 1)) AS f1,
    avg(hits / greatest(len(by_score) + len(truth) - hits, 1)) AS jaccard,
    avg(len(list_intersect(by_score[:1], truth))) AS p_at_1,
    avg(len(list_intersect(by_score[:3], truth)) / 3) AS p_at_3,
    avg(len(list_intersect(by_score[:5], truth)) / 5) AS p_at_5
FROM compared GROUP BY patient_id"""

INTERACTION_RATES = f"""{WITH_SCORES},
drug_sets AS (
    SELECT 'prescribed' AS origin, visit_id, list_distinct(coalesce(med_codes, [])) AS drugs
    FROM patient_visits
    UNION ALL
    SELECT 'predicted', visit_id, coalesce(list(med_code) FILTER (logit >= 0), [])
    FROM usable GROUP BY visit_id
    UNION ALL
    SELECT 'decoded', visit_id, decoded.decoded FROM decoded
), set_pairs AS (
    {_pair_counts_sql("SELECT origin || visit_id AS visit_id, unnest(drugs) AS med_code FROM drug_sets")}
)
SELECT origin, count(drugs) AS n_visits, avg(len(drugs)) AS avg_med,
    coalesce(sum(set_pairs.n_pairs), 0)::BIGINT AS n_pairs,
    coalesce(sum(set_pairs.n_interacting), 0)::BIGINT AS n_interacting,
    coalesce(sum(set_pairs.n_interacting) / sum(set_pairs.n_pairs), 0) AS ddi_rate
FROM (SELECT unnest(['prescribed', 'predicted', 'decoded']) AS origin)
LEFT JOIN drug_sets USING (origin)
LEFT JOIN set_pairs ON set_pairs.visit_id = origin || drug_sets.visit_id
GROUP BY origin"""

EVALUATION_REPORT = f"{WITH_SCORES} {_evaluation_report_sql('labelled')}"

VISIT_EFFECT_REVIEW = f"""{WITH_SCORES}
SELECT visit_id, med_code, max_diag, max_proc, adjustment, logit + adjustment AS reviewed_logit
FROM reviewed"""

REVIEWED_EVALUATION = f"""{WITH_SCORES},
before_review AS (SELECT * FROM reviewed ANTI JOIN training_visits USING (visit_id)),
after_review AS (SELECT * REPLACE (logit + adjustment AS logit) FROM before_review)
SELECT 'raw' AS variant, * FROM ({_evaluation_report_sql("before_review")})
UNION ALL
SELECT 'reviewed', * FROM ({_evaluation_report_sql("after_review")})"""

VISIT_INTERACTION_PENALTY = f"{WITH_SCORES} SELECT * FROM penalties"

VISIT_MARGIN_LOSS = f"{WITH_SCORES} SELECT * FROM margin_losses"

VISIT_TRAINING_OBJECTIVE = f"""{WITH_SCORES}
SELECT visit_id, log_loss, 0.95 * log_loss + 0.05 * margin_loss AS base_loss,
    coalesce(n_interacting / n_pairs, 0) AS ddi_rate,
    CASE WHEN ddi_rate <= 0.06 THEN 1 ELSE exp(2.5 * (1 - ddi_rate / 0.06)) END AS beta,
    beta * base_loss + (1 - beta) * penalty AS loss
FROM (SELECT visit_id, avg({LOG_LOSS}) AS log_loss FROM labelled GROUP BY visit_id)
JOIN measured USING (visit_id) JOIN margin_losses USING (visit_id)
JOIN penalties USING (visit_id)"""
