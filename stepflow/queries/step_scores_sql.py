"""DuckDB reference SQL for the step score queries that can be expressed in SQL."""

from stepflow.queries.step_models_sql import WITH_STEP_RELEVANCE

LOG_LOSS = "greatest(logit, 0) + ln(1 + exp(-abs(logit))) - is_true::INT * logit"

WITH_ENTRIES = f"""{WITH_STEP_RELEVANCE},
scored AS (
    SELECT * FROM (SELECT DISTINCT * FROM step_scores) JOIN steps USING (record_id, step)
), entries AS (
    SELECT record_id, step, entry.drug AS drug, entry.logit AS logit,
        list_contains(drugs, entry.drug) AS is_true
    FROM (SELECT record_id, step, drugs, unnest(drug_logits) AS entry FROM scored)
    WHERE entry.drug IS NOT NULL AND isfinite(entry.logit)
)"""

STEP_RELEVANCE_BIAS = f"""{WITH_ENTRIES}
SELECT record_id, step, drug,
    coalesce(sum(value * relevance) FILTER (feature_group = 'Diag'), 0) AS diag_score,
    coalesce(sum(value * relevance) FILTER (feature_group = 'Proc'), 0) AS proc_score,
    logit + 0.1 * (diag_score + proc_score) AS adjusted_logit
FROM entries JOIN feature_values USING (record_id) LEFT JOIN step_relevance USING (feature, drug)
GROUP BY record_id, step, drug, logit"""

STEP_DRUG_METRICS = f"""{WITH_ENTRIES}
SELECT drug, count(*) AS n_scored,
    count(*) FILTER (is_true AND logit >= 0) AS tp,
    count(*) FILTER (NOT is_true AND logit >= 0) AS fp,
    count(*) FILTER (is_true AND logit < 0) AS fn,
    2 * tp / greatest(2 * tp + fp + fn, 1) AS f1,
    tp / greatest(tp + fp + fn, 1) AS jaccard,
    coalesce(avg(true_share) FILTER (is_true), 0) AS average_precision
FROM (SELECT *, avg(is_true::INT) OVER (PARTITION BY drug ORDER BY logit DESC) AS true_share
      FROM entries)
GROUP BY drug"""

STEP_JOINT_LOSS = f"""{WITH_ENTRIES}
SELECT (SELECT count(*) FROM entries) AS n_logits, count(*) AS n_times,
    (SELECT avg({LOG_LOSS}) FROM entries) AS drug_loss,
    avg((time_pred - step_time_scaled) ** 2) AS time_loss,
    (SELECT avg({LOG_LOSS}) FROM entries) + 0.5 * time_loss AS joint_loss
FROM scored WHERE isfinite(time_pred)"""

STEP_TIME_ERRORS = f"""{WITH_ENTRIES},
scaler AS (
    SELECT avg(step_time) AS mean,
        CASE WHEN min(step_time) = max(step_time) THEN 1 ELSE stddev_pop(step_time) END AS scale
    FROM steps
), errors AS (
    SELECT time_pred * (SELECT scale FROM scaler) + (SELECT mean FROM scaler) - step_time AS days
    FROM scored WHERE isfinite(time_pred)
)
SELECT count(*) AS n_steps, (SELECT mean FROM scaler) AS time_mean,
    (SELECT scale FROM scaler) AS time_scale,
    avg(abs(days)) AS mae, avg(days * days) AS mse, sqrt(mse) AS rmse
FROM errors"""
