"""DuckDB reference SQL for the training log queries."""

EPOCH_MEAN_LOSS = """
WITH epochs AS (SELECT DISTINCT * FROM training_log),
batches AS (SELECT run_id, epoch_no, unnest(batches, recursive := true) FROM epochs)
SELECT run_id, epoch_no,
    coalesce(sum(batches.n_rows) FILTER (isfinite(loss)), 0)::BIGINT AS n_rows,
    sum(loss * batches.n_rows) FILTER (isfinite(loss))
        / nullif(sum(batches.n_rows) FILTER (isfinite(loss)), 0) AS mean_loss,
    avg(ddi_loss) FILTER (isfinite(ddi_loss)) AS mean_ddi_loss
FROM epochs LEFT JOIN batches USING (run_id, epoch_no) GROUP BY run_id, epoch_no"""

_TAIL_MEANS = ", ".join(
    f"avg({name}) FILTER (isfinite({name})) OVER tail AS {name}"
    for name in ("ddi_rate", "avg_med", "ja", "avg_f1", "prauc")
)

HISTORY_TAIL_MEAN = f"""
SELECT run_id, epoch_no, (count(*) OVER tail)::INT AS n_epochs, {_TAIL_MEANS}
FROM (SELECT DISTINCT * FROM training_log)
WINDOW tail AS (PARTITION BY run_id ORDER BY epoch_no RANGE 4 PRECEDING)
QUALIFY epoch_no >= 5"""

BEST_EPOCH = """
WITH best AS (
    SELECT run_id, epoch_no, ja, ddi_rate, prauc, avg_f1, avg_med FROM training_log
    WHERE epoch_no > 0 AND isfinite(ja) AND ja > 0
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY ja DESC, epoch_no) = 1
)
SELECT * FROM best
UNION ALL
SELECT DISTINCT run_id, 0, 0, 0, 0, 0, 0 FROM training_log ANTI JOIN best USING (run_id)"""

OVERFIT_REPORT = """
SELECT run_id, max(ja) FILTER (isfinite(ja)) AS eval_peak,
    first(epoch_no ORDER BY ja DESC, epoch_no) FILTER (isfinite(ja)) AS eval_epoch,
    max(train_ja) FILTER (isfinite(train_ja)) AS train_peak,
    first(epoch_no ORDER BY train_ja DESC, epoch_no) FILTER (isfinite(train_ja)) AS train_epoch
FROM training_log GROUP BY run_id"""
