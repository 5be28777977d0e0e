"""Streaming jobs that process a model's visit scores, keeping each visit's drug set as state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stepflow.functions.codes import code_set
from stepflow.functions.missing import is_finite
from stepflow.operators.interactions import find_interaction_partners
from stepflow.operators.visit_metrics import set_metrics
from stepflow.sources.pruning import build_range_predicate
from stepflow.sources.store import Draft, Store
from stepflow.streaming.runner import update_output

INTERACTION_ALERTS = "interaction_alerts"
MONTHLY_EVALUATION = "monthly_evaluation"


def raise_interaction_alerts(
    scores: DataFrame,
    interactions: DataFrame,
    store: Store,
    interval: str | None = None,
) -> list[StreamingQuery]:
    """Append each interacting pair to ``alerts`` once per visit, when both drugs are predicted.

    The state holds each visit's predicted drugs with their batch timestamps, which Spark preserves
    when it replays a batch. A pair is skipped if both of its drugs already appeared in earlier
    batches.
    """
    predictions = (
        scores.filter(is_finite("logit") & (F.col("logit") >= 0))
        .withColumn("at", F.current_timestamp())
        .groupBy("visit_id")
        .agg(F.collect_set(F.struct("med_code", "at")).alias("arrivals"))
    )
    drug_sets = predictions.selectExpr(
        "visit_id",
        "array_distinct(arrivals.med_code) AS predicted",
        "filter(arrivals, arrival -> arrival.at != current_timestamp()).med_code AS earlier",
    )

    def append_alerts(draft: Draft, batch_df: DataFrame) -> None:
        alerts = (
            find_interaction_partners(batch_df, "predicted", interactions)
            .withColumn("med_b", F.explode("partners"))
            .filter(
                "NOT (array_contains(earlier, med_a) AND array_contains(earlier, med_b))"
            )
        )
        draft.append("alerts", alerts.select("visit_id", "med_a", "med_b"))

    return [
        update_output(
            drug_sets, store, INTERACTION_ALERTS, append_alerts, "update", interval
        )
    ]


def monitor_monthly_quality(
    scores: DataFrame, visits: DataFrame, store: Store, interval: str | None = None
) -> list[StreamingQuery]:
    """Maintain the ``report`` table: Jaccard, F1 and predicted set size by admission month.

    The state holds each visit's scored and predicted drugs. Each batch recomputes metrics for its
    updated visits, upserts them into ``visit_metrics``, and reaggregates only the affected months.
    """
    drug_sets = (
        scores.filter(is_finite("logit"))
        .groupBy("visit_id")
        .agg(
            F.expr("collect_set(med_code) AS scored"),
            F.expr("collect_set(if(logit >= 0, med_code, NULL)) AS predicted"),
        )
    )

    def update_report(draft: Draft, batch_df: DataFrame) -> None:
        pruned_visits = visits.filter(build_range_predicate(batch_df, "visit_id"))
        batch_metrics = _measure(batch_df.join(pruned_visits, "visit_id"))
        draft.upsert("visit_metrics", batch_metrics, ["admit_month", "visit_id"])
        # Safe to collect: the number of distinct months is small.
        months = (
            draft.last_change("visit_metrics")
            .select("admit_month")
            .distinct()
            .collect()
        )
        is_affected = F.col("admit_month").isin([month for (month,) in months])
        report = _monthly_report(draft.table("visit_metrics").filter(is_affected))
        if draft.has_table("report"):
            report = report.unionByName(draft.table("report").filter(~is_affected))
        draft.write("report", report)

    return [
        update_output(
            drug_sets, store, MONTHLY_EVALUATION, update_report, "update", interval
        )
    ]


def _measure(visits: DataFrame) -> DataFrame:
    metrics = set_metrics()
    return (
        visits.withColumn("truth", F.array_intersect(code_set("med_codes"), "scored"))
        .selectExpr(
            "*",
            "size(array_intersect(predicted, truth)) AS tp",
            "size(predicted) AS n_predicted",
        )
        .selectExpr("*", "n_predicted - tp AS fp", "size(truth) - tp AS fn")
        .withColumns({name: metrics[name] for name in ("jaccard", "f1")})
        .withColumn("admit_month", F.trunc("admitted_at", "month"))
        .select("visit_id", "patient_id", "admit_month", "n_predicted", "jaccard", "f1")
    )


def _monthly_report(visit_metrics: DataFrame) -> DataFrame:
    patient_metrics = visit_metrics.groupBy("admit_month", "patient_id").agg(
        F.expr("count(*) AS n_visits"),
        F.expr("sum(n_predicted) AS n_predicted"),
        F.expr("avg(jaccard) AS jaccard"),
        F.expr("avg(f1) AS f1"),
    )
    return patient_metrics.groupBy("admit_month").agg(
        F.expr("sum(n_visits) AS n_visits"),
        F.expr("count(*) AS n_patients"),
        F.expr("avg(jaccard) AS ja"),
        F.expr("avg(f1) AS avg_f1"),
        F.expr("sum(n_predicted) / sum(n_visits) AS avg_med"),
    )
