"""Test that streaming output matches batch output across restarts and post-crash replays."""

from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from stepflow.operators.deliveries import VISIT_COLUMNS
from stepflow.operators.steps import STEP_COLUMNS
from stepflow.plans.visit_table import VISIT_TABLE, create_visit_table
from stepflow.queries import effects_sql, records_sql, visit_scores_sql, visits_sql
from stepflow.sources.tables import read_table
from stepflow.streaming import records, scores, visits
from stepflow.streaming.catalog import STREAMS, start_stream
from stepflow.streaming.runner import read_appended
from tests.support import assert_matches_sql, assert_same_rows, rows_of, run_sql


def test_steps_and_rejected_records_are_appended_once(feed, awkward, store):
    feed("steps", crash=False)
    steps_sql = f"SELECT {', '.join(STEP_COLUMNS)} FROM ({records_sql.STORED_STEPS})"
    assert_matches_sql(read_appended(store, records.INGESTED_STEPS), steps_sql, awkward)
    rejected_sql = f"SELECT record_id, reason FROM ({records_sql.RECORD_QUARANTINE})"
    assert_matches_sql(
        read_appended(store, records.INGEST_QUARANTINE), rejected_sql, awkward
    )


def test_vocabulary_indices_and_counts_match_batch(feed, awkward, store):
    feed("vocabulary")
    expected = f"""SELECT drug, drug_no, count(step) AS n_positive
        FROM ({records_sql.DRUG_VOCABULARY})
        LEFT JOIN ({records_sql.STEP_DRUG_TARGETS}) USING (drug, drug_no) GROUP BY ALL"""
    assert_matches_sql(
        store.open(records.LIVE_VOCABULARY).table("vocabulary"), expected, awkward
    )


def test_deliveries_are_merged_into_existing_visit_table(spark, feed, awkward, store):
    create_visit_table(read_table(spark, awkward, "patient_visits"), store)
    feed("visits")
    merged = store.open(VISIT_TABLE)
    visits_df = merged.table("visits").select(*VISIT_COLUMNS, "origin", "delivery_id")
    assert_matches_sql(visits_df, visits_sql.VISIT_DELIVERIES_MERGE, awkward)
    rejected_df = merged.table("rejected").select("delivery_id", "entry_no")
    assert 0 < rejected_df.count() == rejected_df.distinct().count()


def test_relevance_is_current_for_all_pairs(feed, awkward, store):
    feed("relevance")
    relevance_df = store.open(visits.LIVE_RELEVANCE).table("relevance")
    in_vocab_df = relevance_df.filter(
        "med_code BETWEEN 0 AND 7 AND code BETWEEN 0 AND if(kind = 'Diag', 8, 4)"
    )
    assert_matches_sql(
        in_vocab_df,
        f"FROM ({effects_sql.VISIT_RELEVANCE_BUILD}) WHERE n_joint > 0",
        awkward,
    )


def test_late_arriving_visit_updates_next_visit(feed, awkward, store, as_if_huge):
    feed("previous-drugs")
    linked_df = store.open(visits.PREVIOUS_DRUGS).table("visits")
    linked_df = linked_df.select(
        "visit_id", "patient_id", "prev_visit_id", "prev_med_codes"
    )
    assert_matches_sql(linked_df, visits_sql.PREVIOUS_VISIT_MEDS, awkward)


def test_each_alert_is_raised_exactly_once(feed, awkward, store):
    feed("alerts")
    interacting_pairs = {
        frozenset(row.values())
        for row in rows_of(run_sql("FROM drug_interactions", awkward))
    }
    expected = [
        {"visit_id": row["visit_id"], "med_a": a, "med_b": b}
        for row in rows_of(run_sql(visit_scores_sql.PREDICTED_SETS, awkward))
        for a, b in combinations(row["predicted"], 2)
        if frozenset((a, b)) in interacting_pairs
    ]
    assert expected
    assert_same_rows(
        rows_of(store.open(scores.INTERACTION_ALERTS).table("alerts")), expected
    )


def test_monthly_report_includes_scores_from_all_micro_batches(feed, awkward, store):
    feed("monthly-quality")
    expected = f"""
        SELECT admit_month, sum(visits)::BIGINT AS n_visits, count(*) AS n_patients,
            avg(jaccard) AS ja, avg(f1) AS avg_f1, sum(drugs) / sum(visits) AS avg_med
        FROM (
            SELECT date_trunc('month', admitted_at)::DATE AS admit_month, count(*) AS visits,
                avg(jaccard) AS jaccard, avg(f1) AS f1, sum(tp + fp) AS drugs
            FROM ({visit_scores_sql.VISIT_SET_METRICS})
            JOIN patient_visits USING (visit_id, patient_id)
            GROUP BY admit_month, patient_id
        ) GROUP BY admit_month"""
    assert_matches_sql(
        store.open(scores.MONTHLY_EVALUATION).table("report"), expected, awkward
    )


@pytest.mark.parametrize("job", ["visits", "previous-drugs", "monthly-quality"])
def test_micro_batch_skips_files_outside_its_key_range(
    spark, small_tables, store, tmp_path, job
):
    """Corrupt files outside the batch's ID range so that scanning their rows would fail."""
    low_id_df = read_table(spark, small_tables, "patient_visits")
    high_id_df = low_id_df.withColumns(
        {key: F.col(key) + 10**15 for key in ("visit_id", "patient_id")}
    )
    input_dir = tmp_path / "inbox"
    tables_dir = tmp_path / "tables"
    low_id_df.union(high_id_df).write.parquet(f"{tables_dir}/patient_visits.parquet")
    read_table(spark, small_tables, "code_vocab").write.parquet(
        f"{tables_dir}/code_vocab.parquet"
    )

    def ingest_batch(df) -> None:
        df.write.mode("append").parquet(str(input_dir))
        for query in start_stream(job, str(input_dir), str(tables_dir), store):
            query.awaitTermination()

    if job == "visits":
        create_visit_table(low_id_df.union(high_id_df), store)
    elif job == "previous-drugs":
        ingest_batch(high_id_df)
    data_dir = (
        (tables_dir / "patient_visits.parquet")
        if job == "monthly-quality"
        else Path(store.root)
    )
    high_id_files = [
        path
        for path in data_dir.rglob("part-*.parquet")
        if (pq.read_table(path)["visit_id"].to_numpy() > 10**15).any()
    ]
    assert high_id_files
    for path in high_id_files:
        content = path.read_bytes()
        footer_offset = len(content) - 8 - pq.read_metadata(path).serialized_size
        path.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
        path.with_name(f".{path.name}.crc").unlink()

    ingest_batch(read_table(spark, small_tables, STREAMS[job][1]).limit(20))
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        spark.read.parquet(str(high_id_files[0])).collect()
