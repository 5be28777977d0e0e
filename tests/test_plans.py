"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from stepflow import sizing
from stepflow.domain import STEP_KEY
from stepflow.operators.alignment import join_aligned, combine_artifacts
from stepflow.operators.features import FeatureCleaner
from stepflow.operators.splits import is_training_patient
from stepflow.operators.steps import (
    collect_drug_names,
    named_drugs,
    ensure_parsed,
    quarantine,
    unfold_steps,
)
from stepflow.plans.preprocess import preprocess_records
from stepflow.queries.catalog import all_queries
from stepflow.sources.csv_export import read_export, write_export
from stepflow.sources.tables import read_table
from tests.support import conf_for_task_count, settings


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_shuffle_keys(plan: str) -> list[list[str]]:
    return [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"hashpartitioning\((.*)", plan)
    ]


def test_unfold_steps_avoids_shuffle_and_reads_only_label_columns(
    spark, small_tables, plan_of
):
    plan = plan_of(
        unfold_steps(read_table(spark, small_tables, "treatment_records")).select(
            "drug_list"
        )
    )
    assert "Exchange" not in plan and "Python" not in plan
    assert "ReadSchema: struct<drug_sequence:string,drug_time:string>" in plan


def test_materialized_records_are_not_reparsed(spark, small_tables, plan_of):
    records = ensure_parsed(read_table(spark, small_tables, "treatment_records"))
    for transform in (unfold_steps, quarantine, named_drugs):
        assert not re.search("drug_sequence|drug_time", plan_of(transform(records)))


def test_export_and_parsed_sequences_share_one_scratch_table(spark, awkward, tmp_path):
    write_export(read_table(spark, awkward, "treatment_records"), f"{tmp_path}/export")
    records = read_export(spark, f"{tmp_path}/export", with_sequences=True)
    assert ensure_parsed(records) is records


def test_indexing_rejected_records_shuffles_only_id_ranges(spark, medium_tables):
    records = read_table(spark, medium_tables, "treatment_records")
    range_files = set(quarantine(records).inputFiles()) - set(records.inputFiles())
    assert spark.read.parquet(*range_files).count() < records.count() / 10


def test_categorical_shuffle_keys_are_salted(spark, small_tables, plan_of):
    records = read_table(spark, small_tables, "treatment_records")
    records = records.withColumn("home_district", records["record_id"].cast("string"))
    cleaner = FeatureCleaner.fit(records)
    broadcast_conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        sizing.MAX_BROADCAST_CELLS: 100,
    }
    with settings(spark, broadcast_conf):
        plan = plan_of(cleaner.clean(records))
    assert plan.count(") BroadcastHashJoin") == 1
    exchanges = re.findall(r"\) Exchange\n(.*\n.*)", plan)
    record_shuffle_keys = [
        extract_shuffle_keys(exchange)[0]
        for exchange in exchanges
        if "record_id#" in exchange
    ]
    assert [keys[-1] for keys in record_shuffle_keys] == ["_salt"] * 2


def test_bucketed_artifacts_join_without_shuffle(spark, small_tables, store, plan_of):
    with settings(spark, {sizing.MAX_TASK_ROWS: 200}):
        version = preprocess_records(
            read_table(spark, small_tables, "treatment_records"), store
        )
    tables = {
        name: version.bucketed_table(name) for name in ("x", "y", "time", "groups")
    }
    plan = plan_of(combine_artifacts(tables, STEP_KEY))
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 4
    assert len(version.table("x").inputFiles()) == version.buckets("x").n_buckets > 1
    assert join_aligned(tables, STEP_KEY).count() == version.table("steps").count()
    assert not spark.catalog.listTables()


def test_alignment_check_shuffles_only_external_scores(spark, small_tables, plan_of):
    with settings(spark, {sizing.MAX_TASK_ROWS: 200}):
        plan = plan_of(all_queries()["step_alignment_check"](spark, small_tables))
    assert (
        extract_shuffle_keys(plan) == [STEP_KEY, ["record_id"]]
        and plan.count("Bucketed: true") == 4
    )


def test_score_entries_are_not_shuffled_by_drug(spark, small_tables, plan_of):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        plan = plan_of(all_queries()["step_relevance_bias"](spark, small_tables))
    assert ["drug"] not in extract_shuffle_keys(plan)


def test_training_split_filter_is_pushed_down(spark, small_tables, plan_of):
    visits = read_table(spark, small_tables, "patient_visits")
    assert "LessThanOrEqual(patient_id" in plan_of(
        visits.filter(is_training_patient(visits))
    )


@pytest.mark.parametrize(
    "name", ["visit_numbering", "visit_history", "previous_visit_meds"]
)
def test_visits_are_shuffled_once_by_slice(spark, awkward, as_if_huge, plan_of, name):
    keys = extract_shuffle_keys(plan_of(all_queries()[name](spark, awkward)))
    assert keys[0][0] == "_slice"
    with settings(spark, {sizing.MIN_TASK_ROWS: 10**9}):
        assert (
            len(extract_shuffle_keys(plan_of(all_queries()[name](spark, awkward)))) == 1
        )


def test_task_size_determines_partition_count(spark, small_tables):
    visits = read_table(spark, small_tables, "patient_visits")
    with settings(spark, conf_for_task_count(visits.count(), 12)):
        assert (
            all_queries()["visit_numbering"](spark, small_tables).rdd.getNumPartitions()
            == 12
        )


@pytest.mark.parametrize("name", ["evaluation_report", "visit_training_objective"])
def test_scores_and_visits_are_shuffled_once_each(spark, small_tables, plan_of, name):
    plan = plan_of(all_queries()[name](spark, small_tables))
    assert sum("visit_id" in keys for keys in extract_shuffle_keys(plan)) == 2
    assert "partial_collect_set" in plan
    assert not re.search("Cartesian|NestedLoop|Python", plan)


@pytest.mark.parametrize(
    "name",
    [
        "visit_effect_lookup",
        "visit_effect_review",
        "visit_dependent_pairs",
        "visit_interaction_penalty",
    ],
)
def test_oversized_lookup_table_is_not_broadcast(
    spark, awkward, as_if_huge, plan_of, name
):
    plan = plan_of(all_queries()[name](spark, awkward))
    assert not re.search("Broadcast|Cartesian|Python", plan)
    assert any("_salt" in keys for keys in extract_shuffle_keys(plan))


def test_oversized_vocabulary_raises_instead_of_truncating(spark, awkward):
    with settings(spark, {sizing.MAX_MODEL_CELLS: 5}), pytest.raises(
        ValueError, match="drug vocabulary"
    ):
        collect_drug_names(read_table(spark, awkward, "treatment_records"))
