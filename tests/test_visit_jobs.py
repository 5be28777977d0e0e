"""Tests for the visit jobs' stored outputs and their rerun and resume behavior."""

from fractions import Fraction

import pytest

from stepflow.operators.cooccurrence import look_up_effects
from stepflow.operators.deliveries import VISIT_COLUMNS
from stepflow.plans.visit_artifacts import VisitArtifacts, read_graph
from stepflow.plans.visit_table import create_visit_table, merge_deliveries
from stepflow.queries import effects_sql, visits_sql
from stepflow.queries.effects import visit_effects_wide
from stepflow.queries.visits import visit_matrix_wide
from stepflow.sources.tables import read_table
from tests.awkward_tables import VOCAB_SIZES, make_edge_case_tables, write_tables
from tests.support import assert_matches_sql, keyed, rows_of, run_sql


def test_only_artifacts_whose_inputs_changed_are_rebuilt(store, tmp_path):
    folder = write_tables(tmp_path / "tables", make_edge_case_tables())

    def build_stale_artifacts(train_fraction: Fraction) -> set[str]:
        artifacts = VisitArtifacts(folder, store, train_fraction)
        artifacts.prepare()
        return {
            name for name, outcome in artifacts.outcomes.items() if outcome == "built"
        }

    def get_store_mtimes() -> dict:
        return {
            path: path.stat().st_mtime_ns for path in (tmp_path / "store").rglob("*")
        }

    assert build_stale_artifacts(Fraction(2, 3)) == {
        "matrix",
        "graphs",
        "diag_effects",
        "proc_effects",
    }
    mtimes_before = get_store_mtimes()
    assert (
        build_stale_artifacts(Fraction(2, 3)) == set()
        and get_store_mtimes() == mtimes_before
    )
    assert build_stale_artifacts(Fraction(1, 2)) == {
        "matrix",
        "diag_effects",
        "proc_effects",
    }
    (tmp_path / "tables" / "visit_edges.parquet").touch()
    assert build_stale_artifacts(Fraction(1, 2)) == {"graphs"}


def test_wide_matrix_multi_hot_encodes_visit_codes(spark, awkward, store):
    matrix = VisitArtifacts(awkward, store).matrix()
    wide_df = visit_matrix_wide(spark, awkward)
    labels = [
        row.label for row in matrix.table("labels").orderBy("column_no").collect()
    ]
    assert wide_df.columns[2:] == labels
    visits_by_id = keyed(read_table(spark, awkward, "patient_visits"), "visit_id")
    for row in rows_of(wide_df):
        for label in labels:
            kind, code = label.split("_")
            assert row[label] == (
                int(code)
                in (visits_by_id[row["visit_id"]][f"{kind.lower()}_codes"] or [])
            )


def test_wide_effects_match_sql_by_row_and_column_label(spark, awkward):
    rows_by_label = keyed(visit_effects_wide(spark, awkward), "row_label")
    assert len(rows_by_label) == VOCAB_SIZES["Diag"] + VOCAB_SIZES["Proc"]
    for cell in rows_of(run_sql(effects_sql.VISIT_EFFECTS_BUILD, awkward)):
        assert (
            rows_by_label[f"{cell['kind']}_{cell['code']}"][f"Med_{cell['med_code']}"]
            == cell["effect"]
        )


def test_read_graph_filters_by_visit_and_kind(awkward, store):
    graphs = VisitArtifacts(awkward, store).graphs()
    expected = graphs.table("graphs").filter("size(edge_src) > 0").first()
    assert read_graph(graphs, expected.visit_id, expected.kind).collect() == [expected]


@pytest.mark.parametrize(("sources", "target"), [(["Med"], "Med"), (["Diag"], "Proc")])
def test_effect_lookup_rejects_unsupported_source_or_target_kinds(
    spark, sources, target
):
    with pytest.raises(ValueError, match=f"not {sources[0]} to {target}"):
        look_up_effects(spark.range(0), spark.range(0), VOCAB_SIZES, sources, target)


def test_merge_deliveries_is_order_independent_and_idempotent(spark, awkward, store):
    deliveries_df = read_table(spark, awkward, "record_deliveries")
    create_visit_table(
        read_table(spark, awkward, "patient_visits"), store, relevance_for=VOCAB_SIZES
    )
    for batch_filter in (
        "month(sent_at) = 2",
        "month(sent_at) = 3",
        "month(sent_at) = 1",
        "true",
    ):
        merged = merge_deliveries(
            deliveries_df.filter(batch_filter), VOCAB_SIZES, store
        )

    visits_df = merged.table("visits").select(*VISIT_COLUMNS, "origin", "delivery_id")
    assert_matches_sql(visits_df, visits_sql.VISIT_DELIVERIES_MERGE, awkward)
    relevance_sql = (
        f"SELECT * EXCLUDE (old_relevance) FROM ({effects_sql.VISIT_RELEVANCE_REFRESH})"
    )
    assert_matches_sql(merged.table("relevance"), relevance_sql, awkward)
    rejected_sql = f"""{visits_sql.WITH_DELIVERIES}
        SELECT delivery_id, entry_no FROM versions WHERE visit_id IS NULL OR admitted_at IS NULL
        UNION SELECT delivery_id, entry_no FROM unknown_codes"""
    assert_matches_sql(
        merged.table("rejected").select("delivery_id", "entry_no"),
        rejected_sql,
        awkward,
    )
    assert {row.reason for row in merged.table("rejected").collect()} >= {
        "null entry",
        "missing visit_id",
        "missing admitted_at",
        "unknown Med code",
    }
