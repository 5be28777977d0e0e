"""Test that every job runs from the CLI, using a synthetic export."""

import pyarrow.parquet as pq
import pytest

from stepflow.cli import main
from stepflow.plans.step_table import read_steps

# No record IDs, a subset of the named features, and extra features with dots or spaces in names.
HEADER = (
    "PADMNO,drug.sequence,drug.time,drug.path,severity,surgery_NO,lab.value,home ward\n"
)
EXPORT_CSV = HEADER + "".join(
    f"{i // 2:03},A*B-{'BC'[i % 2]}-A,{i}+2+{i % 5},x,{i % 3},{i % 2},{i / 7},w{i % 4}\n"
    for i in range(30)
)


@pytest.fixture
def run(store):
    return lambda *args: main([*map(str, args), "--store", store.root])


def test_step_jobs_run_from_cli(run, store, tmp_path, capsys):
    export_path = tmp_path / "export.csv"
    export_path.write_text(EXPORT_CSV, encoding="utf-8-sig")

    run("quickstart", "--export", export_path, "--n-epochs", 1)
    assert "n_steps             | 90" in capsys.readouterr().out
    run("preprocess", "--export", export_path, "--keep-step-time")
    run("preprocess", "--export", export_path, "--csv")
    run("export-csv", "--to", tmp_path / "sheets")
    run("step-relevance")
    run("step-effects")
    run("step-train", "--n-epochs", 2, "--no-effect-bias", "--no-use-scaled-time")
    for job in (
        "step-predict",
        "linear-fit",
        "linear-score",
        "next-step",
        "infer-features",
    ):
        run(job, "--export", export_path)
    run("backtest", "--export", export_path, "--thresholds", 0.25, 0.5)
    run("drift", "--export", export_path)
    run("load-export", "--export", export_path, "--number", 1)
    capsys.readouterr()
    run("expired", "step_model", "--keep", 1)

    assert len(capsys.readouterr().out.split()) == 1
    targets = next(
        (tmp_path / "sheets" / "Y_multilabel_drugs").glob("*.csv")
    ).read_bytes()
    assert targets.startswith(
        "record_id,step,target_A,target_B,target_C\n".encode("utf-8-sig")
    )
    assert store.open("preprocessed").document("column_roles")["clinical"] == [
        "severity",
        "surgery_no",
        "lab.value",
        "home ward",
    ]
    assert len(store.open("step_model").document("epoch_losses")) == 2
    assert store.open("network_predictions").table("predictions").count() == 90
    assert store.open("linear_predictions").table("predictions").count() == 90 * 3
    assert store.open("next_steps").table("recommendations").count() == 30 * 3
    assert store.open("next_step_backtest").table("report").count() == 2 * 3
    assert store.open("export_drift").table("input_shifts").count() == 4 + 3
    assert store.open("inferred_features").table("cells").count() == 30 * 4
    assert read_steps(store.open("step_table")).count() == 90


def test_visit_jobs_run_from_cli(run, store, awkward, tmp_path):
    visits = pq.read_table(f"{awkward}/patient_visits.parquet")
    pq.write_to_dataset(visits, tmp_path / "inbox")

    run(
        "visit-artifacts", "--tables", awkward, "--train-share", "1/2", "--learn-graphs"
    )
    run("visit-relevance", "--tables", awkward)
    run("visit-relevance", "--tables", awkward, "--wide")
    run("merge-deliveries", "--tables", awkward)
    run(
        "visit-train",
        "--tables",
        awkward,
        "--n-epochs",
        1,
        "--graphs",
        "--test-share",
        "1/2",
    )
    run("visit-test", "--tables", awkward)
    run("visit-compare", "recommender", "recommender", "--tables", awkward)
    run("recommend", "--tables", awkward)
    goal_args = ("--goal", 0.1, 2, "--goal", 0.2, 3, "--resume")
    run(
        "visit-runs",
        "--tables",
        awkward,
        "--n-epochs",
        1,
        "--batch-size",
        50,
        *goal_args,
    )
    run("recommend", "--tables", awkward, "--model", "recommender_run_1")
    run("molecule-relevance", "--tables", awkward)
    run("stream", "previous-drugs", "--inbox", tmp_path / "inbox", "--tables", awkward)
    run("query", "visit_numbering", "--tables", awkward)

    assert store.open("learned_graphs").table("graphs").count() == 3 * len(visits)
    assert (
        store.open("recommender_run_1").document("setup")["target_interaction_rate"]
        == 0.2
    )
    self_comparison = store.open("recommender_comparison").table("report").collect()
    assert {
        (row.n_resamples, row.n_higher, row.n_lower) for row in self_comparison
    } == {(50, 0, 0)}
    assert store.open("visit_table").has_table("relevance")
    for output, table in (
        ("recommendations",) * 2,
        ("previous_drugs", "visits"),
        ("visit_numbering", "result"),
    ):
        assert store.open(output).table(table).count() == len(visits)
