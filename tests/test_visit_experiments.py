"""Several training runs in one log, and the test of a stored model on resampled patients."""

from dataclasses import replace
from fractions import Fraction
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from stepflow.models.minibatch import minimize_adam
from stepflow.models.recommender import VisitTraining, recommendations
from stepflow.operators import evaluation
from stepflow.operators.evaluation import RESAMPLED_METRICS, evaluate
from stepflow.operators.splits import is_training_patient
from stepflow.plans import visit_runs, visit_training
from stepflow.plans.visit_training import StoredRecommender
from stepflow.queries import recommender, training_runs
from stepflow.queries.visits_sql import WITH_VISITS
from stepflow.sources.store import Store
from stepflow.sources.tables import read_table
from tests.awkward_tables import make_edge_case_tables, write_tables
from tests.support import (
    assert_same_rows,
    conf_for_task_count,
    keyed,
    rows_of,
    run_sql,
    settings,
)

FAST_TRAINING_CONFIG = VisitTraining(run_id=7, n_epochs=2, batch_size=30, min_batches=2)


def load_split_visits(folder: str, split: str) -> pd.DataFrame:
    """The visits of one side of the split, each with its set of ``drugs``."""
    statement = f"""{WITH_VISITS} SELECT *, list_distinct(coalesce(med_codes, [])) AS drugs
        FROM patient_visits JOIN patients USING (patient_id) WHERE split = '{split}'"""
    return run_sql(statement, folder).to_pandas()


def get_first_half_of_held_out_patients(folder: str) -> list[int]:
    patients = sorted(set(load_split_visits(folder, "held_out")["patient_id"]))
    return patients[: len(patients) // 2]


def average_precision(scores: np.ndarray, truth: np.ndarray) -> float:
    shares = [
        (scores[truth] >= bar).sum() / (scores >= bar).sum() for bar in scores[truth]
    ]
    return np.mean(shares or [0])


def count_training_drug_frequencies(folder: str) -> np.ndarray:
    n_drugs = len(run_sql("FROM code_vocab WHERE kind = 'Med'", folder))
    return np.bincount(
        np.concatenate(load_split_visits(folder, "train")["drugs"]), minlength=n_drugs
    )


def compute_visit_metrics(
    listed: list[float], drugs: np.ndarray, interacting: set
) -> dict:
    probabilities = np.array(listed)
    predicted = set(np.flatnonzero(probabilities >= 0.5))
    truth = set(drugs)
    n_right = len(predicted & truth)
    pairs = list(map(frozenset, combinations(predicted, 2)))
    return {
        "ja": n_right / max(len(predicted | truth), 1),
        "f1": 2 * n_right / max(len(predicted) + len(truth), 1),
        "prauc": average_precision(probabilities, drugs),
        "fp": len(predicted - truth) / max(len(probabilities) - len(truth), 1),
        "fn": len(truth - predicted) / max(len(truth), 1),
        "n_visits": 1,
        "n_drugs": len(predicted),
        "n_pairs": len(pairs),
        "n_interacting": len(interacting.intersection(pairs)),
    }


def build_visit_metrics_df(rows: pd.DataFrame, folder: str) -> pd.DataFrame:
    pairs = run_sql("FROM drug_interactions", folder).to_pandas().to_numpy()
    interacting = set(map(frozenset, pairs))
    return pd.DataFrame(
        compute_visit_metrics(*visit, interacting)
        for visit in zip(rows["probabilities"], rows["drugs"])
    )


def compute_resampled_metrics(
    per_visit: pd.DataFrame, patient_ids: pd.Series, draws: np.ndarray
) -> np.ndarray:
    """``RESAMPLED_METRICS`` for each row of ``draws``, which has a column per ascending patient."""
    by_patient = per_visit.groupby(patient_ids)
    means = draws @ by_patient.mean() / draws[0].sum()
    pooled = draws @ by_patient.sum()
    ddi_rate = (pooled["n_interacting"] / pooled["n_pairs"]).fillna(0)
    means = means.assign(ddi_rate=ddi_rate, med=pooled["n_drugs"] / pooled["n_visits"])
    return means[["ja", "ddi_rate", "f1", "prauc", "med", "fp", "fn"]].to_numpy()


def test_an_epoch_visits_each_filled_batch_once_and_descent_finds_the_optimum():
    targets = {0: [1.0, 3.0], 2: [2.0, 2.0]}

    def measure(weights: dict, batch: int) -> dict:
        errors = weights["w"] - np.array(targets.get(batch, []))
        return {
            "n_rows": len(errors),
            "loss": errors @ errors,
            "w": np.array([[2 * errors.sum()]]),
        }

    epochs = minimize_adam(measure, {"w": np.zeros(1)}, {"w": 0.0}, 3, 0.1, seed=0)
    progress, batches = next(epochs)
    assert [batch["n_rows"] for batch in batches] == [2, 2]
    assert progress.weights["w"] == pytest.approx([0.2], abs=0.01)
    assert [next(epochs) for _ in range(200)][-1][0].weights["w"] == pytest.approx(
        [2.0]
    )


def test_the_log_is_the_same_with_one_task_and_with_32(spark, awkward, store):
    n_training = len(load_split_visits(awkward, "train"))
    logs = []
    for n_tasks in (1, 32):
        with settings(spark, conf_for_task_count(n_training, n_tasks)):
            stored = visit_runs.train_runs(awkward, store, [FAST_TRAINING_CONFIG])
        logs.append(rows_of(stored.table(visit_runs.LOG_TABLE)))
    assert_same_rows(*logs)
    sizes = [sorted(batch["n_rows"] for batch in epoch["batches"]) for epoch in logs[0]]
    assert sizes[0] == sizes[1] and sum(sizes[0]) == n_training and len(sizes[0]) == 3


def test_the_stored_model_is_the_best_epoch_of_the_log(spark, awkward, store):
    stored = visit_runs.train_runs(
        awkward, store, [replace(FAST_TRAINING_CONFIG, n_epochs=4)]
    )
    (best,) = rows_of(training_runs.best_epoch(spark, stored.path))
    logged = keyed(visit_runs.compare_runs(stored), "epoch_no")
    assert [no for no, epoch in logged.items() if epoch["is_best"]] == [
        best["epoch_no"]
    ]

    name = visit_runs.model_output_name(FAST_TRAINING_CONFIG.run_id)
    assert (
        store.open(name).document("setup")["batch_size"]
        == FAST_TRAINING_CONFIG.batch_size
    )
    scored = visit_training.score_visits(awkward, store, model=name)
    trains = is_training_patient(read_table(spark, awkward, "patient_visits"))
    pairs = read_table(spark, awkward, "drug_interactions")
    held_out, training = (
        evaluate(scored.where(side), pairs).first() for side in (~trains, trains)
    )
    epoch = logged[best["epoch_no"]]
    for metric in ("ja", "ddi_rate", "avg_p", "avg_r", "avg_f1", "prauc", "avg_med"):
        assert epoch[metric] == pytest.approx(held_out[metric])
    assert epoch["train_ja"] == pytest.approx(training.ja)


def test_a_run_that_fails_leaves_its_finished_epochs_beside_other_runs(
    awkward, store, monkeypatch
):
    visit_runs.train_runs(
        awkward, store, [replace(FAST_TRAINING_CONFIG, run_id=1, n_epochs=1)]
    )
    reports = [{"ja": 0.5}]
    monkeypatch.setattr(visit_runs, "_measure", lambda *_: reports.pop())
    with pytest.raises(IndexError):
        visit_runs.train_runs(awkward, store, [FAST_TRAINING_CONFIG])
    log = store.open(visit_runs.TRAINING_RUNS).table(visit_runs.LOG_TABLE)
    assert keyed(log, "run_id", "epoch_no").keys() == {
        (1, 0),
        (FAST_TRAINING_CONFIG.run_id, 0),
    }


def test_a_stopped_run_goes_on_to_the_same_log_and_model(
    spark, awkward, store, monkeypatch
):
    run = replace(FAST_TRAINING_CONFIG, n_epochs=4)
    unbroken = Store.scratch(spark)
    expected = visit_runs.train_runs(awkward, unbroken, [run])

    turns = [visit_runs._measure] * 2
    monkeypatch.setattr(
        visit_runs, "_measure", lambda *arguments: turns.pop()(*arguments)
    )
    rest = turns.copy()
    with pytest.raises(IndexError):
        visit_runs.train_runs(awkward, store, [run])
    turns += rest
    resumed = visit_runs.train_runs(awkward, store, [run], resume=True)

    for table in (visit_runs.LOG_TABLE, "goals"):
        assert_same_rows(rows_of(resumed.table(table)), rows_of(expected.table(table)))
    models = (
        place.open(visit_runs.model_output_name(run.run_id))
        for place in (store, unbroken)
    )
    assert_same_rows(*(rows_of(model.table("weights")) for model in models))


def test_only_an_unchanged_run_is_resumed_and_keeps_its_best(
    awkward, store, tmp_path, monkeypatch
):
    reports = []
    run = replace(FAST_TRAINING_CONFIG, batch_size=1000, min_batches=1)
    monkeypatch.setattr(visit_runs, "_measure", lambda *_: {"ja": reports.pop(0)})

    def logged(folder: str, new_reports: list[float], **changes: float) -> list[float]:
        reports.extend(new_reports)
        stored = visit_runs.train_runs(
            folder, store, [replace(run, **changes)], resume=True
        )
        return [
            row.ja
            for row in stored.table(visit_runs.LOG_TABLE).orderBy("epoch_no").collect()
        ]

    assert logged(awkward, [0.1, 0.5]) == [0.1, 0.5]
    best = store.open(visit_runs.model_output_name(run.run_id))
    assert (
        logged(awkward, [0.3], n_epochs=3)
        == logged(awkward, [], n_epochs=3)
        == [0.1, 0.5, 0.3]
    )
    kept = store.open(visit_runs.model_output_name(run.run_id))
    assert kept.document("best_epoch") == best.document("best_epoch")
    assert_same_rows(rows_of(kept.table("weights")), rows_of(best.table("weights")))

    assert logged(awkward, [0.6], n_epochs=1) == [0.6]
    assert logged(awkward, [0.7], n_epochs=1, learning_rate=0.1) == [0.7]
    rewritten = write_tables(tmp_path / "rewritten", make_edge_case_tables())
    assert logged(rewritten, [0.8], n_epochs=1, learning_rate=0.1) == [0.8]


def test_both_goals_learn_and_differ(spark, medium_tables):
    log = recommender.visit_training_runs(spark, medium_tables).toPandas()
    held_out = load_split_visits(medium_tables, "held_out")
    ranking = count_training_drug_frequencies(medium_tables)
    held_out["prauc"] = [
        average_precision(ranking, drugs) for drugs in held_out["drugs"]
    ]
    baseline = held_out.groupby("patient_id")["prauc"].mean().mean()
    assert set(log["n_rows"]) == {len(load_split_visits(medium_tables, "train"))}
    assert log.notna().all(axis=None) and log["mean_loss"].is_unique
    runs = dict(
        list(
            log.sort_values("epoch_no").groupby(
                ["run_id", "target_rate", "coefficient"]
            )
        )
    )
    assert runs.keys() == {(1, 0.06, 2.5), (2, 0.03, 5)}
    for run in runs.values():
        assert (
            run["epoch_no"].tolist() == list(range(6))
            and run["prauc"].max() > 1.3 * baseline
        )
        assert run.index[run["is_best"]].tolist() == [run["ja"][1:].idxmax()]
        assert run.index[run["is_train_peak"]].tolist() == [run["train_ja"].idxmax()]


def test_means_and_spreads_follow_from_the_returned_rows(spark, medium_tables):
    tested = get_first_half_of_held_out_patients(medium_tables)
    visits = load_split_visits(medium_tables, "held_out").query("patient_id in @tested")
    found = recommender.visit_model_test(spark, medium_tables).toPandas()
    rows = found.merge(visits, on=["visit_id", "patient_id"])
    assert len(rows) == len(found) == len(visits)

    per_visit = build_visit_metrics_df(rows, medium_tables)
    draws = np.stack(rows.groupby("patient_id")["draws"].first()).T
    assert draws.sum(axis=1).tolist() == [round(0.8 * len(tested))] * 10
    assert len(np.unique(draws, axis=0)) == 10 and draws.max() > 1
    resamples = compute_resampled_metrics(per_visit, rows["patient_id"], draws)
    assert np.abs(np.stack(rows["round_means"]) - resamples.mean(axis=0)).max() < 1e-12
    assert np.abs(np.stack(rows["round_stds"]) - resamples.std(axis=0)).max() < 1e-12

    ranking = count_training_drug_frequencies(medium_tables)
    baseline = np.mean([average_precision(ranking, drugs) for drugs in rows["drugs"]])
    assert per_visit["prauc"].mean() > 1.3 * baseline


def test_two_models_are_compared_on_the_same_draws(awkward, no_patients, store):
    runs = [
        replace(FAST_TRAINING_CONFIG, n_epochs=1),
        replace(FAST_TRAINING_CONFIG, run_id=8, n_epochs=1, learning_rate=0.02),
    ]
    visit_runs.train_runs(awkward, store, runs, test_share=Fraction(1, 2))
    names = [visit_runs.model_output_name(run.run_id) for run in runs]
    full = []
    drawn = []
    for name in names:
        tested = visit_training.assess_recommender(awkward, store, name)
        scored = recommendations(tested.table("visits")).select(
            "visit_id", "probabilities"
        )
        rows = scored.toPandas().merge(load_split_visits(awkward, "held_out"))
        draws = np.stack(
            tested.table("draws").orderBy("patient_id").toPandas()["draws"]
        ).T
        per_visit = build_visit_metrics_df(rows, awkward)
        full.append(
            compute_resampled_metrics(
                per_visit, rows["patient_id"], np.ones_like(draws)
            )[0]
        )
        drawn.append(compute_resampled_metrics(per_visit, rows["patient_id"], draws))

    stored = visit_training.compare_recommenders(awkward, store, *names, n_resamples=10)
    report = {row.metric: row[1:] for row in stored.table("report").collect()}
    differences = (drawn[1] - drawn[0]).round(12)
    assert differences.any()
    for metric, one, other, gaps in zip(RESAMPLED_METRICS, *full, differences.T):
        expected = (
            one,
            other,
            gaps.mean(),
            gaps.std(),
            10,
            (gaps > 0).sum(),
            (gaps < 0).sum(),
        )
        assert report[metric] == pytest.approx(expected, abs=1e-9)

    of_nobody = visit_training.compare_recommenders(no_patients, store, *names).table(
        "report"
    )
    assert [row.n_resamples for row in of_nobody.collect()] == [0] * len(
        RESAMPLED_METRICS
    )


def test_the_test_patients_codes_have_no_influence_on_the_model(
    awkward, store, tmp_path
):
    tables = make_edge_case_tables()
    tested = get_first_half_of_held_out_patients(awkward)
    other_codes = {"diag_codes": [1, 2], "proc_codes": [0], "med_codes": [3]}
    tables["patient_visits"] = [
        visit | other_codes if visit["patient_id"] in tested else visit
        for visit in tables["patient_visits"]
    ]
    one, other = (
        visit_training.train_recommender(
            folder, store, FAST_TRAINING_CONFIG, test_share=Fraction(1, 2)
        ).version
        for folder in (awkward, write_tables(tmp_path / "altered", tables))
    )
    assert_same_rows(rows_of(one.table("epochs")), rows_of(other.table("epochs")))
    weights, same = (
        StoredRecommender.load(version).model.weights for version in (one, other)
    )
    assert all(same[name] == pytest.approx(weights[name]) for name in weights)


def test_without_patients_nothing_is_tested_and_no_epoch_is_best(
    spark, no_patients, store
):
    assert recommender.visit_model_test(spark, no_patients).isEmpty()
    log = visit_runs.compare_runs(
        visit_runs.train_runs(no_patients, store, [FAST_TRAINING_CONFIG])
    )
    assert [(row["n_rows"], row["is_best"]) for row in rows_of(log)] == [(0, False)] * 2


def test_the_report_is_that_of_the_stored_scores_without_unfolding_them(awkward, store):
    with pytest.MonkeyPatch.context() as patch:
        patch.delattr(evaluation, "count_interactions")
        short = VisitTraining(n_epochs=1)
        visit_training.train_recommender(
            awkward, store, short, test_share=Fraction(1, 2)
        )
        tested = visit_training.assess_recommender(awkward, store)
    pairs = read_table(store.spark, awkward, "drug_interactions")
    expected = evaluation.bootstrap(tested.table("visits"), pairs)
    assert_same_rows(rows_of(tested.table("report")), rows_of(expected))
