"""Tests for the visit recommender: gradients, loss, long-history scoring and held-out accuracy."""

from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from stepflow.domain import VISIT_ORDER
from stepflow.models import visit_history, visit_inputs, visit_network
from stepflow.models.passes import add_up
from stepflow.models.recommender import (
    Recommender,
    VisitTraining,
    recommendations,
    train_epochs,
)
from stepflow.models.visit_network import InteractionTarget
from stepflow.operators import training_log
from stepflow.operators.evaluation import REPORT_METRICS, evaluate, summarize_patients
from stepflow.operators.graphs import build_acyclic_graphs, classify_node_roles
from stepflow.operators.losses import compute_training_objective
from stepflow.operators.ordering import OrderedRows
from stepflow.operators.review import EffectReview
from stepflow.plans import visit_training
from stepflow.queries import recommender
from stepflow.queries.molecules_sql import WITH_MOLECULES
from stepflow.queries.visits_sql import WITH_VISITS
from stepflow.sources.tables import literal_table, read_table
from tests.awkward_tables import SKEWED_PATIENT_ID, VOCAB_SIZES
from tests.support import (
    LARGE_SCALE_CONF,
    assert_gradient,
    assert_same_rows,
    conf_for_task_count,
    keyed,
    rows_of,
    run_sql,
    settings,
)


@pytest.fixture(scope="module")
def tables(spark, awkward) -> dict:
    names = (
        "patient_visits",
        "visit_edges",
        "code_vocab",
        "molecule_relevance",
        "drug_interactions",
    )
    return {name: read_table(spark, awkward, name) for name in names}


@pytest.fixture(scope="module")
def review(tables) -> EffectReview:
    return EffectReview.fit(tables["patient_visits"], VOCAB_SIZES)


@pytest.fixture(scope="module")
def model(tables, review) -> Recommender:
    """Return an untrained model with weights large enough for every layer to affect the output."""
    fixed_features = review.as_arrays() | visit_inputs.build_molecule_features(
        tables["molecule_relevance"], tables["code_vocab"], VOCAB_SIZES
    )
    fixed_features["interactions"] = visit_inputs.build_interaction_matrix(
        tables["drug_interactions"], VOCAB_SIZES["Med"]
    )
    rng = np.random.default_rng(0)
    initial_weights = visit_network.init_weights(
        VOCAB_SIZES, fixed_features, 4, np.zeros(VOCAB_SIZES["Med"]), seed=0
    )
    return Recommender(
        {
            name: rng.normal(0, 0.3, value.shape)
            for name, value in initial_weights.items()
        },
        fixed_features,
    )


def inputs_of(tables: dict, visits=None):
    visits = visits or tables["patient_visits"]
    return visit_inputs.build_visit_inputs(
        visits, VOCAB_SIZES, build_acyclic_graphs(tables["visit_edges"], visits)
    )


def collect_logits(model: Recommender, inputs) -> dict[int, list[float]]:
    return dict(model.score(inputs).select("visit_id", "scores.logit").collect())


def test_linear_recurrence_matches_sequential_loop():
    rng = np.random.default_rng(0)
    decay = rng.random((37, 3)) * (rng.random((37, 1)) < 0.9)
    inputs = rng.normal(size=(37, 3))
    states = [np.full(3, 2.0)]
    for row_decay, row_input in zip(decay, inputs):
        states.append(row_decay * states[-1] + row_input)
    assert visit_history.solve_linear_recurrence(
        decay, inputs, states[0]
    ) == pytest.approx(np.array(states[1:]))


def test_backpropagation_matches_numerical_gradient(tables, model):
    (batch,) = (
        inputs_of(tables).orderBy(*VISIT_ORDER).toArrow().combine_chunks().to_batches()
    )
    visits = visit_inputs.unpack_visits(batch)

    def run_backprop():
        return visit_network.backpropagate(
            model.weights, model.fixed, InteractionTarget(), [visits]
        )

    gradient = {
        name: sums[0] for name, sums in run_backprop().items() if name in model.weights
    }
    assert_gradient(lambda: run_backprop()["loss"], model.weights, gradient)


def test_loss_matches_reported_training_objective(spark, tables, model):
    rng = np.random.default_rng(0)
    logits = rng.normal(-1, 2, (60, VOCAB_SIZES["Med"]))
    labels = rng.integers(2, size=(60, VOCAB_SIZES["Med"]))
    rows = [
        (
            i,
            np.flatnonzero(labels[i]),
            [(logit, drug) for drug, logit in enumerate(logits[i])],
        )
        for i in range(60)
    ]
    scored = literal_table(
        spark,
        rows,
        "visit_id INT, med_codes ARRAY<INT>, scores ARRAY<STRUCT<logit DOUBLE, med_code INT>>",
    )
    reported = (
        compute_training_objective(scored, tables["drug_interactions"])
        .orderBy("visit_id")
        .toPandas()
    )
    assert reported["beta"].min() < reported["beta"].max() == 1
    loss, unpenalized_loss = (
        visit_network.compute_objective(
            logits, labels, model.fixed["interactions"], target
        )[0]
        for target in (InteractionTarget(), InteractionTarget(target_rate=1))
    )
    assert loss == pytest.approx(reported["loss"].to_numpy())
    assert ((unpenalized_loss == loss) == (reported["beta"] == 1)).all()


def test_model_score_adjustments_match_effect_review(tables, model, review):
    zero_weight_model = Recommender(
        {name: 0 * value for name, value in model.weights.items()}, model.fixed
    )
    zero_scores = F.expr(
        f"transform(array_repeat(0d, {VOCAB_SIZES['Med']}), (logit, med_code) -> struct(logit, med_code))"
    )
    reviewed = review.with_reviewed_scores(
        tables["patient_visits"].withColumn("scores", zero_scores)
    )
    expected = dict(reviewed.select("visit_id", "reviewed_scores.logit").collect())
    assert {adjustment for row in expected.values() for adjustment in row} == {
        -0.01,
        0.0,
        0.01,
    }
    assert collect_logits(zero_weight_model, inputs_of(tables)) == expected


def test_tokens_encode_causal_graph_node_roles(tables):
    roles = classify_node_roles(
        build_acyclic_graphs(tables["visit_edges"], tables["patient_visits"])
    )
    expected = roles.where(
        f"kind = 'Diag' AND code BETWEEN 0 AND {VOCAB_SIZES['Diag'] - 1}"
    )
    tokens = inputs_of(tables).select("visit_id", F.explode("Diag").alias("token"))
    assert_same_rows(
        rows_of(tokens),
        rows_of(expected.selectExpr("visit_id", "code * 4 + node_role AS token")),
    )


def test_code_features_match_per_visit_molecule_edge_means(tables, model, awkward):
    (batch,) = inputs_of(tables).toArrow().combine_chunks().to_batches()
    codes = visit_network.CodeBatch(
        "Diag", model.fixed, visit_inputs.unpack_visits(batch)
    )
    pooled = codes.summary[:, : -visit_network.N_ROLES] * codes.flags.sum(
        axis=1, keepdims=True
    )
    actual = dict(
        zip(batch["visit_id"].to_pylist(), pooled.reshape(len(batch), -1, 16))
    )

    edges_sql = f"""{WITH_MOLECULES}
        SELECT visit_id, code, edge_level, list(embedding) AS embeddings
        FROM molecule_edges JOIN molecules USING (mole_code)
        ANTI JOIN (FROM entities ANTI JOIN code_vocab USING (kind, code)) USING (visit_id, kind)
        WHERE kind = 'Diag' GROUP BY ALL"""
    levels = rows_of(run_sql(edges_sql, awkward))
    assert {0, 5} <= {level["edge_level"] for level in levels}
    expected = add_up(
        {(level["visit_id"], level["edge_level"]): np.mean(level["embeddings"], axis=0)}
        for level in levels
    )
    for (visit_id, edge_level), expected_sum in expected.items():
        assert actual[visit_id][edge_level] == pytest.approx(expected_sum)


def test_sliced_history_scores_match_unsliced_scores(spark, tables, model):
    unsliced_logits = collect_logits(model, inputs_of(tables))
    with settings(spark, LARGE_SCALE_CONF):
        sliced_df = OrderedRows.of(tables["patient_visits"], VISIT_ORDER).pieces()
        assert (
            sliced_df.where(f"patient_id = {SKEWED_PATIENT_ID} AND opens_piece").count()
            > 1
        )
        sliced_logits = collect_logits(model, inputs_of(tables))
    assert sliced_logits.keys() == unsliced_logits.keys()
    for visit_id, logits in unsliced_logits.items():
        assert sliced_logits[visit_id] == pytest.approx(logits, abs=1e-12)


def test_trained_model_is_independent_of_task_count(spark, tables, model):
    logits_per_run = []
    config = VisitTraining(n_epochs=2)
    for n_tasks in (1, 4, 32):
        with settings(
            spark, conf_for_task_count(tables["patient_visits"].count(), n_tasks)
        ):
            inputs = inputs_of(tables)
            *_, (trained, _) = train_epochs(inputs, VOCAB_SIZES, model.fixed, config)
            logits_per_run.append(
                np.array(
                    [row for _, row in sorted(collect_logits(trained, inputs).items())]
                )
            )
    assert logits_per_run[0].std(axis=0).min() > 0.1
    assert (
        max(np.abs(logits - logits_per_run[0]).max() for logits in logits_per_run)
        < 1e-6
    )


def test_visit_drugs_affect_only_later_visits_of_same_patient(tables, model):
    visits = tables["patient_visits"]
    history = [
        row.visit_id
        for row in visits.where(F.col("patient_id") == SKEWED_PATIENT_ID)
        .orderBy(*VISIT_ORDER)
        .collect()
    ]
    modified_drugs = F.expr(
        f"if(visit_id = {history[-4]}, array(0, 1, 2, 3, 4, 5, 6, 7), med_codes)"
    )
    before = collect_logits(model, inputs_of(tables))
    after = collect_logits(
        model, inputs_of(tables, visits.withColumn("med_codes", modified_drugs))
    )
    assert {
        visit_id
        for visit_id in before
        if before[visit_id] != pytest.approx(after[visit_id], abs=1e-12)
    } == set(history[-3:])


@pytest.mark.parametrize("use_graphs", [False, True])
def test_best_epoch_is_stored_and_outperforms_frequency_baseline(
    spark, medium_tables, store, use_graphs
):
    run = visit_training.train_recommender(medium_tables, store, use_graphs=use_graphs)
    scored = run.model.score(run.held_out)
    held_out = recommendations(scored).toPandas()
    train_codes = run_sql(
        f"""{WITH_VISITS}
        FROM visit_codes SEMI JOIN training_visits USING (visit_id) WHERE kind = 'Med'""",
        medium_tables,
    )
    frequency = np.bincount(
        train_codes["code"], minlength=len(held_out["probabilities"][0])
    )

    def average_precision(scores, true_drugs) -> float:
        scores = np.asarray(scores)
        precisions = [
            (scores[true_drugs] >= scores[drug]).sum() / (scores >= scores[drug]).sum()
            for drug in true_drugs
        ]
        return np.mean(precisions or [0])

    model_mean_ap = np.mean(
        list(map(average_precision, held_out["probabilities"], held_out["med_codes"]))
    )
    assert model_mean_ap > 1.3 * np.mean(
        [
            average_precision(frequency, true_drugs)
            for true_drugs in held_out["med_codes"]
        ]
    )

    epochs = keyed(run.version.table("epochs"), "epoch_no")
    best_epoch = run.version.document("best_epoch")
    assert len(epochs) == VisitTraining().n_epochs
    assert best_epoch == max(
        (epochs[i] for i in range(1, len(epochs))), key=lambda epoch: epoch["ja"]
    )
    epoch_log = run.version.table("epochs")
    assert (
        training_log.select_best_epochs(epoch_log).first().epoch_no
        == best_epoch["epoch_no"]
    )
    assert (
        training_log.find_jaccard_peaks(epoch_log).first().train_peak > best_epoch["ja"]
    )
    losses = keyed(training_log.compute_mean_losses(epoch_log), "epoch_no")
    assert losses[best_epoch["epoch_no"]]["mean_loss"] == pytest.approx(
        best_epoch["mean_loss"]
    )

    reloaded_scores = visit_training.score_visits(medium_tables, store).join(
        run.held_out, "visit_id", "left_semi"
    )
    report = evaluate(
        reloaded_scores, read_table(spark, medium_tables, "drug_interactions")
    ).first()
    assert [report[name] for name in REPORT_METRICS] == pytest.approx(
        [best_epoch[name] for name in REPORT_METRICS], abs=1e-4
    )


@pytest.mark.parametrize(
    ("query", "which_visits"),
    [
        (recommender.visit_model_train, "split = 'held_out'"),
        (recommender.visit_network_scoring, "true"),
    ],
)
def test_every_visit_gets_a_consistent_recommendation(
    spark, folder, query, which_visits
):
    visits_sql = f"{WITH_VISITS} FROM patient_visits JOIN patients USING (patient_id) WHERE {which_visits}"
    n_drugs = len(run_sql("FROM code_vocab WHERE kind = 'Med'", folder))
    actual = keyed(query(spark, folder), "visit_id", "patient_id")
    assert (
        actual.keys()
        == keyed(run_sql(visits_sql, folder), "visit_id", "patient_id").keys()
    )
    for row in actual.values():
        assert len(row["probabilities"]) == n_drugs and all(
            0 <= p <= 1 for p in row["probabilities"]
        )
        assert row["recommended"] == [
            drug for drug, p in enumerate(row["probabilities"]) if p >= 0.5
        ]


def test_bootstrap_is_centered_on_test_set_metrics(spark, small_tables, store):
    run = visit_training.train_recommender(
        small_tables, store, test_share=Fraction(1, 2)
    )
    held_out = run_sql(
        f"{WITH_VISITS} FROM patients WHERE split = 'held_out'", small_tables
    )
    patient_ids = sorted(held_out["patient_id"].to_pylist())
    test_ids = patient_ids[: len(patient_ids) // 2]
    validation_ids = patient_ids[len(patient_ids) // 2 :]
    assert {row.patient_id for row in run.held_out.collect()} == set(validation_ids)

    scored = run.model.score(run.inputs.where(F.col("patient_id").isin(test_ids)))
    report = evaluate(
        scored, read_table(spark, small_tables, "drug_interactions")
    ).first()
    for metric, row in keyed(
        recommender.visit_model_bootstrap(spark, small_tables), "metric"
    ).items():
        assert row["full_value"] == pytest.approx(
            report["avg_med" if metric == "med" else metric]
        )
        assert abs(row["round_mean"] - row["full_value"]) <= 2 * row["round_std"]


@pytest.mark.parametrize("scale", [1, 0])
def test_model_metrics_match_report_for_packed_and_unpacked_visits(
    tables, model, scale
):
    # With zero weights, the logits are just the effect review adjustments, so most of them tie.
    model = Recommender(
        {name: scale * value for name, value in model.weights.items()}, model.fixed
    )
    inputs = inputs_of(tables)
    interactions = tables["drug_interactions"]
    packed = visit_inputs.pack_visits(inputs, model.fixed)
    assert packed.count() < inputs.count() / 4
    expected = rows_of(summarize_patients(model.score(inputs), interactions))
    for visits in (inputs, packed):
        assert_same_rows(
            rows_of(
                summarize_patients(model.measure(visits, interactions), interactions)
            ),
            expected,
        )


def test_sums_over_rare_and_common_codes_match_dense_matrix_products():
    rng = np.random.default_rng(0)
    vocab_sizes = dict.fromkeys(VOCAB_SIZES, 500)
    multi_hot = rng.random((200, 500)) < 0.6 / np.arange(1, 501)
    row_indices, code_indices = np.nonzero(multi_hot)
    visits = {
        "Diag": (row_indices, code_indices * visit_network.N_ROLES),
        "history": np.zeros((200, 3)),
    }
    codes = visit_network.CodeBatch(
        "Diag", visit_inputs.build_placeholder_features(vocab_sizes), visits
    )
    code_weights = rng.normal(size=(500, 3))
    derivatives = rng.normal(size=(2, 200, 3))
    totals = np.ones((2, 500, 3))
    codes.add_by_code(totals, derivatives)
    assert totals == pytest.approx(1 + multi_hot.T @ derivatives)
    assert codes.by_visit.reduce(code_weights) == pytest.approx(
        multi_hot @ code_weights
    )


def test_recommendations_are_consistent_with_scores(tables, model):
    inputs = inputs_of(tables)
    expected = recommendations(model.score(inputs, ["n_earlier"])).drop(
        "scores", "med_codes"
    )
    assert_same_rows(rows_of(model.recommend(inputs, ["n_earlier"])), rows_of(expected))


def test_stored_history_size_does_not_grow_with_unused_drugs(tables):
    visits = tables["patient_visits"]
    small_vocab_inputs, large_vocab_inputs = (
        visit_inputs.build_visit_inputs(visits, VOCAB_SIZES | {"Med": n_drugs})
        .orderBy("visit_id")
        .toArrow()
        for n_drugs in (1000, 3000)
    )
    assert (
        large_vocab_inputs["history"].nbytes
        < 1.1 * small_vocab_inputs["history"].nbytes
    )
    (batch,) = large_vocab_inputs.combine_chunks().to_batches()
    history = visit_inputs.unpack_visits(batch)["history"]
    assert history.shape == (len(batch), 3000) and history.any()
    assert (visit_inputs.unpack_visits(batch[5:40])["history"] == history[5:40]).all()


def test_graph_scoring_plan_has_no_per_drug_lambdas(spark, awkward, capsys):
    recommender.visit_network_scoring(spark, awkward).explain()
    assert "lambdafunction" not in capsys.readouterr().out


def test_held_out_recommendation_plan_has_no_per_drug_lambdas(spark, awkward, capsys):
    recommender.visit_model_train(spark, awkward).explain()
    assert "lambdafunction" not in capsys.readouterr().out
