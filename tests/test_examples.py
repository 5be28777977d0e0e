"""Small test cases with hand-computed expected results."""

import pytest

from stepflow.operators import molecules, predictions, steps, visit_metrics
from stepflow.operators.cooccurrence import compute_risk_differences
from stepflow.operators.features import FeatureCleaner, Scaler
from stepflow.operators.interactions import (
    compute_interaction_penalty,
    compute_pooled_interaction_rate,
)
from stepflow.sources.schemas import SCHEMAS
from stepflow.sources.tables import literal_table
from tests.support import keyed

RECORD_SCHEMA = "record_id BIGINT, padmno STRING, drug_sequence STRING, drug_time STRING, drug_path STRING"


def make_records_df(spark, *histories: tuple):
    rows = [
        (record_id, "7", *history, None) for record_id, history in enumerate(histories)
    ]
    return literal_table(spark, rows, RECORD_SCHEMA)


def scored(spark, logits: list[float], prescribed: list[int] | None):
    scores = [(1, 1, drug, logit) for drug, logit in enumerate(logits)]
    return predictions.join_scores_to_visits(
        literal_table(spark, scores, SCHEMAS["visit_scores"]),
        literal_table(
            spark, [(1, 1, None, None, None, prescribed)], SCHEMAS["patient_visits"]
        ),
    )


def test_parsing_strips_tokens_and_truncates_times_toward_zero(spark):
    history = ("A*　B *A- -*--C d", "3.9+-2.7+.5+7.+1E1+ +1e+3+7d+1e9")
    parsed = steps.parse_sequences(make_records_df(spark, history)).first()
    assert parsed.drugs == [["A", "B", "A"], [], ["C d"]]
    assert parsed.times == [3, -2, 0, 7, 10, None, 3, None, None]


def test_quarantine_reports_first_matching_reason(spark):
    records_df = make_records_df(
        spark, ("A", "1"), (None, "x"), ("NA", "1+2"), ("A-Rare", "1")
    )
    assert sorted(
        steps.quarantine(records_df).select("row_index", "reason").collect()
    ) == [
        (1, "bad time token"),
        (2, "empty sequence/time"),
        (3, "length mismatch: seq=2, time=1"),
    ]
    assert steps.collect_drug_names(records_df) == ["A", "Rare"]


def test_step_history_resets_for_each_record_of_a_patient(spark):
    steps_df = steps.unfold_steps(
        make_records_df(spark, ("A*B-C-A", "2+3+4"), ("C", "9"))
    )
    columns = [
        "prev_combo_raw",
        "prev_drug_list",
        "prev_step_time",
        "cumulative_time_before_step",
    ]
    assert steps_df.orderBy("record_id", "step").select(*columns).collect() == [
        ("START", "", 0, 0),
        ("A*B", "A|B", 2, 2),
        ("C", "C", 3, 5),
        ("START", "", 0, 0),
    ]


def test_feature_names_do_not_collide_with_parsed_columns(spark):
    records_df = make_records_df(spark, ("A", "1")).selectExpr(
        "*", "'fall' AS reason", "4 AS times"
    )
    steps_df = steps.unfold_steps(records_df, carry=["reason", "times"])
    assert steps_df.select("reason", "times").collect() == [("fall", 4)]
    assert steps.get_accepted_records(records_df).collect() == records_df.collect()


def test_imputes_interpolated_median_and_scales_by_population_stddev(spark):
    rows = [
        (None, 1.0, "b"),
        (None, 2.0, "NA"),
        (None, 3.0, "B"),
        (None, 10.0, "b"),
        (None, None, ""),
    ]
    records_df = literal_table(spark, rows, "padmno STRING, age DOUBLE, ward STRING")
    clean_df = FeatureCleaner.fit(records_df).clean(records_df)
    assert sorted(clean_df.drop("padmno").collect()) == [
        (1, 2),
        (2, 1),
        (2.5, 1),
        (3, 0),
        (10, 2),
    ]
    scaler = Scaler.fit(literal_table(spark, [[1], [2], [4]], "days INT"), ["days"])
    assert scaler.scales["days"] == pytest.approx(1.2472191)


def test_risk_difference_is_rate_with_code_minus_rate_without(spark):
    code_lists = [
        ([0, 1], [0]),
        ([0, 0, 1], [0, 0]),
        ([0, 1], []),
        ([1], [0]),
        ([1], None),
    ]
    rows = [
        (i, i, None, codes, None, drugs) for i, (codes, drugs) in enumerate(code_lists)
    ]
    visits_df = literal_table(spark, rows, SCHEMAS["patient_visits"])
    effects = keyed(
        compute_risk_differences(visits_df, {"Diag": 3, "Proc": 0, "Med": 1}), "code"
    )
    assert [effects[code]["effect"] for code in range(3)] == pytest.approx(
        [2 / 3 - 1 / 2, 0, 0]
    )


def test_metrics_with_no_positive_labels_or_predictions(spark):
    row = visit_metrics.with_visit_metrics(scored(spark, [-1.0, -2.0], None)).first()
    assert (row.jaccard, row.f1, row.average_precision, row.macro_f1) == (0, 0, 0, 1)


def test_ranking_metrics_handle_tied_scores(spark):
    visit_df = scored(spark, [2.0, 0.0, 0.0, -1.0], prescribed=[0, 1])
    assert visit_metrics.with_visit_metrics(
        visit_df
    ).first().average_precision == pytest.approx((1 + 2 / 3) / 2)
    assert visit_metrics.roc_auc_per_patient(visit_df).first().roc_auc == 3.5 / 4
    assert visit_metrics.precision_at_k_per_patient(visit_df, [2, 5]).first()[2:] == (
        1 / 2,
        2 / 4,
    )


def test_interaction_rate_deduplicates_pairs_but_penalty_does_not(spark):
    pairs_df = literal_table(
        spark, [(0, 1), (1, 0), (2, 2)], SCHEMAS["drug_interactions"]
    )
    drugs_df = literal_table(spark, [([0, 1, 2],), ([2],), ([],)], "drugs ARRAY<INT>")
    assert compute_pooled_interaction_rate(drugs_df, "drugs", pairs_df).first() == (
        3,
        4 / 3,
        3,
        1,
        1 / 3,
    )
    scores_df = scored(spark, [0.0, 0.0, 0.0], None).select("visit_id", "scores")
    assert compute_interaction_penalty(
        scores_df, pairs_df
    ).first().penalty == pytest.approx(0.0005 * 3 / 4)


def test_edge_level_upper_bound_is_inclusive(spark):
    df = literal_table(spark, [[1 / 6], [2 / 6], [0.3334], [1.0]], "weight DOUBLE")
    assert [level for (level,) in df.select(molecules.edge_level()).collect()] == [
        None,
        1,
        2,
        5,
    ]


def test_greedy_decoding_selects_new_drug_after_thousands_of_duplicates(spark):
    duplicates_df = spark.range(5000).selectExpr(
        "1L", "int(id)", "int(7 + id % 2)", "1d"
    )
    final_rows = [
        (1, 6000, 7, 9.0),
        (1, 6000, 3, 2.0),
        (1, 6001, 131, 0.0),
        (1, 6002, 4, 9.0),
    ]
    candidates_df = literal_table(spark, final_rows, SCHEMAS["decoder_scores"]).union(
        duplicates_df
    )
    assert predictions.decode_greedily(candidates_df).first() == (
        1,
        [7, 8, 3],
        [3, 8, 7],
        True,
    )
