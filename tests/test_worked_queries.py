"""Query tests on a small synthetic hospital dataset with hand-computed expected values."""

from datetime import datetime
from math import log, sqrt

import pytest

from stepflow.queries.catalog import all_queries
from tests.awkward_tables import write_tables
from tests.support import assert_same_rows, rows_of


def table(columns: str, *rows: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def january_date(day: int) -> datetime:
    return datetime(2024, 1, day)


def version(visit_id: int, med_codes: list) -> dict:
    return {
        "visit_id": visit_id,
        "admitted_at": january_date(1),
        "med_codes": med_codes,
    }


TABLES = {
    # Four steps of 1, 3, 1 and 3 days, so the mean is 2 and the scale is 1. Record 3 is rejected.
    "treatment_records": table(
        "record_id drug_sequence drug_time drug_path severity surgery_no",
        (1, "A*A-B", "1+3", "p", 2.0, 0.0),
        (2, "B-*", "1+3", "NA", 0.0, 1.0),
        (3, "C", "", None, 1.0, 0.0),
    ),
    "step_scores": table(
        "record_id step time_pred drug_logits",
        *[(1, 0, -1.0, [("A", log(3)), ("B", 0.0)])] * 2,
        (2, 0, 1.0, [("B", -log(3)), ("Z", 0.0)]),
        (9, 0, 5.0, [("A", 5.0)]),
    ),
    # Patients 1 and 2 form the training split. The effects on the three drugs are 1, 0.5 and -0.5
    # for diagnosis 0, negated for diagnosis 1, and -0.5, 0.5 and -0.5 for the procedure.
    "patient_visits": table(
        "visit_id patient_id admitted_at diag_codes proc_codes med_codes",
        (1, 1, january_date(1), [0, 0], [], [0, 1]),
        (2, 1, january_date(2), [1], [0], [1]),
        (3, 2, january_date(1), [1], None, [2]),
        (4, 3, january_date(1), [0], [], [0]),
    ),
    "visit_scores": table(
        "visit_id med_code logit",
        *[(1, 0, 1.0), (1, 0, 1.0), (1, 1, -1.0), (1, 2, 2.0)],
        *[(2, 0, -1.0), (2, 1, 0.0), (2, 2, None)],
        *[(4, 0, -0.005), (4, 1, 0.005)],
    ),
    "decoder_scores": table(
        "visit_id slot token_code score",
        *[
            (1, 0, 2, 0.4),
            (1, 1, 2, 0.9),
            (1, 1, 0, 0.8),
            (1, 2, 131, 0.1),
            (1, 3, 1, 0.9),
        ],
    ),
    "visit_edges": table(
        "visit_id src_kind src_code dst_kind dst_code",
        *[(1, "Diag", 0, "Med", 0)] * 2,
        (1, "Med", 0, "Diag", 0),
        (1, "Med", 1, "Med", 1),
        (1, "Diag", 1, "Med", 0),
    ),
    "record_deliveries": table(
        "delivery_id patient_id sent_at visits",
        (
            1,
            1,
            january_date(9),
            [version(1, [2]), None, version(1, [0]), version(9, [0])],
        ),
        (2, 1, january_date(8), [version(1, [1])]),
        *[(3, 1, january_date(9), [version(2, [7]), version(9, [1, None])])] * 2,
    ),
    "training_log": table(
        "run_id epoch_no ja train_ja batches",
        (1, 0, 0.9, 0.1, None),
        (1, 2, 0.5, 0.7, None),
        (1, 1, 0.5, None, None),
        (1, 5, 0.2, 0.7, None),
        (2, 1, 0.0, None, [(1, 4.0, 1.0), (3, 0.0, None), (None, 9.0, 2.0)]),
    ),
    "code_vocab": [
        {
            "kind": kind,
            "code": code,
            "word": f"{kind}{code}",
            "embedding": [scale * (code + 1)] * 16,
        }
        for kind, size, scale in [
            ("Diag", 2, 1),
            ("Proc", 1, 1),
            ("Med", 3, 1),
            ("Mole", 2, 3),
        ]
        for code in range(size)
    ],
    "drug_interactions": table("med_a med_b", (2, 0)),
    "drug_molecules": table(
        "med_code list_no smiles is_valid",
        *[(1, 0, "C", True), (0, 2, "O", True), (0, 0, "C", True), (0, 1, "N", None)],
    ),
    "molecule_relevance": table(
        "kind code mole_code weight",
        *[("Med", 0, 0, 0.25), ("Med", 0, 1, 0.25 + log(2)), ("Med", 1, 0, 0.0)],
        *[("Diag", 0, 0, 1.0), ("Diag", 0, 1, 2 / 6)],
    ),
}

# Expected rows, keyed by query name with an optional ": <filter condition>" suffix.
EXPECTED = {
    "step_alignment_check": table(
        "artifact n_rows n_keys n_absent n_extra aligned",
        *[(name, 4, 4, 0, 0, True) for name in ("x", "y", "time")],
        ("scores", 4, 3, 2, 1, False),
    ),
    "step_drug_targets": table(
        "record_id step drug_no", (1, 0, 0), (1, 1, 1), (2, 0, 1)
    ),
    "step_multihot": table(
        "record_id step target_flags prev_flags",
        (1, 0, [1, 0, 0], [0, 0, 0]),
        (1, 1, [0, 1, 0], [1, 0, 0]),
        (2, 0, [0, 1, 0], [0, 0, 0]),
        (2, 1, [0, 0, 0], [0, 1, 0]),
    ),
    "step_model_inputs: step = 1": table(
        "record_id prev_step_time cumulative_time_before_step severity bmi prev_flags",
        (1, 1, 1, 2.0, 0.0, [1, 0, 0]),
        (2, 1, 1, 0.0, 0.0, [0, 1, 0]),
    ),
    "step_relevance_build: relevance != 0": table(
        "feature drug n_steps relevance",
        *[
            ("severity", "A", 2, 0.5),
            ("severity", "B", 2, 0.5),
            ("surgery_no", "B", 2, 0.5),
        ],
    ),
    "step_relevance_bias": table(
        "record_id drug diag_score proc_score adjusted_logit",
        (1, "A", 1.0, 0.0, log(3) + 0.1),
        (1, "B", 1.0, 0.0, 0.1),
        (2, "B", 0.0, 0.5, 0.05 - log(3)),
        (2, "Z", 0.0, 0.0, 0.0),
    ),
    "step_joint_loss": table(
        "n_logits n_times drug_loss time_loss joint_loss",
        (4, 2, log(4 / 3 * 2 * 4 * 2) / 4, 2.0, log(64 / 3) / 4 + 1),
    ),
    "step_time_errors": table(
        "n_steps time_mean mae mse rmse", (2, 2.0, 1.0, 2.0, sqrt(2))
    ),
    "step_drug_metrics": table(
        "drug tp fp fn f1 average_precision",
        *[("A", 1, 0, 0, 1.0, 1.0), ("B", 0, 1, 1, 0.0, 0.5), ("Z", 0, 1, 0, 0.0, 0.0)],
    ),
    "visit_records_flatten: visit_id = 9": table(
        "delivery_id entry_no diag_codes med_codes", (1, 3, [], [0]), (3, 1, [], [1])
    ),
    "visit_deliveries_merge: patient_id = 1": table(
        "visit_id med_codes origin delivery_id",
        *[
            (1, [0], "updated", 1),
            (2, [1], "kept", None),
            (9, [1, None], "inserted", 3),
        ],
    ),
    "visit_code_rows: visit_id = 1": table(
        "word n_listed", ("Diag0", 2), ("Med0", 1), ("Med1", 1)
    ),
    "patient_head_split": table(
        "patient_no n_visits split",
        (0, 2, "train"),
        (1, 1, "train"),
        (2, 1, "held_out"),
    ),
    "visit_relevance_build: kind = 'Diag' AND code = 0": table(
        "med_code n_code n_joint relevance",
        (0, 3, 3, 1.0),
        (1, 3, 2, 2 / 3),
        (2, 3, 0, 0.0),
    ),
    "relevance_wide_export": table(
        "row_label cells",
        *[
            ("Diag_0", [1.0, 2 / 3, 0.0]),
            ("Diag_1", [0.0, 0.5, 0.5]),
            ("Proc_0", [0.0, 1.0, 0.0]),
        ],
    ),
    "visit_effect_lookup: visit_id IN (2, 4)": table(
        "visit_id kind effect", (2, "Diag", -0.5), (2, "Proc", 0.5), (4, "Diag", 1.0)
    ),
    "effect_thresholds": table(
        "kind low_limit high_limit", ("Diag", 0.75, 0.925), ("Proc", 0.3, 0.44)
    ),
    "visit_effect_review: visit_id < 4": table(
        "visit_id med_code max_diag max_proc reviewed_logit",
        *[(1, 0, 1.0, 0.0, 1.01), (1, 1, 0.5, 0.0, -1.01), (1, 2, 0.0, 0.0, 1.99)],
        *[(2, 0, 0.0, 0.0, -1.01), (2, 1, 0.0, 0.5, 0.01)],
    ),
    "code_pair_dependency": table(
        "kind_a code_a kind_b code_b r gain", ("Diag", 0, "Med", 0, 1.0, None)
    ),
    "visit_edge_filter": table("src_kind dst_code", ("Diag", 0), ("Med", 1)),
    "drug_molecule_cliques": table("med_code src_mole dst_mole", (0, 0, 1), (0, 1, 0)),
    "drug_molecule_projection": table(
        "column_no med_code smiles weight",
        (0, 0, "C", 0.5),
        (1, 0, "O", 0.5),
        (2, 1, "C", 1.0),
    ),
    "drug_molecule_softmax": table(
        "med_code mole_code share", (0, 0, 1 / 3), (0, 1, 2 / 3)
    ),
    "drug_embedding_pool: dim = 7": table(
        "med_code plain_sum weighted_sum", (0, 9.0, 5.0), (1, 0.0, 0.0), (2, 0.0, 0.0)
    ),
    "visit_input_vectors: dim = 7 AND visit_id < 3": table(
        "visit_id diag_sum proc_sum prev_med_sum",
        (1, 2.0, 0.0, 0.0),
        (2, 2.0, 1.0, 5.0),
    ),
    "visit_molecule_graphs: kind = 'Diag' AND visit_id < 3": table(
        "visit_id n_entities edge_src edge_dst edge_type",
        *[(1, 1, [2, 1], [0, 0], [1, 5]), (2, 1, [1, 2], [0, 0], [0, 0])],
    ),
    "predicted_sets": table("visit_id predicted", (1, [0, 2]), (2, [1]), (4, [1])),
    "decoded_list_metrics": table(
        "patient_id f1 jaccard p_at_1 p_at_3 p_at_5", (1, 0.5, 1 / 3, 1.0, 1 / 3, 0.2)
    ),
    # Jaccard is averaged per patient first (patient 1: 1/3 and 1; patient 3: 0), so 1/3, not 4/9.
    "evaluation_report": table(
        "n_patients n_visits ddi_rate ja prauc avg_f1 avg_med avg_fp avg_fn",
        (2, 3, 1.0, 1 / 3, 31 / 48, 0.375, 4 / 3, 0.75, 0.625),
    ),
    "reviewed_evaluation": table(
        "variant n_visits ja prauc", ("raw", 1, 0.0, 0.5), ("reviewed", 1, 1.0, 1.0)
    ),
    "epoch_mean_loss: run_id = 2": table(
        "n_rows mean_loss mean_ddi_loss", (4, 1.0, 1.5)
    ),
    "history_tail_mean": table("run_id epoch_no n_epochs ja", (1, 5, 3, 0.4)),
    "best_epoch": table("run_id epoch_no ja", (1, 1, 0.5), (2, 0, 0.0)),
    "overfit_report": table(
        "run_id eval_peak eval_epoch train_peak train_epoch",
        *[(1, 0.9, 0, 0.7, 2), (2, 0.0, 1, None, None)],
    ),
}


@pytest.fixture(scope="module")
def hospital(spark, tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("hospital"), TABLES)


@pytest.mark.parametrize("case", EXPECTED)
def test_query_returns_expected_rows(spark, hospital, case):
    query_name, _, condition = case.partition(": ")
    actual_df = all_queries()[query_name](spark, hospital).filter(condition or "true")
    assert_same_rows(rows_of(actual_df.select(*EXPECTED[case][0])), EXPECTED[case])
