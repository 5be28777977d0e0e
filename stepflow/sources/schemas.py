"""Declared schemas of the input tables."""

_CODE_LISTS_DDL = "diag_codes ARRAY<INT>, proc_codes ARRAY<INT>, med_codes ARRAY<INT>"

SCHEMAS = {
    # One row per hospital stay, with its full drug history and clinical features.
    "treatment_records": """
        record_id BIGINT, padmno STRING, drug_sequence STRING, drug_time STRING, drug_path STRING,
        out_diagnosis_code STRING, severity DOUBLE, first_episode DOUBLE,
        psychiatric_comorbidity DOUBLE, endocrine_comorbidity DOUBLE, nervous_comorbidity DOUBLE,
        digestive_comorbidity DOUBLE, circulatory_comorbidity DOUBLE,
        respiratory_comorbidity DOUBLE, cancer_comorbidity DOUBLE,
        surgery_no DOUBLE, operation_no DOUBLE, history_surgery DOUBLE,
        age DOUBLE, bmi DOUBLE, stay_cost DOUBLE, gene_score DOUBLE,
        sex STRING, home_district STRING, discharged_at TIMESTAMP_NTZ""",
    # Model predictions for one step of a record.
    "step_scores": """
        record_id BIGINT, step INT, time_pred DOUBLE,
        drug_logits ARRAY<STRUCT<drug STRING, logit DOUBLE>>""",
    "patient_visits": f"""
        visit_id BIGINT, patient_id BIGINT, admitted_at TIMESTAMP_NTZ, {_CODE_LISTS_DDL}""",
    # New and corrected visits for one patient, as sent by a ward.
    "record_deliveries": f"""
        delivery_id BIGINT, patient_id BIGINT, sent_at TIMESTAMP_NTZ,
        visits ARRAY<STRUCT<visit_id BIGINT, admitted_at TIMESTAMP_NTZ, {_CODE_LISTS_DDL}>>""",
    # A model's logit for one drug at one visit.
    "visit_scores": "visit_id BIGINT, patient_id BIGINT, med_code INT, logit DOUBLE",
    # A candidate causal edge between two codes in a visit.
    "visit_edges": "visit_id BIGINT, src_kind STRING, src_code INT, dst_kind STRING, dst_code INT",
    # One candidate token from a decoder that predicts a visit's drugs one slot at a time.
    "decoder_scores": "visit_id BIGINT, slot INT, token_code INT, score DOUBLE",
    # One row per epoch of a training run.
    "training_log": """
        run_id BIGINT, epoch_no INT, ja DOUBLE, ddi_rate DOUBLE, avg_p DOUBLE, avg_r DOUBLE,
        avg_f1 DOUBLE, prauc DOUBLE, avg_med DOUBLE, train_ja DOUBLE,
        batches ARRAY<STRUCT<n_rows INT, loss DOUBLE, ddi_loss DOUBLE>>""",
    # Codes are zero-based and contiguous within each kind.
    "code_vocab": "kind STRING, code INT, word STRING, embedding ARRAY<DOUBLE>",
    "drug_interactions": "med_a INT, med_b INT",
    "drug_molecules": "med_code INT, list_no INT, smiles STRING, is_valid BOOLEAN",
    "molecule_relevance": "kind STRING, code INT, mole_code INT, weight DOUBLE",
}
