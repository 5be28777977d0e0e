"""Column names and constants shared by the hospital tables and the jobs."""

# Identifier and label columns of a treatment record.
# Every other column is a clinical feature.
RECORD_COLUMNS = (
    "record_id",
    "padmno",
    "drug_sequence",
    "drug_time",
    "drug_path",
    "discharged_at",
)

# Features used for per-drug relevance and effect estimation.
DIAGNOSTIC_FEATURES = (
    "out_diagnosis_code",
    "severity",
    "first_episode",
    "psychiatric_comorbidity",
    "endocrine_comorbidity",
    "nervous_comorbidity",
    "digestive_comorbidity",
    "circulatory_comorbidity",
    "respiratory_comorbidity",
    "cancer_comorbidity",
)
PROCEDURE_FEATURES = ("surgery_no", "operation_no", "history_surgery")
NAMED_FEATURES = DIAGNOSTIC_FEATURES + PROCEDURE_FEATURES

STEP_KEY = ["record_id", "step"]
TIME_CONTEXT = ("step", "prev_step_time", "cumulative_time_before_step")

# Maps each visit code kind to its array column. The order of the kinds is fixed.
CODE_LISTS = {"Diag": "diag_codes", "Proc": "proc_codes", "Med": "med_codes"}
KINDS = tuple(CODE_LISTS)
# Code kinds that can be an indication for a drug.
SOURCE_KINDS = ("Diag", "Proc")

VISIT_ORDER = ["patient_id", "admitted_at", "visit_id"]
