"""Export preprocessed tables as CSV for external tools, with one named column per drug."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.domain import STEP_KEY
from stepflow.functions.columns import quoted, string_array_literal
from stepflow.operators.alignment import join_aligned
from stepflow.operators.steps import with_drug_flags
from stepflow.plans.preprocess import FLAG_PREFIXES, PREPROCESSED
from stepflow.session import run_concurrently
from stepflow.sizing import collect_model_part, task_count
from stepflow.sources.csv_folder import read_csv_table, replace_outputs
from stepflow.sources.store import Store, Version

# Stored table name -> export name expected by external tools.
CSV_TABLES = {
    "steps": "processed_step_multilabel_data",
    "x": "X_multilabel",
    "y": "Y_multilabel_drugs",
    "time": "y_step_time",
    "time_scaled": "y_step_time_scaled",
    "groups": "groups_patient_id",
    "rejected": "bad_rows",
}
PATIENT_HEADER = "PADMNO"


def export_preprocessed(store: Store, folder: str) -> None:
    """Write ``CSV_TABLES`` and three JSON documents to ``folder``, overwriting previous exports.

    Flag vectors are expanded to the 0/1 columns ``target_<drug>`` and ``prev_<drug>``, appended in
    vocabulary order. The documents are ``drug_vocabulary``, ``category_mappings`` and
    ``column_roles``, which refers to columns by their CSV headers.
    """
    preprocessed = store.open(PREPROCESSED)
    drugs = preprocessed.document("drug_vocabulary")
    tables = {name: preprocessed.table(name) for name in CSV_TABLES}
    tables["steps"] = with_drug_flags(tables["steps"], len(drugs))
    roles = preprocessed.document("column_roles") | {
        "id": PATIENT_HEADER,
        "previous_drugs": _flag_headers("prev_flags", drugs),
        "targets": _flag_headers("target_flags", drugs),
    }
    documents = {
        "drug_vocabulary": drugs,
        "category_mappings": _codes_by_feature(
            preprocessed, roles["encoded_categories"]
        ),
        "column_roles": roles,
    }
    flat_tables = {
        CSV_TABLES[name]: _flatten_for_csv(df, drugs) for name, df in tables.items()
    }
    replace_outputs(store.spark, folder, flat_tables, documents)


def read_exported_steps(spark: SparkSession, folder: str) -> DataFrame:
    """Join the exported CSV tables into one row per step; fail on missing or duplicate steps.

    ``target_columns`` and ``prev_columns`` are the headers of the flags that are set in Y and X.
    """
    table_names = [name for name in CSV_TABLES if name != "rejected"]
    readers = [
        lambda name=name: read_csv_table(spark, folder, CSV_TABLES[name])
        for name in table_names
    ]
    tables = dict(zip(table_names, run_concurrently(spark, *readers)))
    n_drugs = len(tables["y"][0]) - len(STEP_KEY)

    def get_column(table: str, header: str) -> Column:
        return F.col(f"_c{tables[table][0].index(header)}")

    def get_active_flag_headers(table: str) -> Column:
        headers, df = tables[table]
        flag_offset = len(headers) - n_drugs
        flags = F.expr(
            f"cast(array({', '.join(df.columns[flag_offset:])}) AS array<int>)"
        )
        active_headers = F.zip_with(
            flags,
            string_array_literal(headers[flag_offset:]),
            lambda flag, name: F.when(flag == 1, name),
        )
        return F.array_compact(active_headers)

    value_cols = {
        "groups": get_column("groups", PATIENT_HEADER).alias("padmno"),
        "steps": get_column("steps", "drug_path_value").alias("drug_path_value"),
        "time": get_column("time", "step_time").cast("long").alias("step_time"),
        "time_scaled": get_column("time_scaled", "step_time_scaled")
        .cast("double")
        .alias("scaled"),
        "y": get_active_flag_headers("y").alias("target_columns"),
        "x": get_active_flag_headers("x").alias("prev_columns"),
    }
    keyed_tables = {
        table: tables[table][1].select(
            get_column(table, "record_id").cast("long").alias("record_id"),
            get_column(table, "step").cast("int").alias("step"),
            value_col,
        )
        for table, value_col in value_cols.items()
    }
    n_tasks = task_count(spark, len(keyed_tables) * keyed_tables["time"].count())
    steps = join_aligned(keyed_tables, STEP_KEY, n_tasks).withColumnRenamed(
        "scaled", "step_time_scaled"
    )
    return steps.withColumn("n_target_columns", F.lit(n_drugs))


def _flag_headers(flags_col: str, drugs: Sequence[str]) -> list[str]:
    return [f"{FLAG_PREFIXES[flags_col]}_{drug}" for drug in drugs]


def _flatten_for_csv(df: DataFrame, drugs: Sequence[str]) -> DataFrame:
    scalar_cols = df.drop("drug_nos", "prev_drug_nos", *FLAG_PREFIXES).columns
    headers = [PATIENT_HEADER if name == "padmno" else name for name in scalar_cols]
    select_exprs = list(map(quoted, scalar_cols))
    for flags_col in FLAG_PREFIXES:
        if flags_col in df.columns:
            headers += _flag_headers(flags_col, drugs)
            select_exprs += [f"{flags_col}[{drug_no}]" for drug_no in range(len(drugs))]
    return df.selectExpr(*select_exprs).toDF(*headers)


def _codes_by_feature(
    preprocessed: Version, features: Sequence[str]
) -> dict[str, dict[str, int]]:
    codes = {feature: {} for feature in features}
    mappings = collect_model_part(
        preprocessed.table("category_mappings"), "the category mappings"
    )
    for feature, category, code in sorted(mappings):
        codes[feature][category] = code
    return codes
