"""Read and write the hospital's CSV export of treatment records."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from stepflow.domain import RECORD_COLUMNS
from stepflow.functions.columns import quoted
from stepflow.functions.missing import finite, null_if_missing
from stepflow.operators.ordering import add_row_index
from stepflow.operators.steps import PARSED_COLUMN, with_parsed
from stepflow.sizing import MAX_WHOLE_FILE_BYTES, limit
from stepflow.sources.csv_records import split_records
from stepflow.sources.schemas import SCHEMAS
from stepflow.sources.scratch import materialize
from stepflow.sources.store import CSV_OPTIONS

MULTI_LINE_CELLS = "spark.stepflow.multiLineCells"

# Schema for an export whose feature columns are unknown.
BASE_RECORD_SCHEMA = """record_id BIGINT, discharged_at TIMESTAMP_NTZ,
    padmno STRING, drug_sequence STRING, drug_time STRING, drug_path STRING"""

_CORRUPT_RECORD_COLUMN = "_malformed_line"
# Sort keys that order records across all files.
_POSITION_COLUMNS = ("_file", "_offset", "_line")
# Stricter than Spark's cast, which also accepts '10F', '7d', '0x1p3' and padded values.
_NUMBER_PATTERN = r"\A[+-]?(?:(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?|inf|Inf|Infinity)\z"

# Maps each required CSV header to its column name.
REQUIRED_HEADERS = {
    "PADMNO": "padmno",
    "drug.sequence": "drug_sequence",
    "drug.time": "drug_time",
    "drug.path": "drug_path",
}


def write_export(records_df: DataFrame, path: str) -> None:
    """Write records to a new folder in the format expected by ``read_export``."""
    headers = {column: header for header, column in REQUIRED_HEADERS.items()}
    records_df.withColumnsRenamed(headers).write.options(**CSV_OPTIONS).csv(path)


def read_export(
    spark: SparkSession,
    path: str,
    categorical_columns: Collection[str] = (),
    first_id: int = 0,
    declared: str = SCHEMAS["treatment_records"],
    with_sequences: bool = False,
) -> DataFrame:
    """Parse a CSV file, or a folder of files sharing a header, into a scratch table of records.

    Missing-value markers become null in every column. A feature is inferred as numeric if every
    value is missing, infinite or a decimal number (ASCII digits with an optional sign, decimal
    point and exponent). Otherwise it stays a string column, as do ``categorical_columns`` and the
    string features in the ``declared`` schema. If the export has no ``record_id``, sequential IDs
    are assigned from ``first_id``, with files ordered by name. ``with_sequences`` also stores the
    parsed sequences that ``ensure_parsed`` would add, in the same scratch table.

    No value is silently dropped: a row with the wrong number of fields, or an unparseable ID or
    timestamp, raises an error with the failure count and an example.

    Fields may contain line breaks, so Spark's reader can't split the files. If any file exceeds
    ``MAX_WHOLE_FILE_BYTES``, ``split_records`` splits them at the cost of a scratch copy. Set
    ``MULTI_LINE_CELLS`` to false to skip this for an export known to have no multiline fields.
    """
    is_multi_line = spark.conf.get(MULTI_LINE_CELLS, "true").lower() != "false"
    options = CSV_OPTIONS | {"multiLine": is_multi_line}
    headers = spark.read.options(**options).csv(path).columns
    missing_headers = [header for header in REQUIRED_HEADERS if header not in headers]
    if missing_headers:
        raise ValueError(
            f"the export at {path} lacks required columns: {', '.join(missing_headers)}"
        )

    declared_types = {
        field.name: field.dataType.simpleString()
        for field in StructType.fromDDL(declared)
    }
    columns = [
        REQUIRED_HEADERS.get(header)
        or (header.lower() if header.lower() in declared_types else header)
        for header in headers
    ]
    read_files = (
        _read_file_splits
        if is_multi_line and _has_large_file(spark, path)
        else _read_whole_files
    )
    raw_df = read_files(spark, path, headers, options).toDF(
        *columns, _CORRUPT_RECORD_COLUMN, *_POSITION_COLUMNS
    )
    normalized_df = raw_df.withColumns(
        {name: null_if_missing(name) for name in columns}
    )

    # Store both the raw string and the cast value until each column's type has been inferred.
    types = {
        name: declared_types.get(name, "double")
        for name in columns
        if name not in categorical_columns
    }
    cast_aliases = {
        name: f"_parsed_{i}" for i, name in enumerate(types) if types[name] != "string"
    }
    staged_df = normalized_df.withColumns(
        {
            alias: _try_cast_column(name, types[name])
            for name, alias in cast_aliases.items()
        }
    )
    staged_df = with_parsed(staged_df) if with_sequences else staged_df
    staged_df = (
        staged_df if "record_id" in columns else _assign_record_ids(staged_df, first_id)
    )
    staged_df = materialize(staged_df.drop(*_POSITION_COLUMNS))

    cast_failures = _summarize_cast_failures(staged_df, cast_aliases)
    errors = [
        f"{n} {'malformed lines' if name == _CORRUPT_RECORD_COLUMN else f'unreadable {name}'}, such as {example!r}"
        for name, (n, example) in cast_failures.items()
        if name in (_CORRUPT_RECORD_COLUMN, *RECORD_COLUMNS)
    ]
    if errors:
        raise ValueError(f"the export at {path} has {'; '.join(errors)}")

    def resolve_column(name: str) -> Column:
        if name not in cast_aliases or name in cast_failures:
            return F.col(quoted(name))
        return (finite if types[name] == "double" else F.col)(cast_aliases[name]).alias(
            name
        )

    output_columns = columns if "record_id" in columns else ["record_id", *columns]
    return staged_df.select(
        *map(
            resolve_column,
            [*output_columns, PARSED_COLUMN] if with_sequences else output_columns,
        )
    )


def _has_large_file(spark: SparkSession, path: str) -> bool:
    files_df = spark.read.format("binaryFile").load(path)
    return (
        files_df.filter(F.col("length") > limit(spark, MAX_WHOLE_FILE_BYTES)).count()
        > 0
    )


def _read_whole_files(
    spark: SparkSession, path: str, headers: list[str], options: dict
) -> DataFrame:
    """Read all fields as strings, followed by the corrupt-record and position columns."""
    string_schema = StructType(
        [StructField(name, StringType()) for name in (*headers, _CORRUPT_RECORD_COLUMN)]
    )
    reader = spark.read.options(**options, enforceSchema=False).schema(string_schema)
    position = (
        F.input_file_name(),
        F.input_file_block_start(),
        F.monotonically_increasing_id(),
    )
    return reader.csv(path, columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN).select(
        "*", *position
    )


def _read_file_splits(
    spark: SparkSession, path: str, headers: list[str], options: dict
) -> DataFrame:
    """Read the same columns as ``_read_whole_files``, using multiple tasks per file."""
    fields = [f"cell_{i}" for i in range(len(headers))]
    string_schema = ", ".join(
        f"{name} STRING" for name in (*fields, _CORRUPT_RECORD_COLUMN)
    )
    parsed_record = F.from_csv(
        "text",
        string_schema,
        options | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    expected_header = F.struct(
        *(F.lit(header).alias(name) for name, header in zip(fields, headers))
    )
    header_matches = F.lower(F.to_json(parsed_record)) == F.lower(
        F.to_json(expected_header)
    )
    header_error = F.raise_error(
        F.concat(F.lit("a file of the export has another header: "), "file")
    )
    is_data_row = (
        F.when(F.col("record_no") > 0, True)
        .when(header_matches, False)
        .otherwise(header_error)
    )
    records_df = split_records(spark, path).filter(is_data_row)
    return records_df.select(
        F.inline(F.array(parsed_record)), "file", F.lit(0), "record_no"
    )


def _try_cast_column(name: str, data_type: str) -> Column:
    """Cast a column to ``data_type``, returning null for invalid values."""
    column = F.col(quoted(name))
    cast_input = (
        F.when(column.rlike(_NUMBER_PATTERN), column)
        if data_type == "double"
        else column
    )
    return cast_input.try_cast(data_type)


def _summarize_cast_failures(
    df: DataFrame, cast_aliases: dict[str, str]
) -> dict[str, Row]:
    """Return the failure count and a truncated example for each column with invalid values."""
    invalid_values = {
        name: F.when(F.isnull(alias), F.col(quoted(name)))
        for name, alias in cast_aliases.items()
    }
    invalid_values[_CORRUPT_RECORD_COLUMN] = F.col(_CORRUPT_RECORD_COLUMN)
    agg_exprs = [
        F.struct(F.count(value), F.min(value.substr(1, 200)))
        for value in invalid_values.values()
    ]
    return {
        name: summary
        for name, summary in zip(invalid_values, df.agg(*agg_exprs).first())
        if summary[0]
    }


def _assign_record_ids(records_df: DataFrame, first_id: int) -> DataFrame:
    indexed_df = add_row_index(
        materialize(records_df), list(_POSITION_COLUMNS), "record_id"
    )
    return indexed_df.withColumn("record_id", F.col("record_id") + first_id)
