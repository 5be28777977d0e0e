"""CSV tables and JSON documents at fixed paths, for tools that can't read a store's manifests.

Each table consists of part files such as ``<folder>/<table>/part-00000.csv``, each with a byte
order mark and a header. Tables are first written to a staging folder, so a failure during staging
leaves the previous output intact. Each staged file then replaces the corresponding part file.
Output paths are never deleted: stale parts from a larger previous run are truncated to the header.

Fields may contain line breaks, so part files are not splittable and each is read by a single task.
``MAX_FILE_CELLS`` limits their size.
"""

import csv
import io
import re
from collections.abc import Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from stepflow.session import run_concurrently
from stepflow.sizing import MAX_FILE_CELLS, limit
from stepflow.sources import files
from stepflow.sources.store import CSV_OPTIONS

STATE_FILE = "_state.json"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_PART_FILE_PATTERN = re.compile(r"part-\d+\.csv")
_MAX_COLUMNS = 1 << 18


def replace_outputs(
    spark: SparkSession,
    folder: str,
    tables: Mapping[str, DataFrame],
    documents: Mapping[str, Any],
) -> None:
    """Write tables and ``<name>.json`` documents, overwriting those from a previous run.

    ``STATE_FILE`` marks the output as incomplete while files are being replaced. Raises before
    making any changes if a table's folder contains a file that isn't named like a part file.
    """
    existing_files = {
        name: files.list_visible_names(spark, f"{folder}/{name}") for name in tables
    }
    for name, parts in existing_files.items():
        if unexpected_files := [
            part for part in parts if not _PART_FILE_PATTERN.fullmatch(part)
        ]:
            raise FileExistsError(
                f"{folder}/{name} holds files of other origin: {unexpected_files[:3]}"
            )

    with files.temporary_folder(spark, folder, "_staging") as staging:

        def stage_table(name: str) -> None:
            first_column, *other_columns = tables[name].columns
            bom_df = tables[name].toDF(_BYTE_ORDER_MARK + first_column, *other_columns)
            max_rows = max(1, limit(spark, MAX_FILE_CELLS) // len(bom_df.columns))
            bom_df.write.options(**CSV_OPTIONS, maxRecordsPerFile=max_rows).csv(
                f"{staging}/{name}"
            )

        def commit_table(name: str) -> None:
            stale_parts = set(existing_files[name])
            for i, staged_file in enumerate(
                files.list_visible_names(spark, f"{staging}/{name}")
            ):
                part = f"part-{i:05}.csv"
                files.put_in_place(
                    spark, f"{staging}/{name}/{staged_file}", f"{folder}/{name}/{part}"
                )
                stale_parts.discard(part)
            for part in stale_parts:
                files.write_bytes(
                    spark, f"{folder}/{name}/{part}", _encode_header(tables[name])
                )

        run_concurrently(spark, *(partial(stage_table, name) for name in tables))
        files.write_json(spark, f"{folder}/{STATE_FILE}", {"is_complete": False})
        run_concurrently(spark, *(partial(commit_table, name) for name in tables))
    for name, document in documents.items():
        files.write_json(spark, f"{folder}/{name}.json", document)
    files.write_json(spark, f"{folder}/{STATE_FILE}", {"is_complete": True})


def read_csv_table(
    spark: SparkSession, folder: str, name: str
) -> tuple[list[str], DataFrame]:
    """Return a table's exact headers and its data as string columns ``_c0``, ``_c1`` and so on.

    Headers are returned separately because, unlike Spark column names, they may differ only by case.
    """
    if not files.read_json(spark, f"{folder}/{STATE_FILE}")["is_complete"]:
        raise ValueError(
            f"the last run that wrote to {folder} did not finish; run it again"
        )
    path = f"{folder}/{name}"
    options = CSV_OPTIONS | {"maxColumns": _MAX_COLUMNS}
    first_part_df = spark.read.options(**options).csv(
        f"{path}/part-00000.csv", header=False
    )
    first_header, *other_headers = first_part_df.first()
    df = spark.read.options(**options).schema(first_part_df.schema).csv(path)
    return [first_header.removeprefix(_BYTE_ORDER_MARK), *other_headers], df


def _encode_header(df: DataFrame) -> bytes:
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(df.columns)
    return buffer.getvalue().encode("utf-8-sig")
