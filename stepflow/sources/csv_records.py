"""Split CSV files with multiline fields into records, using multiple tasks per file.

Whether a line break ends a record depends on every preceding quote. Each block of lines is
therefore scanned for both possible start states: outside a quoted field (closed) and inside one
(open). A second pass over only the per-block results resolves the actual state. Only records that
span a block boundary are shuffled.
"""

from collections.abc import Iterator
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stepflow.sizing import broadcast_if_small
from stepflow.sources.scratch import materialize

MAX_RECORD_BYTES = 128 << 20

# An opening quote must be a field's first character. Embedded quotes are escaped by doubling.
_QUOTED_TEXT_PATTERN = r'"(?:[^"]++|"")*+'
_UNCLOSED_QUOTE_PATTERN = (
    rf'\A(?:(?:{_QUOTED_TEXT_PATTERN}"|(?!"))[^,]*+,)*+{_QUOTED_TEXT_PATTERN}\z'
)

_SCAN_RESULT_DDL = "STRUCT<ends ARRAY<INT>, n_ends INT, ends_open BOOLEAN>"
_SCAN_RESULT_ARROW_TYPE = pa.struct(
    {"ends": pa.list_(pa.int32()), "n_ends": pa.int32(), "ends_open": pa.bool_()}
)
_BLOCK_SCHEMA = (
    "file STRING, offset BIGINT, line_id BIGINT, has_cr BOOLEAN, lines ARRAY<STRING>,"
    f" if_closed {_SCAN_RESULT_DDL}, if_open {_SCAN_RESULT_DDL}"
)


def split_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return each record's ``file``, ``record_no`` (0 for the header) and unparsed ``text``.

    Lines end with LF or CRLF. As in Spark's own reader, blank lines between records are skipped,
    and CRLF inside a field becomes LF if the file's first line ends with CRLF. If a record spans
    multiple blocks and exceeds ``max_record_bytes``, for example because of an unclosed quote,
    raises a ``ValueError`` that identifies the record.
    """
    blocks_df = materialize(
        _read_lines_with_quote_state(spark, path).mapInArrow(_scan, _BLOCK_SCHEMA)
    )
    start_states_df = materialize(_resolve_block_start_states(blocks_df))
    resolved_df = blocks_df.join(
        broadcast_if_small(start_states_df, 4 * start_states_df.count()), "line_id"
    )

    boundary_df = _pieces(
        resolved_df.filter(F.col("starts_open") | _scan_result_field("ends_open"))
    )
    reassembled_df = _concat_record_parts(
        materialize(boundary_df.filter("is_part")), max_record_bytes
    )
    records_df = (
        _pieces(resolved_df)
        .filter("NOT is_part")
        .select(*reassembled_df.columns)
        .union(reassembled_df)
    )
    trimmed_text = F.regexp_replace("text", r"\A[\r\n]++|\r\z", "")
    return records_df.withColumn("text", trimmed_text).filter("text != ''")


def _read_lines_with_quote_state(spark: SparkSession, path: str) -> DataFrame:
    """Read lines and flag whether each ends inside a quoted field, for both start states."""
    line = F.col("value")
    return spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.monotonically_increasing_id().alias("line_id"),
        line.endswith("\r").alias("has_cr"),
        line.alias("line"),
        line.isin("", "\r").alias("is_blank"),
        (line.contains('"') & line.rlike(_UNCLOSED_QUOTE_PATTERN)).alias("opens"),
        (
            ~line.contains('"')
            | F.concat(F.lit('"'), line).rlike(_UNCLOSED_QUOTE_PATTERN)
        ).alias("stays_open"),
    )


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Divide each batch into blocks of consecutive lines from the same file split."""
    for batch in batches:
        file_ids = batch["file"].dictionary_encode().indices.to_numpy()
        boundaries = (
            np.flatnonzero(np.diff(file_ids) | np.diff(batch["offset"].to_numpy())) + 1
        )
        for start, end in pairwise([0, *boundaries.tolist(), len(batch)]):
            yield _block(batch[start:end])


def _block(lines: pa.RecordBatch) -> pa.RecordBatch:
    """Build a one-row block keyed by its first line, with exclusive line indices in ``ends``."""
    transitions = list(zip(lines["opens"].to_pylist(), lines["stays_open"].to_pylist()))
    is_blank = lines["is_blank"].to_numpy(zero_copy_only=False)
    block = lines.select(["file", "offset", "line_id", "has_cr"])[:1]
    block = block.append_column(
        "lines", pa.ListArray.from_arrays([0, len(lines)], lines["line"])
    )
    for name, starts_open in (("if_closed", False), ("if_open", True)):
        states = accumulate(
            transitions,
            lambda is_open, transition: transition[is_open],
            initial=starts_open,
        )
        ends_open = np.fromiter(states, bool)[1:]
        record_ends = np.flatnonzero(~ends_open & ~is_blank) + 1
        scan_result = (record_ends.tolist(), len(record_ends), bool(ends_open[-1]))
        block = block.append_column(
            name, pa.array([scan_result], _SCAN_RESULT_ARROW_TYPE)
        )
    return block


def _resolve_block_start_states(blocks_df: DataFrame) -> DataFrame:
    """Compute each block's initial quote state and how many records in its file end before it.

    A block preserves the quote state, flips it, or resets it to a fixed value. A block's start
    state is therefore the value of the last reset, flipped once for every flipping block since.
    """
    file_window = Window.partitionBy("file").orderBy("offset", "line_id")
    preceding_window = file_window.rowsBetween(Window.unboundedPreceding, -1)
    opens = F.col("if_closed.ends_open")
    stays_open = F.col("if_open.ends_open")
    last_reset = F.last(
        F.when(opens == stays_open, opens.cast("int") + F.col("n_flips")), True
    )
    state = F.coalesce(last_reset.over(preceding_window), F.lit(0)) + F.col("n_flips")
    n_prior_records = F.coalesce(
        F.sum(_scan_result_field("n_ends")).over(preceding_window), F.lit(0)
    )
    scan_summaries = {
        name: F.col(name).dropFields("ends") for name in ("if_closed", "if_open")
    }
    return (
        blocks_df.withColumns(scan_summaries)
        .withColumn("n_flips", F.count_if(opens & ~stays_open).over(preceding_window))
        .withColumn("starts_open", state % 2 == 1)
        .withColumn("is_crlf_file", F.first("has_cr").over(file_window))
        .select(
            "line_id", "starts_open", "is_crlf_file", n_prior_records.alias("n_before")
        )
    )


def _scan_result_field(field: str) -> Column:
    return F.expr(f"if(starts_open, if_open.{field}, if_closed.{field})")


def _pieces(resolved_df: DataFrame) -> DataFrame:
    """Split each block's text at record boundaries, flagging partial records with ``is_part``."""
    segments = F.zip_with(
        F.array_prepend(_scan_result_field("ends"), 0),
        F.array_append(_scan_result_field("ends"), F.size("lines")),
        lambda start, end: F.array_join(F.slice("lines", start + 1, end - start), "\n"),
    )
    block_columns = (
        "file",
        "offset",
        "line_id",
        "starts_open",
        "is_crlf_file",
        "n_before",
    )
    return resolved_df.select(
        *block_columns,
        _scan_result_field("n_ends").alias("n_ends"),
        F.posexplode(segments).alias("piece", "text"),
    ).selectExpr(
        "file",
        "n_before + piece AS record_no",
        r"if(is_crlf_file, regexp_replace(text, r'\r(?=\n|\z)', ''), text) AS text",
        "struct(offset, line_id) AS place",
        "piece = n_ends OR piece = 0 AND starts_open AS is_part",
    )


def _concat_record_parts(parts_df: DataFrame, max_record_bytes: int) -> DataFrame:
    by_record = parts_df.groupBy("file", "record_no")
    sizes_df = by_record.agg(F.sum(F.octet_length("text")).alias("n_bytes"))
    if oversized := sizes_df.filter(F.col("n_bytes") > max_record_bytes).first():
        raise ValueError(
            f"record {oversized.record_no} of {oversized.file} has more than {max_record_bytes} bytes;"
            " a quote may be left open"
        )
    sorted_parts = F.sort_array(F.collect_list(F.struct("place", "text")))
    return by_record.agg(F.array_join(sorted_parts["text"], "\n").alias("text"))
