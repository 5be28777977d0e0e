"""Pack documents into training sequences using hierarchical best-fit bin packing.

Pieces are hash-partitioned into cells of bounded size, and each cell is packed with best-fit
decreasing. Nearly full bins are finalized as sequences. Underfull bins become the items of the next
round, which uses fewer cells, until the root cell is packed or no two bins can be merged. Packing
uses only lengths; the token ids stay in a materialized table until the placements are known.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions.columns import unique_column_name
from stepflow.llm.batches import text_slices
from stepflow.llm.tokenizer import ID_TYPE, TextEncoder
from stepflow.sizing import broadcast_if_small
from stepflow.sources.scratch import materialize

_PIECE_TYPES = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "start": pa.int64(),
    "length": pa.int64(),
    "ids": pa.binary(),
}
_PIECES_SCHEMA = "doc_id BIGINT, piece INT, start BIGINT, length BIGINT, ids BINARY"
_ROUND_SCHEMA = (
    "item BIGINT, bin BIGINT, offset BIGINT, load BIGINT, is_residual BOOLEAN"
)


def tokenize_and_split(
    documents: DataFrame,
    encoder: TextEncoder,
    capacity: int = 2048,
    eos_token_id: int = 0,
) -> DataFrame:
    """Tokenize ``text``, append ``eos_token_id``, and split into pieces of at most ``capacity``.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian unsigned 32-bit integers). Only the first piece of a document can
    be shorter than ``capacity``. Null or empty text yields only the EOS token. Every row counts as
    a document, even if its id is null or duplicated. Other columns are ignored.
    """
    eos = np.array([eos_token_id], ID_TYPE)

    def split_document(doc_id: int | None, text: str | None) -> Iterator[tuple]:
        ids = np.concatenate([encoder.encode(text), eos])
        first_end = (len(ids) - 1) % capacity + 1
        for piece_index, end in enumerate(range(first_end, len(ids) + 1, capacity)):
            start = max(end - capacity, 0)
            yield doc_id, piece_index, start, end - start, ids[start:end].tobytes()

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"]):
                rows = zip(
                    batch["doc_id"][row_slice].to_pylist(),
                    batch["text"][row_slice].to_pylist(),
                )
                columns = zip(
                    *(piece for row in rows for piece in split_document(*row))
                )
                yield pa.record_batch(list(columns), pa.schema(_PIECE_TYPES))

    return documents.select("doc_id", "text").mapInArrow(
        tokenize_batches, _PIECES_SCHEMA
    )


def pack(
    pieces: DataFrame,
    capacity: int = 2048,
    fill_threshold: float = 0.995,
    cell_items: int = 32_768,
    fan_in: int = 8,
) -> DataFrame:
    """Bin-pack rows by ``length``, assigning each a ``sequence_id`` and an ``offset`` within it.

    Offsets are contiguous from 0 and no sequence exceeds ``capacity``. A null length counts as 0;
    a negative length or one above ``capacity`` is an error. Duplicate rows are placed separately.
    All columns are kept, but existing ``sequence_id`` and ``offset`` columns are replaced. Empty
    input gives empty output.

    A bin that reaches ``fill_threshold`` is final. Other bins move to the next round if they could
    still be merged. The next round has one parent cell per ``fan_in`` cells, or more if needed to
    keep each at about ``cell_items`` items.
    """
    if fan_in < 2 or cell_items < fan_in:
        raise ValueError("fan_in must be at least 2 and at most cell_items")
    item_key = unique_column_name(pieces, "item")
    materialized = materialize(
        pieces.drop("sequence_id", "offset").withColumn(
            item_key, F.monotonically_increasing_id()
        )
    )
    n_items = materialized.count()
    n_cells = max(1, ceil(n_items / cell_items))
    items = materialized.select(
        item_key, F.coalesce("length", F.lit(0)).cast("long")
    ).toDF("item", "length")

    def pack_cell(cell: pa.Table) -> pa.Table:
        return _pack_cell(cell, capacity, ceil(fill_threshold * capacity))

    rounds = []
    while True:
        cell_id = F.pmod(F.xxhash64(F.lit(len(rounds)), "item"), F.lit(n_cells)).cast(
            "int"
        )
        cells = (
            items.withColumn("cell", cell_id)
            .repartitionById(n_cells, "cell")
            .groupBy("cell")
        )
        rounds.append(materialize(cells.applyInArrow(pack_cell, _ROUND_SCHEMA)))
        if n_cells == 1:
            break
        items, n_bins = _find_mergeable_bins(rounds[-1], capacity)
        if n_bins < 2:
            break
        n_cells = max(ceil(n_cells / fan_in), ceil(n_bins / cell_items))

    placements = _resolve_placements(rounds).toDF(item_key, "sequence_id", "offset")
    return materialized.join(
        broadcast_if_small(placements, 3 * n_items), item_key
    ).drop(item_key)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate packed pieces into one row per training sequence.

    Returns ``sequence_id``, ``n_tokens``, the pieces' ordered ``doc_ids`` and ``lengths`` (for
    attention masks) and their concatenated ``ids``. Group size is bounded, as each is one sequence.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.repartition("sequence_id")
        .groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the fullest bin with enough free space.

    Returns each item's bin id (the index of the bin's first item) and its offset within that bin.
    """
    open_bins: list[tuple[int, int]] = []
    bin_ids, offsets = [], []
    for item_index, length in enumerate(lengths):
        best_index = bisect_left(open_bins, (length, 0))
        fits_open_bin = best_index < len(open_bins)
        free_space, bin_id = (
            open_bins.pop(best_index) if fits_open_bin else (capacity, item_index)
        )
        bin_ids.append(bin_id)
        offsets.append(capacity - free_space)
        if free_space > length:
            insort(open_bins, (free_space - length, bin_id))
    return bin_ids, offsets


def _pack_cell(cell: pa.Table, capacity: int, load_threshold: int) -> pa.Table:
    """Pack one cell. A bin uses its first item's id, and that row holds the bin-level values."""
    cell = cell.sort_by([("length", "descending"), ("item", "ascending")])
    item_ids = cell["item"].to_numpy()
    lengths = cell["length"].to_numpy()
    if lengths[0] > capacity or lengths[-1] < 0:
        raise ValueError(f"lengths must lie between 0 and the capacity of {capacity}")
    bin_indices, offsets = best_fit(lengths.tolist(), capacity)
    loads = np.bincount(bin_indices, lengths, len(item_ids)).astype(np.int64)
    return pa.table(
        {
            "item": item_ids,
            "bin": item_ids[bin_indices],
            "offset": pa.array(offsets, pa.int64()),
            "load": loads,
            "is_residual": (bin_indices == np.arange(len(item_ids)))
            & (loads < load_threshold),
        }
    )


def _find_mergeable_bins(packed: DataFrame, capacity: int) -> tuple[DataFrame, int]:
    """Return the underfull bins with space for the least loaded one, as items, and their count."""
    residual = packed.filter("is_residual").select(
        "item", F.col("load").alias("length")
    )
    counts_by_load = dict(residual.groupBy("length").count().collect())
    max_load = capacity - min(counts_by_load, default=0)
    n_bins = sum(n for load, n in counts_by_load.items() if load <= max_load)
    return residual.filter(F.col("length") <= max_load), n_bins


def _resolve_placements(rounds: list[DataFrame]) -> DataFrame:
    """Resolve each piece's final bin and offset, accumulating offsets from the last round back."""
    placements = rounds[-1].select("item", "bin", "offset")
    for child_round in reversed(rounds[:-1]):
        parent_placements = placements.toDF("bin", "outer_bin", "shift")
        placements = child_round.join(parent_placements, "bin", "left").select(
            "item",
            F.coalesce("outer_bin", "bin").alias("bin"),
            (F.col("offset") + F.coalesce("shift", F.lit(0))).alias("offset"),
        )
    return placements
