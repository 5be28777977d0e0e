"""Format chosen and rejected conversations as a shared prompt with two masked completions."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stepflow.llm.tokenizer import TextEncoder
from stepflow.operators.joins import lookup, salted_lookup
from stepflow.operators.ordering import OrderedRows, running_sum
from stepflow.sources.scratch import materialize

_SIDES = ("chosen", "rejected")
_PAIRS_SCHEMA = (
    "conv_id BIGINT, part BIGINT, n_parts BIGINT, status STRING,"
    " n_prompt_turns INT, prompt STRING, prompt_ids ARRAY<INT>,"
    " chosen STRING, chosen_ids ARRAY<INT>, chosen_mask ARRAY<BOOLEAN>,"
    " rejected STRING, rejected_ids ARRAY<INT>, rejected_mask ARRAY<BOOLEAN>"
)
_PAIRS_PER_BATCH = 64
# Per-turn overhead in bytes, excluding the role and text.
_TURN_BYTES = 32
_ENCODE_CACHE_SIZE = 32

Encode = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class ChatTemplate:
    """Renders a turn as ``opening``, the role, a newline, the text, ``closing`` and a newline.

    The two markers are special tokens with ids ``marker_ids``. These default to the first two ids
    after the vocabulary, so no input text can encode to them. The loss mask covers the text and
    closing marker of turns whose role is in ``trained_roles``.
    """

    encoder: TextEncoder
    opening: str = "<|im_start|>"
    closing: str = "<|im_end|>"
    marker_ids: tuple[int, int] | None = None
    trained_roles: tuple[str, ...] = ("assistant",)

    def render(
        self, turns: list[dict], encode: Encode | None = None
    ) -> tuple[str, np.ndarray, np.ndarray]:
        """Return the text, token ids and loss mask for turns with ``role`` and ``text`` keys.

        ``encode`` may be a cached version of the encoder's ``encode`` method.
        """
        encode = encode or self.encoder.encode
        vocab_size = self.encoder.vocabulary_size
        opening_id, closing_id = self.marker_ids or (vocab_size, vocab_size + 1)
        texts, segments, segment_mask = [], [[]], [False]
        for turn in turns:
            role, text = turn["role"], turn["text"]
            texts.append(f"{self.opening}{role}\n{text}{self.closing}\n")
            segments += [
                [opening_id],
                encode(f"{role}\n"),
                encode(text),
                [closing_id],
                encode("\n"),
            ]
            is_trainable = role in self.trained_roles
            segment_mask += [False, False, is_trainable, is_trainable, False]
        ids = np.concatenate([np.asarray(segment, np.int32) for segment in segments])
        return "".join(texts), ids, np.repeat(segment_mask, list(map(len, segments)))


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    template: ChatTemplate,
    part_bytes: int = 1 << 18,
) -> DataFrame:
    """Pair two tables of ``conv_id``, ``turn``, ``role`` and ``text`` by conversation.

    The longest common prefix of turns is rendered once, as ``prompt`` and ``prompt_ids``, with its
    length in ``n_prompt_turns``. The remaining turns become the ``chosen`` and ``rejected``
    completions, each with its ``_ids`` and its loss ``_mask``.

    ``status`` is ``ok`` for a trainable pair, otherwise ``equal`` (two empty completions),
    ``one_sided`` (one empty completion) or ``untrainable`` (a completion with no trainable turn).

    Each row is one ``part`` (0-based) of its pair's ``n_parts``; concatenating a rendered column in
    part order gives its full value. A part holds the turns that start within a ``part_bytes`` range,
    so each side exceeds that size by at most one turn. Most trainers expect ``n_parts = 1``.

    Turns are ordered by ``turn``, nulls last, with ties broken by content hash. Duplicate rows are
    kept as repeated turns. A null role becomes ``unknown``, null text becomes empty, and null ids
    form one conversation. Empty input gives empty output. Other columns are ignored.
    """
    turn_size = (
        F.octet_length("message.role") + F.octet_length("message.text") + _TURN_BYTES
    )
    turns = _prepare_turns(chosen, "chosen").union(_prepare_turns(rejected, "rejected"))
    # Cap each turn's size at part_bytes so that no part is empty.
    turns = turns.withColumn("size", F.least(turn_size, F.lit(part_bytes)))
    max_side_size = F.greatest(
        *(F.sum(F.when(F.col("side") == side, F.col("size"))) for side in _SIDES)
    )
    long_pairs = materialize(
        turns.groupBy("pair")
        .agg((max_side_size > part_bytes).alias("is_long"))
        .where("is_long")
    )
    n_long = long_pairs.count()
    trained_roles = template.trained_roles
    flagged = lookup(turns, long_pairs, ["pair"], F.col("order"), 3 * n_long)
    parts = _collect_messages(flagged.where(F.isnull("is_long")), F.lit(0))
    parts = parts.select(
        "*", *_pair_summary_columns(trained_roles, least=F.lit, greatest=F.lit)
    )
    if n_long:
        parts = parts.unionByName(
            _split_long_conversations(
                flagged.where("is_long"), part_bytes, trained_roles
            )
        )
    schema = to_arrow_schema(StructType.fromDDL(_PAIRS_SCHEMA))

    def render_pair(row: dict, encode: Encode) -> tuple:
        n_shared = row["n_shared"]
        prompt, prompt_ids, _ = template.render(row["chosen"][:n_shared], encode)
        completion_fields = (
            field
            for side in _SIDES
            for field in template.render(row[side][n_shared:], encode)
        )
        metadata = row["pair"]["conv_id"], row["part"], row["n_parts"], row["status"]
        return *metadata, n_shared, prompt, prompt_ids, *completion_fields

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Cache encodings: roles and newlines recur in every turn, and many turns are on both sides.
        encode = lru_cache(_ENCODE_CACHE_SIZE)(template.encoder.encode)
        for batch in batches:
            for start in range(0, len(batch), _PAIRS_PER_BATCH):
                rows = batch.slice(start, _PAIRS_PER_BATCH).to_pylist()
                rendered = (render_pair(row, encode) for row in rows)
                yield pa.record_batch(list(zip(*rendered)), schema)

    return parts.drop("fork").mapInArrow(render_batches, _PAIRS_SCHEMA)


def _prepare_turns(conversations: DataFrame, side: str) -> DataFrame:
    """Normalize one side's turns. ``pair`` wraps the id in a struct as a null-safe join key."""
    role = F.coalesce("role", F.lit("unknown"))
    text = F.coalesce("text", F.lit(""))
    sort_key = F.struct(
        F.isnull("turn").alias("is_unnumbered"),
        F.coalesce("turn", F.lit(0)).cast("long").alias("number"),
        F.xxhash64(role, text).alias("content"),
    )
    return conversations.select(
        F.struct(F.col("conv_id").cast("long").alias("conv_id")).alias("pair"),
        F.lit(side).alias("side"),
        sort_key.alias("order"),
        F.struct(role.alias("role"), text.alias("text")).alias("message"),
    )


def _collect_messages(turns: DataFrame, part: Column) -> DataFrame:
    """Collect both sides' ordered messages per part and add their common prefix length."""

    def collect_side(side: str) -> Column:
        side_message = F.when(F.col("side") == side, F.struct("order", "message"))
        return F.sort_array(F.collect_list(side_message))["message"].alias(side)

    matches = F.zip_with(*_SIDES, lambda left, right: left.eqNullSafe(right))
    n_shared = F.array_position(F.array_append(matches, False), False) - 1
    collected = turns.groupBy("pair", part.cast("long").alias("part")).agg(
        *map(collect_side, _SIDES)
    )
    return collected.withColumn("n_shared", n_shared)


def _pair_summary_columns(
    trained_roles: tuple[str, ...], least: Callable, greatest: Callable
) -> list[Column]:
    """Build a pair's ``n_parts``, ``status`` and ``fork`` (the part where its sides diverge).

    ``least`` and ``greatest`` aggregate a value across the pair's parts.
    """

    def position_when(n_turns: Column, condition: Column) -> Column:
        return F.when(
            condition, F.struct("part", n_turns.cast("long").alias("n_turns"))
        )

    def last_trainable_turn(side: str) -> Column:
        positions = F.transform(
            side, lambda turn, i: F.when(turn["role"].isin(*trained_roles), i + 1)
        )
        return F.array_max(positions)

    def is_after_divergence(n_turns: Column) -> Column:
        return F.coalesce(
            greatest(position_when(n_turns, n_turns > 0)) > divergence, F.lit(False)
        )

    n_shared = F.col("n_shared")
    divergence = least(
        position_when(n_shared, n_shared < F.greatest(*map(F.size, _SIDES)))
    )
    status = (
        F.when(F.isnull(divergence), "equal")
        .when(
            ~F.least(*(is_after_divergence(F.size(side)) for side in _SIDES)),
            "one_sided",
        )
        .when(
            ~F.least(
                *(is_after_divergence(last_trainable_turn(side)) for side in _SIDES)
            ),
            "untrainable",
        )
        .otherwise("ok")
    )
    n_parts = greatest(F.col("part")) + 1
    return [
        n_parts.alias("n_parts"),
        status.alias("status"),
        divergence["part"].alias("fork"),
    ]


def _split_long_conversations(
    turns: DataFrame, part_bytes: int, trained_roles: tuple[str, ...]
) -> DataFrame:
    """Split conversations into parts using a distributed running sum of turn sizes.

    Parts after the first one where the sides diverge have no shared turns.
    """
    materialized = materialize(
        turns.select(
            "*",
            "order.*",
            F.to_json(F.struct("pair", "side")).alias("thread"),
            F.monotonically_increasing_id().alias("row_no"),
        )
    )
    sort_columns = ["thread", "is_unnumbered", "number", "content", "row_no"]
    with_offsets = (
        OrderedRows.of(materialized, sort_columns, row_cost=100)
        .scan_groups(end=running_sum("size"))
        .rows
    )
    parts = materialize(
        _collect_messages(with_offsets, F.expr(f"(`end` - size) div {part_bytes}"))
    )
    summaries = parts.groupBy("pair").agg(
        *_pair_summary_columns(trained_roles, least=F.min, greatest=F.max)
    )
    n_shared = F.when(F.col("part") > F.col("fork"), 0).otherwise(F.col("n_shared"))
    return salted_lookup(parts, summaries, ["pair"], F.col("part")).withColumn(
        "n_shared", n_shared
    )
