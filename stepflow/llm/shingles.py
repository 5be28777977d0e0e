"""Hash word shingles to 64-bit tokens and find the tokens shared between documents."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.llm.batches import (
    Words,
    run_lengths,
    run_starts,
    text_slices,
    window_hashes,
)
from stepflow.operators.joins import get_shuffle_partitions

# A posting records that a set (the owner) contains a token. Its level is 0 until the token is
# known to be shared, then grows logarithmically with the number of sets containing it.
_POSTING_TYPES = {"token": np.int64, "owner": np.int64, "level": np.uint8}
_PACKED_POSTINGS_SCHEMA = "bucket INT, token BINARY, owner BINARY, level BINARY"
_POSTINGS_PER_BUCKET = 2_000_000
# A token is hot if it is in more than this many sets in a slice. Hot levels start at _HOT_LEVEL.
_HOT_TOKEN_THRESHOLD = 8
_HOT_LEVEL = 64

Postings = dict[str, np.ndarray]


@dataclass(frozen=True)
class ShingleSets:
    """Shingle sets for a batch of texts, each stored as a sorted array of distinct tokens."""

    sets: list[np.ndarray]

    @classmethod
    def of(cls, texts: pa.Array, width: int) -> "ShingleSets":
        """Build the shingle set of each text, after ASCII lowercasing.

        A text with fewer than ``width`` words yields one shingle, or none if it has no words.
        """
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        windows = window_hashes(hashes, width).view(np.int64)
        sets = []
        for end, count in zip(np.cumsum(words.counts).tolist(), words.counts.tolist()):
            if count >= width:
                tokens = np.sort(windows[end - count : end - width + 1])
                sets.append(tokens[run_starts(tokens)])
            else:
                sets.append(
                    window_hashes(hashes[end - count : end], count or 1).view(np.int64)
                )
        return cls(sets)

    def sizes(self) -> np.ndarray:
        return np.fromiter(map(len, self.sets), np.int64)

    def digests(self) -> np.ndarray:
        """Return each set's 128-bit content hash, as two rows holding the 64-bit halves."""
        return np.frombuffer(b"".join(map(_digest, self.sets)), "<i8").reshape(-1, 2).T

    def ids(self, colliding_ids: Sequence[int]) -> np.ndarray:
        """Return the first half of each digest, or the second if the first has a hash collision."""
        primary, fallback = self.digests()
        return np.where(
            np.isin(primary, np.array(colliding_ids, np.int64)), fallback, primary
        )


def fingerprint_shingle_sets(documents: DataFrame, width: int) -> DataFrame:
    """Replace ``text`` with its shingle set's digest (``set_id``, ``spare_id``) and size."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                sets = ShingleSets.of(batch["text"][text_slice], width)
                result = batch[text_slice].drop_columns("text")
                for name, half in zip(("set_id", "spare_id"), sets.digests()):
                    result = result.append_column(name, pa.array(half))
                yield result.append_column("n_shingles", pa.array(sets.sizes()))

    passthrough_ddl = documents.drop("text").schema.toDDL()
    fingerprint_ddl = "set_id BIGINT, spare_id BIGINT, n_shingles BIGINT"
    return documents.mapInArrow(
        fingerprint_batches, f"{passthrough_ddl}, {fingerprint_ddl}"
    )


def filter_by_shared_tokens(
    texts: DataFrame,
    sets: DataFrame,
    width: int,
    min_percent: int,
    colliding_ids: Sequence[int],
) -> DataFrame:
    """Return the sets that share at least ``min_percent`` of their tokens with other sets.

    ``sets`` has one row per distinct ``set_id`` in ``texts``, with ``n_shingles`` and ``copies``.
    The result adds ``tokens``, sorted rarest first. It holds only shared tokens, since no others
    can appear in an intersection. Sets whose original ``set_id`` is in ``colliding_ids`` are
    identified by their ``spare_id`` instead.

    Postings are shuffled as packed arrays, bucketed first by token and then, if shared, by set.
    To limit skew, a hot token sends only one posting per text slice to its token bucket.
    """
    n_postings = sets.agg(F.sum("n_shingles")).first()[0] or 0
    n_buckets = max(
        get_shuffle_partitions(sets.sparkSession),
        ceil(n_postings / _POSTINGS_PER_BUCKET),
    )

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text_slice in text_slices(batch["text"]):
                postings, keys = _build_postings(
                    ShingleSets.of(batch["text"][text_slice], width), colliding_ids
                )
                yield _serialize_postings(postings, keys, n_buckets)

    def filter_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = _filter_shared_postings(_unpack(batches))
        yield _serialize_postings(shared, shared["owner"], n_buckets)

    def attach_tokens(bucket_sets: pa.Table, packed_postings: pa.Table) -> pa.Table:
        return _with_tokens(
            bucket_sets, _unpack(packed_postings.to_batches()), min_percent
        )

    shared = (
        texts.select("text")
        .mapInArrow(emit_postings, _PACKED_POSTINGS_SCHEMA)
        .repartitionById(n_buckets, "bucket")
        .mapInArrow(filter_shared, _PACKED_POSTINGS_SCHEMA)
    )
    bucket = F.pmod("set_id", F.lit(n_buckets)).cast("int").alias("bucket")
    return (
        sets.select(bucket, "set_id", "n_shingles", "copies")
        .groupBy("bucket")
        .cogroup(shared.groupBy("bucket"))
        .applyInArrow(
            attach_tokens,
            "set_id BIGINT, n_shingles BIGINT, copies BIGINT, tokens ARRAY<BIGINT>",
        )
    )


def _digest(tokens: np.ndarray) -> bytes:
    return xxhash.xxh3_128_digest(tokens.tobytes())


def _build_postings(
    shingles: ShingleSets, colliding_ids: Sequence[int]
) -> tuple[Postings, np.ndarray]:
    """Return the postings for the distinct sets, along with each posting's bucket key."""
    set_ids, first_indices = np.unique(shingles.ids(colliding_ids), return_index=True)
    tokens = np.concatenate([shingles.sets[idx] for idx in first_indices])
    set_ids = np.repeat(set_ids, shingles.sizes()[first_indices])
    order = np.argsort(tokens)
    starts = run_starts(tokens[order])
    counts = run_lengths(starts, len(tokens))
    levels = np.empty(len(tokens), np.uint8)
    levels[order] = np.repeat(
        np.where(
            counts > _HOT_TOKEN_THRESHOLD, _HOT_LEVEL + _frequency_level(counts), 0
        ),
        counts,
    )
    is_salted = levels > 0
    is_salted[order[starts]] = False
    return {"token": tokens, "owner": set_ids, "level": levels}, np.where(
        is_salted, set_ids, tokens
    )


def _filter_shared_postings(postings: Postings) -> Postings:
    """Keep postings whose token is hot or in multiple sets, update levels and sort by owner."""
    order = np.argsort(postings["token"])
    may_be_shared = _is_repeated(postings["token"][order]) | (
        postings["level"][order] > 0
    )
    postings = _deduplicate_postings(
        _take(postings, order[may_be_shared]), "token", "owner"
    )
    starts = run_starts(postings["token"])
    counts = run_lengths(starts, len(postings["token"]))
    levels = np.maximum(
        np.maximum.reduceat(postings["level"], starts), _frequency_level(counts)
    )
    postings["level"] = np.repeat(levels, counts)
    shared = _take(postings, postings["level"] > 0)
    return _take(shared, np.argsort(shared["owner"]))


def _with_tokens(sets: pa.Table, postings: Postings, min_percent: int) -> pa.Table:
    postings = _deduplicate_postings(postings, "owner", "token")
    set_ids = sets["set_id"].to_numpy()
    starts, ends = (
        np.searchsorted(postings["owner"], set_ids, side) for side in ("left", "right")
    )
    is_candidate = 100 * (ends - starts) >= min_percent * sets["n_shingles"].to_numpy()
    sorted_tokens = [
        postings["token"][start:end][
            np.argsort(postings["level"][start:end], kind="stable")
        ]
        for start, end in zip(starts[is_candidate], ends[is_candidate])
    ]
    candidates = sets.drop_columns("bucket").filter(is_candidate)
    return candidates.append_column(
        "tokens", pa.array(sorted_tokens, pa.list_(pa.int64()))
    )


def _is_repeated(sorted_values: np.ndarray) -> np.ndarray:
    is_repeated = np.zeros(len(sorted_values), bool)
    is_repeated[1:] = sorted_values[1:] == sorted_values[:-1]
    return is_repeated | np.roll(is_repeated, -1)


def _frequency_level(counts: np.ndarray) -> np.ndarray:
    return np.ceil(np.log2(counts)).astype(np.uint8)


def _take(postings: Postings, chosen: np.ndarray) -> Postings:
    return {name: values[chosen] for name, values in postings.items()}


def _deduplicate_postings(
    postings: Postings, major_key: str, minor_key: str
) -> Postings:
    """Keep the highest-level posting per token and owner, sorted by the two given keys."""
    postings = _take(
        postings,
        np.lexsort((~postings["level"], postings[minor_key], postings[major_key])),
    )
    return _take(postings, run_starts(postings[major_key], postings[minor_key]))


def _serialize_postings(
    postings: Postings, keys: np.ndarray, n_buckets: int
) -> pa.RecordBatch:
    """Serialize postings into one row per bucket.

    Order is preserved within each bucket, since runs of the same owner compress well.
    """
    buckets = (keys % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(buckets, kind="stable")
    starts = run_starts(buckets[order])
    columns = {"bucket": pa.array(buckets[order[starts]], pa.int32())}
    for name, values in _take(postings, order).items():
        offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
        columns[name] = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.record_batch(columns)


def _unpack(batches: Iterator[pa.RecordBatch]) -> Postings:
    buffers = {name: bytearray() for name in _POSTING_TYPES}
    for batch in batches:
        for name, buffer in buffers.items():
            for value in batch[name]:
                buffer.extend(value.as_buffer())
    return {
        name: np.frombuffer(buffers[name], dtype)
        for name, dtype in _POSTING_TYPES.items()
    }
