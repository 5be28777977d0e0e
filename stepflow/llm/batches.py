"""Executor-side helpers for processing Arrow batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SLICE_BYTES = 2 << 20

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_MIX_SECOND = np.uint64(0x94D049BB133111EB)


def text_slices(texts: pa.Array, n_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``n_bytes`` to bound memory usage. Texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = run_starts((np.cumsum(sizes) - sizes) // n_bytes)
    for start, end in pairwise([*starts.tolist(), len(texts)]):
        yield slice(start, end)
        # Workers are reused across tasks, and NumPy cannot use memory held in Arrow's pool.
        pa.default_memory_pool().release_unused()


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_start = np.zeros(len(keys[0]), bool)
    is_start[:1] = True
    for key in keys:
        is_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_start)


def run_lengths(starts: np.ndarray, n_elements: int) -> np.ndarray:
    """Compute run lengths from their start indices and the total number of elements."""
    return np.diff(starts, append=n_elements)


def rank_in_runs(keys: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal keys."""
    starts = run_starts(keys)
    return np.arange(len(keys)) - np.repeat(starts, run_lengths(starts, len(keys)))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which each bit depends on all input bits."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_FIRST
    values = (values ^ (values >> np.uint64(27))) * _MIX_SECOND
    return values ^ (values >> np.uint64(31))


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a batch of texts, split on U+0020 and U+0009 to U+000D.

    Each distinct word is stored once to avoid repeating per-word work. Null texts have no words.
    """

    distinct: pa.Array
    codes: np.ndarray
    """The words of all texts in order, as indices into ``distinct``."""
    texts: np.ndarray
    """The index of the source text for each entry in ``codes``."""
    counts: np.ndarray
    """The word count of each text."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_word = pc.greater(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_word).dictionary_encode()
        text_indices = token_lists.value_parent_indices().filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(encoded.dictionary, encoded.indices.to_numpy(), text_indices, counts)

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum ``word_values`` over each text's words, given one integer per distinct word."""
        prefix_sums = np.concatenate(
            [[0], np.cumsum(word_values[self.codes], dtype=np.int64)]
        )
        return np.diff(prefix_sums[np.cumsum(self.counts)], prepend=0)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word, deterministic across processes."""
        word_bytes = self.distinct.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute an order-sensitive hash of each sliding window of ``width`` elements."""
    n_windows = max(len(hashes) - width + 1, 0)
    combined = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)
