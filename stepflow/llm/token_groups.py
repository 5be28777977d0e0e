"""Groups of similar shingle sets, each stored as one row with the union of its members' tokens."""

from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa

_TOKENS_PER_PRODUCT = 4096


@dataclass(frozen=True)
class TokenGroup:
    """A bounded number of sets, stored as their token union and a token-by-member bit matrix."""

    set_ids: np.ndarray
    sizes: np.ndarray
    """Full size of each member, including tokens that appear in no other set."""
    copies: np.ndarray
    tokens: np.ndarray
    """Token union in ascending order: this group's column of the token-group matrix."""
    probes: np.ndarray
    """Prefix-filter tokens. Any set similar to a member must contain at least one of them."""
    bits: np.ndarray

    SCHEMA = (
        "STRUCT<set_ids ARRAY<BIGINT>, sizes ARRAY<BIGINT>, copies ARRAY<BIGINT>,"
        " tokens ARRAY<BIGINT>, probes ARRAY<BIGINT>, bits ARRAY<TINYINT>>"
    )

    @classmethod
    def of(cls, members: list[tuple], min_percent: int) -> "TokenGroup":
        """Build a group from ``(set_id, size, copies, shared tokens rarest first)`` tuples."""
        set_ids, sizes, copies, shared_tokens = zip(*members)
        tokens, rows = np.unique(np.concatenate(shared_tokens), return_inverse=True)
        membership = np.zeros((len(tokens), len(members)), bool)
        membership[
            rows, np.repeat(np.arange(len(members)), list(map(len, shared_tokens)))
        ] = True
        # Prefix filter: a set that reaches a member's minimum overlap must contain a prefix token.
        min_overlaps = [-(-min_percent * size // 100) for size in sizes]
        prefixes = [
            ids[: len(ids) - n + 1] for ids, n in zip(shared_tokens, min_overlaps)
        ]
        return cls(
            *(np.array(values, np.int64) for values in (set_ids, sizes, copies)),
            tokens,
            np.unique(np.concatenate(prefixes)),
            np.packbits(membership, axis=1).view(np.int8).ravel(),
        )

    @classmethod
    def from_column(cls, column: pa.StructArray) -> Iterator["TokenGroup"]:
        arrays = [column.field(field.name) for field in fields(cls)]
        buffers = [
            (array.values.to_numpy(), array.offsets.to_pylist()) for array in arrays
        ]
        for row in range(len(column)):
            yield cls(
                *(
                    values[offsets[row] : offsets[row + 1]]
                    for values, offsets in buffers
                )
            )

    @classmethod
    def to_column(cls, groups: list["TokenGroup"]) -> pa.StructArray:
        names = [field.name for field in fields(cls)]
        arrays = [
            pa.array([getattr(group, name) for group in groups]) for name in names
        ]
        return pa.StructArray.from_arrays(arrays, names)

    def links_to(
        self, target: "TokenGroup", min_percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices in this group and ``target`` of pairs meeting the Jaccard threshold.

        A member's overlap with the target's union is an upper bound on its overlap with any target
        set. Exact overlaps are computed only for members whose bound meets the threshold.
        """
        _, source_rows, target_rows = np.intersect1d(
            self.tokens, target.tokens, assume_unique=True, return_indices=True
        )
        overlap = sum(
            (block.sum(axis=0, dtype=np.int64) for block in self._blocks(source_rows)),
            0,
        )
        max_overlap = np.minimum(overlap, target.sizes.max())
        min_union = self.sizes + np.maximum(target.sizes.min() - max_overlap, 0)
        candidates = np.flatnonzero(100 * max_overlap >= min_percent * min_union)
        if not len(candidates):
            return candidates, candidates

        intersection = np.zeros((len(candidates), len(target.sizes)), np.int64)
        for block, target_block in zip(
            self._blocks(source_rows), target._blocks(target_rows)
        ):
            product = block[:, candidates].T.astype(np.float32) @ target_block.astype(
                np.float32
            )
            intersection += product.astype(np.int64)
        union = self.sizes[candidates, None] + target.sizes - intersection
        ids_differ = self.set_ids[candidates, None] != target.set_ids
        row_idx, target_idx = np.nonzero(
            ids_differ & (100 * intersection >= min_percent * union)
        )
        return candidates[row_idx], target_idx

    def _blocks(self, rows: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the given token ``rows`` of the 0/1 membership matrix in blocks of bounded size."""
        packed = self.bits.view(np.uint8).reshape(len(self.tokens), -1)
        for start in range(0, len(rows), _TOKENS_PER_PRODUCT):
            block = packed[rows[start : start + _TOKENS_PER_PRODUCT]]
            yield np.unpackbits(block, axis=1, count=len(self.sizes))
