"""Exact Jaccard self-join on word shingles, using a token-group matrix.

1. Deduplicate documents with identical shingle sets into one set with a copy count.
2. Exclude tokens that occur in only one set from the matrix, along with sets whose overlap with
   all other sets combined is below the threshold.
3. Partition similar sets into groups of bounded size, each storing the union of its tokens.
4. Probe the matrix with each set's rarest tokens to find candidate groups. The overlap with a
   group's token union gives an upper bound on the similarity with any member, and only groups
   that pass this filter are verified.
5. Verify each candidate group pair, emitting a spanning forest and link counts rather than the
   matching pairs themselves.

No step introduces false negatives. Counting links requires verifying every candidate group pair;
otherwise, pairs already known to be connected are skipped. Shingles are compared by 64-bit hashes
and sets by 128-bit hashes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.functions.columns import unique_column_name
from stepflow.llm.components import connected_components
from stepflow.llm.group_pairs import (
    NO_FAMILY,
    candidate_pairs,
    neighbouring_pairs,
    cross_family_pairs,
    join_group_members,
)
from stepflow.llm.shingles import fingerprint_shingle_sets, filter_by_shared_tokens
from stepflow.llm.token_groups import TokenGroup
from stepflow.operators.joins import lookup
from stepflow.sizing import broadcast_if_small, collect_model_part
from stepflow.sources.scratch import materialize

_TOKENS_PER_BATCH = 1_000_000


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose ``width``-word shingle sets have Jaccard similarity >= ``min_percent``.

    Text is split into words on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``width`` words forms a single shingle. Null texts and texts without words never match.

    A group holds at most ``group_members`` sets and, unless it is a single long document,
    ``group_tokens`` tokens. A key with more than ``flood_groups`` groups of similar sets is a hot
    key, whose groups are connected in a separate pass unless links are counted. These settings
    affect performance only, not the result.
    """

    width: int = 5
    min_percent: int = 80
    group_members: int = 512
    group_tokens: int = 250_000
    flood_groups: int = 64

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.min_percent <= 100:
            raise ValueError("width must be positive and min_percent between 1 and 100")

    def components(self, documents: DataFrame, count_links: bool = False) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` for every input row.

        ``component_id`` is the smallest non-null id in the row's connected component, including
        its own. Duplicate rows are treated like any other copy. Only ``doc_id`` and ``text`` are
        read. Empty input produces empty output.

        ``count_links`` adds ``n_links``, the number of other rows each row matches. Counting is
        quadratic in the size of a near-duplicate cluster, whereas finding components is linear.
        """
        link_fn = self._all_links if count_links else self._connecting_links
        return self._classify(documents.select("doc_id", "text"), link_fn).select(
            "doc_id",
            "n_shingles",
            F.coalesce("first.doc_id", "doc_id").alias("component_id"),
            *(
                [F.coalesce("n_links", F.lit(0)).alias("n_links")]
                if count_links
                else []
            ),
        )

    def deduplicate(self, documents: DataFrame) -> DataFrame:
        """Keep the row with the smallest id in each component, preserving all columns.

        Null ids sort last. Rows with the same id and text are duplicates even if they have no words.
        """
        key = unique_column_name(documents, "fingerprint")
        row_key = F.struct("doc_id", "text_hash")
        duplicates = materialize(
            self._classify(documents.select("doc_id", "text"), self._connecting_links)
            .groupBy(
                row_key.alias(key),
                (F.coalesce("first", row_key) == row_key).alias("is_first"),
            )
            .count()
            .filter("NOT is_first OR count > 1")
        )
        n_duplicates, n_repeated = duplicates.agg(
            F.count("*"), F.count_if("is_first")
        ).first()
        keyed = documents.withColumn(
            key, F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
        )
        deduped = keyed.join(
            broadcast_if_small(duplicates, 4 * n_duplicates), key, "left_anti"
        )
        if n_repeated:
            repeated = broadcast_if_small(duplicates.filter("is_first"), 4 * n_repeated)
            deduped = deduped.union(
                keyed.join(repeated, key, "left_semi").dropDuplicates([key])
            )
        return deduped.drop(key)

    def _classify(
        self, texts: DataFrame, link_fn: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Annotate each row with the ``n_links`` found and its component's ``first`` row, if any."""
        hashed = texts.withColumn("text_hash", F.xxhash64("text"))
        rows = materialize(fingerprint_shingle_sets(hashed, self.width))
        sets, colliding_ids = _deduplicate_sets(rows)
        # Postings store only half of the digest, so a few ids collide among billions of sets.
        if colliding_ids:
            fallback_id = F.when(F.col("set_id").isin(colliding_ids), F.col("spare_id"))
            rows = rows.withColumns(
                {
                    "set_id": F.coalesce(fallback_id, "set_id"),
                    "spare_id": F.col("set_id").bitwiseXOR(F.col("spare_id")),
                }
            )
            sets, unresolved_ids = _deduplicate_sets(rows)
            if unresolved_ids:
                raise RuntimeError(
                    f"unequal shingle sets share the spare ids {unresolved_ids}"
                )
        shared = materialize(
            filter_by_shared_tokens(
                texts, sets, self.width, self.min_percent, colliding_ids
            )
        )
        forest = materialize(
            link_fn(shared.withColumn("family", F.lit(NO_FAMILY).cast("long")))
        )
        linked_sets, n_linked = _summarize_linked_sets(sets, forest)
        return lookup(
            rows, linked_sets, ["set_id"], F.struct("doc_id", "text_hash"), 4 * n_linked
        )

    def _all_links(self, sets: DataFrame) -> DataFrame:
        groups = self._group(sets)
        return self._open(join_group_members(candidate_pairs(groups), groups))

    def _connecting_links(self, sets: DataFrame) -> DataFrame:
        """Find enough links to produce the exact components; link counts may be incomplete.

        Verifying adjacent groups connects most sets under a hot key. Those sets are regrouped as a
        family, which needs no more internal comparisons. All other candidates are still verified.
        """
        groups = self._group(sets)
        if (
            not groups.groupBy("key")
            .count()
            .filter(F.col("count") > self.flood_groups)
            .count()
        ):
            return self._open(join_group_members(candidate_pairs(groups), groups))
        chain_links = materialize(
            self._open(join_group_members(neighbouring_pairs(groups), groups))
        )
        groups = self._group(
            materialize(_assign_families(sets, chain_links, self.group_members))
        )
        remaining = materialize(cross_family_pairs(groups))
        return chain_links.union(
            self._open(join_group_members(remaining, groups, salted=True))
        )

    def _group(self, sets: DataFrame) -> DataFrame:
        """Group sets by their maximum token, since sets that share it are likely to be similar.

        The key excludes the rarest tokens, where near-duplicates differ. Range partitioning on the
        full sort order, rather than by key, spreads a hot key across many groups and tasks.
        """
        n_common = F.ceil(F.col("n_shingles") * self.min_percent / 100).cast("int")
        keyed = sets.withColumn(
            "key", F.array_max(F.slice("tokens", -n_common, n_common))
        )
        sort_columns = ("family", "key", "n_shingles", "set_id")

        def build_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            groups, n_tokens = [], 0
            for label, members in self._runs(batches):
                group = TokenGroup.of(members, self.min_percent)
                groups.append((*label, group))
                n_tokens += len(group.tokens)
                if n_tokens >= _TOKENS_PER_BATCH:
                    yield _to_batch(groups)
                    groups, n_tokens = [], 0
            if groups:
                yield _to_batch(groups)

        return materialize(
            keyed.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .mapInArrow(
                build_groups, f"family BIGINT, key BIGINT, members {TokenGroup.SCHEMA}"
            )
            .withColumn("group_id", F.col("members.set_ids")[0])
        )

    def _runs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[tuple[tuple, list[tuple]]]:
        """Split sorted sets into groups when the (family, key) label changes or a group is full."""
        members, n_tokens, group_label = [], 0, None
        for batch in batches:
            scalars = (
                batch[name].to_pylist() for name in ("set_id", "n_shingles", "copies")
            )
            labels = zip(batch["family"].to_pylist(), batch["key"].to_pylist())
            for label, token_list, *member in zip(labels, batch["tokens"], *scalars):
                tokens = token_list.values.to_numpy()
                is_full = (
                    len(members) == self.group_members
                    or n_tokens + len(tokens) > self.group_tokens
                )
                if members and (is_full or label != group_label):
                    yield group_label, members
                    members, n_tokens = [], 0
                members.append((*member, tokens))
                n_tokens = n_tokens + len(tokens)
                group_label = label
        if members:
            yield group_label, members

    def _open(self, pairs: DataFrame) -> DataFrame:
        """Verify group pairs, returning each linked set's root and link count within the pair."""

        def verify_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                groups = (
                    TokenGroup.from_column(batch[side]) for side in ("query", "target")
                )
                forests = [
                    _build_component_forest(*pair, self.min_percent)
                    for pair in zip(*groups)
                ]
                columns = np.concatenate(forests, axis=1)
                yield pa.record_batch(list(columns), ["set_id", "reaches", "n_links"])

        return pairs.mapInArrow(
            verify_pairs, "set_id BIGINT, reaches BIGINT, n_links BIGINT"
        )


def _deduplicate_sets(rows: DataFrame) -> tuple[DataFrame, list[int]]:
    """Return one row per ``set_id`` with its copy count and first row, plus any colliding ids."""
    precedence = F.struct(F.isnull("doc_id").alias("is_unnamed"), "doc_id", "text_hash")
    sets = materialize(
        rows.groupBy("set_id").agg(
            F.max("n_shingles").alias("n_shingles"),
            F.count("*").alias("copies"),
            F.min(precedence).alias("first"),
            (F.min("spare_id") != F.max("spare_id")).alias("is_contested"),
        )
    )
    collisions = collect_model_part(
        sets.filter("is_contested").select("set_id"), "the shared ids"
    )
    return sets.filter("n_shingles > 0"), [row.set_id for row in collisions]


def _to_batch(labelled_groups: list[tuple[int, int, TokenGroup]]) -> pa.RecordBatch:
    families, keys, groups = zip(*labelled_groups)
    members = TokenGroup.to_column(groups)
    return pa.record_batch({"family": families, "key": keys, "members": members})


def _assign_families(sets: DataFrame, forest: DataFrame, min_size: int) -> DataFrame:
    """Use each set's root in ``forest`` as its ``family`` if the component exceeds ``min_size``."""
    roots = connected_components(forest.select("set_id", "reaches")).toDF(
        "set_id", "root"
    )
    large_components = roots.groupBy("root").count().filter(F.col("count") >= min_size)
    family_ids = materialize(
        large_components.select("root", F.col("root").alias("family"))
    )
    members = lookup(
        roots, family_ids, ["root"], F.col("set_id"), 2 * family_ids.count()
    )
    families = members.drop("root").union(family_ids)
    return (
        sets.drop("family")
        .join(families, "set_id", "left")
        .fillna({"family": NO_FAMILY})
    )


def _build_component_forest(
    query: TokenGroup, target: TokenGroup, min_percent: int
) -> np.ndarray:
    """Return three rows for a group pair: linked set ids, smallest reachable ids and link counts."""
    src, dst = query.links_to(target, min_percent)
    if not len(src):
        return np.empty((3, 0), np.int64)
    set_ids, copies = query.set_ids, query.copies
    if query.set_ids[0] != target.set_ids[0]:
        dst = dst + len(set_ids)
        src, dst = np.concatenate([src, dst]), np.concatenate([dst, src])
        set_ids = np.concatenate([set_ids, target.set_ids])
        copies = np.concatenate([copies, target.copies])
    roots = set_ids.copy()
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, src, roots[dst])
    n_links = np.bincount(src, copies[dst], len(set_ids)).astype(np.int64)
    return np.stack([set_ids, roots, n_links])[:, n_links > 0]


def _summarize_linked_sets(sets: DataFrame, forest: DataFrame) -> tuple[DataFrame, int]:
    """Return linked sets with ``n_links`` and their component's ``first`` row, plus their count."""
    roots = connected_components(forest.select("set_id", "reaches")).toDF(
        "set_id", "root"
    )
    link_counts = forest.groupBy("set_id").agg(F.sum("n_links").alias("to_others"))
    linked = materialize(
        sets.join(link_counts, "set_id", "left")
        .join(roots, "set_id", "left")
        .select(
            "set_id",
            "first",
            F.coalesce("root", "set_id").alias("root"),
            (F.col("copies") - 1 + F.coalesce("to_others", F.lit(0))).alias("n_links"),
        )
        .filter("n_links > 0")
    )
    first_rows = linked.groupBy("root").agg(
        F.min("first").dropFields("is_unnamed").alias("first")
    )
    n_linked = linked.count()
    summary = lookup(
        linked.drop("first"), first_rows, ["root"], F.col("set_id"), 3 * n_linked
    )
    return summary.drop("root"), n_linked
