"""Inputs to the visit recommender: one row per visit, plus fixed features per code."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.domain import CODE_LISTS, KINDS, SOURCE_KINDS, VISIT_ORDER
from stepflow.functions.arrays import (
    deserialize_sparse_rows,
    slice_batches,
    serialize_batch,
    flatten_with_row_indices,
    to_lists,
    to_matrix,
    unpack,
)
from stepflow.functions.codes import code_set, known_codes
from stepflow.models.descent import Weights
from stepflow.models.passes import Block
from stepflow.models.visit_history import with_history
from stepflow.models.visit_network import N_ROLES, nudge_signs
from stepflow.operators import molecules
from stepflow.operators.graphs import ISOLATED, annotate_nodes
from stepflow.operators.ordering import (
    SEGMENT_COLUMNS,
    OrderedRows,
    position,
    previous_value,
)
from stepflow.session import run_concurrently
from stepflow.sizing import collect_model_part, hint_shuffle_join, require_model_size
from stepflow.sources.scratch import materialize

# Running the network on a visit costs about as much as sorting this many rows.
VISIT_COST = 40
# With its history, a visit takes about as much memory as this many ordinary rows.
VISIT_WIDTH = 10
# Small enough for the intermediate arrays to fit in the CPU cache.
CHUNK_SIZE = 512

_VISITS_PER_PACK = 4096


def build_visit_inputs(
    visits: DataFrame,
    sizes: Mapping[str, int],
    kind_graphs: DataFrame | None = None,
    carry: Sequence[str] = (),
) -> DataFrame:
    """Build and materialize one row per visit with all the features needed to score it.

    ``Diag``, ``Proc`` and ``Med`` are arrays of tokens, each encoding a code and its role in
    ``kind_graphs``; without graphs, every code is isolated. ``Med`` comes from the previous visit
    and ``history`` from all ``n_earlier`` prior visits; the visit's own drugs appear only in
    ``targets``. Columns in ``carry`` are passed through unchanged.
    """
    current_drugs = F.struct("med_codes", "Med_roles")
    ordered = OrderedRows.of(_with_roles(visits, kind_graphs), VISIT_ORDER, VISIT_COST)
    lagged = ordered.scan_groups(
        previous=previous_value(current_drugs), n_earlier=position()
    )
    segments = lagged.pieces().select(
        *VISIT_ORDER,
        *carry,
        "n_earlier",
        *SEGMENT_COLUMNS,
        *[
            _encode_tokens(CODE_LISTS[k], f"{k}_roles", sizes[k]).alias(k)
            for k in SOURCE_KINDS
        ],
        _encode_tokens("previous.med_codes", "previous.Med_roles", sizes["Med"]).alias(
            "Med"
        ),
        known_codes("Med", sizes["Med"]).alias("targets"),
    )
    previous_drugs = F.expr(f"transform(Med, token -> token div {N_ROLES})")
    segments = materialize(segments).withColumn("previous_drugs", previous_drugs)
    inputs = with_history(segments, sizes["Med"], ordered.n_tasks)
    return materialize(inputs.drop("previous_drugs", *SEGMENT_COLUMNS))


def unpack_visits(batch: pa.RecordBatch) -> Block:
    """Convert ``build_visit_inputs`` rows to the arrays that ``visit_network`` expects."""
    visits = {
        name: flatten_with_row_indices(batch[name]) for name in (*KINDS, "targets")
    }
    visits["history"] = deserialize_sparse_rows(batch["history"])
    if "nudge_signs" in batch.schema.names:
        visits["nudge_signs"] = to_matrix(
            batch["nudge_signs"], visits["history"].shape[1]
        )
    return visits


def pack_visits(inputs: DataFrame, fixed: Weights, by: Sequence[str] = ()) -> DataFrame:
    """Serialize ``build_visit_inputs`` rows and their ``nudge_signs`` for reuse across passes.

    Each ``packed`` value holds up to a few thousand visits with the same values in the integer
    columns ``by``. Input partitions should be sorted by those columns.
    """

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            boundaries = {
                int(i) + 1 for name in by for i in np.flatnonzero(np.diff(batch[name]))
            }
            groups = (
                batch[start:end]
                for start, end in pairwise([0, *sorted(boundaries), len(batch)])
            )
            for visits in slice_batches(groups, _VISITS_PER_PACK):
                signs = [
                    nudge_signs(fixed, unpack_visits(chunk))
                    for chunk in slice_batches([visits], CHUNK_SIZE)
                ]
                visits = visits.append_column(
                    "nudge_signs", to_lists(np.vstack(signs), pa.int8())
                )
                keys = {name: visits[name][:1] for name in by}
                yield pa.record_batch(
                    keys | {"packed": serialize_batch(visits.drop_columns(by))}
                )

    df = inputs.select("visit_id", "patient_id", *by, *KINDS, "targets", "history")
    return df.mapInArrow(
        pack_partition, df.select(*by).schema.toNullable().add("packed", "binary")
    )


def iter_packed_chunks(payloads: Iterable[bytes]) -> Iterator[pa.RecordBatch]:
    """Deserialize ``pack_visits`` payloads into chunks of visits for the network."""
    return slice_batches(map(unpack, payloads), CHUNK_SIZE)


def visit_runs(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Split ``build_visit_inputs`` or ``pack_visits`` rows into chunks for the network."""
    if "packed" in batch.schema.names:
        return iter_packed_chunks(payload.as_buffer() for payload in batch["packed"])
    return slice_batches([batch], CHUNK_SIZE)


def _with_roles(visits: DataFrame, kind_graphs: DataFrame | None) -> DataFrame:
    if kind_graphs is None:
        return visits.withColumns(
            {f"{kind}_roles": F.expr("cast(NULL AS array<int>)") for kind in KINDS}
        )
    role_aggs = [
        F.expr(f"first(roles) FILTER (WHERE kind = '{k}') AS {k}_roles") for k in KINDS
    ]
    roles = kind_graphs.withColumn("roles", annotate_nodes()["node_role"])
    roles = roles.groupBy("visit_id").agg(*role_aggs)
    return materialize(visits.join(hint_shuffle_join(roles), "visit_id", "left"))


def _encode_tokens(codes_col: str, roles_col: str, vocabulary_size: int) -> Column:
    def encode_token(code: Column, node_index: Column) -> Column:
        role = F.coalesce(F.get(roles_col, node_index), F.lit(ISOLATED))
        return F.when(code.between(0, vocabulary_size - 1), code * N_ROLES + role)

    return F.array_compact(F.transform(code_set(codes_col), encode_token))


def build_interaction_matrix(interactions: DataFrame, n_drugs: int) -> np.ndarray:
    """Collect the interactions between in-vocabulary drugs into a binary matrix."""
    require_model_size(interactions.sparkSession, n_drugs**2, "the interaction matrix")
    in_vocab = interactions.filter(
        f"least(med_a, med_b) >= 0 AND greatest(med_a, med_b) < {n_drugs}"
    )
    matrix = np.zeros((n_drugs, n_drugs))
    for pair in collect_model_part(in_vocab.distinct(), "the interaction table"):
        matrix[pair.med_a, pair.med_b] = 1
    return matrix


def build_placeholder_features(
    sizes: Mapping[str, int], n_features: int = 0
) -> Weights:
    """Build all-zero fixed code features for a recommender without molecule data."""
    features = {}
    for kind in KINDS:
        features[f"{kind}.features"] = np.zeros((sizes[kind], n_features))
        features[f"{kind}.is_linked"] = np.zeros(sizes[kind])
        features[f"{kind}.fallback"] = np.zeros(n_features)
    return features


def build_molecule_features(
    relevance: DataFrame, vocab: DataFrame, sizes: Mapping[str, int]
) -> Weights:
    """Build fixed code features from the molecule graphs, as one row of vector slots per code.

    A code's neighbours are the same in every visit, so the graph convolution's aggregation is
    precomputed once per code. A diagnosis or procedure has one slot per edge level, holding the
    mean embedding of its molecules at that level, and one for its own embedding. Level 0 covers all
    molecules and is the ``fallback`` for visits where no code of that kind has ``is_linked`` set.
    A drug has the unweighted and weighted sums over the complete graph of its molecules.
    """
    spark = vocab.sparkSession
    dim = molecules.get_embedding_dim(vocab)
    self_slot = molecules.EDGE_LEVELS + 1
    n_features = (self_slot + 1) * dim
    require_model_size(
        spark, sum(sizes[kind] for kind in KINDS) * n_features, "the code features"
    )

    links = molecules.build_molecule_links(relevance, sizes["Mole"])
    embeddings = molecules.get_molecule_embeddings(vocab)
    mean_embedding = F.transform(
        molecules.vector_sum("embedding", dim),
        lambda x: x / F.greatest(F.count("*"), F.lit(1)),
    )
    level_slots = (
        links.select("kind", "code", F.inline("links"))
        .join(embeddings, "mole_code")
        .groupBy("kind", "code", "edge_level")
        .agg(mean_embedding)
    )
    source_vocab = vocab.filter(F.col("kind").isin(*SOURCE_KINDS))
    self_slots = source_vocab.select("kind", "code", F.lit(self_slot), "embedding")
    drug_slots = molecules.pool_drug_embeddings(relevance, vocab, dim).selectExpr(
        "'Med'", "med_code", "posexplode(array(plain_sum, weighted_sum))"
    )
    slots = level_slots.union(self_slots).union(drug_slots)
    slot_rows, linked_codes, (global_mean,) = run_concurrently(
        spark,
        lambda: collect_model_part(slots, "the code features"),
        lambda: collect_model_part(links.select("kind", "code"), "the linked codes"),
        lambda: embeddings.agg(mean_embedding).first(),
    )
    features = build_placeholder_features(sizes, n_features)
    for kind, code, slot, vector in slot_rows:
        if 0 <= code < sizes[kind]:
            features[f"{kind}.features"][code, slot * dim : (slot + 1) * dim] = vector
    for kind, code in linked_codes:
        if 0 <= code < sizes[kind]:
            features[f"{kind}.is_linked"][code] = 1
    for kind in SOURCE_KINDS:
        features[f"{kind}.fallback"][:dim] = global_mean
    return features
