"""Build and store the visit artifacts: training matrix, graphs, effects and relevance."""

from collections.abc import Callable
from fractions import Fraction
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stepflow.operators.cooccurrence import (
    compute_code_drug_relevance,
    compute_risk_differences,
    to_wide_matrix,
)
from stepflow.operators.graphs import build_acyclic_graphs
from stepflow.operators.splits import TRAIN_SHARE, is_training_patient
from stepflow.operators.structure import learn_acyclic_graphs
from stepflow.operators.visits import (
    build_one_hot_labels,
    encode_one_hot_sparse,
    get_vocabulary_sizes,
)
from stepflow.session import run_concurrently
from stepflow.sources.scratch import materialize
from stepflow.sources.store import Draft, Store, Version
from stepflow.sources.tables import fingerprint, read_table, table_path

MATRIX = "matrix"
GRAPHS = "graphs"
LEARNED_GRAPHS = "learned_graphs"
EFFECTS = {"Diag": "diag_effects", "Proc": "proc_effects"}
RELEVANCE = "relevance"
WIDE_RELEVANCE = "wide_relevance"


def load_sizes_and_train_filter(
    spark: SparkSession, folder: str, train_share: Fraction = TRAIN_SHARE
) -> tuple[dict[str, int], Column]:
    """Return the vocabulary sizes and the training-visit filter for the tables in ``folder``."""
    return run_concurrently(
        spark,
        lambda: get_vocabulary_sizes(read_table(spark, folder, "code_vocab")),
        lambda: is_training_patient(
            read_table(spark, folder, "patient_visits"), train_share
        ),
    )


class VisitArtifacts:
    """A single run that builds artifacts from the tables in ``folder``, reusing up-to-date ones.

    Each artifact records the fingerprints of its input files and, where relevant, ``train_share``.
    It is rebuilt when any of these change.
    """

    def __init__(self, folder: str, store: Store, train_share: Fraction = TRAIN_SHARE):
        self.folder = folder
        self.store = store
        self.train_share = train_share
        self.outcomes: dict[str, str] = {}
        """For each artifact asked for so far, 'built' or 'reused'."""
        self._fingerprints: dict[str, str] = {}

    def prepare(self, learn_graphs: bool = False) -> dict[str, Version]:
        """Build or reuse the matrix, proposed or learned graphs, then both effect matrices."""
        graphs = (
            {LEARNED_GRAPHS: self.learned_graphs}
            if learn_graphs
            else {GRAPHS: self.graphs}
        )
        effects = {name: partial(self.effects, kind) for kind, name in EFFECTS.items()}
        return {
            name: builder()
            for name, builder in {MATRIX: self.matrix, **graphs, **effects}.items()
        }

    def matrix(self) -> Version:
        """Build or reuse the training visits' one-hot matrix, stored as ``rows`` and ``labels``."""

        def build(draft: Draft) -> None:
            vocab_sizes, is_training = self._sizes_and_split
            run_concurrently(
                self.store.spark,
                lambda: draft.write(
                    "rows",
                    encode_one_hot_sparse(
                        self._read("patient_visits").filter(is_training), vocab_sizes
                    ),
                ),
                lambda: draft.write(
                    "labels",
                    build_one_hot_labels(self._read("code_vocab"), vocab_sizes),
                ),
            )

        return self._ensure(MATRIX, self._training_inputs(), build)

    def graphs(self) -> Version:
        """Build or reuse the ``graphs`` table from the proposed edges; see ``read_graph``."""

        def build(draft: Draft) -> None:
            _write_graphs(
                draft,
                build_acyclic_graphs(
                    self._read("visit_edges"), self._read("patient_visits")
                ),
            )

        inputs = {
            name: self._fingerprint(name) for name in ("patient_visits", "visit_edges")
        }
        return self._ensure(GRAPHS, inputs, build)

    def learned_graphs(self) -> Version:
        """Build or reuse the ``graphs`` table learned from training visits; see ``read_graph``."""

        def build(draft: Draft) -> None:
            vocab_sizes, is_training = self._sizes_and_split
            visits = self._read("patient_visits", spread=True)
            _write_graphs(draft, learn_acyclic_graphs(visits, is_training, vocab_sizes))

        return self._ensure(LEARNED_GRAPHS, self._training_inputs(), build)

    def effects(self, kind: str) -> Version:
        """Build or reuse the ``effects`` table for codes of the given ``kind`` and all drugs."""

        def build(draft: Draft) -> None:
            draft.write("effects", self._all_effects.filter(F.col("kind") == kind))

        return self._ensure(EFFECTS[kind], self._training_inputs(), build)

    def _ensure(
        self, name: str, inputs: dict[str, str], build: Callable[[Draft], None]
    ) -> Version:
        version = self.store.read_or_build(name, inputs, build)
        self.outcomes[name] = "built" if isinstance(version, Draft) else "reused"
        return version

    def _training_inputs(self) -> dict[str, str]:
        fingerprints = {
            name: self._fingerprint(name) for name in ("patient_visits", "code_vocab")
        }
        return fingerprints | {"train_share": str(self.train_share)}

    def _fingerprint(self, name: str) -> str:
        if name not in self._fingerprints:
            self._fingerprints[name] = fingerprint(
                self.store.spark, table_path(self.folder, name)
            )
        return self._fingerprints[name]

    def _read(self, name: str, spread: bool = False) -> DataFrame:
        return read_table(self.store.spark, self.folder, name, spread)

    @cached_property
    def _all_effects(self) -> DataFrame:
        """Diagnosis and procedure effects, computed in a single scan of the visits."""
        vocab_sizes, is_training = self._sizes_and_split
        training_visits = self._read("patient_visits", spread=True).filter(is_training)
        return materialize(compute_risk_differences(training_visits, vocab_sizes))

    @cached_property
    def _sizes_and_split(self) -> tuple[dict[str, int], Column]:
        return load_sizes_and_train_filter(
            self.store.spark, self.folder, self.train_share
        )


def _write_graphs(draft: Draft, graphs: DataFrame) -> None:
    draft.write(
        "graphs", graphs.sortWithinPartitions("kind", "visit_id"), partition_by=["kind"]
    )


def read_graph(version: Version, visit_id: int, kind: str) -> DataFrame:
    """Read one graph, pruning partitions by ``kind`` and skipping pages by sorted ``visit_id``."""
    return version.table("graphs").filter(
        (F.col("kind") == kind) & (F.col("visit_id") == visit_id)
    )


def build_relevance(visits: DataFrame, vocab: DataFrame, store: Store) -> Version:
    """Publish the ``relevance`` table, partitioned by kind."""
    with store.replace(RELEVANCE) as draft:
        draft.write(
            "relevance",
            compute_code_drug_relevance(visits, get_vocabulary_sizes(vocab)),
            partition_by=["kind"],
        )
    return draft


def export_wide_relevance(visits: DataFrame, vocab: DataFrame, store: Store) -> Version:
    """Publish the ``matrices`` table: one labelled matrix per kind, with one column per drug."""
    vocab_sizes = get_vocabulary_sizes(vocab)
    with store.replace(WIDE_RELEVANCE) as draft:
        matrices = to_wide_matrix(
            compute_code_drug_relevance(visits, vocab_sizes),
            "relevance",
            vocab_sizes["Med"],
        )
        draft.write("matrices", matrices, partition_by=["kind"])
    return draft
