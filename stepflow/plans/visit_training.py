"""Train, save, evaluate and apply the visit recommender using a folder of input tables."""

from dataclasses import asdict, dataclass
from fractions import Fraction
from functools import cached_property, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepflow.models.descent import Weights, weights_from_table, weights_to_table
from stepflow.models.recommender import (
    Recommender,
    VisitTraining,
    recommendations,
    train_and_select_best,
)
from stepflow.models.visit_inputs import (
    build_placeholder_features,
    build_interaction_matrix,
    build_molecule_features,
    build_visit_inputs,
)
from stepflow.operators.evaluation import Resamples, paired_bootstrap
from stepflow.operators.graphs import build_acyclic_graphs
from stepflow.operators.review import EffectReview
from stepflow.operators.splits import is_training_patient
from stepflow.plans.molecule_matrices import read_molecule_relevance
from stepflow.plans.visit_artifacts import load_sizes_and_train_filter
from stepflow.session import run_concurrently
from stepflow.sources.store import Draft, Store, Version
from stepflow.sources.tables import read_table

RECOMMENDER = "recommender"
RECOMMENDATIONS = "recommendations"
RECOMMENDER_TEST = "recommender_test"
RECOMMENDER_COMPARISON = "recommender_comparison"
RECOMMENDATION_COLUMNS = ("visit_id", "patient_id", "probabilities", "recommended")


@dataclass(frozen=True)
class StoredRecommender:
    """A model and its ``setup`` metadata: settings, vocabulary sizes and patient ID ranges used."""

    model: Recommender
    setup: dict

    @classmethod
    def load(cls, version: Version) -> "StoredRecommender":
        weights, fixed = (
            weights_from_table(version.table(name)) for name in ("weights", "fixed")
        )
        return cls(Recommender(weights, fixed), version.document("setup"))

    def save(self, draft: Draft) -> None:
        run_concurrently(
            draft.spark,
            lambda: draft.write(
                "weights", weights_to_table(draft.spark, self.model.weights)
            ),
            lambda: draft.write(
                "fixed", weights_to_table(draft.spark, self.model.fixed)
            ),
        )
        draft.write_document("setup", self.setup)

    def is_unseen_patient(self) -> Column:
        """Return a predicate for patients outside the training and validation ID ranges."""
        predicates = (
            ~F.col("patient_id").between(*bounds)
            for bounds in self.setup["patients_used"]
        )
        return reduce(and_, predicates, F.lit(True))

    def inputs(self, visits: DataFrame, folder: str) -> DataFrame:
        """Build model inputs from complete patient histories and any graph edges in ``folder``."""
        return _prepare_inputs(
            visits, folder, self.setup["sizes"], self.setup["use_graphs"]
        )

    def score(self, visits: DataFrame, folder: str) -> DataFrame:
        """Build and score the ``inputs`` for complete patient histories."""
        return self.model.score(self.inputs(visits, folder))


@dataclass(frozen=True)
class TrainingData:
    """Prepared training data that is independent of run settings, so runs can share it."""

    inputs: DataFrame
    training: DataFrame
    held_out: DataFrame
    """Validation visits used to select the best epoch."""
    interactions: DataFrame
    sizes: dict[str, int]
    fixed: Weights
    use_graphs: bool

    @classmethod
    def prepare(
        cls, folder: str, store: Store, use_graphs: bool, test_share: Fraction
    ) -> "TrainingData":
        """Prepare model inputs and split them by patient.

        The first two thirds of patients form the training set, and the first ``test_share`` of the
        rest are reserved for testing. With ``use_graphs``, the features also include each code's
        molecules and causal role.
        """
        spark = store.spark
        visits = read_table(spark, folder, "patient_visits")
        vocab = read_table(spark, folder, "code_vocab")
        interactions = read_table(spark, folder, "drug_interactions")
        vocab_sizes, is_training = load_sizes_and_train_filter(spark, folder)

        def build_code_features() -> dict:
            if not use_graphs:
                return build_placeholder_features(vocab_sizes)
            return build_molecule_features(
                read_molecule_relevance(folder, store), vocab, vocab_sizes
            )

        repartitioned_visits = read_table(spark, folder, "patient_visits", spread=True)
        review_arrays, features, interaction_matrix, inputs = run_concurrently(
            spark,
            lambda: EffectReview.fit(
                repartitioned_visits.filter(is_training), vocab_sizes
            ).as_arrays(),
            build_code_features,
            lambda: build_interaction_matrix(interactions, vocab_sizes["Med"]),
            lambda: _prepare_inputs(visits, folder, vocab_sizes, use_graphs),
        )
        fixed = review_arrays | features | {"interactions": interaction_matrix}
        training = inputs.filter(is_training)
        held_out = inputs.filter(~is_training)
        if test_share:
            held_out = held_out.filter(~is_training_patient(held_out, test_share))
        return cls(
            inputs, training, held_out, interactions, vocab_sizes, fixed, use_graphs
        )

    def describe(
        self, model: Recommender, settings: VisitTraining
    ) -> StoredRecommender:
        """Attach setup metadata to a model trained on this data so it can be saved."""
        setup = {
            "sizes": self.sizes,
            "use_graphs": self.use_graphs,
            "patients_used": self._ranges,
        }
        return StoredRecommender(model, setup | asdict(settings))

    @cached_property
    def _ranges(self) -> list[list[int]]:
        bounds = F.min("patient_id"), F.max("patient_id")
        id_ranges = self.training.agg(*bounds).union(self.held_out.agg(*bounds))
        return sorted(map(list, id_ranges.dropna().collect()))


@dataclass(frozen=True)
class TrainingRun:
    """A published recommender and the prepared visit inputs used to build it."""

    version: Version
    model: Recommender
    inputs: DataFrame
    held_out: DataFrame


def train_recommender(
    folder: str,
    store: Store,
    settings: VisitTraining = VisitTraining(),
    use_graphs: bool = False,
    test_share: Fraction = Fraction(0),
) -> TrainingRun:
    """Train on ``TrainingData.prepare`` output and publish the best epoch by validation score.

    Patients in ``test_share`` are excluded and reserved for ``assess_recommender``. The output
    contains the model, the ``epochs`` table and the ``best_epoch`` document.
    """
    data = TrainingData.prepare(folder, store, use_graphs, test_share)
    model, best_epoch, epochs = train_and_select_best(
        data.training,
        data.held_out,
        data.interactions,
        data.sizes,
        data.fixed,
        settings,
    )
    with store.replace(RECOMMENDER) as draft:
        run_concurrently(
            store.spark,
            lambda: data.describe(model, settings).save(draft),
            lambda: draft.write("epochs", epochs),
        )
        best_row = epochs.filter(F.col("epoch_no") == best_epoch).first()
        draft.write_document("best_epoch", best_row.asDict(recursive=True))
    return TrainingRun(draft, model, data.inputs, data.held_out)


def score_visits(
    folder: str, store: Store, unseen_only: bool = False, model: str = RECOMMENDER
) -> DataFrame:
    """Score the visits in ``folder`` with the stored ``model``, for use with ``evaluation``.

    With ``unseen_only``, patients used for training or validation are excluded.
    """
    recommender = StoredRecommender.load(store.open(model))
    visits = read_table(store.spark, folder, "patient_visits")
    return recommender.score(
        visits.filter(recommender.is_unseen_patient()) if unseen_only else visits,
        folder,
    )


def assess_recommender(folder: str, store: Store, model: str = RECOMMENDER) -> Version:
    """Evaluate a stored model on bootstrap resamples of the unseen patients in ``folder``.

    Publishes a ``report`` with each metric's mean and spread, along with the underlying data: the
    scored ``visits`` and each patient's ``draws`` per resample.
    """
    interactions = read_table(store.spark, folder, "drug_interactions")
    version = store.open(model)
    recommender = StoredRecommender.load(version)
    visits = read_table(store.spark, folder, "patient_visits")
    inputs = recommender.inputs(visits.filter(recommender.is_unseen_patient()), folder)
    with store.replace(RECOMMENDER_TEST) as draft:
        draft.notes[model] = version.run_id
        _, resamples = run_concurrently(
            store.spark,
            lambda: draft.write("visits", recommender.model.score(inputs)),
            lambda: Resamples.of(
                recommender.model.measure(inputs, interactions), interactions
            ),
        )
        run_concurrently(
            store.spark,
            lambda: draft.write(
                "draws", resamples.patients.select("patient_id", "draws")
            ),
            lambda: draft.write("report", resamples.report()),
        )
    return draft


def compare_recommenders(
    folder: str, store: Store, baseline: str, challenger: str, n_resamples: int = 50
) -> Version:
    """Compare two stored models with ``paired_bootstrap`` and publish the ``report``.

    Uses only the patients in ``folder`` that neither model saw during training or validation.
    Neither model is retrained.
    """
    versions = {name: store.open(name) for name in (baseline, challenger)}
    baseline_model, challenger_model = (
        StoredRecommender.load(versions[name]) for name in (baseline, challenger)
    )
    visits = read_table(store.spark, folder, "patient_visits")
    unseen_visits = visits.filter(
        baseline_model.is_unseen_patient() & challenger_model.is_unseen_patient()
    )
    interactions = read_table(store.spark, folder, "drug_interactions")

    def compute_metrics(recommender: StoredRecommender) -> DataFrame:
        return recommender.model.measure(
            recommender.inputs(unseen_visits, folder), interactions
        )

    metrics = run_concurrently(
        store.spark,
        lambda: compute_metrics(baseline_model),
        lambda: compute_metrics(challenger_model),
    )
    with store.replace(RECOMMENDER_COMPARISON) as draft:
        draft.notes.update({name: version.run_id for name, version in versions.items()})
        draft.write("report", paired_bootstrap(*metrics, interactions, n_resamples))
    return draft


def recommend(folder: str, store: Store, model: str = RECOMMENDER) -> Version:
    """Publish a stored model's ``recommendations`` for every visit in ``folder``."""
    with store.replace(RECOMMENDATIONS) as draft:
        recommended = recommendations(score_visits(folder, store, model=model))
        draft.write("recommendations", recommended.select(*RECOMMENDATION_COLUMNS))
    return draft


def _prepare_inputs(
    visits: DataFrame, folder: str, vocab_sizes: dict[str, int], use_graphs: bool
) -> DataFrame:
    if not use_graphs:
        return build_visit_inputs(visits, vocab_sizes)
    edges = read_table(visits.sparkSession, folder, "visit_edges")
    return build_visit_inputs(visits, vocab_sizes, build_acyclic_graphs(edges, visits))
