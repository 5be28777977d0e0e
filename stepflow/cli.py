"""The command line: ``python -m stepflow <job> ...``, or the same file under ``spark-submit``."""

import logging
from argparse import ArgumentParser, BooleanOptionalAction, Namespace
from collections.abc import Callable, Sequence
from dataclasses import fields, replace
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stepflow.models.recommender import VisitTraining
from stepflow.models.step_network import StepTraining
from stepflow.operators.backtest import THRESHOLDS
from stepflow.operators.visits import get_vocabulary_sizes
from stepflow.plans import (
    csv_handover,
    feature_inference,
    linear_models,
    model_monitoring,
    molecule_matrices,
    preprocess,
    step_table,
    step_workflow,
    visit_artifacts,
    visit_runs,
    visit_table,
    visit_training,
)
from stepflow.queries.catalog import all_queries
from stepflow.session import session_builder
from stepflow.sources.csv_export import read_export
from stepflow.sources.store import Store
from stepflow.sources.tables import read_table
from stepflow.streaming.catalog import STREAMS, start_stream

_PATH_ARG_HELP = {
    "export": "CSV file or folder of treatment records",
    "tables": "folder with the input tables, each as <name>.parquet",
    "inbox": "folder in which Parquet files arrive",
    "to": "folder that gets a subfolder for each table",
    "store": "folder for the outputs",
}
_GOAL_ARG_OPTIONS = dict(
    type=float, nargs=2, action="append", default=[], metavar=("RATE", "COEFFICIENT")
)


def _read_records_for_model(model: str, args: Namespace, store: Store) -> DataFrame:
    """The export, with the features that a stored model knows as categories read as text."""
    cleaner = preprocess.StepEncoder.load(store.open(model)).cleaner
    return read_export(store.spark, args.export, cleaner.categories)


def _read_input_table(args: Namespace, store: Store, name: str) -> DataFrame:
    return read_table(store.spark, args.tables, name)


def _build_training_config(args: Namespace, kind: type) -> StepTraining | VisitTraining:
    return kind(
        **{setting.name: getattr(args, setting.name) for setting in fields(kind)}
    )


def _quickstart(args: Namespace, store: Store) -> None:
    """run or resume the whole step workflow, from export to trained network"""
    step_workflow.run_step_workflow(
        args.export, store, _build_training_config(args, StepTraining), args.until
    )
    if args.until == step_workflow.STEP_MODEL:
        step_workflow.workflow_summary(store).show(vertical=True)


def _preprocess(args: Namespace, store: Store) -> None:
    """turn an export into the step table, model files and dictionaries"""
    if args.csv:
        preprocess.preprocess_export_to_csv(args.export, store)
    else:
        preprocess.preprocess_export(args.export, store, args.keep_step_time)


def _export_csv(args: Namespace, store: Store) -> None:
    """write the preprocessed tables as CSV at fixed paths, in place of earlier ones"""
    csv_handover.export_preprocessed(store, args.to)


def _infer_features(args: Namespace, store: Store) -> None:
    """find which columns of any export are numbers and which text, then fill and encode them"""
    stored = feature_inference.clean_undeclared_export(args.export, store)
    for feature, description in stored.document("features").items():
        print(feature, description)


def _step_relevance(args: Namespace, store: Store) -> None:
    """relate the named features of the preprocessed steps to their drugs"""
    step_workflow.build_step_relevance(store)


def _step_effects(args: Namespace, store: Store) -> None:
    """estimate the adjusted effects of the preprocessed steps' named features"""
    step_workflow.build_adjusted_effects(store)


def _step_train(args: Namespace, store: Store) -> None:
    """train the step network on the preprocessed steps"""
    step_workflow.train_step_model(
        store, _build_training_config(args, StepTraining), args.effect_bias
    )
    step_workflow.validate_step_model(store).show(vertical=True)


def _step_predict(args: Namespace, store: Store) -> None:
    """apply the trained step network to the records of another export"""
    step_workflow.predict_records(
        _read_records_for_model(step_workflow.STEP_MODEL, args, store), store
    )


def _linear_fit(args: Namespace, store: Store) -> None:
    """fit a logistic model per drug and a ridge model of the step time"""
    linear_models.fit_linear_models(read_export(store.spark, args.export), store)


def _linear_score(args: Namespace, store: Store) -> None:
    """apply the stored linear models to the records of an export"""
    linear_models.score_records(
        _read_records_for_model(linear_models.LINEAR_MODELS, args, store), store
    )


def _next_step(args: Namespace, store: Store) -> None:
    """recommend the coming step of each record of an export with the stored linear models"""
    linear_models.recommend_for_export(args.export, store, args.threshold)


def _backtest(args: Namespace, store: Store) -> None:
    """hold the stored linear models' recommendations against the steps of an export"""
    records = _read_records_for_model(linear_models.LINEAR_MODELS, args, store)
    report = model_monitoring.backtest_next_steps(
        records, store, args.thresholds
    ).table("report")
    report.orderBy("situation", "threshold").show(report.count())


def _drift(args: Namespace, store: Store) -> None:
    """show how an export departs from the records that the linear models were fitted on"""
    records = _read_records_for_model(linear_models.LINEAR_MODELS, args, store)
    stored = model_monitoring.measure_drift(records, store)
    stored.table("input_shifts").orderBy(F.abs("mean_z").desc()).show()
    stored.table("unseen_values").orderBy(F.desc("n_records")).show()


def _load_export(args: Namespace, store: Store) -> None:
    """merge an export into the growing step table"""
    step_table.load_csv_export(args.export, args.number, store)


def _visit_artifacts(args: Namespace, store: Store) -> None:
    """build whichever of training matrix, graphs and effects is missing or stale"""
    artifacts = visit_artifacts.VisitArtifacts(args.tables, store, args.train_share)
    artifacts.prepare(learn_graphs=args.learn_graphs)


def _visit_relevance(args: Namespace, store: Store) -> None:
    """relate diagnoses and procedures to drugs over all visits"""
    build = (
        visit_artifacts.export_wide_relevance
        if args.wide
        else visit_artifacts.build_relevance
    )
    build(
        _read_input_table(args, store, "patient_visits"),
        _read_input_table(args, store, "code_vocab"),
        store,
    )


def _molecule_relevance(args: Namespace, store: Store) -> None:
    """derive each code's molecule weights from prescriptions and drug compositions"""
    stored = molecule_matrices.build_molecule_relevance(args.tables, store)
    stored.table("unmatched").groupBy("reason").count().show()


def _merge_deliveries(args: Namespace, store: Store) -> None:
    """merge the deliveries into the stored visit table and refresh its relevance"""
    sizes = get_vocabulary_sizes(_read_input_table(args, store, "code_vocab"))
    if store.latest(visit_table.VISIT_TABLE) is None:
        visit_table.create_visit_table(
            _read_input_table(args, store, "patient_visits"), store, sizes
        )
    visit_table.merge_deliveries(
        _read_input_table(args, store, "record_deliveries"), sizes, store
    )


def _visit_train(args: Namespace, store: Store) -> None:
    """train the visit recommender and keep its best epoch"""
    settings = _build_training_config(args, VisitTraining)
    run = visit_training.train_recommender(
        args.tables, store, settings, args.graphs, args.test_share
    )
    run.version.table("epochs").drop("batches").orderBy("epoch_no").show(
        settings.n_epochs
    )


def _visit_runs(args: Namespace, store: Store) -> None:
    """train the visit recommender once per interaction goal, into a common log"""
    shared = _build_training_config(args, VisitTraining)
    runs = [
        replace(
            shared,
            run_id=run_id,
            target_interaction_rate=rate,
            interaction_coefficient=factor,
        )
        for run_id, (rate, factor) in enumerate(args.goal, start=shared.run_id)
    ]
    log = visit_runs.train_runs(
        args.tables, store, runs or [shared], args.graphs, args.test_share, args.resume
    )
    visit_runs.compare_runs(log).filter("is_best").orderBy("run_id").show()
    print(f"for the reports on this log, pass --tables {log.path}")


def _visit_test(args: Namespace, store: Store) -> None:
    """test the stored recommender on patients who neither trained nor chose it"""
    visit_training.assess_recommender(args.tables, store, args.model).table(
        "report"
    ).show()


def _visit_compare(args: Namespace, store: Store) -> None:
    """test two stored recommenders on the same resamples of patients that neither has seen"""
    stored = visit_training.compare_recommenders(
        args.tables, store, args.baseline, args.challenger
    )
    stored.table("report").show()


def _recommend(args: Namespace, store: Store) -> None:
    """recommend drugs for every visit with the stored recommender"""
    visit_training.recommend(args.tables, store, args.model)


def _stream(args: Namespace, store: Store) -> None:
    """keep an output current from arriving files"""
    streams = start_stream(
        args.name, args.inbox, args.tables, store, args.interval, args.max_files
    )
    for stream in streams:
        stream.awaitTermination()


def _query(args: Namespace, store: Store) -> None:
    """answer a ready-made query, store the result and show its first rows"""
    with store.replace(args.name) as draft:
        draft.write("result", all_queries()[args.name](store.spark, args.tables))
    draft.table("result").show()


def _expired(args: Namespace, store: Store) -> None:
    """list the folders that only old versions of an output use, for removal"""
    for path in store.expired_paths(args.output, args.keep):
        print(path)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="stepflow", description="Jobs on treatment steps and visits."
    )
    jobs = parser.add_subparsers(required=True, metavar="job")

    def job(run: Callable, *paths: str, settings: type | None = None) -> Callable:
        options = jobs.add_parser(
            run.__name__.strip("_").replace("_", "-"), help=run.__doc__
        )
        options.set_defaults(run=run)
        for path in (*paths, "store"):
            options.add_argument(f"--{path}", required=True, help=_PATH_ARG_HELP[path])
        for setting in fields(settings) if settings else ():
            how = (
                {"action": BooleanOptionalAction}
                if setting.type is bool
                else {"type": setting.type}
            )
            options.add_argument(
                f"--{setting.name.replace('_', '-')}", default=setting.default, **how
            )
        return options.add_argument

    option = job(_quickstart, "export", settings=StepTraining)
    option("--until", choices=step_workflow.STAGES, default=step_workflow.STEP_MODEL)
    option = job(_preprocess, "export")
    option("--csv", action="store_true", help="write the smaller set of flat CSV files")
    option(
        "--keep-step-time",
        action="store_true",
        help="leave a step's own time among its inputs",
    )
    job(_export_csv, "to")
    job(_infer_features, "export")
    job(_step_relevance)
    job(_step_effects)
    option = job(_step_train, settings=StepTraining)
    option("--effect-bias", action=BooleanOptionalAction, default=True)
    job(_step_predict, "export")
    job(_linear_fit, "export")
    job(_linear_score, "export")
    option = job(_next_step, "export")
    option(
        "--threshold",
        type=float,
        default=0.5,
        help="the probability that recommends a drug",
    )
    option = job(_backtest, "export")
    option(
        "--thresholds",
        type=float,
        nargs="+",
        default=THRESHOLDS,
        help="those to compare",
    )
    job(_drift, "export")
    option = job(_load_export, "export")
    option(
        "--number", type=int, required=True, help="the export's number in the series"
    )
    option = job(_visit_artifacts, "tables")
    option("--train-share", type=Fraction, default=visit_artifacts.TRAIN_SHARE)
    option(
        "--learn-graphs",
        action="store_true",
        help="search for edges instead of reading them",
    )
    option = job(_visit_relevance, "tables")
    option("--wide", action="store_true", help="write a column per drug")
    job(_molecule_relevance, "tables")
    job(_merge_deliveries, "tables")
    one = job(_visit_train, "tables", settings=VisitTraining)
    several = job(_visit_runs, "tables", settings=VisitTraining)
    several(
        "--goal",
        **_GOAL_ARG_OPTIONS,
        help="once for each run; their ids count up from --run-id",
    )
    several(
        "--resume",
        action="store_true",
        help="let runs in mini-batches go on after a stop",
    )
    for option in (one, several):
        option(
            "--graphs",
            action="store_true",
            help="also use molecule graphs and causal roles",
        )
        option(
            "--test-share",
            type=Fraction,
            default=0,
            help="of held-out patients, to test on",
        )
    for option in (job(_visit_test, "tables"), job(_recommend, "tables")):
        option(
            "--model",
            default=visit_training.RECOMMENDER,
            help="such as recommender_run_2",
        )
    option = job(_visit_compare, "tables")
    option("baseline", help="such as recommender_run_1")
    option("challenger", help="such as recommender_run_2")
    option = job(_stream, "inbox", "tables")
    option("name", choices=STREAMS)
    option(
        "--interval",
        help="such as '1 minute'; without it, stop when all files are done",
    )
    option("--max-files", type=int, help="the most files to take into one batch")
    option = job(_query, "tables")
    option(
        "name",
        choices=sorted(all_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    option = job(_expired)
    option("output", help="the name of an output in the store")
    option(
        "--keep",
        type=int,
        default=2,
        help="how many of the newest versions stay readable",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("stepflow").setLevel(logging.INFO)
    args.run(args, Store(session_builder().getOrCreate(), args.store))
