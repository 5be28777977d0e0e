"""Command-line interface: ``python -m stepflow.llm <job> ... --out <new folder>``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Sequence
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from stepflow.llm import queries
from stepflow.llm.fixity import FixityTrees
from stepflow.session import session_builder


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    return args.query(spark, args.tables)


def _audit(spark: SparkSession, args: Namespace) -> DataFrame:
    folders = dict(replica.split("=", 1) for replica in args.replicas)
    return FixityTrees.of_folders(spark, folders).audit(args.trusted)


def _build_parser() -> ArgumentParser:
    output_parser = ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--out", required=True, help="new folder for the result, as Parquet"
    )
    parser = ArgumentParser(prog="stepflow.llm", description="Jobs on text corpora.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, query in getmembers(queries, isfunction):
        if query.__module__ == queries.__name__:
            job_parser = subparsers.add_parser(
                name, parents=[output_parser], help=query.__doc__.replace("%", "%%")
            )
            job_parser.add_argument(
                "--tables", required=True, help="folder of <name>.parquet tables"
            )
            job_parser.set_defaults(run=_query, query=query)
    job_parser = subparsers.add_parser(
        "audit", parents=[output_parser], help="Locate damage among WARC replicas."
    )
    job_parser.add_argument("replicas", nargs="+", metavar="name=folder")
    job_parser.add_argument(
        "--trusted", help="the replica that is right; without it, the majority is"
    )
    job_parser.set_defaults(run=_audit)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    args.run(session_builder().getOrCreate(), args).write.parquet(args.out)
