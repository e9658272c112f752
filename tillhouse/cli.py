"""Command-line interface: one subcommand per job in ``Jobs``, plus ``query`` for ad hoc runs on raw tables."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from tillhouse import registry
from tillhouse.deployment import Deployment
from tillhouse.functions.times import Period
from tillhouse.jobs import STREAMS, Jobs
from tillhouse.plans.medallion import SUBJECTS
from tillhouse.session import build_session

_PERIOD_ARG_OPTIONS = {
    "type": Period.parse,
    "metavar": "FIRST..LAST",
    "help": "days to cover, such as 2025-07-01..2025-07-31",
}


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each job's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="Run the retail lakehouse's jobs and reports."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_job(job: Callable[..., None]) -> argparse.ArgumentParser:
        """Register a job subcommand. Extra arguments are passed to the job by keyword; omitted ones use its defaults."""
        name = job.__name__.replace("_", "-")
        help_text = job.__doc__
        subparser = subparsers.add_parser(
            name,
            help=help_text,
            description=help_text,
            argument_default=argparse.SUPPRESS,
        )
        subparser.add_argument(
            "--config", required=True, help="the deployment's TOML file"
        )
        subparser.add_argument("--env", help="environment to use instead of the file's")
        subparser.add_argument("--catalog", help="catalog to use instead of the file's")
        subparser.set_defaults(job=job)
        return subparser

    add_job(Jobs.load_and_refresh)
    add_job(Jobs.ingest_csv).add_argument(
        "--strict", action="store_true", help="hold back files whose header changed"
    )
    add_job(Jobs.ingest_till_exports)
    add_job(Jobs.ingest_documents)
    add_job(Jobs.ingest_topics)
    add_job(Jobs.dead_letters)
    add_job(Jobs.replay_dead_letters)
    add_job(Jobs.live_orders).add_argument(
        "--seconds", type=float, help="time after which the flow stops"
    )

    subparser = add_job(Jobs.archive_topics)
    subparser.add_argument(
        "--topics", dest="names", nargs="+", help="by default, orders and inventory"
    )
    subparser.add_argument(
        "--seconds", type=float, help="time after which the run stops; by default, 60"
    )

    subparser = add_job(Jobs.refresh)
    subparser.add_argument(
        "--record-sizes", action="store_true", help="log each table's size afterwards"
    )
    subparser.add_argument(
        "--subjects", nargs="+", choices=SUBJECTS, help="by default, all"
    )

    add_job(Jobs.refresh_returns)
    add_job(Jobs.merge_products)
    add_job(Jobs.repair_fact).add_argument("period", **_PERIOD_ARG_OPTIONS)
    add_job(Jobs.stream).add_argument("names", nargs="+", choices=STREAMS)

    subparser = add_job(Jobs.report)
    subparser.add_argument(
        "names",
        nargs="+",
        choices=registry.REPORTS,
        metavar="name",
        help="see the command 'queries'",
    )
    subparser.add_argument("--period", **_PERIOD_ARG_OPTIONS)

    add_job(Jobs.status)
    subparser = add_job(Jobs.show)
    subparser.add_argument("table")
    subparser.add_argument("--rows", type=int, help="by default, 20")

    subparser = subparsers.add_parser(
        "query", help="Run one query on a folder of raw tables."
    )
    subparser.add_argument(
        "name",
        choices=registry.QUERIES,
        metavar="name",
        help="see the command 'queries'",
    )
    subparser.add_argument("data_dir")
    subparser.add_argument("--period", **_PERIOD_ARG_OPTIONS)
    subparser.add_argument(
        "--output",
        help="new folder for the whole result as Parquet; else the first rows are shown",
    )
    subparsers.add_parser(
        "queries",
        help="List the queries. Those marked * also run on a lakehouse, with 'report'.",
    )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a CLI command, creating a Spark session if one is needed and not provided."""
    args = vars(build_parser().parse_args(argv))
    command = args.pop("command")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)

    if command == "queries":
        for name, query in registry.QUERIES.items():
            print(
                f"{name:32}{'*' if name in registry.REPORTS else ' '} {query.__doc__}"
            )
    elif command == "query":
        _run_query(spark or build_session("tillhouse query"), **args)
    else:
        _run_job(spark, **args)


def _run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    period: Period | None,
    output: str | None,
) -> None:
    result = registry.get_query(name, period)(spark, data_dir)
    if output:
        result.write.parquet(output)
    else:
        result.show()


def _run_job(
    spark: SparkSession | None,
    job: Callable[..., None],
    config: str,
    env: str | None = None,
    catalog: str | None = None,
    **job_kwargs: object,
) -> None:
    deployment = Deployment.load(config, env, catalog)
    spark = spark or build_session(
        f"tillhouse {job.__name__}", conf=deployment.spark_conf()
    )
    job(Jobs(spark, deployment), **job_kwargs)
