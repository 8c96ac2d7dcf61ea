"""Command-line interface for running jobs and for listing, querying and exporting warehouse tables."""

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Iterable, Sequence
from datetime import date
from functools import partial
from types import NoneType
from typing import get_args, get_origin

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

import fleetframe
from fleetframe.jobs import JOBS, Job
from fleetframe.plans.producer import DeliveryConflictError
from fleetframe.plans.status import measure_tables
from fleetframe.session import get_session
from fleetframe.sources.tables import MissingTableError
from fleetframe.sources.warehouse import Warehouse
from fleetframe.streaming.runtime import CannotResumeError, StreamSettings

_COMMON_PARAMETERS = ("spark", "data_dir", "output_dir", "settings")

logger = logging.getLogger(fleetframe.__name__)


def _get_job_specific_parameters(job: Job) -> list[inspect.Parameter]:
    parameters = inspect.signature(job).parameters.values()
    return [
        parameter
        for parameter in parameters
        if parameter.name not in _COMMON_PARAMETERS
    ]


def _accepts_parameter(job: Job, name: str) -> bool:
    return name in inspect.signature(job).parameters


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = JOBS[arguments.job]
    options = {
        parameter.name: getattr(arguments, parameter.name)
        for parameter in _get_job_specific_parameters(job)
    }
    if _accepts_parameter(job, "settings"):
        field_names = (field.name for field in dataclasses.fields(StreamSettings))
        options["settings"] = StreamSettings(
            **{name: getattr(arguments, name) for name in field_names}
        )
    if _accepts_parameter(job, "output_dir"):
        return job(spark, arguments.data, output_dir=arguments.output, **options)
    result_df = job(spark, arguments.data, **options)
    if arguments.output is None:
        return result_df
    return (
        Warehouse(spark, arguments.output)
        .report(arguments.job)
        .replace(result_df)
        .read()
    )


def _open_existing_warehouse(spark: SparkSession, root: str) -> Warehouse:
    warehouse = Warehouse(spark, root)
    if not warehouse.names():
        raise MissingTableError(f"there are no tables in {root}")
    return warehouse


def _list_tables(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = _open_existing_warehouse(spark, arguments.warehouse)
    table_names = warehouse.names()
    for name in table_names:
        for folder in warehouse.table(name).superseded_folders():
            logger.info("superseded, and free to expire: %s", folder)
    return measure_tables(
        spark, {name: partial(warehouse.read, name) for name in table_names}
    )


def _query(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    _open_existing_warehouse(spark, arguments.warehouse).register_views()
    return spark.sql(arguments.statement)


def _export(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    warehouse = _open_existing_warehouse(spark, arguments.warehouse)
    table_names = arguments.tables or warehouse.names()
    targets = [
        warehouse.export(name, arguments.schema, arguments.format)
        for name in table_names
    ]
    return measure_tables(
        spark, {target: partial(spark.table, target) for target in targets}
    )


def _add_options(group, parameters: Iterable[inspect.Parameter]) -> None:
    """Add an ``--option`` for each keyword parameter, inferring its type from the annotation."""
    for parameter in parameters:
        flag = "--" + parameter.name.replace("_", "-")
        (value_type,) = set(
            get_args(parameter.annotation) or [parameter.annotation]
        ) - {NoneType, ...}
        if value_type is bool:
            kwargs = {"action": argparse.BooleanOptionalAction}
        else:
            kwargs = {
                "type": date.fromisoformat if value_type is date else value_type,
                "metavar": value_type.__name__.upper(),
            }
        if get_origin(parameter.annotation) is tuple:
            kwargs["nargs"] = "+"
        group.add_argument(
            flag, default=parameter.default, help="default: %(default)s", **kwargs
        )


def _setting(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--master", help="for instance local[8]; leave it out under spark-submit"
    )
    common_parser.add_argument(
        "--conf", type=_setting, action="append", default=[], metavar="NAME=VALUE"
    )
    common_parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows to print (default: %(default)s)",
    )

    parser = argparse.ArgumentParser(prog="fleetframe", description=fleetframe.__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    run_parser = subparsers.add_parser("run", help="run a job; 'run --help' lists them")
    run_parser.set_defaults(command=_run_job)
    job_subparsers = run_parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        job_parser = job_subparsers.add_parser(
            name,
            parents=[common_parser],
            help=description.partition("\n")[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        job_parser.add_argument(
            "--data",
            required=True,
            help="a folder of input tables, a warehouse or catalog:SCHEMA",
        )
        job_parser.add_argument(
            "--output",
            required=_accepts_parameter(job, "output_dir"),
            help="the warehouse folder to write to",
        )
        _add_options(
            job_parser.add_argument_group("job options"),
            _get_job_specific_parameters(job),
        )
        if _accepts_parameter(job, "settings"):
            group = job_parser.add_argument_group(
                "stream options", inspect.getdoc(StreamSettings)
            )
            _add_options(group, inspect.signature(StreamSettings).parameters.values())

    tables_parser = subparsers.add_parser(
        "tables",
        parents=[common_parser],
        help="list a warehouse's tables and reports, with sizes",
    )
    tables_parser.add_argument("warehouse")
    tables_parser.set_defaults(command=_list_tables)

    sql_parser = subparsers.add_parser(
        "sql",
        parents=[common_parser],
        help="query a warehouse's tables, and reports_<name>, by name",
    )
    sql_parser.add_argument("warehouse")
    sql_parser.add_argument("statement")
    sql_parser.set_defaults(command=_query)

    export_parser = subparsers.add_parser(
        "export",
        parents=[common_parser],
        help="copy a warehouse's tables into the Spark catalog",
    )
    export_parser.add_argument("warehouse")
    export_parser.add_argument(
        "schema", help="an existing schema, for instance lake.telemetry"
    )
    export_parser.add_argument(
        "tables", nargs="*", help="default: all tables and reports"
    )
    export_parser.add_argument(
        "--format",
        default="parquet",
        help="a file format, or a table format such as iceberg",
    )
    export_parser.set_defaults(command=_export)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its result and return the exit status."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    spark = get_session(arguments.master, dict(arguments.conf))
    try:
        arguments.command(spark, arguments).show(arguments.show, truncate=False)
    except (
        MissingTableError,
        CannotResumeError,
        DeliveryConflictError,
        AnalysisException,
    ) as error:
        logger.error("%s", str(error).partition("\n")[0])
        return 1
    return 0
