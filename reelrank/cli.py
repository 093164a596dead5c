"""Command-line interface: one subcommand per job, with the job's parameters as options."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import fields, is_dataclass
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from reelrank.plans import (
    content,
    documents,
    history,
    loading,
    neighbors,
    refresh,
    replay,
    scoring,
    statistics,
    training,
)
from reelrank.session import open_session
from reelrank.sources.warehouse import Warehouse
from reelrank.streaming import ingest, recents, recommender, retraining, serving
from reelrank.streaming import statistics as live_statistics

Job = Callable[..., DataFrame]

BATCH_MODULES = (
    refresh,
    loading,
    documents,
    history,
    statistics,
    training,
    scoring,
    neighbors,
    content,
    replay,
)
STREAM_MODULES = (ingest, live_statistics, recents, recommender, serving, retraining)
JOB_MODULES = (*BATCH_MODULES, *STREAM_MODULES)

KEY_VALUE_OPTION = {
    "action": "append",
    "default": [],
    "metavar": "KEY=VALUE",
    "type": lambda text: text.split("=", 1),
}


def discover_jobs(modules: Sequence[ModuleType] = JOB_MODULES) -> dict[str, Job]:
    """Return the functions defined in ``modules`` whose first two parameters are ``spark`` and ``source``."""
    return {
        name: func
        for module in modules
        for name, func in vars(module).items()
        if inspect.isfunction(func) and func.__module__ == module.__name__
        if list(inspect.signature(func).parameters)[:2] == ["spark", "source"]
    }


def build_parser(
    modules: Sequence[ModuleType] = JOB_MODULES, program: str = "reelrank"
) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run a job on Spark.")
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)

    def add_command(name: str, func: Callable) -> argparse.ArgumentParser:
        description = inspect.getdoc(func).replace("``", "")
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.add_argument(
            "--source", required=True, help="the folder of input tables"
        )
        subparser.add_argument("--conf", help="a Spark setting", **KEY_VALUE_OPTION)
        return subparser

    for name, job in discover_jobs(modules).items():
        subparser = add_command(name, job)
        subparser.set_defaults(run=run_job, job=job)
        if "output" in inspect.signature(job).parameters:
            subparser.add_argument(
                "--output", required=True, help="the folder to publish tables in"
            )
        for option, default in _get_job_parameters(job).items():
            if is_dataclass(default):
                for field in fields(default):
                    _add_option(subparser, field.name, field.default)
            else:
                _add_option(subparser, option, default)
        _add_result_options(subparser)

    subparser = add_command("sql", run_sql)
    subparser.set_defaults(run=run_sql)
    subparser.add_argument("statement")
    _add_result_options(subparser)
    add_command("unused_files", list_unused_files).set_defaults(run=list_unused_files)
    return parser


def run_job(spark: SparkSession, arguments: argparse.Namespace) -> None:
    options = vars(arguments)
    job_kwargs = {
        name: (
            type(default)(
                **{field.name: options[field.name] for field in fields(default)}
            )
            if is_dataclass(default)
            else options[name]
        )
        for name, default in _get_job_parameters(arguments.job).items()
    }
    paths = [options[name] for name in ("source", "output") if name in options]
    _show_or_save(arguments.job(spark, *paths, **job_kwargs), arguments)


def run_sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """Run Spark SQL on the tables in a directory, for example to export one with ``--save``."""
    Warehouse(spark, arguments.source).register_views()
    _show_or_save(spark.sql(arguments.statement), arguments)


def list_unused_files(spark: SparkSession, arguments: argparse.Namespace) -> None:
    """List the files of superseded table versions, for cleanup by an external retention policy."""
    for table in Warehouse(spark, arguments.source).tables().values():
        for path in table.unused_files():
            print(path)


def main(
    argv: Sequence[str] | None = None, parser: argparse.ArgumentParser | None = None
) -> None:
    arguments = (parser or build_parser()).parse_args(argv)
    arguments.run(
        open_session(f"reelrank {arguments.command}", dict(arguments.conf)), arguments
    )


def _get_job_parameters(job: Job) -> dict[str, object]:
    parameters = inspect.signature(job).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.kind is parameter.KEYWORD_ONLY
    }


def _add_option(subparser: argparse.ArgumentParser, name: str, default: object) -> None:
    if isinstance(default, bool):
        kwargs = {"action": "store_true"}
    elif isinstance(default, tuple):
        kwargs = {"nargs": "+", "type": type(default[0]) if default else str}
    else:
        kwargs = {"type": str if default is None else type(default)}
    subparser.add_argument(
        f"--{name.replace('_', '-')}",
        default=default,
        help=f"default: {default}",
        **kwargs,
    )


def _add_result_options(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group(
        "result", "The first rows are shown unless the result is saved."
    )
    group.add_argument("--save", metavar="PATH", help="where to write the result")
    group.add_argument(
        "--format", default="parquet", help="any Spark data source; default: parquet"
    )
    group.add_argument(
        "--mode", default="error", help="Spark's save mode; default: error"
    )
    group.add_argument(
        "--option", help="an option of the data source", **KEY_VALUE_OPTION
    )


def _show_or_save(df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.save is None:
        df.show(truncate=60)
    else:
        df.write.options(**dict(arguments.option)).save(
            arguments.save, arguments.format, arguments.mode
        )
