"""Command-line interface. Run ``python -m beatbook COMMAND --help`` to list a command's options."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame

from beatbook import commands
from beatbook.changes import queries as changes
from beatbook.functions.offenses import DEFAULT_RULES, OffenseRules
from beatbook.learning import queries as learning
from beatbook.plans import queries as plans
from beatbook.plans.build import BuildFailed
from beatbook.quality import queries as quality
from beatbook.reports import queries as reports
from beatbook.session import get_spark_session
from beatbook.sources import queries as sources
from beatbook.spatial import queries as spatial
from beatbook.storage.warehouse import Warehouse
from beatbook.streaming import queries as streaming

log = logging.getLogger(__name__)

_COMMANDS = (
    commands.land,
    commands.load,
    commands.backfill,
    commands.adopt,
    commands.ingest,
    commands.harmonise,
    commands.build,
    commands.snapshot,
    commands.test,
    commands.refresh,
    commands.check_casts,
    commands.quarantine,
    commands.reconcile,
    commands.consolidate,
    commands.merge,
    commands.withdraw,
    commands.import_areas,
    commands.analyse,
    commands.publish,
    commands.describe,
    commands.stream,
    commands.follow_up,
    commands.sql,
    commands.compact,
    commands.tables,
)


def _rules_file(path: str) -> OffenseRules:
    return OffenseRules.from_json(Path(path).read_text(encoding="utf-8"))


# argparse option definitions, keyed by command parameter name.
_OPTIONS = {
    "warehouse": dict(required=True, help="folder of the warehouse's tables"),
    "feed": dict(
        required=True, help="fetched records: a .parquet table, or JSON lines"
    ),
    "landing": dict(required=True, help="folder where CSV files wait to be loaded"),
    "data": dict(
        required=True, help="folder of input tables, each stored as NAME.parquet"
    ),
    "rows": dict(required=True, help="Parquet table with the raw table's columns"),
    "notices": dict(
        required=True, help="Parquet table of notice_id, id and withdrawn_at"
    ),
    "areas": dict(
        required=True,
        help="Parquet table of the community areas, their residents and boundaries",
    ),
    "inbox": dict(required=True, help="folder where Parquet files of raw rows arrive"),
    "corrections_inbox": dict(
        required=True, help="folder where Parquet files of corrections arrive"
    ),
    "job": dict(required=True, choices=commands.STREAM_JOBS),
    "statement": dict(required=True, help="one Spark SQL query"),
    "output": dict(
        help="new folder for the whole result; without it the first rows are printed"
    ),
    "run_date": dict(type=dt.date.fromisoformat, help="YYYY-MM-DD, by default today"),
    "run_at": dict(
        type=dt.datetime.fromisoformat, help="YYYY-MM-DDTHH:MM:SS, by default now"
    ),
    "run_id": dict(help="resume the build that stopped under this id"),
    "select": dict(
        help="TABLE, +TABLE with its ancestors, TABLE+ with its dependants, or layer:LAYER"
    ),
    "rules": dict(
        type=_rules_file,
        default=DEFAULT_RULES,
        help="JSON file of category lists to use instead",
    ),
    "pattern": dict(
        help="regular expression for the paths to load, by default those of the metro force"
    ),
    "sources": dict(nargs="+", choices=sources.SOURCES, default=sources.SOURCES),
    "every": dict(
        help="keep running at this interval, like '1 minute'; without it, drain what is there and exit"
    ),
    "history": dict(
        action="store_true", help="land every complete month that is not there yet"
    ),
    "replace": dict(
        action="store_true",
        help="let a file that is delivered again replace its earlier rows",
    ),
    "strict": dict(action="store_true", help="abort on a value that does not convert"),
    "keep_offenders": dict(
        action="store_true", help="also store the rows and values that fail"
    ),
    "superseded": dict(
        action="store_true", help="list the folders that only earlier versions use"
    ),
}


def get_folder_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries that run on a directory of input tables, keyed by name."""
    return {
        name: function
        for module in (
            sources,
            plans,
            quality,
            changes,
            reports,
            spatial,
            streaming,
            learning,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("beatbook").setLevel(logging.INFO)
    spark = get_spark_session(
        options.pop("master"),
        dict(setting.split("=", 1) for setting in options.pop("conf")),
    )
    if query := options.pop("query", None):
        output = options.pop("output")
        commands.write_or_show(query(spark, options.pop("data"), **options), output)
        return 0
    command = options.pop("command")
    warehouse = Warehouse(spark, options.pop("warehouse"))
    try:
        return 1 if command(warehouse, **options) is False else 0
    except BuildFailed as error:
        log.error("%s. The first cause: %s", error, error.__cause__)
        return 1


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="beatbook", description="A police-incident warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="Spark master, by default the one given to spark-submit"
    )
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in _COMMANDS:
        command_parser = _add_subcommand(
            subparsers, command.__name__.replace("_", "-"), command
        )
        command_parser.set_defaults(command=command)
        for name in inspect.signature(command).parameters:
            command_parser.add_argument(_format_flag(name), **_OPTIONS[name])

    query_parser = subparsers.add_parser(
        "query", help="Run a named query on a folder of input tables."
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in get_folder_queries().items():
        _add_query_options(_add_subcommand(query_subparsers, name, query), query)
    return parser


def _add_query_options(
    parser: argparse.ArgumentParser, query: Callable[..., DataFrame]
) -> None:
    """Expose each query parameter after ``spark`` and ``data_dir`` as an option of the same name and type."""
    parser.set_defaults(query=query)
    for name in ("data", "output"):
        parser.add_argument(_format_flag(name), **_OPTIONS[name])
    for parameter in list(inspect.signature(query).parameters.values())[2:]:
        if parameter.annotation is bool:
            parser.add_argument(_format_flag(parameter.name), action="store_true")
        else:
            arg_type = (
                dt.date.fromisoformat
                if parameter.annotation is dt.date
                else parameter.annotation
            )
            parser.add_argument(
                _format_flag(parameter.name),
                type=arg_type,
                default=parameter.default,
                help="(%(default)s)",
            )


def _add_subcommand(
    subparsers, name: str, function: Callable
) -> argparse.ArgumentParser:
    description = inspect.getdoc(function)
    return subparsers.add_parser(
        name, help=description.splitlines()[0], description=description
    )


def _format_flag(parameter: str) -> str:
    return f"--{parameter.replace('_', '-')}"
