"""CLI to `publish` the metric tables, define them as `views`, and `run` or `list` reports and jobs."""

import argparse
import inspect
import types
import typing
from collections.abc import Callable, Sequence
from datetime import date, datetime

from deskmeter import api
from deskmeter.functions.times import to_naive_utc
from deskmeter.jobs.publish import publish_all_metrics
from deskmeter.session import build_session
from deskmeter.sources.catalog import DEFAULT_SCHEMA
from deskmeter.sources.schemas import SchemaError
from deskmeter.streaming.job import Pace
from deskmeter.views.live import define_views
from deskmeter.vocabulary import ScheduleMode


def main(arguments: Sequence[str] | None = None) -> None:
    """Parse `arguments` (default: `sys.argv[1:]`) and run the selected subcommand."""
    parser = _build_parser()
    options = parser.parse_args(arguments)
    try:
        options.command(options)
    except (argparse.ArgumentTypeError, SchemaError) as error:
        parser.error(str(error))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="deskmeter", description="Helpdesk ticket and service-level analytics."
    )
    subparsers = parser.add_subparsers(required=True)
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--source",
        required=True,
        help="folder of <table>.parquet files, or catalog:<schema>",
    )

    publish_parser = subparsers.add_parser(
        "publish",
        parents=[common_parser],
        help="build, store and publish the metric tables",
    )
    publish_parser.add_argument(
        "--schema", default=DEFAULT_SCHEMA, help="catalog schema for the views"
    )
    publish_parser.add_argument(
        "--mode",
        type=ScheduleMode,
        choices=list(ScheduleMode),
        default=ScheduleMode.MULTIPLE,
    )
    publish_parser.add_argument(
        "--as-of",
        type=_utc_time,
        required=True,
        help="UTC time at which running stretches end",
    )
    publish_parser.add_argument(
        "--store",
        help="folder for the tables; by default one under spark.checkpoint.dir",
    )
    publish_parser.set_defaults(command=_publish)

    views_parser = subparsers.add_parser(
        "views",
        help="define the metric tables as live views, and the time rules as functions",
    )
    views_parser.add_argument(
        "--source-schema",
        required=True,
        help="catalog schema that holds the source tables",
    )
    views_parser.add_argument(
        "--schema", required=True, help="catalog schema for the views and functions"
    )
    views_parser.add_argument(
        "--mode",
        type=ScheduleMode,
        choices=list(ScheduleMode),
        default=ScheduleMode.MULTIPLE,
    )
    views_parser.set_defaults(command=_views)

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one report or job"
    )
    run_parser.add_argument("report", choices=api.__all__, metavar="report")
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the report",
    )
    run_parser.add_argument(
        "--output",
        help="new folder for the result as Parquet; without it the first rows are shown",
    )
    run_parser.set_defaults(command=_run)

    subparsers.add_parser(
        "list", help="list the reports and their parameters"
    ).set_defaults(command=_list)
    return parser


def _utc_time(text: str) -> datetime:
    """Parse an ISO date or datetime. Values without an offset are treated as UTC."""
    return to_naive_utc(datetime.fromisoformat(text))


def _flag(text: str) -> bool:
    if text not in ("true", "false"):
        raise ValueError("expected true or false")
    return text == "true"


def _publish(options: argparse.Namespace) -> None:
    spark = build_session()
    counts = publish_all_metrics(
        spark,
        options.source,
        options.schema,
        options.mode,
        options.as_of,
        options.store,
    )
    counts.show(truncate=False)


def _views(options: argparse.Namespace) -> None:
    print(
        *define_views(
            build_session(), options.source_schema, options.schema, options.mode
        ),
        sep="\n",
    )


def _run(options: argparse.Namespace) -> None:
    report = getattr(api, options.report)
    parameters = dict(_parse_parameter(report, setting) for setting in options.set)
    result = report(build_session(), options.source, **parameters)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show()


def _list(_options: argparse.Namespace) -> None:
    for name in api.__all__:
        report = getattr(api, name)
        print(
            f"{name}({', '.join(_get_optional_parameters(report))})\n    {inspect.getdoc(report).splitlines()[0]}"
        )


def _get_optional_parameters(report: Callable) -> dict[str, type]:
    hints = list(typing.get_type_hints(report).items())[2:-1]
    return {
        name: typing.get_args(hint)[0] if isinstance(hint, types.UnionType) else hint
        for name, hint in hints
    }


def _parse_parameter(report: Callable, setting: str) -> tuple[str, object]:
    name, _, text = setting.partition("=")
    param_types = _get_optional_parameters(report)
    if name not in param_types:
        raise argparse.ArgumentTypeError(
            f"{report.__name__} has no parameter {name!r}; it takes {list(param_types)}"
        )
    parsers = {
        datetime: _utc_time,
        date: date.fromisoformat,
        bool: _flag,
        Pace: lambda interval: Pace(interval=interval),
        Sequence[str]: lambda names: names.split(","),
    }
    try:
        return name, parsers.get(param_types[name], param_types[name])(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(f"{name}: {error}") from error
