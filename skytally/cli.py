"""Command-line interface: `python -m skytally JOB --option value ...`.

Each job's options are generated from its function signature, and its help text from the docstring.
"""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import json
import logging
import os
import signal
import threading
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from typing import Any, get_args

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from skytally.catalog import JOBS, QUERIES
from skytally.session import build_session
from skytally.sources.http import CREDENTIALS_PREFIX, Fetcher, load_credentials
from skytally.storage import writes
from skytally.storage.files import Folder
from skytally.streaming.runs import StreamRun, run_until

_STOP_SIGNALS = (signal.SIGINT, signal.SIGTERM)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job or query."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("skytally").setLevel(logging.INFO)

    spark = build_session(args.master, dict(args.conf))
    kwargs = {
        parameter.name: _resolve_argument(parameter, args)
        for parameter in _cli_parameters(args.function)
    }
    result = args.function(spark, **kwargs)

    if isinstance(result, StreamingQuery):
        _run_stream(spark, result, args.stop_file)
    elif isinstance(result, DataFrame) and args.output:
        writes.create(result, args.output)
    elif isinstance(result, DataFrame):
        result.show()
    else:
        for report in filter(
            dataclasses.is_dataclass, result if isinstance(result, list) else [result]
        ):
            print(json.dumps(dataclasses.asdict(report)))


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job, and one per query under `query`."""
    parser = argparse.ArgumentParser(
        "skytally", description="Collect, store, monitor and forecast weather data."
    )
    parser.add_argument(
        "--master", help="where Spark runs; leave out under spark-submit"
    )
    parser.add_argument(
        "--conf",
        type=_parse_setting,
        action="append",
        default=[],
        help="a Spark setting, as KEY=VALUE",
    )
    job_subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, function in JOBS.items():
        _add_scalar_option(job_subparsers.add_parser, name, function)
    query_parser = job_subparsers.add_parser(
        "query", help="Run a query over a folder of the standard tables."
    )
    query_subparsers = query_parser.add_subparsers(
        title="queries", metavar="QUERY", required=True
    )
    for name, function in QUERIES.items():
        _add_scalar_option(query_subparsers.add_parser, name, function)
    return parser


def _add_scalar_option(
    add_parser: Callable[..., argparse.ArgumentParser], name: str, function: Callable
) -> None:
    description = inspect.getdoc(function)
    parser = add_parser(
        name, help=description.partition("\n")[0], description=description
    )
    parser.set_defaults(function=function)
    for parameter in _cli_parameters(function):
        if parameter.annotation is StreamRun:
            _add_stream_options(parser)
        elif parameter.annotation is Fetcher:
            _add_fetch_options(parser)
        else:
            _add_plain_option(parser, parameter)
    if inspect.signature(function, eval_str=True).return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            help="a new folder for the result, as Parquet; otherwise its top is shown",
        )


def _cli_parameters(function: Callable) -> list[inspect.Parameter]:
    """Return the function's parameters, excluding the leading Spark session."""
    return list(inspect.signature(function, eval_str=True).parameters.values())[1:]


def _add_plain_option(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    value_type = next(iter(get_args(parameter.annotation)), parameter.annotation)
    converter = {date: date.fromisoformat, datetime: _parse_timestamp}.get(
        value_type, value_type
    )
    option = "--" + parameter.name.replace("_", "-")
    if value_type is bool:
        parser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        parser.add_argument(option, type=converter, required=True)
    else:
        parser.add_argument(
            option,
            type=converter,
            default=parameter.default,
            help="default: %(default)s",
        )


def _add_stream_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "stream", "Ctrl-C or SIGTERM stops the stream after the batch in progress."
    )
    group.add_argument(
        "--checkpoint", required=True, help="the folder from which the stream resumes"
    )
    group.add_argument(
        "--once", action="store_true", help="work through what has arrived, then end"
    )
    group.add_argument(
        "--interval-sec",
        type=int,
        help="seconds between batches, instead of the job's own pace",
    )
    group.add_argument(
        "--source-option",
        type=_parse_setting,
        action="append",
        default=[],
        help="KEY=VALUE for the reader",
    )
    group.add_argument("--stop-file", help="also stop once this path exists")


def _add_fetch_options(parser: argparse.ArgumentParser) -> None:
    group = parser.add_argument_group(
        "calls", f"Secrets come from {CREDENTIALS_PREFIX}<SOURCE>, as in 'appid=...'."
    )
    group.add_argument(
        "--calls-per-second",
        type=float,
        default=Fetcher.calls_per_second,
        help="per provider",
    )
    group.add_argument(
        "--workers",
        type=int,
        default=Fetcher.workers,
        help="tasks that call at the same time",
    )
    group.add_argument(
        "--timeout-sec",
        type=float,
        default=Fetcher.timeout_sec,
        help="default: %(default)s",
    )


def _resolve_argument(parameter: inspect.Parameter, args: argparse.Namespace) -> Any:
    if parameter.annotation is StreamRun:
        return StreamRun(
            args.checkpoint, args.once, args.interval_sec, dict(args.source_option)
        )
    if parameter.annotation is Fetcher:
        return Fetcher(
            load_credentials(os.environ),
            args.calls_per_second,
            args.workers,
            args.timeout_sec,
        )
    return getattr(args, parameter.name)


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_timestamp(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset."""
    instant = datetime.fromisoformat(text)
    return instant if instant.tzinfo else instant.replace(tzinfo=UTC)


def _run_stream(
    spark: SparkSession, query: StreamingQuery, stop_file: str | None
) -> None:
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in _STOP_SIGNALS
    }
    try:
        run_until(
            query,
            lambda: stop_event.is_set()
            or (stop_file is not None and Folder(spark, stop_file).exists()),
        )
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)
