"""Command-line interface. Run ``python -m footfall <command> --help`` for usage."""

import argparse
import inspect
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from footfall.jobs import ingest, profiles, run_all, training
from footfall.models.forecast import LoadModel
from footfall.operators.lookups import filter_requests_by_address
from footfall.plans import get_query_catalog
from footfall.reports.views import run_sql
from footfall.session import get_or_create_session
from footfall.sources import tables
from footfall.sources.formats import read_probes, read_ranges, write_table
from footfall.sources.store import TableStore
from footfall.streaming import visitors
from footfall.streaming.ingest import IngestStream
from footfall.streaming.load import BucketLoadStream, ForecastStream, MinuteLoadStream
from footfall.streaming.sessions import SessionStream

_Command = Callable[[SparkSession, argparse.Namespace], DataFrame]

_MAX_DISPLAY_ROWS = 20

# Each streaming job's class and the CLI options for its static inputs, followed by their loaders.
_STREAMS = {
    "ingest": (IngestStream, ()),
    "sessions": (SessionStream, ()),
    "minutes": (MinuteLoadStream, ()),
    "buckets": (BucketLoadStream, ()),
    "forecasts": (ForecastStream, ("model",)),
    "profiles": (visitors.ProfileStream, ("ranges",)),
    "leaderboard": (visitors.LeaderboardStream, ()),
    "new-addresses": (visitors.NewAddressStream, ("profiles",)),
    "predictions": (visitors.PredictionStream, ("profiles", "ranges")),
}
_STATIC_INPUT_LOADERS = {
    "model": LoadModel.load,
    "ranges": read_ranges,
    "profiles": profiles.load_profiles,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command, show the first rows of its result and optionally save the full result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command is None:
        for name, query in get_query_catalog().items():
            print(f"{name:32}{inspect.getdoc(query)}")
        return
    try:
        result = args.command(get_or_create_session(), args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: {error}\n")
    if args.save:
        result = write_table(result, args.save)
    result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _run_all(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    settings = run_all.PipelineSettings(
        args.log, args.ranges, args.probes, args.gap, args.window
    )
    return run_all.count_output_rows(
        run_all.run_all(spark, settings, args.output, args.until)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    store = TableStore(spark, args.store)
    ingest.ingest_batch(store, ingest.read_log_lines(spark, args.log), "load")
    return store.read(ingest.LOADED_FILES)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    requests = TableStore(spark, args.store).read(ingest.REQUESTS)
    return filter_requests_by_address(requests, args.address, args.start, args.end)


def _predict(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    probes = read_probes(spark, args.probes)
    ranges = read_ranges(spark, args.ranges)
    return profiles.predict_from_saved(args.profiles, probes, ranges)


def _train(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return training.train_model(TableStore(spark, args.store), args.model)


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    job_class, required_inputs = _STREAMS[args.job]
    if missing := [
        f"--{name}" for name in required_inputs if getattr(args, name) is None
    ]:
        raise ValueError(f"The {args.job} stream needs {' and '.join(missing)}.")
    static_inputs = (
        _STATIC_INPUT_LOADERS[name](spark, getattr(args, name))
        for name in required_inputs
    )
    job = job_class(spark, args.inbox, args.output, *static_inputs)
    job.start(args.every).awaitTermination()
    return job.result()


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return get_query_catalog()[args.name](spark, args.data)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    requests = tables.web_requests(spark, args.data)
    return run_sql(requests, tables.geo_ranges(spark, args.data), args.statement)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Access-log analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="list the named queries").set_defaults(
        command=None
    )

    def add_command(
        name: str, handler: _Command, help_text: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name, help=help_text, description=help_text
        )
        command_parser.add_argument(
            "--save", metavar="FOLDER", help="write the result here as Parquet"
        )
        command_parser.set_defaults(command=handler)
        return command_parser

    run_all_parser = add_command(
        "run-all", _run_all, "run all log jobs, resuming an unfinished run"
    )
    run_all_parser.add_argument(
        "--output", required=True, help="folder for all outputs"
    )
    run_all_parser.add_argument(
        "--gap",
        type=_positive_int,
        default=run_all.PipelineSettings.gap,
        help="seconds that end a session",
    )
    run_all_parser.add_argument(
        "--window",
        type=_positive_int,
        default=run_all.PipelineSettings.window,
        help="buckets per feature row",
    )
    run_all_parser.add_argument(
        "--until",
        choices=run_all.OUTPUTS,
        default=run_all.OUTPUTS[-1],
        help="last output to make",
    )

    load_parser = add_command(
        "load", _load, "add log files to a request table, skipping lines loaded before"
    )
    for subparser in (run_all_parser, load_parser):
        subparser.add_argument("--log", required=True, help="access-log text files")

    lookup_parser = add_command(
        "lookup", _lookup, "list what one address requested between two times"
    )
    lookup_parser.add_argument("address")
    for bound in ("start", "end"):
        lookup_parser.add_argument(
            bound, help="included; written as in 2025-03-05T20:00:00Z"
        )
    for subparser in (load_parser, lookup_parser):
        subparser.add_argument(
            "--store", required=True, help="folder of the request table"
        )

    predict_parser = add_command(
        "predict", _predict, "answer probes from saved profiles, without the log"
    )
    predict_parser.add_argument(
        "--profiles", required=True, help="output folder of an earlier run"
    )

    for subparser in (run_all_parser, predict_parser):
        subparser.add_argument(
            "--ranges", required=True, help="location database, as Parquet"
        )
        subparser.add_argument(
            "--probes", required=True, help="addresses to predict, as Parquet"
        )

    train_parser = add_command(
        "train", _train, "fit and save the linear load model, and score the four models"
    )
    train_parser.add_argument(
        "--store", required=True, help="output folder of an earlier run"
    )
    train_parser.add_argument("--model", required=True, help="new folder for the model")

    stream_parser = add_command(
        "stream", _stream, "process the files that have arrived, or keep doing so"
    )
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--inbox", required=True, help="folder in which Parquet files arrive"
    )
    stream_parser.add_argument(
        "--output", required=True, help="folder for the tables and the progress"
    )
    stream_parser.add_argument(
        "--every", metavar="INTERVAL", help='keep running, as in "5 minutes"'
    )
    for name in _STATIC_INPUT_LOADERS:
        stream_parser.add_argument(
            f"--{name}", help=f"the saved {name}, for jobs that use this input"
        )

    query_parser = add_command("query", _query, "run a named query over a data folder")
    query_parser.add_argument(
        "name", choices=get_query_catalog(), metavar="name", help="see the list command"
    )
    sql_parser = add_command(
        "sql", _sql, "run SQL over the views requests, sessions and profiles"
    )
    sql_parser.add_argument("statement")
    for subparser in (query_parser, sql_parser):
        subparser.add_argument(
            "--data", required=True, help="folder with the input tables"
        )
    return parser


def _positive_int(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text} is not at least 1")
    return int(text)
