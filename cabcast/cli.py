"""Train the long-trip model, score new trips, or run any other job from the command line."""

import argparse
import importlib
import inspect
import json
import logging
import pkgutil
import re
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cabcast import plans, streaming
from cabcast.plans.ingest import load_months
from cabcast.plans.run import run_training
from cabcast.plans.scoring import load_or_train, predict
from cabcast.session import build_session
from cabcast.sources.outputs import DELIVERY_COLUMN, DeliveryTable
from cabcast.sources.tables import read_monthly_files, read_table
from cabcast.streaming.requests import sum_board_changes
from cabcast.streaming.runner import Pace
from cabcast.trips.cleaning import FIRST_MONTH
from cabcast.trips.features import SEED
from cabcast.trips.requests import judge_requests, newest_messages
from cabcast.trips.summaries import SAMPLE_SIZE
from cabcast.trips.uploads import newest_uploads

_MAX_DISPLAY_ROWS = 40
_JOB_SETTINGS = ("output_dir", "force", "pace", "sample_size", "seed")
# Merge function for each delivery table, keyed by directory name.
_TABLE_MERGE_FUNCTIONS = {
    "predictions": newest_messages,
    "request_verdicts": judge_requests,
    "dispatch_board": sum_board_changes,
    "uploads": newest_uploads,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger("cabcast").setLevel(logging.INFO)
    options.command(options)


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``plans`` and ``streaming`` functions that take ``spark`` and ``data_dir``, keyed by name."""
    modules = (
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}.")
    )
    return {
        name: func
        for module in modules
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(func).parameters)[:2] == ["spark", "data_dir"]
    }


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="cabcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    train = subparsers.add_parser(
        "train",
        help="train on a monthly trip file, and write the reports and the model",
    )
    train.set_defaults(command=_train)
    train.add_argument("trips", help="Parquet file or folder of one month's trips")
    train.add_argument("--report-dir", required=True)
    train.add_argument(
        "--sample-size",
        type=int,
        default=SAMPLE_SIZE,
        help="0 for all (default: %(default)s)",
    )
    train.add_argument("--seed", type=int, default=SEED)

    score = subparsers.add_parser(
        "predict", help="score requests, training first if no model is saved"
    )
    score.set_defaults(command=_predict)
    score.add_argument("--trips", help="the trips to train on if no model is saved")
    score.add_argument(
        "--output-dir",
        help="for unreadable requests and training reports (default: the model folder)",
    )
    score.add_argument(
        "--features",
        action="store_true",
        help="return the ten features beside each prediction",
    )
    source = score.add_mutually_exclusive_group(required=True)
    source.add_argument("--requests", help="Parquet file or folder of request messages")
    source.add_argument(
        "--request",
        type=json.loads,
        action="append",
        help="one request as JSON; may be repeated",
    )

    load = subparsers.add_parser(
        "load", help="add monthly trip files to the raw table, skipping loaded months"
    )
    load.set_defaults(command=_load)
    load.add_argument("files", nargs="+", type=_monthly_file, metavar="MONTH=PATH")
    load.add_argument("--output-dir", required=True)

    run = subparsers.add_parser("run", help="run a job on a folder of input tables")
    run.set_defaults(command=_run)
    run.add_argument(
        "job", choices=find_jobs(), metavar="job", help="a name that 'list' prints"
    )
    run.add_argument("data_dir")
    run.add_argument(
        "--output-dir",
        help="where a job that writes keeps its tables, reports and checkpoints",
    )
    run.add_argument("--sample-size", type=int)
    run.add_argument("--seed", type=int)
    run.add_argument(
        "--every",
        dest="pace",
        type=Pace,
        metavar="INTERVAL",
        help="keep streaming, e.g. '1 minute'",
    )

    compact = subparsers.add_parser(
        "compact", help="write a table of many deliveries to a new folder, as two"
    )
    compact.set_defaults(command=_compact)
    compact.add_argument("table", choices=_TABLE_MERGE_FUNCTIONS)
    compact.add_argument("folder", help="the folder in which the table lies")
    compact.add_argument("new_path", help="a folder that does not exist yet")

    subparsers.add_parser("list", help="list the jobs").set_defaults(command=_list)

    for subparser in (train, score):
        subparser.add_argument("--model-dir", required=True)
        subparser.add_argument(
            "--month",
            type=_month,
            default=FIRST_MONTH,
            help="of the trips (default: %(default)s)",
        )
    for subparser in (score, run):
        subparser.add_argument(
            "--save",
            metavar="PATH",
            help="write the result as Parquet instead of showing it",
        )
    for subparser in (load, run):
        subparser.add_argument(
            "--force",
            nargs="+",
            type=_month,
            metavar="MONTH",
            help="months to load again",
        )
    return parser


def _month(text: str) -> str:
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", text):
        raise argparse.ArgumentTypeError(f"a month is written YYYY-MM, not {text!r}")
    return text


def _monthly_file(text: str) -> tuple[str, str]:
    month, _, path = text.partition("=")
    return _month(month), path


def _train(options: argparse.Namespace) -> None:
    paths = (options.trips, options.report_dir, options.model_dir)
    summary = run_training(
        build_session(), *paths, options.sample_size, options.month, options.seed
    )
    print(json.dumps(summary.first().asDict(recursive=True), indent=2))


def _predict(options: argparse.Namespace) -> None:
    spark = build_session()
    output_dir = options.output_dir or options.model_dir
    requests = options.request or read_table(spark, options.requests, "trip_requests")
    model = load_or_train(
        spark, options.trips, f"{output_dir}/reports", options.model_dir, options.month
    )
    predictions, quarantined = predict(model, requests, output_dir, options.features)
    _write_or_show(predictions, options.save)
    if quarantined_count := quarantined.count():
        print(
            f"Set aside in {output_dir}/unreadable_requests, for want of a readable time: {quarantined_count}"
        )
        _write_or_show(quarantined.select("message_id", "pickup_datetime"), None)


def _load(options: argparse.Namespace) -> None:
    paths = dict(options.files)
    if len(paths) < len(options.files):
        raise SystemExit("name one file or folder per month")
    reload_months = paths.keys() & set(options.force or ())
    raw_trips = load_months(
        read_monthly_files(build_session(), paths), options.output_dir, reload_months
    )
    _write_or_show(raw_trips.groupBy("file_month").count().orderBy("file_month"), None)


def _run(options: argparse.Namespace) -> None:
    job = find_jobs()[options.job]
    settings = {
        name: value
        for name in _JOB_SETTINGS
        if (value := getattr(options, name)) is not None
    }
    if unsupported := settings.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} has no setting {', '.join(sorted(unsupported))}"
        )
    _write_or_show(job(build_session(), options.data_dir, **settings), options.save)


def _compact(options: argparse.Namespace) -> None:
    path = f"{options.folder}/{options.table}"
    df = build_session().read.parquet(path).drop(DELIVERY_COLUMN)
    DeliveryTable(path, df, _TABLE_MERGE_FUNCTIONS[options.table]).compact_to(
        options.new_path
    )


def _list(_: argparse.Namespace) -> None:
    for name, job in sorted(find_jobs().items()):
        print(f"{name:26} {inspect.getdoc(job).splitlines()[0]}")


def _write_or_show(df: DataFrame, path: str | None) -> None:
    if path:
        df.write.parquet(path)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=False)
