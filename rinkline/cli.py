"""Forecast the total goals of ice hockey games, and run the jobs that prepare for it."""

import argparse
import datetime as dt
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from rinkline.dataset import Dataset
from rinkline.jobs import incremental
from rinkline.jobs.forecasting import ForecastRun
from rinkline.jobs.lines import LineTable
from rinkline.jobs.loading import extract_tables
from rinkline.jobs.matchday import run_matchdays
from rinkline.jobs.model_store import ModelStore
from rinkline.jobs.raw_documents import load_responses
from rinkline.models.recipes import MODES, Training
from rinkline.operators.next_match import beside_last_meeting
from rinkline.operators.requests import parse_requests
from rinkline.plans.catalog import QUERIES
from rinkline.session import build_session
from rinkline.sources.jdbc import Database
from rinkline.sources.keyed_table import KeyedTable
from rinkline.sources.responses import WHOLE_FILE_SEPARATOR, LINES, RECORDS
from rinkline.sources.storage import create_local_dataframe, write_table
from rinkline.streaming.ingest import GameIngest
from rinkline.streaming.live_tables import LIVE_TABLES

STREAMING_JOBS = {job.name: job for job in (GameIngest, *LIVE_TABLES)}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    if options.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:28}{inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("rinkline").setLevel(logging.INFO)
    options.run(
        SparkSession.getActiveSession() or build_session(options.master), options
    )


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = QUERIES[options.name]
    writes_output = "output_dir" in inspect.signature(query).parameters
    result_df = query(
        spark,
        options.input,
        **({"output_dir": options.output} if writes_output else {}),
    )
    if options.output and not writes_output:
        result_df = write_table(result_df, options.output, options.name)
    result_df.show()


def _run_extract(spark: SparkSession, options: argparse.Namespace) -> None:
    database = Database.from_environment(options.connections)
    extract_tables(spark, database, options.output, **dict(options.table)).show(
        200, truncate=False
    )


def _run_load_responses(spark: SparkSession, options: argparse.Namespace) -> None:
    loaded_df = load_responses(
        spark, dict(options.table), options.output, options.separator
    )
    loaded_df.groupBy("source_table", "verdict").count().orderBy(
        "source_table", "verdict"
    ).show()


def _run_train(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset = Dataset(spark, options.input)
    training = Training(options.mode, dict(options.model))
    requests = parse_requests(dataset.read("forecast_requests"))
    store = ModelStore(spark, options.store)
    ForecastRun(dataset, requests, training, store=store).refresh_store()


def _run_forecast(spark: SparkSession, options: argparse.Namespace) -> None:
    training = Training(options.mode, dict(options.model))
    request_df = create_local_dataframe(
        spark,
        [(1, options.home, options.away, options.date)],
        "request_id bigint, home_input string, away_input string, date_input string",
    )
    store = ModelStore(spark, options.store) if options.store else None
    run = ForecastRun(
        Dataset(spark, options.input),
        parse_requests(request_df),
        training,
        dict(options.set),
        store,
    )
    if (status := run.checked.first().status) != "ok":
        raise SystemExit(f"This match cannot be forecast: {status}.")
    run.answers().drop("request_id", "team_a", "team_b", "is_best").show(
        vertical=True, truncate=False
    )
    if options.explain:
        beside_last_meeting(run.upcoming, run.history).orderBy("feature").show(
            200, truncate=False
        )
        run.models.input_importance().orderBy("rank").show(50, truncate=False)
        run.reports().selectExpr("* EXCEPT (metrics)", "inline(metrics)").show(
            28, truncate=False
        )


def _run_matchday(spark: SparkSession, options: argparse.Namespace) -> None:
    run_matchdays(
        spark,
        options.input,
        options.output,
        options.first_date,
        options.mode,
        options.rerun,
    ).show()


def _merge(spark: SparkSession, options: argparse.Namespace) -> None:
    dataset = Dataset(spark, options.input)
    if options.name == "fixtures":
        incremental.upsert_fixtures(
            incremental.fixture_table(spark, options.output), dataset.schedules
        )
    elif options.name == "team_form":
        incremental.upsert_form(
            incremental.form_table(spark, options.output), dataset.played
        )
    elif options.name == "lines":
        LineTable(spark, options.output).commit(dataset.read("odds_docs"))
    else:
        incremental.TravelCache(spark, options.output).refresh(
            dataset.played, dataset.teams
        )


def _run_expire(spark: SparkSession, options: argparse.Namespace) -> None:
    table = KeyedTable(spark, options.table, keys=())
    table.expire(options.keep)
    for folder in table.unused_folders():
        print(folder)


def _run_stream(spark: SparkSession, options: argparse.Namespace) -> None:
    STREAMING_JOBS[options.name](Dataset(spark, options.input), options.output).start(
        options.interval
    ).awaitTermination()


def _parse_key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def _parse_iso_date(text: str) -> str:
    return dt.date.fromisoformat(text).isoformat()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rinkline", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")
    key_value_kwargs = {"type": _parse_key_value, "action": "append", "default": []}

    def add_command(
        name: str, handler: Callable, summary: str, *folder_flags: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(run=handler)
        for flag in folder_flags:
            subparser.add_argument(f"--{flag}", required=True, metavar="FOLDER")
        return subparser

    query = add_command(
        "query", _run_query, "run a query and show its first rows", "input"
    )
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument("--output", metavar="FOLDER", help="where to keep the result")

    extract = add_command(
        "extract",
        _run_extract,
        "copy tables from the database at RINKLINE_JDBC_URL",
        "output",
    )
    extract.add_argument(
        "--table",
        metavar="NAME=SOURCE_NAME",
        help="add or rename a table",
        **key_value_kwargs,
    )
    extract.add_argument("--connections", type=int, default=8)

    responses = add_command(
        "responses",
        _run_load_responses,
        "load saved JSON responses into typed tables",
        "output",
    )
    responses.add_argument(
        "--table",
        metavar="NAME=FOLDER",
        help="a document table and its files",
        **key_value_kwargs,
    )
    format_group = responses.add_mutually_exclusive_group()
    format_kwargs = {"dest": "separator", "action": "store_const", "default": LINES}
    format_group.add_argument(
        "--multiline",
        const=RECORDS,
        help="records end in a line break and U+001E",
        **format_kwargs,
    )
    format_group.add_argument(
        "--bare",
        const=WHOLE_FILE_SEPARATOR,
        help="each file is one response, described by its path",
        **format_kwargs,
    )

    forecast = add_command("forecast", _run_forecast, "forecast one match", "input")
    for name in ("home", "away", "date"):
        forecast.add_argument(name)
    train = add_command(
        "train",
        _run_train,
        "store the models of the requested pairs that have changed",
        "input",
        "store",
    )
    for model_parser in (forecast, train):
        model_parser.add_argument("--mode", choices=MODES, default="chosen")
        model_parser.add_argument(
            "--model",
            metavar="TIER=MODEL",
            help="choose a tier's model",
            **key_value_kwargs,
        )
    forecast.add_argument(
        "--store", metavar="FOLDER", help="use the models stored there, and fit nothing"
    )
    forecast.add_argument(
        "--set",
        metavar="INPUT=VALUE",
        help="override a model input",
        **key_value_kwargs,
    )
    forecast.add_argument(
        "--explain",
        action="store_true",
        help="also show inputs, their importance and the report",
    )

    matchday = add_command(
        "matchday",
        _run_matchday,
        "forecast and report every scheduled match",
        "input",
        "output",
    )
    matchday.add_argument("--first-date", type=_parse_iso_date, required=True)
    matchday.add_argument("--mode", choices=MODES, default="chosen")
    matchday.add_argument(
        "--rerun",
        type=_parse_iso_date,
        action="append",
        default=[],
        help="redo a finished date",
    )

    merge = add_command(
        "merge",
        _merge,
        "bring a stored table up to date with the input",
        "input",
        "output",
    )
    merge.add_argument("name", choices=("fixtures", "team_form", "lines", "travel"))

    expire = add_command(
        "expire",
        _run_expire,
        "retire a table's old versions, and list the folders that can go",
        "table",
    )
    expire.add_argument(
        "--keep", type=int, required=True, help="how many versions stay readable"
    )

    stream = add_command(
        "stream",
        _run_stream,
        "keep a table current while files arrive",
        "input",
        "output",
    )
    stream.add_argument("name", choices=STREAMING_JOBS)
    stream.add_argument(
        "--interval",
        help="like '1 minute'; without it the job ends once it has caught up",
    )
    return parser
