"""Clean sales exports, rank best sellers and forecast demand with Spark."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import ShelfcastError, require_columns
from shelfcast.jobs import (
    cleaning,
    export_files,
    forecasting,
    history,
    onboarding,
    ranking,
    requests,
    weekly,
)
from shelfcast.operators.history import of_store
from shelfcast.plans.registry import named_queries
from shelfcast.session import build_session
from shelfcast.settings import DEFAULT_SETTINGS, BoostingSettings, ForecastSettings
from shelfcast.sources import storage
from shelfcast.sources.forecast_files import ForecastFiles
from shelfcast.sources.tables import read_export_files_table, read_table
from shelfcast.streaming.launch import STREAM_LAUNCHERS
from shelfcast.streaming.running import await_all

_MAX_DISPLAY_ROWS = 100

Command = Callable[[SparkSession, Namespace], None]


def _build_settings(args: Namespace) -> ForecastSettings:
    return ForecastSettings(
        min_idle_weeks=args.min_idle_weeks,
        likeliest_lines=args.likeliest_lines,
        boosting=BoostingSettings(trees=args.trees, max_depth=args.max_depth),
    )


def _save_or_show(df: DataFrame, args: Namespace) -> None:
    if args.save:
        df.write.parquet(args.save)
    else:
        df.show(_MAX_DISPLAY_ROWS, truncate=60)


def clean(spark: SparkSession, args: Namespace) -> None:
    """Clean exports that share a schema and write a date-sorted CSV sales history."""
    if args.keep_date_text:
        cleaning.clean_without_dates(spark, args.input, args.output)
    else:
        cleaning.clean_sales(spark, args.input, args.output, args.date_formats)


def clean_files(spark: SparkSession, args: Namespace) -> None:
    """Clean a folder of CSV exports with different schemas."""
    export_files.clean_folder(
        spark, args.input, args.output, separately=args.separately
    )


def load_files(spark: SparkSession, args: Namespace) -> None:
    """Load new files from the export_files table exactly once, tracking them in a ledger."""
    export_files.load_new_files(
        read_export_files_table(spark, args.tables), args.output
    )


def recover_files(spark: SparkSession, args: Namespace) -> None:
    """Recover CSV exports in a folder that have duplicate or misspelled headers, or no Date column."""
    export_files.recover_folder(spark, args.input, args.output)


def quarantine_files(spark: SparkSession, args: Namespace) -> None:
    """Quarantine records with too few or too many fields from a folder of CSV exports."""
    export_files.quarantine_folder(spark, args.input, args.output)


def _read_input_lines(
    spark: SparkSession, args: Namespace, ordered: bool = True
) -> DataFrame:
    sales_df = history.history_at(spark, args.input, ordered, args.date_formats)
    if args.only_store is None:
        return sales_df
    require_columns(sales_df.columns, ["store"], args.input)
    return of_store(sales_df, args.only_store)


def _read_store_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.from_history is None:
        return read_table(spark, args.tables, "sales_history")
    storage.require_disjoint_paths(spark, [args.output], [args.from_history])
    return history.read_stored_history(spark, args.from_history)


def top_products(spark: SparkSession, args: Namespace) -> None:
    """Rank the ten best sellers over the last six months of a sales history."""
    ranked_df = ranking.top_products(_read_input_lines(spark, args, ordered=False))
    _save_or_show(ranked_df.orderBy("sales_rank", "memo"), args)


def forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast demand for each Monday in a date range from a sales history."""
    job_args = (
        args.start,
        args.end,
        args.output,
        _build_settings(args),
        args.date_formats,
    )
    forecasting.forecast_demand(spark, args.input, *job_args)


def forecast_skus(spark: SparkSession, args: Namespace) -> None:
    """Forecast demand for each Monday in a date range from the sku_lines point-of-sale feed."""
    sku_df = read_table(spark, args.tables, "sku_lines")
    files = ForecastFiles.under(args.output)
    forecasting.forecast_by_sku(
        sku_df, args.start, args.end, files.csv, files.json, _build_settings(args)
    )


def forecast_exports(spark: SparkSession, args: Namespace) -> None:
    """Clean exports, save the history and forecast from it."""
    job_args = (
        args.start,
        args.end,
        args.output,
        _build_settings(args),
        args.date_formats,
    )
    forecasting.clean_and_forecast(spark, args.input, *job_args)


def onboard(spark: SparkSession, args: Namespace) -> None:
    """Clean exports with unknown date formats, then publish best sellers and a forecast."""
    job_args = args.input, args.monday, args.output, _build_settings(args)
    _save_or_show(onboarding.onboard_exports(spark, *job_args), args)


def forecast_store(spark: SparkSession, args: Namespace) -> None:
    """Forecast demand for one store over a date range."""
    tables = _read_store_lines(spark, args), read_table(spark, args.tables, "stores")
    requests.forecast_store(
        *tables, args.store, args.start, args.end, args.output, _build_settings(args)
    )


def forecast_requests(spark: SparkSession, args: Namespace) -> None:
    """Forecast demand for each store over the date range of its latest valid request."""
    sales_df = _read_store_lines(spark, args)
    tables = [
        read_table(spark, args.tables, name) for name in ("forecast_requests", "stores")
    ]
    requests.forecast_requested_stores(
        sales_df, *tables, args.output, _build_settings(args)
    )


def train(spark: SparkSession, args: Namespace) -> None:
    """Fit the models on a sales history and save them."""
    forecasting.train_models(
        _read_input_lines(spark, args), args.models, settings=_build_settings(args)
    )


def predict(spark: SparkSession, args: Namespace) -> None:
    """Forecast demand from a sales history using saved models."""
    files = ForecastFiles.under(args.output)
    storage.require_disjoint_paths(spark, files.folders, [args.input, args.models])
    sales_df = _read_input_lines(spark, args)
    files.write(
        forecasting.forecast_from_saved_models(
            sales_df, args.models, args.start, args.end
        )
    )


def load_versions(spark: SparkSession, args: Namespace) -> None:
    """Load export_lines into the versioned history, which is initialized from sales_history."""
    initial_df = read_table(spark, args.tables, "sales_history")
    versions_table = history.open_versions(spark, args.versions, initial_df)
    history.load_versions(
        versions_table, read_table(spark, args.tables, "export_lines")
    )


def history_as_of(spark: SparkSession, args: Namespace) -> None:
    """Reconstruct a point-in-time snapshot of the sales history from the stored versions."""
    _save_or_show(history.history_as_of(spark, args.versions, args.at), args)


def withdraw(spark: SparkSession, args: Namespace) -> None:
    """Roll back a store's exports for a date range from the stored history."""
    tables = [
        read_table(spark, args.tables, name)
        for name in ("sales_history", "export_lines")
    ]
    result_df = history.withdraw_exports(
        spark, args.history, args.store, args.start, args.end, *tables
    )
    _save_or_show(result_df.where("action <> 'kept'"), args)


def weekly_refresh(spark: SparkSession, args: Namespace) -> None:
    """Merge export_lines into the stored history, then publish best sellers and a forecast."""
    history_table = history.open_history(spark, args.history)
    if not history_table.exists():
        history.open_history(
            spark, args.history, read_table(spark, args.tables, "sales_history")
        )
    exports_df = read_table(spark, args.tables, "export_lines")
    summary_df = weekly.run_weekly_refresh(
        history_table, exports_df, args.monday, args.output, _build_settings(args)
    )
    _save_or_show(summary_df, args)


def stream(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update a stored table as files arrive in an input table."""
    await_all(STREAM_LAUNCHERS[args.stream](spark, args.tables, args.state, args.every))


def query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a folder of tables."""
    _save_or_show(named_queries()[args.name](spark, args.tables), args)


_DATE_OPTION = {"required": True, "type": date.fromisoformat, "metavar": "YYYY-MM-DD"}
_OPTIONS = {
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "stream": {
        "choices": list(STREAM_LAUNCHERS),
        "metavar": "NAME",
        "help": "one of %(choices)s",
    },
    "--state": {
        "required": True,
        "help": "folder of the stream's tables and checkpoint",
    },
    "--every": {
        "help": "keep running at this interval, such as '1 minute'; else stop when done"
    },
    "--input": {
        "required": True,
        "help": "CSV or Parquet file or folder, or a stored history",
    },
    "--tables": {"required": True, "help": "folder of the Parquet input tables"},
    "--output": {
        "required": True,
        "help": "folder to publish in; earlier output is overwritten",
    },
    "--history": {
        "required": True,
        "help": "stored history; starts as the table sales_history",
    },
    "--from-history": {
        "help": "use this stored history instead of the table sales_history"
    },
    "--only-store": {
        "help": "use only this store's lines of a stored or Parquet history"
    },
    "--versions": {
        "required": True,
        "help": "folder of the stored versions of all lines",
    },
    "--at": {
        "required": True,
        "type": datetime.fromisoformat,
        "help": "an ISO date or time",
    },
    "--models": {"required": True, "help": "folder of the saved models"},
    "--save": {
        "help": "write the whole result to this new Parquet folder instead of showing it"
    },
    "--store": {"required": True, "help": "a store listed in the table stores"},
    "--start": {**_DATE_OPTION, "help": "first day of the range"},
    "--end": {**_DATE_OPTION, "help": "last day of the range"},
    "--monday": {**_DATE_OPTION, "help": "the Monday to forecast"},
    "--keep-date-text": {
        "action": "store_true",
        "help": "neither read dates nor sort by them",
    },
    "--date-formats": {
        "nargs": "+",
        "default": (),
        "help": "auto, or patterns such as d.M.yy",
    },
    "--separately": {
        "action": "store_true",
        "help": "write one CSV file per input file",
    },
    "--trees": {
        "type": int,
        "default": DEFAULT_SETTINGS.boosting.trees,
        "help": "trees per model",
    },
    "--max-depth": {
        "type": int,
        "default": DEFAULT_SETTINGS.boosting.max_depth,
        "help": "depth of a tree",
    },
    "--min-idle-weeks": {
        "type": float,
        "help": "forecast only products unsold for longer",
    },
    "--likeliest-lines": {
        "type": int,
        "help": "forecast only from this many candidate lines",
    },
}
_MODEL_FLAGS = "--trees --max-depth --min-idle-weeks --likeliest-lines"
_INPUT_FLAGS = "--input --date-formats --only-store"
_COMMANDS: dict[Command, str] = {
    clean: "--input --output --keep-date-text --date-formats",
    clean_files: "--input --output --separately",
    load_files: "--tables --output",
    recover_files: "--input --output",
    quarantine_files: "--input --output",
    top_products: f"{_INPUT_FLAGS} --save",
    forecast: f"--input --date-formats --start --end --output {_MODEL_FLAGS}",
    forecast_skus: f"--tables --start --end --output {_MODEL_FLAGS}",
    forecast_exports: f"--input --date-formats --start --end --output {_MODEL_FLAGS}",
    onboard: f"--input --monday --output --save {_MODEL_FLAGS}",
    forecast_store: f"--tables --from-history --store --start --end --output {_MODEL_FLAGS}",
    forecast_requests: f"--tables --from-history --output {_MODEL_FLAGS}",
    train: f"{_INPUT_FLAGS} --models {_MODEL_FLAGS}",
    predict: f"{_INPUT_FLAGS} --models --start --end --output",
    load_versions: "--tables --versions",
    history_as_of: "--versions --at --save",
    withdraw: "--tables --history --store --start --end --save",
    weekly_refresh: f"--tables --history --monday --output --save {_MODEL_FLAGS}",
    stream: "stream --tables --state --every",
    query: "name --tables --save",
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shelfcast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command, options in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(run=command)
        for option in options.split():
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. On invalid input, print a one-line error and return exit status 1."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (ShelfcastError, AnalysisException) as error:
        if (
            isinstance(error, AnalysisException)
            and error.getCondition() != "PATH_NOT_FOUND"
        ):
            raise
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0
