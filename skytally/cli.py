"""Command-line interface with one subcommand per job. Exits with 0 on success and 1 on failure."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skytally import schemas
from skytally.operators.changes import extract_upserts
from skytally.operators.cleaning import sql_over_views
from skytally.operators.countries import get_top_countries
from skytally.operators.responses import MAX_STATE_ENTRIES, UNLIMITED_ENTRIES
from skytally.operators.trend import sort_trend
from skytally.plans import (
    analysis,
    collector,
    dashboard,
    forecasts,
    maintenance,
    retention,
    upkeep,
)
from skytally.queries import all_queries
from skytally.session import get_spark_session
from skytally.sources.daily import DayPartitionedTable
from skytally.sources.exports import write_json_lines
from skytally.sources.landed import read_files, read_snapshots, stream_files
from skytally.sources.scratch import scratch_scope
from skytally.sources.store import DEFAULT_DATABASE, Store
from skytally.streaming import feed, live, published, traffic
from skytally.streaming.collector import start_collector
from skytally.streaming.running import (
    COLLECT_INTERVAL,
    REFRESH_INTERVAL,
    TRIGGER_AVAILABLE_NOW,
    await_queries,
)

log = logging.getLogger("skytally")

PREVIEW_ROWS = 20

_FEED_VIEWS = (feed.Replica, feed.RecentRecords)
_VIEWS = {
    view.name: view
    for view in (
        *live.LIVE_VIEWS,
        *_FEED_VIEWS,
        published.TopCountries,
        published.HourlyTrend,
        published.NextHourForecast,
        traffic.LatestPositions,
        traffic.SlidingCountryCounts,
        traffic.AircraftSessions,
        traffic.DeduplicatedObservations,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        spark = get_spark_session(f"skytally {args.command}")
        with scratch_scope(spark):
            args.run(spark, args)
    except Exception as error:
        log.error("%s failed: %s", args.command, error, exc_info=args.verbose)
        return 1
    log.info("%s succeeded", args.command)
    return 0


def _run_collect(spark: SparkSession, args: Namespace) -> None:
    """Load landed API responses into the observations table."""
    store = _create_store(spark, args)
    responses = read_snapshots(
        spark, args.responses, args.format, streaming=args.follow
    )
    if args.follow:
        await_queries(
            start_collector(store, responses, args.every, args.skip_copies, args.cap)
        )
    else:
        collector.collect_responses(store, responses, args.skip_copies, args.cap)
    _show_preview(store.loads.read().orderBy("snapshot_id", ascending=False))


def _run_analysis(spark: SparkSession, args: Namespace) -> None:
    """Publish the ten busiest countries and the hourly trend as tables and CSV files."""
    store = _create_store(spark, args)
    if args.flights:
        analysis.refresh_analysis(store, spark.read.parquet(args.flights), args.zone)
    else:
        analysis.refresh_store_analysis(store, args.zone)
    _show_preview(get_top_countries(store.summary.read()))
    _show_preview(sort_trend(store.trend.read(), PREVIEW_ROWS))


def _run_forecast(spark: SparkSession, args: Namespace) -> None:
    """Forecast the next hour's observations from the published trend."""
    models = {
        "linear": forecasts.forecast_with_line,
        "forest": forecasts.forecast_with_forest,
    }
    _write_or_show(
        models[args.model](spark, _create_store(spark, args).trend_csv), args
    )


def _load_chart_data(spark: SparkSession, args: Namespace) -> None:
    """Load the published CSV files as typed chart data."""
    store = _create_store(spark, args)
    _write_or_show(
        dashboard.load_chart_data(spark, store.summary_csv, store.trend_csv), args
    )


def _run_batch(spark: SparkSession, args: Namespace) -> None:
    """Collect, analyse and forecast in a single batch run."""
    responses = read_snapshots(spark, args.responses, args.format)
    store = _create_store(spark, args)
    series = forecasts.collect_and_forecast(store, responses, args.zone, args.cap)
    _write_or_show(series.orderBy("hour_index", ascending=False), args)


def _run_live(spark: SparkSession, args: Namespace) -> None:
    """Run the collector and the live view concurrently."""
    responses = read_snapshots(spark, args.responses, args.format, streaming=True)
    live.run_live_pipeline(_create_store(spark, args), responses, args.once, args.cap)


def _refresh_views(spark: SparkSession, args: Namespace) -> None:
    """Keep views up to date from the observations table or from a landed change feed."""
    store = _create_store(spark, args)
    views = [_VIEWS[name] for name in args.views]
    if args.changes:
        changes = stream_files(spark, args.changes, schemas.CHANGES, args.format)
        streams = {
            view: changes if view in _FEED_VIEWS else extract_upserts(changes)
            for view in views
        }
    elif set(views) & set(_FEED_VIEWS):
        raise ValueError("the replica and the recent records need --changes")
    else:
        streams = dict.fromkeys(views, store.flights.stream())
    await_queries(
        *(view(store).start(stream, args.every) for view, stream in streams.items())
    )


def _run_sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL statement against the views flights_clean and flights_time_clean."""
    _write_or_show(
        sql_over_views(_create_store(spark, args).flights.read(), args.statement), args
    )


def _import_dump(spark: SparkSession, args: Namespace) -> None:
    """Import text dumps of a schemaless store, quarantining malformed lines."""
    lines = read_files(spark, args.dump, schemas.DUMP_LINES, args.format)
    maintenance.import_dump(_create_store(spark, args), lines)


def _apply_changes(spark: SparkSession, args: Namespace) -> None:
    """Merge a landed change log into the observations table."""
    changes = read_files(spark, args.changes, schemas.CHANGES, args.format)
    maintenance.apply_changes(_create_store(spark, args), changes)


def _update_trend(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the published trend from new responses."""
    responses = read_snapshots(spark, args.responses, args.format)
    analysis.update_trend(_create_store(spark, args), responses, args.zone, args.cap)


def _run_maintenance(spark: SparkSession, args: Namespace) -> None:
    """Load responses, merge a change log, update the published analysis and roll up."""
    responses = read_snapshots(spark, args.responses, args.format)
    changes = read_files(spark, args.changes, schemas.CHANGES, args.format)
    upkeep.maintain_store(
        _create_store(spark, args), responses, changes, args.days, args.cap
    )


def _roll_up(spark: SparkSession, args: Namespace) -> None:
    """Aggregate expired observations into totals per hour and country."""
    store = _create_store(spark, args)
    retention.roll_up_expired(store, args.days)
    log.info("No longer needed: %s", ", ".join(store.flights.superseded()))


def _archive(spark: SparkSession, args: Namespace) -> None:
    """Write the observations to an archive partitioned by day."""
    flights = _create_store(spark, args).flights.read()
    maintenance.archive_flights(
        DayPartitionedTable(spark, args.target), flights, args.allow_fewer
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Export the observations as strictly valid JSON lines."""
    write_json_lines(_create_store(spark, args).flights.read(), args.target)


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over a directory of Parquet tables."""
    _write_or_show(all_queries()[args.name](spark, args.data), args)


def _parse_cap(text: str) -> int:
    return UNLIMITED_ENTRIES if text == "none" else int(text)


def _create_store(spark: SparkSession, args: Namespace) -> Store:
    return Store(spark, args.store, args.database)


def _write_or_show(df: DataFrame, args: Namespace) -> None:
    if args.output:
        df.write.parquet(args.output)
    else:
        _show_preview(df)


def _show_preview(df: DataFrame) -> None:
    df.show(PREVIEW_ROWS, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skytally", description=__doc__)
    parser.add_argument(
        "--verbose", action="store_true", help="show the traceback of a failure"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    common_args = {
        "store": {"help": "the root folder of the store"},
        "responses": {"help": "a file or folder of landed API responses"},
        "changes": {"help": "a file or folder of landed change records"},
        "dump": {"help": "a file or folder of numbered dump lines"},
        "target": {"help": "the folder to write to"},
        "--format": {
            "choices": ("parquet", "json"),
            "default": "parquet",
            "help": "of the input",
        },
        "--zone": {"default": "UTC", "help": "the time zone of the trend's hours"},
        "--days": {
            "type": int,
            "default": retention.DETAIL_RETENTION_DAYS,
            "help": "kept in detail",
        },
        "--output": {
            "help": "a new Parquet folder for the whole result, in place of a preview"
        },
    }

    def add_command(
        name: str, handler: Callable, *arg_names: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **common_args[arg_name])
        if "store" in arg_names:
            subparser.add_argument(
                "--database", default=DEFAULT_DATABASE, help="in the catalog"
            )
        if "responses" in arg_names:
            cap_help = "the entries read per response, or none for all"
            subparser.add_argument(
                "--cap", type=_parse_cap, default=MAX_STATE_ENTRIES, help=cap_help
            )
        return subparser

    def add_trigger_args(
        subparser: argparse.ArgumentParser, default_interval: str
    ) -> None:
        subparser.add_argument(
            "--every", default=default_interval, help="the pause between batches"
        )
        subparser.add_argument(
            "--once",
            dest="every",
            action="store_const",
            const=TRIGGER_AVAILABLE_NOW,
            help="stop after catching up",
        )

    collect_parser = add_command(
        "collect", _run_collect, "store", "responses", "--format"
    )
    collect_parser.add_argument(
        "--skip-copies", action="store_true", help="insert only unseen rows"
    )
    collect_parser.add_argument(
        "--follow", action="store_true", help="load responses as they land"
    )
    add_trigger_args(collect_parser, COLLECT_INTERVAL)

    analyse_parser = add_command("analyse", _run_analysis, "store", "--zone")
    analyse_parser.add_argument(
        "--flights", help="Parquet observations to use instead of the store's"
    )

    forecast_parser = add_command("forecast", _run_forecast, "store", "--output")
    forecast_parser.add_argument(
        "--model", choices=("linear", "forest"), default="linear"
    )

    follow_parser = add_command("follow", _refresh_views, "store", "--format")
    follow_parser.add_argument("--changes", **common_args["changes"])
    default_views = [view.name for view in live.LIVE_VIEWS]
    follow_parser.add_argument(
        "--views", nargs="+", choices=_VIEWS, default=default_views
    )
    add_trigger_args(follow_parser, REFRESH_INTERVAL)

    live_parser = add_command("run-live", _run_live, "store", "responses", "--format")
    live_parser.add_argument(
        "--once", action="store_true", help="stop after catching up"
    )

    add_command(
        "run-batch", _run_batch, "store", "responses", "--format", "--zone", "--output"
    )
    add_command("charts", _load_chart_data, "store", "--output")
    add_command("sql", _run_sql, "store", "--output").add_argument("statement")
    add_command("import-dump", _import_dump, "store", "dump", "--format")
    add_command("apply-changes", _apply_changes, "store", "changes", "--format")
    add_command(
        "update-trend", _update_trend, "store", "responses", "--format", "--zone"
    )
    add_command(
        "maintain",
        _run_maintenance,
        "store",
        "responses",
        "changes",
        "--format",
        "--days",
    )
    add_command("roll-up", _roll_up, "store", "--days")
    add_command("export", _export, "store", "target")

    archive_parser = add_command("archive", _archive, "store", "target")
    archive_parser.add_argument(
        "--allow-fewer", action="store_true", help="let archived days lose rows"
    )

    query_parser = add_command("query", _run_query, "--output")
    query_parser.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query_parser.add_argument(
        "data", help="the folder with flights.parquet and the other tables"
    )
    return parser
