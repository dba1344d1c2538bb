"""Command-line interface with one subcommand per job. Parses options, delegates to the job and prints results."""

import inspect
import logging
from argparse import ArgumentParser, ArgumentTypeError
from argparse import Namespace as Options
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from barloom.catalog import listings
from barloom.catalog.update import update_catalog
from barloom.indicators import charts, views
from barloom.indicators.materialized import IndicatorTable
from barloom.indicators.saved import saved_lookbacks
from barloom.indicators.sets import DEFAULT_LOOKBACKS
from barloom.loading import loads
from barloom.loading.frames import load_frames
from barloom.operators.calendar import newest_day
from barloom.plans import adhoc, routines, status
from barloom.quality import adjustments, gaps
from barloom.screens import reports, trend
from barloom.session import build_session
from barloom.settings import DAILY, INTERVALS, market_now
from barloom.sources import dataset, folders, schemas
from barloom.sources.listing_files import read_listing_files
from barloom.sources.store import Layout, Store
from barloom.streaming import jobs

QUERY_PACKAGES = (
    "plans",
    "catalog",
    "loading",
    "indicators",
    "screens",
    "quality",
    "research",
    "models",
    "streaming",
)

_INTERVALS = {interval.name: interval for interval in INTERVALS}
_DAY = date.fromisoformat
# Parameter names that predefined queries use for their output path.
_OUTPUT_PATH_PARAMS = ("path", "csv_path", "misses_path")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions of each package's ``queries`` module, keyed by name."""
    modules = [
        import_module(f"barloom.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _abort_on_suspect_feeds(lines: DataFrame) -> None:
    if suspect_feeds := listings.find_suspect_feeds(
        lines, newest_day(lines, "file_date")
    ):
        raise SystemExit(
            f"the newest files of {', '.join(suspect_feeds)} are cut off or shrunken; nothing was changed"
        )


def _build_trend_rules(options: Options) -> trend.TrendRules:
    return trend.TrendRules(
        **{name: getattr(options, name) for name in vars(trend.DEFAULT_RULES)}
    )


def _init(spark: SparkSession, options: Options) -> DataFrame:
    """Create a store or migrate an existing one, and describe its columns."""
    store = Store(spark, options.store, options.layout)
    if options.import_from:
        dataset.import_tables(store, options.import_from, *schemas.STORE)
    routines.set_up(store)
    return status.columns(store.read)


def _status(spark: SparkSession, options: Options) -> DataFrame:
    """Show the store's size, load outcomes and views."""
    store = Store(spark, options.store)
    views.publish_store(store)
    print("indicator views:", ", ".join(views.published_views(spark)))
    print("indicator settings:", saved_lookbacks(spark, store.path))
    return status.get_store_counts(store.read).orderBy(
        "metric", "bar_interval", "status"
    )


def _superseded(spark: SparkSession, options: Options) -> None:
    """List superseded table folders, which only readers of older snapshots still use."""
    for folder in Store(spark, options.store).superseded():
        print(folder)


def _compact(spark: SparkSession, options: Options) -> None:
    """Compact upsert deltas into their partitions in all tables, without changing any rows."""
    store = Store(spark, options.store)
    derived_tables = {
        name: table_factory(store)
        for name, table_factory in adhoc.DERIVED_TABLES.items()
    }
    for name, table in (store.tables | derived_tables).items():
        print(f"{name}: {len(table.compact())} partitions")


def _settings(spark: SparkSession, options: Options) -> None:
    """Show or update the store's indicator settings, which apply to all commands and the stored indicators."""
    store = Store(spark, options.store)
    overrides = {
        name: value
        for name in vars(DEFAULT_LOOKBACKS)
        if (value := getattr(options, name)) is not None
    }
    lookbacks = replace(saved_lookbacks(spark, store.path), **overrides)
    if overrides:
        routines.change_lookbacks(store, lookbacks)
        if IndicatorTable.is_kept_in(store):
            IndicatorTable(store).update()
    print(lookbacks)


def _update_universe(spark: SparkSession, options: Options) -> None:
    """Merge the latest listing files into the catalog."""
    if options.text_files:
        lines = read_listing_files(spark, options.landing)
    else:
        lines = dataset.read_table(spark, options.landing, "listing_lines")
    if options.refuse_suspect:
        _abort_on_suspect_feeds(lines)
    update_catalog(Store(spark, options.store), lines, options.today, options.now)


def _backfill(spark: SparkSession, options: Options) -> None:
    """Backfill the history of active securities that are not yet fully loaded."""
    landing = loads.Landing.read(spark, options.landing, _INTERVALS[options.interval])
    backfill_kwargs = {
        name: getattr(options, name) for name in ("limit", "resume", "stages", "now")
    }
    loads.backfill(
        Store(spark, options.store), landing, options.as_of, **backfill_kwargs
    )


def _refresh(spark: SparkSession, options: Options) -> None:
    """Refresh the last five trading days for all active securities."""
    landing = loads.Landing.read(spark, options.landing, _INTERVALS[options.interval])
    loads.refresh(
        Store(spark, options.store),
        landing,
        options.as_of,
        limit=options.limit,
        now=options.now,
    )


def _load_frames(spark: SparkSession, options: Options) -> DataFrame:
    """Load the vendor's wide frames into both bar tables."""
    frames = dataset.read_table(spark, options.landing, "wide_frames")
    return (
        load_frames(Store(spark, options.store), frames)
        .groupBy("bar_interval", "outcome")
        .count()
    )


def _repair_gaps(spark: SparkSession, options: Options) -> DataFrame:
    """Fill interior gaps in the daily table using landed bars."""
    return gaps.fill_gaps(
        Store(spark, options.store),
        dataset.read_table(spark, options.landing, DAILY.feed),
    )


def _restate(spark: SparkSession, options: Options) -> DataFrame:
    """Rescale adjusted closes that predate a split or dividend, using landed bars."""
    return adjustments.restate_adjusted_closes(
        Store(spark, options.store),
        dataset.read_table(spark, options.landing, DAILY.feed),
    )


def _update_indicators(spark: SparkSession, options: Options) -> None:
    """Build or refresh the materialized indicator table from the bars."""
    IndicatorTable(Store(spark, options.store)).update()


def _first_run(spark: SparkSession, options: Options) -> DataFrame:
    """Run the initial load of a new store: build the catalog and backfill both bar tables."""
    store = Store(spark, options.store)
    routines.first_load(store, options.landing, options.as_of, options.now)
    return status.get_symbol_inventory(store.read)


def _nightly(spark: SparkSession, options: Options) -> DataFrame:
    """Update the catalog, refresh both bar tables and screen the market."""
    if options.refuse_suspect:
        _abort_on_suspect_feeds(
            dataset.read_table(spark, options.landing, "listing_lines")
        )
    store = Store(spark, options.store)
    return routines.nightly(
        store, options.landing, options.as_of, options.now, _build_trend_rules(options)
    ).orderBy("position")


def _screen(spark: SparkSession, options: Options) -> DataFrame:
    """Find stocks in a strong, sustained uptrend."""
    bars = dataset.daily_bars(spark, options.store)
    securities = dataset.securities(spark, options.store)
    ranked = trend.screen(bars, securities, _build_trend_rules(options), options.limit)
    reports.write_screen_results(ranked, options.csv)
    return ranked.orderBy("position")


def _chart(spark: SparkSession, options: Options) -> DataFrame:
    """Extract one symbol's indicator history for a chart."""
    bars = dataset.daily_bars(spark, options.store, options.symbol.upper())
    lookbacks = saved_lookbacks(spark, options.store)
    history = charts.symbol_history(
        bars, options.symbol, options.end, options.years, options.start, lookbacks
    )
    if history.isEmpty():
        raise SystemExit(f"{options.symbol.upper()} has no daily bars in that range")
    return history


def _sql(spark: SparkSession, options: Options) -> DataFrame:
    """Run SQL against the store's tables, indicator views and derived tables."""
    return adhoc.run_sql(spark, options.store, options.statement)


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query against a store or data folder without modifying it."""
    query = discover_queries()[options.name]
    query_params = inspect.signature(query).parameters
    date_kwargs = {
        name: day
        for name in ("as_of", "train_until")
        if name in query_params and (day := getattr(options, name))
    }
    output_kwargs = {
        name: options.keep_in for name in _OUTPUT_PATH_PARAMS if name in query_params
    }
    if options.keep_in and not output_kwargs:
        raise SystemExit(
            f"{options.name} writes nothing of its own; use --out for its result"
        )
    return query(spark, options.store, **date_kwargs, **output_kwargs)


def _stream(spark: SparkSession, options: Options) -> None:
    """Run a streaming job on the files that land in the inbox."""
    job = jobs.build_job(
        options.job, Store(spark, options.store), options.inbox, options.files_per_batch
    )
    job.start(
        f"{options.store}/checkpoints/{options.job}", options.every
    ).awaitTermination()


# All other commands require an existing store; otherwise a mistyped path would load nothing and report success.
_COMMANDS_WITHOUT_STORE = (_init, _first_run, _update_universe, _stream, _status)


def _int_at_least(minimum: int) -> Callable[[str], int]:
    def parse_int(text: str) -> int:
        if int(text) < minimum:
            raise ArgumentTypeError(f"must be at least {minimum}")
        return int(text)

    return parse_int


def _add_command(
    subparsers, handler: Callable, *option_groups: Callable[[ArgumentParser], None]
) -> ArgumentParser:
    """Register a subcommand named after ``handler``, with the given option groups."""
    command = subparsers.add_parser(
        handler.__name__.strip("_").replace("_", "-"),
        help=handler.__doc__,
        description=handler.__doc__,
    )
    command.set_defaults(run=handler)
    command.add_argument("store", help="folder of the store")
    for add_options in option_groups:
        add_options(command)
    return command


def _landing_option(command: ArgumentParser) -> None:
    command.add_argument("--landing", required=True, help="folder of the landed inputs")


def _stamp_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=market_now(),
        help="time to stamp rows with",
    )


def _guard_option(command: ArgumentParser) -> None:
    command.add_argument(
        "--refuse-suspect",
        action="store_true",
        help="stop at cut-off or shrunken listing files",
    )


def _load_options(command: ArgumentParser) -> None:
    _landing_option(command)
    _stamp_option(command)
    command.add_argument(
        "--as-of",
        type=_DAY,
        default=market_now().date(),
        help="last day to load (default: today)",
    )


def _interval_options(command: ArgumentParser) -> None:
    command.add_argument("interval", choices=_INTERVALS)
    command.add_argument(
        "--limit", type=_int_at_least(0), help="load only the first symbols"
    )


def _rule_options(command: ArgumentParser) -> None:
    command.set_defaults(**vars(trend.DEFAULT_RULES))
    command.add_argument("--months", type=_int_at_least(1), help="length of the period")
    command.add_argument(
        "--min-pct", type=float, help="least share of strong days, in percent"
    )
    command.add_argument(
        "--min-slope", type=float, help="least rise of the 200-bar average, in percent"
    )
    command.add_argument(
        "--min-price", type=float, help="the last price must be above this"
    )
    command.add_argument(
        "--min-volume", type=float, help="the 20-bar mean volume must be above this"
    )
    command.add_argument(
        "--any-type",
        dest="stocks_only",
        action="store_false",
        help="admit every type but ETFs",
    )


def _lookback_options(command: ArgumentParser) -> None:
    def parse_lookbacks(text: str) -> tuple[int, ...]:
        return tuple(map(_int_at_least(1), text.split(",")))

    for name, default in vars(DEFAULT_LOOKBACKS).items():
        parse = (
            parse_lookbacks
            if isinstance(default, tuple)
            else float if name == "bollinger_width" else _int_at_least(1)
        )
        display_default = (
            ",".join(map(str, default)) if isinstance(default, tuple) else default
        )
        command.add_argument(
            f"--{name.replace('_', '-')}",
            type=parse,
            metavar="N",
            help=f"standard: {display_default}",
        )


def _result_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--out", help="write the whole result as Parquet to this new folder"
    )
    command.add_argument(
        "--rows", type=_int_at_least(0), default=60, help="rows to print without --out"
    )


def _add_write_commands(subparsers) -> None:
    init = _add_command(subparsers, _init, _result_options)
    init.add_argument(
        "--layout",
        type=Layout.parse,
        help="daily period, hourly period and buckets: month-week-64",
    )
    init.add_argument(
        "--import-from",
        metavar="FOLDER",
        help="replace the tables by those of a data folder or store",
    )

    universe = _add_command(
        subparsers, _update_universe, _landing_option, _stamp_option, _guard_option
    )
    universe.add_argument(
        "--text-files",
        action="store_true",
        help="the landing folder holds feed=*/file_date=*/ text",
    )
    universe.add_argument(
        "--today", type=_DAY, help="day to record as listed (default: the files' date)"
    )

    backfill = _add_command(subparsers, _backfill, _load_options, _interval_options)
    backfill.add_argument(
        "--no-resume",
        dest="resume",
        action="store_false",
        help="load complete symbols again",
    )
    backfill.add_argument(
        "--stages",
        type=_int_at_least(1),
        default=1,
        help="commit the symbols in this many shares",
    )

    _add_command(subparsers, _refresh, _load_options, _interval_options)
    _add_command(subparsers, _load_frames, _landing_option, _result_options)
    _add_command(subparsers, _repair_gaps, _landing_option, _result_options)
    _add_command(subparsers, _restate, _landing_option, _result_options)
    _add_command(subparsers, _update_indicators)
    _add_command(subparsers, _settings, _lookback_options)
    _add_command(subparsers, _compact)
    _add_command(subparsers, _first_run, _load_options, _result_options)
    _add_command(
        subparsers,
        _nightly,
        _load_options,
        _guard_option,
        _rule_options,
        _result_options,
    )

    stream = _add_command(subparsers, _stream)
    stream.add_argument("job", choices=jobs.JOB_NAMES)
    stream.add_argument(
        "--inbox",
        required=True,
        help="folder with daily_feed/, hourly_feed/ or listing_lines/",
    )
    stream.add_argument(
        "--every",
        help='keep running at this pace, such as "1 minute" (default: catch up and stop)',
    )
    stream.add_argument(
        "--files-per-batch",
        type=_int_at_least(1),
        help="read at most this many files per batch",
    )


def _add_read_commands(subparsers) -> None:
    _add_command(subparsers, _status, _result_options)
    _add_command(subparsers, _superseded)
    _add_command(subparsers, _sql, _result_options).add_argument("statement")

    screen = _add_command(subparsers, _screen, _rule_options, _result_options)
    screen.add_argument(
        "--limit",
        type=_int_at_least(0),
        help="keep only the first matches; 0 keeps all",
    )
    screen.add_argument(
        "--csv",
        metavar="FOLDER",
        help="also write the matches as CSV to this new folder",
    )

    chart = _add_command(subparsers, _chart, _result_options)
    chart.add_argument("symbol")
    chart.add_argument(
        "--years",
        type=_int_at_least(0),
        default=charts.DEFAULT_YEARS,
        help="used without --start",
    )
    chart.add_argument("--start", type=_DAY, help="first day")
    chart.add_argument(
        "--end",
        type=_DAY,
        default=market_now().date(),
        help="last day (default: today)",
    )

    query = _add_command(subparsers, _query, _result_options)
    query.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="name",
        help="one of: %(choices)s",
    )
    query.add_argument(
        "--as-of",
        type=_DAY,
        help="business date, for the queries that load or validate feeds",
    )
    query.add_argument(
        "--train-until",
        type=_DAY,
        help="last day to learn from, for the forecasting models",
    )
    query.add_argument(
        "--keep-in",
        metavar="FOLDER",
        help="new folder for the report or table that the query writes",
    )


def _parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="barloom", description="Market-data loading and technical analysis."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_write_commands(subparsers)
    _add_read_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("barloom").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    if options.run not in _COMMANDS_WITHOUT_STORE and not folders.exists(
        spark, options.store
    ):
        raise SystemExit(f"there is no store at {options.store}")
    result = options.run(spark, options)
    if result is None:
        return
    if options.out:
        result.write.parquet(options.out)
    else:
        result.show(options.rows, truncate=60)
