"""Run a batch job, a streaming job or a predefined query."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from loadshift.errors import DataError
from loadshift.functions.clock import HOURS_PER_DAY, LOCAL_TIME_ZONE
from loadshift.operators.alignment import build_partial_aggregates
from loadshift.operators.confidence import bootstrap_window_confidence
from loadshift.operators.corrections import TRACKED_HOURLY_SCHEMA
from loadshift.operators.feeds import (
    LOOKBACK_DAYS,
    Feeds,
    compute_control_totals,
    build_time_range_report,
    get_lookback_ranges,
)
from loadshift.operators.flags import with_flags
from loadshift.operators.generation import RENEWABLE_COLUMN_KEYWORDS
from loadshift.operators.quality import constraint_violations, require_valid
from loadshift.operators.windows import BALANCED, PRIORITIES, WINDOW_HOURS
from loadshift.plans import advice, corrections, forecast, ingest, load, report, views
from loadshift.plans.chain import RecommendationPipeline
from loadshift.queries import all_queries
from loadshift.schemas import RAW_FEED_TABLES
from loadshift.session import build_session
from loadshift.sources import csv_files, tables
from loadshift.sources.catalog import DEFAULT_DATABASE, HourlyTable
from loadshift.sources.jdbc import DatabaseTable
from loadshift.sources.scratch import materialize
from loadshift.streaming import feeds as feed_streams
from loadshift.streaming import hours as hour_streams
from loadshift.streaming.inputs import read_parquet_stream
from loadshift.streaming.job import StreamJob

# Job class and source table for streaming jobs that only need an output directory.
_SIMPLE_STREAMS = {
    "payloads": (feed_streams.PayloadIngest, "feed_payloads"),
    "generation": (feed_streams.GenerationMix, "generation_readings"),
    "carbon": (feed_streams.CarbonHours, "raw_carbon_intensity"),
    "gaps": (hour_streams.GapMonitor, "hourly_data"),
    "features": (hour_streams.RollingPrices, "hourly_data"),
    "windows": (hour_streams.BestWindows, "hourly_data"),
}
STREAMS = (*_SIMPLE_STREAMS, "assembly", "corrections", "advice", "forecast")

_EVERY_PRIORITY = "all"

# Environment variables that hold the credentials for --jdbc-url.
_LOGIN_VARIABLES = {
    "user": "LOADSHIFT_JDBC_USER",
    "password": "LOADSHIFT_JDBC_PASSWORD",
}


class CliCommands:
    """Each public method is a subcommand. Returned DataFrames are displayed, and also written if --output is set."""

    def __init__(self, spark: SparkSession, options: argparse.Namespace):
        self._spark = spark
        self._options = options

    def run(self) -> DataFrame:
        """Ingest, load, export and recommend end to end; reuse a --run-id to resume an interrupted run."""
        locations = self._need("data"), self._need("output"), self._options.database
        pipeline = RecommendationPipeline(
            self._spark, *locations, self._options.window_hours, self._options.time_zone
        )
        return pipeline.run(self._options.run_id)

    def ingest(self) -> DataFrame:
        """Parse landed responses into the four raw CSV feeds."""
        output_dir = self._need("output")
        ingest.ingest_feeds(
            self._input("feed_payloads"), self._input("generation_readings"), output_dir
        )
        return compute_control_totals(csv_files.read_feeds(self._spark, output_dir))

    def trim(self) -> DataFrame:
        """Filter each raw feed to its lookback range, relative to --as-of."""
        feeds = self._feeds()
        lookback_ranges = get_lookback_ranges(self._options.as_of, self._options.days)
        ingest.trim_feeds_to_horizons(
            feeds, lookback_ranges, f"{self._need('output')}/trimmed_feeds"
        )
        return build_time_range_report(feeds, lookback_ranges)

    def refetch(self) -> DataFrame:
        """List the time ranges to refetch for each feed, relative to --as-of."""
        landed_dfs = self._input("feed_payloads"), self._input("generation_readings")
        lookback_ranges = get_lookback_ranges(self._options.as_of, self._options.days)
        return ingest.plan_refetch(*landed_dfs, lookback_ranges, self._need("output"))

    def migrate(self) -> str:
        """Create the hourly table, or migrate an existing one to the current schema."""
        return (
            "Added the carbon column"
            if self._table().migrate()
            else "The table is up to date"
        )

    def load(self) -> str:
        """Overwrite the hourly table, or the table at --jdbc-url, with validated hourly rows from the raw feeds."""
        table = self._database() if self._options.jdbc_url else self._table()
        row_count = load.load_hourly_table(
            self._feeds(), table, self._need("output"), self._options.renewable
        )
        return f"Loaded {row_count:,} hours"

    def export(self) -> str:
        """Write the dashboard extract from the raw feeds."""
        export_args = self._options.time_zone, self._options.renewable
        path = load.export_dashboard(self._feeds(), self._need("output"), *export_args)
        return f"The extract at {path} has {csv_files.read_extract(self._spark, path).count():,} rows"

    def views(self) -> DataFrame:
        """Publish the analysis views and reconcile them with the hourly table."""
        return views.publish_and_reconcile(self._table(), self._need("output"))

    def sql(self) -> DataFrame:
        """Run SQL against the hourly table and the analysis views."""
        views.publish_views(self._table())
        self._spark.catalog.setCurrentDatabase(self._options.database)
        return self._spark.sql(self._options.statement)

    def check(self) -> DataFrame:
        """Count the staged rows that violate each constraint; with --strict, fail on any violation."""
        staged_df = self._input("hourly_staging")
        if self._options.strict:
            require_valid(staged_df)
        return constraint_violations(staged_df)

    def gate(self) -> DataFrame:
        """Validate each staged batch and accept or reject it as a whole."""
        return corrections.validate_and_route_batches(
            self._input("hourly_staging"), self._need("output")
        )

    def upsert(self) -> str:
        """Upsert the valid staged rows into the hourly table."""
        table = self._table()
        storage = table.storage(TRACKED_HOURLY_SCHEMA)
        corrections.merge_corrections(
            storage, self._input("hourly_staging"), self._need("output")
        )
        table.refresh()
        return f"The table now has {table.read().count():,} hours"

    def refresh(self) -> DataFrame:
        """Refresh the stored daily summary with the staged rows."""
        history_df = (
            self._table().storage(TRACKED_HOURLY_SCHEMA).read()
            if self._options.warehouse
            else self._hourly()
        )
        return corrections.refresh_daily_summary(
            history_df, self._input("hourly_staging"), self._need("output")
        )

    def explore(self) -> DataFrame:
        """Report each zone's price patterns, relationships and best window."""
        return report.explore(self._hourly(), self._need("output"))

    def advise(self) -> DataFrame:
        """Recommend the best window for a priority, from a dashboard extract with or without a zone column."""
        extract_df = csv_files.read_extract(
            self._spark, self._options.extract, self._options.zone
        )
        priorities = (
            PRIORITIES
            if self._options.priority == _EVERY_PRIORITY
            else [self._options.priority]
        )
        return advice.recommend_windows(
            extract_df, priorities, [self._options.window_hours]
        )

    def hours(self) -> DataFrame:
        """Report each zone's mean price and carbon intensity by hour, flagging the best window for a priority."""
        chart_args = (
            self._options.priority,
            self._options.window_hours,
            self._options.time_zone,
        )
        return advice.build_priority_chart(self._hourly(), *chart_args)

    def confidence(self) -> DataFrame:
        """Report how often each window ranks first across bootstrap resamples of a zone's observed dates."""
        flagged_df = with_flags(self._hourly())
        return bootstrap_window_confidence(
            flagged_df,
            size=self._options.window_hours,
            time_zone=self._options.time_zone,
        )

    def chart(self) -> DataFrame:
        """Write each zone's mean price by hour, inside and outside its recommended window, as CSV."""
        chart_args = self._options.window_hours, self._options.time_zone
        return advice.export_chart(self._hourly(), self._need("output"), *chart_args)

    def plans(self) -> DataFrame:
        """Compare the cost of each device plan with its zone's best window."""
        return advice.process_device_plans(
            self._input("device_plans"), self._hourly(), self._need("output")
        )

    def impact(self) -> DataFrame:
        """Estimate each charging segment's annual savings from charging at midday."""
        return advice.estimate_charging_savings(
            self._hourly(), self._input("charging_segments"), self._need("output")
        )

    def standardize(self) -> DataFrame:
        """Impute and scale the lag features, and save the statistics for later scoring."""
        return forecast.standardize_features(self._hourly(), self._need("output"))

    def diagnose(self) -> DataFrame:
        """Report per-zone residual diagnostics for the linear price model on the holdout set."""
        return forecast.diagnose_linear_model(self._hourly(), self._need("output"))

    def leaderboard(self) -> DataFrame:
        """Compare and tune the price models, and rank them on the holdout set."""
        return forecast.rank_models(self._hourly(), self._need("output"))

    def train(self) -> str:
        """Fit the gradient-boosted price model on all hourly data and save it."""
        return f"Saved the model at {forecast.train_model(self._hourly(), self._need('output'))}"

    def retrain(self) -> DataFrame:
        """Retrain the price model for each month on the preceding days, saving each version and its error metrics."""
        return forecast.retrain_monthly(
            self._hourly(), self._need("output"), days=self._options.days
        )

    def score(self) -> DataFrame:
        """Forecast each zone's next-hour price with a saved model."""
        return forecast.score_next_hour(
            self._hourly(), self._options.model, self._need("output")
        )

    def stream(self) -> str:
        """Run a streaming job on files arriving in the input table directories."""
        job, stream_df = self._stream_job(
            self._options.job, f"{self._need('output')}/{self._options.job}"
        )
        job.start(stream_df, self._options.every).awaitTermination()
        return f"The job in {job.folder} is up to date and holds {job.result().count():,} rows"

    def query(self) -> DataFrame:
        """Run a predefined query on the input tables."""
        return all_queries()[self._options.name](self._spark, self._need("data"))

    def _need(self, option: str) -> str:
        value = getattr(self._options, option)
        if value is None:
            raise SystemExit(f"loadshift {self._options.command} needs --{option}")
        return value

    def _input(self, table_name: str) -> DataFrame:
        return tables.read_table(self._spark, self._need("data"), table_name)

    def _table(self) -> HourlyTable:
        table = HourlyTable(
            self._spark, self._need("warehouse"), self._options.database
        )
        table.create_if_absent()
        return table

    def _database(self) -> DatabaseTable:
        credentials = {
            name: os.environ[env_var]
            for name, env_var in _LOGIN_VARIABLES.items()
            if env_var in os.environ
        }
        return DatabaseTable(
            self._options.jdbc_url, self._options.jdbc_table, credentials
        )

    def _hourly(self) -> DataFrame:
        if self._options.jdbc_url:
            return materialize(self._database().read_all(self._spark), "database")
        return (
            self._table().read()
            if self._options.warehouse
            else self._input("hourly_data")
        )

    def _feeds(self) -> Feeds:
        if self._options.zone:
            return csv_files.read_zone_feeds(
                self._spark, self._need("feeds"), self._options.zone
            )
        if self._options.feeds:
            return csv_files.read_feeds(self._spark, self._options.feeds)
        return tables.read_raw_feeds(self._spark, self._need("data"))

    def _stream_job(self, name: str, output_dir: str) -> tuple[StreamJob, DataFrame]:
        def read_stream(table_name: str) -> DataFrame:
            return read_parquet_stream(
                self._spark,
                tables.table_path(self._need("data"), table_name),
                table_name,
            )

        if name == "assembly":
            feeds = {
                feed: read_stream(table) for feed, table in RAW_FEED_TABLES.items()
            }
            return feed_streams.HourlyFeedJoin(
                self._spark, output_dir
            ), build_partial_aggregates(feeds)
        if name == "corrections":
            table = corrections.init_corrected_table(
                self._spark, self._hourly(), output_dir
            )
            return hour_streams.HourlyUpsert(
                self._spark, output_dir, table
            ), read_stream("hourly_staging")
        if name == "advice":
            return hour_streams.HourAdvice(
                self._spark, output_dir, self._hourly()
            ), read_stream("hourly_staging")
        if name == "forecast":
            return hour_streams.LiveForecast(
                self._spark, output_dir, self._need("model")
            ), read_stream("hourly_data")
        job_class, table = _SIMPLE_STREAMS[name]
        return job_class(self._spark, output_dir), read_stream(table)


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, requiring a UTC offset."""
    timestamp = datetime.fromisoformat(text)
    if timestamp.utcoffset() is None:
        raise argparse.ArgumentTypeError(f"{text} needs an offset, such as +00:00")
    return timestamp


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with shared and command-specific options."""
    parent_parser = argparse.ArgumentParser(add_help=False)
    parent_parser.add_argument(
        "--data", help="folder with the input tables, each as NAME.parquet"
    )
    parent_parser.add_argument(
        "--feeds",
        help="folder with the raw CSV feeds; without it they come from --data",
    )
    parent_parser.add_argument(
        "--zone", help="zone code for --feeds or an --extract that has no zone column"
    )
    parent_parser.add_argument(
        "--jdbc-url",
        help="database to load hours into and read them from, instead of --warehouse",
    )
    parent_parser.add_argument(
        "--jdbc-table", default="hourly_data", help="the table at --jdbc-url"
    )
    parent_parser.add_argument(
        "--warehouse",
        help="folder of the stored hourly table; without it hours come from --data",
    )
    parent_parser.add_argument(
        "--database",
        default=DEFAULT_DATABASE,
        help="catalog database of the stored table",
    )
    parent_parser.add_argument(
        "--output", help="folder for everything that the command writes"
    )

    parser = argparse.ArgumentParser(prog="loadshift", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    command_parsers = {
        name: subparsers.add_parser(
            name,
            parents=[parent_parser],
            help=method.__doc__,
            description=method.__doc__,
        )
        for name, method in vars(CliCommands).items()
        if inspect.isfunction(method) and not name.startswith("_")
    }

    def add_option(command_names: str, flag: str, **kwargs) -> None:
        for name in command_names.split():
            command_parsers[name].add_argument(flag, **kwargs)

    add_option(
        "run",
        "--run-id",
        required=True,
        help="names this run, for instance by its date",
    )
    add_option(
        "trim refetch",
        "--as-of",
        required=True,
        type=instant,
        help="ISO time with offset",
    )
    add_option(
        "trim refetch retrain",
        "--days",
        type=int,
        default=LOOKBACK_DAYS,
        help="how far to look back",
    )
    add_option(
        "load export",
        "--renewable",
        nargs="+",
        default=RENEWABLE_COLUMN_KEYWORDS,
        help="words in renewable columns",
    )
    add_option(
        "advise", "--priority", choices=(*PRIORITIES, _EVERY_PRIORITY), default=BALANCED
    )
    add_option("hours", "--priority", choices=PRIORITIES, default=BALANCED)
    window_kwargs = {
        "type": int,
        "choices": range(1, HOURS_PER_DAY + 1),
        "metavar": "1..24",
    }
    add_option(
        "run advise hours chart confidence",
        "--window-hours",
        default=WINDOW_HOURS,
        **window_kwargs,
    )
    add_option(
        "run export hours chart confidence",
        "--time-zone",
        default=LOCAL_TIME_ZONE,
        help="IANA name of local time",
    )
    add_option(
        "stream", "--model", help="where train saved the model, for the forecast job"
    )
    add_option("sql", "statement")
    add_option("check", "--strict", action="store_true")
    add_option(
        "advise", "--extract", required=True, help="the extract's CSV file or folder"
    )
    add_option("score", "--model", required=True, help="where train saved the model")
    add_option("stream", "job", choices=STREAMS)
    add_option(
        "stream",
        "--every",
        help="interval such as '5 minutes'; without it, catch up and stop",
    )
    add_option(
        "query",
        "name",
        choices=sorted(all_queries()),
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def execute(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a parsed command and print its result."""
    command: Callable[[], DataFrame | str] = getattr(
        CliCommands(spark, options), options.command
    )
    result = command()
    if isinstance(result, str):
        print(result)
        return
    if options.output:
        result = tables.write_result(
            result,
            options.output,
            f"{getattr(options, 'name', options.command)}_result",
        )
    result.show(truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the ``loadshift`` CLI."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("loadshift").setLevel(logging.INFO)
    try:
        execute(build_session(f"loadshift {options.command}"), options)
    except (DataError, FileNotFoundError) as error:
        raise SystemExit(f"loadshift {options.command}: {error}") from error
