"""Align the price, weather, generation and carbon feeds to one row per zone and hour.

Joining the feeds would fan out on duplicate price and weather rows. Instead, every row contributes to
counts and sums for its zone and hour. These partial aggregates need a single shuffle, are combined
map-side, and can be merged incrementally, which is how the streaming job keeps them up to date.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.functions.clock import truncate_to_hour
from loadshift.operators.feeds import Feeds, measurement_columns, with_timestamps
from loadshift.operators.generation import (
    RENEWABLE_COLUMN_KEYWORDS,
    is_renewable_column,
    with_renewable_share,
)
from loadshift.operators.quality import UNIQUE_HOUR, violated_rules
from loadshift.operators.relational import union_by_name, with_column_evaluated_once
from loadshift.schemas import (
    CARBON,
    HOUR_KEY,
    HOURLY_SCHEMA,
    MEASURES,
    PRICE,
    RADIATION,
    RAW_FEED_TABLES,
    RENEWABLE_GENERATION,
    RENEWABLE_SHARE,
    TIME,
    TIME_TEXT,
    TOTAL_GENERATION,
    WIND,
    ZONE,
    ZONE_HOUR_SCHEMA,
    ColumnTypes,
    double_columns,
    quoted,
)

CARBON_READINGS_PER_HOUR = 4

# These feeds are not resampled: only rows timestamped exactly on the hour are used.
HOURLY_FEEDS = {"prices": (PRICE,), "weather": (WIND, RADIATION)}


def aggregate_complete_carbon_hours(carbon: DataFrame) -> DataFrame:
    """Return the mean carbon intensity of each hour that has exactly four readings, including duplicates."""
    hourly = carbon_hours(with_timestamps(carbon).dropna(subset=[TIME, CARBON]))
    return hourly.where("is_complete").select(*HOUR_KEY, CARBON)


def carbon_hours(readings: DataFrame) -> DataFrame:
    """Count the timestamped readings per zone and hour, and average them if the hour is complete."""
    is_complete = F.count(CARBON) == CARBON_READINGS_PER_HOUR
    return readings.groupBy(ZONE, truncate_to_hour(F.col(TIME)).alias(TIME)).agg(
        F.count(CARBON).alias("reading_count"),
        is_complete.alias("is_complete"),
        F.when(is_complete, F.avg(CARBON)).alias(CARBON),
    )


def build_partial_aggregates(feeds: Feeds) -> DataFrame:
    """Convert each raw row to a partial aggregate for its hour. Rows that map to no hour have a null time.

    Rows with an unparseable timestamp are also serialised as JSON in ``unreadable_row``, so they can be
    quarantined without a second scan. Also supports streaming DataFrames.
    """
    return union_by_name(
        [
            *(_build_hourly_feed_partials(feeds[name], name) for name in HOURLY_FEEDS),
            _build_reading_partials(feeds["generation"], "generation"),
            _build_reading_partials(feeds["carbon"], "carbon"),
        ]
    )


def partial_aggregate_schema(generation_columns: Sequence[str]) -> ColumnTypes:
    """Return the schema of :func:`build_partial_aggregates` for the given generation measurement columns."""
    resampled = [
        ("carbon", 0),
        *(("generation", index) for index in range(len(generation_columns))),
    ]
    count_columns = [
        *(f"{feed}_rows" for feed in RAW_FEED_TABLES),
        *(f"{feed}_filled" for feed in HOURLY_FEEDS),
        *(f"{feed}_count_{index}" for feed, index in resampled),
    ]
    sum_columns = [
        *(f"{name}_sum" for names in HOURLY_FEEDS.values() for name in names),
        *(f"{feed}_sum_{index}" for feed, index in resampled),
    ]
    return (
        ZONE_HOUR_SCHEMA
        | {"unreadable_row": "string"}
        | dict.fromkeys(count_columns, "bigint")
        | double_columns(*sum_columns)
    )


def merge_partial_aggregates(partials: DataFrame) -> DataFrame:
    """Sum the partial aggregates for each zone and hour."""
    keys = (*HOUR_KEY, "unreadable_row")
    return partials.groupBy(*keys).agg(
        *(F.expr(f"sum({n}) AS {n}") for n in partials.columns if n not in keys)
    )


def validate_hours(
    aggregates: DataFrame,
    generation_columns: Sequence[str],
    keywords: Sequence[str] = RENEWABLE_COLUMN_KEYWORDS,
) -> DataFrame:
    """Add the seven measures and each hour's validation result to the merged aggregates.

    ``joined_rows`` counts the pairs of price and weather rows in an hour covered by all four feeds, and
    ``complete_rows`` counts those with no null measure. For an hour with complete rows, ``reason`` lists the
    violated rules. A generation column is renewable if its name contains one of the ``keywords``.
    """
    means = {
        name: f"coalesce(try_divide(generation_sum_{index}, generation_count_{index}), 0)"
        for index, name in enumerate(generation_columns)
    }
    total = " + ".join(["0D", *means.values()])
    renewable = " + ".join(
        [
            "0D",
            *(
                mean
                for name, mean in means.items()
                if is_renewable_column(name, keywords)
            ),
        ]
    )
    sums = F.expr(
        f"struct({total} AS {TOTAL_GENERATION}, {renewable} AS {RENEWABLE_GENERATION})"
    )
    with_generation = (
        with_column_evaluated_once(aggregates, "sums", sums)
        .select("*", "sums.*")
        .drop("sums")
    )

    has_carbon = f"carbon_count_0 = {CARBON_READINGS_PER_HOUR}"
    is_covered = f"{TIME} IS NOT NULL AND {has_carbon} AND generation_rows > 0 AND prices_rows > 0 AND weather_rows > 0"
    with_measures = with_renewable_share(with_generation).selectExpr(
        "*",
        *(
            f"if({feed}_filled = 1, {n}_sum, NULL) AS {n}"
            for feed, names in HOURLY_FEEDS.items()
            for n in names
        ),
        f"if({has_carbon}, carbon_sum_0 / {CARBON_READINGS_PER_HOUR}, NULL) AS {CARBON}",
        f"if({is_covered}, prices_rows * weather_rows, 0) AS joined_rows",
        f"if({is_covered} AND {RENEWABLE_SHARE} IS NOT NULL, prices_filled * weather_filled, 0) AS complete_rows",
    )
    row_count = F.col("complete_rows")
    return with_column_evaluated_once(
        with_measures,
        "reason",
        F.when(row_count > 1, UNIQUE_HOUR).when(row_count == 1, violated_rules()),
    )


def filter_complete_hours(validated: DataFrame) -> DataFrame:
    """Return the hours with complete data from all four feeds. Those with a null ``reason`` are valid to load."""
    return validated.where(F.col("complete_rows") > 0).select(
        *HOURLY_SCHEMA, "complete_rows", "reason"
    )


def get_complete_and_unparseable_rows(validated: DataFrame) -> DataFrame:
    """Return the hours from :func:`filter_complete_hours` plus the raw rows with an unparseable timestamp.

    ``copies`` is the number of rows that each output row represents.
    """
    is_unparseable = F.isnotnull("unreadable_row")
    raw_row_count = F.coalesce(*(f"{feed}_rows" for feed in RAW_FEED_TABLES))
    return validated.where(is_unparseable | (F.col("complete_rows") > 0)).select(
        *HOUR_KEY,
        *(F.when(~is_unparseable, F.col(name)).alias(name) for name in MEASURES),
        "unreadable_row",
        F.when(is_unparseable, raw_row_count)
        .otherwise(F.col("complete_rows"))
        .alias("copies"),
        F.when(is_unparseable, "unreadable_time")
        .otherwise(F.col("reason"))
        .alias("reason"),
    )


def align_feeds(
    feeds: Feeds, keywords: Sequence[str] = RENEWABLE_COLUMN_KEYWORDS
) -> DataFrame:
    """Aggregate the full raw feeds by zone and hour, then apply :func:`validate_hours`."""
    return validate_hours(
        merge_partial_aggregates(build_partial_aggregates(feeds)),
        measurement_columns(feeds["generation"]),
        keywords,
    )


def summarise_feed_overlap(feeds: Feeds) -> DataFrame:
    """Count, per zone, the hours covered by each feed and the rows dropped at each step before loading."""

    def count_hours(condition: Column) -> Column:
        return F.count_if(F.col(TIME).isNotNull() & condition)

    complete_rows = F.col("complete_rows")
    is_rejected = F.col("reason").isNotNull()
    return (
        align_feeds(feeds)
        .groupBy(ZONE)
        .agg(
            count_hours(F.col("prices_rows") > 0).alias("price_hours"),
            count_hours(F.col("weather_rows") > 0).alias("weather_hours"),
            count_hours(F.col("generation_rows") > 0).alias("generation_hours"),
            count_hours(F.col(CARBON).isNotNull()).alias("carbon_hours"),
            count_hours(F.col("joined_rows") > 0).alias("shared_hours"),
            F.sum("joined_rows").alias("joined_rows"),
            F.sum(F.col("joined_rows") - complete_rows).alias("incomplete_rows"),
            F.sum(F.when(is_rejected, complete_rows).otherwise(0)).alias(
                "quarantined_rows"
            ),
            F.sum(F.when(is_rejected, 0).otherwise(complete_rows)).alias("loaded_rows"),
        )
    )


def get_duplicate_hour_rows(feeds: Feeds, rejected_hours: DataFrame) -> DataFrame:
    """Return the price and weather rows for hours that were rejected as duplicates."""
    duplicate_hours = rejected_hours.where(F.col("reason") == UNIQUE_HOUR).select(
        *HOUR_KEY
    )
    rows = union_by_name(
        with_timestamps(feeds[name]).withColumn("feed", F.lit(name))
        for name in HOURLY_FEEDS
    )
    return rows.join(duplicate_hours, list(HOUR_KEY), "left_semi").withColumn(
        "reason", F.lit(UNIQUE_HOUR)
    )


def _build_hourly_feed_partials(feed: DataFrame, feed_name: str) -> DataFrame:
    measures = HOURLY_FEEDS[feed_name]
    has_all_measures = " AND ".join(f"{measure} IS NOT NULL" for measure in measures)
    return _build_feed_partials(
        feed,
        feed_name,
        F.when(F.col(TIME) == truncate_to_hour(F.col(TIME)), F.col(TIME)),
        f"bigint({has_all_measures}) AS {feed_name}_filled",
        *(
            f"if({has_all_measures}, {measure}, NULL) AS {measure}_sum"
            for measure in measures
        ),
    )


def _build_reading_partials(feed: DataFrame, feed_name: str) -> DataFrame:
    """Build partial counts and sums. Columns are named by index because production types can have arbitrary names."""
    columns = list(enumerate(map(quoted, measurement_columns(feed))))
    return _build_feed_partials(
        feed,
        feed_name,
        truncate_to_hour(F.col(TIME)),
        *(
            f"bigint({column} IS NOT NULL) AS {feed_name}_count_{index}"
            for index, column in columns
        ),
        *(f"{column} AS {feed_name}_sum_{index}" for index, column in columns),
    )


def _build_feed_partials(
    feed: DataFrame, feed_name: str, hour: Column, *partial_exprs: str
) -> DataFrame:
    fields = ", ".join(
        [f"'{feed_name}' AS feed", TIME_TEXT, *map(quoted, measurement_columns(feed))]
    )
    unparseable_row = F.expr(f"if({TIME} IS NULL, to_json(struct({fields})), NULL)")
    with_hour = with_timestamps(feed).withColumns(
        {"unreadable_row": unparseable_row, TIME: hour}
    )
    return with_hour.selectExpr(
        *HOUR_KEY, "unreadable_row", f"1L AS {feed_name}_rows", *partial_exprs
    )
