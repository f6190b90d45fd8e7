"""Pivot generation readings by production type and aggregate them into the hourly generation mix."""

import re
from collections.abc import Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshift.functions.clock import truncate_to_hour
from loadshift.functions.numeric import nan_as_null, snap_to_zero
from loadshift.operators.relational import repartition_by_row_count, keep_latest
from loadshift.schemas import (
    HOUR_KEY,
    PRODUCTION_TYPES,
    RENEWABLE_GENERATION,
    RENEWABLE_SHARE,
    TIME,
    TIME_TEXT,
    TOTAL_GENERATION,
    ZONE,
)

# The measure that reports generation, as opposed to a plant's own consumption.
ACTUAL_MEASURE = "Actual Aggregated"

# A production type is renewable if its name contains one of these keywords (case-sensitive).
RENEWABLE_KEYWORDS = ("Solar", "Wind", "Hydro", "Biomass")

# Supplied raw feeds may also use lowercase column names, like the standard columns.
RENEWABLE_COLUMN_KEYWORDS = (
    *RENEWABLE_KEYWORDS,
    *(keyword.lower() for keyword in RENEWABLE_KEYWORDS),
)

READING_KEY = (ZONE, "reading_time", "production_type")
REVISION_ORDER = ("fetched_at", "value_mw")


def filter_actual_readings(readings_df: DataFrame) -> DataFrame:
    """Return the actual generation readings, including those with a null measure name."""
    measure = F.col("measure_name")
    return readings_df.where(measure.isNull() | (measure == ACTUAL_MEASURE)).select(
        *READING_KEY, "fetched_at", nan_as_null("value_mw").alias("value_mw")
    )


def get_latest_revisions(readings_df: DataFrame) -> DataFrame:
    """Return the last fetched generation value per zone, time and type, breaking ties by highest value."""
    return keep_latest(filter_actual_readings(readings_df), READING_KEY, REVISION_ORDER)


def repartition_by_time(readings_df: DataFrame) -> DataFrame:
    """Repartition so :func:`get_latest_revisions` and :func:`pivot_production_types` share one shuffle and sort."""
    return repartition_by_row_count(readings_df, (ZONE, "reading_time"))


def map_types_to_columns(production_types: Iterable[str]) -> dict[str, str]:
    """Map each production type to a column name.

    Standard types use their standard names. Others keep their own name, with a numeric suffix if it
    would collide with another column under Spark's case-insensitive name resolution.
    """
    distinct_types = set(production_types)
    column_mapping = {
        name: column
        for name, column in PRODUCTION_TYPES.items()
        if name in distinct_types
    }
    used_names = {
        "",
        ZONE,
        TIME,
        TIME_TEXT,
        "reading_time",
        "unreadable_row",
        *PRODUCTION_TYPES.values(),
    }
    for name in sorted(distinct_types - set(column_mapping)):
        column = base_name = " ".join(name.split())
        suffixes = count(2)
        while column.lower() in used_names:
            column = f"{base_name}#{next(suffixes)}"
        used_names.add(column.lower())
        column_mapping[name] = column
    return column_mapping


def discover_type_columns(readings_df: DataFrame) -> dict[str, str]:
    """Collect the production types that report generation and apply :func:`map_types_to_columns`."""
    type_rows = (
        filter_actual_readings(readings_df)
        .select("production_type")
        .distinct()
        .collect()
    )
    return map_types_to_columns(row.production_type for row in type_rows)


def pivot_production_types(
    latest_df: DataFrame,
    column_mapping: Mapping[str, str] = PRODUCTION_TYPES,
    rest: str | None = None,
) -> DataFrame:
    """Pivot to one row per zone and reading time. If set, ``rest`` names a column that sums all unmapped types."""
    by_type = F.map_from_entries(
        F.collect_list(F.struct("production_type", "value_mw"))
    ).alias("by_type")
    unmapped_sum = F.sum(
        F.when(~F.col("production_type").isin(*column_mapping), F.col("value_mw"))
    ).alias("others")
    pivot_cols = [
        F.try_element_at("by_type", F.lit(name)).alias(column)
        for name, column in column_mapping.items()
    ]
    if rest:
        pivot_cols.append(F.col("others").alias(rest))
    return (
        latest_df.groupBy(ZONE, "reading_time")
        .agg(by_type, unmapped_sum)
        .select(ZONE, "reading_time", *pivot_cols)
    )


def is_renewable_column(
    column: str, keywords: Sequence[str] = RENEWABLE_KEYWORDS
) -> bool:
    """Return whether a column named by :func:`map_types_to_columns` holds a renewable production type."""
    column_to_type = {column: name for name, column in PRODUCTION_TYPES.items()}
    return any(keyword in column_to_type.get(column, column) for keyword in keywords)


def with_renewable_share(totals_df: DataFrame) -> DataFrame:
    """Add the ratio of renewable to total generation, which is null where the total is zero."""
    snapped_df = totals_df.withColumns(
        {
            name: snap_to_zero(F.col(name))
            for name in (TOTAL_GENERATION, RENEWABLE_GENERATION)
        }
    )
    return snapped_df.withColumn(
        RENEWABLE_SHARE, F.try_divide(RENEWABLE_GENERATION, TOTAL_GENERATION)
    )


def compute_latest_hourly_mix(readings_df: DataFrame) -> DataFrame:
    """Compute :func:`hourly_mix` from the latest revisions. Deduplication and averaging share one shuffle."""
    actuals_df = filter_actual_readings(readings_df).withColumn(
        TIME, truncate_to_hour(F.col("reading_time"))
    )
    partitioned_df = actuals_df.repartition(ZONE, TIME, "production_type")
    return hourly_mix(keep_latest(partitioned_df, (*READING_KEY, TIME), REVISION_ORDER))


def hourly_mix(
    latest_df: DataFrame,
    counters: Sequence[str] = (),
    keywords: Sequence[str] = RENEWABLE_KEYWORDS,
) -> DataFrame:
    """Compute total and renewable generation per zone and hour from deduplicated readings of any frequency.

    Each type is averaged over the hour first, so types that report more often are not overweighted.
    The ``counters`` columns are summed through both aggregations.
    """
    counter_sums = [F.sum(name).alias(name) for name in counters]
    hour = (
        TIME
        if TIME in latest_df.columns
        else truncate_to_hour(F.col("reading_time")).alias(TIME)
    )
    per_type_df = latest_df.groupBy(ZONE, hour, "production_type").agg(
        F.avg("value_mw").alias("mean_mw"), *counter_sums
    )
    mean_mw = F.coalesce("mean_mw", F.lit(0.0))
    is_renewable = F.col("production_type").rlike("|".join(map(re.escape, keywords)))
    totals_df = per_type_df.groupBy(*HOUR_KEY).agg(
        *counter_sums,
        F.count("mean_mw").alias("type_count"),
        F.sum(mean_mw).alias(TOTAL_GENERATION),
        F.sum(F.when(is_renewable, mean_mw).otherwise(0.0)).alias(RENEWABLE_GENERATION),
    )
    return with_renewable_share(totals_df)
