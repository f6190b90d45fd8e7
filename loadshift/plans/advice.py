"""Recommendation jobs over historical data: best windows, device plan savings and charging impact."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.errors import ReconciliationError
from loadshift.functions.clock import LOCAL_TIME_ZONE
from loadshift.operators.planner import compute_plan_savings, with_saving_labels
from loadshift.operators.profiles import hourly_profile
from loadshift.operators.recommendations import build_typical_day_profile
from loadshift.operators.savings import (
    CHARGING_PERIODS,
    Periods,
    compute_charging_impact,
    paired_means,
    paired_rows,
)
from loadshift.operators.windows import (
    BALANCED,
    PRIORITIES,
    WINDOW_HOURS,
    best_windows,
    best_windows_by_length,
    priority_chart,
    recommended_hours_chart,
)
from loadshift.schemas import ZONE_KEY, ZONE
from loadshift.sources.csv_files import read_csv, read_extract, write_csv
from loadshift.sources.quarantine import write_with_quarantine
from loadshift.sources.tables import write_result


def advise(spark: SparkSession, extract_path: str) -> DataFrame:
    """Read and validate the dashboard extract, and return the best four-hour window per zone and priority."""
    return recommend_windows(read_extract(spark, extract_path), PRIORITIES).drop(
        "window_hours", "observed_hours"
    )


def recommend_windows(
    extract: DataFrame,
    priorities: Sequence[str] = (BALANCED,),
    lengths: Sequence[int] = (WINDOW_HOURS,),
) -> DataFrame:
    """Return the best window per priority and length, grouped by zone if the extract has a zone column."""
    keys = ZONE_KEY if ZONE in extract.columns else ()
    return best_windows_by_length(
        hourly_profile(extract, F.col("hour_local"), keys), keys, priorities, lengths
    )


def export_chart(
    hourly: DataFrame,
    output_dir: str,
    size: int = WINDOW_HOURS,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Write the price chart data to the ``recommended_hours`` CSV directory and read it back."""
    chart = recommended_hours_chart(build_typical_day_profile(hourly, time_zone), size)
    return read_csv(
        hourly.sparkSession,
        write_csv(chart, output_dir, "recommended_hours"),
        dict(chart.dtypes),
    )


def build_priority_chart(
    hourly: DataFrame,
    priority: str = BALANCED,
    size: int = WINDOW_HOURS,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Return mean price and carbon by zone and local hour, with the best window for ``priority`` flagged."""
    return priority_chart(
        build_typical_day_profile(hourly, time_zone), [priority], size
    )


def process_device_plans(
    plans: DataFrame, hourly: DataFrame, output_dir: str
) -> DataFrame:
    """Compute the savings for each device plan and return them with display labels.

    Plans that cannot be priced are written to ``priced_plans/outcome=quarantined`` with a rejection reason.
    """
    savings = compute_plan_savings(
        plans, hourly, best_windows(build_typical_day_profile(hourly))
    )
    return with_saving_labels(
        write_with_quarantine(savings, output_dir, "priced_plans").accepted
    )


def estimate_charging_savings(
    hourly: DataFrame,
    segments: DataFrame,
    output_dir: str,
    periods: Periods = CHARGING_PERIODS,
) -> DataFrame:
    """Estimate each segment's annual savings from charging at midday instead of in the evening.

    The underlying zone means are written to ``paired_means``, and their row counts are reconciled to confirm
    that every paired date is complete.
    """
    means = write_result(
        paired_means(paired_rows(hourly, periods)), output_dir, "paired_means"
    )
    hours_per_date = sum(len(hours) for hours in periods.values())
    mismatch_count = means.where(
        F.col("paired_rows") != F.col("paired_dates") * hours_per_date
    ).count()
    if mismatch_count:
        raise ReconciliationError(
            f"{mismatch_count} zones do not have {hours_per_date} rows on each paired date"
        )
    return compute_charging_impact(segments, means)
