"""Exploratory analysis job: price patterns, correlations, best window and example savings per zone."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshift.concurrency import run_concurrently
from loadshift.functions.numeric import pearson
from loadshift.operators.profiles import (
    daily_price_trend,
    price_by_hour,
    price_by_weekday,
)
from loadshift.operators.quality import require_valid
from loadshift.operators.quantiles import get_max_group_size
from loadshift.operators.recommendations import build_typical_day_profile
from loadshift.operators.relational import rank_with_tolerance
from loadshift.operators.savings import (
    EXAMPLE_WEEKLY_KWH,
    HOUSEHOLD_PERIODS,
    compute_period_means,
    filter_period_rows,
    load_shift_columns,
)
from loadshift.operators.statistics import CORRELATIONS, price_overview
from loadshift.operators.windows import rank_windows
from loadshift.schemas import ZONE_KEY, ZONE
from loadshift.sources.tables import write_result

REPORT_COLUMNS = (
    ZONE,
    "observed_hours",
    "avg_price",
    "median_price",
    "negative_price_hours",
    "cheapest_hour",
    "cheapest_weekday",
    "price_carbon_r",
    "share_carbon_r",
    "good_hours",
    "best_window",
    "annual_saving_eur",
    "annual_saving_kg",
)


def explore(hourly: DataFrame, output_dir: str) -> DataFrame:
    """Validate the hourly history, write the report's supporting tables and return one summary row per zone."""
    require_valid(hourly)
    size_hint = {"largest_zone": get_max_group_size(hourly, ZONE_KEY)}

    def write_windows() -> tuple[DataFrame, DataFrame]:
        profile = write_result(
            build_typical_day_profile(hourly, **size_hint), output_dir, "hourly_profile"
        )
        return profile, write_result(
            rank_windows(profile), output_dir, "ranked_windows"
        )

    correlations = (pearson(x, y).alias(name) for name, (x, y) in CORRELATIONS.items())
    tables = run_concurrently(
        hourly.sparkSession,
        {
            "windows": write_windows,
            "hours": lambda: write_result(
                price_by_hour(hourly, **size_hint), output_dir, "price_by_hour"
            ),
            "weekdays": lambda: write_result(
                price_by_weekday(hourly, **size_hint), output_dir, "price_by_weekday"
            ),
            "trend": lambda: write_result(
                daily_price_trend(hourly), output_dir, "daily_price_trend"
            ),
            "overview": lambda: price_overview(hourly, *correlations, **size_hint),
        },
    )
    profile, windows = tables["windows"]
    ranked_weekdays = rank_with_tolerance(
        tables["weekdays"].dropna(subset="avg_price"),
        ZONE_KEY,
        [F.col("avg_price")],
        "weekday_number",
        "rank",
    )
    zone_metrics = [
        tables["overview"],
        tables["hours"]
        .where("price_rank = 1")
        .select(ZONE, F.col("hour_local").alias("cheapest_hour")),
        ranked_weekdays.where("rank = 1").select(
            ZONE, F.col("weekday_name").alias("cheapest_weekday")
        ),
        profile.groupBy(ZONE).agg(F.sum("cheap_low_carbon_hours").alias("good_hours")),
        windows.where("window_rank = 1").select(
            ZONE, F.col("window_label").alias("best_window")
        ),
        compute_period_means(filter_period_rows(hourly, HOUSEHOLD_PERIODS)),
    ]
    report = reduce(lambda left, right: left.join(right, ZONE, "left"), zone_metrics)
    return report.withColumns(load_shift_columns(F.lit(EXAMPLE_WEEKLY_KWH))).select(
        *REPORT_COLUMNS
    )
