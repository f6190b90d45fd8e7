"""Recommendations from hourly history by zone, weekday and market time zone, with weekly replay and backtesting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshift.functions.clock import (
    HOURS_PER_DAY,
    LOCAL_TIME_ZONE,
    LocalClock,
    weekday_name,
)
from loadshift.functions.labels import market_code
from loadshift.operators.feeds import LOOKBACK_DAYS
from loadshift.operators.flags import with_flags
from loadshift.operators.gaps import with_holdout_flag
from loadshift.operators.profiles import hourly_profile
from loadshift.operators.relational import join_lookup
from loadshift.operators.windows import WINDOW_HOURS, best_windows, recommended_window
from loadshift.schemas import CARBON, ZONE_KEY, PRICE, TIME, ZONE

HISTORY_SHARE = 0.8

# Weekly runs are numbered from this date.
_REFERENCE_MONDAY = date(2024, 1, 1)
_DAYS_PER_WEEK = 7

# A 64-bit bitmask records which runs in a block include a zone.
_RUNS_PER_BLOCK = 64


def build_typical_day_profile(
    hourly: DataFrame, time_zone: str = LOCAL_TIME_ZONE, largest_zone: int | None = None
) -> DataFrame:
    """Build each zone's hourly profile, flagging hours against the zone's own quartiles."""
    return hourly_profile(
        with_flags(hourly, largest_group=largest_zone), LocalClock(time_zone).hour
    )


def weekday_best_windows(
    flagged_df: DataFrame,
    window_hours: int = WINDOW_HOURS,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Return the best window per zone, local weekday and priority. Flag thresholds are shared by all weekdays."""
    keys = (ZONE, "weekday_number")
    clock = LocalClock(time_zone)
    profile_df = hourly_profile(
        flagged_df.withColumn("weekday_number", clock.weekday), clock.hour, keys
    )
    return best_windows(profile_df, keys, size=window_hours).select(
        ZONE,
        weekday_name(F.col("weekday_number")).alias("weekday_name"),
        "priority",
        "window_start",
        "window_end",
        (F.col("window_start") + window_hours / 2).alias("midpoint"),
        "window_label",
        "avg_price",
        "avg_carbon",
    )


def market_time_windows(
    flagged_df: DataFrame, markets_df: DataFrame, window_hours: int = WINDOW_HOURS
) -> DataFrame:
    """Return each zone's recommended window in its market's time zone, falling back to the default time zone."""
    keys = (ZONE, "market_code", "time_zone")
    with_market_df = flagged_df.withColumn("market_code", market_code())
    time_zones_df = markets_df.select("market_code", "time_zone")
    joined_df = join_lookup(
        with_market_df, time_zones_df, ["market_code"], TIME, "left"
    ).fillna(LOCAL_TIME_ZONE, "time_zone")
    profile_df = hourly_profile(joined_df, LocalClock(F.col("time_zone")).hour, keys)
    return recommended_window(profile_df, keys, window_hours).drop("window_end")


def weekly_history(
    hourly: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    window_hours: int = WINDOW_HOURS,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Return the window each Monday's run would have recommended from the preceding ``lookback_days``.

    A run includes a zone only if the zone has a row in the preceding week.
    """
    if lookback_days < _DAYS_PER_WEEK:
        raise ValueError(
            f"A weekly run looks back at least {_DAYS_PER_WEEK} days, not {lookback_days}"
        )
    run_keys = (ZONE, "block", "run")
    exploded_df = _explode_to_weekly_runs(
        hourly.withColumn("hour_local", LocalClock(time_zone).hour), lookback_days
    )
    counted_df = exploded_df.withColumn(
        "run_hours", F.count("*").over(Window.partitionBy(*run_keys))
    )
    flagged_df = with_flags(
        counted_df, run_keys, largest_group=lookback_days * HOURS_PER_DAY
    )
    keys = (*run_keys, "run_hours")
    return recommended_window(
        hourly_profile(flagged_df, F.col("hour_local"), keys), keys, window_hours
    ).select(
        ZONE,
        F.date_add(
            F.lit(_REFERENCE_MONDAY), (F.col("run") * _DAYS_PER_WEEK).cast("int")
        ).alias("run_date"),
        F.col("run_hours").alias("observed_hours"),
        "window_start",
        "cheap_low_carbon_rate",
        "avg_price",
        "avg_carbon",
        F.lag("window_start")
        .over(Window.partitionBy(ZONE).orderBy("run"))
        .alias("previous_start"),
    )


def backtest_window(
    hourly: DataFrame,
    history_share: float = HISTORY_SHARE,
    window_hours: int = WINDOW_HOURS,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Recommend a window from each zone's earlier hours, then compare the holdout hours inside and outside it."""
    split_df = with_holdout_flag(hourly, history_share)
    windows_df = recommended_window(
        build_typical_day_profile(split_df.where("NOT is_held_out"), time_zone),
        ZONE_KEY,
        window_hours,
    )
    holdout_df = (
        split_df.where("is_held_out")
        .groupBy(ZONE, LocalClock(time_zone).hour.alias("hour_local"))
        .agg(
            F.count("*").alias("hours"),
            F.sum(PRICE).alias("price"),
            F.sum(CARBON).alias("carbon"),
        )
    )
    is_inside = F.col("hour_local").between(
        F.col("window_start"), F.col("window_end") - 1
    )
    side_conditions = {"inside": is_inside, "outside": ~is_inside}

    def sum_for_side(side: str, name: str) -> Column:
        return F.sum(F.when(side_conditions[side], F.col(name)).otherwise(0))

    return (
        holdout_df.join(windows_df, ZONE)
        .groupBy(ZONE, "window_start")
        .agg(
            *(
                sum_for_side(side, "hours").alias(f"{side}_hours")
                for side in side_conditions
            ),
            *(
                F.try_divide(
                    sum_for_side(side, name), sum_for_side(side, "hours")
                ).alias(f"{side}_{name}")
                for name in ("price", "carbon")
                for side in side_conditions
            ),
        )
    )


def _explode_to_weekly_runs(hourly: DataFrame, lookback_days: int) -> DataFrame:
    """Replicate each row for every weekly ``run`` that has it in its lookback period and includes its zone.

    A row belongs to about a dozen runs, so rows are shuffled by ``block`` of runs before being exploded per run.
    The partition count is fixed, because Spark would otherwise size partitions by the rows before that explode.
    """
    day_offset = F.date_diff(F.col(TIME).cast("date"), F.lit(_REFERENCE_MONDAY))
    first_run = F.floor(day_offset / _DAYS_PER_WEEK) + 1
    last_run = F.floor((day_offset + lookback_days) / _DAYS_PER_WEEK)
    blocks = F.sequence(
        F.floor(first_run / _RUNS_PER_BLOCK), F.floor(last_run / _RUNS_PER_BLOCK)
    )
    block_start = F.col("block") * _RUNS_PER_BLOCK
    first_run_bit = F.expr("if(first_slot >= 0, shiftleft(1L, int(first_slot)), 0L)")
    slots = F.sequence(
        F.greatest("first_slot", F.lit(0)),
        F.least("last_slot", F.lit(_RUNS_PER_BLOCK - 1)),
    )
    return (
        hourly.withColumn("block", F.explode(blocks))
        .withColumns(
            {"first_slot": first_run - block_start, "last_slot": last_run - block_start}
        )
        .repartition(
            int(hourly.sparkSession.conf.get("spark.sql.shuffle.partitions")),
            ZONE,
            "block",
        )
        .withColumn(
            "runs_held", F.bit_or(first_run_bit).over(Window.partitionBy(ZONE, "block"))
        )
        .withColumn("slot", F.explode(slots))
        .where(F.getbit("runs_held", F.col("slot").cast("int")) == 1)
        .withColumn("run", block_start + F.col("slot"))
    )
