"""Features for forecasting the next hour's price.

Offsets are measured in elapsed hours rather than rows, so gaps cannot misalign a feature. Lags are
relative to the target hour: lag 1 is the current hour and lag 24 is 23 hours before the current hour.
"""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshift.forecasting import rolling
from loadshift.functions.clock import (
    HOURS_PER_DAY,
    LOCAL_TIME_ZONE,
    WEEKDAYS,
    LocalClock,
    epoch_hour,
    hours,
)
from loadshift.functions.numeric import TOLERANCE, snap_to_zero
from loadshift.operators.gaps import get_latest_consecutive_hours
from loadshift.schemas import (
    CARBON,
    PRICE,
    RADIATION,
    RENEWABLE_GENERATION,
    RENEWABLE_SHARE,
    TIME,
    TOTAL_GENERATION,
    WIND,
    ZONE,
)

# Pickle the module by value so executors don't need this package installed.
cloudpickle.register_pickle_by_value(rolling)

TARGET_TIME = "target_timestamp"
TARGET = "target_price"
LAST_PRICE = "price_lag_1"
ROLLING_MEAN = "price_rolling_mean_24"

# Model inputs, in feature vector order.
CALENDAR_FEATURES = ("hour_sin", "hour_cos", "day_sin", "day_cos", "is_weekend")
PRICE_FEATURES = (LAST_PRICE, "price_lag_24", ROLLING_MEAN, "price_rolling_std_24")
GRID_FEATURES = ("renewable_lag_1", "renewable_lag_24", "carbon_lag_1", "carbon_lag_24")
HISTORY_FEATURES = (*PRICE_FEATURES, *GRID_FEATURES)
FEATURES = (
    *CALENDAR_FEATURES,
    *HISTORY_FEATURES,
    RENEWABLE_GENERATION,
    TOTAL_GENERATION,
    WIND,
    RADIATION,
)

LOOKBACK_HOURS = HOURS_PER_DAY - 1
BLOCK_HOURS = 2048

# Each feature matrix row needs 24 consecutive hours plus the target hour that follows.
HOURS_PER_ROW = HOURS_PER_DAY + 1

_LAG_PREFIXES = {PRICE: "price", RENEWABLE_SHARE: "renewable", CARBON: "carbon"}


def with_history_features(hourly_df: DataFrame) -> DataFrame:
    """Add the next-hour target price, lag features for the available measures and rolling price statistics.

    Each zone's history is partitioned into time blocks that are sorted independently, so a long history is
    distributed across tasks. Rows near a block boundary are replicated to the adjacent block that needs them.
    """
    hour_index = F.col("_hour")

    def get_block_id(offset: int) -> Column:
        return F.floor((hour_index + offset) / BLOCK_HOURS)

    blocks_df = hourly_df.withColumn("_hour", epoch_hour(F.col(TIME))).withColumn(
        "_block", F.explode(F.sequence(get_block_id(-1), get_block_id(LOOKBACK_HOURS)))
    )
    block_window = Window.partitionBy(ZONE, "_block").orderBy("_hour")
    lag_24_window = block_window.rangeBetween(-LOOKBACK_HOURS, -LOOKBACK_HOURS)
    has_full_day = (
        F.lag(hour_index, LOOKBACK_HOURS).over(block_window)
        == hour_index - LOOKBACK_HOURS
    )
    has_next_hour = F.lead(hour_index).over(block_window) == hour_index + 1

    columns = {
        TARGET_TIME: F.col(TIME) + hours(1),
        TARGET: F.when(has_next_hour, F.lead(PRICE).over(block_window)),
        "has_full_day": F.coalesce(has_full_day, F.lit(False)),
    }
    for measure, prefix in _LAG_PREFIXES.items():
        if measure in hourly_df.columns:
            columns[f"{prefix}_lag_1"] = F.col(measure)
            columns[f"{prefix}_lag_24"] = F.max(measure).over(lag_24_window)
    deduplicated_df = _with_rolling_prices(blocks_df.withColumns(columns)).where(
        F.col("_block") == get_block_id(0)
    )
    return deduplicated_df.drop("_hour", "_block")


def cyclical_calendar_features(
    target_time: Column, time_zone: str = LOCAL_TIME_ZONE
) -> dict[str, Column]:
    """Return a weekend flag and sine/cosine encodings of the local hour and weekday, so 23:00 is adjacent to 00:00."""
    clock = LocalClock(time_zone, target_time)
    hour, weekday = clock.hour, clock.weekday

    def encode_cyclical(
        trig_fn: Callable[[float], float], position: Column, period: int
    ) -> Column:
        values = (trig_fn(2 * math.pi * index / period) for index in range(period))
        lookup_sql = ", ".join(
            f"{value if abs(value) > TOLERANCE else 0.0!r}D" for value in values
        )
        return F.get(F.expr(f"array({lookup_sql})"), position)

    return {
        "hour_sin": encode_cyclical(math.sin, hour, HOURS_PER_DAY),
        "hour_cos": encode_cyclical(math.cos, hour, HOURS_PER_DAY),
        "day_sin": encode_cyclical(math.sin, weekday, len(WEEKDAYS)),
        "day_cos": encode_cyclical(math.cos, weekday, len(WEEKDAYS)),
        "is_weekend": (weekday >= WEEKDAYS.index("Saturday")).cast("int"),
    }


def build_feature_matrix(
    hourly_df: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return the target and all features for each hour with a complete 24-hour window and a next-hour price."""
    eligible_df = with_history_features(hourly_df).where(
        F.col("has_full_day") & F.col(TARGET).isNotNull()
    )
    features_df = eligible_df.withColumns(
        cyclical_calendar_features(F.col(TARGET_TIME), time_zone)
    )
    return features_df.select(ZONE, TARGET_TIME, TARGET, *FEATURES)


def get_latest_features(
    hourly_df: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return the features for each zone's latest hour with a complete 24-hour window.

    ``stale_hours`` is the number of hours between that hour and the zone's most recent record.
    """
    latest_df = with_history_features(
        get_latest_consecutive_hours(hourly_df, HOURS_PER_DAY)
    ).where("has_full_day")
    return latest_df.withColumns(
        cyclical_calendar_features(F.col(TARGET_TIME), time_zone)
    )


def _with_rolling_prices(sorted_df: DataFrame) -> DataFrame:
    """Add 24-hour rolling price statistics. The input must retain the row order of the ``has_full_day`` window.

    Uses a vectorized UDF because a sliding window frame would re-aggregate 24 rows for every row, one at a time.
    """

    @F.arrow_udf("mean double, deviation double")
    def rolling_stats_udf(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        return rolling.rolling_statistics(batches, HOURS_PER_DAY)

    # Each result depends on the preceding rows, so mark the UDF nondeterministic to prevent filter pushdown.
    stats = rolling_stats_udf.asNondeterministic()(
        F.col(PRICE).cast("double"), "has_full_day"
    )
    columns = {
        ROLLING_MEAN: snap_to_zero(F.col("_day.mean")),
        "price_rolling_std_24": F.col("_day.deviation"),
    }
    return sorted_df.withColumn("_day", stats).withColumns(columns).drop("_day")
