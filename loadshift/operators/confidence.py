"""Estimate recommendation confidence from how often each window ranks first when observed dates are resampled."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadshift.functions.clock import HOURS_PER_DAY, LOCAL_TIME_ZONE, LocalClock
from loadshift.functions.numeric import TOLERANCE
from loadshift.operators.flags import GOOD_HOUR_FLAG
from loadshift.operators.windows import WINDOW_HOURS
from loadshift.schemas import CARBON, PRICE, ZONE

RESAMPLES = 1000

_RESAMPLE_BATCH_SIZE = 250
_SCHEMA = f"{ZONE} string, window_start int, date_count bigint, is_recommended boolean, win_share double"


def bootstrap_window_confidence(
    flagged_hours: DataFrame,
    resample_count: int = RESAMPLES,
    seed: int = 42,
    size: int = WINDOW_HOURS,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Return, per zone and window, the share of bootstrap resamples of local dates in which the window ranks first.

    Windows are ranked as in ``rank_windows``, using precomputed flags. Each resample is a vector of date weights,
    so resampling reduces to a matrix product with the zone's 24 hourly sums per date, and no rows are copied.
    Task memory per zone is bounded by the number of dates.
    """
    starts = np.arange(HOURS_PER_DAY - size + 1, dtype=np.int32)
    offsets = np.arange(HOURS_PER_DAY)[:, None] - starts
    in_window = ((offsets >= 0) & (offsets < size)).astype(float)
    agg_exprs = {
        "rows": F.count("*"),
        "good": F.sum(GOOD_HOUR_FLAG),
        "price": F.sum(PRICE),
        "carbon": F.sum(CARBON),
    }
    metric_names = list(agg_exprs)

    def find_best_windows(weights: np.ndarray, sums_by_date: np.ndarray) -> np.ndarray:
        row_counts, good_counts, *measure_sums = weights @ sums_by_date
        hours_seen = (row_counts > 0) @ in_window
        good_rate = good_counts @ in_window / np.maximum(row_counts @ in_window, 1)
        means = (
            total / np.maximum(row_counts, 1) @ in_window / np.maximum(hours_seen, 1)
            for total in measure_sums
        )
        is_candidate = hours_seen > 0
        for criterion in (-good_rate, *means):
            best = np.where(is_candidate, criterion, np.inf).min(axis=1, keepdims=True)
            is_candidate &= criterion <= best + TOLERANCE
        return is_candidate.argmax(axis=1)

    def bootstrap_zone(zone_sums: pa.Table) -> pa.Table:
        dates, date_index = np.unique(zone_sums["day"].to_numpy(), return_inverse=True)
        sums_by_date = np.zeros((len(metric_names), len(dates), HOURS_PER_DAY))
        sums_by_date[:, date_index, zone_sums["hour"].to_numpy()] = [
            zone_sums[name].to_numpy() for name in metric_names
        ]
        rng = np.random.default_rng(seed)
        win_counts = np.zeros(len(starts))
        for batch_start in range(0, resample_count, _RESAMPLE_BATCH_SIZE):
            batch_size = min(_RESAMPLE_BATCH_SIZE, resample_count - batch_start)
            weights = rng.multinomial(
                len(dates), np.full(len(dates), 1 / len(dates)), batch_size
            ).astype(float)
            win_counts += np.bincount(
                find_best_windows(weights, sums_by_date), minlength=len(starts)
            )
        return pa.table(
            {
                ZONE: pa.repeat(zone_sums[ZONE][0], len(starts)),
                "window_start": starts,
                "date_count": np.full(len(starts), len(dates)),
                "is_recommended": starts
                == find_best_windows(np.ones((1, len(dates))), sums_by_date),
                "win_share": win_counts / resample_count,
            }
        )

    clock = LocalClock(time_zone)
    grouped = flagged_hours.groupBy(
        ZONE, clock.day_number.alias("day"), clock.hour.alias("hour")
    )
    return (
        grouped.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
        .groupBy(ZONE)
        .applyInArrow(bootstrap_zone, _SCHEMA)
    )
