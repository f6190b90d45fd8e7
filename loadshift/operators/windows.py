"""Select the best window of consecutive local hours from an hourly profile.

:func:`rank_windows` ranks windows by how often they were both cheap and low-carbon.
:func:`best_windows` selects a window for a user priority: cost, carbon or a balance of the two.
Both operate on at most 24 rows per group, and windows do not wrap around midnight.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshift.functions.clock import HOURS_PER_DAY
from loadshift.functions.labels import window_label
from loadshift.functions.numeric import TOLERANCE, snap_to_zero
from loadshift.operators.relational import rank_with_tolerance
from loadshift.schemas import ZONE_KEY, ZONE

WINDOW_HOURS = 4
TOP_WINDOWS = 6

BALANCED = "Balanced"
LOWEST_COST = "Lowest cost"
LOWEST_CARBON = "Lowest carbon"
PRIORITIES = (BALANCED, LOWEST_COST, LOWEST_CARBON)

_WINDOW_SPAN_COLUMNS = ("window_start", "window_end", "window_label")
_POOLED_METRICS = ("cheap_low_carbon_rate", "avg_price", "avg_carbon")


def window_means(
    profile: DataFrame,
    keys: Sequence[str] = ZONE_KEY,
    size: Column | int = WINDOW_HOURS,
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``hours_seen`` and unweighted means of the hourly averages for each window with an observed hour."""
    if isinstance(size, int):
        _validate_window_size(size)
    hour = F.col("hour_local")
    start = F.col("window_start")
    starts = F.sequence(
        F.greatest(hour - (size - 1), F.lit(0)),
        F.least(hour, F.lit(HOURS_PER_DAY - size)),
    )
    return (
        profile.withColumn("window_start", F.explode(starts))
        .groupBy(*keys, "window_start")
        .agg(
            F.count("*").alias("hours_seen"),
            F.avg("avg_price").alias("avg_price"),
            F.avg("avg_carbon").alias("avg_carbon"),
            *extra_aggs,
        )
        .withColumns(
            {
                "window_end": start + size,
                "window_label": window_label(start, start + size),
            }
        )
    )


def rank_windows(
    profile: DataFrame,
    keys: Sequence[str] = ZONE_KEY,
    top: int = TOP_WINDOWS,
    size: int = WINDOW_HOURS,
) -> DataFrame:
    """Return the top windows per group, ranked by cheap low-carbon rate, then price, then carbon."""
    ranked = _rank_all_windows(profile, keys, size).where(F.col("window_rank") <= top)
    return ranked.select(*keys, "window_rank", *_WINDOW_SPAN_COLUMNS, *_POOLED_METRICS)


def recommended_window(
    profile: DataFrame, keys: Sequence[str] = ZONE_KEY, size: int = WINDOW_HOURS
) -> DataFrame:
    """Return each group's top-ranked window from :func:`rank_windows`."""
    return rank_windows(profile, keys, 1, size).drop("window_rank")


def mark_recommended_hours(profile: DataFrame, window: DataFrame | range) -> DataFrame:
    """Add the window bounds and label to a profile, and flag the hours in the window with ``is_recommended``.

    ``window`` is either a range of hours for all zones or a DataFrame with any number of windows per zone.
    """
    if isinstance(window, range):
        start = F.lit(window.start)
        end = F.lit(window.stop)
        with_bounds = profile.withColumns(
            dict(zip(_WINDOW_SPAN_COLUMNS, (start, end, window_label(start, end))))
        )
    else:
        with_bounds = profile.join(window, ZONE)
    in_window = F.col("hour_local").between(
        F.col("window_start"), F.col("window_end") - 1
    )
    return with_bounds.withColumn("is_recommended", in_window)


def recommended_hours_chart(profile: DataFrame, size: int = WINDOW_HOURS) -> DataFrame:
    """Return mean price by local hour as two chart series: the recommended window and all other hours."""
    window = recommended_window(profile, size=size).select(ZONE, *_WINDOW_SPAN_COLUMNS)
    is_recommended = F.col("is_recommended")
    label = F.when(is_recommended, F.concat(F.lit("Recommended: "), "window_label"))
    return mark_recommended_hours(profile, window).select(
        ZONE,
        "hour_local",
        is_recommended.alias("is_recommended"),
        label.otherwise("Other hours").alias("period_label"),
        F.when(~is_recommended, F.col("avg_price")).alias("other_price"),
        F.when(is_recommended, F.col("avg_price")).alias("recommended_price"),
    )


def score_windows(
    profile: DataFrame,
    keys: Sequence[str] = ZONE_KEY,
    size: Column | int = WINDOW_HOURS,
    price_weight: float = 0.5,
) -> DataFrame:
    """Score fully observed windows on price and carbon, min-max normalized within each group.

    ``balanced_score`` is their weighted average (lower is better). It is null if either is constant in the group.
    """
    group_spec = Window.partitionBy(*keys)

    def min_max_scale(name: str) -> Column:
        min_value = F.min(name).over(group_spec)
        value_range = F.max(name).over(group_spec) - min_value
        return F.when(
            value_range >= TOLERANCE,
            snap_to_zero((F.col(name) - min_value) / value_range),
        )

    score = price_weight * F.col("price_norm") + (1 - price_weight) * F.col(
        "carbon_norm"
    )
    return (
        window_means(
            profile, keys, size, F.avg("cheap_low_carbon_rate").alias("good_rate")
        )
        .where(F.col("hours_seen") == size)
        .withColumns(
            {
                "price_norm": min_max_scale("avg_price"),
                "carbon_norm": min_max_scale("avg_carbon"),
            }
        )
        .withColumn("balanced_score", score)
    )


def select_best_by_priority(
    windows: DataFrame,
    keys: Sequence[str] = ZONE_KEY,
    priorities: Sequence[str] = PRIORITIES,
) -> DataFrame:
    """Select the top-ranked window per group and priority. Only ``Balanced`` requires scored windows."""
    price = F.col("avg_price")
    carbon = F.col("avg_carbon")
    criteria = {
        BALANCED: (F.coalesce("balanced_score", F.lit(0.0)), -F.col("good_rate")),
        LOWEST_COST: (price, carbon),
        LOWEST_CARBON: (carbon, price),
    }
    priority_structs = (
        F.struct(
            F.lit(name).alias("priority"), F.array(*criteria[name]).alias("criteria")
        )
        for name in priorities
    )
    candidates = windows.select("*", F.inline(F.array(*priority_structs)))
    order_by = [F.col("criteria")[0], F.col("criteria")[1]]
    ranked = rank_with_tolerance(
        candidates, (*keys, "priority"), order_by, "window_start", "place"
    )
    return ranked.where(F.col("place") == 1).drop("place", "criteria")


def best_windows(
    profile: DataFrame,
    keys: Sequence[str] = ZONE_KEY,
    priorities: Sequence[str] = PRIORITIES,
    size: Column | int = WINDOW_HOURS,
) -> DataFrame:
    """Return the best fully observed window per group and priority."""
    best = select_best_by_priority(score_windows(profile, keys, size), keys, priorities)
    return best.select(
        *keys, "priority", *_WINDOW_SPAN_COLUMNS, "avg_price", "avg_carbon", "good_rate"
    )


def best_windows_by_length(
    profile: DataFrame,
    keys: Sequence[str],
    priorities: Sequence[str],
    lengths: Sequence[int],
) -> DataFrame:
    """Return :func:`best_windows` for each length (``window_hours``), with the group's total ``observed_hours``."""
    for length in lengths:
        _validate_window_size(length)
    total = F.sum("observed_hours").over(Window.partitionBy(*keys))
    exploded = profile.withColumn("observed_hours", total).withColumn(
        "window_hours", F.explode(F.lit(list(lengths)))
    )
    return best_windows(
        exploded,
        (*keys, "window_hours", "observed_hours"),
        priorities,
        F.col("window_hours"),
    ).select(
        *keys,
        "priority",
        "window_hours",
        *_WINDOW_SPAN_COLUMNS,
        "avg_price",
        "avg_carbon",
        "good_rate",
        "observed_hours",
    )


def priority_chart(
    profile: DataFrame, priorities: Sequence[str] = PRIORITIES, size: int = WINDOW_HOURS
) -> DataFrame:
    """Return mean price and carbon by zone, priority and local hour, with each priority's best window flagged."""
    best = best_windows(profile, ZONE_KEY, priorities, size).select(
        ZONE, "priority", *_WINDOW_SPAN_COLUMNS
    )
    chart_cols = ("hour_local", "avg_price", "avg_carbon")
    return mark_recommended_hours(profile, best).select(
        ZONE, "priority", *chart_cols, "is_recommended", "window_label"
    )


def _validate_window_size(size: int) -> None:
    if not 1 <= size <= HOURS_PER_DAY:
        raise ValueError(f"A window lasts 1 to {HOURS_PER_DAY} hours, not {size}")


def _rank_all_windows(profile: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    rate = F.sum("cheap_low_carbon_hours") / F.sum("observed_hours")
    windows = window_means(profile, keys, size, rate.alias("cheap_low_carbon_rate"))
    order_by = [
        -F.col("cheap_low_carbon_rate"),
        F.col("avg_price"),
        F.col("avg_carbon"),
    ]
    return rank_with_tolerance(windows, keys, order_by, "window_start", "window_rank")
