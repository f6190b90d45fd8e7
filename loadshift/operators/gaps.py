"""Detect gaps and consecutive runs in hourly time series.

These operators use presence bitmaps with one 64-bit word per 64 hours. The bitmaps are built before
the shuffle, so sorting a zone's history involves only 137 small rows per calendar year.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshift.functions.clock import (
    LOCAL_TIME_ZONE,
    LocalClock,
    epoch_hour_to_timestamp,
    epoch_hour,
)
from loadshift.operators.relational import join_lookup, union_by_name
from loadshift.schemas import HOUR_KEY, MEASURES, ZONE_KEY, TIME, ZONE

HOURS_PER_WORD = 64
BITMAP_SCHEMA = {ZONE: "string", "word_start": "bigint", "bits": "bigint"}

_MAX_SEQUENCE_LENGTH = 8192


def build_hour_bitmaps(
    df: DataFrame, keys: Sequence[str] = ZONE_KEY, time: str = TIME
) -> DataFrame:
    """Build rows of ``word_start`` and ``bits``, where bit ``i`` is set if hour ``word_start + i`` is present."""
    hour = epoch_hour(F.col(time))
    offset = F.pmod(hour, F.lit(HOURS_PER_WORD))
    bitmask = F.call_function("shiftleft", F.lit(1).cast("long"), offset.cast("int"))
    return merge_bitmaps(
        df.select(*keys, (hour - offset).alias("word_start"), bitmask.alias("bits")),
        keys,
    )


def merge_bitmaps(bitmaps_df: DataFrame, keys: Sequence[str] = ZONE_KEY) -> DataFrame:
    """Merge possibly overlapping bitmaps with a bitwise OR."""
    return bitmaps_df.groupBy(*keys, "word_start").agg(F.bit_or("bits").alias("bits"))


def with_consecutive_run_ends(bitmaps_df: DataFrame, run_length: int) -> DataFrame:
    """Add ``ends``: a bitmap of the hours that end a run of ``run_length`` consecutive observed hours."""
    if not 1 <= run_length <= HOURS_PER_WORD:
        raise ValueError(
            f"A stretch lasts 1 to {HOURS_PER_WORD} hours, not {run_length}"
        )
    window = Window.partitionBy(ZONE).orderBy("word_start")
    is_adjacent = (
        F.lag("word_start").over(window) == F.col("word_start") - HOURS_PER_WORD
    )
    previous_bits = F.when(is_adjacent, F.lag("bits").over(window)).otherwise(0)
    shift_exprs = (
        f"((bits << {shift}) | (earlier >>> {HOURS_PER_WORD - shift}))"
        for shift in range(1, run_length)
    )
    return bitmaps_df.withColumn("earlier", previous_bits).withColumn(
        "ends", F.expr(" & ".join(["bits", *shift_exprs]))
    )


def get_latest_consecutive_hours(hourly_df: DataFrame, run_length: int) -> DataFrame:
    """Return the rows of each zone's latest ``run_length`` consecutive hours, if such a run exists.

    ``stale_hours`` is the lag between the end of the run and the zone's latest hour.
    """

    def max_hour(bits_col: str) -> Column:
        return F.expr(
            f"max({_nth_hour_sql(bits_col, f'bit_count({bits_col})')}) FILTER (WHERE {bits_col} <> 0)"
        )

    latest_runs_df = (
        with_consecutive_run_ends(build_hour_bitmaps(hourly_df), run_length)
        .groupBy(ZONE)
        .agg(
            epoch_hour_to_timestamp(max_hour("ends") - (run_length - 1)).alias(
                "_first"
            ),
            epoch_hour_to_timestamp(max_hour("ends")).alias("_last"),
            (max_hour("bits") - max_hour("ends")).alias("stale_hours"),
        )
    )
    joined_df = join_lookup(hourly_df, latest_runs_df, ZONE_KEY, spread_by=TIME)
    return joined_df.where(F.col(TIME).between(F.col("_first"), F.col("_last"))).drop(
        "_first", "_last"
    )


def find_gap_runs(bitmaps_df: DataFrame, keys: Sequence[str] = ZONE_KEY) -> DataFrame:
    """Return one row per maximal run of missing hours between two observed hours of a zone."""
    return _find_gap_ranges(bitmaps_df, keys).select(
        *keys,
        epoch_hour_to_timestamp(F.col("first")).alias("gap_start"),
        epoch_hour_to_timestamp(F.col("last")).alias("gap_end"),
        (F.col("last") - F.col("first") + 1).alias("missing_hours"),
    )


def get_boundary_gaps(bitmaps_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each group's open-ended gaps: before its first hour (null start) and after its last (null end)."""
    first_hour = F.min(F.expr(_nth_hour_sql("bits", "1")))
    last_hour = F.max(F.expr(_nth_hour_sql("bits", "bit_count(bits)")))
    bounds_df = bitmaps_df.groupBy(*keys).agg(
        epoch_hour_to_timestamp(last_hour + 1).alias("gap_start"),
        epoch_hour_to_timestamp(first_hour - 1).alias("gap_end"),
    )
    boundary_gaps_sql = "inline(array(struct(NULL AS gap_start, gap_end), struct(gap_start, NULL AS gap_end)))"
    return bounds_df.selectExpr(*keys, boundary_gaps_sql)


def merge_period_gaps(gaps_df: DataFrame, period_col: str) -> DataFrame:
    """Merge the per-period output of :func:`find_gap_runs` and :func:`get_boundary_gaps` into gaps per zone."""
    start, end = F.col("gap_start"), F.col("gap_end")
    window = Window.partitionBy(ZONE).orderBy(period_col, start.asc_nulls_first())
    cross_period_df = gaps_df.where(start.isNull() | end.isNull()).withColumn(
        "gap_end", F.lead(end).over(window)
    )
    bounded_df = gaps_df.union(cross_period_df).where(start <= end)
    return bounded_df.select(
        ZONE,
        start,
        end,
        (epoch_hour(end) - epoch_hour(start) + 1).alias("missing_hours"),
    )


def missing_hours(hourly_df: DataFrame) -> DataFrame:
    """Return one row per missing hour between a zone's first and last hour, with the zone's total missing count."""
    chunks_df = _find_gap_ranges(build_hour_bitmaps(hourly_df)).withColumn(
        "first",
        F.explode(
            F.sequence("first", "last", F.lit(_MAX_SEQUENCE_LENGTH).cast("long"))
        ),
    )
    chunk_end = F.least("last", F.col("first") + (_MAX_SEQUENCE_LENGTH - 1))
    missing_df = chunks_df.withColumn(
        "number", F.explode(F.sequence("first", chunk_end))
    )
    return missing_df.select(
        ZONE, epoch_hour_to_timestamp(F.col("number")).alias(TIME), "zone_missing_hours"
    )


def fill_missing_hours(
    hourly_df: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return every hour from a zone's first to its last. Gap rows have null measures."""
    observed_df = hourly_df.select(*HOUR_KEY, *MEASURES, F.lit(False).alias("is_gap"))
    missing_df = missing_hours(hourly_df).select(*HOUR_KEY, F.lit(True).alias("is_gap"))
    local_timestamp = LocalClock(time_zone).time.alias("timestamp_local")
    return union_by_name([observed_df, missing_df]).select(
        *HOUR_KEY, local_timestamp, *MEASURES, "is_gap"
    )


def with_holdout_flag(
    df: DataFrame, train_fraction: float, time: str = TIME
) -> DataFrame:
    """Add ``is_held_out``, which is false for the earliest ``floor(train_fraction * n)`` of a zone's n hours."""
    window = Window.partitionBy(ZONE).orderBy("word_start")
    hours_in_word = F.bit_count("bits")
    fraction = F.lit(train_fraction).cast("decimal(10, 9)")
    train_count = F.floor(
        F.sum(hours_in_word).over(Window.partitionBy(ZONE)) * fraction
    )
    cutoff_index = train_count - (F.sum(hours_in_word).over(window) - hours_in_word)
    first_holdout_hour = F.expr(_nth_hour_sql("bits", "int(place) + 1"))
    cutoffs_df = (
        build_hour_bitmaps(df, time=time)
        .withColumn("place", cutoff_index)
        .where(F.col("place").between(0, hours_in_word - 1))
        .select(ZONE, epoch_hour_to_timestamp(first_holdout_hour).alias("_cut"))
    )
    joined_df = join_lookup(df, cutoffs_df, ZONE_KEY, spread_by=time)
    return joined_df.withColumn("is_held_out", F.col(time) >= F.col("_cut")).drop(
        "_cut"
    )


def _nth_hour_sql(bits_sql: str, n: str) -> str:
    """Return SQL for the epoch hour of the ``n``-th lowest set bit (1-based)."""
    return f"word_start + length(substring_index(reverse(bin({bits_sql})), '1', {n}))"


def _bitmap_to_hours(bits_sql: str) -> Column:
    """Return the epoch hours of the set bits in ascending order. At least one bit must be set."""
    return F.expr(
        f"transform(sequence(1, bit_count({bits_sql})), n -> {_nth_hour_sql(bits_sql, 'n')})"
    )


def _find_gap_ranges(
    bitmaps_df: DataFrame, keys: Sequence[str] = ZONE_KEY
) -> DataFrame:
    """Return the ``first`` and ``last`` epoch hour of each gap, with the zone's total missing hours."""
    window = Window.partitionBy(*keys)
    boundary_exprs = {"starts": "bits & ~(bits << 1)", "ends": "bits & ~(bits >>> 1)"}
    runs_df = bitmaps_df.withColumns(
        {name: _bitmap_to_hours(bits_sql) for name, bits_sql in boundary_exprs.items()}
    )
    first_hour = F.array_min("starts")
    last_hour = F.array_max("ends")
    expected_hours = F.max(last_hour).over(window) - F.min(first_hour).over(window) + 1
    previous_word_last_hour = F.lag(last_hour).over(window.orderBy("word_start"))
    boundaries_df = runs_df.select(
        *keys,
        "starts",
        F.concat(F.array(previous_word_last_hour), "ends").alias("previous_ends"),
        (expected_hours - F.sum(F.bit_count("bits")).over(window)).alias(
            "zone_missing_hours"
        ),
    )
    return (
        boundaries_df.select(
            *keys,
            "zone_missing_hours",
            F.inline(F.arrays_zip("previous_ends", "starts")),
        )
        .withColumns({"first": F.col("previous_ends") + 1, "last": F.col("starts") - 1})
        .where(F.col("first") <= F.col("last"))
    )
