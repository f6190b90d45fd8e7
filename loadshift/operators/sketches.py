"""Single-pass approximate aggregates using mergeable sketches, for quickly profiling very large tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.functions.labels import ALL, market_code
from loadshift.operators.flags import (
    FIRST_QUARTILE,
    THRESHOLD_COLUMNS,
    threshold_quantiles,
)
from loadshift.operators.generation import filter_actual_readings
from loadshift.operators.relational import aggregate_in_two_stages
from loadshift.operators.statistics import QUARTILES
from loadshift.schemas import ZONE

# KLL sketches of this size have a rank error within 0.15% at 99% confidence.
_SKETCH_SIZE = 2048

# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
_REGISTER_BITS = 14


def approximate_thresholds(hourly: DataFrame, q: float = FIRST_QUARTILE) -> DataFrame:
    """Estimate the cheap and low-carbon thresholds per zone, per market and overall.

    Sketches are built only per zone, then merged for the market and overall rollups.
    """
    quantiles = threshold_quantiles(q)
    sketch_specs = {
        name: (_build_sketch(column), _merge_sketches)
        for name, (column, _) in quantiles.items()
    }
    zone_sketches_df = aggregate_in_two_stages(
        hourly, [ZONE], {"observed_hours": (F.count("*"), F.sum), **sketch_specs}
    )
    estimates = (
        _estimate_quantile(_merge_sketches(name), q).alias(name) for name in quantiles
    )
    rollup_df = (
        zone_sketches_df.withColumn("market_code", market_code())
        .rollup("market_code", ZONE)
        .agg(F.sum("observed_hours").alias("observed_hours"), *estimates)
    )
    scope_kind = (
        F.when(F.isnotnull(ZONE), "zone")
        .when(F.isnotnull("market_code"), "market")
        .otherwise(ALL)
    )
    scope_code = F.coalesce(ZONE, "market_code", F.lit(ALL))
    return rollup_df.select(
        scope_kind.alias("scope_kind"),
        scope_code.alias("scope_code"),
        "observed_hours",
        *THRESHOLD_COLUMNS,
    )


def generation_quartiles(readings_df: DataFrame) -> DataFrame:
    """Compute the exact range and approximate quartiles of reported generation per market and production type."""
    actuals_df = (
        filter_actual_readings(readings_df)
        .dropna(subset="value_mw")
        .withColumn("market_code", market_code())
    )
    keys = ("market_code", "production_type")
    agg_specs = {
        "value_count": (F.count("*"), F.sum),
        "min_mw": (F.min("value_mw"), F.min),
        "max_mw": (F.max("value_mw"), F.max),
        "sketch": (_build_sketch("value_mw"), _merge_sketches),
    }
    quartiles = (
        _estimate_quantile(F.col("sketch"), q).alias(f"{label}_mw")
        for label, q in QUARTILES.items()
    )
    return aggregate_in_two_stages(actuals_df, keys, agg_specs).select(
        *keys, "value_count", "min_mw", *quartiles, "max_mw"
    )


def daily_coverage(readings_df: DataFrame) -> DataFrame:
    """Compute approximate distinct counts of zones, zone hours and readings per UTC date."""
    key_hashes = {
        "zone_count": F.xxhash64(ZONE),
        "zone_hours": F.xxhash64(ZONE, F.hour("reading_time")),
        "distinct_readings": F.xxhash64(
            ZONE, "reading_time", "production_type", "measure_name"
        ),
    }
    sketch_specs = {
        name: (F.hll_sketch_agg(key_hash, _REGISTER_BITS), F.hll_union_agg)
        for name, key_hash in key_hashes.items()
    }
    with_date_df = readings_df.withColumn(
        "date_utc", F.col("reading_time").cast("date")
    )
    daily_df = aggregate_in_two_stages(
        with_date_df, ["date_utc"], {"row_count": (F.count("*"), F.sum), **sketch_specs}
    )
    return daily_df.withColumns(
        {name: F.hll_sketch_estimate(name) for name in key_hashes}
    )


def _build_sketch(column: str) -> Column:
    return F.kll_sketch_agg_double(column, _SKETCH_SIZE)


def _merge_sketches(sketches: str) -> Column:
    return F.kll_merge_agg_double(sketches, _SKETCH_SIZE)


def _estimate_quantile(sketch: Column, q: float) -> Column:
    return F.kll_sketch_get_quantile_double(sketch, F.lit(q))
