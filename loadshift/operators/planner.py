"""Compare the planned hour for running a device with the best time window in the same zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.functions.clock import (
    HOURS_PER_DAY,
    LOCAL_TIME_ZONE,
    LocalClock,
    epoch_hour_to_timestamp,
    candidate_utc_hours,
)
from loadshift.functions.labels import (
    ALL,
    CARBON_LABEL_TEMPLATES,
    COST_LABEL_TEMPLATES,
    market_code,
    saving_label,
)
from loadshift.functions.numeric import snap_to_zero
from loadshift.operators.relational import join_lookup, with_column_evaluated_once
from loadshift.operators.savings import GRAMS_PER_KG
from loadshift.operators.windows import BALANCED, PRIORITIES
from loadshift.schemas import CARBON, HOUR_KEY, PRICE, RENEWABLE_SHARE, TIME, ZONE
from loadshift.sources.tables import create_small_df

# Default kWh per run for plans that omit it, and the valid range for plans that specify it.
DEVICE_KWH = {
    "Washing machine": 1.0,
    "Dishwasher": 1.2,
    "Tumble dryer": 2.5,
    "EV charging": 20.0,
}
DEFAULT_DEVICE_KWH = 2.0
VALID_KWH_RANGE = (0.1, 100.0)

# Verdict labels, indexed by how many of the two metrics (cost and carbon) show a saving.
VERDICTS = ("neither", "one", "both")

_OBSERVATION_COLUMNS = (PRICE, CARBON, RENEWABLE_SHARE)


def with_observation(
    plans_df: DataFrame, hourly_df: DataFrame, time_zone: str = LOCAL_TIME_ZONE
) -> DataFrame:
    """Return one row per distinct plan, with the observation for its planned hour, or nulls if there is none.

    The planned hour is converted to candidate UTC hours, so the history is joined on its own key with neither
    side aggregated, and adaptive query execution can split skewed hours. A single aggregation then
    deduplicates the plans and picks the earlier of the two ambiguous hours when DST ends.
    """
    hour = F.col("hour_local")
    candidate_ts = epoch_hour_to_timestamp(F.col("nearby"))
    utc_hours = candidate_utc_hours(
        F.col("date_local"), F.when(hour.between(0, HOURS_PER_DAY - 1), hour), time_zone
    )
    exploded_df = plans_df.select(
        "*", F.posexplode_outer(utc_hours).alias("attempt", "nearby")
    )
    timestamped_df = with_column_evaluated_once(
        exploded_df,
        TIME,
        F.when(LocalClock(time_zone, candidate_ts).hour == hour, candidate_ts),
    )
    # Always keep the first candidate so that a plan for a nonexistent local hour is not dropped.
    candidates_df = timestamped_df.where(
        F.isnotnull(TIME) | (F.coalesce("attempt", F.lit(0)) == 0)
    )
    joined_df = candidates_df.join(
        hourly_df.select(*HOUR_KEY, *_OBSERVATION_COLUMNS), list(HOUR_KEY), "left"
    )
    observed_at = F.when(F.col(PRICE).isNotNull(), F.col(TIME))
    return joined_df.groupBy(*plans_df.columns).agg(
        F.min(observed_at).alias(TIME),
        *(F.min_by(name, observed_at).alias(name) for name in _OBSERVATION_COLUMNS),
    )


def compute_plan_savings(
    plans_df: DataFrame,
    hourly_df: DataFrame,
    windows_df: DataFrame,
    time_zone: str = LOCAL_TIME_ZONE,
) -> DataFrame:
    """Compute each plan's savings in the best window for its priority, or the ``reason`` it cannot be priced.

    ``windows_df`` must have one row per zone and priority, as returned by ``best_windows``.
    """
    normalized_df = plans_df.select(
        "plan_id",
        "household_id",
        ZONE,
        "date_local",
        "hour_local",
        F.when(F.col("priority").isin(*PRIORITIES), F.col("priority"))
        .otherwise(BALANCED)
        .alias("priority"),
        F.coalesce("energy_kwh", _preset_kwh()).alias("energy_kwh"),
    )
    best_windows_df = windows_df.select(
        ZONE, "priority", "window_start", "avg_price", "avg_carbon"
    )
    joined_df = join_lookup(
        with_observation(normalized_df, hourly_df, time_zone),
        best_windows_df,
        (ZONE, "priority"),
        "plan_id",
        "left",
    )
    kwh = F.col("energy_kwh")
    reason = (
        F.when(~kwh.between(*VALID_KWH_RANGE), "energy_out_of_range")
        .when(F.isnull(TIME), "no_observation")
        .when(F.isnull("window_start"), "no_window")
    )
    valid_kwh = F.when(F.isnull("reason"), kwh)
    window_cost = valid_kwh * F.col("avg_price")
    window_kg = valid_kwh * F.col("avg_carbon") / GRAMS_PER_KG
    savings_df = joined_df.withColumn("reason", reason).select(
        "plan_id",
        "household_id",
        ZONE,
        "priority",
        "energy_kwh",
        "window_start",
        window_cost.alias("window_cost"),
        window_kg.alias("window_kg"),
        snap_to_zero(kwh * F.col(PRICE) - window_cost).alias("cost_saving"),
        snap_to_zero(kwh * F.col(CARBON) / GRAMS_PER_KG - window_kg).alias(
            "carbon_saving_kg"
        ),
        "reason",
    )
    positive_savings_count = (F.col("cost_saving") > 0).cast("int") + (
        F.col("carbon_saving_kg") > 0
    ).cast("int")
    return savings_df.withColumn(
        "verdict", F.get(F.lit(list(VERDICTS)), positive_savings_count)
    )


def with_saving_labels(savings_df: DataFrame) -> DataFrame:
    """Add ``cost_label`` and ``carbon_label``, which format the savings as human-readable text."""
    return savings_df.withColumns(
        {
            "cost_label": saving_label(F.col("cost_saving"), COST_LABEL_TEMPLATES),
            "carbon_label": saving_label(
                F.col("carbon_saving_kg"), CARBON_LABEL_TEMPLATES
            ),
        }
    )


def aggregate_savings(savings_df: DataFrame) -> DataFrame:
    """Roll up the savings of priced plans by market and priority, with market subtotals and a grand total."""
    rollup_df = (
        savings_df.where(F.isnull("reason"))
        .withColumn("market_code", market_code())
        .rollup("market_code", "priority")
        .agg(
            F.count("*").alias("plan_count"),
            F.count_distinct("household_id").alias("household_count"),
            F.count_if(F.col("verdict") == "both").alias("both_count"),
            *(
                F.sum(name).alias(name)
                for name in ("energy_kwh", "cost_saving", "carbon_saving_kg")
            ),
        )
    )
    # A rollup over empty input has no grand total row, so union in an empty placeholder.
    group_cols = rollup_df.columns[:2]
    metric_cols = rollup_df.columns[2:]
    empty_total_df = create_small_df(
        savings_df.sparkSession,
        [(ALL, ALL, 0, 0, 0, None, None, None)],
        rollup_df.schema.toDDL(),
    )
    return (
        rollup_df.fillna(ALL, group_cols)
        .union(empty_total_df)
        .groupBy(*group_cols)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
    )


def _preset_kwh() -> Column:
    presets = (
        F.when(F.col("device") == device, kwh) for device, kwh in DEVICE_KWH.items()
    )
    return F.coalesce(*presets, F.lit(DEFAULT_DEVICE_KWH))
