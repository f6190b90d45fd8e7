"""Data quality rules and reports for hourly rows.

Parquet enforces no constraints, so jobs validate them here before writing.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.errors import ConstraintError
from loadshift.functions.clock import LOCAL_TIME_ZONE, LocalClock
from loadshift.functions.numeric import nan_as_null
from loadshift.schemas import (
    CARBON,
    HOUR_KEY,
    MEASURES,
    RENEWABLE_GENERATION,
    RENEWABLE_SHARE,
    TIME,
    TOTAL_GENERATION,
    ZONE,
)

_IS_MISSING = {TIME: f"{TIME} IS NULL"} | {
    name: f"({name} IS NULL OR isnan({name}))" for name in MEASURES
}

UNIQUE_HOUR = "unique_hour"
NOT_NULL = "not_null"

# Maps each row-level rule to its violation predicate. A missing value violates only NOT_NULL.
ROW_RULES = {
    NOT_NULL: " OR ".join(_IS_MISSING.values()),
    "share_range": f"nanvl({RENEWABLE_SHARE}, NULL) NOT BETWEEN 0 AND 1",
    "carbon_nonnegative": f"{CARBON} < 0",
    "renewable_nonnegative": f"{RENEWABLE_GENERATION} < 0",
    "total_positive": f"{TOTAL_GENERATION} <= 0",
}


def violated_rules() -> Column:
    """Return the comma-separated names of the rules a row violates, or null for a valid row."""
    rule_names_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in ROW_RULES.items()
    )
    return F.expr(f"nullif(concat_ws(',', {rule_names_sql}), '')")


def count_rule_violations(df: DataFrame, *keys: str) -> DataFrame:
    """Return ``row_count``, ``invalid_rows`` and one violation count column per rule for each group.

    Pre-aggregating by zone and hour detects duplicates and distributes skewed groups across tasks.
    """
    count_cols = ("row_count", "invalid_rows", *ROW_RULES)
    hourly_counts_df = df.groupBy(*dict.fromkeys((*keys, *HOUR_KEY))).agg(
        F.count("*").alias("row_count"),
        F.expr(f"count_if({' OR '.join(ROW_RULES.values())})").alias("invalid_rows"),
        *(
            F.expr(f"count_if({condition})").alias(rule)
            for rule, condition in ROW_RULES.items()
        ),
    )
    duplicate_count = F.when(F.isnull(TIME), 0).otherwise(F.col("row_count") - 1)
    return hourly_counts_df.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in count_cols),
        F.sum(duplicate_count).alias(UNIQUE_HOUR),
    )


def constraint_violations(df: DataFrame) -> DataFrame:
    """Return one row per zone and rule with its violation count."""
    counts_df = count_rule_violations(df, ZONE).unpivot(
        ZONE, [UNIQUE_HOUR, *ROW_RULES], "rule_name", "violations"
    )
    return counts_df.withColumn("passed", F.col("violations") == 0)


def require_valid(df: DataFrame) -> int:
    """Return the row count, or raise a :class:`ConstraintError` listing every violated rule."""
    counts = count_rule_violations(df).first()
    violations = {
        rule: counts[rule] for rule in (UNIQUE_HOUR, *ROW_RULES) if counts[rule]
    }
    if violations:
        raise ConstraintError(violations)
    return counts["row_count"] or 0


def duplicate_hours(df: DataFrame) -> DataFrame:
    """Return the duplicated (zone, hour) keys with their row counts."""
    counts_df = (
        df.dropna(subset=TIME)
        .groupBy(*HOUR_KEY)
        .agg(F.count("*").alias("duplicate_count"))
    )
    return counts_df.where(F.col("duplicate_count") > 1)


def table_health(df: DataFrame) -> DataFrame:
    """Summarize row count, uniqueness, completeness, time range and renewable share range per zone."""
    is_incomplete = F.expr(" OR ".join(_IS_MISSING[name] for name in MEASURES))
    metrics_df = df.groupBy(ZONE).agg(
        F.count("*").alias("total_rows"),
        F.count_distinct(TIME).alias("unique_hours"),
        F.count_if(is_incomplete).alias("incomplete_rows"),
        F.min(TIME).alias("first_hour_utc"),
        F.max(TIME).alias("last_hour_utc"),
        F.min(nan_as_null(RENEWABLE_SHARE)).alias("min_renewable_share"),
        F.max(nan_as_null(RENEWABLE_SHARE)).alias("max_renewable_share"),
    )
    is_healthy = (
        (F.col("total_rows") == F.col("unique_hours"))
        & (F.col("incomplete_rows") == 0)
        & (F.col("min_renewable_share") >= 0)
        & (F.col("max_renewable_share") <= 1)
    )
    return metrics_df.withColumn("is_healthy", is_healthy)


def null_counts(df: DataFrame) -> DataFrame:
    """Count missing values per zone and column, along with the rows a completeness filter would drop."""
    counts_df = df.groupBy(ZONE).agg(
        F.count("*").alias("total_rows"),
        F.count_if(F.expr(ROW_RULES[NOT_NULL])).alias("rows_removed"),
        *(
            F.count_if(F.expr(is_missing)).alias(name)
            for name, is_missing in _IS_MISSING.items()
        ),
    )
    total_cols = ("total_rows", "rows_removed")
    unpivoted_df = counts_df.unpivot(
        [ZONE, *total_cols], list(_IS_MISSING), "column_name", "missing_values"
    )
    return unpivoted_df.select(ZONE, "column_name", "missing_values", *total_cols)


def coverage_profile(df: DataFrame, time_zone: str = LOCAL_TIME_ZONE) -> DataFrame:
    """Profile each zone's local time range, duplicates, missing values, and renewable share and carbon ranges."""
    missing_per_row = F.expr(
        " + ".join(f"int({is_missing})" for is_missing in _IS_MISSING.values())
    )
    return df.groupBy(ZONE).agg(
        F.count("*").alias("row_count"),
        LocalClock(time_zone, F.min(TIME)).time.alias("start_local"),
        LocalClock(time_zone, F.max(TIME)).time.alias("end_local"),
        (F.count(TIME) - F.count_distinct(TIME)).alias("duplicate_timestamps"),
        F.sum(missing_per_row).alias("missing_values"),
        F.min(nan_as_null(RENEWABLE_SHARE)).alias("renewable_share_min"),
        F.max(nan_as_null(RENEWABLE_SHARE)).alias("renewable_share_max"),
        F.min(nan_as_null(CARBON)).alias("carbon_intensity_min"),
        F.max(nan_as_null(CARBON)).alias("carbon_intensity_max"),
    )


def batch_verdicts(staged_df: DataFrame) -> DataFrame:
    """Mark each batch as accepted if all its rows are valid and unique; otherwise list the violated rules."""
    failed_rules = F.concat_ws(
        ",", *(F.when(F.col(rule) > 0, rule) for rule in (UNIQUE_HOUR, *ROW_RULES))
    )
    return count_rule_violations(staged_df, "batch_id").select(
        "batch_id",
        "row_count",
        "invalid_rows",
        F.col(UNIQUE_HOUR).alias("surplus_rows"),
        (failed_rules == "").alias("accepted"),
        F.nullif(failed_rules, F.lit("")).alias("reason"),
    )
