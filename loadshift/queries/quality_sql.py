"""DuckDB SQL for the data quality and gap detection queries."""

from loadshift.queries.shared_sql import (
    IS_COMPLETE,
    MEASURE_LIST,
    MEASURES,
    STAGED_ROWS,
    local,
)

_CHECKED_COLUMNS = ("timestamp_utc", *MEASURES)
_VIOLATIONS = {
    "unique_hour": "count(timestamp_utc) - count(DISTINCT timestamp_utc)",
    "not_null": f"count(*) FILTER (timestamp_utc IS NULL OR NOT {IS_COMPLETE})",
    "share_range": "count(*) FILTER (renewable_share < 0 OR renewable_share > 1)",
    "carbon_nonnegative": "count(*) FILTER (carbon_intensity_gco2_kwh < 0)",
    "renewable_nonnegative": "count(*) FILTER (renewable_generation < 0)",
    "total_positive": "count(*) FILTER (total_generation <= 0)",
}
_HOURLY_SPINE = """(
    SELECT zone_code, unnest(generate_series(first_hour, last_hour, INTERVAL 1 HOUR)) AS timestamp_utc
    FROM (
        SELECT zone_code, min(timestamp_utc) AS first_hour, max(timestamp_utc) AS last_hour
        FROM hourly_data GROUP BY ALL
    )
)"""

TABLE_HEALTH = f"""
    SELECT zone_code, count(*) AS total_rows, count(DISTINCT timestamp_utc) AS unique_hours,
        count(*) FILTER (NOT {IS_COMPLETE}) AS incomplete_rows,
        min(timestamp_utc) AS first_hour_utc, max(timestamp_utc) AS last_hour_utc,
        min(renewable_share) AS min_renewable_share, max(renewable_share) AS max_renewable_share,
        coalesce(total_rows = unique_hours AND incomplete_rows = 0
            AND min_renewable_share >= 0 AND max_renewable_share <= 1, false) AS is_healthy
    FROM {STAGED_ROWS} GROUP BY zone_code
"""

DUPLICATE_HOURS = """
    SELECT zone_code, timestamp_utc, count(*) AS duplicate_count FROM hourly_staging
    WHERE timestamp_utc IS NOT NULL GROUP BY ALL HAVING count(*) > 1
"""

CONSTRAINT_VIOLATIONS = " UNION ALL ".join(f"""
    SELECT zone_code, '{rule}' AS rule_name, {count_expr} AS violations, violations = 0 AS passed
    FROM {STAGED_ROWS} GROUP BY zone_code
    """ for rule, count_expr in _VIOLATIONS.items())

NULL_COUNTS = " UNION ALL ".join(f"""
    SELECT zone_code, '{column}' AS column_name, count(*) - count({column}) AS missing_values,
        count(*) AS total_rows, {_VIOLATIONS["not_null"]} AS rows_removed
    FROM {STAGED_ROWS} GROUP BY zone_code
    """ for column in _CHECKED_COLUMNS)

COVERAGE_PROFILE = f"""
    SELECT zone_code, count(*) AS row_count,
        {local("min(timestamp_utc)")} AS start_local, {local("max(timestamp_utc)")} AS end_local,
        {_VIOLATIONS["unique_hour"]} AS duplicate_timestamps,
        {" + ".join(f"count(*) - count({column})" for column in _CHECKED_COLUMNS)} AS missing_values,
        min(renewable_share) AS renewable_share_min, max(renewable_share) AS renewable_share_max,
        min(carbon_intensity_gco2_kwh) AS carbon_intensity_min, max(carbon_intensity_gco2_kwh) AS carbon_intensity_max
    FROM {STAGED_ROWS} GROUP BY zone_code
"""

MISSING_HOURS = f"""
    SELECT zone_code, timestamp_utc, count(*) OVER (PARTITION BY zone_code) AS zone_missing_hours
    FROM {_HOURLY_SPINE} AS clock ANTI JOIN hourly_data USING (zone_code, timestamp_utc)
"""

DENSE_HOURLY_CLOCK = f"""
    SELECT zone_code, timestamp_utc, {local()} AS timestamp_local, {MEASURE_LIST},
        hourly_data.zone_code IS NULL AS is_gap
    FROM {_HOURLY_SPINE} AS clock LEFT JOIN hourly_data USING (zone_code, timestamp_utc)
"""

GAP_RUNS = """
    SELECT zone_code, earlier + INTERVAL 1 HOUR AS gap_start, timestamp_utc - INTERVAL 1 HOUR AS gap_end,
        date_diff('hour', earlier, timestamp_utc) - 1 AS missing_hours
    FROM (SELECT *, lag(timestamp_utc) OVER (PARTITION BY zone_code ORDER BY timestamp_utc) AS earlier FROM hourly_data)
    WHERE missing_hours > 0
"""
