"""DuckDB SQL for the expected result of each streaming job after all input is processed."""

from loadshift.queries.advice_sql import ADVICE_FROM_EXTRACT
from loadshift.queries.dashboard_sql import QUARTILE_THRESHOLDS
from loadshift.queries.features_sql import LAG_AND_ROLLING_FEATURES
from loadshift.queries.ingestion_sql import (
    ACTUAL_READINGS,
    LATEST_MEASUREMENTS,
    hourly_mix,
    normalized_feed_sql,
    latest_revisions_sql,
)
from loadshift.queries.quality_sql import GAP_RUNS
from loadshift.queries.shared_sql import HOUR_STATUS, IS_VALID, STAGED_ROWS
from loadshift.queries.storage_sql import HOURLY_TABLE_LOAD, HOURLY_UPSERT

_IS_LATE = "fetched_at > reading_time + INTERVAL 48 HOURS"
_ON_TIME_GENERATION_MIX = hourly_mix(
    latest_revisions_sql(f"(SELECT * FROM {ACTUAL_READINGS} WHERE NOT {_IS_LATE})")
)

STREAM_PAYLOAD_INGEST = f"SELECT * EXCLUDE (feed) FROM ({LATEST_MEASUREMENTS})"

STREAM_GENERATION_MIX = f"""
    SELECT zone_code, timestamp_utc, late_rows, coalesce(total_generation, 0) AS total_generation,
        coalesce(renewable_generation, 0) AS renewable_generation, renewable_share
    FROM (
        SELECT zone_code, date_trunc('hour', reading_time) AS timestamp_utc, count(*) FILTER ({_IS_LATE}) AS late_rows
        FROM {ACTUAL_READINGS} GROUP BY ALL
    ) AS hours LEFT JOIN ({_ON_TIME_GENERATION_MIX}) USING (zone_code, timestamp_utc)
"""

STREAM_CARBON_COMPLETE_HOURS = f"""
    SELECT zone_code, date_trunc('hour', moment) AS timestamp_utc, count(*) AS reading_count,
        count(*) = 4 AS is_complete, CASE WHEN count(*) = 4 THEN avg(carbon) END AS carbon_intensity_gco2_kwh
    FROM (
        SELECT DISTINCT zone_code, timestamp_utc AS moment, carbon_intensity_gco2_kwh AS carbon
        FROM {normalized_feed_sql("carbon")}
    ) WHERE moment IS NOT NULL AND carbon IS NOT NULL GROUP BY 1, 2
"""

STREAM_HOURLY_JOIN = HOURLY_TABLE_LOAD

STREAM_HOURLY_UPSERT = f"SELECT * EXCLUDE (row_origin) FROM ({HOURLY_UPSERT})"

STREAM_HOUR_ADVICE = f"""
    SELECT staged_id, zone_code, timestamp_utc, (electricity_price <= cheap_price_threshold)::INT AS is_cheap,
        (carbon_intensity_gco2_kwh <= low_carbon_threshold_gco2_kwh)::INT AS is_low_carbon, {HOUR_STATUS} AS status
    FROM {STAGED_ROWS} AS staged LEFT JOIN ({QUARTILE_THRESHOLDS}) USING (zone_code) WHERE {IS_VALID}
"""

STREAM_GAP_RUNS = GAP_RUNS

STREAM_ROLLING_PRICE_STATS = f"""
    SELECT zone_code, timestamp_utc, price_lag_1, price_lag_24, price_rolling_mean_24, price_rolling_std_24
    FROM ({LAG_AND_ROLLING_FEATURES}) WHERE price_rolling_mean_24 IS NOT NULL
"""

STREAM_BEST_WINDOW = f"""
    SELECT zone_code, priority, window_start, window_label, avg_price, avg_carbon, observed_hours
    FROM ({ADVICE_FROM_EXTRACT}) JOIN ({QUARTILE_THRESHOLDS}) USING (zone_code) WHERE priority <> 'Balanced'
"""
