"""DuckDB SQL for the expected results of the load, publish and correction jobs."""

from loadshift.queries.ingestion_sql import (
    GENERATION_MIX_HOURLY,
    JOINED_RAW_FEEDS,
    LATEST_READINGS,
    joined_feeds_sql,
)
from loadshift.queries.shared_sql import (
    FLAGGED_HOURS,
    IS_VALID,
    MEASURE_LIST,
    MEASURES,
    STAGED_ROWS,
    build_flagged_hours_sql,
    local,
    build_day_profile_sql,
    ranked_windows,
)

HOURLY_TABLE_LOAD = f"SELECT zone_code, timestamp_utc, {MEASURE_LIST} FROM {JOINED_RAW_FEEDS} WHERE fate = 'loaded'"

DASHBOARD_EXTRACT_EXPORT = f"""
    WITH loaded AS MATERIALIZED ({HOURLY_TABLE_LOAD})
    SELECT zone_code, timestamp_utc, {local()} AS timestamp_local, timestamp_local::DATE AS date_local,
        hour(timestamp_local)::INT AS hour_local, dayname(timestamp_local) AS weekday_name_local, {MEASURE_LIST},
        is_cheap, is_low_carbon, is_cheap_and_low_carbon, is_low_carbon AS is_clean,
        is_cheap_and_low_carbon AS is_cheap_and_clean, (electricity_price < 0)::INT AS is_negative_price
    FROM {build_flagged_hours_sql("loaded", tolerance="1e-9")}
"""

ANALYSIS_VIEWS_PUBLISH = f"""
    SELECT zone_code, count(*) AS total_rows, count(DISTINCT timestamp_utc) AS unique_hours,
        cheap_price_threshold, low_carbon_threshold_gco2_kwh, count(*) AS dashboard_rows,
        sum(is_cheap)::BIGINT AS cheap_hours, sum(is_low_carbon)::BIGINT AS low_carbon_hours,
        sum(is_cheap_and_low_carbon)::BIGINT AS cheap_and_low_carbon_hours,
        count(*) AS daily_view_hours, count(*) AS hourly_view_hours,
        total_rows = unique_hours AND cheap_and_low_carbon_hours > 0 AS checks_passed
    FROM {FLAGGED_HOURS} GROUP BY zone_code, cheap_price_threshold, low_carbon_threshold_gco2_kwh
"""

_JOINED_RESPONSES = joined_feeds_sql(
    LATEST_READINGS["prices"],
    LATEST_READINGS["weather"],
    GENERATION_MIX_HOURLY,
    LATEST_READINGS["carbon"],
)

FEEDS_TO_RECOMMENDATION = f"""
    WITH loaded AS MATERIALIZED (SELECT * FROM {_JOINED_RESPONSES} WHERE fate = 'loaded'),
    marked AS MATERIALIZED (SELECT * FROM {build_flagged_hours_sql("loaded", tolerance="1e-9")})
    SELECT limits.*, window_start, window_label, cheap_low_carbon_rate, avg_price, avg_carbon
    FROM (
        SELECT zone_code, count(*) AS validated_hours, cheap_price_threshold, low_carbon_threshold_gco2_kwh
        FROM marked GROUP BY ALL
    ) AS limits JOIN {ranked_windows(build_day_profile_sql("marked"))} USING (zone_code) WHERE place = 1
"""

HOURLY_UPSERT = f"""
    SELECT zone_code, timestamp_utc,
        {", ".join(f"coalesce(winner.{column}, kept.{column}) AS {column}" for column in MEASURES)}, staged_id,
        CASE WHEN kept.zone_code IS NULL THEN 'inserted' WHEN staged_id IS NULL THEN 'kept' ELSE 'updated' END
            AS row_origin
    FROM hourly_data AS kept FULL JOIN (
        SELECT * FROM {STAGED_ROWS} WHERE {IS_VALID}
        QUALIFY row_number() OVER (PARTITION BY zone_code, timestamp_utc ORDER BY received_at DESC, staged_id DESC) = 1
    ) AS winner USING (zone_code, timestamp_utc)
"""

BATCH_LOAD_GATE = f"""
    SELECT batch_id, count(*) AS row_count, count(*) FILTER (NOT {IS_VALID}) AS invalid_rows,
        count(timestamp_utc) - count(DISTINCT (zone_code, timestamp_utc)) FILTER (timestamp_utc IS NOT NULL)
            AS surplus_rows,
        invalid_rows = 0 AND surplus_rows = 0 AS accepted, if(accepted, row_count, 0) AS written_rows
    FROM {STAGED_ROWS} GROUP BY batch_id
"""

DAILY_SUMMARY_REFRESH = f"""
    WITH merged AS MATERIALIZED ({HOURLY_UPSERT}),
    earlier AS (
        SELECT zone_code, timestamp_utc::DATE AS date_utc, sum(is_cheap_and_low_carbon)::BIGINT AS good_hours_before
        FROM {FLAGGED_HOURS} GROUP BY ALL
    ),
    later AS (
        SELECT zone_code, timestamp_utc::DATE AS date_utc, count(*) AS observed_hours,
            avg(electricity_price) AS avg_price, avg(carbon_intensity_gco2_kwh) AS avg_carbon,
            sum(is_cheap_and_low_carbon)::BIGINT AS good_hours, count(staged_id) AS corrections
        FROM {build_flagged_hours_sql("merged")} GROUP BY ALL
    )
    SELECT * EXCLUDE (corrections), CASE
        WHEN good_hours_before IS NULL THEN 'new' WHEN corrections > 0 THEN 'corrected'
        WHEN good_hours <> good_hours_before THEN 'reflagged' ELSE 'same' END AS change_kind
    FROM later LEFT JOIN earlier USING (zone_code, date_utc)
"""
