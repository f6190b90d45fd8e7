"""DuckDB SQL for the dashboard queries."""

from loadshift.queries.shared_sql import (
    FLAGGED_HOURS,
    HOUR_STATUS,
    LOCAL_HOURS,
    MEASURE_LIST,
    build_flagged_hours_sql,
    local,
)

_FLAG_TOTALS = """sum(is_cheap)::BIGINT AS cheap_hours, sum(is_low_carbon)::BIGINT AS low_carbon_hours,
    sum(is_cheap_and_low_carbon)::BIGINT AS cheap_and_low_carbon_hours"""

QUARTILE_THRESHOLDS = f"""
    SELECT zone_code, count(*) AS observed_hours, cheap_price_threshold, low_carbon_threshold_gco2_kwh
    FROM {FLAGGED_HOURS} GROUP BY ALL
"""

POOLED_QUARTILE_THRESHOLDS = f"""
    SELECT zone_code, cheap_price_threshold, low_carbon_threshold_gco2_kwh, count(*) AS observed_hours, {_FLAG_TOTALS}
    FROM {build_flagged_hours_sql("(SELECT *, 1 AS pool FROM hourly_data)", "pool")} GROUP BY ALL
"""

HOURLY_DASHBOARD = f"""
    SELECT zone_code, timestamp_utc, timestamp_utc::DATE AS date_utc, hour(timestamp_utc)::INT AS hour_utc,
        dayofweek(timestamp_utc)::INT AS weekday_number_utc, dayname(timestamp_utc) AS weekday_name_utc,
        {MEASURE_LIST}, is_cheap, is_low_carbon, is_cheap_and_low_carbon
    FROM {FLAGGED_HOURS}
"""

DAILY_SUMMARY_UTC = f"""
    SELECT zone_code, timestamp_utc::DATE AS date_utc, count(*) AS observed_hours,
        avg(electricity_price) AS avg_price, min(electricity_price) AS min_price, max(electricity_price) AS max_price,
        avg(renewable_share) AS avg_renewable_share, avg(carbon_intensity_gco2_kwh) AS avg_carbon_intensity_gco2_kwh,
        avg(wind_speed) AS avg_wind_speed, avg(solar_radiation) AS avg_solar_radiation,
        sum(is_cheap_and_low_carbon)::BIGINT AS cheap_low_carbon_hours
    FROM {FLAGGED_HOURS} GROUP BY ALL
"""

HOURLY_SUMMARY_UTC = f"""
    SELECT zone_code, hour(timestamp_utc)::INT AS hour_utc, count(*) AS observed_hours,
        avg(electricity_price) AS avg_price, avg(renewable_share) AS avg_renewable_share,
        avg(carbon_intensity_gco2_kwh) AS avg_carbon_intensity_gco2_kwh,
        sum(is_cheap_and_low_carbon)::BIGINT AS cheap_low_carbon_hours,
        sum(is_cheap_and_low_carbon) / count(*) AS cheap_low_carbon_rate
    FROM {FLAGGED_HOURS} GROUP BY ALL
"""

HEADLINE_KPIS = f"""
    SELECT zone_code, count(*) AS observed_hours, avg(electricity_price) AS avg_price,
        avg(carbon_intensity_gco2_kwh) AS avg_carbon, avg(renewable_share) AS avg_renewable_share,
        min({local()})::DATE AS first_date_local, max({local()})::DATE AS last_date_local, {_FLAG_TOTALS},
        sum(is_cheap_and_low_carbon) / count(*) AS cheap_and_low_carbon_share
    FROM {FLAGGED_HOURS} GROUP BY ALL
"""

FIRST_HOURS = f"""
    SELECT zone_code, row_number() OVER (PARTITION BY zone_code ORDER BY timestamp_utc)::INT AS hour_rank,
        timestamp_utc, {MEASURE_LIST}
    FROM hourly_data QUALIFY hour_rank <= 10
"""

TOP_GOOD_HOURS = f"""
    SELECT zone_code, row_number() OVER (
            PARTITION BY zone_code ORDER BY electricity_price, renewable_share DESC, timestamp_utc
        )::INT AS hour_rank,
        timestamp_utc, electricity_price, renewable_share, carbon_intensity_gco2_kwh, wind_speed, solar_radiation,
        is_cheap, is_low_carbon, is_cheap_and_low_carbon
    FROM {FLAGGED_HOURS} WHERE is_cheap_and_low_carbon = 1 QUALIFY hour_rank <= 10
"""

LATEST_DAYS = f"""
    SELECT zone_code, date_utc, row_number() OVER (PARTITION BY zone_code ORDER BY date_utc DESC)::INT AS day_rank,
        * EXCLUDE (zone_code, date_utc)
    FROM ({DAILY_SUMMARY_UTC}) QUALIFY day_rank <= 10
"""

CLASSIFY_HOURS = f"""
    SELECT zone_code, timestamp_utc, date_local, hour_local, {HOUR_STATUS} AS status, CASE
        WHEN is_cheap = 1 AND is_low_carbon = 0 THEN 'lower price'
        WHEN is_cheap = 0 AND is_low_carbon = 1 THEN 'lower carbon intensity' END AS advantage
    FROM {build_flagged_hours_sql(LOCAL_HOURS)}
"""

AVAILABLE_HOURS = f"""
    SELECT zone_code, date_local, row_number() OVER (PARTITION BY zone_code ORDER BY date_local DESC)::INT AS date_rank,
        hours_local, if(14 IN hours_local, 14, hours_local[len(hours_local) // 2 + 1]) AS default_hour
    FROM (
        SELECT zone_code, date_local, list_sort(list(DISTINCT hour_local)) AS hours_local
        FROM {LOCAL_HOURS} GROUP BY ALL
    )
"""
