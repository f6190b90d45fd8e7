"""DuckDB SQL for the queries that recommend when to use electricity."""

from loadshift.queries.shared_sql import (
    FLAGGED_HOURS,
    LOCAL_HOURS,
    MARKET,
    DAY_PROFILE,
    best_windows,
    build_flagged_hours_sql,
    local,
    build_day_profile_sql,
    ranked_windows,
    build_scored_windows_sql,
)

_WEEKDAY_KEYS = "zone_code, weekday_name"
_MARKET_TIME_KEYS = "zone_code, market_code, time_zone"
_RUN_KEYS = "zone_code, run_date"

HOURLY_PROFILE = f"SELECT * FROM {DAY_PROFILE}"

RANK_WINDOWS = f"""
    SELECT zone_code, place AS window_rank, window_start, window_end, window_label,
        cheap_low_carbon_rate, avg_price, avg_carbon
    FROM {ranked_windows(DAY_PROFILE)} WHERE place <= 6
"""

ADVICE_FROM_EXTRACT = f"""
    SELECT zone_code, priority, window_start, window_end, window_label, avg_price, avg_carbon, good_rate
    FROM {best_windows(DAY_PROFILE)}
"""

BALANCED_WINDOW_SCORES = f"""
    SELECT zone_code, window_start, window_end, avg_price, avg_carbon, good_rate,
        price_norm, carbon_norm, balanced_score
    FROM {build_scored_windows_sql(DAY_PROFILE)}
"""

WEEKDAY_BEST_WINDOWS = f"""
    WITH by_weekday AS (SELECT *, dayname({local()}) AS weekday_name FROM {FLAGGED_HOURS})
    SELECT {_WEEKDAY_KEYS}, priority, window_start, window_end, (window_start + 2)::DOUBLE AS midpoint, window_label,
        avg_price, avg_carbon
    FROM {best_windows(build_day_profile_sql("by_weekday", _WEEKDAY_KEYS), _WEEKDAY_KEYS)}
"""

PRIORITY_HOURS_CHART = f"""
    SELECT zone_code, priority, hour_local, p.avg_price, p.avg_carbon,
        hour_local >= window_start AND hour_local < window_end AS is_recommended, window_label
    FROM {DAY_PROFILE} AS p JOIN ({ADVICE_FROM_EXTRACT}) USING (zone_code)
"""

RECOMMENDED_HOURS_CHART = f"""
    SELECT zone_code, hour_local, hour_local >= window_start AND hour_local < window_end AS is_recommended,
        if(is_recommended, 'Recommended: ' || window_label, 'Other hours') AS period_label,
        if(is_recommended, NULL, p.avg_price) AS other_price, if(is_recommended, p.avg_price, NULL) AS recommended_price
    FROM {DAY_PROFILE} AS p JOIN ({RANK_WINDOWS}) USING (zone_code) WHERE window_rank = 1
"""

MARKET_TIME_BEST_WINDOWS = f"""
    WITH timed AS (
        SELECT hours.*, coalesce(power_markets.time_zone, 'Europe/Amsterdam') AS time_zone
        FROM (SELECT *, {MARKET} AS market_code FROM {FLAGGED_HOURS}) AS hours LEFT JOIN power_markets USING (market_code)
    )
    SELECT {_MARKET_TIME_KEYS}, window_start, window_label, cheap_low_carbon_rate, avg_price, avg_carbon
    FROM {ranked_windows(build_day_profile_sql("timed", _MARKET_TIME_KEYS, "time_zone"), _MARKET_TIME_KEYS)} WHERE place = 1
"""

WEEKLY_RECOMMENDATION_HISTORY = f"""
    WITH runs AS (SELECT DISTINCT zone_code, date_trunc('week', timestamp_utc)::DATE + 7 AS run_date FROM hourly_data),
    in_runs AS MATERIALIZED (
        SELECT * FROM hourly_data JOIN runs USING (zone_code)
        WHERE timestamp_utc >= run_date - 90 AND timestamp_utc < run_date
    )
    SELECT {_RUN_KEYS}, observed_hours, window_start, cheap_low_carbon_rate, avg_price, avg_carbon,
        lag(window_start) OVER (PARTITION BY zone_code ORDER BY run_date) AS previous_start
    FROM {ranked_windows(build_day_profile_sql(build_flagged_hours_sql("in_runs", _RUN_KEYS), _RUN_KEYS), _RUN_KEYS)}
    JOIN (SELECT {_RUN_KEYS}, count(*) AS observed_hours FROM in_runs GROUP BY ALL) USING ({_RUN_KEYS})
    WHERE place = 1
"""

WINDOW_BACKTEST = f"""
    WITH numbered AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY zone_code ORDER BY timestamp_utc)
            <= count(*) OVER (PARTITION BY zone_code) * 4 // 5 AS is_history
        FROM {LOCAL_HOURS}
    ),
    history AS (SELECT * FROM numbered WHERE is_history)
    SELECT zone_code, window_start,
        count(*) FILTER (is_inside) AS inside_hours, count(*) FILTER (NOT is_inside) AS outside_hours,
        avg(electricity_price) FILTER (is_inside) AS inside_price,
        avg(electricity_price) FILTER (NOT is_inside) AS outside_price,
        avg(carbon_intensity_gco2_kwh) FILTER (is_inside) AS inside_carbon,
        avg(carbon_intensity_gco2_kwh) FILTER (NOT is_inside) AS outside_carbon
    FROM (
        SELECT *, hour_local >= window_start AND hour_local < window_end AS is_inside
        FROM numbered JOIN {ranked_windows(build_day_profile_sql(build_flagged_hours_sql("history")))} USING (zone_code)
        WHERE place = 1 AND NOT is_history
    ) GROUP BY ALL
"""
