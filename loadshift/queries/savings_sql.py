"""DuckDB SQL for the load-shifting savings queries."""

from loadshift.queries.advice_sql import ADVICE_FROM_EXTRACT
from loadshift.queries.shared_sql import (
    LOCAL_HOURS,
    MARKET,
    DAY_PROFILE,
    nan_to_null,
    snap_to_zero,
)

LOOKUP_LOCAL_HOUR = f"""
    SELECT plan_id, zone_code, date_local, hour_local, timestamp_utc,
        electricity_price, carbon_intensity_gco2_kwh, renewable_share
    FROM device_plans LEFT JOIN {LOCAL_HOURS} USING (zone_code, date_local, hour_local)
    QUALIFY row_number() OVER (PARTITION BY plan_id ORDER BY timestamp_utc) = 1
"""

COMPLETE_PAIRED_ROWS = f"""
    WITH compared AS (SELECT * FROM {LOCAL_HOURS} WHERE hour_local IN (12, 13, 14, 15, 18, 19, 20, 21))
    SELECT zone_code, timestamp_utc, date_local, hour_local, if(hour_local < 16, 'midday', 'evening') AS day_period,
        electricity_price, carbon_intensity_gco2_kwh
    FROM compared SEMI JOIN (
        SELECT zone_code, date_local FROM compared GROUP BY ALL HAVING count(*) = 8 AND count(DISTINCT hour_local) = 8
    ) USING (zone_code, date_local)
"""

PAIRED_PERIOD_MEANS = f"""
    SELECT zone_code,
        avg(electricity_price) FILTER (day_period = 'midday') AS midday_price,
        avg(electricity_price) FILTER (day_period = 'evening') AS evening_price,
        avg(carbon_intensity_gco2_kwh) FILTER (day_period = 'midday') AS midday_carbon,
        avg(carbon_intensity_gco2_kwh) FILTER (day_period = 'evening') AS evening_carbon,
        count(*) AS paired_rows, count(DISTINCT date_local) AS paired_dates
    FROM ({COMPLETE_PAIRED_ROWS}) GROUP BY ALL
"""

PAIRED_WINDOW_IMPACT = f"""
    SELECT segment_id, zone_code, coalesce(paired_dates, 0) AS paired_dates,
        midday_price, evening_price, midday_carbon, evening_carbon,
        {nan_to_null("charge_kwh")} * charges_per_week * 52 AS annual_kwh,
        annual_kwh * (evening_price - midday_price) AS household_eur,
        annual_kwh * (evening_carbon - midday_carbon) / 1000 AS household_kg,
        household_eur * households AS segment_eur, household_kg * households / 1000 AS segment_tonnes
    FROM charging_segments LEFT JOIN ({PAIRED_PERIOD_MEANS}) USING (zone_code)
"""

HOUSEHOLD_SAVINGS = f"""
    SELECT household_id, zone_code, weekly_kwh,
        weekly_kwh * evening.avg_price AS evening_cost, weekly_kwh * midday.avg_price AS midday_cost,
        weekly_kwh * evening.avg_carbon / 1000 AS evening_kg, weekly_kwh * midday.avg_carbon / 1000 AS midday_kg,
        52 * (evening_cost - midday_cost) AS annual_saving_eur, 52 * (evening_kg - midday_kg) AS annual_saving_kg,
        7 * annual_saving_kg AS driving_km
    FROM (
        SELECT household_id, zone_code, sum(kwh_per_run * runs_per_week) AS weekly_kwh FROM household_loads
        WHERE zone_code IS NOT NULL AND {nan_to_null("kwh_per_run")} >= 0 AND runs_per_week >= 0 GROUP BY ALL
    ) AS households
    LEFT JOIN (SELECT * FROM {DAY_PROFILE} WHERE hour_local = 19) AS evening USING (zone_code)
    LEFT JOIN (SELECT * FROM {DAY_PROFILE} WHERE hour_local = 14) AS midday USING (zone_code)
"""

_MATCHED_PLANS = f"""(
    SELECT * FROM (
        SELECT DISTINCT plan_id, household_id,
            if(p.priority IN ('Lowest cost', 'Lowest carbon'), p.priority, 'Balanced') AS priority,
            coalesce(p.energy_kwh, CASE device WHEN 'Washing machine' THEN 1 WHEN 'Dishwasher' THEN 1.2
                WHEN 'Tumble dryer' THEN 2.5 WHEN 'EV charging' THEN 20 ELSE 2 END) AS energy_kwh
        FROM device_plans AS p
    ) JOIN ({LOOKUP_LOCAL_HOUR}) USING (plan_id) LEFT JOIN ({ADVICE_FROM_EXTRACT}) USING (zone_code, priority)
)"""

_PRICED_PLANS = f"""(
    SELECT plan_id, household_id, zone_code, priority, energy_kwh, window_start,
        energy_kwh * avg_price AS window_cost, energy_kwh * avg_carbon / 1000 AS window_kg,
        {snap_to_zero("energy_kwh * electricity_price - window_cost")} AS cost_saving,
        {snap_to_zero("energy_kwh * carbon_intensity_gco2_kwh / 1000 - window_kg")} AS carbon_saving_kg,
        CASE WHEN cost_saving > 0 AND carbon_saving_kg > 0 THEN 'both'
            WHEN cost_saving > 0 OR carbon_saving_kg > 0 THEN 'one' ELSE 'neither' END AS verdict
    FROM {_MATCHED_PLANS}
    WHERE energy_kwh BETWEEN 0.1 AND 100 AND timestamp_utc IS NOT NULL AND window_start IS NOT NULL
)"""

DEVICE_SHIFT_SAVINGS = f"SELECT * EXCLUDE (household_id) FROM {_PRICED_PLANS}"

REFUSED_PLANS = f"""
    SELECT plan_id, zone_code, CASE
        WHEN energy_kwh NOT BETWEEN 0.1 AND 100 THEN 'energy_out_of_range'
        WHEN timestamp_utc IS NULL THEN 'no_observation' WHEN window_start IS NULL THEN 'no_window' END AS reason
    FROM {_MATCHED_PLANS} WHERE reason IS NOT NULL
"""

SHIFT_SAVINGS_TOTALS = f"""
    SELECT coalesce(market, 'all') AS market_code, coalesce(p.priority, 'all') AS priority, count(*) AS plan_count,
        count(DISTINCT household_id) AS household_count, count(*) FILTER (verdict = 'both') AS both_count,
        sum(energy_kwh) AS energy_kwh, sum(cost_saving) AS cost_saving, sum(carbon_saving_kg) AS carbon_saving_kg
    FROM (SELECT *, {MARKET} AS market FROM {_PRICED_PLANS}) AS p GROUP BY ROLLUP (market, p.priority)
"""
