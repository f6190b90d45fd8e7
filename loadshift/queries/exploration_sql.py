"""DuckDB SQL for the exact queries on price patterns, distributions and relationships."""

from loadshift.queries.shared_sql import (
    LOCAL_HOURS,
    MEASURES,
    DAY_PROFILE,
    correlation,
    build_rank_sql,
    ranked_windows,
    snap_to_zero,
)

_PRICE_STATS = """count(*) AS observations, avg(electricity_price) AS avg_price,
    median(electricity_price) AS median_price, avg(renewable_share) AS avg_renewable_share"""
_STATS_BY_HOUR = (
    f"(SELECT zone_code, hour_local, {_PRICE_STATS} FROM {LOCAL_HOURS} GROUP BY ALL)"
)
_ZONE_WEEKDAYS = """(
    SELECT *, dayname(DATE '2024-01-01' + weekday_number) AS weekday_name
    FROM (SELECT zone_code, unnest(range(7))::INT AS weekday_number FROM (SELECT DISTINCT zone_code FROM hourly_data))
)"""
_TREND_POINTS = """(
    SELECT zone_code, 'price_on_carbon' AS trend_name, carbon_intensity_gco2_kwh AS x, electricity_price AS y
    FROM hourly_data
    UNION ALL SELECT zone_code, 'carbon_on_share', renewable_share, carbon_intensity_gco2_kwh FROM hourly_data
)"""

PRICE_BY_HOUR = f"""
    SELECT * EXCLUDE (criteria, place), place AS price_rank, place <= 6 AS is_cheapest
    FROM {build_rank_sql(_STATS_BY_HOUR, "zone_code", ["avg_price"], "hour_local")}
"""

PRICE_BY_WEEKDAY = f"""
    SELECT * FROM {_ZONE_WEEKDAYS} AS weeks
    LEFT JOIN (SELECT zone_code, weekday_number, {_PRICE_STATS} FROM {LOCAL_HOURS} GROUP BY ALL)
        USING (zone_code, weekday_number)
"""

PRICE_HEATMAP = f"""
    SELECT zone_code, weekday_number, weekday_name,
        {", ".join(f"avg(electricity_price) FILTER (hour_local = {hour}) AS h{hour:02d}" for hour in range(24))}
    FROM {_ZONE_WEEKDAYS} AS weeks LEFT JOIN {LOCAL_HOURS} USING (zone_code, weekday_number) GROUP BY ALL
"""

DAILY_PRICE_TREND = f"""
    WITH daily AS (
        SELECT zone_code, date_local, avg(electricity_price) AS daily_avg_price FROM {LOCAL_HOURS} GROUP BY ALL
    ),
    calendar AS (
        SELECT zone_code, unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS date_local
        FROM (SELECT zone_code, min(date_local) AS first_date, max(date_local) AS last_date FROM daily GROUP BY ALL)
    )
    SELECT *, avg(daily_avg_price) OVER (PARTITION BY zone_code ORDER BY date_local ROWS 6 PRECEDING) AS seven_day_avg
    FROM calendar LEFT JOIN daily USING (zone_code, date_local)
"""

NEGATIVE_PRICE_STATS = """
    SELECT zone_code, count(*) AS observed_hours, count(*) FILTER (electricity_price < 0) AS negative_price_hours,
        negative_price_hours / observed_hours AS negative_price_share,
        avg(electricity_price) AS avg_price, median(electricity_price) AS median_price
    FROM hourly_data GROUP BY zone_code
"""

DESCRIBE_MEASURES = " UNION ALL ".join(f"""
    SELECT zone_code, '{name}' AS column_name, count(*) AS value_count, avg({name}) AS mean_value,
        stddev_samp({name}) AS std_value, min({name}) AS min_value, quantile_cont({name}, 0.25) AS q25,
        quantile_cont({name}, 0.5) AS q50, quantile_cont({name}, 0.75) AS q75, max({name}) AS max_value
    FROM hourly_data GROUP BY zone_code
    """ for name in MEASURES)

MEASURE_HISTOGRAMS = f"""
    WITH cells AS (
        SELECT zone_code, 'electricity_price' AS column_name, 40 AS bins, electricity_price AS x FROM hourly_data
        UNION ALL SELECT zone_code, 'renewable_share', 35, renewable_share FROM hourly_data
    ),
    axes AS (
        SELECT zone_code, column_name, bins, if(min(x) = max(x), min(x) - 0.5, min(x)) AS low,
            if(min(x) = max(x), 1, max(x) - min(x)) / bins AS width
        FROM cells GROUP BY zone_code, column_name, bins
    ),
    counts AS (
        SELECT zone_code, column_name, least(floor((x - low) / width + 1e-9), bins - 1)::INT AS bin_index,
            count(*) AS hits
        FROM cells JOIN axes USING (zone_code, column_name, bins) GROUP BY ALL
    )
    SELECT zone_code, column_name, bin_index, {snap_to_zero("low + bin_index * width", "1e-12")} AS bin_start,
        {snap_to_zero("low + (bin_index + 1) * width", "1e-12")} AS bin_end, coalesce(hits, 0) AS hour_count
    FROM (SELECT *, unnest(range(bins))::INT AS bin_index FROM axes) AS spine
    LEFT JOIN counts USING (zone_code, column_name, bin_index)
"""

MEASURE_CORRELATIONS = f"""
    SELECT zone_code, count(*) AS observed_hours,
        {correlation("electricity_price", "carbon_intensity_gco2_kwh")} AS price_carbon_r,
        {correlation("renewable_share", "carbon_intensity_gco2_kwh")} AS share_carbon_r,
        {correlation("renewable_share", "electricity_price")} AS share_price_r
    FROM hourly_data GROUP BY zone_code
"""

LINEAR_TRENDS = f"""
    SELECT zone_code, trend_name, count(*) AS observed_hours,
        CASE WHEN min(x) < max(x) THEN regr_slope(y, x) END AS slope,
        CASE WHEN min(x) < max(x) THEN regr_intercept(y, x) END AS intercept,
        pow({correlation("x", "y")}, 2) AS r_squared
    FROM {_TREND_POINTS} GROUP BY ALL
"""

TREND_CONFIDENCE_BAND = f"""
    WITH fits AS (
        SELECT zone_code, trend_name, slope, intercept, count(*) AS n, min(x) AS low, max(x) AS high,
            avg(x) AS centre, regr_sxx(y, x) AS sxx, sum(pow(y - intercept - slope * x, 2)) AS sse
        FROM {_TREND_POINTS} AS points JOIN ({LINEAR_TRENDS}) USING (zone_code, trend_name)
        WHERE slope IS NOT NULL AND observed_hours >= 3 GROUP BY ALL
    )
    SELECT zone_code, trend_name, grid_index, x_value, fitted, fitted - margin AS band_low, fitted + margin AS band_high
    FROM (
        SELECT *, low + (high - low) * grid_index / 99 AS x_value, intercept + slope * x_value AS fitted,
            1.96 * sqrt(sse / (n - 2)) * sqrt(1 / n + pow(x_value - centre, 2) / sxx) AS margin
        FROM (SELECT *, unnest(range(100))::INT AS grid_index FROM fits)
    )
"""

PRICE_AUTOCORRELATION = f"""
    SELECT zone_code, count(later) AS pair_count, {correlation("earlier", "later")} AS lag_1_autocorrelation
    FROM (
        SELECT a.zone_code, b.electricity_price AS later, if(later IS NULL, NULL, a.electricity_price) AS earlier
        FROM hourly_data AS a LEFT JOIN hourly_data AS b
            ON a.zone_code = b.zone_code AND b.timestamp_utc = a.timestamp_utc + INTERVAL 1 HOUR
    ) GROUP BY zone_code
"""

_OBSERVED_WEEKDAYS = f"(SELECT * FROM ({PRICE_BY_WEEKDAY}) WHERE observations > 0)"

EXPLORATORY_REPORT = f"""
    SELECT zone_code, observed_hours, avg_price, median_price, negative_price_hours, cheapest_hour, cheapest_weekday,
        price_carbon_r, share_carbon_r, good_hours, best_window,
        58.5 * 52 * price_gap AS annual_saving_eur, 58.5 * 52 * carbon_gap / 1000 AS annual_saving_kg
    FROM ({NEGATIVE_PRICE_STATS})
    JOIN ({MEASURE_CORRELATIONS}) USING (zone_code, observed_hours)
    JOIN (SELECT zone_code, hour_local AS cheapest_hour FROM ({PRICE_BY_HOUR}) WHERE price_rank = 1) USING (zone_code)
    JOIN (
        SELECT zone_code, weekday_name AS cheapest_weekday
        FROM {build_rank_sql(_OBSERVED_WEEKDAYS, "zone_code", ["avg_price"], "weekday_number")} WHERE place = 1
    ) USING (zone_code)
    JOIN (SELECT zone_code, window_label AS best_window FROM {ranked_windows(DAY_PROFILE)} WHERE place = 1)
        USING (zone_code)
    JOIN (
        SELECT zone_code, sum(cheap_low_carbon_hours)::BIGINT AS good_hours,
            max(avg_price) FILTER (hour_local = 19) - max(avg_price) FILTER (hour_local = 14) AS price_gap,
            max(avg_carbon) FILTER (hour_local = 19) - max(avg_carbon) FILTER (hour_local = 14) AS carbon_gap
        FROM {DAY_PROFILE} GROUP BY zone_code
    ) USING (zone_code)
"""
