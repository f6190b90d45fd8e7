"""DuckDB SQL for forecasting features, splits, preprocessing and baselines."""

from loadshift.queries.shared_sql import local, snap_to_zero

_HISTORY_FEATURES = (
    "price_lag_1",
    "price_lag_24",
    "price_rolling_mean_24",
    "price_rolling_std_24",
    "renewable_lag_1",
    "renewable_lag_24",
    "carbon_lag_1",
    "carbon_lag_24",
)

LAG_AND_ROLLING_FEATURES = """
    SELECT t.zone_code, t.timestamp_utc, t.timestamp_utc + INTERVAL 1 HOUR AS target_timestamp,
        ahead.electricity_price AS target_price,
        t.electricity_price AS price_lag_1, behind.electricity_price AS price_lag_24,
        CASE count(*) OVER last_day WHEN 24 THEN avg(t.electricity_price) OVER last_day END AS price_rolling_mean_24,
        CASE count(*) OVER last_day WHEN 24 THEN stddev_samp(t.electricity_price) OVER last_day END
            AS price_rolling_std_24,
        t.renewable_share AS renewable_lag_1, behind.renewable_share AS renewable_lag_24,
        t.carbon_intensity_gco2_kwh AS carbon_lag_1, behind.carbon_intensity_gco2_kwh AS carbon_lag_24
    FROM hourly_data AS t
    LEFT JOIN hourly_data AS ahead
        ON ahead.zone_code = t.zone_code AND ahead.timestamp_utc = t.timestamp_utc + INTERVAL 1 HOUR
    LEFT JOIN hourly_data AS behind
        ON behind.zone_code = t.zone_code AND behind.timestamp_utc = t.timestamp_utc - INTERVAL 23 HOURS
    WINDOW last_day AS (PARTITION BY t.zone_code ORDER BY t.timestamp_utc RANGE INTERVAL 23 HOURS PRECEDING)
"""

FEATURE_MATRIX = f"""
    SELECT zone_code, target_timestamp, target_price,
        {snap_to_zero("sin(2 * pi() * h / 24)")} AS hour_sin, {snap_to_zero("cos(2 * pi() * h / 24)")} AS hour_cos,
        sin(2 * pi() * w / 7) AS day_sin, cos(2 * pi() * w / 7) AS day_cos, (w >= 5)::INT AS is_weekend,
        {", ".join(_HISTORY_FEATURES)}, renewable_generation, total_generation, wind_speed, solar_radiation
    FROM (
        SELECT *, hour({local("target_timestamp")}) AS h, isodow({local("target_timestamp")}) - 1 AS w
        FROM ({LAG_AND_ROLLING_FEATURES}) JOIN hourly_data USING (zone_code, timestamp_utc)
        WHERE target_price IS NOT NULL AND price_rolling_mean_24 IS NOT NULL
    )
"""


def with_split(query: str) -> str:
    """Build SQL that adds ``place`` (target timestamp rank), the training timestamp count and ``split_name``."""
    return f"""(
        SELECT *, if(place < training_times, 'train', 'test') AS split_name
        FROM (
            SELECT *, (max(place) OVER () + 1) * 4 // 5 AS training_times
            FROM (SELECT *, dense_rank() OVER (ORDER BY target_timestamp) - 1 AS place FROM ({query}))
        )
    )"""


CHRONOLOGICAL_SPLIT = f"SELECT zone_code, target_timestamp, target_price, split_name FROM {with_split(FEATURE_MATRIX)}"

TIME_SERIES_FOLDS = f"""
    SELECT fold_index, zone_code, target_timestamp,
        if(place < training_times - (4 - fold_index) * v, 'train', 'validation') AS fold_role
    FROM (SELECT *, training_times // 5 AS v, unnest([0, 1, 2, 3]) AS fold_index FROM {with_split(FEATURE_MATRIX)})
    WHERE v > 0 AND place < training_times - (3 - fold_index) * v
"""

BASELINE_SCORES = f"""
    WITH ready AS MATERIALIZED (SELECT * FROM {with_split(FEATURE_MATRIX)}),
    forecasts AS (
        SELECT zone_code, target_price, 'Persistence baseline (last price)' AS model_name, price_lag_1 AS predicted
        FROM ready WHERE split_name = 'test'
        UNION ALL
        SELECT zone_code, target_price, 'Mean baseline',
            (SELECT avg(target_price) FROM ready WHERE split_name = 'train')
        FROM ready WHERE split_name = 'test'
    )
    SELECT coalesce(f.zone_code, 'all') AS zone_code, model_name, count(*) AS test_rows,
        sqrt(avg(pow(target_price - predicted, 2))) AS rmse, avg(abs(target_price - predicted)) AS mae,
        CASE WHEN min(target_price) < max(target_price)
            THEN 1 - sum(pow(target_price - predicted, 2)) / regr_sxx(target_price, target_price) END AS r2
    FROM forecasts AS f GROUP BY GROUPING SETS ((f.zone_code, model_name), (model_name))
"""

_MEDIANS = ", ".join(
    f"coalesce(median({name}), 0) AS {name}" for name in _HISTORY_FEATURES
)
_IMPUTED_FEATURES = ", ".join(
    f"coalesce({name}, (SELECT {name} FROM medians)) AS {name}"
    for name in _HISTORY_FEATURES
)
_SCALED_FEATURES = ", ".join(
    f"""({name} - (SELECT avg({name}) FROM training))
        / (SELECT if(min({name}) < max({name}), stddev_pop({name}), 1) FROM training) AS {name}"""
    for name in _HISTORY_FEATURES
)

IMPUTE_AND_STANDARDIZE = f"""
    WITH labelled AS MATERIALIZED (
        SELECT *, {" + ".join(f"({name} IS NULL)::INT" for name in _HISTORY_FEATURES)} AS filled_features
        FROM {with_split(f"SELECT * FROM ({LAG_AND_ROLLING_FEATURES}) WHERE target_price IS NOT NULL")}
    ),
    medians AS MATERIALIZED (SELECT {_MEDIANS} FROM labelled WHERE split_name = 'train'),
    filled AS MATERIALIZED (SELECT * REPLACE ({_IMPUTED_FEATURES}) FROM labelled),
    training AS (SELECT * FROM filled WHERE split_name = 'train')
    SELECT zone_code, target_timestamp, split_name, filled_features, {_SCALED_FEATURES} FROM filled
"""

_KERNEL = (
    "exp(-pow((residual - error) / bandwidth, 2) / 2) / (bandwidth * sqrt(2 * pi()))"
)

RESIDUAL_DENSITY = f"""
    WITH errors AS (
        SELECT error, min(error) OVER () AS low, max(error) OVER () AS high,
            stddev_samp(error) OVER () * pow(count(*) OVER (), -0.2) AS bandwidth
        FROM (SELECT target_price - price_lag_1 AS error FROM {with_split(FEATURE_MATRIX)} WHERE split_name = 'test')
    )
    SELECT grid_index, residual, {snap_to_zero(f"avg({_KERNEL})", "1e-12")} AS density, bandwidth
    FROM (
        SELECT *, low + (high - low) * grid_index / 199 AS residual
        FROM (SELECT *, unnest(range(200))::INT AS grid_index FROM errors WHERE low < high)
    ) GROUP BY grid_index, residual, bandwidth
"""
