"""DuckDB SQL fragments shared across queries. They favour straightforward definitions over performance."""

MEASURES = (
    "electricity_price",
    "renewable_share",
    "renewable_generation",
    "total_generation",
    "carbon_intensity_gco2_kwh",
    "wind_speed",
    "solar_radiation",
)
MEASURE_LIST = ", ".join(MEASURES)

TYPE_COLUMNS = (
    "biomass",
    "fossil_gas",
    "fossil_hard_coal",
    "geothermal",
    "hydro_pumped_storage",
    "hydro_run_of_river",
    "nuclear",
    "other_renewable",
    "solar",
    "waste",
    "wind_offshore",
    "wind_onshore",
)

MARKET = "split_part(zone_code, '-', 1)"
HOUR_STATUS = """CASE is_cheap + is_low_carbon
    WHEN 2 THEN 'Good time to use electricity' WHEN 1 THEN 'Mixed conditions'
    WHEN 0 THEN 'Better to wait if possible' END"""


def parse_utc_timestamp(text: str) -> str:
    """Build SQL that parses an ISO 8601 string into a UTC timestamp, or null if it is invalid."""
    hh_mm_pattern = r"([01]\d|2[0-3]):[0-5]\d"
    seconds_expr = rf"coalesce(nullif(regexp_extract({text}, '^.{{16}}(:\d\d(\.\d{{1,6}})?)', 1), ''), ':00')"
    return rf"""CASE
        WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d[T ]{hh_mm_pattern}(:[0-5]\d(\.\d+)?)?(Z|[+-]{hh_mm_pattern})?')
        THEN try_cast(left({text}, 16) || {seconds_expr} AS TIMESTAMP) - to_minutes(
            CASE left(right({text}, 6), 1) WHEN '+' THEN 1 WHEN '-' THEN -1 ELSE 0 END
            * coalesce(try_cast(left(right({text}, 5), 2) AS INT) * 60 + try_cast(right({text}, 2) AS INT), 0))
        END"""


def nan_to_null(column: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"CASE WHEN NOT isnan({column}) THEN {column} END"


def snap_to_zero(value: str, tolerance: str = "1e-9") -> str:
    """Build SQL that sets values within ``tolerance`` of zero to zero, removing floating-point noise."""
    return f"CASE WHEN abs({value}) < {tolerance} THEN 0 ELSE {value} END"


def local(
    timestamp: str = "timestamp_utc", time_zone: str = "'Europe/Amsterdam'"
) -> str:
    """Build SQL that converts a UTC timestamp to local time."""
    return f"timezone({time_zone}, timezone('UTC', {timestamp}))"


def correlation(x: str, y: str) -> str:
    """Build SQL for the Pearson correlation, which is null if either input is constant."""
    return (
        f"CASE WHEN min({x}) < max({x}) AND min({y}) < max({y}) THEN corr({x}, {y}) END"
    )


def build_flagged_hours_sql(
    relation: str = "hourly_data", keys: str = "zone_code", tolerance: str = "0"
) -> str:
    """Build SQL that adds per-group thresholds and the cheap, low-carbon and combined flags to hourly rows."""
    return f"""(
        SELECT *,
            (electricity_price <= cheap_price_threshold + {tolerance})::INT AS is_cheap,
            (carbon_intensity_gco2_kwh <= low_carbon_threshold_gco2_kwh + {tolerance})::INT AS is_low_carbon,
            is_cheap * is_low_carbon AS is_cheap_and_low_carbon
        FROM {relation} JOIN (
            SELECT {keys},
                quantile_cont(electricity_price, 0.25) AS cheap_price_threshold,
                quantile_cont(carbon_intensity_gco2_kwh, 0.25) AS low_carbon_threshold_gco2_kwh
            FROM {relation} GROUP BY ALL
        ) USING ({keys})
    )"""


def build_day_profile_sql(
    flagged_hours: str, keys: str = "zone_code", time_zone: str = "'Europe/Amsterdam'"
) -> str:
    """Build SQL that aggregates flagged rows by group and local hour into a typical-day profile."""
    return f"""(
        SELECT {keys}, hour({local(time_zone=time_zone)})::INT AS hour_local, count(*) AS observed_hours,
            avg(electricity_price) AS avg_price, avg(carbon_intensity_gco2_kwh) AS avg_carbon,
            avg(renewable_share) AS avg_renewable_share,
            sum(is_cheap_and_low_carbon)::BIGINT AS cheap_low_carbon_hours,
            avg(is_cheap_and_low_carbon) AS cheap_low_carbon_rate
        FROM {flagged_hours} GROUP BY ALL
    )"""


def windows(day_profile: str, keys: str = "zone_code", size: str = "4") -> str:
    """Build SQL that aggregates a profile's non-empty sliding windows. ``size`` may be a key column."""
    return f"""(
        SELECT {keys}, window_start, window_start + {size} AS window_end,
            printf('%02d:00–%02d:00', window_start, window_end) AS window_label,
            count(*) AS hours_seen, avg(avg_price) AS avg_price, avg(avg_carbon) AS avg_carbon,
            avg(p.cheap_low_carbon_rate) AS good_rate,
            sum(cheap_low_carbon_hours) / sum(observed_hours) AS cheap_low_carbon_rate
        FROM {day_profile} AS p
        JOIN (SELECT range::INT AS window_start FROM range(24))
            ON hour_local >= window_start AND hour_local < window_start + {size} AND window_start + {size} <= 24
        GROUP BY {keys}, window_start
    )"""


def build_rank_sql(
    relation: str, keys: str, sort_exprs: list[str], tiebreaker: str
) -> str:
    """Build SQL that ranks rows per group as ``place`` (1 + the count of better rows); values within 1e-9 tie."""
    when_clauses = " ".join(
        f"WHEN abs(rival.criteria[{i}] - own.criteria[{i}]) > 1e-9 THEN rival.criteria[{i}] < own.criteria[{i}]"
        for i in range(1, len(sort_exprs) + 1)
    )
    return f"""(
        WITH entrants AS MATERIALIZED (SELECT *, [{", ".join(sort_exprs)}] AS criteria FROM {relation})
        SELECT own.*, (1 + count(*) FILTER (CASE {when_clauses} ELSE rival.{tiebreaker} < own.{tiebreaker} END))::INT AS place
        FROM entrants AS own JOIN entrants AS rival USING ({keys}) GROUP BY ALL
    )"""


def ranked_windows(day_profile: str, keys: str = "zone_code") -> str:
    """Build SQL that ranks a profile's windows by descending cheap, low-carbon rate, then price, carbon and start."""
    sort_exprs = ["-cheap_low_carbon_rate", "avg_price", "avg_carbon"]
    return build_rank_sql(windows(day_profile, keys), keys, sort_exprs, "window_start")


def build_scored_windows_sql(
    day_profile: str, keys: str = "zone_code", size: str = "4"
) -> str:
    """Build SQL that scores a profile's complete windows on min-max scaled price and carbon intensity."""

    def min_max_scale(column: str) -> str:
        value_range = f"(max({column}) OVER peers - min({column}) OVER peers)"
        return f"CASE WHEN {value_range} >= 1e-9 THEN {snap_to_zero(f'({column} - min({column}) OVER peers) / {value_range}')} END"

    return f"""(
        SELECT *, {min_max_scale("avg_price")} AS price_norm, {min_max_scale("avg_carbon")} AS carbon_norm,
            (price_norm + carbon_norm) / 2 AS balanced_score
        FROM {windows(day_profile, keys, size)} WHERE hours_seen = {size} WINDOW peers AS (PARTITION BY {keys})
    )"""


def best_windows(day_profile: str, keys: str = "zone_code", size: str = "4") -> str:
    """Build SQL that selects a profile's best complete window for each priority."""
    candidates = f"""(
        SELECT *, unnest(['Balanced', 'Lowest cost', 'Lowest carbon']) AS priority
        FROM {build_scored_windows_sql(day_profile, keys, size)}
    )"""
    case_template = "CASE priority WHEN 'Lowest cost' THEN {} WHEN 'Lowest carbon' THEN {} ELSE {} END"
    sort_exprs = [
        case_template.format("avg_price", "avg_carbon", "coalesce(balanced_score, 0)"),
        case_template.format("avg_carbon", "avg_price", "-good_rate"),
    ]
    return f"(SELECT * FROM {build_rank_sql(candidates, f'{keys}, priority', sort_exprs, 'window_start')} WHERE place = 1)"


FLAGGED_HOURS = build_flagged_hours_sql()
DAY_PROFILE = build_day_profile_sql(FLAGGED_HOURS)
LOCAL_HOURS = f"""(
    SELECT *, {local()} AS timestamp_local, timestamp_local::DATE AS date_local,
        hour(timestamp_local)::INT AS hour_local, (isodow(timestamp_local) - 1)::INT AS weekday_number
    FROM hourly_data
)"""

STAGED_ROWS = f"(SELECT * REPLACE ({', '.join(f'{nan_to_null(column)} AS {column}' for column in MEASURES)}) FROM hourly_staging)"
IS_COMPLETE = "(" + " AND ".join(f"{column} IS NOT NULL" for column in MEASURES) + ")"
IN_RANGE = """(renewable_share BETWEEN 0 AND 1 AND carbon_intensity_gco2_kwh >= 0
    AND renewable_generation >= 0 AND total_generation > 0)"""
IS_VALID = f"(timestamp_utc IS NOT NULL AND {IS_COMPLETE} AND {IN_RANGE})"
