"""DuckDB SQL for the queries on raw API payloads and feeds."""

from loadshift.queries.shared_sql import (
    IN_RANGE,
    IS_COMPLETE,
    TYPE_COLUMNS,
    parse_utc_timestamp,
    nan_to_null,
    snap_to_zero,
)
from loadshift.schemas import PRODUCTION_TYPES

_RAW_TABLES = {
    "prices": ("raw_prices", ("electricity_price",)),
    "weather": ("raw_weather", ("wind_speed", "solar_radiation")),
    "generation": ("raw_generation", TYPE_COLUMNS),
    "carbon": ("raw_carbon_intensity", ("carbon_intensity_gco2_kwh",)),
}
_DOCUMENTS = "(SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS document FROM feed_payloads)"


def _json_array(expr: str, path: str) -> str:
    return f"CASE WHEN json_type({expr}, '{path}') = 'ARRAY' THEN json_extract({expr}, '{path}[*]') END"


def _json_string(expr: str, path: str = "$") -> str:
    return f"json_extract_string({expr}, '{path}')"


def _json_number(expr: str, path: str = "$") -> str:
    is_number = f"json_type({expr}, '{path}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')"
    return f"CASE WHEN {is_number} THEN {_json_string(expr, path)}::DOUBLE END"


def normalized_feed_sql(feed: str) -> str:
    """Build SQL that parses a raw feed's timestamps to UTC and replaces NaN with null."""
    table, columns = _RAW_TABLES[feed]
    value_exprs = ", ".join(f"{nan_to_null(name)} AS {name}" for name in columns)
    return f"(SELECT zone_code, time_text, {parse_utc_timestamp('time_text')} AS timestamp_utc, {value_exprs} FROM {table})"


def latest_revisions_sql(readings: str) -> str:
    """Build SQL that selects the latest generation reading per zone, timestamp and production type."""
    return f"""(
        SELECT * FROM {readings}
        QUALIFY row_number() OVER (
            PARTITION BY zone_code, reading_time, production_type ORDER BY fetched_at DESC, value_mw DESC NULLS LAST
        ) = 1
    )"""


def hourly_mix(latest_readings: str) -> str:
    """Build SQL that aggregates deduplicated generation readings into the hourly generation mix."""
    is_renewable = "regexp_matches(production_type, 'Solar|Wind|Hydro|Biomass')"
    return f"""
        SELECT *, renewable_generation / nullif(total_generation, 0) AS renewable_share
        FROM (
            SELECT zone_code, timestamp_utc, count(mean) AS type_count,
                {snap_to_zero("coalesce(sum(mean), 0)")} AS total_generation,
                {snap_to_zero(f"coalesce(sum(mean) FILTER ({is_renewable}), 0)")} AS renewable_generation
            FROM (
                SELECT zone_code, date_trunc('hour', reading_time) AS timestamp_utc, production_type,
                    avg(value_mw) AS mean
                FROM {latest_readings} GROUP BY ALL
            ) GROUP BY ALL
        )
    """


def complete_carbon_hours_sql(readings: str) -> str:
    """Build SQL that averages carbon intensity for each hour with exactly four non-null readings."""
    return f"""
        SELECT zone_code, date_trunc('hour', r.timestamp_utc) AS timestamp_utc,
            avg(r.carbon_intensity_gco2_kwh) AS carbon_intensity_gco2_kwh
        FROM {readings} AS r WHERE r.timestamp_utc IS NOT NULL
        GROUP BY 1, 2 HAVING count(r.carbon_intensity_gco2_kwh) = 4
    """


def joined_feeds_sql(
    prices: str, weather: str, generation_mix: str, carbon: str
) -> str:
    """Build SQL that inner-joins the four feeds and adds each row's validation status as ``fate``."""
    return f"""(
        SELECT *, CASE
            WHEN NOT {IS_COMPLETE} THEN 'incomplete'
            WHEN count(*) FILTER ({IS_COMPLETE}) OVER (PARTITION BY zone_code, timestamp_utc) = 1 AND {IN_RANGE}
            THEN 'loaded' ELSE 'quarantined' END AS fate
        FROM (SELECT zone_code, timestamp_utc, electricity_price FROM {prices})
        JOIN (SELECT zone_code, timestamp_utc, wind_speed, solar_radiation FROM {weather})
            USING (zone_code, timestamp_utc)
        JOIN ({generation_mix}) USING (zone_code, timestamp_utc)
        JOIN ({complete_carbon_hours_sql(carbon)}) USING (zone_code, timestamp_utc)
    )"""


DECODE_PRICES = f"""
    SELECT payload_id, (place - 1)::INT AS element_index, zone_code, fetched_at,
        {parse_utc_timestamp(_json_string("record", "$.readingDate"))} AS timestamp_utc,
        {_json_number("record", "$.price")} AS electricity_price
    FROM (
        SELECT payload_id, zone_code, fetched_at, unnest(records) AS record, generate_subscripts(records, 1) AS place
        FROM (SELECT *, {_json_array("document", "$.Prices")} AS records FROM {_DOCUMENTS} WHERE feed = 'prices')
    ) WHERE timestamp_utc IS NOT NULL
"""

DECODE_WEATHER = f"""
    SELECT payload_id, (place - 1)::INT AS element_index, zone_code, fetched_at,
        {parse_utc_timestamp(_json_string("moment"))} AS timestamp_utc,
        {_json_number("wind")} AS wind_speed, {_json_number("radiation")} AS solar_radiation
    FROM (
        SELECT payload_id, zone_code, fetched_at, generate_subscripts(moments, 1) AS place,
            unnest(moments) AS moment, unnest(winds) AS wind, unnest(radiations) AS radiation
        FROM (
            SELECT *, {_json_array("document", "$.hourly.time")} AS moments,
                {_json_array("document", "$.hourly.wind_speed_10m")} AS winds,
                {_json_array("document", "$.hourly.shortwave_radiation")} AS radiations
            FROM {_DOCUMENTS} WHERE feed = 'weather'
        ) WHERE len(moments) = len(winds) AND len(moments) = len(radiations)
    ) WHERE timestamp_utc IS NOT NULL
"""

_CARBON_CTES = f"""
    WITH footprints AS (
        SELECT *, {_json_array("document", "$")} AS listed,
            list_filter({_json_array("document", "$")}, lambda f:
                {_json_string("f", "$.footprint_type")} = 'carbon' AND {_json_string("f", "$.scope")} = 'life-cycle'
                AND {_json_string("f", "$.unit")} = 'gCO2/kWh' AND {_json_string("f", "$.coverage")} = 'global'
                AND {_json_string("f", "$.zone")} = zone_code) AS own
        FROM {_DOCUMENTS} WHERE feed = 'carbon'
    ),
    series AS (
        SELECT *, list_filter({_json_array("own[1]", "$.series")}, lambda s:
            json_extract(s, '$.valid')::VARCHAR = 'true' AND {_json_string("s", "$.zone_status")} = 'complete') AS complete
        FROM footprints
    ),
    envelopes AS (
        SELECT payload_id, zone_code, fetched_at, complete, CASE
            WHEN http_status >= 400 THEN 'http_error'
            WHEN coalesce(content_type, '') NOT ILIKE '%application/json%' OR document IS NULL THEN 'not_json'
            WHEN coalesce(len(listed), 0) = 0 THEN 'not_list'
            WHEN len(own) <> 1 THEN 'footprint_count'
            WHEN complete IS NULL THEN 'no_series'
            WHEN len(complete) = 0 THEN 'no_complete_series' END AS fault
        FROM series
    ),
    pairs AS (
        SELECT payload_id, place, {parse_utc_timestamp(_json_string("entry", "$[0]"))} AS timestamp_utc,
            try_cast({_json_string("entry", "$[1]")} AS DOUBLE) AS carbon,
            coalesce(json_array_length(entry) = 2 AND timestamp_utc IS NOT NULL
                AND (isfinite(carbon) OR json_type(entry, '$[1]') = 'NULL'), false) AS is_pair
        FROM (
            SELECT payload_id, unnest(entries) AS entry, generate_subscripts(entries, 1) AS place
            FROM (
                SELECT payload_id, flatten(list_transform(complete, lambda s: {_json_array("s", "$.values")})) AS entries
                FROM envelopes WHERE fault IS NULL
            )
        )
    ),
    kept AS (
        SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY payload_id, timestamp_utc ORDER BY place DESC) = 1
    ),
    verdicts AS (
        SELECT payload_id, zone_code, fetched_at, readings, CASE
            WHEN fault IS NOT NULL THEN fault
            WHEN payload_id IN (SELECT payload_id FROM pairs WHERE NOT is_pair) THEN 'bad_pair'
            WHEN readings IS NULL OR lowest < 0 THEN 'empty_or_negative'
            ELSE 'ok' END AS verdict
        FROM envelopes
        LEFT JOIN (SELECT payload_id, count(*) AS readings, min(carbon) AS lowest FROM kept GROUP BY 1)
            USING (payload_id)
    )
"""

AUDIT_CARBON_PAYLOADS = f"""{_CARBON_CTES}
    SELECT payload_id, zone_code, verdict, CASE WHEN verdict = 'ok' THEN readings END AS reading_count FROM verdicts
"""

DECODE_CARBON = f"""{_CARBON_CTES}
    SELECT payload_id, timestamp_utc, zone_code, fetched_at, carbon AS carbon_intensity_gco2_kwh
    FROM kept JOIN verdicts USING (payload_id) WHERE verdict = 'ok'
"""

LATEST_READINGS = {
    feed: f"""(
        SELECT * FROM ({decode_sql}) QUALIFY row_number() OVER (
            PARTITION BY zone_code, timestamp_utc ORDER BY fetched_at DESC, payload_id DESC{tiebreaker}
        ) = 1
    )"""
    for feed, decode_sql, tiebreaker in (
        ("prices", DECODE_PRICES, ", element_index DESC"),
        ("weather", DECODE_WEATHER, ", element_index DESC"),
        ("carbon", DECODE_CARBON, ""),
    )
}

LATEST_MEASUREMENTS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, zone_code, '{name}' AS measure_name, timestamp_utc, {name} AS reading_value,
        payload_id, fetched_at
    FROM {readings}
    """ for feed, readings in LATEST_READINGS.items() for name in _RAW_TABLES[feed][1])

ACTUAL_READINGS = f"""(
    SELECT * REPLACE ({nan_to_null("value_mw")} AS value_mw) FROM generation_readings
    WHERE measure_name = 'Actual Aggregated' OR measure_name IS NULL
)"""

INGEST_FEEDS = f"""
    SELECT zone_code, feed, count(DISTINCT timestamp_utc) AS row_count,
        min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time,
        count(reading_value) AS value_count, sum(reading_value) AS value_sum
    FROM (
        SELECT zone_code, feed, timestamp_utc, reading_value FROM ({LATEST_MEASUREMENTS})
        UNION ALL SELECT zone_code, 'generation', reading_time, value_mw FROM {latest_revisions_sql(ACTUAL_READINGS)}
    ) GROUP BY ALL
"""

FEED_REFETCH_PLAN = f"""
    WITH horizons(feed, first_time, end_time) AS (
        VALUES ('prices', TIMESTAMP '2025-12-30', TIMESTAMP '2026-03-31'),
            ('weather', TIMESTAMP '2025-12-30', TIMESTAMP '2026-03-31'),
            ('generation', TIMESTAMP '2025-12-29 22:00', TIMESTAMP '2026-03-29 22:00'),
            ('carbon', TIMESTAMP '2025-12-30 21:00', TIMESTAMP '2026-03-30 21:00')
    ),
    covered AS MATERIALIZED (
        SELECT zone_code, feed, date_trunc('hour', timestamp_utc) AS hour
        FROM (
            SELECT zone_code, feed, timestamp_utc, reading_value FROM ({LATEST_MEASUREMENTS})
            UNION ALL SELECT zone_code, 'generation', reading_time, value_mw FROM {latest_revisions_sql(ACTUAL_READINGS)}
        ) JOIN horizons USING (feed)
        WHERE timestamp_utc >= first_time AND timestamp_utc < end_time AND reading_value IS NOT NULL
            AND (feed IN ('carbon', 'generation') OR timestamp_utc = hour)
        GROUP BY ALL HAVING count(*) = CASE feed WHEN 'weather' THEN 2 WHEN 'carbon' THEN 4 ELSE count(*) END
    ),
    clock AS (
        SELECT zone_code, feed, unnest(range(first_time, end_time, INTERVAL 1 HOUR)) AS hour
        FROM (SELECT zone_code FROM feed_payloads UNION SELECT zone_code FROM generation_readings), horizons
    ),
    uncovered AS (
        SELECT *, hour - to_hours(row_number() OVER (PARTITION BY zone_code, feed ORDER BY hour)) AS run
        FROM clock ANTI JOIN covered USING (zone_code, feed, hour)
        LEFT JOIN (SELECT zone_code, hour, count(*) AS feeds FROM covered GROUP BY ALL) USING (zone_code, hour)
    )
    SELECT zone_code, feed, min(hour) AS request_start, max(hour) + INTERVAL 1 HOUR AS request_end,
        count(*) AS missing_hours, count(*) FILTER (feeds = 3) AS blocked_hours
    FROM uncovered GROUP BY zone_code, feed, run
"""

_TYPE_PIVOT_COLUMNS = ", ".join(
    f"max(value_mw) FILTER (production_type = '{name}') AS {column}"
    for name, column in PRODUCTION_TYPES.items()
)

ACTUAL_GENERATION_WIDE = f"""
    SELECT zone_code, reading_time, {_TYPE_PIVOT_COLUMNS},
        sum(value_mw) FILTER (production_type NOT IN {tuple(PRODUCTION_TYPES)}) AS unlisted_mw
    FROM {latest_revisions_sql(ACTUAL_READINGS)} GROUP BY ALL
"""

GENERATION_MIX_HOURLY = hourly_mix(latest_revisions_sql(ACTUAL_READINGS))

_FEED_ROWS = " UNION ALL ".join(f"""
    SELECT '{feed}' AS feed, zone_code, time_text, timestamp_utc, [{", ".join(columns)}] AS cells
    FROM {normalized_feed_sql(feed)}
    """ for feed, (_, columns) in _RAW_TABLES.items())

NORMALIZE_UTC = f"SELECT feed, zone_code, time_text, timestamp_utc FROM ({_FEED_ROWS})"

RAW_CSV_SCAN = f"""
    SELECT feed, zone_code, count(*) AS row_count, count(*) - count(timestamp_utc) AS unreadable_times,
        min(timestamp_utc) AS first_time, max(timestamp_utc) AS last_time,
        sum(len(cells) - list_count(cells))::BIGINT AS missing_cells, sum(list_sum(cells)) AS value_sum
    FROM ({_FEED_ROWS}) GROUP BY ALL
"""

LOOKBACK_FILTER = f"""
    SELECT feed, zone_code, count(kept) AS kept_rows, count(*) - count(kept) AS dropped_rows,
        min(kept) AS first_time, max(kept) AS last_time
    FROM (
        SELECT *, CASE WHEN timestamp_utc >= ending - to_days(span) AND timestamp_utc < ending
            THEN timestamp_utc END AS kept
        FROM ({_FEED_ROWS}) JOIN (VALUES
            ('prices', TIMESTAMP '2025-10-31 00:00:00', 91), ('weather', TIMESTAMP '2025-10-31 00:00:00', 91),
            ('generation', TIMESTAMP '2025-10-29 23:00:00', 90), ('carbon', TIMESTAMP '2025-10-30 09:30:00', 90)
        ) AS horizons (feed, ending, span) USING (feed)
    ) GROUP BY ALL
"""

CARBON_COMPLETE_HOURS = complete_carbon_hours_sql(normalized_feed_sql("carbon"))

_RENEWABLE_COLUMNS = [
    name
    for name in TYPE_COLUMNS
    if any(keyword in name for keyword in ("solar", "wind", "hydro", "biomass"))
]
_RAW_MIX = f"""
    SELECT zone_code, date_trunc('hour', g.timestamp_utc) AS timestamp_utc,
        {snap_to_zero(" + ".join(f"coalesce(avg({name}), 0)" for name in TYPE_COLUMNS))} AS total_generation,
        {snap_to_zero(" + ".join(f"coalesce(avg({name}), 0)" for name in _RENEWABLE_COLUMNS))} AS renewable_generation,
        renewable_generation / nullif(total_generation, 0) AS renewable_share
    FROM {normalized_feed_sql("generation")} AS g WHERE g.timestamp_utc IS NOT NULL GROUP BY 1, 2
"""

JOINED_RAW_FEEDS = joined_feeds_sql(
    normalized_feed_sql("prices"),
    normalized_feed_sql("weather"),
    _RAW_MIX,
    normalized_feed_sql("carbon"),
)

FEED_OVERLAP = f"""
    WITH events AS (
        SELECT zone_code, feed AS kind, date_trunc('hour', timestamp_utc) AS moment FROM ({_FEED_ROWS})
        WHERE feed = 'generation' OR (feed <> 'carbon' AND timestamp_utc = date_trunc('hour', timestamp_utc))
        UNION ALL SELECT zone_code, 'any', NULL FROM ({_FEED_ROWS})
        UNION ALL SELECT zone_code, 'carbon', timestamp_utc FROM ({CARBON_COMPLETE_HOURS})
        UNION ALL SELECT zone_code, unnest(['joined', fate]), timestamp_utc FROM {JOINED_RAW_FEEDS}
    )
    SELECT zone_code,
        count(DISTINCT moment) FILTER (kind = 'prices') AS price_hours,
        count(DISTINCT moment) FILTER (kind = 'weather') AS weather_hours,
        count(DISTINCT moment) FILTER (kind = 'generation') AS generation_hours,
        count(DISTINCT moment) FILTER (kind = 'carbon') AS carbon_hours,
        count(DISTINCT moment) FILTER (kind = 'joined') AS shared_hours,
        count(*) FILTER (kind = 'joined') AS joined_rows,
        count(*) FILTER (kind = 'incomplete') AS incomplete_rows,
        count(*) FILTER (kind = 'quarantined') AS quarantined_rows,
        count(*) FILTER (kind = 'loaded') AS loaded_rows
    FROM events GROUP BY ALL
"""

QUARANTINED_HOURS = f"""
    SELECT zone_code, timestamp_utc, count(*) AS complete_rows, if(count(*) > 1, 'unique_hour', concat_ws(',',
        CASE WHEN min(renewable_share) NOT BETWEEN 0 AND 1 THEN 'share_range' END,
        CASE WHEN min(carbon_intensity_gco2_kwh) < 0 THEN 'carbon_nonnegative' END,
        CASE WHEN min(renewable_generation) < 0 THEN 'renewable_nonnegative' END,
        CASE WHEN min(total_generation) <= 0 THEN 'total_positive' END)) AS reason
    FROM {JOINED_RAW_FEEDS} WHERE fate = 'quarantined' GROUP BY zone_code, timestamp_utc
"""
