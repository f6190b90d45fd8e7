"""Column names and table schemas.

Every timestamp is a ``timestamp_ntz`` in UTC, unless its name ends in ``_local``.
"""

from collections.abc import Mapping

ColumnTypes = Mapping[str, str]

ZONE = "zone_code"
TIME = "timestamp_utc"
TIME_TEXT = "time_text"

PRICE = "electricity_price"
RENEWABLE_SHARE = "renewable_share"
RENEWABLE_GENERATION = "renewable_generation"
TOTAL_GENERATION = "total_generation"
CARBON = "carbon_intensity_gco2_kwh"
WIND = "wind_speed"
RADIATION = "solar_radiation"
MEASURES = (
    PRICE,
    RENEWABLE_SHARE,
    RENEWABLE_GENERATION,
    TOTAL_GENERATION,
    CARBON,
    WIND,
    RADIATION,
)

ZONE_KEY = (ZONE,)
HOUR_KEY = (ZONE, TIME)

# Map the standard production type names used by grid operators to column names.
PRODUCTION_TYPES = {
    "Biomass": "biomass",
    "Fossil Gas": "fossil_gas",
    "Fossil Hard coal": "fossil_hard_coal",
    "Geothermal": "geothermal",
    "Hydro Pumped Storage": "hydro_pumped_storage",
    "Hydro Run-of-river": "hydro_run_of_river",
    "Nuclear": "nuclear",
    "Other renewable": "other_renewable",
    "Solar": "solar",
    "Waste": "waste",
    "Wind Offshore": "wind_offshore",
    "Wind Onshore": "wind_onshore",
}


def double_columns(*names: str) -> dict[str, str]:
    """Return a schema that maps each column name to ``double``."""
    return dict.fromkeys(names, "double")


def quoted(name: str) -> str:
    """Quote a column name with backticks so Spark treats special characters literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(schema: ColumnTypes) -> str:
    """Convert a schema to a DDL string for readers and ``CREATE TABLE``."""
    return ", ".join(f"{quoted(name)} {dtype}" for name, dtype in schema.items())


ZONE_HOUR_SCHEMA = {ZONE: "string", TIME: "timestamp_ntz"}
HOURLY_SCHEMA = ZONE_HOUR_SCHEMA | double_columns(*MEASURES)
RAW_KEY_SCHEMA = {ZONE: "string", TIME_TEXT: "string"}

EXTRACT_SCHEMA = {
    **ZONE_HOUR_SCHEMA,
    "timestamp_local": "timestamp_ntz",
    "date_local": "date",
    "hour_local": "int",
    "weekday_name_local": "string",
    **double_columns(*MEASURES),
    "is_cheap": "int",
    "is_low_carbon": "int",
    "is_cheap_and_low_carbon": "int",
    "is_clean": "int",
    "is_cheap_and_clean": "int",
    "is_negative_price": "int",
}

RAW_FEED_TABLES = {
    "prices": "raw_prices",
    "weather": "raw_weather",
    "generation": "raw_generation",
    "carbon": "raw_carbon_intensity",
}

TABLES: dict[str, ColumnTypes] = {
    "feed_payloads": {
        "payload_id": "bigint",
        "feed": "string",
        ZONE: "string",
        "fetched_at": "timestamp_ntz",
        "http_status": "int",
        "content_type": "string",
        "body": "string",
    },
    "generation_readings": {
        ZONE: "string",
        "reading_time": "timestamp_ntz",
        "production_type": "string",
        "measure_name": "string",
        "value_mw": "double",
        "fetched_at": "timestamp_ntz",
    },
    "raw_prices": RAW_KEY_SCHEMA | double_columns(PRICE),
    "raw_weather": RAW_KEY_SCHEMA | double_columns(WIND, RADIATION),
    "raw_generation": RAW_KEY_SCHEMA | double_columns(*PRODUCTION_TYPES.values()),
    "raw_carbon_intensity": RAW_KEY_SCHEMA | double_columns(CARBON),
    "hourly_data": HOURLY_SCHEMA,
    "hourly_staging": {
        "staged_id": "bigint",
        "batch_id": "bigint",
        "received_at": "timestamp_ntz",
        **HOURLY_SCHEMA,
    },
    "household_loads": {
        "household_id": "bigint",
        ZONE: "string",
        "device": "string",
        "kwh_per_run": "double",
        "runs_per_week": "int",
    },
    "device_plans": {
        "plan_id": "bigint",
        "household_id": "bigint",
        ZONE: "string",
        "requested_at": "timestamp_ntz",
        "date_local": "date",
        "hour_local": "int",
        "device": "string",
        "energy_kwh": "double",
        "priority": "string",
    },
    "charging_segments": {
        "segment_id": "bigint",
        ZONE: "string",
        "segment_name": "string",
        "charge_kwh": "double",
        "charges_per_week": "int",
        "households": "bigint",
    },
    "power_markets": {
        "market_code": "string",
        "market_name": "string",
        "time_zone": "string",
    },
}
