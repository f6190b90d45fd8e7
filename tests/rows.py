"""Builders for small test inputs. All data is synthetic."""

import json
import math
import random
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from loadshift.schemas import RAW_FEED_TABLES, TABLES, to_ddl

MONDAY = datetime(2024, 6, 3)
NAN = float("nan")

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def at(hours: float, start: datetime = MONDAY) -> datetime:
    return start + timedelta(hours=hours)


def make_arrow_table(name: str, rows: Iterable[dict]) -> pa.Table:
    schema = pa.schema(
        [
            (column, _ARROW_TYPES[data_type])
            for column, data_type in TABLES[name].items()
        ]
    )
    return pa.Table.from_pylist(list(rows), schema)


def table(spark: SparkSession, name: str, rows: Iterable[dict]) -> DataFrame:
    """Create a DataFrame with the named input table's schema, filling missing columns with null."""
    return spark.createDataFrame(make_arrow_table(name, rows), to_ddl(TABLES[name]))


def write_table(path: str | Path, name: str, rows: Iterable[dict]) -> None:
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(name, rows), path)


def values(df: DataFrame, *columns: str) -> list:
    """Collect one column as values, or several as tuples, sorted with nulls first."""
    rows = sorted(
        map(tuple, df.select(*columns).collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )
    return [row[0] for row in rows] if len(columns) == 1 else rows


def hour(
    time: float | datetime | None,
    price: float = 0.1,
    carbon: float = 300.0,
    zone: str = "A-1",
    **other
) -> dict:
    """Build a valid hourly row. A numeric `time` is an offset in hours from `MONDAY` (midnight UTC, in summer)."""
    return {
        "zone_code": zone,
        "timestamp_utc": at(time) if isinstance(time, (int, float)) else time,
        "electricity_price": price,
        "renewable_share": 0.25,
        "renewable_generation": 25.0,
        "total_generation": 100.0,
        "carbon_intensity_gco2_kwh": carbon,
        "wind_speed": 10.0,
        "solar_radiation": 50.0,
        **other,
    }


def make_staged_row(
    staged_id: int,
    time: float | datetime | None,
    batch_id: int = 1,
    received: float = 0,
    **other
) -> dict:
    return {
        "staged_id": staged_id,
        "batch_id": batch_id,
        "received_at": at(received),
        **hour(time, **other),
    }


def generate_realistic_hours(
    zone: str, times: Iterable[datetime], seed: int = 0
) -> list[dict]:
    """Generate hourly rows whose prices have daily seasonality and autocorrelated noise."""
    rng, drift, rows = random.Random(seed), 0.0, []
    for time in times:
        drift = 0.95 * drift + rng.gauss(0, 0.008)
        share = round(rng.uniform(0.05, 0.7), 2)
        total = round(rng.uniform(800, 1200), 1)
        rows.append(
            hour(
                time,
                price=round(
                    0.06 + 0.07 * math.cos(2 * math.pi * (time.hour - 18) / 24) + drift,
                    3,
                ),
                carbon=round(520 - 400 * share + rng.gauss(0, 15)),
                zone=zone,
                renewable_share=share,
                renewable_generation=share * total,
                total_generation=total,
                wind_speed=round(rng.uniform(0, 40), 1),
                solar_radiation=round(rng.uniform(0, 600)),
            )
        )
    return rows


def make_reading(
    time: float, generation_type: str, value: float | None, fetched: float = 1, **other
) -> dict:
    return {
        "zone_code": "A-1",
        "reading_time": at(time),
        "production_type": generation_type,
        "measure_name": "Actual Aggregated",
        "value_mw": value,
        "fetched_at": at(fetched),
        **other,
    }


def make_payload(
    payload_id: int, feed: str, body: object, fetched: float = 0, **other
) -> dict:
    """Build a raw API response row. The body is JSON-encoded unless it is a string or None."""
    return {
        "payload_id": payload_id,
        "feed": feed,
        "zone_code": "A-1",
        "fetched_at": at(fetched),
        "http_status": 200,
        "content_type": "application/json",
        "body": body if body is None or isinstance(body, str) else json.dumps(body),
        **other,
    }


def to_iso(time: float) -> str:
    return at(time).isoformat() + "Z"


def make_price_body(*records: tuple[object, object]) -> dict:
    return {
        "Prices": [{"readingDate": time, "price": price} for time, price in records]
    }


def make_weather_body(times: list, wind_speeds: list, radiation_values: list) -> dict:
    return {
        "hourly": {
            "time": times,
            "wind_speed_10m": wind_speeds,
            "shortwave_radiation": radiation_values,
        }
    }


def series(*pairs: object, **other) -> dict:
    return {"valid": True, "zone_status": "complete", "values": list(pairs), **other}


def make_footprint(*series_entries: object, **other) -> dict:
    fields = {
        "footprint_type": "carbon",
        "scope": "life-cycle",
        "unit": "gCO2/kWh",
        "coverage": "global",
    }
    return {**fields, "zone": "A-1", "series": list(series_entries), **other}


def raw(time: float | str | None, zone: str = "A-1", **measures) -> dict:
    """Build a raw feed row. A numeric `time` is converted to an ISO 8601 UTC timestamp."""
    return {
        "zone_code": zone,
        "time_text": to_iso(time) if isinstance(time, (int, float)) else time,
        **measures,
    }


def make_raw_hour(
    time: int, zone: str = "A-1", price: float = 0.1, carbon: float = 300.0
) -> dict[str, list[dict]]:
    """Build the raw rows for one valid hour with a 25% renewable share, keyed by table name."""
    quarter_hours = [time + quarter / 4 for quarter in range(4)]
    return {
        "raw_prices": [raw(time, zone, electricity_price=price)],
        "raw_weather": [raw(time, zone, wind_speed=10.0, solar_radiation=50.0)],
        "raw_generation": [
            raw(offset, zone, solar=20.0, fossil_gas=60.0) for offset in quarter_hours
        ],
        "raw_carbon_intensity": [
            raw(offset, zone, carbon_intensity_gco2_kwh=carbon)
            for offset in quarter_hours
        ],
    }


def make_raw_feeds(
    spark: SparkSession, rows_by_table: dict[str, list[dict]]
) -> dict[str, DataFrame]:
    """Create the four raw feed DataFrames, keyed by feed name."""
    return {
        feed: table(spark, name, rows_by_table[name])
        for feed, name in RAW_FEED_TABLES.items()
    }


def merged(*mappings: dict[str, list[dict]]) -> dict[str, list[dict]]:
    """Merge mappings of table name to rows, concatenating the rows for each table."""
    names = dict.fromkeys(name for mapping in mappings for name in mapping)
    return {
        name: [row for mapping in mappings for row in mapping.get(name, ())]
        for name in names
    }
