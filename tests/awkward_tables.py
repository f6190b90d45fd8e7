"""Small versions of all input tables, covering edge cases. All malformed strings are synthetic."""

from datetime import date, datetime
from itertools import product
from pathlib import Path

from tests import rows as r
from tests.rows import NAN, at, to_iso

SPECIAL_CHARS_ZONE = ' Ü-"odd", zone\n2 '
SPRING = datetime(2024, 3, 29)
AUTUMN = datetime(2024, 10, 25)


def write_edge_case_tables(data_dir: Path) -> None:
    tables = {
        "hourly_data": _make_history(),
        "hourly_staging": _staging(),
        "feed_payloads": _make_payloads(),
        "generation_readings": _make_readings(),
        **_make_raw_feeds(),
        **_make_loads(),
        "power_markets": [
            {"market_code": "A", "time_zone": "Asia/Kolkata"},
            {"market_code": "B", "time_zone": "America/New_York"},
            {"market_code": "C", "time_zone": None},
        ],
    }
    for name, rows in tables.items():
        r.write_table(data_dir / f"{name}.parquet", name, rows)


def _make_history() -> list[dict]:
    dst_transition_hours = [
        at(n, start) for start in (SPRING, AUTUMN) for n in range(110) if n != 90
    ]
    return [
        *r.generate_realistic_hours(
            "A-1", (at(n) for n in range(420) if n % 140 not in (60, 61, 99))
        ),
        *r.generate_realistic_hours("B-1", dst_transition_hours, seed=1),
        *r.generate_realistic_hours(
            "B-2", (at(n) for n in range(96) if n % 24 not in (11, 17)), seed=2
        ),
        *r.generate_realistic_hours(
            SPECIAL_CHARS_ZONE, (at(n) for n in range(0, 60, 2)), seed=3
        ),
        *r.generate_realistic_hours(
            "OLD",
            (at(n, datetime(1969, 12, 30)) for n in range(100) if n != 40),
            seed=4,
        ),
        *(r.hour(n, price=0.07, zone="C-flat") for n in range(300, 420)),
        *(
            r.hour(n, price=0.1, carbon=100.0 + n % 24, zone="C-flat-price")
            for n in range(48)
        ),
        *(
            r.hour(n, price=(n % 4 - 1) / 10, carbon=10.0 * (n % 2), zone="C-ties")
            for n in range(72)
        ),
        r.hour(5, zone="D-one"),
        r.hour(5, price=-0.2, zone="D-two"),
        r.hour(6, price=0.0, carbon=0.0, zone="D-two"),
    ]


def _staging() -> list[dict]:
    invalid_overrides = [
        {"price": NAN},
        {"renewable_share": NAN},
        {"renewable_share": 1.01},
        {"carbon": -1.0, "total_generation": 0.0},
        {"renewable_generation": -0.5, "wind_speed": None},
    ]
    return [
        r.make_staged_row(1, 0, price=-5.0, carbon=1.0, received=9),
        r.make_staged_row(2, 0, batch_id=2, price=0.3, received=2),
        r.make_staged_row(3, 60, batch_id=2, price=0.2, received=2),
        r.make_staged_row(4, 60, batch_id=3, price=0.4, received=2),
        r.make_staged_row(5, 60, batch_id=3, price=0.4, received=2),
        r.make_staged_row(6, 7, zone="NEW-1", received=9),
        r.make_staged_row(7, None, batch_id=4, zone="EMPTY-1", renewable_share=None),
        r.make_staged_row(8, None, batch_id=4, zone="EMPTY-1", renewable_share=NAN),
        *(
            r.make_staged_row(10 + n, n, batch_id=5, received=99, **overrides)
            for n, overrides in enumerate(invalid_overrides)
        ),
        *(
            r.make_staged_row(
                100 + n, 900 + n, batch_id=6, received=2000, price=-1.0, carbon=0.0
            )
            for n in range(60)
        ),
    ]


def _make_payloads() -> list[dict]:
    timestamps = [to_iso(n) for n in range(8)]
    quarter_hour_points = [[to_iso(n / 4), 200 + n % 7] for n in range(32)]
    bodies = [
        (
            "prices",
            r.make_price_body(
                *((timestamp, n / 100 - 0.02) for n, timestamp in enumerate(timestamps))
            ),
        ),
        (
            "prices",
            r.make_price_body(
                ("soon", 1),
                (timestamps[0], 0.5),
                ("2024-06-03T02:00+02:00", 0.6),
                (timestamps[1], "0.7"),
            ),
        ),
        (
            "prices",
            {
                "Prices": [
                    None,
                    3,
                    {"price": 1},
                    {"readingDate": to_iso(20), "price": True},
                ]
            },
        ),
        ("prices", {"prices": []}),
        (
            "weather",
            r.make_weather_body(
                timestamps, [1, 2.5, None, 4, 5, 6, 7, 8], [0, 1, 2, 3, 4, 5, 6, 1e2]
            ),
        ),
        ("weather", r.make_weather_body([None, to_iso(30)], [1, "2"], [1, [2]])),
        ("weather", r.make_weather_body(timestamps, [1], [1])),
        ("weather", r.make_weather_body([], [], [])),
        ("carbon", [r.make_footprint(r.series(*quarter_hour_points))]),
        (
            "carbon",
            [
                r.make_footprint(
                    r.series(
                        [to_iso(40), -1], [to_iso(40), "12.5"], [to_iso(41), None]
                    ),
                    r.series(3, valid=1),
                )
            ],
        ),
        ("carbon", [r.make_footprint(r.series([to_iso(0), 1, 2]))]),
        ("carbon", [r.make_footprint(r.series([to_iso(0), 5]), zone="B-1"), 7, None]),
        *product(
            ("prices", "weather", "carbon"),
            (None, "", "<html>", '{"Prices": [', "[]", "{}", "null"),
        ),
    ]
    return [r.make_payload(n, feed, body) for n, (feed, body) in enumerate(bodies)]


def _make_readings() -> list[dict]:
    base_generation = {
        "Solar": 30.0,
        "Fossil Gas": 50.0,
        "solar": 4.0,
        'Wind, `near` "shore".1': 6.0,
        "ZONE_CODE": 1.0,
    }
    return [
        *(
            r.make_reading(n / 2, production_type, value + n, fetched=9)
            for n in range(14)
            for production_type, value in base_generation.items()
        ),
        r.make_reading(0, "Solar", None, fetched=10),
        r.make_reading(1, "Solar", NAN, fetched=9),
        r.make_reading(1, "Fossil Gas", 999.0, fetched=9, measure_name=None),
        r.make_reading(
            1, "Fossil Gas", 5.0, fetched=20, measure_name="Actual Consumption"
        ),
        r.make_reading(2.0001, "Hydro Pumped Storage", -3.0, fetched=9),
        r.make_reading(3, "Solar", 1.0, fetched=51),
        *[r.make_reading(4, "Solar", 2.0, fetched=52.01)] * 2,
        r.make_reading(7, "Solar", 0.0, fetched=9),
        r.make_reading(9, "Waste", NAN, fetched=9),
        r.make_reading(10, "Nuclear", 8.0, fetched=500),
        r.make_reading(0, "Solar", 1.0, zone_code=SPECIAL_CHARS_ZONE),
    ]


def _make_raw_feeds() -> dict[str, list[dict]]:
    carbon_column = "carbon_intensity_gco2_kwh"
    malformed_timestamps = (
        None,
        "",
        " 2024-06-03T00:00Z",
        "2024-02-30T00:00",
        "2024-06-03",
        'a,"b"\nc',
    )
    horizon_boundaries = (
        "2025-08-01T00:00",
        "2025-08-01T09:29:59Z",
        "2025-10-30T00:00+01:00",
        "2025-10-31T00:00",
    )
    return r.merged(
        *(
            r.make_raw_hour(n, price=n % 3 / 10, carbon=0.1 * (n % 5))
            for n in range(14)
        ),
        r.make_raw_hour(0, zone=SPECIAL_CHARS_ZONE),
        r.make_raw_hour(20, carbon=-9999.0),
        {
            "raw_prices": [
                r.raw(1, electricity_price=0.1),
                r.raw(2, electricity_price=NAN),
                r.raw(3.5, electricity_price=9.0),
                r.raw(0, "ONLY-PRICES", electricity_price=None),
                *(
                    r.raw(timestamp, electricity_price=1e-7)
                    for timestamp in (*malformed_timestamps, *horizon_boundaries)
                ),
            ],
            "raw_weather": [
                r.raw("2024-06-03T06:30+05:30", wind_speed=1.0, solar_radiation=2.0),
                r.raw(4, wind_speed=3.0),
                r.raw("never", "NO-TIMES", wind_speed=3.0),
            ],
            "raw_generation": [
                r.raw(5.1, solar=NAN, wind_onshore=5.0, other_renewable=7.0),
                r.raw(6.1, waste=-80.0),
                r.raw(7.1, waste=-100.0),
                r.raw(8.1, hydro_pumped_storage=-30.0),
                *(
                    r.raw(timestamp, nuclear=1.0)
                    for timestamp in (*malformed_timestamps, *horizon_boundaries)
                ),
            ],
            "raw_carbon_intensity": [
                r.raw("2024-06-03 08:00:00.000-01:00", **{carbon_column: 0.4}),
                r.raw(10.9, **{carbon_column: NAN}),
                *(
                    r.raw(timestamp, **{carbon_column: 5.0})
                    for timestamp in (*malformed_timestamps, *horizon_boundaries)
                ),
            ],
        },
    )


def _make_loads() -> dict[str, list[dict]]:
    zones = ("A-1", "B-1", "B-2", "C-flat", "C-ties", "D-one", "NOWHERE", None)
    local_times = (
        (date(2024, 6, 3), 7),
        (date(2024, 6, 16), 19),
        (date(2024, 10, 27), 2),
        (date(2024, 3, 31), 2),
        (date(2024, 6, 3), 24),
        (date(2024, 6, 4), -1),
        (None, 3),
        (date(2024, 6, 3), None),
    )
    requests = (
        ("Dishwasher", None, "Lowest cost"),
        ("dishwasher ", None, "lowest cost"),
        (None, 100.0, "Lowest carbon"),
        ("EV charging", 0.09, None),
        ("EV charging", NAN, "Balanced"),
    )
    plans = [
        {
            "plan_id": n,
            "household_id": n % 7 or None,
            "zone_code": zone,
            "requested_at": at(0),
            "date_local": day,
            "hour_local": hour,
            "device": device,
            "energy_kwh": kwh,
            "priority": priority,
        }
        for n, (zone, (day, hour), (device, kwh, priority)) in enumerate(
            product(zones, local_times, requests)
        )
    ]
    load_cases = list(product(zones, (2.5, 0.0, -1.0, NAN, None), (3, -1, None)))
    return {
        "device_plans": plans + plans[::3],
        "household_loads": [
            {
                "household_id": n % 4,
                "zone_code": zone,
                "kwh_per_run": kwh,
                "runs_per_week": runs,
            }
            for n, (zone, kwh, runs) in enumerate(load_cases * 2)
        ],
        "charging_segments": [
            {
                "segment_id": n,
                "zone_code": zone,
                "charge_kwh": kwh,
                "charges_per_week": runs,
                "households": n or None,
            }
            for n, (zone, kwh, runs) in enumerate(load_cases)
        ],
    }
