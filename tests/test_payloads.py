"""The malformed responses in these tests are synthetic."""

import json

from loadshift.operators.payloads import (
    audit_carbon,
    decode_payloads,
    get_latest_readings,
)
from tests import rows as r
from tests.rows import at, make_footprint, to_iso, series

VALID_CARBON_BODY = [make_footprint(series([to_iso(0), 1]))]

CARBON_CASES = [
    ("ok", VALID_CARBON_BODY, {"content_type": "Application/JSON; charset=utf-8"}),
    ("ok", json.dumps(VALID_CARBON_BODY, indent=2) + "\n", {}),
    ("ok", [make_footprint(series([to_iso(0), -1], [to_iso(0), 2]))], {}),
    (
        "ok",
        [
            make_footprint(
                series([to_iso(0), None]),
                series("junk", valid=False),
                series(values=None),
            )
        ],
        {},
    ),
    ("http_error", VALID_CARBON_BODY, {"http_status": 400}),
    ("not_json", VALID_CARBON_BODY, {"content_type": None}),
    ("not_json", "<html>Please sign in</html>", {}),
    ("not_json", json.dumps(VALID_CARBON_BODY)[:-1], {}),
    ("not_json", json.dumps(VALID_CARBON_BODY) + " trailing", {}),
    ("not_json", json.dumps(VALID_CARBON_BODY) + ",1]", {}),
    ("not_json", json.dumps(VALID_CARBON_BODY) * 2, {}),
    ("not_list", [], {}),
    ("not_list", VALID_CARBON_BODY[0], {}),
    ("footprint_count", VALID_CARBON_BODY * 2, {}),
    ("footprint_count", VALID_CARBON_BODY, {"zone_code": "a-1"}),
    ("footprint_count", [None], {}),
    ("no_series", [make_footprint(series=series([to_iso(0), 1]))], {}),
    (
        "no_complete_series",
        [
            make_footprint(
                series([to_iso(0), 1], valid="true"), series([to_iso(0), 1], valid=1)
            )
        ],
        {},
    ),
    (
        "no_complete_series",
        [make_footprint(series([to_iso(0), 1], zone_status="Complete"))],
        {},
    ),
    *(
        ("bad_pair", [make_footprint(series([to_iso(1), 1], entry))], {})
        for entry in (
            [to_iso(0)],
            [to_iso(0), 1, 2],
            ["noon", 1],
            [to_iso(0), "high"],
            [to_iso(0), "NaN"],
            [to_iso(0), True],
            4,
            None,
        )
    ),
    ("bad_pair", [make_footprint(series(values="none"))], {}),
    ("empty_or_negative", [make_footprint(series())], {}),
    (
        "empty_or_negative",
        [make_footprint(series([to_iso(0), 2], [to_iso(0), "-1"]))],
        {},
    ),
]


def test_carbon_audit_returns_first_matching_verdict(spark):
    payloads = [
        r.make_payload(n, "carbon", body, **overrides)
        for n, (_, body, overrides) in enumerate(CARBON_CASES)
    ]
    audit_df = audit_carbon(r.table(spark, "feed_payloads", payloads))
    assert r.values(audit_df, "payload_id", "verdict", "reading_count") == [
        (n, verdict, 1 if verdict == "ok" else None)
        for n, (verdict, _, _) in enumerate(CARBON_CASES)
    ]


def test_carbon_deduplication_keeps_last_value_across_series_and_timestamp_formats(
    spark,
):
    body = [
        make_footprint(
            series([to_iso(0), 1], [to_iso(1), "2.5"]),
            series(["2024-06-03 02:00+02:00", None]),
        )
    ]
    decoded_df = decode_payloads(
        r.table(spark, "feed_payloads", [r.make_payload(1, "carbon", body)])
    )
    assert r.values(decoded_df, "timestamp_utc", "carbon_intensity_gco2_kwh") == [
        (at(0), None),
        (at(1), 2.5),
    ]


def test_invalid_payloads_and_timestamps_have_rejection_reason(spark):
    payloads = [
        r.make_payload(
            1,
            "prices",
            r.make_price_body(("later", 1), (to_iso(0), -0.5)),
            http_status=500,
        ),
        r.make_payload(2, "prices", {"Prices": {}}),
        r.make_payload(3, "prices", r.make_price_body()),
        r.make_payload(4, "weather", r.make_weather_body([to_iso(0)], [1, 2], [1])),
        r.make_payload(5, "weather", {"hourly": {"time": []}}),
        r.make_payload(6, "weather", None),
    ]
    decoded_df = decode_payloads(r.table(spark, "feed_payloads", payloads))
    assert r.values(
        decoded_df, "payload_id", "element_index", "time_text", "reason"
    ) == [
        (1, 0, "later", "unreadable_time"),
        (1, 1, None, None),
        (2, None, None, "no_price_list"),
        (4, None, None, "uneven_arrays"),
        (5, None, None, "missing_array"),
        (6, None, None, "not_json"),
    ]


def test_latest_reading_is_selected_by_fetch_time_then_payload_id_then_element_index(
    spark,
):
    payloads = [
        r.make_payload(
            9,
            "prices",
            r.make_price_body(
                (to_iso(0), 1), (to_iso(1), 1), (to_iso(2), 1), (to_iso(2), 2)
            ),
            fetched=0,
        ),
        r.make_payload(2, "prices", r.make_price_body((to_iso(0), None)), fetched=1),
        r.make_payload(8, "prices", r.make_price_body((to_iso(1), 8)), fetched=0),
    ]
    latest_df = get_latest_readings(
        decode_payloads(r.table(spark, "feed_payloads", payloads)), "prices"
    )
    assert r.values(latest_df, "timestamp_utc", "electricity_price") == [
        (at(0), None),
        (at(1), 1),
        (at(2), 2),
    ]


def test_duplicate_json_keys_keep_last_value_in_new_session(spark):
    def dump_with_duplicate_key(body: object, key: str) -> str:
        return json.dumps(body).replace(f'"{key}":', f'"{key}": "first", "{key}":')

    bodies = [
        ("prices", dump_with_duplicate_key(r.make_price_body((to_iso(0), 2)), "price")),
        (
            "weather",
            dump_with_duplicate_key(
                r.make_weather_body([to_iso(0)], [3], [4]), "hourly"
            ),
        ),
        ("carbon", dump_with_duplicate_key(VALID_CARBON_BODY, "valid")),
        ("carbon", dump_with_duplicate_key(VALID_CARBON_BODY, "valid") + " trailing"),
    ]
    payloads_df = r.table(
        spark.newSession(),
        "feed_payloads",
        (r.make_payload(n, *body) for n, body in enumerate(bodies)),
    )
    value_expr = (
        "coalesce(electricity_price, wind_speed, carbon_intensity_gco2_kwh) AS value"
    )
    decoded_rows = r.values(
        decode_payloads(payloads_df).selectExpr("*", value_expr),
        "payload_id",
        "value",
        "reason",
    )
    assert decoded_rows == [
        (0, 2, None),
        (1, 3, None),
        (2, 1, None),
        (3, None, "not_json"),
    ]
