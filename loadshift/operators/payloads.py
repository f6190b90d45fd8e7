"""Decode landed HTTP responses into readings and record a rejection reason for invalid payloads.

All three feeds are decoded in one scan. Each body is parsed once and validated within its own row, so
decoding needs no shuffle and a zone with many responses does not cause data skew.
"""

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loadshift.functions import documents as doc
from loadshift.functions.clock import parse_iso_time
from loadshift.operators.relational import (
    keep_latest,
    ensure_min_parallelism,
    with_column_evaluated_once,
)
from loadshift.schemas import (
    CARBON,
    HOUR_KEY,
    PRICE,
    RADIATION,
    TIME,
    TIME_TEXT,
    WIND,
    ZONE,
)

FEED_MEASURES = {"prices": (PRICE,), "weather": (WIND, RADIATION), "carbon": (CARBON,)}
READING_MEASURES = (PRICE, WIND, RADIATION, CARBON)

# Ordering columns for readings with the same timestamp; the highest is the latest.
FETCH_ORDER = ("fetched_at", "payload_id", "element_index")

# The field values that identify a zone's global life-cycle carbon footprint.
CARBON_FOOTPRINT = {
    "footprint_type": "carbon",
    "scope": "life-cycle",
    "unit": "gCO2/kWh",
    "coverage": "global",
}


def decode_payloads(
    payloads_df: DataFrame, feeds: Sequence[str] = tuple(FEED_MEASURES)
) -> DataFrame:
    """Return one row per reading and one per rejected payload. ``reason`` is null for valid readings.

    Measures that belong to other feeds are null. Timestamps are not deduplicated across payloads.
    """
    decoded_df = _with_outcome(payloads_df, feeds).select(
        "payload_id",
        "feed",
        ZONE,
        "fetched_at",
        "outcome.refusal",
        F.inline_outer("outcome.readings"),
    )
    reason = F.coalesce("refusal", F.when(F.col(TIME).isNull(), "unreadable_time"))
    has_content = F.col("refusal").isNotNull() | F.col("element_index").isNotNull()
    return decoded_df.where(has_content).withColumn("reason", reason).drop("refusal")


def audit_carbon(payloads_df: DataFrame) -> DataFrame:
    """Return a ``verdict`` per carbon response: ``ok`` with its reading count, or its first validation error."""
    readings = F.col("outcome.readings")
    return _with_outcome(payloads_df, ["carbon"]).select(
        "payload_id",
        ZONE,
        F.coalesce("outcome.refusal", F.lit("ok")).alias("verdict"),
        F.array_size(readings).cast("long").alias("reading_count"),
    )


def get_latest_readings(readings_df: DataFrame, feed: str) -> DataFrame:
    """Return a feed's latest decoded reading for each zone and timestamp, even if its value is null."""
    measures = FEED_MEASURES[feed]
    feed_df = readings_df.where(F.col("feed") == feed).select(
        *HOUR_KEY, *FETCH_ORDER, *measures
    )
    return keep_latest(feed_df, HOUR_KEY, FETCH_ORDER).drop(*FETCH_ORDER)


def unpivot_measures(readings_df: DataFrame) -> DataFrame:
    """Unpivot decoded readings to ``measure_name`` and ``reading_value``. A weather reading yields two rows."""

    def build_measure_array(measures: Sequence[str]) -> Column:
        return F.array(
            *(
                F.struct(
                    F.lit(name).alias("measure_name"),
                    F.col(name).alias("reading_value"),
                )
                for name in measures
            )
        )

    feed_arrays = (
        F.when(F.col("feed") == feed, build_measure_array(names))
        for feed, names in FEED_MEASURES.items()
    )
    return readings_df.select(
        *HOUR_KEY, *FETCH_ORDER, F.inline(F.coalesce(*feed_arrays))
    )


def _with_outcome(payloads_df: DataFrame, feeds: Sequence[str]) -> DataFrame:
    """Add an ``outcome`` struct with either a rejection reason (``refusal``) or an array of ``readings``."""
    decoders = {
        "prices": _decode_prices,
        "weather": _decode_weather,
        "carbon": _decode_carbon,
    }
    doc.allow_duplicate_keys(payloads_df.sparkSession)
    df = ensure_min_parallelism(payloads_df.where(F.col("feed").isin(*feeds)))
    df = df.withColumn("document", doc.parse_json_document(F.col("body")))
    for feed in feeds:
        df = decoders[feed](df, F.when(F.col("feed") == feed, F.col("document")))
    feed_outcome = F.coalesce(
        *(F.when(F.col("feed") == feed, F.col(f"{feed}_outcome")) for feed in feeds)
    )
    return with_column_evaluated_once(df, "outcome", feed_outcome)


def _outcome(rejection_reason: Column, readings: Column) -> Column:
    return F.struct(
        rejection_reason.alias("refusal"),
        F.when(rejection_reason.isNull(), readings).alias("readings"),
    )


def _build_reading(
    index: Column, time_text: Column, values: dict[str, Column]
) -> Column:
    """Build one element of ``readings``. The raw timestamp string is kept only to diagnose parse failures."""
    null_value = F.lit(None).cast("double")
    measures = [values.get(name, null_value).alias(name) for name in READING_MEASURES]

    def build_struct(timestamp: Column) -> Column:
        unparsed_text = F.when(timestamp.isNull(), time_text).alias(TIME_TEXT)
        return F.struct(
            timestamp.alias(TIME),
            index.alias("element_index"),
            *measures,
            unparsed_text,
        )

    return doc.bind_once(doc.bind_once(time_text, parse_iso_time), build_struct)


def _decode_prices(rows: DataFrame, document: Column) -> DataFrame:
    def parse_reading(record: Column, index: Column) -> Column:
        price = doc.number(doc.get_json_value(record, "$.price"))
        return _build_reading(
            index, doc.get_json_text(record, "$.readingDate"), {PRICE: price}
        )

    extracted_df = rows.withColumn("records", doc.get_json_array(document, "$.Prices"))
    rejection_reason = F.when(document.isNull(), "not_json").when(
        F.isnull("records"), "no_price_list"
    )
    return extracted_df.withColumn(
        "prices_outcome",
        _outcome(rejection_reason, F.transform("records", parse_reading)),
    )


def _decode_weather(rows: DataFrame, document: Column) -> DataFrame:
    def parse_reading(raw_time: Column, index: Column) -> Column:
        values = {
            WIND: doc.number(F.get("winds", index)),
            RADIATION: doc.number(F.get("radiations", index)),
        }
        return _build_reading(index, doc.get_json_text(raw_time), values)

    fields = {
        "times": "time",
        "winds": "wind_speed_10m",
        "radiations": "shortwave_radiation",
    }
    extracted_df = rows.withColumns(
        {
            name: doc.get_json_array(document, f"$.hourly.{field}")
            for name, field in fields.items()
        }
    )
    time_count, wind_count, radiation_count = map(F.array_size, fields)
    rejection_reason = (
        F.when(document.isNull(), "not_json")
        .when(
            time_count.isNull() | wind_count.isNull() | radiation_count.isNull(),
            "missing_array",
        )
        .when(
            (time_count != wind_count) | (time_count != radiation_count),
            "uneven_arrays",
        )
    )
    return extracted_df.withColumn(
        "weather_outcome",
        _outcome(rejection_reason, F.transform("times", parse_reading)),
    )


def _decode_carbon(rows: DataFrame, document: Column) -> DataFrame:
    extracted_df = (
        rows.withColumn("footprints", doc.get_json_array(document))
        .withColumn("own", F.filter("footprints", _is_expected_footprint))
        .withColumn(
            "complete",
            F.filter(
                doc.get_json_array(F.get("own", 0), "$.series"), _is_complete_series
            ),
        )
        .withColumn(
            "pairs",
            F.transform(
                F.flatten(F.transform("complete", _entries)), _parse_carbon_reading
            ),
        )
        .withColumn("kept", _deduplicate_by_timestamp(F.col("pairs")))
    )
    is_json = F.coalesce(
        F.lower("content_type").contains("application/json"), F.lit(False)
    )
    rejection_reason = (
        F.when(F.col("http_status") >= 400, "http_error")
        .when(~is_json | document.isNull(), "not_json")
        .when(F.isnull("footprints") | (F.size("footprints") == 0), "not_list")
        .when(F.size("own") != 1, "footprint_count")
        .when(F.isnull("complete"), "no_series")
        .when(F.size("complete") == 0, "no_complete_series")
        .when(F.exists("pairs", lambda pair: pair[TIME].isNull()), "bad_pair")
        .when(
            (F.size("kept") == 0)
            | F.exists("kept", lambda reading: reading[CARBON] < 0),
            "empty_or_negative",
        )
    )
    return extracted_df.withColumn(
        "carbon_outcome", _outcome(rejection_reason, F.col("kept"))
    )


def _is_expected_footprint(footprint: Column) -> Column:
    expected = {**CARBON_FOOTPRINT, "zone": F.col(ZONE)}
    return reduce(
        operator.and_,
        (
            doc.get_json_text(footprint, f"$.{name}") == value
            for name, value in expected.items()
        ),
    )


def _is_complete_series(series: Column) -> Column:
    is_complete = doc.get_json_text(series, "$.zone_status") == "complete"
    return is_complete & doc.is_json_true(doc.get_json_value(series, "$.valid"))


def _entries(series: Column) -> Column:
    """Return a series' entries, with non-array entries as null. A non-array ``values`` yields one null entry."""
    entries = F.try_variant_get(series, "$.values", "array<array<variant>>")
    is_missing = doc.get_json_text(series, "$.values").isNull()
    return F.coalesce(
        entries, F.when(is_missing, F.array()).otherwise(F.array(F.lit(None)))
    )


def _parse_carbon_reading(entry: Column, index: Column) -> Column:
    """Parse a ``[time, value]`` entry into a reading, or return null if the entry is malformed."""

    def build_if_valid(value: Column) -> Column:
        is_valid_pair = (F.size(entry) == 2) & (
            value.isNotNull() | F.is_variant_null(F.get(entry, 1))
        )
        return F.when(
            is_valid_pair,
            _build_reading(index, doc.get_json_text(F.get(entry, 0)), {CARBON: value}),
        )

    return doc.bind_once(doc.parse_json_number(F.get(entry, 1)), build_if_valid)


def _deduplicate_by_timestamp(readings: Column) -> Column:
    """Keep the last reading per timestamp. Relies on the structs sorting by timestamp, then element index."""
    return doc.bind_once(
        F.sort_array(readings),
        lambda sorted_readings: F.filter(
            sorted_readings,
            lambda reading, index: ~reading[TIME].eqNullSafe(
                F.get(sorted_readings, index + 1)[TIME]
            ),
        ),
    )
