import math

import numpy as np
import pyarrow as pa
import pytest

from loadshift.operators import sketches
from loadshift.queries import exploration
from loadshift.sources.tables import read_table


def assert_rank_is_close(estimate: float, values, q: float) -> None:
    sorted_values = np.sort(values)
    last_index = len(values) - 1
    assert (
        sorted_values[math.floor((q - 0.01) * last_index)]
        <= estimate
        <= sorted_values[math.ceil((q + 0.01) * last_index)]
    )


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_approx_thresholds_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    hourly_pdf = read_table(spark, data_dir, "hourly_data").toArrow().to_pandas()
    groupings = {
        "zone": hourly_pdf.zone_code,
        "market": hourly_pdf.zone_code.str.split("-").str[0],
        "all": ["all"] * len(hourly_pdf),
    }
    scopes = {
        (kind, code): pdf
        for kind, keys in groupings.items()
        for code, pdf in hourly_pdf.groupby(np.array(keys))
    }

    estimates = exploration.approx_quartile_thresholds(spark, data_dir).collect()
    assert sorted((row.scope_kind, row.scope_code) for row in estimates) == sorted(
        scopes
    )
    for kind, code, count, price, carbon in estimates:
        assert count == len(scopes[kind, code])
        assert_rank_is_close(price, scopes[kind, code].electricity_price, 0.25)
        assert_rank_is_close(carbon, scopes[kind, code].carbon_intensity_gco2_kwh, 0.25)


@pytest.mark.parametrize("data", ["awkward_dir", "sample_dir"])
def test_approx_generation_quartiles_are_within_rank_error_bound(spark, request, data):
    data_dir = request.getfixturevalue(data)
    readings_pdf = (
        read_table(spark, data_dir, "generation_readings").toArrow().to_pandas()
    )
    generation_pdf = readings_pdf[
        readings_pdf.measure_name != "Actual Consumption"
    ].dropna(subset="value_mw")
    groups = dict(
        iter(
            generation_pdf.groupby(
                [generation_pdf.zone_code.str.split("-").str[0], "production_type"]
            ).value_mw
        )
    )

    estimates = exploration.approx_generation_quartiles(spark, data_dir).collect()
    assert len(estimates) == len(groups)
    for market, production_type, count, min_mw, *quartiles, max_mw in estimates:
        values = groups[market, production_type]
        assert (count, min_mw, max_mw) == (len(values), values.min(), values.max())
        for estimate, q in zip(quartiles, (0.25, 0.5, 0.75)):
            assert_rank_is_close(estimate, values, q)


def assert_coverage_is_close(estimates, readings_pdf) -> None:
    readings_by_day = dict(
        iter(
            readings_pdf.assign(hour=readings_pdf.reading_time.dt.hour).groupby(
                readings_pdf.reading_time.dt.date
            )
        )
    )
    keys = (
        ["zone_code"],
        ["zone_code", "hour"],
        ["zone_code", "reading_time", "production_type", "measure_name"],
    )
    assert len(estimates) == len(readings_by_day)
    for day, count, *distinct_counts in estimates:
        assert count == len(readings_by_day[day])
        assert distinct_counts == pytest.approx(
            [len(readings_by_day[day].drop_duplicates(key)) for key in keys],
            rel=0.05,
            abs=2,
        )


def test_approx_coverage_on_edge_case_data(spark, awkward_dir):
    readings_pdf = (
        read_table(spark, awkward_dir, "generation_readings").toArrow().to_pandas()
    )
    assert_coverage_is_close(
        exploration.approx_feed_coverage(spark, awkward_dir).collect(), readings_pdf
    )


def test_approx_coverage_when_cardinality_exceeds_sketch_size(spark):
    readings_df = spark.range(200_000).selectExpr(
        "concat('Z-', id % 30011) AS zone_code",
        "TIMESTAMP_NTZ '2024-06-03' + INTERVAL 1 SECOND * id AS reading_time",
        "'Solar' AS production_type",
        "if(id % 2 = 0, NULL, 'Actual Aggregated') AS measure_name",
    )
    assert_coverage_is_close(
        sketches.daily_coverage(readings_df).collect(),
        readings_df.toArrow().to_pandas(),
    )
