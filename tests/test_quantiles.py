import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loadshift.operators.flags import with_flags
from loadshift.operators.quantiles import (
    MAX_GROUP_ROWS_SETTING,
    Quantile,
    compute_quantile_brackets,
    group_quantiles,
)
from loadshift.queries import advice, advice_sql, dashboard, dashboard_sql
from tests import rows as r
from tests.comparison import assert_same_rows, run_sql

REQUESTED_QUANTILES = {
    f"q{round(100 * q)}": Quantile("x", q) for q in (0, 0.25, 0.5, 0.999, 1)
}


@pytest.fixture(scope="module")
def groups() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(1)
    return {
        "busy": rng.normal(size=60_002),
        "narrow": 400 + rng.random(9_000) * 1e-9,
        "mostly tied": np.append(np.zeros(5_000), rng.normal(size=2_000)),
        "two values": np.repeat([1.0, 2.0], 1_000),
        "constant": np.full(500, 0.1),
        "small": np.array([4.0, 1.0, 3.0, 2.0]),
        "single": np.array([7.0]),
    }


@pytest.fixture(scope="module")
def numbers(spark, groups):
    names = [name for name, values in groups.items() for _ in values]
    values = np.concatenate(list(groups.values())).tolist()
    null_count = 3_000
    columns = {
        "name": names + ["busy"] * null_count,
        "x": values + [None] * null_count,
        "id": range(len(names) + null_count),
    }
    return spark.createDataFrame(pa.table(columns)).checkpoint()


@pytest.mark.parametrize(
    "limit", [100_000, 300, 5], ids=["direct", "one pass", "two passes"]
)
def test_quantiles_are_exact_regardless_of_group_limit(numbers, groups, setting, limit):
    setting(MAX_GROUP_ROWS_SETTING, limit)
    result_rows = group_quantiles(
        numbers, ["name"], REQUESTED_QUANTILES, spread_by="id"
    ).collect()
    assert {row.name for row in result_rows} == set(groups)
    for name, *quantiles in result_rows:
        np.testing.assert_allclose(
            quantiles,
            np.quantile(groups[name], [q for _, q in REQUESTED_QUANTILES.values()]),
            rtol=1e-14,
        )


def test_brackets_limit_distinct_candidates_in_large_groups(numbers, setting):
    setting(MAX_GROUP_ROWS_SETTING, 300)
    brackets_df = compute_quantile_brackets(
        numbers, ["name"], {"median": Quantile("x", 0.5)}, passes=1, spread_by="id"
    )
    candidates_df = numbers.join(brackets_df, "name").where(
        "x BETWEEN _low_median AND _high_median"
    )
    distinct_counts = dict(
        candidates_df.groupBy("name").agg(F.count_distinct("x")).collect()
    )
    assert 0 < distinct_counts["busy"] <= 300
    assert "small" not in r.values(brackets_df, "name")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (advice.rank_windows, advice_sql.RANK_WINDOWS),
        (
            dashboard.pooled_quartile_thresholds,
            dashboard_sql.POOLED_QUARTILE_THRESHOLDS,
        ),
    ],
    ids=["per zone", "pooled"],
)
def test_queries_match_reference_sql_when_zones_exceed_group_limit(
    spark, awkward_dir, setting, query, sql
):
    setting(MAX_GROUP_ROWS_SETTING, 50)
    assert_same_rows(query(spark, awkward_dir), run_sql(sql, awkward_dir))


def test_flags_all_ties_at_quartile_threshold(spark):
    prices = {"spread": [1, 2, 3, 4], "tied": [1, 1, 1, 9], "alone": [7]}
    hourly_rows = [
        r.hour(n, price=price, zone=zone)
        for zone, values in prices.items()
        for n, price in enumerate(values)
    ]
    flagged_df = with_flags(r.table(spark, "hourly_data", hourly_rows))
    totals_df = flagged_df.groupBy("zone_code", "cheap_price_threshold").sum("is_cheap")
    assert sorted(map(tuple, totals_df.collect())) == [
        ("alone", 7, 1),
        ("spread", 1.75, 1),
        ("tied", 1, 3),
    ]
