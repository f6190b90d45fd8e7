"""Exact, linearly interpolated quantiles for groups of any size.

An exact quantile requires sorting a group's values in a single task. Groups are therefore counted first,
and only those within a row limit are collected directly. For a larger group, sketches find a bracket
(a lower and an upper bound) that contains the quantile and no more values than the limit. Clamping all
values to the bracket preserves the quantile and leaves few distinct values to count.
"""

import math
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loadshift.operators.relational import join_lookup
from loadshift.schemas import TIME
from loadshift.session import get_int_setting
from loadshift.sources.scratch import materialize

MAX_GROUP_ROWS_SETTING = "spark.loadshift.quantiles.maxGroupRows"
DEFAULT_MAX_GROUP_ROWS = 250_000

# Each narrowing pass splits a bracket into equal-frequency slices and keeps the slice containing the
# target ranks, plus a margin on both sides. The sketch's rank error is less than half a slice.
_NUM_SLICES = 2048
_MARGIN_SLICES = 2
_SKETCH_ACCURACY = 4 * _NUM_SLICES
_SHRINK_PER_PASS = _NUM_SLICES / (2 * _MARGIN_SLICES + 4)

_UNBOUNDED_BRACKET = ("double(NULL)", "double(NULL)")


class Quantile(NamedTuple):
    """The value at position ``q * (n - 1)`` among the ``n`` sorted non-null values of a column."""

    column: str
    q: float


def group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    *aggregates: Column,
    spread_by: str = TIME,
    largest_group: int | None = None,
) -> DataFrame:
    """Return one row per group with the given aggregates and one column per requested quantile.

    Eagerly runs a job to find the maximum group size, unless ``largest_group`` gives an upper bound. ``spread_by``
    names the column used for salting, which should vary within a group. With no keys, the whole table is one group.
    """
    passes = _passes_needed(df, largest_group or get_max_group_size(df, keys))
    return _aggregate_quantiles(df, keys, quantiles, aggregates, passes, spread_by)


def with_group_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    largest_group: int | None = None,
) -> DataFrame:
    """Add each group's quantiles as columns to its hourly rows.

    Within the row limit this takes one shuffle, which downstream steps on the same keys reuse. Pass
    ``largest_group`` if an upper bound is known, to skip the job that computes group sizes.
    """
    passes = _passes_needed(df, largest_group or get_max_group_size(df, keys))
    if passes:
        return join_lookup(
            df, _aggregate_quantiles(df, keys, quantiles, (), passes, TIME), keys, TIME
        )
    group_window = Window.partitionBy(*keys)
    return df.withColumns(
        {
            name: F.percentile(column, q).over(group_window)
            for name, (column, q) in quantiles.items()
        }
    )


def compute_quantile_brackets(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    passes: int,
    spread_by: str,
) -> DataFrame:
    """Compute the bounds ``_low_NAME`` and ``_high_NAME`` of each quantile for groups over the row limit."""
    group_sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    brackets_df, bounds = group_sizes_df.where(
        F.col("_size") > _get_max_group_rows(df)
    ), dict.fromkeys(quantiles, _UNBOUNDED_BRACKET)
    for _ in range(passes):
        sketches = (
            _sketch_bracket(quantile, *bounds[name]).alias(name)
            for name, quantile in quantiles.items()
        )
        sketches_df = (
            join_lookup(df, brackets_df, keys, spread_by).groupBy(*keys).agg(*sketches)
        )
        # Sketches depend on row order, so materialize the brackets to keep them stable across task retries.
        brackets_df = materialize(
            sketches_df.selectExpr(
                *keys,
                *(bound for name in quantiles for bound in _narrow_bracket_sql(name)),
            ),
            "brackets",
        )
        bounds = {name: _bracket_column_names(name) for name in quantiles}
    return brackets_df


def get_max_group_size(df: DataFrame, keys: Sequence[str]) -> int:
    """Return the number of rows in the largest group."""
    largest = df.groupBy(*keys).count().select("count").orderBy(F.desc("count")).first()
    return largest["count"] if largest else 0


def _get_max_group_rows(df: DataFrame) -> int:
    return get_int_setting(
        df.sparkSession, MAX_GROUP_ROWS_SETTING, DEFAULT_MAX_GROUP_ROWS
    )


def _passes_needed(df: DataFrame, largest_group: int) -> int:
    size_ratio = largest_group / _get_max_group_rows(df)
    return math.ceil(math.log(size_ratio, _SHRINK_PER_PASS)) if size_ratio > 1 else 0


def _aggregate_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, Quantile],
    aggregates: Sequence[Column],
    passes: int,
    spread_by: str,
) -> DataFrame:
    large_group_aggs, small_group_filter = {}, ""
    if passes:
        brackets_df = compute_quantile_brackets(
            df, keys, quantiles, passes, spread_by
        ).withColumn("_is_large", F.lit(True))
        df = join_lookup(df, brackets_df, keys, spread_by, "left")
        large_group_aggs = {
            name: _bracketed_percentile(name, quantile)
            for name, quantile in quantiles.items()
        }
        small_group_filter = "FILTER (WHERE _is_large IS NULL)"

    # Within the row limit, sorting a collected list takes a third of the time of ``percentile``.
    sorted_list_aggs = {
        f"_sorted_{column}": F.expr(
            f"sort_array(collect_list({column}) {small_group_filter})"
        )
        for column, _ in quantiles.values()
    }
    aggregated_df = df.groupBy(*keys).agg(
        *aggregates,
        *(
            agg.alias(name)
            for name, agg in (sorted_list_aggs | large_group_aggs).items()
        ),
    )
    quantile_exprs = {
        name: _interpolate(f"_sorted_{column}", q)
        for name, (column, q) in quantiles.items()
    }
    quantile_exprs |= {
        name: F.coalesce(name, quantile_exprs[name]) for name in large_group_aggs
    }
    return aggregated_df.withColumns(quantile_exprs).drop(*sorted_list_aggs)


def _interpolate(sorted_col: str, q: float) -> Column:
    position = f"(size({sorted_col}) - 1) * {q}D"
    lower, upper = (
        f"get({sorted_col}, int({round_fn}({position})))"
        for round_fn in ("floor", "ceil")
    )
    return F.expr(
        f"if({lower} = {upper}, {lower}, (1 - {position} % 1) * {lower} + {position} % 1 * {upper})"
    )


def _bracket_column_names(name: str) -> tuple[str, str]:
    return f"_low_{name}", f"_high_{name}"


def _bracketed_percentile(name: str, quantile: Quantile) -> Column:
    """Compute a large group's exact quantile from its values clamped to the bracket.

    A null bound leaves that side unbounded, because ``least`` and ``greatest`` skip nulls. To verify exactness,
    the same pass counts the values outside the bracket and raises an error if the bracket misses the quantile.
    """
    (column, q), (low, high) = quantile, _bracket_column_names(name)
    position = f"(count({column}) - 1) * {q}D"
    return F.expr(f"""if(
            count({column}) = 0 OR (
                count_if({column} < {low}) <= floor({position})
                AND count({column}) - count_if({column} > {high}) > ceil({position})
            ),
            percentile(least(greatest({column}, {low}), {high}), {q}D) FILTER (WHERE _is_large AND {column} IS NOT NULL),
            raise_error('The bracket for {name} does not hold the quantile')
        )""")


def _sketch_bracket(quantile: Quantile, low: str, high: str) -> Column:
    """Estimate slice edges for the values strictly inside the bracket, and compute the quantile's rank among them."""
    column, q = quantile
    value_in_bracket = f"if({column} <= {low} OR {column} >= {high}, NULL, {column})"
    probabilities = ",".join(
        str(index / _NUM_SLICES) for index in range(_NUM_SLICES + 1)
    )
    return F.expr(f"""struct(
            first({low}) AS low, first({high}) AS high, count({value_in_bracket}) AS inside,
            floor((count({column}) - 1) * {q}D) - count_if({column} <= {low}) AS rank,
            percentile_approx({value_in_bracket}, cast(split('{probabilities}', ',') AS array<double>), {_SKETCH_ACCURACY}) AS edges
        )""")


def _narrow_bracket_sql(name: str) -> tuple[str, str]:
    """Build SQL for a bracket's narrowed bounds. A bound is unchanged if the quantile may be within its margin."""
    low_index = f"floor(try_divide({name}.rank * {_NUM_SLICES}, {name}.inside)) - {_MARGIN_SLICES}"
    high_index = f"ceil(try_divide(({name}.rank + 2) * {_NUM_SLICES}, {name}.inside)) + {_MARGIN_SLICES}"
    return (
        f"coalesce(get({name}.edges, try_cast(least({low_index}, {_NUM_SLICES}) AS int)), {name}.low) AS _low_{name}",
        f"coalesce(get({name}.edges, try_cast(greatest({high_index}, 0) AS int)), {name}.high) AS _high_{name}",
    )
