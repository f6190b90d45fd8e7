"""Compare Spark results with DuckDB's, or with each other, regardless of row order."""

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from loadshift.schemas import TABLES
from loadshift.sources.tables import table_path


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for name in TABLES:
            # Parquet statistics exclude NaN, so without can_have_nan DuckDB would assume there are none.
            scan_sql = (
                f"read_parquet('{table_path(data_dir, name)}', can_have_nan = true)"
            )
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM {scan_sql}")
        return pa.table(connection.sql(sql))


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string, before or after execution."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that columns, types and rows match. Doubles may differ by ``tolerance`` and must not be NaN."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert _column_types(actual) == _column_types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, expected {expected.num_rows}"
    actual, expected = _sort_rows(actual), _sort_rows(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert (
                actual[name].is_null().equals(expected[name].is_null())
            ), f"nulls differ in {name}"
            actual_values, expected_values = (
                table[name].fill_null(0.0).to_numpy() for table in (actual, expected)
            )
            np.testing.assert_allclose(
                actual_values,
                expected_values,
                rtol=tolerance,
                atol=tolerance,
                equal_nan=False,
                err_msg=name,
            )
        else:
            pairs = zip(actual[name].to_pylist(), expected[name].to_pylist())
            differences = [
                (actual_value, expected_value)
                for actual_value, expected_value in pairs
                if actual_value != expected_value
            ]
            assert (
                not differences
            ), f"{len(differences)} differences in {name}, such as {differences[:3]}"


def _column_types(table: pa.Table) -> list[tuple[str, object]]:
    return [
        (f.name, [f.type.value_type] if pa.types.is_list(f.type) else f.type)
        for f in table.schema
    ]


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by all non-list columns, with doubles last so that rounding differences cannot reorder keyed rows."""
    sortable_fields = (
        field for field in table.schema if not pa.types.is_list(field.type)
    )
    fields = sorted(sortable_fields, key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in fields])
