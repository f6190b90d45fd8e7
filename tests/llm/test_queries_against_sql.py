import duckdb
import pyarrow as pa
import pytest

from loadshift.llm import queries, queries_sql
from loadshift.sources.tables import table_path
from tests.comparison import assert_same_rows


@pytest.mark.parametrize(
    "name", ["repeated_passages", "benchmark_overlap", "embedding_near_copies"]
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = pa.table(connection.sql(getattr(queries_sql, name.upper())))
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)
