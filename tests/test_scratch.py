"""Tests for materializing DataFrames as scratch tables."""

import pyarrow.parquet as pq

from loadshift.sources.scratch import materialize


def test_materialize_preserves_high_cardinality_values_with_small_dictionary_page(
    spark,
):
    df = spark.range(0, 200_000, 1, 1).selectExpr("sqrt(id div 10) AS value")
    materialized_df = materialize(df, "values")
    column_metadata = (
        pq.read_metadata(materialized_df.inputFiles()[0].removeprefix("file:"))
        .row_group(0)
        .column(0)
    )
    assert column_metadata.data_page_offset < 32 << 10
    assert materialized_df.toArrow()["value"].equals(df.toArrow()["value"])
