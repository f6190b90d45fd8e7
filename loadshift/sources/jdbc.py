"""Read and write hourly data over JDBC, for dashboards backed by a relational database.

The JDBC driver JAR must be on Spark's classpath.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession

from loadshift.errors import ReconciliationError
from loadshift.functions.clock import epoch_hour_to_datetime
from loadshift.operators.quality import require_valid
from loadshift.schemas import HOURLY_SCHEMA, TIME

_ROWS_PER_REQUEST = 10_000


@dataclass(frozen=True)
class DatabaseTable:
    """An hourly table accessed over JDBC. ``properties`` holds connection properties such as user and password."""

    url: str
    table: str = "hourly_data"
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    def time_slices(self, start: datetime, end: datetime) -> list[str]:
        """Build one partition predicate per connection. Together they cover all rows, even outside the time range."""
        stride = (end - start) / self.connections
        bounds = sorted(
            {
                f"'{start + stride * index:%Y-%m-%d %H:%M:%S}'"
                for index in range(1, self.connections)
            }
        )
        if not bounds:
            return ["1 = 1"]
        range_predicates = [
            f"{TIME} >= {lower} AND {TIME} < {upper}"
            for lower, upper in zip(bounds, bounds[1:])
        ]
        return [
            f"{TIME} < {bounds[0]} OR {TIME} IS NULL",
            *range_predicates,
            f"{TIME} >= {bounds[-1]}",
        ]

    def read(self, spark: SparkSession, start: datetime, end: datetime) -> DataFrame:
        """Read the full table in parallel. ``start`` and ``end`` (UTC) set partition bounds and do not filter rows."""
        options = {
            "preferTimestampNTZ": "true",
            "fetchsize": str(_ROWS_PER_REQUEST),
            **self.properties,
        }
        predicates = self.time_slices(start, end)
        return spark.read.jdbc(
            self.url, self.table, predicates=predicates, properties=options
        ).select(*HOURLY_SCHEMA)

    def read_all(self, spark: SparkSession) -> DataFrame:
        """Call :meth:`read` with the table's minimum and maximum timestamps as bounds."""
        bounds = self._figures(
            spark, f"MIN({TIME}) AS first_hour, MAX({TIME}) AS last_hour"
        )
        return self.read(
            spark, *(bound or epoch_hour_to_datetime(0) for bound in bounds)
        )

    def replace(self, df: DataFrame) -> int:
        """Validate the rows, then truncate and reload the table, preserving its keys and constraints.

        Each connection commits independently, so readers may see a partially loaded table.
        """
        expected_count = require_valid(df)
        options = {
            "truncate": "true",
            "batchsize": str(_ROWS_PER_REQUEST),
            **self.properties,
        }
        df.select(*HOURLY_SCHEMA).repartition(self.connections).write.jdbc(
            self.url, self.table, "overwrite", options
        )
        (actual_count,) = self._figures(df.sparkSession, "COUNT(*) AS stored_rows")
        if actual_count != expected_count:
            raise ReconciliationError(
                f"Wrote {expected_count} hourly rows but {self.table} has {actual_count}"
            )
        return expected_count

    def _figures(self, spark: SparkSession, aggregates: str) -> Row:
        """Push a full-table aggregation down to the database and return the result row."""
        options = {"preferTimestampNTZ": "true", **self.properties}
        return spark.read.jdbc(
            self.url,
            f"(SELECT {aggregates} FROM {self.table}) figures",
            properties=options,
        ).first()
