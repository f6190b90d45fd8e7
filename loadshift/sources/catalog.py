"""Hourly data registered as a catalog table so it can be queried by name in SQL."""

import atexit
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.errors import ReconciliationError
from loadshift.operators.quality import require_valid
from loadshift.schemas import CARBON, HOURLY_SCHEMA, ColumnTypes, to_ddl, quoted
from loadshift.sources import files
from loadshift.sources.partitioned import (
    PartitionedTable,
    Partitioning,
    get_period_partitioning,
)
from loadshift.sources.scratch import create_scratch_dir

DEFAULT_DATABASE = "loadshift"

_scratch_databases: list[tuple[SparkSession, str]] = []


@dataclass(frozen=True)
class HourlyTable:
    """An external Parquet table under ``warehouse_dir``, partitioned by period and zone bucket.

    Each full load is written to a new versioned directory and swapped into the catalog only after its
    row count is verified. If the swap fails, the previous entry is restored. The completion marker is
    written last, so a new catalog never picks up a failed load. Previous loads are retained.
    """

    spark: SparkSession
    warehouse_dir: str
    database: str = DEFAULT_DATABASE
    table: str = "hourly_data"

    @property
    def name(self) -> str:
        """The quoted, database-qualified table name."""
        return self.sibling(self.table)

    def sibling(self, name: str) -> str:
        """Return the quoted, qualified name of a table or view in the same database."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def create_if_absent(self, schema: ColumnTypes = HOURLY_SCHEMA) -> None:
        """Create the database and table if missing, pointing the table at the latest complete load, if any."""
        location = _quote_sql_string(files.qualify_path(self.spark, self.warehouse_dir))
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {location}"
        )
        if not self.spark.catalog.tableExists(self.name):
            loads = (
                self._load(version, schema)
                for version in sorted(self._load_numbers(), reverse=True)
            )
            latest = next(
                (load for load in loads if files.is_complete(self.spark, load.path)),
                self._load(0, schema),
            )
            files.mark_complete(self.spark, latest.path)
            self._register(self.name, latest)

    def add_column_if_missing(self, column: str, data_type: str) -> bool:
        """Add a nullable column without rewriting data files. Return whether it was added."""
        if column in self.spark.table(self.name).columns:
            return False
        self.spark.sql(
            f"ALTER TABLE {self.name} ADD COLUMNS ({to_ddl({column: data_type})})"
        )
        return True

    def migrate(self) -> bool:
        """Create the table or add the carbon column to an older one. Return whether the column was added."""
        self.create_if_absent()
        return self.add_column_if_missing(CARBON, HOURLY_SCHEMA[CARBON])

    def read(self) -> DataFrame:
        """Read the table in canonical column order, regardless of schema migrations."""
        return self.spark.table(self.name).select(*HOURLY_SCHEMA)

    def append(self, df: DataFrame) -> None:
        """Append rows. The caller must ensure their hours are not already in the table."""
        partitioned_df = self._partitioning().arrange(df)
        partitioned_df.select(*self.spark.table(self.name).columns).write.insertInto(
            self.name
        )

    def replace(self, df: DataFrame) -> int:
        """Validate the rows, replace the table's contents with them and return the verified row count."""
        expected_count = require_valid(df)
        self.migrate()
        if self._detail("Type") != "EXTERNAL":
            raise ValueError(
                f"{self.name} is not an external table, so replacing it would delete its files"
            )
        version = max(self._load_numbers(), default=0) + 1
        load = self._load(version, HOURLY_SCHEMA)
        load.write(df, "errorifexists")
        actual_count = load.read().count()
        if actual_count != expected_count:
            raise ReconciliationError(
                f"Wrote {expected_count} hourly rows but read back {actual_count}"
            )

        staging_table = self.sibling(f"{self.table}_load_{version}")
        previous_load = self.storage(dict(self.spark.table(self.name).dtypes))
        try:
            self._register(staging_table, load)
            self.spark.sql(f"DROP TABLE {self.name}")
            self.spark.sql(f"ALTER TABLE {staging_table} RENAME TO {self.name}")
            files.mark_complete(self.spark, load.path)
        except Exception:
            self._point_at(previous_load)
            self.spark.sql(f"DROP TABLE IF EXISTS {staging_table}")
            raise
        return actual_count

    def storage(self, schema: ColumnTypes = HOURLY_SCHEMA) -> PartitionedTable:
        """Return the underlying Parquet table for merging changes. Call :meth:`refresh` after modifying it."""
        return PartitionedTable(
            self.spark, self._detail("Location"), schema, self._partitioning()
        )

    def refresh(self) -> None:
        """Refresh the catalog's partition metadata and file listing from storage."""
        self.spark.catalog.recoverPartitions(self.name)

    def _point_at(self, storage: PartitionedTable) -> None:
        if not (
            self.spark.catalog.tableExists(self.name)
            and self._detail("Location") == storage.path
        ):
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name}")
            self._register(self.name, storage)

    def _detail(self, key: str) -> str:
        metadata = self.spark.sql(f"DESCRIBE TABLE EXTENDED {self.name}").collect()
        return {row.col_name: row.data_type for row in metadata}[key]

    def _partitioning(self) -> Partitioning:
        """Infer the partitioning from the catalog schema, where the partition column comes last."""
        return get_period_partitioning(self.spark).as_stored(
            self.spark.table(self.name).columns[-1]
        )

    def _register(self, name: str, storage: PartitionedTable) -> None:
        column = storage.partitioning.column
        self.spark.sql(
            f"CREATE TABLE {name} ({to_ddl({**storage.layout, column: 'int'})}) USING parquet "
            f"PARTITIONED BY ({column}) LOCATION {_quote_sql_string(files.qualify_path(self.spark, storage.path))}"
        )
        if storage.partitions():
            self.spark.catalog.recoverPartitions(name)

    def _load_numbers(self) -> list[int]:
        names = files.list_dir(self.spark, f"{self.warehouse_dir}/{self.table}")
        return [
            int(name.removeprefix("load-"))
            for name in names
            if name.startswith("load-")
        ]

    def _load(self, version: int, schema: ColumnTypes) -> PartitionedTable:
        path = f"{self.warehouse_dir}/{self.table}/load-{version:06d}"
        return PartitionedTable(
            self.spark, path, schema, get_period_partitioning(self.spark)
        )


def create_scratch_table(spark: SparkSession) -> HourlyTable:
    """Return an hourly table with its own scratch directory and database, both removed on application exit."""
    database = f"{DEFAULT_DATABASE}_{uuid.uuid4().hex}"
    _scratch_databases.append((spark, database))
    return HourlyTable(spark, create_scratch_dir(spark, "warehouse"), database)


@atexit.register
def drop_scratch_databases() -> None:
    """Drop :func:`create_scratch_table` databases. Call before stopping a session with a persistent catalog."""
    while _scratch_databases:
        spark, database = _scratch_databases.pop()
        if spark.sparkContext._jsc is not None:
            spark.sql(f"DROP DATABASE IF EXISTS {quoted(database)} CASCADE")


def list_objects(spark: SparkSession, database: str = DEFAULT_DATABASE) -> DataFrame:
    """Return the ``name`` and ``type`` of a database's tables and views, ordered by type and then name."""
    tables_df, views_df = (
        spark.sql(f"SHOW {object_type} IN {quoted(database)}").toDF(
            "database", "name", "is_temporary"
        )
        for object_type in ("TABLES", "VIEWS")
    )
    view_types_df = views_df.select("name", "is_temporary", F.lit("VIEW").alias("type"))
    objects_df = tables_df.join(view_types_df, ["name", "is_temporary"], "left").where(
        "NOT is_temporary"
    )
    return (
        objects_df.select("name", "type")
        .fillna("TABLE", "type")
        .orderBy("type", "name")
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
