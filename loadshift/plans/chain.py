"""Resumable end-to-end pipeline from landed responses to recommendations."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadshift.functions.clock import LOCAL_TIME_ZONE
from loadshift.functions.numeric import TOLERANCE
from loadshift.operators.flags import THRESHOLD_COLUMNS, compute_thresholds
from loadshift.operators.generation import RENEWABLE_KEYWORDS
from loadshift.operators.profiles import hourly_profile
from loadshift.operators.windows import WINDOW_HOURS, recommended_window
from loadshift.plans.ingest import ingest_feeds
from loadshift.plans.load import EXTRACT_NAME, load_hourly_table, write_extract
from loadshift.schemas import ZONE
from loadshift.sources import files
from loadshift.sources.catalog import DEFAULT_DATABASE, HourlyTable
from loadshift.sources.csv_files import read_extract, read_feeds
from loadshift.sources.tables import read_table, write_result

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class RecommendationPipeline:
    """Pipeline of ingest, load, export and rank stages. Each reads only persisted upstream output."""

    spark: SparkSession
    data_dir: str
    output_dir: str
    database: str = DEFAULT_DATABASE
    window_hours: int = WINDOW_HOURS
    time_zone: str = LOCAL_TIME_ZONE

    def run(self, run_id: str) -> DataFrame:
        """Run the stages not yet completed for ``run_id`` and return the recommendations.

        Reuse a ``run_id`` to resume an interrupted run, or pass a new one to ingest new responses.
        """
        stages = {
            "ingest": self.ingest,
            "load": self.load,
            "export": self.export,
            "rank": self.rank,
        }
        for name, stage in stages.items():
            marker_path = f"{self.output_dir}/runs/{run_id}/{name}"
            if files.is_complete(self.spark, marker_path):
                log.info("Run %s has already finished its %s stage", run_id, name)
                continue
            stage()
            files.mark_complete(self.spark, marker_path)
        return self.spark.read.parquet(f"{self.output_dir}/recommendations")

    def ingest(self) -> None:
        """Write the four raw feeds from the landed responses."""
        sources = (
            read_table(self.spark, self.data_dir, name)
            for name in ("feed_payloads", "generation_readings")
        )
        ingest_feeds(*sources, self.output_dir)

    def load(self) -> None:
        """Overwrite the hourly table with validated rows from the feeds."""
        load_hourly_table(
            read_feeds(self.spark, self.output_dir),
            self._table(),
            self.output_dir,
            RENEWABLE_KEYWORDS,
        )

    def export(self) -> None:
        """Write the dashboard extract from the hourly table."""
        write_extract(self._table().read(), self.output_dir, TOLERANCE, self.time_zone)

    def rank(self) -> None:
        """Write each zone's thresholds and recommended window."""
        validated_hours = F.col("observed_hours").alias("validated_hours")
        thresholds = compute_thresholds(self._table().read()).select(
            ZONE, validated_hours, *THRESHOLD_COLUMNS
        )
        extract = read_extract(self.spark, f"{self.output_dir}/{EXTRACT_NAME}")
        windows = recommended_window(
            hourly_profile(extract, F.col("hour_local")), size=self.window_hours
        )
        write_result(
            thresholds.join(windows.drop("window_end"), ZONE),
            self.output_dir,
            "recommendations",
        )

    def _table(self) -> HourlyTable:
        """Return the hourly table, creating it if needed because a resumed run may start with an empty catalog."""
        table = HourlyTable(self.spark, f"{self.output_dir}/warehouse", self.database)
        table.create_if_absent()
        return table
