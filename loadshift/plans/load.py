"""Jobs that load raw feeds into the hourly table or export them as the dashboard extract."""

import logging
from collections.abc import Callable, Sequence
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame

from loadshift.concurrency import run_concurrently
from loadshift.functions.clock import LOCAL_TIME_ZONE
from loadshift.functions.numeric import TOLERANCE
from loadshift.operators.alignment import (
    align_feeds,
    get_complete_and_unparseable_rows,
    get_duplicate_hour_rows,
)
from loadshift.operators.dashboard import dashboard_extract
from loadshift.operators.feeds import Feeds
from loadshift.operators.flags import with_flags
from loadshift.operators.generation import RENEWABLE_COLUMN_KEYWORDS
from loadshift.sources.catalog import HourlyTable
from loadshift.sources.csv_files import write_csv
from loadshift.sources.jdbc import DatabaseTable
from loadshift.sources.quarantine import write_with_quarantine
from loadshift.sources.tables import write_result

EXTRACT_NAME = "dashboard_extract"

Delivered = TypeVar("Delivered")

log = logging.getLogger(__name__)


def load_hourly_table(
    feeds: Feeds,
    table: HourlyTable | DatabaseTable,
    output_dir: str,
    keywords: Sequence[str] = RENEWABLE_COLUMN_KEYWORDS,
) -> int:
    """Overwrite the table with validated hourly rows from the feeds and return the row count.

    A generation column is treated as renewable if its name contains any of the ``keywords``.
    """
    row_count = _validate_and_write_hours(feeds, keywords, output_dir, table.replace)
    log.info("Loaded %d validated hours into %s", row_count, table.table)
    return row_count


def export_dashboard(
    feeds: Feeds,
    output_dir: str,
    time_zone: str = LOCAL_TIME_ZONE,
    keywords: Sequence[str] = RENEWABLE_COLUMN_KEYWORDS,
) -> str:
    """Write the dashboard extract directly from the feeds and return its path."""
    write_fn = partial(
        write_extract, output_dir=output_dir, tolerance=TOLERANCE, time_zone=time_zone
    )
    return _validate_and_write_hours(feeds, keywords, output_dir, write_fn)


def write_extract(
    hourly: DataFrame,
    output_dir: str,
    tolerance: float = 0.0,
    time_zone: str = LOCAL_TIME_ZONE,
) -> str:
    """Write validated hourly rows to the ``dashboard_extract`` CSV directory and return its path."""
    return write_csv(
        dashboard_extract(with_flags(hourly, tolerance=tolerance), time_zone),
        output_dir,
        EXTRACT_NAME,
    )


def _validate_and_write_hours(
    feeds: Feeds,
    keywords: Sequence[str],
    output_dir: str,
    write_fn: Callable[[DataFrame], Delivered],
) -> Delivered:
    """Align the feeds, pass the valid hourly rows to ``write_fn`` and return its result.

    Unparseable rows and hours that fail validation are written to ``aligned_hours/outcome=quarantined``
    with a rejection reason. The raw rows for duplicate hours are written to ``rival_feed_rows``.
    """
    aligned = write_with_quarantine(
        get_complete_and_unparseable_rows(align_feeds(feeds, keywords)),
        output_dir,
        "aligned_hours",
    )

    def write_duplicates() -> None:
        write_result(
            get_duplicate_hour_rows(feeds, aligned.quarantined),
            output_dir,
            "rival_feed_rows",
        )

    jobs = {
        "delivered": lambda: write_fn(aligned.accepted),
        "set aside": write_duplicates,
    }
    return run_concurrently(aligned.accepted.sparkSession, jobs)["delivered"]
