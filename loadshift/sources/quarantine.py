"""Split validation results into accepted and quarantined rows."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class QuarantineResult(NamedTuple):
    """Accepted and quarantined rows read back from storage. Only ``quarantined`` has the ``reason`` column."""

    accepted: DataFrame
    quarantined: DataFrame


def write_with_quarantine(
    df: DataFrame, output_dir: str, name: str
) -> QuarantineResult:
    """Store rows under ``name/outcome=accepted``, or ``outcome=quarantined`` if they have a ``reason``.

    One pass writes both sides, so the work behind the rows is done once. A rerun replaces both.
    """
    path = f"{output_dir}/{name}"
    labelled_df = df.withColumn(
        "outcome", F.when(F.isnull("reason"), "accepted").otherwise("quarantined")
    )
    labelled_df.write.option("partitionOverwriteMode", "static").parquet(
        path, "overwrite", partitionBy="outcome"
    )
    written_df = df.sparkSession.read.schema(labelled_df.schema).parquet(path)
    return QuarantineResult(
        written_df.where("outcome = 'accepted'").drop("outcome", "reason"),
        written_df.where("outcome = 'quarantined'").drop("outcome"),
    )
