"""Example runs of the date-dependent maintenance jobs on the spring 2025 sample dataset.

Each takes a data folder and builds a new store under the checkpoint directory, so the hard-coded dates can never
affect a production store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rowtide.plans.maintenance import purge_soft_deleted, resync_from_snapshot
from rowtide.settings import Settings
from rowtide.sources.snapshots import ParquetSnapshots
from rowtide.tables import TABLES


def purge_deleted_before_may(spark: SparkSession, folder: str) -> DataFrame:
    """Purge rows that were soft-deleted more than a month before the end of the topics."""
    return purge_soft_deleted(
        spark, Settings.for_folder(folder), deleted_before="2025-05-01"
    )


def resync_with_later_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Resync the replicated rows from `<table>_later_snapshot`, taken just after the end of the topics."""
    read_at = {spec.name: "2025-06-01" for spec in TABLES}
    later_snapshots = ParquetSnapshots(str(folder), suffix="later_snapshot")
    return resync_from_snapshot(
        spark, Settings.for_folder(folder), read_at, later_snapshots
    )
