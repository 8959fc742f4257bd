"""Batch backfill of archived order files through the order job's sinks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ordersmith.operators.archive import archive_candidates
from ordersmith.streaming.order_job import OrderJobConfig, process_orders

ARCHIVE_REJECT_COLUMNS = ("source_file", "line_number", "line")


def run_backfill(spark: SparkSession, archive: DataFrame, config: OrderJobConfig, run_id: str | None = None) -> str:
    """Process archive lines exactly as live messages, into the job's sinks.

    The whole backfill is one batch with its own key; rerunning with the same
    ``run_id`` replaces its earlier output instead of adding to it.
    """
    key = f"backfill-{run_id or uuid.uuid4().hex[:12]}"
    process_orders(
        spark,
        archive_candidates(archive),
        key,
        config,
        payload="payload",
        reject_columns=ARCHIVE_REJECT_COLUMNS,
    )
    return key
