"""The order job, its variants and the streaming queries, run end to end over
a tables directory.

Each function streams its input table through a job into a fresh output folder
under the session's shared checkpoint folder, waits until the available input
is consumed, and returns what the job wrote. The payment-history jobs return
the rows of the three payment tables with ``target`` naming the table.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from ordersmith.options import CANONICAL, PAYMENTS_ONLY, UNROUNDED, WITH_CHARGES, OrderOptions
from ordersmith.session import run_dir
from ordersmith.sources.tables import read_order_archive, table_path
from ordersmith.streaming import windows
from ordersmith.streaming.backfill import run_backfill
from ordersmith.streaming.compaction import compact_payment_tables
from ordersmith.streaming.order_job import (
    OrderJobConfig,
    payment_tables,
    read_config,
    read_payment_history,
    run_order_job,
    stream_id,
)
from ordersmith.streaming.stock_readback import (
    current_item_counts,
    read_typed,
    run_item_running_counts,
    run_stock_readback,
)
from ordersmith.streaming.upsert import run_upsert


def run_job(spark: SparkSession, tables_dir: str, options: OrderOptions, name: str) -> OrderJobConfig:
    config = OrderJobConfig(
        source=table_path(tables_dir, "order_messages"),
        output_root=run_dir(spark, name),
        options=options,
    )
    run_order_job(spark, config)
    return config


def order_processing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical job: rounded totals, stock updates, customer_time optional."""
    return read_payment_history(spark, run_job(spark, tables_dir, CANONICAL, "order_processing_job"))


#: Where the configured job reads and writes, but for the folders of a run.
SIX_CURRENCIES = """{
  "source_format": "parquet",
  "source_options": {"recursiveFileLookup": "false"},
  "stock_format": "json",
  "stock_options": {"compression": "gzip"},
  "options": {"currency_tables": {
    "USD": "usd_order_payment_history",
    "EUR": "eur_order_payment_history",
    "GBP": "gbp_order_payment_history",
    "JPY": "jpy_order_payment_history",
    "CAD": "cad_order_payment_history",
    "CHF": "chf_order_payment_history"
  }}
}"""


def configured_order_job(spark: SparkSession, tables_dir: str, settings: str = SIX_CURRENCIES) -> DataFrame:
    """The canonical job with source, payment tables and stock-update sink taken from a
    JSON configuration, by default with tables for three more currencies."""
    root = run_dir(spark, "configured_order_job")
    fields = {"source": table_path(tables_dir, "order_messages"), "output_root": root} | json.loads(settings)
    if fields.get("stock_format"):
        fields["stock_options"] = {"path": f"{root}/stock_messages"} | fields.get("stock_options", {})
    config = read_config(json.dumps(fields))
    run_order_job(spark, config)
    return read_payment_history(spark, config)


def payment_history_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments only: customer_time required then dropped, unrounded totals, no stock updates."""
    return read_payment_history(spark, run_job(spark, tables_dir, PAYMENTS_ONLY, "payment_history_job"))


def order_processing_unrounded_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical job with customer_time required and unrounded totals."""
    return read_payment_history(spark, run_job(spark, tables_dir, UNROUNDED, "order_processing_unrounded_job"))


def payment_history_with_charges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Canonical job whose totals add shipping and tax before rounding."""
    return read_payment_history(
        spark, run_job(spark, tables_dir, WITH_CHARGES, "payment_history_with_charges_job")
    )


def stock_update_readback(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the well-formed messages on the stock-update topic."""
    typed, _ = run_stock_readback(spark, table_path(tables_dir, "stock_messages"), run_dir(spark, "stock_readback"))
    return read_typed(spark, typed)


def order_backfill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archived order files through the canonical job, in one batch."""
    config = OrderJobConfig(source="", output_root=run_dir(spark, "order_backfill"), options=CANONICAL)
    run_backfill(spark, read_order_archive(spark, tables_dir), config)
    return read_payment_history(spark, config)


def payment_history_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per order across archive and live versions, newest wins."""
    tables = run_upsert(
        spark,
        read_order_archive(spark, tables_dir),
        table_path(tables_dir, "order_messages"),
        run_dir(spark, "payment_upsert"),
        database=f"ordersmith_upsert_{uuid.uuid4().hex[:8]}",
    )
    return tables.read_all()


def payment_history_compaction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the canonical job into catalog tables, compact them, read them back."""
    config = OrderJobConfig(
        source=table_path(tables_dir, "order_messages"),
        output_root=run_dir(spark, "payment_compaction"),
        options=CANONICAL,
        database=f"ordersmith_jobs_{uuid.uuid4().hex[:8]}",
    )
    run_order_job(spark, config)
    tables = payment_tables(spark, config)
    compact_payment_tables(tables, config.checkpoint, stream_id(spark, config.checkpoint))
    return tables.read_all()


def stock_item_running_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running slots and messages per item over the stock-update topic stream."""
    changes = run_item_running_counts(
        spark, table_path(tables_dir, "stock_messages"), run_dir(spark, "item_running_counts")
    )
    return current_item_counts(spark, changes)


def hourly_order_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming count of accepted and routed orders per hour of order time."""
    return windows.hourly_order_counts(spark, table_path(tables_dir, "order_messages"), run_dir(spark, "hourly"))


def windowed_currency_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming orders and revenue per hour of order time and currency."""
    return windows.windowed_currency_totals(
        spark, table_path(tables_dir, "order_messages"), run_dir(spark, "currency_windows")
    )


def windowed_reject_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming share of rejected messages per hour of publish time."""
    return windows.windowed_reject_rate(spark, table_path(tables_dir, "order_messages"), run_dir(spark, "reject_rate"))


def streaming_order_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each accepted order id passed on once from the stream."""
    return windows.streaming_order_dedup(spark, table_path(tables_dir, "order_messages"), run_dir(spark, "order_dedup"))


def customer_order_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Streaming activity sessions per publishing account."""
    return windows.customer_order_sessions(spark, table_path(tables_dir, "order_messages"), run_dir(spark, "sessions"))
