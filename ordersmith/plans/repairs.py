"""Mending what faulty restarts and faulty payloads left behind in the payment tables.

Repairs compare the payment tables with the accepted messages that should be in them.
Recovery takes quarantined messages up again once their payload can be put right.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions import names
from ordersmith.functions.address import unsplittable_three_part
from ordersmith.functions.event_time import utc_date
from ordersmith.functions.payload import payload_text
from ordersmith.operators import decode, enrich, reconcile, routing, stock
from ordersmith.options import CANONICAL, OrderOptions
from ordersmith.plans.orders import delivered_messages, order_rejects
from ordersmith.schemas import PAYMENT_COLUMNS
from ordersmith.session import run_dir
from ordersmith.sources import files, sinks
from ordersmith.sources.tables import read_payment_rows

ROW = ["message_id", "target"]


def due_payments(spark: SparkSession, tables_dir: str, options: OrderOptions = CANONICAL) -> DataFrame:
    """Every delivery of an accepted routed message with its payment row; copies are equal rows."""
    accepted = decode.accepted(delivered_messages(spark, tables_dir, options))
    routed = routing.route_by_currency(accepted, options.currency_tables).where("target is not null")
    return enrich.enrich_orders(routed, options).select("message_id", "publish_time", "target", *PAYMENT_COLUMNS)


def payment_history_reconciliation_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per UTC day and payment table: rows expected, found, missing and too many."""
    day = utc_date(F.col("publish_time")).alias("day")
    due = due_payments(spark, tables_dir).select("message_id", "target", day)
    found = read_payment_rows(spark, tables_dir).select("message_id", "target", day)
    rows = reconcile.compare_counts(due, found, ["day", "target", "message_id"])
    sums = {"expected": F.col("expected"), "found": F.col("found"), "missing": reconcile.missing(), "surplus": reconcile.surplus()}
    return rows.groupBy("day", "target").agg(*[F.sum(c).alias(name) for name, c in sums.items()])


def payment_repairs(due: DataFrame, found: DataFrame) -> DataFrame:
    """What has to change so that each due payment has exactly one row: its payment columns to
    ``add``, or a number of ``rows`` to ``remove``."""
    rows = reconcile.compare_counts(due, found, ROW, *PAYMENT_COLUMNS)
    add = reconcile.missing() > 0
    wrong = rows.where(add | (reconcile.surplus() > 0))
    return wrong.select(
        *ROW,
        F.when(add, F.lit("add")).otherwise(F.lit("remove")).alias("action"),
        F.when(add, reconcile.missing()).otherwise(reconcile.surplus()).alias("rows"),
        *[F.when(add, F.col(c)).alias(c) for c in PAYMENT_COLUMNS],
    )


def repair_payments(due: DataFrame, found: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Carries the repairs out under ``root``; returns them and the rows then in the tables.

    Missing rows are appended to their payment tables. The list of rows is written anew without
    those that are too many, the youngest copies first, and with the added ones; it says which
    rows of the tables count. ``due`` has publish_time besides the payment columns.
    """
    spark = due.sparkSession
    repairs = sinks.stored(payment_repairs(due, found), "payment_repairs")
    tables = sinks.PaymentTables(spark, files.join(root, "tables"))
    tables.create_if_missing()
    for table in tables.tables:
        tables.write(table, repairs.where((F.col("action") == "add") & (F.col("target") == table)), "repair")
    kept = reconcile.without_surplus(found, repairs.where("action = 'remove'"), ROW, "committed_at")
    times = due.select("message_id", "publish_time").distinct()
    added = repairs.where("action = 'add'").select(*ROW).join(times, "message_id")
    added = added.withColumn("committed_at", F.current_timestamp()).select(*found.columns)
    path = files.join(root, "payment_rows")
    kept.unionByName(added).write.parquet(path)
    return repairs, spark.read.schema(found.schema).parquet(path)


def payment_gap_repair_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Add the rows that the payment tables lack and take out those that are too many."""
    due = sinks.stored(due_payments(spark, tables_dir), "due_payments")
    repairs, _ = repair_payments(due, read_payment_rows(spark, tables_dir), run_dir(spark, "payment_gap_repair"))
    return repairs


BOM = "﻿"
INTEGER = r"-?(?:0|[1-9][0-9]*)"
NUMBER = INTEGER + r"(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?"
#: Keys whose numbers may have been sent as text, and the numbers they take. A quote within
#: a JSON string is escaped, so these patterns match keys only.
NUMBERS_AS_TEXT = {"order_id": INTEGER, "id": INTEGER, "price": NUMBER}
RECOVERY = OrderOptions(forgive_unreadable=True)


def repaired_payload(text: Column) -> Column:
    """JSON text without a leading byte-order mark, and with numbers in place of their text."""
    text = F.regexp_replace(text, f"^{BOM}", "")
    for key, number in NUMBERS_AS_TEXT.items():
        text = F.regexp_replace(text, rf'(?<!\\)"{key}"(\s*:\s*)"({number})"', f'"{key}"$1$2')
    return text


def recovered_orders(rejects: DataFrame) -> DataFrame:
    """Rejected messages classified again after repair: the first ``reject_reason`` as ``first_reason``,
    the new one (NULL if accepted), target, payment columns and items_list.

    A name that cannot be split is the first name; an address that cannot be split has
    five NULL fields.
    """
    payloads = rejects.select("message_id", "value", F.col("reject_reason").alias("first_reason"))
    payloads = payloads.withColumn("payload", repaired_payload(payload_text(F.col("value"))))
    orders = decode.classify_orders(payloads, RECOVERY, "payload")
    orders = orders.withColumn("order_address", F.when(~unsplittable_three_part(F.col("order_address")), F.col("order_address")))
    rows = enrich.enrich_orders(routing.route_by_currency(orders), RECOVERY)
    name, blank = F.col("customer_name"), F.lit(names.ABSENT_NAME_PART)
    whole = name.isNull() | ~names.has_name_space(name)
    return rows.withColumns(
        {
            "customer_firstname": F.when(whole, F.coalesce(name, blank)).otherwise(F.col("customer_firstname")),
            "customer_lastname": F.when(whole, blank).otherwise(F.col("customer_lastname")),
        }
    ).select("message_id", "value", "first_reason", "reject_reason", "target", *PAYMENT_COLUMNS, "items_list")


def recover_rejects(rejects: DataFrame, root: str, run_id: str = "recovery") -> tuple[DataFrame, DataFrame]:
    """Feeds repaired messages into the payment tables and the stock topic under ``root``; returns
    them and the messages that stay in quarantine.

    Repeating a run under its id replaces what it wrote; a run over the remaining quarantine adds nothing.
    """
    spark = rejects.sparkSession
    orders = sinks.stored(recovered_orders(rejects), "reject_recovery")
    recovered = decode.accepted(orders)
    tables = sinks.PaymentTables(spark, files.join(root, "tables"))
    tables.create_if_missing()
    for table in tables.tables:
        tables.write(table, recovered.where(F.col("target") == table), run_id)
    updates = stock.encode_stock_updates(recovered.select("order_id", "items_list"))
    sinks.write_stock_updates(updates, files.join(root, "stock_updates"), run_id)
    left = decode.rejected(orders).select("message_id", "value", F.col("first_reason").alias("reject_reason"))
    path = files.join(root, "rejects")
    sinks.write_rejects(left, path, run_id)
    paid = recovered.where("target is not null")
    paid = paid.select("message_id", F.col("first_reason").alias("reject_reason"), "target", *PAYMENT_COLUMNS)
    return paid, sinks.read_rejects(spark, path)


def reject_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined orders that reach a payment table once their payload is repaired."""
    recovered, _ = recover_rejects(order_rejects(spark, tables_dir), run_dir(spark, "reject_recovery"))
    return recovered
