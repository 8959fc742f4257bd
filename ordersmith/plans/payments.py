"""Care for payments after the order job: booking those lost to a misspelt currency code,
finding those made twice, and removing personal data that is too old to keep."""

from __future__ import annotations

import datetime
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from ordersmith import schemas
from ordersmith.functions.event_time import utc_date
from ordersmith.operators import decode, enrich, routing
from ordersmith.operators.sequence import in_sequence
from ordersmith.plans.orders import delivered_messages, each_once
from ordersmith.plans.repairs import due_payments
from ordersmith.schemas import PAYMENT_COLUMNS
from ordersmith.session import run_dir
from ordersmith.sources import files, sinks
from ordersmith.sources.tables import read_order_messages

MICROSECOND = datetime.timedelta(microseconds=1)
PLACE = ["publish_time", "message_id"]
SMALL, CAPITAL = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def corrected_currency(code: Column) -> Column:
    """The code without blanks around it and with a-z as capitals; other letters stay as they are."""
    return F.translate(F.btrim(code, F.lit(" \t\r\n")), SMALL, CAPITAL)


def recoverable_payments(accepted: DataFrame) -> DataFrame:
    """Payments of orders whose newest version missed its table only by case or blanks in the currency.

    An order with any version that was booked gives none. Orders without an id can't be told
    apart, so each of their messages counts.
    """
    code = F.col("order_currency")
    rows = enrich.enrich_orders(accepted).withColumns(
        {
            "_booked": decode.is_routed(code),
            "target": F.when(F.col("customer_ip_present"), routing.target_table(corrected_currency(code))),
        }
    )
    payment = F.struct("message_id", "order_currency", "target", *PAYMENT_COLUMNS)
    candidate = F.when(~F.col("_booked") & F.col("target").isNotNull(), payment)
    rows = rows.select("order_id", *PLACE, "_booked", candidate.alias("payment"))
    rows = sinks.stored(rows, "currency_candidates")
    orders = rows.where("order_id is not null").groupBy("order_id")
    newest = orders.agg(
        F.max_by("payment", F.struct(*PLACE)).alias("payment"), F.bool_or("_booked").alias("_booked")
    ).where("not _booked")
    unnamed = decode.dedup_messages(rows.where("order_id is null").select("message_id", "payment"))
    both = newest.select("payment").unionByName(unnamed.select("payment"))
    return both.where("payment is not null").select("payment.*")


def book_payments(payments: DataFrame, root: str, run_id: str) -> sinks.PaymentTables:
    """Appends payments to their tables under root; repeating a run under its id adds nothing."""
    tables = sinks.PaymentTables(payments.sparkSession, files.join(root, "tables"))
    tables.create_if_missing()
    for table in tables.tables:
        tables.write(table, payments.where(F.col("target") == table), run_id)
    return tables


def currency_recovery_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Payments booked after correcting case and blanks in their currency code."""
    accepted = decode.accepted(delivered_messages(spark, tables_dir))
    recovered = sinks.stored(recoverable_payments(accepted), "currency_recovery")
    book_payments(recovered, run_dir(spark, "recovered_payments"), "currency_recovery")
    return recovered


def repeated_payments(payments: DataFrame, max_gap: datetime.timedelta) -> DataFrame:
    """Orders that equal an earlier order in customer name and IP, currency and items, at most max_gap after it.

    payments are accepted routed messages with cost_total. An order counts once, by its earliest
    payment. Items are compared by id and price in any order.
    """
    alike = ["customer_name", "customer_ip", "order_currency"]
    # adding zero turns a negative zero into a plain one
    items = F.transform("order_items", lambda i: F.struct(i["id"].alias("id"), (i["price"] + F.lit(0.0)).alias("price")))
    basket = F.to_json(F.struct(*alike, F.sort_array(items).alias("items")), {"ignoreNullFields": "false"})
    whole = F.size("order_items") > 0
    for column in alike:
        whole = whole & F.col(column).isNotNull()
    content = F.struct(*PLACE, "order_currency", "cost_total", F.when(whole, F.sha2(basket, 256)).alias("basket"))
    first = payments.where("order_id is not null").groupBy("order_id").agg(F.min_by(content, F.struct(*PLACE)).alias("_first"))
    orders = sinks.stored(first.select("order_id", "_first.*").where("basket is not null"), "first_payments")
    followed = in_sequence(orders, "basket", PLACE, ["order_id", "publish_time"])
    gap = F.unix_micros("publish_time") - F.unix_micros("previous.publish_time")
    return followed.where(gap <= max_gap // MICROSECOND).select(
        "order_id",
        "message_id",
        "publish_time",
        "order_currency",
        "cost_total",
        F.col("previous.order_id").alias("earlier_order_id"),
        (gap / 1_000_000).alias("gap_seconds"),
    )


def double_payment_job(spark: SparkSession, tables_dir: str, max_gap: datetime.timedelta = datetime.timedelta(hours=24)) -> DataFrame:
    """Orders that a customer probably placed and paid twice within a day."""
    accepted = decode.accepted(delivered_messages(spark, tables_dir))
    payments = enrich.order_total(accepted.where(decode.is_routed(F.col("order_currency"))))
    return sinks.stored(repeated_payments(payments, max_gap), "double_payments")


DAY = "day"
PERSONAL = ["customer_firstname", "customer_lastname", "customer_ip"]


class DailyRows:
    """Rows with a publish_time, kept in a folder by UTC day of publication."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType):
        self.spark, self.path, self.schema = spark, path, StructType([*schema.fields, StructField(DAY, DateType())])

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path)

    def write(self, rows: DataFrame) -> None:
        """Replaces the days that rows holds; other days stay. The old files of a day are gone
        once its new ones are complete, so a run that fails can be repeated."""
        dated = rows.withColumn(DAY, utc_date(F.col("publish_time")))
        dated.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(DAY).parquet(self.path)

    def rewrite(self, stale: Column, change: Callable[[DataFrame], DataFrame]) -> None:
        """Changes the days that hold stale rows. Only their dates come to the driver."""
        days = [r[0] for r in self.read().where(stale).select(DAY).distinct().collect()]
        if days:
            self.write(change(self.read().where(F.col(DAY).isin(days)).drop(DAY)))


def without_personal_data(payments: DataFrame, expired: Column) -> DataFrame:
    """Payments with names, IP and address as NULL where expired; ids and amounts stay."""
    record = schemas.PAYMENT_HISTORY["order_address"].dataType.elementType
    nothing = F.array(F.struct(*[F.lit(None).cast(f.dataType).alias(f.name) for f in record.fields]))
    cleared = {c: F.when(~expired, F.col(c)) for c in PERSONAL}
    cleared["order_address"] = F.when(expired, nothing).otherwise(F.col("order_address"))
    return payments.withColumns(cleared)


def forget_expired(payments: DailyRows, rejects: DailyRows, until: int) -> None:
    """Removes the personal data of messages published before ``until`` (microseconds since 1970).

    Payments keep their ids and amounts; rejected messages are deleted. A day of rejected
    messages that is rewritten gets one row without an id, so that it is replaced even
    if no message is left.
    """
    expired = F.unix_micros("publish_time") < until

    def left(messages: DataFrame) -> DataFrame:
        marks = messages.groupBy(utc_date(F.col("publish_time")).alias(DAY)).agg(F.min("publish_time").alias("publish_time"))
        kept = messages.where(~expired & F.col("message_id").isNotNull())
        return kept.unionByName(marks.drop(DAY), allowMissingColumns=True)

    payments.rewrite(expired & F.col("customer_lastname").isNotNull(), lambda rows: without_personal_data(rows, expired))
    rejects.rewrite(expired & F.col("message_id").isNotNull(), left)


def retained(due: DataFrame, rejects: DataFrame, newest: int, keep: datetime.timedelta) -> tuple[DailyRows, DailyRows]:
    """Stores payments and rejected messages by day and forgets what is older than ``keep``
    before ``newest`` (microseconds since 1970)."""
    tables = []
    for rows, name in ((due, "payments"), (rejects, "quarantine")):
        tables.append(DailyRows(rows.sparkSession, run_dir(rows.sparkSession, name), rows.schema))
        tables[-1].write(rows)
    forget_expired(*tables, newest - keep // MICROSECOND)
    return tables[0], tables[1]


def personal_data_retention_job(spark: SparkSession, tables_dir: str, keep_days: int = 14) -> DataFrame:
    """All payments after removal of personal data older than keep_days before the newest message."""
    orders = delivered_messages(spark, tables_dir)
    due = decode.dedup_messages(due_payments(spark, tables_dir))
    rejects = each_once(decode.rejected(orders), "publish_time", "value", "reject_reason")
    newest = read_order_messages(spark, tables_dir).agg(F.max(F.unix_micros("publish_time"))).first()[0]
    payments, _ = retained(due, rejects, newest or 0, datetime.timedelta(days=keep_days))
    return payments.read().select("message_id", "target", *PAYMENT_COLUMNS)
