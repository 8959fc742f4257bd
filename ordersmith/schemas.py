"""Declared schemas of the order stream, its outputs and its landed tables.

Payloads are JSON, so the input schema is declared here rather than inferred:
the fields that the jobs read, in the order producers usually send them.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Top-level payload keys of an order, as declared by the producers.
ORDER_KEYS = (
    "order_id",
    "customer_name",
    "customer_ip",
    "customer_time",
    "order_address",
    "order_currency",
    "order_items",
    "cost_shipping",
    "cost_tax",
)

ITEM = StructType(
    [
        StructField("id", LongType()),
        StructField("name", StringType()),
        StructField("price", DoubleType()),
    ]
)

ORDER = StructType(
    [
        StructField("order_id", LongType()),
        StructField("customer_name", StringType()),
        StructField("customer_ip", StringType()),
        StructField("customer_time", StringType()),
        StructField("order_address", StringType()),
        StructField("order_currency", StringType()),
        StructField("order_items", ArrayType(ITEM)),
        StructField("cost_shipping", DoubleType()),
        StructField("cost_tax", DoubleType()),
    ]
)

ADDRESS_FIELDS = (
    "order_building_no",
    "order_street_name",
    "order_city",
    "order_state_code",
    "order_zip_code",
)

ADDRESS = StructType([StructField(name, StringType()) for name in ADDRESS_FIELDS])

# One row of a per-currency payment-history table.
PAYMENT_HISTORY = StructType(
    [
        StructField("order_id", LongType()),
        StructField("order_address", ArrayType(ADDRESS)),
        StructField("customer_firstname", StringType()),
        StructField("customer_lastname", StringType()),
        StructField("customer_ip", StringType()),
        StructField("cost_total", DoubleType()),
    ]
)

PAYMENT_COLUMNS = tuple(PAYMENT_HISTORY.fieldNames())

# The payment history as returned across tables: the table name, then its row.
TARGETED_PAYMENT_HISTORY = StructType(
    [StructField("target", StringType())] + list(PAYMENT_HISTORY.fields)
)

STOCK_UPDATE = StructType(
    [
        StructField("order_id", LongType()),
        StructField("items_list", ArrayType(LongType())),
    ]
)

REJECT = StructType(
    [
        StructField("message_id", LongType()),
        StructField("value", BinaryType()),
        StructField("reject_reason", StringType()),
    ]
)

# Landed broker messages of the order subscription.
ORDER_MESSAGES = StructType(
    [
        StructField("message_id", LongType(), False),
        StructField("publish_time", TimestampType(), False),
        StructField("ordering_key", StringType()),
        StructField("value", BinaryType(), False),
    ]
)

# Landed broker messages of the stock-update topic.
STOCK_MESSAGES = StructType(
    [
        StructField("message_id", LongType(), False),
        StructField("publish_time", TimestampType(), False),
        StructField("value", BinaryType(), False),
    ]
)

# Archived JSON-lines order files, one row per line.
ORDER_ARCHIVE = StructType(
    [
        StructField("source_file", StringType(), False),
        StructField("line_number", IntegerType(), False),
        StructField("line", StringType(), False),
    ]
)

ITEM_CATALOG = StructType(
    [
        StructField("item_id", LongType(), False),
        StructField("item_name", StringType(), False),
        StructField("category", StringType()),
        StructField("list_price", DoubleType()),
        StructField("discontinued", BooleanType(), False),
    ]
)

# The rows found in the payment tables: which message each was written from, and when.
PAYMENT_ROWS = StructType(
    [
        StructField("message_id", LongType(), False),
        StructField("target", StringType(), False),
        StructField("publish_time", TimestampType(), False),
        StructField("committed_at", TimestampType(), False),
    ]
)
