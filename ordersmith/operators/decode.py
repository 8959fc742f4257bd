"""Decode order payloads and classify every message as accepted or rejected.

A message is rejected with the first reason that applies, in this order:

1. ``bad_payload``: not valid UTF-8, or not exactly one JSON object (a leading
   byte-order mark, trailing text or a second object fail);
2. ``missing_customer_time``: no customer_time key, when the job requires it;
3. ``bad_name``: customer_name present but null, not a string, or without a space;
4. ``missing_address``: no order_address key;
5. ``bad_address``: order_address null or not a string, or three comma parts
   that the positional rule cannot split;
6. ``bad_items``: order_items null or not an array, an item that is not an
   object, or a price present but null or not a number;
7. ``missing_field``: no order_currency; no order_id or order_items when stock
   updates are published (order_id is still required on routed orders
   otherwise); no customer_ip on an order routed to a payment table;
8. ``bad_type``: order_id or an item id present, not null and not an integer;
   customer_ip or order_currency present, not null and not a string.

Everything here is a narrow transformation: no shuffle, no Python UDF. The
JSON is parsed once per row; the parsed document sits behind a generator so
that filters on the classification cannot be pushed below it and parse the
payload a second time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from ordersmith.functions import address as addr
from ordersmith.functions import names
from ordersmith.functions import payload as pl
from ordersmith.options import CANONICAL, CURRENCY_TABLES, OrderOptions

REASONS = (
    "bad_payload",
    "missing_customer_time",
    "bad_name",
    "missing_address",
    "bad_address",
    "bad_items",
    "missing_field",
    "bad_type",
)

DECODED_COLUMNS = (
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

ROUTED_CURRENCIES = tuple(CURRENCY_TABLES)


def dedup_messages(messages: DataFrame, key: str = "message_id") -> DataFrame:
    """Keep one row per message id; broker redeliveries are identical copies.

    Because copies agree in every column, whole-row distinct equals one row per
    key. It plans as a hash aggregation with a map-side combine: copies are
    collapsed in each input split before the shuffle, so even a message
    redelivered a huge number of times sends one row per task, not all its
    copies to one reducer. (One row per key with ``first`` of the other columns
    would need a sort-based aggregate over the binary payload.)
    """
    if key not in messages.columns:
        raise ValueError(f"no {key} column to deduplicate on")
    return messages.distinct()


def _text_of(df: DataFrame, payload: str) -> Column:
    if isinstance(df.schema[payload].dataType, BinaryType):
        return pl.payload_text(F.col(payload))
    return F.col(payload)


# Scalar keys whose JSON type the rules look at.
TYPED_KEYS = ("order_id", "customer_name", "customer_ip", "customer_time", "order_address", "order_currency")


def parse_payloads(messages: DataFrame, payload: str = "value") -> DataFrame:
    """Parse each payload once and derive everything that needs to walk the
    item list.

    Adds ``_ok`` (exactly one JSON object), ``_doc`` (its declared keys as
    variants), ``_types`` (the JSON type name of each scalar key) and the
    item-level results: ``_items_bad`` (an item that is not an object, or a
    price present but null or not a number), ``_item_id_bad`` (an item id that
    is present, not null and not an integer), ``_item_ids`` and
    ``_item_price_sum``.

    Walking the list takes higher-order functions, which Spark evaluates
    without code generation. The walk is one ``aggregate`` pass plus one
    ``array_compact``, both inside the second generator, so the parse, the
    classification and the enrichment around it stay in whole-stage code
    generation.
    """
    base = [F.col(c) for c in messages.columns]
    text = messages.select(*base, _text_of(messages, payload).alias("_text"))
    wrapped = pl.with_parsed(text, F.col("_text"), "_w")
    w = F.col("_w")
    doc = pl.order_document(w)
    document = F.struct(
        pl.single_value_ok(w, F.col("_text")).alias("_single"),
        doc.alias("_doc"),
        F.struct(*[pl.json_type(doc[k]).alias(k) for k in TYPED_KEYS]).alias("_types"),
    )
    parsed = wrapped.select(*base, F.inline(F.array(document)))

    items = pl.as_item_array(F.col("_doc")["order_items"])
    start = F.struct(
        F.lit(False).alias("bad"), F.lit(False).alias("bad_id"), F.lit(0.0).cast("double").alias("total")
    )

    def step(acc: Column, it: Column) -> Column:
        price, item_id = it["price"], it["id"]
        bad = it.isNull() | (pl.is_present(price) & (pl.is_json_null(price) | ~pl.is_number(price)))
        bad_id = pl.is_value(item_id) & ~pl.is_integer(item_id)
        return F.struct(
            (acc["bad"] | F.coalesce(bad, F.lit(True))).alias("bad"),
            (acc["bad_id"] | F.coalesce(bad_id, F.lit(False))).alias("bad_id"),
            (acc["total"] + F.coalesce(pl.as_double(price), F.lit(0.0))).alias("total"),
        )

    walked = F.aggregate(items, start, step)
    derived = F.struct(
        (F.coalesce(F.col("_single"), F.lit(False)) & F.col("_doc").isNotNull()).alias("_ok"),
        walked["bad"].alias("_items_bad"),
        walked["bad_id"].alias("_item_id_bad"),
        F.array_compact(items["id"]).try_cast("array<bigint>").alias("_item_ids"),
        F.coalesce(walked["total"], F.lit(0.0)).alias("_item_price_sum"),
    )
    return parsed.select(*base, "_doc", "_types", F.inline(F.array(derived)))


def _reason(options: OrderOptions) -> Column:
    doc = F.col("_doc")
    types = F.col("_types")
    name, address, ip, currency = (doc[k] for k in ("customer_name", "order_address", "customer_ip", "order_currency"))
    order_id, order_items, ctime = doc["order_id"], doc["order_items"], doc["customer_time"]

    def is_type(key: str, name: str) -> Column:
        return types[key] == F.lit(name)

    bad_name = pl.is_present(name) & (
        pl.is_json_null(name) | ~is_type("customer_name", "STRING") | ~names.has_name_space(pl.as_string(name))
    )
    address_text = pl.as_string(address)
    bad_address = (
        pl.is_json_null(address)
        | ~is_type("order_address", "STRING")
        | addr.unsplittable_three_part(address_text)
    )
    no_address = ~pl.is_present(address)
    if options.forgive_unreadable:
        bad_name = pl.is_value(name) & ~is_type("customer_name", "STRING")
        bad_address = pl.is_value(address) & ~is_type("order_address", "STRING")
        no_address = F.lit(False)
    items_not_list = pl.is_present(order_items) & (
        pl.is_json_null(order_items) | pl.as_variant_array(order_items).isNull()
    )
    routed = is_type("order_currency", "STRING") & pl.as_string(currency).isin(*options.currency_tables)
    missing = ~pl.is_present(currency) | (~pl.is_present(ip) & routed)
    if options.stock_updates:
        missing = missing | ~pl.is_present(order_id) | ~pl.is_present(order_items)
    else:
        missing = missing | (~pl.is_present(order_id) & routed)
    bad_type = (
        (pl.is_value(order_id) & ~is_type("order_id", "BIGINT"))
        | F.coalesce(F.col("_item_id_bad"), F.lit(False))
        | (pl.is_value(ip) & ~is_type("customer_ip", "STRING"))
        | (pl.is_value(currency) & ~is_type("order_currency", "STRING"))
    )

    reason = F.when(~F.coalesce(F.col("_ok"), F.lit(False)), F.lit("bad_payload"))
    if options.require_customer_time:
        reason = reason.when(~pl.is_present(ctime), F.lit("missing_customer_time"))
    return (
        reason.when(bad_name, F.lit("bad_name"))
        .when(no_address, F.lit("missing_address"))
        .when(bad_address, F.lit("bad_address"))
        .when(items_not_list | F.coalesce(F.col("_items_bad"), F.lit(False)), F.lit("bad_items"))
        .when(missing, F.lit("missing_field"))
        .when(bad_type, F.lit("bad_type"))
    )


def _decoded() -> list[Column]:
    doc = F.col("_doc")
    types = F.col("_types")
    return [
        F.when(types["order_id"] == "BIGINT", pl.as_bigint(doc["order_id"])).alias("order_id"),
        pl.as_string(doc["customer_name"]).alias("customer_name"),
        pl.as_string(doc["customer_ip"]).alias("customer_ip"),
        pl.as_string(doc["customer_time"]).alias("customer_time"),
        pl.as_string(doc["order_address"]).alias("order_address"),
        pl.as_string(doc["order_currency"]).alias("order_currency"),
        pl.as_typed_items(doc["order_items"]).alias("order_items"),
        pl.as_double(doc["cost_shipping"]).alias("cost_shipping"),
        pl.as_double(doc["cost_tax"]).alias("cost_tax"),
        # What the enrichment and profiles need beyond the declared columns.
        pl.is_present(doc["customer_name"]).alias("customer_name_present"),
        pl.is_present(doc["customer_ip"]).alias("customer_ip_present"),
        F.coalesce(F.col("_item_ids"), F.array().cast("array<bigint>")).alias("items_list"),
        F.col("_item_price_sum").alias("item_price_sum"),
        types["customer_time"].alias("customer_time_json_type"),
        types["customer_name"].alias("customer_name_json_type"),
    ]


def classify_orders(
    messages: DataFrame, options: OrderOptions = CANONICAL, payload: str = "value"
) -> DataFrame:
    """Every input column, ``reject_reason`` (NULL when accepted) and the decoded
    order fields. Decoded fields of rejected rows carry no meaning.

    The reason is produced by a generator of its own: a filter on it (accepted
    or rejected rows) then reads a column instead of being pushed down as the
    whole rule expression and evaluated a second time next to the projection.
    """
    parsed = parse_payloads(messages, payload)
    reasoned = parsed.select(
        *[F.col(c) for c in parsed.columns], F.inline(F.array(F.struct(_reason(options).alias("reject_reason"))))
    )
    keep = [F.col(c) for c in messages.columns]
    return reasoned.select(*keep, "reject_reason", *_decoded())


def accepted(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull())


def rejected(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNotNull())


def is_routed(currency: Column) -> Column:
    """Exactly USD, EUR or GBP: case and blanks matter."""
    return F.coalesce(currency.isin(*ROUTED_CURRENCIES), F.lit(False))
