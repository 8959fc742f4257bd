"""Enrichment of accepted orders: names, structured address, totals, and the
six-column payment-history row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import address as addr
from ordersmith.functions import names
from ordersmith.functions import totals
from ordersmith.options import CANONICAL, OrderOptions
from ordersmith.schemas import PAYMENT_COLUMNS


def split_customer_name(orders: DataFrame) -> DataFrame:
    """Add customer_firstname and customer_lastname (see ``functions.names``)."""
    name = F.col("customer_name")
    present = F.col("customer_name_present")
    return orders.withColumns(
        {
            "customer_firstname": names.first_name(name, present),
            "customer_lastname": names.last_name(name, present),
        }
    )


def parse_order_address(orders: DataFrame, nested: bool = False) -> DataFrame:
    """Add the five address fields, or, with ``nested``, replace order_address
    by a one-element array of the address record as the payment table holds it."""
    text = F.col("order_address")
    if nested:
        return orders.withColumn("order_address", F.array(addr.address_struct(text)))
    return orders.withColumns(
        {"_address": addr.address_struct(text)}
    ).select("*", "_address.*").drop("_address")


def order_total(orders: DataFrame, options: OrderOptions = CANONICAL) -> DataFrame:
    """Add cost_total: the item-price fold, optionally with charges, optionally rounded.

    Decoded orders carry the fold as ``item_price_sum`` (computed where the
    item list is walked anyway); other inputs fold their order_items here.
    """
    if "item_price_sum" in orders.columns:
        items_total = F.coalesce(F.col("item_price_sum"), F.lit(0.0))
    else:
        items_total = totals.item_price_sum(F.col("order_items"))
    return orders.withColumn(
        "cost_total",
        totals.finish_total(
            items_total,
            F.col("cost_shipping"),
            F.col("cost_tax"),
            round_total=options.round_total,
            include_charges=options.include_charges,
        ),
    )


def enrich_orders(orders: DataFrame, options: OrderOptions = CANONICAL) -> DataFrame:
    """All enrichments at once; order_address becomes the nested record array."""
    return order_total(parse_order_address(split_customer_name(orders), nested=True), options)


def project_payment_history(enriched: DataFrame) -> DataFrame:
    """The six payment-history columns, in table order."""
    return enriched.select(*PAYMENT_COLUMNS)
