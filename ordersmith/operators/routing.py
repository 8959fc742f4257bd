"""Routing of accepted orders to the per-currency payment tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.options import CURRENCY_TABLES


def filter_currency(orders: DataFrame, code: str) -> DataFrame:
    """Orders whose currency is exactly ``code``; case and blanks matter."""
    return orders.where(F.col("order_currency") == F.lit(code))


def target_table(currency: Column, tables: dict[str, str] = CURRENCY_TABLES) -> Column:
    """The payment table an order goes to, NULL for every other currency."""
    expr = F.lit(None).cast("string")
    for code, table in tables.items():
        expr = F.when(currency == F.lit(code), F.lit(table)).otherwise(expr)
    return expr


def route_by_currency(orders: DataFrame, tables: dict[str, str] = CURRENCY_TABLES) -> DataFrame:
    """Add ``target``, the payment table of each order (NULL when unrouted)."""
    return orders.withColumn("target", target_table(F.col("order_currency"), tables))


def unrouted(orders: DataFrame) -> DataFrame:
    return orders.where(target_table(F.col("order_currency")).isNull())
