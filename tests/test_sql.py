"""Spark batch views against the DuckDB statements of the same rules, row for
row, over the odd and sf0.01 tables."""

import collections
import math
import os

import duckdb
import pytest

from ordersmith.plans import order_rules_sql as S
from ordersmith.plans import orders, reports

CASES = {
    "order_rejects": (orders.order_rejects, S.ORDER_REJECTS_SQL),
    "routing_reconciliation": (orders.routing_reconciliation, S.ROUTING_RECONCILIATION_SQL),
    "reject_reason_summary": (orders.reject_reason_summary, S.REJECT_REASON_SUMMARY_SQL),
    "unrouted_orders": (orders.unrouted_orders, S.UNROUTED_ORDERS_SQL),
    "split_customer_name": (orders.split_customer_name, S.SPLIT_CUSTOMER_NAME_SQL),
    "parse_order_address": (orders.parse_order_address, S.PARSE_ORDER_ADDRESS_SQL),
    "order_total": (orders.order_total, S.ORDER_TOTAL_SQL),
    "order_total_rounded": (orders.order_total_rounded, S.ORDER_TOTAL_ROUNDED_SQL),
    "order_total_with_charges": (orders.order_total_with_charges, S.ORDER_TOTAL_WITH_CHARGES_SQL),
    "items_per_order_distribution": (reports.items_per_order_distribution, S.ITEMS_PER_ORDER_DISTRIBUTION_SQL),
    "name_token_profile": (reports.name_token_profile, S.NAME_TOKEN_PROFILE_SQL),
    "address_shape_profile": (reports.address_shape_profile, S.ADDRESS_SHAPE_PROFILE_SQL),
    "customer_time_quality": (reports.customer_time_quality, S.CUSTOMER_TIME_QUALITY_SQL),
    "item_demand": (reports.item_demand, S.ITEM_DEMAND_SQL),
    "top_items": (reports.top_items, S.TOP_ITEMS_SQL),
    "item_pair_cooccurrence": (reports.item_pair_cooccurrence, S.ITEM_PAIR_COOCCURRENCE_SQL),
    "unrouted_currency_summary": (reports.unrouted_currency_summary, S.UNROUTED_CURRENCY_SUMMARY_SQL),
    "order_value_histogram": (reports.order_value_histogram, S.ORDER_VALUE_HISTOGRAM_SQL),
}


def duck(tables_dir):
    con = duckdb.connect()
    for table in ("order_messages", "item_catalog"):
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, table + '.parquet')}')")
    return con


def norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    return v


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql(spark, data_root, which, name):
    tables_dir = os.path.join(data_root, which)
    query, sql = CASES[name]
    got = collections.Counter(tuple(norm(v) for v in r) for r in query(spark, tables_dir).collect())
    want = collections.Counter(tuple(norm(v) for v in r) for r in duck(tables_dir).execute(sql).fetchall())
    assert got == want, (list((got - want).items())[:3], list((want - got).items())[:3])
