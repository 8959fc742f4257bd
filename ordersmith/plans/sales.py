"""Sales by category and the demand to expect, from orders and the item catalog."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersmith.functions.event_time import utc_date
from ordersmith.operators import decode, items
from ordersmith.plans.orders import accepted_orders, delivered_messages
from ordersmith.sources import sinks
from ordersmith.sources.tables import read_item_catalog


def category_sales(accepted: DataFrame, catalog: DataFrame) -> DataFrame:
    """Orders, lines and revenue by day, currency and category, with subtotals by day and by currency.

    An order has the content of its newest version and the day of its earliest. Lines are
    added up by order and category first. An order's first line belongs to one category
    alone, so counting first lines gives the distinct orders of each subtotal.
    """
    content = F.struct("order_currency", F.transform("order_items", lambda i: F.struct(i["id"].alias("id"), i["price"].alias("price"))).alias("items"))
    orders = accepted.where("order_id is not null").groupBy("order_id").agg(
        F.max_by(content, F.struct("publish_time", "message_id")).alias("newest"), F.min("publish_time").alias("placed")
    )
    orders = orders.where(decode.is_routed(F.col("newest.order_currency")))
    lines = orders.select(
        "order_id", utc_date(F.col("placed")).alias("day"), F.col("newest.order_currency").alias("currency"), F.posexplode("newest.items").alias("at", "item")
    )
    # one row per order and item before the catalog is joined
    bought = lines.groupBy("order_id", "day", "currency", F.col("item.id").alias("item_id")).agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce("item.price", F.lit(0.0))).alias("revenue"), F.min("at").alias("at")
    )
    known = bought.join(catalog.select("item_id", "category"), "item_id", "left")
    parts = known.groupBy("order_id", "day", "currency", "category").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.min("at").alias("at")
    )
    groups = parts.groupingSets([["day", "currency", "category"], ["day", "currency"], ["currency"]], "day", "currency", "category")
    by_category = F.grouping("category") == 0
    return groups.agg(
        F.when(by_category, "category").when(F.grouping("day") == 0, "day").otherwise("currency").alias("level"),
        F.when(by_category, F.count(F.lit(1))).otherwise(F.count_if(F.col("at") == 0)).alias("orders"),
        F.sum("lines").alias("lines"),
        F.sum("revenue").alias("revenue"),
    ).select("level", "day", "currency", "category", "orders", "lines", "revenue")


def category_sales_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sales report per day, currency and item category with subtotals."""
    accepted = decode.accepted(delivered_messages(spark, tables_dir))
    return sinks.stored(category_sales(accepted, read_item_catalog(spark, tables_dir)), "category_sales")


#: Slots that hold a weekday's share near the average while few orders are known.
STEADINESS = 500
WEEK = 7


def weekday_factors(totals: dict[datetime.date, int], days: list[datetime.date]) -> list[float]:
    """How much more than on average is ordered on each weekday (Monday first), from the totals of these days."""
    average = sum(totals.get(d, 0) for d in days) / max(len(days), 1)
    factors = []
    for weekday in range(WEEK):
        own = [totals.get(d, 0) for d in days if d.weekday() == weekday]
        factors.append((sum(own) + STEADINESS) / (average * len(own) + STEADINESS))
    return factors


def demand_forecast(orders: DataFrame) -> DataFrame:
    """Each item's expected slots for the week after the last order, and for the last week as it
    would have been forecast the day before, beside its demand.

    orders has message_id, publish_time and items_list. An item's forecast is its daily average
    times what all items together show for the weekday.
    """
    dated = orders.select("message_id", utc_date(F.col("publish_time")).alias("day"), "items_list")
    slots = items.item_slots(dated, "day").groupBy("item_id", "day").agg(F.count(F.lit(1)).alias("slots"))
    # days without any item still are days with orders
    days = dated.select("day").distinct().withColumns({"item_id": F.lit(None).cast("bigint"), "slots": F.lit(0).cast("bigint")})
    daily = sinks.stored(slots.unionByName(days), "daily_demand")
    totals = {r.day: r.slots for r in daily.groupBy("day").agg(F.sum("slots").alias("slots")).collect()}
    # without orders any date will do, as there are no items to forecast
    first, last = (min(totals), max(totals)) if totals else (datetime.date(1970, 1, 1),) * 2
    known = [first + datetime.timedelta(n) for n in range((last - first).days + 1)]
    past = known[:-WEEK]
    start = last - datetime.timedelta(WEEK - 1)

    shown = []
    for of, count, dates in (("past", len(past), range(WEEK)), ("all", len(known), range(WEEK, 2 * WEEK))):
        factors = weekday_factors(totals, past if of == "past" else known)
        for n in dates:
            day = start + datetime.timedelta(n)
            forecast = F.col(of) * factors[day.weekday()] / max(count, 1)
            demand = F.coalesce(F.try_element_at("recent", F.lit(day)), F.lit(0)) if of == "past" else F.lit(None)
            shown.append(F.struct(F.lit(day).alias("day"), forecast.alias("forecast"), demand.cast("bigint").alias("demand")))
    recent = F.when(F.col("day") >= start, F.struct("day", "slots"))
    by_item = daily.where("item_id is not null").groupBy("item_id").agg(
        F.coalesce(F.sum(F.when(F.col("day") < start, F.col("slots"))), F.lit(0)).alias("past"),
        F.sum("slots").alias("all"),
        F.map_from_entries(F.collect_list(recent)).alias("recent"),
    )
    return by_item.select("item_id", F.inline(F.array(*shown)))


def item_demand_forecast_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demand of every item in the coming week, and the last week's forecast beside what was ordered."""
    orders = accepted_orders(spark, tables_dir, columns=("publish_time", "items_list"))
    return sinks.stored(demand_forecast(orders), "demand_forecast")
