"""Recovered, repeated and expired payments and sales figures against plain Python over whole tables."""

import datetime
import os
from collections import Counter, defaultdict

import plain_model as pm
import pytest
from pyspark.sql import functions as F

from ordersmith.plans import payments, sales
from ordersmith.plans.orders import delivered_messages, each_once, order_rejects
from ordersmith.plans.repairs import due_payments
from ordersmith.operators import decode
from ordersmith.session import run_dir
from ordersmith.sources.tables import read_item_catalog, read_order_messages

TARGETS = {c: f"{c.lower()}_order_payment_history" for c in pm.ROUTED}
NOTHING = (None,) * 5


def payment(doc):
    first, last = pm.names(doc)
    return doc["order_id"], tuple(pm.address(doc["order_address"])), first, last, doc["customer_ip"], round(pm.item_sum(doc), 2)


def as_payment(row):
    (address,) = row.order_address
    return row.order_id, tuple(address), row.customer_firstname, row.customer_lastname, row.customer_ip, row.cost_total


@pytest.fixture(scope="module")
def messages(spark, odd_dir):
    """(publish_time, message_id, payload) of every distinct message, in time order."""
    rows = {r.message_id: (r.publish_time, r.message_id, bytes(r.value)) for r in read_order_messages(spark, odd_dir).collect()}
    return sorted(rows.values())


@pytest.fixture(scope="module")
def orders(messages):
    return [(t, i, pm.parse(value)) for t, i, value in messages if pm.reject_reason(value) is None]


def by_order(orders):
    chains = defaultdict(list)
    for order in orders:
        if order[2]["order_id"] is not None:
            chains[order[2]["order_id"]].append(order)
    return chains


def corrected(doc):
    code = doc["order_currency"]
    if code is None or code in pm.ROUTED or "customer_ip" not in doc:
        return None
    code = "".join(chr(ord(c) - 32) if "a" <= c <= "z" else c for c in code.strip(" \t\r\n"))
    return TARGETS.get(code)


def test_misspelt_currencies_are_booked_once(spark, odd_dir, orders):
    counted = [(i, doc) for _, i, doc in orders if doc["order_id"] is None]
    for chain in by_order(orders).values():
        if not any(doc["order_currency"] in pm.ROUTED for _, _, doc in chain):
            counted.append(chain[-1][1:])
    expected = {i: (doc["order_currency"], corrected(doc), payment(doc)) for i, doc in counted if corrected(doc)}
    got = payments.currency_recovery_job(spark, odd_dir)
    rows = got.collect()
    assert {r.message_id: (r.order_currency, r.target, as_payment(r)) for r in rows} == expected
    assert len(rows) == len(expected) > 0
    root = run_dir(spark, "t-recovered")
    for _ in range(2):
        tables = payments.book_payments(got, root, "t")
        assert tables.read_all().count() == len(expected)


def test_only_plain_letters_are_capitalised(spark):
    codes = ["usd", " Eur\r\n", "uſd", " GBP", None]
    rows = spark.createDataFrame([(c,) for c in codes], "c string").select(payments.corrected_currency(F.col("c"))).collect()
    assert [r[0] for r in rows] == ["USD", "EUR", "UſD", " GBP", None]


def repeated(orders, max_gap):
    """Each order that equals an earlier one, with that order and the seconds between them."""
    first = {}
    for time, i, doc in orders:
        if doc["order_currency"] in pm.ROUTED and doc["order_id"] is not None:
            first.setdefault(doc["order_id"], (time, i, doc))
    seen, found = {}, set()
    for oid, (time, i, doc) in first.items():
        who = (doc.get("customer_name"), doc["customer_ip"], doc["order_currency"])
        items = Counter((x.get("id"), x.get("price")) for x in doc["order_items"])
        if None in who or not items:
            continue
        key = (*who, frozenset(items.items()))
        if key in seen and time - seen[key][0] <= max_gap:
            gap = (time - seen[key][0]).total_seconds()
            found.add((oid, i, time, doc["order_currency"], round(pm.item_sum(doc), 2), seen[key][1], gap))
        seen[key] = time, oid
    return found


def test_orders_paid_twice(spark, odd_dir, orders):
    expected = repeated(orders, datetime.timedelta(hours=24))
    got = payments.double_payment_job(spark, odd_dir).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 0
    wider = payments.double_payment_job(spark, odd_dir, datetime.timedelta(days=30)).collect()
    assert {tuple(r) for r in wider} == repeated(orders, datetime.timedelta(days=30)) > expected


def test_old_personal_data_is_gone(spark, odd_dir, messages, orders):
    until = messages[-1][0] - datetime.timedelta(days=14)
    expected = {}
    for time, i, doc in orders:
        if doc["order_currency"] in pm.ROUTED:
            row = payment(doc)
            row = (row[0], NOTHING, None, None, None, row[5]) if time < until else row
            expected[i] = TARGETS[doc["order_currency"]], row
    got = payments.personal_data_retention_job(spark, odd_dir).collect()
    assert {r.message_id: (r.target, as_payment(r)) for r in got} == expected and len(got) == len(expected)
    assert 0 < sum(r.customer_lastname is None for r in got) < len(got)


def test_no_file_keeps_what_has_expired(spark, odd_dir, messages):
    due = decode.dedup_messages(due_payments(spark, odd_dir))
    rejects = each_once(decode.rejected(delivered_messages(spark, odd_dir)), "publish_time", "value", "reject_reason")
    newest = due.agg(F.max(F.unix_micros("publish_time"))).first()[0]
    keep = datetime.timedelta(days=14)
    tables = payments.retained(due, rejects, newest, keep)
    until = newest - keep // payments.MICROSECOND
    expired = F.unix_micros("publish_time") < until
    # every Parquet file that is left below either folder, whether the table lists it or not
    files = [
        [os.path.join(d, f) for d, _, names in os.walk(t.path) for f in names if f.endswith(".parquet")] for t in tables
    ]
    assert spark.read.parquet(*files[0]).where(expired & F.col("customer_ip").isNotNull()).count() == 0
    assert spark.read.parquet(*files[1]).where(expired & F.col("value").isNotNull()).count() == 0
    left = tables[1].read().where("message_id is not null").count()
    assert left == rejects.where(~expired).count() < order_rejects(spark, odd_dir).count()
    payments.forget_expired(*tables, until)
    assert files == [
        [os.path.join(d, f) for d, _, names in os.walk(t.path) for f in names if f.endswith(".parquet")] for t in tables
    ]


def test_sales_add_up_by_category_day_and_currency(spark, odd_dir, orders):
    category = {r.item_id: r.category for r in read_item_catalog(spark, odd_dir).collect()}
    expected = defaultdict(lambda: [set(), 0, 0.0])
    for oid, chain in by_order(orders).items():
        doc = chain[-1][2]
        if doc["order_currency"] not in pm.ROUTED:
            continue
        day, currency = chain[0][0].date(), doc["order_currency"]
        for item in doc["order_items"]:
            name = category.get(item.get("id"))
            for key in (("category", day, currency, name), ("day", day, currency, None), ("currency", None, currency, None)):
                group = expected[key]
                group[0].add(oid)
                group[1] += 1
                group[2] += item.get("price") or 0.0
    got = {tuple(r)[:4]: r for r in sales.category_sales_job(spark, odd_dir).collect()}
    assert got.keys() == expected.keys()
    for key, (ids, lines, revenue) in expected.items():
        assert (got[key].orders, got[key].lines) == (len(ids), lines)
        assert got[key].revenue == pytest.approx(revenue)


@pytest.mark.parametrize("name", ["odd", "sf0.01"])
def test_forecasts_are_no_worse_than_the_daily_average(spark, data_root, name):
    folder = os.path.join(data_root, name)
    demand, accepted = Counter(), set()
    rows = {r.message_id: (r.publish_time.date(), bytes(r.value)) for r in read_order_messages(spark, folder).collect()}
    for day, value in rows.values():
        if pm.reject_reason(value) is None:
            accepted.add(day)
            demand.update((x, day) for x in pm.item_ids(pm.parse(value)) if x is not None)
    last, first = max(accepted), min(accepted)
    week = [last + datetime.timedelta(n) for n in range(-6, 8)]
    got = {(r.item_id, r.day): r for r in sales.item_demand_forecast_job(spark, folder).collect()}
    assert got.keys() == {(x, day) for x, _ in demand for day in week}
    past = Counter()
    for (x, day), n in demand.items():
        past[x] += n if day < week[0] else 0
    error = plain = 0.0
    for (x, day), r in got.items():
        assert r.forecast >= 0 and r.demand == (demand[x, day] if day <= last else None)
        if day <= last:
            error += (r.forecast - r.demand) ** 2
            plain += (past[x] / (week[0] - first).days - r.demand) ** 2
    assert error <= 1.1 * plain


def test_last_week_does_not_change_its_own_forecast(spark):
    start = datetime.datetime(2026, 3, 2, 12)
    rows = [(n, start + datetime.timedelta(n % 20), [1 + n % 3, None]) for n in range(200)]
    schema = "message_id long, publish_time timestamp, items_list array<bigint>"

    def forecasts(changed):
        found = sales.demand_forecast(spark.createDataFrame(changed, schema)).where("demand is not null").collect()
        return {(r.item_id, r.day): r.forecast for r in found}

    busier = [(i, t, ids * (5 if i % 20 > 12 else 1)) for i, t, ids in rows]
    assert forecasts(rows) == forecasts(busier) and len(forecasts(rows)) == 21


def test_no_orders_give_no_rows(spark, tables):
    folder = tables([])
    for job in (payments.currency_recovery_job, payments.double_payment_job, payments.personal_data_retention_job,
                sales.category_sales_job, sales.item_demand_forecast_job):
        assert job(spark, folder).count() == 0
