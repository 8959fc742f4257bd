"""Repairs of the payment tables and recovery of rejected orders against plain Python over whole tables."""

import datetime
import json
import re
from collections import Counter

import plain_model as pm
import pytest

from ordersmith import schemas
from ordersmith.options import OrderOptions
from ordersmith.plans import repairs
from ordersmith.plans.orders import order_rejects
from ordersmith.session import run_dir
from ordersmith.sources import sinks
from ordersmith.sources.tables import read_order_messages, read_payment_rows
from ordersmith.streaming.order_job import read_config

TARGETS = {c: f"{c.lower()}_order_payment_history" for c in pm.ROUTED}


def payment(doc):
    """The payment columns of an order as plain values."""
    first, last = pm.names(doc)
    return doc["order_id"], tuple(pm.address(doc["order_address"])), first, last, doc["customer_ip"], round(pm.item_sum(doc), 2)


def as_payment(row):
    (address,) = row.order_address
    return row.order_id, tuple(address), row.customer_firstname, row.customer_lastname, row.customer_ip, row.cost_total


@pytest.fixture(scope="module")
def due(spark, odd_dir):
    """Publish time, table and payment of every accepted routed message."""
    rows = {}
    for r in read_order_messages(spark, odd_dir).collect():
        if pm.reject_reason(bytes(r.value)) is None:
            doc = pm.parse(bytes(r.value))
            if doc["order_currency"] in pm.ROUTED:
                rows[r.message_id] = r.publish_time, TARGETS[doc["order_currency"]], payment(doc)
    return rows


def test_repairs_name_each_departure(spark, odd_dir, due):
    found = Counter((r.message_id, r.target) for r in read_payment_rows(spark, odd_dir).collect())
    wanted = {(i, target): row for i, (_, target, row) in due.items()}
    expected = {(*key, "add", 1, wanted[key]) for key in wanted if not found[key]}
    expected |= {(*key, "remove", n - (key in wanted), None) for key, n in found.items() if n > (key in wanted)}
    got = repairs.payment_gap_repair_job(spark, odd_dir).collect()
    rows = {(r.message_id, r.target, r.action, r.rows, as_payment(r) if r.action == "add" else None) for r in got}
    assert rows == expected and len(got) == len(expected)
    assert {r.action for r in got} == {"add", "remove"}
    assert all(r[c] is None for r in got if r.action == "remove" for c in schemas.PAYMENT_COLUMNS)


def test_a_second_repair_finds_nothing(spark, odd_dir, due):
    wanted = sinks.stored(repairs.due_payments(spark, odd_dir), "t-due")
    found = read_payment_rows(spark, odd_dir)
    root = run_dir(spark, "t-repair")
    changes, after = repairs.repair_payments(wanted, found, root)
    assert repairs.payment_repairs(wanted, after).count() == 0
    assert after.count() == len(due)
    added = changes.where("action = 'add'").count()
    assert sinks.PaymentTables(spark, f"{root}/tables").read_all().count() == added > 0
    # rows that were right are still the same ones
    assert after.join(found, found.columns, "left_semi").count() == len(due) - added


def test_reconciliation_counts_by_day(spark, odd_dir, due):
    wanted = {(t.date(), target, i) for i, (t, target, _) in due.items()}
    found = Counter((r.publish_time.date(), r.target, r.message_id) for r in read_payment_rows(spark, odd_dir).collect())
    days = {}
    for key in wanted | set(found):
        counts = days.setdefault(key[:2], [0, 0, 0, 0])
        counts[0] += key in wanted
        counts[1] += found[key]
        counts[2] += key in wanted and not found[key]
        counts[3] += max(found[key] - (key in wanted), 0)
    got = {(r.day, r.target): [r.expected, r.found, r.missing, r.surplus] for r in repairs.payment_history_reconciliation_by_day(spark, odd_dir).collect()}
    assert got == days
    assert all(found == expected - missing + surplus for expected, found, missing, surplus in got.values())


# The repairs in plain Python, on the parsed order.
INTEGER, NUMBER = r"-?(0|[1-9]\d*)", r"-?(0|[1-9]\d*)(\.\d+)?([eE][-+]?\d+)?"


def number(value, pattern):
    return json.loads(value) if isinstance(value, str) and re.fullmatch(pattern, value, re.ASCII) else value


def repaired(value):
    """The order after repair, and its names and address where they cannot be split."""
    doc = pm.parse(value.removeprefix(b"\xef\xbb\xbf"))
    if doc is None:
        return None, {}
    fixed = {}
    if "order_id" in doc:
        doc["order_id"] = number(doc["order_id"], INTEGER)
    for item in doc["order_items"] if isinstance(doc.get("order_items"), list) else []:
        if isinstance(item, dict):
            item |= {k: number(item[k], p) for k, p in (("id", INTEGER), ("price", NUMBER)) if k in item}
    name = doc.get("customer_name", "")
    if "customer_name" in doc and (name is None or (isinstance(name, str) and " " not in name)):
        fixed["names"] = (" " if name is None else name, " ")
        doc["customer_name"] = "A B"
    address = doc.get("order_address")
    if address is None or (isinstance(address, str) and pm.reject_reason(json.dumps({"order_address": address})) == "bad_address"):
        fixed["address"] = (None,) * 5
        doc["order_address"] = ""
    return doc, fixed


def test_repaired_orders_are_paid_once(spark, odd_dir):
    rejects = order_rejects(spark, odd_dir)
    expected, kept, updates = {}, set(), 0
    for r in rejects.collect():
        doc, fixed = repaired(bytes(r.value))
        if doc is None or pm.reject_reason(json.dumps(doc)) is not None:
            kept.add((r.message_id, r.reject_reason))
            continue
        updates += 1
        if doc["order_currency"] in pm.ROUTED:
            oid, address, first, last, ip, total = payment(doc)
            first, last = fixed.get("names", (first, last))
            row = oid, fixed.get("address", address), first, last, ip, total
            expected[r.message_id] = r.reject_reason, TARGETS[doc["order_currency"]], row
    root = run_dir(spark, "t-recovery")
    paid, left = repairs.recover_rejects(rejects, root)
    assert {r.message_id: (r.reject_reason, r.target, as_payment(r)) for r in paid.collect()} == expected
    assert {(r.message_id, r.reject_reason) for r in left.collect()} == kept
    assert len({reason for reason, _, _ in expected.values()}) > 2 and kept
    tables = sinks.PaymentTables(spark, f"{root}/tables")
    _, left = repairs.recover_rejects(rejects, root)
    assert tables.read_all().count() == len(expected)
    assert sinks.read_published_stock_updates(spark, f"{root}/stock_updates").count() == updates
    again, still = repairs.recover_rejects(left, run_dir(spark, "t-recovery-again"))
    assert again.count() == 0 and still.count() == len(kept)


def test_text_inside_strings_is_not_repaired(spark, tables):
    # made up for the test: a name that looks like a key with a number
    order = {"order_id": "7", "customer_name": 'Al "id":"5" X', "customer_ip": "x", "order_address": None,
             "order_currency": "EUR", "order_items": [{"id": "1", "price": "2.50"}, {"price": 1e0}]}
    bad = order | {"order_id": "07"}
    folder = tables([json.dumps(order, indent=1), json.dumps(bad), "﻿" + json.dumps(order | {"order_id": 8})])
    rows = repairs.reject_recovery_job(spark, folder).collect()
    assert {(r.order_id, r.customer_lastname, r.cost_total) for r in rows} == {(7, '"id":"5"', 3.5), (8, '"id":"5"', 3.5)}


def test_configured_job_fills_the_tables_of_its_map(spark, odd_dir, tmp_path):
    from ordersmith.plans import jobs

    rows = jobs.configured_order_job(spark, odd_dir)
    fixed = jobs.order_processing_job(spark, odd_dir)
    usual = rows.where(rows.target.isin(*TARGETS.values()))
    assert usual.exceptAll(fixed).count() == 0 and fixed.exceptAll(usual).count() == 0
    six = (*pm.ROUTED, "JPY", "CAD", "CHF")
    expected = Counter()
    for value in {r.message_id: bytes(r.value) for r in read_order_messages(spark, odd_dir).collect()}.values():
        if pm.reject_reason(value) is None:
            doc = pm.parse(value)
            if doc["order_currency"] in six and "customer_ip" in doc:
                expected[f"{doc['order_currency'].lower()}_order_payment_history"] += 1
    assert {r.target: r["count"] for r in rows.groupBy("target").count().collect()} == expected


def test_configuration_is_read_from_json():
    config = read_config('{"source": "in", "output_root": "out", "options": {"round_total": false, "currency_tables": {"JPY": "yen"}}}')
    assert config.options == OrderOptions(round_total=False, currency_tables={"JPY": "yen"})
    with pytest.raises(TypeError):
        read_config('{"source": "in", "output_root": "out", "sink": "made up"}')


def test_utc_days_do_not_depend_on_the_session(spark):
    from pyspark.sql import functions as F

    from ordersmith.functions.event_time import utc_hour

    times = spark.createDataFrame([(datetime.datetime(1969, 12, 31, 23, 59, 59),), (datetime.datetime(2026, 3, 2, 5, 30),)], "t timestamp")
    assert [r[0] for r in times.select(utc_hour(F.col("t"))).collect()] == [datetime.datetime(1969, 12, 31, 23), datetime.datetime(2026, 3, 2, 5)]
