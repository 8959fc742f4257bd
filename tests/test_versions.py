"""Order versions, demand changes, order lines and stock-update lag against plain Python over whole tables."""

import datetime
import json
from bisect import bisect_left
from collections import Counter

import plain_model as pm
import pytest

from ordersmith.operators.sequence import in_sequence, next_events
from ordersmith.plans import versions
from ordersmith.sources.tables import read_item_catalog, read_order_messages, read_stock_messages


@pytest.fixture(scope="module")
def orders(spark, odd_dir):
    """(publish_time, message_id, order) of every accepted message, in time order."""
    rows = {r.message_id: (r.publish_time, r.message_id, bytes(r.value)) for r in read_order_messages(spark, odd_dir).collect()}
    return [(t, i, pm.parse(value)) for t, i, value in sorted(rows.values()) if pm.reject_reason(value) is None]


def by_order(orders):
    chains = {}
    for order in orders:
        if order[2]["order_id"] is not None:
            chains.setdefault(order[2]["order_id"], []).append(order)
    return chains


def items(doc):
    return [(i.get("id"), i.get("name"), i.get("price")) for i in doc["order_items"] or []]


def test_history_has_every_version(spark, odd_dir, orders):
    expected = set()
    for oid, chain in by_order(orders).items():
        for n, (time, i, doc) in enumerate(chain):
            until = chain[n + 1][0] if n + 1 < len(chain) else None
            changed = (None,) * 3
            if n:
                old = chain[n - 1][2]
                changed = tuple(doc[c] != old[c] for c in ("order_address", "order_currency"))
                changed += ((doc["order_items"] is None) != (old["order_items"] is None) or items(doc) != items(old),)
            expected.add((oid, n + 1, i, time, until, *changed))
    got = versions.order_version_history(spark, odd_dir).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert sum(r.valid_to is None for r in got) == len(by_order(orders)) < len(got)


def test_demand_changes_add_up_to_the_newest_version(spark, odd_dir, orders):
    expected, newest = set(), {}
    for oid, chain in by_order(orders).items():
        before = Counter()
        for time, i, doc in chain:
            now = Counter(x for x in pm.item_ids(doc) if x is not None)
            expected |= {(i, x, oid, time, now[x] - before[x]) for x in now | before if now[x] != before[x]}
            before = now
        newest[oid] = before
    got = versions.stock_adjustment_job(spark, odd_dir).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    sums = Counter()
    for r in got:
        sums[r.order_id, r.item_id] += r.change
    assert {k: n for k, n in sums.items() if n} == {(o, x): n for o, now in newest.items() for x, n in now.items()}
    assert any(r.change < 0 for r in got)


def test_order_lines_are_all_items(spark, odd_dir, orders):
    catalog = {r.item_id: (r.category, r.list_price) for r in read_item_catalog(spark, odd_dir).collect()}
    expected = Counter(
        (i, n, time, doc["order_id"], doc["order_currency"], item.get("id"), item.get("price"), *catalog.get(item.get("id"), (None, None)))
        for time, i, doc in orders
        for n, item in enumerate(doc["order_items"] or [], 1)
    )
    assert Counter(tuple(r) for r in versions.order_lines_job(spark, odd_dir).collect()) == expected


def test_lag_is_that_of_the_next_stock_update(spark, odd_dir, orders):
    updates = {}
    for r in read_stock_messages(spark, odd_dir).collect():
        doc = pm.parse(bytes(r.value))
        if doc and pm._is_int(doc.get("order_id")) and isinstance(doc.get("items_list"), list):
            if all(x is None or pm._is_int(x) for x in doc["items_list"]):
                updates.setdefault(doc["order_id"], set()).add(r.publish_time)
    updates = {o: sorted(times) for o, times in updates.items()}
    hours = {}
    for time, _, doc in orders:
        if doc["order_id"] is None:
            continue
        times = updates.get(doc["order_id"], [])
        at = bisect_left(times, time)
        lags = hours.setdefault(time.replace(minute=0, second=0, microsecond=0), [])
        lags.append((times[at] - time).total_seconds() if at < len(times) else None)
    got = versions.stock_update_lag(spark, odd_dir).collect()
    assert len(got) == len(hours)
    for r in got:
        lags = hours[r.hour_start]
        known = [x for x in lags if x is not None]
        assert (r.orders, r.updated) == (len(lags), len(known))
        assert r.max_lag_seconds == (max(known) if known else None)
        assert r.avg_lag_seconds == (pytest.approx(sum(known) / len(known)) if known else None)


def test_one_key_is_spread_over_its_days(spark):
    start = datetime.datetime(2026, 3, 1, 22)
    rows = [(1, start + datetime.timedelta(minutes=17 * (i // 2)), i) for i in range(400)] + [(2, start, 0)]
    frame = spark.createDataFrame(rows, "k long, t timestamp, i long").repartition(3)
    got = {(r.k, r.i): r for r in in_sequence(frame, "k", ["t", "i"], ["i"]).collect()}
    for i in range(400):
        r = got[1, i]
        assert (r.position, r.previous and r.previous.i, r.next and r.next.i) == (i + 1, i - 1 if i else None, i + 1 if i < 399 else None)
    assert (got[2, 0].position, got[2, 0].previous, got[2, 0].next) == (1, None, None)
    events = frame.where("i % 90 = 89")
    times = sorted(t for k, t, i in rows if i % 90 == 89)
    for r in next_events(frame, events, "k", "t").collect():
        after = [t for t in times if t >= r.t] if r.k == 1 else []
        assert r.next_time == (after[0] if after else None)


def test_empty_tables_give_empty_results(spark, tables):
    folder = tables([])
    for query in (versions.order_version_history, versions.stock_adjustment_job, versions.order_lines_job, versions.stock_update_lag):
        assert query(spark, folder).count() == 0


def test_fields_that_only_seem_to_change(spark, tables):
    def order(**other):
        return {"order_id": 1, "customer_name": "A B", "customer_ip": "x", "order_address": "a", "order_currency": "USD",
                "order_items": [{"id": 1, "price": 2}]} | other

    same = json.dumps(dict(reversed(order(order_items=[{"price": 2.0, "id": 1, "name": None}]).items())), indent=2)
    folder = tables([json.dumps(order()), same, json.dumps(order(order_items=[])), json.dumps(order(order_currency=None, order_items=[]))])
    rows = versions.order_version_history(spark, folder).orderBy("version").collect()
    assert [r.items_changed for r in rows] == [None, False, True, False]
    assert [r.currency_changed for r in rows] == [None, False, False, True]
    assert [r.address_changed for r in rows] == [None, False, False, False]
