"""Reports and analytics checked by brute force with the plain-Python model
over the odd table (nulls, repeated rows, repeated keys)."""

import collections
import datetime
import itertools
import json
import math
import os
import re

import plain_model as pm
import pytest

from ordersmith.plans import jobs, reports
from ordersmith.plans import orders as P
from ordersmith.sources.tables import table_path


@pytest.fixture(scope="module")
def model_rows(spark, odd_dir):
    """(message_id, publish_time, ordering_key, doc) of accepted distinct messages, and all distinct rows."""
    rows = spark.read.parquet(table_path(odd_dir, "order_messages")).distinct().collect()
    accepted = [(r.message_id, r.publish_time, r.ordering_key, pm.parse(bytes(r.value)))
                for r in rows if pm.reject_reason(bytes(r.value)) is None]
    return rows, accepted


def test_reconciliation_and_reasons(spark, odd_dir, model_rows):
    rows, accepted = model_rows
    rec = {r.outcome: (r.messages, r.stock_updates) for r in P.routing_reconciliation(spark, odd_dir).collect()}
    assert sum(m for m, _ in rec.values()) == len(rows)
    cur = collections.Counter(doc.get("order_currency") for *_, doc in accepted)
    assert rec["usd"] == (cur["USD"], cur["USD"]) and rec["rejected"][1] == 0
    reasons = collections.Counter(pm.reject_reason(bytes(r.value)) for r in rows)
    got = {r.reject_reason: (r.messages, r.share) for r in P.reject_reason_summary(spark, odd_dir).collect()}
    assert {k: v[0] for k, v in got.items()} == {k: v for k, v in reasons.items() if k is not None}
    assert all(math.isclose(s, got[k][0] / len(rows)) for k, (_, s) in got.items())


def test_currency_totals(spark, odd_dir, model_rows):
    _, accepted = model_rows
    got = {r.currency: (r.orders, r.revenue) for r in reports.currency_totals(spark, odd_dir).collect()}
    for code in pm.ROUTED:
        totals = [round(pm.item_sum(d), 2) for *_, d in accepted if d.get("order_currency") == code]
        assert got[code][0] == len(totals)
        assert math.isclose(got[code][1], sum(totals), rel_tol=1e-9)


def brute_force_itemsets(baskets, need):
    """Every itemset held by at least ``need`` baskets, level by level."""
    out = {}
    level = {frozenset([i]) for b in baskets for i in b}
    while level:
        counted = {s: sum(1 for b in baskets if s <= b) for s in level}
        frequent = {s: n for s, n in counted.items() if n >= need}
        out.update(frequent)
        keys = list(frequent)
        level = {a | b for a in keys for b in keys if len(a | b) == len(a) + 1}
    return {tuple(sorted(s)): n for s, n in out.items()}


def test_baskets_of_a_hot_item_stay_spread(spark, monkeypatch):
    """Sets of up to five items are counted without shuffling the baskets by item."""
    from ordersmith.operators.itemsets import frequent_itemsets

    baskets = [frozenset({1} | {i for i in range(2, 9) if (n >> (i - 2)) & 1 or n % 3 == i % 3}) for n in range(60)]
    frame = spark.createDataFrame([(n, sorted(b)) for n, b in enumerate(baskets)], "message_id long, items array<bigint>")
    plans, checkpoint = [], type(frame).checkpoint

    def noted(self, *args, **kwargs):
        plans.append(self._jdf.queryExecution().executedPlan().toString())
        return checkpoint(self, *args, **kwargs)

    monkeypatch.setattr(type(frame), "checkpoint", noted)
    got = {tuple(r["items"]): r.orders for r in frequent_itemsets(spark, frame, 10).collect()}
    want = brute_force_itemsets(baskets, 10)
    assert got == want and max(map(len, want)) >= 5
    assert plans and not any("hashpartitioning(item#" in plan for plan in plans)


def _event_time(doc):
    """The order time as the two accepted forms give it, in UTC."""
    text = doc.get("customer_time")
    if not isinstance(text, str):
        return None
    if not re.fullmatch(r"\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d|T\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d))", text, re.ASCII):
        return None
    try:
        when = datetime.datetime.fromisoformat(text)
    except ValueError:
        return None
    return when.astimezone(datetime.UTC).replace(tzinfo=None) if when.tzinfo else when


def _day(doc):
    when = _event_time(doc)
    return when and when.date()


def _routed(accepted):
    return [(m, t, k, d, round(pm.item_sum(d), 2)) for m, t, k, d in accepted if d.get("order_currency") in pm.ROUTED]


def _sums(pairs):
    """key -> (rows, total) of (key, amount) pairs."""
    out = collections.defaultdict(lambda: [0, 0.0])
    for key, amount in pairs:
        out[key][0] += 1
        out[key][1] += amount
    return {k: (n, pytest.approx(total)) for k, (n, total) in out.items()}


def test_daily_and_state_revenue(spark, odd_dir, model_rows):
    routed = _routed(model_rows[1])
    got = {(r.day, r.currency): (r.orders, r.revenue) for r in reports.daily_currency_revenue(spark, odd_dir).collect()}
    assert got == _sums(((_day(d), d["order_currency"]), v) for *_, d, v in routed)
    three = [(d, v) for *_, d, v in routed if len(d["order_address"].split(",")) == 3]
    got = {(r.order_state_code, r.currency): (r.orders, r.revenue) for r in reports.state_order_counts(spark, odd_dir).collect()}
    assert got == _sums(((pm.address(d["order_address"])[3], d["order_currency"]), v) for d, v in three)


def test_customer_spend(spark, odd_dir, model_rows):
    routed = [r for r in _routed(model_rows[1]) if r[2] is not None]
    spend = _sums(((d["order_currency"], k), v) for _, _, k, d, v in routed)
    for r in reports.customer_spend_summary(spark, odd_dir).collect():
        own = [(t, d) for _, t, k, d, _ in routed if k == r.ordering_key]
        assert (r.orders, r.first_publish, r.last_publish) == (len(own), min(t for t, _ in own), max(t for t, _ in own))
        for code, amount in zip(("USD", "EUR", "GBP"), (r.usd_spend, r.eur_spend, r.gbp_spend), strict=True):
            assert amount == spend.get((code, r.ordering_key), (0, 0.0))[1]
    exact = collections.defaultdict(float)
    for _, _, k, d, v in routed:
        exact[d["order_currency"], k] += v
    got = {(r.currency, r["rank"]): r.ordering_key for r in reports.top_customers_by_spend(spark, odd_dir).collect()}
    for code in pm.ROUTED:
        best = sorted((-round(v, 6), k) for (c, k), v in exact.items() if c == code)[:10]
        assert [got[code, i + 1] for i in range(len(best))] == [k for _, k in best]


def test_items_against_catalog(spark, odd_dir, model_rows):
    catalog = {r.item_id: r.list_price for r in spark.read.parquet(table_path(odd_dir, "item_catalog")).collect()}
    listed, unknown = collections.defaultdict(list), collections.defaultdict(list)
    for m, t, _, d in model_rows[1]:
        for it in d.get("order_items") or []:
            if it.get("id") is not None and it.get("price") is not None and catalog.get(it["id"]) is not None:
                listed[it["id"]].append(abs(it["price"] - catalog[it["id"]]))
            if it.get("id") is not None and it["id"] not in catalog:
                unknown[it["id"]].append((m, t))
    got = {r.item_id: (r.slots, r.off_list, r.max_abs_diff) for r in reports.price_deviation_from_catalog(spark, odd_dir).collect()}
    assert got == {i: (len(v), sum(x > 0.005 for x in v), pytest.approx(max(v))) for i, v in listed.items()}
    got = {r.item_id: (r.slots, r.orders, r.first_seen) for r in reports.unknown_item_ids(spark, odd_dir).collect()}
    assert got == {i: (len(v), len({m for m, _ in v}), min(t for _, t in v)) for i, v in unknown.items()}


def test_late_orders_and_unknown_keys(spark, odd_dir, model_rows):
    rows, accepted = model_rows
    lag = {m: (t - e).total_seconds() for m, t, _, d in accepted if (e := _event_time(d))}
    got = {r.message_id: r.lag_seconds for r in reports.late_order_report(spark, odd_dir).collect()}
    assert got == {m: pytest.approx(s) for m, s in lag.items() if s > 3600}
    drift = collections.defaultdict(list)
    for r in rows:
        for key in set(pm.parse(bytes(r.value)) or {}) - set(pm.DECLARED):
            drift[key].append(r.publish_time)
    got = {r.key_name: (r.messages, r.first_seen) for r in reports.schema_drift_report(spark, odd_dir).collect()}
    assert got == {k: (len(v), min(v)) for k, v in drift.items()}


def test_conflicting_publications(spark, odd_dir, model_rows):
    contents = collections.defaultdict(list)
    for *_, d in model_rows[1]:
        if d.get("order_id") is not None:
            contents[d["order_id"]].append(d)
    want = {}
    for order_id, docs in contents.items():
        different = [d for i, d in enumerate(docs) if d not in docs[:i]]
        if len(different) > 1:
            want[order_id] = (len(docs), len(different))
    got = {r.order_id: (r.messages, r.contents) for r in reports.duplicate_order_conflicts(spark, odd_dir).collect()}
    assert got == want


def _order(order_id=1, price="1.5", **more):
    """A payload made up for a test; the price is JSON text."""
    fields = {"customer_name": "A B", "customer_ip": "x", "order_address": "a", "order_currency": "USD", **more}
    head = json.dumps({"order_id": order_id, **fields})[:-1]
    return head + ', "order_items": [{"id": 1, "price": ' + price + "}]}"


def test_numbers_are_compared_by_value(spark, tables):
    payloads = [_order(1, "1"), _order(1, "1e0"), _order(1, "1.00")]
    payloads += [_order(2, "1", note="1"), _order(2, "1", note="1.0")]
    payloads += [_order(3, "9007199254740993"), _order(3, "9007199254740992")]
    got = {r.order_id: r.contents for r in reports.duplicate_order_conflicts(spark, tables(payloads)).collect()}
    assert got == {2: 2, 3: 2}


def test_archive_audit(spark, odd_dir):
    want = collections.defaultdict(lambda: [0, 0, 0, 0, False])
    for r in spark.read.parquet(table_path(odd_dir, "order_archive")).distinct().collect():
        counts = want[r.source_file]
        text = r.line.strip(" \t\r\n")
        counts[0] += 1
        counts[4] |= r.line_number == 1 and r.line.startswith("\ufeff")
        if not text:
            counts[1] += 1
        else:
            counts[2 if pm.reject_reason(text.lstrip("\ufeff").strip(" \t\r\n")) is None else 3] += 1
    got = {r.source_file: [r.lines, r.blank, r.accepted, r.rejected, r.bom] for r in reports.archive_file_audit(spark, odd_dir).collect()}
    assert got == want


def test_address_shapes_sum(spark, odd_dir, model_rows):
    rows, _ = model_rows
    shapes = {r.shape: r.messages for r in reports.address_shape_profile(spark, odd_dir).collect()}
    assert len(shapes) == 6 and sum(shapes.values()) == len(rows)


def test_streams_equal_batch(spark, odd_dir):
    from pyspark.sql import functions as F

    from ordersmith.functions import event_time as et
    from ordersmith.operators import decode

    acc = P.accepted_orders(spark, odd_dir).withColumn("event_time", et.event_time(F.col("customer_time")))
    batch = acc.where("event_time is not null").groupBy(F.window("event_time", "1 hour").start.alias("window_start")).agg(
        F.count(F.lit(1)).alias("orders"), F.count(F.when(decode.is_routed(F.col("order_currency")), 1)).alias("routed"))
    got = jobs.hourly_order_counts(spark, odd_dir)
    assert got.count() == batch.count() and got.exceptAll(batch).count() == 0
    dedup = jobs.streaming_order_dedup(spark, odd_dir)
    assert dedup.count() == dedup.select("order_id").distinct().count() == acc.where("order_id is not null").select("order_id").distinct().count()
    rate = jobs.windowed_reject_rate(spark, odd_dir)
    assert rate.agg(F.sum("messages")).first()[0] == P.classified_messages(spark, odd_dir).count()
    sessions = jobs.customer_order_sessions(spark, odd_dir)
    keyed = P.classified_messages(spark, odd_dir).where("ordering_key is not null").count()
    assert sessions.agg(F.sum("messages")).first()[0] == keyed
    running = jobs.stock_item_running_counts(spark, odd_dir)
    readback = jobs.stock_update_readback(spark, odd_dir)
    slots = readback.select(F.explode("items_list").alias("i")).where("i is not null").count()
    assert running.agg(F.sum("slots")).first()[0] == slots
    assert os.path.isdir(odd_dir)


def _newest_live(accepted):
    newest, versions = {}, collections.Counter()
    for mid, pt, _, d in accepted:
        oid = d.get("order_id")
        if oid is None:
            continue
        versions[oid] += 1
        if oid not in newest or (pt, mid) > newest[oid][:2]:
            newest[oid] = (pt, mid, d)
    return newest, versions


def test_latest_order_version(spark, odd_dir, model_rows):
    _, accepted = model_rows
    newest, versions = _newest_live(accepted)
    got = {r.order_id: (r.message_id, r.versions, r.order_currency) for r in reports.latest_order_version(spark, odd_dir).collect()}
    assert got == {o: (mid, versions[o], d.get("order_currency")) for o, (_, mid, d) in newest.items()}


def test_stock_update_consistency(spark, odd_dir, model_rows):
    _, accepted = model_rows
    newest, _ = _newest_live(accepted)
    expected = {o: pm.item_ids(d) for o, (_, _, d) in newest.items()}
    observed = {}
    for r in spark.read.parquet(table_path(odd_dir, "stock_messages")).distinct().collect():
        doc = pm.parse(bytes(r.value))
        if doc is None or not pm._is_int(doc.get("order_id")):
            continue
        lst = doc.get("items_list")
        if not (isinstance(lst, list) and all(x is None or pm._is_int(x) for x in lst)):
            continue
        o = doc["order_id"]
        if o not in observed or (r.publish_time, r.message_id) > observed[o][:2]:
            observed[o] = (r.publish_time, r.message_id, lst)
    want = {}
    for o in set(expected) | set(observed):
        if o not in observed:
            want[o] = "missing_in_topic"
        elif o not in expected:
            want[o] = "unknown_order"
        else:
            want[o] = "match" if expected[o] == observed[o][2] else "mismatch"
    got = {r.order_id: r.status for r in reports.stock_update_consistency(spark, odd_dir).collect()}
    assert got == want


def test_histogram_buckets_extreme_values(spark, tables):
    import json

    def order(price):
        return json.dumps({"order_id": 1, "customer_name": "A B", "customer_ip": "x", "order_address": "a",
                           "order_currency": "USD", "order_items": [{"id": 1, "price": price}]})

    d = tables([order(9.99), order(10), order(-2), order(1e300), order(-1e300)])
    got = sorted((r.bucket_low, r.orders) for r in reports.order_value_histogram(spark, d).collect())
    want = sorted((float(10 * math.floor(x / 10)), 1) for x in (9.99, 10.0, -2.0, 1e300, -1e300))
    assert got == want


def test_silence_of_exactly_the_gap_ends_a_session(spark, tables, tmp_path):
    # Orders made up to arrive 30 minutes, and a microsecond less, after one another.
    import datetime

    from ordersmith.streaming.windows import customer_order_sessions

    at = datetime.datetime(2026, 3, 2, 10)
    gap = datetime.timedelta(minutes=30)
    times = [at, at + gap, at + 2 * gap - datetime.timedelta(microseconds=1)]
    folder = tables([(f'{{"order_id": {i}}}', "acct-1", t) for i, t in enumerate(times)])
    got = customer_order_sessions(spark, f"{folder}/order_messages.parquet", str(tmp_path / "out")).collect()
    assert sorted(r.messages for r in got) == [1, 2]


def test_event_time_takes_whole_texts_only(spark):
    from pyspark.sql import functions as F

    from ordersmith.functions.event_time import event_time

    texts = ["2026-03-02 10:00:59", "2026-03-02 10:00:59\n", "2026-03-02 10:00:60"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(event_time(F.col("t")).isNull().alias("n"))
    assert [r.n for r in rows.collect()] == [False, True, True]
