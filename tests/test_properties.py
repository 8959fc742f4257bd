"""Property tests: random payloads, well formed, mutated and garbage, never
fail a query, are classified as the plain-Python model classifies them, and
obey the counting laws."""

import json

import plain_model as pm
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from ordersmith.plans import orders as P

# Made-up field values for generated test orders.
names = st.sampled_from(["Ann Lee", "Dr. Jane Smith", "Ann  Lee", " Ann", "Ann", "", "Zoë\tÜnal", "A B C D"])
addresses = st.sampled_from([
    "123 Main St, Springfield, IL 62704", "PSC 1234, Box 5678 APO AE 09012", "a b,c", "Broadway, NY 10001",
    "1 Elm St,Reno,NV 89501", "x", "", "1 A, B, C, D", "9 Oak Ave, San Jose,  CA 95112",
])
currencies = st.sampled_from(["USD", "EUR", "GBP", "usd", " USD", "JPY", None, 7])
scalars = st.one_of(st.none(), st.integers(-5, 10**6), st.floats(-1e6, 1e6, allow_nan=False), st.text(max_size=5))
items = st.lists(
    st.one_of(
        st.fixed_dictionaries({}, optional={"id": st.one_of(st.integers(0, 10**8), st.none(), st.sampled_from(["3", "abc", "1.5"]), st.floats(0, 9)),
                                            "name": st.one_of(st.text(max_size=4), st.none()),
                                            "price": st.one_of(st.floats(-100, 1000, allow_nan=False), st.integers(-5, 500),
                                                               st.none(), st.just("2.5"))}),
        st.integers(0, 9),
        st.none(),
    ),
    max_size=6,
)
orders = st.fixed_dictionaries(
    {},
    optional={
        "order_id": st.one_of(st.integers(0, 10**12), st.none(), st.just("7"), st.floats(0, 10, allow_nan=False)),
        "customer_name": st.one_of(names, st.none(), st.integers(0, 9)),
        "customer_ip": st.one_of(st.just("10.0.0.1"), st.none(), st.integers(0, 9)),
        "customer_time": st.one_of(st.just("2026-03-02 10:00:00"), st.integers(0, 10**13), st.none()),
        "order_address": st.one_of(addresses, st.none(), st.integers(0, 9)),
        "order_currency": currencies,
        "order_items": st.one_of(items, st.none(), st.just({"id": 1}), st.integers(0, 3)),
        "cost_shipping": scalars,
        "cost_tax": scalars,
        "extra": scalars,
    },
)


def encode(doc, mutation):
    text = json.dumps(doc, ensure_ascii=mutation % 2 == 0)
    if mutation == 3:
        return ("﻿" + text).encode()
    if mutation == 5:
        return (text + " tail").encode()
    if mutation == 7:
        return text[: len(text) // 2].encode()
    if mutation == 9:
        return text.encode() + b"\xff"
    return text.encode()


payloads = st.lists(
    st.one_of(st.tuples(orders, st.integers(0, 12)).map(lambda t: encode(*t)), st.binary(max_size=30)),
    min_size=1,
    max_size=40,
)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(batch=payloads)
def test_random_payloads(spark, tables, batch):
    d = tables(batch)
    rows = P.classified_messages(spark, d, columns=("value", "reject_reason")).collect()
    assert len(rows) == len(batch)
    for r in rows:
        assert r.reject_reason == pm.reject_reason(bytes(r.value)), bytes(r.value)
    accepted = sum(1 for r in rows if r.reject_reason is None)
    routed = P.payment_history_rows(spark, d).count()
    unrouted = P.unrouted_orders(spark, d).count()
    assert routed + unrouted == accepted
    updates = P.encode_stock_updates(spark, d).collect()
    assert len(updates) == accepted
    ids = {r.message_id: r.items_list for r in P.extract_item_ids(spark, d).collect()}
    for u in updates:
        assert json.loads(u.value)["items_list"] == ids[u.message_id]
