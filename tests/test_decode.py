"""Classification and decoding, checked against golden cases and against the
plain-Python model of the rules over whole tables."""

import json
import math

import plain_model as pm
import pytest

from ordersmith.plans import orders as P

# A made-up order used as the base of the golden cases.
BASE = {
    "order_id": 1,
    "customer_name": "Ann Lee",
    "customer_ip": "192.0.2.1",
    "customer_time": "2024-01-01 10:00:00",
    "order_address": "123 Main St, Springfield, IL 62704",
    "order_currency": "USD",
    "order_items": [{"id": 7, "name": "bolt", "price": 10.5}, {"id": 9, "name": "ring", "price": 4.25}],
    "cost_shipping": 5.0,
    "cost_tax": 1.25,
}


def order(**changes):
    doc = dict(BASE)
    for k, v in changes.items():
        if v is ...:
            doc.pop(k, None)
        else:
            doc[k] = v
    return json.dumps(doc)


# Deliberately corrupted payloads, made up for the test, with the reason each must get.
REJECT_CASES = [
    (b"\xff", "bad_payload"),
    (b"", "bad_payload"),
    (b"{bad", "bad_payload"),
    (b"{'order_id': 1}", "bad_payload"),
    (b"[1]", "bad_payload"),
    (b"null", "bad_payload"),
    ("﻿" + order(), "bad_payload"),
    (order() + " trailing", "bad_payload"),
    (order() + order(), "bad_payload"),
    (order() + "]", "bad_payload"),
    (order(customer_name="Ann"), "bad_name"),
    (order(customer_name=""), "bad_name"),
    (order(customer_name=None), "bad_name"),
    (order(customer_name=5), "bad_name"),
    (order(customer_name="Ann\tLee"), "bad_name"),
    (order(order_address=...), "missing_address"),
    (order(order_address=None), "bad_address"),
    (order(order_address=12), "bad_address"),
    (order(order_address="Broadway, New York, NY 10001"), "bad_address"),
    (order(order_address="1 Elm St,Reno,NV 89501"), "bad_address"),
    (order(order_items=None), "bad_items"),
    (order(order_items=[7]), "bad_items"),
    (order(order_items=[{"price": None}]), "bad_items"),
    (order(order_items=[{"price": "2.5"}]), "bad_items"),
    (order(order_items={"id": 1}), "bad_items"),
    (order(order_currency=...), "missing_field"),
    (order(order_id=...), "missing_field"),
    (order(order_items=...), "missing_field"),
    (order(customer_ip=...), "missing_field"),
    (order(order_id="7"), "bad_type"),
    (order(order_id=7.5), "bad_type"),
    (order(order_items=[{"id": "3", "price": 1.0}]), "bad_type"),
    (order(customer_ip=17), "bad_type"),
    (order(order_currency=978), "bad_type"),
]

ACCEPT_CASES = [
    order(),
    order(customer_ip=..., order_currency="JPY"),
    order(customer_name=...),
    order(order_id=None),
    order(customer_ip=None),
    order(order_currency=None),
    order(order_items=[{"id": None}, {"price": 2}]),
    " " + order() + "\r\n",
    order(extra_key={"nested": [1, 2]}),
]


def test_reject_reasons(spark, tables):
    payloads = [p if isinstance(p, bytes) else p.encode() for p, _ in REJECT_CASES] + [
        p.encode() for p in ACCEPT_CASES
    ]
    d = tables(payloads)
    rows = {r.message_id: r.reject_reason for r in P.classified_messages(spark, d).collect()}
    expected = [r for _, r in REJECT_CASES] + [None] * len(ACCEPT_CASES)
    for i, (payload, want) in enumerate(zip(payloads, expected)):
        assert rows[1000 + i] == want, (payload, rows[1000 + i], want)
        assert pm.reject_reason(payload) == want, payload


def test_variant_reasons(spark, tables):
    from ordersmith.options import PAYMENTS_ONLY

    payloads = [
        order(customer_time=...),
        order(order_items=...),
        order(order_items=..., order_currency="JPY", order_id=...),
        order(order_id=...),
        order(order_id=..., order_currency="CAD"),
        "﻿" + order(customer_time=...),
    ]
    d = tables(payloads)
    got = {
        r.message_id: r.reject_reason
        for r in P.classified_messages(spark, d, PAYMENTS_ONLY).collect()
    }
    assert [got[1000 + i] for i in range(len(payloads))] == [
        "missing_customer_time",
        None,
        None,
        "missing_field",
        None,
        "bad_payload",
    ]


def test_golden_payment_row(spark, tables):
    d = tables([order()])
    row = P.usd_payment_history(spark, d).collect()[0].asDict(recursive=True)
    assert row == {
        "order_id": 1,
        "order_address": [
            {
                "order_building_no": "123",
                "order_street_name": "Main St",
                "order_city": " Springfield",
                "order_state_code": "IL",
                "order_zip_code": "62704",
            }
        ],
        "customer_firstname": "Ann",
        "customer_lastname": "Lee",
        "customer_ip": "192.0.2.1",
        "cost_total": 14.75,
    }
    upd = P.encode_stock_updates(spark, d).collect()[0]
    assert json.loads(upd.value) == {"order_id": 1, "items_list": [7, 9]}


NAME_CASES = [
    ("Ann Lee", "Ann", "Lee"),
    ("Dr. Jane Smith", "Dr.", "Jane"),
    ("Ann  Lee", "Ann", ""),
    (" Ann Lee", "", "Ann"),
    ("Ann Lee ", "Ann", "Lee"),
    ("Zoë Ünal", "Zoë", "Ünal"),
]


def test_names(spark, tables):
    payloads = [order(customer_name=n) for n, _, _ in NAME_CASES] + [order(customer_name=...)]
    d = tables(payloads)
    got = {r.message_id: (r.customer_firstname, r.customer_lastname, r.customer_name) for r in P.split_customer_name(spark, d).collect()}
    for i, (n, first, last) in enumerate(NAME_CASES):
        assert got[1000 + i] == (first, last, n)
    assert got[1000 + len(NAME_CASES)] == (" ", " ", None)


ADDRESS_CASES = [
    ("123 Main St, Springfield, IL 62704", ["123", "Main St", " Springfield", "IL", "62704"]),
    ("9 Oak Ave Apt. 4, San Jose, CA 95112-1234", ["9", "Oak Ave Apt. 4", " San Jose", "CA", "95112-1234"]),
    ("1 Elm St, Reno,  NV 89501", ["1", "Elm St", " Reno", "", "NV 89501"]),
    ("1 Elm St, Reno,USA NV 89501", ["1", "Elm St", " Reno", "NV", "89501"]),
    ("PSC 1234, Box 5678 APO AE 09012", [" ", "PSC", " ", "1234", "PSC 123"]),
    ("742 Evergreen Terrace, Springfield OR 97403", [" ", "742", " ", "Evergreen", "742 Eve"]),
    ("a b,cde", [" ", "a", " ", "b", ""]),
    ("a b,c", [" ", "a", " ", "b", "a "]),
    ("Broadway, NY 10001", [None] * 5),
    ("USNS Comfort FPO AE 09566", [None] * 5),
    ("1 Elm St, Apt 2, Reno, NV 89501", [None] * 5),
    ("", [None] * 5),
    ("Ünïcode Straße 1, Köln, NW 50667", ["Ünïcode", "Straße 1", " Köln", "NW", "50667"]),
]


def test_addresses(spark, tables):
    d = tables([order(order_address=a) for a, _ in ADDRESS_CASES])
    got = {
        r.message_id: [r.order_building_no, r.order_street_name, r.order_city, r.order_state_code, r.order_zip_code]
        for r in P.parse_order_address(spark, d).collect()
    }
    for i, (a, want) in enumerate(ADDRESS_CASES):
        assert got[1000 + i] == want, a
        assert pm.address(a) == want, a


TOTAL_CASES = [
    ([10.5, 4.25], 14.75, 14.75, 21.0),
    ([0.1, 0.2], 0.30000000000000004, 0.3, 6.55),
    ([2.675], 2.675, 2.67, 8.93),
    ([0.125], 0.125, 0.12, 6.38),
    ([5.0, -2.0], 3.0, 3.0, 9.25),
    ([None, 3], 3.0, 3.0, 9.25),
    ([], 0.0, 0.0, 6.25),
]


def test_totals(spark, tables):
    payloads = []
    for prices, *_ in TOTAL_CASES:
        items = [{"id": 1} if p is None else {"id": 1, "price": p} for p in prices]
        payloads.append(order(order_items=items))
    payloads.append('{"order_id": 9, "customer_name": "A B", "customer_ip": "x", "order_address": "a", '
                    '"order_currency": "USD", "order_items": [{"price": 1e999}]}')
    d = tables(payloads)
    raw = {r.message_id: r.cost_total for r in P.order_total(spark, d).collect()}
    rounded = {r.message_id: r.cost_total for r in P.order_total_rounded(spark, d).collect()}
    charged = {r.message_id: r.cost_total for r in P.order_total_with_charges(spark, d).collect()}
    for i, (_, t6, t7, t8) in enumerate(TOTAL_CASES):
        assert raw[1000 + i] == t6
        assert rounded[1000 + i] == t7
        assert charged[1000 + i] == t8
    inf_id = 1000 + len(TOTAL_CASES)
    assert math.isinf(rounded[inf_id]) and math.isinf(raw[inf_id])


ITEM_CASES = [
    ([{"id": 9}, {"id": 7}, {"id": 9}], [9, 7, 9]),
    ([{"id": 1}, {"price": 2}], [1]),
    ([{"id": None}, {"id": 2}], [None, 2]),
    ([], []),
]


def test_item_ids(spark, tables):
    d = tables([order(order_items=items) for items, _ in ITEM_CASES])
    got = {r.message_id: r.items_list for r in P.extract_item_ids(spark, d).collect()}
    for i, (_, want) in enumerate(ITEM_CASES):
        assert got[1000 + i] == want
    encoded = {r.message_id: json.loads(r.value) for r in P.encode_stock_updates(spark, d).collect()}
    assert encoded[1002] == {"order_id": 1, "items_list": [None, 2]}


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_whole_table_matches_model(spark, data_root, which):
    import os

    d = os.path.join(data_root, which)
    columns = ("value", "reject_reason", "order_id", "order_address", "customer_name")
    rows = P.classified_messages(spark, d, columns=columns).collect()
    ids = [r.message_id for r in rows]
    assert len(ids) == len(set(ids))
    mismatches = [r for r in rows if pm.reject_reason(bytes(r.value)) != r.reject_reason]
    assert not mismatches, mismatches[:3]
    payment = {
        (r.order_id, r.customer_ip, r.cost_total)
        for r in P.payment_history_rows(spark, d).collect()
    }
    expected = set()
    for r in rows:
        if r.reject_reason is None:
            doc = pm.parse(bytes(r.value))
            if doc.get("order_currency") in pm.ROUTED:
                expected.add((doc.get("order_id"), doc.get("customer_ip"), round(pm.item_sum(doc), 2)))
    assert payment == expected


def test_single_parse_in_plan(spark, odd_dir):
    plan = P.usd_payment_history(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("parseJson") == 1
    assert "PythonUDF" not in plan and "BatchEvalPython" not in plan
    assert plan.count("Exchange") == 1  # only the message-id deduplication
    shuffled = next(line for line in plan.splitlines() if "Exchange" in line)
    assert "message_id" in shuffled and "value#" not in shuffled


def test_last_value_of_a_repeated_key_counts(spark, tables):
    text = order()
    again = text[:-1] + ', "order_currency": "EUR", "order_id": 77}'
    nested = text[:-1] + ', "order_items": [{"id": 1, "id": 5, "price": 1, "price": 2.5}]}'
    d = tables([again, nested])
    rows = P.decode_orders(spark, d).orderBy("message_id").collect()
    assert (rows[0].order_id, rows[0].order_currency) == (77, "EUR")
    assert [(i.id, i.price) for i in rows[1].order_items] == [(5, 2.5)]
    assert P.eur_payment_history(spark, d).count() == 1
    assert spark.conf.get("spark.sql.variant.allowDuplicateKeys") == "false"


def test_only_item_walk_runs_without_codegen(spark, odd_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = P.usd_payment_history(spark, odd_dir)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    lines = [line.strip().lstrip("+- ").lstrip(":- ") for line in plan.splitlines()]
    outside = [line.split(" ")[0] for line in lines if line and not line.startswith("*(") and not line.startswith(",")]
    assert outside.count("Generate") == 1  # the walk over item lists
    assert not [op for op in outside if op in ("Filter", "Project")]
    assert plan.count("parseJson") == 1 and plan.count("schemaOfVariant(_doc") == 0


def test_non_numeric_ids_do_not_fail(spark, tables):
    d = tables([order(order_items=[{"id": "abc", "price": 1.0}]), order(order_id="x7"), order(order_items=[{"id": 1e30}])])
    got = sorted(r.reject_reason for r in P.classified_messages(spark, d).collect())
    assert got == ["bad_type", "bad_type", "bad_type"]
    assert P.extract_item_ids(spark, d).count() == 0


@pytest.mark.parametrize("which", ["odd", "sf0.01"])
def test_decoded_fields_match_model(spark, data_root, which):
    import os

    d = os.path.join(data_root, which)
    raw = {r.message_id: bytes(r.value) for r in spark.read.parquet(os.path.join(d, "order_messages.parquet")).collect()}

    def text(v):
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    def num(v):
        return None if v is None else float(v)

    for r in P.decode_orders(spark, d).collect():
        doc = pm.parse(raw[r.message_id])
        items = doc.get("order_items")
        want_items = None if items is None else [
            (it.get("id"), text(it.get("name")), num(it.get("price"))) for it in items
        ]
        got_items = None if r.order_items is None else [(it.id, it.name, it.price) for it in r.order_items]
        assert (r.order_id, r.customer_name, r.customer_ip, r.customer_time, r.order_address, r.order_currency) == (
            doc.get("order_id"), doc.get("customer_name"), doc.get("customer_ip"), text(doc.get("customer_time")),
            doc.get("order_address"), doc.get("order_currency"),
        ), r.message_id
        assert got_items == want_items, r.message_id
        assert (r.cost_shipping, r.cost_tax) == (num(doc.get("cost_shipping")), num(doc.get("cost_tax")))
