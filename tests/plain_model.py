"""A plain-Python, row-at-a-time model of the order rules, used only by the
tests as a brute-force check of the Spark plans on small inputs."""

from __future__ import annotations

import json

ROUTED = ("USD", "EUR", "GBP")
DECLARED = (
    "order_id",
    "customer_name",
    "customer_ip",
    "customer_time",
    "order_address",
    "order_currency",
    "order_items",
    "cost_shipping",
    "cost_tax",
)


def _is_int(v):
    return isinstance(v, int) and not isinstance(v, bool) and -(2**63) <= v < 2**63


def _is_num(v):
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def parse(payload: bytes | str):
    """The payload object, or None when it is not exactly one JSON object."""
    if isinstance(payload, (bytes, bytearray)):
        try:
            text = bytes(payload).decode("utf-8")
        except UnicodeDecodeError:
            return None
    else:
        text = payload
    if text.startswith("﻿"):
        return None
    try:
        doc = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, RecursionError):
        return None
    return doc if isinstance(doc, dict) else None


def reject_reason(payload, *, require_customer_time=False, stock_updates=True):
    doc = parse(payload)
    if doc is None:
        return "bad_payload"
    if require_customer_time and "customer_time" not in doc:
        return "missing_customer_time"
    if "customer_name" in doc:
        n = doc["customer_name"]
        if not isinstance(n, str) or " " not in n:
            return "bad_name"
    if "order_address" not in doc:
        return "missing_address"
    a = doc["order_address"]
    if not isinstance(a, str):
        return "bad_address"
    p = a.split(",")
    if len(p) == 3 and (" " not in p[0] or p[2].count(" ") < 2):
        return "bad_address"
    if "order_items" in doc:
        items = doc["order_items"]
        if not isinstance(items, list):
            return "bad_items"
        for it in items:
            if not isinstance(it, dict):
                return "bad_items"
            if "price" in it and not _is_num(it["price"]):
                return "bad_items"
    cur = doc.get("order_currency")
    routed = isinstance(cur, str) and cur in ROUTED
    if "order_currency" not in doc:
        return "missing_field"
    if stock_updates and ("order_id" not in doc or "order_items" not in doc):
        return "missing_field"
    if not stock_updates and "order_id" not in doc and routed:
        return "missing_field"
    if routed and "customer_ip" not in doc:
        return "missing_field"
    oid = doc.get("order_id")
    if oid is not None and not _is_int(oid):
        return "bad_type"
    for it in doc.get("order_items") or []:
        if it.get("id") is not None and not _is_int(it["id"]):
            return "bad_type"
    ip = doc.get("customer_ip")
    if ip is not None and not isinstance(ip, str):
        return "bad_type"
    if cur is not None and not isinstance(cur, str):
        return "bad_type"
    return None


def names(doc):
    if "customer_name" not in doc:
        return " ", " "
    parts = doc["customer_name"].split(" ")
    return parts[0], parts[1]


def address(v):
    p = v.split(",")
    if len(p) == 3:
        h = p[0].split(" ", 1)
        t = p[2].split(" ", 2)
        return [h[0], h[1], p[1], t[1], t[2]]
    if len(p) == 2:
        h = p[0].split(" ", 1)
        if len(h) == 2:
            n = len(v)
            return [" ", h[0], " ", h[1].split(" ", 1)[0], v[-n : -n + 7]]
    return [None] * 5


def item_sum(doc):
    total = 0.0
    for it in doc.get("order_items") or []:
        if "price" in it:
            total += it["price"]
    return total


def item_ids(doc):
    return [it["id"] for it in doc.get("order_items") or [] if "id" in it]
