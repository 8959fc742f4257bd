"""Options that select a variant of the order job.

The canonical job rounds totals to cents, keeps customer_time and publishes a
stock update per accepted order. The variants differ only in these switches.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# The currencies that usually have a payment-history table, and the table names.
CURRENCY_TABLES = {
    "USD": "usd_order_payment_history",
    "EUR": "eur_order_payment_history",
    "GBP": "gbp_order_payment_history",
}


@dataclass(frozen=True)
class OrderOptions:
    """Switches of the order job.

    round_total: round cost_total to cents (half-even on the exact binary value).
    include_charges: add cost_shipping and cost_tax to the item total.
    require_customer_time: reject payloads without a customer_time key, then drop it.
    stock_updates: publish one stock update per accepted order; this also makes
        order_id and order_items required on every accepted order.
    forgive_unreadable: accept orders whose name or address is missing or cannot be split.
    currency_tables: the payment table of each currency code; codes match exactly, and orders
        in any other currency reach no table.
    """

    round_total: bool = True
    include_charges: bool = False
    require_customer_time: bool = False
    stock_updates: bool = True
    forgive_unreadable: bool = False
    currency_tables: dict[str, str] = field(default_factory=lambda: dict(CURRENCY_TABLES), hash=False)


CANONICAL = OrderOptions()
PAYMENTS_ONLY = OrderOptions(round_total=False, require_customer_time=True, stock_updates=False)
UNROUNDED = OrderOptions(round_total=False, require_customer_time=True)
WITH_CHARGES = OrderOptions(include_charges=True)
