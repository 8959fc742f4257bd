"""Order totals.

Item prices are folded left to right in double precision from 0.0, as a
sequential loop over the list would add them; items without a price count 0.
The fold runs inside one row with ``aggregate``, so no shuffle can reorder it.

Rounding to cents follows the rule of rounding the exact binary value of the
double half-to-even (2.675 gives 2.67, 0.125 gives 0.12). Spark's ``round`` and
``bround`` work on the shortest decimal form instead and disagree on values
like 2.675; ``format_number`` uses the exact value, so its text is cast back.
Infinite and NaN totals have no text form and are kept as they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def item_price_sum(items: Column) -> Column:
    """Left-to-right sum of item prices; 0.0 for an empty or absent list."""
    folded = F.aggregate(
        items, F.lit(0.0).cast("double"), lambda acc, it: acc + F.coalesce(it["price"], F.lit(0.0))
    )
    return F.coalesce(folded, F.lit(0.0).cast("double"))


def round_cents(x: Column) -> Column:
    """Round half-to-even on the exact binary value, to 2 decimals."""
    text = F.call_function("format_number", x, F.lit("0.00"))
    return F.coalesce(text.try_cast("double"), x)


def order_total(items: Column, shipping: Column, tax: Column, *, round_total: bool, include_charges: bool) -> Column:
    return finish_total(
        item_price_sum(items), shipping, tax, round_total=round_total, include_charges=include_charges
    )


def finish_total(total: Column, shipping: Column, tax: Column, *, round_total: bool, include_charges: bool) -> Column:
    """Add the charges (0 when absent) after the item sum, then round if asked."""
    if include_charges:
        total = total + F.coalesce(shipping, F.lit(0.0)) + F.coalesce(tax, F.lit(0.0))
    return round_cents(total) if round_total else total
