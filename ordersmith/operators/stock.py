"""Stock updates: each accepted order's item ids, as rows and as JSON messages,
and the typed read-back of the stock-update topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersmith.functions import payload as pl

_STOCK_DOC = "struct<order_id: variant, items_list: variant>"


def extract_item_ids(orders: DataFrame) -> DataFrame:
    """order_id and items_list (with message_id when present): ids of the items
    that carry an id key, in order, repeats and explicit nulls kept; [] for an
    order without items."""
    key = ["message_id"] if "message_id" in orders.columns else []
    return orders.select(*key, "order_id", "items_list")


def encode_stock_updates(updates: DataFrame) -> DataFrame:
    """Serialise (order_id, items_list) as one UTF-8 JSON object per row in ``value``;
    nulls are written as JSON null."""
    keep = [c for c in updates.columns if c not in ("order_id", "items_list")]
    body = F.to_json(F.struct("order_id", "items_list"), {"ignoreNullFields": "false"})
    return updates.select(*keep, body.alias("value"))


def decode_stock_messages(messages: DataFrame) -> DataFrame:
    """Classify stock-update messages; adds ``well_formed``, ``order_id`` and ``items_list``.

    Well formed: valid UTF-8 holding exactly one JSON object whose order_id is
    an integer and whose items_list is an array of integers and nulls.
    """
    base = [F.col(c) for c in messages.columns]
    text = messages.select(*base, pl.payload_text(F.col("value")).alias("_text"))
    wrapped = pl.with_parsed(text, F.col("_text"), "_w")
    w = F.col("_w")
    doc = F.try_variant_get(w, "$[0]", _STOCK_DOC)
    ids = pl.as_variant_array(doc["items_list"])
    parsed = F.struct(
        (pl.single_value_ok(w, F.col("_text")) & doc.isNotNull()).alias("_ok"),
        doc["order_id"].alias("_order_id"),
        ids.alias("_ids"),
    )
    g = wrapped.select(*base, F.inline(F.array(parsed)))
    ids_c = F.col("_ids")
    well_formed = (
        F.coalesce(F.col("_ok"), F.lit(False))
        & F.coalesce(pl.is_integer(F.col("_order_id")), F.lit(False))
        & ids_c.isNotNull()
        & F.coalesce(F.forall(ids_c, lambda x: pl.is_json_null(x) | pl.is_integer(x)), F.lit(False))
    )
    return g.select(
        *base,
        well_formed.alias("well_formed"),
        F.when(well_formed, pl.as_bigint(F.col("_order_id"))).alias("order_id"),
        F.when(well_formed, F.transform(ids_c, lambda x: F.when(pl.is_integer(x), pl.as_bigint(x)))).alias(
            "items_list"
        ),
    )
