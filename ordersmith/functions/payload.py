"""Column expressions that turn raw JSON payloads into typed fields.

Parsing goes through Spark's VARIANT type: one parse per payload keeps the
difference between an absent key (SQL NULL), a JSON null (a variant null) and
each value's JSON type, which a schema-driven ``from_json`` would blur.

``try_parse_json`` ignores text after the first JSON value, so the payload is
parsed inside a two-element array whose second element is a sentinel string.
Trailing text, a second object or a stray bracket then either breaks the parse
or displaces the sentinel.

An object may repeat a key; the last value counts. Spark reads the setting for that when
a plan is built, so ``with_parsed`` sets it just then. A join of a parsed frame with
itself would build one side anew, without it: write or aggregate such a frame once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersmith.schemas import ORDER_KEYS
from ordersmith.session import settings

# Marks the end of the wrapper array. A payload that contains it is refused,
# so no payload can close the wrapper early and still pass.
SENTINEL = "#end-of-payload-7d3f61c2a9"

# A string, a number, or what stands between them in JSON text.
_JSON_TOKEN = r'"(?:[^"\\]++|\\.)*+"|-?[0-9][-+.0-9eE]*+|[^"0-9-]++'

_DOC_TYPE = "struct<" + ", ".join(f"{k}: variant" for k in ORDER_KEYS) + ">"
_ITEM_TYPE = "struct<id: variant, name: variant, price: variant>"
_TYPED_ITEMS = "array<struct<id: bigint, name: string, price: double>>"


def payload_text(value: Column) -> Column:
    """The payload as text, or NULL when its bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def wrapped_parse(text: Column) -> Column:
    """Parse ``[text, sentinel]`` as one variant; NULL when it is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f'\n,"{SENTINEL}"]')))


def with_parsed(df: DataFrame, text: Column, name: str) -> DataFrame:
    """df with the wrapped parse of its text as one more column."""
    with settings(df.sparkSession, {"spark.sql.variant.allowDuplicateKeys": "true"}):
        return df.select("*", wrapped_parse(text).alias(name))


def single_value_ok(wrapped: Column, text: Column) -> Column:
    """True when the wrapped text held exactly one JSON value and nothing more."""
    return (
        wrapped.isNotNull()
        & (F.variant_get(wrapped, "$[1]", "string") == F.lit(SENTINEL))
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
        & ~F.contains(text, F.lit(SENTINEL))
    )


def order_document(wrapped: Column) -> Column:
    """The declared keys of the payload object as variants; NULL when not an object.

    Each field is SQL NULL when its key is absent and a variant null when the
    payload holds JSON null.
    """
    return F.try_variant_get(wrapped, "$[0]", _DOC_TYPE)


def canonical_json(v: Column) -> Column:
    """A variant as text that is the same for equal JSON values. Numbers become their
    double and their decimal value, which keeps long integers apart."""
    tokens = F.regexp_extract_all(F.to_json(v), F.lit(_JSON_TOKEN), F.lit(0))

    def by_value(token: Column) -> Column:
        number = F.concat_ws("=", (token.try_cast("double") + F.lit(0.0)).cast("string"), token.try_cast("decimal(38,18)").cast("string"))
        return F.when(token.rlike("^[-0-9]"), number).otherwise(token)

    return F.array_join(F.transform(tokens, by_value), "")


def as_variant_array(v: Column) -> Column:
    """The value as array<variant>; NULL when absent, JSON null or not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def as_item_array(v: Column) -> Column:
    """Items as id/name/price variants in one cast: NULL when not an array, and
    a NULL element for every item that is not an object (or is JSON null)."""
    return F.try_variant_get(v, "$", f"array<{_ITEM_TYPE}>")


def as_typed_items(v: Column) -> Column:
    """Items as (id bigint, name string, price double) in one cast. Exact for
    items whose id is an integer or null and whose price is a number or absent."""
    return F.try_variant_get(v, "$", _TYPED_ITEMS)


def json_type(v: Column) -> Column:
    """The JSON type of a scalar variant: BIGINT, DECIMAL(p,s), DOUBLE, STRING, BOOLEAN, VOID..."""
    return F.schema_of_variant(v)


def is_present(v: Column) -> Column:
    return v.isNotNull()


def is_json_null(v: Column) -> Column:
    return v.isNotNull() & F.is_variant_null(v)


def is_value(v: Column) -> Column:
    """Present and not JSON null."""
    return v.isNotNull() & ~F.is_variant_null(v)


def is_integer(v: Column) -> Column:
    """A JSON integer literal that fits a bigint (no fraction, no exponent)."""
    return json_type(v) == F.lit("BIGINT")


def is_string(v: Column) -> Column:
    return json_type(v) == F.lit("STRING")


def is_number_type(t: Column) -> Column:
    """Whether a type name from ``json_type`` is a JSON number."""
    return t.isin("BIGINT", "DOUBLE", "FLOAT") | t.startswith("DECIMAL")


def is_number(v: Column) -> Column:
    return is_number_type(json_type(v))


def as_bigint(v: Column) -> Column:
    return F.variant_get(v, "$", "bigint")


def as_string(v: Column) -> Column:
    """Strings as sent; numbers as their decimal text."""
    return F.variant_get(v, "$", "string")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")
