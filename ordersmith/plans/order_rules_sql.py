"""The order rules restated as DuckDB SQL over the landed tables.

These statements compute, independently of Spark, what the batch views in
``ordersmith.plans`` return for queries whose results are exact (ids, counts,
strings and left-to-right sums). The tests run both and compare them row for
row. Tables are expected as views named order_messages and item_catalog.

Rounding to cents formats the double with ``printf('%.2f')``, which rounds the
exact binary value half to even, as the rules require.
"""

from __future__ import annotations

# Distinct messages with their reject reason and the decoded fields; the body of every statement below.
CLASSIFIED_MESSAGES_SQL = r"""
WITH msgs AS (
  SELECT DISTINCT message_id, publish_time, ordering_key, value FROM order_messages
), texts AS (
  SELECT *, try(decode(value)) AS txt FROM msgs
), docs AS (
  SELECT *,
    CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN json(txt) END AS doc
  FROM texts
), typed AS (
  SELECT *,
    json_type(doc, '$.order_id') AS t_id,
    json_type(doc, '$.customer_name') AS t_name,
    json_type(doc, '$.customer_ip') AS t_ip,
    json_type(doc, '$.customer_time') AS t_time,
    json_type(doc, '$.order_address') AS t_addr,
    json_type(doc, '$.order_currency') AS t_cur,
    json_type(doc, '$.order_items') AS t_items,
    json_extract_string(doc, '$.customer_name') AS customer_name,
    json_extract_string(doc, '$.order_address') AS order_address,
    json_extract_string(doc, '$.order_currency') AS order_currency,
    json_extract_string(doc, '$.customer_ip') AS customer_ip,
    json_extract_string(doc, '$.customer_time') AS customer_time,
    CASE WHEN json_type(doc, '$.order_items') = 'ARRAY' THEN json_extract(doc, '$.order_items[*]') END AS items
  FROM docs
), checked AS (
  SELECT *,
    string_split(order_address, ',') AS parts,
    coalesce(list_bool_or(list_transform(items, lambda x: json_type(x) <> 'OBJECT'
        OR (json_type(x, '$.price') IS NOT NULL
            AND json_type(x, '$.price') NOT IN ('UBIGINT', 'BIGINT', 'DOUBLE')))), false) AS items_bad,
    coalesce(list_bool_or(list_transform(items, lambda x: json_type(x, '$.id') IS NOT NULL
        AND json_type(x, '$.id') NOT IN ('NULL', 'UBIGINT', 'BIGINT'))), false) AS item_id_bad,
    (t_cur = 'VARCHAR' AND order_currency IN ('USD', 'EUR', 'GBP')) AS routed_code
  FROM typed
), classified AS (
  SELECT *,
    CASE
      WHEN doc IS NULL THEN 'bad_payload'
      WHEN t_name IS NOT NULL AND (t_name <> 'VARCHAR' OR strpos(customer_name, ' ') = 0) THEN 'bad_name'
      WHEN t_addr IS NULL THEN 'missing_address'
      WHEN t_addr <> 'VARCHAR' THEN 'bad_address'
      WHEN len(parts) = 3 AND (strpos(parts[1], ' ') = 0
           OR length(parts[3]) - length(replace(parts[3], ' ', '')) < 2) THEN 'bad_address'
      WHEN t_items IS NOT NULL AND (t_items <> 'ARRAY' OR items_bad) THEN 'bad_items'
      WHEN t_cur IS NULL OR t_id IS NULL OR t_items IS NULL OR (t_ip IS NULL AND routed_code) THEN 'missing_field'
      WHEN (t_id NOT IN ('NULL', 'UBIGINT', 'BIGINT')) OR item_id_bad
           OR (t_ip NOT IN ('NULL', 'VARCHAR')) OR (t_cur NOT IN ('NULL', 'VARCHAR')) THEN 'bad_type'
    END AS reject_reason
  FROM checked
), accepted AS (
  SELECT *,
    CAST(json_extract(doc, '$.order_id') AS BIGINT) AS order_id,
    list_transform(list_filter(items, lambda x: json_type(x, '$.id') IS NOT NULL),
                   lambda x: CAST(json_extract(x, '$.id') AS BIGINT)) AS items_list,
    list_reduce(list_prepend(0.0::DOUBLE, list_transform(
        list_filter(items, lambda x: json_type(x, '$.price') IS NOT NULL),
        lambda x: CAST(json_extract(x, '$.price') AS DOUBLE))), lambda a, b: a + b) AS item_sum,
    coalesce(CAST(json_extract(doc, '$.cost_shipping') AS DOUBLE), 0.0) AS shipping,
    coalesce(CAST(json_extract(doc, '$.cost_tax') AS DOUBLE), 0.0) AS tax
  FROM classified WHERE reject_reason IS NULL
)
"""

ORDER_REJECTS_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT message_id, value, reject_reason FROM classified WHERE reject_reason IS NOT NULL
"""

ROUTING_RECONCILIATION_SQL = CLASSIFIED_MESSAGES_SQL + """
, outcomes AS (SELECT unnest(['usd', 'eur', 'gbp', 'unrouted', 'rejected']) AS outcome)
, counted AS (
  SELECT CASE WHEN reject_reason IS NOT NULL THEN 'rejected'
              WHEN order_currency = 'USD' AND t_cur = 'VARCHAR' THEN 'usd'
              WHEN order_currency = 'EUR' AND t_cur = 'VARCHAR' THEN 'eur'
              WHEN order_currency = 'GBP' AND t_cur = 'VARCHAR' THEN 'gbp'
              ELSE 'unrouted' END AS outcome,
         count(*) AS messages,
         count(*) FILTER (WHERE reject_reason IS NULL) AS stock_updates
  FROM classified GROUP BY 1
)
SELECT o.outcome, coalesce(c.messages, 0) AS messages, coalesce(c.stock_updates, 0) AS stock_updates
FROM outcomes o LEFT JOIN counted c USING (outcome)
"""

REJECT_REASON_SUMMARY_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT reject_reason, count(*) AS messages,
       count(*) / (SELECT count(*) FROM classified) AS share
FROM classified WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

UNROUTED_ORDERS_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT message_id, order_id, order_currency FROM accepted WHERE NOT coalesce(routed_code, false)
"""

SPLIT_CUSTOMER_NAME_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT message_id, customer_name,
       CASE WHEN t_name IS NULL THEN ' ' ELSE split_part(customer_name, ' ', 1) END AS customer_firstname,
       CASE WHEN t_name IS NULL THEN ' ' ELSE split_part(customer_name, ' ', 2) END AS customer_lastname
FROM accepted
"""

PARSE_ORDER_ADDRESS_SQL = CLASSIFIED_MESSAGES_SQL + """
, shaped AS (
  SELECT message_id, order_address, parts,
         parts[1] AS p1, parts[2] AS p2, parts[3] AS p3, length(order_address) AS n,
         len(parts) = 3 AS three, len(parts) = 2 AND strpos(parts[1], ' ') > 0 AS two
  FROM accepted
), pieces AS (
  SELECT *, substr(p3, strpos(p3, ' ') + 1) AS r3 FROM shaped
)
SELECT message_id, order_address,
  CASE WHEN three THEN substr(p1, 1, strpos(p1, ' ') - 1) WHEN two THEN ' ' END AS order_building_no,
  CASE WHEN three THEN substr(p1, strpos(p1, ' ') + 1)
       WHEN two THEN substr(p1, 1, strpos(p1, ' ') - 1) END AS order_street_name,
  CASE WHEN three THEN p2 WHEN two THEN ' ' END AS order_city,
  CASE WHEN three THEN (CASE WHEN strpos(r3, ' ') > 0 THEN substr(r3, 1, strpos(r3, ' ') - 1) ELSE r3 END)
       WHEN two THEN split_part(p1, ' ', 2) END AS order_state_code,
  CASE WHEN three THEN substr(r3, strpos(r3, ' ') + 1)
       WHEN two THEN substr(order_address, 1, CASE WHEN n > 7 THEN 7 ELSE 7 - n END) END AS order_zip_code
FROM pieces
"""

ORDER_TOTAL_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT message_id, order_id, item_sum AS cost_total FROM accepted
"""

ORDER_TOTAL_ROUNDED_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT message_id, order_id,
       CASE WHEN isfinite(item_sum) THEN CAST(printf('%.2f', item_sum) AS DOUBLE) ELSE item_sum END AS cost_total
FROM accepted
"""

ORDER_TOTAL_WITH_CHARGES_SQL = CLASSIFIED_MESSAGES_SQL + """
, charged AS (SELECT message_id, order_id, item_sum + shipping + tax AS total FROM accepted)
SELECT message_id, order_id,
       CASE WHEN isfinite(total) THEN CAST(printf('%.2f', total) AS DOUBLE) ELSE total END AS cost_total
FROM charged
"""

ITEMS_PER_ORDER_DISTRIBUTION_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT CAST(coalesce(len(items), 0) AS INTEGER) AS items, count(*) AS orders FROM accepted GROUP BY 1
"""

NAME_TOKEN_PROFILE_SQL = CLASSIFIED_MESSAGES_SQL + """
SELECT CAST(length(customer_name) - length(replace(customer_name, ' ', '')) + 1 AS INTEGER) AS tokens,
       count(*) AS messages
FROM classified
WHERE doc IS NOT NULL AND t_name = 'VARCHAR'
GROUP BY 1
"""

ADDRESS_SHAPE_PROFILE_SQL = CLASSIFIED_MESSAGES_SQL + """
, shapes AS (SELECT unnest(['three_part', 'two_part', 'unparsed', 'bad_address', 'missing_address',
                            'other_reject']) AS shape)
, counted AS (
  SELECT CASE WHEN reject_reason IN ('bad_address', 'missing_address') THEN reject_reason
              WHEN reject_reason IS NOT NULL THEN 'other_reject'
              WHEN len(parts) = 3 THEN 'three_part'
              WHEN len(parts) = 2 AND strpos(parts[1], ' ') > 0 THEN 'two_part'
              ELSE 'unparsed' END AS shape,
         count(*) AS messages
  FROM classified GROUP BY 1
)
SELECT s.shape, coalesce(c.messages, 0) AS messages FROM shapes s LEFT JOIN counted c USING (shape)
"""

CUSTOMER_TIME_QUALITY_SQL = CLASSIFIED_MESSAGES_SQL + r"""
, formats AS (SELECT unnest(['plain', 'iso', 'number', 'absent', 'null', 'other']) AS format)
, counted AS (
  SELECT CASE WHEN t_time IS NULL THEN 'absent'
              WHEN t_time = 'NULL' THEN 'null'
              WHEN t_time IN ('UBIGINT', 'BIGINT', 'DOUBLE') THEN 'number'
              WHEN t_time = 'VARCHAR' AND regexp_full_match(customer_time,
                   '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') THEN 'plain'
              WHEN t_time = 'VARCHAR' AND regexp_full_match(customer_time,
                   '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})') THEN 'iso'
              ELSE 'other' END AS format,
         count(*) AS messages
  FROM accepted GROUP BY 1
)
SELECT f.format, coalesce(c.messages, 0) AS messages FROM formats f LEFT JOIN counted c USING (format)
"""

_ITEM_SLOTS = """
, slots AS (
  SELECT message_id, unnest(items_list) AS item_id FROM accepted
), per_message AS (
  SELECT message_id, item_id, count(*) AS n FROM slots WHERE item_id IS NOT NULL GROUP BY 1, 2
), counts AS (
  SELECT item_id, sum(n) AS slots, count(*) AS orders FROM per_message GROUP BY 1
)
"""

ITEM_DEMAND_SQL = CLASSIFIED_MESSAGES_SQL + _ITEM_SLOTS + """
SELECT c.item_id, c.slots, c.orders, i.item_name, i.discontinued
FROM counts c LEFT JOIN item_catalog i USING (item_id)
"""

TOP_ITEMS_SQL = CLASSIFIED_MESSAGES_SQL + _ITEM_SLOTS + """
SELECT CAST(row_number() OVER (ORDER BY slots DESC, item_id) AS INTEGER) AS rank, item_id, slots
FROM counts ORDER BY slots DESC, item_id LIMIT 20
"""

ITEM_PAIR_COOCCURRENCE_SQL = CLASSIFIED_MESSAGES_SQL + """
, baskets AS (
  SELECT DISTINCT message_id, unnest(items_list) AS item FROM accepted
), pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS orders
  FROM baskets a JOIN baskets b ON a.message_id = b.message_id AND a.item < b.item
  GROUP BY 1, 2
)
SELECT item_a, item_b, orders FROM pairs WHERE orders >= 5
"""

UNROUTED_CURRENCY_SUMMARY_SQL = CLASSIFIED_MESSAGES_SQL + r"""
SELECT order_currency, count(*) AS messages,
       upper(regexp_replace(order_currency, '^\s+|\s+$', '', 'g')) IN ('USD', 'EUR', 'GBP') AS near_match
FROM accepted WHERE NOT coalesce(routed_code, false)
GROUP BY order_currency
"""

ORDER_VALUE_HISTOGRAM_SQL = CLASSIFIED_MESSAGES_SQL + """
, totals AS (
  SELECT order_currency AS currency,
         CASE WHEN isfinite(item_sum) THEN CAST(printf('%.2f', item_sum) AS DOUBLE) ELSE item_sum END AS cost_total
  FROM accepted WHERE routed_code
)
SELECT currency, CAST(floor(cost_total / 10.0) * 10.0 AS DOUBLE) AS bucket_low, count(*) AS orders
FROM totals WHERE isfinite(cost_total) GROUP BY 1, 2
"""
