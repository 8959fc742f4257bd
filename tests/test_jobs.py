"""End-to-end jobs: streaming output equals the batch plan, the counting laws
hold, replays are harmless, and backfill, upsert and compaction keep rows whole."""

import json
import os

import plain_model as pm

from ordersmith.options import PAYMENTS_ONLY, UNROUNDED, WITH_CHARGES
from ordersmith.plans import jobs
from ordersmith.plans import orders as P
from ordersmith.session import run_dir
from ordersmith.sources import sinks
from ordersmith.streaming.order_job import OrderJobConfig, read_stock_updates, run_order_job
from ordersmith.sources.tables import table_path


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_job_equals_batch_and_laws(spark, odd_dir):
    config = OrderJobConfig(source=table_path(odd_dir, "order_messages"), output_root=run_dir(spark, "t-job"))
    run_order_job(spark, config)
    paid = jobs.read_payment_history(spark, config)
    assert same_rows(paid, P.payment_history_rows(spark, odd_dir))
    classified = P.classified_messages(spark, odd_dir)
    distinct = classified.count()
    rejects = sinks.read_rejects(spark, config.rejects_path).count()
    unrouted = P.unrouted_orders(spark, odd_dir).count()
    assert paid.count() + unrouted + rejects == distinct
    updates = read_stock_updates(spark, config)
    assert updates.count() == distinct - rejects
    expected = P.extract_item_ids(spark, odd_dir).select("order_id", "items_list")
    assert same_rows(updates, expected)


def test_job_rerun_on_same_checkpoint_adds_nothing(spark, odd_dir):
    config = OrderJobConfig(source=table_path(odd_dir, "order_messages"), output_root=run_dir(spark, "t-rerun"))
    run_order_job(spark, config)
    first = jobs.read_payment_history(spark, config).count()
    run_order_job(spark, config)
    assert jobs.read_payment_history(spark, config).count() == first


def test_replayed_batch_overwrites_its_partition(spark, tmp_path):
    path = str(tmp_path / "t")
    df = spark.range(5).toDF("x")
    sinks.write_batch(df, path, "s-000000000001")
    sinks.write_batch(df.limit(2), path, "s-000000000001")
    sinks.write_batch(df, path, "s-000000000002")
    assert spark.read.parquet(path).count() == 7


def test_restart_after_crash_between_sinks(spark, tables, tmp_path):
    from tests_support import land_in_files

    payloads = [json.dumps({"order_id": i, "customer_name": "A B", "customer_ip": "x", "order_address": "1 A St, C, ST 1",
                            "order_currency": ["USD", "EUR", "GBP", "JPY"][i % 4], "order_items": [{"id": i, "price": 1.5}]})
                for i in range(40)] + ["{bad"]
    d = tables(payloads)
    source = land_in_files(spark, d, str(tmp_path / "landing"), 4)

    def crash(sink, batch_key):
        if sink == "eur_order_payment_history" and batch_key.endswith("000000000001"):
            raise RuntimeError("crash made up for the test")

    crashed = OrderJobConfig(source=source, output_root=run_dir(spark, "t-crash"), max_files_per_trigger=1)
    try:
        run_order_job(spark, crashed, on_sink_written=crash)
    except Exception:
        pass
    run_order_job(spark, crashed)
    clean = OrderJobConfig(source=source, output_root=run_dir(spark, "t-clean"), max_files_per_trigger=1)
    run_order_job(spark, clean)
    assert same_rows(jobs.read_payment_history(spark, crashed), jobs.read_payment_history(spark, clean))
    assert same_rows(read_stock_updates(spark, crashed), read_stock_updates(spark, clean))
    assert same_rows(sinks.read_rejects(spark, crashed.rejects_path), sinks.read_rejects(spark, clean.rejects_path))
    assert jobs.read_payment_history(spark, clean).count() == 30


def test_variants(spark, odd_dir):
    rows = jobs.payment_history_job(spark, odd_dir)
    assert same_rows(rows, P.payment_history_rows(spark, odd_dir, PAYMENTS_ONLY))
    charged = jobs.payment_history_with_charges_job(spark, odd_dir)
    assert same_rows(charged, P.payment_history_rows(spark, odd_dir, WITH_CHARGES))
    unrounded = jobs.order_processing_unrounded_job(spark, odd_dir)
    assert same_rows(unrounded, P.payment_history_rows(spark, odd_dir, UNROUNDED))


def test_backfill_matches_model(spark, odd_dir):
    out = jobs.order_backfill_job(spark, odd_dir)
    lines = spark.read.parquet(table_path(odd_dir, "order_archive")).distinct().collect()
    expected = 0
    for r in lines:
        text = r.line.strip(" \t\r\n")
        if not text:
            continue
        text = text.lstrip("﻿").strip(" \t\r\n")
        if pm.reject_reason(text) is None and pm.parse(text).get("order_currency") in pm.ROUTED:
            expected += 1
    assert out.count() == expected


def test_upsert_keeps_newest_version(spark, tables):
    def order(oid, cur, price):
        return json.dumps({"order_id": oid, "customer_name": "A B", "customer_ip": "x", "order_address": "a",
                           "order_currency": cur, "order_items": [{"id": 1, "price": price}]})

    import datetime

    t = datetime.datetime(2026, 3, 2)
    live = [
        (order(1, "USD", 1.0), "k", t),
        (order(1, "EUR", 2.0), "k", t + datetime.timedelta(hours=1)),
        (order(2, "USD", 3.0), "k", t),
        (order(2, "JPY", 4.0), "k", t + datetime.timedelta(hours=1)),
        (order(4, "GBP", 6.0), "k", t),
    ]
    archive = [("f1", 1, order(3, "GBP", 5.0)), ("f1", 2, order(3, "USD", 7.0)), ("f0", 1, order(4, "USD", 8.0))]
    d = tables(live, archive_lines=archive)
    rows = {(r.target, r.order_id, r.cost_total) for r in jobs.payment_history_upsert(spark, d).collect()}
    assert rows == {
        ("eur_order_payment_history", 1, 2.0),
        ("usd_order_payment_history", 3, 7.0),
        ("gbp_order_payment_history", 4, 6.0),
    }


def test_compaction_keeps_rows(spark, odd_dir):
    assert same_rows(jobs.payment_history_compaction(spark, odd_dir), P.payment_history_rows(spark, odd_dir))


def test_stock_readback_matches_model(spark, odd_dir):
    got = {r.message_id: r.items_list for r in jobs.stock_update_readback(spark, odd_dir).collect()}
    raw = spark.read.parquet(table_path(odd_dir, "stock_messages")).distinct().collect()
    expected = {}
    for r in raw:
        doc = pm.parse(bytes(r.value))
        if doc is None or not pm._is_int(doc.get("order_id")):
            continue
        lst = doc.get("items_list")
        if isinstance(lst, list) and all(x is None or pm._is_int(x) for x in lst):
            expected[r.message_id] = lst
    assert got == expected


def test_dedup_against_sql(spark, odd_dir):
    import duckdb

    got = P.order_message_dedup(spark, odd_dir).count()
    con = duckdb.connect()
    con.execute(f"CREATE VIEW order_messages AS SELECT * FROM read_parquet('{os.path.join(odd_dir, 'order_messages.parquet')}')")
    assert got == con.execute(f"SELECT count(*) FROM ({P.ORDER_MESSAGE_DEDUP_SQL})").fetchone()[0]
    assert got == spark.read.parquet(os.path.join(odd_dir, "order_messages.parquet")).select("message_id").distinct().count()


def test_upsert_whole_table_matches_model(spark, odd_dir):
    newest = {}
    for r in spark.read.parquet(table_path(odd_dir, "order_messages")).distinct().collect():
        if pm.reject_reason(bytes(r.value)) is None:
            d = pm.parse(bytes(r.value))
            if d.get("order_id") is not None:
                key = (1, r.publish_time, r.message_id, "", 0)
                if d["order_id"] not in newest or key > newest[d["order_id"]][0]:
                    newest[d["order_id"]] = (key, d)
    for r in spark.read.parquet(table_path(odd_dir, "order_archive")).distinct().collect():
        text = r.line.strip(" \t\r\n").lstrip("﻿").strip(" \t\r\n")
        if text and pm.reject_reason(text) is None:
            d = pm.parse(text)
            if d.get("order_id") is not None:
                key = (0, None, None, r.source_file, r.line_number)
                old = newest.get(d["order_id"])
                if old is None or (old[0][0] == 0 and key[3:] > old[0][3:]):
                    newest[d["order_id"]] = (key, d)
    want = {
        (d["order_currency"].lower() + "_order_payment_history", oid, round(pm.item_sum(d), 2))
        for oid, (_, d) in newest.items()
        if d.get("order_currency") in pm.ROUTED
    }
    got = {(r.target, r.order_id, r.cost_total) for r in jobs.payment_history_upsert(spark, odd_dir).collect()}
    assert got == want


def test_upsert_replay_is_idempotent(spark, odd_dir):
    import uuid

    from ordersmith.sources.tables import read_order_messages
    from ordersmith.streaming.upsert import UpsertTables, live_rows

    tables = UpsertTables(spark, run_dir(spark, "t-upsert"), f"t_upsert_{uuid.uuid4().hex[:8]}", buckets=8)
    tables.create_if_missing()
    batch = live_rows(read_order_messages(spark, odd_dir).distinct())
    tables.apply(batch)
    once = tables.read_all()
    first = once.count()
    tables.apply(batch)
    assert tables.read_all().count() == first and same_rows(tables.read_all(), once)


def test_upsert_shuffles_versions_once_without_their_payload(spark, tables):
    """Versions become payment rows where they are read; only the merge shuffles them."""
    from ordersmith.sources.tables import read_order_messages
    from ordersmith.streaming.upsert import STATE, live_rows

    order = {"order_id": 1, "customer_name": "A B", "customer_ip": "x", "order_address": "a", "order_currency": "USD",
             "order_items": []}
    # Made-up versions of one order: the second moves it to a currency without a table.
    rows = live_rows(read_order_messages(spark, tables([json.dumps(order), json.dumps(order | {"order_currency": "JPY"})])))
    assert rows.columns == STATE.fieldNames()
    assert sorted(r.target or "" for r in rows.collect()) == ["", "usd_order_payment_history"]
    assert "Exchange" not in rows._jdf.queryExecution().executedPlan().toString()


def test_new_stream_appends_to_existing_tables(spark, tables):
    def order(i, cur):
        return json.dumps({"order_id": i, "customer_name": "A B", "customer_ip": "x", "order_address": "a",
                           "order_currency": cur, "order_items": []})

    first = tables([order(1, "USD"), order(2, "EUR")])
    second = tables([order(3, "USD"), order(4, "GBP")])
    root = run_dir(spark, "t-append")
    for d in (first, second):
        # Two separate streams, each with its own checkpoint, into the same tables.
        config = OrderJobConfig(source=table_path(d, "order_messages"), output_root=root,
                                checkpoint_location=run_dir(spark, "t-append-checkpoint"))
        run_order_job(spark, config)
    rows = jobs.read_payment_history(spark, OrderJobConfig(source="", output_root=root))
    assert sorted((r.target, r.order_id) for r in rows.collect()) == [
        ("eur_order_payment_history", 2), ("gbp_order_payment_history", 4),
        ("usd_order_payment_history", 1), ("usd_order_payment_history", 3)]


def test_out_of_order_files_lose_nothing(spark, tables, tmp_path):
    import datetime

    def order(i):
        return json.dumps({"order_id": i, "customer_name": "A B", "customer_ip": "x", "order_address": "a",
                           "order_currency": "USD", "order_items": []})

    t = datetime.datetime(2026, 3, 2)
    # Made-up messages: ten dated day 5, then ten dated day 1 plus a redelivered copy of one of them.
    newer = tables([(order(i), "k", t + datetime.timedelta(days=5, minutes=i)) for i in range(10)])
    older = tables([(order(100 + i), "k", t + datetime.timedelta(minutes=i)) for i in range(10)])
    landing = str(tmp_path / "landing")
    spark.read.parquet(table_path(newer, "order_messages")).coalesce(1).write.parquet(landing + "/a")
    older_df = spark.read.parquet(table_path(older, "order_messages"))
    older_df.withColumn("message_id", older_df.message_id + 500).union(
        older_df.withColumn("message_id", older_df.message_id + 500).limit(1)
    ).coalesce(1).write.parquet(landing + "/b")
    config = OrderJobConfig(source=landing + "/*", output_root=run_dir(spark, "t-order"), max_files_per_trigger=1)
    run_order_job(spark, config)
    assert jobs.read_payment_history(spark, config).count() == 20


def test_redelivery_in_a_later_batch_is_dropped(spark, tables, tmp_path):
    def order(i):
        return json.dumps({"order_id": i, "customer_name": "A B", "customer_ip": "x", "order_address": "a",
                           "order_currency": "GBP", "order_items": []})

    d = tables([order(i) for i in range(5)])
    messages = spark.read.parquet(table_path(d, "order_messages"))
    landing = str(tmp_path / "landing")
    messages.coalesce(1).write.parquet(landing + "/a")
    # The same messages delivered again, landed after the first file (made up for the test).
    messages.where("message_id < 1003").coalesce(1).write.parquet(landing + "/b")
    config = OrderJobConfig(source=landing + "/*", output_root=run_dir(spark, "t-redelivery"), max_files_per_trigger=1)
    run_order_job(spark, config)
    assert jobs.read_payment_history(spark, config).count() == 5
    assert read_stock_updates(spark, config).count() == 5


def test_stream_resumes_after_compaction(spark, tables, tmp_path):
    import uuid

    from ordersmith.streaming.compaction import compact_payment_tables
    from ordersmith.streaming.order_job import payment_tables, stream_id

    def order(i, cur):
        return json.dumps({"order_id": i, "customer_name": "A B", "customer_ip": "x", "order_address": "a",
                           "order_currency": cur, "order_items": []})

    first = tables([order(i, ["USD", "EUR", "GBP"][i % 3]) for i in range(9)])
    later = tables([order(100 + i, "USD") for i in range(4)])
    landing = str(tmp_path / "landing")
    spark.read.parquet(table_path(first, "order_messages")).coalesce(1).write.parquet(landing + "/a")
    config = OrderJobConfig(source=landing + "/*", output_root=run_dir(spark, "t-compact"),
                            database=f"t_compact_{uuid.uuid4().hex[:8]}")
    run_order_job(spark, config)
    tables_ = payment_tables(spark, config)
    compact_payment_tables(tables_, config.checkpoint, stream_id(spark, config.checkpoint))
    assert tables_.read_all().count() == 9
    later_rows = spark.read.parquet(table_path(later, "order_messages"))
    later_rows.withColumn("message_id", later_rows.message_id + 50).coalesce(1).write.parquet(landing + "/b")
    run_order_job(spark, config)
    rows = sorted((r.target, r.order_id) for r in tables_.read_all().collect())
    assert len(rows) == 13 and len(set(rows)) == 13
    assert sum(1 for t, _ in rows if t == "usd_order_payment_history") == 7


def test_batch_that_arrives_during_compaction_stays(spark, tables, monkeypatch):
    import uuid

    from ordersmith.streaming.compaction import compact_payment_tables
    from ordersmith.streaming.order_job import payment_tables, stream_id

    payload = json.dumps({"order_id": 1, "customer_name": "A B", "customer_ip": "x", "order_address": "a",
                          "order_currency": "USD", "order_items": []})
    config = OrderJobConfig(source=table_path(tables([payload] * 3), "order_messages"), output_root=run_dir(spark, "t-during"),
                            database=f"t_during_{uuid.uuid4().hex[:8]}", table_names={"usd_order_payment_history": "dollars"})
    run_order_job(spark, config)
    kept, sid = payment_tables(spark, config), stream_id(spark, config.checkpoint)
    rows = kept.read("usd_order_payment_history").limit(2).checkpoint()
    write_batch = sinks.write_batch

    def and_a_batch(frame, path, key, **options):
        write_batch(frame, path, key, **options)
        if "dollars" not in path and "usd" in path:
            monkeypatch.setattr(sinks, "write_batch", write_batch)
            kept.write("usd_order_payment_history", rows, f"{sid}-000000000001")

    monkeypatch.setattr(sinks, "write_batch", and_a_batch)
    compact_payment_tables(kept, config.checkpoint, sid)
    assert kept.read("usd_order_payment_history").count() == 5
    # The batch was not committed, so it is replayed.
    kept.write("usd_order_payment_history", rows, f"{sid}-000000000001")
    assert kept.read("usd_order_payment_history").count() == 5
    assert spark.table(f"{config.database}.dollars").count() == 5


def test_upsert_state_keeps_its_buckets(spark):
    import uuid

    import pytest

    from ordersmith.streaming.upsert import UpsertTables

    root, database = run_dir(spark, "t-buckets"), f"t_buckets_{uuid.uuid4().hex[:8]}"
    UpsertTables(spark, root, database, buckets=4).create_if_missing()
    with pytest.raises(ValueError, match="buckets"):
        UpsertTables(spark, root, database, buckets=8).create_if_missing()


def test_stream_id_is_stable_or_missed(spark, tmp_path):
    import pytest

    from ordersmith.streaming.order_job import stream_id

    checkpoint = str(tmp_path / "c")
    assert stream_id(spark, checkpoint) == stream_id(spark, checkpoint)
    (tmp_path / "d.stream_id").write_text("")
    with pytest.raises(RuntimeError):
        stream_id(spark, str(tmp_path / "d"))


def test_any_stream_can_be_the_source(spark, tables):
    from ordersmith.sources.tables import read_order_message_stream

    payload = json.dumps({"order_id": 1, "customer_name": "A B", "customer_ip": "x", "order_address": "a",
                          "order_currency": "GBP", "order_items": []})
    messages = read_order_message_stream(spark, table_path(tables([payload] * 4), "order_messages"))
    config = OrderJobConfig(source="", output_root=run_dir(spark, "t-source"))
    run_order_job(spark, config, messages=messages.where("message_id > 1000"))
    assert jobs.read_payment_history(spark, config).count() == 3
