"""Jobs that correct what they stored: late changes, late customers, repaired and repeated landings."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from test_streaming import land, landings
from tidepool.operators.cdc import BOOK_CHANGES
from tidepool.operators.history import change_history
from tidepool.streaming.history import ChangeHistory
from tidepool.streaming.pipelines import OrderPipeline
from tidepool.streaming.repair import RepairableLoad
from tidepool.streaming.restatements import SalesRestatements
from tidepool.streaming.versions import VersionedIngest
from tidepool.streaming.waiting import WaitingOrders

CHANGE_SCHEMA = "book_id string, title string, author string, category string, price double, row_status string, row_time timestamp"
CUSTOMER_SCHEMA = "customer_id string, email string, profile string, updated string"
#: Made-up customers for the tests.
KNOWN = [("C1", "a@b.com", '{"first_name":"Ann","last_name":"Lee","address":{"country":"France"}}', "t"),
         ("C2", None, '{"first_name":"Bo","last_name":"Ng","address":{"country":"China"}}', "t")]
LATE = ("C9", None, '{"first_name":"Cy","last_name":"Oz"}', "u")


def change(book, title, day, hour=0, status="UPDATE"):
    return (book, title, "x", "Fiction", 1.0, status, None if day is None else dt.datetime(2026, 1, day, hour))


def test_late_changes_split_stored_versions(spark, scratch):
    history = ChangeHistory(spark, f"{scratch}/landing", f"{scratch}/root", compact_every=2)
    batches = [
        [change("A", "first", 1), change("A", "last", 20), change("B", "only", 3), change(None, "no key", 1), change("B", "no time", None)],
        [change("A", "late", 10), change("A", "same day", 10, 5), change("A", "first", 1)],
        [change("A", "gone", 12, status="DELETE"), change("B", "gone", 9, status="DELETE"), change("A", "tie", 20, status="DELETE")],
    ]
    for i, rows in enumerate(batches, 1):
        land(spark.createDataFrame(rows, CHANGE_SCHEMA), history.landing, f"changes-{i}.parquet")
        history.run()
        expected = change_history(spark.createDataFrame([r for b in batches[:i] for r in b], CHANGE_SCHEMA), BOOK_CHANGES)
        assert sorted(history.read_versions().collect()) == sorted(expected.collect())
    history.run()
    spans = sorted((r.book_id, r.title, r.valid_from.day, r.valid_to and r.valid_to.day) for r in history.read_versions().collect())
    assert spans == [("A", "first", 1, 10), ("A", "late", 10, 10), ("A", "same day", 10, 12), ("B", "only", 3, 9)]
    stored = sorted(history.read_versions().collect())
    history._apply(spark.createDataFrame(batches[2], CHANGE_SCHEMA), 2)  # the last batch replayed
    assert sorted(history.read_versions().collect()) == stored


def test_waiting_orders_join_once_their_customer_is_known(spark, scratch):
    rows = list(KNOWN)
    pipeline = OrderPipeline(spark, f"{scratch}/landing", f"{scratch}/root", lambda: spark.createDataFrame(rows, CUSTOMER_SCHEMA), keep_waiting=True)
    waiting = WaitingOrders(pipeline)
    waiting.retry()  # nothing has landed yet
    parts = landings(spark)
    unknown = parts[0].limit(1).withColumns({"customer_id": F.lit("C7"), "order_id": F.lit("o7")})
    for i, part in enumerate([parts[0], parts[1], unknown], 1):
        land(part, pipeline.landing, f"orders-{i}.parquet")
        pipeline.run_bronze()
        pipeline.run_silver()
        if i == 2:
            silver = pipeline.read_silver().count()
            waiting.retry()
            assert pipeline.read_silver().count() == silver and waiting.read_added().count() == 0
            rows.append(LATE)
    for _ in range(2):
        waiting.retry()
        assert [tuple(r)[:5] for r in waiting.read_added().collect()] == [("o4", 5, "C9", "Cy", "Oz")]
        assert pipeline.read_silver().count() == silver + 1
        assert [r.order_id for r in waiting.read_waiting().collect()] == ["o7"]


def test_orders_that_may_wait_are_looked_up_once(spark, scratch, monkeypatch):
    pipeline = OrderPipeline(spark, f"{scratch}/landing", f"{scratch}/root", lambda: spark.createDataFrame(KNOWN, CUSTOMER_SCHEMA), keep_waiting=True)
    land(landings(spark)[1], pipeline.landing, "orders-1.parquet")
    pipeline.run_bronze()
    frame, joins = type(spark.range(1)), []
    join = frame.join
    monkeypatch.setattr(frame, "join", lambda self, *args, **kwargs: joins.append(1) or join(self, *args, **kwargs))
    pipeline.run_silver()
    assert len(joins) == 1
    assert [r.order_id for r in pipeline.read_silver().collect()] == ["o3", "o3"]
    assert [r.order_id for r in WaitingOrders(pipeline).read_waiting().collect()] == ["o4"]


def test_a_stopped_retry_is_finished_by_the_next_one(spark, scratch, monkeypatch):
    rows = list(KNOWN)
    pipeline = OrderPipeline(spark, f"{scratch}/landing", f"{scratch}/root", lambda: spark.createDataFrame(rows, CUSTOMER_SCHEMA), keep_waiting=True)
    land(landings(spark)[1], pipeline.landing, "orders-1.parquet")
    pipeline.run_bronze()
    pipeline.run_silver()
    rows.append(LATE)
    stopped = WaitingOrders(pipeline)
    monkeypatch.setattr(stopped, "_add", lambda: None)  # stops between its decision and the silver table
    stopped.retry()
    assert stopped.read_added().count() == 0
    WaitingOrders(pipeline).retry()
    assert [r.order_id for r in WaitingOrders(pipeline).read_added().collect()] == ["o4"]


def test_a_repaired_landing_is_taken_up_again(spark, scratch):
    load = RepairableLoad(spark, f"{scratch}/landing", f"{scratch}/root", lambda: spark.createDataFrame(KNOWN, CUSTOMER_SCHEMA))
    good, bad, last = landings(spark)[0], landings(spark)[2], landings(spark)[1]
    for i, part in enumerate([good, bad, last], 1):
        land(part, load.landing, f"orders-{i}.parquet")
        os.utime(f"{load.landing}/orders-{i}.parquet", (1000 * i, 1000 * i))
    for attempt in (1, 2):
        with pytest.raises(Exception, match="valid_order_number of orders_cleaned failed on 1 rows in batch 2"):
            load.run()
        assert {r.landing for r in load.read_orders().collect()} == {1}
        assert load.read_failures().count() == attempt
    os.rename(f"{load.landing}/orders-2.parquet", f"{scratch}/rejected.parquet")
    land(bad.where("order_id IS NOT NULL"), f"{scratch}/repaired", "orders-2.parquet")
    os.rename(f"{scratch}/repaired/orders-2.parquet", f"{load.landing}/orders-2.parquet")
    os.utime(f"{load.landing}/orders-2.parquet", (2000, 2000))
    for _ in range(2):
        load.run()
        found = sorted((r.order_id, r.landing, r.attempts) for r in load.read_orders().collect())
        assert found == [("o1", 1, 1), ("o2", 1, 1), ("o3", 3, 1), ("o3", 3, 1), ("o4", 3, 1), ("o5", 2, 3)]


def test_every_landing_is_one_version_and_counts_once(spark, scratch):
    ingest = VersionedIngest(spark, f"{scratch}/landing", f"{scratch}/root")
    for i, name in enumerate(["orders-01", "orders-02", "again-02", "orders-03"]):
        land(landings(spark)[min(i, 1)], ingest.landing, f"{name}.parquet")
        ingest.run()
    history = [tuple(r)[:5] for r in ingest.history().orderBy("version").collect()]
    assert history == [(v, "STREAMING UPDATE", b, n, total) for v, b, n, total in ((0, 1, 2, 2), (1, 2, 3, 5), (2, 3, 3, 8))]
    assert [ingest.table.read(v).count() for v in range(3)] == [2, 5, 8]


def test_landings_restate_the_days_they_change(spark, scratch):
    report = SalesRestatements(spark, f"{scratch}/landing", f"{scratch}/root")
    day = 86400
    deliveries = [
        [("a", 0, 1), ("b", 5, 2), ("c", day, 4), ("c", day, 3), (None, day, 9), ("d", None, None)],
        [("a", 0, 1), ("b", 5, 5)],  # one order again, one corrected
        [("b", day, 5), ("d", None, 2)],  # an order moves to the next day
    ]
    for i, rows in enumerate(deliveries, 1):
        frame = spark.createDataFrame(rows, "order_id string, order_timestamp bigint, quantity bigint")
        land(frame, report.landing, f"orders-{i}.parquet")
        report.run()
    land(frame, report.landing, "again-3.parquet")
    report.run()
    first, second = dt.date(1970, 1, 1), dt.date(1970, 1, 2)
    expected = {(1, first, 0, 2, 0, 3), (1, second, 0, 1, 0, 4), (1, None, 0, 1, 0, 0), (2, first, 2, 2, 3, 6),
                (3, first, 2, 1, 6, 1), (3, second, 1, 2, 4, 9), (3, None, 1, 1, 0, 2)}
    assert len(report.read_report().collect()) == 7 and {tuple(r) for r in report.read_report().collect()} == expected
    report._apply(frame.withColumn("_landing", F.lit(3)), 2)  # the third micro-batch replayed
    assert {tuple(r) for r in report.read_report().collect()} == expected
