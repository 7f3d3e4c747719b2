"""Incremental jobs: landings one by one equal one batch, replays and empty runs change nothing."""

from __future__ import annotations

import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidepool.operators import cdc, quality
from tidepool.plans import orders as steps
from tidepool.streaming import aggregates
from tidepool.streaming.cdc import ChangeStream
from tidepool.streaming.files import (
    committed_batches,
    read_snapshot,
    remembered_schema,
    replace_snapshot,
    rescuing_json_stream,
    write_batch,
)
from tidepool.streaming.pipelines import OrderPipeline, QualityPipeline, run_available

ORDER_SCHEMA = (
    "order_id string, order_timestamp bigint, customer_id string, quantity bigint, "
    "books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>"
)


def land(df, folder, name):
    """Write ``df`` as one Parquet file ``folder/name`` (the test's own landing step)."""
    tmp = f"{folder}_tmp/{name}"
    df.coalesce(1).write.parquet(tmp)
    os.makedirs(folder, exist_ok=True)
    part = glob.glob(f"{tmp}/part-*.parquet")[0]
    shutil.copyfile(part, f"{folder}/{name}")


@pytest.fixture()
def customers(spark):
    # Made-up customers for the test.
    return spark.createDataFrame(
        [("C1", "a@b.com", '{"first_name":"Ann","last_name":"Lee","address":{"country":"France"}}', "t"),
         ("C2", None, '{"first_name":"Bo","last_name":"Ng","address":{"country":"China"}}', "t")],
        "customer_id string, email string, profile string, updated string",
    )


def landings(spark):
    line = [("B01", 1, 10)]
    return [
        spark.createDataFrame([("o1", 86400, "C1", 2, line), ("o2", 90000, "C2", 1, line)], ORDER_SCHEMA),
        spark.createDataFrame([("o3", 86500, "C1", 3, line), ("o3", 86500, "C1", 3, line), ("o4", 10, "C9", 5, line)], ORDER_SCHEMA),
        spark.createDataFrame([("o5", 100, "C1", 4, line), (None, 100, "C2", 1, line)], ORDER_SCHEMA),  # late row for day 0
    ]


def test_incremental_gold_equals_batch_across_restarts(spark, scratch, customers):
    pipeline = OrderPipeline(spark, f"{scratch}/landing", f"{scratch}/root", lambda: customers)
    parts = landings(spark)
    for i, part in enumerate(parts, start=1):
        land(part, pipeline.landing, f"orders-{i:02d}.parquet")
        pipeline.run_all()
    pipeline.run_all()  # nothing new: nothing changes
    everything = parts[0].unionByName(parts[1]).unionByName(parts[2])
    batch = steps.daily_customer_books(steps.silver_orders(everything, customers))
    assert sorted(pipeline.read_gold().collect()) == sorted(batch.select(*steps.GOLD_COLUMNS).collect())
    assert pipeline.read_bronze().count() == everything.count()
    assert pipeline.read_silver().count() == steps.silver_orders(everything, customers).count()


def test_quality_fail_rejects_the_landing_whole(spark, scratch, customers):
    job = QualityPipeline(spark, f"{scratch}/landing", f"{scratch}/root", lambda: customers, quality.FAIL)
    parts = landings(spark)
    land(parts[0], job.landing, "orders-01.parquet")
    job.run()
    land(parts[2], job.landing, "orders-02.parquet")
    with pytest.raises(Exception, match="valid_order_number"):
        job.run()
    assert job.read_target().count() == 2
    events = sorted(job.read_events().collect(), key=lambda e: e.batch)
    assert [(e.batch, e.passed, e.failed) for e in events] == [(1, 2, 0), (2, 1, 1)]
    with pytest.raises(Exception, match="valid_order_number"):
        job.run()  # the rejected landing stays rejected on the next run
    assert job.read_target().count() == 2


def test_quality_fail_keeps_landings_before_the_first_bad_one_in_a_batch(spark, scratch, customers):
    job = QualityPipeline(spark, f"{scratch}/landing", f"{scratch}/root", lambda: customers, quality.FAIL)
    parts = landings(spark)
    land(parts[0], job.landing, "orders-01.parquet")
    land(parts[2], job.landing, "orders-02.parquet")
    land(parts[1], job.landing, "orders-03.parquet")
    with pytest.raises(Exception, match="valid_order_number"):
        job.run()
    assert sorted(r.order_id for r in job.read_target().collect()) == ["o1", "o2"]


def test_quality_warn_and_drop_count_per_batch(spark, scratch, customers):
    for action, kept in [(quality.WARN, 2), (quality.DROP, 1)]:
        root = f"{scratch}/{action}"
        job = QualityPipeline(spark, f"{root}/landing", root, lambda: customers, action)
        land(landings(spark)[2], job.landing, "orders-01.parquet")
        job.run()
        job.run()
        assert job.read_target().count() == kept
        assert [(e.passed, e.failed) for e in job.read_events().collect()] == [(1, 1)]


@pytest.mark.parametrize("compact_every", [2, 10])
def test_change_stream_out_of_order_with_tombstones(spark, scratch, compact_every):
    schema = "book_id string, title string, author string, category string, price double, row_status string, row_time timestamp"
    stream = ChangeStream(spark, f"{scratch}/landing", f"{scratch}/root", compact_every=compact_every)
    first = spark.createDataFrame([("b1", "New", "A", "F", 1.0, "INSERT", None)], schema).withColumn(
        "row_time", F.to_timestamp(F.lit("2026-01-01 00:00:00"))
    )
    delete = first.withColumn("row_status", F.lit("DELETE")).withColumn("row_time", F.to_timestamp(F.lit("2026-01-03 00:00:00")))
    late = first.withColumn("title", F.lit("Late")).withColumn("row_time", F.to_timestamp(F.lit("2026-01-02 00:00:00")))
    bad = first.withColumn("book_id", F.lit(None).cast("string"))
    for i, part in enumerate([first, delete, late.unionByName(bad)], start=1):
        land(part, stream.landing, f"changes-{i:02d}.parquet")
        stream.run()
    stream.run()
    assert stream.read_current().count() == 0
    assert stream.read_state().where("_deleted").count() == 1
    assert stream.read_quarantine().count() == 1
    reinsert = first.withColumn("title", F.lit("Back")).withColumn("row_time", F.to_timestamp(F.lit("2026-01-04 00:00:00")))
    land(reinsert, stream.landing, "changes-04.parquet")
    stream.run()
    assert [r.title for r in stream.read_current().collect()] == ["Back"]
    assert cdc.current_rows(stream.read_state(), cdc.BOOK_CHANGES).count() == 1


def test_remembered_schema_is_reused(spark, scratch):
    folder = f"{scratch}/json"
    os.makedirs(folder)
    with open(f"{folder}/a.json", "w") as fh:
        fh.write('{"x": 1, "y": "a"}\n')
    first = remembered_schema(spark, f"{scratch}/schema", folder, "json", typed=False)
    with open(f"{folder}/b.json", "w") as fh:
        fh.write('{"x": 2, "y": "b", "z": true}\n')
    again = remembered_schema(spark, f"{scratch}/schema", folder, "json", typed=False)
    assert first == again and [f.name for f in first.fields] == ["x", "y"]
    assert all(f.dataType.simpleString() == "string" for f in first.fields)


def test_author_counts_resume_with_another_trigger(spark, scratch):
    table = "books_for_count_test"
    books = spark.createDataFrame([("b1", "Ann"), ("b2", "Ann"), ("b3", None)], "book_id string, author string")
    books.write.option("path", f"{scratch}/books").saveAsTable(table)
    out, checkpoint = f"{scratch}/out", f"{scratch}/cp"
    aggregates.run_author_counts(spark, table, out, checkpoint, {"availableNow": True})
    spark.createDataFrame([("b4", "Bo"), (None, "Bo"), ("b5", "Ann")], "book_id string, author string").write.insertInto(table)
    aggregates.run_author_counts(spark, table, out, checkpoint, {"once": True})
    got = {r.author: r.total_books for r in aggregates.read_snapshot(spark, out).collect()}
    assert got == {"Ann": 3, None: 1, "Bo": 1}
    spark.sql(f"DROP TABLE {table}")


def test_sorting_an_unaggregated_stream_is_refused(spark, scratch):
    folder = f"{scratch}/in"
    land(spark.createDataFrame([("b1", "Ann")], "book_id string, author string"), folder, "books-01.parquet")
    stream = spark.readStream.schema("book_id string, author string").parquet(folder).orderBy("author")
    with pytest.raises(Exception, match="(?i)sort"):
        stream.writeStream.format("noop").option("checkpointLocation", f"{scratch}/cp").start()


def test_rescuing_stream_keeps_new_and_mistyped_fields(spark, scratch):
    folder = f"{scratch}/events"
    os.makedirs(folder)
    # Made-up events: a fitting one, one with a new field and text for a number, a broken line and a blank one.
    with open(f"{folder}/a.json", "w") as fh:
        fh.write('{"time":5,"action":"Open"}\n{"time":"t6","action":"Close","batch":10}\n{"time":7\n\n')
    stream = rescuing_json_stream(spark, folder, StructType().add("time", "long").add("action", "string"))
    run_available(stream.drop("_metadata"), f"{scratch}/cp", lambda w: w.format("parquet").option("path", f"{scratch}/out"))
    got = {tuple(r) for r in spark.read.parquet(f"{scratch}/out").select("time", "action", "rescued_data").collect()}
    assert got == {(5, "Open", None), (None, "Close", '{"time":"t6","batch":10}'), (None, None, '{"_invalid_line":"{\\"time\\":7"}')}


def test_replayed_batch_publishes_the_same_files(spark, scratch):
    table, rows = f"{scratch}/table", spark.range(10).repartition(3)
    # An attempt that died while writing, and one that was complete but only partly moved.
    rows.write.parquet(f"{table}/_attempts/0/died")
    os.remove(f"{table}/_attempts/0/died/_SUCCESS")
    rows.write.parquet(f"{table}/_attempts/0/whole")
    names = sorted(os.path.basename(p) for p in glob.glob(f"{table}/_attempts/0/whole/part-*"))
    os.makedirs(f"{table}/batch_id=0")
    os.rename(f"{table}/_attempts/0/whole/{names[0]}", f"{table}/batch_id=0/{names[0]}")
    assert write_batch(rows, table, 0)
    assert sorted(os.path.basename(p) for p in glob.glob(f"{table}/batch_id=0/part-*")) == names
    assert spark.read.parquet(table).count() == 10
    assert not write_batch(rows, table, 0)


def test_previous_snapshot_stays_readable(spark, scratch):
    table = f"{scratch}/table"
    for batch_id in range(3):
        replace_snapshot(spark.range(batch_id + 1), table, batch_id)
    assert committed_batches(spark, table) == [1, 2] and read_snapshot(spark, table).count() == 3


def test_hourly_actions_resume_and_count_late_rows(spark, scratch):
    schema = "time bigint, action string"
    for k, rows in enumerate([[(7199, "Open"), (7200, None)], [(3600, "Open"), (-1, "Open")]], start=1):
        land(spark.createDataFrame(rows, schema), f"{scratch}/in", f"events-{k}.parquet")
        aggregates.run_hourly_actions(spark.readStream.schema(schema).parquet(f"{scratch}/in"), f"{scratch}/out", f"{scratch}/cp")
    got = aggregates.read_snapshot(spark, f"{scratch}/out").select(F.unix_seconds("hour"), "action", "events").collect()
    assert {tuple(r) for r in got} == {(3600, "Open", 2), (7200, None, 1), (-3600, "Open", 1)}
