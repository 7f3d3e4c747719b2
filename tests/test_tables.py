"""Versioned tables: time travel, restore, history, detail, compaction, clustering and expiry."""

from __future__ import annotations

import datetime as dt
import glob
import os
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from tidepool.tables.erasure import erase_key, erase_rows
from tidepool.tables.parts import PartedTable
from tidepool.tables.versioned import RetentionGuardError, VersionedTable, VersionExpiredError

# Six employees made up for the tests; two names start with A.
EMPLOYEES = [(1, "Asta", 1800.0), (2, "Bodil", 2250.5), (3, "Cyrus", 3100.0),
             (4, "Dagny", 2700.25), (5, "Aurel", 1500.0), (6, "Edda", 5100.0)]


@pytest.fixture()
def employees(spark, scratch):
    df = spark.createDataFrame(EMPLOYEES, "id int, name string, salary double")
    return VersionedTable.create(spark, f"{scratch}/employees", df)


def salaries(df):
    return {r.id: r.salary for r in df.collect()}


def test_update_time_travel_delete_all_and_restore(employees):
    employees.commit(employees.read().limit(0).unionByName(employees.read()), "WRITE")  # version 1: same rows
    employees.update(F.col("name").startswith("A"), {"salary": F.col("salary") + 1000})  # version 2
    current = salaries(employees.read())
    assert current[1] == 2800.0 and current[5] == 2500.0 and current[2] == 2250.5
    assert salaries(employees.read(1))[1] == 1800.0
    employees.delete_all()  # version 3
    assert employees.read().count() == 0 and employees.read().columns == ["id", "name", "salary"]
    employees.restore(2)  # version 4
    assert salaries(employees.read())[1] == 2800.0
    ops = [r.operation for r in employees.history().orderBy("version").collect()]
    assert ops == ["WRITE", "WRITE", "UPDATE", "DELETE", "RESTORE"]


def test_append_keeps_old_segments_and_checks_column_count(spark, employees):
    before = employees.segments()
    employees.commit(spark.createDataFrame([(7, "Zed", 1)], "id int, name string, salary int"), "WRITE", mode="append")
    assert employees.segments()[: len(before)] == before
    assert employees.read().count() == 7 and dict(employees.read().dtypes)["salary"] == "double"
    extra = employees.read().withColumn("loaded", F.current_timestamp())
    with pytest.raises(ValueError, match="column count"):
        employees.commit(extra, "WRITE")
    assert employees.read().count() == 7


def test_detail_matches_listing(employees):
    detail = employees.detail().first()
    files = employees.files().collect()
    assert detail.num_files == len(files) and detail.size_in_bytes == sum(f.length for f in files)
    assert detail.num_rows == 6 and detail.format == "parquet"


def test_compact_never_adds_files_and_keeps_rows(spark, scratch):
    df = spark.range(0, 1000).repartition(8).withColumn("v", F.col("id") * 2)
    table = VersionedTable.create(spark, f"{scratch}/t", df)
    before = table.files().count()
    table.compact()
    assert table.files().count() <= before and table.files().count() == 1
    assert sorted(r.id for r in table.read().collect()) == list(range(1000))


def test_cluster_gives_non_overlapping_ranges(spark, scratch):
    genders = ["F", "M", "f", "Male", None]
    df = spark.range(0, 3000).select("id", F.element_at(F.array(*[F.lit(g) for g in genders]), (F.col("id") % 5 + 1).cast("int")).alias("gender"))
    table = VersionedTable.create(spark, f"{scratch}/people", df)
    table.cluster("gender", num_files=4)
    ranges = []
    for f in table.files().collect():
        stats = pq.ParquetFile(f.path.replace("file:", "")).metadata.row_group(0).column(1).statistics
        if stats is not None and stats.has_min_max:
            ranges.append((stats.min, stats.max))
    ranges.sort()
    for (lo1, hi1), (lo2, hi2) in zip(ranges, ranges[1:]):
        assert hi1 <= lo2  # ranges only touch where one value spans files
    assert table.read().count() == 3000


def test_vacuum_guard_and_expiry(spark, employees):
    employees.update(F.col("id") == 1, {"salary": F.lit(0.0)})
    assert employees.vacuum()["expired_versions"] == []
    with pytest.raises(RetentionGuardError):
        employees.vacuum(0)
    result = employees.vacuum(0, enforce_retention=False)
    assert result["expired_versions"] == [0] and len(result["removed_segments"]) == 1
    assert not os.path.exists(result["removed_segments"][0].replace("file:", ""))
    with pytest.raises(VersionExpiredError):
        employees.read(0)
    assert not employees.readable(0) and employees.readable(1)
    assert salaries(employees.read())[1] == 0.0


def test_history_times_do_not_decrease(employees):
    employees.delete("id > 4")
    stamps = [r.timestamp for r in employees.history().orderBy("version").collect()]
    assert stamps == sorted(stamps) and all(isinstance(s, dt.datetime) for s in stamps)


def test_every_change_is_one_snapshot_and_old_versions_stay(spark, scratch):
    df = spark.range(0, 800).repartition(8, "id").withColumn("v", F.lit(0))
    table = VersionedTable.create(spark, f"{scratch}/people", df)
    table.update("id = 5", {"v": F.lit(1)})
    table.delete("id < 5")
    assert [len(table.segments(v)) for v in range(3)] == [1, 1, 1]
    assert [table.read(v).count() for v in range(3)] == [800, 800, 795]
    assert [table.read(v).where("v = 1").count() for v in range(3)] == [0, 1, 1]
    assert [tuple(r) for r in table.history().orderBy("version").select("num_rows", "rows_added").collect()] == [
        (800, 800), (800, 800), (795, 795)]


def test_row_changes_tell_updates_from_deletes_and_inserts(spark, employees):
    employees.update("name LIKE 'A%'", {"salary": F.lit(None)})
    employees.delete("id = 5")
    employees.commit(spark.createDataFrame([(9, "Ivo", 1.0), (2, "Bodil", 2250.5)], "id int, name string, salary double"), "WRITE", mode="append")
    found = sorted((r.version, r.id, r.change, r.salary) for r in employees.row_changes(["id"], 1, 3).collect())
    assert found == [
        (1, 1, "update_postimage", None), (1, 1, "update_preimage", 1800.0),
        (1, 5, "update_postimage", None), (1, 5, "update_preimage", 1500.0),
        (2, 5, "delete", None), (3, 2, "insert", 2250.5), (3, 9, "insert", 1.0)]


def test_a_replayed_batch_commits_nothing(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/stream")
    rows = spark.range(3)
    assert [table.commit_batch(rows, 7), table.commit_batch(rows, 7), table.commit_batch(rows.limit(1), 8)] == [0, None, 1]
    assert VersionedTable(spark, table.path).commit_batch(rows, 8) is None
    history = table.history().orderBy("version").select("operation", "batch", "rows_added", "num_rows").collect()
    assert [tuple(r) for r in history] == [("STREAMING UPDATE", 7, 3, 3), ("STREAMING UPDATE", 8, 1, 4)]
    assert table.read(0).count() == 3 and table.read().count() == 4


def test_history_times_are_right_away_from_utc(spark, scratch, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        table = VersionedTable.create(spark, f"{scratch}/t", spark.range(2))
        table.refresh().commit(spark.range(3), "WRITE")
        written = [r[0] for r in table.history().select(F.unix_seconds("timestamp")).collect()]
        assert all(abs(time.time() - seconds) < 600 for seconds in written)
        assert table.refresh().vacuum(0, enforce_retention=False)["expired_versions"] == [0]
    finally:
        monkeypatch.undo()
        time.tzset()


def test_only_small_parts_are_merged(spark, scratch):
    table = PartedTable(spark, f"{scratch}/daily", "day")
    # Day 1 has two small parts and a large one, day 2 one small part, no day two small ones.
    sizes = [("2026-01-01", 1, 3), ("2026-01-01", 2, 4), ("2026-01-01", 3, 50), ("2026-01-02", 1, 2), (None, 1, 1), (None, 2, 1)]
    rows = [(day, part, i) for day, part, n in sizes for i in range(n)]
    table.append(spark.createDataFrame(rows, "d string, part int, v int").selectExpr("CAST(d AS DATE) AS day", "part", "v"), F.col("part"))
    content = sorted(map(str, table.read().collect()))

    def files():
        return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table.path}/data/**/*.parquet", recursive=True)}

    before = files()
    report = {(str(r.day), int(r.label)): (r.num_rows, r.rewritten) for r in table.compact(10).collect()}
    assert report == {("2026-01-01", 1): (3, True), ("2026-01-01", 2): (4, True), ("2026-01-01", 3): (50, False),
                      ("2026-01-02", 1): (2, False), ("None", 1): (1, True), ("None", 2): (1, True)}
    after = files()
    assert len(before) == 6 and len(after) == 8 and before.items() <= after.items()
    assert sorted(map(str, table.read().collect())) == content and table.parts.read().count() == 4
    assert not any(r.rewritten for r in table.compact(10).collect()) and files() == after


def test_erased_keys_are_gone_from_every_version(spark, scratch):
    # Made-up customers for the test.
    rows = spark.createDataFrame([("C1", 1), ("C2", 2), ("C2", 3), (None, 4)], "id string, n int")
    people = VersionedTable.create(spark, f"{scratch}/people", rows)
    sales = VersionedTable.create(spark, f"{scratch}/sales", rows)
    people.delete("n = 3")
    requests = spark.createDataFrame([("C2",), ("C2",), ("C7",), (None,)], "id string")
    assert (erase_rows(people, "id", requests), erase_key(sales, "id", requests)) == (1, 2)
    for _ in range(2):
        assert sorted(people.read().collect(), key=lambda r: r.n) == [("C1", 1), (None, 4)]
        assert sorted(sales.read().collect(), key=lambda r: r.n) == [("C1", 1), (None, 2), (None, 3), (None, 4)]
        assert [people.readable(v) for v in range(3)] == [False, False, True]
        assert [sales.readable(v) for v in range(2)] == [False, True]
        assert (erase_rows(people, "id", requests), erase_key(sales, "id", requests)) == (0, 0)
    assert (people.current_version(), sales.current_version()) == (2, 1)


def test_erasing_a_key_deleted_before_expires_the_versions_that_hold_it(spark, scratch):
    table = VersionedTable.create(spark, f"{scratch}/people", spark.createDataFrame([("C1",), ("C2",)], "id string"))
    table.delete("id = 'C2'")
    assert erase_rows(table, "id", spark.createDataFrame([("C2",)], "id string")) == 0
    assert [table.readable(v) for v in range(2)] == [False, True]
