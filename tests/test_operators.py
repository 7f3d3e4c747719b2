"""Row changes, merges, dedupe, change-feed folding and quality rules on hand-made rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

import pytest
from pyspark.sql import functions as F

from tidepool.operators import cdc, changes, quality
from tidepool.operators.asof import valid_at
from tidepool.operators.dedupe import By, one_per_key
from tidepool.plans.buyers import recommendations
from tidepool.plans.catalog import bestseller_pivot

BOOK_CHANGE_SCHEMA = (
    "book_id string, title string, author string, category string, price double, "
    "row_status string, row_time timestamp, feed_file int"
)


def t(minute: int) -> dt.datetime:
    return dt.datetime(2026, 1, 1, 0, minute)


def test_update_leaves_null_predicate_rows_alone(spark):
    df = spark.createDataFrame([(1, "F", 10), (2, None, 20), (3, "M", None)], "id int, g string, s int")
    out = changes.update_where(df, F.col("g") == "F", {"g": F.lit("Female"), "s": F.col("s") + 1})
    assert sorted(out.collect()) == [(1, "Female", 11), (2, None, 20), (3, "M", None)]


def test_delete_keeps_rows_with_null_predicate(spark):
    df = spark.createDataFrame([(1, 5), (2, None), (3, 50)], "id int, v int")
    assert sorted(r.id for r in changes.delete_where(df, "v < 10").collect()) == [2, 3]
    assert changes.delete_all(df).count() == 0 and changes.delete_all(df).columns == ["id", "v"]


def test_merge_null_keys_never_match(spark):
    target = spark.createDataFrame([(None, "t-null"), ("a", "t-a")], "k string, v string")
    source = spark.createDataFrame([(None, "s-null"), ("a", "s-a"), ("b", "s-b")], "k string, v string")
    out = changes.merge(target, source, ["k"], matched_set={"v": lambda tc, sc: sc("v")})
    assert sorted(out.collect(), key=str) == sorted(
        [(None, "t-null"), ("a", "s-a"), (None, "s-null"), ("b", "s-b")], key=str
    )


def test_merge_refuses_two_source_rows_for_one_target_row(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2)], "k string, v int")
    source = spark.createDataFrame([("a", 5), ("c", 6), ("c", 7)], "k string, v int")
    rule = {"v": lambda tc, sc: sc("v")}
    merged = changes.merge(target, source, ["k"], matched_set=rule)
    assert sorted(map(tuple, merged.collect())) == [("a", 5), ("b", 2), ("c", 6), ("c", 7)]
    with pytest.raises(Exception, match="several source rows"):
        changes.merge(target, source.unionByName(source), ["k"], matched_set=rule).collect()


def test_merge_insert_only_is_idempotent_on_non_null_keys(spark):
    target = spark.createDataFrame([("1", "x")], "id string, title string")
    source = spark.createDataFrame([("1", "x"), ("2", "y"), ("2", "y"), ("3", None)], "id string, title string")
    once = changes.merge_insert_only(target, source, ["id", "title"])
    assert sorted(once.collect(), key=str) == sorted([("1", "x"), ("2", "y"), ("2", "y"), ("3", None)], key=str)
    twice = changes.merge_insert_only(once, source, ["id", "title"])
    assert twice.count() - once.count() == 1  # only the null-title row comes in again


def test_one_per_key_spreads_nulls_as_asked(spark):
    df = spark.createDataFrame([("k", None), ("k", "b"), ("k", "a")], "k string, v string")
    assert one_per_key(df, ["k"], [By("v", nulls_highest=True)], pick="min").first().v == "a"
    assert one_per_key(df, ["k"], [By("v")], pick="min").first().v is None


def _changes(spark, rows):
    return spark.createDataFrame(rows, BOOK_CHANGE_SCHEMA)


CHANGE_ROWS = [
    ("b1", "One", "Ann", "Fiction", 1.0, "INSERT", t(1), 1),
    ("b1", "One v2", "Ann", "Fiction", 2.0, "UPDATE", t(5), 3),
    ("b2", "Two", "Bo", "Poetry", 3.0, "INSERT", t(1), 1),
    ("b2", None, None, None, None, "DELETE", t(4), 2),
    ("b2", "Two late", "Bo", "Poetry", 3.5, "UPDATE", t(3), 3),  # older than the delete: no revival
    ("b3", "Three", "Cy", "History", 4.0, "UPDATE", t(2), 2),
    ("b3", "Three", "Cy", "History", 4.0, "DELETE", t(2), 2),  # tie: the delete wins
    ("b4", "Four", "Di", "Travel", 5.0, "delete", t(2), 1),  # lower case is an upsert
    ("b5", "Five a", "Ed", "Science", 6.0, None, t(2), 2),
    ("b5", "Five b", "Ed", "Science", 6.0, "UPDATE", t(2), 3),  # tie: the greatest payload wins
    (None, "No key", "X", "Y", 1.0, "INSERT", t(1), 1),
    ("b6", "No time", "X", "Y", 1.0, "INSERT", None, 1),
]
EXPECTED_CURRENT = {
    ("b1", "One v2", "Ann", "Fiction", 2.0),
    ("b4", "Four", "Di", "Travel", 5.0),
    ("b5", "Five b", "Ed", "Science", 6.0),
}


def test_change_feed_rules(spark):
    current = cdc.apply_all(_changes(spark, CHANGE_ROWS), cdc.BOOK_CHANGES)
    assert {tuple(r) for r in current.collect()} == EXPECTED_CURRENT
    _, rejected = cdc.split_valid(_changes(spark, CHANGE_ROWS), cdc.BOOK_CHANGES)
    assert rejected.count() == 2


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_change_feed_ignores_arrival_order_and_replays(spark, seed):
    rows = list(CHANGE_ROWS)
    random.Random(seed).shuffle(rows)
    batches = [rows[i : i + 3] for i in range(0, len(rows), 3)]
    state = None
    for batch in batches + [batches[0]]:  # the first batch is replayed at the end
        valid, _ = cdc.split_valid(_changes(spark, batch), cdc.BOOK_CHANGES)
        state = cdc.apply_changes(state, valid, cdc.BOOK_CHANGES)
        state = spark.createDataFrame(state.collect(), state.schema)
    assert {tuple(r) for r in cdc.current_rows(state, cdc.BOOK_CHANGES).collect()} == EXPECTED_CURRENT


def test_quality_counts_before_dropping_and_fails_whole(spark):
    df = spark.createDataFrame([("a",), (None,), ("c",), (None,)], "order_id string")
    rules = [quality.Expectation("valid", F.col("order_id").isNotNull(), quality.DROP)]
    kept, observation = quality.observe_expectations(df, rules)
    assert kept.count() == 2
    assert observation.get == {"valid__passed": 2, "valid__failed": 2}
    failing = [quality.Expectation("valid", F.col("order_id").isNotNull(), quality.FAIL)]
    with pytest.raises(quality.ExpectationFailed) as err:
        quality.check_fail_rules(df, failing, "orders", 7)
    assert err.value.batch == 7 and err.value.failed == 2


def test_quality_null_predicate_is_a_violation(spark):
    df = spark.createDataFrame([(1,), (None,)], "q int")
    rules = [quality.Expectation("positive", F.col("q") > 0, quality.WARN)]
    kept, observation = quality.observe_expectations(df, rules)
    assert kept.count() == 2 and observation.get["positive__failed"] == 1


def test_permutations_of_ties_agree(spark):
    rows = [("k", "UPDATE", t(1), "A"), ("k", "DELETE", t(1), "A"), ("k", "UPDATE", t(1), "B")]
    feed = cdc.ChangeFeed(key="k", sequence="ts", status="s", payload=["p"])
    results = set()
    for perm in itertools.permutations(rows):
        df = spark.createDataFrame(list(perm), "k string, s string, ts timestamp, p string")
        results.add(tuple(cdc.apply_all(df, feed).collect()))
    assert results == {()}


def test_change_feed_fold_is_order_free_property(spark):
    from hypothesis import given, settings
    from hypothesis import strategies as st

    feed = cdc.ChangeFeed(key="k", sequence="ts", status="s", payload=["p"])
    change = st.tuples(
        st.sampled_from(["a", "b", None]),
        st.sampled_from(["INSERT", "UPDATE", "DELETE", "delete", None]),
        st.integers(min_value=0, max_value=3),
        st.sampled_from(["x", "y", None]),
    )

    @settings(max_examples=12, deadline=None)
    @given(st.lists(change, min_size=1, max_size=8), st.randoms())
    def check(rows, rnd):
        shuffled = list(rows)
        rnd.shuffle(shuffled)
        schema = "k string, s string, ts int, p string"
        whole = cdc.apply_all(spark.createDataFrame(rows, schema), feed)
        cut = max(1, len(shuffled) // 2)
        state = None
        for part in (shuffled[:cut], shuffled[cut:], shuffled[:cut]):
            valid, _ = cdc.split_valid(spark.createDataFrame(part, schema), feed)
            state = cdc.apply_changes(state, valid, feed)
        assert sorted(map(tuple, whole.collect()), key=str) == sorted(
            map(tuple, cdc.current_rows(state, feed).collect()), key=str
        )

    check()


def test_events_meet_the_version_valid_at_their_time(spark):
    def at(day, hour=0):
        return dt.datetime(2026, 1, day, hour)

    versions = spark.createDataFrame(
        [("A", None, at(5), "a0"), ("A", at(5), at(5, 6), "a1"), ("A", at(5, 6), at(20), "a2"), ("A", at(28), None, "a3"), ("B", None, None, "b0")],
        "id string, valid_from timestamp, valid_to timestamp, name string")
    events = [(1, "A", at(1)), (2, "A", at(5)), (3, "A", at(5, 6)), (4, "A", at(19, 23)), (5, "A", at(20)), (6, "A", at(30)), (7, "B", at(12)),
              (8, "C", at(12)), (9, None, at(12)), (10, "B", None), (10, "B", None)]
    expected = [(1, "a0"), (2, "a1"), (3, "a2"), (4, "a2"), (5, None), (6, "a3"), (7, "b0"), (8, None), (9, None), (10, None), (10, None)]
    frame = spark.createDataFrame(events, "n int, id string, time timestamp")
    for days in (1, 7, 365):
        rows = valid_at(frame, versions, "id", "time", period_days=days).collect()
        assert sorted(((r.n, r.name) for r in rows), key=lambda r: r[0]) == expected
        assert all(r.found == (r.name is not None) for r in rows)
    assert valid_at(frame.limit(0), versions, "id", "time").collect() == []


def test_recommendations_leave_out_owned_books(spark):
    # Made-up orders: A and B sell together twice, A and C once.
    orders = spark.createDataFrame(
        [("o1", "C1", ["A", "B"]), ("o2", "C2", ["A", "B", "B"]), ("o3", "C3", ["A", "C", None]), ("o4", "C4", ["A"]), ("o5", None, ["C"])],
        "order_id string, customer_id string, ids array<string>",
    ).selectExpr("order_id", "customer_id", "transform(ids, x -> named_struct('book_id', x)) AS books")
    found = sorted(map(tuple, recommendations(orders).collect()))
    assert found == [("C1", 1, "C", 1), ("C2", 1, "C", 1), ("C3", 1, "B", 2), ("C4", 1, "B", 2), ("C4", 2, "C", 1)]
    assert sorted(map(tuple, recommendations(orders, partners=1).collect())) == [("C3", 1, "B", 2), ("C4", 1, "B", 2)]


def test_bestseller_pivot_groups_customers_and_books_once(spark):
    line = "array<struct<book_id:string,quantity:bigint,subtotal:bigint>>"
    orders = spark.createDataFrame(
        [("C1", [("B01", 2, 1), ("B01", 3, 1), ("B77", 1, 1)]), ("C1", [("B02", None, 1)]), ("C2", [("B77", 4, 1)]),
         ("C3", [("gone", 1, 1)]), (None, [("B02", 1, 1)])], f"customer_id string, books {line}")
    books = spark.createDataFrame([("B01",), ("B02",), ("B77",)], "book_id string")
    found = bestseller_pivot(orders, books, ["B01", "B02"])
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [("C1", 5, None), ("C2", None, None), (None, None, 1)], key=str)
    # Lines by customer and book, then customers: a third grouping would hold all pairs in memory again.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Aggregate [") == 2


def test_recommendation_scores_are_dealt_out_by_customer_before_they_are_summed(spark):
    rows = [("C1", ["A", "B"]), ("C2", ["A", "B"]), ("C3", ["A"])]
    orders = spark.createDataFrame([(c, [(b, 1) for b in books]) for c, books in rows],
                                   "customer_id string, books array<struct<book_id string, quantity bigint>>")
    plan = recommendations(orders)._jdf.queryExecution().executedPlan().toString()
    summed, dealt, joined = plan.index("partial_sum(together"), plan.index("REBALANCE_PARTITIONS_BY_COL"), plan.index("collect_list")
    assert summed < dealt < joined
