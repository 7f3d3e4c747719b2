"""Plan shape: filters reach the Parquet scan, only needed columns are read, no Python runs per row,
and per-key choices are aggregations with a partial step before the shuffle."""

from __future__ import annotations

import pytest

from tidepool.plans import catalog, customers, order_reports, orders, trips


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


BATCH_QUERIES = [
    orders.daily_customer_books_batch,
    orders.cleaned_orders_batch,
    orders.country_daily_books_all,
    order_reports.order_lines_exploded,
    order_reports.orders_time_parts,
    order_reports.orders_dedupe_latest,
    order_reports.daily_distinct_buyers_approx,
    order_reports.orders_set_intersect,
    customers.customer_profile_parse,
    customers.email_site_type,
    customers.customer_book_sets,
    customers.profile_rescue_parse,
    catalog.orders_enriched,
    catalog.daily_book_copies,
    trips.fares_by_weekday,
]


@pytest.mark.parametrize("query", BATCH_QUERIES, ids=[q.__name__ for q in BATCH_QUERIES])
def test_no_python_evaluation(spark, sf_small, query):
    plan = executed_plan(query(spark, sf_small))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def test_zip_filter_reaches_the_scan(spark, sf_small):
    plan = executed_plan(trips.fares_by_weekday(spark, sf_small, zips=[10001, 10007]))
    assert "PushedFilters: [In(pickup_zip" in plan or "PushedFilters: [IsNotNull(pickup_zip), In(pickup_zip" in plan


def test_country_filter_moves_to_the_lookup(spark, sf_small):
    plan = executed_plan(orders.cleaned_orders_batch(spark, sf_small).where("country = 'France'"))
    assert "LeftOuter" not in plan  # the null-rejecting filter turns the left join inner


def test_dedupe_aggregates_partially_before_the_shuffle(spark, sf_small):
    plan = executed_plan(order_reports.orders_dedupe_latest(spark, sf_small))
    assert "partial_max" in plan and "Window" not in plan


def test_daily_book_copies_aggregates_before_joining(spark, sf_small):
    plan = executed_plan(catalog.daily_book_copies(spark, sf_small))
    join_at = plan.find("Join")
    assert join_at != -1 and plan.find("partial_sum", join_at) != -1


def test_book_sets_keep_no_rows_where_the_orders_are_read(spark, scratch):
    line = [("B1", 1, 10), ("B1", 2, 20)]
    schema = "order_id string, customer_id string, books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>"
    rows = [("o1", "C1", line), ("o1", "C1", line), (None, None, None)]
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/book_orders.parquet")
    sets = customers.customer_book_sets(spark, scratch)
    assert "Aggregate" not in executed_plan(sets).rsplit("Exchange", 1)[1]
    assert sorted(map(tuple, sets.collect()), key=str) == [("C1", ["o1"], ["B1"]), (None, [], [])]
