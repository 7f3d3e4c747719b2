"""Order enrichment and daily gold tables against DuckDB and hand-made rows."""

from __future__ import annotations

import datetime as dt

from row_comparison import assert_same_rows, duckdb_rows, spark_rows

from tidepool.plans import orders as plan

ORDER_SCHEMA = (
    "order_id string, order_timestamp bigint, customer_id string, quantity bigint, "
    "books array<struct<book_id:string,quantity:bigint,subtotal:bigint>>"
)
CUSTOMER_SCHEMA = "customer_id string, email string, profile string, updated string"


def test_daily_customer_books_matches_reference_sql(spark, sf_small):
    result = plan.daily_customer_books_batch(spark, sf_small)
    expected, cols = duckdb_rows(sf_small, plan.DAILY_CUSTOMER_BOOKS_SQL)
    assert result.columns == cols
    assert_same_rows(spark_rows(result), expected)


def test_cleaned_and_country_tables_match_reference_sql(spark, sf_small):
    assert_same_rows(spark_rows(plan.cleaned_orders_batch(spark, sf_small)), duckdb_rows(sf_small, plan.CLEANED_ORDERS_SQL)[0])
    assert_same_rows(
        spark_rows(plan.country_daily_books_all(spark, sf_small)), duckdb_rows(sf_small, plan.COUNTRY_DAILY_BOOKS_ALL_SQL)[0]
    )
    assert_same_rows(
        spark_rows(plan.country_daily_customer_books(spark, sf_small)),
        duckdb_rows(sf_small, plan.COUNTRY_DAILY_CUSTOMER_BOOKS_SQL)[0],
    )


def test_silver_rules_on_odd_rows(spark):
    # Made-up customers: one valid profile, one truncated, one without profile.
    customers = spark.createDataFrame(
        [
            ("C1", None, '{"first_name":"Ann","last_name":"Lee","address":{"country":"France"}}', "t"),
            ("C2", None, '{"first_name":"Bob","last_name":"Ng","address":{"cou', "t"),
            ("C3", None, None, "t"),
        ],
        CUSTOMER_SCHEMA,
    )
    line = [("B01", 1, 10)]
    orders = spark.createDataFrame(
        [
            ("o1", 86399, "C1", 2, line),
            ("o1", 86399, "C1", 2, line),  # exact repeat counts twice
            ("o2", 86400, "C1", 0, line),  # zero quantity dropped from silver
            ("o3", None, "C2", 3, line),  # null time forms its own day
            ("o4", 10, None, 5, line),  # null customer never matches
            ("o5", 10, "c1", 5, line),  # case differs: no match
            ("o6", 10, "C3", None, line),  # null quantity dropped
            ("o7", -1, "C3", 4, None),  # before the epoch: previous day
        ],
        ORDER_SCHEMA,
    )
    gold = plan.daily_customer_books(plan.silver_orders(orders, customers))
    rows = {(r.customer_id, r.order_date, r.f_name, r.books_counts) for r in gold.collect()}
    day0 = dt.datetime(1970, 1, 1)
    assert rows == {
        ("C1", day0, "Ann", 4),
        ("C2", None, None, 3),
        ("C3", day0 - dt.timedelta(days=1), None, 4),
    }


def test_cleaned_keeps_unknown_customers_and_drops_null_ids(spark):
    customers = spark.createDataFrame([("C1", None, '{"address":{"country":"france"}}', "t")], CUSTOMER_SCHEMA)
    orders = spark.createDataFrame(
        [(None, 1, "C1", 1, []), ("o1", 1, "C9", -2, []), ("o2", 1, "C1", 1, None)], ORDER_SCHEMA
    )
    cleaned = plan.cleaned_orders(orders, customers)
    rows = sorted((r.order_id, r.customer_id, r.country, r.quantity) for r in cleaned.collect())
    assert rows == [("o1", "C9", None, -2), ("o2", "C1", "france", 1)]
