"""Reports and transforms over the order feed: lines, time parts, dedupe, sets and daily counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.order_lines import discounted_subtotals, explode_lines, lines_with_copies
from tidepool.functions.timeparts import time_parts, utc_date
from tidepool.operators.dedupe import By, one_per_key
from tidepool.plans.orders import ORDER_COLUMNS
from tidepool.workspace import read_table

#: Landings up to this one are the old orders; landings from NEW_FROM on are the new ones.
OLD_UNTIL = 8
NEW_FROM = 7


def orders_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_orders")


def old_and_new_orders(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Orders of the first landings and of the last landings; the two overlap."""
    feed = orders_table(spark, data_dir)
    old = feed.where(F.col("feed_file") <= OLD_UNTIL).select(*ORDER_COLUMNS)
    new = feed.where(F.col("feed_file") >= NEW_FROM).select(*ORDER_COLUMNS)
    return old, new


def orders_limit_rows(spark: SparkSession, data_dir: str, n: int = 3) -> DataFrame:
    """A preview: any ``n`` orders, without a sort (the limit is the feature)."""
    return orders_table(spark, data_dir).select(*ORDER_COLUMNS).limit(n)


def order_lines(orders: DataFrame) -> DataFrame:
    """One row per order line with the order's id and customer."""
    return explode_lines(orders, ["order_id", "customer_id"]).select(
        "order_id", "customer_id", "line.book_id", "line.quantity", "line.subtotal"
    )


def order_lines_exploded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of every order, repeats and orders without id included."""
    return order_lines(orders_table(spark, data_dir))


def orders_multiple_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the lines with two or more copies; orders without such lines are dropped."""
    kept = orders_table(spark, data_dir).select("order_id", lines_with_copies("books").alias("multiple_copies"))
    return kept.where(F.size("multiple_copies") > 0)


def orders_discounted_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's subtotal after a 20 percent discount, truncated to an integer."""
    return orders_table(spark, data_dir).select(
        "order_id", "books", discounted_subtotals("books").alias("subtotal_after_discount")
    )


def orders_time_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's epoch time taken apart into UTC calendar parts."""
    parts = time_parts("order_timestamp")
    return orders_table(spark, data_dir).select("order_id", *[c.alias(n) for n, c in parts.items()])


def latest_orders(feed: DataFrame) -> DataFrame:
    """Latest delivery per order_id: highest feed_file, then quantity, then timestamp."""
    order = [By("feed_file"), By("quantity"), By("order_timestamp"), By("customer_id"), By("books")]
    return one_per_key(feed.where(F.col("order_id").isNotNull()), ["order_id"], order, pick="max")


def orders_dedupe_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per order_id from a feed with repeats, re-deliveries and re-sends."""
    feed = orders_table(spark, data_dir).select(*ORDER_COLUMNS, "feed_file")
    return latest_orders(feed)


def daily_distinct_buyers(feed: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Per UTC day: exact order count and a HyperLogLog++ estimate of distinct buyers.

    The sketch is merged across tasks, so memory per day is fixed whatever the
    number of buyers; 1 percent standard deviation keeps days well inside 5 percent.
    """
    return (
        feed.where(F.col("order_timestamp").isNotNull())
        .groupBy(utc_date("order_timestamp").alias("order_date"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_id", relative_sd).alias("buyers"),
        )
    )


def daily_distinct_buyers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard counts per day over the full feed."""
    return daily_distinct_buyers(orders_table(spark, data_dir))


def orders_set_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of old or new orders."""
    old, new = old_and_new_orders(spark, data_dir)
    return old.union(new).distinct()


def orders_set_intersect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows present in both old and new orders."""
    old, new = old_and_new_orders(spark, data_dir)
    return old.intersect(new)


def orders_set_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct rows of old orders absent from new orders."""
    old, new = old_and_new_orders(spark, data_dir)
    return old.subtract(new)


# Reference SQL (DuckDB) for the tests.

ORDER_LINES_EXPLODED_SQL = """
SELECT order_id, customer_id, l.book_id, l.quantity, l.subtotal
FROM (SELECT order_id, customer_id, unnest(books) AS l FROM book_orders)
"""

ORDERS_MULTIPLE_COPIES_SQL = """
SELECT order_id, list_filter(books, lambda x: x.quantity >= 2) AS multiple_copies
FROM book_orders
WHERE len(list_filter(books, lambda x: x.quantity >= 2)) > 0
"""

ORDERS_DISCOUNTED_SUBTOTALS_SQL = """
SELECT order_id, books,
       list_transform(books, lambda x: CAST(trunc(x.subtotal * 0.8) AS INTEGER)) AS subtotal_after_discount
FROM book_orders
"""

ORDERS_TIME_PARTS_SQL = """
WITH t AS (SELECT order_id, epoch_ms(1000 * order_timestamp) AS ts FROM book_orders)
SELECT order_id, ts AS order_ts, CAST(ts AS DATE) AS order_date,
       CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) AS INTEGER) AS minute, strftime(ts, '%H') AS hour_text,
       CAST(dayofweek(ts) + 1 AS INTEGER) AS weekday, date_trunc('day', ts) AS day_start
FROM t
"""

ORDERS_DEDUPE_LATEST_SQL = """
SELECT order_id, order_timestamp, customer_id, quantity, books, feed_file
FROM (
  SELECT *, row_number() OVER (PARTITION BY order_id
           ORDER BY feed_file DESC NULLS LAST, quantity DESC NULLS LAST, order_timestamp DESC NULLS LAST,
                    customer_id DESC NULLS LAST, books DESC NULLS LAST) AS rn
  FROM (SELECT DISTINCT * FROM book_orders) WHERE order_id IS NOT NULL)
WHERE rn = 1
"""

_OLD = "SELECT order_id, order_timestamp, customer_id, quantity, books FROM book_orders WHERE feed_file <= 8"
_NEW = "SELECT order_id, order_timestamp, customer_id, quantity, books FROM book_orders WHERE feed_file >= 7"

ORDERS_SET_UNION_SQL = f"{_OLD} UNION {_NEW}"
ORDERS_SET_INTERSECT_SQL = f"{_OLD} INTERSECT {_NEW}"
ORDERS_SET_MINUS_SQL = f"{_OLD} EXCEPT {_NEW}"
