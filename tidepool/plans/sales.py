"""Sales reports over corrected orders: books bought together, buyers, and the monthly mart.

All three start from the latest delivery of every order.  Sums are taken before joins, so
a hot customer or bestseller is one row per group when it meets the customers or the
catalog, and never one row per order line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json_profile import json_path
from tidepool.functions.timeparts import epoch_to_timestamp, utc_date
from tidepool.plans.customers import CUSTOMER_COLUMNS, CUSTOMERS_MERGE_UPSERT_SQL, customers, upsert_customers
from tidepool.plans.order_reports import ORDERS_DEDUPE_LATEST_SQL, orders_dedupe_latest
from tidepool.workspace import job_dir, read_table


def bought_together(orders: DataFrame) -> DataFrame:
    """Every pair of books that one order holds: in how many orders, and how far above chance.

    The pairs of an order are made from its own list of books, so orders are not joined to
    themselves.  ``lift`` compares the orders with both books to what independent sales
    would give; above 1 the books sell together.
    """
    held = orders.select(F.array_sort(F.array_distinct(F.filter(F.col("books.book_id"), lambda b: b.isNotNull()))).alias("held"))
    held = held.where(F.size("held") > 0)
    total = held.agg(F.count(F.lit(1))).scalar()
    alone = held.select(F.explode("held").alias("book")).groupBy("book").agg(F.count(F.lit(1)).alias("orders"))
    pairs = (
        held.where(F.size("held") > 1)
        .select("held", F.posexplode("held").alias("place", "book_a"))
        .select("book_a", F.explode(F.slice("held", F.col("place") + 2, F.size("held"))).alias("book_b"))
        .groupBy("book_a", "book_b").agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        pairs.join(alone.select(F.col("book").alias("book_a"), F.col("orders").alias("orders_a")), "book_a")
        .join(alone.select(F.col("book").alias("book_b"), F.col("orders").alias("orders_b")), "book_b")
        .select("book_a", "book_b", "orders", "orders_a", "orders_b",
                (F.col("orders").cast("double") * total / (F.col("orders_a").cast("double") * F.col("orders_b"))).alias("lift"))
    )


def books_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of books over the latest delivery of every order."""
    return bought_together(orders_dedupe_latest(spark, data_dir))


def _sum_of(field: str):
    """Sum of one field over the lines of an order, nulls as 0."""
    amounts = F.coalesce(F.col(f"books.{field}"), F.array().cast("array<bigint>"))
    return F.aggregate(amounts, F.lit(0).cast("bigint"), lambda total, x: total + F.coalesce(x, F.lit(0)))


def order_summary(orders: DataFrame, books: DataFrame) -> DataFrame:
    """One row per buyer: orders, copies, spend, first and last order, and favourite category.

    The favourite category has the most copies; of equals the first in code-point order.
    """
    orders = orders.where(F.col("customer_id").isNotNull())
    when = epoch_to_timestamp("order_timestamp")
    buyers = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum(_sum_of("quantity")).alias("copies"), F.sum(_sum_of("subtotal")).alias("spend"),
        F.min(when).alias("first_order"), F.max(when).alias("last_order"))
    lines = orders.select("customer_id", F.explode("books").alias("line"))
    per_book = lines.groupBy("customer_id", F.col("line.book_id").alias("book_id")).agg(
        F.sum(F.coalesce("line.quantity", F.lit(0))).alias("copies"))
    per_category = per_book.join(books.select("book_id", "category"), "book_id").groupBy("customer_id", "category").agg(
        F.sum("copies").alias("copies"))
    best = per_category.groupBy("customer_id").agg(F.min(F.struct((-F.col("copies")).alias("fewest"), "category")).alias("best"))
    return buyers.join(best, "customer_id", "left").select(*buyers.columns, F.col("best.category").alias("top_category"))


def customer_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The summary of every buyer over the latest delivery of every order."""
    return order_summary(orders_dedupe_latest(spark, data_dir), read_table(spark, data_dir, "books"))


def monthly_sales(orders: DataFrame, customers: DataFrame, books: DataFrame) -> DataFrame:
    """Orders, copies and revenue per UTC month, customer country and book category.

    ``orders`` needs one row per order_id.  An order counts once in each group that it has a
    line in.  Summing per order and category first makes that an exact count without a
    distinct: an order has one customer and one month.  Unknown countries and categories
    are null, a group like any other.
    """
    lines = orders.select(
        "order_id", "customer_id", F.trunc(utc_date("order_timestamp"), "month").alias("month"), F.explode("books").alias("line"))
    placed = lines.select("order_id", "customer_id", "month", F.col("line.book_id").alias("book_id"),
                          F.coalesce("line.quantity", F.lit(0)).alias("copies"), F.coalesce("line.subtotal", F.lit(0)).alias("revenue"))
    sums = [F.sum("copies").alias("copies"), F.sum("revenue").alias("revenue")]
    per_order = placed.join(books.select("book_id", "category"), "book_id", "left").groupBy(
        "order_id", "customer_id", "month", "category").agg(*sums)
    per_customer = per_order.groupBy("customer_id", "month", "category").agg(F.count(F.lit(1)).alias("orders"), *sums)
    countries = customers.select("customer_id", json_path("profile", "$.address.country").alias("country"))
    return per_customer.join(countries, "customer_id", "left").groupBy("month", "country", "category").agg(
        F.sum("orders").alias("orders"), *sums)


def sales_mart_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mart stored as a table and recomputed as a whole, from corrected orders and merged customers."""
    updates = read_table(spark, data_dir, "customer_updates").select(*CUSTOMER_COLUMNS)
    merged = upsert_customers(customers(spark, data_dir), updates)
    mart = monthly_sales(orders_dedupe_latest(spark, data_dir), merged, read_table(spark, data_dir, "books"))
    path = f"{job_dir(spark, 'sales_mart_monthly')}/mart"
    mart.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


BOOKS_BOUGHT_TOGETHER_SQL = f"""
WITH o AS ({ORDERS_DEDUPE_LATEST_SQL}),
h AS (SELECT DISTINCT order_id, l.book_id AS book FROM (SELECT order_id, unnest(books) AS l FROM o) WHERE l.book_id IS NOT NULL),
n AS (SELECT book, count(*) AS orders FROM h GROUP BY book)
SELECT book_a, book_b, p.orders, a.orders AS orders_a, b.orders AS orders_b,
       p.orders::DOUBLE * (SELECT count(DISTINCT order_id) FROM h) / (a.orders::DOUBLE * b.orders) AS lift
FROM (SELECT x.book AS book_a, y.book AS book_b, count(*) AS orders FROM h x JOIN h y ON x.order_id = y.order_id AND x.book < y.book
      GROUP BY ALL) p JOIN n a ON a.book = book_a JOIN n b ON b.book = book_b
"""

CUSTOMER_ORDER_SUMMARY_SQL = f"""
WITH o AS (SELECT * FROM ({ORDERS_DEDUPE_LATEST_SQL}) WHERE customer_id IS NOT NULL),
l AS (SELECT customer_id, unnest(books) AS l FROM o),
s AS (SELECT customer_id, sum(coalesce(l.quantity, 0)) AS copies, sum(coalesce(l.subtotal, 0)) AS spend FROM l GROUP BY customer_id),
c AS (SELECT customer_id, category, row_number() OVER (PARTITION BY customer_id ORDER BY sum(coalesce(l.quantity, 0)) DESC, category) AS rn
      FROM l JOIN books b ON b.book_id = l.l.book_id GROUP BY customer_id, category)
SELECT o.customer_id, count(*) AS orders, coalesce(any_value(s.copies), 0)::BIGINT AS copies, coalesce(any_value(s.spend), 0)::BIGINT AS spend,
       to_timestamp(min(order_timestamp)) AS first_order, to_timestamp(max(order_timestamp)) AS last_order, any_value(c.category) AS top_category
FROM o LEFT JOIN s USING (customer_id) LEFT JOIN c ON c.customer_id = o.customer_id AND c.rn = 1 GROUP BY o.customer_id
"""

SALES_MART_MONTHLY_SQL = f"""
WITH l AS (SELECT order_id, customer_id, order_timestamp, unnest(books) AS l FROM ({ORDERS_DEDUPE_LATEST_SQL})),
c AS (SELECT customer_id, CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.country') END AS country
      FROM ({CUSTOMERS_MERGE_UPSERT_SQL}))
SELECT date_trunc('month', epoch_ms(order_timestamp * 1000))::DATE AS month, c.country, b.category, count(DISTINCT order_id) AS orders,
       sum(coalesce(l.quantity, 0))::BIGINT AS copies, sum(coalesce(l.subtotal, 0))::BIGINT AS revenue
FROM l LEFT JOIN c USING (customer_id) LEFT JOIN books b ON b.book_id = l.l.book_id GROUP BY ALL
"""
