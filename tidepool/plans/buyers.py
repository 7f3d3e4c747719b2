"""What buyers do over time and what to offer them next.

Both jobs start from the latest delivery of every order and reduce it to distinct pairs
(customer and month, customer and book) first.  An account that places a large share of all
orders is then no larger than the months or books it bought in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.timeparts import utc_date
from tidepool.plans.order_reports import ORDERS_DEDUPE_LATEST_SQL, orders_dedupe_latest
from tidepool.plans.sales import BOOKS_BOUGHT_TOGETHER_SQL, bought_together

#: Books that count as partners of a book, and books recommended to a customer.
PARTNERS = 10
RECOMMENDED = 5


def cohort_retention(orders: DataFrame) -> DataFrame:
    """How many customers of each cohort bought again in each later month.

    A customer belongs to the UTC month of their first order.  Only months in which a
    cohort bought give a row.  Orders without customer or time take no part.
    """
    months = orders.where("customer_id IS NOT NULL AND order_timestamp IS NOT NULL").select(
        "customer_id", F.trunc(utc_date("order_timestamp"), "month").alias("month")).distinct()
    joined = months.withColumn("cohort", F.min("month").over(Window.partitionBy("customer_id")))
    buyers = joined.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("buyers"))
    started = F.max(F.when(F.col("month") == F.col("cohort"), F.col("buyers"))).over(Window.partitionBy("cohort"))
    return buyers.withColumn("cohort_size", started).select(
        "cohort", "month", F.months_between("month", "cohort").cast("int").alias("months_since"), "buyers", "cohort_size",
        (F.col("buyers") / F.col("cohort_size")).alias("retention"))


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention of all cohorts over the latest delivery of every order."""
    return cohort_retention(orders_dedupe_latest(spark, data_dir))


def book_partners(orders: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """For each book the ``partners`` books found with it in the most orders: book_id, partner, together.

    Ties go to the book in fewer orders, which says more about a shared taste, then to the
    smaller book_id.
    """
    pairs = bought_together(orders)
    both = pairs.select(F.col("book_a").alias("book_id"), F.col("book_b").alias("partner"), F.col("orders").alias("together"),
                        F.col("orders_b").alias("sold")).unionByName(
        pairs.select(F.col("book_b").alias("book_id"), F.col("book_a").alias("partner"), F.col("orders").alias("together"),
                     F.col("orders_a").alias("sold")))
    best = Window.partitionBy("book_id").orderBy(F.desc("together"), "sold", "partner")
    return both.withColumn("_place", F.row_number().over(best)).where(F.col("_place") <= partners).select("book_id", "partner", "together")


def _near_customers(rows: DataFrame) -> DataFrame:
    """The rows dealt out so that most customers have theirs in one task, and no task has many.

    Sums per customer then shrink the rows before they are shuffled again.  Adaptive execution
    splits the part of a large account, so the sums must not rely on finding a customer whole.
    """
    return rows.withColumn("_near", F.hash("customer_id")).hint("rebalance", F.col("_near"))


def recommendations(orders: DataFrame, partners: int = PARTNERS, recommended: int = RECOMMENDED) -> DataFrame:
    """Up to ``recommended`` books per customer that they do not own, best first.

    A book scores the orders that it shares with each of the customer's books, as far as it
    is among the partners of that book.  Equal scores go to the smaller book_id.
    """
    owned = orders.where("customer_id IS NOT NULL").select("customer_id", F.explode("books.book_id").alias("book_id")).where(
        "book_id IS NOT NULL").distinct()
    lists = book_partners(orders, partners).groupBy("book_id").agg(F.collect_list(F.struct("partner", "together")).alias("partners"))
    offered = _near_customers(owned.join(lists, "book_id").select("customer_id", "partners"))
    scores = offered.select("customer_id", F.inline("partners")).groupBy("customer_id", F.col("partner").alias("book_id")).agg(
        F.sum("together").alias("score"))
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "book_id")
    return scores.join(owned, ["customer_id", "book_id"], "left_anti").withColumn("rank", F.row_number().over(best)).where(
        F.col("rank") <= recommended).select("customer_id", "rank", "book_id", "score")


def customer_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for every buyer from the latest delivery of every order."""
    return recommendations(orders_dedupe_latest(spark, data_dir))


# Reference SQL (DuckDB) for the tests.

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', epoch_ms(order_timestamp * 1000))::DATE AS month
           FROM ({ORDERS_DEDUPE_LATEST_SQL}) WHERE customer_id IS NOT NULL AND order_timestamp IS NOT NULL),
c AS (SELECT customer_id, min(month) AS cohort FROM m GROUP BY customer_id),
s AS (SELECT cohort, count(*) AS cohort_size FROM c GROUP BY cohort)
SELECT cohort, month, date_diff('month', cohort, month)::INTEGER AS months_since, count(*) AS buyers, any_value(cohort_size) AS cohort_size,
       count(*) / any_value(cohort_size)::DOUBLE AS retention
FROM m JOIN c USING (customer_id) JOIN s USING (cohort) GROUP BY cohort, month
"""

CUSTOMER_RECOMMENDATIONS_SQL = f"""
WITH p AS ({BOOKS_BOUGHT_TOGETHER_SQL}),
b AS (SELECT book_a AS book, book_b AS partner, orders, orders_b AS sold FROM p
      UNION ALL SELECT book_b, book_a, orders, orders_a FROM p),
t AS (SELECT * FROM b QUALIFY row_number() OVER (PARTITION BY book ORDER BY orders DESC, sold, partner) <= {PARTNERS}),
w AS (SELECT DISTINCT customer_id, l.book_id AS book FROM (SELECT customer_id, unnest(books) AS l FROM ({ORDERS_DEDUPE_LATEST_SQL}))
      WHERE customer_id IS NOT NULL AND l.book_id IS NOT NULL),
s AS (SELECT customer_id, partner, sum(orders)::BIGINT AS score FROM w JOIN t USING (book) GROUP BY ALL)
SELECT customer_id, row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, partner)::INTEGER AS rank, partner AS book_id, score
FROM s WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.customer_id = s.customer_id AND w.book = s.partner)
QUALIFY rank <= {RECOMMENDED}
"""
