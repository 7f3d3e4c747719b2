"""Order pipeline steps: silver enrichment, quality-checked orders and daily gold tables.

Each step is a pure function from DataFrames to a DataFrame, so the batch jobs
here and the incremental jobs in ``tidepool.streaming.pipelines`` share them.

Scale notes.  The orders feed is the big table and one wholesale account places a
large share of all orders.  Joins to the customer lookup are plain equi-joins
without a forced broadcast: Spark broadcasts the lookup when its measured size is
under the threshold.  Daily totals are summed per customer before the join, with partial
aggregation, so a hot customer is combined inside each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.json_profile import json_path
from tidepool.functions.timeparts import epoch_to_timestamp, utc_day_start_ts
from tidepool.workspace import job_dir, read_table

ORDER_COLUMNS = ["order_id", "order_timestamp", "customer_id", "quantity", "books"]
SILVER_COLUMNS = ["order_id", "quantity", "customer_id", "f_name", "l_name", "order_timestamp", "books"]
CLEANED_COLUMNS = SILVER_COLUMNS + ["country"]
GOLD_COLUMNS = ["customer_id", "f_name", "l_name", "order_date", "books_counts"]

#: Countries that get their own gold table.
GOLD_COUNTRIES = ["China", "France"]


def customer_lookup(customers: DataFrame) -> DataFrame:
    """customer_id with first name, last name and country read from the JSON profile."""
    return customers.select(
        "customer_id",
        json_path("profile", "$.first_name").alias("f_name"),
        json_path("profile", "$.last_name").alias("l_name"),
        json_path("profile", "$.address.country").alias("country"),
    )


def silver_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Orders of known customers with a positive quantity, named, with a timestamp.

    Inner join on customer_id (null never matches); quantity > 0 drops null quantities.
    """
    return silver_from_lookup(orders, customer_lookup(customers))


def silver_from_lookup(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """``silver_orders`` with the customer lookup already parsed."""
    lookup = lookup.drop("country")
    return (
        orders.where(F.col("quantity") > 0)
        .join(lookup, "customer_id", "inner")
        .select(
            "order_id",
            "quantity",
            "customer_id",
            "f_name",
            "l_name",
            epoch_to_timestamp("order_timestamp").alias("order_timestamp"),
            "books",
        )
    )


def orders_looked_up(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Orders with a customer_id and a positive quantity, named, and whether their customer is ``known``.

    Those that are known are the rows of ``silver_orders``; the others wait for their customer.
    """
    return orders.where((F.col("quantity") > 0) & F.col("customer_id").isNotNull()).join(
        lookup.select("customer_id", "f_name", "l_name", F.lit(True).alias("known")), "customer_id", "left").select(
        *ORDER_COLUMNS, "f_name", "l_name", F.coalesce("known", F.lit(False)).alias("known"))


def silver_from_looked_up(looked_up: DataFrame) -> DataFrame:
    """``silver_orders`` from the result of ``orders_looked_up``."""
    return looked_up.where("known").withColumn("order_timestamp", epoch_to_timestamp("order_timestamp")).select(*SILVER_COLUMNS)


def valid_order_number() -> F.Column:
    """The quality rule on orders: an order must carry an order_id."""
    return F.col("order_id").isNotNull()


def enrich_cleaned(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Left-join orders to the customer lookup: names, country and a timestamp.

    No row is dropped here; quality rules decide that before or after.
    """
    return enrich_from_lookup(orders, customer_lookup(customers))


def enrich_from_lookup(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """``enrich_cleaned`` with the customer lookup already parsed."""
    return orders.join(lookup, "customer_id", "left").select(
        "order_id",
        "quantity",
        "customer_id",
        "f_name",
        "l_name",
        epoch_to_timestamp("order_timestamp").alias("order_timestamp"),
        "books",
        "country",
    )


def cleaned_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Quality-checked orders: rows without order_id dropped, then enriched."""
    return enrich_cleaned(orders.where(valid_order_number()), customers)


def daily_customer_books(silver: DataFrame) -> DataFrame:
    """Copies per customer and UTC day: the sum of the order quantities."""
    return silver.groupBy(
        "customer_id", "f_name", "l_name", utc_day_start_ts("order_timestamp").alias("order_date")
    ).agg(F.sum("quantity").alias("books_counts"))


def daily_totals(orders: DataFrame) -> DataFrame:
    """Copies per customer_id and UTC day, straight from the order feed.

    Summing before the customer join combines a hot customer inside each task, so the
    join sees one row per customer and day instead of one per order.
    """
    return orders.groupBy(
        "customer_id", utc_day_start_ts(epoch_to_timestamp("order_timestamp")).alias("order_date")
    ).agg(F.sum("quantity").alias("books_counts"))


def country_daily_books(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Copies of orders with an order_id per country, customer and UTC day; a null country is one group."""
    named = daily_totals(orders.where(valid_order_number())).join(customer_lookup(customers), "customer_id", "left")
    return named.groupBy("country", "customer_id", "f_name", "l_name", "order_date").agg(
        F.sum("books_counts").alias("books_counts"))


def write_country_tables(
    spark: SparkSession, daily: DataFrame, root: str, countries: list[str] = GOLD_COUNTRIES
) -> DataFrame:
    """Recompute the gold tables of ``countries`` in one pass, one folder each, and read them back.

    The whole set is overwritten on every refresh.
    """
    path = f"{root}/daily_customer_books"
    chosen = daily.where(F.col("country").isin(countries))
    chosen.write.mode("overwrite").partitionBy("country").parquet(path)
    return spark.read.schema(chosen.schema).parquet(path).select("country", *GOLD_COLUMNS)


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_orders").select(*ORDER_COLUMNS)


def _customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_customers")


def daily_customer_books_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold copies per customer and day over the whole order feed, in one batch."""
    totals = daily_totals(_orders(spark, data_dir).where("quantity > 0"))
    named = totals.join(customer_lookup(_customers(spark, data_dir)), "customer_id")
    return named.groupBy("customer_id", "f_name", "l_name", "order_date").agg(
        F.sum("books_counts").alias("books_counts")).select(*GOLD_COLUMNS)


def silver_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver orders over the whole feed, in one batch."""
    return silver_orders(_orders(spark, data_dir), _customers(spark, data_dir))


def cleaned_orders_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-checked orders over the whole feed, in one batch."""
    return cleaned_orders(_orders(spark, data_dir), _customers(spark, data_dir))


def country_daily_books_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily copies per customer for every country at once."""
    return country_daily_books(_orders(spark, data_dir), _customers(spark, data_dir)).select("country", *GOLD_COLUMNS)


def country_daily_customer_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gold tables for China and France, recomputed and returned as one union."""
    root = job_dir(spark, "country_daily_customer_books")
    return write_country_tables(spark, country_daily_books(_orders(spark, data_dir), _customers(spark, data_dir)), root)


# Reference SQL (DuckDB, tables registered under their names) for the tests.

CUSTOMER_LOOKUP_SQL = """
SELECT customer_id,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.first_name') END AS f_name,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.last_name') END AS l_name,
       CASE WHEN json_valid(profile) THEN json_extract_string(profile, '$.address.country') END AS country
FROM book_customers
"""

UTC_DAY_START_SQL = "epoch_ms(1000 * (o.order_timestamp - (((o.order_timestamp % 86400) + 86400) % 86400)))"

DAILY_CUSTOMER_BOOKS_SQL = f"""
WITH c AS ({CUSTOMER_LOOKUP_SQL})
SELECT o.customer_id, c.f_name, c.l_name, {UTC_DAY_START_SQL} AS order_date,
       CAST(sum(o.quantity) AS BIGINT) AS books_counts
FROM book_orders o JOIN c ON o.customer_id = c.customer_id
WHERE o.quantity > 0
GROUP BY ALL
"""

SILVER_ORDERS_SQL = f"""
WITH c AS ({CUSTOMER_LOOKUP_SQL})
SELECT o.order_id, o.quantity, o.customer_id, c.f_name, c.l_name,
       epoch_ms(1000 * o.order_timestamp) AS order_timestamp, o.books
FROM book_orders o JOIN c ON o.customer_id = c.customer_id
WHERE o.quantity > 0
"""

CLEANED_ORDERS_SQL = f"""
WITH c AS ({CUSTOMER_LOOKUP_SQL})
SELECT o.order_id, o.quantity, o.customer_id, c.f_name, c.l_name,
       epoch_ms(1000 * o.order_timestamp) AS order_timestamp, o.books, c.country
FROM book_orders o LEFT JOIN c ON o.customer_id = c.customer_id
WHERE o.order_id IS NOT NULL
"""

ORDERS_WITH_ALL_ROWS_SQL = CLEANED_ORDERS_SQL.replace("WHERE o.order_id IS NOT NULL", "")

COUNTRY_DAILY_BOOKS_ALL_SQL = f"""
WITH c AS ({CUSTOMER_LOOKUP_SQL})
SELECT c.country, o.customer_id, c.f_name, c.l_name, {UTC_DAY_START_SQL} AS order_date,
       CAST(sum(o.quantity) AS BIGINT) AS books_counts
FROM book_orders o LEFT JOIN c ON o.customer_id = c.customer_id
WHERE o.order_id IS NOT NULL
GROUP BY ALL
"""

COUNTRY_DAILY_CUSTOMER_BOOKS_SQL = f"""
SELECT * FROM ({COUNTRY_DAILY_BOOKS_ALL_SQL}) WHERE country IN ('China', 'France')
"""
