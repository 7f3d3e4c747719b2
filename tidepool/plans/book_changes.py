"""Jobs on the books after the change feed: gold counts per author, the unstored sales
view, and order lines with the catalog values of their own time.

The change feed is folded in one batch (``tidepool.operators.cdc.apply_all``); by
construction that equals the incremental fold of ``tidepool.streaming.cdc``
whatever the landing order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.order_lines import explode_lines
from tidepool.functions.timeparts import epoch_to_timestamp
from tidepool.operators.asof import valid_at
from tidepool.operators.cdc import BOOK_CHANGES, apply_all, as_state_rows, split_valid
from tidepool.operators.cdc import SEQ as CHANGED_AT
from tidepool.operators.history import change_history
from tidepool.plans.order_reports import ORDERS_DEDUPE_LATEST_SQL, orders_dedupe_latest
from tidepool.plans.orders import valid_order_number
from tidepool.workspace import job_dir, read_table, unique_name


def current_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The live books after applying the whole change feed."""
    return apply_all(read_table(spark, data_dir, "book_changes"), BOOK_CHANGES)


def author_counts(books: DataFrame) -> DataFrame:
    """Current books per author, stamped with the refresh time (the same on every row)."""
    return books.groupBy("author").agg(
        F.count(F.lit(1)).alias("books_count"), F.current_timestamp().alias("updated_time")
    )


def author_counts_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold table, fully recomputed and replaced on each refresh."""
    path = f"{job_dir(spark, 'author_counts_state')}/author_counts_state"
    author_counts(current_books(spark, data_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def sales_lines(orders_cleaned: DataFrame, books: DataFrame) -> DataFrame:
    """One row per order line whose book still exists: title, the order's quantity
    (as the sales report shows it) and the line's own quantity."""
    lines = explode_lines(orders_cleaned, ["quantity"]).select(
        "quantity", F.col("line.book_id").alias("book_id"), F.col("line.quantity").alias("line_quantity")
    )
    return lines.join(books.select("book_id", "title"), "book_id", "inner").select(
        "title", "quantity", "line_quantity"
    )


def books_sales_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales lines defined as a view over the cleaned orders and current books; nothing is stored."""
    orders = read_table(spark, data_dir, "book_orders").where(valid_order_number())
    name = unique_name("books_sales")
    sales_lines(orders, current_books(spark, data_dir)).createOrReplaceTempView(name)
    return spark.table(name)


def catalog_versions(books: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every book: those of the change feed, and the catalog row until the first change."""
    valid, _ = split_valid(changes, BOOK_CHANGES)
    first = as_state_rows(valid, BOOK_CHANGES).groupBy("book_id").agg(F.min(CHANGED_AT).alias("valid_to"))
    original = books.join(first, "book_id", "left").withColumn("valid_from", F.lit(None).cast("timestamp"))
    return change_history(changes, BOOK_CHANGES).unionByName(original.select("book_id", *BOOK_CHANGES.payload, "valid_from", "valid_to"))


def lines_as_of_order(orders: DataFrame, versions: DataFrame, feed: DataFrame | None = None) -> DataFrame:
    """One row per order line with the catalog values its book had when the order was placed.

    ``listed`` is false, and the catalog values are null, for books that were unknown or
    deleted then and for lines without book or orders without time.  ``feed`` is the raw feed
    that ``orders`` comes from, if there is one: its times are cheaper to read.
    """
    order_time = epoch_to_timestamp("order_timestamp").alias("order_time")
    lines = orders.select("order_id", order_time, F.explode("books").alias("line")).select(
        "order_id", "order_time", "line.book_id", "line.quantity", "line.subtotal")
    return valid_at(lines, versions, "book_id", "order_time", found="listed",
                    times=None if feed is None else feed.select(order_time))


def order_lines_asof_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of the latest delivery of every order, with the catalog of their time."""
    versions = catalog_versions(read_table(spark, data_dir, "books"), read_table(spark, data_dir, "book_changes"))
    return lines_as_of_order(orders_dedupe_latest(spark, data_dir), versions, read_table(spark, data_dir, "book_orders"))


# Reference SQL (DuckDB) for the tests.

CURRENT_BOOKS_SQL = """
SELECT book_id, title, author, category, price FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY row_time DESC,
           (row_status = 'DELETE') IS TRUE DESC, title DESC NULLS LAST, author DESC NULLS LAST,
           category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM book_changes WHERE book_id IS NOT NULL AND row_time IS NOT NULL)
WHERE rn = 1 AND (row_status = 'DELETE') IS NOT TRUE
"""

BOOKS_SALES_VIEW_SQL = f"""
WITH b AS ({CURRENT_BOOKS_SQL})
SELECT b.title, o.quantity, o.l.quantity AS line_quantity
FROM (SELECT quantity, unnest(books) AS l FROM book_orders WHERE order_id IS NOT NULL) o
JOIN b ON o.l.book_id = b.book_id
"""

AUTHOR_COUNTS_SQL = f"""
SELECT author, count(*) AS books_count FROM ({CURRENT_BOOKS_SQL}) GROUP BY author
"""

ORDER_LINES_ASOF_BOOKS_SQL = f"""
WITH c AS (
  SELECT * FROM book_changes
  WHERE book_id IS NOT NULL AND row_time IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY book_id, row_time ORDER BY (row_status = 'DELETE') IS TRUE DESC, title DESC NULLS LAST,
                             author DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) = 1),
d AS (SELECT *, lead(row_time) OVER (PARTITION BY book_id ORDER BY row_time) AS valid_to FROM c),
v AS (SELECT book_id, title, author, category, price, row_time AS valid_from, valid_to FROM d WHERE (row_status = 'DELETE') IS NOT TRUE
      UNION ALL
      SELECT b.book_id, b.title, b.author, b.category, b.price, NULL, f.first
      FROM books b LEFT JOIN (SELECT book_id, min(row_time) AS first FROM c GROUP BY book_id) f USING (book_id)),
l AS (SELECT order_id, to_timestamp(order_timestamp) AS order_time, unnest(books) AS l FROM ({ORDERS_DEDUPE_LATEST_SQL}))
SELECT order_id, order_time, l.l.book_id AS book_id, l.l.quantity AS quantity, l.l.subtotal AS subtotal, v.book_id IS NOT NULL AS listed,
       v.title, v.author, v.category, v.price
FROM l LEFT JOIN v ON v.book_id = l.l.book_id AND order_time IS NOT NULL AND (valid_from IS NULL OR valid_from <= order_time)
                  AND (valid_to IS NULL OR order_time < valid_to)
"""
