"""Book catalog jobs: distinct categories, dedupe, insert-only merge, scoped views,
the enriched order-lines view, the bestseller pivot and daily copies per book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.order_lines import explode_lines
from tidepool.functions.timeparts import epoch_to_timestamp, utc_day_start_ts
from tidepool.operators.changes import merge_insert_only
from tidepool.operators.dedupe import By, one_per_key
from tidepool.tables import catalog
from tidepool.tables.versioned import VersionedTable
from tidepool.workspace import job_dir, read_table, unique_name

BOOK_COLUMNS = ["book_id", "title", "author", "category", "price"]

#: The twelve bestseller ids that get a pivot column each.
BESTSELLERS = [f"B{i:02d}" for i in range(1, 13)]

ENRICHED_COLUMNS = [
    "order_id", "customer_id", "order_timestamp", "quantity", "book_id",
    "line_quantity", "subtotal", "title", "author", "category", "price",
]


def books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "books").select(*BOOK_COLUMNS)


def catalog_distinct_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return books(spark, data_dir).select("category").distinct()


def dedupe_books(rows: DataFrame) -> DataFrame:
    """One row per book_id: smallest title, author, category, price; nulls last."""
    order = [By(c, nulls_highest=True) for c in ["title", "author", "category", "price"]]
    return one_per_key(rows, ["book_id"], order, pick="min")


def books_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_books(read_table(spark, data_dir, "book_updates").select(*BOOK_COLUMNS))


def insert_new_books(target: DataFrame, source: DataFrame, category: str = "Computer Science") -> DataFrame:
    """Insert source books of ``category`` with no target row of the same id and title."""
    return merge_insert_only(target, source, ["book_id", "title"], F.col("category") == category)


def books_merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    table = VersionedTable.create(spark, job_dir(spark, "books_merge_insert_only"), books(spark, data_dir))
    updates = read_table(spark, data_dir, "book_updates").select(*BOOK_COLUMNS)
    table.commit(insert_new_books(table.read(), updates), "MERGE")
    return table.read()


def books_catalog_table(spark: SparkSession, data_dir: str, job: str) -> tuple[str, str]:
    """Store the catalog as a table in a new schema; returns (schema, table name)."""
    root = job_dir(spark, job)
    db = catalog.create_schema(spark, job, f"{root}/schema")
    name = f"{db}.books"
    books(spark, data_dir).write.saveAsTable(name)
    return db, name


def views_scoped(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored, session and global views of the Computer Science books.

    A new session sees the stored and the global view but not the session view;
    the rows are read through the global view, as another session would.
    """
    _, table = books_catalog_table(spark, data_dir, "views_scoped")
    names = catalog.create_views(spark, table, "category = 'Computer Science'", "cs_books")
    seen = {scope: catalog.visible_from_new_session(spark, name) for scope, name in names.items()}
    if seen != {"stored": True, "session": False, "global": True}:
        raise AssertionError(f"unexpected view visibility {seen}")
    return spark.table(names["global"]).select(*BOOK_COLUMNS)


def enrich_lines(orders: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Order lines joined to the catalog on the nested book id; unknown books drop out.

    The bestsellers are hot join keys.  Spark broadcasts the catalog when its
    measured size allows, and adaptive execution splits skewed partitions
    otherwise; no broadcast is forced because the catalog grows with the data.
    """
    lines = explode_lines(orders, ["order_id", "customer_id", "order_timestamp", "quantity"]).select(
        "order_id",
        "customer_id",
        "order_timestamp",
        "quantity",
        F.col("line.book_id").alias("book_id"),
        F.col("line.quantity").alias("line_quantity"),
        F.col("line.subtotal").alias("subtotal"),
    )
    return lines.join(catalog_rows, "book_id", "inner").select(*ENRICHED_COLUMNS)


def enriched_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich_lines(read_table(spark, data_dir, "book_orders"), books(spark, data_dir))


def orders_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """The enriched order lines, registered and read as a named view."""
    name = unique_name("orders_enriched")
    enriched_lines(spark, data_dir).createOrReplaceTempView(name)
    return spark.table(name)


def bestseller_pivot(orders: DataFrame, catalog_rows: DataFrame, values: list[str] = BESTSELLERS) -> DataFrame:
    """Customer by bestseller copies, for books of the catalog.

    Lines are summed per customer and book before the catalog join, so a bestseller
    reaches it as one row per customer.  The values are listed, so no discovery job runs.
    Each column is a sum of its own: a pivot would first group the lines by customer and
    book once more, and hold all of those groups in memory beside the first ones.
    """
    lines = explode_lines(orders, ["customer_id"]).select(
        "customer_id", F.col("line.book_id").alias("book_id"), F.col("line.quantity").alias("line_quantity"))
    copies = lines.groupBy("customer_id", "book_id").agg(F.sum("line_quantity").alias("line_quantity"))
    return copies.join(catalog_rows.select("book_id"), "book_id").groupBy("customer_id").agg(
        *[F.sum(F.when(F.col("book_id") == value, F.col("line_quantity"))).alias(value) for value in values])


def customer_book_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pivot written as a replaced table and read back."""
    root = job_dir(spark, "customer_book_pivot")
    db = catalog.create_schema(spark, "bookstore", f"{root}/schema")
    name = f"{db}.transactions"
    bestseller_pivot(read_table(spark, data_dir, "book_orders"), books(spark, data_dir)).write.mode("overwrite").saveAsTable(name)
    return spark.table(name)


def daily_copies(orders: DataFrame, catalog_rows: DataFrame) -> DataFrame:
    """Copies and lines per book and UTC day, with the title.

    Lines are aggregated per (book, day) before the join, so the join sees one row
    per book and day instead of one per line, and the hot bestseller keys are
    combined inside each task by partial aggregation.
    """
    lines = explode_lines(orders, ["order_timestamp"]).select(
        F.col("line.book_id").alias("book_id"),
        utc_day_start_ts(epoch_to_timestamp("order_timestamp")).alias("order_date"),
        F.col("line.quantity").alias("line_quantity"),
    )
    per_day = lines.where(F.col("book_id").isNotNull()).groupBy("book_id", "order_date").agg(
        F.sum("line_quantity").alias("copies"), F.count(F.lit(1)).alias("orders")
    )
    titles = catalog_rows.select("book_id", "title")
    return per_day.join(titles, "book_id", "inner").select("book_id", "order_date", "title", "copies", "orders")


def daily_book_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_copies(read_table(spark, data_dir, "book_orders"), books(spark, data_dir))


#: Runs of white space in a name, of any script.
SPACES = r"[\s\x0B\x{85}\p{Z}]+"


def conform_authors(catalog_rows: DataFrame) -> DataFrame:
    """Every spelling of an author in the catalog with the one name that stands for them all.

    Spellings that differ only in case or white space are one author.  The name is the tidied
    spelling of most of the author's books; of equals the greatest, so mixed case wins over
    capitals.  Books without an author count nowhere.
    """
    spellings = catalog_rows.where("author IS NOT NULL").groupBy("author").agg(F.count(F.lit(1)).alias("spelling_books"))
    clean = F.trim(F.regexp_replace("author", SPACES, " "))
    tidied = spellings.select("author", "spelling_books", clean.alias("clean"), F.lower(clean).alias("same"))
    names = tidied.groupBy("same", "clean").agg(F.sum("spelling_books").alias("books")).groupBy("same").agg(
        F.max(F.struct("books", "clean")).alias("best"), F.sum("books").alias("author_books"))
    return tidied.join(names, "same").select("author", F.col("best.clean").alias("author_name"), "spelling_books", "author_books")


def authors_conformed(spark: SparkSession, data_dir: str) -> DataFrame:
    return conform_authors(books(spark, data_dir))


# Reference SQL (DuckDB) for the tests.

CATALOG_DISTINCT_CATEGORIES_SQL = "SELECT DISTINCT category FROM books"

BOOKS_DEDUPE_SQL = """
SELECT book_id, title, author, category, price FROM (
  SELECT *, row_number() OVER (PARTITION BY book_id
           ORDER BY title ASC NULLS LAST, author ASC NULLS LAST, category ASC NULLS LAST, price ASC NULLS LAST) AS rn
  FROM book_updates) WHERE rn = 1
"""

BOOKS_MERGE_INSERT_ONLY_SQL = """
SELECT book_id, title, author, category, price FROM books
UNION ALL
SELECT u.book_id, u.title, u.author, u.category, u.price FROM book_updates u
WHERE u.category = 'Computer Science'
  AND NOT EXISTS (SELECT 1 FROM books b WHERE b.book_id = u.book_id AND b.title = u.title)
"""

VIEWS_SCOPED_SQL = "SELECT book_id, title, author, category, price FROM books WHERE category = 'Computer Science'"

ORDERS_ENRICHED_SQL = """
SELECT o.order_id, o.customer_id, o.order_timestamp, o.quantity, o.l.book_id AS book_id,
       o.l.quantity AS line_quantity, o.l.subtotal AS subtotal, b.title, b.author, b.category, b.price
FROM (SELECT order_id, customer_id, order_timestamp, quantity, unnest(books) AS l FROM book_orders) o
JOIN books b ON o.l.book_id = b.book_id
"""

CUSTOMER_BOOK_PIVOT_SQL = (
    "SELECT customer_id, "
    + ", ".join(f"CAST(sum(line_quantity) FILTER (WHERE book_id = '{b}') AS BIGINT) AS {b}" for b in BESTSELLERS)
    + f" FROM ({ORDERS_ENRICHED_SQL}) GROUP BY customer_id"
)

DAILY_BOOK_COPIES_SQL = f"""
SELECT book_id, epoch_ms(1000 * (order_timestamp - (((order_timestamp % 86400) + 86400) % 86400))) AS order_date,
       title, CAST(sum(line_quantity) AS BIGINT) AS copies, count(*) AS orders
FROM ({ORDERS_ENRICHED_SQL}) GROUP BY ALL
"""

AUTHORS_CONFORMED_SQL = rf"""
WITH a AS (SELECT author, trim(regexp_replace(author, '{SPACES}', ' ', 'g')) AS clean FROM books WHERE author IS NOT NULL),
n AS (SELECT lower(clean) AS same, clean, count(*) AS books FROM a GROUP BY ALL),
b AS (SELECT same, sum(books) OVER (PARTITION BY same) AS author_books, clean AS author_name FROM n
      QUALIFY row_number() OVER (PARTITION BY same ORDER BY books DESC, clean DESC) = 1)
SELECT author, any_value(author_name) AS author_name, count(*) AS spelling_books, any_value(author_books)::BIGINT AS author_books
FROM a JOIN b ON b.same = lower(a.clean) GROUP BY author
"""
