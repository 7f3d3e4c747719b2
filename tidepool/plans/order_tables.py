"""Writing the orders table: create, replace, overwrite, append, and a rejected overwrite.

Old orders are those of the first eight landings, new orders those from landing 7
on, so the two overlap and appended duplicates are visible.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.timeparts import utc_date
from tidepool.plans.order_reports import old_and_new_orders
from tidepool.tables import catalog
from tidepool.tables.parts import PartedTable
from tidepool.tables.versioned import VersionedTable
from tidepool.workspace import job_dir, read_table, unique_name


def write_sequence(table_path: str, old: DataFrame, new: DataFrame) -> VersionedTable:
    """Create from old orders, replace with them, overwrite with them (schema kept),
    then append the new orders by position: one version per write."""
    table = VersionedTable.create(old.sparkSession, table_path, old, operation="CREATE TABLE AS SELECT")
    table.commit(old, "CREATE OR REPLACE TABLE AS SELECT", check_schema=False)
    table.commit(old, "WRITE", mode="overwrite")
    table.commit(new, "WRITE", mode="append")
    return table


def orders_overwrite_append(spark: SparkSession, data_dir: str) -> DataFrame:
    old, new = old_and_new_orders(spark, data_dir)
    return write_sequence(f"{job_dir(spark, 'orders_overwrite_append')}/orders", old, new).read()


def orders_compact_small_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders stored by day and landing, then the small files of each day merged.

    A file is small if it holds fewer rows than the average one.
    """
    table = PartedTable(spark, f"{job_dir(spark, 'orders_compact_small_files')}/orders", "order_date")
    orders = read_table(spark, data_dir, "book_orders").withColumn("order_date", utc_date("order_timestamp"))
    table.append(orders, F.col("feed_file"))
    average = table.parts.read().agg(F.avg("num_rows")).first()[0] or 0
    return table.compact(average).select("order_date", F.col("label").cast("int").alias("landing"), "num_rows", "rewritten")


def overwrite_with_extra_column(spark: SparkSession, table: str, rows_view: str) -> None:
    """``INSERT OVERWRITE`` carrying one extra column; Spark rejects it before writing."""
    spark.sql(f"INSERT OVERWRITE TABLE {table} SELECT *, current_timestamp() FROM {rows_view}")


def schema_mismatch_reject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create the orders table, try an overwrite with an extra column, return the unchanged table."""
    old, _ = old_and_new_orders(spark, data_dir)
    root = job_dir(spark, "schema_mismatch_reject")
    db = catalog.create_schema(spark, "bookstore", f"{root}/schema")
    table = f"{db}.orders"
    old.write.saveAsTable(table)
    view = unique_name("old_orders")
    old.createOrReplaceTempView(view)
    try:
        overwrite_with_extra_column(spark, table, view)
    except AnalysisException as err:
        if "INSERT_COLUMN_ARITY_MISMATCH" not in (err.getCondition() or str(err)):
            raise
    else:
        raise AssertionError("an overwrite with an extra column was accepted")
    return spark.table(table)


# Reference SQL (DuckDB) for the tests.

_COLUMNS = "order_id, order_timestamp, customer_id, quantity, books"
ORDERS_OVERWRITE_APPEND_SQL = (
    f"SELECT {_COLUMNS} FROM book_orders WHERE feed_file <= 8 "
    f"UNION ALL SELECT {_COLUMNS} FROM book_orders WHERE feed_file >= 7"
)
SCHEMA_MISMATCH_REJECT_SQL = f"SELECT {_COLUMNS} FROM book_orders WHERE feed_file <= 8"

ORDERS_COMPACT_SMALL_FILES_SQL = """
WITH f AS (SELECT date_trunc('day', epoch_ms(order_timestamp * 1000))::DATE AS order_date, feed_file AS landing, count(*) AS num_rows
           FROM book_orders GROUP BY ALL),
s AS (SELECT *, num_rows < (SELECT avg(num_rows) FROM f) AS small FROM f)
SELECT order_date, landing, num_rows, small AND count(*) FILTER (WHERE small) OVER (PARTITION BY order_date) > 1 AS rewritten FROM s
"""
