"""Customer jobs: profile fields, parsed profiles, email functions, merges and per-customer sets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.email import register_email_functions
from tidepool.functions.json_profile import (
    DECLARED_PROFILE_FIELDS,
    declared_field,
    json_path,
    parse_like_sample,
    rescued_fields,
)
from tidepool.operators.changes import merge
from tidepool.plans.order_reports import order_lines
from tidepool.tables import catalog
from tidepool.tables.versioned import VersionedTable
from tidepool.workspace import job_dir, read_table, unique_name

CUSTOMER_COLUMNS = ["customer_id", "email", "profile", "updated"]


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_customers").select(*CUSTOMER_COLUMNS)


def customer_profile_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """First name and country read by path straight out of the JSON text."""
    return customers(spark, data_dir).select(
        "customer_id",
        json_path("profile", "$.first_name").alias("first_name"),
        json_path("profile", "$.address.country").alias("country"),
    )


def customer_profile_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """The profile parsed with the shape of a sample profile, spread into columns."""
    parsed = customers(spark, data_dir).select("customer_id", parse_like_sample("profile").alias("p"))
    return parsed.select("customer_id", "p.first_name", "p.last_name", "p.gender", "p.address")


def rescue_parse(df: DataFrame, declared: dict[str, str] = DECLARED_PROFILE_FIELDS) -> DataFrame:
    """Declared profile fields as columns, the rest kept as JSON in ``rescued_data``."""
    return df.select(
        "customer_id",
        *[declared_field("profile", name, type_).alias(name) for name, type_ in declared.items()],
        rescued_fields("profile", declared).alias("rescued_data"),
    )


def profile_rescue_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profiles of the customer updates parsed against the declared fields."""
    return rescue_parse(read_table(spark, data_dir, "customer_updates"))


def _with_email_functions(spark: SparkSession, data_dir: str, function: str, output: str) -> DataFrame:
    register_email_functions(spark)
    view = unique_name("customers")
    customers(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(f"SELECT customer_id, email, {function}(email) AS {output} FROM {view}")


def email_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each email's web address, through the ``get_url`` SQL function."""
    return _with_email_functions(spark, data_dir, "get_url", "domain")


def email_site_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each email's domain label, through the ``site_type`` SQL function."""
    return _with_email_functions(spark, data_dir, "site_type", "domain_category")


def upsert_customers(target: DataFrame, updates: DataFrame) -> DataFrame:
    """Fill a missing email on known customers and insert new customers.

    The updates are reduced to one row per customer_id first, in one aggregation:
    ``fill`` is the best row with an email (greatest updated, then email) and
    ``new`` the best row overall (greatest updated, email, profile).  Exact repeats
    therefore count once.  One full outer join then applies both rules.
    """
    best = updates.groupBy("customer_id").agg(
        F.max(F.when(F.col("email").isNotNull(), F.struct("updated", "email"))).alias("fill"),
        F.max(F.struct("updated", "email", "profile")).alias("new"),
    )
    source = best.select(
        "customer_id",
        F.col("fill.email").alias("fill_email"),
        F.col("fill.updated").alias("fill_updated"),
        F.col("new.email").alias("email"),
        F.col("new.profile").alias("profile"),
        F.col("new.updated").alias("updated"),
    )
    def fills(t, s):
        return t("email").isNull() & s("fill_email").isNotNull()

    return merge(
        target.select(*CUSTOMER_COLUMNS),
        source,
        ["customer_id"],
        matched_condition=fills,
        matched_set={"email": lambda t, s: s("fill_email"), "updated": lambda t, s: s("fill_updated")},
    )


def customers_merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merge written as version 1 of a versioned copy of the customers."""
    table = VersionedTable.create(spark, job_dir(spark, "customers_merge_upsert"), customers(spark, data_dir))
    updates = read_table(spark, data_dir, "customer_updates").select(*CUSTOMER_COLUMNS)
    table.commit(upsert_customers(table.read(), updates), "MERGE")
    return table.read()


def _book_item(line):
    return F.struct(F.lit("book").alias("kind"), line["book_id"].alias("value"))


def flat_customers(table: DataFrame) -> DataFrame:
    """Customers with their profile spread into columns; a broken or missing profile gives nulls."""
    return table.withColumn("p", parse_like_sample("profile")).select(
        "customer_id", "email", "p.first_name", "p.last_name", "p.gender",
        "p.address.street", "p.address.city", "p.address.country", "updated")


def customers_table_reshape(spark: SparkSession, data_dir: str) -> DataFrame:
    """The merged customers as a catalog table, replaced under its own name by the flat ones."""
    name = f"{catalog.create_schema(spark, 'customers_reshape', job_dir(spark, 'customers_reshape'))}.customers"
    updates = read_table(spark, data_dir, "customer_updates").select(*CUSTOMER_COLUMNS)
    upsert_customers(customers(spark, data_dir), updates).write.saveAsTable(name)
    catalog.replace_table(spark, name, flat_customers(spark.table(name)))
    return spark.table(name)


def customer_book_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer: the distinct orders and the distinct books over all their orders.

    One scan of the orders: each order gives one (customer, 'order', order_id) row
    and one (customer, 'book', book_id) row per line.  These rows are made distinct
    first.  That shuffle is keyed by (customer, kind, value), so a big customer's
    values spread over many tasks and only distinct values reach the final
    per-customer lists.  Hardly any row repeats within one part of the feed, so the rows
    are dealt out before they are made distinct: a task that reads orders then keeps
    none of them in memory, however large its part is.  Null values keep every customer
    in the result and are skipped by ``collect_list``.
    """
    feed = read_table(spark, data_dir, "book_orders")
    tagged = feed.select(
        "customer_id",
        F.explode(
            F.concat(
                F.array(F.struct(F.lit("order").alias("kind"), F.col("order_id").alias("value"))),
                F.coalesce(
                    F.transform("books", _book_item),
                    F.array().cast("array<struct<kind:string,value:string>>"),
                ),
            )
        ).alias("item"),
    ).select("customer_id", "item.kind", "item.value")
    distinct = tagged.repartition("customer_id", "kind", "value").distinct()
    return distinct.groupBy("customer_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("kind") == "order", F.col("value")))).alias("orders_set"),
        F.sort_array(F.collect_list(F.when(F.col("kind") == "book", F.col("value")))).alias("books_set"),
    )


def customer_multi_copy_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer with lines: books bought in two or more copies on a line (a filtered aggregate)."""
    lines = order_lines(read_table(spark, data_dir, "book_orders"))
    filtered = F.expr("collect_set(book_id) FILTER (WHERE quantity >= 2)")
    return lines.groupBy("customer_id").agg(F.sort_array(filtered).alias("multi_copy_books"))


# Reference SQL (DuckDB) for the tests.

_VALID = "json_valid(profile)"

CUSTOMER_PROFILE_FIELDS_SQL = f"""
SELECT customer_id,
       CASE WHEN {_VALID} THEN json_extract_string(profile, '$.first_name') END AS first_name,
       CASE WHEN {_VALID} THEN json_extract_string(profile, '$.address.country') END AS country
FROM book_customers
"""

CUSTOMER_PROFILE_PARSE_SQL = f"""
SELECT customer_id,
       CASE WHEN {_VALID} THEN json_extract_string(profile, '$.first_name') END AS first_name,
       CASE WHEN {_VALID} THEN json_extract_string(profile, '$.last_name') END AS last_name,
       CASE WHEN {_VALID} THEN json_extract_string(profile, '$.gender') END AS gender,
       CASE WHEN {_VALID} AND json_type(profile, '$.address') = 'OBJECT' THEN
         {{'city': json_extract_string(profile, '$.address.city'),
          'country': json_extract_string(profile, '$.address.country'),
          'street': json_extract_string(profile, '$.address.street')}} END AS address
FROM book_customers
"""

EMAIL_URL_SQL = """
SELECT customer_id, email,
       CASE WHEN email LIKE '%@%' THEN 'https://www.' || split_part(email, '@', 2) END AS domain
FROM book_customers
"""

EMAIL_SITE_TYPE_SQL = """
SELECT customer_id, email,
       CASE WHEN ends_with(email, '.com') THEN 'Commercial business'
            WHEN ends_with(email, '.org') THEN 'Non-profits organization'
            WHEN ends_with(email, '.edu') THEN 'Educational institution'
            WHEN email LIKE '%@%' THEN 'Unknow extenstion for domain: ' || split_part(email, '@', 2)
       END AS domain_category
FROM book_customers
"""

CUSTOMERS_MERGE_UPSERT_SQL = """
WITH src AS (SELECT DISTINCT * FROM customer_updates),
fill AS (
  SELECT customer_id, email, updated FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY updated DESC, email DESC) AS rn
    FROM src WHERE email IS NOT NULL) WHERE rn = 1),
ins AS (
  SELECT customer_id, email, profile, updated FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id
              ORDER BY updated DESC NULLS LAST, email DESC NULLS LAST, profile DESC NULLS LAST) AS rn
    FROM src) WHERE rn = 1)
SELECT t.customer_id,
       CASE WHEN t.email IS NULL AND f.customer_id IS NOT NULL THEN f.email ELSE t.email END AS email,
       t.profile,
       CASE WHEN t.email IS NULL AND f.customer_id IS NOT NULL THEN f.updated ELSE t.updated END AS updated
FROM book_customers t LEFT JOIN fill f ON t.customer_id = f.customer_id
UNION ALL
SELECT i.customer_id, i.email, i.profile, i.updated
FROM ins i WHERE i.customer_id NOT IN (SELECT customer_id FROM book_customers)
"""

CUSTOMERS_TABLE_RESHAPE_SQL = f"""
SELECT customer_id, email, p->>'$.first_name' AS first_name, p->>'$.last_name' AS last_name, p->>'$.gender' AS gender,
       p->>'$.address.street' AS street, p->>'$.address.city' AS city, p->>'$.address.country' AS country, updated
FROM (SELECT *, CASE WHEN json_valid(profile) THEN profile::JSON END AS p FROM ({CUSTOMERS_MERGE_UPSERT_SQL}))
"""

CUSTOMER_BOOK_SETS_SQL = """
WITH o AS (
  SELECT customer_id, list_sort(list_distinct(list(order_id))) AS orders_set FROM book_orders GROUP BY customer_id),
b AS (
  SELECT customer_id, list_sort(list_distinct(list(l.book_id))) AS books_set
  FROM (SELECT customer_id, unnest(books) AS l FROM book_orders) GROUP BY customer_id)
SELECT o.customer_id, o.orders_set, coalesce(b.books_set, []) AS books_set
FROM o LEFT JOIN b ON o.customer_id IS NOT DISTINCT FROM b.customer_id
"""

CUSTOMER_MULTI_COPY_BOOKS_SQL = """
SELECT customer_id,
       coalesce(list_sort(list_distinct(list(CASE WHEN l.quantity >= 2 THEN l.book_id END))), []) AS multi_copy_books
FROM (SELECT customer_id, unnest(books) AS l FROM book_orders)
GROUP BY customer_id
"""
