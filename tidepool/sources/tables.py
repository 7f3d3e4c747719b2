"""Catalog tables over files: typed CSV tables, refresh, and tables created from a JSON query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidepool.tables.catalog import _quote


def create_csv_table(
    spark: SparkSession,
    name: str,
    folder: str,
    columns: list[tuple[str, str]],
    delimiter: str = ";",
    header: bool = True,
) -> DataFrame:
    """An external table with declared columns over the delimited files of ``folder``.

    Spark caches a table's file listing; files added later stay invisible until
    ``refresh_table``.
    """
    cols = ", ".join(f"`{n}` {t}" for n, t in columns)
    spark.sql(
        f"CREATE TABLE {name} ({cols}) USING CSV "
        f"OPTIONS (header {_quote(str(header).lower())}, delimiter {_quote(delimiter)}) "
        f"LOCATION {_quote(folder)}"
    )
    return spark.table(name)


def refresh_table(spark: SparkSession, name: str) -> DataFrame:
    """Drop the cached listing of ``name`` so files added since become visible."""
    spark.catalog.refreshTable(name)
    return spark.table(name)


def create_table_from_json(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """``CREATE TABLE name AS SELECT * FROM json.`folder```: schema inferred from the files."""
    spark.sql(f"CREATE TABLE {name} AS SELECT * FROM json.`{folder}`")
    return spark.table(name)
