"""Reading files in place: JSON, text, whole files, raw CSV, file listings and lineage.

Listings use Spark's ``binaryFile`` source without selecting ``content``, so only
file metadata is read; Spark skips names starting with ``_`` or ``.`` as it does
for every file source.  Lineage uses the hidden ``_metadata`` column of the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_json(spark: SparkSession, path: str, typed: bool = True) -> DataFrame:
    """JSON lines from a file, glob or folder, with an inferred schema."""
    reader = spark.read if typed else spark.read.option("primitivesAsString", "true")
    return reader.json(path)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """One ``value`` string per line, without the line terminator."""
    return spark.read.text(path)


def file_contents(spark: SparkSession, path: str) -> DataFrame:
    """One row per data file: path, modificationTime, length and the exact bytes."""
    return spark.read.format("binaryFile").load(path).select("path", "modificationTime", "length", "content")


def file_inventory(spark: SparkSession, path: str) -> DataFrame:
    """Data files below ``path``, recursively: path, length, modification_time; content is not read."""
    listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return listing.select("path", "length", F.col("modificationTime").alias("modification_time"))


def landing_number(path) -> F.Column:
    """The number at the end of a landing file's name, such as 7 for ``orders-07.parquet``."""
    return F.regexp_extract(path, r"(\d+)\.[A-Za-z0-9]+$", 1).cast("int")


def rows_per_source_file(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Rows per data file of a dataset, read as one dataset and tagged by file of origin."""
    rows = spark.read.format(fmt).load(path).select(F.col("_metadata.file_path").alias("source_file"))
    return rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("rows")).select(
        "source_file", landing_number(F.col("source_file")).alias("landing"), "rows"
    )


def csv_raw(spark: SparkSession, path: str) -> DataFrame:
    """CSV read with no options: a header stays a data row and only commas split fields."""
    return spark.read.csv(path)


def csv_view(spark: SparkSession, name: str, path: str, schema: str, sep: str = ";", header: bool = True) -> DataFrame:
    """A session view with declared columns over delimited files (a file, glob or folder)."""
    spark.read.csv(path, schema=schema, sep=sep, header=header).createOrReplaceTempView(name)
    return spark.table(name)


#: Options that write delimited values exactly: no trimming of spaces.
EXACT_CSV = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def append_delimited(df: DataFrame, folder: str, sep: str = ";", header: bool = True) -> None:
    """Append ``df`` to ``folder`` as delimited files with a header line, keeping values exact."""
    df.write.mode("append").options(**EXACT_CSV).csv(folder, sep=sep, header=header)
