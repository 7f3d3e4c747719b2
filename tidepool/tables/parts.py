"""Tables stored by day in parts, whose small parts can be merged without touching the large ones.

The rows lie in ``data/<day>=D/_part=P/``, one file for each day and part.  Which parts make
up the table is itself a small versioned table, ``parts``, with the row count of each.  A
reader joins the two on the partition columns, so Spark opens only files of live parts.

Compaction works out from the row counts which days have two or more small parts, writes
the rows of those parts as one new part per day, and commits a new list of parts.  Parts
that left the list keep their files, for readers of the versions before; no file is changed.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.tables.versioned import VersionedTable

PART = "_part"


class PartedTable:
    """A table folder at ``path`` whose rows are stored by the date column ``day``, and in parts."""

    def __init__(self, spark: SparkSession, path: str, day: str):
        self.spark, self.path, self.day = spark, path.rstrip("/"), day
        self.parts = VersionedTable(spark, f"{self.path}/parts")

    def _store(self, rows: DataFrame) -> None:
        """Write ``rows`` with one file for each day and part."""
        rows.repartition(self.day, PART).write.mode("append").partitionBy(self.day, PART).parquet(f"{self.path}/data")

    def append(self, rows: DataFrame, part) -> None:
        """Add ``rows``; ``part`` is a column that tells which part of its day a row belongs to."""
        batch = uuid.uuid4().hex[:8]
        rows = rows.withColumn(PART, F.concat_ws("-", part.cast("string"), F.lit(batch)))
        self._store(rows)
        counts = rows.groupBy(self.day, PART).agg(F.count(F.lit(1)).alias("num_rows"), F.first(part.cast("string")).alias("label"))
        self.parts.commit(counts, "WRITE", mode="append", check_schema=self.parts.exists())

    def _rows_of(self, parts: DataFrame) -> DataFrame:
        stored = self.spark.read.option("basePath", f"{self.path}/data").parquet(f"{self.path}/data")
        stored = stored.withColumn(self.day, F.col(self.day).cast("date"))
        live = parts.select(F.col(self.day).alias("_live_day"), F.col(PART).alias("_live_part"))
        same = (F.col(PART) == F.col("_live_part")) & F.col(self.day).eqNullSafe(F.col("_live_day"))
        return stored.join(live, same, "left_semi")

    def read(self) -> DataFrame:
        """The rows of all live parts."""
        return self._rows_of(self.parts.read()).drop(PART)

    def _small(self, max_rows: float) -> DataFrame:
        """Parts below ``max_rows`` of the days that have two or more of them."""
        small = self.parts.read().where(F.col("num_rows") < max_rows)
        days = small.groupBy(F.col(self.day).alias("_of")).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
        return small.join(days, F.col(self.day).eqNullSafe(F.col("_of")), "left_semi")

    def compact(self, max_rows: float) -> DataFrame:
        """Merge the small parts of each day; parts of ``max_rows`` rows or more are left alone.

        Returns one row per part before: its day, label, num_rows and whether its rows moved.
        Days with one small part or none keep it, and a second run finds nothing to do.
        """
        before = self.parts.read()
        small = self._small(max_rows).select(F.col(self.day).alias("_small_day"), F.col(PART).alias("_small_part"))
        same = F.col(self.day).eqNullSafe(F.col("_small_day")) & (F.col(PART) == F.col("_small_part"))
        report = before.join(small, same, "left").select(
            self.day, "label", "num_rows", F.col("_small_part").isNotNull().alias("rewritten"))
        moved = self._small(max_rows)
        if moved.isEmpty():
            return report
        merged = F.lit(f"merged-{uuid.uuid4().hex[:8]}")
        self._store(self._rows_of(moved).withColumn(PART, merged))
        new = moved.groupBy(self.day).agg(F.sum("num_rows").alias("num_rows")).select(
            self.day, merged.alias(PART), "num_rows", F.lit("merged").alias("label"))
        self.parts.commit(before.join(small, same, "left_anti").unionByName(new), "OPTIMIZE", parameters={"max_rows": max_rows})
        return report
