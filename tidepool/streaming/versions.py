"""A stream written into a versioned table: one numbered version per landing."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.sources.files import landing_number
from tidepool.streaming.files import file_stream, remembered_schema
from tidepool.streaming.pipelines import run_available
from tidepool.tables.versioned import VersionedTable

LANDING = "_landing"


@dataclass
class VersionedIngest:
    """Appends each landing under ``landing`` to a versioned table, as a version marked with its number.

    A landing's number stands at the end of its file name.  A landing that is delivered
    again, by a replayed micro-batch or as another file, adds neither rows nor a version.
    """

    spark: SparkSession
    landing: str
    root: str
    fmt: str = "parquet"

    @property
    def table(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.root}/table")

    def run(self) -> None:
        """Take up every new landing, one per micro-batch, oldest first."""
        schema = remembered_schema(self.spark, f"{self.root}/_schemas/feed", self.landing, self.fmt)
        stream = file_stream(self.spark, self.landing, self.fmt, schema, max_files_per_trigger=1)
        stream = stream.withColumn(LANDING, landing_number(F.col("_metadata.file_path")))
        table = self.table

        def commit(batch: DataFrame, batch_id: int) -> None:
            first = batch.select(LANDING).first()
            if first is not None:
                table.commit_batch(batch.drop(LANDING), first[0])

        run_available(stream, f"{self.root}/_checkpoints/table", lambda w: w.foreachBatch(commit))

    def history(self) -> DataFrame:
        """version, operation, batch, rows_added, num_rows and timestamp of every version."""
        return self.table.history().select("version", "operation", "batch", "rows_added", "num_rows", "timestamp")
