"""Running aggregates over a streamed table, kept as a complete output table.

Spark's Parquet sink only appends, so complete mode goes through ``foreachBatch``:
each trigger writes the full aggregate as a new snapshot of the output table, and
readers (``read_snapshot``) take the newest one.  The aggregation
state lives in the checkpoint, so a restart, even with another trigger, resumes
the counts instead of recounting.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.streaming.files import drain, read_snapshot, replace_snapshot
from tidepool.workspace import unique_name

__all__ = ["author_counts", "read_snapshot", "run_author_counts", "run_author_counts_interval", "run_hourly_actions"]

#: Rows per UTC hour and action of a view of device events (time in epoch seconds).
HOURLY_ACTIONS_SQL = """
SELECT timestamp_seconds(time - pmod(time, 3600)) AS hour, action, count(*) AS events
FROM {view} GROUP BY hour, action
"""


def author_counts(books: DataFrame) -> DataFrame:
    """Books per author: the count of non-null book_id; a null author is one group."""
    return books.groupBy("author").agg(F.count("book_id").alias("total_books"))


def start_complete_table(aggregate: DataFrame, output: str, checkpoint: str, trigger: dict):
    """Start a complete-mode query that replaces ``output`` with the aggregate each trigger."""

    def replace(batch: DataFrame, batch_id: int) -> None:
        replace_snapshot(batch, output, batch_id)

    return (
        aggregate.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
        .trigger(**trigger)
        .start()
    )


def run_author_counts(spark: SparkSession, source_table: str, output: str, checkpoint: str, trigger: dict) -> None:
    """Count books per author over the streamed table ``source_table`` until drained.

    ``trigger`` is a ``DataStreamWriter.trigger`` keyword, such as
    ``{"availableNow": True}`` or ``{"once": True}``.
    """
    query = start_complete_table(author_counts(spark.readStream.table(source_table)), output, checkpoint, trigger)
    drain(query)


def run_author_counts_interval(
    spark: SparkSession, source_table: str, output: str, checkpoint: str, interval: str = "4 seconds"
):
    """Start the count on a processing-time trigger; the caller stops the returned query."""
    stream = spark.readStream.table(source_table)
    return start_complete_table(author_counts(stream), output, checkpoint, {"processingTime": interval})


def run_hourly_actions(events: DataFrame, output: str, checkpoint: str) -> None:
    """Count device actions per hour over the stream ``events`` until drained, as SQL over a view of it.

    No watermark is set, so a late event still counts in its own hour.
    """
    view = unique_name("device_events")
    events.createOrReplaceTempView(view)
    try:
        counts = events.sparkSession.sql(HOURLY_ACTIONS_SQL.format(view=view))
        drain(start_complete_table(counts, output, checkpoint, {"availableNow": True}))
    finally:
        events.sparkSession.catalog.dropTempView(view)
