"""Incremental pipelines over landed order files: bronze, silver, gold and quality rules.

Every job is a Structured Streaming query with its own checkpoint, run with an
available-now trigger: it processes the files that arrived since the last run and
stops.  Running a job again after new landings resumes from the checkpoint, and a
run with nothing new changes nothing.

- Bronze: new landing files, stamped with arrival time and source file, appended
  through the Parquet file sink (its commit log makes each file count once).
- Silver: bronze as a stream; each micro-batch is joined to the customer lookup
  inside ``foreachBatch``.  There the join is an ordinary batch plan, so adaptive
  execution can broadcast the lookup when it is small and split the hot
  customer's partition when it is not, which a join inside the streaming plan
  cannot.  Each batch is written as folder ``batch_id=N``; a replay of a
  committed batch is skipped, so rows are neither lost nor repeated.
- Gold: silver as a stream, aggregated per customer and day in complete mode,
  replacing the gold table on every trigger.  The state never expires: late rows
  still add to their own day.
- Quality: rules counted on every batch, violating rows dropped, kept or the
  batch rejected; one event row per rule and batch goes to an event table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators import quality
from tidepool.plans import orders as steps
from tidepool.sources.files import landing_number
from tidepool.streaming.files import (
    drain,
    file_stream,
    read_batches,
    read_snapshot,
    remembered_schema,
    replace_snapshot,
    with_arrival,
    write_batch,
)

ORDERS_DATASET = "orders_cleaned"
ORDER_RULE = "valid_order_number"
LANDING = "_landing"


def run_available(df: DataFrame, checkpoint: str, sink: Callable) -> None:
    """Start ``df.writeStream`` configured by ``sink`` with an available-now trigger and wait."""
    writer = df.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    drain(sink(writer).start())


@dataclass
class OrderPipeline:
    """Bronze, silver and gold tables for the order feed landing in ``landing``.

    ``customers`` returns the customer table.  Each run reads and parses it once
    (JSON profiles to names and country), keeps the parsed lookup persisted for the
    run's micro-batches, and releases it when the run ends.  Bronze takes up to ``files_per_batch``
    landed files per micro-batch, oldest first (all available ones by default).

    With ``keep_waiting``, orders that silver drops because their customer is unknown are
    kept, and ``tidepool.streaming.waiting`` adds them once the customer has arrived.
    """

    spark: SparkSession
    landing: str
    root: str
    customers: Callable[[], DataFrame]
    files_per_batch: int | None = None
    keep_waiting: bool = False

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def silver(self) -> str:
        return f"{self.root}/silver"

    @property
    def gold(self) -> str:
        return f"{self.root}/gold"

    @property
    def unmatched(self) -> str:
        return f"{self.root}/unmatched"

    def _checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def feed_schema(self) -> T.StructType:
        return remembered_schema(self.spark, f"{self.root}/_schemas/orders", self.landing, "parquet")

    def run_bronze(self) -> None:
        """Append newly landed files to bronze, stamped with arrival time and source file."""
        feed = file_stream(
            self.spark, self.landing, "parquet", self.feed_schema(), max_files_per_trigger=self.files_per_batch
        )
        stream = with_arrival(feed)
        run_available(
            stream, self._checkpoint("bronze"), lambda w: w.format("parquet").option("path", self.bronze)
        )

    def bronze_schema(self) -> T.StructType:
        return T.StructType(
            self.feed_schema().fields
            + [T.StructField("arrival_time", T.TimestampType()), T.StructField("source_file", T.StringType())]
        )

    def read_bronze(self) -> DataFrame:
        return self.spark.read.schema(self.bronze_schema()).parquet(self.bronze)

    def run_silver(self) -> None:
        """Enrich new bronze rows and append them to silver, one folder per micro-batch."""
        stream = self.spark.readStream.schema(self.bronze_schema()).parquet(self.bronze)
        silver = self.silver
        lookup = steps.customer_lookup(self.customers()).persist()
        try:

            def enrich(batch: DataFrame, batch_id: int) -> None:
                if self.keep_waiting:
                    self._enrich_or_keep(batch, lookup, batch_id)
                else:
                    write_batch(steps.silver_from_lookup(batch, lookup), silver, batch_id)

            run_available(stream, self._checkpoint("silver"), lambda w: w.foreachBatch(enrich))
        finally:
            lookup.unpersist()

    def _enrich_or_keep(self, batch: DataFrame, lookup: DataFrame, batch_id: int) -> None:
        """Write a batch's orders of known customers to silver and keep the others.

        Each order is looked up once and the result is stored.  A replayed batch takes it from
        there, so customers that have arrived since stay unknown to it, as their orders wait.
        """
        table = f"{self.root}/looked_up"
        write_batch(steps.orders_looked_up(batch, lookup), table, batch_id)
        looked_up = self.spark.read.parquet(f"{table}/batch_id={batch_id}")
        write_batch(looked_up.where("NOT known").select(*steps.ORDER_COLUMNS), self.unmatched, batch_id)
        write_batch(steps.silver_from_looked_up(looked_up), self.silver, batch_id)

    def silver_schema(self) -> T.StructType:
        sample = self.spark.createDataFrame([], self.feed_schema())
        lookup = self.spark.createDataFrame([], "customer_id string, email string, profile string, updated string")
        return steps.silver_orders(sample, lookup).schema

    def read_silver(self) -> DataFrame:
        return read_batches(self.spark, self.silver, self.silver_schema())

    def run_gold(self) -> None:
        """Recompute the full per-customer daily aggregate from the silver stream."""
        schema = T.StructType(self.silver_schema().fields + [T.StructField("batch_id", T.IntegerType())])
        stream = self.spark.readStream.schema(schema).parquet(self.silver).drop("batch_id")
        gold = self.gold

        def replace(batch: DataFrame, batch_id: int) -> None:
            replace_snapshot(batch.select(*steps.GOLD_COLUMNS), gold, batch_id)

        aggregate = steps.daily_customer_books(stream)
        run_available(aggregate, self._checkpoint("gold"), lambda w: w.outputMode("complete").foreachBatch(replace))

    def read_gold(self) -> DataFrame:
        return read_snapshot(self.spark, self.gold)

    def run_all(self) -> None:
        """Bronze, silver and gold in turn, each draining what is available."""
        self.run_bronze()
        self.run_silver()
        self.run_gold()


@dataclass
class QualityPipeline:
    """Cleaned orders with the order-number rule, from the landed feed, plus an event table.

    ``action`` is ``drop`` (violating rows counted and dropped), ``warn`` (kept and
    counted) or ``fail`` (a micro-batch with a violation writes nothing to the table and
    stops the run with ``ExpectationFailed``; the next run takes it up again).

    The customer lookup is read and parsed once per run, so every run sees the
    current customers.  Each micro-batch takes one landing file, or up to
    ``files_per_batch``.  Rules are counted before any row is dropped; the event table
    gets one row per landing and rule, where ``batch`` is the
    landing number at the end of the file name.  A replayed micro-batch rewrites
    the same event rows, so no landing is reported twice.
    """

    spark: SparkSession
    landing: str
    root: str
    customers: Callable[[], DataFrame]
    action: str = quality.DROP
    run_id: str = ""
    files_per_batch: int | None = 1

    def __post_init__(self):
        if not self.run_id:
            self.run_id = uuid.uuid4().hex

    @property
    def target(self) -> str:
        return f"{self.root}/orders_cleaned"

    @property
    def events(self) -> str:
        return f"{self.root}/event_log"

    def feed_schema(self) -> T.StructType:
        return remembered_schema(self.spark, f"{self.root}/_schemas/orders", self.landing, "parquet")

    def rules(self) -> list[quality.Expectation]:
        return [quality.Expectation(ORDER_RULE, steps.valid_order_number(), self.action)]

    def run(self) -> None:
        feed = file_stream(
            self.spark, self.landing, "parquet", self.feed_schema(), max_files_per_trigger=self.files_per_batch
        )
        stream = feed.withColumn(LANDING, landing_number(F.col("_metadata.file_path")))
        target, events, rules, run_id = self.target, self.events, self.rules(), self.run_id
        lookup = steps.customer_lookup(self.customers()).persist()

        def process(batch: DataFrame, batch_id: int) -> None:
            spark = batch.sparkSession
            batch.persist()
            try:
                counts = quality.rule_counts(batch, rules, F.col(LANDING)).orderBy("batch").collect()
                fail_rules = {e.name for e in rules if e.action == quality.FAIL}
                failing = [c for c in counts if c.failed and c.rule in fail_rules]
                first_bad = failing[0] if failing else None
                # Written first and again by a retry, so no batch is without its event.
                rows = quality.event_rows(spark, run_id, ORDERS_DATASET, counts)
                rows.coalesce(1).write.mode("overwrite").parquet(f"{events}/batch_id={batch_id}")
                if first_bad is not None:
                    # Nothing of a failing batch is kept; the next run takes it up again, repaired or not.
                    raise quality.ExpectationFailed(ORDERS_DATASET, first_bad.rule, first_bad.batch, first_bad.failed)
                accepted = batch
                for e in rules:
                    if e.action == quality.DROP:
                        accepted = accepted.where(e.holds())
                write_batch(steps.enrich_from_lookup(accepted.drop(LANDING), lookup), target, batch_id)
            finally:
                batch.unpersist()

        try:
            run_available(stream, f"{self.root}/_checkpoints/cleaned", lambda w: w.foreachBatch(process))
        finally:
            lookup.unpersist()

    def read_target(self) -> DataFrame:
        sample = self.spark.createDataFrame([], self.feed_schema())
        lookup = self.spark.createDataFrame([], "customer_id string, email string, profile string, updated string")
        return read_batches(self.spark, self.target, steps.enrich_cleaned(sample, lookup).schema)

    def read_events(self) -> DataFrame:
        return read_batches(self.spark, self.events, quality.EVENT_SCHEMA)
