"""Loading orders so that a bad landing stops the load, can be repaired, and is then taken up again.

Landings are taken one at a time, in order.  A landing that breaks the order-number rule
writes nothing to the target and stops the run; earlier landings stay, later ones wait.
Each failure is recorded per landing and attempt.  Once the landing has been delivered again
in its place, the next run takes it up and goes on with the landings after it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators import quality
from tidepool.plans import orders as steps
from tidepool.sources.files import landing_number
from tidepool.streaming.files import file_stream, read_batches, remembered_schema, write_batch
from tidepool.streaming.pipelines import LANDING, ORDER_RULE, ORDERS_DATASET, run_available

FAILURE_SCHEMA = T.StructType([
    T.StructField("landing", T.IntegerType()), T.StructField("attempt", T.IntegerType()),
    T.StructField("rule", T.StringType()), T.StructField("failed", T.LongType())])


@dataclass
class RepairableLoad:
    """Cleaned orders from the landings under ``landing``, with the landing and attempt that brought them."""

    spark: SparkSession
    landing: str
    root: str
    customers: Callable[[], DataFrame]

    def feed_schema(self) -> T.StructType:
        return remembered_schema(self.spark, f"{self.root}/_schemas/orders", self.landing, "parquet")

    def run(self) -> None:
        """Load all new landings; raises ``ExpectationFailed`` at the first bad one."""
        stream = file_stream(self.spark, self.landing, "parquet", self.feed_schema(), max_files_per_trigger=1)
        stream = stream.withColumn(LANDING, landing_number(F.col("_metadata.file_path")))
        lookup = steps.customer_lookup(self.customers()).persist()
        rules = [quality.Expectation(ORDER_RULE, steps.valid_order_number(), quality.FAIL)]

        def load(batch: DataFrame, batch_id: int) -> None:
            for count in quality.rule_counts(batch, rules, F.col(LANDING)).collect():
                attempt = self.read_failures().where(F.col("landing") == count.batch).count() + 1
                if count.failed:
                    failure = [(count.batch, attempt, count.rule, count.failed)]
                    write_batch(self.spark.createDataFrame(failure, FAILURE_SCHEMA), f"{self.root}/failures", batch_id * 1000 + attempt)
                    raise quality.ExpectationFailed(ORDERS_DATASET, count.rule, count.batch, count.failed)
                rows = steps.enrich_from_lookup(batch.drop(LANDING), lookup)
                stamps = {"landing": F.lit(count.batch).cast("int"), "attempts": F.lit(attempt)}
                write_batch(rows.withColumns(stamps), f"{self.root}/orders", batch_id)

        try:
            run_available(stream, f"{self.root}/_checkpoints/orders", lambda w: w.foreachBatch(load))
        finally:
            lookup.unpersist()

    def read_failures(self) -> DataFrame:
        """landing, attempt, rule and number of violating rows of every failed attempt."""
        return read_batches(self.spark, f"{self.root}/failures", FAILURE_SCHEMA)

    def read_orders(self) -> DataFrame:
        """The loaded orders, with ``landing`` and the number of ``attempts`` it took."""
        lookup = self.spark.createDataFrame([], "customer_id string, email string, profile string, updated string")
        schema = steps.enrich_cleaned(self.spark.createDataFrame([], self.feed_schema()), lookup).schema
        return read_batches(self.spark, f"{self.root}/orders", T.StructType(
            schema.fields + [T.StructField("landing", T.IntegerType()), T.StructField("attempts", T.IntegerType())]))
