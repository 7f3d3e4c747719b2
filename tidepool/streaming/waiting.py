"""Orders that wait for their customer, and join the silver table once the customer is known.

The silver step keeps the orders of unknown customers as ``unmatched/batch_id=n``.  A retry
looks all waiting orders up again and commits its decision as one version of the table
``waiting``: each order with ``added`` true or false, and up to which unmatched batch it has
read.  Only then are the added orders written to silver, from that version.  A retry that
was stopped in between is finished by the next one, with the same decision, so no order is
lost or added twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.plans import orders as steps
from tidepool.streaming.files import committed_batches, write_batch
from tidepool.streaming.pipelines import OrderPipeline
from tidepool.tables.versioned import VersionedTable

#: Silver batches with this number or a higher one were added by a retry.
FIRST_RETRY = 1_000_000_000


class WaitingOrders:
    """The waiting orders of ``pipeline``, which must run with ``keep_waiting``."""

    def __init__(self, pipeline: OrderPipeline):
        self.pipeline = pipeline
        self.table = VersionedTable(pipeline.spark, f"{pipeline.root}/waiting")

    def _add(self) -> None:
        """Write the orders of the latest decision to silver, unless they are there."""
        version = self.table.current_version()
        rows = self.table.read().where("added").select(*steps.SILVER_COLUMNS)
        write_batch(rows, self.pipeline.silver, FIRST_RETRY + version)

    def _waiting(self) -> tuple[DataFrame | None, int]:
        """Orders still waiting, and the last unmatched batch among them."""
        pipeline, upto, parts = self.pipeline, -1, []
        if self.table.exists():
            upto = self.table.parameters()["unmatched_batch"]
            parts = [self.table.read().where("NOT added").select("epoch", *steps.SILVER_COLUMNS)]
        new = [b for b in committed_batches(pipeline.spark, pipeline.unmatched) if b > upto]
        if new:
            arrived = pipeline.spark.read.parquet(*[f"{pipeline.unmatched}/batch_id={b}" for b in new])
            empty = F.lit(None).cast("string")
            parts.append(arrived.withColumn("epoch", F.col("order_timestamp")).withColumns({"f_name": empty, "l_name": empty}).withColumn(
                "order_timestamp", F.lit(None).cast("timestamp")).select("epoch", *steps.SILVER_COLUMNS))
        rows = parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]) if parts else None
        return rows, max([upto, *new])

    def retry(self) -> None:
        """Add every waiting order whose customer is known now; the others go on waiting."""
        if self.table.exists():
            self._add()
        rows, upto = self._waiting()
        if rows is None:
            return
        lookup = steps.customer_lookup(self.pipeline.customers()).select(
            "customer_id", F.col("f_name").alias("first"), F.col("l_name").alias("last"), F.lit(True).alias("found"))
        decided = rows.join(lookup, "customer_id", "left").select(
            "epoch", "order_id", "quantity", "customer_id", F.col("first").alias("f_name"), F.col("last").alias("l_name"),
            steps.epoch_to_timestamp("epoch").alias("order_timestamp"), "books", F.coalesce("found", F.lit(False)).alias("added"))
        self.table.commit(decided, "RETRY", parameters={"unmatched_batch": upto}, check_schema=False)
        self._add()

    def read_added(self) -> DataFrame:
        """The orders that retries have added to silver."""
        pipeline = self.pipeline
        batches = [b for b in committed_batches(pipeline.spark, pipeline.silver) if b >= FIRST_RETRY]
        if not batches:
            return pipeline.spark.createDataFrame([], pipeline.silver_schema())
        return pipeline.spark.read.schema(pipeline.silver_schema()).parquet(*[f"{pipeline.silver}/batch_id={b}" for b in batches])

    def read_waiting(self) -> DataFrame:
        """The orders that still wait: order_id, customer_id and quantity."""
        rows, _ = self._waiting()
        if rows is None:
            return self.pipeline.spark.createDataFrame([], "order_id string, customer_id string, quantity bigint")
        return rows.select("order_id", "customer_id", "quantity")
