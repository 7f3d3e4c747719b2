"""Which days' sales each landing changed, with the figures before and after.

Orders come late, come again, and come corrected, so totals that were reported once can
change.  For every landing the job stores, as ``orders/batch_id=n``, the orders whose valid
delivery it brought, each with the delivery that it replaced.  The changes per day follow
from those alone.  They are added to the latest totals of each day and stored as
``days/batch_id=n``, so a landing costs what it changes and not what was sold before.

A replayed micro-batch starts from what the batches before it stored and overwrites its own
rows.  A landing delivered again replaces nothing and adds no row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.timeparts import utc_date
from tidepool.operators.dedupe import By, one_per_key
from tidepool.sources.files import landing_number
from tidepool.streaming.files import committed_batches, file_stream, remembered_schema, write_batch
from tidepool.streaming.pipelines import LANDING, run_available

#: What decides between deliveries of an order: the latest landing, then the greatest values.
DELIVERY = ["landing", "quantity", "order_timestamp"]
REPORT_SCHEMA = "landing int, order_date date, orders_before bigint, orders_after bigint, copies_before bigint, copies_after bigint"


@dataclass
class SalesRestatements:
    """Restated days of the order feed whose files land under ``landing``, stored under ``root``."""

    spark: SparkSession
    landing: str
    root: str

    def feed_schema(self) -> T.StructType:
        return remembered_schema(self.spark, f"{self.root}/_schemas/orders", self.landing, "parquet")

    def run(self) -> None:
        """Take up every new landing, oldest first."""
        stream = file_stream(self.spark, self.landing, "parquet", self.feed_schema(), max_files_per_trigger=1)
        stream = stream.withColumn(LANDING, landing_number(F.col("_metadata.file_path")))
        run_available(stream, f"{self.root}/_checkpoints/restatements", lambda w: w.foreachBatch(self._apply))

    def _read(self, name: str, before: int, schema: str) -> DataFrame:
        """The rows that the batches below ``before`` stored, with their ``batch_id``."""
        path = f"{self.root}/{name}"
        folders = [f"{path}/batch_id={b}" for b in committed_batches(self.spark, path) if b < before]
        schema = f"{schema}, batch_id int"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", path).parquet(*folders)

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        order = [By(c) for c in DELIVERY]
        delivery = "order_id string, landing int, quantity bigint, order_timestamp bigint"
        arrived = batch.where("order_id IS NOT NULL").select("order_id", F.col(LANDING).alias("landing"), "quantity", "order_timestamp")
        new = one_per_key(arrived, ["order_id"], order)
        stored = self._read("orders", batch_id, delivery).drop("batch_id").join(new.select("order_id"), "order_id", "left_semi")
        old = one_per_key(stored, ["order_id"], order).select("order_id", F.struct(*DELIVERY).alias("replaced"))
        valid = new.join(old, "order_id", "left").where(F.col("replaced").isNull() | (F.struct(*DELIVERY) > F.col("replaced")))
        write_batch(valid, f"{self.root}/orders", batch_id, skip_if_committed=False)
        write_batch(self._restated(batch_id, valid.schema), f"{self.root}/days", batch_id, skip_if_committed=False)

    def _restated(self, batch_id: int, schema: T.StructType) -> DataFrame:
        """The days whose totals the stored orders of one batch change."""
        valid = self.spark.read.schema(schema).parquet(f"{self.root}/orders/batch_id={batch_id}")

        def counted(prefix: str, sign: int) -> F.Column:
            copies = F.coalesce(F.col(f"{prefix}quantity"), F.lit(0)) * sign
            return F.struct(utc_date(f"{prefix}order_timestamp").alias("order_date"), F.lit(sign).cast("long").alias("orders"), copies.alias("copies"))

        sides = F.array_compact(F.array(counted("", 1), F.when(F.col("replaced").isNotNull(), counted("replaced.", -1))))
        none = F.lit(0).cast("long")
        changes = valid.select("landing", F.explode(sides).alias("side")).select(
            "landing", "side.*", none.alias("orders_before"), none.alias("copies_before"))
        latest = one_per_key(self._read("days", batch_id, REPORT_SCHEMA), ["order_date"], [By("batch_id")]).select(
            F.lit(None).cast("int").alias("landing"), "order_date", none.alias("orders"), none.alias("copies"),
            F.col("orders_after").alias("orders_before"), F.col("copies_after").alias("copies_before"))
        sums = [F.sum(c).alias(c) for c in ("orders", "copies", "orders_before", "copies_before")]
        days = changes.unionByName(latest).groupBy("order_date").agg(F.max("landing").alias("landing"), *sums)
        return days.where("orders <> 0 OR copies <> 0").select(
            "landing", "order_date", "orders_before", (F.col("orders_before") + F.col("orders")).alias("orders_after"),
            "copies_before", (F.col("copies_before") + F.col("copies")).alias("copies_after"))

    def read_report(self) -> DataFrame:
        """One row per landing and day that it changed; the latest row of a day holds its totals."""
        return self._read("days", 2**31, REPORT_SCHEMA).drop("batch_id")


DAILY_SALES_RESTATEMENTS_SQL = """
WITH k AS (SELECT DISTINCT feed_file AS landing FROM book_orders),
v AS (SELECT k.landing, o.quantity, CAST(epoch_ms(o.order_timestamp * 1000) AS DATE) AS day FROM book_orders o JOIN k ON o.feed_file <= k.landing
      WHERE order_id IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY k.landing, order_id ORDER BY feed_file DESC, quantity DESC NULLS LAST,
                                 order_timestamp DESC NULLS LAST) = 1),
t AS (SELECT d.day, k.landing, count(v.landing) AS orders, CAST(coalesce(sum(v.quantity), 0) AS BIGINT) AS copies
      FROM k CROSS JOIN (SELECT DISTINCT day FROM v) d LEFT JOIN v ON v.landing = k.landing AND v.day IS NOT DISTINCT FROM d.day GROUP BY ALL),
b AS (SELECT *, lag(orders, 1, 0) OVER w AS orders_before, lag(copies, 1, 0) OVER w AS copies_before FROM t
      WINDOW w AS (PARTITION BY day ORDER BY landing))
SELECT landing, day AS order_date, orders_before, orders AS orders_after, copies_before, copies AS copies_after
FROM b WHERE orders <> orders_before OR copies <> copies_before
"""
