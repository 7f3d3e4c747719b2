"""Applying a change feed incrementally, one micro-batch at a time.

The state is kept as a log:

- ``deltas/batch_id=n``: the winning change per key of micro-batch ``n`` alone
  (tombstones included), so a batch writes work in proportion to its own size.
- ``base/batch_id=n``: every ``compact_every`` batches, the fold of the previous
  base and the deltas since, so readers never fold a long tail of deltas.

Readers fold the newest base with the later deltas, which is correct because the
fold (``tidepool.operators.cdc``) gives the same winner whatever the order.  A
replayed batch recomputes and overwrites its own delta (and base), so replays
change nothing.  Rows without key or sequence go to a quarantine table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.operators import cdc
from tidepool.streaming.files import committed_batches, file_stream, read_batches, remembered_schema, write_batch
from tidepool.streaming.pipelines import run_available


@dataclass
class ChangeStream:
    """A change feed landing under ``landing`` (``fmt`` files) folded into a state table."""

    spark: SparkSession
    landing: str
    root: str
    feed: cdc.ChangeFeed = cdc.BOOK_CHANGES
    fmt: str = "parquet"
    files_per_batch: int | None = 1
    compact_every: int = 10

    @property
    def deltas(self) -> str:
        return f"{self.root}/deltas"

    @property
    def bases(self) -> str:
        return f"{self.root}/base"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"

    def feed_schema(self) -> T.StructType:
        return remembered_schema(self.spark, f"{self.root}/_schemas/changes", self.landing, self.fmt)

    def run(self) -> None:
        """Apply every landed file not yet applied, ``files_per_batch`` files per micro-batch, oldest first."""
        stream = file_stream(
            self.spark, self.landing, self.fmt, self.feed_schema(), max_files_per_trigger=self.files_per_batch
        )
        deltas, quarantine, feed, every = self.deltas, self.quarantine, self.feed, self.compact_every

        def apply(batch: DataFrame, batch_id: int) -> None:
            valid, rejected = cdc.split_valid(batch, feed)
            write_batch(rejected, quarantine, batch_id, skip_if_committed=False)
            write_batch(cdc.fold(cdc.as_state_rows(valid, feed), feed), deltas, batch_id, skip_if_committed=False)
            if (batch_id + 1) % every == 0:
                self.compact(upto=batch_id)

        run_available(stream, f"{self.root}/_checkpoints/changes", lambda w: w.foreachBatch(apply))

    def _parts(self, upto: int | None = None) -> list[str]:
        """The newest base and the deltas after it, up to batch ``upto``."""
        bases = [b for b in committed_batches(self.spark, self.bases) if upto is None or b <= upto]
        start = bases[-1] if bases else -1
        parts = [f"{self.bases}/batch_id={start}"] if bases else []
        for d in committed_batches(self.spark, self.deltas):
            if d > start and (upto is None or d <= upto):
                parts.append(f"{self.deltas}/batch_id={d}")
        return parts

    def compact(self, upto: int | None = None) -> None:
        """Fold the newest base and the later deltas into a new base."""
        parts = self._parts(upto)
        if not parts:
            return
        last = upto if upto is not None else max(committed_batches(self.spark, self.deltas))
        state = cdc.fold(self.spark.read.parquet(*parts), self.feed)
        write_batch(state, self.bases, last, skip_if_committed=False)

    def read_state(self) -> DataFrame:
        """The folded state, tombstones included."""
        parts = self._parts()
        if not parts:
            raise FileNotFoundError(f"no state under {self.root}")
        return cdc.fold(self.spark.read.parquet(*parts), self.feed)

    def read_current(self) -> DataFrame:
        """The live rows: tombstones hidden, control columns dropped."""
        return cdc.current_rows(self.read_state(), self.feed)

    def read_quarantine(self) -> DataFrame:
        return read_batches(self.spark, self.quarantine, self.feed_schema())
