"""The full history of a change feed, kept up to date one micro-batch at a time.

The stored rows are changes with the end of their version.  A change that arrives late
falls into a version that is stored already: that version then ends earlier, and the late
one ends where the old one did.  So each micro-batch reads the stored changes of its own
keys, works out their versions anew and writes only the rows that are new or differ, as
``deltas/batch_id=n``.  For one key and time the row of the latest batch counts.  Every few
batches the rows that count are written together as ``base/batch_id=n``.

A replayed batch starts from what the batches before it stored and overwrites its own
rows, so replays change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tidepool.operators import cdc, history
from tidepool.operators.dedupe import By, one_per_key
from tidepool.streaming.files import committed_batches, file_stream, remembered_schema, write_batch
from tidepool.streaming.pipelines import run_available

BATCH = "batch_id"


@dataclass
class ChangeHistory:
    """The history of the feed whose ``fmt`` files land under ``landing``, stored under ``root``."""

    spark: SparkSession
    landing: str
    root: str
    feed: cdc.ChangeFeed = cdc.BOOK_CHANGES
    fmt: str = "parquet"
    files_per_batch: int | None = 1
    compact_every: int = 10

    def feed_schema(self) -> T.StructType:
        return remembered_schema(self.spark, f"{self.root}/_schemas/changes", self.landing, self.fmt)

    def run(self) -> None:
        """Apply every landed file not yet applied, oldest first."""
        stream = file_stream(self.spark, self.landing, self.fmt, self.feed_schema(), max_files_per_trigger=self.files_per_batch)
        run_available(stream, f"{self.root}/_checkpoints/changes", lambda w: w.foreachBatch(self._apply))

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        key = self.feed.key
        valid, _ = cdc.split_valid(batch, self.feed)
        new = history.distinct_changes(cdc.as_state_rows(valid, self.feed), self.feed)
        stored = self._stored(batch_id)
        if stored is None:
            changed = history.with_valid_to(new, self.feed)
        else:
            touched = stored.join(new.select(key).distinct(), key, "left_semi").select(*new.columns, history.VALID_TO)
            together = history.distinct_changes(touched.drop(history.VALID_TO).unionByName(new), self.feed)
            changed = history.with_valid_to(together, self.feed).subtract(touched)
        write_batch(changed, f"{self.root}/deltas", batch_id, skip_if_committed=False)
        if (batch_id + 1) % self.compact_every == 0:
            write_batch(self._stored(batch_id + 1), f"{self.root}/base", batch_id, skip_if_committed=False)

    def _stored(self, before: int | None = None) -> DataFrame | None:
        """The changes that count after all batches below ``before``, or after all."""
        bases = [b for b in committed_batches(self.spark, f"{self.root}/base") if before is None or b < before]
        start = bases[-1] if bases else -1
        later = [b for b in committed_batches(self.spark, f"{self.root}/deltas") if b > start and (before is None or b < before)]
        parts = [("base", bases[-1:]), ("deltas", later)]
        read = [self.spark.read.option("basePath", f"{self.root}/{name}").parquet(*[f"{self.root}/{name}/{BATCH}={b}" for b in batches])
                for name, batches in parts if batches]
        if not read:
            return None
        rows = read[0] if len(read) == 1 else read[0].unionByName(read[1])
        return one_per_key(rows, [self.feed.key, cdc.SEQ], [By(BATCH)]).drop(BATCH)

    def read_versions(self) -> DataFrame:
        """One row per version: key, payload, valid_from and valid_to (null for the current one)."""
        stored = self._stored()
        if stored is None:
            raise FileNotFoundError(f"no history under {self.root}")
        return history.versions(stored, self.feed)


BOOKS_CHANGE_HISTORY_SQL = """
WITH c AS (
  SELECT *, row_number() OVER (PARTITION BY book_id, row_time ORDER BY (row_status = 'DELETE') IS TRUE DESC,
           title DESC NULLS LAST, author DESC NULLS LAST, category DESC NULLS LAST, price DESC NULLS LAST) AS rn
  FROM book_changes WHERE book_id IS NOT NULL AND row_time IS NOT NULL),
v AS (SELECT *, lead(row_time) OVER (PARTITION BY book_id ORDER BY row_time) AS valid_to FROM c WHERE rn = 1)
SELECT book_id, title, author, category, price, row_time AS valid_from, valid_to
FROM v WHERE (row_status = 'DELETE') IS NOT TRUE
"""
