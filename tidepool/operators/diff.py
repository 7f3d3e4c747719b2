"""Row-level difference between two states of a table.

The states are compared by whole rows, as multisets: a row counts up on one side and down
on the other, and what does not cancel out was removed or added.  That is one aggregation,
which treats nulls as equal and does not care about repeated rows.  Only the changed rows
are then looked at per key, to tell an update from a delete or an insert.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DELETE, INSERT, BEFORE, AFTER = "delete", "insert", "update_preimage", "update_postimage"


def row_changes(before: DataFrame, after: DataFrame, keys: list[str]) -> DataFrame:
    """The rows that differ between ``before`` and ``after``, with a column ``change``.

    A key with rows removed and rows added was updated: its old rows are
    ``update_preimage`` and its new ones ``update_postimage``.  Other removed rows are
    ``delete``, other added rows ``insert``.  Rows found on both sides give nothing, also
    if they stand elsewhere or repeat equally often.  Both inputs need the same columns, of
    types that can be grouped.  A null key is a key like any other.
    """
    columns = before.columns
    sides = before.withColumn("_n", F.lit(-1)).unionByName(after.withColumn("_n", F.lit(1)))
    changed = sides.groupBy(*columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    of_key = Window.partitionBy(*keys)
    updated = (F.min("_n").over(of_key) < 0) & (F.max("_n").over(of_key) > 0)
    removed = F.col("_n") < 0
    change = (F.when(updated, F.when(removed, BEFORE).otherwise(AFTER)).otherwise(F.when(removed, DELETE).otherwise(INSERT)))
    named = changed.withColumn("change", change)
    return named.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n").cast("int")))).select("change", *columns)
