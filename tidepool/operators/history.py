"""Validity intervals of a change feed: one row per version of a key, with its time span.

Each change of a key starts a version, which ends where the key's next change begins.  The
next change is looked up in two steps, so that a key holding a large share of all changes
is never sorted in one task: first among the changes of the same day, then, for the last
change of a day, among the first changes of the key's later days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidepool.operators.cdc import DELETED, SEQ, ChangeFeed, as_state_rows, split_valid
from tidepool.operators.dedupe import By, one_per_key

VALID_TO = "_valid_to"


def distinct_changes(state_rows: DataFrame, feed: ChangeFeed) -> DataFrame:
    """One row per key and time: of changes at the same time a delete wins, then the greatest payload."""
    return one_per_key(state_rows, [feed.key, SEQ], [By(DELETED)] + [By(c) for c in feed.payload])


def with_valid_to(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """``changes`` (one per key and time) with the time of the key's next change, null if none follows."""
    days = changes.withColumn("_day", F.date_trunc("day", SEQ))
    first = days.groupBy(feed.key, "_day").agg(F.min(SEQ).alias("_first"))
    later = first.select(feed.key, "_day", F.lead("_first").over(Window.partitionBy(feed.key).orderBy("_day")).alias("_later"))
    same_day = F.lead(SEQ).over(Window.partitionBy(feed.key, "_day").orderBy(SEQ))
    return days.withColumn("_next", same_day).join(later, [feed.key, "_day"]).select(
        *changes.columns, F.coalesce("_next", "_later").alias(VALID_TO))


def versions(intervals: DataFrame, feed: ChangeFeed) -> DataFrame:
    """The versions among changes with their ends: deletes only end a version and give no row."""
    return intervals.where(~F.col(DELETED)).select(
        feed.key, *feed.payload, F.col(SEQ).alias("valid_from"), F.col(VALID_TO).alias("valid_to"))


def change_history(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """All versions of a whole feed at once.  Changes without key or time take no part."""
    valid, _ = split_valid(changes, feed)
    return versions(with_valid_to(distinct_changes(as_state_rows(valid, feed), feed), feed), feed)
