"""Change-data-capture: fold a feed of keyed changes into the current rows.

Rules:

- Rows with a null key or a null sequence are rejected (quarantined).
- Per key the change with the greatest sequence wins; on a tie a delete wins,
  then the greatest payload (struct order, nulls lowest), so the result never
  depends on arrival order.
- A winning delete removes the key, but the delete stays in the state as a
  tombstone with its sequence, so an older change arriving later cannot revive
  the key.  Readers see the state without tombstones and control columns.

The fold is an aggregation (``max`` of a struct per key), so Spark combines the
changes of a hot key inside each task before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.dedupe import By, one_per_key

SEQ, DELETED = "_sequence", "_deleted"


@dataclass(frozen=True)
class ChangeFeed:
    """How a feed's columns are read: key, sequence, status and the delete marker."""

    key: str
    sequence: str
    status: str
    payload: list[str]
    delete_value: str = "DELETE"
    sequence_type: str = "timestamp"
    except_columns: list[str] = field(default_factory=list)

    def is_delete(self) -> Column:
        return F.coalesce(F.col(self.status) == F.lit(self.delete_value), F.lit(False))


def split_valid(changes: DataFrame, feed: ChangeFeed) -> tuple[DataFrame, DataFrame]:
    """(changes with a key and a usable sequence, rejected rows)."""
    seq = F.col(feed.sequence).try_cast(feed.sequence_type)
    ok = F.col(feed.key).isNotNull() & seq.isNotNull()
    return changes.where(ok), changes.where(~ok)


def as_state_rows(valid: DataFrame, feed: ChangeFeed) -> DataFrame:
    """Changes in state form: key, payload, sequence and the delete flag."""
    return valid.select(
        feed.key,
        *feed.payload,
        F.col(feed.sequence).try_cast(feed.sequence_type).alias(SEQ),
        feed.is_delete().alias(DELETED),
    )


def fold(state_rows: DataFrame, feed: ChangeFeed) -> DataFrame:
    """One state row per key: the winning change by sequence, delete flag, payload."""
    order = [By(SEQ), By(DELETED)] + [By(c) for c in feed.payload]
    return one_per_key(state_rows, [feed.key], order, pick="max")


def apply_changes(prior_state: DataFrame | None, changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """The next state from the previous one and a batch of valid changes."""
    batch = as_state_rows(changes, feed)
    combined = batch if prior_state is None else prior_state.unionByName(batch)
    return fold(combined, feed)


def current_rows(state: DataFrame, feed: ChangeFeed) -> DataFrame:
    """The live rows of a state: tombstones hidden, control columns dropped."""
    return state.where(~F.col(DELETED)).select(feed.key, *feed.payload)


def apply_all(changes: DataFrame, feed: ChangeFeed) -> DataFrame:
    """The current rows after applying a whole feed at once."""
    valid, _ = split_valid(changes, feed)
    return current_rows(apply_changes(None, valid, feed), feed)


#: The book change feed: keyed by book_id, sequenced by row_time, deletes marked 'DELETE'.
BOOK_CHANGES = ChangeFeed(
    key="book_id",
    sequence="row_time",
    status="row_status",
    payload=["title", "author", "category", "price"],
)
