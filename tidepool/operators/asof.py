"""Look up the version of a row that was valid at the time of an event.

A join on the key alone would compare every event of a key with every version of it, which
grows with the square of a busy key.  So time is divided into periods, each version is
listed once for every period it reaches into, and events meet only the versions of their
own period.  Versions of one key do not overlap, so a key has at most one row per period
more than it has versions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.timeparts import SECONDS_PER_DAY, epoch_of

PERIOD_DAYS = 7


def valid_at(events: DataFrame, versions: DataFrame, key: str, at: str, found: str = "found",
             times: DataFrame | None = None, period_days: int = PERIOD_DAYS) -> DataFrame:
    """``events`` with the columns of the version of ``key`` that was valid at the time ``at``.

    ``versions`` has the key, ``valid_from`` (included; null: since ever) and ``valid_to``
    (excluded; null: until now); those of one key must not overlap.  Every event gives one
    row: ``found`` is false and the other columns are null if its key had no version then,
    or if key or time is null.  Apart from the key, both inputs need different column names.
    ``times`` is a cheaper source of a column ``at`` that spans the times of all events; it
    saves computing costly events twice.
    """
    def period(time: Column) -> Column:
        return F.floor(epoch_of(time) / F.lit(period_days * SECONDS_PER_DAY))

    # Only periods that hold events are listed, however long a version lasted.
    first, last = (events if times is None else times).agg(F.min(period(F.col(at))), F.max(period(F.col(at)))).first()
    payload = [c for c in versions.columns if c not in (key, "valid_from", "valid_to")]
    reach = versions.select(
        F.col(key).alias("_key"), "valid_from", "valid_to", *payload,
        F.greatest(period(F.col("valid_from")), F.lit(first).cast("long")).alias("_first"),
        F.least(period(F.col("valid_to")), F.lit(last).cast("long")).alias("_last"))
    listed = reach.where("_first <= _last").withColumn("_period", F.explode(F.sequence("_first", "_last")))
    same = (
        (F.col(key) == F.col("_key")) & (period(F.col(at)) == F.col("_period"))
        & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col(at)))
        & (F.col("valid_to").isNull() | (F.col(at) < F.col("valid_to"))))
    return events.join(listed, same, "left").select(
        *[events[c] for c in events.columns], F.col("_key").isNotNull().alias(found), *payload)
