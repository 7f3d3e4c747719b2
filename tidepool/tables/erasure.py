"""Erase people from versioned tables for good, as data-protection requests ask for.

Deleting rows is not enough where older versions can still be read.  So after its rows are
gone, all earlier versions of a table expire, also if the current one held none of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.tables.versioned import VersionedTable


def _commit_and_expire(table: VersionedTable, key: str, requests: DataFrame, rows: DataFrame, parameters: dict) -> int:
    changed = table.read().join(requests, key, "left_semi").count()
    if changed:
        table.commit(rows, "ERASE", parameters=parameters)
    table.vacuum(retain_hours=0, enforce_retention=False)
    return changed


def erase_rows(table: VersionedTable, key: str, requests: DataFrame) -> int:
    """Delete the rows whose ``key`` is among ``requests``, in every version; returns their number.

    ``requests`` has the column ``key``; repeated and unknown keys are no error.  A second
    run finds nothing to change and commits no version.
    """
    requests = requests.select(key).distinct()
    return _commit_and_expire(table, key, requests, table.read().join(requests, key, "left_anti"), {"deleted_by": key})


def erase_key(table: VersionedTable, key: str, requests: DataFrame) -> int:
    """Set ``key`` to null where it is among ``requests``, in every version; returns the number of rows.

    The rows stay, so counts and sums over the table do not change.
    """
    requests = requests.select(key).distinct()
    current = table.read()
    marked = current.join(requests.select(F.col(key).alias("_erased")), F.col(key) == F.col("_erased"), "left")
    kept = F.when(F.col("_erased").isNull(), F.col(key)).alias(key)
    rows = marked.select(*[kept if c == key else F.col(c) for c in current.columns])
    return _commit_and_expire(table, key, requests, rows, {"cleared": key})
