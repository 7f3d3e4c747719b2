"""Keep one row per key, chosen by an explicit ordering.

The survivor is found with a grouped ``max`` (or ``min``) over a struct whose
leading fields are the ordering columns and whose last field is the whole row.
That is an aggregation, so Spark combines rows inside each map task before the
shuffle: a key holding a third of all rows is reduced to one row per task rather
than sent to a single task, which a ``row_number`` window would do.

Struct comparison puts nulls lowest.  A column whose nulls must rank highest gets
an ``isNull`` flag in front of it.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class By:
    """One ordering column and where its nulls rank."""

    column: str
    nulls_highest: bool = False


def one_per_key(df: DataFrame, keys: list[str], order: list[By], pick: str = "max") -> DataFrame:
    """One row per ``keys``: the row with the greatest (``max``) or least (``min``) ordering.

    Rows tied on the whole ordering must agree on all columns, or any of them is
    kept; adding every non-key column to ``order`` makes the choice deterministic.
    Output columns are those of ``df`` in their order.
    """
    parts = []
    for i, by in enumerate(order):
        c = F.col(by.column)
        if by.nulls_highest:
            parts.append(c.isNull().alias(f"_n{i}"))
        parts.append(c.alias(f"_o{i}"))
    row = F.struct(*[F.col(c) for c in df.columns]).alias("_row")
    ranked = F.struct(*parts, row)
    agg = F.max(ranked) if pick == "max" else F.min(ranked)
    return df.groupBy(*keys).agg(agg.alias("_best")).select("_best._row.*")
