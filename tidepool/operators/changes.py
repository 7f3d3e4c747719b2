"""Row changes as pure functions from DataFrames to a DataFrame.

``UPDATE``, ``DELETE`` and ``MERGE`` are not available on plain Parquet tables, so
each is expressed with DataFrame operations and the result is committed as a new
table version by ``tidepool.tables.versioned``.  Storing stays a separate step.

Rules shared by all of them:

- A predicate that is null leaves the row alone (update) or keeps it (delete).
- Assignments all see the old row and are cast to the column's type.
- Merge keys match only when equal and non-null; matches are detected with a
  presence flag from the join, never by testing a key for null.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Expr = Column | str


def _expr(e: Expr) -> Column:
    return F.expr(e) if isinstance(e, str) else e


def update_where(df: DataFrame, condition: Expr, assignments: dict[str, Expr]) -> DataFrame:
    """Set columns on rows where ``condition`` is true; one projection, no shuffle."""
    cond = _expr(condition)
    types = dict(df.dtypes)
    cols = []
    for name in df.columns:
        if name in assignments:
            new = _expr(assignments[name]).cast(types[name])
            cols.append(F.when(cond, new).otherwise(F.col(name)).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def delete_where(df: DataFrame, condition: Expr) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is null stay."""
    return df.where(~F.coalesce(_expr(condition), F.lit(False)))


def delete_all(df: DataFrame) -> DataFrame:
    """No rows, same schema."""
    return df.limit(0)


Side = Callable[[str], Column]
Rule = Callable[[Side, Side], Column]


def merge(
    target: DataFrame,
    source: DataFrame,
    keys: list[str],
    matched_condition: Rule | None = None,
    matched_set: dict[str, Rule] | None = None,
    insert_condition: Rule | None = None,
    insert: bool = True,
) -> DataFrame:
    """``MERGE INTO target USING source ON keys``.

    Rules are functions of ``(t, s)`` where ``t(name)`` and ``s(name)`` give the
    target's and source's column.  When matched and ``matched_condition`` holds,
    ``matched_set`` assigns columns; when the source row has no match and
    ``insert_condition`` (a rule on the source row only) holds or is absent, the source row is inserted with all
    target columns.  A target row that several source rows match stops the job with an
    error, because which of them should win is undefined; reduce the source per key first.

    Target rows go through a left join to the source, and inserts are the source
    rows of a left anti join to the target's keys.  Neither step shuffles more of
    the target than its join keys needs, and Spark can broadcast a small source;
    a full outer join would shuffle every target row.
    """
    t_cols = {c: f"__t_{c}" for c in target.columns}
    s_cols = {c: f"__s_{c}" for c in source.columns}
    t = target.select(*[F.col(c).alias(a) for c, a in t_cols.items()])
    s = source.select(*[F.col(c).alias(a) for c, a in s_cols.items()], F.lit(True).alias("__s"))
    cond = None
    for k in keys:
        part = F.col(t_cols[k]) == F.col(s_cols[k])
        cond = part if cond is None else cond & part

    def tcol(name: str) -> Column:
        return F.col(t_cols[name])

    def scol(name: str) -> Column:
        return F.col(s_cols[name])

    types = dict(target.dtypes)
    matched = F.col("__s").isNotNull()
    if matched_condition is not None:
        matched = matched & F.coalesce(matched_condition(tcol, scol), F.lit(False))
    out = []
    for name in target.columns:
        value = tcol(name)
        if matched_set and name in matched_set:
            value = F.when(matched, matched_set[name](tcol, scol).cast(types[name])).otherwise(value)
        out.append(value.alias(name))
    # One source row per key, with the number it stands for, so a match never doubles a target row.
    source_keys = [s_cols[k] for k in keys]
    per_key = (
        s.groupBy(*source_keys).agg(F.count(F.lit(1)).alias("__n"), F.first(F.struct(*s.columns)).alias("__row"))
        .select("__n", "__row.*"))
    single = F.when(F.col("__n") > 1, F.raise_error(F.lit("merge: several source rows match one target row")).cast("boolean"))
    updated = t.join(per_key, cond, "left").where(F.coalesce(single, F.lit(True))).select(*out)
    if not insert:
        return updated
    new_rows = s.join(t.select(*[t_cols[k] for k in keys]), cond, "left_anti")
    if insert_condition is not None:
        new_rows = new_rows.where(F.coalesce(insert_condition(tcol, scol), F.lit(False)))
    inserted = new_rows.select(
        *[(scol(c).cast(types[c]) if c in s_cols else F.lit(None).cast(types[c])).alias(c) for c in target.columns]
    )
    return updated.unionByName(inserted)


def merge_insert_only(
    target: DataFrame, source: DataFrame, keys: list[str], condition: Expr | None = None
) -> DataFrame:
    """Insert source rows that match no target row on ``keys`` and pass ``condition``.

    Written as a left anti join and a union: the target rows pass through
    untouched, and repeated unmatched source rows are each inserted.
    """
    candidates = source if condition is None else source.where(F.coalesce(_expr(condition), F.lit(False)))
    existing = target.select(*keys)
    new_rows = candidates.join(existing, keys, "left_anti").select(*target.columns)
    return target.unionByName(new_rows)
