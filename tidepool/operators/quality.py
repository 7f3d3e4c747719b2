"""Data-quality rules (expectations) with three actions: drop, warn and fail.

Every rule is counted on every row before any row is dropped; a rule whose
predicate is null counts as a violation.  Counting rides on the write itself
through ``DataFrame.observe``, so it costs no extra pass over the data.  A
failing rule is checked with one aggregation before anything is written, so the
target stays unchanged.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

DROP, WARN, FAIL = "drop", "warn", "fail"

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("run", T.StringType()),
        T.StructField("dataset", T.StringType()),
        T.StructField("batch", T.LongType()),
        T.StructField("rule", T.StringType()),
        T.StructField("passed", T.LongType()),
        T.StructField("failed", T.LongType()),
    ]
)


@dataclass(frozen=True)
class Expectation:
    """A named rule: rows must satisfy ``condition``; ``action`` says what a violation does."""

    name: str
    condition: Column
    action: str = DROP

    def holds(self) -> Column:
        return F.coalesce(self.condition, F.lit(False))


class ExpectationFailed(RuntimeError):
    """A rule with the fail action was violated; nothing was written."""

    def __init__(self, dataset: str, rule: str, batch: int, failed: int):
        super().__init__(f"rule {rule} of {dataset} failed on {failed} rows in batch {batch}; update rejected")
        self.dataset, self.rule, self.batch, self.failed = dataset, rule, batch, failed


def _metrics(expectations: list[Expectation]) -> list[Column]:
    cols = []
    for e in expectations:
        cols.append(F.count_if(e.holds()).alias(f"{e.name}__passed"))
        cols.append(F.count_if(~e.holds()).alias(f"{e.name}__failed"))
    return cols


def observe_expectations(df: DataFrame, expectations: list[Expectation]) -> tuple[DataFrame, Observation]:
    """Attach the rule counters to ``df`` and apply the drop rules.

    Returns the rows to write and the observation, filled once they are written.
    """
    observation = Observation(f"expectations_{uuid.uuid4().hex[:8]}")
    observed = df.observe(observation, *_metrics(expectations))
    for e in expectations:
        if e.action == DROP:
            observed = observed.where(e.holds())
    return observed, observation


def check_fail_rules(df: DataFrame, expectations: list[Expectation], dataset: str, batch: int) -> dict:
    """Count every rule in one aggregation; raise if a fail rule is violated."""
    row = df.agg(*_metrics(expectations)).first().asDict()
    for e in expectations:
        if e.action == FAIL and row[f"{e.name}__failed"]:
            raise ExpectationFailed(dataset, e.name, batch, row[f"{e.name}__failed"])
    return row


def rule_counts(df: DataFrame, expectations: list[Expectation], by: Column) -> DataFrame:
    """Passed and failed counts of every rule per value of ``by``: (batch, rule, passed, failed).

    One aggregation per group, then the rule columns are unpivoted into rows.
    """
    counts = df.groupBy(by.alias("batch")).agg(*_metrics(expectations))
    pairs = ", ".join(f"'{e.name}', `{e.name}__passed`, `{e.name}__failed`" for e in expectations)
    return counts.select(
        F.col("batch").cast("bigint").alias("batch"),
        F.expr(f"stack({len(expectations)}, {pairs}) AS (rule, passed, failed)"),
    )


def event_rows(spark: SparkSession, run: str, dataset: str, counts: list) -> DataFrame:
    """Event rows (run, dataset, batch, rule, passed, failed) from collected rule counts."""
    rows = [(run, dataset, c.batch, c.rule, int(c.passed), int(c.failed)) for c in counts]
    return spark.createDataFrame(rows, EVENT_SCHEMA)
