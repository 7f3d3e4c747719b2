"""Versioned Parquet tables: numbered versions, history, time travel and restore.

Layout under the table folder:

- ``data/seg-<version>-<id>/``: the Parquet snapshot written by one commit.
- ``_history/``: one small Parquet file per commit with the version number, time,
  operation, row counts, schema and the snapshot folders that make up the version.

Updates, deletes and merges are plain Spark queries over the current version (see
``tidepool.operators.changes``) whose whole result is written as the next snapshot.  An
append adds a folder to those of the version before it, and a restore lists the folders
of the earlier version again, so neither copies old rows.  The highest version in the
history is the current one, and a commit counts from the moment its history row is
written.

A stream commits one version per micro-batch with ``commit_batch``; a batch delivered
again commits nothing.

Limits: one writer at a time, no isolation between concurrent writers.

Expiry (``vacuum``) marks versions as expired so reading them fails, and removes
the snapshot folders that this process itself wrote in this run.  Older folders
of expired versions are listed in the result for the storage's own lifecycle
rules, never removed by path.
"""

from __future__ import annotations

import datetime as dt
import json
import math
import time
import uuid

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators import changes
from tidepool.operators.diff import row_changes
from tidepool.workspace import file_system, path_exists

HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("version", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("operation", T.StringType()),
        T.StructField("mode", T.StringType()),
        T.StructField("num_rows", T.LongType()),
        T.StructField("segments", T.ArrayType(T.StringType())),
        T.StructField("schema", T.StringType()),
        T.StructField("parameters", T.StringType()),
        T.StructField("rows_added", T.LongType()),
        T.StructField("batch", T.LongType()),
    ]
)
EXPIRED_SCHEMA = T.StructType(
    [T.StructField("version", T.LongType()), T.StructField("timestamp", T.TimestampType())]
)

#: Default retention of superseded versions, and the smallest one allowed while the guard is on.
DEFAULT_RETENTION_HOURS = 168

#: Target size of files written by compaction and clustering.
TARGET_FILE_BYTES = 128 * 1024 * 1024

# Snapshot folders written by this process, the only ones ``vacuum`` may remove.
_SEGMENTS_WRITTEN_HERE: set[str] = set()


class VersionExpiredError(RuntimeError):
    """The requested version was expired by ``vacuum`` and cannot be read."""


class RetentionGuardError(ValueError):
    """An expiry asked for a retention shorter than the guard allows."""


class VersionedTable:
    """A Parquet table folder with numbered versions and a history."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._commit_cache: list | None = None
        self._expired_cache: set[int] | None = None

    def refresh(self) -> VersionedTable:
        """Forget cached metadata, to see commits made through another object."""
        self._commit_cache = None
        self._expired_cache = None
        return self

    # Metadata -----------------------------------------------------------------

    @property
    def _history_path(self) -> str:
        return f"{self.path}/_history"

    @property
    def _expired_path(self) -> str:
        return f"{self.path}/_expired"

    def _commits(self) -> list:
        if self._commit_cache is None:
            self._commit_cache = self._read_commits()
        return self._commit_cache

    def _read_commits(self) -> list:
        if not path_exists(self.spark, self._history_path):  # a table without history does not exist yet
            return []
        rows = self.spark.read.schema(HISTORY_SCHEMA).parquet(self._history_path)
        # Times are compared as microseconds, which mean the same in every time zone.
        return sorted(rows.withColumn("micros", F.unix_micros("timestamp")).collect(), key=lambda r: r.version)

    def exists(self) -> bool:
        return bool(self._commits())

    def current_version(self) -> int:
        commits = self._commits()
        if not commits:
            raise FileNotFoundError(f"no versioned table at {self.path}")
        return commits[-1].version

    def _commit_row(self, version: int):
        for row in self._commits():
            if row.version == version:
                return row
        raise ValueError(f"table {self.path} has no version {version}")

    def _expired_versions(self) -> set[int]:
        if self._expired_cache is None:
            self._expired_cache = self._read_expired()
        return self._expired_cache

    def _read_expired(self) -> set[int]:
        if not path_exists(self.spark, self._expired_path):
            return set()
        return {r.version for r in self.spark.read.schema(EXPIRED_SCHEMA).parquet(self._expired_path).collect()}

    # Reads --------------------------------------------------------------------

    def read(self, version: int | None = None) -> DataFrame:
        """The rows of ``version``, or of the current version."""
        row = self._commits()[-1] if version is None else self._commit_row(version)
        if row.version in self._expired_versions():
            raise VersionExpiredError(f"version {row.version} of {self.path} was expired")
        schema = T.StructType.fromJson(json.loads(row.schema))
        return self.spark.read.schema(schema).parquet(*row.segments)

    def history(self) -> DataFrame:
        """One row per commit: version, timestamp, operation, mode, num_rows, parameters, rows_added, batch.

        ``rows_added`` counts the rows the commit itself wrote; ``batch`` is the number of
        the micro-batch that a stream committed, null for other writes.
        """
        return (
            self.spark.read.schema(HISTORY_SCHEMA)
            .parquet(self._history_path)
            .select("version", "timestamp", "operation", "mode", "num_rows", "parameters", "rows_added", "batch")
        )

    def segments(self, version: int | None = None) -> list[str]:
        row = self._commits()[-1] if version is None else self._commit_row(version)
        return list(row.segments)

    def parameters(self, version: int | None = None) -> dict:
        """What the commit of ``version`` recorded beside its rows."""
        row = self._commits()[-1] if version is None else self._commit_row(version)
        return json.loads(row.parameters)

    def files(self, version: int | None = None) -> DataFrame:
        """The data files of a version: path and length, listed without reading content."""
        return (
            self.spark.read.format("binaryFile")
            .option("pathGlobFilter", "*.parquet")
            .load(self.segments(version))
            .select("path", "length", "modificationTime")
        )

    def row_changes(self, keys: list[str], first: int, last: int) -> DataFrame:
        """The rows that versions ``first`` to ``last`` changed, each against the version before it.

        Returns version, change (``insert``, ``delete``, ``update_preimage`` or
        ``update_postimage``) and the table's columns; see ``tidepool.operators.diff``.
        """
        feed = None
        for version in range(first, last + 1):
            changed = row_changes(self.read(version - 1), self.read(version), keys).withColumn("version", F.lit(version).cast("long"))
            feed = changed if feed is None else feed.unionByName(changed)
        return feed.select("version", "change", *self.read(last).columns)

    def detail(self) -> DataFrame:
        """format, num_files, size_in_bytes and num_rows of the current version."""
        row = self._commits()[-1]
        stats = self.files().agg(F.count(F.lit(1)).alias("num_files"), F.sum("length").alias("size_in_bytes"))
        return stats.select(
            F.lit("parquet").alias("format"),
            F.col("num_files").cast("bigint").alias("num_files"),
            F.coalesce(F.col("size_in_bytes"), F.lit(0)).cast("bigint").alias("size_in_bytes"),
            F.lit(row.num_rows).cast("bigint").alias("num_rows"),
        )

    # Writes -------------------------------------------------------------------

    def _write_segment(self, df: DataFrame, version: int) -> tuple[str, int]:
        segment = f"{self.path}/data/seg-{version:06d}-{uuid.uuid4().hex[:8]}"
        counter = Observation(f"rows_{uuid.uuid4().hex[:8]}")
        df.observe(counter, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(segment)
        _SEGMENTS_WRITTEN_HERE.add(segment)
        return segment, int(counter.get["n"])

    def _append_history(self, version, operation, mode, num_rows, segments, schema, parameters, previous, rows_added=0, batch=None):
        micros = max(time.time_ns() // 1000, 0 if previous is None else previous.micros or 0)
        values = (version, _instant(micros), operation, mode, num_rows, segments, schema.json(),
                  json.dumps(parameters or {}), rows_added, batch)
        self.spark.createDataFrame([values], HISTORY_SCHEMA).coalesce(1).write.mode("append").parquet(
            self._history_path
        )
        if self._commit_cache is not None:
            self._commit_cache = self._commit_cache + [Row(**dict(zip(HISTORY_SCHEMA.names, values)), micros=micros)]

    def commit(
        self,
        df: DataFrame,
        operation: str,
        mode: str = "overwrite",
        parameters: dict | None = None,
        check_schema: bool = True,
        batch: int | None = None,
    ) -> int:
        """Write ``df`` as the next version and record it; returns the version number.

        ``mode`` is ``overwrite`` (the version holds only ``df``) or ``append`` (the
        previous version's rows plus ``df``).  With ``check_schema`` the columns
        must match the current version by count; appends match them by position
        and cast to the table's types.
        """
        commits = self._commits()
        previous = commits[-1] if commits else None
        version = 0 if previous is None else previous.version + 1
        schema = df.schema
        if previous is not None and check_schema:
            current = T.StructType.fromJson(json.loads(previous.schema))
            if len(df.columns) != len(current.fields):
                raise ValueError(
                    f"column count mismatch writing {self.path}: table has {len(current.fields)} "
                    f"columns, data has {len(df.columns)}"
                )
            df = df.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(df.columns, current.fields)])
            schema = current
        segment, added = self._write_segment(df, version)
        rows = added
        if mode == "append" and previous is not None:
            segments = list(previous.segments) + [segment]
            rows += previous.num_rows
        else:
            segments = [segment]
        self._append_history(version, operation, mode, rows, segments, schema, parameters, previous, added, batch)
        return version

    def commit_batch(self, df: DataFrame, batch: int) -> int | None:
        """Append the rows of one micro-batch as a version marked with its number.

        Returns the new version, or None if the batch was committed before: a stream that
        stopped between its write and its checkpoint delivers the batch again.
        """
        if any(row.batch == batch for row in self._commits()):
            return None
        return self.commit(df, "STREAMING UPDATE", mode="append", check_schema=self.exists(), batch=batch)

    @classmethod
    def create(cls, spark: SparkSession, path: str, df: DataFrame, operation: str = "WRITE") -> VersionedTable:
        """A new table at ``path`` whose version 0 holds ``df``."""
        table = cls(spark, path)
        if table.exists():
            raise FileExistsError(f"a versioned table already exists at {path}")
        table.commit(df, operation, check_schema=False)
        return table

    def update(self, condition, assignments: dict) -> int:
        """Set columns on the rows where ``condition`` is true."""
        return self.commit(changes.update_where(self.read(), condition, assignments), "UPDATE", parameters={"predicate": str(condition)})

    def delete(self, condition) -> int:
        """Remove the rows where ``condition`` is true."""
        return self.commit(changes.delete_where(self.read(), condition), "DELETE", parameters={"predicate": str(condition)})

    def delete_all(self) -> int:
        return self.commit(changes.delete_all(self.read()), "DELETE", parameters={"predicate": "true"})

    def restore(self, version: int) -> int:
        """Make an earlier version current.  No data is copied: the new version lists
        the earlier version's folders."""
        row = self._commit_row(version)
        if version in self._expired_versions():
            raise VersionExpiredError(f"version {version} of {self.path} was expired")
        previous = self._commits()[-1]
        schema = T.StructType.fromJson(json.loads(row.schema))
        self._append_history(previous.version + 1, "RESTORE", "overwrite", row.num_rows, list(row.segments),
                             schema, {"version": version}, previous)
        return previous.version + 1

    # Maintenance ---------------------------------------------------------------

    def _target_files(self, target_file_bytes: int) -> tuple[int, int]:
        stats = self.files().agg(F.count(F.lit(1)).alias("n"), F.sum("length").alias("b")).first()
        files, size = int(stats.n), int(stats.b or 0)
        return files, max(1, math.ceil(size / target_file_bytes))

    def compact(self, target_file_bytes: int = TARGET_FILE_BYTES) -> int:
        """Rewrite the current version into fewer, larger files; rows are unchanged.

        ``coalesce`` merges read partitions without a shuffle, and the file count
        never grows: it is at most the current count.
        """
        files, wanted = self._target_files(target_file_bytes)
        n = max(1, min(files, wanted))
        return self.commit(self.read().coalesce(n), "OPTIMIZE", parameters={"target_files": n})

    def cluster(self, column: str, target_file_bytes: int = TARGET_FILE_BYTES, num_files: int | None = None) -> int:
        """Rewrite the current version range-partitioned and sorted by ``column``.

        Files then hold non-overlapping ranges of ``column``, so a filter on it skips
        files by their Parquet statistics.  A hash of the whole row is the second
        range key: a value holding a large share of the rows is spread over several
        files instead of one task, and the split is the same on every retry.
        """
        current = self.read()
        if num_files is None:
            _, num_files = self._target_files(target_file_bytes)
        spread = F.xxhash64(*[F.col(c) for c in current.columns])
        clustered = current.repartitionByRange(num_files, F.col(column), spread).sortWithinPartitions(column)
        return self.commit(clustered, "OPTIMIZE", parameters={"zorder_by": column, "files": num_files})

    def vacuum(self, retain_hours: float = DEFAULT_RETENTION_HOURS, enforce_retention: bool = True) -> dict:
        """Expire versions superseded longer ago than ``retain_hours``.

        Refused below the default retention while ``enforce_retention`` is on.  The
        current version is never expired.  Returns the expired versions, the
        segments removed and the segments left in place.
        """
        if enforce_retention and retain_hours < DEFAULT_RETENTION_HOURS:
            raise RetentionGuardError(
                f"retention of {retain_hours} hours is below the {DEFAULT_RETENTION_HOURS} hour guard; "
                "pass enforce_retention=False to expire recent versions"
            )
        commits = self._commits()
        now = time.time_ns() // 1000
        cutoff = now - retain_hours * 3_600_000_000
        already = self._expired_versions()
        expire = []
        for older, newer in zip(commits, commits[1:]):
            if older.version not in already and newer.micros <= cutoff:
                expire.append(older.version)
        kept = {e for row in commits if row.version not in already and row.version not in expire for e in row.segments}
        if expire:
            rows = [(v, _instant(now)) for v in expire]
            self.spark.createDataFrame(rows, EXPIRED_SCHEMA).coalesce(1).write.mode("append").parquet(
                self._expired_path
            )
            self._expired_cache = already | set(expire)
        removed, left = [], []
        for folder in sorted({e for row in commits if row.version in expire for e in row.segments} - kept):
            gone = folder in _SEGMENTS_WRITTEN_HERE and _remove_folder(self.spark, folder)
            (removed if gone else left).append(folder)
        return {"expired_versions": expire, "removed_segments": removed, "left_segments": left}

    def readable(self, version: int) -> bool:
        """Whether ``version`` can still be read."""
        try:
            self.read(version).schema
            return version not in self._expired_versions()
        except VersionExpiredError:
            return False


def _instant(micros: int) -> dt.datetime:
    """Microseconds since 1970 as a time that carries its zone."""
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=micros)


def _remove_folder(spark: SparkSession, folder: str) -> bool:
    """Delete a snapshot folder that this process wrote, through the Hadoop file system API."""
    fs, hadoop_path = file_system(spark, folder)
    return bool(fs.delete(hadoop_path, True))
