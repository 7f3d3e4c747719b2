"""File streams with a remembered schema, and the storage helpers the stream jobs share.

A file stream needs its schema up front.  ``remembered_schema`` infers it once from
the files already present (as a batch read), stores it as JSON in a schema folder,
and returns the stored schema on every later run, so restarts never re-infer and
never change column types.  JSON fields are kept as text unless typing is asked
for, like an untyped ingest.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.json_profile import as_variant, declared_field, rescued_fields
from tidepool.workspace import file_system, path_exists


def remembered_schema(
    spark: SparkSession,
    schema_location: str,
    source: str,
    fmt: str,
    typed: bool = True,
    options: dict | None = None,
) -> T.StructType:
    """The stream's schema: stored at ``schema_location``, or inferred from ``source`` and stored."""
    stored = f"{schema_location.rstrip('/')}/schema"
    if path_exists(spark, stored):
        text = spark.read.text(stored).first().value
        return T.StructType.fromJson(json.loads(text))
    reader = spark.read.format(fmt).options(**(options or {}))
    if fmt == "json" and not typed:
        reader = reader.option("primitivesAsString", "true")
    schema = reader.load(source).schema
    spark.createDataFrame([(schema.json(),)], "value string").coalesce(1).write.text(stored)
    return schema


def file_stream(
    spark: SparkSession,
    source: str,
    fmt: str,
    schema: T.StructType,
    options: dict | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of the rows of new files under ``source``; each file is read once."""
    reader = spark.readStream.format(fmt).schema(schema).options(**(options or {}))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(source)


def rescuing_json_stream(
    spark: SparkSession, source: str, schema: T.StructType, rescue_column: str = "rescued_data"
) -> DataFrame:
    """A stream of JSON-lines files that loses no field when their shape changes.

    Fields of ``schema`` are parsed; one whose value has another JSON type is null.  Such
    fields and unknown ones are kept in ``rescue_column`` as a compact JSON object in file
    order, null if there are none.  A line that is not valid JSON is kept there as the
    field ``_invalid_line``.  Blank lines give no row.
    """
    line = F.col("value")
    declared = {f.name: f.dataType.simpleString() for f in schema.fields}
    invalid = F.when(as_variant(line).isNull(), F.to_json(F.struct(line.alias("_invalid_line"))))
    return spark.readStream.text(source).where(F.trim(line) != "").select(
        *[declared_field(line, name, type_).alias(name) for name, type_ in declared.items()],
        F.coalesce(rescued_fields(line, declared), invalid).alias(rescue_column),
        "_metadata",
    )


def with_arrival(df: DataFrame, time_column: str = "arrival_time", file_column: str = "source_file") -> DataFrame:
    """Stamp rows with the micro-batch's processing time and the path of their file."""
    return df.withColumns({time_column: F.current_timestamp(), file_column: F.col("_metadata.file_path")})


def drain(query) -> None:
    """Wait for a query started with an available-now or once trigger, and surface its error."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def batch_committed(spark: SparkSession, table_path: str, batch_id: int) -> bool:
    return path_exists(spark, f"{table_path}/batch_id={batch_id}/_SUCCESS")


def write_batch(df: DataFrame, table_path: str, batch_id: int, skip_if_committed: bool = True) -> bool:
    """Write one micro-batch's rows as the folder ``batch_id=N`` of a table.

    Readers see the table folder with a ``batch_id`` partition column.  A batch is first
    written to a hidden folder and its files are moved in when it is complete.  A replay
    of a committed batch is skipped, and one of a batch that was complete but only partly
    moved goes on with the same files.  So a stream over the table never sees a row twice,
    nor rows of an attempt that failed.  With ``skip_if_committed`` off, the folder is
    overwritten instead, which is for tables that no stream reads.
    Returns whether rows were written.
    """
    spark = df.sparkSession
    folder = f"{table_path}/batch_id={batch_id}"
    if not skip_if_committed:
        df.write.mode("overwrite").parquet(folder)
        return True
    if batch_committed(spark, table_path, batch_id):
        return False
    attempts = f"{table_path}/_attempts/{batch_id}"
    fs, complete = file_system(spark, f"{attempts}/*/_SUCCESS")
    found = sorted(status.getPath().getParent().toString() for status in fs.globStatus(complete) or [])
    attempt = found[0] if found else f"{attempts}/{uuid.uuid4().hex}"
    if not found:
        df.write.parquet(attempt)
    _move_files(spark, attempt, folder)
    return True


def _move_files(spark: SparkSession, source: str, target: str) -> None:
    """Move the files of a written folder into ``target``, its success mark last."""
    fs, source_path = file_system(spark, source)
    fs.mkdirs(file_system(spark, target)[1])
    names = [status.getPath().getName() for status in fs.listStatus(source_path)]
    for name in sorted(names, key=lambda n: (n == "_SUCCESS", n)):
        moved = file_system(spark, f"{target}/{name}")[1]
        if not fs.exists(moved) and not fs.rename(file_system(spark, f"{source}/{name}")[1], moved):
            raise OSError(f"cannot move {name} from {source} to {target}")


def committed_batches(spark: SparkSession, table_path: str) -> list[int]:
    """Batch numbers of the committed ``batch_id=N`` folders of a table (one glob listing)."""
    jvm = spark.sparkContext._jvm
    fs, _ = file_system(spark, table_path)
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(f"{table_path}/batch_id=*/_SUCCESS")) or []
    return sorted(int(status.getPath().getParent().getName().split("=", 1)[1]) for status in found)


def read_batches(spark: SparkSession, table_path: str, schema: T.StructType | None = None) -> DataFrame:
    """All committed batches of a per-batch table, without the ``batch_id`` column."""
    batches = committed_batches(spark, table_path)
    reader = spark.read.option("basePath", table_path)
    if schema is not None:
        reader = reader.schema(T.StructType(schema.fields + [T.StructField("batch_id", T.IntegerType())]))
    if not batches:
        if schema is None:
            raise FileNotFoundError(f"no committed batches under {table_path}")
        return spark.createDataFrame([], schema)
    return reader.parquet(*[f"{table_path}/batch_id={b}" for b in batches]).drop("batch_id")


# Snapshot folders written by this process; only these are removed when superseded.
_SNAPSHOTS_WRITTEN_HERE: set[str] = set()


def replace_snapshot(df: DataFrame, table_path: str, batch_id: int) -> None:
    """Replace a complete-mode table atomically for readers.

    The new contents go to ``batch_id=N``; readers take the newest committed
    folder, so they never see a half-written table.  The snapshot before it stays for
    readers that are still using it; older ones that this process wrote are removed.
    """
    spark = df.sparkSession
    folder = f"{table_path}/batch_id={batch_id}"
    df.write.mode("overwrite").parquet(folder)
    _SNAPSHOTS_WRITTEN_HERE.add(folder)
    for older in [b for b in committed_batches(spark, table_path) if b < batch_id][:-1]:
        old_folder = f"{table_path}/batch_id={older}"
        if old_folder in _SNAPSHOTS_WRITTEN_HERE:
            fs, p = file_system(spark, old_folder)
            fs.delete(p, True)
            _SNAPSHOTS_WRITTEN_HERE.discard(old_folder)


def read_snapshot(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest committed snapshot of a complete-mode table."""
    batches = committed_batches(spark, table_path)
    if not batches:
        raise FileNotFoundError(f"no snapshot under {table_path}")
    return spark.read.parquet(f"{table_path}/batch_id={batches[-1]}")
