"""Helpers shared by the text operators: words, bounded memos and saved intermediates.

A word is a maximal run of characters other than the ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return).  That is exactly
what ``bytes.split()`` yields on UTF-8 text, which is why the Python operators work
on bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.workspace import read_table, shared_root

#: Java regular expression of the separators between words.
WORD_GAP = r"[\x20\x09-\x0D]+"
WHITE_SPACE = b" \t\n\r\x0b\x0c"


class Memo(dict):
    """A dictionary that computes missing values and never holds more than ``limit`` of them.

    When it is full it starts again from empty, so the memory of a task stays bounded
    while frequent keys come back at once.
    """

    def __init__(self, compute: Callable, limit: int = 400_000):
        super().__init__()
        self.compute = compute
        self.limit = limit

    def __missing__(self, key):
        if len(self) >= self.limit:
            self.clear()
        value = self.compute(key)
        self[key] = value
        return value


def saved(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, with its lineage cut.

    The files are in storage that all executors share, so the loss of an executor
    costs nothing, and later steps do not compute the rows again.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of ``data_dir``."""
    return read_table(spark, data_dir, "documents")


def partitions_of(spark: SparkSession) -> int:
    """Number of partitions for explicit repartitioning: the session's shuffle setting."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def utf8(column: pa.Array) -> list[bytes | None]:
    """The UTF-8 bytes of each string of an Arrow column, without decoding them."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    kind = pa.large_binary() if pa.types.is_large_string(column.type) else pa.binary()
    return column.cast(kind).to_pylist()


def slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds the memory of what is made from one."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def remainder_of_id(divisor: int, column: str = "doc_id"):
    """``crc32`` of the id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")) % divisor
