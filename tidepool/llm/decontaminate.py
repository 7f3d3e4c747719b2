"""Benchmark passages in training documents, found by a broadcast set of word n-grams.

Every run of 13 words of a benchmark item is a window; an item with fewer words is one
window.  Each window is filed under its longest word.  Documents are scanned word by
word against that broadcast set, and where a word is filed, the words around it are
compared with the window.  Only real hits leave the scan, so no text is shuffled.

A benchmark too large to broadcast meets the documents by the hash of whole windows: what is
shuffled for each place in a text is one number, and only texts with a hit are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents
from tidepool.workspace import read_table

WINDOW_WORDS = 13
#: Benchmark windows up to this number are broadcast (some 300 MB at most); the hashes of more are joined by a shuffle.
BROADCAST_WINDOWS = 1_000_000
#: A document is contaminated if benchmark windows cover at least this share of its words.
COVERED_SHARE = 0.05

#: What separates words: every ASCII character that is neither a digit nor a lower-case letter.
_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Filed for every document once, so that those without a hit come through; no word contains it.
_EVERY_ROW = "\x00"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """The text with A-Z in lower case and every other character as it is."""
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))


def normal_words(text: Column) -> Column:
    """Words of a text: runs of digits, letters a-z after lower-casing, and non-ASCII characters."""
    return F.array_remove(F.split(lower_ascii(F.coalesce(text.cast("string"), F.lit(""))), _GAP), "")


def windows(benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Distinct windows of the benchmark items: words, their number, the items, and the word they are filed under."""
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), normal_words(F.col("text")).alias("all"))
    items = items.where(F.size("all") > 0).withColumn("n", F.least(F.size("all"), F.lit(size)))
    starts = F.explode(F.sequence(F.lit(1), F.size("all") - F.col("n") + 1))
    grams = items.select("item_id", "all", "n", starts.alias("start")).select(
        "item_id", "n", F.slice("all", F.col("start"), F.col("n")).alias("gram"))
    longest = F.array_max(F.transform("gram", lambda w: F.length(w)))
    return (
        grams.groupBy("gram", "n").agg(F.collect_set("item_id").alias("items"))
        .withColumn("place", F.array_position(F.transform("gram", lambda w: F.length(w)), longest).cast("int"))
        .withColumn("filed", F.element_at("gram", F.col("place")))
    )


def _hits_by_word(rows: DataFrame, grams: DataFrame) -> DataFrame:
    """Windows found in each row by their filed word, with the windows broadcast; rows without a hit have nulls."""
    every = rows.sparkSession.range(1).select(
        F.array().cast("array<string>").alias("gram"), F.lit(0).alias("n"), F.array().cast("array<string>").alias("items"),
        F.lit(1).alias("place"), F.lit(_EVERY_ROW).alias("filed"))
    filed = F.broadcast(grams.unionByName(every).select(F.xxhash64("filed").alias("key"), "gram", "n", "items", "place"))
    each = rows.select("row", "doc_id", "text_hash", "words",
                       F.posexplode(F.concat("words", F.array(F.lit(_EVERY_ROW)))).alias("at", "word"))
    start = F.col("at") - F.col("place") + 2  # of the window, counted from 1
    same = (F.col("n") == 0) | (
        (start >= 1) & (F.slice("words", F.greatest(start, F.lit(1)), F.col("n")) == F.col("gram")))
    return each.join(filed, (F.xxhash64("word") == F.col("key")) & same).select(
        "row", "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.when(F.col("n") > 0, F.sequence(start, start + F.col("n") - 1)).alias("covered"), "items")


def _hits_by_window(rows: DataFrame, grams: DataFrame, size: int) -> DataFrame:
    """The same as ``_hits_by_word`` for any number of windows: their hashes are joined, then the words compared."""
    def hashes(n: int) -> Column:
        starts = F.when(F.size("words") >= n, F.sequence(F.lit(1), F.size("words") - n + 1)).otherwise(F.array().cast("array<int>"))
        return F.transform(starts, lambda i: F.struct(i.alias("start"), F.xxhash64(F.slice("words", i, n)).alias("key")))

    lengths = sorted(r.n for r in grams.select("n").distinct().collect())  # at most ``size`` numbers
    places = F.flatten(F.array(*[hashes(n) for n in lengths or [size]]))
    hits = rows.select("doc_id", "text_hash", F.explode(places).alias("place")).join(
        grams.select(F.xxhash64("gram").alias("key"), "gram", "n", "items"), F.col("place.key") == F.col("key")).select(
        F.col("doc_id").alias("_doc_id"), F.col("text_hash").alias("_text_hash"), F.col("place.start").alias("start"), "gram", "n", "items")
    same = (
        F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("text_hash") == F.col("_text_hash"))
        & (F.slice("words", F.col("start"), F.col("n")) == F.col("gram")))
    return rows.join(hits, same, "left").select(
        "row", "doc_id", "text_hash", F.size("words").cast("long").alias("n_words"),
        F.when(F.col("n") > 0, F.sequence("start", F.col("start") + F.col("n") - 1)).alias("covered"), "items")


def contamination(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS,
                  share: float = COVERED_SHARE, broadcast_windows: int = BROADCAST_WINDOWS) -> DataFrame:
    """How far benchmark windows cover each row of ``docs`` (columns doc_id and text).

    Returns doc_id, n_words, n_hit (words inside a window), n_items, items (sorted ids
    of the items whose windows occur), contaminated and text_hash, which tells rows
    with one doc_id apart.  Null texts have no words.  Repeated rows stay repeated.  An
    empty benchmark hits nothing, and neither do items without words.  The result is the
    same whether the windows are broadcast (up to ``broadcast_windows``) or not.
    """
    grams = windows(benchmark, size)
    rows = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col("doc_id"), F.xxhash64("text").alias("text_hash"),
        normal_words(F.col("text")).alias("words"))
    hits = _hits_by_word(rows, grams) if grams.count() <= broadcast_windows else _hits_by_window(rows, grams, size)
    found = hits.groupBy("row", "doc_id", "text_hash", "n_words").agg(
        F.flatten(F.collect_set("covered")).alias("covered"), F.flatten(F.collect_set("items")).alias("items"))
    return found.select(
        "doc_id", "n_words", F.size(F.array_distinct("covered")).cast("long").alias("n_hit"),
        F.array_sort(F.array_distinct("items")).alias("items"), "text_hash",
    ).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), "items",
        ((F.col("n_hit") > 0) & (F.col("n_hit") >= F.col("n_words") * F.lit(share).cast("decimal(6,4)"))).alias("contaminated"),
        "text_hash")


def without_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that benchmark passages cover to 5 percent or more."""
    bad = contamination(docs, benchmark).where("contaminated").select(
        F.col("doc_id").alias("__bad_id"), F.col("text_hash").alias("__bad_hash")).distinct()
    return docs.join(bad, F.col("doc_id").eqNullSafe(F.col("__bad_id")) & (F.xxhash64("text") == F.col("__bad_hash")), "left_anti")


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coverage of every document by passages of the ``benchmark`` table, with a digest of the items."""
    found = contamination(documents(spark, data_dir), read_table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items",
                        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")
