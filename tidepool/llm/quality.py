"""Quality rules: documents whose characters or common words diverge from their language.

Every text is reduced to two histograms: its characters by class, and its words by which
common function word they are, if any.  A language's reference holds the median share of
each bin over all its documents, so odd documents do not shift it.  Documents too
far from the reference by Jensen-Shannon distance are rejected; texts too short for a
histogram to mean anything are not judged by it.  Texts that are too short or that mostly repeat themselves are rejected
in any case.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import WORD_GAP, documents, saved

MIN_WORDS = 50
#: Largest share of words inside repeated three-word windows, in percent.
MOST_REPEATED = 50
#: A document is rejected if its characters are this far from its language's (Jensen-Shannon distance, 0 to 1) ...
FOREIGN_CHARACTERS = 0.3
#: ... or if both its characters and its words are off by these.
ODD_CHARACTERS = 0.15
ODD_WORDS = 0.16

#: The most frequent function words of English, German, French and Spanish.
COMMON_WORDS = tuple(dict.fromkeys(
    "the of and to in a is that der die und den von zu das mit de la le et les des en un que el y los se por".split()))
#: Character classes that are rare in running text, as regular expressions; the others follow from the text's lengths.
RARE_CLASSES = {"upper": "[A-Z]", "digit": "[0-9]", "stop": "[.,;:!?'\"()-]", "symbol": r"[#*$%&|<>]"}


def _counted(values: Column, wanted: str) -> Column:
    return F.size(values) - F.size(F.array_remove(values, wanted))


def measures(docs: DataFrame) -> DataFrame:
    """Counts and histograms of every row of ``docs`` (columns doc_id, text and lang).

    ``characters`` and ``common`` are the histograms.  n_dup_lines counts lines that
    equal an earlier one, n_repeat_words the words inside three-word windows that the
    text holds twice or more.  A null text has no words.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select("doc_id", F.col("lang").cast("string").alias("lang"), text.alias("text"),
                       F.array_remove(F.split(text, WORD_GAP), "").alias("words"))
    triple = F.transform(
        F.slice("words", F.lit(1), F.greatest(F.size("words") - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get("words", i + 1), F.get("words", i + 2)))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    rows = rows.select(
        "doc_id", "lang", F.size("words").cast("long").alias("n_words"), F.length(F.array_join("words", "")).alias("word_chars"),
        F.length("text").alias("chars"), (F.octet_length("text") - F.length("text")).alias("foreign"),
        *[F.regexp_count("text", F.lit(pattern)).alias(name) for name, pattern in RARE_CLASSES.items()],
        lines.alias("lines"), triple.alias("triples"),
        F.filter("words", lambda word: word.isin(*COMMON_WORDS)).alias("hits"))
    placed = F.sort_array(F.transform("triples", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    has_repeat = F.size(F.array_distinct("triples")) < F.size("triples")
    rows = rows.withColumn("placed", F.when(has_repeat, placed)).drop("triples")
    beside = lambda j: F.coalesce(F.get("placed", j)["h"], F.lit(None))
    twice = F.filter("placed", lambda x, j: F.coalesce(x["h"] == beside(j - 1), F.lit(False)) | F.coalesce(x["h"] == beside(j + 1), F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    rare = [F.col(name) for name in RARE_CLASSES]
    letters = F.greatest(F.col("word_chars") - F.col("foreign") - sum(rare, F.lit(0)), F.lit(0))
    return rows.select(
        "doc_id", "lang", "n_words", F.col("word_chars").cast("long").alias("word_chars"),
        F.col("symbol").cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.col("placed").isNotNull(), F.size(covered)).otherwise(0).cast("long").alias("n_repeat_words"),
        F.array(letters, F.col("foreign"), F.col("chars") - F.col("word_chars"), *rare).cast("array<double>").alias("characters"),
        F.array(F.col("n_words") - F.size("hits"), *[_counted(F.col("hits"), word) for word in COMMON_WORDS])
        .cast("array<double>").alias("common"))


def _total(histogram: Column) -> Column:
    return F.aggregate(histogram, F.lit(0.0), lambda a, b: a + b)


def jensen_shannon(histogram: Column, reference: Column) -> Column:
    """Jensen-Shannon distance of two histograms with the same bins: 0 for equal shares, 1 for disjoint ones."""
    term = lambda p, m: F.when(p > 0, p * F.log2(p / m)).otherwise(0.0)
    parts = F.zip_with(histogram, reference, lambda p, q: term(p, (p + q) / 2) + term(q, (p + q) / 2))
    return F.sqrt(F.greatest(_total(parts) / 2, F.lit(0.0)))


def judge(docs: DataFrame) -> DataFrame:
    """Every row of ``docs`` (columns doc_id, text and lang) with its counts, distances and verdict.

    The references are made from all rows of ``docs`` that have enough words.  Rows with
    a null lang form a language of their own.  Repeated rows stay repeated.  Distances
    are null where a text is too short to be compared.
    """
    bins = {"characters": 3 + len(RARE_CLASSES), "common": 1 + len(COMMON_WORDS)}
    rows = saved(measures(docs)).withColumns({f"{h}_total": F.nullif(_total(F.col(h)), F.lit(0.0)) for h in bins})
    share_of = lambda total: lambda n: n / total
    rows = rows.withColumns({f"{h}_shares": F.transform(h, share_of(F.col(f"{h}_total"))) for h in bins})
    long_enough = F.col("n_words") >= MIN_WORDS
    references = rows.where(long_enough).groupBy(F.col("lang").alias("reference")).agg(*[
        F.array(*[F.percentile_approx(F.get(f"{h}_shares", F.lit(i)), 0.5) for i in range(n)]).alias(f"{h}_median")
        for h, n in bins.items()])
    rows = rows.join(references, F.col("lang").eqNullSafe(F.col("reference")), "left").withColumns({
        f"{h}_distance": F.when(long_enough, jensen_shannon(F.col(f"{h}_shares"), F.col(f"{h}_median"))) for h in bins})
    repeats = 100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")
    odd = (F.col("characters_distance") > FOREIGN_CHARACTERS) | (
        (F.col("characters_distance") > ODD_CHARACTERS) & (F.col("common_distance") > ODD_WORDS))
    usual = ~F.coalesce(odd, F.lit(False))
    return rows.withColumn("base_failed", ~long_enough | repeats).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & usual).alias("kept"), F.col("characters_distance").alias("character_distance"),
        F.col("common_distance").alias("word_distance"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict for every row of the ``documents`` table."""
    return judge(documents(spark, data_dir))
