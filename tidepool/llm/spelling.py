"""Spelling variants: words one edit apart, each led to the common form it varies.

Two words are near if one inserted, deleted or replaced letter turns one into the other.
A near pair has letter counts at a squared distance of at most two.  For a block of
words, one NumPy product of the matrices of letter counts (a Gram matrix) gives all these
distances at once; only pairs at a distance of two or less have their letters compared.

Near words have the same length or adjacent ones, so a block holds the words of one
length and the next.  One edit also leaves one half of the shorter word untouched, so
the words of a block share a first or a last half.  That makes the blocks small and
finds each pair exactly once.  Blocks with very many words are cut: each cut holds a part
of the shorter words and meets all words of the block.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidepool.llm.common import partitions_of, saved, utf8

MIN_LETTERS = 7
MIN_COUNT = 2
#: A common form occurs at least this many times as often as its variant.
FORM_RATIO = 10
#: Words of one block that are compared in one group; larger blocks are cut.
BLOCK = 20_000
#: Different words that a task counts before it hands them on.
COUNTED = 400_000
#: Side of the squares in which a Gram matrix is computed.
TILE = 2048
#: Column of each letter in a matrix of letter counts: none for the padding, one for each of a to z, five for the rest.
_COLUMN = np.array([0 if c == 0 else c - 96 if 97 <= c <= 122 else 27 + c % 5 for c in range(256)])


def word_counts(docs: DataFrame, min_letters: int = MIN_LETTERS) -> DataFrame:
    """(word, n) for all maximal runs of Latin letters of at least ``min_letters``, A-Z in lower case."""
    runs = re.compile(f"[a-zÀ-ÿ]{{{min_letters},}}")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def table():
            return pa.record_batch([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

        for batch in batches:
            for text in utf8(batch.column(0)):
                if text:
                    counts.update(runs.findall(text.lower().decode()))
                if len(counts) > COUNTED:
                    yield table()
                    counts.clear()
        yield table()

    rows = docs.select(F.col("text").cast("string")).mapInArrow(run, "word string, n long")
    return rows.groupBy("word").agg(F.sum("n").alias("n"))


def _in_blocks(words: DataFrame) -> DataFrame:
    """(block, size, last_half, short, word, n): each word in the blocks of its own length and the one before."""
    length = F.length("word")

    def place(short, last_half):
        size = length if short else length - 1
        half = F.floor(size / 2).cast("int")
        shared = F.substring("word", -(size - half), size - half) if last_half else F.substring("word", F.lit(1), half)
        return F.struct(F.xxhash64(size, F.lit(last_half), shared).alias("block"), size.alias("size"),
                        F.lit(last_half).alias("last_half"), F.lit(short).alias("short"))

    places = F.array(*(place(short, last_half) for short in (True, False) for last_half in (False, True)))
    return words.select(F.explode(places).alias("p"), "word", "n").select("p.*", "word", "n")


def letter_counts(letters: np.ndarray) -> np.ndarray:
    """How often each letter stands in each row; rare letters share a column, which only lowers distances."""
    cells = np.arange(len(letters))[:, None] * 32 + _COLUMN[letters]
    counts = np.bincount(cells.ravel(), minlength=len(letters) * 32).reshape(-1, 32).astype(np.float32)
    counts[:, 0] = 0
    return counts


def near_pairs(short: list[str], others: list[str], last_half: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Indexes (i, j) of near words among ``short``, all of one length, and ``others``, of that length or one more.

    Of two words of one length only the order ``short[i] < others[j]`` is given.  With
    ``last_half``, pairs that agree in their first half too are left to that half's block.
    """
    size = len(short[0])
    half = size // 2
    letters = lambda words, width: np.frombuffer(
        b"".join(w.encode("latin-1").ljust(width, b"\0") for w in words), np.uint8).reshape(len(words), width)
    a, b = letters(short, size), letters(others, size + 1)
    longer = b[:, size] > 0
    ca, cb = letter_counts(a), letter_counts(b)
    na, nb = (ca * ca).sum(1), (cb * cb).sum(1)
    for i0 in range(0, len(a), TILE):
        for j0 in range(0, len(b), TILE):
            far = na[i0 : i0 + TILE, None] + nb[j0 : j0 + TILE] - 2 * (ca[i0 : i0 + TILE] @ cb[j0 : j0 + TILE].T)
            i, j = np.nonzero(far <= 2)
            i, j = i + i0, j + j0
            for start in range(0, len(i), 100_000):
                x, y = i[start : start + 100_000], j[start : start + 100_000]
                ahead, behind = a[x] == b[y, :size], a[x] == b[y, 1:]
                first = np.logical_and.accumulate(ahead, 1).sum(1)
                last = np.logical_and.accumulate(behind[:, ::-1], 1).sum(1)
                other = (~ahead).argmax(1)
                replaced = ~longer[y] & ((~ahead).sum(1) == 1) & (a[x, other] < b[y, other])
                near = np.where(longer[y], first + last >= size, replaced)
                if last_half:
                    near &= first < half
                yield x[near], y[near]


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Both directions of every near pair, from rows that come sorted by group, the group's own words first."""

    def pairs(home: list[tuple], rows: list[tuple]) -> Iterator[pa.RecordBatch]:
        if len(rows) < 2 and home == rows:
            return
        for i, j in near_pairs([r[4] for r in home], [r[4] for r in rows], home[0][2]):
            if len(i):
                sides = [home[k] for k in i], [rows[k] for k in j]
                a, b = sides[0] + sides[1], sides[1] + sides[0]
                yield pa.record_batch([pa.array([r[4] for r in a]), pa.array([r[4] for r in b]), pa.array([r[5] for r in b], pa.int64())],
                                      ["word", "other", "other_n"])

    group, home, rows = None, [], []
    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if row[:3] != group:
                if rows:
                    yield from pairs(home, rows)
                group, home, rows = row[:3], [], []
            if row[3]:
                home.append(row)
            if home:
                rows.append(row)
            if len(rows) >= BLOCK and not row[3]:
                yield from pairs(home, rows)
                rows = []
    if rows:
        yield from pairs(home, rows)


def near_words(words: DataFrame) -> DataFrame:
    """(word, other, other_n) for all near words of ``words`` (word, n), in both directions, once each."""
    rows = _in_blocks(words)
    hot = saved(rows.groupBy("block").count().where(F.col("count") > BLOCK))
    cuts, own = F.lit(1), F.lit(0)
    if not hot.isEmpty():
        rows = rows.join(hot, "block", "left")
        cuts = F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1))
        own = F.pmod(F.xxhash64("word"), cuts)
    rows = rows.withColumn("cut", F.explode(F.sequence(F.lit(0).cast("long"), cuts.cast("long") - 1)))
    return (
        rows.select(F.xxhash64("block", "cut").alias("group"), "size", "last_half",
                    (F.col("short") & (own == F.col("cut"))).alias("home"), "word", "n")
        .repartition(partitions_of(words.sparkSession), "group")
        .sortWithinPartitions("group", "size", "last_half", F.desc("home"))
        .mapInArrow(_compare, "word string, other string, other_n long")
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): the end of the chain of forms of every word that has a form.

    Every round doubles the length of the chains followed.  A form is many times as
    common as its word, so chains are short and never close.
    """
    links = saved(forms.select("word", F.col("form").alias("root")))
    while True:
        ahead = links.select(F.col("word").alias("root"), F.col("root").alias("further"))
        if links.join(ahead, "root", "left_semi").isEmpty():
            return links
        links = saved(links.join(ahead, "root", "left").select("word", F.coalesce("further", "root").alias("root")))


def spelling_variants(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT,
                      form_ratio: int = FORM_RATIO) -> DataFrame:
    """The words of all texts (column ``text``), each with the common form that it varies.

    A word is a maximal run of the letters A-Z, a-z and U+00C0 to U+00FF, with only A-Z
    put in lower case, of at least ``min_letters`` letters, that occurs at least
    ``min_count`` times over all texts.

    Returns per word: word, form (the near word with the largest count, the first in
    code-point order among equals, if that is at least ``form_ratio`` times the word's
    own count, else null), root (the last form reached from the word, itself if it has
    none), n, n_near (number of near words) and form_n (count of the form, or null).
    Null and empty texts have no words, and repeated rows count each time.
    """
    words = saved(word_counts(docs, min_letters).where(F.col("n") >= min_count))
    best = F.min(F.struct((-F.col("other_n")).alias("below"), "other")).alias("best")
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    common = -F.col("best.below") >= form_ratio * F.col("n")
    rows = saved(words.join(near, "word", "left").select(
        "word", F.when(common, F.col("best.other")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.below")).alias("form_n")))
    roots = _roots(rows.where("form IS NOT NULL"))
    return rows.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
