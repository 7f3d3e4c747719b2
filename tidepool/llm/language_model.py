"""Log probabilities of texts under a byte model with prediction by partial matching.

The model is a trie of byte contexts.  The probability of the next byte is taken from
the longest context seen in training.  If the byte is new there, the model pays for an
escape (half the number of different bytes seen after the context, against all it has seen)
and asks the next shorter context, from which the bytes of the longer one are excluded.

A context is the ``ORDER`` bytes before a byte, across the borders of words, so the order
of words counts.  Words are joined by one space, and line feeds, which no word contains,
stand before and after each text.  Beside the model's score, a plain one from smoothed
word frequencies is returned.

All training documents are counted on the cluster, and all counts are kept there.  Each
different window of bytes is scored once, beside the others with the same last bytes
before the predicted one, which hold all that its longer contexts need.  Tasks get the
most frequent words and windows, up to a fixed number; the values of all others are found
by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents, partitions_of, remainder_of_id, saved, slices, utf8

#: Longest context in bytes; with the byte itself it must fit into 7 bytes.
ORDER = 5
#: Words whose counts every task holds (16 bytes each); others go through a join.
FREQUENT_WORDS = 200_000
#: Windows whose scores every task holds (16 bytes each); others go through a join.
FREQUENT_WINDOWS = 1_500_000
#: Contexts up to this length are counted in one table, which has at most a row for each string of one byte more.
SHORT = 2
#: Windows scored at once, about.  They end where the last ``SHORT + 1`` bytes of the contexts change.
SHARD_WINDOWS = 200_000
#: Bytes of text worked on at once; what a task holds for each of them is some 100 bytes.
BLOCK = 2_000_000
#: Stands for the end of a text; no word contains white space.
END = b"\n"
SMOOTHING = 0.1

_WORD, _BYTES = 0, 1


def word_key(word: bytes) -> int:
    """64-bit hash that stands for a word, signed."""
    return int.from_bytes(xxhash.xxh64_digest(word), "big", signed=True)


def byte_windows(texts: list[list[bytes]]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each byte of each text (a list of words), and for its end: the byte behind its context.

    Yields packed windows (the last byte is the predicted one) and the number of their
    text, in blocks that overlap by the length of a context.
    """
    data = np.frombuffer(b"".join([END * ORDER + b" ".join(words) + END for words in texts]), np.uint8)
    sizes = np.array([sum(map(len, words)) + max(len(words), 1) + ORDER for words in texts], np.int64)
    ends = np.cumsum(sizes)
    for start in range(ORDER, len(data), BLOCK):
        block = data[start - ORDER : start + BLOCK].astype(np.uint64)
        packed = block[ORDER:].copy()
        for back in range(1, ORDER + 1):
            packed |= block[ORDER - back : -back] << np.uint64(8 * back)
        first, last = np.searchsorted(ends, [start, start + len(packed) - 1], side="right")
        inside = np.clip(ends[first : last + 1], start, start + len(packed)) - np.clip((ends - sizes)[first : last + 1], start, None)
        text = np.repeat(np.arange(first, last + 1), inside)
        real = np.arange(start, start + len(packed)) - (ends - sizes)[text] >= ORDER
        yield packed[real], text[real]


def _last(packed: np.ndarray, n: int) -> np.ndarray:
    return packed & np.uint64((1 << 8 * n) - 1)


def _summed(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """Distinct keys in order, and the totals of the values for each."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if len(keys) else np.empty(0, np.int64)
    return keys[starts], *(np.add.reduceat(v[order], starts) if len(starts) else v for v in values)


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the keys in a sorted table, and which of them are there."""
    place = np.searchsorted(table, keys)
    place[place == len(table)] = 0
    return place, (table[place] == keys) if len(table) else np.zeros(len(keys), bool)


class Level(NamedTuple):
    """What follows the contexts of one length: windows with their counts, and totals for each context."""

    entries: np.ndarray
    seen: np.ndarray
    contexts: np.ndarray
    total: np.ndarray
    kinds: np.ndarray
    excluded: np.ndarray


def model_levels(windows: np.ndarray, counts: np.ndarray, longest: int = ORDER, below: tuple[Level, ...] = ()) -> tuple[Level, ...]:
    """Levels of a model for contexts of ``longest`` bytes and less, the longest first.

    ``counts`` says how often each window of ``longest + 1`` bytes occurred.  A shorter
    context counts a byte once for each longer one that knows it.  ``below`` has the
    levels of the shortest contexts, if they are known already.
    """
    found = [_summed(windows, counts.astype(np.float64))]
    for order in range(longest - 1, len(below) - 1, -1):
        longer = found[-1][0]
        found.append(_summed(_last(longer, order + 1), np.ones(len(longer))))
    levels = below
    for entries, seen in reversed(found):
        # How often the same byte follows the context that is one shorter: what exclusion takes away there.
        shorter = np.zeros(len(entries))
        if levels:
            shorter = levels[0].seen[np.searchsorted(levels[0].entries, _last(entries, len(levels)))]
        levels = (Level(entries, seen, *_summed(entries >> np.uint64(8), seen, np.ones(len(entries)), shorter)), *levels)
    return levels


def log10_of(levels: tuple[Level, ...], windows: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each window after the others."""
    result = np.zeros(len(windows))
    open_, taken, kinds = np.arange(len(windows)), np.zeros(len(windows)), np.zeros(len(windows))
    for order, level in zip(range(len(levels) - 1, -1, -1), levels, strict=True):
        window = _last(windows[open_], order + 1)
        context, known = _find(level.contexts, window >> np.uint64(8))
        now, context, window = open_[known], context[known], window[known]
        if not len(now):
            continue
        # Half a count of each known byte goes to the escape.
        total, fresh = level.total[context] - taken[now], (level.kinds[context] - kinds[now]) / 2
        entry, hit = _find(level.entries, window)
        share = np.where(hit, level.seen[entry] - 0.5, fresh)
        sure = fresh <= 0  # every byte seen here is excluded already
        result[now] += np.log10(np.where(sure, 1.0, share) / np.where(sure, 1.0, total))
        missed = now[~hit]
        taken[missed], kinds[missed] = level.excluded[context[~hit]], level.kinds[context[~hit]]
        done = np.zeros(len(windows), bool)
        done[now[hit]] = True
        open_ = open_[~done[open_]]
    # Bytes never seen in training share what is left equally.
    result[open_] -= np.log10(256 - np.minimum(kinds[open_], 255))
    return result


def corpus_counts(docs: DataFrame) -> DataFrame:
    """(kind, key, n): how often each word, and each byte with its longest context, occurs where ``held_out`` is not true.

    Windows that only the other rows have are there, too, with n = 0.  Tasks count
    batches on their own first, so a frequent word costs one row per batch.
    """

    def rows(kind: int, keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch([pa.array(np.full(len(keys), kind, np.int8)), pa.array(keys), pa.array(n)], ["kind", "key", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 1000):
            split = [(text or b"").lower().split() for text in utf8(batch.column(0))]
            held_out = batch.column(1).to_pylist()
            texts = [words for words, held in zip(split, held_out, strict=True) if held is False]
            if texts:
                counts = Counter(chain.from_iterable(texts))
                counts[END] = len(texts)
                yield rows(_WORD, np.fromiter(map(word_key, counts), np.int64, len(counts)), np.fromiter(counts.values(), np.int64, len(counts)))
                for windows, _ in byte_windows(texts):
                    yield rows(_BYTES, *np.unique(windows.view(np.int64), return_counts=True))
            if others := [words for words, held in zip(split, held_out, strict=True) if held is not False]:
                for windows, _ in byte_windows(others):
                    keys = np.unique(windows.view(np.int64))
                    yield rows(_BYTES, keys, np.zeros(len(keys), np.int64))

    counted = docs.select("text", "held_out").mapInArrow(run, "kind byte, key long, n long")
    return counted.groupBy("kind", "key").agg(F.sum("n").alias("n"))


def window_scores(windows: DataFrame) -> DataFrame:
    """``windows`` (key, n) with the log10 probability of each, learnt from all their counts."""
    ending = lambda n: F.col("key").bitwiseAND(F.lit((1 << 8 * n) - 1))
    short = (
        windows.where("n > 0").select(ending(SHORT + 2).alias("key")).distinct()
        .groupBy(ending(SHORT + 1).alias("key")).agg(F.count(F.lit(1)).alias("n")).toArrow())
    below = windows.sparkSession.sparkContext.broadcast(
        model_levels(short.column(0).to_numpy().view(np.uint64), short.column(1).to_numpy(), SHORT))

    def shard(keys: np.ndarray, n: np.ndarray) -> pa.RecordBatch:
        known = n > 0
        levels = model_levels(keys[known].view(np.uint64), n[known], ORDER, below.value)
        return pa.record_batch([pa.array(keys), pa.array(n), pa.array(log10_of(levels, keys.view(np.uint64)))], ["key", "n", "score"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            held.append([batch.column(i).to_numpy() for i in (0, 1, 2)])
            size += batch.num_rows
            if size >= SHARD_WINDOWS:
                group, keys, n = map(np.concatenate, zip(*held, strict=True))
                end = int(np.searchsorted(group, group[-1]))  # the last group may go on
                if end:
                    yield shard(keys[:end], n[:end])
                held, size = [[group[end:], keys[end:], n[end:]]], size - end
        if size:
            _, keys, n = map(np.concatenate, zip(*held, strict=True))
            yield shard(keys, n)

    group = F.shiftright(ending(SHORT + 2), 8).alias("group")
    return (
        windows.select(group, "key", "n").repartition(partitions_of(windows.sparkSession), "group").sortWithinPartitions("group")
        .mapInArrow(run, "key long, n long, score double"))


def _most_frequent(counts: DataFrame, value: str, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Keys and values of all rows above the count ``n`` that leaves at most ``limit`` of them."""
    per_count = counts.groupBy("n").count().orderBy(F.desc("n")).limit(limit)
    least, rows = None, 0
    for n, size in per_count.toLocalIterator():
        rows += size
        if rows > limit:
            break
        least = n
    table = counts.where(F.col("n") >= (least if least is not None else 1 << 62)).select("key", value).toArrow()
    keys, values = (table.column(i).to_numpy() for i in (0, 1))
    order = np.argsort(keys)
    return keys[order], values[order]


def score(docs: DataFrame, held_out) -> DataFrame:
    """Scores of every row of ``docs`` (doc_id, text), learnt from the rows where ``held_out`` is false.

    Returns doc_id, held_out, n_tokens (words and one end), n_known (those that occur in
    training), train_tokens, base_score and score.  Texts are lower-cased (A-Z).  A null
    text has only its end.  Repeated rows stay repeated.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"), held_out.alias("held_out"))
    counts = saved(corpus_counts(docs))
    words = counts.where(F.col("kind") == _WORD).select("key", "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    windows = saved(window_scores(counts.where(F.col("kind") == _BYTES).select("key", "n")))
    shared = docs.sparkSession.sparkContext.broadcast(
        (*_most_frequent(words, "n", FREQUENT_WORDS), *_most_frequent(windows, "score", FREQUENT_WINDOWS)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, scored_windows, window_score = shared.value
        for batch in slices(batches, 1000):
            number: dict[bytes, int] = {END: 0}
            codes, sizes = [], []
            texts = [(text or b"").lower().split() for text in utf8(batch.column(3))]
            scores, left, left_of = np.zeros(len(texts)), [], []
            for packed, text in byte_windows(texts):
                different, again = np.unique(packed.view(np.int64), return_inverse=True)
                place, frequent = _find(scored_windows, different)
                score_of = np.where(frequent, window_score[place] if len(window_score) else 0.0, 0.0)
                scores += np.bincount(text, score_of[again], len(texts))
                missing = ~frequent[again]
                left.append(packed[missing].view(np.int64))
                left_of.append(text[missing])
            left_ends = np.r_[0, np.cumsum(np.bincount(np.concatenate(left_of), minlength=len(texts)))].astype(np.int32)
            for words in texts:
                found = [number.setdefault(word, len(number)) for word in words]
                codes.append(np.array([*found, 0], np.int64))
                sizes.append(len(found) + 1)
            distinct_words = list(number)
            hashes = np.fromiter(map(word_key, distinct_words), np.int64, len(distinct_words))
            place, frequent = _find(keys, hashes)
            base = np.where(frequent, np.log10((n[place] if len(n) else 0) + SMOOTHING), 0.0)
            code, starts = np.concatenate(codes), np.cumsum([0, *sizes])
            per_text = lambda values: np.add.reduceat(values[code], starts[:-1])
            rare = ~frequent[code]
            rare_ends = np.r_[0, np.cumsum(rare)][starts].astype(np.int32)
            yield pa.record_batch(
                [*(batch.column(i) for i in range(3)), pa.array(sizes, pa.int64()), pa.array(per_text(frequent.astype(np.int64))),
                 pa.array(per_text(base)), pa.array(scores),
                 pa.ListArray.from_arrays(pa.array(rare_ends), pa.array(hashes[code[rare]])),
                 pa.ListArray.from_arrays(pa.array(left_ends), pa.array(np.concatenate(left)))],
                ["row", "doc_id", "held_out", "n_tokens", "known", "base", "score", "rare", "windows"])

    scored = saved(docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(
        run, "row long, doc_id long, held_out boolean, n_tokens long, known long, base double, score double, rare array<long>, windows array<long>"))
    rest = (
        scored.select("row", F.explode("rare").alias("key")).join(words, "key", "left").groupBy("row")
        .agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_base")))
    rest_windows = (
        scored.select("row", F.explode("windows").alias("key")).join(windows, "key").groupBy("row").agg(F.sum("score").alias("rare_score")))
    scale = F.log10(F.lit(total + SMOOTHING * (distinct + 1)))
    return scored.drop("rare", "windows").join(rest, "row", "left").join(rest_windows, "row", "left").select(
        "doc_id", "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * scale).alias("base_score"),
        (F.col("score") + F.coalesce("rare_score", F.lit(0.0))).alias("score"))


def document_log_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learnt from nine tenths of them."""
    return score(documents(spark, data_dir), remainder_of_id(10) == 0)
