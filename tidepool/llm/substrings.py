"""Removal of repeated passages, found with a succinct full-text index per shard.

A window is a run of 20 words.  Windows that occur anywhere else must meet in one shard,
so each is filed under its anchor: the smallest hash of the five-word runs inside it,
which depends on nothing but the window's words.  Neighbouring windows mostly share an
anchor and travel as one fragment of text, and only fragments whose anchor occurs more
than once travel at all.  Tasks send one of equal fragments and mark the later ones at
once, so a passage that many documents share does not gather in one shard.  An anchor with
many different fragments is split: its windows are filed one by one under their own hash.

A shard lays its fragments out in document order and builds an FM-index over them: the
Burrows-Wheeler transform of the words, stored in a wavelet matrix of packed bits.  The
fragments are then streamed against the index from their last word to their first.  Each
step of backward search extends the match by one word to the left, and matches stay as
long as the window.  The interval of a full match lists all its occurrences, the first
one in front; a window that is not that first one is removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import Memo, documents, partitions_of, slices, utf8

WINDOW = 20
RUN = 5
#: Words of one shard, about.  A shard ends where an anchor's fragments end.
SHARD_WORDS = 400_000
#: Different fragments of an anchor, about, from which it is split; one of ``SAMPLE`` documents is looked at for this.
CROWDED = 1024
SAMPLE = 16
#: Anchors split at most, which bounds what the tasks are sent to 8 MB.  An anchor beyond them has less than
#: one millionth of the fragments in the sample.
MOST_CROWDED = 1_000_000
#: Different fragments that a task holds to find equal ones before it sends them.
HELD_FRAGMENTS = 100_000


class WaveletMatrix:
    """Rank queries over a sequence of numbers, in packed bits with a count per 64."""

    def __init__(self, values: np.ndarray, kinds: int):
        self.levels = []
        for shift in range(max(1, int(kinds - 1).bit_length()) - 1, -1, -1):
            bits = (values >> shift & 1).astype(bool)
            packed = np.packbits(np.r_[bits, np.zeros(-len(bits) % 64 + 64, bool)], bitorder="little").view(np.uint64)
            before = np.r_[0, np.cumsum(np.bitwise_count(packed), dtype=np.int64)].astype(np.int32)
            zeros = len(bits) - int(before[-1])
            self.levels.append((shift, packed, before, zeros))
            values = np.concatenate([values[~bits], values[bits]])

    def rank(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before its place; places may have several rows."""
        places, start = places.copy(), np.zeros(len(symbols), np.int64)
        both = np.vstack([places, start])
        for shift, packed, before, zeros in self.levels:
            block = both >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (both & 63).astype(np.uint64)) - np.uint64(1)))
            both = np.where(symbols >> shift & 1, zeros + ones, both - ones)
        return both[:-1] - both[-1]


def _ranked(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Dense ranks of pairs of numbers."""
    return np.unique(first.astype(np.int64) << 32 | second, return_inverse=True)[1]


class FMIndex:
    """Backward search for patterns of up to ``depth`` symbols in a text of numbers, 0 being a separator.

    Suffixes are sorted by their first ``depth`` symbols, then by place.  That is all
    that searches of such patterns need.
    """

    def __init__(self, text: np.ndarray, depth: int):
        shifted = lambda ranks, by: np.r_[ranks[by:], np.zeros(min(by, len(ranks)), ranks.dtype)]
        ranks, by_size, size = text.astype(np.int64), {1: text.astype(np.int64)}, 1
        while size * 2 <= depth:
            ranks = _ranked(ranks, shifted(ranks, size))
            size *= 2
            by_size[size] = ranks

        def upto(length: int) -> np.ndarray:
            found, done = None, 0
            for size in sorted(by_size, reverse=True):
                if done + size <= length:
                    part = shifted(by_size[size], done) if done else by_size[size]
                    found = part if found is None else _ranked(found, part)
                    done += size
            return found

        full, almost = upto(depth), upto(depth - 1)
        self.places = np.argsort(full, kind="stable")
        self.kinds = int(text.max(initial=0)) + 1
        self.matrix = WaveletMatrix(text[self.places - 1].astype(np.int64), self.kinds)
        self.starts = np.r_[0, np.cumsum(np.bincount(text, minlength=self.kinds))]
        # Where the suffixes that share all but the last symbol of a full match begin and end.
        edge = np.flatnonzero(np.r_[True, np.diff(almost[self.places]) != 0, True])
        group = np.repeat(np.arange(len(edge) - 1), np.diff(edge))
        self.shorter = np.stack([edge[group], edge[group + 1]])

    def extend(self, symbols: np.ndarray, spans: np.ndarray) -> np.ndarray:
        """Intervals of the matches with one more symbol in front."""
        return self.starts[symbols] + self.matrix.rank(symbols, spans)


def repeated_windows(fragments: list[list[int]], order: list[tuple], size: int) -> Iterator[tuple[int, np.ndarray]]:
    """For each fragment, the windows in it that start earlier elsewhere.

    ``fragments`` are rows of word numbers from 1 on, sorted by ``order``: the document
    and the place of their first word.  Yields the fragment's number and its windows.
    """
    sizes = np.array([len(f) for f in fragments])
    text = np.concatenate([np.r_[f, 0] for f in fragments]).astype(np.int64)
    begins = np.cumsum(sizes + 1) - sizes - 1
    index = FMIndex(text, size)
    owner = np.repeat(np.arange(len(fragments)), sizes + 1)
    document = np.unique([o[0] for o in order], return_inverse=True)[1]
    first_word = np.array([o[1] for o in order])

    rows, spans = np.argsort(-sizes, kind="stable"), np.zeros((2, len(fragments)), np.int64)
    spans[1] = len(text)
    hits, windows = [], []
    for step in range(int(sizes.max())):
        live = rows[: np.searchsorted(-sizes[rows], -step, side="left")]  # fragments with more than ``step`` words
        at = begins[live] + sizes[live] - 1 - step
        now = spans[:, live]
        if step >= size:  # the match is full: let go of its last word first
            now = index.shorter[:, now[0]]
        spans[:, live] = now = index.extend(text[at], now)
        if step >= size - 1:
            first = index.places[now[0]]
            other, place = owner[first], first - begins[owner[first]]
            mine = at - begins[live]
            earlier = (document[other] < document[live]) | (
                (document[other] == document[live]) & (first_word[other] + place < first_word[live] + mine))
            hits.append(live[earlier])
            windows.append(mine[earlier])
    if hits:
        hit, window = np.concatenate(hits), np.concatenate(windows)
        by = np.lexsort((window, hit))
        hit, window = hit[by], window[by]
        for part in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(hit)) + 1):
            if len(part):
                yield int(hit[part[0]]), window[part]


def _anchored(keys: pa.Array, texts: list[bytes | None], hashes: Memo, size: int, crowded: np.ndarray) -> pa.RecordBatch:
    """(filed, anchor, key, start, n, content): runs of windows of each text that share an anchor.

    ``filed`` is the anchor for the first two runs that have it.  The others are repeated
    for sure and need not meet them, so they are spread.  ``content`` tells different runs apart.
    """
    words = [np.fromiter(map(hashes.__getitem__, text.split()), np.uint64) if text else np.empty(0, np.uint64) for text in texts]
    counts = np.array([len(w) for w in words])
    flat = np.concatenate([*words, np.zeros(size, np.uint64)])
    grams = np.zeros(len(flat), np.uint64)
    for i in range(RUN):
        grams = grams * np.uint64(0x9E3779B97F4A7C15) + np.r_[flat[i:], np.zeros(i, np.uint64)]
    grams = (grams ^ grams >> np.uint64(29)) * np.uint64(0xBF58476D1CE4E5B9)
    grams ^= grams >> np.uint64(32)
    # The lowest hash of each window and its leftmost place, over windows of doubling width.
    lowest, place, width, reach = grams, np.arange(len(grams)), 1, size - RUN + 1
    while width < reach:
        step = min(width, reach - width)
        other = np.r_[lowest[step:], np.full(step, 2**64 - 1, np.uint64)]
        place = np.where(other < lowest, np.r_[place[step:], np.zeros(step, np.int64)], place)
        lowest = np.minimum(lowest, other)
        width += step
    begins, windows_of = np.cumsum(counts) - counts, np.maximum(counts - size + 1, 0)
    owner = np.repeat(np.arange(len(texts)), windows_of)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(windows_of) - windows_of, windows_of)
    at = begins[owner] + start
    # Windows with their anchor in the same place form one fragment, so equal windows are always in different ones.
    anchor, place = lowest[at], place[at]
    own = np.isin(anchor, crowded)

    def whole(starts: np.ndarray) -> np.ndarray:
        """Hash of all words of a window."""
        value = np.zeros(len(starts), np.uint64)
        for i in [*range(0, size - RUN, RUN), size - RUN]:
            value = (value ^ value >> np.uint64(31)) * np.uint64(0x94D049BB133111EB) + grams[starts + i]
        return value ^ value >> np.uint64(31)

    cut = np.flatnonzero((np.diff(place, prepend=-1) != 0) | own)
    n = np.diff(np.r_[cut, len(anchor)])
    anchor, first = anchor[cut], whole(at[cut])
    anchor = np.where(own[cut], first, anchor)
    content = first * np.uint64(3) + whole(at[cut + n - 1])
    order = np.argsort(anchor, kind="stable")
    third = np.zeros(len(anchor), bool)
    third[order[2:]] = anchor[order[2:]] == anchor[order[:-2]]
    filed = np.where(third, content + np.arange(len(anchor), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15), anchor)
    return pa.record_batch([pa.array(filed.view(np.int64)), pa.array(anchor.view(np.int64)), keys.take(pa.array(owner[cut])),
                            pa.array(start[cut].astype(np.int32)), pa.array(n.astype(np.int32)), pa.array(content.view(np.int64))],
                           ["filed", "anchor", "key", "start", "n", "content"])


_FRAGMENT = "filed long, anchor long, key long, start int, n int, content long"


def _anchors(size: int, crowded: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = Memo(xxhash.xxh64_intdigest, 300_000)
        for batch in slices(batches, 1000):
            yield _anchored(batch.column(0), utf8(batch.column(1)), hashes, size, crowded)

    return run


def _crowded(rows: DataFrame, size: int) -> np.ndarray:
    """The anchors with the most different fragments, by a sample.  What is split changes no result."""
    runs = rows.where(F.pmod("key", F.lit(SAMPLE)) == 0).select("key", "text").mapInArrow(_anchors(size, np.empty(0, np.uint64)), _FRAGMENT)
    table = (
        runs.select("anchor", "content").distinct().groupBy("anchor").count()
        .where(F.col("count") >= max(2, CROWDED // SAMPLE)).orderBy(F.desc("count")).limit(MOST_CROWDED).select("anchor").toArrow())
    return np.sort(table.column(0).to_numpy().view(np.uint64))


def _only_repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows whose first column equals that of a neighbour, and those not filed under their anchor; rows come sorted by the first column."""
    held = None
    for batch in batches:
        if batch.num_rows:
            held = batch if held is None else pa.concat_batches([held, batch])
            keys = held.column(0).to_numpy()
            same, spread = np.r_[False, keys[1:] == keys[:-1]], keys != held.column(1).to_numpy()
            # The last row waits for its next neighbour; the one before it stays to compare with.
            yield held.slice(0, len(keys) - 1).filter(pa.array((same | np.r_[same[1:], False] | spread)[:-1]))
            held = _marked(held, bool(same[-1] or spread[-1]))
    if held is not None and held.num_rows > 1:
        yield held.slice(1)


def _marked(batch: pa.RecordBatch, repeated: bool) -> pa.RecordBatch:
    last = batch.slice(batch.num_rows - 1)
    return pa.concat_batches([last, last]) if repeated else last


def _place(row: tuple) -> tuple[int, int]:
    """Where a fragment starts; a null id counts as the largest."""
    return (1 << 63) - 1 if row[2] is None else row[2], row[3]


_TEXT_FRAGMENT = pa.schema([("anchor", pa.int64()), ("key", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int32()),
                            ("words", pa.binary()), ("n", pa.int32())])


def _cut_out(size: int):
    """The text of each candidate fragment, once for equal ones of a task; the later ones come without text, filed under their document."""

    def rows(found: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*found, strict=True)) or [()] * len(_TEXT_FRAGMENT)
        return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, _TEXT_FRAGMENT, strict=True)], schema=_TEXT_FRAGMENT)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[bytes, tuple] = {}
        for batch in slices(batches, 200):
            out = []
            for key, doc_id, text, runs in zip(*(batch.column(i).to_pylist() for i in (0, 1)), utf8(batch.column(2)),
                                               batch.column(3).to_pylist(), strict=True):
                words = text.split()
                for r in runs:
                    row = (r["anchor"], key, doc_id, r["start"], b" ".join(words[r["start"] : r["start"] + r["n"] + size - 1]), r["n"])
                    other = first.setdefault(row[4], row)
                    if other is row:
                        continue
                    if _place(row) < _place(other):
                        first[row[4]], row, other = row, other, row
                    if _place(other) < _place(row):
                        out.append((row[1], *row[1:4], None, row[5]))
                    elif key != other[1]:
                        out.append(row)
                if len(first) >= HELD_FRAGMENTS:
                    yield rows(list(first.values()))
                    first.clear()
            yield rows(out)
        yield rows(list(first.values()))

    return run


def _searched(size: int):
    """Repeated windows of the fragments of a partition, shard by shard; rows come sorted by anchor.  Those without text are known to be repeated."""

    def shard(rows: list[tuple]) -> pa.RecordBatch:
        rows.sort(key=_place)
        # Only the first of equal fragments is indexed; the later ones go whole.
        first: dict[bytes, tuple] = {}
        out = [(r[1], r[3], r[4].count(b" ") + 2 - size) for r in rows if _place(first.setdefault(r[4], r)) < _place(r)]
        rows = list(first.values())
        number: dict[bytes, int] = {}
        texts = [[number.setdefault(w, len(number) + 1) for w in r[4].split()] for r in rows]
        out += [(rows[i][1], rows[i][3] + int(run[0]), len(run)) for i, found in repeated_windows(texts, list(map(_place, rows)), size)
                for run in np.split(found, np.flatnonzero(np.diff(found) != 1) + 1)]
        columns = list(zip(*out, strict=True)) or [()] * 3
        return pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int32(), pa.int32()], strict=True)],
                               ["key", "start", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, words = [], 0
        for batch in batches:
            marked = batch.column(4).is_null()
            yield batch.filter(marked).select(["key", "start", "n"])
            for row in zip(*(c.to_pylist() for c in batch.filter(batch.column(4).is_valid()).columns), strict=True):
                if words >= SHARD_WORDS and row[0] != rows[-1][0]:
                    yield shard(rows)
                    rows, words = [], 0
                rows.append(row)
                words += row[4].count(b" ") + 1
        if rows:
            yield shard(rows)

    return run


def _kept(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, 500):
            texts, counts, removed = [], [], []
            for text, runs in zip(utf8(batch.column(1)), batch.column(2).to_pylist(), strict=True):
                words = text.split()
                gone = np.zeros(len(words) + 1, np.int64)
                for r in runs or ():
                    gone[r["start"]] += 1
                    gone[r["start"] + r["n"] + size - 1] -= 1
                covered = np.cumsum(gone[:-1]) > 0
                counts.append(len(words))
                removed.append(int(covered.sum()))
                texts.append(b" ".join([w for w, c in zip(words, covered.tolist(), strict=True) if not c] if runs else words))
            yield pa.record_batch(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "n_removed", "kept"])

    return run


def remove_repeats(docs: DataFrame, size: int = WINDOW) -> DataFrame:
    """Every row of ``docs`` (doc_id, text) without the passages that occur earlier.

    A word goes if it lies in a window of ``size`` words that also starts earlier: in a
    document with a smaller id, or before in the same one.  Returns doc_id, n_words,
    n_removed and kept, the remaining words joined by one space.  A null text has no
    words; a null id counts as the largest.  Repeated rows share one id and place, so
    neither goes because of the other.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.xxhash64("doc_id", text).alias("key"), F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    n = partitions_of(spark)
    runs = (
        rows.select("key", "text").mapInArrow(_anchors(size, _crowded(rows, size)), _FRAGMENT).drop("content")
        .repartition(n, "filed").sortWithinPartitions("filed").mapInArrow(_only_repeated, "filed long, anchor long, key long, start int, n int")
        .groupBy("key").agg(F.collect_set(F.struct("anchor", "start", "n")).alias("runs")))
    fragments = rows.join(runs, "key").select("key", "doc_id", "text", "runs").mapInArrow(
        _cut_out(size), "anchor long, key long, doc_id long, start int, words binary, n int")
    repeats = (
        fragments.repartition(n, "anchor").sortWithinPartitions("anchor").mapInArrow(_searched(size), "key long, start int, n int")
        .groupBy("key").agg(F.collect_set(F.struct("start", "n")).alias("runs")))
    return rows.join(repeats, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        _kept(size), "doc_id long, n_words long, n_removed long, kept string")


def document_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as repeated passages, with a digest of what is left."""
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
