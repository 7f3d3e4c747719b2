"""Near duplicates by the Jaccard similarity of word shingles, found with HyperMinHash sketches.

A document is the set of its distinct word shingles, each a 64-bit hash.  Its sketch has
80 registers.  A shingle falls into one register, which keeps the smallest value thrown
into it in compressed form: the number of leading zeros and the first mantissa bits.
Registers that stay empty, as in short texts, take the smallest of all shingles under a
hash of their own.  Two registers agree with a chance equal to the Jaccard similarity,
plus that of a collision between compressed values.

1. Documents with equal sets form one class; from here on only classes are compared.
2. Registers are banded.  Classes that share a band meet, and their similarity is
   estimated from their registers, less the expected collisions.  Pairs that could reach
   the threshold connect classes to clusters.  A group returns a spanning forest of these
   pairs, never all of them.
3. Within a cluster the full shingle sets are compared, many pairs at once: the product
   of two 0/1 matrices holds the sizes of all intersections.  Large clusters are cut into
   blocks.  Every block is compared with the first one, which usually joins nearly all
   classes; only classes still apart then meet all other blocks.

Only links confirmed on the full sets make components.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents, partitions_of, saved, utf8
from tidepool.llm.components import connected_components

SHINGLE_WORDS = 5
#: Two documents are linked if their sets have at least this many percent in common.
MIN_PERCENT = 85
#: 20 bands of 4 registers miss a pair at the threshold with a chance below one in a million.
REGISTERS, BAND = 80, 4
MANTISSA = 10
#: Pairs whose estimate is this far below the threshold are left out: over 4 standard deviations.
MARGIN = 0.18
#: Classes of one band that are compared in one group; larger bands are cut.
BLOCK = 8192
#: Shingles, and classes, of one cluster that are compared in one group; larger clusters are cut.
BLOCK_SHINGLES, BLOCK_CLASSES = 2_000_000, 256

_MULTIPLIERS = np.array([xxhash.xxh64_intdigest(b"word", i) | 1 for i in range(64)], np.uint64)
_SEEDS = np.array([xxhash.xxh64_intdigest(b"register", i) for i in range(REGISTERS)], np.uint64)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def shingles(text: bytes | None, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted hashes of the distinct shingles of ``size`` words; of fewer words, one for the whole sequence."""
    words = (text or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, np.uint64)
    for i in range(size):
        total += hashes[i : i + len(total)] * _MULTIPLIERS[i]
    return np.unique(_mixed(total))


def compressed(values: np.ndarray) -> np.ndarray:
    """Leading zeros and first mantissa bits of 53-bit values, as one 16-bit number."""
    values = values.astype(np.int64)
    exponent = np.frexp(values.astype(np.float64))[1].astype(np.int64)  # 0 for the value zero
    shift = exponent - 1 - MANTISSA
    mantissa = np.where(shift >= 0, values >> np.maximum(shift, 0), values << np.maximum(-shift, 0))
    return ((53 - exponent) << MANTISSA | mantissa & (2**MANTISSA - 1)).astype(np.uint16)


def registers(hashes: np.ndarray) -> np.ndarray:
    """The HyperMinHash sketch of one non-empty set."""
    thrown = _mixed(hashes)
    values = np.full(REGISTERS, 2**64 - 1, np.uint64)
    np.minimum.at(values, (thrown % np.uint64(REGISTERS)).astype(np.int64), _mixed(thrown + _SEEDS[0]))
    empty = np.flatnonzero(values == 2**64 - 1)
    if len(empty):
        values[empty] = _mixed(hashes ^ _SEEDS[empty, None]).min(1)
    return compressed(values >> np.uint64(11))


def sketches(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, n, class, registers) for every row: the class is a 128-bit hash of the shingle set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, size) for t in utf8(batch.column(2))]
            yield pa.record_batch(
                [*batch.columns[:2], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets], pa.binary()),
                 pa.array([registers(s).tobytes() if len(s) else None for s in sets], pa.binary())],
                ["doc_id", "text_hash", "n", "class", "registers"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, n long, class binary, registers binary")


def _banded(classes: DataFrame) -> DataFrame:
    """(band, class, n, short): one row per class and band; ``short`` has 8 bits of each register."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bands = REGISTERS // BAND
        for batch in batches:
            if not batch.num_rows:
                continue
            full = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            keys = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(full), bands)).copy()
            for i in range(BAND):
                keys = _mixed(keys * _MULTIPLIERS[i] + full[:, i::BAND])
            # The low 3 bits of the leading zeros and the high 5 of the mantissa.
            short = ((full >> MANTISSA & 7) << 5 | full >> (MANTISSA - 5) & 31).astype(np.uint8)
            owners = pa.array(np.repeat(np.arange(len(full)), bands))
            yield pa.record_batch(
                [pa.array(keys.ravel().view(np.int64)), batch.column(0).take(owners), batch.column(1).take(owners),
                 pa.array([s.tobytes() for s in short], pa.binary()).take(owners)], ["band", "class", "n", "short"])

    return classes.select("class", "n", "registers").mapInArrow(run, "band long, class binary, n long, short binary")


def estimated(short: np.ndarray, n: np.ndarray, one: np.ndarray, m: float) -> np.ndarray:
    """Jaccard similarity of one sketch of ``m`` shingles with others of ``n``, corrected for collisions.

    The smallest of k uniform values lies near x with density k exp(-k x).  Two such values
    agree in their leading zeros and 5 mantissa bits if they fall into the same of 32 equal
    cells.  Summed over all numbers of leading zeros, the chance is the one used here.
    """
    chance = n * m / (n + m) ** 2 / (64 * math.log(2))
    return ((short == one).mean(1) - chance) / (1 - chance)


def _forest(count: int, near) -> tuple[list[int], list[int]]:
    """Links of a spanning forest; ``near(i, rest)`` tells which of the indexes ``rest`` are linked to ``i``."""
    left, a, b = np.arange(count), [], []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            i = frontier.pop()
            linked = near(i, left)
            found = left[linked]
            a += [i] * len(found)
            b += found.tolist()
            frontier += found.tolist()
            left = left[~linked]
    return a, b


def _by_group(compare):
    """Applies ``compare(rows)`` to the rows of each group; they come sorted by their first column."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, rows = None, []

        def links() -> Iterator[pa.RecordBatch]:
            if len(rows) > 1:
                a, b = compare(rows)
                if len(a):
                    yield pa.record_batch([pa.array([rows[i][1] for i in a], pa.binary()), pa.array([rows[i][1] for i in b], pa.binary())], ["a", "b"])

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if row[0] != group:
                    yield from links()
                    group, rows = row[0], []
                rows.append(row)
        yield from links()

    return run


def _compare_sketches(least: float):
    def compare(rows: list[tuple]) -> tuple[list[int], list[int]]:
        n = np.array([r[2] for r in rows], np.float64)
        short = np.frombuffer(b"".join(r[3] for r in rows), np.uint8).reshape(-1, REGISTERS)
        return _forest(len(rows), lambda i, rest: estimated(short[rest], n[rest], short[i], n[i]) >= least)

    return compare


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all pairs of sets, as products of 0/1 matrices."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    first = np.r_[True, values[1:] != values[:-1]]
    column = np.cumsum(first) - 1
    shared = np.bincount(column) > 1  # a shingle of one set alone adds nothing
    kept = shared[column]
    column, owner = (np.cumsum(shared) - 1)[column[kept]], owner[kept]
    sizes = np.zeros((len(sets), len(sets)), np.int64)
    width = 4096
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        lo, hi = np.searchsorted(column, (start, start + width))
        block = np.zeros((len(sets), width), np.float32)
        block[owner[lo:hi], column[lo:hi] - start] = 1
        sizes += (block @ block.T).astype(np.int64)
    return sizes


def _compare_sets(min_percent: int):
    def compare(rows: list[tuple]) -> tuple[list[int], list[int]]:
        sets = [np.frombuffer(r[2], np.uint64) for r in rows]
        n = np.array([len(s) for s in sets])
        both = intersections(sets)
        linked = 100 * both >= min_percent * (n[:, None] + n - both)
        return _forest(len(rows), lambda i, rest: linked[i, rest])

    return compare


def _links(rows: DataFrame, compare) -> DataFrame:
    """Links (a, b) within the groups of ``rows``, whose first column is the group and second the class."""
    spark, group = rows.sparkSession, rows.columns[0]
    return rows.repartition(partitions_of(spark), group).sortWithinPartitions(group).mapInArrow(
        _by_group(compare), "a binary, b binary").distinct()


def candidate_links(classes: DataFrame, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Links (a, b) that connect all classes which share a band and may reach the threshold."""
    rows = _banded(classes)
    hot = saved(rows.groupBy("band").count().where(F.col("count") > BLOCK))
    group = F.col("band")
    if not hot.isEmpty():
        # Block i of a hot band meets block j in group (i, j).
        rows = rows.join(hot, "band", "left").withColumn("blocks", F.coalesce(F.ceil(F.col("count") / BLOCK), F.lit(1)))
        rows = rows.withColumn("own", F.pmod(F.xxhash64("class"), "blocks")).withColumn(
            "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks").cast("long") - 1)))
        group = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    return _links(rows.select(group.alias("band"), "class", "n", "short"), _compare_sketches(min_percent / 100 - MARGIN))


def _shingle_sets(docs: DataFrame, members: DataFrame, size: int) -> DataFrame:
    """``members`` with the shingle set of each class, from the one row of ``docs`` that stands for it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t, size).tobytes() for t in utf8(batch.column(batch.num_columns - 1))]
            yield pa.record_batch([*batch.columns[:-1], pa.array(sets, pa.binary())], [*batch.schema.names[:-1], "shingles"])

    keyed = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("first_id"), F.xxhash64("text").alias("text_hash"),
                        F.col("text").cast("string"))
    rows = members.join(keyed, ["first_id", "text_hash"]).select("class", "cluster", "blocks", "own", "text")
    # A repeated row stands for its class twice; one is enough.
    return rows.mapInArrow(run, "class binary, cluster binary, blocks long, own long, shingles binary").dropDuplicates(["class"])


def _blocks(shingles_of_class):
    """Into how many blocks a cluster is cut."""
    shingles, classes = F.sum(shingles_of_class) / BLOCK_SHINGLES, F.count(F.lit(1)) / BLOCK_CLASSES
    return F.ceil(F.greatest(shingles, classes)).cast("long")


def confirmed_links(docs: DataFrame, classes: DataFrame, candidates: DataFrame, min_percent: int, size: int) -> DataFrame:
    """Links (a, b), confirmed on the full sets, that connect what all such links connect."""
    clusters = connected_components(candidates).select(F.col("node").alias("class"), F.col("component").alias("cluster"))
    members = classes.join(clusters, "class").select("class", "cluster", "n", "first_id", "text_hash")
    sizes = members.groupBy("cluster").agg(_blocks(F.col("n")).alias("blocks"))
    members = members.join(sizes, "cluster").withColumn("own", F.pmod(F.xxhash64("class"), "blocks"))
    sets = saved(_shingle_sets(docs, members, size))

    def groups(rows: DataFrame, low, high) -> DataFrame:
        return rows.select(F.xxhash64("cluster", low, high).alias("group"), "class", "shingles")

    def up_to(first, count):
        return F.explode(F.sequence(first.cast("long"), F.col(count) - 1))

    # First, each block together with block 0.
    hubs = sets.where("own = 0").withColumn("block", up_to(F.least(F.lit(1), F.col("blocks") - 1), "blocks"))
    first = hubs.union(sets.where("own > 0").withColumn("block", F.col("own")))
    links = saved(_links(groups(first, F.lit(0).cast("long"), "block"), _compare_sets(min_percent)))
    large = sets.where("blocks > 1")
    if large.isEmpty():
        return links
    # Then, classes still apart from the largest part of their cluster, in lots, together with every block.
    parts = connected_components(links).select(F.col("node").alias("class"), "component")
    placed = saved(large.select("class", "cluster").join(parts, "class", "left").withColumn("component", F.coalesce("component", "class")))
    counts = placed.groupBy("cluster", "component").count()
    main = counts.groupBy("cluster").agg(F.max(F.struct("count", "component")).alias("main")).select("cluster", "main.component")
    apart = large.join(placed.join(main, ["cluster", "component"], "left_anti").select("class"), "class")
    lots = saved(apart.groupBy("cluster").agg(_blocks(F.length("shingles") / 8).alias("lots")))
    if lots.isEmpty():
        return links
    apart = apart.join(lots, "cluster").withColumn("lot", F.pmod(F.xxhash64("class", F.lit(1)), "lots"))
    everyone = large.join(lots, "cluster").withColumn("lot", up_to(F.lit(0), "lots"))
    met = groups(apart.withColumn("block", up_to(F.lit(0), "blocks")), "lot", "block").union(groups(everyone, "lot", "own"))
    return links.union(_links(met, _compare_sets(min_percent)))


def near_duplicates(docs: DataFrame, size: int = SHINGLE_WORDS, min_percent: int = MIN_PERCENT) -> DataFrame:
    """Near-duplicate groups of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    Words are runs of anything but ASCII white space, with A-Z in lower case.  Documents
    are linked if at least ``min_percent`` percent of their joint shingles are shared.

    Returns one row per input row: doc_id, n_shingles (size of its set), component_id
    (smallest doc_id reachable over links, itself included) and kept (true for that
    document).  Texts that are null or have no words get an empty set and are linked with
    nothing.  Repeated rows stay repeated.  A null doc_id never names a component unless
    its members have no other id, and is not kept.
    """
    rows = saved(sketches(docs, size))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    classes = saved(rows.where("n > 0").groupBy("class", "n", "registers").agg(first).select(
        "class", "n", "registers", "first.doc_id", F.coalesce("first.doc_id", F.lit(0)).alias("first_id"), "first.text_hash"))
    links = confirmed_links(docs, classes, candidate_links(classes, min_percent), min_percent, size)
    parts = connected_components(links).select(F.col("node").alias("class"), "component")
    placed = saved(classes.join(parts, "class", "left").select("class", "doc_id", F.coalesce("component", "class").alias("component")))
    smallest = placed.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = placed.select("class", "component").join(smallest, "component").select("class", "component_id")
    alone = rows.where("n = 0").select("doc_id", "n", F.col("doc_id").alias("component_id"))
    return rows.where("n > 0").join(named, "class").select("doc_id", "n", "component_id").union(alone).select(
        "doc_id", F.col("n").alias("n_shingles"), "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)).alias("kept"))


def document_minhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 5-word shingles, similarity of 0.85 or more."""
    return near_duplicates(documents(spark, data_dir))
