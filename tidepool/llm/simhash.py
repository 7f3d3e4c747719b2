"""Near duplicates by SimHash fingerprints, found through the anchors of a covering code.

A document's fingerprint has a bit set where more than half of its word-shingle
hashes have it set.  Two fingerprints are linked when at most ``max_bits`` bits differ.

To find the links without comparing all pairs, the 64 bits are cut into two halves.
If at most 3 bits differ, one half differs in at most 1.  In each half the code words
of the perfect (31, 26) Hamming code serve as anchors: they cover the half with radius
1, so every fingerprint has an anchor within 1 bit.  A fingerprint goes to every anchor
within 1 + 1 bits (16 of 2^26), which puts each linked pair together at one anchor at
least.  Fingerprints are compared per anchor only.

Equal fingerprints are merged before that, and each anchor returns a spanning forest
of its links instead of all pairs.  Anchors with very many fingerprints are cut into
blocks, and each pair of blocks becomes a group of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import documents, partitions_of, saved, utf8
from tidepool.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_BITS = 3
#: Fingerprints of one anchor that one group compares; larger anchors are cut into blocks.
BLOCK = 8192
#: Hot anchors up to this number are broadcast; more are joined by a shuffle.
HOT_BROADCAST = 100_000


def fingerprint(text: bytes | None, words_per_shingle: int = SHINGLE_WORDS) -> int:
    """SimHash of one text as an unsigned number; 0 for a null text or one without words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    if len(words) < words_per_shingle:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(words_per_shingle)), strict=False))
    hashes = np.frombuffer(b"".join([xxhash.xxh64_digest(s, 42) for s in shingles]), np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 8192):
        ones += np.unpackbits(hashes[start : start + 8192], axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, text_hash, bits) for every row of ``docs``: the fingerprint as a signed 64-bit number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = np.array([fingerprint(t, words_per_shingle) for t in utf8(batch.column(2))], np.uint64)
            yield pa.record_batch([*batch.columns[:2], pa.array(bits.view(np.int64))], ["doc_id", "text_hash", "bits"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, text_hash long, bits long")


def _anchor_masks() -> np.ndarray:
    """For each syndrome of the Hamming code, the bit flips that lead to the code words within 2 bits."""
    masks = np.zeros((32, 16), np.int64)
    bit = lambda i: (1 << (i - 1)) if i else 0
    for s in range(1, 32):
        pairs = [bit(i) | bit(i ^ s) for i in range(1, 32) if i < i ^ s]
        masks[s] = [bit(s), *pairs]
    return masks


_MASKS = _anchor_masks()


def anchors(bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Anchor keys of fingerprints, and for each key the index of its fingerprint.

    The top bit of each half takes no part, which can only bring more together.
    """
    keys, owners = [], []
    for half in (0, 1):
        part = (bits.view(np.uint64) >> np.uint64(32 * half)).astype(np.int64) & 0x7FFFFFFF
        syndrome = np.zeros(len(part), np.int64)
        for i in range(31):
            syndrome ^= np.where(part >> i & 1, i + 1, 0)
        exact = syndrome == 0
        for members, masks in ((np.flatnonzero(exact), _MASKS[:1, :1]), (np.flatnonzero(~exact), _MASKS)):
            found = part[members, None] ^ masks[syndrome[members]]
            keys.append((found | half << 31).ravel())
            owners.append(np.repeat(members, found.shape[1]))
    return np.concatenate(keys), np.concatenate(owners)


def _at_anchors(distinct: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = batch.column(0).to_numpy(zero_copy_only=False)
            keys, owners = anchors(bits)
            yield pa.record_batch([pa.array(keys), pa.array(bits[owners])], ["anchor", "bits"])

    return distinct.select("bits").mapInArrow(run, "anchor long, bits long")


def forest(bits: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what links of at most ``max_bits`` bits connect, fewer than there are rows."""
    left, a, b = bits, [], []
    while len(left) > 1:
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            x = frontier.pop()
            near = np.bitwise_count(left ^ x) <= max_bits
            if near.any():
                found = left[near]
                a.append(np.full(len(found), x)), b.append(found)
                frontier.extend(found)
                left = left[~near]
    return (np.concatenate(a), np.concatenate(b)) if a else (bits[:0], bits[:0])


def _compare(max_bits: int):
    """Per group of equal (anchor, block) keys, links between its fingerprints.

    Rows come sorted by group.  Small groups are compared together by shifting the
    column against itself, larger ones one at a time.
    """

    def links(group: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        starts = np.flatnonzero(np.r_[True, group[1:] != group[:-1]])
        sizes = np.diff(np.r_[starts, len(group)])
        for s, n in zip(starts[sizes > 32], sizes[sizes > 32], strict=True):
            yield forest(np.unique(bits[s : s + n]), max_bits)
        small = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= 32), sizes))
        last = np.repeat(starts + sizes, sizes)
        shift = 1
        while len(small := small[small + shift < last[small]]):
            x, y = bits[small], bits[small + shift]
            near = (np.bitwise_count(x ^ y) <= max_bits) & (x != y)
            yield x[near], y[near]
            shift += 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, bits = np.empty(0, np.int64), np.empty(0, np.uint64)
        kept: list[tuple[np.ndarray, np.ndarray]] = []

        def out(parts):
            a, b = (np.concatenate([p[i] for p in parts] or [bits[:0]]).view(np.int64) for i in (0, 1))
            pairs = np.unique(np.stack([np.minimum(a, b), np.maximum(a, b)], 1), axis=0)
            return pa.record_batch([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

        for batch in batches:
            kept.append((batch.column(0).to_numpy(zero_copy_only=False),
                         batch.column(1).to_numpy(zero_copy_only=False).view(np.uint64)))
            if sum(len(k[0]) for k in kept) < 200_000:
                continue
            group, bits = (np.concatenate([k[i] for k in kept]) for i in (0, 1))
            cut = np.searchsorted(group, group[-1])  # the last group may go on in the next batch
            yield out(list(links(group[:cut], bits[:cut]))) if cut else out([])
            kept = [(group[cut:], bits[cut:])]
        if kept:
            group, bits = (np.concatenate([k[i] for k in kept]) for i in (0, 1))
            if len(group):
                yield out(list(links(group, bits)))

    return run


def near_links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct`` differing in up to ``max_bits`` bits.

    ``max_bits`` may be 0 to 3.  A link that others already imply may be missing.
    """
    if not 0 <= max_bits <= 3:
        raise ValueError("the anchors cover up to 3 differing bits")
    spark = distinct.sparkSession
    rows = _at_anchors(distinct)
    hot = saved(rows.groupBy("anchor").count().where(F.col("count") > BLOCK))
    n_hot = hot.count()
    group = F.xxhash64("anchor", F.lit(0), F.lit(0))
    if n_hot:
        # Block i of a hot anchor meets block j in group (i, j): every fingerprint goes to all groups of its block.
        blocks = F.ceil(F.col("count") / BLOCK)
        own = F.pmod(F.xxhash64("bits"), blocks)
        hot = F.broadcast(hot) if n_hot <= HOT_BROADCAST else hot
        rows = (
            rows.join(hot, "anchor", "left")
            .withColumn("own", F.coalesce(own, F.lit(0)))
            .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce(blocks - 1, F.lit(0)))))
        )
        group = F.xxhash64("anchor", F.least("own", "other"), F.greatest("own", "other"))
    return (
        rows.select(group.alias("group"), "bits")
        .repartition(partitions_of(spark), "group")
        .sortWithinPartitions("group")
        .mapInArrow(_compare(max_bits), "a long, b long")
        .distinct()
    )


def _components(rows: DataFrame, max_bits: int) -> DataFrame:
    """(bits, component, component_id) for the distinct fingerprints of ``rows``."""
    classes = saved(rows.groupBy("bits").agg(F.min("doc_id").alias("doc_id")))
    components = connected_components(near_links(classes, max_bits))
    labels = classes.join(components.withColumnRenamed("node", "bits"), "bits", "left").select(
        "bits", "doc_id", F.coalesce("component", "bits").alias("component"))
    smallest = labels.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return labels.select("bits", "component").join(smallest, "component").select("bits", "component", "component_id")


def near_duplicates(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Near-duplicate groups of ``docs`` (columns ``doc_id`` and ``text``; others are ignored).

    Returns one row per input row: doc_id, fingerprint (16 lower-case hex digits) and
    component_id, the smallest doc_id that can be reached over links of at most
    ``max_bits`` differing bits.  Texts that are null or have no words get fingerprint
    zero and are linked like any other.  Repeated rows stay repeated.  A null doc_id is
    kept and never names a component unless its members have no other id.
    """
    rows = saved(fingerprints(docs, words_per_shingle))
    return rows.join(_components(rows, max_bits), "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")


def one_of_each_group(docs: DataFrame, words_per_shingle: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group: that with the smallest doc_id, all columns kept.

    Among rows with one doc_id, the text's hash decides; of repeated rows one stays.
    """
    rows = saved(fingerprints(docs, words_per_shingle))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    keys = rows.join(_components(rows, max_bits), "bits").groupBy("component").agg(first.alias("kept"))
    keys = keys.select(F.col("kept.doc_id").alias("__id"), F.col("kept.text_hash").alias("__hash"))
    kept = docs.withColumn("__text_hash", F.xxhash64("text")).join(
        keys, F.col("doc_id").cast("long").eqNullSafe(F.col("__id")) & (F.col("__text_hash") == F.col("__hash")))
    return kept.dropDuplicates(["doc_id", "__text_hash"]).select(*docs.columns)


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole ``documents`` table: 3-word shingles, at most 3 differing bits."""
    return near_duplicates(documents(spark, data_dir))
