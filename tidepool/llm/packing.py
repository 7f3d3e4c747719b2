"""Packing of tokenised documents into sequences of fixed capacity, certified by lower bounds.

Documents are cut into pieces of at most ``capacity`` tokens.  The pieces are dealt
over shards of bounded size and each shard is packed by best-fit decreasing.  Dual
feasible functions give a lower bound on the number of sequences any packing of the
shard needs.  A shard that meets its bound is finished.  One with a gap keeps its full
sequences and releases the emptiest ones; the released pieces of all shards are dealt
out anew over fewer shards and packed again, until nothing is released or one shard
has seen them all.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import Memo, documents, saved, slices, utf8

CAPACITY = 2048
END_ID = 0
#: Pieces packed together in one task, about.
SHARD_PIECES = 20_000

_PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, shard long"


#: Letters whose case and composition are the same in every Unicode version.
_PLAIN_WORD = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def _byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies use for each byte."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {b: chr(b) for b in printable} | {b: chr(256 + i) for i, b in enumerate(others)}


def token_ids(tokenizer_json: str):
    """A function from UTF-8 text to its token ids as little-endian 32-bit bytes.

    The tokenizer must be a byte-level BPE in lower case that drops white space and
    treats letters, digits and other characters apart.  Then the ids of a text are
    those of its words in a row, and frequent words are encoded once per task.  A word
    of letters alone goes to the BPE model directly; all others take the whole path.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merge, letters = tokenizer.model.tokenize, _byte_letters()

    def encode(word: bytes) -> bytes:
        # A comma or full stop after an ASCII letter or digit is always a part of its own.
        if len(word) > 1 and word[-1] in b".," and word[-2:-1].isalnum():
            return memo[word[:-1]] + memo[word[-1:]]
        text = word.decode()
        if _PLAIN_WORD.fullmatch(text):
            ids = [t.id for t in merge(text.lower().encode().decode("latin-1").translate(letters))]
        else:
            ids = tokenizer.encode(text, add_special_tokens=False).ids
        return b"".join([i.to_bytes(4, "little") for i in ids])

    memo = Memo(encode)
    return lambda text: b"".join([memo[word] for word in text.split()])


def pieces(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece of each document: its tokens, an end token included, cut at ``capacity``.

    A null text counts as empty and has one piece that holds the end token alone.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = token_ids(model.value)
        step, n = 4 * capacity, 0
        for batch in slices(batches):
            out = []
            for doc_id, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                ids = encode(text or b"") + END_ID.to_bytes(4, "little")
                for k, at in enumerate(range(0, len(ids), step)):
                    part = ids[at : at + step]
                    out.append((doc_id, k, at // 4, len(part) // 4, zlib.crc32(part), n))
                    n += 1
            columns = zip(*out, strict=True)
            types = [pa.int64(), pa.int32(), *[pa.int64()] * 4]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", "shard"]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, _PIECES)


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each item, and the free room of each sequence.

    Each item, longest first, goes where it leaves the least room.  Sequences are
    kept by their free room; the bits of ``rooms`` tell which values occur.
    """
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    free: list[int] = []
    rooms = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        if fits := rooms >> size:
            room = size + (fits & -fits).bit_length() - 1
            k = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            k, room = len(free), capacity
            free.append(capacity)
        sequence[i], offset[i] = k, capacity - room
        free[k] = room - size
        by_room[room - size].append(k)
        rooms |= 1 << (room - size)
    return sequence, offset, np.array(free, np.int64)


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can beat.

    Each dual feasible function maps sizes so that any set that fits still fits; the
    mapped total, divided by the capacity and rounded up, is a bound.  Two families are
    tried for every parameter: one drops items of up to k and rounds those over
    capacity - k up to a whole sequence, the other rounds sizes to multiples of 1/k.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    best = -(-int(count @ sizes) // capacity)
    for k in range(1, capacity // 2 + 1):
        total = int(count[k : capacity - k + 1] @ sizes[k : capacity - k + 1]) + int(count[capacity - k + 1 :].sum()) * capacity
        best = max(best, -(-total // capacity))
    for k in range(1, 65):
        scaled = (k + 1) * sizes
        whole = scaled % capacity == 0
        # In units of capacity / (k * capacity), so that all values are whole numbers.
        mapped = np.where(whole, sizes * k, scaled // capacity * capacity)
        best = max(best, -(-int(count @ mapped) // (k * capacity)))
    return best


def pack(items: DataFrame, capacity: int = CAPACITY, shard_pieces: int = SHARD_PIECES) -> DataFrame:
    """``items`` with a ``sequence_id`` and an ``offset`` for each row, in as few sequences as found.

    ``items`` has a ``length`` of 1 to ``capacity`` and a ``shard`` number that deals
    the rows out evenly; other columns pass through.  The offsets of a sequence have no
    gaps.  Rows that are alike are packed one by one.
    """
    columns = [c for c in items.columns if c != "shard"]
    schema = ", ".join(f"`{n}` {t}" for n, t in items.dtypes) + ", sequence_id long, offset long, released boolean"

    def packer(step: int, last: bool):
        def run(rows: pd.DataFrame) -> pd.DataFrame:
            lengths = rows["length"].to_numpy(np.int64)
            sequence, offset, free = best_fit_decreasing(lengths, capacity)
            gap = len(free) - lower_bound(lengths, capacity)
            released = np.zeros(len(free), bool)
            if gap and not last:
                released[np.argsort(-free, kind="stable")[: 8 * gap + 8]] = True
                released &= free > 0
            shard = int(rows["shard"].iloc[0])
            return rows.assign(
                sequence_id=(step << 58) + (shard << 28) + sequence,
                offset=offset,
                released=released[sequence],
                shard=np.arange(len(rows), dtype=np.int64) + shard,
            )

        return run

    done, step, stalled = None, 0, False
    n = items.count()
    while True:
        shards = max(1, round(n / shard_pieces))
        packed = saved(
            items.withColumn("shard", F.pmod("shard", F.lit(shards)))
            .groupBy("shard").applyInPandas(packer(step, shards == 1 or stalled), schema)
        )
        final = packed.where("not released").select(*columns, "sequence_id", "offset")
        done = final if done is None else done.union(final)
        items = packed.where("released").select(items.columns)
        before, n = n, items.count()
        stalled = n >= before  # the next round then keeps what it packs, so the rounds come to an end
        step += 1
        if n == 0:
            return done


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = CAPACITY) -> DataFrame:
    """Every piece of every document with its place in a packed sequence.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset.  An empty
    table gives no rows; repeated rows are packed each on their own.
    """
    return pack(saved(pieces(docs, tokenizer_path, capacity)), capacity)


def default_tokenizer() -> str:
    """Path of the word-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ``documents`` table packed into sequences of 2,048 tokens."""
    return pack_documents(documents(spark, data_dir), default_tokenizer())
