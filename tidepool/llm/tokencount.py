"""Exact token counts at every prefix of a text, for a SentencePiece BPE model.

Byte-pair encodings have two properties that make counts incremental.  The encoding of
a prefix that ends at a token's end is the start of the whole encoding.  And a row of
tokens is an encoding if every neighbouring pair is the encoding of its own text.  So
one pass of dynamic programming finds, for each prefix, its last token and its count
from those of a shorter prefix.  Questions such as "how many tokens has the text up to
here" or "where must it be cut to fit a budget" are then answered from the table.

No piece of such a model continues after a space, so the table has two levels: the
counts at the end of each space-led part, which are running sums of the parts' sizes,
and those inside a part.  The pass runs once per task for each different part, whose
size is then remembered; the counts inside it are solved again where a question needs them.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import Memo, documents, slices

SPACE = "▁"
TOKEN_LIMIT = 4096
_PART = re.compile(f"{SPACE}+[^{SPACE}]*")


class PrefixCounter:
    """Token counts of texts and of all their prefixes under one SentencePiece BPE model."""

    def __init__(self, model: bytes):
        import sentencepiece

        plain = sentencepiece.SentencePieceProcessor(model_proto=model)
        self._encode = plain.encode
        self._lead = len(plain.encode("\n"))
        self._pieces = {plain.id_to_piece(i) for i in range(plain.get_piece_size())
                        if not (plain.is_control(i) or plain.is_unknown(i) or plain.is_byte(i))}
        if any(SPACE in piece.lstrip(SPACE) or "\n" in piece for piece in self._pieces):
            raise ValueError("a piece of this model goes on after a space or holds a line feed")
        self._longest = max(map(len, self._pieces))
        self._neighbours = Memo(self._are_neighbours, 1_000_000)
        self._sizes = Memo(lambda part: self._solve(part)[-1])

    def _are_neighbours(self, pair: tuple[str, str]) -> bool:
        """Whether the two tokens stay as they are when their texts stand side by side.

        A line feed in front keeps the library from adding its space to the first one.
        """
        return self._encode("\n" + "".join(pair), out_type=str)[self._lead :] == list(pair)

    def _solve(self, part: str) -> list[int]:
        """Token counts of the prefixes of one part, the empty one first."""
        pieces, neighbours = self._pieces, self._neighbours
        counts, last = [0], [""]
        for end in range(1, len(part) + 1):
            for start in range(max(0, end - self._longest), end):
                token = part[start:end]
                if token in pieces and (not last[start] or neighbours[last[start], token]):
                    counts.append(counts[start] + 1)
                    last.append(token)
                    break
            else:  # a character outside the vocabulary: one token for each of its bytes
                counts.append(counts[-1] + len(part[end - 1].encode()))
                last.append("")
        return counts

    def _parts(self, text: str) -> list[str]:
        return _PART.findall(SPACE + text.replace(" ", SPACE)) if text else []

    def table(self, text: str) -> np.ndarray:
        """Token counts after each part of the text; the last one is that of the whole text."""
        if text and SPACE not in text and "  " not in text and text[0] != " " and text[-1] != " ":
            sizes, parts = self._sizes, text.split(" ")
            return np.cumsum([sizes[SPACE + part] for part in parts])
        return np.cumsum([0, *(self._sizes[part] for part in self._parts(text))])

    def count(self, text: str) -> int:
        """Number of tokens of the whole text."""
        return int(self.table(text)[-1])

    def prefix_counts(self, text: str) -> np.ndarray:
        """Entry i is the number of tokens of the first i characters, for every i."""
        counts = [0]
        for part in self._parts(text):
            solved = self._solve(part)
            base = counts[-1]
            counts.extend(base + n for n in solved[1:])
        # The space put before the text has a place of its own in the table; the empty prefix has no tokens.
        return np.array([0, *counts[2:]])

    def cut(self, text: str, budget: int) -> int:
        """Length of the longest prefix that has at most ``budget`` tokens."""
        return int(np.flatnonzero(self.prefix_counts(text) <= budget)[-1])


def count_tokens(docs: DataFrame, model_path: str, limit: int = TOKEN_LIMIT) -> DataFrame:
    """doc_id, n_bytes, n_tokens and over_limit for every row of ``docs``.

    Texts are counted whole; a null text counts as empty.  Other columns are ignored
    and repeated rows stay repeated.
    """
    with open(model_path, "rb") as file:
        model = docs.sparkSession.sparkContext.broadcast(file.read())

    rows = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PrefixCounter(model.value)
        for batch in slices(batches):
            counts = [counter.count(text) for text in batch.column(1).to_pylist()]
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(counts, pa.int64())],
                                  ["doc_id", "n_bytes", "n_tokens"])

    return rows.mapInArrow(run, "doc_id long, n_bytes long, n_tokens long").withColumn(
        "over_limit", F.col("n_tokens") > limit)


def default_model() -> str:
    """Path of the SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of the whole ``documents`` table, and whether a text has over 4,096 tokens."""
    return count_tokens(documents(spark, data_dir), default_model())
