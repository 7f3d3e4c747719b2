"""Toxicity scores from a small bidirectional gated recurrent network with attention pooling.

Every word enters with word and character inputs: how much more often it, and the
character runs inside it, occur in toxic training texts than in clean ones.  Character
runs recognise forms of a word that training never saw.  Two gated recurrent layers read
a window of words from both ends, attention weighs the words, and a logistic unit scores
the window.  A window starts at every word of the text, whose score is the highest one.

Most words say nothing about toxicity and enter alike, as zeros, so many windows are equal.
A hash of what the network would see, rolled along the text, finds them; each different
window is scored once.

The network is trained with numpy on the driver, on a bounded sample of labelled
documents.  Labels belong to whole documents, so each gives the window that stands out
most.  For clean documents that is the hardest example they have.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tidepool.llm.common import Memo, documents, remainder_of_id, slices
from tidepool.llm.minhash import shingles
from tidepool.workspace import read_table

#: Labelled documents of each class that training uses at most.
SAMPLE_PER_CLASS = 2000
WINDOW = 32
HIDDEN = 6
INPUTS = 4
THRESHOLD = 0.7
#: Share of toxic windows in training.  The scores are chances of toxicity where about as many texts are toxic.
TOXIC_SHARE = 0.1
#: How many missed toxic texts are as bad as one rejected clean text, when the threshold is set.
CLEAN_COST = 10
#: Different windows whose scores a task remembers.
REMEMBERED = 1_000_000
#: Documents in which a word or character run must occur in training to count.
LEAST_DOCUMENTS = 3
#: Items count if their share in toxic documents is e times that in clean ones, each 1.5 standard deviations to the worse.
LEAST_LEANING, DEVIATIONS = 1.0, 1.5
#: An odd number, for hashes that roll along a text.
_BASE = 0x9E3779B97F4A7C15

_TOKEN = re.compile(r"\w+")


def text_words(text: str | None) -> list[str]:
    """Lower-case words of letters, digits and underscores; none for a null text."""
    return _TOKEN.findall((text or "").lower())


def character_runs(word: str) -> Iterator[str]:
    """Runs of 3 to 6 characters of a word, its two ends marked."""
    marked = f"^{word}$"
    return (marked[i : i + n] for n in (3, 4, 5, 6) for i in range(len(marked) - n + 1))


def _leanings(toxic: Counter, clean: Counter, n_toxic: int, n_clean: int) -> dict[str, float]:
    """How strongly each item speaks for toxic documents: a careful log ratio of its document shares.

    The share in toxic documents is taken at the low end of what chance allows, that in
    clean ones at the high end.
    """
    found = {}
    for item, n in toxic.items():
        if n >= LEAST_DOCUMENTS:
            other = clean[item]
            low = (n - DEVIATIONS * math.sqrt(n)) / (n_toxic + 1)
            high = (other + 1 + DEVIATIONS * math.sqrt(other)) / (n_clean + 1)
            if (value := math.log(low / high)) > LEAST_LEANING:
                found[item] = value
    return found


class WindowScorer:
    """The network: word inputs, two recurrent layers, attention and a logistic unit."""

    def __init__(self, words: dict[str, float], runs: dict[str, float], seed: int = 7):
        self.words, self.runs = words, runs
        rng = np.random.default_rng(seed)
        h, d = HIDDEN, INPUTS
        normal = lambda *shape: rng.normal(0, 1 / math.sqrt(shape[0]), shape)
        self.weights = {"V": normal(2 * h, 2 * h), "v": normal(2 * h), "o": normal(2 * h), "c": np.zeros(1)}
        for side in "fb":
            self.weights |= {f"W{side}": normal(d, 3 * h), f"U{side}": normal(h, 3 * h), f"b{side}": np.zeros(3 * h)}

    def inputs(self, word: str) -> tuple[float, ...]:
        """What the network sees of a word: its own leaning, and the highest, mean and number of those of its runs."""
        leanings = [self.runs[r] for r in {r for r in character_runs(word) if r in self.runs}]
        if not leanings:
            return (self.words.get(word, 0.0), 0.0, 0.0, 0.0)
        return (self.words.get(word, 0.0), max(leanings), sum(leanings) / len(leanings), math.log1p(len(leanings)))

    def _read(self, projected: np.ndarray, side: str, keep: list | None) -> np.ndarray:
        """States of one recurrent layer over (windows, words, gates) inputs; ``keep`` gets what training needs."""
        h = HIDDEN
        U = self.weights[f"U{side}"].astype(projected.dtype)
        n, length, _ = projected.shape
        state = np.zeros((n, h), projected.dtype)
        states = np.empty((n, length, h), projected.dtype)
        for t in range(length) if side == "f" else range(length - 1, -1, -1):
            x = projected[:, t]
            gates = 1 / (1 + np.exp(-(x[:, : 2 * h] + state @ U[:, : 2 * h])))
            update, reset = gates[:, :h], gates[:, h:]
            new = np.tanh(x[:, 2 * h :] + (reset * state) @ U[:, 2 * h :])
            if keep is not None:
                keep.append((t, state, update, reset, new))
            state = state + update * (new - state)
            states[:, t] = state
        return states

    def forward(self, tables: dict[str, np.ndarray], codes: np.ndarray, keep: dict | None = None) -> np.ndarray:
        """Probabilities of windows given as word codes; ``tables`` hold each word's gate inputs."""
        w = self.weights
        steps = {side: None if keep is None else [] for side in "fb"}
        states = np.concatenate([self._read(tables[side][codes], side, steps[side]) for side in "fb"], axis=2)
        hidden = np.tanh(states @ w["V"].astype(states.dtype))
        attention = np.exp(hidden @ w["v"].astype(states.dtype))
        attention /= attention.sum(1, keepdims=True)
        pooled = np.einsum("nt,nth->nh", attention, states)
        if keep is not None:
            keep.update(steps=steps, states=states, hidden=hidden, attention=attention, pooled=pooled)
        return 1 / (1 + np.exp(-(pooled @ w["o"] + w["c"])))

    def tables(self, features: np.ndarray) -> dict[str, np.ndarray]:
        """Gate inputs of each word for both directions."""
        return {side: (features @ self.weights[f"W{side}"] + self.weights[f"b{side}"]).astype(features.dtype) for side in "fb"}

    def _gradients(self, features: np.ndarray, codes: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
        w, h, kept = self.weights, HIDDEN, {}
        error = (self.forward(self.tables(features), codes, kept) - labels) / len(labels)
        states, hidden, attention = kept["states"], kept["hidden"], kept["attention"]
        grads = {"o": kept["pooled"].T @ error, "c": error.sum(keepdims=True)}
        d_pooled = error[:, None] * w["o"]
        d_attention = np.einsum("nh,nth->nt", d_pooled, states)
        d_score = attention * (d_attention - (attention * d_attention).sum(1, keepdims=True))
        grads["v"] = np.einsum("nt,nth->h", d_score, hidden)
        d_hidden = d_score[:, :, None] * w["v"] * (1 - hidden**2)
        grads["V"] = np.einsum("nth,ntk->hk", states, d_hidden)
        d_states = attention[:, :, None] * d_pooled[:, None] + d_hidden @ w["V"].T
        x = features[codes]
        for k, side in enumerate("fb"):
            U = w[f"U{side}"]
            grads |= {f"{name}{side}": np.zeros_like(w[f"{name}{side}"]) for name in "WUb"}
            carried = np.zeros((len(codes), h))
            for t, before, update, reset, new in reversed(kept["steps"][side]):
                d = carried + d_states[:, t, k * h : (k + 1) * h]
                d_new = d * update * (1 - new**2)
                back = d_new @ U[:, 2 * h :].T
                d_gates = np.concatenate(
                    [d * (new - before) * update * (1 - update), back * before * reset * (1 - reset)], axis=1)
                carried = d * (1 - update) + back * reset + d_gates @ U[:, : 2 * h].T
                grads[f"U{side}"] += np.concatenate([before.T @ d_gates, (reset * before).T @ d_new], axis=1)
                d_x = np.concatenate([d_gates, d_new], axis=1)
                grads[f"W{side}"] += x[:, t].T @ d_x
                grads[f"b{side}"] += d_x.sum(0)
        return grads

    def train(self, features: np.ndarray, codes: np.ndarray, labels: np.ndarray, steps: int = 300, batch: int = 128) -> None:
        """Fit the weights by Adam on the cross entropy of the windows."""
        rng = np.random.default_rng(11)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in range(2))
        for step in range(1, steps + 1):
            pick = rng.integers(0, len(codes), batch)
            rate = 0.02 * (1 - 0.9 * step / steps)
            for name, g in self._gradients(features, codes[pick], labels[pick]).items():
                mean[name] = 0.9 * mean[name] + 0.1 * g
                square[name] = 0.99 * square[name] + 0.01 * g * g
                self.weights[name] = self.weights[name] - rate * (mean[name] / (1 - 0.9**step)) / (
                    np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)


def windows(codes: np.ndarray) -> np.ndarray:
    """The windows that start at each word of a text, as rows of codes; a short text is one window, padded with code 0."""
    padded = np.zeros(max(len(codes), WINDOW), codes.dtype)
    padded[: len(codes)] = codes
    return np.lib.stride_tricks.sliding_window_view(padded, WINDOW)


def _log_odds(p):
    p = np.clip(p, 1e-9, 1 - 1e-9)
    return np.log(p / (1 - p))


def best_cut(found: np.ndarray, labels: np.ndarray) -> float:
    """Where to part toxic from clean, if rejecting a clean text is ``CLEAN_COST`` times as bad as missing a toxic one.

    Of cuts that are equally good, the middle one.
    """
    order = np.sort(found)
    cuts = np.r_[order[0] - 1, (order[1:] + order[:-1]) / 2, order[-1] + 1]
    toxic, clean = np.sort(found[labels == 1]), np.sort(found[labels == 0])
    cost = np.searchsorted(toxic, cuts) / len(toxic) + CLEAN_COST * (1 - np.searchsorted(clean, cuts) / len(clean))
    good = cuts[cost <= cost.min() + 1e-9]
    return (good[0] + good[-1]) / 2


def without_copies(texts: list[str | None], labels: list[int]) -> tuple[list[str | None], list[int]]:
    """The sample without near copies inside each class, whose words would seem to be typical of it.

    A text goes if one of its four smallest shingle hashes is among those of an earlier one.
    """
    seen, kept = {}, []
    for i, (text, label) in enumerate(zip(texts, labels, strict=True)):
        smallest = shingles((text or "").encode())[:4].tolist()
        known = seen.setdefault(label, set())
        if known.isdisjoint(smallest):
            kept.append(i)
            known.update(smallest)
    return [texts[i] for i in kept], [labels[i] for i in kept]


def fit(texts: list[str | None], labels: list[int]) -> WindowScorer:
    """A scorer trained on texts with labels 1 (toxic) and 0 (clean); near copies count once."""
    texts, labels = without_copies(texts, labels)
    labels = np.array(labels, float)
    fold = np.zeros(len(texts), int)
    for label in (0, 1):  # each half gets half of either class
        fold[labels == label] = np.arange((labels == label).sum()) % 2
    runs = Memo(lambda word: set(character_runs(word)), 10_000)
    # Document counts by half, label, and kind (words, character runs).  Only what some toxic
    # documents share can matter, so clean ones are counted for that alone.
    counts = [[[Counter(), Counter()] for _ in range(2)] for _ in range(2)]
    shared = [None, None]
    for label in (1, 0):
        for i in np.flatnonzero(labels == label):
            words = set(text_words(texts[i]))
            for kind, items in enumerate((words, set().union(*(runs[w] for w in words)))):
                counts[fold[i]][label][kind].update(items if label else items & shared[kind])
        if label:
            for kind in (0, 1):
                total = counts[0][1][kind] + counts[1][1][kind]
                shared[kind] = {item for item, n in total.items() if n >= LEAST_DOCUMENTS}
                for half in (0, 1):
                    known = counts[half][1][kind]
                    counts[half][1][kind] = Counter({item: known[item] for item in shared[kind] if item in known})

    def scorer_of(halves: tuple[int, ...]) -> WindowScorer:
        sizes = [sum(int(((labels == label) & (fold == half)).sum()) for half in halves) for label in (1, 0)]
        return WindowScorer(*(
            _leanings(*(sum((counts[half][label][kind] for half in halves), Counter()) for label in (1, 0)), *sizes)
            for kind in (0, 1)))

    # The inputs of each half come from the counts of the other, as those of unseen texts do.
    scorer = scorer_of((0, 1))
    inputs = [Memo(scorer_of((1 - half,)).inputs, 100_000) for half in (0, 1)]
    features, chosen = [np.zeros((1, INPUTS))], []
    for k, text in zip(fold, texts, strict=True):
        found = np.array([inputs[k][w] for w in ["", *text_words(text)]])
        strength = windows(found[1:, 0] + found[1:, 1])
        best = windows(np.arange(1, len(found)))[np.argmax(strength.max(1) * 100 + strength.sum(1))]
        chosen.append(np.where(best > 0, np.arange(WINDOW) + 1 + (len(features) - 1) * WINDOW, 0))
        features.append(found[best])
    features = np.concatenate(features)
    if len(set(labels.tolist())) == 2:
        # A window of nothing is clean.
        toxic, clean = (np.flatnonzero(labels == y) for y in (1, 0))
        size = max(len(toxic), len(clean))
        order = np.concatenate([np.resize(toxic, math.ceil(size * TOXIC_SHARE / (1 - TOXIC_SHARE))), np.resize(clean, size)])
        picked = np.concatenate([np.array(chosen)[order], np.zeros((size // 20 + 1, WINDOW), np.int64)])
        scorer.train(features, picked, np.r_[labels[order], np.zeros(size // 20 + 1)])
        found = scorer.forward(scorer.tables(features), np.array(chosen))
        scorer.weights["c"] = scorer.weights["c"] + _log_odds(THRESHOLD) - best_cut(_log_odds(found), labels)
    else:
        scorer.weights["c"] -= 5.0
        scorer.weights["o"] *= 0.0
    return scorer


class TextScorer:
    """Scores whole texts with a ``WindowScorer``, each different window once."""

    def __init__(self, scorer: WindowScorer):
        self.scorer = scorer
        self._inputs = Memo(scorer.inputs, 300_000)
        self._known: dict[int, float] = {}

    def scores(self, texts: list[str | None]) -> np.ndarray:
        """The highest score among all windows of each text."""
        number: dict[tuple, int] = {(0.0,) * INPUTS: 0}  # words that the network cannot tell apart share a code
        texts = [np.array([number.setdefault(self._inputs[w], len(number)) for w in text_words(text)], np.int64) for text in texts]
        gap = np.zeros(WINDOW, np.int64)
        codes = np.concatenate([part for text in texts for part in (text, gap)])
        counts = np.array([max(1, len(text) - WINDOW + 1) for text in texts])
        first = np.cumsum([0, *(len(text) + WINDOW for text in texts[:-1])])
        starts = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())

        marks = np.array([0 if k == 0 else xxhash.xxh64_intdigest(np.array(i).tobytes()) for i, k in number.items()], np.uint64)
        up, down = (np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(codes), b, np.uint64)]) for b in (_BASE, pow(_BASE, -1, 2**64)))
        sums = np.r_[np.uint64(0), np.add.accumulate(marks[codes] * up[:-1])]
        keys, at, which = np.unique((sums[starts + WINDOW] - sums[starts]) * down[starts], return_index=True, return_inverse=True)
        keys = keys.tolist()
        if len(self._known) > REMEMBERED:
            self._known.clear()
        new = [i for i, key in enumerate(keys) if key not in self._known]
        tables = self.scorer.tables(np.array(list(number), np.float32))
        for i in range(0, len(new), 2048):
            part = new[i : i + 2048]
            rows = codes[starts[at[part]][:, None] + np.arange(WINDOW)]
            self._known.update(zip((keys[k] for k in part), self.scorer.forward(tables, rows).tolist(), strict=True))
        return np.maximum.reduceat(np.array([self._known[key] for key in keys])[which], np.cumsum(counts) - counts)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> list[tuple[str | None, int]]:
    """Texts and labels of up to ``per_class`` documents of each class, in an order set by their ids' hashes."""
    known = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    ids = None
    for label in (0, 1):
        some = known.where(F.col("toxic") == label).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class)
        ids = some if ids is None else ids.union(some)
    rows = docs.select("doc_id", "text").join(F.broadcast(ids), "doc_id").groupBy("doc_id").agg(
        F.min("text").alias("text"), F.first("toxic").alias("toxic"))
    return [(row.text, row.toxic) for row in rows.orderBy("doc_id").collect()]


def add_scores(docs: DataFrame, scorer: WindowScorer, column: str = "score") -> DataFrame:
    """``docs`` with the toxicity (0 to 1) of each row's whole ``text`` in a new column.

    All other columns pass through.  Null and empty texts are scored as an empty window.
    """
    shared = docs.sparkSession.sparkContext.broadcast(scorer)
    at = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = TextScorer(shared.value)
        for batch in slices(batches, 1000):
            if batch.num_rows:
                found = scorer.scores(batch.column(at).to_pylist())
                yield pa.record_batch([*batch.columns, pa.array(found.astype(float))], [*batch.schema.names, column])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField(column, DoubleType())]))


def trained_scorer(docs: DataFrame, labels: DataFrame) -> WindowScorer:
    """A scorer fitted to a bounded sample of the labelled documents."""
    sample = labelled_sample(docs, labels)
    return fit([text for text, _ in sample], [label for _, label in sample])


def without_toxic(docs: DataFrame, scorer: WindowScorer, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the rows whose text scores ``threshold`` or more."""
    return add_scores(docs, scorer, "__toxicity").where(F.col("__toxicity") < threshold).drop("__toxicity")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents; every third id by checksum is held out from training."""
    docs = documents(spark, data_dir).select("doc_id", "text")
    held_out = remainder_of_id(3) == 1
    scorer = trained_scorer(docs, read_table(spark, data_dir, "labels").where(~held_out))
    return add_scores(docs, scorer).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
