"""Spelling variants, hard negatives and MinHash near duplicates on small made-up rows, against brute force."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from tidepool.llm import minhash, negatives, spelling

SCHEMA = "doc_id long, text string, word string, n long, class string, block long"


def texts(spark, rows):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, t, "x", 1, "y", 2) for i, t in rows], SCHEMA)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(rows):
    """What ``spelling_variants`` returns, by comparing all pairs of words."""
    lower = {c: c + 32 for c in range(65, 91)}
    found = Counter(w.translate(lower) for _, t in rows for w in re.findall("[A-Za-zÀ-ÿ]{7,}", t or ""))
    n = {w: c for w, c in found.items() if c >= 2}
    near = {w: [x for x in n if one_edit(w, x)] for w in n}
    best = {w: min(x, key=lambda v: (-n[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if n[b] >= 10 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return sorted((w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n)


#: Made-up words: chains of ever more common forms, doubled letters, anagrams, accents, a very long word.
WORDS = {"harbour": 700, "harbor": 900, "harbours": 30, "harbourss": 3, "aabbaabb": 2, "aaabbaabb": 20, "aabbaabbb": 20,
         "stressed": 5, "desserts": 60, "éclairs": 2, "Éclairs": 2, "eclairs": 2, "ÉCLAIRS": 2, "relation": 40, "relatoin": 3,
         "z" * 5000: 2, "z" * 5001: 25, "onceonly": 1}


@pytest.fixture(scope="module")
def spelled():
    rng = random.Random(3)
    letters = "abcd"
    more = ["".join(rng.choice(letters) for _ in range(rng.choice((7, 8, 9)))) for _ in range(400)]
    words = [w for w, n in WORDS.items() for _ in range(n)] + [w for w in more for _ in range(rng.choice((1, 2, 30)))]
    rng.shuffle(words)
    rows = [(i, " ".join(words[i::7]).title() if i % 2 else "-".join(words[i::7])) for i in range(7)]
    return [*rows, (None, "harbour harbour"), (8, None), (9, ""), rows[0]]


def test_spelling_variants_equal_brute_force(spark, spelled):
    found = spelling.spelling_variants(texts(spark, spelled))
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted(map(tuple, found.collect()))
    assert rows == variants(spelled)
    assert {r[0]: r[2] for r in rows}["harbourss"] == "harbour"


def test_large_blocks_of_words_are_cut(spark, spelled, monkeypatch):
    monkeypatch.setattr(spelling, "BLOCK", 5)
    monkeypatch.setattr(spelling, "TILE", 3)
    words = spark.createDataFrame([(w, n) for w, _, _, n, _, _ in variants(spelled)], "word string, n long")
    pairs = [(r.word, r.other) for r in spelling.near_words(words).collect()]
    assert len(pairs) == len(set(pairs)) == sum(r[4] for r in variants(spelled))


def test_spelling_of_no_rows(spark):
    assert spelling.spelling_variants(texts(spark, [])).count() == 0


def vectors(spark, rows):
    return spark.createDataFrame(
        [(i, e, k, 1, 2) for i, e, k in rows], "vec_id long, embedding array<double>, label int, score long, slot int")


def mined(rows, anchors):
    """What ``hard_negatives`` returns, by sorting all rows for each anchor."""
    rows = {i: (np.floor(np.array(e) * 256).astype(int), k) for i, e, k in rows}
    found = []
    for a in anchors:
        width = lambda x: min(len(x), len(rows[a][0]))
        score = {i: int(rows[a][0][: width(v)] @ v[: width(v)]) for i, (v, _) in rows.items()}
        order = sorted(rows, key=lambda i: (-score[i], i))
        for p in [i for i in order if rows[i][1] == rows[a][1] and i != a][:5]:
            inside = [i for i in order if rows[i][1] != rows[a][1] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            found += [(a, p, r, i, score[p], score[i]) for r, i in enumerate(inside[:5], 1)]
    return sorted(found)


def test_hard_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "ROW_BLOCK", 16)
    monkeypatch.setattr(negatives, "ANCHOR_BLOCK", 4)
    monkeypatch.setattr(negatives, "HELD", 50)
    rng = np.random.default_rng(4)
    # Few different values make many ties; one hot label holds half of the rows.
    good = [(i, (rng.integers(-3, 5, 6) / 8).tolist(), int(rng.integers(0, 2) * rng.integers(1, 5))) for i in range(300)]
    good[17] = (17, [0.5, 0.5], 1)
    good[18] = (18, [], 2)
    odd = [(900, None, 1), (901, [0.1, None, 0.2], 1), (902, [float("nan")] * 6, 1), (903, [float("inf")] * 6, 0),
           (904, [0.5] * 6, None), (None, [0.5] * 6, 1), good[30], good[60]]
    table = vectors(spark, good + odd)
    found = negatives.hard_negatives(table, table.where("vec_id % 20 = 0"))
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = mined(good, range(0, 300, 20))
    assert len(expected) > 100 and sorted(map(tuple, found.collect())) == expected


def test_hard_negatives_of_no_rows_and_huge_scores(spark):
    none = vectors(spark, [])
    assert negatives.hard_negatives(none, none).count() == 0
    table = vectors(spark, [(1, [1e30, 1.0], 0), (2, [1e30, 2.0], 0), (3, [1e30, 3.0], 1)])
    assert [tuple(r) for r in negatives.hard_negatives(table, table.where("vec_id = 1")).collect()] == [(1, 2, 1, 3, 2**56, 2**56)]


def linked(rows, percent=85, size=5):
    """(doc_id, set size, smallest linked doc_id) by comparing all pairs of documents."""
    sets = []
    for _, t in rows:
        words = (t or "").encode().lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    part = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                part = [part[j] if p == part[i] else p for p in part]
    lowest = lambda i: min((r[0] for r, p in zip(rows, part, strict=True) if p == part[i] and r[0] is not None), default=None)
    return sorted((str(r[0]), len(s), lowest(i)) for i, (r, s) in enumerate(zip(rows, sets, strict=True)))


def near_texts(seed: int, groups: int, copies: int):
    """Made-up texts in groups of near copies on both sides of the threshold."""
    rng = random.Random(seed)
    rows = []
    for _ in range(groups):
        words = [f"w{rng.randrange(500)}" for _ in range(rng.choice((3, 9, 25, 60, 200)))]
        for _ in range(copies):
            copy = list(words)
            for _ in range(rng.randrange(3)):
                copy[rng.randrange(len(copy))] = f"v{rng.randrange(50)}"
            rows.append(" ".join(copy))
    rng.shuffle(rows)
    return [(i + 10, t.upper() if i % 3 else t) for i, t in enumerate(rows)]


ODD_TEXTS = [(1, None), (2, ""), (3, " \n"), (4, "one"), (5, "ONE"), (5, "ONE"), (None, "one"), (None, "a b c d e f"), (6, "É a"), (7, "é a"),
             (8, " ".join(f"u{i % 4001}" for i in range(30_000)))]


def results(found):
    return sorted((str(r.doc_id), r.n_shingles, r.component_id) for r in found.collect())


def test_minhash_duplicates_equal_brute_force(spark):
    rows = near_texts(1, 40, 6) + ODD_TEXTS
    found = minhash.near_duplicates(texts(spark, rows))
    assert found.columns == ["doc_id", "n_shingles", "component_id", "kept"]
    assert results(found) == linked(rows)
    assert all(r.kept == (r.doc_id is not None and r.doc_id == r.component_id) for r in found.collect())


def test_large_groups_of_near_copies_are_cut(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK", 7)
    monkeypatch.setattr(minhash, "BLOCK_CLASSES", 5)
    rows = near_texts(2, 3, 60)
    assert results(minhash.near_duplicates(texts(spark, rows))) == linked(rows)


def test_minhash_duplicates_of_no_rows(spark):
    assert minhash.near_duplicates(texts(spark, [])).count() == 0


def test_sketches_estimate_the_similarity():
    rng = np.random.default_rng(0)
    short = lambda r: ((r >> 10 & 7) << 5 | r >> 5 & 31).astype(np.uint8)
    for size in (12, 80, 3000):
        guesses = []
        for _ in range(200):
            pool = rng.integers(0, 2**63, size, np.uint64)
            a, b = (short(minhash.registers(s)) for s in (pool[: size * 3 // 4], pool[size // 4 :]))
            guesses.append(minhash.estimated(b[None], np.array([size * 0.75]), a, size * 0.75)[0])
        assert abs(np.mean(guesses) - 0.5) < 0.02
