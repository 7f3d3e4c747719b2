"""The text operators against short plain Python versions of what they count, on made-up rows."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tidepool.llm import decontaminate, language_model, packing, pages, quality, secrets, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, toxic int, score double, words string, row long"
PASSAGE = " ".join(f"Shared{i}" for i in range(40))


def made_up_texts():
    """Random words with repeats, symbols, copies, passages and made-up credentials, and odd rows."""
    rng = random.Random(8)
    words = ["alpha", "Beta", "gamma#", "d$lta", "é", "été", "x_y", "don't", "42", "日本", *(f"w{i}" for i in range(60))]
    texts = []
    for i in range(60):
        parts = [rng.choice(words) for _ in range(rng.choice((3, 30, 80, 200)))]
        if i % 5 == 0:
            parts.insert(rng.randrange(len(parts)), PASSAGE)
        if i % 7 == 0:
            parts.append(rng.choice(('api_key = "Zx9+/abc=="', "PASSWORD: hunter22", "AKIA" + "Q7" * 9, "deadbeef" * 4, "token=short")))
        if i % 3 == 0:
            parts += parts[:9]
        texts.append("".join(p + rng.choice((" ", " ", "\n", "\t", "  ")) for p in parts))
    return [*enumerate(texts), (100, None), (101, ""), (102, "\n \n"), (None, texts[0]), (5, texts[5])]


ROWS = made_up_texts()


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "en", "s", len(t or ""), 1, 0.5, "x", 3) for i, t in ROWS], SCHEMA)


def plain_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ordered(rows):
    return sorted(rows, key=str)


def lower(text):
    return (text or "").encode().lower().decode()


def test_fingerprints(docs):
    def fingerprint(text):
        words = plain_words(lower(text))
        shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        return f"{sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)):016x}"

    assert ordered((r.doc_id, r.fingerprint) for r in simhash.near_duplicates(docs).collect()) == ordered((i, fingerprint(t)) for i, t in ROWS)


def test_quality_counts(docs):
    def counts(text):
        words = plain_words(text)
        triples = Counter(zip(words, words[1:], words[2:], strict=False))
        covered = {i + k for i in range(len(words) - 2) if triples[tuple(words[i : i + 3])] > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if plain_words(line)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))

    found = [(r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in quality.judge(docs).collect()]
    assert ordered(found) == ordered((i, *counts(t)) for i, t in ROWS)


def test_secret_spans(docs):
    assign = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)

    def spans(text):
        text = text or ""
        found = [(m.start(), 0, m.end()) for m in assign.finditer(text) if len(m[2]) >= 6]
        found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])

    found = [(r.doc_id, sorted(tuple(s) for s in r.spans if s[1] < 3)) for r in secrets.find_secrets(docs).collect()]
    assert ordered(found) == ordered((i, spans(t)) for i, t in ROWS) and sum(len(s) for _, s in found) > 5


@pytest.mark.parametrize("broadcast_windows", [0, decontaminate.BROADCAST_WINDOWS])
def test_contaminated_words(spark, docs, broadcast_windows):
    items = [(1, PASSAGE.upper()), (2, "Beta, 42"), (3, None), (4, " ".join(f"other{i}" for i in range(20))), (5, PASSAGE[70:])]
    split = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
    grams = {}
    for item, text in items:
        words = split(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            grams.setdefault(tuple(words[i : i + 13]), set()).add(str(item))

    def hits(text):
        words, covered, found = split(text), set(), set()
        for n in {len(g) for g in grams}:
            for i in range(len(words) - n + 1):
                if own := grams.get(tuple(words[i : i + n])):
                    covered.update(range(i, i + n))
                    found |= own
        return len(words), len(covered), sorted(found), bool(covered) and 20 * len(covered) >= len(words)

    rows = decontaminate.contamination(docs, spark.createDataFrame(items, "item_id long, text string"),
                                       broadcast_windows=broadcast_windows).collect()
    assert ordered((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in rows) == ordered((i, *hits(t)) for i, t in ROWS)


def test_base_log_probabilities(docs):
    held = lambda i: i is not None and i % 4 == 0
    tokens = [(i, [*plain_words(lower(t)), None]) for i, t in ROWS]
    count = Counter(w for i, words in tokens if not held(i) for w in words)
    total = sum(count.values())
    base = lambda words: sum(math.log10((count[w] + 0.1) / (total + 0.1 * (len(count) + 1))) for w in words)
    rows = language_model.score(docs, F.coalesce(F.col("doc_id") % 4 == 0, F.lit(False))).collect()
    found = ordered((r.doc_id, r.n_tokens, r.n_known, round(r.base_score, 6)) for r in rows)
    assert found == ordered((i, len(w), sum(count[x] > 0 for x in w), round(base(w), 6)) for i, w in tokens)


def test_packed_pieces_hold_all_tokens(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(packing.default_tokenizer())
    expected = []
    for i, text in ROWS:
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        cuts = [ids[s : s + 100] for s in range(0, len(ids), 100)]
        expected += [(i, p, 100 * p, len(c), zlib.crc32(c.tobytes())) for p, c in enumerate(cuts)]
    rows = packing.pack_documents(docs, packing.default_tokenizer(), 100).collect()
    assert ordered((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in rows) == ordered(expected)
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 100


def test_every_window_of_a_text_is_scored():
    rng = random.Random(1)
    words = [f"word{i}" for i in range(200)]
    texts = [" ".join(rng.choices(words, k=60) + ["blarghen", "blorghish"] * (i % 2)) for i in range(120)]
    scorer = toxicity.fit(texts, [i % 2 for i in range(120)])

    def highest(text):
        found = np.array([scorer.inputs(w) for w in toxicity.text_words(text)], np.float32).reshape(-1, toxicity.INPUTS)
        padded = np.zeros((max(len(found), toxicity.WINDOW), toxicity.INPUTS), np.float32)
        padded[: len(found)] = found
        starts = range(max(1, len(found) - toxicity.WINDOW + 1))
        return max(scorer.forward(scorer.tables(padded), np.arange(s, s + toxicity.WINDOW)[None])[0] for s in starts)

    clean = rng.choices(words, k=150)
    cases = [" ".join([*clean[:k], "blarghen", "blorghish", *clean[k:]]) for k in (0, 1, 23, 24, 75, 149, 150)]
    cases += [None, "", "blarghen", " ".join(clean[:31]), "x" * 100 + "blarghen", texts[1]]
    both = toxicity.TextScorer(scorer)
    for found in (both.scores(cases), both.scores(cases)):  # the second time from memory
        assert found == pytest.approx([highest(t) for t in cases], abs=1e-4)
    assert (both.scores(cases[:7]) > 0.7).all()


def test_toxicity_with_few_labels_leaves_clean_texts_alone():
    rng = random.Random(2)
    words = [f"{a}{b}" for a in ("mar", "tol", "sen", "vik", "ost", "bre") for b in ("an", "el", "ing", "ur", "os", "ith", "ane")]
    text = lambda toxic: " ".join(rng.choices(words, k=80) + ["grobnak you"] * toxic)
    scorer = toxicity.TextScorer(toxicity.fit([text(i % 8 == 0) for i in range(160)], [int(i % 8 == 0) for i in range(160)]))
    assert (scorer.scores([text(0) for _ in range(100)]) >= 0.7).sum() <= 2
    assert (scorer.scores([text(1) for _ in range(50)]) >= 0.7).sum() >= 45


SENTENCE = "Some sentence of the article with enough words to count as its text, number {}."


def test_pages_give_back_the_articles_they_were_made_from(spark):
    """Made-up pages: an article in different markup, among menus, adverts, notices, forms and comments."""
    rng = random.Random(5)
    shells = ["<article>{}</article>", '<main class="layout with-sidebar"><article>{}</article></main>', '<div class="post has-sidebar"><article>{}</article></div>',
              '<div class="search-result"><div id="text">{}</div></div>']
    around = ['<nav><ul><li><a href="/">Home</a></ul></nav>', '<div class="sidebar"><p>Read this too</p></div>', "<header><p>Site</p></header>",
              '<div id="cookie-notice">We use cookies.</div>', '<section class="comments"><p>Reader: I liked it.</p></section>', "<footer>Imprint</footer>",
              '<div class="ad banner">Buy now</div>', "<form><label>Mail</label></form>", "<script>var x = '<p>';</script>"]
    inside = ['<section id="discussion"><p>{}</p></section>', '<h2 id="related-work">{}</h2>', "<blockquote>{}</blockquote>", "<ul><li>{}</li></ul>",
              '<div class="search feedback"><p>{}</p></div>', '<p class="alert">{}</p>', "<p>{}</p>", "<p>{}</p>"]
    rows, expected = [], {}
    for i in range(80):
        blocks = [SENTENCE.format(rng.randrange(10**6)) for _ in range(rng.randrange(3, 12))]
        marked = "".join(rng.choice(inside).format(b.replace(" ", "\n ", 2)) for b in blocks)
        before, after = (rng.sample(around, 3) for _ in range(2))
        rows.append((i, None, f"<html><body class='comments-open'>{''.join(before)}{shells[i % 4].format(marked)}{''.join(after)}</body></html>", "x", 1))
        expected[i] = "\n\n".join(blocks)
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string, n_chars int")
    found = pages.extract_main_text(table).collect()
    assert {r.page_id: r.text for r in found} == expected and all(r.n_chars == len(r.text) for r in found)
    assert pages.extract_main_text(table.limit(0)).count() == 0


def test_pipeline_stages_with_clashing_columns(spark, docs, tmp_path):
    """All stages in turn, on documents whose extra columns are named like those the stages make."""
    folder = str(tmp_path)
    docs.where("doc_id is not null").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 9 == 0)) for i in range(60)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, PASSAGE)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    columns, kept = docs.columns, spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id: r.text for r in kept.select("doc_id", "text").collect()} if "text" in kept.columns else {}
        kept = stage(spark, kept, folder)
        kept.write.parquet(f"{folder}/after_{name}")
        kept = spark.read.parquet(f"{folder}/after_{name}")
        if name != "packing":
            assert kept.columns == columns and {r.doc_id for r in kept.select("doc_id").collect()} <= before.keys()
        if name == "decontamination":
            assert kept.where(F.col("text").contains(PASSAGE) & (F.length("text") < 1500)).count() == 0
        if name == "secrets":
            assert kept.where(F.col("text").contains("deadbeef")).count() == 0
    assert {r.doc_id for r in kept.select("doc_id").distinct().collect()} == before.keys()
    assert corpus_pipeline.run(spark, folder).count() == kept.count()
