"""Lexical search, source divergence and document quality against plain versions on small made-up rows."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from ledgerloom.llm import divergence, quality, ranking


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain_search(docs, items, k):
    """Every document scored for every item, term by term."""
    words = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    counts = [(i, Counter(words.findall(lower(t)))) for i, t in docs]
    n_docs, total = sum(c.total() > 0 for _, c in counts), sum(c.total() for _, c in counts)
    holders = Counter(t for _, c in counts for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 25 + (25 * c.total() * n_docs) // total
            s = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1))) * ((10 ** 9 * c[t]) // (1000 * c[t] + 12 * m))
                    for t in words.findall(lower(text)) if c[t])
            if s:
                scores.append((-s, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return out


@pytest.fixture(scope="module")
def word_rows():
    rng = random.Random(5)
    words = ["Été", "maison", "THE", "the", "chat", "x9", "9", "日本", "rain", "É", "straße", *(f"w{i}" for i in range(60))]
    rows = [(i, " ".join(rng.choices(words, k=rng.randint(1, 40)))) for i in range(300)]
    return rows + [(1000 + i, rows[3][1]) for i in range(50)] + [(2000, None), (2001, ""), (2002, " -- "), (2003, "the " * 9000)]


@pytest.mark.parametrize("weights", [ranking.BLOCK_WEIGHTS, 100])
def test_search_equals_plain_scores(spark, table, word_rows, monkeypatch, weights):
    monkeypatch.setattr(ranking, "BLOCK_WEIGHTS", weights)  # 100: several passes
    monkeypatch.setattr(ranking, "TILE_TERMS", 7)
    items = [(1, "The chat, the maison!"), (2, word_rows[3][1]), (3, None), (4, "nowhere"), (5, "É été Été w1 w1 w1 w2"), (6, "the " * 50)]
    found = ranking.best_documents(table([(*r, "en", "a") for r in word_rows]),
                                   spark.createDataFrame([*items, items[0]], "item_id long, text string"))
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(word_rows, items, 20))


def test_search_without_rows(spark, table):
    items = spark.createDataFrame([(1, "the cat")], "item_id long, text string")
    assert ranking.best_documents(table([]), items).collect() == []
    assert ranking.best_documents(table([(1, "the cat")]), items.where("false")).collect() == []


def test_documents_without_id_rank_last(spark, table):
    items = spark.createDataFrame([("a", "cat")], "item_id string, text string")
    found = ranking.best_documents(table([(None, "cat"), (4, "cat"), (9, "dog"), (10, "dog"), (11, "dog")]), items)
    assert [(r.rank, r.doc_id) for r in found.orderBy("rank").collect()] == [(1, 4), (2, None)]


def test_weights_beyond_exact_doubles_are_split():
    weights = np.array([[5 * 10 ** 11, 3], [7 * 10 ** 9, 0], [1, 4]])
    layers = ranking.weight_layers(weights)
    assert len(layers) > 50 and all(layer.sum(axis=0).max() * ranking.IMPACT_LIMIT < 2 ** 53 for layer in layers)
    assert np.array_equal(sum(layer.astype(np.int64) for layer in layers), weights)


def test_long_texts_are_counted_in_windows(monkeypatch):
    text = "Das Haus, straße 12 " * 50
    expected = ranking.term_counts(text)
    monkeypatch.setattr(ranking, "WINDOW_BYTES", 7)
    assert ranking.term_counts(text) == expected


def plain_divergence(rows, least, top):
    words = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
    docs = [(lang or "", source or "", Counter(words.findall(lower(text)))) for _, text, lang, source in rows]
    out = []
    for lang in {d[0] for d in docs}:
        mine = [d for d in docs if d[0] == lang]
        holders = Counter(t for d in mine for t in d[2])
        kept = [t for t in holders if holders[t] >= least]
        sums = {s: sum((d[2] for d in mine if d[1] == s), Counter()) for s in {d[1] for d in mine}}
        share = lambda c: {t: 1 + 10 ** 9 * (c[t] + 5) // (sum(c[u] for u in kept) + 5 * len(kept)) for t in kept}
        q = share(sum(sums.values(), Counter()))
        for s, c in sums.items():
            p = share(c)
            others = [(-sum(abs(p[t] - share(sums[o])[t]) for t in kept), o) for o in sums if o != s]
            terms = [(q[t] - p[t], t) for t in kept if c[t] and p[t] > q[t]]
            for part, found in (("pair", sorted(others)), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                out += [(lang, s, part, item, -f, rank) for rank, (f, item) in enumerate(found, 1)]
    return out


@pytest.mark.parametrize("passes", [False, True])
def test_divergence_equals_plain_sums(table, monkeypatch, passes):
    if passes:  # small vocabularies and tiles
        monkeypatch.setattr(divergence, "VOCABULARY", 100)
    rng = random.Random(8)
    words = ["Été", "maison", "THE", "the", "chat", "日本", "rain", "É", "straße", *(f"w{chr(97 + i)}{chr(97 + j)}" for i in range(8) for j in range(8))]
    rows = [(i, " ".join(rng.choices(words, weights=range(1, len(words) + 1), k=rng.randint(0, 30))), rng.choice(["en", "fr", None]),
             rng.choice(["a", "a", "b", "c", "é", None])) for i in range(250)]
    rows += [(900, None, "en", "only empty"), (901, "the " * 3000, "en", "long"), (902, "rare words", "lonely", "a"), (903, "12", "lonely", "b")]
    found = divergence.source_divergence(table(rows), least=9, top=5, tile=40 if passes else divergence.TILE)
    assert sorted(map(tuple, found.select("lang", "source", "part", "item", "value", "rank").collect())) == sorted(plain_divergence(rows, 9, 5))


def test_divergence_of_an_empty_table(table):
    assert divergence.source_divergence(table([])).collect() == []


def test_quality_is_learned_from_passages(spark, table):
    """Made-up texts: bad ones hold one broken passage among good ones."""
    rng = random.Random(3)
    prose = lambda n: " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))
    rows = [(i, prose(60) + (" " + "Buy now!!! " * 20 if i % 3 == 0 else "") + prose(60), "en", "a") for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(400)] + [(1, None), (5000, 1)], "doc_id long, quality int")
    docs = table([*rows, (700, None), (701, ""), (702, " \n"), (703, rows[0][1]), (703, rows[0][1])])
    found = {r.doc_id: r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()}
    assert np.mean([(found[i] > 0.5) == (i % 3 > 0) for i in range(400, 600)]) > 0.97
    assert found[700] == found[701] == found[702] and found[703] == found[0]
    nothing = quality.score(docs, quality.fit(docs, labels.where("false")))
    assert {r.score for r in nothing.collect()} == {0.5} and nothing.count() == docs.count()
    assert quality.score(docs.where("false"), quality.fit(docs, labels)).collect() == []


def test_attention_gradients():
    rng = np.random.default_rng(1)
    model = quality.learn([], np.empty(0))
    w = {k: rng.normal(0, 0.3, v.shape) for k, v in model.weights.items()}
    x, at, label = rng.normal(0, 1, (9, quality.FEATURES)), np.array([0, 2, 3, 9]), np.array([1.0, 0.0, 1.0])
    def loss():
        s = quality._forward(w, x, at)["score"]
        return -np.mean(label * np.log(s) + (1 - label) * np.log(1 - s))
    for k, g in quality._gradients(w, x, at, label).items():
        i = np.unravel_index(np.abs(g).argmax(), g.shape)
        w[k][i] += 1e-5
        up = loss()
        w[k][i] -= 2e-5
        assert g[i] == pytest.approx((up - loss()) / 2e-5, rel=1e-4)
        w[k][i] += 1e-5
