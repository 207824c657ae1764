"""Mixing, sharding and near-duplicate search against their laws and brute-force versions."""

from __future__ import annotations

import collections
import random

import numpy as np
import pytest

from ledgerloom.llm import blocks, kd_shards, minhash, mixing, vectors
from ledgerloom.llm.links import components


def words(n, seed):
    return [f"w{random.Random(seed * 100_003 + i).randrange(10 ** 6)}" for i in range(n)]


def test_mix_meets_targets(table):
    rows = [(i, " ".join(["w"] * (i % 7)), None, "abc"[i % 3] if i % 4 else None) for i in range(900)]
    docs = table(rows)
    sizes = docs.select("doc_id", "source", mixing.permuted(docs.doc_id, 0).alias("place"),
                        mixing.word_count(docs.text).alias("size"))
    plan = mixing.plan_mix(sizes, mixing.cycled_weights(docs, "source", (5, 2, 1)))
    got = mixing.placed(sizes, plan, "source", sizes.place).collect()
    taken, target, size = collections.Counter(), {}, collections.Counter()
    for r in got:
        taken[r.source] += r.size * len(r["__shards"])
        size[r.source] += r.size
        target[r.source] = r["__mix"].target
        assert len(r["__shards"]) <= 3 and all(0 <= s < mixing.SHARDS for s in r["__shards"])
    assert len(got) == 900 and sum(target.values()) == pytest.approx(sum(size.values()))
    assert all(abs(taken[s] - target[s]) <= 6 and target[s] <= 3 * size[s] for s in size)
    mix = mixing.mixed(docs, (5, 2, 1))
    assert mix.columns == docs.columns
    assert sorted((r.doc_id for r in mix.collect())) == sorted(r.doc_id for r in got for _ in r["__shards"])


def test_targets_stop_at_the_cap(spark):
    rows = [("a", 5, 10), ("b", 2, 500), ("c", 1, 5), (None, 5, 0), ("d", 1, 485)]
    got = {r.source: r.target for r in mixing.targets(spark.createDataFrame(rows, "source string, weight int, source_size long")).collect()}
    assert got["a"] == 30 and got["c"] == 15 and got[None] == 0
    assert got["b"] == pytest.approx(955 * 2 / 3) and got["d"] == pytest.approx(955 / 3)


def test_mix_of_odd_rows(table, odd_rows):
    assert mixing.mixed(table([]), (1,)).count() == 0
    ids = {r[0] for r in odd_rows}
    assert {r.doc_id for r in mixing.mixed(table(odd_rows), (5, 2, 1)).collect()} <= ids


def test_shards_hold_equal_bytes_and_keep_equal_texts_together(spark):
    random.seed(3)
    rows = [(i, i % 400, float(random.Random(i % 400).randrange(1, 50)), None if i % 9 else 1.0) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc long, content long, length double, other double")
    got = kd_shards.kd_shards(docs, {"length": docs.length, "other": docs.length * 0 + docs.content % 3},
                              docs.length, docs.content, 3, ("doc", "content")).collect()
    total = collections.Counter()
    for r in got:
        total[r.shard] += r.weight
    assert len(got) == 2000 and sorted(total) == list(range(8))
    assert max(total.values()) <= 1.1 * sum(total.values()) / 8
    assert len({(r.content, r.shard) for r in got}) == 400
    assert kd_shards.kd_shards(docs.limit(0), {"length": docs.length}, docs.length, docs.content, 2, ("doc",)).count() == 0
    assert kd_shards.levels_for(1000, 130) == 3


def test_shards_and_mix_of_a_stored_table_with_empty_texts(spark, table, odd_rows, scratch):
    table([*odd_rows, (30, "", None, "blank"), (31, None, None, "blank")]).write.parquet(f"{scratch}/documents.parquet")
    shards = kd_shards.sharded_documents(spark, scratch).collect()
    assert len(shards) == len(odd_rows) + 2 and all(r.size >= 1 for r in shards)
    mix = {r.doc_id: r for r in mixing.mixed_documents(spark, scratch).collect()}
    assert (mix[30].target, mix[30].taken) == (0, 0)


def brute_groups(sets, similar):
    group = {i: i for i in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and similar(sets[a], sets[b]):
                    group[a] = min(group[a], group[b])
        if group == before:
            return group


def test_near_duplicates_equal_brute_force(table, odd_rows):
    rows = [r for r in odd_rows if r[0] is not None]
    for k in range(12):
        text = words(60, k)
        for j in range(5):
            edited = [*text[:j * 2], f"edit{j}", *text[j * 2 + 1:]] if j else text
            rows.append((100 + 10 * k + j, " ".join(edited), None, None))
    docs = table([*rows, (None, "one two", None, None)])
    sets = {}
    for i, t, *_ in rows:
        w = (t or "").lower().split()
        sets[i] = {tuple(w[j:j + 5]) for j in range(max(1, len(w) - 4))} if w else set()
    group = brute_groups(sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b))
    got = minhash.near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r.id: r.component_id for r in got if r.id is not None} == group
    assert all(r.n_shingles == len(sets[r.id]) for r in got if r.id is not None)
    assert minhash.near_duplicates(table([])).count() == 0


def test_crowds_of_near_copies_lose_no_link(table, monkeypatch):
    """Two hundred edits of two texts, many of them just above or below the wanted similarity."""
    monkeypatch.setattr(blocks, "BLOCK", 64)
    rng = np.random.default_rng(3)
    rows = []
    for i in range(200):
        text = words(90, i % 2)
        for place in rng.choice(90, rng.integers(0, 5), replace=False):
            text[place] = f"edit{i}x{place}"
        rows.append((i, " ".join(text), None, None))
    sets = {i: {tuple(t.split()[j:j + 5]) for j in range(86)} for i, t, *_ in rows}
    group = brute_groups(sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b))
    assert 2 < len(set(group.values())) < 150
    assert {r.id: r.component_id for r in minhash.near_duplicates(table(rows)).collect()} == group


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 90)], "a long, b long")
    got = {r.id: r.component for r in components(links).collect()}
    assert got == {**{i: 0 for i in range(61)}, 90: 90, 100: 90}


def test_vector_links_equal_brute_force(spark):
    rng = np.random.default_rng(2)
    base = rng.standard_normal((300, 16))
    near = [base[i % 300] + rng.standard_normal(16) * rng.choice([0.05, 0.25, 0.33]) for i in range(900)]
    x = np.concatenate([base, near, base[:5], base[:5] * 3]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [1.0, None, *[0.0] * 14], [float("nan"), *[1.0] * 15], [float("inf")] * 16, [1.0] * 3]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(5000 + i, v) for i, v in enumerate(odd)]
    got = {r.id: r for r in vectors.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()}
    u = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (u @ u.T >= 0.95).sum(axis=1) - 1
    found = np.array([got[i].n_links for i in range(len(x))])
    assert (found <= links).all() and found.sum() >= 0.99 * links.sum() > 0
    assert all((got[5000 + i].n_links, got[5000 + i].component_id, got[5000 + i].kept) == (0, 5000 + i, True) for i in range(len(odd)))
    assert all(r.component_id <= r.id for r in got.values())
    assert vectors.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
