"""Near-duplicate groups against comparing all pairs; components against a plain union-find."""

from __future__ import annotations

import random

import numpy as np
import xxhash

from shopledger.llm import simhash
from shopledger.llm.graph import connected

WORDS = [f"w{i}" for i in range(40)]


def _fingerprint(text):
    words = (text or "").lower().split()
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(ids, near):
    root = {i: i for i in ids}
    for _ in ids:
        for a, b in near:
            root[a] = root[b] = min(root[a], root[b])
    return root


def test_groups_match_all_pairs(spark):
    draw, texts = random.Random(1), [None, "", "one two", "One TWO"]
    for _ in range(40):
        words = draw.choices(WORDS, k=400)
        for _ in range(4):
            texts.append(" ".join(words))
            words[draw.randrange(400)] = "changed"
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs.repartition(5)).collect()}
    prints = {i: _fingerprint(t) for i, t in enumerate(texts)}
    assert {i: r.fingerprint % 2**64 for i, r in rows.items()} == prints
    near = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 3]
    assert {i: r.component_id for i, r in rows.items()} == _groups(prints, near)
    assert len(near) > 20 and simhash.deduplicate(docs).count() == len({r.component_id for r in rows.values()})


def test_every_plan_finds_all_near_pairs():
    draw = np.random.default_rng(2)
    for total in (10, 10**6, 10**11):
        sample = draw.integers(0, 2**64, 300, dtype=np.uint64)
        masks = [m % 2**64 for part in simhash.plan_parts(sample, total, 3) for m in part.masks()]
        for _ in range(300):
            flips = sum(1 << int(b) for b in draw.choice(64, 3, replace=False))
            assert any(flips & m == 0 for m in masks)


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(60)] + [(100, i) for i in range(101, 160)] + [(7, 7)]
    rows = connected(spark.createDataFrame(edges, "a long, b long")).collect()
    assert len({r.root for r in rows if r.node <= 60}) == 1 and len({r.root for r in rows}) == 2 and len(rows) == 121


def test_an_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
