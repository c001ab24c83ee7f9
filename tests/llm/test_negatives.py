"""Hard negatives against comparing everything with everything, on vectors made up for these tests."""

from __future__ import annotations

import numpy as np
import pytest

from shopledger.llm import negatives

SCHEMA = "id long, label long, v array<long>"


def _brute(rows, anchors, window=(50, 95)):
    data = {i: (label, np.array(v)) for i, label, v in rows}
    out = []
    for a in sorted(anchors):
        label, point = data[a]
        score = {i: int(v @ point) for i, (_, v) in data.items() if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if data[i][0] == label][:5]:
            near = [i for i in order if data[i][0] != label and window[0] * score[p] <= 100 * score[i] <= window[1] * score[p]][:3]
            out += [(a, p, k, n, score[p], score[n]) for k, n in enumerate(near, 1)]
    return sorted(out)


@pytest.mark.parametrize("sizes", [(2048, 4096), (7, 40)])
def test_negatives_match_comparing_everything(spark, monkeypatch, sizes):
    monkeypatch.setattr(negatives, "ANCHORS", sizes[0])
    monkeypatch.setattr(negatives, "CANDIDATES", sizes[1])
    draw = np.random.default_rng(11)
    middle = draw.normal(0, 40, (4, 6))
    rows = [(i, i % 4 if i % 9 else 3, [int(x) for x in middle[i % 4] + draw.normal(0, 25, 6)]) for i in range(300)]
    rows += [(300 + i, i % 4, [5, 5, 5, 5, 5, 5]) for i in range(12)]  # ties
    rows += [(400, 7, [900, 0, 0, 0, 0, 0]), (450, 8, [0] * 6)]  # alone with their labels
    anchors = [i for i, _, _ in rows if i % 10 == 0]
    odd = [(500, None, [1] * 6), (510, 1, None), (None, 1, [1] * 6)]
    vectors = spark.createDataFrame(rows + rows[:50] + odd, SCHEMA).repartition(5)
    found = negatives.hard_negatives(vectors, vectors.where("id % 10 = 0"))
    assert sorted(map(tuple, found.collect())) == _brute(rows, anchors)


def test_no_rows_no_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.hard_negatives(empty, empty).count() == 0
    one = spark.createDataFrame([(50, 1, [1, 2])], SCHEMA)
    assert negatives.hard_negatives(one, one).count() == 0


def test_bounds_hold_and_save_work():
    draw = np.random.default_rng(5)
    anchors = 3 + np.cumsum(draw.normal(0, 0.3, (40, 8)), axis=0)
    rows = draw.normal(0, 10, (500, 8))
    tree = negatives.spanning_tree(anchors)
    truth, asked = rows @ anchors.T, 0

    def wanted(at, low, high):
        assert (low <= truth[:, at] + 1e-6).all() and (truth[:, at] <= high + 1e-6).all()
        return (high >= 60) & (low <= 80)

    for at, found, scores in negatives.bounded_scores(anchors, tree, rows, wanted):
        asked += len(found)
        assert np.allclose(scores, truth[found, at])
        assert set(np.flatnonzero((truth[:, at] >= 60) & (truth[:, at] <= 80))) <= set(found)
    assert asked < truth.size / 2
    assert tree[2].sum() <= np.linalg.norm(np.diff(anchors, axis=0), axis=1).sum()
