"""Hard negatives against a full ranking, on vectors made up for the tests."""

import numpy as np
import pytest

from marquee.llm import negatives
from pyspark.sql import functions as F


def full_ranking(rows):
    """Every anchor (an id divisible by 5) ranked against all rows by plain loops."""
    vectors = {i: [int(np.floor(256 * float(x))) for x in v] for i, v, _ in rows}
    labels, out = {i: label for i, _, label in rows}, []
    for anchor in (i for i in vectors if i % 5 == 0):
        score = {i: sum(a * b for a, b in zip(v, vectors[anchor])) for i, v in vectors.items() if len(v) == len(vectors[anchor])}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if labels[i] == labels[anchor] and i != anchor][:5]:
            near = [i for i in order if labels[i] != labels[anchor] and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            out += [(anchor, positive, k, i, score[positive], score[i]) for k, i in enumerate(near[:5], 1)]
    return sorted(out)


@pytest.mark.parametrize("clusters, spread", [(3, 0.05), (3, 0.5), (1, 0.0)])
def test_hard_negatives_equal_a_full_ranking(spark, monkeypatch, clusters, spread):
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 7)
    monkeypatch.setattr(negatives, "CHUNK_VALUES", 300)
    rng = np.random.default_rng(clusters)
    centres = rng.normal(size=(clusters, 6))
    rows = [(i, (centres[i % clusters] + spread * rng.normal(size=6)).tolist(), int(rng.integers(3))) for i in range(240)]
    rows += [(i, rng.normal(size=4).tolist(), 0) for i in range(300, 312)]  # another length
    odd = [(400, None, 1), (405, [1.0, None], 1), (410, [1.0, float("nan")], 1), (415, [float("inf")], 1), (420, [1.0] * 6, None),
           (None, [1.0] * 6, 1), rows[5], rows[6]]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")
    found = negatives.hard_negatives(frame.withColumn("score", F.lit("other")), F.col("vec_id") % 5 == 0).collect()
    want = full_ranking(rows)
    assert sorted(map(tuple, found)) == want and want
    assert negatives.hard_negatives(frame.where("false"), F.col("vec_id") % 5 == 0).count() == 0


def test_bounds_spare_most_candidates():
    rng = np.random.default_rng(2)
    anchors = np.concatenate([100 * centre + rng.integers(-3, 4, (10, 16)) for centre in rng.integers(-3, 4, (4, 16))])
    rows = rng.integers(-300, 300, (5000, 16)).astype(float)
    order, parents, edges = negatives.spanning_tree(anchors.astype(float))
    bounds, exact = negatives.Bounds(rows, anchors[order], parents, edges), rows @ anchors[order].T
    for place in range(len(anchors)):
        low, high = bounds.enter(place)
        assert (low <= exact[:, place]).all() and (exact[:, place] <= high).all()
        bounds.settle(place, low, high, np.flatnonzero(high >= np.sort(exact[:, place])[-5]))
    assert bounds.rescored < len(rows) * len(anchors) / 5
