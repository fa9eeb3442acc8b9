"""Nearest vectors against a comparison of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from marquee.operators import neighbors
from marquee.session import fresh_dir
from marquee.sources.tables import read_table


def right_share(rows, found):
    """Share of the rows that are as near as the true tenth, over vectors given by id."""
    by_id, near = {i: np.array(v, float) / np.linalg.norm(v) for i, v in rows}, {}
    for row in found:
        near.setdefault(row.vec_id, []).append(row)
    right = total = 0
    for i, own in by_id.items():
        others = {j: float(own @ v) for j, v in by_id.items() if j != i and len(v) == len(own)}
        listed = sorted(near.get(i, []), key=lambda r: r.rank)
        assert [r.rank for r in listed] == list(range(1, min(10, len(others)) + 1))
        assert len({r.neighbor_id for r in listed}) == len(listed)
        assert all(abs(r.similarity - others[r.neighbor_id]) < 1e-9 for r in listed)
        assert all(a.similarity >= b.similarity for a, b in zip(listed, listed[1:]))
        if others:
            least = sorted(others.values())[-10:][0] - 1e-6
            right += sum(r.similarity >= least for r in listed)
            total += len(listed)
    return right / total


def searched(spark, frame):
    path = fresh_dir(spark, "neighbors-test")
    units = neighbors.unit_vectors(frame)
    neighbors.build_index(units, path)
    return path, neighbors.look_up(units, path).collect()


def test_neighbors_of_the_embeddings(spark, data_root):
    frame = read_table(spark, f"{data_root}/sf0.1", "embeddings")
    path, found = searched(spark, frame)
    assert right_share([(r.vec_id, r.embedding) for r in frame.collect()], found) >= 0.9
    # A new vector is looked up later, in the saved index.
    new = neighbors.unit_vectors(frame.where("vec_id = 3").withColumn("vec_id", F.lit(-1)))
    best = neighbors.look_up(new, path).where("rank = 1").first()
    assert best.similarity == pytest.approx(1.0)


def test_copies_lengths_and_unusable_vectors(spark, monkeypatch):
    monkeypatch.setattr(neighbors, "PART", 50)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(12, 6))
    rows = [(i, (centres[i % 12] + 0.1 * rng.normal(size=6)).tolist()) for i in range(600)]
    rows += [(i, [1.0, 2.0, 0.0, 0.0, 0.0, 0.0]) for i in range(600, 900)]  # a third are copies
    rows += [(i, [float(i), 1.0]) for i in range(900, 904)]  # few of their length
    odd = [(1000, None), (1001, []), (1002, [0.0] * 6), (1003, [1.0, None]), (1004, [float("nan"), 1.0]), (1005, [float("inf"), 1.0])]
    frame = spark.createDataFrame(rows + rows[:3] + odd, "vec_id long, embedding array<double>")
    _, found = searched(spark, frame)
    assert right_share(rows, found) >= 0.9
    assert searched(spark, frame.where("vec_id >= 1000"))[1] == []


def test_a_search_meets_each_part_of_the_index_once(spark):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(size=16).tolist()) for i in range(1500)]  # scattered: a search visits many cells
    units = neighbors.unit_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    path = fresh_dir(spark, "neighbors-test")
    neighbors.build_index(units, path)
    cells = neighbors.load_cells(spark, path)
    assert cells.visits > 5
    near = neighbors.compare_parts(units.select(F.col("id").alias("search"), "unit"),
                                   spark.read.schema(neighbors.VECTORS).parquet(f"{path}/vectors"), cells)
    # One list for each search, not one for each cell that it visits.
    assert near.count() == 1500 * (neighbors.NEIGHBORS + 1)
