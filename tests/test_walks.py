"""Genre walks against the exact solution of their linear system."""

import random

import numpy as np

from marquee.operators.walks import genre_walk_scores
from marquee.sources.tables import SCHEMAS

LOG = "userId bigint, movieId bigint, rating double, timestamp bigint"


def test_scores_solve_the_linear_system(spark, tmp_path):
    rng = random.Random(8)
    # Two groups of users and movies without a link between them, and a user who likes everything in one.
    links = {(u, m) for u in range(30) for m in rng.sample(range(1, 13) if u % 2 else range(20, 26), 3)}
    links |= {(99, m) for m in range(1, 13)}
    genres = {m: rng.choice(["Drama", "War|Drama", "Drama|Drama|Comedy", None, "drama"]) for m in range(1, 13)}
    genres |= {20: "Western", 21: "IMAX|Nonsense", 50: "Horror"}  # 50 has no fans
    log = [(u, m, 4.0 + (u % 3) / 2, 0) for u, m in links] + [(5, 50, 3.5, 0), (6, 51, 1.0, 0)]
    movies = spark.createDataFrame([(m, "x", g) for m, g in genres.items()], SCHEMAS["movies"])
    got = genre_walk_scores(spark.createDataFrame(log, LOG), movies, str(tmp_path / "w")).collect()

    ids, users = sorted({m for _, m in links}), sorted({u for u, _ in links})
    likes = np.array([[(u, m) in links for u in users] for m in ids], float)
    step = (likes / likes.sum(1, keepdims=True)) @ (likes / likes.sum(0)).T
    want = {}
    for genre in ("Drama", "War", "Comedy", "Western", "IMAX"):
        first = np.array([genre in (genres.get(m) or "").split("|") for m in ids], float)
        if first.any():
            shares = np.linalg.solve(np.eye(len(ids)) - 0.5 * step.T, 0.5 * first / first.sum())
            want |= {(genre, m): s for m, s in zip(ids, shares)}
    assert len(got) == len(want) and {(r.genre, r.movieId) for r in got} == set(want)
    for r in got:
        assert abs(r.score - want[r.genre, r.movieId]) < 1e-10
    assert any(r.score == 0 for r in got)


def test_no_links_give_no_rows(spark, tmp_path):
    movies = spark.createDataFrame([(1, "x", "Drama")], SCHEMAS["movies"])
    for name, rows in {"empty": [], "disliked": [(1, 1, 2.0, 0)], "unlabelled": [(1, 2, 5.0, 0)]}.items():
        assert genre_walk_scores(spark.createDataFrame(rows, LOG), movies, str(tmp_path / name)).count() == 0
