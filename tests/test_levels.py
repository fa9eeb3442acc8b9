"""Shifts in the level of a movie's ratings, against every possible cut and planted shifts."""

import datetime
import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from marquee.operators import levels
from marquee.operators.levels import best_cut, best_cuts, rating_level_shifts


def _every_cut(days, price):
    """The best cut by exact costs of all cuts."""
    def cost(part):
        rows = [Fraction(r) for day in part for r in day]
        mean = sum(rows) / len(rows)
        return sum((r - mean) ** 2 for r in rows)

    options = []
    for extra in range(len(days)):
        for inner in combinations(range(1, len(days)), extra):
            starts = [0, *inner]
            parts = [days[a:b] for a, b in zip(starts, [*inner, len(days)])]
            options.append((sum(map(cost, parts)) + price * len(parts), len(starts), starts))
    return min(options)[2]


@pytest.mark.parametrize("price", [10, 2, Fraction(1, 2)])
def test_best_cut_equals_exhaustive_search(price):
    rng = random.Random(int(price * 2))
    for _ in range(60):
        level = rng.choice([1, 4])
        days = []
        for _ in range(rng.randint(1, 8)):
            level = rng.choice([level, level, 1, 3, 5])
            days.append([max(0.5, min(5.0, level + rng.choice([0, 0, 0.5, -0.5]))) for _ in range(rng.randint(1, 5))])
        counts, sums = np.array([len(d) for d in days]), np.array([sum(d) for d in days])
        assert best_cut(counts, sums, float(price)) == _every_cut(days, price)


def test_movies_are_cut_side_by_side(monkeypatch):
    rng = np.random.default_rng(5)
    counts = [rng.integers(1, 4, days) for days in (1, 40, 7, 40, 23, 2, 90)]
    sums = [n * rng.choice([1.0, 4.0, 4.5], len(n)) for n in counts]
    alone = [best_cut(n, s, 10.0) for n, s in zip(counts, sums)]
    calls, cut = [], levels._cut_together
    monkeypatch.setattr(levels, "_cut_together", lambda *args: (calls.append(len(args[0])), cut(*args))[1])
    assert best_cuts(counts, sums, 10.0) == alone
    assert calls == [7]
    monkeypatch.setattr(levels, "DAYS_AT_ONCE", 90)
    assert best_cuts(counts, sums, 10.0) == alone
    assert max(map(len, alone)) > 1


def test_planted_shift_is_found(spark):
    rng = random.Random(4)
    day = 86400
    rows = [(u, 1, rng.choice([3.5, 4.0, 4.5]) if u < 600 else rng.choice([1.0, 1.5]), u * day // 2) for u in range(1000)]
    rows += [(u, 2, rng.choice([2.5, 3.0, 3.5]), -u * day) for u in range(300)] + [(1, 3, 5.0, -1)]
    log = spark.createDataFrame(rows, "userId bigint, movieId bigint, rating double, timestamp bigint")
    got = {(r.movieId, r.first_day): r for r in rating_level_shifts(log).collect()}
    start = datetime.date(1970, 1, 1)
    date = lambda n: start + datetime.timedelta(days=n)
    assert set(got) == {(1, start), (1, date(300)), (2, date(-299)), (3, date(-1))}
    assert (got[1, start].last_day, got[1, start].n_ratings) == (date(299), 600)
    assert got[1, date(300)].avg_rating == pytest.approx(sum(r for _, m, r, ts in rows if m == 1 and ts >= 300 * day) / 400)
    assert (got[3, date(-1)].last_day, got[3, date(-1)].avg_rating) == (date(-1), 5.0)
    assert rating_level_shifts(log.limit(0)).count() == 0
