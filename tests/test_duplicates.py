"""Pairs of catalogue entries that look like the same film, against a comparison of all pairs."""

import random

import pytest

from marquee.functions.titles import plain_name
from marquee.operators.duplicates import same_film_pairs
from marquee.sources.tables import SCHEMAS


def _distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


def _brute_force(rows):
    listings = []
    for movie, title, _ in rows:
        if title and plain_name(title):
            year = next((int(title[i + 1:i + 5]) for i in range(len(title) - 5) if title[i] == "(" and title[i + 5] == ")"
                         and title[i + 1:i + 5].isascii() and title[i + 1:i + 5].isdigit()), 0)
            listings.append((movie, year, plain_name(title)))
    out = {}
    for i, (a, year, name) in enumerate(listings):
        for b, other_year, other in listings[:i]:
            if a != b and year == other_year and 5 * (d := _distance(name, other)) <= max(len(name), len(other)):
                pair = (min(a, b), max(a, b))
                out[pair] = min(d, out.get(pair, d))
    return {(*pair, d) for pair, d in out.items()}


@pytest.mark.parametrize("title,name", [
    ("Storm, The (1990)", "storm"), ("Amélie  (2001)", "amelie"), ("Amélie", "amelie"), ("(1984) (1999)", ""),
    ("The The", ""), ("Théâtre: 3½ (20001)", "theatre 3 20001"), ("東京 (1953)", "東京")])
def test_plain_name(title, name):
    assert plain_name(title) == name


def test_pairs_equal_a_comparison_of_all_listings(spark):
    rng = random.Random(5)
    rows = [(1, None, None), (2, "", None), (3, "(1990)", None), (4, "The (1990)", None), (5, "Up (2009)", None),
            (6, "Up (2009)", None), (6, "Up! (2009)", None), (7, "Us (2009)", None)]
    # Made-up titles over few letters, with up to a third of their characters changed.
    for movie in range(10, 260, 5):
        name = "".join(rng.choice("abcé d") for _ in range(rng.randint(3, 60)))
        for copy in range(5):
            changed = list(name)
            for _ in range(rng.randint(0, max(1, len(name) // 4))):
                at = rng.randrange(len(changed) + 1)
                changed[at:at + rng.randint(0, 1)] = rng.choice(["", "a", "b", "x"])
            rows.append((movie + copy, "".join(changed) + rng.choice(["", " (1990)", " (1990)"]), None))
    got = [tuple(r) for r in same_film_pairs(spark.createDataFrame(rows, SCHEMAS["movies"])).collect()]
    want = _brute_force(rows)
    assert len(want) > 100 and len(got) == len(set(got)) and set(got) == want


def test_given_catalogue(spark, odd):
    movies = spark.read.schema(SCHEMAS["movies"]).parquet(f"{odd}/movies.parquet")
    rows = [tuple(r) for r in movies.collect()]
    assert {tuple(r) for r in same_film_pairs(movies).collect()} == _brute_force(rows)
