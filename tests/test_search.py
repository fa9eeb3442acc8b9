"""Search and association rules against plain loops, on made-up rows."""

import math
import random
import re
import unicodedata
from collections import Counter, defaultdict

import pytest

from marquee.operators import search
from marquee.sources.tables import SCHEMAS


def full_scan(movies, tags):
    """Every distinct tag text scored against every movie."""
    norm = lambda t: " ".join(unicodedata.normalize("NFC", t).lower().split())
    words = lambda t: re.findall(r"[^\W_]+", t)
    texts = defaultdict(set)
    for movie, title, _ in movies:
        texts[movie] |= {norm(title)} if title is not None else set()
    for _, movie, tag, _ in tags:
        if movie in texts and tag is not None:
            texts[movie].add(norm(tag))
    docs = {movie: Counter(w for t in own for w in words(t)) for movie, own in texts.items()}
    mean = sum(sum(d.values()) for d in docs.values()) / len(docs)
    rows = []
    for text in {norm(t[2]) for t in tags if t[2] is not None}:
        scores = {}
        for movie, own in docs.items():
            shared = [w for w in set(words(text)) if own[w]]
            if shared:
                scores[movie] = round(sum(
                    math.log(1 + (len(docs) - n + 0.5) / (n + 0.5)) * 2.2 * own[w]
                    / (own[w] + 1.2 * (0.25 + 0.75 * sum(own.values()) / mean))
                    for w in shared for n in [sum(w in d for d in docs.values())]), 6)
        order = sorted(scores, key=lambda m: (-scores[m], m))[:10]
        rows += [(text, rank, movie, scores[movie]) for rank, movie in enumerate(order, 1)]
    return sorted(rows)


def test_search_equals_a_full_scan(spark):
    rng = random.Random(3)
    pool = ["dark", "Dark", "comedy", "space", "café", "café", "2001", "war", "the", "of"]
    text = lambda n: rng.choice((" ", "  ", "-")).join(rng.choices(pool, k=rng.randint(0, n)))
    movies = [(i % 35, text(6), None) for i in range(40)] + [(99, None, None)]
    tags = [(1, rng.randint(0, 45), text(3), 1) for _ in range(150)] + [(1, 2, None, 1), (1, 2, "!?", 1), (1, 2, "unheard", 1)]
    movie_rows, tag_rows = spark.createDataFrame(movies, SCHEMAS["movies"]), spark.createDataFrame(tags, SCHEMAS["tags"])
    found = search.search(search.tag_texts(tag_rows), search.search_index(movie_rows, tag_rows)).collect()
    want = full_scan(movies, tags)
    got = sorted(map(tuple, found))
    assert [r[:3] for r in got] == [r[:3] for r in want] and len(want) > 100
    assert [r[3] for r in got] == pytest.approx([r[3] for r in want], abs=2e-6)


def test_parts_of_movies_and_texts_give_the_same_answers(spark, monkeypatch):
    tags = [(1, i % 30, f"{('dark', 'space', 'war')[i % 3]} tale {i % 7}", 1) for i in range(90)]
    movies = spark.createDataFrame([(i, "The Tale", None) for i in range(30)], SCHEMAS["movies"])
    tag_rows = spark.createDataFrame(tags, SCHEMAS["tags"])
    texts, index = search.tag_texts(tag_rows), search.search_index(movies, tag_rows)
    whole = sorted(map(tuple, search.search(texts, index).collect()))
    monkeypatch.setattr(search, "INDEX_PART", 40)
    monkeypatch.setattr(search, "TEXTS_PART", 5)
    parted = search.search(texts, index)
    assert sorted(map(tuple, parted.collect())) == whole and len(whole) == 210
