"""Recommended lists against what users liked afterwards."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.operators import likes
from marquee.session import fresh_dir
from marquee.sources import tables


def test_lists_are_allowed_complete_and_better_than_the_most_liked(spark, data_root):
    ratings = tables.trait_ratings(spark, f"{data_root}/sf0.01")
    result = likes.backtest_lists(ratings, fresh_dir(spark, "likes-test"))
    rows = {tuple(r) for r in ratings.collect() if None not in tuple(r) and not math.isnan(r.rating)}
    latest = max(r[3] for r in rows)
    past = [r for r in rows if r[3] <= latest - 30 * 86400]
    liked = {r[:2] for r in rows if r[3] > latest - 30 * 86400 and r[2] >= 4}
    seen, movies = {r[:2] for r in past}, {r[1] for r in past}
    lists, most_liked = {}, 0
    for row in result.lists.orderBy("userId", "rank").collect():
        assert row.hit == ((row.userId, row.movieId) in liked)
        assert (row.userId, row.movieId) not in seen and row.movieId in movies
        lists.setdefault(row.userId, []).append(row.movieId)
        assert row.rank == len(lists[row.userId])
    popularity = {m: sum(r[1] == m and r[2] >= 4 for r in past) for m in movies}
    for user in {r[0] for r in rows}:
        allowed = sorted((m for m in movies if (user, m) not in seen), key=lambda m: (-popularity[m], m))
        assert len(set(lists.get(user, []))) == min(10, len(allowed))
        most_liked += sum((user, m) in liked for m in allowed[:10])
    hits = {r.lists: r.hits for r in result.report.collect()}
    assert hits["most liked"] == most_liked and hits["personal"] >= 1.3 * most_liked


def test_later_ratings_change_no_list(spark, data_root):
    ratings = tables.trait_ratings(spark, f"{data_root}/sf0.001").dropna()
    late = F.col("timestamp") > ratings.agg(F.max("timestamp")).first()[0] - likes.TEST_SECONDS
    other = ratings.withColumn("rating", F.when(late, 5.5 - F.col("rating")).otherwise(F.col("rating")))
    one, two = ({(r.userId, r.rank): r.movieId for r in likes.backtest_lists(x, fresh_dir(spark, "likes-test")).lists.collect()}
                for x in (ratings, other))
    assert one and one == two


@pytest.mark.parametrize("rows", [[], [(1, 2, 5.0, 10), (1, 3, None, 10 ** 9)]])
def test_nothing_to_recommend_without_earlier_rows(spark, rows):
    # Made-up rows, all of them within the last 30 days.
    found = likes.backtest_lists(spark.createDataFrame(rows, tables.SCHEMAS["ratings"]), fresh_dir(spark, "likes-test"))
    assert found.lists.isEmpty() and found.report.isEmpty()
