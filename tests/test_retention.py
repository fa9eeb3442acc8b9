"""Forgetting inactive users, against plain loops over the same rows."""

import json
import os

import pytest

from marquee.plans import retention
from marquee.session import fresh_dir
from marquee.sources import tables
from marquee.store import kv


def plainly_inactive(ratings, tags):
    times = {}
    for row in ratings + tags:
        if row.userId is not None and row.timestamp is not None:
            times.setdefault(row.userId, []).append(row.timestamp)
    latest = max(r.timestamp for r in ratings + tags if r.timestamp is not None)
    return {user for user, seen in times.items() if max(seen) < latest - 157680000}


@pytest.mark.parametrize("size", ["sf0.001", "odd"])
def test_erasure_equals_plain_loops(spark, data_root, size):
    ratings, tags, movies, online = (read(spark, f"{data_root}/{size}") for read in (
        tables.ratings, tables.tags, tables.movies, tables.feature_kv))
    root = fresh_dir(spark, "retention-test")
    result = retention.erase_inactive_users(ratings, tags, movies, online, root)
    old_ratings, old_tags = ratings.collect(), tags.collect()
    erased = plainly_inactive(old_ratings, old_tags)
    assert erased
    assert {tuple(r) for r in result.report.collect()} == {
        (u, sum(r.userId == u for r in old_ratings), sum(r.userId == u for r in old_tags)) for u in erased}
    left = [r for r in old_ratings if r.userId not in erased]
    assert result.ratings.count() == len(left)
    assert result.tags.count() == sum(r.userId not in erased for r in old_tags)
    rated = {r.movieId for r in left}
    gone = {f"user:{u}" for u in erased} | {f"movie:{r.movieId}" for r in old_ratings if r.movieId not in rated}
    keys = {r.key for r in result.features.online().collect()}
    new = {f"user:{r.userId}" for r in left if r.userId is not None}
    assert not keys & gone and new <= keys and {r.key for r in online.collect()} - gone <= keys
    # Another run over the result finds nobody and gives the same store.
    again = retention.erase_inactive_users(result.ratings, result.tags, movies, result.features.online(), f"{root}/again")
    assert again.report.isEmpty()

    def summary(store):
        return {r.key: (r.total_ratings, None if r.avg_rating is None else round(r.avg_rating, 9))
                for r in kv.rating_summaries(store.online()).collect()}
    assert summary(again.features) == summary(result.features)


def test_only_users_known_to_be_inactive_are_erased(spark):
    # Made-up rows: 1 is inactive, 2 only tags, 3 has no time, 4 is just at the limit, 5 is recent.
    now = 10 ** 9
    limit = now - retention.INACTIVE_SECONDS
    ratings = spark.createDataFrame([(1, 10, 3.0, limit - 1), (1, 11, 3.0, None), (2, 12, 3.0, 5), (3, 13, 3.0, None),
                                     (4, 11, 2.0, limit), (None, 14, 2.0, 5)], tables.SCHEMAS["ratings"])
    tags = spark.createDataFrame([(2, 12, "x", now), (1, 12, "y", 7), (5, 12, "z", now)], tables.SCHEMAS["tags"])
    movies = spark.createDataFrame([], tables.SCHEMAS["movies"])
    online = spark.createDataFrame([("user:1", "{}"), ("movie:10", "{}"), ("user:01", "kept"), ("movie:77", "kept")], tables.SCHEMAS["feature_kv"])
    root = fresh_dir(spark, "retention-test")
    result = retention.erase_inactive_users(ratings, tags, movies, online, root)
    assert [tuple(r) for r in result.report.collect()] == [(1, 2, 1)]
    found = {r.key: r.value for r in result.features.online().collect()}
    assert found.keys() == {"user:2", "user:3", "user:4", "movie:11", "movie:12", "movie:13", "movie:14", "user:01", "movie:77"}
    assert json.loads(found["movie:11"])["total_ratings"] == 1
    # No version of any table holds the erased user or the movie only they had rated.
    versions = spark.read.parquet(*(f"{root}/features/online/{v}" for v in os.listdir(f"{root.removeprefix('file:')}/features/online")))
    assert not versions.where("key in ('user:1', 'movie:10')").count()
    nobody = retention.erase_inactive_users(ratings.limit(0), tags.limit(0), movies, online, f"{root}/empty")
    assert nobody.report.isEmpty() and nobody.features.online().count() == 4
