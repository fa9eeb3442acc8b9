import json
import os

import pytest
from pyspark.sql import functions as F

from marquee.operators import checks
from marquee.plans import eda
from marquee.plans import store as jobs
from marquee.sources.tables import SCHEMAS
from marquee.store import kv
from marquee.store.publish import DirectoryKVClient, directory_client_factory, publish, read_directory
from tests.conftest import assert_same_rows, duck_rows, spark_rows

SQL_CASES = [
    (jobs.lookup_user_features_job, kv.LOOKUP_USER_FEATURES_SQL),
    (jobs.lookup_movie_features_job, kv.LOOKUP_MOVIE_FEATURES_SQL),
    (jobs.lookup_hit_rate_job, kv.LOOKUP_HIT_RATE_SQL),
    (jobs.stale_online_keys_job, kv.STALE_ONLINE_KEYS_SQL),
    (jobs.online_offline_drift_job, checks.ONLINE_OFFLINE_DRIFT_SQL),
    (jobs.check_reconciliation_job, checks.CHECK_RECONCILIATION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", SQL_CASES, ids=[c[0].__name__ for c in SQL_CASES])
def test_matches_sql(spark, data_root, folder, job, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duck_rows(data_dir, sql))


def test_decode_records(spark):
    # Made-up store values covering float spellings, NaN, truncation and foreign keys.
    store = spark.createDataFrame([
        ("user:1", '{"userId": 1.0, "avg_rating_given": 4.5, "rating_std": NaN, "total_ratings": 3.0,'
                   ' "days_since_last_rating": 2.5, "activity_span_days": 7}'),
        ("user:2", '{"userId": 2, "avg_rating_given": 3.0'),
        ("User:3", '{"userId": 3}'),
        ("movie:5", '{"movieId": 5, "title": "A, \\"B\\" (1999)", "release_year": 1999, "genre_action": 1,'
                    ' "genre_imax": 1.0, "genre_drama": null}'),
        ("movie:6", "not json"),
        ("session:1", "{}"),
    ], "key string, value string")
    users = {r.key: r for r in kv.decode_users(store).collect()}
    assert set(users) == {"user:1", "user:2"}
    u1 = users["user:1"]
    assert (u1.userId, u1.avg_rating_given, u1.rating_std, u1.total_ratings, u1.days_since_last_rating,
            u1.activity_span_days, u1.parsed) == (1, 4.5, None, 3, None, 7, True)
    assert users["user:2"].parsed is False and users["user:2"].userId is None
    movies = {r.key: r for r in kv.decode_movies(store).collect()}
    m5 = movies["movie:5"]
    assert m5.title == 'A, "B" (1999)' and m5.release_year == 1999 and m5.parsed
    assert m5.genre_vector[0] == 1 and m5.genre_vector[-1] == 1 and m5.genre_vector[7] is None
    assert m5.genre_vector[1] is None
    assert movies["movie:6"].parsed is False and movies["movie:6"].genre_vector is None


def test_feature_store_upsert_and_rerun(spark, tmp_path):
    ratings_schema = "userId bigint, movieId bigint, rating double, timestamp bigint"
    movies = spark.createDataFrame([(1, "A (1995)", "Drama"), (2, "B (1996)", "War"), (2, "B2 (1996)", "War")],
                                   "movieId bigint, title string, genres string")
    seed = spark.createDataFrame([("user:9", '{"userId": 9.0}'), ("session:x", "{"), ("movie:2", '{"old": 1}')],
                                 "key string, value string")
    store = jobs.FeatureStore(spark, str(tmp_path / "store"))
    first = spark.createDataFrame([(1, 1, 4.0, 100), (2, 1, 3.0, 200), (2, 2, 5.0, 300)], ratings_schema)
    result = store.materialize(first, movies, seed=seed)
    online = dict(spark_rows(result.online))
    assert set(online) == {"user:1", "user:2", "user:9", "session:x", "movie:1", "movie:2"}
    assert online["movie:2"] == '{"old": 1}'  # duplicated catalogue id: no new record
    assert [r.movieId for r in result.duplicate_movie_ids.collect()] == [2]
    assert json.loads(online["user:2"])["total_ratings"] == 2
    samples = dict(spark_rows(result.samples))
    assert json.loads(samples["user:1"])["userId"] == 1 and json.loads(samples["movie:1"])["movieId"] == 1
    second = spark.createDataFrame([(2, 1, 1.0, 400), (3, 1, 2.0, 500)], ratings_schema)
    again = dict(spark_rows(store.materialize(second, movies, seed=seed).online))
    assert json.loads(again["user:1"])["total_ratings"] == 1  # stale online record kept
    assert json.loads(again["user:2"])["total_ratings"] == 1
    assert "user:3" in again and "session:x" in again
    assert store.user_table.read().count() == 2  # offline replaced
    rerun = dict(spark_rows(store.materialize(second, movies, seed=seed).online))
    assert rerun == again


def test_publish_batches_and_retries(spark, tmp_path):
    records = spark.range(0, 1234, numPartitions=4).select(
        F.concat(F.lit("user:"), F.col("id").cast("string")).alias("key"), F.col("id").cast("string").alias("value"))
    root = str(tmp_path / "kv")
    publish(records, directory_client_factory(root), batch_size=100)
    # A repeat in another order changes nothing.
    publish(records.orderBy(F.rand(3)), directory_client_factory(root), batch_size=100)
    files = [f for f in os.listdir(root) if f.endswith(".json")]
    got = read_directory(spark, root)
    assert got.count() == 1234 and got.distinct().count() == 1234
    assert all(sum(1 for _ in open(os.path.join(root, f))) <= 100 for f in files)

    class Flaky(DirectoryKVClient):
        calls = 0

        def set_many(self, pairs):
            Flaky.calls += 1
            if Flaky.calls % 2 == 1:
                raise ConnectionError("made-up transient failure")
            super().set_many(pairs)

    root2 = str(tmp_path / "kv2")
    publish(records.coalesce(1), lambda: Flaky(root2), batch_size=500, backoff=0.0)
    assert read_directory(spark, root2).count() == 1234


def test_eda_report_writes_side_tables(spark, sf001, tmp_path):
    from marquee.operators import profile
    from marquee.sources import tables

    out = str(tmp_path / "eda")
    report = dict(spark_rows(eda.ratings_eda_report(
        tables.ratings(spark, sf001), tables.movies(spark, sf001), tables.tags(spark, sf001), out)))
    assert_same_rows(list(report.items()), duck_rows(sf001, profile.RATINGS_EDA_REPORT_SQL))
    for name in eda.SIDE_TABLES:
        assert spark.read.parquet(f"{out}/{name}").count() > 0


def test_decoding_is_strict_and_exact(spark):
    big = 2 ** 53 + 1
    store = spark.createDataFrame([
        ("user:1", '{"userId": %d, "total_ratings": 2.0}' % big), ("user:2", '{"userId": 3} x'),
        ("user:3", '{"userId": 3}{"userId": 4}'), ("user:4", '{"userId": 4, "rating_std": NaN}'),
        ("movie:5", '{"movieId": 5, "title": NaN}'), ("movie:6", '{"movieId": 6, "title": "NaN"}'),
    ], "key string, value string")
    users = {r.key: (r.parsed, r.userId) for r in kv.decode_users(store).collect()}
    assert users == {"user:1": (True, big), "user:2": (False, None), "user:3": (False, None), "user:4": (True, 4)}
    assert {r.key: r.title for r in kv.decode_movies(store).collect()} == {"movie:5": None, "movie:6": "NaN"}


def test_padded_ids_are_stale_but_no_second_record(spark):
    names = ("movie:007", "movie:7", "movie:9", "user:0", "user:0099", "user:1x", "user:-1", "user:5\n", "xuser:5")
    store = spark.createDataFrame([(name, "{}") for name in names], "key string, value string")
    ratings = spark.createDataFrame([(1, 7, 3.0, 1), (None, None, None, None)], SCHEMAS["ratings"])
    assert {(r.key, r.id) for r in kv.stale_online_keys(ratings, store).collect()} == {
        ("movie:9", 9), ("user:0", 0), ("user:0099", 99)}
    assert sorted(r.movieId for r in checks.online_offline_drift(ratings, store).collect()) == [7, 9]
