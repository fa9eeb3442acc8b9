"""Streams over made-up arrival files, stopped and restarted, end equal to the batch jobs."""

import random

import pytest
from pyspark.sql import functions as F

from marquee.operators import analytics, features, tags
from marquee.sources.tables import SCHEMAS
from marquee.streaming import activity, ingest, online, sessions
from marquee.streaming import features as stream_features
from marquee.store import kv

RATINGS = SCHEMAS["ratings"]


def _ratings(seed=5, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        ts = rng.randint(0, 40 * 86400)
        rows.append((rng.choice([1, 2, 3, 424242, None]), rng.choice([10, 11, 12, None]),
                     rng.choice([0.5, 3.0, 4.5, float("nan"), None, 7.0]), rng.choice([ts, ts, None])))
    rows += rows[:20]  # redeliveries
    return rows


def _run(spark, rows, schema, folder, start, waves=3):
    """Land rows in `waves` arrival folders; start, drain and stop the stream after each."""
    df = spark.createDataFrame(rows, schema)
    for i in range(waves):
        part = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(waves)) == i)
        part.repartition(2).write.parquet(f"{folder}/landing/{i}")
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{folder}/landing/*")
        start(stream).awaitTermination()
    return df


def _same(a, b):
    def rounded(df):
        return df.select(*[F.round(c, 9).alias(c) if t == "double" else F.col(c) for c, t in df.dtypes])
    a, b = rounded(a.select(*b.columns)), rounded(b)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_user_and_movie_feature_streams(spark, tmp_path):
    work = str(tmp_path)
    df = _run(spark, _ratings(), RATINGS, work, lambda s: stream_features.start_user_features(s, work))
    _same(stream_features.current_user_features(spark, work), features.user_features(df))
    movies = spark.createDataFrame([(10, "A (1990)", "Drama"), (11, "B", "War|Drama"), (11, "B2", None)],
                                   SCHEMAS["movies"])
    work2 = str(tmp_path / "m")
    _run(spark, _ratings(), RATINGS, work2, lambda s: stream_features.start_movie_features(s, work2))
    _same(stream_features.current_movie_features(spark, work2, movies), features.movie_features(df, movies))


def test_daily_activity_stream_counts_late_rows(spark, tmp_path):
    work = str(tmp_path)
    df = _run(spark, _ratings(seed=9), RATINGS, work, lambda s: activity.start_daily_activity(s, work))
    _same(activity.current_daily_activity(spark, work), analytics.daily_rating_activity(df))


def _sessions(rows):
    """Sessions by a plain loop over each user's rows in order of time."""
    by_user = {}
    for user, movie, rating, ts in rows:
        if user is not None and ts is not None:
            by_user.setdefault(user, []).append((ts, movie, rating))
    out = set()
    for user, own in by_user.items():
        own.sort(key=lambda r: r[0])
        starts = [0] + [i for i in range(1, len(own)) if own[i][0] - own[i - 1][0] > 1800] + [len(own)]
        for a, b in zip(starts, starts[1:]):
            part = own[a:b]
            rated = [r for _, _, r in part if r is not None and r == r]
            out.add((user, part[0][0], part[-1][0], len(part), len({m for _, m, _ in part} - {None}),
                     round(sum(rated) / len(rated), 9) if rated else None))
    return out


def test_session_stream_equals_a_plain_loop(spark, tmp_path):
    rng = random.Random(11)
    rows = [(rng.choice([1, 2, 3, None]), rng.choice([10, 11, 12, 13, None]), rng.choice([0.5, 4.0, float("nan"), None]),
             rng.choice([rng.randint(-50_000, 400_000), None])) for _ in range(900)]
    rows += rows[:30]
    # Pauses of exactly the limit and one second more, across slots; a session of one moment.
    rows += [(7, 1, 3.0, 1799), (7, 1, 4.0, 3599), (7, 2, None, 5400), (8, None, None, 0)]
    work = str(tmp_path)
    _run(spark, rows, RATINGS, work, lambda s: sessions.start_rating_sessions(s, work))
    got = [tuple(r) for r in sessions.current_rating_sessions(spark, work).collect()]
    assert len(got) == len(set(got))
    assert {(*r[:5], None if r[5] is None else round(r[5], 9)) for r in got} == _sessions(rows)


def test_late_row_joins_two_sessions(spark, tmp_path):
    work = str(tmp_path)
    for i, rows in enumerate([[(1, 5, 4.0, 1000), (1, 6, 2.0, 4000)], [(1, 5, 3.0, 2500)]]):
        spark.createDataFrame(rows, RATINGS).write.parquet(f"{work}/landing/{i}")
        stream = spark.readStream.schema(RATINGS).parquet(f"{work}/landing/*")
        sessions.start_rating_sessions(stream, work).awaitTermination()
        got = sorted(tuple(r) for r in sessions.current_rating_sessions(spark, work).collect())
        assert got == [[(1, 1000, 1000, 1, 1, 4.0), (1, 4000, 4000, 1, 1, 2.0)], [(1, 1000, 4000, 3, 2, 3.0)]][i]


def test_tag_count_stream(spark, tmp_path):
    # Made-up tag spellings differing in case, spacing and accent composition.
    spellings = ["Dark Comedy", "DARK  comedy ", "café", "café", "", "   ", None, "twist"]
    rng = random.Random(2)
    rows = [(rng.randint(1, 5), rng.randint(1, 3), rng.choice(spellings), rng.randint(0, 1000)) for _ in range(200)]
    work = str(tmp_path)
    df = _run(spark, rows, SCHEMAS["tags"], work, lambda s: activity.start_tag_counts(s, work))
    _same(activity.current_tag_counts(spark, work), tags.tag_counts_per_movie(df))


def test_online_upsert_reads_every_rating_once(spark, tmp_path):
    rows, read = _ratings(seed=6, n=60), spark.sparkContext.accumulator(0)

    def counted(rating):
        read.add(1)
        return rating

    counted = F.udf(counted, "double").asNondeterministic()
    seed = spark.createDataFrame([], "key string, value string")
    _run(spark, rows, RATINGS, str(tmp_path), lambda s: online.start_online_user_upsert(
        s.withColumn("rating", counted("rating")), str(tmp_path), seed))
    assert read.value == len(rows)


def test_online_upsert_stream_equals_rebuild(spark, tmp_path):
    work = str(tmp_path)
    seed = spark.createDataFrame([("user:1", "{}"), ("user:77", '{"userId": 77.0}'), ("movie:10", "{}"),
                                  ("session:x", "{")], "key string, value string")
    df = _run(spark, _ratings(seed=4), RATINGS, work, lambda s: online.start_online_user_upsert(s, work, seed))
    store = online.current_online_store(spark, work, seed)
    rebuilt = kv.upsert(seed, kv.encode_records(features.user_features(df), "user", "userId"))
    got = kv.decode_users(store).drop("parsed")
    want = kv.decode_users(rebuilt).drop("parsed")
    _same(got, want)
    assert {r.key: r.value for r in store.where(~F.col("key").startswith("user:")).collect()} == \
        {"movie:10": "{}", "session:x": "{"}


def test_lookup_stream_answers_each_request_once(spark, tmp_path):
    work = str(tmp_path)
    store = spark.createDataFrame([("user:1", '{"a": 1}'), ("movie:5", "{")], "key string, value string")
    rows = [(i, [1, 2, None][i % 3], [5, None, 6][i % 3], None) for i in range(30)]
    requests = spark.createDataFrame(rows, SCHEMAS["lookup_requests"]).withColumn(
        "requested_at", F.timestamp_seconds(F.col("request_id") * 3600))
    _run(spark, [tuple(r) for r in requests.collect()], SCHEMAS["lookup_requests"], work,
         lambda s: online.start_lookup_answers(s, store, work))
    got = online.answered_lookups(spark, work)
    assert got.count() == 40 and got.select("request_id", "kind").distinct().count() == 40
    hits = {(r.kind, r.key): (r.found, r.value) for r in got.collect()}
    assert hits[("user", "user:1")] == (True, '{"a": 1}') and hits[("user", "user:2")] == (False, "{}")
    assert hits[("movie", "movie:5")] == (True, "{") and hits[("movie", "movie:6")] == (False, "{}")


def test_ingest_stream_is_exactly_once(spark, tmp_path):
    lines = [("landing/ratings/d1.csv", 1, "userId,movieId,rating,timestamp"),
             ("landing/ratings/d1.csv", 2, "1,2,3.0,100"), ("landing/ratings/d1.csv", 3, "x,2,3.0,100"),
             ("landing/ratings/d2.csv", 1, "movieId,userId,rating,timestamp"),
             ("landing/ratings/d2.csv", 2, "7,8,NA,200"), ("landing/ratings/d2.csv", 3, ""),
             ("landing/ratings/d3.csv", 1, "user,movie,rating,timestamp"),
             ("landing/ratings/d3.csv", 2, "1,2,3.0,100")]
    work = str(tmp_path)
    df = spark.createDataFrame(lines, SCHEMAS["csv_lines"])
    for i, name in enumerate(["d1", "d2", "d3"]):
        df.where(F.col("file").contains(name)).coalesce(1).write.parquet(f"{work}/landing/{i}")
        stream = ingest.landed_lines_stream(spark, f"{work}/landing/*")
        ingest.start_rating_ingest(stream, work).awaitTermination()
    got = sorted(tuple(r) for r in ingest.ingested_ratings(spark, work).collect())
    assert got == [("landing/ratings/d1.csv", 2, 1, 2, 3.0, 100), ("landing/ratings/d2.csv", 2, 8, 7, None, 200)]
    reasons = {(r.file, r.line_no): r.reason for r in ingest.quarantined_lines(spark, work).collect()}
    assert reasons == {("landing/ratings/d1.csv", 3): "bad_userId", ("landing/ratings/d3.csv", 2): "bad_header"}
