"""The backtest's promises: every late row predicted, from earlier rows alone, better than the mean."""

import math

import pytest
from pyspark.sql import functions as F

from marquee.operators import backtest
from marquee.sources import tables

BIG = 2 ** 40


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_predictions_beat_the_mean(spark, data_root, size):
    ratings = tables.trait_ratings(spark, f"{data_root}/{size}")
    rows = {tuple(r) for r in ratings.collect() if None not in tuple(r) and not math.isnan(r.rating)}
    latest = max(r[3] for r in rows)
    test = {r for r in rows if r[3] > latest - 30 * 86400}
    past = [r[2] for r in rows - test]
    found = backtest.predict_latest(ratings).collect()
    assert {(r.userId, r.movieId, r.rating, r.timestamp) for r in found} == test and len(found) == len(test)
    assert all(0.5 <= r.predicted <= 5.0 for r in found)
    mean = sum(past) / len(past)
    assert sum((r.predicted - r.rating) ** 2 for r in found) <= 0.7 ** 2 * sum((mean - r[2]) ** 2 for r in test)


def test_predictions_do_not_see_the_ratings_they_predict(spark, data_root):
    ratings = tables.trait_ratings(spark, f"{data_root}/sf0.001").dropna()
    latest = ratings.agg(F.max("timestamp")).first()[0]
    late = F.col("timestamp") > latest - backtest.TEST_SECONDS
    other = ratings.withColumn("rating", F.when(late, 5.5 - F.col("rating")).otherwise(F.col("rating")))
    one, two = ({(r.userId, r.movieId, r.timestamp): r.predicted for r in backtest.predict_latest(x).collect()} for x in (ratings, other))
    assert one.keys() == two.keys() and all(abs(one[k] - two[k]) < 1e-3 for k in one)


def test_unknown_users_and_movies_are_predicted(spark):
    # Made-up rows: user 9 and movie 99 have no earlier rating.
    rows = [(u, m, 1.0 if m == 10 else 5.0, 100) for u in range(5) for m in (10, 11)]
    late = [(9, 10, 3.0, 10 ** 8), (9, 99, 3.0, 10 ** 8), (1, 99, 3.0, 10 ** 8), (9, 11, None, 10 ** 8)]
    found = {(r.userId, r.movieId): r.predicted for r in backtest.predict_latest(spark.createDataFrame(
        rows + late, tables.SCHEMAS["ratings"])).collect()}
    assert len(found) == 3 and found[9, 10] < 2.5 and found[9, 99] == pytest.approx(3.0)
    only_late = backtest.predict_latest(spark.createDataFrame(late, tables.SCHEMAS["ratings"])).collect()
    assert {r.predicted for r in only_late} == {2.75}
    assert backtest.predict_latest(spark.createDataFrame([], tables.SCHEMAS["ratings"])).count() == 0
