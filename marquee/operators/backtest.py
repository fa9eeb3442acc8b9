"""Backtest of a rating model: train on the past, predict the latest ratings.

A prediction is the mean rating plus an offset of the movie, an offset of the user and the
product of their vectors. Offsets are shrunk towards zero by the number of ratings behind them.
What the past does not know adds nothing, so a new user gets the movie's usual rating, a new
movie the user's, and every pair has a prediction.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marquee.functions.columns import usable_rating
from marquee.operators.checks import RATING_RANGE
from marquee.operators.ids import numbered_log, restore_ids
from marquee.session import fresh_dir, shared_root

TEST_SECONDS = 30 * 86400
RANK = 6
ITERATIONS = 15
# Per rating of a user or movie.
REGULARIZATION = 0.05
# Ratings' worth of evidence that an offset has to outweigh.
PRIOR = 3.0
SEED = 7


def usable_rows(ratings: DataFrame) -> DataFrame:
    """Distinct rows without a null or NaN."""
    columns = ("userId", "movieId", "rating", "timestamp")
    return ratings.select(*columns).where(usable_rating("rating").isNotNull()).dropna().distinct()


def split_by_time(rows: DataFrame, seconds: int = TEST_SECONDS) -> DataFrame:
    """Add `test`: whether a row is from the last `seconds` before the latest timestamp."""
    latest = rows.agg(F.max("timestamp").alias("latest"))
    return rows.join(F.broadcast(latest)).withColumn(
        "test", F.col("timestamp") > F.col("latest") - seconds).drop("latest")


def offsets(rows: DataFrame, column: str, left: Column) -> DataFrame:
    """Mean of what is `left` to explain per value of a column, shrunk by `PRIOR`."""
    return rows.groupBy(column).agg((F.sum(left) / (F.count("*") + F.lit(PRIOR))).alias(f"{column}_offset"))


@dataclass
class PastModel:
    mean: float
    by_movie: DataFrame  # movieId, movieId_offset
    by_user: DataFrame   # userId, userId_offset
    als: ALSModel        # what the offsets leave to explain


def learn(past: DataFrame) -> PastModel | None:
    """Fit the model to rows whose ids fit in 32 bits; None if there are no rows."""
    mean = past.agg(F.avg("rating")).first()[0]
    if mean is None:
        return None
    by_movie = offsets(past, "movieId", F.col("rating") - mean)
    known = past.join(by_movie, "movieId")
    by_user = offsets(known, "userId", F.col("rating") - mean - F.col("movieId_offset"))
    left = (F.col("rating") - mean - F.col("movieId_offset") - F.col("userId_offset")).cast("float")
    blocks = max(1, past.sparkSession.sparkContext.defaultParallelism)
    als = ALS(rank=RANK, maxIter=ITERATIONS, regParam=REGULARIZATION, seed=SEED, userCol="userId", itemCol="movieId",
              ratingCol="rating", coldStartStrategy="nan", numUserBlocks=blocks, numItemBlocks=blocks)
    return PastModel(mean, by_movie, by_user, als.fit(
        known.join(by_user, "userId").select("userId", "movieId", left.alias("rating"))))


def predict_latest(ratings: DataFrame, seconds: int = TEST_SECONDS) -> DataFrame:
    """One row per rating of the last `seconds`: `userId`, `movieId`, `timestamp`, `rating` and
    `predicted`, which lies within the rating scale and depends on earlier rows only. Rows with a
    null or NaN are left out and exact repeats count once. Without earlier rows the middle of the
    scale is predicted."""
    spark = ratings.sparkSession
    shared_root(spark)
    numbered, users, movies = numbered_log(split_by_time(usable_rows(ratings), seconds))
    path = fresh_dir(spark, "backtest")
    numbered.write.partitionBy("test").parquet(path)
    rows = spark.read.schema(numbered.schema).parquet(path)
    past, latest = rows.where(~F.col("test")), rows.where("test")
    low, high = RATING_RANGE
    model = learn(past)
    if model is None:
        predicted = latest.withColumn("predicted", F.lit((low + high) / 2))
    else:
        total = F.lit(model.mean) + sum((F.coalesce(F.nanvl(column, F.lit(0.0)), F.lit(0.0)) for column in (
            F.col("movieId_offset"), F.col("userId_offset"), F.col("prediction").cast("double"))), F.lit(0.0))
        predicted = (model.als.transform(latest).join(model.by_movie, "movieId", "left").join(model.by_user, "userId", "left")
                     .withColumn("predicted", F.least(F.greatest(total, F.lit(low)), F.lit(high))))
    named = restore_ids(restore_ids(predicted, "userId", users), "movieId", movies)
    return named.select("userId", "movieId", "timestamp", "rating", "predicted")
