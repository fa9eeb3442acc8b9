"""Recommend movies that users will watch and like, and test the lists on what they liked later.

A movie's score for a user is the logarithm of how many like the movie, plus how well the two fit
by the rating model's vectors. Both are one product of vectors, which are saved as a table, so the
recommender can be used again without training. Users it does not know get the most liked movies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators.backtest import RANK, TEST_SECONDS, learn, split_by_time, usable_rows
from marquee.operators.ids import numbered_log, restore_ids
from marquee.operators.recommend import TOP_N, best_unrated
from marquee.session import shared_root

LIKED = 4.0
# Weight of the fit of user and movie against the logarithm of the movie's likes.
FIT = 2.0
VECTORS = "kind string, id bigint, features array<double>"


def save_recommender(past: DataFrame, path: str) -> None:
    """Train on (userId, movieId, rating) rows and write the vectors of users and movies."""
    spark = past.sparkSession
    shared_root(spark)
    numbered, users, movies = numbered_log(past)
    model = learn(numbered)
    if model is None:
        spark.createDataFrame([], VECTORS).write.parquet(path)
        return
    fit = F.transform("features", lambda x: x.cast("double") * F.lit(FIT))
    of_users = restore_ids(model.als.userFactors, "id", users).select(
        F.lit("user").alias("kind"), "id", F.concat(fit, F.array(F.lit(1.0))).alias("features"))
    likes = past.groupBy(F.col("movieId").alias("id")).agg(F.log1p(F.count_if(F.col("rating") >= LIKED)).alias("likes"))
    of_movies = restore_ids(model.als.itemFactors, "id", movies).join(likes, "id").select(
        F.lit("movie").alias("kind"), "id", F.concat(F.col("features").cast("array<double>"), F.array("likes")).alias("features"))
    of_users.unionByName(of_movies).write.parquet(path)


def recommend_liked(spark: SparkSession, path: str, users: DataFrame, past: DataFrame, n: int = TOP_N,
                    personal: bool = True) -> DataFrame:
    """`userId`, `rank` and `movieId` of the best `n` movies that each of `users` (`userId`) has not
    rated in `past`, by a saved recommender. Without `personal`, everybody gets the most liked."""
    vectors = spark.read.schema(VECTORS).parquet(path)
    wanted = users.select(F.col("userId").alias("id")).distinct()
    anybody = F.array(*[F.lit(0.0)] * RANK, F.lit(1.0))
    if personal:
        known = vectors.where("kind = 'user'").select("id", "features")
        wanted = wanted.join(known, "id", "left").select("id", F.coalesce("features", anybody).alias("features"))
    else:
        wanted = wanted.withColumn("features", anybody)
    movies = vectors.where("kind = 'movie'").select("id", "features")
    return best_unrated(wanted, movies, past, n).select("userId", "rank", "movieId")


@dataclass
class ListBacktest:
    lists: DataFrame   # userId, rank, movieId, hit
    report: DataFrame  # lists (`personal` or `most liked`), recommended, hits


def backtest_lists(ratings: DataFrame, root: str, n: int = TOP_N, seconds: int = TEST_SECONDS) -> ListBacktest:
    """Train on all but the last `seconds`, recommend `n` movies to every user, and mark those that
    the user rated `LIKED` or better afterwards. The recommender, the lists and a report that
    compares them with lists of the most liked movies are written below `root`, a new folder.
    Rows with a null or NaN are left out. Without earlier rows there is nothing to recommend."""
    spark = ratings.sparkSession
    split_by_time(usable_rows(ratings), seconds).write.partitionBy("test").parquet(f"{root}/rows")
    rows = spark.read.schema("userId bigint, movieId bigint, rating double, timestamp bigint, test boolean").parquet(f"{root}/rows")
    past = rows.where(~F.col("test")).drop("test")
    liked = rows.where(F.col("test") & (F.col("rating") >= LIKED)).select("userId", "movieId").distinct().withColumn("hit", F.lit(True))
    save_recommender(past, f"{root}/recommender")
    for name, personal in (("personal", True), ("most liked", False)):
        best = recommend_liked(spark, f"{root}/recommender", rows, past, n, personal)
        (best.join(liked, ["userId", "movieId"], "left")
         .select("userId", "rank", "movieId", F.coalesce("hit", F.lit(False)).alias("hit"), F.lit(name).alias("lists"))
         .write.mode("append").parquet(f"{root}/lists"))
    lists = spark.read.schema("userId bigint, rank int, movieId bigint, hit boolean, lists string").parquet(f"{root}/lists")
    lists.groupBy("lists").agg(F.count("*").alias("recommended"), F.count_if("hit").alias("hits")).write.parquet(f"{root}/report")
    return ListBacktest(lists.where("lists = 'personal'").drop("lists"),
                        spark.read.schema("lists string, recommended bigint, hits bigint").parquet(f"{root}/report"))
