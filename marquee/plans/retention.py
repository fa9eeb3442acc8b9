"""Retention: forget users who have been inactive for years, and rebuild all features without them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.plans.store import FeatureStore
from marquee.session import fresh_dir
from marquee.sources import tables
from marquee.store import kv

INACTIVE_SECONDS = 5 * 365 * 86400


@dataclass
class Erasure:
    ratings: DataFrame
    tags: DataFrame
    features: FeatureStore
    report: DataFrame  # userId, ratings_removed and tags_removed of every erased user


def inactive_users(ratings: DataFrame, tags: DataFrame, seconds: int = INACTIVE_SECONDS) -> DataFrame:
    """Users whose last rating or tag is more than `seconds` older than the latest of all, with the
    rows that they have in both tables. Users without any timestamp are not known to be inactive."""
    one, none = F.lit(1), F.lit(0)
    rows = ratings.select("userId", "timestamp", one.alias("rating"), none.alias("tag")).unionByName(
        tags.select("userId", "timestamp", none.alias("rating"), one.alias("tag")))
    latest = rows.agg(F.max("timestamp")).scalar()
    return (rows.where("userId is not null").groupBy("userId")
            .agg(F.max("timestamp").alias("last"), F.sum("rating").alias("ratings_removed"), F.sum("tag").alias("tags_removed"))
            .where(F.col("last") < latest - seconds).drop("last"))


def erase_inactive_users(ratings: DataFrame, tags: DataFrame, movies: DataFrame, online: DataFrame, root: str,
                         seconds: int = INACTIVE_SECONDS) -> Erasure:
    """Write the log, the tags and both feature stores without inactive users below `root`.

    `root` must be a new folder: no table below it has ever held an erased user, so once readers
    have moved there, the tables that were read can be deleted as a whole. These are not changed,
    so a run that stops midway is made up for by another run into another folder. Movies that only
    erased users had rated lose their online record; rows without a user stay.
    """
    spark = ratings.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.mode("errorifexists").parquet(f"{root}/{name}")
        return spark.read.schema(df.schema).parquet(f"{root}/{name}")

    report = written(inactive_users(ratings, tags, seconds), "reports/erased_users")
    erased = report.select("userId")
    kept_ratings = written(ratings.join(erased, "userId", "left_anti"), "ratings")
    kept_tags = written(tags.join(erased, "userId", "left_anti"), "tags")
    unrated = ratings.select("movieId").where("movieId is not null").distinct().join(
        kept_ratings.select("movieId").distinct(), "movieId", "left_anti")
    gone = erased.select(kv.record_key("user", "userId").alias("key")).unionByName(
        unrated.select(kv.record_key("movie", "movieId").alias("key")))
    features = FeatureStore(spark, f"{root}/features")
    # The records go before the store is written, so that no version of it holds them.
    features.materialize(kept_ratings, movies, seed=online.join(gone, "key", "left_anti"))
    return Erasure(kept_ratings, kept_tags, features, report)


def erase_inactive_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forget users inactive for five years; returns what the online store then holds."""
    result = erase_inactive_users(tables.ratings(spark, data_dir), tables.tags(spark, data_dir), tables.movies(spark, data_dir),
                                  tables.feature_kv(spark, data_dir), fresh_dir(spark, "retention"))
    return kv.rating_summaries(result.features.online()).select("key", "avg_rating", "rating_std", "total_ratings")
