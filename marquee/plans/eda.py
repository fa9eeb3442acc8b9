"""The exploratory profile of the rating data as one report plus its side tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.operators import profile
from marquee.session import fresh_dir
from marquee.sources import tables

SIDE_TABLES = ("rating_distribution", "rating_histogram", "user_activity_histogram",
               "movie_popularity_histogram", "genre_counts")


def ratings_eda_report(ratings: DataFrame, movies: DataFrame, tags: DataFrame, out_dir: str) -> DataFrame:
    """Write the profile's side tables below `out_dir` and return the headline metrics."""
    side = {
        "rating_distribution": profile.rating_distribution(ratings),
        "rating_histogram": profile.rating_histogram(ratings),
        "user_activity_histogram": profile.user_activity_histogram(ratings),
        "movie_popularity_histogram": profile.movie_popularity_histogram(ratings),
        "genre_counts": profile.genre_counts(movies),
    }
    for name, df in side.items():
        df.coalesce(1).write.mode("errorifexists").parquet(f"{out_dir}/{name}")
    return profile.ratings_eda_report(ratings, movies, tags)


def ratings_eda_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratings_eda_report(tables.ratings(spark, data_dir), tables.movies(spark, data_dir),
                              tables.tags(spark, data_dir), fresh_dir(spark, "eda-report"))
