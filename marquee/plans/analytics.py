"""Profiling, catalogue, analytics, data-quality, tag and approximate jobs over a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import analytics, approx, baskets, catalogue, duplicates, history, profile, quality, search
from marquee.session import fresh_dir
from marquee.operators import tags as tag_ops
from marquee.sources import tables


def _r(spark, d):
    return tables.ratings(spark, d)


def _m(spark, d):
    return tables.movies(spark, d)


def _t(spark, d):
    return tables.tags(spark, d)


# Profiles of the rating log and the catalogue.
def table_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_profile({"ratings": _r(spark, data_dir), "movies": _m(spark, data_dir),
                                  "tags": _t(spark, data_dir)})


def rating_distribution_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_distribution(_r(spark, data_dir))


def rating_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.rating_histogram(_r(spark, data_dir))


def user_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_activity(_r(spark, data_dir))


def user_activity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_activity_summary(_r(spark, data_dir))


def user_activity_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.user_activity_histogram(_r(spark, data_dir))


def movie_popularity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.movie_popularity(_r(spark, data_dir))


def movie_popularity_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.movie_popularity_summary(_r(spark, data_dir))


def movie_popularity_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.movie_popularity_histogram(_r(spark, data_dir))


def genre_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.genre_counts(_m(spark, data_dir))


# Catalogue.
def release_year_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.release_years(_m(spark, data_dir))


def genre_multi_hot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.genre_multi_hot(_m(spark, data_dir))


def explode_genres_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.explode_genres(_m(spark, data_dir))


def duplicate_catalogue_ids_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.duplicate_catalogue_ids(_m(spark, data_dir))


def unrated_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.unrated_movies(_r(spark, data_dir), _m(spark, data_dir))


def orphan_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.orphan_ratings(_r(spark, data_dir), _m(spark, data_dir))


def genre_cooccurrence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalogue.genre_cooccurrence(_m(spark, data_dir))


# Rating analytics.
def genre_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.genre_rating_stats(_r(spark, data_dir), _m(spark, data_dir))


def year_rating_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.year_rating_stats(_r(spark, data_dir), _m(spark, data_dir))


def top_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_movies(_r(spark, data_dir), _m(spark, data_dir))


def top_movies_per_genre_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_movies_per_genre(_r(spark, data_dir), _m(spark, data_dir))


def most_active_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.most_active_users(_r(spark, data_dir))


def user_genre_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.user_genre_affinity(_r(spark, data_dir), _m(spark, data_dir))


def daily_rating_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.daily_rating_activity(_r(spark, data_dir))


# Data quality.
def rating_quarantine_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean rows and rejected rows (with reason) as two tables; return every row."""
    root = fresh_dir(spark, "rating-quarantine")
    rows = quality.rating_quarantine(_r(spark, data_dir), _m(spark, data_dir))
    quality.write_quarantine(rows, root)
    # The declared schema also reads the tables of an empty log.
    return spark.read.schema(rows.withColumn("status", F.lit("")).schema).parquet(root).select(*quality.RATING_COLUMNS, "reason")


def quarantine_reason_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.quarantine_reason_counts(quality.rating_quarantine(_r(spark, data_dir), _m(spark, data_dir)))


def dedup_ratings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.dedup_ratings(_r(spark, data_dir))


def latest_rating_per_pair_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.latest_rating_per_pair(_r(spark, data_dir))


# Tags.
def normalize_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_ops.normalize_tags(_t(spark, data_dir))


def tag_counts_per_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_ops.tag_counts_per_movie(_t(spark, data_dir))


def movie_top_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_ops.movie_top_tags(_t(spark, data_dir))


def user_tag_activity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_ops.user_tag_activity(_t(spark, data_dir))


def tag_genre_affinity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_ops.tag_genre_affinity(_t(spark, data_dir), _m(spark, data_dir))


def tag_vocabulary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return tag_ops.tag_vocabulary(_t(spark, data_dir))


# Approximate profiles.
def approx_user_activity_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_user_activity_quantiles(_r(spark, data_dir))


def approx_distinct_raters_per_movie_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_raters_per_movie(_r(spark, data_dir))


def approx_daily_distinct_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_daily_distinct_users(_r(spark, data_dir))


def approx_top_tags_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_top_tags(_t(spark, data_dir))


def user_cohort_retention_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.user_cohort_retention(_r(spark, data_dir))


def movie_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the search index, then find the best movies for every text used as a tag."""
    path = fresh_dir(spark, "search-index")
    search.search_index(_m(spark, data_dir), _t(spark, data_dir)).write.parquet(path)
    index = spark.read.schema("word string, movieId bigint, weight double").parquet(path)
    return search.search(search.tag_texts(_t(spark, data_dir)), index)


def movies_liked_together_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.movies_liked_together(tables.trait_ratings(spark, data_dir))


def same_film_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicates.same_film_pairs(_m(spark, data_dir))
