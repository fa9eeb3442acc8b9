"""Feature-store jobs: materialize, publish, look up, decode and audit the online store."""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.operators import checks, staleness
from marquee.operators.features import movie_features, user_features
from marquee.session import fresh_dir
from marquee.sources import tables
from marquee.store import kv
from marquee.store.publish import directory_client_factory, publish, read_directory
from marquee.store.versioned import VersionedTable

SAMPLE_USER = 1
SAMPLE_MOVIE = 1


@dataclass
class MaterializeResult:
    online: DataFrame             # the online store after the run: (key, value)
    user_features_path: str       # the offline user table's new version
    movie_features_path: str      # the offline movie table's new version
    duplicate_movie_ids: DataFrame  # movie ids with several feature rows: no new record
    samples: DataFrame            # read-back of the sample user and movie


class FeatureStore:
    """Offline tables and the online key-value table below one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.user_table = VersionedTable(spark, f"{self.root}/offline/user_features")
        self.movie_table = VersionedTable(spark, f"{self.root}/offline/movie_features")
        self.online_table = VersionedTable(spark, f"{self.root}/online")
        self.duplicates_report = VersionedTable(spark, f"{self.root}/reports/duplicate_movie_ids")

    def online(self, seed: DataFrame | None = None) -> DataFrame:
        """The current online store, or `seed` (an earlier snapshot) before the first write."""
        if self.online_table.exists():
            return self.online_table.read()
        if seed is None:
            return self.spark.createDataFrame([], "key string, value string")
        return seed.select("key", "value")

    def materialize(self, ratings: DataFrame, movies: DataFrame, seed: DataFrame | None = None,
                    sample_user: int = SAMPLE_USER, sample_movie: int = SAMPLE_MOVIE) -> MaterializeResult:
        """Build both feature tables, replace the offline copies, then upsert online records.

        Records are encoded from the offline copies just written, so each feature table is
        computed once. A movie id with several feature rows (a duplicated catalogue id) gets
        no new record and is reported instead, in a report table beside the store. Every write goes to a new version, so the job
        never overwrites what it reads and can be rerun after a stop at any point.
        """
        user_path = self.user_table.replace(user_features(ratings))
        movie_path = self.movie_table.replace(movie_features(ratings, movies))
        users = self.spark.read.parquet(user_path)
        movie_rows = self.spark.read.parquet(movie_path)
        duplicates = self.spark.read.parquet(self.duplicates_report.replace(
            movie_rows.groupBy("movieId").agg(F.count(F.lit(1)).alias("feature_rows"))
            .where(F.col("feature_rows") > 1)))
        records = kv.encode_records(users, "user", "userId").unionByName(
            kv.encode_records(movie_rows.join(duplicates.select("movieId"), "movieId", "left_anti"), "movie", "movieId"))
        self.online_table.replace(kv.upsert(self.online(seed), records))
        online = self.online_table.read()
        wanted = [f"user:{sample_user}", f"movie:{sample_movie}"]
        samples = self.spark.createDataFrame([(k,) for k in wanted], "key string").join(
            online, "key", "left").select("key", F.coalesce("value", F.lit(kv.EMPTY_RECORD)).alias("value"))
        return MaterializeResult(online, user_path, movie_path, duplicates, samples)


def materialize_from_csv(spark: SparkSession, ratings_csv: str, movies_csv: str, store_root: str,
                         seed: DataFrame | None = None, multi_line: bool = False) -> MaterializeResult:
    """The end-to-end job from CSV files: the CSV is staged to Parquet once, then both
    feature builds read the staged copy. `multi_line` allows line breaks inside titles."""
    from marquee.sources.csv_files import read_movies_csv, read_ratings_csv

    staged = f"{store_root.rstrip('/')}/staged-{uuid.uuid4().hex}"
    read_ratings_csv(spark, ratings_csv).write.parquet(f"{staged}/ratings")
    read_movies_csv(spark, movies_csv, multi_line).write.parquet(f"{staged}/movies")
    store = FeatureStore(spark, store_root)
    return store.materialize(spark.read.parquet(f"{staged}/ratings"), spark.read.parquet(f"{staged}/movies"), seed)


def materialize_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end job into a fresh store seeded with the stored online snapshot."""
    store = FeatureStore(spark, fresh_dir(spark, "feature-store"))
    result = store.materialize(tables.ratings(spark, data_dir), tables.movies(spark, data_dir),
                               seed=tables.feature_kv(spark, data_dir))
    return result.online


def kv_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish user and movie records through the bounded-batch writer; return what the sink holds."""
    records = kv_encode_job(spark, data_dir)
    sink = fresh_dir(spark, "kv-publish")
    publish(records, directory_client_factory(sink))
    return read_directory(spark, sink)


def kv_encode_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """User and movie feature rows as online records (key, JSON value); a movie id with
    several feature rows gets no record."""
    ratings, movies = tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    # A movie has one feature row for every time that the catalogue lists it.
    repeated = movies.groupBy("movieId").count().where(F.col("count") > 1).select("movieId")
    return kv.encode_records(user_features(ratings), "user", "userId").unionByName(
        kv.encode_records(movie_features(ratings, movies).join(repeated, "movieId", "left_anti"), "movie", "movieId"))


def lookup_user_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv.lookup_users(tables.lookup_requests(spark, data_dir), tables.feature_kv(spark, data_dir))


def lookup_movie_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv.lookup_movies(tables.lookup_requests(spark, data_dir), tables.feature_kv(spark, data_dir))


def lookup_hit_rate_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv.lookup_hit_rate(tables.lookup_requests(spark, data_dir), tables.feature_kv(spark, data_dir))


def kv_decode_users_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv.decode_users(tables.feature_kv(spark, data_dir))


def kv_decode_movies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv.decode_movies(tables.feature_kv(spark, data_dir))


def stale_online_keys_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return kv.stale_online_keys(tables.ratings(spark, data_dir), tables.feature_kv(spark, data_dir))


def online_offline_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.online_offline_drift(tables.ratings(spark, data_dir), tables.feature_kv(spark, data_dir))


def feature_freshness_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staleness.feature_freshness(tables.ratings(spark, data_dir), tables.feature_kv(spark, data_dir),
                                       tables.feature_writes(spark, data_dir))


def feature_drift_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return staleness.feature_drift(tables.ratings(spark, data_dir), tables.feature_kv(spark, data_dir))


def check_reconciliation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return checks.check_reconciliation(online_offline_drift_job(spark, data_dir))


def check_feature_structure_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    return checks.check_feature_structure(user_features(ratings), movie_features(ratings, movies))


def check_feature_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    ratings, movies = tables.ratings(spark, data_dir), tables.movies(spark, data_dir)
    return checks.check_feature_values(user_features(ratings), movie_features(ratings, movies))
