"""Feature tables kept current over a rating stream.

Spark's streaming aggregation keeps the per-key partial aggregates (count, mean and M2 of
the ratings, first and last timestamp) in its state store; each micro-batch emits the keys
it changed (update mode) into a changelog. No watermark is set: late rows of any age still
update their key. The user stream also keeps a group for rows with a NULL user, so the
log's latest timestamp covers every row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import usable_rating, whole_days
from marquee.operators.features import catalogue_attributes
from marquee.streaming.changelog import ChangeLog
from marquee.vocab import FLAG_COLUMNS


def user_state_updates(ratings: DataFrame) -> DataFrame:
    """Per user (NULL user included): rating statistics and first/last timestamps."""
    return (
        ratings.select("userId", usable_rating("rating").alias("rating"), "timestamp")
        .groupBy("userId").agg(
            F.avg("rating").alias("avg_rating_given"),
            F.stddev_samp("rating").alias("_std"),
            F.count("rating").alias("total_ratings"),
            F.max("timestamp").alias("last_ts"),
            F.min("timestamp").alias("first_ts"),
        )
    )


def movie_state_updates(ratings: DataFrame) -> DataFrame:
    return (
        ratings.where(F.col("movieId").isNotNull())
        .select("movieId", usable_rating("rating").alias("rating"))
        .groupBy("movieId").agg(
            F.avg("rating").alias("avg_rating_received"),
            F.stddev_samp("rating").alias("_std"),
            F.count("rating").alias("total_ratings"),
        )
    )


def _start(updates: DataFrame, log: ChangeLog, checkpoint: str, trigger: dict, on_batch=None) -> StreamingQuery:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        log.write(batch, batch_id)
        if on_batch is not None:
            on_batch(batch, batch_id)

    return (
        updates.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write_batch)
        .trigger(**trigger)
        .start()
    )


def start_user_features(ratings_stream: DataFrame, work_dir: str, trigger: dict | None = None,
                        on_batch=None) -> StreamingQuery:
    """Start maintaining user state below `work_dir` (state, progress and changelog)."""
    spark = ratings_stream.sparkSession
    log = ChangeLog(spark, f"{work_dir}/user_state", ["userId"])
    return _start(user_state_updates(ratings_stream), log, f"{work_dir}/checkpoint/users",
                  trigger or {"availableNow": True}, on_batch)


def user_features_from_state(state: DataFrame) -> DataFrame:
    """The user feature table from the current per-user state rows."""
    latest = state.agg(F.max("last_ts")).scalar()
    return state.where(F.col("userId").isNotNull()).select(
        "userId", "avg_rating_given",
        F.coalesce("_std", F.lit(0.0)).alias("rating_std"),
        "total_ratings",
        whole_days(latest, F.col("last_ts")).alias("days_since_last_rating"),
        whole_days("last_ts", "first_ts").alias("activity_span_days"),
    )


def current_user_features(spark: SparkSession, work_dir: str) -> DataFrame:
    return user_features_from_state(ChangeLog(spark, f"{work_dir}/user_state").latest(["userId"]))


def start_movie_features(ratings_stream: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    spark = ratings_stream.sparkSession
    log = ChangeLog(spark, f"{work_dir}/movie_state", ["movieId"])
    return _start(movie_state_updates(ratings_stream), log, f"{work_dir}/checkpoint/movies",
                  trigger or {"availableNow": True})


def current_movie_features(spark: SparkSession, work_dir: str, movies: DataFrame) -> DataFrame:
    """The movie feature table: current per-movie state joined with the catalogue."""
    state = ChangeLog(spark, f"{work_dir}/movie_state").latest(["movieId"])
    joined = state.join(catalogue_attributes(movies), "movieId", "left")
    return joined.select(
        "movieId", "avg_rating_received", F.coalesce("_std", F.lit(0.0)).alias("rating_std"), "total_ratings",
        "title", F.coalesce("release_year", F.lit(0).cast("bigint")).alias("release_year"),
        *[F.coalesce(c, F.lit(0).cast("bigint")).alias(c) for c in FLAG_COLUMNS],
    )
