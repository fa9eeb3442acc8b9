"""Daily activity and per-movie tag counts over streams, with exact distinct counts.

Streaming aggregation has no distinct count. Each stream therefore carries every row twice: as
it is, and, through Spark's streaming deduplication, as the first row of its group and user. A
micro-batch then adds its own rows and its new users to the groups it touches, so its cost does
not depend on the history, and late rows revise their own day or tag.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import epoch_day, normalize_tag, usable_rating
from marquee.streaming.changelog import ChangeLog, start_logged


def _start(rows: DataFrame, log: ChangeLog, sums: dict[str, Column], checkpoint: str,
           trigger: dict | None) -> StreamingQuery:
    """Add up `sums` and the number of distinct users for each of the log's keys."""
    first_rows = rows.where(F.col("userId").isNotNull()).select(*log.keys, "userId").dropDuplicates()
    both = rows.drop("userId").withColumn("new_users", F.lit(0)).unionByName(
        first_rows.drop("userId").withColumn("new_users", F.lit(1)), allowMissingColumns=True)
    is_row = F.col("new_users") == 0

    def added(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy(*log.keys).agg(
            F.count_if(is_row).alias("n_rows"), F.sum("new_users").alias("n_users"),
            *[total.alias(name) for name, total in sums.items()])

    return start_logged(both, log, checkpoint, trigger, mode="append", prepare=added)


def _daily(spark: SparkSession, work_dir: str) -> ChangeLog:
    return ChangeLog(spark, f"{work_dir}/daily_sums", ["day"], additive=True)


def start_daily_activity(ratings_stream: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain per-day rows, raters and mean rating; late rows revise their own day."""
    rows = ratings_stream.where(F.col("timestamp").isNotNull()).select(
        epoch_day("timestamp").alias("day"), "userId", usable_rating("rating").alias("rating"))
    return _start(rows, _daily(ratings_stream.sparkSession, work_dir),
                  {"n_rated": F.count("rating"), "s": F.sum("rating")}, f"{work_dir}/checkpoint/daily", trigger)


def current_daily_activity(spark: SparkSession, work_dir: str) -> DataFrame:
    return _daily(spark, work_dir).latest(["day"]).select(
        "day", "n_rows", "n_users", F.try_divide("s", "n_rated").alias("avg_rating"))


def _tag_counts(spark: SparkSession, work_dir: str) -> ChangeLog:
    return ChangeLog(spark, f"{work_dir}/tag_sums", ["movieId", "tag_norm"], additive=True)


def start_tag_counts(tags_stream: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Maintain rows and distinct users per movie and normalized tag."""
    rows = (
        tags_stream.select("movieId", "userId", normalize_tag("tag").alias("tag_norm"))
        .where(F.col("tag_norm").isNotNull() & (F.col("tag_norm") != "")))
    return _start(rows, _tag_counts(tags_stream.sparkSession, work_dir), {}, f"{work_dir}/checkpoint/tags", trigger)


def current_tag_counts(spark: SparkSession, work_dir: str) -> DataFrame:
    return _tag_counts(spark, work_dir).latest(["movieId", "tag_norm"]).select(
        "movieId", "tag_norm", "n_rows", "n_users")
