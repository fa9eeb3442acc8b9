"""Sittings of each user over a rating stream: runs of ratings with no long pause.

Time is cut into slots as long as the longest pause allowed. All of a user's rows in one slot
belong to the same session, so a slot can be summed by itself, whatever order the rows come in. A
micro-batch only logs what it adds to its slots, so its cost does not depend on the history.
Reading the sessions merges each slot's additions and chains neighboring slots.
A late row that closes a gap joins the sessions on both sides the next time they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import floor_div, usable_rating
from marquee.streaming.changelog import ChangeLog, start_logged

# Seconds between two ratings of one session at most.
PAUSE = 1800


def _slots(spark: SparkSession, work_dir: str) -> ChangeLog:
    sums = {name: F.sum(name) for name in ("n_rows", "n_rated", "s")}
    return ChangeLog(spark, f"{work_dir}/slot_additions", ["userId", "slot"], merged={
        "first_ts": F.min("first_ts"), "last_ts": F.max("last_ts"), **sums,
        "movies": F.array_distinct(F.flatten(F.collect_list("movies")))})


def start_rating_sessions(ratings_stream: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep each user's slots current. Rows without a user or a timestamp are left out."""
    rows = (
        ratings_stream.where(F.col("userId").isNotNull() & F.col("timestamp").isNotNull())
        .select("userId", floor_div(F.col("timestamp"), PAUSE).alias("slot"), "timestamp", "movieId",
                usable_rating("rating").alias("rating")))

    def added(batch: DataFrame, batch_id: int) -> DataFrame:
        return batch.groupBy("userId", "slot").agg(
            F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
            F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"), F.sum("rating").alias("s"),
            F.collect_set("movieId").alias("movies"))

    return start_logged(rows, _slots(ratings_stream.sparkSession, work_dir), f"{work_dir}/checkpoint/sessions", trigger,
                        mode="append", prepare=added)


def current_rating_sessions(spark: SparkSession, work_dir: str) -> DataFrame:
    """One row per session so far: its span, rows, distinct movies and mean rating.

    The window holds a user's slots, not rows: 17,532 a year at most, however much they rate.
    """
    by_time = Window.partitionBy("userId").orderBy("slot")
    pause = F.col("first_ts") - F.lag("last_ts").over(by_time)
    opening = F.when(pause.isNull() | (pause > PAUSE), F.col("first_ts"))
    chained = (
        _slots(spark, work_dir).latest(["userId", "slot"])
        .withColumn("opening", opening)
        .withColumn("started_at", F.last("opening", ignorenulls=True).over(by_time)))
    # One row per slot and movie; a slot's own figures count at its first movie only.
    movies = chained.select("userId", "started_at", "last_ts", "n_rows", "n_rated", "s",
                            F.posexplode_outer("movies").alias("place", "movieId"))
    once = F.coalesce(F.col("place"), F.lit(0)) == 0
    return movies.groupBy("userId", "started_at").agg(
        F.max("last_ts").alias("ended_at"),
        F.sum(F.when(once, F.col("n_rows"))).alias("n_rows"),
        F.count_distinct("movieId").alias("n_movies"),
        F.try_divide(F.sum(F.when(once, F.col("s"))), F.sum(F.when(once, F.col("n_rated")))).alias("avg_rating"))


RATING_SESSIONS_SQL = f"""
WITH paused AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY userId ORDER BY timestamp) AS pause
  FROM ratings WHERE userId IS NOT NULL AND timestamp IS NOT NULL
), numbered AS (
  SELECT *, count(*) FILTER (pause > {PAUSE}) OVER (PARTITION BY userId ORDER BY timestamp) AS session FROM paused
)
SELECT userId, min(timestamp) AS started_at, max(timestamp) AS ended_at, count(*) AS n_rows,
  count(DISTINCT movieId) AS n_movies, avg(rating) FILTER (NOT isnan(rating)) AS avg_rating
FROM numbered GROUP BY userId, session
"""
