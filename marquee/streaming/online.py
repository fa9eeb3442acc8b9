"""The online store kept current from a rating stream, and lookups answered from a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.functions.columns import whole_days
from marquee.store.kv import EMPTY_RECORD, encode_records, request_keys, upsert
from marquee.streaming.changelog import BATCH_COLUMN, ChangeLog
from marquee.streaming.features import start_user_features


def start_online_user_upsert(ratings_stream: DataFrame, work_dir: str, seed: DataFrame,
                             trigger: dict | None = None) -> StreamingQuery:
    """Upsert user records into the online store after every micro-batch.

    A batch writes new records for the users it touched and for every user whose
    recency changed because the log's latest timestamp moved, into a keyed changelog; the
    store is the earlier snapshot (`seed`) overlaid with the latest record per key, so a
    batch costs what it changes, not the size of the store. Keys are never deleted; the
    other records (movies, stale and foreign keys) stay as they are. The latest timestamp
    after each batch is kept in a progress changelog, so a replayed batch compares
    against the same earlier value.
    """
    spark = ratings_stream.sparkSession
    state_log = ChangeLog(spark, f"{work_dir}/user_state", ["userId"])
    progress = ChangeLog(spark, f"{work_dir}/latest_timestamp")
    records_log = ChangeLog(spark, f"{work_dir}/online_records", ["key"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        # Reading the batch itself again would run its aggregation again.
        changed = state_log.read_all().where(F.col(BATCH_COLUMN) == batch_id).drop(BATCH_COLUMN)
        old_latest = None
        if progress.exists():
            old_latest = progress.read_all().where(F.col(BATCH_COLUMN) < batch_id).agg(F.max("latest")).first()[0]
        times = [t for t in (old_latest, changed.agg(F.max("last_ts")).first()[0]) if t is not None]
        new_latest = max(times, default=None)
        latest = F.lit(new_latest).cast("bigint")
        days = whole_days(latest, F.col("last_ts"))
        rows = changed
        if new_latest != old_latest:
            touched = changed.select("userId", F.lit(True).alias("_touched"))
            before = whole_days(F.lit(old_latest).cast("bigint"), F.col("last_ts"))
            rows = state_log.latest(["userId"]).join(touched, "userId", "left").where(
                F.col("_touched").isNotNull() | ~days.eqNullSafe(before))
        rows = rows.where(F.col("userId").isNotNull())
        features = rows.select(
            "userId", "avg_rating_given", F.coalesce("_std", F.lit(0.0)).alias("rating_std"), "total_ratings",
            days.alias("days_since_last_rating"), whole_days("last_ts", "first_ts").alias("activity_span_days"))
        records_log.write(encode_records(features, "user", "userId"), batch_id)
        progress.write(spark.range(1).select(latest.alias("latest")), batch_id)

    return start_user_features(ratings_stream, work_dir, trigger, on_batch)


def current_online_store(spark: SparkSession, work_dir: str, seed: DataFrame) -> DataFrame:
    """The store: `seed` overlaid with the latest streamed record of every key."""
    records_log = ChangeLog(spark, f"{work_dir}/online_records", ["key"])
    if not records_log.exists():
        return seed.select("key", "value")
    return upsert(seed, records_log.latest(["key"]))


def start_lookup_answers(requests_stream: DataFrame, store: DataFrame, work_dir: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Answer each request (per kind) once, into an exactly-once Parquet sink."""
    held = store.select("key", F.col("value").alias("_value"), F.lit(True).alias("_hit"))
    answers = request_keys(requests_stream).join(held, "key", "left").select(
        "request_id", "kind", "key",
        F.coalesce("_hit", F.lit(False)).alias("found"),
        F.coalesce("_value", F.lit(EMPTY_RECORD)).alias("value"),
    )
    return (
        answers.writeStream.format("parquet").outputMode("append")
        .option("path", f"{work_dir}/answers")
        .option("checkpointLocation", f"{work_dir}/checkpoint/answers")
        .trigger(**(trigger or {"availableNow": True}))
        .start()
    )


def answered_lookups(spark: SparkSession, work_dir: str) -> DataFrame:
    return spark.read.parquet(f"{work_dir}/answers")
