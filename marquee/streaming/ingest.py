"""Continuous ingestion of landed rating deliveries, exactly once across restarts.

The stream reads newly landed files of delivery lines `(file, line_no, line)`; a
delivery's lines land together in one file, so every micro-batch holds whole deliveries
with their headers. Spark's file source commits each file once; each micro-batch parses
its deliveries exactly as the batch ingestion does and writes valid rows and quarantined
lines to its own batch partition; a replay writes a newer attempt that readers prefer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from marquee.sources.landing import parse_rating_lines
from marquee.sources.tables import SCHEMAS
from marquee.streaming.changelog import BATCH_COLUMN, newest_attempts, write_attempt

INGESTED_COLUMNS = ("file", "line_no", "userId", "movieId", "rating", "timestamp")


def landed_lines_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    """A stream of delivery lines from Parquet files landing in `folder` (glob allowed)."""
    return (spark.readStream.schema(SCHEMAS["csv_lines"]).option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def start_rating_ingest(lines_stream: DataFrame, work_dir: str, trigger: dict | None = None) -> StreamingQuery:
    root = f"{work_dir}/ingested"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_rating_lines(batch)
        write_attempt(parsed.withColumn("status", F.when(F.col("valid"), "valid").otherwise("quarantine")),
                      f"{root}/{BATCH_COLUMN}={batch_id}", partition_by="status")

    return (
        lines_stream.writeStream.option("checkpointLocation", f"{work_dir}/checkpoint/ingest")
        .foreachBatch(write_batch).trigger(**(trigger or {"availableNow": True})).start()
    )


def ingested_ratings(spark: SparkSession, work_dir: str) -> DataFrame:
    """The ratings table the stream has built: every valid landed line once."""
    return newest_attempts(spark.read.parquet(f"{work_dir}/ingested")).where(
        F.col("status") == "valid").select(*INGESTED_COLUMNS)


def quarantined_lines(spark: SparkSession, work_dir: str) -> DataFrame:
    return newest_attempts(spark.read.parquet(f"{work_dir}/ingested")).where(
        F.col("status") == "quarantine").select(
        "file", "line_no", "line", "reason")
