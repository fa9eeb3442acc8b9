"""Batch ingestion of the landing folder's CSV deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import fresh_dir
from marquee.sources import landing, tables

RATING_OUTPUT = ("file", "line_no", "userId", "movieId", "rating", "timestamp", "valid")
MOVIE_OUTPUT = ("file", "line_no", "movieId", "title", "genres", "valid")
TAG_OUTPUT = ("file", "line_no", "userId", "movieId", "tag", "timestamp", "valid")


def _ingest(spark: SparkSession, data_dir: str, parse, columns, name: str) -> DataFrame:
    """Parse, then write valid rows and quarantined lines (with reason) in one pass; the
    valid rows are also appended to the entity's table. Returns every parsed line."""
    parsed = parse(tables.csv_lines(spark, data_dir))
    root = fresh_dir(spark, f"ingest-{name}")
    landing.write_ingested(parsed, f"{root}/lines")
    # The declared schema also reads a table without rows.
    written = spark.read.schema(parsed.withColumn("status", F.lit("")).schema).parquet(f"{root}/lines")
    fields = [c for c in columns if c not in ("file", "line_no", "valid")]
    landing.append_valid_rows(written.where(F.col("status") == "valid"), f"{root}/{name}", tuple(fields))
    return written.select(*[F.col(c) for c in columns])


def ingest_rating_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse rating deliveries, append valid rows and quarantine the rest; return every parsed line."""
    return _ingest(spark, data_dir, landing.parse_rating_lines, RATING_OUTPUT, "ratings")


def ingest_movie_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, landing.parse_movie_lines, MOVIE_OUTPUT, "movies")


def ingest_tag_csv_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return _ingest(spark, data_dir, landing.parse_tag_lines, TAG_OUTPUT, "tags")
