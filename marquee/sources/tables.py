"""Declared schemas of the input tables and readers for their Parquet copies.

Schemas are declared, never inferred: a reader binds each table to the columns and types
the jobs expect, so a drifted input fails at scan time instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS: dict[str, str] = {
    # The rating log: who rated which movie, how many stars, when (epoch seconds, UTC).
    "ratings": "userId bigint, movieId bigint, rating double, timestamp bigint",
    # The catalogue: pipe-separated genre labels per movie.
    "movies": "movieId bigint, title string, genres string",
    # Free-text tags users put on movies.
    "tags": "userId bigint, movieId bigint, tag string, timestamp bigint",
    # The online feature store: one JSON object per key.
    "feature_kv": "key string, value string",
    # A second, smaller log whose scores follow traits of users and movies.
    "trait_ratings": "userId bigint, movieId bigint, rating double, timestamp bigint",
    # When records were written to the online store (epoch seconds).
    "feature_writes": "key string, written_at bigint",
    # Feature lookups received by the serving side.
    "lookup_requests": "request_id bigint, userId bigint, movieId bigint, requested_at timestamp",
    # Raw lines of CSV files in the landing folder.
    "csv_lines": "file string, line_no bigint, line string",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table from `<data_dir>/<name>.parquet` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ratings")


def trait_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trait_ratings")


def movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "movies")


def tags(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tags")


def feature_kv(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_kv")


def feature_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_writes")


def lookup_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lookup_requests")


def csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "csv_lines")
