"""Reading the rating log, catalogue and tags from CSV files with a header.

Schemas are declared, never inferred. The header is checked against the declared
column names (a delivery with reordered columns fails instead of silently binding by
position), a doubled quote inside a quoted field is one quote, and any malformed record
fails the read. An empty field is NULL, two quotes are the empty string. Records spanning lines need `multi_line=True`, which makes each file one
split; leave it off for large files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marquee.sources.tables import SCHEMAS


def read_csv(spark: SparkSession, path: str, schema: str, multi_line: bool = False) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("enforceSchema", False)
        .option("nullValue", "\u0000")  # stands for an empty unquoted field; "" stays a text
        .option("mode", "FAILFAST")
        .option("multiLine", multi_line)
        .option("lineSep", "\n")  # a carriage return inside a text stays
        .csv(path)
    )


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    return read_csv(spark, path, SCHEMAS["ratings"])


def read_movies_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    return read_csv(spark, path, SCHEMAS["movies"], multi_line)


def read_tags_csv(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    return read_csv(spark, path, SCHEMAS["tags"], multi_line)
