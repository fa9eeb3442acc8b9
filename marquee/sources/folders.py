"""Landed text files as a table of numbered lines, the input of `sources.landing`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.session import fresh_dir

_BOM = "﻿"


def folder_lines(spark: SparkSession, root: str) -> DataFrame:
    """One row per line of every file below `root`: file (the path below `root`), line_no
    (from 1) and line, its text without the newline. Only the newline ends a line.

    Large files are read in blocks by many tasks. A line's number is its place in its block
    plus the lines of the file's earlier blocks. The reader swallows a byte-order mark at the
    start of a file; the file's size shows that it was there, and it is put back.
    """
    raw = (
        spark.read.option("lineSep", "\n").option("recursiveFileLookup", True).text(root)
        .select("value", F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size"),
                F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("id"))
    )
    # Written once: both reads below must see the same ids.
    staged = f"{fresh_dir(spark, 'folder-lines')}/lines"
    raw.write.parquet(staged)
    lines = spark.read.schema(raw.schema).parquet(staged)
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("path")
    blocks = lines.groupBy("path", "size", "block").agg(
        F.min("id").alias("first"), F.count(F.lit(1)).alias("n"),
        F.sum(F.octet_length("value") + 1).alias("bytes"),
    ).select("path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
             (F.col("size") - F.sum("bytes").over(whole) >= 2).alias("marked"))
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    base = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(base).toUri().getPath()
    path = F.url_decode(F.replace(F.regexp_replace("path", "^[a-z0-9+.-]+:(//[^/]*)?", ""), F.lit("+"), F.lit("%2B")))
    line_no = F.col("before") + F.col("id") - F.col("first") + 1
    return lines.join(blocks, ["path", "block"]).select(
        path.substr(F.lit(len(base.rstrip("/")) + 2), F.length(path)).alias("file"), line_no.alias("line_no"),
        F.when(F.col("marked") & (line_no == 1), F.concat(F.lit(_BOM), "value")).otherwise(F.col("value")).alias("line"))
