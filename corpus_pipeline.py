"""Prepare a corpus of documents for training: drop toxic documents, recurring lines, near
copies and leaked benchmark items, then mix the sources to their target weights.

Every stage takes the documents that the one before it kept and returns documents; the last
returns the mix, one row per piece of a document placed in an output shard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import keep, read
from marquee.llm.leaks import drop_leaks
from marquee.llm.lines import drop_common_lines
from marquee.llm.mixing import mix_sources
from marquee.llm.overlap import drop_overlapping
from marquee.llm.toxicity import drop_toxic


def documents(df: DataFrame) -> DataFrame:
    """The columns of the documents table, with the length of the present text."""
    return df.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are predicted toxic. Null and empty texts stay, as do repeated rows."""
    return documents(drop_toxic(docs, read(spark, data_dir, "labels")))


def line_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop lines that recur in ten documents or more; documents stay, shorter if need be.
    A null text becomes an empty one; repeated rows count as separate documents."""
    return documents(drop_common_lines(docs))


def near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word n-grams, that with
    the smallest id. Rows that repeat an id and text stay once; texts without words all stay."""
    return documents(drop_overlapping(docs))


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item. Null and empty texts hold none and stay."""
    return documents(drop_leaks(docs, read(spark, data_dir, "benchmark")))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Mix the sources to their target weights. Texts without words have no row in the mix; a null
    source is one of its own."""
    return mix_sources(docs)


STAGES = [
    ("toxicity", toxicity),
    ("line dedup", line_dedup),
    ("n-gram Jaccard join", near_copies),
    ("benchmark decontamination", decontamination),
    ("mixing sources", mixing),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; each stage's result is written to
    the shared folder and read again."""
    docs = read(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
