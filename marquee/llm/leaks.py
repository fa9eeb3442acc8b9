"""Find benchmark items inside training documents.

An item counts as leaked when a document holds at least `CONTAINMENT` of its word shingles.
Items are partitioned by size; an item keeps as many of its smallest shingle hashes as the
largest item of its partition needs for one of them to be in every such document. Documents,
however long, are looked up by shingle in those minima, and the candidates are verified on
the shingles themselves. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import keep, read

SHINGLE = 5
CONTAINMENT = 0.8
NOT_WORD = r"[^\p{L}\p{N}]+"


def plain(text: str = "text") -> F.Column:
    """Lower-cased runs of letters and digits with one blank between them."""
    return F.trim(F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), NOT_WORD, " "))


def words(text: str = "text") -> F.Column:
    return F.split(plain(text), " ")


def shingles(tokens: F.Column, width: int, hashed: bool) -> F.Column:
    """Runs of `width` words, as 64-bit hashes or as text; none for shorter texts."""
    def run(i: F.Column) -> F.Column:
        parts = [F.try_element_at(tokens, i + F.lit(k)) for k in range(width)]
        return F.xxhash64(*parts) if hashed else F.concat_ws(" ", *parts)

    kind = "array<bigint>" if hashed else "array<string>"
    return F.when(F.size(tokens) >= width, F.transform(
        F.sequence(F.lit(1), F.size(tokens) - width + 1), run)).otherwise(F.array().cast(kind))


def item_sketches(items: DataFrame, widths: list[int], containment: float) -> DataFrame:
    """Items with their exact shingles and the minima that stand for them in the search. An
    item of fewer than `SHINGLE` words is one shingle of its own width."""
    own = F.lit(None)
    text = F.lit(None)
    for width in widths:
        fits = F.size("tokens") >= width if width == SHINGLE else F.size("tokens") == width
        own = F.when(fits, F.array_distinct(shingles(F.col("tokens"), width, True))).otherwise(own)
        text = F.when(fits, F.array_distinct(shingles(F.col("tokens"), width, False))).otherwise(text)
    # The largest size in the partition, which doubles from one partition to the next.
    most = F.pow(F.lit(2), F.floor(F.log2(F.size("hashes"))) + 1) - 1
    minima = F.floor(most * (1 - containment) + 1e-9) + 1
    return (items.select("item_id", words().alias("tokens")).where(F.col("tokens")[0] != "")
            .select("item_id", own.alias("hashes"), text.alias("grams"))
            .select("item_id", "grams", F.slice(F.array_sort("hashes"), 1, minima.cast("int")).alias("minima")))


def find_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """One row per document and item it holds: `doc_id`, `item_id`, `item_shingles`,
    `shared`, `containment`, and `text_key`, the hash of the text. Null and empty texts or
    items match nothing; repeated documents give repeated rows; repeated items count once."""
    sizes = benchmark.select(F.least(F.size(words()), F.lit(SHINGLE)).alias("width")).distinct().collect()
    widths = sorted({row.width for row in sizes} | {SHINGLE})  # at most SHINGLE values
    items = keep(item_sketches(benchmark.select("item_id", "text").distinct(), widths, containment), "benchmark-items")
    minima = keep(items.select("item_id", F.explode("minima").alias("hash")), "benchmark-minima")
    keyed = docs.where("text is not null").select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = (keyed.select("text_key", words().alias("tokens"))
             .select("text_key", F.explode(F.concat(*(shingles(F.col("tokens"), n, True) for n in widths))).alias("hash"))
             .join(minima, "hash").select("text_key", "item_id").distinct())
    candidates = keep(found, "leak-candidates")
    # With a blank at both ends, a shingle's words are found in the text only as whole words.
    held = F.filter("grams", lambda gram: F.contains("padded", F.concat(F.lit(" "), gram, F.lit(" "))))
    return (keyed.join(candidates, "text_key")
            .select("doc_id", "text_key", "item_id", F.concat(F.lit(" "), plain(), F.lit(" ")).alias("padded"))
            .join(items.select("item_id", "grams"), "item_id")
            .select("doc_id", "item_id", F.size("grams").alias("item_shingles"), F.size(held).alias("shared"), "text_key")
            .where(F.col("shared") >= containment * F.col("item_shingles") - 1e-9)
            .select("doc_id", "item_id", "item_shingles", "shared",
                    (F.col("shared") / F.col("item_shingles")).alias("containment"), "text_key"))


def drop_leaks(docs: DataFrame, benchmark: DataFrame, containment: float = CONTAINMENT) -> DataFrame:
    """Documents that hold no benchmark item, with all their columns."""
    leaked = keep(find_leaks(docs, benchmark, containment).select(F.col("text_key").alias("leaked_text")).distinct(),
                  "leaked-texts")
    return docs.join(leaked, F.xxhash64(docs["text"]) == leaked["leaked_text"], "left_anti")


def benchmark_leaks_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in the documents."""
    found = find_leaks(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
    return found.drop("text_key")
