"""Mix documents of several sources to target weights.

Words of each source are packed, in document order, into blocks of fixed length. A source's
target sets how many slots of the mix it fills. Its slots are thrown at random over the
output shards, so every shard draws multinomial source counts while each source's total
stays exact. A pseudorandom permutation of the source's block numbers maps slots to blocks,
pass after pass, and blocks join slots by number. Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.llm.batches import keep, read

BLOCK_WORDS = 64
SHARDS = 256
# Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
# A source fills the mix with at most this many passes over its words.
MOST_PASSES = 3
# Slices of each source whose word counts are summed on their own, so that no source is one group.
SLICES = 1024
SLOTS_PER_CHUNK = 4096
ROUNDS = 24
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"


def sized(docs: DataFrame, *more: str) -> DataFrame:
    """Documents with their `size` in words, a source key that is never null, and a slice."""
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit(""))
    digest = F.xxhash64("doc_id", "text")
    return docs.select(
        "doc_id", key.alias("key"), digest.alias("digest"), F.pmod(digest, F.lit(SLICES)).alias("slice"),
        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *more)


def source_targets(sizes: DataFrame) -> DataFrame:
    """Target words, number of blocks and number of slots per source: all words are shared
    out by weight, but a source stops at `MOST_PASSES` times its size and the rest is shared
    among the others. One row a source; the shares of all sources are ranked in one task."""
    everything = Window.partitionBy()
    named = Window.orderBy(F.col("key") == "", "key")
    scarce = Window.orderBy("fill", "key")
    weights = F.array(*map(F.lit, WEIGHTS))
    return (
        sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(weights, ((F.row_number().over(named) - 1) % len(WEIGHTS) + 1).cast("int")))
        .withColumn("most", F.col("source_size") * MOST_PASSES)
        .withColumn("fill", F.col("most") / F.col("weight"))
        # Words per unit of weight if every scarcer source stops at its limit; the largest
        # such value is the level at which the shares add up.
        .withColumn("level", (F.sum("source_size").over(everything)
                              - F.coalesce(F.sum("most").over(scarce.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
                    / F.sum("weight").over(scarce.rowsBetween(0, Window.unboundedFollowing)))
        .withColumn("target", F.least(F.col("most").cast("double"), F.col("weight") * F.max("level").over(everything)))
        .withColumn("blocks", F.ceil(F.col("source_size") / BLOCK_WORDS))
        .withColumn("slots", F.coalesce(F.round(F.try_divide(F.col("target") * F.col("blocks"), F.col("source_size"))), F.lit(0.0)).cast("long"))
        .select("key", "source_size", "target", "blocks", "slots"))


def permuted(number: F.Column, count: F.Column, key: F.Column) -> F.Column:
    """A pseudorandom permutation of 0..count-1: in each round a number and its partner,
    mirrored at a keyed point, swap places or not by one keyed bit of their pair."""
    def step(x: F.Column, i: F.Column) -> F.Column:
        partner = F.pmod(F.xxhash64(key, i) - x, count)
        return F.when(F.xxhash64(key, i, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), number, step)


def draw_slots(targets: DataFrame) -> DataFrame:
    """One row per slot of the mix: `shard`, `position` (a random order within the shard),
    source key and the block that fills it. Joins need a merge hint: the optimizer takes the
    slots for as few as their sources and would broadcast them."""
    parts = int(targets.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chunks = (targets.where("slots > 0")
              .withColumn("chunk", F.explode(F.sequence(F.lit(0), F.col("slots") - 1, F.lit(SLOTS_PER_CHUNK))))
              .repartition(parts, "key", "chunk"))
    last = F.least(F.col("chunk") + SLOTS_PER_CHUNK, F.col("slots")) - 1
    return (chunks.withColumn("slot", F.explode(F.sequence("chunk", last)))
            .select("key", permuted(F.col("slot") % F.col("blocks"), F.col("blocks"), F.col("key")).alias("block"),
                    F.pmod(F.xxhash64("key", "slot", F.lit("shard")), F.lit(SHARDS)).alias("shard"),
                    F.xxhash64("key", "slot", F.lit("position")).alias("position")))


def pack(sizes: DataFrame, text: bool = False) -> DataFrame:
    """Cut documents at block boundaries: one row per document and block it reaches, with the
    words `start` to `start + words` of the document. Documents without words keep one row
    without a block. `row` numbers the documents of a slice."""
    within = Window.partitionBy("key", "slice").orderBy("doc_id", "digest")
    slices = sizes.groupBy("key", "slice").agg(F.sum("size").alias("slice_size")).withColumn(
        "before", F.sum("slice_size").over(Window.partitionBy("key").orderBy("slice")) - F.col("slice_size"))
    placed = (sizes.withColumn("row", F.row_number().over(within))
              .withColumn("offset", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .join(slices.select("key", "slice", "before"), ["key", "slice"])
              .withColumn("offset", F.col("offset") + F.col("before")).drop("before"))
    first, end = F.col("offset"), F.col("offset") + F.col("size")

    def piece(block: F.Column) -> F.Column:
        start = F.greatest(first, block * BLOCK_WORDS) - first
        words = F.least(end, (block + 1) * BLOCK_WORDS) - first - start
        fields = [block.alias("block"), start.alias("start"), words.alias("words")]
        if text:
            fields.append(F.array_join(F.slice("tokens", (start + 1).cast("int"), words.cast("int")), " ").alias("text"))
        return F.struct(*fields)

    blocks = F.sequence(F.floor(first / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))
    if text:
        placed = placed.withColumn("tokens", F.split(F.trim(F.regexp_replace("text", SPACE, " ")), " ")).drop("text")
    pieces = placed.withColumn("piece", F.explode_outer(F.when(F.col("size") > 0, F.transform(blocks, piece))))
    return pieces.select(*[c for c in placed.columns if c not in ("tokens", "offset")], "piece.*")


def mix_sources(docs: DataFrame) -> DataFrame:
    """The mix itself: one row per piece of a document placed in a slot, with `shard`,
    `position`, `block`, `start`, `doc_id`, `source`, `words` and the piece's `text`, its
    words joined by single blanks. A document recurs when its source is repeated, at most
    `MOST_PASSES` times. Null and empty texts place nothing; a null source is a source of
    its own; repeated rows are separate documents. Reruns give the same mix."""
    sizes = sized(docs, "source", "text")
    targets = keep(source_targets(sized(docs)), "mix-targets")
    return (pack(sizes.where("size > 0"), text=True).join(draw_slots(targets).hint("merge"), ["key", "block"])
            .select("shard", "position", "block", "start", "doc_id", "source", "words", "text"))


def words_taken(docs: DataFrame) -> DataFrame:
    """What the mix takes of each document: `doc_id`, `size`, `source_size`, `target` (both of
    its source) and `taken`, repeats counted. Edge cases as in `mix_sources`; every row of
    `docs` gives one row."""
    sizes = keep(sized(docs), "mix-sizes")
    targets = keep(source_targets(sizes), "mix-targets")
    slots = draw_slots(targets).select("key", "block", F.lit(1).alias("placed"))
    taken = (pack(sizes).join(slots.hint("merge"), ["key", "block"], "left")
             .groupBy("key", "slice", "row", "doc_id", "size")
             .agg(F.coalesce(F.sum(F.col("words") * F.col("placed")), F.lit(0)).alias("taken")))
    return (taken.join(targets.select("key", "source_size", "target"), "key")
            .select("doc_id", "size", "source_size", "target", "taken"))


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from every document."""
    return words_taken(read(spark, data_dir, "documents"))
