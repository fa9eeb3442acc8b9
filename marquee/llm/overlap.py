"""Join documents whose sets of word n-grams overlap, with prefix trees.

Each n-gram is a 64-bit hash, and the order of the hashes is the global order of all sets.
Sets that may be similar are brought together by further orders: under each, the first `DEPTH`
n-grams of a set are its path into that order's tree, and sets that share a path are in one
block. Two sets at the threshold share no path in one of a thousand million cases at most. Sets
of up to `SHORT` n-grams are brought together without exception, by combinations of their first
n-grams in the global order.
Inside a block, a prefix tree over the sorted sets is walked once for every set: overlaps
with a common prefix are counted once, and a branch is left when what remains of both sets
cannot reach the threshold. Equal sets are joined first and enter a block once.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import arrow_schema, keep, map_rows, read, sieve
from marquee.llm.components import components

DEPTH = 8
MISSED = 1e-9
# Two sets of at most this many n-grams are never missed.
SHORT = 24
# Distinct sets that one task compares; larger blocks are dealt over tasks in pairs of parts.
PART_SETS = 2000
BASE = np.uint64(0x9E3779B97F4A7C15)


@cache
def orders(percent: int, size: int) -> int:
    """Orders needed for a pair at the threshold, with `size` n-grams or more in the larger set,
    to share a path but for one in `1 / MISSED`. Falls with `size`: the fewer n-grams there are,
    the sooner the first `DEPTH` of them include one that is not shared."""
    def needed(union: int) -> int:
        shared = -(-percent * union // 100)
        if shared == union:  # equal sets, which need no path
            return 1
        chance = math.prod((shared - k) / (union - k) for k in range(DEPTH))
        return math.ceil(math.log(MISSED) / math.log(1 - chance))

    # The rounding of the shared n-grams repeats after 100.
    return max(map(needed, range(size, size + 100)))


@cache
def picks(percent: int, size: int) -> np.ndarray:
    """Positions of the n-grams, one combination a row, by which a set of `size` n-grams meets
    every other short set at the threshold. Unequal sets at the threshold share `least` n-grams
    or more, and of those the first `least` are among the first n-grams of both."""
    smallest = -(-100 // (100 - percent))
    least = -(-percent * smallest // 100)
    first = size - -(-percent * size // 100) + least
    return np.array([*combinations(range(min(first, size)), least)], np.int64).reshape(-1, least)


def scramble(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def ngrams(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of the n-grams of a text's words, A-Z lower-cased. A text with
    fewer words is one n-gram; a text without words has none."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    count = len(words) - size + 1
    run = hashes[:count].copy()
    for k in range(1, size):
        run = run * BASE + hashes[k:k + count]
    return np.unique(scramble(run))


def fold(start: np.ndarray, columns: np.ndarray) -> np.ndarray:
    for column in columns:
        start = scramble(start * BASE + column)
    return start


def paths(grams: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """A hash of the first `DEPTH` n-grams under each order."""
    first = np.empty((len(multipliers), min(DEPTH, len(grams))), np.uint64)
    step = max(1, (1 << 18) // len(grams))
    for i in range(0, len(multipliers), step):
        ranked = grams * multipliers[i:i + step, None]
        if len(grams) > DEPTH:
            ranked = np.partition(ranked, DEPTH - 1, axis=1)[:, :DEPTH]
        first[i:i + step] = ranked
    first.sort(axis=1)
    return fold(multipliers, first.T)


def meeting_points(grams: np.ndarray, percent: int, multipliers: np.ndarray) -> np.ndarray:
    """Hashes of which two sets at the threshold have one in common."""
    size, found = len(grams), []
    if size <= SHORT:
        places = picks(percent, size)
        found.append(fold(np.zeros(len(places), np.uint64), grams[places].T))
    if 100 * size >= percent * (SHORT + 1):  # may be similar to a longer set
        # Sizes are rounded down to a power of two, so that few numbers of orders are worked out.
        known = max(SHORT + 1, 1 << (size.bit_length() - 1))
        found.append(paths(grams, multipliers[:orders(percent, known)]))
    return np.concatenate(found)


class Forest:
    """Sets that are linked so far, directly or through others."""

    def __init__(self, size: int):
        self.up = list(range(size))

    def root(self, i: int) -> int:
        while self.up[i] != i:
            self.up[i] = i = self.up[self.up[i]]
        return i


def linked(sets: list[np.ndarray], percent: int, sides: list[int] | None = None) -> Iterator[tuple[int, int]]:
    """Links between sets with 100 * intersection >= percent * union, as pairs of positions;
    pairs that earlier links connect already are left out. With `sides`, only sets of
    different sides are compared."""
    ranked = sorted(range(len(sets)), key=lambda i: sets[i][:64].tolist())
    trees = [sets[i] for i in ranked]
    # Common prefix of each set with the one before it: the depth at which branches part.
    parts = [0]
    for a, b in zip(trees, trees[1:]):
        n = min(len(a), len(b), 64)
        differ = np.flatnonzero(a[:n] != b[:n])
        parts.append(int(differ[0]) if len(differ) else n)
    forest = Forest(len(trees))
    for i, own in enumerate(trees):
        root = forest.root(i)
        known = [(0, 0, 0)]  # depth, n-grams shared up to there, position reached in `own`
        for j in range(i + 1, len(trees)):
            other = trees[j]
            if j > i + 1:
                while known[-1][0] > parts[j]:
                    known.pop()
            m, n = len(own), len(other)
            need = -(-percent * (m + n) // (100 + percent))
            if min(m, n) < need or forest.root(j) == root or (
                    sides is not None and sides[ranked[i]] == sides[ranked[j]]):
                continue
            depth, shared, at = known[-1]
            branch = parts[j + 1] if j + 1 < len(trees) else 0
            if branch > depth:
                where = np.searchsorted(own, other[depth:branch])
                shared += int((own[np.minimum(where, m - 1)] == other[depth:branch]).sum())
                depth, at = branch, int(where[-1])
                known.append((depth, shared, at))
            if shared + min(m - at, n - depth) < need:
                continue
            rest = other[depth:]
            if len(rest):
                where = np.searchsorted(own, rest)
                shared += int((own[np.minimum(where, m - 1)] == rest).sum())
            if 100 * shared >= percent * (m + n - shared):
                yield ranked[i], ranked[j]
                forest.up[forest.root(j)] = root = forest.root(i)


def signatures(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """`doc_id`, `n_shingles`, the hash `grams` of the whole set (null for an empty one) and
    the set's `paths`, which bring it together with similar ones."""
    def make():
        rng = np.random.default_rng(11)
        multipliers = rng.integers(0, 2 ** 63, orders(percent, SHORT + 1), np.uint64) * np.uint64(2) + np.uint64(1)

        def work(ids, texts):
            for doc_id, text in zip(ids, texts):
                own = ngrams(text, size)
                if len(own):
                    yield (doc_id, len(own), xxhash.xxh3_64_intdigest(own.tobytes()) >> 1,
                           meeting_points(own, percent, multipliers).view(np.int64))
                else:
                    yield doc_id, 0, None, None
        return work

    return map_rows(docs.select("doc_id", F.col("text").cast("binary")), make, {
        "doc_id": "bigint", "n_shingles": "bigint", "grams": "bigint", "paths": "array<bigint>"})


def compare(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Links within one part of a block, or between two parts."""
    def run(table: pa.Table) -> pa.Table:
        grams = table["grams"].to_pylist()
        sets = [np.frombuffer(x, np.uint64) for x in table["members"].to_pylist()]
        across = table["left"][0].as_py() != table["right"][0].as_py()
        pairs = [(grams[i], grams[j]) for i, j in
                 linked(sets, percent, table["part"].to_pylist() if across else None)]
        out = arrow_schema({"a": "bigint", "b": "bigint"})
        return pa.Table.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], schema=out)

    return run


def overlap_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """One row per document: `doc_id`, `n_shingles` and `component_id`, the smallest id among
    the documents it is linked with, directly or through others. Documents are linked when
    100 * shared n-grams >= `percent` * all n-grams of both. Texts without words are linked
    with nothing; a document without an id is linked only with others of the same n-grams.
    Repeated documents give repeated rows; other columns are left out."""
    signed = keep(signatures(docs, size, percent), "ngram-signatures")
    distinct = signed.where("grams is not null").groupBy("grams").agg(F.first("paths").alias("paths"))
    entries = distinct.select("grams", F.explode("paths").alias("path"))
    shared = keep(entries.groupBy("path").agg(F.min("grams").alias("least"), F.count("*").alias("n"))
                  .where("n > 1").select("path", "least"), "shared-paths")
    near = sieve(entries, "path", shared.select("path")).join(shared, "path").where("grams != least").select(
        F.col("grams").alias("a"), F.col("least").alias("b")).distinct()
    # Sets that a set meets are linked to the smallest of them, which many sets have in common:
    # the same components from far fewer links.
    stars = near.groupBy("a").agg(F.min("b").alias("hub"), F.collect_set("b").alias("met"))
    near = stars.select(F.explode(F.array_append("met", F.col("a"))).alias("a"), F.col("hub").alias("b")).where("a != b").distinct()
    blocks = components(near).select(F.col("node").alias("grams"), F.col("root").alias("block"))
    sizes = blocks.groupBy("block").agg(F.count("*").alias("sets"))
    parts = F.ceil(F.col("sets") / PART_SETS).cast("int")
    blocks = keep(blocks.join(sizes, "block").select(
        "grams", "block", parts.alias("parts"), F.pmod(F.xxhash64("grams"), parts).cast("int").alias("part")), "blocks")
    links = keep(member_sets(docs, signed, blocks, size).groupBy("block", "left", "right")
                 .applyInArrow(compare(percent), "a bigint, b bigint"), "ngram-links")
    # Name every set by its smallest document, then every component by its smallest set.
    named = signed.where("grams is not null").groupBy("grams").agg(F.min("doc_id").alias("first"))
    joined = components(links).select(F.col("node").alias("grams"), "root")
    lowest = joined.join(named, "grams").groupBy("root").agg(F.min("first").alias("lowest"))
    named = named.join(joined.join(lowest, "root").select("grams", "lowest"), "grams", "left").select(
        "grams", F.coalesce("lowest", "first").alias("component_id"))
    return signed.select("doc_id", "n_shingles", "grams").join(named, "grams", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def member_sets(docs: DataFrame, signed: DataFrame, blocks: DataFrame, size: int) -> DataFrame:
    """The sorted n-grams of each distinct set in a block, once for every pair of parts that
    it is compared in."""
    chosen = keep(signed.join(blocks, "grams").groupBy("grams", "block", "parts", "part")
                  .agg(F.min("doc_id").alias("doc_id")).where("doc_id is not null"), "block-members")

    def make():
        def work(texts, grams, *places):
            for text, expected, *place in zip(texts, grams, *places):
                own = ngrams(text, size)
                # A repeated id may stand for another text.
                if xxhash.xxh3_64_intdigest(own.tobytes()) >> 1 == expected:
                    yield expected, *place, own.tobytes()
        return work

    texts = sieve(docs.select("doc_id", F.col("text").cast("binary")), "doc_id", chosen.select("doc_id")).join(chosen, "doc_id")
    sets = map_rows(texts.select("text", "grams", "block", "parts", "part"), make, {
        "grams": "bigint", "block": "bigint", "parts": "int", "part": "int", "members": "binary"}).dropDuplicates(["grams"])
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(
        F.least("part", other).alias("left"), F.greatest("part", other).alias("right")))
    return sets.withColumn("pair", F.explode(pairs)).select("grams", "block", "part", "pair.left", "pair.right", "members")


def drop_overlapping(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of overlapping ones, that with the smallest id, with all
    columns. Rows that repeat an id and text stay once; rows that share an id stay or go
    together; rows without an id stay."""
    groups = keep(overlap_groups(docs, size, percent), "overlap-groups")
    dropped = keep(groups.where("doc_id != component_id").select("doc_id").distinct(), "overlapping")
    repeated = keep(groups.groupBy("doc_id").count().where("count > 1").select("doc_id"), "repeated-ids")
    kept = docs.join(dropped, "doc_id", "left_anti")
    return kept.join(repeated, "doc_id", "left_anti").unionByName(
        kept.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"]))


def overlap_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 four-word n-grams."""
    return overlap_groups(read(spark, data_dir, "documents"), 4, 85)
