"""Mine hard negatives for contrastive training with bounds along anchor spanning trees.

An anchor's hard negatives score nearly as high as its positives but have another label. Anchors
are gathered in blocks of similar ones, and the anchors of a block are joined by a spanning tree
of short edges. A candidate's score with an anchor differs from its score with the parent anchor
by at most the length of the edge times the candidate's norm. So scores are known within bounds
from the parent's, and only candidates whose bounds overlap the wanted window are scored anew.
Every task holds a chunk of candidates and one block of anchors at a time.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marquee.llm.batches import arrow_schema, ddl, keep
from marquee.session import fresh_dir

# Vectors are rounded down to this fraction, so that scores are whole numbers and ties exact.
STEPS = 256
PER_ANCHOR = 5
# A negative scores between this percentage of the positive's score and all of it.
CLOSE = 80
BLOCK_ANCHORS = 128
# Numbers in a chunk of candidates, 64 MB. A task reads all blocks once for every chunk.
CHUNK_VALUES = 1 << 23
BLOCK = {"ids": "binary", "labels": "binary", "vectors": "binary", "parents": "binary", "edges": "binary",
         "positives": "binary", "scores": "binary"}


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """`vec_id`, `label` and the `vector` in whole steps, without rows that lack an id, a label, a
    vector or a finite component. Exact repeats count once."""
    component = F.col("embedding").cast("array<double>")
    broken = F.exists(component, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return (vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & component.isNotNull() & ~broken)
            .select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
                    F.transform(component, lambda x: F.floor(STEPS * x)).alias("vector")).distinct())


def spanning_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A tree of least total edge length: the order in which the vectors join it, and for each in
    that order the place of its parent (-1 for the first) and the distance to it."""
    size = len(vectors)
    order, parents, edges = np.zeros(size, np.int64), np.full(size, -1), np.zeros(size)
    nearest, link, left = np.full(size, np.inf), np.full(size, -1), np.ones(size, bool)
    new = 0
    for place in range(size):
        order[place], parents[place], edges[place] = new, link[new], nearest[new] if place else 0
        left[new] = False
        distance = np.sqrt(((vectors - vectors[new]) ** 2).sum(axis=1))
        closer = left & (distance < nearest)
        nearest[closer], link[closer] = distance[closer], place
        new = int(np.where(left, nearest, np.inf).argmin())
    return order, parents, edges


def plant(table: pa.Table) -> pa.Table:
    """One row for a block of anchors, in the order of their spanning tree."""
    vectors = np.array(table["vector"].to_pylist(), np.int64).reshape(table.num_rows, -1)
    order, parents, edges = spanning_tree(vectors.astype(float))
    # Up to `PER_ANCHOR` positives; missing ones have the id -1 and a score that no window contains.
    positives = np.full((table.num_rows, PER_ANCHOR), -1)
    scores = np.full((table.num_rows, PER_ANCHOR), -1)
    for i, found in enumerate(table["found"].to_pylist()):
        for k, item in enumerate(found or ()):
            positives[i, k], scores[i, k] = item["vec_id"], item["score"]
    row = (table["vec_id"].to_numpy()[order], table["label"].to_numpy()[order], vectors[order], parents, edges,
           positives[order], scores[order])
    return pa.Table.from_arrays([pa.array([x.tobytes()], pa.binary()) for x in row], schema=arrow_schema(BLOCK))


def write_blocks(anchors: DataFrame) -> str:
    """Write anchors (`block`, `vec_id`, `label`, `vector`, `found`) as blocks; returns the path."""
    path = fresh_dir(anchors.sparkSession, "anchor-blocks")
    anchors.groupBy("block").applyInArrow(plant, ddl(BLOCK)).write.parquet(path)
    return path


def read_blocks(path: str) -> Iterator[tuple[np.ndarray, ...]]:
    """The blocks one after another."""
    store, folder = fs.FileSystem.from_uri(path)
    for file in store.get_file_info(fs.FileSelector(folder)):
        if file.path.endswith(".parquet"):
            for batch in pq.ParquetFile(store.open_input_file(file.path)).iter_batches(batch_size=1):
                for row in batch.to_pylist():
                    whole = {name: np.frombuffer(row[name], float if name == "edges" else np.int64) for name in BLOCK}
                    size = len(whole["ids"])
                    yield tuple(x.reshape(size, -1) if name in ("vectors", "positives", "scores") else x
                                for name, x in whole.items())


def product(candidates: np.ndarray, anchor: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """Exact inner products: floating point while every sum is a whole number it can hold."""
    if len(norms) and norms.max() * np.sqrt((anchor.astype(float) ** 2).sum()) >= 2 ** 52:
        return (candidates.astype(np.int64) @ anchor).astype(float)
    return candidates @ anchor.astype(float)


class Bounds:
    """Bounds of the scores of a chunk of candidates with one anchor after another of a tree."""

    def __init__(self, candidates: np.ndarray, vectors: np.ndarray, parents: np.ndarray, edges: np.ndarray):
        self.candidates, self.vectors, self.parents, self.edges = candidates, vectors, parents, edges
        self.norms = np.sqrt((candidates ** 2).sum(axis=1))
        self.waiting = Counter(parents.tolist())  # children that still need an anchor's bounds
        self.known: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        self.rescored = 0

    def enter(self, place: int) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper bounds for the next anchor, from those of its parent."""
        parent = int(self.parents[place])
        if parent < 0:
            low = product(self.candidates, self.vectors[place], self.norms)
            return low, low.copy()
        low, high = self.known[parent]
        self.waiting[parent] -= 1
        if not self.waiting[parent]:
            del self.known[parent]
        reach = self.edges[place] * self.norms * (1 + 1e-9) + 1e-6
        return low - reach, high + reach

    def settle(self, place: int, low: np.ndarray, high: np.ndarray, chosen: np.ndarray) -> np.ndarray:
        """Exact scores of the chosen candidates, which also tighten the bounds of the children."""
        if self.parents[place] >= 0:
            low[chosen] = high[chosen] = product(self.candidates[chosen], self.vectors[place], self.norms[chosen])
            self.rescored += len(chosen)
        if self.waiting[place]:
            self.known[place] = low, high
        return low[chosen]


def ranked(ids: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Places by score, the highest first, and then by id."""
    return np.lexsort((ids, -scores))


def positives(block, ids, labels, candidates) -> Iterator[tuple[int, int, int]]:
    """The chunk's best candidates with each anchor's own label: anchor, candidate, score."""
    anchor_ids, anchor_labels, vectors, parents, edges, _, _ = block
    bounds = Bounds(candidates, vectors, parents, edges)
    for place, (anchor, label) in enumerate(zip(anchor_ids.tolist(), anchor_labels.tolist())):
        low, high = bounds.enter(place)
        same = np.flatnonzero((labels == label) & (ids != anchor))
        if len(same) > PER_ANCHOR:  # those that may be among the best
            least = np.partition(low[same], len(same) - PER_ANCHOR)[len(same) - PER_ANCHOR]
            same = same[high[same] >= least]
        scores = bounds.settle(place, low, high, same)
        for k in ranked(ids[same], scores)[:PER_ANCHOR]:
            yield anchor, int(ids[same[k]]), int(scores[k])


def negatives(block, ids, labels, candidates) -> Iterator[tuple[int, int, int, int, int]]:
    """The chunk's best candidates with another label, below each of an anchor's positives:
    anchor, positive, its score, candidate, its score."""
    anchor_ids, anchor_labels, vectors, parents, edges, positive_ids, positive_scores = block
    bounds = Bounds(candidates, vectors, parents, edges)
    for place, (anchor, label) in enumerate(zip(anchor_ids.tolist(), anchor_labels.tolist())):
        low, high = bounds.enter(place)
        own = [(i, s) for i, s in zip(positive_ids[place].tolist(), positive_scores[place].tolist()) if s >= 0]
        least, most = (min(s for _, s in own) * CLOSE / 100, max(s for _, s in own)) if own else (1, 0)
        near = np.flatnonzero((labels != label) & (high >= least) & (low <= most))
        scores = bounds.settle(place, low, high, near)
        order = ranked(ids[near], scores)
        near, scores = near[order], scores[order]
        for positive, score in own:
            start = int(np.searchsorted(-scores, -score))
            for k in range(start, min(start + PER_ANCHOR, len(near))):
                if 100 * int(scores[k]) >= CLOSE * score:
                    yield anchor, positive, score, int(ids[near[k]]), int(scores[k])


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and vectors of many rows at a time, each chunk with vectors of one length."""
    def split(held: list[pa.RecordBatch]):
        table = pa.Table.from_batches(held)
        widths = pc.list_value_length(table["vector"])
        for width in pc.unique(widths).to_pylist():
            own = table.filter(pc.equal(widths, width)).combine_chunks()
            vectors = own["vector"].combine_chunks().flatten().to_numpy()
            yield own["vec_id"].to_numpy(), own["label"].to_numpy(), vectors.astype(float).reshape(own.num_rows, width)

    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch.column("vector").flatten())
        if size >= CHUNK_VALUES:
            yield from split(held)
            held, size = [], 0
    if held:
        yield from split(held)


def compare(vectors: DataFrame, path: str, search, schema: dict[str, str]) -> DataFrame:
    """What `search` finds for every chunk of vectors and block of anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = arrow_schema(schema)
        for ids, labels, rows in chunks(batches):
            for block in read_blocks(path):
                found = list(search(block, ids, labels, rows)) if block[2].shape[1] == rows.shape[1] else ()
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), out.types)], schema=out)

    return vectors.select("vec_id", "label", "vector").mapInArrow(run, ddl(schema))


def best(found: DataFrame, keys: list[str], score: str, tie: str) -> DataFrame:
    """The first `PER_ANCHOR` rows per key, with their `rank`."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), tie)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= PER_ANCHOR)


def hard_negatives(vectors: DataFrame, anchor: Column) -> DataFrame:
    """Hard negatives for the rows of `vectors` (`vec_id`, `embedding`, `label`) that `anchor` holds
    for: `anchor_id`, `positive_id`, `rank`, `negative_id`, `positive_score`, `negative_score`.

    The score is the inner product in whole steps. An anchor's positives are the `PER_ANCHOR` rows
    of its label with the highest scores; each has up to `PER_ANCHOR` negatives, the highest scores
    of other labels that are at most the positive's and at least `CLOSE` percent of it. Of equal
    scores the smaller id comes first. Only vectors of the same length are compared. Rows without
    an id, a label or a whole finite vector take no part; exact repeats count once."""
    clean = keep(whole_vectors(vectors), "whole-vectors")
    chosen = clean.where(anchor)
    blocks = max(1, -(-chosen.count() // BLOCK_ANCHORS))
    # Neighbours in the order of one direction are more alike than others; ids part equal vectors.
    slope = F.aggregate("vector", F.struct(F.lit(0).cast("long").alias("sum"), F.lit(1).alias("sign")), lambda state, x: F.struct(
        (state["sum"] + x * state["sign"]).alias("sum"), (-state["sign"]).alias("sign")))["sum"]
    placed = (chosen.withColumn("slope", slope).repartitionByRange(blocks, F.size("vector"), "slope", F.xxhash64("vec_id"))
              .withColumn("block", F.struct(F.spark_partition_id().alias("part"), F.size("vector").alias("width"))))
    placed = keep(placed.drop("slope"), "anchors")
    none = F.lit(None).cast("array<struct<vec_id: bigint, score: bigint>>")
    first = write_blocks(placed.withColumn("found", none))
    found = best(compare(clean, first, positives, {"anchor_id": "bigint", "vec_id": "bigint", "score": "bigint"}),
                 ["anchor_id"], "score", "vec_id")
    found = found.groupBy("anchor_id").agg(F.collect_list(F.struct("vec_id", "score")).alias("found"))
    second = write_blocks(placed.join(found, placed["vec_id"] == found["anchor_id"]).drop("anchor_id"))
    below = compare(clean, second, negatives, {
        "anchor_id": "bigint", "positive_id": "bigint", "positive_score": "bigint", "negative_id": "bigint",
        "negative_score": "bigint"})
    return best(below, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
