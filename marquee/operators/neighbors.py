"""Nearest vectors by cosine similarity, from an index of cells that a search visits in part.

Every vector lies in the cell of its nearest centre, and a search compares a vector only with those
in the cells nearest to it. Centres are fitted to a bounded sample; all vectors are indexed. How
many cells to visit is measured, not assumed: a sample of vectors is compared with all others, and
the index keeps the smallest number that finds `RECALL` of their true neighbors. Scattered vectors
thus cost more visits, not wrong results. Equal vectors are indexed once, with a few of their ids.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marquee.executor import ship_by_value
from marquee.session import fresh_dir

NEIGHBORS = 10
# Numbers in the sample that centres are fitted to; it fits in the driver's memory.
SAMPLE_VALUES = 1 << 22
FITTING_ROUNDS = 8
# Sampled vectors for each centre at least.
PER_CENTRE = 8
# Vectors that are compared with all others to choose the number of visits.
JUDGES = 256
RECALL = 0.97
# Vectors, and searches among them, that one task compares at most. One of more than `WIDTH` numbers
# counts as several.
PART = 1 << 17
WIDTH = 64
CHUNK = 512

CENTRES = "cell int, held bigint, visits int, centre array<double>"
VECTORS = "key array<bigint>, ids array<bigint>, unit array<double>, cell int"
Centres = dict[int, tuple[int, np.ndarray]]  # by length: number of the first cell, centres


def unit_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """`id`, the vector scaled to length 1 as `unit`, and a `key` that equal vectors share. Left
    out: null and empty vectors, those with a null, NaN or infinite number, and those of zeros."""
    values = F.col(column).cast("array<double>")
    largest = F.array_max(F.transform(values, lambda x: F.abs(x)))
    usable = F.forall(values, lambda x: x.isNotNull()) & (largest > 0) & (largest < math.inf)
    scaled = vectors.where(usable).select(F.col(id_column).cast("bigint").alias("id"), F.transform(values, lambda x: x / largest).alias("unit"))
    length = F.sqrt(F.aggregate("unit", F.lit(0.0), lambda total, x: total + x * x))
    # Adding zero makes -0.0 equal to 0.0.
    scaled = scaled.withColumn("length", length).select("id", F.transform("unit", lambda x: x / F.col("length") + 0.0).alias("unit"))
    return scaled.withColumn("key", F.array(F.xxhash64("unit"), F.xxhash64(F.reverse("unit"))))


def fit_centres(sample: list[np.ndarray], share: float) -> Centres:
    """Centres for each length of vector, about as many as the root of the vectors of that length,
    of which the sample holds a `share`."""
    lengths, centres, first = np.array([len(x) for x in sample]), {}, 1
    rng = np.random.default_rng(5)
    for length in np.unique(lengths):
        rows = np.stack([sample[i] for i in np.flatnonzero(lengths == length)])
        count = max(1, min(math.ceil(math.sqrt(len(rows) / share)), len(rows) // PER_CENTRE))
        middle = rows[rng.choice(len(rows), count, replace=False)]
        for _ in range(FITTING_ROUNDS):
            nearest = np.concatenate([(rows[i:i + CHUNK] @ middle.T).argmax(axis=1) for i in range(0, len(rows), CHUNK)])
            order = np.argsort(nearest, kind="stable")
            held, starts = np.unique(nearest[order], return_index=True)
            sums = np.add.reduceat(rows[order], starts, axis=0)
            size = np.linalg.norm(sums, axis=1, keepdims=True)
            middle[held] = np.where(size > 0, sums / np.maximum(size, 1e-300), middle[held])
        centres[int(length)] = first, middle
        first += count
    return centres


def cells_by_nearness(units: list[np.ndarray], centres: Centres, most: int | None = None) -> list[np.ndarray]:
    """The `most` cells nearest to each vector, nearest first. Vectors of a length that the sample
    lacked share one cell."""
    out: list[np.ndarray] = [np.array([-len(x)]) for x in units]
    lengths = np.array([len(x) for x in units])
    for length in set(lengths.tolist()) & centres.keys():
        first, middle = centres[length]
        places = np.flatnonzero(lengths == length)
        for i in range(0, len(places), CHUNK):
            part = places[i:i + CHUNK]
            order = np.argsort(-(np.stack([units[k] for k in part]) @ middle.T), axis=1, kind="stable")[:, :most]
            for k, cells in zip(part, order):
                out[k] = cells + first
    return out


def own_cell(centres: Centres) -> Column:
    """The cell nearest to the column `unit`."""
    def run(units: pd.Series) -> pd.Series:
        return pd.Series([int(cells[0]) for cells in cells_by_nearness(units.tolist(), centres, 1)], dtype="int32")
    return F.pandas_udf(run, "int")("unit")


@dataclass
class Cells:
    """What a search knows of an index: its centres, the number of cells to visit, and of ids in each."""
    centres: Centres
    visits: int
    held: dict[int, int]

    def visited(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Cells for vectors of one length, and a row for each vector that is true for the `visits`
        nearest cells, and for more where these hold too few vectors for a whole list."""
        length = units.shape[1]
        if length not in self.centres:
            return np.array([-length]), np.ones((len(units), 1), dtype=bool)
        first, middle = self.centres[length]
        cells = np.arange(first, first + len(middle))
        order = np.argsort(-(units @ middle.T), axis=1, kind="stable")
        total = np.cumsum(np.array([self.held.get(int(cell), 0) for cell in cells])[order], axis=1)
        count = np.maximum(self.visits, (total <= NEIGHBORS).sum(axis=1) + 1)
        chosen = np.zeros(order.shape, dtype=bool)
        np.put_along_axis(chosen, order, np.arange(len(cells)) < count[:, None], axis=1)
        return cells, chosen


def by_length(units: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and vectors of at most `CHUNK` vectors of one length at a time."""
    lengths = units.map(len).to_numpy()
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        for i in range(0, len(places), CHUNK):
            yield places[i:i + CHUNK], np.stack(units.iloc[places[i:i + CHUNK]].tolist())


def visits_needed(spark: SparkSession, path: str, judges: list[np.ndarray], centres: Centres) -> int:
    """Cells to visit so that `RECALL` of the true neighbors of `judges` are found."""
    def compare(batches):
        for batch in batches:
            lengths = batch["unit"].map(len).to_numpy()
            for length, rows in batch.groupby(lengths):
                own = [i for i, judge in enumerate(judges) if len(judge) == length]
                if not own:
                    continue
                scores = np.stack([judges[i] for i in own]) @ np.stack(rows["unit"].tolist()).T
                k = min(NEIGHBORS + 1, len(rows))
                best = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                yield pd.DataFrame({"judge": np.repeat(own, k), "cell": rows["cell"].to_numpy()[best].ravel(),
                                    "similarity": np.take_along_axis(scores, best, 1).ravel()})

    ranks = Window.partitionBy("judge").orderBy(F.desc("similarity"))
    found = (spark.read.schema(VECTORS).parquet(path).select("unit", "cell").mapInPandas(compare, "judge int, cell int, similarity double")
             # The first is the judge itself.
             .withColumn("rank", F.row_number().over(ranks)).where(F.col("rank").between(2, NEIGHBORS + 1)).toPandas())
    if found.empty:
        return 1
    order = cells_by_nearness(judges, centres)
    needed = [int(np.flatnonzero(order[judge] == cell)[0]) + 1 for judge, cell in zip(found["judge"], found["cell"])]
    return int(np.quantile(needed, RECALL, method="higher"))


def build_index(vectors: DataFrame, path: str) -> None:
    """Index the rows of `unit_vectors` below `path`, a new folder."""
    spark = vectors.sparkSession
    first = Window.partitionBy("key").orderBy("id")
    # One id more than a search returns, since a vector is not its own neighbor.
    (vectors.dropDuplicates(["id"]).withColumn("place", F.row_number().over(first)).where(F.col("place") <= NEIGHBORS + 1)
     .groupBy("key").agg(F.sort_array(F.collect_list("id")).alias("ids"), F.first("unit").alias("unit"))
     .write.parquet(f"{path}/distinct"))
    distinct = spark.read.schema("key array<bigint>, ids array<bigint>, unit array<double>").parquet(f"{path}/distinct")
    values = distinct.agg(F.sum(F.size("unit"))).first()[0] or 0
    share = min(1.0, SAMPLE_VALUES / max(values, 1))
    drawn = F.pmod(F.xxhash64("key"), F.lit(1 << 30)) < int(share * (1 << 30))
    sample = [np.asarray(x) for x in distinct.where(drawn).select("unit").toPandas()["unit"]]
    centres = fit_centres(sample, share)
    distinct.withColumn("cell", own_cell(centres)).write.parquet(f"{path}/vectors")
    judges = [sample[i] for i in np.random.default_rng(6).permutation(len(sample))[:JUDGES]]
    visits = visits_needed(spark, f"{path}/vectors", judges, centres)
    held = {r.cell: r.held for r in spark.read.schema(VECTORS).parquet(f"{path}/vectors").groupBy("cell")
            .agg(F.sum(F.size("ids")).alias("held")).collect()}
    rows = [(first + i, held.get(first + i, 0), visits, centre.tolist()) for first, middle in centres.values() for i, centre in enumerate(middle)]
    spark.createDataFrame(rows, CENTRES).write.parquet(f"{path}/centres")


def load_cells(spark: SparkSession, path: str) -> Cells:
    rows = spark.read.schema(CENTRES).parquet(f"{path}/centres").toPandas()
    rows = rows.sort_values("cell")
    centres = {int(length): (int(part["cell"].iloc[0]), np.stack(part["centre"].tolist()))
               for length, part in rows.groupby(rows["centre"].map(len))}
    return Cells(centres, int(rows["visits"].max()) if len(rows) else 1, dict(zip(rows["cell"].tolist(), rows["held"].tolist())))


def best_of_part(index: Cells):
    """Kernel for searches and a part of the index: the nearest vectors in the cells that each search visits."""
    def compare(searches: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"search": [], "similarity": [], "ids": []})]
        if searches.empty or vectors.empty:
            return out[0]
        ids, names, k = vectors["ids"].to_numpy(), searches["search"].to_numpy(), NEIGHBORS + 1
        held = {cell: (places, np.stack(vectors["unit"].iloc[places].tolist()))
                for cell, places in vectors.groupby("cell").indices.items()}
        for rows, units in by_length(searches["unit"]):
            best, found = np.full((len(rows), k), -np.inf), np.zeros((len(rows), k), dtype=int)
            cells, chosen = index.visited(units)
            for at in np.flatnonzero(chosen.any(axis=0) & np.isin(cells, list(held))):
                places, others = held[int(cells[at])]
                own = np.flatnonzero(chosen[:, at])
                scores = units[own] @ others.T
                better = scores.max(axis=1) > best[own].min(axis=1)
                own, scores = own[better], np.hstack([best[own[better]], scores[better]])
                top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
                found[own] = np.where(top < k, np.take_along_axis(found[own], np.minimum(top, k - 1), 1), places[np.maximum(top - k, 0)])
                best[own] = np.take_along_axis(scores, top, 1)
            row, place = np.nonzero(np.isfinite(best))
            out.append(pd.DataFrame({"search": names[rows[row]], "similarity": best[row, place], "ids": ids[found[row, place]]}))
        return pd.concat(out[1:])
    return compare


def visited_parts(index: Cells, parts: dict[int, tuple[int, int]]) -> Column:
    """The parts of the index in which the column `unit` visits a cell. `parts` has the first and the
    last part of each cell."""
    count = max((last for _, last in parts.values()), default=0) + 1

    def run(units: pd.Series) -> pd.Series:
        out: list = [None] * len(units)
        for rows, vectors in by_length(units):
            cells, chosen = index.visited(vectors)
            ends = np.array([parts.get(int(cell), (0, -1)) for cell in cells])
            inside = (ends[:, :1] <= np.arange(count)) & (np.arange(count) <= ends[:, 1:])
            for row, reached in zip(rows, chosen.astype(np.float32) @ inside.astype(np.float32) > 0):
                out[row] = np.flatnonzero(reached)
        return pd.Series(out, dtype=object)
    return F.pandas_udf(run, "array<int>")("unit")


def compare_parts(searches: DataFrame, indexed: DataFrame, index: Cells) -> DataFrame:
    """The nearest vectors of each `search` in every part of the index: `search`, `similarity`, `ids`.

    Cells are packed into parts of `PART` vectors, large cells into several, and a search is sent
    once to each part where it visits a cell, however many cells these are."""
    def visit(batches):
        for batch in batches:
            for _, units in by_length(batch["unit"]):
                cells, chosen = index.visited(units)
                yield pd.DataFrame({"cell": cells[chosen.any(axis=0)]})

    spark, weight = searches.sparkSession, F.ceil(F.size("unit") / WIDTH)
    visited = searches.select("unit").mapInPandas(visit, "cell int").distinct()
    sizes = indexed.groupBy("cell").agg(F.sum(weight).alias("size")).join(visited, "cell").orderBy("cell").collect()
    starts = [0, *accumulate(row["size"] for row in sizes)]
    parts = {row["cell"]: (start // PART, (start + row["size"] - 1) // PART) for row, start in zip(sizes, starts)}
    packed = spark.createDataFrame([(row["cell"], start, row["size"]) for row, start in zip(sizes, starts)], "cell int, start bigint, size bigint")
    # Searches are dealt into slices, each of which meets every part: enough to fit, and to keep all cores busy.
    wanted = searches.agg(F.count("*").alias("n"), F.coalesce(F.sum(weight), F.lit(0)).alias("size")).first()
    busy = math.ceil(2 * spark.sparkContext.defaultParallelism * PART / max(starts[-1], PART))
    slices = max(1, math.ceil(wanted["size"] / PART), min(busy, wanted["n"] // CHUNK))
    left = searches.select("search", "unit", F.explode(visited_parts(index, parts)).alias("part"),
                           F.pmod(F.xxhash64("search"), F.lit(slices)).cast("int").alias("slice"))
    part = F.floor((F.col("start") + F.pmod(F.xxhash64("key"), "size")) / PART).cast("int")
    right = indexed.join(F.broadcast(packed), "cell").select(
        "cell", "unit", "ids", part.alias("part"), F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    return (left.groupBy("part", "slice").cogroup(right.groupBy("part", "slice"))
            .applyInPandas(best_of_part(index), "search bigint, similarity double, ids array<bigint>"))


def look_up(vectors: DataFrame, path: str) -> DataFrame:
    """The nearest indexed vectors of each row of `unit_vectors`: `vec_id`, `rank`, `neighbor_id` and
    `similarity`. A vector with the id of the row is left out. Equal rows are searched once."""
    spark = vectors.sparkSession
    vectors = vectors.dropDuplicates(["id"])
    # Planning reads the searches too, so they are written once.
    written = fresh_dir(spark, "vector-searches")
    vectors.groupBy("key").agg(F.min("id").alias("search"), F.first("unit").alias("unit")).select("search", "unit").write.parquet(written)
    searches = spark.read.schema("search bigint, unit array<double>").parquet(written)
    near = compare_parts(searches, spark.read.schema(VECTORS).parquet(f"{path}/vectors"), load_cells(spark, path))
    order = Window.partitionBy("search").orderBy(F.desc("similarity"))
    near = (near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= NEIGHBORS + 1)
            .groupBy("search").agg(F.sort_array(F.collect_list(F.struct("similarity", "ids")), False).alias("near"))
            .select("search", F.flatten(F.transform("near", lambda group: F.transform(group["ids"], lambda one: F.struct(
                one.alias("neighbor_id"), F.least(group["similarity"], F.lit(1.0)).alias("similarity"))))).alias("near")))
    named = vectors.select("id", F.min("id").over(Window.partitionBy("key")).alias("search"))
    others = F.slice(F.filter("near", lambda one: one["neighbor_id"] != F.col("id")), 1, NEIGHBORS)
    return named.join(near, "search").select(F.col("id").alias("vec_id"), F.posexplode(others).alias("rank", "one")).select(
        "vec_id", (F.col("rank") + 1).alias("rank"), "one.neighbor_id", "one.similarity")


ship_by_value(__name__)
