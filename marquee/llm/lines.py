"""Drop lines that recur across documents, by an index in place of a join.

Lines found in enough documents are indexed by a minimal perfect hash: their 64-bit hashes
get the numbers 0 to n-1 without being stored in a table, and two arrays hold each line's
fingerprint and count. The index is sharded by hash; documents look up their lines in one
shard after another, so that memory stays bounded and no line is shuffled twice. A task gathers
the lines of many documents first and reads every shard once for all of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from marquee.llm.batches import ROWS, arrow_schema, ddl, map_rows, read
from marquee.session import fresh_dir

MIN_DOCUMENTS = 10
# Lines per shard of the index, about 13 MB.
SHARD_LINES = 1 << 20
# Text that a task looks up at once, in bytes: as much as most tasks read.
GATHERED = 1 << 28
# Bits per line still to be placed, in each level of the perfect hash.
SPACE = 2


def scramble(keys: np.ndarray, level: int) -> np.ndarray:
    """Another pseudorandom order of 64-bit keys for each level."""
    x = keys + np.uint64((level + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class LineIndex:
    """Minimal perfect hash with fingerprint and count arrays. Each level is a bit field in
    which a key keeps its bit if no other key fell on it; the rest go on to the next level.
    A key's number is the count of set bits before its own."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray, counts: np.ndarray):
        self.sizes, self.bits, self.fingerprints, self.counts = sizes, bits, fingerprints, counts
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> LineIndex:
        sizes, levels, left = [], [], keys
        while len(left):
            size = -(-SPACE * len(left) // 64) * 64
            at = (scramble(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            left = left[~alone[at]]
        index = cls(np.array(sizes, np.int64), np.concatenate(levels or [np.zeros(0, np.uint64)]),
                    np.zeros(len(keys), np.uint64), np.zeros(len(keys), np.int32))
        number = index.number(keys)
        index.fingerprints[number] = keys
        index.counts[number] = np.minimum(counts, np.iinfo(np.int32).max)
        return index

    def number(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; -1 or a stranger's number for keys that were not indexed."""
        out, left, start = np.full(len(keys), -1, np.int64), np.arange(len(keys)), 0
        for level, size in enumerate(self.sizes.tolist()):
            at = (scramble(keys[left], level) % np.uint64(size)).astype(np.int64) + start
            word, bit = self.bits[at >> 6], (at & 63).astype(np.uint64)
            found = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[found]] = (self.before[at >> 6] + below)[found]
            left, start = left[~found], start + size
            if not len(left):
                break
        return out

    def count(self, keys: np.ndarray) -> np.ndarray:
        """Documents per key, 0 for keys that were not indexed."""
        if not len(self.counts):
            return np.zeros(len(keys), np.int32)
        number = self.number(keys)
        known = (number >= 0) & (self.fingerprints[number] == keys)
        return np.where(known, self.counts[number], 0)


def line_hashes(text: bytes) -> list[int]:
    """A hash per line of its key: blanks stripped at both ends, A-Z lower-cased; 0 for an
    empty key."""
    return [xxhash.xxh3_64_intdigest(key) or 1 if (key := line.strip()) else 0
            for line in text.lower().split(b"\n")]


def index_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> str:
    """Write the index of all lines found in at least `min_documents` documents; returns the
    path of a table with one row a shard."""
    spark = docs.sparkSession

    def make():
        def work(texts):
            seen = [np.unique(np.array(line_hashes(text), np.uint64)) for text in texts if text]
            if seen:
                keys, counts = np.unique(np.concatenate(seen), return_counts=True)
                yield from zip(keys.view(np.int64).tolist(), counts.tolist())
        return work

    path = fresh_dir(spark, "line-index")
    lines = map_rows(docs.select(F.col("text").cast("binary")), make, {"line": "bigint", "n": "bigint"}, 1024)
    (lines.where("line != 0").groupBy("line").agg(F.sum("n").alias("n")).where(F.col("n") >= min_documents)
     .write.parquet(f"{path}/lines"))
    common = spark.read.schema("line bigint, n bigint").parquet(f"{path}/lines")
    shards = max(1, -(-common.count() // SHARD_LINES))
    schema = {"shard": "bigint", "shards": "bigint", "sizes": "binary", "bits": "binary",
              "fingerprints": "binary", "counts": "binary"}

    def build(table):
        index = LineIndex.build(table["line"].to_numpy().view(np.uint64), table["n"].to_numpy())
        arrays = (index.sizes, index.bits, index.fingerprints, index.counts)
        row = (table["shard"][0].as_py(), shards, *(a.tobytes() for a in arrays))
        return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, arrow_schema(schema).types)],
                                    schema=arrow_schema(schema))

    (common.withColumn("shard", F.pmod("line", F.lit(shards))).groupBy("shard").applyInArrow(build, ddl(schema))
     .write.option("parquet.block.size", 1 << 20).parquet(f"{path}/shards"))
    return f"{path}/shards"


def open_index(path: str):
    """A function that counts documents per line hash. Every call reads each shard once at most."""
    store, folder = fs.FileSystem.from_uri(path)
    files = [f.path for f in store.get_file_info(fs.FileSelector(folder)) if f.path.endswith(".parquet")]
    where, shards = {}, 1
    for name in files:
        table = pq.read_table(name, columns=["shard", "shards"], filesystem=store)
        for shard, shards in zip(table["shard"].to_pylist(), table["shards"].to_pylist()):
            where[shard] = name

    def load(shard: int) -> LineIndex:
        row = pq.read_table(where[shard], filesystem=store, filters=[("shard", "=", shard)]).to_pylist()[0]
        return LineIndex(*(np.frombuffer(row[name], kind) for name, kind in (
            ("sizes", np.int64), ("bits", np.uint64), ("fingerprints", np.uint64), ("counts", np.int32))))

    def count(keys: np.ndarray) -> np.ndarray:
        out, shard = np.zeros(len(keys), np.int32), keys.view(np.int64) % shards
        for s in where:
            if len(own := np.flatnonzero(shard == s)):
                out[own] = load(s).count(keys[own])
        return out

    return count


def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Join batches until they hold `GATHERED` bytes."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(b.nbytes for b in held) >= GATHERED:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def drop_common_lines(docs: DataFrame, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """Documents without the lines found in at least `min_documents` documents, with all their
    columns, `n_lines` (before) and `n_dropped`. Empty lines always stay. A null or empty text
    counts as one empty line and gives an empty text; a document that loses all lines stays with
    an empty text. Repeated rows count as separate documents."""
    path = index_lines(docs, min_documents)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = open_index(path)
        for table in gather(batches):
            texts = table["text"].cast(pa.binary())
            hashes = [np.array(line_hashes(text.as_py() or b""), np.uint64) for text in texts]
            keys, places = np.unique(np.concatenate(hashes), return_inverse=True)
            common, at = (count(keys) >= min_documents)[places], 0
            for batch in table.to_batches(ROWS):
                kept, sizes, dropped = [], [], []
                for text in batch["text"].cast(pa.binary()):
                    text, size = text.as_py() or b"", len(hashes[len(sizes)])
                    drop = common[at:at + size]
                    at += size
                    if drop.any():
                        text = b"\n".join(line for line, d in zip(text.split(b"\n"), drop.tolist()) if not d)
                    kept.append(text)
                    sizes.append(size)
                    dropped.append(int(drop.sum()))
                del hashes[:len(sizes)]
                place = batch.schema.get_field_index("text")
                columns = [*batch.columns, pa.array(sizes, pa.int64()), pa.array(dropped, pa.int64())]
                columns[place] = pa.array(kept, pa.binary()).cast(pa.string())
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names, "n_lines", "n_dropped"])

    docs = docs.drop("n_lines", "n_dropped")
    schema = StructType([*docs.schema.fields, StructField("n_lines", LongType()), StructField("n_dropped", LongType())])
    return docs.mapInArrow(run, schema)


def common_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines dropped from every document, and a digest of the text that stays."""
    return drop_common_lines(read(spark, data_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
