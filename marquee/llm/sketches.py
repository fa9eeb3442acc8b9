"""Document fingerprints that keep every shingle hash below a fixed fraction of all hashes.

Such sketches grow with their texts, so containment and resemblance can be estimated between
texts of very different length, and the sketch of joined texts is the union of theirs. A
short text keeps its `LEAST` smallest hashes, so that no text is without a fingerprint.
"""

from __future__ import annotations

import base64
import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.llm.batches import map_rows, read

# Shingles are runs of 12 bytes of the lower-cased text; one hash in 16 is kept.
THRESHOLD = 2 ** 32 // 16
LEAST = 16
BASE = 0x9E3779B97F4A7C15


def sketch(text: str) -> np.ndarray:
    """Sorted 32-bit hashes below the threshold; a text under 12 bytes is one shingle."""
    data = text.lower().encode("utf-8", "replace")
    if not data:
        return np.zeros(0, np.uint32)
    one = np.frombuffer(data.ljust(12, b"\0"), np.uint8).astype(np.uint64) + np.uint64(1)
    power = [np.uint64(pow(BASE, n, 2 ** 64)) for n in (1, 2, 4)]
    two = one[:-1] * power[0] + one[1:]
    four = two[:-2] * power[1] + two[2:]
    eight = four[:-4] * power[2] + four[4:]
    run = eight[:-4] * power[2] + four[8:]
    run ^= run >> np.uint64(29)
    run *= np.uint64(0xBF58476D1CE4E5B9)
    hashes = (run >> np.uint64(32)).astype(np.uint32)
    kept = np.unique(hashes[hashes < THRESHOLD])
    return kept if len(kept) >= LEAST else np.unique(hashes)[:LEAST]


def limit(a: np.ndarray) -> int:
    """All hashes below this value are in the sketch."""
    return 2 ** 32 if len(a) < LEAST else max(THRESHOLD, int(a[-1]) + 1)


def overlap(a: np.ndarray, b: np.ndarray) -> tuple[int, int, int]:
    """Shared hashes and the sizes of both sketches below their common limit."""
    top = min(limit(a), limit(b))
    a, b = a[:np.searchsorted(a, top)], b[:np.searchsorted(b, top)]
    return len(np.intersect1d(a, b, assume_unique=True)), len(a), len(b)


def resemblance(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of common shingles among all shingles of both texts; 1 for two empty
    texts, 0 for an empty and a non-empty one."""
    both, m, n = overlap(a, b)
    return both / (m + n - both) if m + n else 1.0


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Estimated share of the shingles of `a` that `b` holds; 1 for an empty `a`."""
    both, m, _ = overlap(a, b)
    return both / m if m else 1.0


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sketch of both texts together, but for shingles that straddle their seam."""
    joined = np.union1d(a, b)
    joined = joined[:np.searchsorted(joined, min(limit(a), limit(b)))]
    return joined[:max(LEAST, int(np.searchsorted(joined, THRESHOLD)))]


def encode(a: np.ndarray) -> str:
    return base64.b64encode(a.astype("<u4").tobytes()).decode()


def decode(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), "<u4")


def fingerprints(docs: DataFrame) -> DataFrame:
    """`doc_id` and `fingerprint` of every document. Null and empty texts have an empty one."""
    def make():
        def work(ids, texts):
            for doc_id, text in zip(ids, texts):
                yield doc_id, encode(sketch(text or ""))
        return work

    return map_rows(docs.select("doc_id", "text"), make, {"doc_id": "bigint", "fingerprint": "string"})


def tree(bounds: list[int], value: F.Column, start: int = 0) -> F.Column:
    """Number of bounds, given in descending order, that are not below `value`."""
    if not bounds:
        return F.lit(start)
    middle = len(bounds) // 2
    return F.when(value > bounds[middle], tree(bounds[:middle], value, start)).otherwise(
        tree(bounds[middle + 1:], value, start + middle + 1))


def with_successors(docs: DataFrame) -> DataFrame:
    """Documents in descending order of id, dealt over partitions by ranges. Each partition
    ends with a guest: the document that follows its last one, the first after the last."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    order = F.coalesce("doc_id", F.lit(-2 ** 63))
    shares = F.array(*(F.lit(i / parts) for i in range(1, parts + 1)))
    found = docs.select(F.percentile_approx(order, shares, 100 * parts)).first()[0] or []
    bounds = sorted(set(found), reverse=True)
    if not bounds:
        return docs.select("doc_id", "text", F.lit(False).alias("guest"))
    own = tree(bounds[1:], order)
    before = F.when(order.isin(bounds), F.pmod(own - 1, F.lit(len(bounds))))
    return (docs.select("doc_id", "text", order.alias("order"), F.xxhash64("text").alias("tie"), F.explode(
                F.filter(F.array(F.struct(own.alias("part"), F.lit(False).alias("guest")),
                                 F.struct(before.alias("part"), F.lit(True).alias("guest"))),
                         lambda x: x["part"].isNotNull())).alias("place"))
            .repartitionById(len(bounds), F.col("place.part").cast("int"))
            .sortWithinPartitions("place.guest", F.desc("order"), "tie")
            .select("doc_id", "text", "place.guest"))


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and an edited copy, in which the start of the next document
    (by descending id) replaces the last third. Returns `doc_id`, `n_chars`,
    `edited_sha256`, both fingerprints, and the document's resemblance to the edited copy
    and to the next document. Null texts count as empty, null ids come last, and repeated
    ids follow each other by a hash of their texts."""
    def make():
        last = None

        def work(ids, texts, guests):
            nonlocal last
            for doc_id, text, guest in zip(ids, texts, guests):
                text = text or ""
                own = sketch(text)
                if last:
                    before_id, before, before_sketch = last
                    third = len(before) // 3
                    edited = before[:len(before) - third] + text[:third]
                    edited_sketch = sketch(edited)
                    yield (before_id, len(before), hashlib.sha256(edited.encode()).hexdigest(),
                           encode(before_sketch), encode(edited_sketch),
                           resemblance(before_sketch, edited_sketch), resemblance(before_sketch, own))
                last = None if guest else (doc_id, text, own)
        return work

    return map_rows(with_successors(docs), make, {
        "doc_id": "bigint", "n_chars": "bigint", "edited_sha256": "string", "fingerprint": "string",
        "edited_fingerprint": "string", "near_edited": "double", "near_next": "double"})


def edited_fingerprints_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well fingerprints tell edited copies of documents from unrelated documents."""
    return compare_with_edits(read(spark, data_dir, "documents"))
