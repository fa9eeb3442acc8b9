import json

import numpy as np
from marquee.operators.staleness import feature_drift, feature_freshness
from marquee.sources.folders import folder_lines
from marquee.sources.tables import SCHEMAS

DAY = 86400


def test_freshness_by_hand(spark):
    ratings = spark.createDataFrame([(1, 1, 3.0, 10 * DAY), (None, None, None, None)], SCHEMAS["ratings"])
    store = spark.createDataFrame(
        [("user:1", "{}"), ("user:2", "broken"), ("user:3", None), ("user:x", "{}"), ("movie:007", "{}"), (None, "{}")],
        SCHEMAS["feature_kv"])
    writes = spark.createDataFrame(
        [("user:1", 2 * DAY), ("user:1", 5 * DAY + 1), ("user:2", 11 * DAY), ("user:3", None), ("user:9", DAY)],
        SCHEMAS["feature_writes"])
    rows = {r.kind: tuple(r)[1:] for r in feature_freshness(ratings, store, writes).collect()}
    assert rows == {"user": (3, 1, 0, 2.0, 4), "movie": (1, 1, None, None, None)}


def test_drift_equals_a_direct_comparison_of_distributions(spark):
    rng = np.random.default_rng(5)
    ratings = [(int(u), int(m), float(r), 1000) for u, m, r in zip(
        rng.integers(0, 60, 500), rng.integers(0, 20, 500), rng.integers(1, 11, 500) / 2)]
    stored = np.round(rng.uniform(1, 5, 40), 6)
    store = [(f"user:{i}", json.dumps({"userId": i, "avg_rating_given": v})) for i, v in enumerate(stored)]
    rows = {(r.entity, r.feature): r for r in feature_drift(
        spark.createDataFrame(ratings, SCHEMAS["ratings"]), spark.createDataFrame(store, SCHEMAS["feature_kv"])).collect()}
    assert len(rows) == 8
    current = np.array([round(float(np.mean([r for w, _, r, _ in ratings if w == u])), 6) for u in {r[0] for r in ratings}])
    points = np.concatenate([stored, current])
    distance = max(abs((stored <= x).mean() - (current <= x).mean()) for x in points)
    row = rows["user", "avg_rating_given"]
    assert (row.n_stored, row.n_current) == (40, len(current))
    assert abs(row.distance - distance) < 1e-9 and abs(row.mean_current - current.mean()) < 1e-6
    empty = rows["movie", "rating_std"]
    assert empty.n_stored == 0 and empty.mean_stored is None and empty.distance is None and empty.n_current == 20


def test_folder_lines_are_numbered_across_blocks(spark, tmp_path):
    folder = tmp_path / "landing" / "a b+c"
    folder.mkdir(parents=True)
    long = [f"row {i}" + "x" * (i % 50) for i in range(5000)]
    (folder / "long.csv").write_text("\n".join(long) + "\n")
    (folder / "marked.csv").write_bytes("﻿h,é\r\n\n last".encode())
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "10000")
    try:
        rows = sorted(tuple(r) for r in folder_lines(spark, str(tmp_path)).collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    name = "landing/a b+c/"
    assert rows == [(name + "long.csv", i + 1, line) for i, line in enumerate(long)] + [
        (name + "marked.csv", 1, "﻿h,é\r"), (name + "marked.csv", 2, ""), (name + "marked.csv", 3, " last")]
