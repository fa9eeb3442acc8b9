"""Bulk publishing of feature records to an external key-value service from the executors.

Each partition opens one client, sends its records in batches of a bounded size, and
retries a failed batch with backoff. Writes are plain sets of a key to a value, so a
batch or a whole task that Spark re-runs after a lost executor writes the same values
again: publishing is safe to retry at every level.
"""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterable

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.executor import ship_by_value

DEFAULT_BATCH_SIZE = 500
DEFAULT_ATTEMPTS = 5


class DirectoryKVClient:
    """A key-value sink that writes each batch as a JSON-lines file into a shared folder, on
    any file system that PyArrow opens by its URI.

    A file gets its final name only when complete. Records carry the time of their write, and
    `read_directory` keeps the latest per key, so batches that a retry sends again, in
    whatever order, change nothing. It stands in for a networked store in tests and exports.
    """

    def __init__(self, root: str):
        self.store, self.root = fs.FileSystem.from_uri(root)
        self.store.create_dir(self.root, recursive=True)

    def set_many(self, pairs: list[tuple[str, str]]) -> None:
        written = time.time_ns()
        body = "".join(json.dumps({"key": k, "value": v, "written": written}) + "\n" for k, v in pairs)
        name = uuid.uuid4().hex
        with self.store.open_output_stream(f"{self.root}/_{name}") as out:
            out.write(body.encode())
        self.store.move(f"{self.root}/_{name}", f"{self.root}/{name}.json")

    def close(self) -> None:
        pass


def read_directory(spark: SparkSession, root: str) -> DataFrame:
    """What a directory sink holds: the latest value of every key."""
    rows = spark.read.schema("key string, value string, written bigint").json(root)
    return rows.groupBy("key").agg(F.max_by("value", "written").alias("value"))


class RedisKVClient:
    """Adapter giving a redis-py client the `set_many` interface (non-transactional pipeline)."""

    def __init__(self, client):
        self.client = client

    def set_many(self, pairs: list[tuple[str, str]]) -> None:
        pipe = self.client.pipeline(transaction=False)
        for key, value in pairs:
            pipe.set(key, value)
        pipe.execute()

    def close(self) -> None:
        self.client.close()


def directory_client_factory(root: str) -> Callable[[], DirectoryKVClient]:
    return lambda: DirectoryKVClient(root)


def redis_client_factory(host: str, port: int = 6379, db: int = 0) -> Callable[[], RedisKVClient]:
    """Factory for Redis clients, created on the executors (redis-py must be installed there)."""
    def make() -> RedisKVClient:
        import redis

        return RedisKVClient(redis.Redis(host=host, port=port, db=db, decode_responses=True))
    return make


def _send(client, batch: list[tuple[str, str]], attempts: int, backoff: float) -> None:
    for attempt in range(attempts):
        try:
            client.set_many(batch)
            return
        except Exception:
            if attempt == attempts - 1:
                raise
            time.sleep(backoff * (2 ** attempt))


def publish(records: DataFrame, client_factory: Callable[[], object], batch_size: int = DEFAULT_BATCH_SIZE,
            attempts: int = DEFAULT_ATTEMPTS, backoff: float = 0.2) -> None:
    """Write every (key, value) record to the service, partition by partition."""
    if batch_size < 1:
        raise ValueError("batch_size must be positive")

    def send_partition(rows: Iterable) -> None:
        client = client_factory()
        try:
            batch: list[tuple[str, str]] = []
            for row in rows:
                batch.append((row["key"], row["value"]))
                if len(batch) >= batch_size:
                    _send(client, batch, attempts, backoff)
                    batch = []
            if batch:
                _send(client, batch, attempts, backoff)
        finally:
            client.close()

    records.select("key", "value").foreachPartition(send_partition)


ship_by_value(__name__)
