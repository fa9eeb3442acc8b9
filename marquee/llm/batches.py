"""Arrow-batched maps over text columns, tables written for reuse, and reading text tables."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marquee.session import fresh_dir

TYPES = {
    "bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_(),
    "string": pa.string(), "binary": pa.binary(), "array<bigint>": pa.list_(pa.int64()),
    "array<int>": pa.list_(pa.int32()),
}
# Bits of the filter that goes before large joins: 8 MB, however many keys there are.
SIEVE_BITS = 1 << 26
# Rows handed to a function at once, so that Python objects for long texts stay few.
ROWS = 256


def arrow_schema(schema: dict[str, str]) -> pa.Schema:
    return pa.schema([(name, TYPES[kind]) for name, kind in schema.items()])


def ddl(schema: dict[str, str]) -> str:
    return ", ".join(f"`{name}` {kind}" for name, kind in schema.items())


def map_rows(df: DataFrame, make: Callable[[], Callable[..., Iterator[tuple]]],
             schema: dict[str, str], size: int = ROWS) -> DataFrame:
    """Map rows to rows. `make()` runs once a task and returns a function that takes the
    columns of up to `size` rows as lists and yields output tuples."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        work, out = make(), arrow_schema(schema)
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                rows = list(work(*(column.to_pylist() for column in part.columns)))
                if rows:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(zip(*rows), out.types)], schema=out)

    return df.mapInArrow(run, ddl(schema))


def text_function(make: Callable[[], Callable[[str | None], object]], kind: str) -> Callable[..., Column]:
    """A column function of a text. `make()` runs once a task and returns the function of one text.
    Only the text goes to Python and only the result comes back; other columns stay in the JVM."""
    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        work = make()
        for batch in batches:
            parts = (batch.slice(start, ROWS).to_pylist() for start in range(0, len(batch), ROWS))
            yield pa.array([work(text) for part in parts for text in part], TYPES[kind])

    return F.arrow_udf(run, kind)


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it back: cuts lineage, survives lost
    executors, and gives the optimizer the table's true size for its choice of joins."""
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def sieve(df: DataFrame, column: str, keys: DataFrame) -> DataFrame:
    """Drop most rows of `df` whose `column` is not in the one column of `keys`, so that a join
    that follows does not shuffle them. Keys set bits of a filter of fixed size; rows with a
    key always pass, and with very many keys others pass too."""
    bit = F.pmod(F.xxhash64(keys[keys.columns[0]]), F.lit(SIEVE_BITS)) + 1
    filled = np.zeros(SIEVE_BITS // 8, np.uint8)
    for row in (keys.select(bit.alias("bit")).groupBy(F.bitmap_bucket_number("bit").alias("bucket"))
                .agg(F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator()):
        filled[(row.bucket - 1) * 4096:row.bucket * 4096] = np.frombuffer(row.bits, np.uint8)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(batch.num_columns - 1).to_numpy()
            passed = (filled[at >> 3] >> (at & 7)) & 1
            yield batch.filter(pa.array(passed.astype(bool))).select(range(batch.num_columns - 1))

    return df.withColumn("sieve bit", F.pmod(F.xxhash64(column), F.lit(SIEVE_BITS))).mapInArrow(run, df.schema)
