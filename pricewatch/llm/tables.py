"""Small helpers shared by the operators of this package."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from pricewatch.session import fresh_dir

FILTER_BITS = 1 << 27
TEXT_ROWS = 1000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the cluster's shared folder and read it back.

    This cuts the lineage: later jobs reread files that every executor can
    reach, also after an executor is lost.
    """
    path = fresh_dir(df.sparkSession, name)
    schema = df.schema
    df.write.parquet(path)
    return df.sparkSession.read.schema(schema).parquet(path)


@contextmanager
def text_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs that run within this block hand TEXT_ROWS rows at most to Python at once.

    Both the executor and its Python workers hold a whole batch, and whole texts make wide rows.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    if not 0 < int(before) <= TEXT_ROWS:
        spark.conf.set(key, str(TEXT_ROWS))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def own_exchange(df: DataFrame, *keys: str) -> DataFrame:
    """The same rows, with ``keys`` recomputed so that a join shuffles them anew.

    An aggregate that is already laid out by the join key would pin the other
    side to its layout; with an exchange of its own on either side, adaptive
    execution can split a hot key.
    """
    return df.withColumns({k: F.when(F.col(k).isNotNull(), F.col(k)) for k in keys})


def key_bits(keys: DataFrame, place: F.Column) -> Broadcast:
    """FILTER_BITS bits for every task; those at a ``place`` of ``keys`` are set."""
    found = (keys.select(F.floor(place / 32768).cast("int").alias("part"), (place % 32768).alias("bit"))
             .groupBy("part").agg(F.bitmap_construct_agg("bit").alias("bits")).collect())
    bits = np.zeros((FILTER_BITS // 32768, 4096), np.uint8)
    for row in found:
        bits[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return keys.sparkSession.sparkContext.broadcast(bits.ravel())


def likely_in(df: DataFrame, column: str, keys: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose value may be among ``keys``, for a join that would otherwise shuffle all rows.

    Every task holds a filter of FILTER_BITS bits, whatever the number of keys, so some other rows remain.
    """
    shared = key_bits(keys, F.pmod(F.xxhash64(key), F.lit(FILTER_BITS)))

    @F.arrow_udf("boolean")
    def present(place: pa.Array) -> pa.Array:
        i = place.to_numpy(zero_copy_only=False)
        return pa.array((shared.value[i >> 3] >> (i & 7)) & 1 == 1)

    return df.where(present(F.pmod(F.xxhash64(column), F.lit(FILTER_BITS))))


def with_fields(df: DataFrame, fields: str) -> StructType:
    """The schema of ``df`` followed by more fields, given as DDL text."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])


def id_hash(*cols: str) -> F.Column:
    """A stable non-negative 31-bit value of the given columns, for deterministic samples and blocks."""
    return F.shiftrightunsigned(F.xxhash64(*cols), 33)


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``_id`` (null ids last) and ``_text`` with ``_sum``, a 64-bit sum of the text.

    The pair (_id, _sum) names a row's content, so repeated ids with other texts stay apart.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.coalesce(F.col(id_col).cast("long"), F.lit((1 << 63) - 1)).alias("_id"),
                       F.xxhash64(text).alias("_sum"), text.alias("_text"))


def runs(batches: Iterable[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Tables of consecutive rows with equal ``keys``, from batches sorted by them."""
    held: list[pa.RecordBatch] = []
    now = None
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [batch.column(k).to_pylist() for k in keys]
        values = list(zip(*columns, strict=True))
        start = 0
        for i, value in enumerate(values):
            if value != now:
                if i > start:
                    held.append(batch.slice(start, i - start))
                if held:
                    yield pa.Table.from_batches(held)
                held, start, now = [], i, value
        held.append(batch.slice(start))
    if held:
        yield pa.Table.from_batches(held)


def map_arrow(df: DataFrame, step: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]], schema) -> DataFrame:
    """Apply ``step`` to each Arrow batch."""
    def each(batches):
        for batch in batches:
            yield from step(batch)
    return df.mapInArrow(each, schema)
