"""Stable assignment of rows to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.llm.common import packed

#: Row numbering works in so many hash buckets over all shards, so none holds a whole shard.
SLOT_BUCKETS = 1 << 16


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """Shard in ``[0, shards)`` of each 64-bit key (Lamping and Veach, 2014).

    All keys jump together; those that have landed drop out. A key takes about ln(shards)
    jumps. From ``n`` to ``n + 1`` shards a key stays or moves to the new shard.
    """
    state = keys.astype(np.uint64)
    landed = np.zeros(len(state), np.int64)
    at, moving = np.zeros(len(state), np.int64), np.arange(len(state))
    while moving.size:
        landed[moving] = at
        state = state * np.uint64(2862933555777941757) + np.uint64(1)
        at = ((at + 1) * (float(1 << 31) / ((state >> np.uint64(33)) + np.uint64(1)).astype(float))).astype(np.int64)
        on = at < shards
        moving, state, at = moving[on], state[on], at[on]
    return landed.astype(np.int32)


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a key column of any type; a null key has a shard of its own choosing, always the same."""
    if shards < 1:
        raise ValueError("at least one shard is needed")

    @F.pandas_udf("int")
    def jump(hashes: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(hashes.to_numpy(), shards))

    return jump(F.xxhash64(key))


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Columns ``row`` (the input row), ``shard``, ``slot`` and ``grown_shard``.

    ``shard`` depends on the key and the shard count only. ``grown_shard`` is the shard the
    row would have with one more shard: the same one, or the new one. ``slot`` numbers a
    shard's rows from 0 without gaps. Rows with equal keys, null keys included, share a shard
    and have slots in the order of their content. An empty input gives an empty result.

    Numbering sorts rows within small hash buckets of a shard and adds each bucket's offset,
    taken from a count of at most ``SLOT_BUCKETS`` buckets, which is what gets broadcast.
    """
    per_shard = max(1, SLOT_BUCKETS // shards)
    bucket = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(per_shard)).cast("int")
    placed = packed(rows, shard=shard_of(F.col(key), shards), grown_shard=shard_of(F.col(key), shards + 1),
                    bucket=bucket)
    counts = rows.select(shard_of(F.col(key), shards).alias("shard"), bucket.alias("bucket")) \
        .groupBy("shard", "bucket").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    order = Window.partitionBy("shard", "bucket").orderBy(f"row.{key}", F.xxhash64("row"))
    return placed.withColumn("place", F.row_number().over(order) - 1) \
        .join(F.broadcast(offsets), ["shard", "bucket"]) \
        .select("row", "shard", (F.col("offset") + F.col("place")).alias("slot"), "grown_shard")


def write_shards(rows: DataFrame, key: str, shards: int, path: str) -> None:
    """Write the rows as Parquet, one folder ``shard=N`` for each shard."""
    assign_shards(rows, key, shards).select("row.*", F.col("shard").alias("shard")) \
        .write.partitionBy("shard").parquet(path)
