"""Exact nearest neighbours: every query is compared with every vector, block by block, through matrix products.

An index of hash prefixes has to offer each query a fixed share of all vectors to find most of the
neighbours where vectors form no clusters. Matrix products compare all of them in less time.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.llm.common import staged

#: Most vectors, and most queries, in one task; tasks to aim at for smaller tables; vectors that are worth a task.
MOST_ROWS, TASKS, LEAST_ROWS = 1 << 18, 32, 1 << 11
#: Distances held at once.
CELLS = 1 << 22


def usable(vector: Column) -> Column:
    """Neither null nor zero, and without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return np.concatenate([c.flatten().to_numpy(zero_copy_only=False) for c in column.chunks]).reshape(len(column), -1)


def closest(asked: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``asked``, id and distance of the ``k`` nearest rows of ``own``; ties go to the smaller id.

    Squared distances from a product are off by rounding. So all rows that may be among the
    nearest are measured again, by their differences.
    """
    own, found = own.astype(float), []
    squares = (own * own).sum(1)
    step = max(1, CELLS // len(own))
    for start in range(0, len(asked), step):
        part = asked[start:start + step].astype(float)
        lengths = (part * part).sum(1)
        apart = lengths[:, None] + squares - 2 * (part @ own.T)
        bound = np.partition(apart, k - 1, axis=1)[:, k - 1] if k < len(own) else np.full(len(part), np.inf)
        row, at = np.nonzero(apart <= (bound + 1e-12 * (lengths + squares.max()))[:, None])
        score = np.sqrt(((own[at] - part[row]) ** 2).sum(1))
        order = np.lexsort((ids[at], score, row))
        row, at, score = row[order], at[order], score[order]
        best = np.arange(len(row)) - np.searchsorted(row, row) < k
        found.append((row[best] + start, ids[at[best]], score[best]))
    return tuple(np.concatenate(column) for column in zip(*found))


def measure(asked: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """``query_id, id, score``: the ``k`` nearest vectors of each query in each block."""
    def compare(asks: pa.Table, block: pa.Table) -> pa.Table:
        row, ids, score = np.zeros(0, int), np.zeros(0, np.int64), np.zeros(0)
        if asks.num_rows and block.num_rows:
            row, ids, score = closest(matrix(asks.column("vector")), matrix(block.column("vector")), block.column("id").to_numpy(), k)
        return pa.table({"query_id": asks.column("id").to_numpy()[row] if len(row) else pa.array([], pa.int64()),
                         "id": pa.array(ids), "score": pa.array(score)})

    return asked.groupBy("block", "part").cogroup(vectors.groupBy("block", "part")) \
        .applyInArrow(compare, "query_id bigint, id bigint, score double")


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int = 10) -> DataFrame:
    """``query_id, rank, id, score`` of the ``k`` nearest rows of each query row, among all rows.

    Nearness is Euclidean distance; ties go to the smaller id and a row is no neighbour of its
    own. Vectors that are null or zero or hold null or non-finite components take no part, nor
    do those of another length than most. Rows with equal vectors are compared once, with their
    ``k + 1`` smallest ids: no others can be among the ``k`` nearest. The time grows with the
    number of queries times that of vectors.
    """
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(vector).alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("query")).where(usable(F.col("vector")))
    usual = rows.groupBy(F.size("vector").alias("size")).count().orderBy(F.desc("count"), "size").first()
    rows = rows.where(F.size("vector") == (usual["size"] if usual else 0))
    smallest = Window.partitionBy("vector").orderBy("id")
    classes = staged(rows.select("id", "vector").withColumn("place", F.row_number().over(smallest)).where(F.col("place") <= k + 1)
                     .groupBy("vector").agg(F.array_sort(F.collect_list("id")).alias("ids"))
                     .select(F.col("ids")[0].alias("id"), "vector", "ids"), "vector-classes")
    asked = staged(rows.where("query").select("id", "vector"), "vector-queries")
    n = classes.count()
    blocks, parts = max(n // MOST_ROWS, min(n // LEAST_ROWS, TASKS - 1)) + 1, asked.count() // MOST_ROWS + 1
    dealt = lambda number: F.pmod(F.xxhash64("id"), F.lit(number))
    each = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))
    members = measure(asked.select("id", "vector", dealt(parts).alias("part"), each(blocks).alias("block")),
                      classes.select("id", "vector", dealt(blocks).alias("block"), each(parts).alias("part")), k + 1) \
        .join(classes.select("id", "ids"), "id").select("query_id", "score", F.explode("ids").alias("id")).where("id <> query_id")
    return members.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("score", "id"))) \
        .where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
