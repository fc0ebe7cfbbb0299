"""Removing passages of lines that an earlier document already has, by comparing pairs of documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.common import packed, staged
from spreadlens.llm.near_duplicates import BASE, BASE_INVERSE, mix


def shortest_runs(codes: np.ndarray, sizes: np.ndarray, least: int, back: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, stop and hash of the shortest run of ``least`` characters from each line on, and ``back`` from each line.

    Every passage has one of the former in it, and every line of a passage is in one of either.
    """
    ends = np.cumsum(sizes)
    begins, places = ends - sizes, np.arange(len(codes))
    start, stop = places, np.searchsorted(ends, begins + least) + 1
    if back:
        start = np.concatenate((start, np.searchsorted(begins, ends - least, "right") - 1))
        stop = np.concatenate((stop, places + 1))
    inside = (start >= 0) & (stop <= len(codes))
    start, stop = start[inside], stop[inside]
    powers, inverse = (np.cumprod(np.full(len(codes), base)) for base in (BASE, BASE_INVERSE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((codes.astype(np.uint64) + np.uint64(1)) * powers)))
    return start, stop, mix((sums[stop] - sums[start]) * inverse[start])


def common_lines(later: np.ndarray, earlier: np.ndarray, sizes: np.ndarray, least: int) -> np.ndarray:
    """Places of the later text's lines in passages of ``least`` characters or more that the earlier text has anywhere."""
    known, at = np.unique(later, return_index=True)
    place = np.minimum(np.searchsorted(known, earlier), len(known) - 1)
    start, stop, runs = shortest_runs(later, sizes, least)
    found = np.isin(runs, shortest_runs(earlier, np.where(known[place] == earlier, sizes[at[place]], 0), least)[2])
    edges = np.bincount(start[found], minlength=len(later) + 1) - np.bincount(stop[found], minlength=len(later) + 1)
    return np.flatnonzero(np.cumsum(edges)[:-1] > 0)


def telling_runs(batch: pa.RecordBatch, least: int) -> pa.RecordBatch:
    """The hashes of the shortest runs of ``least`` characters in each text."""
    ids, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
    for key, hashes, sizes in zip(batch.column(0).to_pylist(), batch.column(1), batch.column(2)):
        keys.append(np.unique(shortest_runs(hashes.values.to_numpy(), sizes.values.to_numpy(), least, back=False)[2]))
        ids.append(np.full(len(keys[-1]), key))
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(ids), pa.int64()), pa.array(np.concatenate(keys).astype(np.int64))], ["id", "run"])


def repeated_lines(documents: DataFrame, key: str, text: str, least: int) -> DataFrame:
    """``id, removed``: places of the lines that each document has in common with an earlier one.

    A single short line is common by chance. So documents are paired through rare hashes, those
    of runs of lines that have ``least`` characters together. Each document that has a run is
    paired with the first one that has it, never with all others, so pairs grow with the lines
    and not with the square of a passage's copies.
    """
    lines = F.split(F.col(text), "\n")
    lined = staged(documents.where(F.col(text).isNotNull() & F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), lines.alias("lines"))
                   .select("id", F.transform("lines", lambda x: F.xxhash64(x)).alias("hashes"),
                           F.transform("lines", lambda x: F.length(x)).alias("sizes")), "document-lines")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (telling_runs(batch, least) for batch in batches)

    found = staged(lined.mapInArrow(runs, "id bigint, run bigint"), "line-runs")
    first = found.groupBy("run").agg(F.min("id").alias("first"), F.max("id").alias("last")).where("first < last")
    pairs = found.join(first.select("run", "first"), "run").where("id > first").select("id", "first").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, places = [], []
            for key, *texts in zip(batch.column(0).to_pylist(), *batch.columns[1:]):
                later, sizes, earlier = (text.values.to_numpy() for text in texts)
                gone = common_lines(later, earlier, sizes, least)
                if len(gone):
                    ids.append(key)
                    places.append(gone)
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(places, pa.list_(pa.int32()))], ["id", "places"])

    both = pairs.join(lined, "id").join(lined.select(F.col("id").alias("first"), F.col("hashes").alias("earlier")), "first")
    return both.select("id", "hashes", "sizes", "earlier").mapInArrow(compare, "id bigint, places array<int>") \
        .groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("places"))).alias("removed"))


def drop_repeated(documents: DataFrame, key: str, text: str, least: int = 150) -> DataFrame:
    """``row, text, removed``: the input row, its text without repeated passages, and the lines taken out.

    A passage of whole lines with ``least`` characters or more stays in the document with the
    smallest key and goes from all later ones. A text of which nothing is left is empty. Null
    texts and null keys stay as they are, and rows with equal keys are not compared.
    """
    gone = repeated_lines(documents, key, text, least)
    lines = F.split(F.col(f"row.{text}"), "\n")
    kept = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("removed"))
    rest = F.array_join(F.get(F.transform(F.array(lines), lambda own: F.transform(kept, lambda i: F.get(own, i))), F.lit(0)), "\n")
    return packed(documents, id=F.col(key).cast("long")).join(gone.withColumnRenamed("id", "changed"), F.col("id") == F.col("changed"), "left") \
        .select("row", F.when(F.col("removed").isNull(), F.col(f"row.{text}")).otherwise(rest).alias("text"),
                F.coalesce("removed", F.array().cast("array<int>")).alias("removed"))
