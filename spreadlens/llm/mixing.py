"""Mixing sources of documents to target weights by hash thresholds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.llm.common import packed, staged

#: Hashes have 48 bits, read 12 at a time: a histogram has at most 4,096 cells for each source.
HASH_BITS, LEVEL_BITS = 48, 12


def mix_hash(key: Column) -> Column:
    """Position of a document in its source's fixed pseudo-random order."""
    return F.shiftrightunsigned(F.xxhash64(F.lit("mix"), key), 64 - HASH_BITS)


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """``source, source_size, target`` for each source of ``sizes (source, size)``.

    Sources in code point order, null last, take the weights in turn and split ``share`` times
    the whole size by weight. A target stops at ``most`` times its source's size and the excess
    goes to the others by weight. The limits are met in the order of limit per weight, so the
    common level of the others is the highest of the levels left after each limit. The windows
    run over one row for each source.
    """
    ranked = sizes.groupBy("source").agg(F.sum("size").alias("source_size")) \
        .withColumn("rank", F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())))
    choices = F.array(*[F.lit(float(w)) for w in weights])
    limited = ranked.withColumn("weight", F.get(choices, (F.col("rank") - 1) % len(weights))) \
        .withColumn("limit", most * F.col("source_size"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), "rank")
    everything = Window.partitionBy()
    met = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - met) / open_weight
    return limited.withColumn("level", level) \
        .select("source", "source_size",
                F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def thresholds(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source the whole copies to take and the hash up to which one more copy is taken.

    ``sizes`` has ``source, size, hash``. Each level sums sizes by source and hash cell, finds
    the cell in which the budget runs out, and looks only into that cell at the next level.
    Nothing is sorted but one source's cells. ``last`` says whether the row at the final hash
    itself brings the sum closer to the target.
    """
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    bounds = staged(targets.withColumn("copies", whole.cast("int"))
                    .withColumn("left", F.col("target") - F.col("copies") * F.col("source_size"))
                    .withColumn("prefix", F.lit(0).cast("long")), "mix-targets")
    found = bounds
    for shift in range(HASH_BITS - LEVEL_BITS, -1, -LEVEL_BITS):
        inside = sizes.alias("s").join(found.alias("b"), F.col("s.source").eqNullSafe(F.col("b.source"))) \
            .where(F.shiftrightunsigned("hash", shift + LEVEL_BITS) == F.col("prefix"))
        cells = inside.groupBy("b.source", "left", F.shiftrightunsigned("hash", shift).alias("cell")) \
            .agg(F.sum("size").alias("words"))
        so_far = F.sum("words").over(Window.partitionBy("source").orderBy("cell"))
        found = staged(cells.withColumn("end", so_far)
                       .where((F.col("end") > F.col("left")) & (F.col("end") - F.col("words") <= F.col("left")))
                       .select("source", (F.col("left") - F.col("end") + F.col("words")).alias("left"),
                               F.col("cell").alias("prefix"), "words"), "mix-cells")
    edge = found.select(F.col("source").alias("edge_source"), F.col("prefix").alias("edge"),
                        (F.col("words") < 2 * F.col("left")).alias("last"))
    return bounds.join(edge, F.col("source").eqNullSafe(F.col("edge_source")), "left") \
        .select("source", "source_size", "target", "copies", "edge", "last")


def plan(sizes: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Targets and thresholds of each source for ``sizes (key, source, size)``; ``with_copies`` applies them.

    A document is taken whole, and as often as any other of its source or once more. Which ones
    are taken once more depends on the hash of the key alone, so reruns agree and a larger
    budget only adds documents. Documents with one key stand or fall together. A source without
    any size has a target of 0. The sum taken from a source is off its target by half of one
    document at most.
    """
    table = staged(sizes.select("source", "size", mix_hash(F.col("key")).alias("hash")), "mix-sizes")
    return staged(thresholds(table, source_targets(table, weights, share, most)), "mix-bounds")


def with_copies(rows: DataFrame, key: str, source: str, bounds: DataFrame) -> DataFrame:
    """``row, source_size, target, copies``: how often the mix takes each row."""
    place = F.col("place")
    more = F.coalesce((place < F.col("edge")) | ((place == F.col("edge")) & F.col("last")), F.lit(False))
    return packed(rows, from_source=F.col(source), place=mix_hash(F.col(key))) \
        .join(bounds, F.col("from_source").eqNullSafe(bounds["source"])) \
        .select("row", "source_size", "target", (F.col("copies") + more.cast("int")).alias("copies"))
