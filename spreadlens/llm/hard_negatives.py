"""Hard negatives: rows of other classes that score almost as high for an anchor as its own class does.

Scores are inner products of vectors rounded to integers, so they are exact. Every block of the
table is sorted by vector length and cut into buckets. A bucket is skipped for the anchors whose
score with its longest vector could not reach what they still need. In the others, what is needed
bounds the angle to the anchor, and so each coordinate of a vector on the unit sphere. For the
anchor's largest coordinates these ranges are looked up in sorted lists; only vectors within all
ranges are scored. Where the ranges hold most of a bucket, one matrix product scores all of it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.llm.common import staged
from spreadlens.llm.neighbours import matrix
from spreadlens.llm.sentencepieces import ranges

#: Vectors in a bucket, coordinates looked up for each anchor, and the share of a bucket that is worth a look-up.
BUCKET, FOCUS, SHARE = 1 << 11, 3, 0.1
#: Most bytes of vectors as doubles, and most anchors, in one task; tasks to aim at for smaller tables; vectors worth a task.
MOST_BYTES, MOST_ASKED, TASKS, LEAST_ROWS = 1 << 27, 1 << 13, 16, 1 << 12
#: Sums of integers are exact in doubles up to here.
EXACT = float(1 << 53)


class Bucket:
    """Vectors of similar length, with the rows in the order of each coordinate of their directions."""

    def __init__(self, vectors: np.ndarray, lengths: np.ndarray):
        self.vectors, self.longest = vectors, lengths[0]
        self.directions = vectors / np.maximum(lengths, 1)[:, None]
        self.order = np.argsort(self.directions, axis=0)
        self.sorted = np.take_along_axis(self.directions, self.order, axis=0)

    def candidates(self, directions: np.ndarray, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors for which most rows may do, and pairs of anchor and row for the others.

        ``least`` is the cosine that an anchor needs. Two directions at such an angle at most have
        angles to any axis that differ by no more than it.
        """
        focus = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS]
        axis = np.arccos(np.clip(np.take_along_axis(directions, focus, axis=1), -1, 1))
        angle = np.arccos(np.clip(least, -1, 1))[:, None]
        low, high = np.cos(np.minimum(axis + angle, np.pi)) - 1e-9, np.cos(np.maximum(axis - angle, 0)) + 1e-9
        first, last = np.zeros(focus.shape, np.int64), np.zeros(focus.shape, np.int64)
        for coordinate in np.unique(focus):
            on = focus == coordinate
            first[on] = np.searchsorted(self.sorted[:, coordinate], low[on])
            last[on] = np.searchsorted(self.sorted[:, coordinate], high[on], side="right")
        rarest, every = (last - first).argmin(1), np.arange(len(focus))
        start, count = first[every, rarest], (last - first)[every, rarest]
        few = np.flatnonzero(count < SHARE * len(self.vectors))
        asked = np.repeat(few, count[few])
        row = self.order[ranges(start[few], count[few]), np.repeat(focus[every, rarest][few], count[few])]
        for k in range(focus.shape[1]):
            value = self.directions[row, focus[asked, k]]
            inside = (value >= low[asked, k]) & (value <= high[asked, k])
            asked, row = asked[inside], row[inside]
        return np.flatnonzero(count >= SHARE * len(self.vectors)), asked, row


def highest(asked: dict, own: dict, k: int, same_label: bool) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row of ``asked``, id and score of its ``k`` highest rows of ``own`` with a score from ``low`` to ``high``.

    Ties go to the smaller id. Rows of an equal label are looked for, or of all others.
    """
    lengths, need = np.sqrt((own["vector"] ** 2).sum(1)), asked["low"].copy()
    by_length = np.argsort(-lengths, kind="stable")
    own, lengths = {name: column[by_length] for name, column in own.items()}, lengths[by_length]
    asked_lengths = np.sqrt((asked["vector"] ** 2).sum(1))
    directions = asked["vector"] / np.maximum(asked_lengths, 1)[:, None]
    best = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    for start in range(0, len(lengths), BUCKET):
        bucket = Bucket(own["vector"][start:start + BUCKET], lengths[start:start + BUCKET])
        reach = asked_lengths * bucket.longest
        live = np.flatnonzero(reach * (1 + 1e-9) >= need)
        least = np.where(need[live] > 0, need[live] / np.maximum(reach[live], 1), -1)
        dense, at, row = bucket.candidates(directions[live], least)
        found = [(live[at], row, np.einsum("ij,ij->i", asked["vector"][live[at]], bucket.vectors[row]))]
        for part in np.array_split(live[dense], len(dense) // BUCKET + 1):
            scores = asked["vector"][part] @ bucket.vectors.T
            alike = asked["label"][part][:, None] == own["label"][start:start + BUCKET]
            i, row = np.nonzero((scores >= need[part][:, None]) & (scores <= asked["high"][part][:, None]) & (alike == same_label))
            found.append((part[i], row, scores[i, row]))
        at, row, score = (np.concatenate(column) for column in zip(*found))
        fits = (score >= need[at]) & (score <= asked["high"][at]) & (asked["id"][at] != own["id"][start + row]) \
            & ((asked["label"][at] == own["label"][start + row]) == same_label)
        at, ids, score = (np.concatenate(pair) for pair in zip(best, (at[fits], own["id"][start + row[fits]], score[fits])))
        order = np.lexsort((ids, -score, at))
        at, ids, score = at[order], ids[order], score[order]
        place = np.arange(len(at)) - np.searchsorted(at, at)
        need[at[place == k - 1]] = score[place == k - 1]
        best = tuple(column[place < k] for column in (at, ids, score))
    return best


def search(asked: DataFrame, vectors: DataFrame, k: int, same_label: bool, blocks: int, parts: int) -> DataFrame:
    """``id, positive, other, score, rank``: the ``k`` highest rows for each row ``id, positive, label, vector, low, high``."""
    def columns(table: pa.Table) -> dict:
        numbers = {name: table.column(name).to_numpy() for name in table.column_names if name not in ("vector", "positive", "block", "part")}
        return numbers | {"vector": matrix(table.column("vector")).astype(float)}

    def run(asks: pa.Table, block: pa.Table) -> pa.Table:
        at, ids, score = highest(columns(asks), columns(block), k, same_label) if asks.num_rows and block.num_rows \
            else (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))
        return pa.table({"id": asks.column("id").take(pa.array(at)), "positive": asks.column("positive").take(pa.array(at)),
                         "other": pa.array(ids), "score": pa.array(score.astype(np.int64))})

    dealt = lambda number: F.pmod(F.xxhash64("id"), F.lit(number))
    each = lambda number: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(number - 1).cast("long")))
    found = asked.withColumn("part", dealt(parts)).withColumn("block", each(blocks)).groupBy("block", "part") \
        .cogroup(vectors.toDF(*vectors.columns).withColumn("block", dealt(blocks)).withColumn("part", each(parts)).groupBy("block", "part")) \
        .applyInArrow(run, "id bigint, positive bigint, other bigint, score bigint")
    order = Window.partitionBy("id", "positive").orderBy(F.desc("score"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rounded(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down; null for vectors with null or non-finite components or without exact scores."""
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < EXACT / scale))
    exact = F.aggregate(whole, F.lit(0.0), lambda so_far, x: so_far + x * x) < EXACT
    return F.when(finite, F.when(exact, whole))


def mine(rows: DataFrame, key: str, label: Column, vector: str, is_anchor: Column, positives: int = 5, negatives: int = 5,
         least_percent: int = 80, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    An anchor's positives are the other rows of its label with the highest scores. For each, the
    negatives are the highest rows of other labels that score no more than the positive and at
    least ``least_percent`` of it. Ties go to the smaller id. A row takes no part if its id,
    label or vector is null, if a component is null or not finite, if it has another length than
    most vectors, or if its components are so large (a squared length of 2**53 after scaling) that
    scores would not be exact. Rows with the anchor's own id are not compared with it.
    """
    ready = rows.select(F.col(key).cast("long").alias("id"), label.cast("long").alias("label"), rounded(F.col(vector), scale).alias("vector"),
                        F.coalesce(is_anchor, F.lit(False)).alias("anchor")).where("id is not null and label is not null and vector is not null")
    ready = staged(ready, "rounded-vectors")
    usual = ready.groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors")) \
        .orderBy(F.desc("n"), "size").first()
    size, count, anchors = usual or (0, 0, 0)
    ready = ready.where(F.size("vector") == size)
    vectors, asked = ready.drop("anchor"), ready.where("anchor").drop("anchor")
    blocks = max(count * size * 8 // MOST_BYTES, min(count // LEAST_ROWS, TASKS - 1)) + 1
    unbounded = dict(positive=F.lit(None).cast("long"), low=F.lit(-EXACT), high=F.lit(EXACT))
    near = staged(search(asked.withColumns(unbounded), vectors, positives, True, blocks, anchors // MOST_ASKED + 1)
                  .select("id", F.col("other").alias("positive"), F.col("score").alias("positive_score")), "positives")
    pairs = asked.dropDuplicates(["id"]).join(near, "id").withColumns({
        "low": F.ceil(F.col("positive_score") * least_percent / 100).cast("double"), "high": F.col("positive_score").cast("double")})
    found = search(pairs.where("low <= high").drop("positive_score"), vectors, negatives, False, blocks, positives * anchors // MOST_ASKED + 1)
    return found.join(near, ["id", "positive"]).select(
        F.col("id").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank", F.col("other").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
