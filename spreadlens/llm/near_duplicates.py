"""Exact Jaccard join of documents on word shingles, by parity sketches.

Think of a sketch with one bit for each possible shingle hash, in which every shingle of a
document flips its bit. The Hamming distance of two sketches is the size of the symmetric
difference of the sets, and with fewer bits a lower bound of it. The sketch is cut into segments.
A segment is kept as the XOR of the hashes that fall into it, so equal segments have equal keys.
Documents with a similarity of 0.75 or more differ in at most a third of their shingles, so of
more segments than that, some agree: they are found by an equality join, and then verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.llm.common import sliced, small, staged
from spreadlens.llm.components import components

SHINGLE_WORDS = 5
#: Two sets are linked when 100 times the intersection is at least 75 times the union.
LEAST_PERCENT = 75
#: A segment key that more documents have is used only by documents that lack rarer ones.
COMMON = 64
BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
GAP = np.zeros(256, bool)
GAP[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_hashes(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts in a row, A to Z in lower case, and how many each text has."""
    encoded = [t.encode("utf-8", "replace") + b" " for t in texts]
    data = LOWER[np.frombuffer(b"".join(encoded), np.uint8)]
    gap = GAP[data]
    start = np.flatnonzero(~gap & np.concatenate(([True], gap[:-1])))
    end = np.flatnonzero(gap & np.concatenate(([False], ~gap[:-1])))
    powers = np.cumprod(np.full(len(data), BASE))
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers)))
    inverse = np.cumprod(np.full(len(data), BASE_INVERSE))
    hashes = mix((sums[end] - sums[start]) * inverse[start])
    text_ends = np.cumsum([len(e) for e in encoded])
    return hashes, np.diff(np.searchsorted(start, text_ends), prepend=0)


def shingle_sets(texts: list[str]) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text: none without words, one with fewer than five."""
    hashes, counts = word_hashes(texts)
    size = max(0, len(hashes) - SHINGLE_WORDS + 1)
    grams = np.zeros(size, np.uint64)
    for k in range(SHINGLE_WORDS):
        grams = grams * BASE + hashes[k:k + size]
    grams = mix(grams)
    at = 0
    for n in counts.tolist():
        if n >= SHINGLE_WORDS:
            yield np.unique(grams[at:at + n - SHINGLE_WORDS + 1])
        elif n:
            whole = np.full(1, n, np.uint64)
            for i in range(at, at + n):
                whole = whole * BASE + hashes[i]
            yield mix(whole)
        else:
            yield np.zeros(0, np.uint64)
        at += n


def set_name(own: np.ndarray) -> int:
    """Equal sets have equal names; the chance that two others of N sets do is N squared / 2**65."""
    return int((mix(own + BASE).sum(dtype=np.uint64) ^ np.uint64(len(own))).astype(np.int64))


def band(size: int) -> int:
    """Power of 4 that gives the number of segments: 0.65 to 2.6 for each shingle."""
    number = 1
    while 4 ** number < 0.65 * size:
        number += 1
    return number


def slack(size: int) -> int:
    return size * 3 // 20


def segment_keys(own: np.ndarray) -> np.ndarray:
    """Keys of the first segments that hold shingles; the low 5 bits are the band and the kind of key.

    A partner has at most 4/3 of the shingles (n), so the sets differ in at most n/3 places.
    Hence n/3 + 1 + slack segments have slack + 1 at least in common with a partner's. A set at
    the upper end of its band gives keys for the next band too. If too many segments are empty,
    single shingles serve as segments as well; two such sets meet there.
    """
    size, found = len(own), []
    enough = size // 3 + 1 + slack(size)
    for number in sorted({band(size), band(size * 4 // 3)}):
        segment = own >> np.uint64(64 - 2 * number)
        starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
        parity = np.bitwise_xor.reduceat(own, starts)
        kinds = [(mix(parity ^ mix(segment[starts] + BASE))[:enough], 2 * number)]
        if len(starts) < enough:
            kinds.append((mix(own[:enough] + np.uint64(number)), 2 * number + 1))
        found += [(keys & ~np.uint64(31)) | np.uint64(kind & 31) for keys, kind in kinds]
    return np.concatenate(found).astype(np.int64)


def named_sets(documents: DataFrame) -> DataFrame:
    """``id, n, name`` for each row of ``id, text``: the size of its set and the set's name, null if empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            sets = list(shingle_sets([t or "" for t in batch.column(1).to_pylist()]))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_name(s) if len(s) else None for s in sets], pa.int64())], ["id", "n", "name"])

    return documents.mapInArrow(run, "id bigint, n bigint, name bigint")


def emitted_keys(documents: DataFrame) -> DataFrame:
    """``key, name, n`` for each segment key of each set; a task gives those of equal sets once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in sliced(batches, 1):
            keys, names, sizes = [], [], []
            for own in shingle_sets([t or "" for t in batch.column(1).to_pylist()]):
                if len(own) and (name := set_name(own)) not in seen:
                    seen.add(name)
                    keys.append(segment_keys(own))
                    names.append(name)
                    sizes.append(len(own))
            if keys:
                repeat = lambda values, kind: pa.array(np.repeat(np.array(values, np.int64), [len(k) for k in keys]), kind)
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys)), repeat(names, pa.int64()),
                                                  repeat(sizes, pa.int32())], ["key", "name", "n"])

    return documents.mapInArrow(run, "key bigint, name bigint, n int")


def shared_keys(documents: DataFrame) -> DataFrame:
    """``key, name, n, weight`` of the keys through which linked sets meet; the weight sums up who has a set's keys.

    Keys of one set alone go. Linked sets have slack + 1 keys of a kind in common at least, by the
    smaller slack of the two. So all keys of a set go if it shares fewer than its smallest partner
    would need. And a set with no more common keys (of over ``COMMON`` sets) than that has a
    rarer key in common with every partner, and drops the common ones. A passage that very many
    documents share thus brings none of them together, unless they consist of it.
    """
    key, own = Window.partitionBy("key"), Window.partitionBy("name", "kind")
    met = emitted_keys(documents).withColumns({
        "least": F.min("name").over(key), "most": F.max("name").over(key), "sets": F.count("*").over(key)}) \
        .where("least < most").select("key", "name", "n", "sets", (F.col("sets") > COMMON).alias("common"), F.col("key").bitwiseAND(31).cast("byte").alias("kind"))
    spare = F.floor(F.floor(F.col("n") * 3 / 4) * 3 / 20)
    return met.withColumns({"held": F.count("*").over(own), "held_common": F.sum(F.col("common").cast("int")).over(own),
                            "weight": F.sum("sets").over(own)}) \
        .where((F.col("held") > spare) & (~F.col("common") | (F.col("held_common") > spare))).select("key", "name", "n", "weight")


def bit_sketch(own: np.ndarray) -> bytes:
    """The parity sketch with 2.6 to 10.4 bits for each shingle: a shingle flips the bit that its top bits name."""
    number = 2 * band(len(own)) + 2
    flips = np.bincount((own >> np.uint64(64 - number)).astype(np.int64), minlength=1 << number)
    return np.packbits((flips & 1).astype(np.uint8)).tobytes()


def hamming(a: bytes, b: bytes) -> int:
    """Distance of two sketches; the longer one is folded, four neighbouring bits into their parity."""
    small, large = sorted((np.unpackbits(np.frombuffer(x, np.uint8)) for x in (a, b)), key=len)
    while len(large) > len(small):
        large = np.bitwise_xor.reduce(large.reshape(-1, 4), axis=1)
    return int((small ^ large).sum())


def linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those of the pairs ``a, b`` of set names whose sets are similar enough.

    The short sketches go first: sets whose sketches differ in over a seventh of both sizes
    can't be linked. Whole sets are only brought together for the pairs that are left.
    """
    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = [7 * hamming(x, y) <= n + m for n, m, x, y in zip(*(c.to_pylist() for c in batch.columns[2:]))]
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column(2), batch.column(3)):
                both = np.concatenate((left.values.to_numpy(), right.values.to_numpy()))
                both.sort()
                common = int((both[1:] == both[:-1]).sum())
                keep.append(100 * common >= LEAST_PERCENT * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def beside(found: DataFrame, *columns: str) -> DataFrame:
        # Each side is joined to the bare pairs, so only the sets of pairs are shuffled, and not all.
        side = lambda name: found.join(sets.select(F.col("name").alias(name), *[F.col(c).alias(f"{c}_{name}") for c in columns]), name)
        return side("a").join(side("b"), ["a", "b"]).select("a", "b", *[f"{c}_{name}" for c in columns for name in ("a", "b")])

    near = staged(beside(pairs, "n", "sketch").mapInArrow(close, "a bigint, b bigint"), "near-sketches")
    return beside(small(near), "members").mapInArrow(similar, "a bigint, b bigint")


def rare_shingles(sets: DataFrame) -> DataFrame:
    """``shingle, name, n, label, place``: the shingles by which sets of different components can be linked.

    Each set's shingles are put in one order, the same for all: first those within one component
    only, then rarer before more common ones. ``place`` counts from 0. Linked sets have three
    quarters of either in common, so their first common shingle is among the first quarter (and
    one more) of both. Passages that many documents share are left out, as they are not rare.
    """
    same, own = Window.partitionBy("shingle"), Window.partitionBy("name")
    found = sets.select("name", "label", "n", F.explode("members").alias("shingle")).withColumns({
        "low": F.min("label").over(same), "high": F.max("label").over(same), "sets": F.count("*").over(same)}).where("low < high")
    settled = F.col("n") - F.count("*").over(own)
    return found.withColumn("place", settled + F.row_number().over(own.orderBy("sets", "shingle")) - 1) \
        .where(F.col("place") <= F.col("n") - F.ceil(F.col("n") * 3 / 4)).select("shingle", "name", "n", "label", "place")


def meeting_pairs(rare: DataFrame) -> DataFrame:
    """``a, b`` for sets of different components that may be linked, by their first common shingle.

    What comes before that shingle in either set is not in the other. Linked sets differ in at most
    a seventh of both sizes together, so pairs with more than that before it are never made.
    """
    other = rare.toDF("shingle", "other", "m", "other_label", "other_place")
    differing = F.floor((F.col("n") + F.col("m")) / 7)
    longer = F.greatest(F.col("n") - F.col("m"), F.col("m") - F.col("n"))
    met = rare.join(other, (rare["shingle"] == other["shingle"]) & (F.col("label") < F.col("other_label"))
                    & (F.col("place") + F.col("other_place") <= differing) & (longer <= differing)
                    & (2 * F.col("place") <= differing + F.col("n") - F.col("m"))
                    & (2 * F.col("other_place") <= differing + F.col("m") - F.col("n")))
    return met.select(F.col("name").alias("a"), F.col("other").alias("b")).distinct()


def near_duplicates(documents: DataFrame, key: str, text: str) -> DataFrame:
    """``id, n_shingles, component_id`` for each row with a key.

    The component is the smallest key that can be reached over links, the own one included.
    Texts without words, null ones included, have no shingles and are linked with nothing. Equal
    sets are one node. First each set is compared with one other, the hub of most of its keys: the set whose
    keys most others have, such as the original of many edited copies. That settles groups of
    copies in as many comparisons as they have members. Only sets that share keys over
    different components are then compared with each other, where they share a rare shingle.
    """
    rows = documents.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("id"), F.col(text).alias("text"))
    named = staged(named_sets(rows), "named-sets")
    key = Window.partitionBy("key")
    met = staged(shared_keys(rows).withColumns({
        "least": F.min("name").over(key), "most": F.max("name").over(key), "hub": F.max(F.struct("weight", "name")).over(key)["name"]})
        .where("least < most").select("key", "name", "n", "hub"), "met-sets")
    first = staged(named.join(met.select("name").distinct(), "name", "left_semi").groupBy("name").agg(F.min("id").alias("id")),
                   "first-of-sets")

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            # Another row with the same id may have another set.
            own = [s for name, s in zip(batch.column(0).to_pylist(), shingle_sets([t or "" for t in batch.column(1).to_pylist()]))
                   if len(s) and set_name(s) == name]
            yield pa.RecordBatch.from_arrays(
                [pa.array([set_name(s) for s in own], pa.int64()), pa.array([len(s) for s in own], pa.int64()),
                 pa.array([bit_sketch(s) for s in own], pa.binary()),
                 pa.array([s.astype(np.int64) for s in own], pa.list_(pa.int64()))], ["name", "n", "sketch", "members"])

    sets = staged(rows.join(small(first), "id").select("name", "text").mapInArrow(full_sets, "name bigint, n bigint, sketch binary, members array<bigint>"), "shingle-sets")
    if sets.count() > first.count():  # repeated ids
        sets = staged(sets.dropDuplicates(["name"]), "shingle-sets")
    best = met.where("name <> hub").groupBy("name", "hub").agg(F.count("*").alias("held")) \
        .groupBy(F.col("name").alias("b")).agg(F.max_by("hub", F.struct("held", "hub")).alias("a"))
    links = staged(linked(best.select("a", "b"), sets), "set-links")
    groups = components(links)
    label = met.join(groups, met["name"] == groups["node"], "left").select("key", "name", F.coalesce("component", "name").alias("label"))
    apart = staged(label.withColumns({"low": F.min("label").over(key), "high": F.max("label").over(key)})
                   .where("low < high").select("name", "label").distinct(), "unsettled-sets")
    rare = staged(rare_shingles(sets.select("name", "n", "members").join(small(apart), "name")), "rare-shingles")
    more = linked(meeting_pairs(rare), sets)
    groups = staged(components(links.union(more)), "set-groups")
    grouped = named.join(groups, named["name"] == groups["node"], "left") \
        .select("id", "n", F.coalesce("component", "name").alias("group"))
    smallest = grouped.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"))
    return grouped.join(smallest, "group", "left").select("id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id"))
