"""Remove every long string of bytes that a corpus holds more than once.

Suffix order finds such strings: where two neighbours in the order of all suffixes have a long
common prefix, it is repeated. The order is built column by column. Each round takes one symbol
of every piece of text, puts the suffixes that start there in order by a stable sort, and updates
the common prefixes of neighbours; no suffix is ever compared as a whole.

Two steps before that leave few texts to be ordered. In every window of ``LENGTH`` bytes the
stretch of ``STRETCH`` bytes with the smallest hash is its anchor. Equal windows have equal
anchors at the same place, so texts are cut into pieces by anchor, pieces are lined up by it, and
equal windows stand in the same column. Pieces that occur twice as a whole are repeats already,
and pieces whose anchor occurs nowhere else hold none.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from spreadlens.llm.common import packed, staged
from spreadlens.llm.near_duplicates import BASE, BASE_INVERSE, mix

#: Bytes of a repeated string, and of the stretches that serve as anchors.
LENGTH, STRETCH = 400, 100
#: Window starts looked at together; longer texts are cut, which splits a piece but loses no window.
BLOCK = 1 << 18
#: Different pieces around one anchor that are put in order together. More are compared window by window.
MOST_PIECES = 1 << 14
#: UTF-8 never has this byte, so it stands for what a piece doesn't cover.
ABSENT = 0xFF


@lru_cache(maxsize=1)
def powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse, for one block."""
    size = 2 * BLOCK + 2 * LENGTH
    return tuple(np.concatenate((np.ones(1, np.uint64), np.cumprod(np.full(size, base)))) for base in (BASE, BASE_INVERSE))


class Hashes:
    """Hashes of all substrings of some bytes."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * up[:len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])

    def windows(self, size: int) -> np.ndarray:
        """The hash of every substring of one size."""
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[:len(self.sums) - size])


def anchors(hashes: np.ndarray, width: int) -> np.ndarray:
    """Place of the smallest of every ``width`` neighbouring hashes; of equal ones the first.

    Minima from the start and from the end of fixed blocks together give those of all windows.
    """
    keys = hashes & ~np.uint64(0xFFFFFFFF) | np.arange(len(hashes), dtype=np.uint64)
    blocks = np.concatenate((keys, np.full(-len(keys) % width, ~np.uint64(0)))).reshape(-1, width)
    from_start = np.minimum.accumulate(blocks, axis=1).ravel()
    to_end = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(to_end[:len(keys) - width + 1], from_start[width - 1:len(keys)]) & np.uint64(0xFFFFFFFF)).astype(np.int64)


def blocks(texts: list[bytes]) -> Iterator[list[tuple[bytes, int, int]]]:
    """Parts of the texts in blocks of bounded size, each with the number of its text and its offset there."""
    parts, held = [], 0
    for i, text in enumerate(texts):
        for start in range(0, len(text) - LENGTH + 1, BLOCK):
            part = text[start:start + BLOCK + LENGTH - 1]
            parts.append((part, i, start))
            held += len(part)
            if held >= BLOCK:
                yield parts
                parts, held = [], 0
    if parts:
        yield parts


def pieces(texts: list[bytes]) -> Iterator[tuple[np.ndarray, ...]]:
    """Text number, first and last window start, anchor place, and hashes of anchor and piece, for all pieces."""
    for parts in blocks(texts):
        sizes = np.array([len(part) for part, _, _ in parts])
        ends = np.cumsum(sizes)
        hashes = Hashes(np.frombuffer(b"".join(part for part, _, _ in parts), np.uint8))
        stretches = hashes.windows(STRETCH)
        anchor = anchors(stretches, LENGTH - STRETCH + 1)
        start = np.ones(len(anchor), bool)
        for end in ends[:-1].tolist():
            start[end - LENGTH + 1:end] = False
        start = np.flatnonzero(start)
        own = anchor[start]
        new = np.flatnonzero(np.concatenate(([True], (own[1:] != own[:-1]) | (start[1:] != start[:-1] + 1))))
        first, at = start[new], own[new]
        last = start[np.concatenate((new[1:], [len(start)])) - 1]
        part = np.searchsorted(ends, first, side="right")
        text, offset = (np.array([p[k] for p in parts])[part] for k in (1, 2))
        offset -= (ends - sizes)[part]
        name = hashes.of(first, last + LENGTH) ^ mix((at - first).astype(np.uint64))
        yield text, first + offset, last + offset, at + offset, stretches[at].astype(np.int64), name.astype(np.int64)


def found_pieces(rows: DataFrame) -> DataFrame:
    """``anchor, piece, key, text_hash, first, last, at`` for every piece of the texts."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(2).to_pylist()]
            for text, first, last, at, anchor, piece in pieces(texts):
                owner = pa.array(text)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor), pa.array(piece), batch.column(0).take(owner), batch.column(1).take(owner),
                     *(pa.array(x, pa.int32()) for x in (first, last, at))],
                    ["anchor", "piece", "key", "text_hash", "first", "last", "at"])

    kind = rows.schema["key"].dataType.simpleString()
    return rows.select("key", "text_hash", F.col("text").cast("binary")).mapInArrow(
        run, f"anchor bigint, piece bigint, key {kind}, text_hash bigint, first int, last int, at int")


def repeated_starts(texts: list[bytes], lead: np.ndarray) -> np.ndarray:
    """Whether the window that starts in a column of a piece is repeated; a row for each column.

    ``lead`` is how far the anchor is from the start of each piece. From the last column to the
    first, ``order`` holds the pieces by what follows from that column on, and ``common`` how
    many symbols each has in common with the one before it. Pieces with the same next symbol stay
    in their order; their common prefix is one longer than the least between them.
    """
    widest, count = LENGTH - STRETCH, len(texts)
    columns = np.full((count, widest + LENGTH), ABSENT, np.uint8)
    for row, text, at in zip(columns, texts, (widest - lead).tolist()):
        row[at:at + len(text)] = np.frombuffer(text, np.uint8)
    columns = np.ascontiguousarray(columns.T)
    order, common = np.arange(count), np.zeros(count + 1, np.int32)
    found = np.zeros((widest + 1, count), bool)
    for column in range(len(columns) - 1, -1, -1):
        symbols = columns[column][order]
        moved = np.argsort(symbols, kind="stable")
        symbols, order = symbols[moved], order[moved]
        least = np.minimum.reduceat(common, moved + 1)[:-1]
        common[0], common[1:-1] = 0, np.where(symbols[1:] == symbols[:-1], least + 1, 0)
        if column <= widest:
            long = common >= LENGTH
            found[column, order] = long[:-1] | long[1:]
    return found


def compared(cut: DataFrame, kind: str) -> DataFrame:
    """``key, text_hash, start, end`` of the repeated strings in pieces around common anchors."""
    def spans(table: pa.Table) -> pa.RecordBatch:
        first, last, at = (table.column(name).to_numpy() for name in ("first", "last", "at"))
        found = repeated_starts(table.column("bytes").to_pylist(), at - first)
        column = np.arange(len(found))[:, None] - (LENGTH - STRETCH) + at
        found &= (column >= first) & (column <= last)
        edges = np.diff(np.pad(found.T.astype(np.int8), ((0, 0), (1, 1))), axis=1)
        (row, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
        shift = at[row] - (LENGTH - STRETCH)
        owner = pa.array(row)
        return pa.RecordBatch.from_arrays(
            [table.column(name).take(owner).combine_chunks() for name in ("key", "text_hash")]
            + [pa.array(x, pa.int32()) for x in (begin + shift, end + shift + LENGTH - 1)], ["key", "text_hash", "start", "end"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held else table
            if held.num_rows >= MOST_PIECES:
                anchor = held.column("anchor").to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))
                if whole:
                    yield spans(held.slice(0, whole))
                    held = held.slice(whole)
        if held and held.num_rows:
            yield spans(held)

    return cut.repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(run, f"key {kind}, text_hash bigint, start int, end int")


def cut_pieces(rows: DataFrame, open_pieces: DataFrame, kind: str) -> DataFrame:
    """The bytes of each open piece; where an anchor has very many, each window by its hash instead."""
    wanted = open_pieces.groupBy("key", "text_hash").agg(
        F.collect_list(F.struct("first", "last", "at", "anchor", "windows")).alias("spans")) \
        .toDF("wanted_key", "wanted_hash", "spans")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, (text, spans) in enumerate(zip(batch.column(2), batch.column(3).to_pylist())):
                text, out = text.as_py(), []
                for span in spans:
                    first, last, at, anchor = span["first"], span["last"], span["at"], span["anchor"]
                    own = text[first:last + LENGTH]
                    if span["windows"]:
                        names = Hashes(np.frombuffer(own, np.uint8)).windows(LENGTH).astype(np.int64).tolist()
                        out += [(anchor, name, first + k, first + k, at, None) for k, name in enumerate(names)]
                    else:
                        out.append((anchor, None, first, last, at, own))
                owner = pa.array(np.full(len(out), i))
                kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(owner), batch.column(1).take(owner), *map(pa.array, zip(*out), kinds)],
                    ["key", "text_hash", "anchor", "piece", "first", "last", "at", "bytes"])

    return rows.join(wanted, rows["key"].eqNullSafe(wanted["wanted_key"]) & (rows["text_hash"] == wanted["wanted_hash"])) \
        .select("key", "text_hash", F.col("text").cast("binary"), "spans") \
        .mapInArrow(run, f"key {kind}, text_hash bigint, anchor bigint, piece bigint, first int, last int, at int, bytes binary")


def repeated_strings(rows: DataFrame, most_pieces: int) -> DataFrame:
    """``key, text_hash, start, end``: byte ranges that cover all repeated strings of ``key, text_hash, text``."""
    kind = rows.schema["key"].dataType.simpleString()
    found, piece = found_pieces(rows), ["anchor", "piece"]
    counts = staged(found.groupBy(piece).agg(F.count("*").alias("n")), "piece-counts")
    shared = counts.groupBy("anchor").agg(F.count("*").alias("kinds"))
    judged = counts.join(shared, "anchor").where("n > 1 or kinds > 1").select(
        *piece, (F.col("n") > 1).alias("repeated"), (F.col("kinds") > 1).alias("shared"), (F.col("kinds") > most_pieces).alias("windows"))
    marked = staged(found.join(judged, piece), "marked-pieces")
    place = ["key", "text_hash", "first", "last", "at"]
    one_of_each = marked.where("repeated and shared").groupBy(*piece, "windows").agg(F.min(F.struct(*place)).alias("one")) \
        .select("one.*", "anchor", "windows")
    cut = staged(cut_pieces(rows, marked.where("not repeated").select(*place, "anchor", "windows").union(one_of_each), kind), "cut-pieces")
    windows = cut.where("bytes is null")
    twice = windows.groupBy(piece).agg(F.count("*").alias("n")).where("n > 1")
    covered = lambda whole: whole.select("key", "text_hash", F.col("first").alias("start"), (F.col("last") + LENGTH).alias("end"))
    return covered(marked.where("repeated")).union(compared(cut.where("bytes is not null"), kind)) \
        .union(covered(windows.join(twice, piece, "left_semi")))


SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])


@F.arrow_udf(StructType([StructField("kept", BinaryType()), StructField("removed", ArrayType(SPAN))]))
def without(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """The bytes outside the spans, and the spans joined where they touch."""
    kept, starts, ends, counts = [], [], [], [0]
    for text, own in zip(texts, spans):
        text, change = text.as_py(), None
        if own.is_valid:
            data, change = np.frombuffer(text, np.uint8), np.zeros(len(text) + 1, np.int32)
            np.add.at(change, own.values.field("start").to_numpy(), 1)
            np.add.at(change, own.values.field("end").to_numpy(), -1)
            gone = np.cumsum(change) > 0
            edges = np.diff(gone.astype(np.int8), prepend=0)
            starts.append(np.flatnonzero(edges == 1))
            ends.append(np.flatnonzero(edges == -1))
            text = data[~gone[:-1]].tobytes()
        kept.append(text)
        counts.append(counts[-1] + (len(starts[-1]) if change is not None else 0))
    flat = [pa.array(np.concatenate(x) if x else [], pa.int32()) for x in (starts, ends)]
    removed = pa.ListArray.from_arrays(pa.array(counts, pa.int32()), pa.StructArray.from_arrays(flat, ["start", "end"]))
    return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), removed], ["kept", "removed"])


def remove_repeats(documents: DataFrame, key: str, text: str, most_pieces: int = MOST_PIECES) -> DataFrame:
    """Each row as ``row``, with the bytes that stay as ``kept`` and the ``removed`` ranges ``start, end``.

    Every byte goes that lies in a string of 400 bytes which also starts elsewhere, in the same
    text or another; all occurrences go, the first one too. Texts are taken as UTF-8. Null texts
    are empty, and texts of under 400 bytes stay whole. Rows with the same key, or none, are told
    apart by their texts, and equal rows are copies of each other.
    """
    whole = lambda value: F.coalesce(value.cast("string"), F.lit(""))
    named = packed(documents, key=F.col(key), text_hash=F.xxhash64(whole(F.col(text))))
    rows = documents.select(F.col(key).alias("key"), F.xxhash64(whole(F.col(text))).alias("text_hash"), whole(F.col(text)).alias("text"))
    spans = repeated_strings(rows.where(F.octet_length("text") >= LENGTH), most_pieces).groupBy("key", "text_hash") \
        .agg(F.collect_set(F.struct("start", "end")).alias("spans")).toDF("span_key", "span_hash", "spans")
    return named.join(spans, named["key"].eqNullSafe(spans["span_key"]) & (named["text_hash"] == spans["span_hash"]), "left") \
        .withColumn("cut", without(whole(F.col("row")[text]).cast("binary"), "spans")).select("row", "cut.kept", "cut.removed")
