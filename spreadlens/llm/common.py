"""Word patterns, staging and row packing that the text operators share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.session import scratch_path

#: A word is a run of anything but the six ASCII white-space characters.
WORD_GAP = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; an empty array for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WORD_GAP), "")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    Cuts the lineage: a lost executor costs a re-read, not a recomputation, and Spark knows
    the real size of the table when it later picks a join.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small(df: DataFrame, most_rows: int = 1 << 20) -> DataFrame:
    """A staged table of a few numbers a row, marked for broadcast if it has so few rows; else as it is.

    Spark then needn't shuffle the texts that it is joined with. Larger ones are joined by shuffle.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def packed(df: DataFrame, **keys: Column) -> DataFrame:
    """The whole row as one struct column ``row`` beside the given key columns.

    Names of the keys then never clash with columns of the input; ``select("row.*")`` unpacks.
    """
    return df.select(F.struct(*[df[name] for name in df.columns]).alias("row"),
                     *[value.alias(name) for name, value in keys.items()])


def slices(texts: list[str], most_chars: int = 1 << 20) -> Iterator[tuple[int, int]]:
    """Index ranges of consecutive texts of about ``most_chars`` characters, one text at least.

    Array work over texts takes memory in proportion to such a slice, not to an Arrow batch.
    """
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most_chars:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def sliced(batches: Iterator[pa.RecordBatch], column: int, most_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """The batches in slices of about ``most_bytes`` of text in one column, one row at least.

    Spark fills a batch by rows. A worker that turns one slice at a time into Python strings, and
    answers slice by slice, needs the same memory whether texts are short or long.
    """
    for batch in batches:
        sizes = pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False)
        ends, start = np.cumsum(sizes, dtype=np.int64), 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(ends, (ends[start - 1] if start else 0) + most_bytes, "right")))
            yield batch.slice(start, end - start)
            start = end
