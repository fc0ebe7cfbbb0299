"""Token counts of the sections of documents, from one encoding of the whole document."""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE splits a text before merging: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=2)
def encoder(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file's content and the bytes of each token, built once in each Python worker."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    sizes = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        sizes[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}), sizes


def attribute(token_sizes: np.ndarray, section_sizes: np.ndarray) -> np.ndarray:
    """Tokens of each section, both given as consecutive lengths in bytes.

    A token belongs to the section that holds its middle byte, the left one of two: the section
    that holds most of it, or the earlier of two equal halves. So each token counts once.
    """
    middle = np.cumsum(token_sizes) - token_sizes + (token_sizes - 1) // 2
    section = np.searchsorted(np.cumsum(section_sizes), middle, side="right")
    return np.bincount(section, minlength=len(section_sizes))


def count_tokens(documents: DataFrame, key: str, fields: list[str], ranks_file: str, separator: str = "\n") -> DataFrame:
    """``key``, ``n_tokens`` and ``sections`` (field, section, n_chars, n_tokens) for each row.

    The document is its fields in order, with ``separator`` between them, and each field's
    sections are its parts between separators. The document is encoded once and whole: encoding
    sections alone would give other tokens at their edges. A separator belongs to the section
    that it ends. Null and empty fields are one empty section. The counts of the sections add up
    to ``n_tokens``. The rank file is read here and sent along; executors need no copy of it.
    """
    with open(ranks_file, "rb") as file:
        ranks = file.read()
    names = pa.array(fields, pa.string())
    section = pa.struct([("field", pa.string()), ("section", pa.int32()), ("n_chars", pa.int64()), ("n_tokens", pa.int64())])

    def rows(batch: pa.RecordBatch) -> pa.RecordBatch:
        encoding, sizes = encoder(ranks)
        totals, ends, parts = [], [0], ([], [], [], [])
        for values in zip(*[column.to_pylist() for column in batch.columns[1:]]):
            split = [(value or "").split(separator) for value in values]
            texts = [part for own in split for part in own]
            counts = np.array([len(own) for own in split])
            section_bytes = np.array([len(t.encode()) + len(separator.encode()) for t in texts])
            section_bytes[-1] -= len(separator.encode())
            tokens = encoding.encode_to_numpy(separator.join(texts), disallowed_special=())
            totals.append(len(tokens))
            ends.append(ends[-1] + len(texts))
            for column, own in zip(parts, (np.repeat(np.arange(len(fields)), counts),
                                           np.concatenate([np.arange(n) for n in counts]),
                                           [len(t) for t in texts], attribute(sizes[tokens], section_bytes))):
                column.append(own)
        field, number, chars, counted = (np.concatenate(p) if p else np.zeros(0, np.int64) for p in parts)
        flat = pa.StructArray.from_arrays([names.take(pa.array(field, pa.int64())), pa.array(number, pa.int32()),
                                           pa.array(chars, pa.int64()), pa.array(counted, pa.int64())], fields=list(section))
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()),
                                           pa.ListArray.from_arrays(pa.array(ends, pa.int32()), flat)],
                                          [key, "n_tokens", "sections"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                yield rows(batch.slice(start, 512))

    kind = documents.schema[key].dataType.simpleString()
    chosen = [F.col(name).cast("string").alias(f"field_{i}") for i, name in enumerate(fields)]
    return documents.select(F.col(key), *chosen).mapInArrow(
        run, f"`{key}` {kind}, n_tokens bigint, "
             "sections array<struct<field:string,section:int,n_chars:bigint,n_tokens:bigint>>")
