"""Which tokens of one tokenizer stand where tokens of another do, over a whole corpus.

Both tokenizers encode a text, and the places where tokens of both end cut it into groups. The
last tokens of a group are linked. Most groups are one token on either side with the same bytes.
Which ids these are is known from the vocabularies alone, so they are counted in a vector as long
as the vocabulary; only links of other groups are shuffled as pairs.

Of two tokens that end together, the shorter one is an ending of the longer one. So the
vocabularies bound the number of different links, whatever the size of the corpus.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.common import slices, staged
from spreadlens.llm.sentencepieces import ranges, segmenter
from spreadlens.llm.token_counts import SPLIT_PATTERN


def byte_of_character() -> dict[str, int]:
    """Byte-level vocabularies write a printable Latin-1 byte as itself and the others, in order, from U+0100 on."""
    printable = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def byte_level_tokens(file: bytes) -> dict[bytes, int]:
    """The bytes and ids of a byte-level BPE tokenizer file, without its special tokens."""
    content = json.loads(file)
    special = {t["id"] for t in content["added_tokens"]}
    spelled = byte_of_character()
    return {bytes(spelled[c] for c in token): i for token, i in content["model"]["vocab"].items() if i not in special}


class Spelling:
    """The bytes of each token id."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.array([len(t) for t in tokens], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.bytes = np.frombuffer(b"".join(tokens), np.uint8)

    def join(self, ids: np.ndarray) -> np.ndarray:
        return self.bytes[ranges(self.starts[ids], self.sizes[ids])]


def printed(count: int, inner: bytes, last: bytes) -> np.ndarray:
    """``id,`` and the same with a group's closing mark, for every id in turn, padded with zeros."""
    numbers = [str(i).encode() for i in range(count)]
    table = np.array([n + mark for n in numbers for mark in (inner, last)])
    return table.view(np.uint8).reshape(len(table), -1)


class Aligner:
    """Both tokenizers and the numbers of all links that their vocabularies allow.

    Links of equal tokens come first and have the number of the left id; the others follow in the
    order of ``pairs``, which holds ``left id * 2**32 + right id``.
    """

    def __init__(self, byte_level: bytes, pieces: bytes):
        left = byte_level_tokens(byte_level)
        self.encoding = tiktoken.Encoding("left", pat_str=SPLIT_PATTERN, mergeable_ranks=left, special_tokens={})
        self.segmenter = segmenter(pieces)
        starts = self.segmenter.byte_starts.tolist()
        right_bytes = [self.segmenter.bytes[a:b].tobytes() for a, b in zip(starts, starts[1:])]
        left_bytes = [b""] * (max(left.values()) + 1)
        for token, i in left.items():
            left_bytes[i] = token
        self.left, self.right = Spelling(left_bytes), Spelling(right_bytes)
        right: dict[bytes, list[int]] = {}
        for i, token in enumerate(right_bytes):
            right.setdefault(token, []).append(i)
        self.same = np.full(len(left_bytes), -1, np.int64)
        pairs = set()
        for token, i in left.items():
            if token in right:
                self.same[i] = right[token][0]
            pairs.update((i << 32) + j for cut in range(len(token)) for j in right.get(token[cut:], ()))
        for j, token in enumerate(right_bytes):
            pairs.update((left[token[cut:]] << 32) + j for cut in range(len(token)) if token[cut:] in left)
        self.pairs = np.array(sorted(pairs), np.int64)
        width = max(len(str(len(left_bytes))), len(str(len(right_bytes)))) + 1
        tables = [printed(len(left_bytes), b",", b"|"), printed(len(right_bytes), b",", b";")]
        self.right_rows = len(tables[0])
        self.printed = np.concatenate([np.pad(t, ((0, 0), (0, width - t.shape[1]))) for t in tables])

    def right_ids(self) -> np.ndarray:
        """The right id of every link number."""
        return np.concatenate((self.same, self.pairs & 0xFFFFFFFF))

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Left ids, their number for each text, right ids and theirs; none where a tokenizer loses bytes."""
        spaced = [" " + t if t else "" for t in texts]
        left = [self.encoding.encode_to_numpy(t, disallowed_special=()) for t in spaced]
        left_ids, left_counts = np.concatenate(left).astype(np.int64), np.array([len(x) for x in left])
        right_ids, right_counts = self.segmenter.encode(texts)
        given = [t.encode() for t in spaced]
        whole = np.ones(len(texts), bool)
        for spelling, ids, counts in ((self.left, left_ids, left_counts), (self.right, right_ids, right_counts)):
            joined = spelling.join(ids).tobytes()
            ends = np.concatenate(([0], np.cumsum(spelling.sizes[ids])))[np.cumsum(counts)].tolist()
            whole &= [joined[a:b] == own for a, b, own in zip([0, *ends], ends, given)]
        if not whole.all():
            left_ids, right_ids = left_ids[np.repeat(whole, left_counts)], right_ids[np.repeat(whole, right_counts)]
        return left_ids, left_counts * whole, right_ids, right_counts * whole

    def align(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[str]]:
        """Number of left and right tokens and of groups of each text, the link numbers of all in a row, and digests."""
        left_ids, left_counts, right_ids, right_counts = self.encode(texts)
        left_ends, right_ends = np.cumsum(self.left.sizes[left_ids]), np.cumsum(self.right.sizes[right_ids])
        marks = np.zeros((2, 1 + (left_ends[-1] if len(left_ends) else 0)), bool)
        marks[0, left_ends], marks[1, right_ends] = True, True
        left_last, right_last = marks[1, left_ends], marks[0, right_ends]
        left_at, right_at = np.flatnonzero(left_last), np.flatnonzero(right_last)
        a, b = left_ids[left_at], right_ids[right_at]
        links = np.where(self.same[a] == b, a, -1)
        other = np.flatnonzero(links < 0)
        links[other] = len(self.same) + np.searchsorted(self.pairs, (a[other] << 32) + b[other])
        groups = np.diff(np.concatenate(([0], np.cumsum(left_last)))[np.cumsum(left_counts)], prepend=0)
        return left_counts, right_counts, groups, links, self.digests(
            left_ids, left_last, left_at, left_counts, right_ids, right_last, right_at, right_counts)

    def digests(self, left_ids, left_last, left_at, left_counts, right_ids, right_last, right_at, right_counts) -> list[str]:
        """SHA-256 of the groups of each text, written as ``left,left|right;left|right,right``."""
        rows = np.empty(len(left_ids) + len(right_ids), np.int64)
        so_far = np.concatenate(([0], right_at + 1))
        rows[np.arange(len(left_ids)) + so_far[np.cumsum(left_last) - left_last]] = 2 * left_ids + left_last
        rows[np.arange(len(right_ids)) + left_at[np.cumsum(right_last) - right_last] + 1 if len(right_ids) else []] = \
            self.right_rows + 2 * right_ids + right_last
        out, start = [], 0
        for size in (left_counts + right_counts).tolist():
            letters = self.printed[rows[start:start + size]].ravel()
            out.append(hashlib.sha256(letters[letters > 0][:-1].tobytes()).hexdigest() if size else "")
            start += size
        return out


@lru_cache(maxsize=1)
def aligner(byte_level: bytes, pieces: bytes) -> Aligner:
    """Built once in each Python worker."""
    return Aligner(byte_level, pieces)


def count_links(aligned: DataFrame, same: int, links: int) -> DataFrame:
    """``link, times`` over all rows of ``links array<int>``, of which the numbers below ``same`` are equal tokens."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        equal = np.zeros(same, np.int64)
        for batch in batches:
            found = batch.column(0).flatten().to_numpy(zero_copy_only=False)
            equal += np.bincount(found[found < same], minlength=same)
            number, times = np.unique(found[found >= same], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(times, pa.int64())], ["link", "times"])
        number = np.flatnonzero(equal)
        yield pa.RecordBatch.from_arrays([pa.array(number, pa.int32()), pa.array(equal[number], pa.int64())], ["link", "times"])

    return aligned.select("links").mapInArrow(run, "link int, times bigint").groupBy("link").agg(F.sum("times").alias("times"))


def align_tokenizers(documents: DataFrame, key: str, text: str, byte_level_file: str, piece_file: str) -> DataFrame:
    """``key, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256`` for each row.

    The left tokenizer (a) is a byte-level BPE file and gets a space before the text, the right one
    (b) a SentencePiece model, which adds that space itself. ``count_sum`` adds, over the links of a
    text, how often the corpus has each; ``n_best`` counts the links that are the most frequent of
    their right id. Texts that are null or empty or that a tokenizer does not keep byte by byte
    have no tokens: zeros and an empty digest. Repeated rows count each time.

    Texts are encoded once. The driver gathers one count for each different link; the
    vocabularies bound their number.
    """
    with open(byte_level_file, "rb") as left, open(piece_file, "rb") as right:
        files = left.read(), right.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or "" for t in batch.column(1).to_pylist()]
            for start, end in slices(texts):
                n_a, n_b, groups, links, digests = aligner(*files).align(texts[start:end])
                ends = pa.array(np.concatenate(([0], np.cumsum(groups))), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(start, end - start), *(pa.array(x, pa.int64()) for x in (n_a, n_b, groups)),
                     pa.array(digests, pa.string()), pa.ListArray.from_arrays(ends, pa.array(links, pa.int32()))],
                    ["key", "n_a", "n_b", "n_groups", "groups_sha256", "links"])

    kind = documents.schema[key].dataType.simpleString()
    aligned = staged(documents.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text")).mapInArrow(
        run, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, links array<int>"), "aligned-tokens")
    right_ids = aligner(*files).right_ids()
    times = np.zeros(len(right_ids), np.int64)
    counted = count_links(aligned, len(aligner(*files).same), len(right_ids)).toPandas()
    times[counted["link"]] = counted["times"]
    most = np.zeros(right_ids.max() + 1, np.int64)
    np.maximum.at(most, right_ids, times)
    best = times == most[right_ids]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = batch.column(batch.num_columns - 1)
            ends = np.cumsum(links.value_lengths().to_numpy(zero_copy_only=False))
            own = links.flatten().to_numpy(zero_copy_only=False)
            added = [np.diff(np.concatenate(([0], np.cumsum(x[own], dtype=np.int64)))[ends], prepend=0) for x in (best, times)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *map(pa.array, added)],
                                             [*batch.schema.names[:-1], "n_best", "count_sum"])

    return aligned.mapInArrow(sums, f"key {kind}, n_a bigint, n_b bigint, n_groups bigint, groups_sha256 string, "
                                    "n_best bigint, count_sum bigint") \
        .select(F.col("key").alias(key), "n_a", "n_b", "n_groups", F.col("n_groups").alias("n_links"), "n_best", "count_sum", "groups_sha256")
