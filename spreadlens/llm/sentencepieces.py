"""SentencePiece encoding and decoding in numpy, a batch of texts at a time.

A text is cut wherever two neighbouring characters occur side by side in no piece. No piece and
no merge can cross such a place, so the parts can be segmented apart, each distinct part once,
and parts of one length together. A unigram model takes the best path (Viterbi); a BPE model,
whose scores are merge ranks and not probabilities, takes its merges in order of rank. Both give
the ids of the sentencepiece library.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from sentencepiece import sentencepiece_model_pb2 as model_pb2

from spreadlens.llm.common import sliced

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
#: Longer parts are merged with a heap, whose time grows as n log n and not as n squared.
LONG_PART = 256
UNIGRAM, BPE = 1, 2
NORMAL, BYTE = 1, 6


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The indices of the ranges ``[start, start + count)``, one after the other."""
    return np.arange(counts.sum()) + np.repeat(starts - (np.cumsum(counts) - counts), counts)


def prefix_hashes(codes: np.ndarray) -> np.ndarray:
    """Polynomial hashes, modulo 2**64, of every prefix of each row, the empty one first."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for i in range(codes.shape[1]):
        out[:, i + 1] = out[:, i] * BASE + codes[:, i] + np.uint64(1)
    return out


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


class Segmenter:
    """Tables of one model file, which must have byte pieces, so that any text can be encoded."""

    def __init__(self, model: bytes):
        proto = model_pb2.ModelProto.FromString(model)
        rules = proto.normalizer_spec
        self.unigram = proto.trainer_spec.model_type == UNIGRAM
        if proto.trainer_spec.model_type not in (UNIGRAM, BPE) or not proto.trainer_spec.byte_fallback:
            raise ValueError("only unigram and BPE models with byte fallback are supported")
        if rules.precompiled_charsmap or rules.remove_extra_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError("only models that leave the text as it is are supported")
        self.prefix = SPACE if rules.add_dummy_prefix else ""
        texts = [p.piece for p in proto.pieces]
        normal = [i for i, p in enumerate(proto.pieces) if p.type == NORMAL]
        self.byte_ids = np.zeros(256, np.int64)
        spelled = [t.replace(SPACE, " ").encode() if proto.pieces[i].type == NORMAL else b"" for i, t in enumerate(texts)]
        for i, p in enumerate(proto.pieces):
            if p.type == BYTE:
                self.byte_ids[int(p.piece[1:-1], 16)] = i
                spelled[i] = bytes([int(p.piece[1:-1], 16)])
        self.byte_starts = np.cumsum([0, *map(len, spelled)])
        self.bytes = np.frombuffer(b"".join(spelled), np.uint8)
        self._neighbours([texts[i] for i in normal])
        scores = np.array([proto.pieces[i].score for i in normal], np.float32)
        if self.unigram:
            self._pieces([texts[i] for i in normal], np.array(normal), scores)
        else:
            self._pairs(texts, normal, scores)

    def _neighbours(self, pieces: list[str]) -> None:
        """Which characters stand side by side in any piece, as a table over the pieces' characters."""
        chars = np.unique(code_points("".join(pieces)))
        self.char_index = np.zeros(0x110000, np.int16)
        self.char_index[chars] = np.arange(1, len(chars) + 1)
        self.joined = np.zeros((len(chars) + 1, len(chars) + 1), bool)
        for piece in pieces:
            own = self.char_index[code_points(piece)]
            self.joined[own[:-1], own[1:]] = True

    def _pieces(self, pieces: list[str], ids: np.ndarray, scores: np.ndarray) -> None:
        hashes = np.array([prefix_hashes(code_points(p)[None, :])[0, -1] for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.keys, self.ids, self.scores = hashes[order], ids[order], scores[order]
        self.longest = max(map(len, pieces))
        self.unknown_score = np.float32(scores.min() - 10)

    def _pairs(self, texts: list[str], normal: list[int], scores: np.ndarray) -> None:
        """Merges as sorted keys (left symbol, right symbol). A lone character that is no piece has a negative symbol."""
        symbols = {texts[i]: i for i in normal}
        single = lambda x: symbols.get(x, -1 - ord(x) if len(x) == 1 else None)
        merges = {}
        for i, score in zip(normal, scores):
            for cut in range(1, len(texts[i])):
                left, right = single(texts[i][:cut]), single(texts[i][cut:])
                if left is not None and right is not None:
                    merges[self._key(left, right)] = (i, score)
        keys = np.array(list(merges), np.int64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([m[0] for m in merges.values()], np.int64)[order]
        self.scores = np.array([m[1] for m in merges.values()], np.float32)[order]
        self.first_symbol = -1 - np.arange(0x110000, dtype=np.int64)
        for text, i in symbols.items():
            if len(text) == 1:
                self.first_symbol[ord(text)] = i

    @staticmethod
    def _key(left, right):
        return left * (1 << 32) + right

    def _look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each key in the sorted keys, and its score: minus infinity if it isn't there."""
        at = np.minimum(np.searchsorted(self.keys, keys.ravel()), len(self.keys) - 1).reshape(keys.shape)
        return at, np.where(self.keys[at] == keys, self.scores[at], np.float32(-np.inf))

    def best_paths(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Viterbi over words of one length (rows of ``codes``): their ids in a row, and how many each has.

        At each end position all words advance together. The hashes of the substrings that end
        there are looked up among the piece hashes; the best score and its start are kept. Of
        equal scores the earlier start wins. A character that is no piece costs more than any.
        """
        n, length = codes.shape
        hashes, powers = prefix_hashes(codes), np.cumprod(np.full(self.longest, BASE))
        best = np.zeros((n, length + 1), np.float32)
        back, piece, rows = np.zeros((n, length + 1), np.int64), np.zeros((n, length + 1), np.int64), np.arange(n)
        for end in range(1, length + 1):
            start = max(0, end - self.longest)
            at, score = self._look_up(hashes[:, end:end + 1] - hashes[:, start:end] * powers[end - start - 1::-1][:end - start])
            unknown = np.isneginf(score[:, -1])
            score[unknown, -1] = self.unknown_score
            total = best[:, start:end] + score
            chosen = total.argmax(1)
            best[:, end], back[:, end] = total[rows, chosen], start + chosen
            piece[:, end] = np.where(unknown & (chosen == end - start - 1), -1 - codes[:, end - 1].astype(np.int64),
                                     self.ids[at[rows, chosen]])
        used, at = np.zeros((n, length + 1), bool), np.full(n, length)
        while (going := at > 0).any():
            used[rows[going], at[going]] = True
            at[going] = back[rows[going], at[going]]
        return piece[used], used.sum(1)

    def merge_equal(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """BPE over words of one length: every round each word makes its best merge, so lengths stay equal.

        Of equal scores the leftmost pair is merged. A word without any merge left is done.
        """
        n, length = codes.shape
        symbols, where = self.first_symbol[codes], np.arange(n)
        merged, scores = self._look_up(self._key(symbols[:, :-1], symbols[:, 1:]))
        out, counts = np.zeros((n, length), np.int64), np.zeros(n, np.int64)
        while where.size:
            width = symbols.shape[1]
            best = scores.argmax(1) if width > 1 else np.zeros(len(where), np.int64)
            done = np.isneginf(scores[np.arange(len(where)), best]) if width > 1 else np.ones(len(where), bool)
            out[where[done], :width], counts[where[done]] = symbols[done], width
            symbols, merged, scores, best, where = (x[~done] for x in (symbols, merged, scores, best, where))
            if not where.size:
                break
            rows = np.arange(len(where))
            symbols[rows, best] = self.ids[merged[rows, best]]
            rest, others = np.ones(symbols.shape, bool), np.ones(scores.shape, bool)
            rest[rows, best + 1], others[rows, best] = False, False
            symbols = symbols[rest].reshape(len(where), width - 1)
            merged, scores = (x[others].reshape(len(where), width - 2) for x in (merged, scores))
            for on, pair in ((best > 0, best - 1), (best < width - 2, best)):
                r, c = rows[on], pair[on]
                merged[r, c], scores[r, c] = self._look_up(self._key(symbols[r, c], symbols[r, c + 1]))
        return out[np.arange(length) < counts[:, None]], counts

    def merge_long(self, codes: np.ndarray) -> np.ndarray:
        """BPE over one long word, with a heap of the possible merges."""
        symbols = self.first_symbol[codes].tolist()
        after, before = list(range(1, len(symbols) + 1)), list(range(-1, len(symbols) - 1))

        def offers(lefts: list[int]) -> Iterator[tuple]:
            pairs = [(symbols[i], symbols[after[i]]) for i in lefts]
            at, scores = self._look_up(np.array([self._key(*p) for p in pairs], np.int64))
            return ((-s, i, p, self.ids[a]) for s, i, p, a in zip(scores.tolist(), lefts, pairs, at) if s > -np.inf)

        heap = list(offers(list(range(len(symbols) - 1))))
        heapq.heapify(heap)
        while heap:
            _, i, pair, new = heapq.heappop(heap)
            j = after[i]
            if j >= len(symbols) or (symbols[i], symbols[j]) != pair:
                continue
            symbols[i], symbols[j], after[i] = int(new), None, after[j]
            if after[i] < len(symbols):
                before[after[i]] = i
            for offer in offers([k for k in (before[i], i) if k >= 0 and after[k] < len(symbols)]):
                heapq.heappush(heap, offer)
        return np.array([s for s in symbols if s is not None], np.int64)

    def segment(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if self.unigram:
            return self.best_paths(codes)
        if codes.shape[1] <= LONG_PART:
            return self.merge_equal(codes)
        parts = [self.merge_long(row) for row in codes]
        return np.concatenate(parts), np.array([len(p) for p in parts])

    def spell(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Replace characters that are no piece, given as -1 - code point, by their byte pieces."""
        unknown = np.flatnonzero(ids < 0)
        if not unknown.size:
            return ids, counts
        spelled = [chr(-1 - c).encode("utf-8", "surrogatepass") for c in ids[unknown].tolist()]
        sizes = np.ones(len(ids), np.int64)
        sizes[unknown] = [len(s) for s in spelled]
        out = np.repeat(ids, sizes)
        out[out < 0] = self.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
        ends = np.cumsum(sizes)[np.cumsum(counts) - 1]
        return out, np.diff(ends, prepend=0)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in a row, and how many each text has. An empty text has none."""
        ready = [self.prefix + t.replace(" ", SPACE) if t else "" for t in texts]
        codes = code_points("".join(ready))
        if not codes.size:
            return np.zeros(0, np.int64), np.zeros(len(texts), np.int64)
        text_ends = np.cumsum([len(t) for t in ready])
        index = self.char_index[codes]
        cut = np.concatenate(([True], ~self.joined[index[:-1], index[1:]]))
        cut[text_ends[text_ends < len(codes)]] = True
        starts = np.flatnonzero(cut)
        lengths = np.diff(starts, append=len(codes))
        found, part_starts, part_counts, at = [], np.zeros(len(starts), np.int64), np.zeros(len(starts), np.int64), 0
        by_length = np.argsort(lengths, kind="stable")
        edges = np.flatnonzero(np.diff(lengths[by_length], prepend=0))
        for members in np.split(by_length, edges[1:]):
            length = lengths[members[0]]
            rows = codes[starts[members][:, None] + np.arange(length)]
            if length == 1:
                _, first, same = np.unique(rows[:, 0], return_index=True, return_inverse=True)
            else:
                _, first, same = np.unique(prefix_hashes(rows)[:, -1], return_index=True, return_inverse=True)
            ids, counts = self.spell(*self.segment(rows[first]))
            found.append(ids)
            part_starts[members] = (at + np.cumsum(counts) - counts)[same]
            part_counts[members] = counts[same]
            at += len(ids)
        ids = np.concatenate(found)[ranges(part_starts, part_counts)]
        so_far = np.concatenate(([0], np.cumsum(part_counts)))
        return ids, np.diff(so_far[np.searchsorted(starts, text_ends)], prepend=0)

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts of ids in a row, ``counts`` for each text."""
        sizes = self.byte_starts[ids + 1] - self.byte_starts[ids]
        data = self.bytes[ranges(self.byte_starts[ids], sizes)].tobytes()
        ends = np.concatenate(([0], np.cumsum(sizes)))[np.cumsum(counts)]
        texts = [data[a:b].decode("utf-8", "replace") for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
        return [t[1:] if self.prefix and t.startswith(" ") else t for t in texts]


@lru_cache(maxsize=2)
def segmenter(model: bytes) -> Segmenter:
    """Built once in each Python worker."""
    return Segmenter(model)


def encode(texts: DataFrame, key: str, text: str, model_file: str, keep_text: bool = False) -> DataFrame:
    """``key`` and ``token_ids`` for each row, and on request the text as ``text``.

    A null text has null ids and an empty text has none. Whole texts are encoded, in slices of
    bounded size. The model file is read here and sent along; executors need no copy of it.
    """
    with open(model_file, "rb") as file:
        model = file.read()
    names = [key, "text", "token_ids"] if keep_text else [key, "token_ids"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            keys, column = batch.column(0), batch.column(1)
            ids, counts = segmenter(model).encode(["" if x is None else x for x in column.to_pylist()])
            lists = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(counts))), pa.int32()),
                                             pa.array(ids, pa.int32()), mask=column.is_null())
            yield pa.RecordBatch.from_arrays([keys, column, lists] if keep_text else [keys, lists], names)

    kind = texts.schema[key].dataType.simpleString()
    return texts.select(key, F.col(text).cast("string").alias("text")) \
        .mapInArrow(run, f"`{key}` {kind}, {'text string, ' if keep_text else ''}token_ids array<int>")


def decode(tokens: DataFrame, ids: str, model_file: str, into: str = "decoded") -> DataFrame:
    """Add the text of a column of ids. Null ids give a null text."""
    with open(model_file, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, 512):
                batch = whole.slice(start, 512)
                column = batch.column(batch.schema.get_field_index(ids))
                counts = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
                values = segmenter(model).decode(column.flatten().to_numpy(zero_copy_only=False).astype(np.int64), counts)
                decoded = pa.array(values, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))
                yield pa.RecordBatch.from_arrays([*batch.columns, decoded], [*batch.schema.names, into])

    return tokens.mapInArrow(run, StructType([*tokens.schema.fields, StructField(into, StringType())]))
