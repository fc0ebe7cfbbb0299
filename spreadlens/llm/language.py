"""Language identification: averaged embeddings of hashed subwords under a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spreadlens.llm.common import sliced, slices

#: Subwords are runs of so many bytes of the lower-case text; each length has its own hash.
LENGTHS = (2, 3, 4)
BUCKETS = 1 << 16
UNKNOWN = "und"
#: Subwords from which on texts differ by their subject more than by chance, and the leeway before one is rejected.
TYPICAL, MARGIN = 30, 4
#: Letters of any script keep their bytes; other ASCII bytes count as one space between words.
PLAIN = np.array([b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8)


def subwords(texts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
    """For each subword length the bucket at every position, and where each text starts.

    Texts get a space before and after, so subwords know word edges and never span two texts
    but for those that are mostly the spaces between them.
    """
    encoded = [b"   " + t.encode("utf-8", "replace") + b" " for t in texts]
    data = PLAIN[np.frombuffer(b"".join(encoded) + b"   ", np.uint8)].astype(np.uint32)
    starts = np.cumsum([0, *map(len, encoded[:-1])])
    size, codes, buckets = len(data) - 3, np.zeros(len(data) - 3, np.uint32), []
    for i in range(max(LENGTHS)):
        codes = codes * np.uint32(0x01000193) + data[i:i + size] + np.uint32(1)
        if i + 1 in LENGTHS:
            mixed = (codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D)
            buckets.append(mixed >> np.uint32(16))
    return buckets, starts


@dataclass(frozen=True)
class LanguageModel:
    """What a bucket adds to the score of each language, the languages' own scores and the calibration.

    ``surprise`` has the negative logarithm of each bucket's share in each language. ``usual`` is
    the mean of that over a typical text of the language, and ``width`` how far texts are off it.
    """

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float
    surprise: np.ndarray
    usual: np.ndarray
    width: float

    def predict(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index and probability of the best language of each text, and whether the text is unlike that language."""
        buckets, starts = subwords(texts)
        sizes = np.diff(starts, append=len(buckets[0])) * len(LENGTHS)
        sums = np.stack([sum(np.add.reduceat(column[b], starts, dtype=np.float64) for b in buckets)
                         for column in self.table], 1)
        chances = softmax((sums / sizes[:, None] + self.bias) / self.temperature)
        best = chances.argmax(1)
        row = np.repeat(best * BUCKETS, sizes // len(LENGTHS))
        mean = sum(np.add.reduceat(self.surprise.ravel()[row + b], starts, dtype=np.float64) for b in buckets) / sizes
        return best, chances.max(1), mean > self.usual[best] + self.width * spread(sizes)

    def identify(self, texts: list[str | None]) -> tuple[list[str], np.ndarray, list[bool]]:
        """Language, score and whether to reject, of lower-case texts; None stands for a text without letters."""
        named, scores, rejected = [UNKNOWN] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        readable = [i for i, text in enumerate(texts) if text is not None]
        if self.languages:
            for start, end in slices([texts[i] for i in readable]):
                own = readable[start:end]
                best, scores[own], rejected[own] = self.predict([texts[i] for i in own])
                for i, k in zip(own, best.tolist()):
                    named[i] = self.languages[k]
        return named, scores, rejected.tolist()


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(-1, keepdims=True))
    return powers / powers.sum(-1, keepdims=True)


def spread(sizes: np.ndarray) -> np.ndarray:
    """How much the mean surprise of texts with so many subwords varies, against that of very long ones."""
    return np.sqrt(1 + TYPICAL / sizes)


def surprises(rows: list[tuple[str, np.ndarray, np.ndarray]], languages: tuple[str, ...]) -> tuple[np.ndarray, np.ndarray, float]:
    """``surprise``, ``usual`` and ``width`` of a model, from (language, buckets, shares).

    Each text is judged by the other texts of its language, as a new one would be. Texts may be
    off the usual by ``MARGIN`` times what all but a hundredth of them are.
    """
    shares_of, texts_of = np.zeros((len(languages), BUCKETS)), np.zeros(len(languages))
    for language, buckets, shares in rows:
        shares_of[languages.index(language), buckets] += shares
        texts_of[languages.index(language)] += 1
    cost = lambda share: -np.log(0.99 * np.maximum(share, 0) + 0.01 / BUCKETS)
    own = np.array([languages.index(language) for language, _, _ in rows])
    means = np.array([shares @ cost((shares_of[k, buckets] - shares) / max(1, texts_of[k] - 1))
                      for k, (_, buckets, shares) in zip(own, rows)])
    usual = np.array([np.median(means[own == k]) for k in range(len(languages))])
    # most texts have a subword that occurs once, so the smallest share tells their size
    off = (means - usual[own]) / spread(np.array([1 / shares.min() for _, _, shares in rows]))
    return cost(shares_of / texts_of[:, None]).astype(np.float32), usual, float(MARGIN * max(np.quantile(off, 0.99), 0.1))


def bags(texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each text as its distinct buckets and their shares: at most ``BUCKETS`` of them, however long it is."""
    out = []
    for text in texts:
        buckets, _ = subwords([text])
        counts = np.bincount(np.concatenate(buckets), minlength=BUCKETS)
        found = np.flatnonzero(counts)
        out.append((found.astype(np.int32), (counts[found] / counts.sum()).astype(np.float32)))
    return out


def fit(rows: list[tuple[str, np.ndarray, np.ndarray]], dimensions: int = 16, epochs: int = 8,
        rate: float = 0.5, seed: int = 7) -> LanguageModel:
    """Train on (language, buckets, shares) by stochastic gradient descent.

    A fifth of the rows is kept out. On it the temperature is chosen so that the mean score is
    the share of texts named rightly (counting one more of either kind). The score only weighs the
    languages against each other; ``surprises`` tells texts that are in none of them.
    """
    languages = tuple(sorted({row[0] for row in rows}))
    if not languages:
        none = np.zeros((0, BUCKETS), np.float32)
        return LanguageModel((), none, np.zeros(0), 1.0, none, np.zeros(0), 0.0)
    chance = np.random.default_rng(seed)
    rows = [rows[i] for i in chance.permutation(len(rows))]
    kept_out = rows[:len(rows) // 5] if len(rows) >= 5 * len(languages) else rows
    used = rows[len(rows) // 5:] if kept_out is not rows else rows
    vectors = chance.normal(0, 0.1, (BUCKETS, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    weights += chance.normal(0, 0.1, weights.shape).astype(np.float32)
    target = {language: np.eye(len(languages), dtype=np.float32)[i] for i, language in enumerate(languages)}
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for i in chance.permutation(len(used)):
            language, buckets, shares = used[i]
            mean = shares @ vectors[buckets]
            error = target[language] - softmax(mean @ weights + bias)
            to_vectors = weights @ error
            weights += step * np.outer(mean, error)
            bias += step * 0.1 * error
            # a step in proportion to the root of the share lets rare subwords learn as well
            vectors[buckets] += step * np.sqrt(shares)[:, None] * to_vectors
    table = (vectors @ weights).T.copy()
    scores = np.array([table[:, buckets] @ shares + bias for _, buckets, shares in kept_out])
    right = np.array([languages.index(language) for language, _, _ in kept_out])
    share_right = ((scores.argmax(1) == right).sum() + 1) / (len(right) + 2)
    temperature = min(np.geomspace(0.05, 20, 100), key=lambda t: abs(softmax(scores / t).max(1).mean() - share_right))
    return LanguageModel(languages, table, bias, float(temperature), *surprises(rows, languages))


def train(labelled: DataFrame, key: str, text: str, language: str, per_language: int = 400) -> LanguageModel:
    """Fit on at most ``per_language`` rows of each language, those with the smallest hashed keys.

    Only keys are ranked at first. Where many rows share a chosen key, or have none, their texts are
    ranked as well. The chosen texts are turned into bags of subwords where they are, and the bags
    come to the driver. Rows without a text or a language teach nothing.
    """
    known = labelled.where(F.col(text).isNotNull() & F.col(language).isNotNull())
    order = Window.partitionBy("language").orderBy(F.xxhash64("chosen"), "chosen")
    chosen = known.select(F.col(key).alias("chosen"), F.col(language).alias("language")) \
        .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language).select("chosen")

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 64):
                part = batch.slice(start, 64)
                found = bags(part.column(1).to_pylist())
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array([b for b, _ in found], pa.list_(pa.int32())),
                                                  pa.array([s for _, s in found], pa.list_(pa.float32()))],
                                                 ["language", "buckets", "shares"])

    by_text = Window.partitionBy("language").orderBy(F.xxhash64("key"), F.xxhash64("text"), "text")
    table = known.select(F.col(key).alias("key"), F.col(language).cast("string").alias("language"), F.lower(text).alias("text")) \
        .join(F.broadcast(chosen.distinct()), F.col("key").eqNullSafe(F.col("chosen")), "left_semi") \
        .withColumn("place", F.row_number().over(by_text)).where(F.col("place") <= per_language).select("language", "text") \
        .mapInArrow(featurise, "language string, buckets array<int>, shares array<float>").toArrow()
    buckets, shares = (table.column(name).combine_chunks() for name in ("buckets", "shares"))
    rows = [(name, b.values.to_numpy(), s.values.to_numpy())
            for name, b, s in zip(table.column("language").to_pylist(), buckets, shares)]
    return fit(sorted(rows, key=lambda row: (row[0], len(row[1]), row[1].tobytes(), row[2].tobytes())))


def readable(text: Column) -> Column:
    """The text in lower case, or null if it has no letter."""
    return F.when(text.rlike(r"\p{L}"), F.lower(text))


def identify(documents: DataFrame, key: str, text: str, model: LanguageModel) -> DataFrame:
    """``key, language, score, rejected`` for each row, from the whole text.

    A null text or one without any letter has the language ``und``, score 0, and is rejected; so
    is every text if the model knows no language. Other texts get the likeliest language. They
    are rejected if their subwords are far rarer in it than those of the texts it was learned from.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, 1):
            named, scores, rejected = model.identify(batch.column(1).to_pylist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(named, pa.string()), pa.array(scores),
                                              pa.array(rejected, pa.bool_())], ["key", "language", "score", "rejected"])

    kind = documents.schema[key].dataType.simpleString()
    return documents.select(F.col(key), readable(F.col(text)).alias("text")) \
        .mapInArrow(run, f"`{key}` {kind}, language string, score double, rejected boolean")


def accepted(documents: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """The rows whose text the model doesn't reject, unchanged and without a shuffle."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches, -1):
            _, _, rejected = model.identify(batch.column(batch.num_columns - 1).to_pylist())
            kept = batch.filter(pa.array([not r for r in rejected], pa.bool_()))
            yield pa.RecordBatch.from_arrays(kept.columns[:-1], kept.schema.names[:-1])

    return documents.select("*", readable(F.col(text))).mapInArrow(run, documents.schema)
