"""Quality rules: repetition and length limits, then a likelihood ratio of hashed n-grams.

Everything runs as built-in expressions. The ratio compares two multinomials over hashed
n-grams: one counted in trusted documents, one in the whole corpus (importance resampling,
Xie et al., 2023), with a fixed threshold in place of resampling, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spreadlens.llm.common import words

BUCKETS = 1 << 15
WINDOW = 8
SYMBOLS, NOT_BLANK = r"[#*$%&|<>]", r"[^\x20\x09-\x0D]"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with the value computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def joined(hashes: Column, apart: int) -> Column:
    """Hashes of the pairs of elements that stand so far apart."""
    size = F.greatest(F.size(hashes) - apart, F.lit(0))
    return F.zip_with(F.slice(hashes, 1, size), F.slice(hashes, 1 + apart, size), lambda a, b: F.xxhash64(a, b))


def repeated_words(pairs: Column) -> Column:
    """Words that lie in a window of 8 words which the text has twice or more, from its word pairs.

    Two pairs make four words and two fours a window. Most texts have no four words twice, and
    so no window, which the number of distinct ones shows. Else the windows are sorted by hash, equal neighbours keep
    their positions, and the positions tell how many words the windows cover together.
    """
    def covered(found: Column) -> Column:
        numbered = F.array_sort(F.transform(found, lambda x, i: F.struct(x.alias("hash"), i.alias("at"))))
        same = lambda s, i, j: F.coalesce(F.get(s, i)["hash"] == F.get(s, j)["hash"], F.lit(False))
        repeats = let(numbered, lambda s: F.filter(s, lambda x, i: same(s, i, i - 1) | same(s, i, i + 1)))
        places = F.array_sort(F.transform(repeats, lambda x: x["at"]))
        gaps = let(places, lambda p: F.zip_with(p, F.slice(p, 2, F.size(p)),
                                                lambda a, b: F.coalesce(F.least(b - a, F.lit(WINDOW)), F.lit(WINDOW))))
        return F.aggregate(gaps, F.lit(0), lambda total, gap: total + gap)

    once = lambda grams: F.size(F.array_distinct(grams)) == F.size(grams)
    windows = lambda fours: let(joined(fours, 4), lambda w: F.when(once(w), F.lit(0)).otherwise(covered(w)))
    return let(joined(pairs, 2), lambda fours: F.when(once(fours), F.lit(0)).otherwise(windows(fours)))


def hashed(words_of_text: Column) -> Column:
    return F.transform(words_of_text, lambda word: F.xxhash64(word))


def bucket(gram: Column) -> Column:
    """The top 15 bits of a hash."""
    return F.shiftrightunsigned(gram, 64 - 15).cast("int")


def measures(text: Column, ratios: Column) -> Column:
    """A struct of the counts that the rules use, all 0 for a null text, and of the mean log ratio.

    The mean is over all words and all pairs of neighbouring words; it is 0 without words.
    """
    whole = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(NOT_BLANK))
    total = lambda grams: F.aggregate(grams, F.lit(0.0), lambda so_far, gram: so_far + F.get(ratios, bucket(gram)))
    grams = lambda w: let(hashed(w), lambda h: let(joined(h, 1), lambda pairs: F.struct(
        F.size(w).cast("long").alias("n_words"), F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        repeated_words(pairs).cast("long").alias("n_repeat_words"),
        ((total(h) + total(pairs)) / F.greatest(F.size(h) + F.size(pairs), F.lit(1))).alias("ratio"))))
    return F.struct(let(words(text), grams).alias("words"), F.regexp_count(whole, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
                    let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"))


def log_ratios(documents: DataFrame, trusted: DataFrame, key: str, text: str, most_trusted: int = 20_000) -> Column:
    """The array of log(trusted share / corpus share) by bucket, as a constant of ``BUCKETS`` numbers.

    The corpus is counted whole. Trusted documents are those of ``trusted`` (their keys) with
    the ``most_trusted`` smallest hashed keys, so their list can be broadcast. Each bucket counts
    once more than seen, in either. Without trusted documents all ratios are near 0 on average.
    """
    chosen = trusted.select(F.col(key).alias("trusted_key")).where(F.col("trusted_key").isNotNull()).distinct() \
        .orderBy(F.xxhash64("trusted_key"), "trusted_key").limit(most_trusted)
    grams = documents.join(F.broadcast(chosen), documents[key] == F.col("trusted_key"), "left") \
        .select(F.col("trusted_key").isNotNull().cast("long").alias("trusted"),
                F.explode(let(hashed(words(documents[text])), lambda h: F.concat(h, joined(h, 1)))).alias("gram")) \
        .select("trusted", bucket(F.col("gram")).alias("bucket"))
    counts = grams.groupBy("bucket").agg(F.count("*").alias("seen"), F.sum("trusted").alias("trusted"))
    every = documents.sparkSession.range(BUCKETS).select(F.col("id").cast("int").alias("bucket")).join(counts, "bucket", "left") \
        .select("bucket", (F.coalesce("seen", F.lit(0)) + 1).alias("seen"), (F.coalesce("trusted", F.lit(0)) + 1).alias("trusted"))
    rows = every.agg(F.array_sort(F.collect_list(F.struct("bucket", "seen", "trusted"))).alias("rows"),
                     F.sum("seen").alias("all_seen"), F.sum("trusted").alias("all_trusted"))
    ratios = F.transform("rows", lambda r: F.log(r["trusted"] / F.col("all_trusted"))
                         - F.log(r["seen"] / F.col("all_seen")))
    return F.lit(np.array(rows.select(ratios).first()[0]))


def judge(documents: DataFrame, trusted: DataFrame, key: str, text: str, least_ratio: float = -0.2) -> DataFrame:
    """One row per document: the counts, ``base_failed``, the mean log ``ratio`` and ``kept``.

    A document fails the base rules with fewer than 20 words or with over 30% of its words in
    repeated windows; null, empty and blank texts thus fail. Of the others those are kept whose
    mean log ratio over all n-grams is at least ``least_ratio``.
    """
    ratios = log_ratios(documents, trusted, key, text)
    found = documents.select(documents[key].alias(key), measures(documents[text], ratios).alias("m"))
    n, repeats = F.col("m.words.n_words"), F.col("m.words.n_repeat_words")
    failed = (n < 20) | (100 * repeats > 30 * n)
    return found.select(key, n.alias("n_words"), F.col("m.words.word_chars").alias("word_chars"), F.col("m.n_symbols").alias("n_symbols"),
                        F.col("m.n_dup_lines").alias("n_dup_lines"), repeats.alias("n_repeat_words"),
                        failed.alias("base_failed"), F.col("m.words.ratio").alias("ratio"),
                        (~failed & (F.col("m.words.ratio") >= least_ratio)).alias("kept"))
