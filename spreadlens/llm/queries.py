"""One runnable job per operator over stored tables: ``query(spark, folder) -> DataFrame``.

The folder holds ``documents``, ``pages``, ``labels`` and ``embeddings``, each ``<name>.parquet``.
Every job applies its operator to the whole table. Tokenizer files come from the folder that the
environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.llm import (alignment, hard_negatives, language, lines, mixing, near_duplicates, neighbours, quality, repeats,
                            sentencepieces, sharding, token_counts, warc)
from spreadlens.llm.common import words
from spreadlens.session import scratch_path


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives, equal payloads once, and list the records read back."""
    path = scratch_path(spark, "archive")
    warc.write_archive(warc.archive_records(table(spark, folder, "pages"), "page_id", "url", "html"), path)
    page = lambda record: F.when(record.startswith("urn:page:"), F.substring_index(record, ":", -1).cast("long"))
    return warc.read_archive(spark, path).select(
        page(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        page(F.col("refers_to")).alias("refers_to"))


def document_sizes(documents: DataFrame) -> DataFrame:
    """``key, source, size``: the words of each document."""
    return documents.select(F.col("doc_id").alias("key"), "source", F.size(words(F.col("text"))).cast("long").alias("size"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of 150% of the corpus takes from each document, sources weighing 5, 2, 1 in turn."""
    sizes = document_sizes(table(spark, folder, "documents"))
    return mixing.with_copies(sizes, "key", "source", mixing.plan(sizes)).select(
        F.col("row.key").alias("doc_id"), F.col("row.size").alias("size"), "source_size", "target",
        (F.col("row.size") * F.col("copies")).alias("taken"))


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token ids of every document, and whether decoding them gives the text back."""
    documents, model = table(spark, folder, "documents"), tokenizer_file("piece_bpe_32k.model")
    tokens = sentencepieces.encode(documents, "doc_id", "text", model, keep_text=True)
    return sentencepieces.decode(tokens, "token_ids", model).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "token_ids",
        F.col("decoded").eqNullSafe(F.col("text")).alias("lossless"))


def drop_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of lines that an earlier one has, and which lines went."""
    return lines.drop_repeated(table(spark, folder, "documents"), "doc_id", "text").select(
        F.col("row.doc_id").alias("doc_id"), "text", "removed")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 8 shards by the jump hash of their id, with a slot in the shard."""
    text = F.coalesce(F.col("row.text"), F.lit(""))
    return sharding.assign_shards(table(spark, folder, "documents"), "doc_id", 8).select(
        F.col("row.doc_id").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and verdict for every document; trusted ones are labelled good and not toxic."""
    trusted = table(spark, folder, "labels").where((F.col("quality") == 1) & (F.col("toxic") == 0))
    return quality.judge(table(spark, folder, "documents"), trusted, "doc_id", "text")


def group_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates of every document, named by its smallest id."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"), "doc_id", "text") \
        .withColumnRenamed("id", "doc_id")


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector, among all others."""
    return neighbours.nearest(table(spark, folder, "embeddings"), "vec_id", "embedding", F.col("vec_id") % 100 == 0) \
        .select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document and of each of its lines, from one encoding of the whole text."""
    return token_counts.count_tokens(table(spark, folder, "documents"), "doc_id", ["text"],
                                     tokenizer_file("byte_bpe_50k.tiktoken"))


def held_out(key: Column) -> Column:
    """A fifth of the documents never teaches the language model."""
    return F.crc32(key.cast("string").cast("binary")) % 5 == 0


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model that has learned from the others' labels."""
    documents = table(spark, folder, "documents")
    model = language.train(documents.where(~held_out(F.col("doc_id"))), "doc_id", "text", "lang")
    return language.identify(documents, "doc_id", "text", model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("language").alias("lang_pred"), "score", "rejected")


def align_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers stand to each other in every document."""
    return alignment.align_tokenizers(table(spark, folder, "documents"), "doc_id", "text",
                                      tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))


def remove_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the strings of 400 bytes that occur more than once."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda so_far, span: so_far + span["end"] - span["start"])
    return repeats.remove_repeats(table(spark, folder, "documents"), "doc_id", "text").select(
        F.col("row.doc_id").alias("doc_id"), (F.octet_length("kept") + gone).alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector and its 5 best of the same label, rows of other labels that score almost as high.

    A seventh of the labels is moved on by one, as wrong labels would be.
    """
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine(table(spark, folder, "embeddings"), "vec_id", label, "embedding", F.col("vec_id") % 100 == 0)
