"""From raw documents to token ids: one stage after another, each written out before the next.

``run(spark, folder)`` reads ``documents.parquet`` in the folder. Each stage takes all documents
that the stage before has kept. Up to the last one, stages return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spreadlens.llm import language, lines, mixing, near_duplicates, sentencepieces
from spreadlens.llm.common import staged
from spreadlens.llm.queries import document_sizes, tokenizer_file


def numbered(docs: DataFrame) -> DataFrame:
    """The documents with a ``row_key`` that no two rows share, in the order of ``doc_id``, rows without one last.

    Where every row has an id of its own, that is the key. Repeated and missing ids keep no row
    from being compared: then all rows are numbered and written out with their numbers.
    """
    ids = docs.agg(F.count("*").alias("rows"), F.count_distinct("doc_id").alias("ids")).first()
    if ids["rows"] == ids["ids"]:
        return docs.withColumn("row_key", F.col("doc_id").cast("long"))
    tied = docs.withColumn("row_key", F.monotonically_increasing_id())
    return staged(tied.orderBy(F.col("doc_id").asc_nulls_last(), "row_key").withColumn("row_key", F.monotonically_increasing_id()),
                  "numbered-documents")


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without letters and those whose language the model can't tell."""
    return language.accepted(docs, "text", language.train(docs, "doc_id", "text", "lang"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages that an earlier document has; a document of nothing else goes."""
    found = lines.drop_repeated(numbered(docs), "row_key", "text").where((F.size("removed") == 0) | (F.length("text") > 0))
    changed = {"text": F.col("text"), "n_chars": F.when(F.size("removed") > 0, F.length("text").cast("long")).otherwise(F.col("row.n_chars"))}
    return found.select(*[changed.get(name, F.col(f"row.`{name}`")).alias(name) for name in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of near duplicates keep one row, that with the smallest id."""
    rows = numbered(docs)
    others = near_duplicates.near_duplicates(rows, "row_key", "text").where("id <> component_id").select(F.col("id").alias("other"))
    return rows.join(others, rows["row_key"] == others["other"], "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or leave out whole documents so that each source has its share of the words."""
    taken = mixing.with_copies(docs, "doc_id", "source", mixing.plan(document_sizes(docs)))
    return taken.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document."""
    return sentencepieces.encode(docs, "doc_id", "text", tokenizer_file("piece_bpe_32k.model")) \
        .withColumn("n_tokens", F.size("token_ids"))


STAGES = [
    ("language identification", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_each_group),
    ("source mixing", mix_sources),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in the folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
