"""From raw documents to token ids: languages, near copies, repeated passages, benchmark leaks, encoding.

Every stage takes the documents that the one before kept and returns the same
columns, but for the last, which returns token ids. run() writes each stage's
result as Parquet in the session's shared folder and reads it for the next, so a
lost executor never costs more than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm import bpe, decontamination, langid, ngram_join, substring_dedup
from cardiolens.llm.queries import tokenizer_bytes, tokenizer_source
from cardiolens.session import stored, work_path
from cardiolens.sources.tables import table


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that have no language: null texts and texts without a letter.

    The model is fitted to the documents' own lang labels; with none, every document stays.
    """
    model = langid.train(docs, tokenizer_bytes("piece_bpe_32k.model"))
    if model is None:
        return docs
    rejected = langid.identify(docs, model).where(F.col("lang_pred") == langid.UNKNOWN).select("doc_id")
    return docs.join(stored(rejected, "no-language"), "doc_id", "left_anti").select(docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest doc_id of every group that shares three quarters of its shingles."""
    copies = ngram_join.similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(stored(copies, "near-copies"), "doc_id", "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without passages of 50 words and more that an earlier one has; n_chars follows the text."""
    changed = substring_dedup.remove_repeats(docs, keep_text=True).where("n_removed > 0").select("doc_id", F.col("kept_text").alias("_kept")).dropDuplicates(["doc_id"])
    joined = docs.join(stored(changed, "cut-texts"), "doc_id", "left").withColumn("text", F.coalesce("_kept", "text"))
    if "n_chars" in docs.columns:
        joined = joined.withColumn("n_chars", F.when(F.col("_kept").isNull(), F.col("n_chars")).otherwise(F.length("text")).cast(docs.schema["n_chars"].dataType))
    return joined.select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Without documents that hold an item of the benchmark table."""
    leaks = decontamination.find_leaks(docs, table(spark, folder, "benchmark")).select("doc_id").distinct()
    return docs.join(stored(leaks, "leaks"), "doc_id", "left_anti").select(docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """doc_id and the token ids of its text."""
    return bpe.encode_documents(docs, tokenizer_source("word_bpe_49k.json"))


STAGES = [
    ("languages", known_language),
    ("near copies", without_near_copies),
    ("repeated passages", without_repeated_passages),
    ("benchmark leaks", without_benchmark_items),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
