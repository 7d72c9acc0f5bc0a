"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolens.llm import bpe, collocations, decontamination, fingerprints, langid, licenses, ngram_join, packing, substring_dedup, token_alignment, token_files, url_filter, warc
from cardiolens.sources.tables import table


def tokenizer_bytes(name: str, folder: str | None = None) -> bytes:
    """Content of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def tokenizer_source(name: str, folder: str | None = None) -> str:
    return tokenizer_bytes(name, folder).decode()


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token-id files, read back: place, length and checksum of each."""
    return token_files.token_file_index(table(spark, folder, "documents"), tokenizer_source("byte_bpe_50k.json"))


#: Verdicts by host and path, before the vocabulary decides.
URL_RULES = (("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"))


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Every page's URL with the rule or vocabulary verdict on it."""
    return url_filter.filter_urls(table(spark, folder, "pages"), URL_RULES)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC archives and read back, revisits naming their response."""
    return warc.archive_pages(table(spark, folder, "pages"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """All documents encoded with the word-end BPE vocabulary and decoded again, as digests."""
    return bpe.round_trip(table(spark, folder, "documents"), tokenizer_source("word_bpe_49k.json"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by a model fitted to four fifths of the labelled ones; held_out marks the rest."""
    docs = table(spark, folder, "documents")
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    model = langid.train(docs.where(~held_out), tokenizer_bytes("piece_bpe_32k.model"))
    return langid.identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def licence_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return licenses.scan_licences(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Components of documents that share three quarters of their five-word shingles."""
    return ngram_join.similar_documents(table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages of 50 words and more that an earlier document has."""
    return substring_dedup.remove_repeats(table(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, and which."""
    return decontamination.find_leaks(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of edited versions, with how alike they are."""
    return fingerprints.edited_fingerprints(table(spark, folder, "documents"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 2048 tokens, a row per piece."""
    return packing.pack_documents(table(spark, folder, "documents"), tokenizer_source("byte_bpe_50k.json"))


def frequent_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of each language whose words stand together most above chance."""
    return collocations.mine_collocations(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers meet in every document."""
    return token_alignment.align_documents(table(spark, folder, "documents"), tokenizer_source("byte_bpe_50k.json"), tokenizer_bytes("piece_bpe_32k.model"))
