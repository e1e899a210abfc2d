"""Corpus jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

They read the whole ``documents`` table and apply one operator with the settings
used in production.  Folders may be any path Spark reads.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from offerlens.llm.exact_dedup import exact_duplicates
from offerlens.llm.importance import importance_resample
from offerlens.llm.language_id import identify_languages, language_profiles
from offerlens.llm.line_templates import drop_recurring_lines
from offerlens.llm.near_dedup import Similarity, near_duplicates
from offerlens.llm.packing import pack_documents
from offerlens.llm.quality_rules import BASE, STANDARD, fails_policy, rule_ledger
from offerlens.llm.source_mixing import mixture_report
from offerlens.llm.spelling import group_spellings
from offerlens.llm.substring_dedup import remove_repeated_passages
from offerlens.llm.token_counts import load_pieces, token_counts
from offerlens.llm.warc import archive_pages, archived_pages
from offerlens.session import work_path


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def tokenizer_file(name: str) -> Path:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def _id_remainder(modulus: int) -> Column:
    """Remainder of the CRC-32 of the document id, by which labelled documents are held out."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of each document; the profiles never see the quarter marked as held out."""
    docs = documents(spark, folder)
    profiles = language_profiles(docs.filter(_id_remainder(4) != 2))
    return identify_languages(docs.select("doc_id", (_id_remainder(4) == 2).alias("held_out"), "text"), profiles)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and the verdict of the standard policy for each document."""
    ledger = rule_ledger(documents(spark, folder))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         fails_policy(BASE).alias("base_failed"), (~fails_policy(STANDARD)).alias("kept"), "failures")


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and greedy word pieces of each document under a 32,000-piece vocabulary."""
    return token_counts(documents(spark, folder), load_pieces(tokenizer_file("piece_bpe_32k.model")))


def exact_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents equal but for blanks, and the one of each group that stays."""
    return exact_duplicates(documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the weighted mixture takes of each document."""
    return mixture_report(documents(spark, folder))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 4,096 tokens, one row per piece."""
    pieces = pack_documents(documents(spark, folder), tokenizer_file("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def near_document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their three-word shingles."""
    grouped = near_duplicates(documents(spark, folder), Similarity(shingle=3, percent=85))
    return grouped.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the 50-word passages that a document with a smaller id also holds."""
    cleaned = remove_repeated_passages(documents(spark, folder))
    return cleaned.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the lines whose template recurs across unlike documents."""
    return drop_recurring_lines(documents(spark, folder)).select("doc_id", "text", "n_dropped_lines")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of the corpus with the much more frequent word each is probably a misspelling of."""
    return group_spellings(documents(spark, folder))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's likeness to the benchmark texts, and the rank of the tenth that is drawn by it."""
    return importance_resample(documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Store all web pages as WARC files, repeated ones as revisits, and list what the files hold."""
    path = work_path(spark, "archives", unique=True)
    archive_pages(spark.read.parquet(f"{folder}/pages.parquet"), path)
    return archived_pages(spark, path)
