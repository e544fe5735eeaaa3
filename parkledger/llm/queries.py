"""One query per corpus operator, over the tables of a folder.

``folder`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars), ``pages.parquet`` (page_id,
url, html) and ``benchmark.parquet`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from parkledger.llm import decontaminate, exact_dedup, html_text, importance_resampling, line_dedup, near_dedup
from parkledger.llm import packing, substring_dedup
from parkledger.llm import personal_data as pii
from parkledger.llm import quality_rules as rules


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Word, symbol and repetition counts of every document, and whether the quality rules keep it."""
    return rules.quality_report(_table(spark, folder, "documents"))


def best_fit_packing(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 1024 tokens."""
    return packing.pack_documents(spark, _table(spark, folder, "documents"))


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, named by its smallest doc_id."""
    return near_dedup.near_duplicate_groups(spark, _table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Words and benchmark items that each document shares with the benchmark."""
    return decontaminate.contamination_report(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that each document loses because an earlier one has the same run of lines."""
    return line_dedup.line_dedup_report(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document, plain and disguised."""
    return pii.personal_data(_table(spark, folder, "documents"))


def page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_main_text(_table(spark, folder, "pages"))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes that each document loses because an earlier one holds the same 50-byte strings."""
    return substring_dedup.substring_report(spark, _table(spark, folder, "documents"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document the one that stays of all with the same text."""
    return exact_dedup.repeats_report(spark, _table(spark, folder, "documents"))


def target_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much they read like the benchmark."""
    return importance_resampling.resample(spark, _table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
