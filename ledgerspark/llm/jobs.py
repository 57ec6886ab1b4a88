"""Corpus jobs: (spark, base_dir) -> DataFrame over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerspark.llm import (alignment, decontamination, language, licenses, line_dedup, main_text, mixing, pieces,
                             repetition, simhash, toxicity)
from ledgerspark.sources.tables import read_table


def main_text_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page, read where the pages of its host agree."""
    return main_text.extract_main_text(read_table(spark, base_dir, "pages"))


def near_duplicates_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, base_dir, "documents"))


def repeated_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents without the passages that occurred earlier in the corpus."""
    return line_dedup.remove_repeated_lines(read_table(spark, base_dir, "documents"))


def license_scan_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return licenses.license_scan(read_table(spark, base_dir, "documents"))


def languages_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document, learned from the labelled ones."""
    return language.identify_languages(read_table(spark, base_dir, "documents"))


def decontamination_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents contain passages of the benchmark."""
    return decontamination.contamination(read_table(spark, base_dir, "documents"),
                                         read_table(spark, base_dir, "benchmark"))


def mixing_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of every document a weighted mix of the sources takes."""
    return mixing.mix(read_table(spark, base_dir, "documents"))


def repetition_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repetition measures and quality verdict of every document."""
    return repetition.repetition(read_table(spark, base_dir, "documents"))


def toxicity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones."""
    return toxicity.toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def token_alignment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers align in every document; the groups
    of ids are given as a digest."""
    rows = alignment.aligned(read_table(spark, base_dir, "documents"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return alignment.with_support(rows.withColumn("groups_sha256", digest).drop("groups"))


def piece_encoding_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's SentencePiece ids, and a digest
    of the text that they decode to."""
    rows = pieces.tokenise(read_table(spark, base_dir, "documents"))
    return rows.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                       F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                       F.sha2("decoded", 256).alias("decoded_sha256"))
