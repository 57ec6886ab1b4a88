"""Training corpus pipeline: from raw documents to the mixed training texts.

Every stage takes (spark, docs, base_dir) and returns the documents it keeps,
which are written and read again before the next stage, so a lost executor or
a restart never goes back further than one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerspark.llm.decontamination import remove_contaminated
from ledgerspark.llm.line_dedup import without_repeated_lines
from ledgerspark.llm.mixing import mixed_texts
from ledgerspark.llm.simhash import keep_one_per_group
from ledgerspark.llm.storage import materialise
from ledgerspark.llm.toxicity import remove_toxic
from ledgerspark.sources.tables import read_table


def toxicity(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops toxic documents."""
    return remove_toxic(docs, read_table(spark, base_dir, "labels"))


def near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keeps one document of every group of near duplicates."""
    return keep_one_per_group(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cuts passages that stand in an earlier document; drops documents of
    which nothing but white space is left."""
    return without_repeated_lines(docs)


def benchmark_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drops documents that contain passages of the benchmark."""
    return remove_contaminated(docs, read_table(spark, base_dir, "benchmark"))


def mixture(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """The texts of the mix, one row for every time a document is taken."""
    return mixed_texts(docs)


STAGES = [
    ("toxicity", toxicity),
    ("near_duplicates", near_duplicates),
    ("repeated_passages", repeated_passages),
    ("benchmark_passages", benchmark_passages),
    ("mixture", mixture),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``base_dir``."""
    docs = read_table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = materialise(stage(spark, docs, base_dir), f"corpus-{name}")
    return docs
