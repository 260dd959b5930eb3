"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read back as the next stage's documents.  All but the
last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldplan.llm.decontamination import drop_leaks
from fieldplan.llm.mixing import mix_documents
from fieldplan.llm.quality import fitted_limits, keep_good
from fieldplan.llm.simhash import keep_one_of_each
from fieldplan.llm.tables import read_table, store
from fieldplan.llm.token_files import tokenize_documents


def quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that read like ordinary prose."""
    return keep_good(docs, fitted_limits(spark, docs, data_dir))


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents repeated or thinned until each source has its target share."""
    return mix_documents(docs)


def token_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token files of equal-length sequences; returns each document's place in them."""
    return tokenize_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("near-duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixing),
    ("token sequences", token_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
