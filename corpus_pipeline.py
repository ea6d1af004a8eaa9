"""From raw documents to packed training sequences, in stages that each write their result.

Every stage takes (spark, docs, folder) and returns a DataFrame; all but the last keep the
columns of ``docs``. A stage is written as Parquet before the next one reads it, so a lost
executor repeats its own tasks only and a stopped run can go on from the last stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from adstar.llm import decontamination, near_duplicates, packing, personal_data, quality
from adstar.llm.tables import read, written


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop repetitive, short and depleted documents, and boilerplate lines from the others."""
    return quality.without_boilerplate(docs)


def near_duplicate_removal(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles are at least 80 % alike."""
    return near_duplicates.one_of_each(docs)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which at least a twentieth stands in the benchmark."""
    return decontamination.clean_documents(docs, read(spark, folder, "benchmark"))


def personal_data_masking(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.masked(docs)


def sequence_packing(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents' tokens into sequences of 1,024."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicate_removal),
    ("benchmark decontamination", benchmark_decontamination),
    ("personal data", personal_data_masking),
    ("packing", sequence_packing),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
