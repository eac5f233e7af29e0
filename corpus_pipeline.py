"""The corpus pipeline: from raw documents to token files.

Each stage takes the documents that its predecessor kept. ``run`` writes every stage's result to a shared folder
before the next one reads it, so a restart or a lost executor never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.decontamination import without_passages
from tidemark.llm.mixing import mix
from tidemark.llm.quality_rules import clean_documents
from tidemark.llm.simhash import keep_one_of_each
from tidemark.llm.tables import read_table, stored
from tidemark.llm.token_files import encode_documents


def quality_rules(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove bad lines, and documents that fail or lose too much."""
    return clean_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Remove documents that hold benchmark texts."""
    return without_passages(docs, read_table(spark, tables, "benchmark"))


def source_mix(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Take documents, some of them repeatedly, so that sources come near their target sizes."""
    return mix(docs)


def token_files(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Encode the documents and write them as token files; returns where each one stands in them."""
    return encode_documents(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mix", source_mix),
    ("token files", token_files),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents of a tables folder."""
    docs = read_table(spark, tables, "documents")
    for name, stage in STAGES:
        docs = stored(spark, stage(spark, docs, tables), name.replace(" ", "_"))
    return docs
