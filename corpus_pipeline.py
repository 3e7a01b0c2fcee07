"""From raw documents to packed training sequences, in stages that each write a table.

Documents of poor quality go first, then those that break the rules on words
and compression, then all but one of each group of near copies; the rest is
tokenised and packed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clickcast.llm.compression import documents_within_rules
from clickcast.llm.near_dedup import without_near_duplicates
from clickcast.llm.packing import packed_texts
from clickcast.llm.quality import good_documents
from clickcast.llm.tables import read_table, stored


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; it learns from the folder's labelled documents."""
    return good_documents(docs, read_table(spark, folder, "labels"), read_table(spark, folder, "documents"))


def keep_within_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return documents_within_rules(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return without_near_duplicates(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents and their places in training sequences."""
    return packed_texts(docs)


STAGES = [("quality_classifier", keep_good), ("quality_rules", keep_within_rules),
          ("near_dedup", drop_near_copies), ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of the folder's documents; each stage reads what the one before it wrote."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
