"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept. Stages are written to the shared
folder and read again, so a lost executor never repeats an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tokenpulse.llm import decontamination, near_duplicates, packing, quality_rules, repeated_passages, storage
from tokenpulse.llm.encoder import read_definition
from tokenpulse.llm.queries import table, tokenizer_path


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_passing(docs)


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_duplicates.keep_one(docs)


def distinct_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without passages that an earlier one has."""
    return repeated_passages.remove_repeated(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that benchmark passages don't make up a noticeable part of."""
    return decontamination.remove_contaminated(docs, table(spark, folder, "benchmark"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens in sequences of 1,024."""
    return packing.pack(docs, read_definition(tokenizer_path("byte_bpe_50k.json")), end_id=0)


STAGES = [
    ("quality", good_documents),
    ("near duplicates", distinct_documents),
    ("repeated passages", distinct_passages),
    ("decontamination", uncontaminated_documents),
    ("packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    out = storage.new_folder(spark, "corpus")
    docs = table(spark, folder, "documents")
    for k, (_, stage) in enumerate(STAGES):
        docs = storage.stored(stage(spark, docs, folder), f"{out}/{k}")
    return docs
