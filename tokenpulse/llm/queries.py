"""The operators applied to whole tables of a folder: functions of (spark, folder)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tokenpulse.llm import (
    decontamination,
    license_scan,
    near_duplicates,
    packing,
    quality_rules,
    repeated_passages,
    storage,
    token_counts,
    token_files,
    toxicity,
    web_archive,
)
from tokenpulse.llm.encoder import read_definition


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Measurements, failed rules and verdict of every document."""
    return quality_rules.document_quality(table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near duplicates that every document belongs to."""
    return near_duplicates.near_duplicates(table(spark, folder, "documents"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document, with the verdict."""
    return decontamination.contamination(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def shared_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document that repeat passages of earlier documents, and digests of the rest."""
    return repeated_passages.passage_digests(table(spark, folder, "documents"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document, with coverage and offsets."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def web_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as web archives, and every record as read back from them."""
    uri = storage.new_folder(spark, "web-archives")
    manifest = web_archive.write_archives(table(spark, folder, "pages"), uri)
    return web_archive.read_archives(manifest, uri)


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents written as token-id files, and each document's place as read from them."""
    uri = storage.new_folder(spark, "token-ids")
    definition = read_definition(tokenizer_path("word_bpe_49k.json"))
    manifest = token_files.write_token_files(table(spark, folder, "documents"), uri, definition, end_id=2)
    return token_files.read_token_files(manifest, uri)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens next to similar ones."""
    definition = read_definition(tokenizer_path("byte_bpe_50k.json"))
    return packing.pack(table(spark, folder, "documents"), definition, end_id=0)


def word_piece_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Word pieces of every document under greedy longest match."""
    vocabulary = token_counts.read_vocabulary(tokenizer_path("piece_bpe_32k.model"))
    return token_counts.token_counts(table(spark, folder, "documents"), vocabulary)


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic every document is, learnt from labelled ones."""
    return toxicity.toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))
