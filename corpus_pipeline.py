"""Cleaning a text corpus and packing it for training.

``run(spark, tables)`` takes ``documents.parquet`` of a folder through all
stages; each stage works on what the one before it kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cellar.llm.benchmark_leaks import drop_leaking_documents
from cellar.llm.near_duplicates import drop_near_duplicates
from cellar.llm.packing import pack_documents
from cellar.llm.quality_rules import keep_good_documents
from cellar.llm.repeated_passages import drop_repeated_passages
from cellar.llm.stored import temporary_tables
from cellar.llm.token_files import TOKENIZER
from cellar.llm.tokenize_words import tokenizer_path
from cellar.session import work_path


def quality(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents within the limits of their language and source."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages that an earlier one holds."""
    return drop_repeated_passages(docs)


def benchmark_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that hold no item of the benchmark."""
    return drop_leaking_documents(docs, spark.read.parquet(f"{tables}/benchmark.parquet"))


def packing(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Pieces of documents in training windows."""
    return pack_documents(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("quality rules", quality),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("benchmark leaks", benchmark_leaks),
    ("packing", packing),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents, each written before the next reads it.
    What a stage stored for itself is removed once its result is written."""
    folder = work_path(spark, "corpus_pipeline", uuid.uuid4().hex)
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        with temporary_tables(spark):
            stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
