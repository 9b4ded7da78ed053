"""Prepares a corpus for language-model training, from raw documents to packed sequences.

Each stage is a function of (spark, docs, sf_dir), where ``docs`` is what the
stage before it wrote.  All but the last return the columns of the documents
table, with ``n_chars`` kept in step with the text.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vigil.llm.near_duplicates import drop_near_duplicates
from vigil.llm.packing import VOCABULARY, pack_documents
from vigil.llm.quality import drop_low_quality
from vigil.llm.repeated_lines import drop_repeated_lines
from vigil.llm.repeated_passages import drop_repeated_passages
from vigil.llm.tables import stored
from vigil.session import load_table


def _counted(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that look like those labelled as good."""
    return drop_low_quality(docs, load_table(spark, sf_dir, "labels"))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each line once in the whole corpus, near copies included."""
    return _counted(drop_repeated_lines(docs))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares most five-word shingles."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of 50 words or more once in the whole corpus."""
    return _counted(drop_repeated_passages(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The place of every piece of text in training sequences of 2048 tokens."""
    return pack_documents(docs, f"{os.environ['TOKENIZER_DIR']}/{VOCABULARY}")


STAGES = [
    ("quality", keep_good_quality),
    ("repeated lines", remove_repeated_lines),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in order, each stored in the shared folder before the next one reads it."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name.replace(' ', '-')}")
    return docs
