"""Prepare a text corpus for training, from raw documents to token ids.

Each stage takes the documents that the one before kept, and its result is written as
Parquet before the next one reads it, so a run can be resumed from any stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidemark.llm.jaccard_join import without_near_duplicates
from tidemark.llm.language_id import UNDETERMINED, fit_language_model, language_of
from tidemark.llm.piece_tokenizer import encode_documents
from tidemark.llm.repeated_text import without_repeats
from tidemark.llm.shared import stored
from tidemark.llm.source_mixing import sample_mixture


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose language can't be told: those without letters, and those between two languages."""
    found = language_of(docs["text"], fit_language_model(docs))
    return docs.where((found["lang_pred"] != UNDETERMINED) & ~found["ambiguous"])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document already has."""
    return without_repeats(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents so that no source, language or kind of text dominates."""
    return sample_mixture(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every remaining document."""
    return encode_documents(docs)


STAGES = [
    ("language ID", keep_known_languages),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("suffix-array dedup", cut_repeated_passages),
    ("source mixing", mix_sources),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` of a folder; returns the last stage's result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "pipeline")
    return docs
