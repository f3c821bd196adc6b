"""Prepares a document table for training: quality, duplicates, source mix, tokens.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, data_dir)``
and works on everything the one before it kept; ``run`` stores each step's
result before the next one reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm.byte_pairs import token_ids
from matchform.llm.common import staged, word_count
from matchform.llm.exact_dedup import mark_duplicates
from matchform.llm.mixing import mix_documents, repeated
from matchform.llm.ngram_quality import quality_scores
from matchform.llm.queries import MIX_WEIGHTS, trusted_documents
from matchform.llm.simhash import near_duplicates
from matchform.sources.tables import read_table


def without(docs: DataFrame, unwanted: DataFrame) -> DataFrame:
    """Documents whose id isn't among the unwanted; those without an id stay.

    The list grows with the documents, so it is never broadcast.
    """
    return docs.join(unwanted.select(F.col("doc_id").alias("unwanted_id")).hint("merge"), F.col("doc_id") == F.col("unwanted_id"), "left_anti")


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of trusted text finds far out of the ordinary."""
    return without(docs, quality_scores(docs, trusted_documents(spark, data_dir)).where("not accepted"))


def distinct_texts(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of several equal texts, the one with the smallest id."""
    return without(docs, mark_duplicates(docs, keep=["doc_id"]).where("not duplicate.kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of near-duplicates, the one with the smallest id."""
    return without(docs, near_duplicates(docs, keep=["doc_id"]).where("doc_id != near.component_id"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each source to its target share of all words; a document may come up to three times or not at all."""
    return repeated(mix_documents(docs, word_count("text"), MIX_WEIGHTS))


def tokenized(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, packed as little-endian unsigned 32-bit integers."""
    tokens = docs.select("doc_id", "lang", "source", token_ids(spark, "text").alias("token_ids"))
    return tokens.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("quality", good_quality),
    ("exact_duplicates", distinct_texts),
    ("near_duplicates", distinct_contents),
    ("source_mix", mixed_sources),
    ("tokens", tokenized),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, data_dir), f"pipeline-{name}")
    return docs
