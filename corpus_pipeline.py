"""From raw documents to token ids: one pass of the corpus preparation.

Each stage takes the documents its predecessor kept, with the columns of ``documents``, and is written to the
session's shared folder before the next one reads it. The last stage returns token ids.
"""

from __future__ import annotations

import secrets

from pyspark.sql import DataFrame, SparkSession

from agriprice.llm import jaccard_join, language_id, mixing, surrogates, tokens
from agriprice.llm.chunks import stored

KEY_SETTING = "spark.agriprice.surrogateKey"


def identify_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in no recognised language."""
    return language_id.keep_known_languages(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return jaccard_join.keep_one_of_each(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put surrogates in place of personal data and credentials.

    Whoever knows the key can undo them, so it is a setting; without it, every run draws a key that nobody gets to know.
    """
    return surrogates.anonymise(docs, spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32))


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Draw the sources' documents by their target weights; a document drawn twice has two rows."""
    return mixing.take_mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    return tokens.encode_documents(docs, tokens.word_vocabulary())


STAGES = [
    ("language identification", identify_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mixing", mix_to_weights),
    ("token encoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), "pipeline")
    return docs
