"""From raw documents to token ids: filter, deduplicate, decontaminate, sanitise, encode.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which is written
as Parquet to the cluster's shared folder and read again by the next stage.  All
but the last return the columns of ``docs``.  The stages handle null and empty
texts, repeated rows and extra columns as their operators' docstrings say.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from matchup_analytics.llm.bpe import VOCABULARY_FILE, encode_documents
from matchup_analytics.llm.decontamination import drop_contaminated
from matchup_analytics.llm.jaccard_join import keep_one_of_each
from matchup_analytics.llm.personal_data import sanitise
from matchup_analytics.llm.repetition import keep_clean
from matchup_analytics.session import stage_table
from matchup_analytics.sources.tables import read_table


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops repetitive and garbled documents."""
    return keep_clean(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 % of its five-word shingles."""
    return keep_one_of_each(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that contain benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def remove_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data, and terms that disclose it, inside the texts."""
    return sanitise(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id and the token ids of the whole text."""
    return encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE))


STAGES = [
    ("quality rules", apply_quality_rules),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("personal data", remove_personal_data),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies all stages to the documents of a folder and returns the token ids."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_table(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
