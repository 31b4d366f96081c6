"""From raw documents to training tokens, stage by stage.

Each stage takes (spark, docs, root) and returns a DataFrame. Its result is
written as Parquet before the next stage reads it, so a lost executor costs
only the work of one stage. All but the last return the columns of documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrank.llm.byte_pairs import token_digests
from adrank.llm.mixing import training_order
from adrank.llm.near_duplicates import without_near_duplicates
from adrank.llm.quality_rules import keep_good
from adrank.llm.secrets import without_secrets
from adrank.llm.tables import read, stored


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that pass the quality rules, whose cutoffs come from the table of labels."""
    return keep_good(docs, read(spark, root, "labels"))


def distinct_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return without_near_duplicates(docs)


def masked_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents with secrets masked."""
    return without_secrets(docs)


def mixed_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents in training order, each as often as the mix of sources takes it."""
    return training_order(docs)


def tokenized_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token counts and digests of the documents."""
    return token_digests(docs)


STAGES = [
    ("quality rules", good_documents),
    ("near-duplicates", distinct_documents),
    ("secret scans", masked_documents),
    ("mixing to target weights", mixed_documents),
    ("byte-level BPE", tokenized_documents),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the table of documents."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
