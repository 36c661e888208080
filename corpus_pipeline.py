"""Prepares the documents for training: filter, deduplicate, mix, pack.

Each stage takes the session, the documents that the stage before it left and the
folder of the other tables.  Between stages the documents are written and read
again, so that a stage starts from stored rows and can be repeated on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwise.llm.exact_dedup import drop_exact_duplicates
from pitwise.llm.mixing import mix_sources
from pitwise.llm.packing import pack_documents
from pitwise.llm.queries import END_ID, SEQUENCE_TOKENS, TOXIC_FROM, tokenizer_file
from pitwise.llm.shared import stored
from pitwise.llm.simhash_dedup import drop_near_duplicates
from pitwise.llm.toxicity import drop_toxic, fit_toxicity


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier, fitted on the labelled ones, doesn't call toxic."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return drop_toxic(docs, fit_toxicity(docs, labels), TOXIC_FROM)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close SimHash fingerprints."""
    return drop_near_duplicates(docs, shingle_words=4, max_bits=4)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The sources mixed by weight; documents of small sources may come twice."""
    return mix_sources(docs, weights=(3, 1, 2), share=1.5, most_copies=2)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(docs, tokenizer_file(), END_ID, SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", without_toxic),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
