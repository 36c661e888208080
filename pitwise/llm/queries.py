"""The corpus operators applied to whole tables, with the parameters that production uses.

Each function takes the session and the folder of the tables and returns one row
for each document, page or match.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwise.llm.exact_dedup import exact_duplicates
from pitwise.llm.exact_search import exact_nearest, whole_numbers
from pitwise.llm.line_dedup import repeated_lines
from pitwise.llm.mixing import mix_plan
from pitwise.llm.neighbours import nearest_neighbours
from pitwise.llm.packing import pack_documents
from pitwise.llm.ranked_search import best_documents
from pitwise.llm.simhash_dedup import near_duplicate_groups
from pitwise.llm.token_counts import count_tokens
from pitwise.llm.substring_dedup import drop_repeated_passages
from pitwise.llm.toxicity import fit_toxicity, score_toxicity
from pitwise.llm.url_filter import judge_urls

#: Host, path and verdict of each rule.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]

#: Longest sequence that the model reads, and the token that ends a document.
SEQUENCE_TOKENS = 1024
END_ID = 2

#: Scores from which a document counts as toxic.
TOXIC_FROM = 0.7


def tokenizer_file() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def _documents(spark: SparkSession, tables: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/documents.parquet")


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Host, path, deciding rule and verdict of every page."""
    return judge_urls(spark.read.parquet(f"{tables}/pages.parquet"), URL_RULES)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences."""
    return pack_documents(_documents(spark, tables), tokenizer_file(), END_ID, SEQUENCE_TOKENS)


def held_out(doc_id: str = "doc_id"):
    """True for the third of the documents whose labels are kept for testing."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learnt from labels that are not held out."""
    docs = _documents(spark, tables)
    labels = spark.read.parquet(f"{tables}/labels.parquet").where(~held_out())
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    predicted = (F.col("score") >= TOXIC_FROM).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted"), "offending")


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_documents(spark, tables), shingle_words=4, max_bits=4)
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document goes into a mix of the sources by weight."""
    return mix_plan(_documents(spark, tables), weights=(3, 1, 2), share=1.5, most_copies=2)


def exact_copies(spark: SparkSession, tables: str) -> DataFrame:
    """Which document stays of each group of equal texts."""
    return exact_duplicates(_documents(spark, tables))


def token_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a sequence."""
    return count_tokens(_documents(spark, tables), tokenizer_file()).withColumn("over_limit", F.col("n_tokens") > SEQUENCE_TOKENS)


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """Words of every document that stay when passages of 50 words from earlier documents go."""
    left = drop_repeated_passages(_documents(spark, tables), window=50)
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def line_repeats(spark: SparkSession, tables: str) -> DataFrame:
    """Lines of every document that repeat, or nearly repeat, an earlier line."""
    return repeated_lines(_documents(spark, tables), similarity=0.8)


def best_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 5 nearest vectors, exactly, of every fiftieth vector, by whole-number components."""
    vectors = spark.read.parquet(f"{tables}/embeddings.parquet").withColumn("vector", whole_numbers("embedding", 256))
    return exact_nearest(vectors, F.col("vec_id") % 50 == 0, k=5)


def benchmark_matches(spark: SparkSession, tables: str) -> DataFrame:
    """The 50 documents that match the text of each benchmark item best."""
    return best_documents(_documents(spark, tables), spark.read.parquet(f"{tables}/benchmark.parquet"), k=50)
