"""The corpus operators applied to a folder of tables; each job takes (spark, root) and returns a DataFrame.

Tokenizer files are looked for in ``tokenizers``, by default the folder that
the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm import (
    byte_bpe,
    code_search,
    decontamination,
    divergence,
    jaccard,
    licences,
    pii,
    resampling,
    secrets,
    simhash,
    token_counts,
    toxicity,
    warc,
)
from niaga.sources.tables import table_path

PIECES = "piece_bpe_32k.model"
RANKS = "byte_bpe_multi_50k.tiktoken"
# Tokens that fit the context window of the models trained on the corpus.
CONTEXT_TOKENS = 4096
# Every so many rows one serves as a query of the neighbour search.
QUERY_EVERY = 20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def document_token_counts(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Tokens of every document and whether it exceeds the context window."""
    return token_counts.token_budget(_table(spark, root, "documents"), tokenizer_file(PIECES, tokenizers), CONTEXT_TOKENS)


def document_secrets(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(_table(spark, root, "documents"), ledger)


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """All web pages written to WARC archives and read back."""
    return warc.page_records(_table(spark, root, "pages"))


def document_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return simhash.near_duplicate_groups(_table(spark, root, "documents"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity score of every document."""
    return toxicity.toxicity_scores(_table(spark, root, "documents"), _table(spark, root, "labels"))


def vector_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The nearest vectors, by sign codes, of every twentieth vector."""
    codes = code_search.sign_codes(_table(spark, root, "embeddings"))
    return code_search.nearest_codes(codes, codes.where(F.col("vec_id") % QUERY_EVERY == 0))


def document_encoding(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to byte-level tokens and decoded again."""
    return byte_bpe.round_trip(_table(spark, root, "documents"), tokenizer_file(RANKS, tokenizers))


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items that documents contain."""
    return decontamination.contained_passages(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def document_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document."""
    return pii.personal_data_report(_table(spark, root, "documents"))


def document_licences(spark: SparkSession, root: str) -> DataFrame:
    """Licence statements of every document."""
    return licences.licence_statements(_table(spark, root, "documents"), keep=["doc_id"])


def vocabulary_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's vocabulary lies from its language's other sources, and the terms that it over-uses."""
    return divergence.source_divergence(_table(spark, root, "documents"))


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """A weighted draw of the documents that resemble the benchmark texts."""
    return resampling.importance_draw(_table(spark, root, "documents"), _table(spark, root, "benchmark"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share four fifths of their word shingles."""
    return jaccard.similar_document_groups(_table(spark, root, "documents"))
