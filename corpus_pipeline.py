"""From raw documents to token ids in five stages.

Toxic documents go, one of each group of near duplicates stays, documents that
hold benchmark passages go, secrets are replaced in the texts, and what is left
is encoded. ``run`` applies the stages to a folder of tables; each result is
written to the shared checkpoint folder and read again by the next stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from niaga.llm import byte_bpe, decontamination, secrets, simhash, toxicity
from niaga.llm.jobs import RANKS, tokenizer_file
from niaga.session import Scratch
from niaga.sources.tables import table_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.without_toxic(docs, spark.read.parquet(table_path(sf_dir, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return simhash.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontamination.without_passages(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return secrets.without_secrets(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, lang, source, the token ids, their number, and whether they decode to the text."""
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256).alias("digest")
    texts = docs.select("doc_id", "lang", "source", "text", digest)
    decoded = byte_bpe.encode_texts(
        texts, tokenizer_file(RANKS), keep=["doc_id", "lang", "source", "digest"], check=True
    )
    return decoded.select(
        "doc_id",
        "lang",
        "source",
        "token_ids",
        F.size("token_ids").cast("long").alias("n_tokens"),
        (F.sha2("decoded", 256) == F.col("digest")).alias("decodes"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The token ids of all documents that pass the stages."""
    scratch = Scratch.new(spark, "corpus")
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    last = None
    for name, stage in STAGES:
        docs = scratch.keep(stage(spark, docs, sf_dir), name)
        if last:
            scratch.drop(last)
        last = name
    return docs
