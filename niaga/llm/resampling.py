"""Drawing documents that resemble a target collection, by importance weights over hashed word n-grams.

Each run of 1 to ``longest`` words is a feature; its bucket is the CRC-32 of its
words joined by spaces. A table of 256 bytes turns a text's UTF-8 into lower
case and blanks what separates words. The checksum of a run is carried on from
that of the run one word shorter, so no n-gram is ever put together. Counters
add up the buckets of a task, and Spark those of all tasks.

A bucket's gain is the log ratio of its smoothed shares in target and source. A
document's weight is the mean gain of its features, and Gumbel noise, fixed by
a seed and the document's id, turns taking the highest scores into a weighted
draw without replacement.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from niaga.llm.documents import plain_text, texts_of, with_text_columns
from niaga.session import Scratch

# Gains, weights and scores are whole thousandths.
UNIT = 1000


def feature_buckets(words: list[bytes], longest: int, buckets: int) -> np.ndarray:
    """The bucket of every run of 1 to ``longest`` words, repeats included."""
    found, seeds = [], [0] * len(words)
    for length in range(1, min(longest, len(words)) + 1):
        if length > 1:
            seeds = map(crc32, repeat(b" "), seeds)
        seeds = list(map(crc32, words[length - 1 :], seeds))
        found.append(np.array(seeds, np.int64))
    return np.concatenate(found) % buckets if found else np.empty(0, np.int64)


def bucket_counts(docs: DataFrame, longest: int, buckets: int) -> Counter:
    """How many features of all texts fall into each bucket: at most ``buckets`` numbers."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text in texts_of(batch.column(0)):
                counts.update(feature_buckets(plain_text(text).split(), longest, buckets).tolist())
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (counts, counts.values())], names=["bucket", "n"])

    counted = docs.select(docs["text"].cast("string")).mapInArrow(count, "bucket long, n long")
    return Counter({r.bucket: r.n for r in counted.groupBy("bucket").agg(F.sum("n").alias("n")).collect()})


def bucket_gains(source: Counter, target: Counter, buckets: int) -> np.ndarray:
    """The log ratio of each bucket's smoothed share in ``target`` to that in ``source``, rounded down."""
    from_source, from_target = float(source.total() + buckets), float(target.total() + buckets)
    ratios = ((target[b] + 1.0) * from_source / ((source[b] + 1.0) * from_target) for b in range(buckets))
    return np.array([math.floor(UNIT * math.log(x)) for x in ratios], np.int64)


def importance_draw(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 25,
    min_words: int = 20,
    longest: int = 2,
    buckets: int = 10_000,
    seed: int = 7,
) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` and, if drawn, its ``rank`` from 1.

    ``percent`` of the documents with ``min_words`` words or more are drawn, the
    highest scores first and, among equal ones, the smaller doc_id. A null or
    empty text has no features and weight 0. Texts may be of any length. A
    repeated row counts and may be drawn again; a null doc_id takes the noise of
    an empty one. An empty table gives an empty result, an empty target equal
    shares for all buckets. Other columns are not read.
    """
    scratch = Scratch.new(docs.sparkSession, "resampling")
    gains = bucket_gains(bucket_counts(docs, longest, buckets), bucket_counts(target, longest, buckets), buckets)

    def weigh(column: pa.Array) -> list[pa.Array]:
        rows = []
        for text in texts_of(column):
            words = plain_text(text).split()
            found = feature_buckets(words, longest, buckets)
            rows.append((len(words), len(found), int(gains[found].sum()) // len(found) if len(found) else 0))
        return [pa.array(x, pa.int64()) for x in (zip(*rows) if rows else ([], [], []))]

    added = StructType([StructField(c, LongType()) for c in ("n_words", "n_features", "weight")])
    drawn_by = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(drawn_by.cast("binary"), 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-UNIT * F.log(-F.log(chance)))
    weighed = with_text_columns(docs, added, weigh, keep=["doc_id"]).withColumn("score", F.col("weight") + noise)
    scored = scratch.keep(weighed.withColumn("fit", F.col("n_words") >= min_words), "scores")

    # Scores are whole numbers of a narrow range: however many documents there are, they share some ten thousand values.
    per_score = scored.where("fit").groupBy("score").agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy(F.desc("score"))) - F.col("n")
    ahead = per_score.select("score", F.lit(True).alias("fit"), before.alias("ahead"))
    draw = scored.where("fit").count() * percent // 100
    place = F.col("ahead") + F.row_number().over(Window.partitionBy("fit", "score").orderBy(F.col("doc_id").asc_nulls_last()))
    ranked = scored.join(ahead, ["fit", "score"], "left").withColumn("rank", place.cast("long"))
    return ranked.select("doc_id", "n_features", "weight", "score", F.when(F.col("rank") <= draw, F.col("rank")).alias("rank"))
