"""Scoring texts for toxicity with a factorization machine over hashed terms.

Besides a weight for each term, the model has a short vector for each, and the
product of two terms' vectors is the weight of their standing in one text. So
it learns that an insult weighs more where a group is named, which a sum of
single weights cannot express.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, repeat
from statistics import NormalDist
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from niaga.llm.documents import plain_text, text_groups, texts_of, with_text_columns


@dataclass(frozen=True)
class Settings:
    """How the model is fitted.

    ``sample_rows`` bounds the labelled documents it is fitted on, chosen by
    hash; more would not fit one task. All terms are used that go with the
    label more than chance explains: ``false_terms`` is the chance that even one
    term gets in without reason. A toxic document, being rare, counts as
    ``toxic_weight`` others.
    """

    sample_rows: int = 16_000
    hash_bits: int = 20
    false_terms: float = 0.05
    factors: int = 4
    epochs: int = 12
    batch: int = 64
    toxic_weight: float = 3.0
    rate: float = 0.1
    decay: float = 2e-4
    seed: int = 7


# Bytes of a word's beginning that make a term of their own, which its inflected forms share.
STEM = 4


def terms(texts: list[str], bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, as (text number, term), sorted: its words and their beginnings."""
    found = []
    for text in texts:
        words = set(plain_text(text).split())
        found.append([*map(crc32, words), *map(crc32, {w[:STEM] for w in words}, repeat(1))])
    sizes = np.fromiter(map(len, found), np.int64, len(found))
    hashed = np.fromiter(chain.from_iterable(found), np.int64, int(sizes.sum())) & ((1 << bits) - 1)
    keys = np.unique((np.repeat(np.arange(len(found)), sizes) << bits) | hashed)
    return keys >> bits, keys & ((1 << bits) - 1)


@dataclass
class FactorizationMachine:
    """``place`` gives each hashed term's row in ``weights`` and ``factors``; unused terms have row 0, which is zero."""

    bits: int
    place: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def margins(self, row: np.ndarray, at: np.ndarray, rows: int) -> np.ndarray:
        """The scores before the logistic function of ``rows`` texts with terms ``at`` in texts ``row``."""
        # Without any terms, bincount gives whole numbers.
        single = np.bincount(row, self.weights[at], rows).astype(float)
        for factor in self.factors.T:
            value = factor[at]
            single += 0.5 * (np.bincount(row, value, rows) ** 2 - np.bincount(row, value**2, rows))
        return self.bias + single

    def score(self, texts: list[str]) -> np.ndarray:
        row, term = terms(texts, self.bits)
        at = self.place[term]
        used = at > 0
        return 1 / (1 + np.exp(-np.clip(self.margins(row[used], at[used], len(texts)), -30, 30)))


def telling_terms(documents: list[np.ndarray], labels: np.ndarray, settings: Settings) -> np.ndarray:
    """The terms whose presence goes with the label, by the chi-squared test corrected for the number of terms."""
    size, total, toxic = 1 << settings.hash_bits, max(len(labels), 1), labels.sum()
    flat = np.concatenate([*documents, np.empty(0, np.int64)]).astype(np.int64)
    seen = np.bincount(flat, minlength=size)
    with_label = np.bincount(flat, np.repeat(labels, [len(d) for d in documents]), size)
    expected = seen * toxic / total
    spread = expected * (1 - toxic / total) * (1 - seen / total)
    statistic = np.where(spread > 0, (with_label - expected) ** 2, 0) / np.where(spread > 0, spread, 1)
    tests = max(np.count_nonzero(seen), 1)
    return np.flatnonzero(statistic > NormalDist().inv_cdf(1 - settings.false_terms / tests / 2) ** 2)


def fit(documents: list[np.ndarray], labels: np.ndarray, settings: Settings) -> FactorizationMachine:
    """Fit by adaptive gradient steps over small batches of documents, each an array of distinct hashed terms."""
    size = 1 << settings.hash_bits
    used = telling_terms(documents, labels, settings)
    place = np.zeros(size, np.int32)
    place[used] = np.arange(1, len(used) + 1)
    random = np.random.default_rng(settings.seed)
    share = np.clip(labels.mean() if len(labels) else 0.0, 1e-3, 1 - 1e-3)
    model = FactorizationMachine(
        settings.hash_bits,
        place,
        float(np.log(share / (1 - share))),
        np.zeros(len(used) + 1),
        random.normal(0, 0.01, (len(used) + 1, settings.factors)),
    )
    model.factors[0] = 0
    rows = [p[p > 0] for p in (place[d] for d in documents)]
    weight = np.where(labels > 0, settings.toxic_weight, 1.0)
    squares = np.full((len(used) + 1, settings.factors + 1), 1e-4)
    for _ in range(settings.epochs):
        order = random.permutation(len(rows))
        for start in range(0, len(order), settings.batch):
            batch = order[start : start + settings.batch]
            own = [rows[i] for i in batch]
            at = np.concatenate(own).astype(np.int64)
            row = np.repeat(np.arange(len(batch)), [len(r) for r in own])
            margin = np.clip(model.margins(row, at, len(batch)), -30, 30)
            error = (1 / (1 + np.exp(-margin)) - labels[batch]) * weight[batch] / len(batch)
            model.bias -= settings.rate * error.sum()
            touched, local = np.unique(at, return_inverse=True)
            for k in range(settings.factors + 1):
                if k == 0:
                    values, slope = model.weights, error[row]
                else:
                    values = model.factors[:, k - 1]
                    own_value = values[at]
                    slope = error[row] * (np.bincount(row, own_value, len(batch))[row] - own_value)
                gradient = np.bincount(local, slope, len(touched)) + settings.decay * values[touched]
                squares[touched, k] += gradient**2
                values[touched] -= settings.rate * gradient / np.sqrt(squares[touched, k])
    return model


def is_held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of fitting: every fifth by the checksum of its id as text; null counts as ''."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def fit_toxicity(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> FactorizationMachine:
    """Fit on at most ``settings.sample_rows`` labelled documents that are not held out.

    Rows without a label or an id teach nothing, and one toxic label decides
    for a document that has several. Without any labelled rows every text
    scores alike, below 0.5.
    """
    known = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out(F.col("doc_id")))
    sample = (
        known.groupBy("doc_id")
        .agg(F.max("toxic").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(settings.sample_rows)
    )

    def term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms([t], settings.hash_bits)[1] for t in texts_of(batch.column(0))]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            flat = np.concatenate([*found, np.empty(0, np.int64)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)), batch.column(1)], names=["terms", "label"]
            )

    def fit_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        documents, own = [], []
        for batch in batches:
            documents += [row.values.to_numpy() for row in batch.column(0)]
            own.append(batch.column(1).to_numpy())
        model = fit(documents, np.concatenate([*own, np.empty(0)]), settings)
        yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(model)], pa.binary())], names=["model"])

    # The sample has a fixed bound, so its ids may be broadcast and its terms meet in one task.
    texts = docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    hashed = texts.select("text", "label").mapInArrow(term_rows, "terms array<int>, label double")
    return pickle.loads(hashed.repartition(1).mapInArrow(fit_rows, "model binary").first()[0])


def with_toxicity(
    docs: DataFrame, model: FactorizationMachine, text: str = "text", name: str = "score", keep: list[str] | None = None
) -> DataFrame:
    """``keep`` columns (default: all) and each text's score, 0 to 1; a null text scores as an empty one."""
    sent = docs.sparkSession.sparkContext.broadcast(model)

    def compute(column: pa.Array) -> list[pa.Array]:
        scores = [sent.value.score(group) for group in text_groups(column)]
        return [pa.array(np.concatenate([*scores, np.empty(0)]))]

    return with_text_columns(docs, StructType([StructField(name, DoubleType())]), compute, text, keep)


def toxicity_scores(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """Per row: doc_id, whether it was held out of fitting, its score, and 1 where that is 0.5 or more.

    Only the text decides a score, so repeated rows score alike. An empty
    table gives an empty result; other columns are not read.
    """
    scored = with_toxicity(docs, fit_toxicity(docs, labels, settings), keep=["doc_id"])
    return scored.select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def without_toxic(docs: DataFrame, labels: DataFrame, settings: Settings = Settings()) -> DataFrame:
    """The rows of ``docs`` that score below 0.5, unchanged."""
    scored = with_toxicity(docs, fit_toxicity(docs, labels, settings), name="__toxicity")
    return scored.where("__toxicity < 0.5").select(*docs.columns)
