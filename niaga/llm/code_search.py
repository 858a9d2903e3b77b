"""Exact nearest neighbours of binary codes by incremental multi-index hashing.

Codes of 64 bits are indexed by each of their eight bytes. A search first looks
at codes that share a byte with the query, then at those with a byte one bit
away, and so on. After radius r every code not yet seen differs in r + 1 bits
or more of each byte, so the search ends once the k-th verified distance is
below 8 (r + 1).
"""

from __future__ import annotations

import math
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SEGMENTS = 8
# Codes indexed, and queries answered, by one task.
CODES_TOGETHER = 200_000
QUERIES_TOGETHER = 500
MASKS = [np.flatnonzero(np.bitwise_count(np.arange(256, dtype=np.uint8)) == r).astype(np.uint8) for r in range(9)]


def sign_codes(vectors: DataFrame, item: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``item`` and ``code``, with a bit for each positive component of vectors of up to 64; null vectors have none."""
    bits = F.transform(F.col(vector), lambda x, i: F.when(x > 0, F.call_function("shiftleft", F.lit(1).cast("long"), i)).otherwise(F.lit(0).cast("long")))
    code = F.aggregate(bits, F.lit(0).cast("long"), lambda done, bit: done.bitwiseOR(bit))
    long = F.raise_error(F.lit("a vector has more than 64 components"))
    return (
        vectors.where(F.col(vector).isNotNull() & F.col(item).isNotNull())
        .select(item, F.when(F.size(vector) <= 64, code).otherwise(long.cast("long")).alias("code"))
    )


class CodeIndex:
    """Codes, in the order of their items, with a list of places for each value of each byte."""

    def __init__(self, codes: np.ndarray):
        self.codes = codes.view(np.uint64)

    @cached_property
    def places(self) -> list[tuple[np.ndarray, np.ndarray]]:
        segments = self.codes.view(np.uint8).reshape(-1, SEGMENTS)
        orders = [np.argsort(segments[:, i], kind="stable") for i in range(SEGMENTS)]
        counts = [np.bincount(segments[:, i], minlength=256) for i in range(SEGMENTS)]
        return [(order, np.append(0, np.cumsum(count))) for order, count in zip(orders, counts)]

    def nearest(self, query: np.uint64, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and distances of the ``k`` nearest codes; of equally near ones the first count."""
        parts = np.array([query]).view(np.uint8)
        seen = np.zeros(len(self.codes), bool)
        places, distances = np.empty(0, np.int64), np.empty(0, np.int64)
        for radius, masks in enumerate(MASKS):
            reached = np.zeros(len(self.codes), bool)
            for part, (order, starts) in zip(parts, self.places):
                for value in (masks ^ part).tolist():
                    reached[order[starts[value] : starts[value + 1]]] = True
            new = np.flatnonzero(reached & ~seen)
            seen |= reached
            places = np.append(places, new)
            distances = np.append(distances, np.bitwise_count(self.codes[new] ^ query))
            best = np.lexsort((places, distances))[:k]
            places, distances = places[best], distances[best]
            if len(places) == k and distances[-1] < SEGMENTS * (radius + 1):
                break
        return places, distances


def nearest_codes(items: DataFrame, queries: DataFrame, k: int = 10, item: str = "vec_id") -> DataFrame:
    """For each query its ``k`` nearest other items: ``item``, ``rank`` from 1, ``neighbour`` and ``distance`` in bits.

    Both tables have columns ``item`` and ``code``. Equally near items rank by
    their id, and a query is not its own neighbour. Rows with a null id or code
    are left out, and repeated rows count once. With fewer than ``k`` other
    items all are returned. Queries are taken in blocks against blocks of all
    items, each pair of blocks in a task of its own.
    """
    known = items.where(F.col(item).isNotNull() & F.col("code").isNotNull()).select(F.col(item).alias("id"), "code").distinct()
    # More items of one code than a query can return are never needed.
    order = Window.partitionBy("code").orderBy("id")
    known = known.withColumn("place", F.row_number().over(order)).where(F.col("place") <= k + 1).drop("place")
    asked = queries.where(F.col(item).isNotNull() & F.col("code").isNotNull()).select(F.col(item).alias("id"), "code").distinct()
    code_blocks = math.ceil(items.count() / CODES_TOGETHER) or 1
    query_blocks = math.ceil(asked.count() / QUERIES_TOGETHER) or 1

    def number(blocks: int):
        return F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")

    def every(blocks: int):
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    known = known.withColumn("code_block", number(code_blocks)).withColumn("query_block", every(query_blocks))
    asked = asked.withColumn("query_block", number(query_blocks)).withColumn("code_block", every(code_blocks))

    def search(own: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values("id")
        ids, index = own["id"].to_numpy(), CodeIndex(own["code"].to_numpy())
        found = [pd.DataFrame({"query": [], "neighbour": [], "distance": []}, dtype="int64")]
        for query, code in zip(wanted["id"], wanted["code"].to_numpy().view(np.uint64)):
            places, distances = index.nearest(code, k + 1)
            found.append(pd.DataFrame({"query": query, "neighbour": ids[places], "distance": distances.astype("int64")}))
        return pd.concat(found)

    cell = ["code_block", "query_block"]
    near = known.groupBy(*cell).cogroup(asked.groupBy(*cell)).applyInPandas(search, "query long, neighbour long, distance long")
    ranked = Window.partitionBy("query").orderBy("distance", "neighbour")
    return (
        near.where("query <> neighbour")
        .withColumn("rank", F.row_number().over(ranked))
        .where(F.col("rank") <= k)
        .select(F.col("query").alias(item), "rank", "neighbour", "distance")
    )
