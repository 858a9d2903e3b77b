"""Groups of documents whose sets of word shingles have a high Jaccard similarity; no link is missed.

A set's partner may lack at most a fixed part of its shingles (its allowance).
That is used three times:

1. Over a fixed sample of all possible shingles, those that no other set holds
   are counted. A set with more of them than its allowance has no partner.
2. The shingles of the sets that are left are put in one order, rare ones first.
   A prefix just longer than the allowance must share something with that of
   any partner. Rare shingles are indexed one by one. Frequent ones are divided
   into classes, the prefix is extended by one shingle a class, and pairs
   within a class are indexed. Keys also hold a range of set sizes.
3. Sets that share a key are verified by their whole sets: first each one with
   the set of its key that has most in common with others, then only pairs that
   are not yet in one group. So a large family of copies costs about one
   comparison for each copy, not one for each pair.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from niaga.llm.components import components
from niaga.llm.documents import texts_of, with_text_columns
from niaga.session import Scratch

MIX = np.uint64(0x9E3779B97F4A7C15)
# Sets that may hold a shingle for it to count as a rare one.
RARE = 32
# Ids (8 bytes each) of sets that may have a partner, up to which every task gets them all.
SENT_IDS = 4_000_000
# Columns that hold a set's sketch.
SKETCH = ["bits_0", "bits_1", "bits_2", "bits_3"]


def mixed(*parts: np.ndarray | int) -> np.ndarray:
    """One 64-bit hash for the values at each place of the parts."""
    total = np.uint64(len(parts))
    with np.errstate(over="ignore"):
        for part in parts:
            total = (total ^ np.asarray(part).astype(np.uint64)) * MIX
            total = total ^ (total >> np.uint64(32))
    return total


def shingle_set(text: str, size: int) -> np.ndarray:
    """The distinct hashes of a text's word shingles in ascending order; A-Z count as a-z.

    Words are what ASCII white space separates. A text of fewer words than a
    shingle is one shingle, a text without words has none.
    """
    words = text.encode().lower().split()
    size, count = min(size, len(words)), max(len(words) - size + 1, 1)
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    return np.unique(mixed(*(hashes[i : i + count] for i in range(size))))


def with_shingles(docs: DataFrame, size: int, share: float, keep: list[str]) -> DataFrame:
    """``keep`` columns, the set's digest ``set``, its size ``n`` and its ``shingles`` in the lowest ``share`` of all hashes."""
    top = np.uint64(min(int(share * 2.0**64), 2**64 - 1))

    def compute(column: pa.Array) -> list[pa.Array]:
        digests, sizes, chosen = [], [], []
        for text in texts_of(column):
            found = shingle_set(text, size)
            digests.append(xxhash.xxh64_intdigest(found.tobytes()))
            sizes.append(len(found))
            chosen.append(found[: np.searchsorted(found, top, "right")])
        ends = np.append(0, np.cumsum([len(c) for c in chosen])).astype(np.int32)
        values = np.concatenate([*chosen, np.empty(0, np.uint64)]).view(np.int64)
        sets = pa.array(np.array(digests, np.uint64).view(np.int64))
        return [sets, pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(pa.array(ends), pa.array(values))]

    added = [StructField("set", LongType()), StructField("n", LongType()), StructField("shingles", ArrayType(LongType()))]
    return with_text_columns(docs, StructType(added), compute, keep=keep)


def class_pairs(shingles: np.ndarray, classes: int, needed: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs within a class of the shortest prefix that keeps a whole pair when any ``needed`` - 1 shingles go.

    The first shingle of a class adds no pair, each further one counts as one.
    """
    of = shingles % np.uint64(classes)
    counts = np.ones(len(of), np.int64)
    counts[np.unique(of, return_index=True)[1]] = 0
    end = int(np.searchsorted(np.cumsum(counts), needed)) + 1
    order = np.argsort(of[:end], kind="stable")
    of, prefix = of[order], shingles[order]
    first, second = [], []
    for apart in range(1, len(of)):
        same = of[apart:] == of[:-apart]
        if not same.any():
            break
        first.append(prefix[:-apart][same])
        second.append(prefix[apart:][same])
    return tuple(np.concatenate([*x, np.empty(0, np.uint64)]) for x in (first, second))


def prefix_keys(n: int, shared: np.ndarray, holders: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set of ``n`` shingles; two sets of enough similarity have one in common.

    ``shared`` are those of its shingles that other sets hold too, ``holders``
    the number of sets that hold each.
    """
    order = np.lexsort((shared, holders))
    shared, rare = shared[order], int((holders <= RARE).sum())
    needed = n * (100 - percent) // 100 + 1 - (n - len(shared))
    if needed <= 0:
        return np.empty(0, np.uint64)
    # Partners lie in the same range of sizes or in a neighbouring one. The width has a margin for rounding.
    width = 1.01 * 100 / percent
    size = int(math.log(n, width))
    keys = []
    for sizes in (size, size + 1):
        keys.append(mixed(shared[: min(rare, needed)], sizes))
        if rare < needed:
            classes = max(1, int(width**sizes * (100 - percent) / 200))
            keys.append(mixed(*class_pairs(shared[rare:], classes, needed - rare), sizes))
    return np.unique(np.concatenate(keys))


def sketch(shared: np.ndarray) -> np.ndarray:
    """256 bits, each telling whether an odd number of the shingles falls on it.

    Two sets differ in at least as many shingles as their sketches in bits.
    """
    odd = np.bincount((shared >> np.uint64(8)).astype(np.uint8), minlength=256) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def key_rows(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    """(key, set, n, own, sketch) from rows (set, n, shared, holders); ``own`` counts what no other set holds."""
    for batch in batches:
        sets, sizes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        shared, holders = ([x.values.to_numpy() for x in batch.column(i)] for i in (2, 3))
        shared = [s.view(np.uint64) for s in shared]
        keys = [prefix_keys(int(n), s, h, percent) for n, s, h in zip(sizes, shared, holders)]
        times = [len(k) for k in keys]
        own = sizes - np.array([len(s) for s in shared], np.int64)
        bits = np.array([sketch(s) for s in shared], np.int64).reshape(-1, len(SKETCH))
        columns = [np.concatenate([*keys, np.empty(0, np.uint64)]).view(np.int64)]
        columns += [np.repeat(x, times) for x in (sets, sizes, own, *bits.T)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["key", "set", "n", "own", *SKETCH])


def set_links(sets: DataFrame, percent: int, scratch: Scratch) -> DataFrame:
    """Edges (a, b) whose connected components are those of all pairs of enough similarity.

    ``sets`` has ``set``, ``n`` and all ``shingles`` of each set; a set may come twice.
    """
    rows = sets.select("set", F.explode("shingles").alias("shingle"))
    holders = rows.groupBy("shingle").agg(F.count("*").alias("holders")).where("holders > 1")
    shared = rows.join(holders, "shingle").groupBy("set").agg(F.collect_set(F.struct("shingle", "holders")).alias("of"))
    known = shared.join(sets.select("set", "n").distinct(), "set").select("set", "n", "of.shingle", "of.holders")
    schema = ", ".join(f"{c} long" for c in ("key", "set", "n", "own", *SKETCH))
    keys = scratch.keep(known.mapInArrow(lambda b: key_rows(b, percent), schema), "keys")

    def pairs(joined: DataFrame) -> DataFrame:
        """The pairs (a, b) of sets x and y that do not differ too much for all that is known of them."""
        differ = F.col("x.own") + F.col("y.own")
        for bits in SKETCH:
            differ += F.bit_count(F.col(f"x.{bits}").bitwiseXOR(F.col(f"y.{bits}")))
        close = differ * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent)
        ends = F.least("x.set", "y.set").alias("a"), F.greatest("x.set", "y.set").alias("b")
        return joined.where("x.set <> y.set").where(close).select(*ends).distinct()

    def verified(found: DataFrame, name: str) -> DataFrame:
        sides = [sets.select(F.col("set").alias(x), F.col("shingles").alias(f"{x}_shingles")) for x in "ab"]
        overlap = F.size(F.array_intersect("a_shingles", "b_shingles"))
        linked = overlap * (100 + percent) >= (F.size("a_shingles") + F.size("b_shingles")) * percent
        return scratch.keep(found.join(sides[0], "a").join(sides[1], "b").where(linked).select("a", "b"), name)

    # The set with the fewest shingles of its own is likely the one that the others were copied from.
    hub = F.min(F.struct("own", "set", "n", *SKETCH)).alias("hub")
    hubs = keys.groupBy("key").agg(hub, F.count("*").alias("sets")).where("sets > 1").select("key", "hub.*")
    links = verified(pairs(keys.alias("x").join(hubs.alias("y"), "key")), "first-links")

    groups = components(links, Scratch.new(sets.sparkSession, "similar-sets")).select(F.col("node").alias("set"), "root")
    placed = keys.join(groups, "set", "left").withColumn("root", F.coalesce("root", "set"))
    counted = placed.groupBy("key", "root").agg(F.count("*").alias("sets"))
    main = counted.groupBy("key").agg(F.max_by("root", "sets").alias("main"), F.count("*").alias("groups"))
    placed = scratch.keep(placed.join(main.where("groups > 1").select("key", "main"), "key"), "apart")
    apart = placed.where("root <> main").alias("x").join(placed.alias("y"), "key").where("x.root <> y.root")
    return links.union(verified(pairs(apart), "second-links"))


def similar_document_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Per row: ``doc_id``, ``n_shingles`` (its distinct shingles) and ``component_id``, the least doc_id of its group.

    Documents are linked if their sets have ``percent`` of their union in
    common, and grouped if they are linked directly or in a chain. Null, empty
    and blank texts have no shingles and are linked with nothing. A repeated row
    appears again with the same group; rows with a null doc_id are grouped, but
    never name a group. Texts may be of any length: a set travels as 8 bytes for
    each distinct shingle. Sets and shingles are told apart by 64-bit hashes. An
    empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    scratch = Scratch.new(docs.sparkSession, "similar-documents")
    # A sample half as large again as the allowance: most sets without a partner show it there.
    share = 1.5 * (100 - percent) / 100
    sets = scratch.keep(with_shingles(docs, shingle_words, share, ["doc_id"]), "sets")

    holders = sets.select("set", F.explode("shingles").alias("shingle")).groupBy("shingle")
    own = holders.agg(F.min("set").alias("set"), F.max("set").alias("last")).where("set = last")
    own = own.groupBy("set").agg(F.count("*").alias("own"))
    distinct = sets.where("n > 0").groupBy("set").agg(F.first("n").alias("n"), F.min("doc_id").alias("doc_id"))
    open_ = distinct.join(own, "set", "left").where(F.coalesce("own", F.lit(0)) * 100 <= F.col("n") * (100 - percent))
    open_ = scratch.keep(open_.select("set", "doc_id"), "open")

    # Few ids go to the texts; beyond that, texts and ids are dealt out by id.
    ids = open_.select("doc_id")
    texts = docs.select("doc_id", "text").join(F.broadcast(ids) if ids.count() <= SENT_IDS else ids, "doc_id", "left_semi")
    whole = scratch.keep(with_shingles(texts, shingle_words, 1.0, []), "whole-sets")
    groups = components(set_links(whole, percent, scratch), scratch).select(F.col("node").alias("set"), "root")

    ids = distinct.select("set", "doc_id").join(groups, "set", "left").withColumn("root", F.coalesce("root", "set"))
    ids = scratch.keep(ids, "ids")
    least = ids.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    named = ids.join(least, "root").select("set", "component_id")
    return sets.select("doc_id", "set", "n").join(named, "set", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id")
    )
