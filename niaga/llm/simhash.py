"""Near-duplicate groups of documents by SimHash fingerprints and a trie self-join.

Fingerprints that differ in at most ``max_bits`` bits are linked, and documents
whose fingerprints are linked directly or in a chain form a group.

Two such fingerprints, cut into ``max_bits`` + n pieces, agree on at least n of
them. So each distinct fingerprint goes to one bucket for every choice of n
pieces, and every link lies within some bucket. In a bucket the fingerprints
are the leaves of a binary trie that is joined with itself: pairs of nodes go
down together, gather differing bits, and are dropped once they have too many
or once all their leaves are already in one group. Only edges that connect a
bucket's groups leave it, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from niaga.llm.components import components
from niaga.llm.documents import texts_of, with_text_columns
from niaga.session import Scratch

SEED = 42
BITS = 64
# Fingerprints per bucket, on average, that call for keys of one more piece.
BUCKET_ROWS = 256
# Node pairs taken down the trie together.
PAIRS = 1_000_000


def fingerprint(text: str, shingle_words: int) -> int:
    """The 64-bit SimHash of a text's word shingles, with repeats; A-Z count as a-z.

    Words are what ASCII white space separates. A text of fewer words than a
    shingle is one shingle; a text without words has fingerprint 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    joined = b" ".join(words)
    ends = list(accumulate(map(len, words), lambda end, n: end + 1 + n))
    starts = [0, *(end + 1 for end in ends)]
    shingles = map(joined.__getitem__, map(slice, starts, ends[size - 1 :]))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, len(words) - size + 1)
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle_words: int, name: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) and each text's fingerprint, as a signed 64-bit integer, in column ``name``."""

    def compute(column: pa.Array) -> list[pa.Array]:
        return [pa.array([fingerprint(t, shingle_words) for t in texts_of(column)], pa.int64())]

    return with_text_columns(docs, StructType([StructField(name, LongType())]), compute, text, keep)


def bucket_keys(code: Column, max_bits: int, shared: int) -> Column:
    """One key for every choice of ``shared`` out of ``max_bits + shared`` pieces of a fingerprint."""
    pieces = max_bits + shared
    edges = [BITS * i // pieces for i in range(pieces + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    keys = []
    for number, choice in enumerate(combinations(masks, shared)):
        mask = sum(choice)
        signed = mask - (1 << BITS) if mask >> (BITS - 1) else mask
        keys.append(F.xxhash64(F.lit(number), code.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def merge_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group`` (each item's least known fellow) after linking items ``a`` with ``b``."""
    while True:
        low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
        apart = low != high
        if not apart.any():
            return group
        a, b = a[apart], b[apart]
        np.minimum.at(group, high[apart], low[apart])
        while (group[group] != group).any():
            group = group[group]


def trie_groups(bucket: np.ndarray, codes: np.ndarray, max_bits: int) -> np.ndarray:
    """For each code the place of the first code it is linked to, directly or in a chain, within its bucket.

    Both arrays are sorted by bucket and then by unsigned code; codes of a
    bucket are distinct.
    """
    n = len(codes)
    group = np.arange(n)
    near = np.flatnonzero((bucket[1:] == bucket[:-1]) & (np.bitwise_count(codes[1:] ^ codes[:-1]) <= max_bits))
    group = merge_groups(group, near, near + 1)
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1]))
    ends = np.append(starts[1:], n)
    several = ends - starts > 1
    starts, ends = starts[several], ends[several]
    stack = [(0, starts, ends, starts, ends, np.zeros(len(starts), np.int64))]
    while stack:
        depth, a, a_end, b, b_end, differ = stack.pop()
        # Leaves that already share a group need no further look.
        breaks = np.append(0, np.cumsum(group[1:] != group[:-1]))
        settled = (breaks[a] == breaks[a_end - 1]) & (breaks[b] == breaks[b_end - 1]) & (group[a] == group[b])
        a, a_end, b, b_end, differ = (x[~settled] for x in (a, a_end, b, b_end, differ))
        leaves = (a_end - a == 1) & (b_end - b == 1)
        x, y = a[leaves], b[leaves]
        linked = np.bitwise_count(codes[x] ^ codes[y]) <= max_bits
        group = merge_groups(group, x[linked], y[linked])
        a, a_end, b, b_end, differ = (x[~leaves] for x in (a, a_end, b, b_end, differ))
        if not len(a):
            continue
        if len(a) > PAIRS:
            half = len(a) // 2
            stack += [(depth, *(x[half:] for x in (a, a_end, b, b_end, differ))), (depth, *(x[:half] for x in (a, a_end, b, b_end, differ)))]
            continue
        one = np.append(0, np.cumsum((codes >> np.uint64(BITS - 1 - depth)) & np.uint64(1))).astype(np.int64)
        a_cut, b_cut = a_end - (one[a_end] - one[a]), b_end - (one[b_end] - one[b])
        same = a == b
        down = [
            (a, a_cut, b, b_cut, differ),
            (a_cut, a_end, b_cut, b_end, differ),
            (a, a_cut, b_cut, b_end, differ + 1),
            tuple(x[~same] for x in (a_cut, a_end, b, b_cut, differ + 1)),
        ]
        a, a_end, b, b_end, differ = (np.concatenate(x) for x in zip(*down))
        open_ = (a < a_end) & (b < b_end) & (differ <= max_bits) & ~((a == b) & (a_end - a == 1))
        stack.append((depth + 1, *(x[open_] for x in (a, a_end, b, b_end, differ))))
    return group


def bucket_edges(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Edges (a, b) that connect each bucket's groups, from rows (key, code) sorted by key."""
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def edges(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        key, code = (np.concatenate(x) for x in zip(*parts))
        order = np.lexsort((code, key))
        key, code = key[order], code[order]
        group = trie_groups(key, code, max_bits)
        linked = np.flatnonzero(group != np.arange(len(group)))
        ends = np.unique(np.stack([code[linked], code[group[linked]]]), axis=1).view(np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ends[0]), pa.array(ends[1])], names=["a", "b"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key, code = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)
        # The last bucket of a batch may go on in the next one.
        whole = int(np.searchsorted(key, key[-1]))
        if whole or held and held[-1][0][-1] != key[0]:
            yield edges([*held, (key[:whole], code[:whole])])
            held = []
        held.append((key[whole:], code[whole:]))
    if held:
        yield edges(held)


def linked_codes(codes: DataFrame, max_bits: int) -> DataFrame:
    """Edges (a, b) whose connected components are those of all codes at most ``max_bits`` apart.

    ``codes`` has one column of distinct 64-bit integers. More codes get keys
    of more pieces, which keeps buckets small; any number of pieces finds
    every link.
    """
    name, shared = codes.columns[0], 1
    total = codes.count()
    while total >> (BITS * shared // (max_bits + shared)) > BUCKET_ROWS and shared < 4:
        shared += 1
    keyed = codes.select(F.explode(bucket_keys(F.col(name), max_bits, shared)).alias("key"), F.col(name).alias("code"))
    dealt = keyed.repartition("key").sortWithinPartitions("key")
    return dealt.mapInArrow(lambda batches: bucket_edges(batches, max_bits), "a long, b long")


def group_codes(rows: DataFrame, code: str, item: str, max_bits: int, scratch: Scratch) -> DataFrame:
    """Each distinct ``code`` with ``first_item``, the least ``item`` of its group of linked codes."""
    firsts = scratch.keep(rows.groupBy(code).agg(F.min(item).alias("first_item")), "codes")
    edges = scratch.keep(linked_codes(firsts.select(code), max_bits), "links")
    roots = components(edges, scratch).withColumnRenamed("node", code)
    rooted = scratch.keep(firsts.join(roots, code), "rooted")
    least = scratch.keep(rooted.groupBy("root").agg(F.min("first_item").alias("group_item")), "least-items")
    grouped = rooted.join(least, "root").select(code, "group_item")
    return scratch.keep(
        firsts.join(grouped, code, "left").select(code, F.coalesce("group_item", "first_item").alias("first_item")),
        "groups",
    )


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Per row: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``, the least doc_id of its group.

    Null and empty texts have fingerprint 0 and are grouped like any others.
    A repeated row appears again with the same group; rows with a null doc_id
    are grouped, but never name a group unless all its ids are null. An empty
    table gives an empty result. Other columns of ``docs`` are not read.
    """
    scratch = Scratch.new(docs.sparkSession, "near-duplicates")
    prints = scratch.keep(with_fingerprint(docs, shingle_words, "code", keep=["doc_id"]), "fingerprints")
    groups = group_codes(prints, "code", "doc_id", max_bits, scratch)
    return prints.join(groups, "code").select(
        "doc_id",
        F.lpad(F.lower(F.hex("code")), 16, "0").alias("fingerprint"),
        F.col("first_item").alias("component_id"),
    )


def one_per_group(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row for each group of near duplicates: that of the least doc_id.

    Rows that share both doc_id and text count as one. A group whose ids are
    all null keeps one row too.
    """
    scratch = Scratch.new(docs.sparkSession, "near-duplicates")
    key = F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "text").cast("binary"))
    rows = docs.select("doc_id", "text", key.alias("key"))
    prints = scratch.keep(with_fingerprint(rows, shingle_words, "code", keep=["doc_id", "key"]), "fingerprints")
    items = prints.select("code", F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key").alias("item"))
    groups = group_codes(items, "code", "item", max_bits, scratch)
    kept = scratch.keep(groups.select(F.col("first_item.key").alias("__key")).distinct(), "kept")
    # The join deals rows out by the key, so that removing repeated rows moves no text again.
    return docs.withColumn("__key", key).join(kept, "__key", "left_semi").dropDuplicates(["__key"]).select(*docs.columns)
