"""Finding benchmark passages in documents by greedy string tiling.

Word windows that a document and a benchmark item share, found by running
Karp-Rabin hashes, seed common runs of words. The longest run whose words are
all unmarked is marked as a tile, again and again. An item counts as contained
if tiles cover enough of it, in whatever order the document has them.
"""

from __future__ import annotations

import heapq
import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, IntegerType, StructField, StructType

from niaga.llm.documents import plain_text, text_groups

BASE = np.uint64(0x9E3779B97F4A7C15)
# Benchmark text that is sent to the executors at once; a larger benchmark is applied in blocks.
BLOCK_BYTES = 16_000_000


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The Karp-Rabin hash of every window of ``size`` words."""
    count = max(0, len(words) - size + 1)
    hashes = np.zeros(count, np.uint64)
    for i in range(size):
        hashes = hashes * BASE + words[i : i + count]
    return hashes


def tile(places: list[tuple[int, int]], size: int) -> list[tuple[int, int, int]]:
    """Tiles (place in document, place in item, words) from the places where windows of ``size`` words agree."""
    agreed = set(places)
    runs = []
    for d, i in agreed:
        if (d - 1, i - 1) not in agreed:
            length = size
            while (d + length - size + 1, i + length - size + 1) in agreed:
                length += 1
            runs.append((-length, d, i))
    heapq.heapify(runs)
    in_document: set[int] = set()
    in_item: set[int] = set()
    tiles = []
    while runs:
        length, d, i = heapq.heappop(runs)
        free = [d + k not in in_document and i + k not in in_item for k in range(-length)]
        if all(free):
            tiles.append((d, i, -length))
            in_document.update(range(d, d - length))
            in_item.update(range(i, i - length))
            continue
        start = None
        for k, is_free in enumerate([*free, False]):
            if is_free and start is None:
                start = k
            elif not is_free and start is not None:
                if k - start >= size:
                    heapq.heappush(runs, (start - k, d + start, i + start))
                start = None
    return tiles


@dataclass
class Passages:
    """Benchmark items as word numbers, with a sorted index of their window hashes for each window size."""

    items: list[np.ndarray]
    numbers: dict[bytes, int]
    index: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]

    @classmethod
    def of(cls, texts: list[str | None], seed_words: int) -> "Passages":
        numbers: dict[bytes, int] = {}
        items = [
            np.array([numbers.setdefault(w, len(numbers) + 1) for w in plain_text(t or "").split()], np.uint64)
            for t in texts
        ]
        windows: dict[int, list] = {}
        for number, words in enumerate(items):
            size = min(seed_words, len(words))
            if size:
                hashes = window_hashes(words, size)
                windows.setdefault(size, []).append((hashes, np.full(len(hashes), number), np.arange(len(hashes))))
        index = {}
        for size, parts in windows.items():
            hashes, item, place = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(hashes, kind="stable")
            index[size] = hashes[order], item[order], place[order]
        return cls(items, numbers, index)

    def find(self, texts: list[str], least_share: float) -> list[tuple[int, int, int, int]]:
        """(text, item, tiles, words covered) for every item of which a text holds ``least_share`` or more."""
        numbered = []
        for text in texts:
            words = plain_text(text).split()
            numbered += [np.fromiter(map(self.numbers.get, words, repeat(0)), np.uint64, len(words)), [0]]
        words = np.concatenate([np.asarray(x, np.uint64) for x in numbered]) if numbered else np.empty(0, np.uint64)
        starts = np.cumsum([0, *(len(x) for x in numbered)])[:-1:2]
        unknown = np.append(0, np.cumsum(words == 0))
        found = []
        for size, (hashes, item, place) in self.index.items():
            known = np.flatnonzero(unknown[size:] == unknown[:-size])
            seeds = window_hashes(words, size)[known]
            low, high = np.searchsorted(hashes, seeds), np.searchsorted(hashes, seeds, "right")
            shared = high > low
            places: dict[tuple[int, int], list[tuple[int, int]]] = {}
            for at, a, b in zip(known[shared].tolist(), low[shared].tolist(), high[shared].tolist()):
                text = int(np.searchsorted(starts, at, "right")) - 1
                for i in range(a, b):
                    number, start = int(item[i]), int(place[i])
                    if np.array_equal(words[at : at + size], self.items[number][start : start + size]):
                        places.setdefault((text, number), []).append((at, start))
            for (text, number), pairs in places.items():
                total = len(self.items[number])
                tiles = tile(pairs, size)
                covered = sum(length for _, _, length in tiles)
                if covered >= least_share * total:
                    found.append((text, number, len(tiles), covered))
        return sorted(found)


def _blocks(benchmark: DataFrame) -> list[DataFrame]:
    """The benchmark in parts whose texts are small enough to send to every executor."""
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    count = math.ceil(size / BLOCK_BYTES) or 1
    return [benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == i) for i in range(count)]


def contained_passages(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, least_share: float = 0.8
) -> DataFrame:
    """One row for each document and benchmark item it holds: doc_id, item_id, tiles, covered_words, item_words, share.

    Tiles have ``seed_words`` words or more (an item shorter than that must
    stand in the document whole) and together cover ``least_share`` of the
    item. Words are runs of letters, digits and non-ASCII characters, A-Z as
    a-z. Null or empty texts and items without words match nothing; repeated
    documents and items are each reported; an empty table gives no rows.
    """
    sc = docs.sparkSession.sparkContext
    own = docs.select("doc_id", F.col("text").cast("string"))
    items = benchmark.select("item_id", F.col("text").cast("string"))
    counts = [StructField(name, IntegerType()) for name in ("tiles", "covered_words", "item_words")]
    schema = StructType([own.schema["doc_id"], items.schema["item_id"], *counts, StructField("share", DoubleType())])
    arrow = to_arrow_schema(schema)

    def search(block: DataFrame) -> DataFrame:
        rows = block.collect()
        sent = sc.broadcast((Passages.of([r.text for r in rows], seed_words), [r.item_id for r in rows]))

        def run(batches):
            passages, ids = sent.value
            for batch in batches:
                done, out = 0, []
                for group in text_groups(batch.column(1)):
                    for text, item, tiles, covered in passages.find(group, least_share):
                        words = len(passages.items[item])
                        out.append((batch.column(0)[done + text].as_py(), ids[item], tiles, covered, words, covered / words))
                    done += len(group)
                columns = list(zip(*out)) or [()] * len(arrow)
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, arrow)], schema=arrow)

        return own.mapInArrow(run, schema)

    first, *rest = map(search, _blocks(items))
    for part in rest:
        first = first.union(part)
    return first


def without_passages(
    docs: DataFrame, benchmark: DataFrame, seed_words: int = 5, least_share: float = 0.8
) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item, unchanged; see ``contained_passages``."""
    sc = docs.sparkSession.sparkContext
    at = docs.columns.index("text")
    for block in _blocks(benchmark.select("item_id", F.col("text").cast("string"))):
        sent = sc.broadcast(Passages.of([r.text for r in block.collect()], seed_words))

        def run(batches, sent=sent):
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                done = 0
                for group in text_groups(batch.column(at)):
                    keep[[done + found[0] for found in sent.value.find(group, least_share)]] = False
                    done += len(group)
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
