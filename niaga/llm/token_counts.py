"""Counting a text's subword tokens by rank-synchronous merging over ragged arrays.

A text is cut into pre-tokens that no vocabulary piece crosses. Many distinct
pre-tokens then lie end to end in one array of symbols. Each step finds every
pre-token's best-ranked pair of neighbours and merges it, in all pre-tokens at
once; what is left when no pair can merge is the number of tokens.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from niaga.llm.documents import text_groups, with_text_columns

SPACE = "▁"
NO_PAIR = np.iinfo(np.int32).max
# Distinct pre-tokens merged together, and remembered by a worker.
MERGED_TOGETHER = 40_000
REMEMBERED = 1_000_000
# Characters from which a pre-token is merged by itself: text without spaces may be one of any length.
LONG = 1_000
UNITS = re.compile(" +[^ ]*")


@dataclass
class PieceVocabulary:
    """Mergeable pairs of a BPE piece vocabulary with byte fallback.

    Pairs are sorted by ``keys`` (left symbol * ``symbols`` + right symbol);
    ``rank`` and ``merged`` belong to the pair at the same place. ``alone``
    marks pairs whose merged piece may at once join a piece of an equal or
    better rank, so that only the leftmost one may merge in a step.
    """

    symbols: int
    letters: np.ndarray
    keys: np.ndarray
    rank: np.ndarray
    merged: np.ndarray
    alone: np.ndarray
    space_block: int = 0

    @classmethod
    def from_pieces(cls, scores: dict[str, float]) -> "PieceVocabulary":
        """A vocabulary of normal pieces with their scores; the highest score merges first."""
        ids = {piece: i for i, piece in enumerate(scores)}
        for letter in sorted({c for piece in scores for c in piece} - ids.keys()):
            ids[letter] = len(ids)
        order = {s: i for i, s in enumerate(sorted(set(scores.values()), reverse=True))}
        rank_of = {piece: order[score] for piece, score in scores.items()}
        symbols = len(ids) + 1
        pairs, early = [], set()
        for piece, rank in rank_of.items():
            for cut in range(1, len(piece)):
                left, right = piece[:cut], piece[cut:]
                if left in ids and right in ids:
                    pairs.append((ids[left] * symbols + ids[right], rank, ids[piece]))
                    early.update(part for part in (left, right) if rank <= rank_of.get(part, -1))
        pairs.sort()
        keys, rank, merged = (np.array(x) for x in zip(*pairs)) if pairs else (np.empty(0, int),) * 3
        letters = np.full(0x110000, symbols - 1, np.int32)
        for piece, i in ids.items():
            if len(piece) == 1:
                letters[ord(piece)] = i
        letters[ord(" ")] = letters[ord(SPACE)]
        flags = np.zeros(symbols, bool)
        flags[[ids[piece] for piece in early]] = True
        end = [NO_PAIR]
        vocabulary = cls(
            symbols,
            letters,
            np.append(keys, np.iinfo(np.int64).max).astype(np.int64),
            np.append(rank, end).astype(np.int32),
            np.append(merged, [0]).astype(np.int32),
            np.append(flags[merged.astype(int)], [False]),
        )
        # The longest piece of spaces takes the first spaces of a longer run whole.
        longest = max((len(p) for p in scores if set(p) == {SPACE}), default=0)
        if longest > 1 and vocabulary.count([" " * longest])[0] == 1:
            vocabulary.space_block = longest
        return vocabulary

    @classmethod
    def load(cls, model_file: str) -> "PieceVocabulary":
        """Read the pieces of a SentencePiece BPE model whose text normalisation only marks spaces."""
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        special = (model.is_byte, model.is_control, model.is_unknown)
        return cls.from_pieces(
            {
                model.id_to_piece(i): model.get_score(i)
                for i in range(model.get_piece_size())
                if not any(kind(i) for kind in special)
            }
        )

    def pair_places(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Where each (left, right) pair stands in ``keys``; pairs that cannot merge get the last place."""
        wanted = left.astype(np.int64) * self.symbols + right
        place = np.searchsorted(self.keys, wanted)
        return np.where(self.keys[place] == wanted, place, len(self.keys) - 1)

    def count(self, sequences: list[str]) -> np.ndarray:
        """Tokens of each non-empty character sequence, all merged together."""
        lengths = np.fromiter(map(len, sequences), np.int64, len(sequences))
        codes = np.frombuffer("".join(sequences).encode("utf-32-le"), np.uint32)
        symbol = self.letters[codes]
        starts = np.cumsum(lengths) - lengths
        # A letter without a piece never merges and stands for each of its bytes.
        fallback = (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        totals = np.add.reduceat(np.where(symbol == self.symbols - 1, fallback, 0), starts)
        owner = np.repeat(np.arange(len(sequences)), lengths)
        none = len(self.keys) - 1
        place = np.full(len(symbol), none)
        place[:-1] = np.where(owner[1:] == owner[:-1], self.pair_places(symbol[:-1], symbol[1:]), none)
        while len(symbol):
            rank = self.rank[place]
            first = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
            best = np.minimum.reduceat(rank, first)
            sizes = np.diff(np.append(first, len(symbol)))
            ended = best == NO_PAIR
            if ended.any():
                totals[owner[first[ended]]] += sizes[ended]
                stay = np.repeat(~ended, sizes)
                symbol, owner, place, rank = symbol[stay], owner[stay], place[stay], rank[stay]
                best, sizes = best[~ended], sizes[~ended]
                if not len(symbol):
                    break
            hits = np.flatnonzero(rank == np.repeat(best, sizes))
            # Of overlapping hits every second one merges, from the left.
            run = np.append(True, np.diff(hits) != 1)
            at = np.arange(len(hits))
            take = (at - np.maximum.accumulate(np.where(run, at, 0))) % 2 == 0
            leftmost = np.append(True, np.diff(owner[hits]) != 0)
            hits = hits[take & (leftmost | ~self.alone[place[hits]])]
            symbol[hits] = self.merged[place[hits]]
            stay = np.ones(len(symbol), bool)
            stay[hits + 1] = False
            symbol, owner, place = symbol[stay], owner[stay], place[stay]
            now = hits - np.arange(len(hits))
            changed = np.concatenate([now, now[now > 0] - 1])
            after = np.minimum(changed + 1, len(symbol) - 1)
            joined = (owner[changed] == owner[after]) & (after > changed)
            place[changed] = np.where(joined, self.pair_places(symbol[changed], symbol[after]), none)
        return totals

    def count_long(self, sequence: str) -> int:
        """Tokens of one long sequence, merged in the same order as by ``count``.

        Symbols keep their places and know their neighbours, and pairs wait by
        rank, so a step touches only the pairs that it merges.
        """
        codes = np.frombuffer(sequence.encode("utf-32-le"), np.uint32)
        symbol, end, none = self.letters[codes], len(codes), len(self.keys) - 1
        fallback = (codes > 0x7F).astype(np.int64) + (codes > 0x7FF) + (codes > 0xFFFF)
        total = end + int(fallback[symbol == self.symbols - 1].sum())
        before, after = np.arange(-1, end - 1), np.arange(1, end + 1)
        place = np.full(end, none)
        waiting: dict[int, list[int]] = {}
        ranks: list[int] = []

        def look(at: np.ndarray) -> None:
            """Let the pairs that begin at these places wait."""
            right = after[at]
            place[at] = np.where(right < end, self.pair_places(symbol[at], symbol[np.minimum(right, end - 1)]), none)
            for i, rank in zip(at.tolist(), self.rank[place[at]].tolist()):
                if rank == NO_PAIR:
                    continue
                if rank not in waiting:
                    waiting[rank] = []
                    heappush(ranks, rank)
                heappush(waiting[rank], i)

        look(np.arange(end))
        while ranks:
            rank = ranks[0]
            if not waiting[rank]:
                del waiting[heappop(ranks)]
                continue
            first = waiting[rank][0]
            if self.rank[place[first]] != rank:
                heappop(waiting[rank])
                continue
            if self.alone[place[first]]:
                at = np.array([heappop(waiting[rank])])
            else:
                at = np.unique(waiting[rank])
                at = at[self.rank[place[at]] == rank]
                run = np.append(True, after[at[:-1]] != at[1:])
                order = np.arange(len(at))
                take = (order - np.maximum.accumulate(np.where(run, order, 0))) % 2 == 0
                take &= ~self.alone[place[at]]
                waiting[rank] = at[~take].tolist()
                at = at[take]
            gone = after[at]
            symbol[at] = self.merged[place[at]]
            place[gone] = none
            after[at] = after[gone]
            follows = after[at] < end
            before[after[at][follows]] = at[follows]
            total -= len(at)
            left = before[at]
            look(np.unique(np.append(at, left[left >= 0])))
        return total

    def units(self, text: str) -> list[str]:
        """Pre-tokens: each run of spaces with the letters after it; single words come without their space."""
        if not text:
            return []
        text = text.replace(SPACE, " ")
        if "  " not in text and text[0] != " " and text[-1] != " ":
            return text.split(" ")
        found = UNITS.findall(" " + text)
        block = self.space_block
        if not block:
            return found
        cut = []
        for unit in found:
            spaces = len(unit) - len(unit.lstrip(" "))
            whole = max(0, (spaces - 1) // block)
            cut += [" " * block] * whole + [unit[whole * block :]]
        return cut


class TokenCounter:
    """Counts tokens of texts and remembers the counts of pre-tokens it has seen."""

    def __init__(self, vocabulary: PieceVocabulary):
        self.vocabulary, self.known = vocabulary, {}

    def count(self, texts: list[str]) -> list[int]:
        units = [self.vocabulary.units(text) for text in texts]
        if len(self.known) > REMEMBERED:
            self.known.clear()
        new = list(set().union(*units).difference(self.known))
        new.sort(key=len)
        while new and len(new[-1]) > LONG:
            unit = new.pop()
            self.known[unit] = self.vocabulary.count_long(unit if unit[0] == " " else " " + unit)
        for i in range(0, len(new), MERGED_TOGETHER):
            part = new[i : i + MERGED_TOGETHER]
            counts = self.vocabulary.count([u if u[0] == " " else " " + u for u in part])
            self.known.update(zip(part, counts.tolist()))
        return [sum(map(self.known.__getitem__, found)) for found in units]


COUNTS = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])


def count_tokens(docs: DataFrame, model_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) with each text's UTF-8 length and number of tokens.

    ``model_file`` is a SentencePiece BPE model with byte fallback; no begin
    or end token is counted. Null and empty texts have 0 bytes and 0 tokens.
    Rows that repeat are counted each on their own; an empty table gives an
    empty result. Columns named ``n_bytes`` or ``n_tokens`` are replaced.
    """
    vocabulary = docs.sparkSession.sparkContext.broadcast(PieceVocabulary.load(model_file))
    counters: list[TokenCounter] = []

    def compute(column: pa.Array) -> list[pa.Array]:
        if not counters:
            counters.append(TokenCounter(vocabulary.value))
        n_bytes, n_tokens = [], []
        for group in text_groups(column):
            n_bytes += [len(t.encode()) for t in group]
            n_tokens += counters[0].count(group)
        return [pa.array(n_bytes, pa.int64()), pa.array(n_tokens, pa.int64())]

    return with_text_columns(docs, COUNTS, compute, text, keep)


def token_budget(docs: DataFrame, model_file: str, limit: int) -> DataFrame:
    """Per document, its tokens and whether they exceed a context window of ``limit`` tokens."""
    return count_tokens(docs, model_file, keep=["doc_id"]).withColumn("over_limit", F.col("n_tokens") > limit)
