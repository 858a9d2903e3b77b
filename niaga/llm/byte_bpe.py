"""Byte-level BPE encoding as a tree reduction, and decoding.

BPE token sequences form a monoid: two encoded halves of a byte string join
into the encoding of the whole. A sequence is the encoding of its bytes
exactly when every two neighbouring tokens are the encoding of theirs, so a
join only re-encodes a window around the seam and widens it until the tokens
just outside agree with their new neighbours. Halves are encoded recursively.
"""

from __future__ import annotations

import base64
from array import array
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from niaga.llm.documents import texts_of, with_text_columns

# The pattern the published rank files were trained with; each match is encoded by itself.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words, parts of words of at most SHORT bytes, and token pairs that a worker remembers.
REMEMBERED = 400_000
SHORT = 8
UNKNOWN = 1 << 40


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a file of base64 token and rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class ByteBpe:
    """Encodes texts by token ranks (the lowest rank merges first) and decodes token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks, self.pattern = ranks, pattern
        self.words: dict[str, bytes | None] = {}
        self.parts: dict[bytes, tuple[int, ...]] = {}
        self.seams: dict[tuple[int, int], tuple[int, ...]] = {}

    def __reduce__(self):
        return ByteBpe, (self.ranks, self.pattern)

    @cached_property
    def split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    def merge(self, data: bytes) -> tuple[int, ...]:
        """The encoding of a byte string, merging its best pair at a time."""
        ranks, parts = self.ranks, [data[i : i + 1] for i in range(len(data))]
        found = [ranks.get(a + b, UNKNOWN) for a, b in zip(parts, parts[1:])]
        while found and (best := min(found)) != UNKNOWN:
            at = found.index(best)
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
            del found[at]
            if at:
                found[at - 1] = ranks.get(parts[at - 1] + parts[at], UNKNOWN)
            if at < len(found):
                found[at] = ranks.get(parts[at] + parts[at + 1], UNKNOWN)
        return tuple([ranks[p] for p in parts])

    def seam(self, left: int, right: int) -> tuple[int, ...]:
        """The encoding of two tokens' bytes. Its first token is ``left`` only if the two may stand side by side."""
        known = self.seams.get((left, right))
        if known is None:
            known = self.seams[left, right] = self.merge(self.tokens[left] + self.tokens[right])
        return known

    def join(self, left: tuple[int, ...], right: tuple[int, ...]) -> tuple[int, ...]:
        """The encoding of two encoded byte strings put together."""
        i = j = 1
        seam = self.seams.get((left[-1], right[0])) or self.seam(left[-1], right[0])
        if seam[0] == left[-1]:
            return left + right
        while True:
            left_holds = i >= len(left) or self.seam(left[-i - 1], seam[0])[0] == left[-i - 1]
            right_holds = j >= len(right) or self.seam(seam[-1], right[j])[0] == seam[-1]
            if left_holds and right_holds:
                return left[:-i] + seam + right[j:]
            i, j = i * (1 if left_holds else 2), j * (1 if right_holds else 2)
            i, j = min(i, len(left)), min(j, len(right))
            seam = self.merge(b"".join([self.tokens[t] for t in left[-i:] + right[:j]]))

    def encode_bytes(self, data: bytes) -> tuple[int, ...]:
        if len(data) == 1:
            return (self.ranks[data],)
        middle = len(data) // 2
        left, right = data[:middle], data[middle:]
        encoded = self.join(
            self.parts.get(left) or self.encode_bytes(left), self.parts.get(right) or self.encode_bytes(right)
        )
        if len(data) <= SHORT:
            self.parts[data] = encoded
        return encoded

    def encode_match(self, match: str) -> tuple[int, ...]:
        """A match that is itself a token is that token, even where merging would not reach it."""
        data = match.encode()
        whole = self.ranks.get(data)
        return self.encode_bytes(data) if whole is None else (whole,)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        return tuple(chain.from_iterable(map(self.encode_match, self.split(piece))))

    def word(self, word: str) -> bytes | None:
        """The packed tokens of a space and the word after it; None if the pattern may not cut at that space."""
        if not word or word[0].isspace() or word[-1].isspace():
            return None
        tokens = self.encode_match(" " + word) if word.isalpha() else self.encode_piece(" " + word)
        return array("i", tokens).tobytes()

    def encode(self, text: str) -> bytes:
        """The token ids of a text, packed as 32-bit integers; special tokens are not recognised.

        The pattern never joins what stands before and after a single space
        between words, so each word is encoded once and looked up from then on.
        """
        first, *words = text.split(" ")
        known = self.words
        for memory in (known, self.parts, self.seams):
            if len(memory) > REMEMBERED:
                memory.clear()
        for new in set(words).difference(known):
            known[new] = self.word(new)
        found = list(map(known.__getitem__, words))
        if None in found or first[-1:].isspace() or (words and not first):
            return array("i", self.encode_piece(text)).tobytes()
        return array("i", self.encode_piece(first)).tobytes() + b"".join(found)

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of token ids; concatenation is associative, so one pass serves for the whole tree."""
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(
    docs: DataFrame,
    ranks_file: str,
    pattern: str = SPLIT_PATTERN,
    text: str = "text",
    keep: list[str] | None = None,
    check: bool = False,
) -> DataFrame:
    """``keep`` columns (default: all) and ``token_ids``, each text's tokens.

    With ``check``, column ``decoded`` has the bytes these tokens decode to.

    Null and empty texts have no tokens. Repeated rows are encoded each on
    their own, an empty table gives an empty result, and a column already
    named ``token_ids`` is replaced.
    """
    bpe = docs.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_file), pattern))

    def compute(column: pa.Array) -> list[pa.Array]:
        encoded = [bpe.value.encode(text) for text in texts_of(column)]
        ends = np.cumsum([0, *map(len, encoded)]) // 4
        values = np.frombuffer(b"".join(encoded), np.int32)
        columns = [pa.LargeListArray.from_arrays(pa.array(ends, pa.int64()), pa.array(values))]
        if check:
            columns.append(pa.array([bpe.value.decode(memoryview(ids).cast("i")) for ids in encoded], pa.binary()))
        return columns

    added = [StructField("token_ids", ArrayType(IntegerType())), StructField("decoded", BinaryType())]
    return with_text_columns(docs, StructType(added[: 1 + check]), compute, text, keep)


def decode_ids(df: DataFrame, ranks_file: str, ids: str = "token_ids", into: str = "decoded") -> DataFrame:
    """``df`` with the bytes of its token ids in column ``into``; null ids decode to no bytes."""
    bpe = df.sparkSession.sparkContext.broadcast(ByteBpe(read_ranks(ranks_file)))
    keep = [c for c in df.columns if c != into]
    schema = StructType([df.schema[c] for c in keep] + [StructField(into, BinaryType())])
    arrow = to_arrow_schema(schema)

    def run(batches):
        for batch in batches:
            decoded = [bpe.value.decode(row.as_py() or ()) for row in batch.column(keep.index(ids))]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in range(len(keep))), pa.array(decoded, pa.binary())], schema=arrow
            )

    return df.select(*keep).mapInArrow(run, schema)


def round_trip(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Per document, the number of tokens and digests of the ids and of the text decoded from them."""
    coded = encode_texts(docs, ranks_file, keep=["doc_id"], check=True)
    return coded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
