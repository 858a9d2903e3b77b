"""Places of pattern matches in texts, as column expressions."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,kind:string,end:int>"
PLACE = "struct<start:int,end:int,match:string>"
# Elements of an array that are worked on together.
BLOCK = 256


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, leftmost first and without overlap, that ``accepts`` are spans of this ``kind``.

    A changed rule gets a new ``version``.
    """

    kind: str
    pattern: str
    accepts: Callable[[Column], Column] | None = None
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, where the value is computed once however often it is used."""
    return F.transform(F.array(value), use)[0]


def in_blocks(values: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` applied to each ``BLOCK`` neighbouring elements of an array that is not empty."""
    last = F.floor((F.size(values) - 1) / BLOCK).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: use(F.slice(values, i * BLOCK + 1, BLOCK)))


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each element the combination of all up to it: sums or maxima of whole numbers from 0.

    An array that grows by one element is copied each time, so only short ones
    grow here: those of a block, and that of the blocks' ends.
    """

    def short(block: Column) -> Column:
        def step(done: Column, x: Column) -> Column:
            last = combine(done["last"], x)
            return F.struct(last.alias("last"), F.concat(done["all"], F.array(last)).alias("all"))

        nothing = F.struct(F.lit(0).alias("last"), F.array().cast("array<int>").alias("all"))
        return F.aggregate(block, nothing, step, lambda done: done["all"])

    def joined(blocks: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), short(F.transform(blocks, lambda b: F.element_at(b, -1))))
        return F.flatten(
            F.zip_with(blocks, F.slice(ends, 1, F.size(blocks)), lambda b, end: F.transform(b, lambda x: combine(end, x)))
        )

    return let(values, lambda v: F.when(F.size(v) > 0, let(in_blocks(v, short), joined)).otherwise(v))


def places(text: Column, matches: Column, pattern: str) -> Column:
    """Start, end (exclusive, in characters) and text of each of a text's ``matches`` of ``pattern``."""

    def found(matched: Column) -> Column:
        gaps = F.slice(F.transform(F.split(text, pattern, -1), F.length), 1, F.size(matched))
        ends = running(F.zip_with(matched, gaps, lambda m, gap: gap + F.length(m)), Column.__add__)
        return F.zip_with(
            matched, ends, lambda m, end: F.struct((end - F.length(m)).alias("start"), end.alias("end"), m.alias("match"))
        )

    return F.when(F.size(matches) > 0, let(matches, found)).otherwise(F.array().cast(f"array<{PLACE}>"))


def _rule_spans(rule: Rule, rank: int, text: Column, matches: Column) -> Column:
    found = places(text, matches, rule.pattern)
    if rule.accepts:
        found = F.filter(found, lambda p: rule.accepts(p["match"]))
    rank, kind = F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind")
    return F.transform(found, lambda p: F.struct(p["start"].alias("start"), rank, kind, p["end"].alias("end")))


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def with_spans(df: DataFrame, rules: list[Rule], text: str, name: str, wanted: str | None = None) -> DataFrame:
    """``df`` with the spans of all rules in array column ``name``, by start and then in the rules' order.

    With ``wanted``, a column of rule keys, a row is searched for those rules only.
    """
    own = df.columns
    matches = {}
    for i, rule in enumerate(rules):
        found = F.regexp_extract_all(F.col(text), F.lit(rule.pattern), F.lit(0))
        if wanted:
            found = F.when(F.array_contains(wanted, rule.key), found).otherwise(F.array().cast("array<string>"))
        matches[f"__matches_{i}"] = found
    df = df.withColumns(matches)
    spans = [_rule_spans(rule, i, F.col(text), F.col(f"__matches_{i}")) for i, rule in enumerate(rules)]
    return df.select(*own, F.array_sort(F.concat(*spans)).cast(f"array<{SPAN}>").alias(name))


def written(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ","
    )


def span_report(df: DataFrame, spans: str, base: list[str]) -> DataFrame:
    """doc_id, the number of spans of each ``base`` kind, a digest of these spans, and all spans written out."""
    of_base = F.filter(spans, lambda s: s["kind"].isin(base))
    return df.select(
        "doc_id",
        *[count_kind(F.col(spans), kind).alias(f"n_{kind}") for kind in base],
        F.sha2(written(of_base).cast("binary"), 256).alias("base_sha256"),
        written(F.col(spans)).alias("spans"),
    )
