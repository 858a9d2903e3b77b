"""How the vocabulary of each source differs from its language and from the other sources.

A term is a run of letters (any non-ASCII character counts as one), with A-Z in
lower case. Each language keeps the terms that enough of its documents hold. A
group (a source within a language) and the language as a whole give each kept
term a share in billionths, smoothed by ``SMOOTHING`` extra occurrences.

The most over-used terms of a group are found before the shares are known. A
term of higher count in the group and lower count in the language, and earlier
in UTF-8 order, always ranks ahead. So each partition keeps the terms that fewer
than k others beat in all three ways (its k-skyband), the skybands of all
partitions are merged in the same way, and only what is left is ranked exactly.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from niaga.llm.documents import texts_of
from niaga.session import Scratch

SCALE = 1_000_000_000
SMOOTHING = 5
# Letters stay, A-Z in lower case, and so do all bytes of non-ASCII characters; the rest separates terms.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))
# Distinct terms that a task counts before it sends them on.
HELD_TERMS = 500_000
# Terms compared with the skyband at a time.
BLOCK = 512
# Term rows, and cells of the table of shares, that one task of the comparison of sources holds.
TERM_ROWS = 200_000
CELLS = 4_000_000


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs) from rows (lang, source, text); a term may come several times."""
    counts: dict[tuple[str, str], tuple[Counter, Counter]] = defaultdict(lambda: (Counter(), Counter()))

    def rows() -> Iterator[pa.RecordBatch]:
        for (lang, source), (uses, docs) in counts.items():
            if uses:
                columns = [pa.array([x] * len(uses), pa.string()) for x in (lang, source)]
                terms = pa.array(uses, pa.binary()).cast(pa.string())
                numbers = [pa.array(x, pa.int64()) for x in (uses.values(), [docs[t] for t in uses])]
                yield pa.RecordBatch.from_arrays([*columns, terms, *numbers], names=["lang", "source", "term", "n", "docs"])
        counts.clear()

    for batch in batches:
        for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), texts_of(batch.column(2))):
            uses, docs = counts[lang, source]
            terms = text.encode().translate(LETTERS).split()
            uses.update(terms)
            docs.update(set(terms))
        if sum(len(uses) for uses, _ in counts.values()) > HELD_TERMS:
            yield from rows()
    yield from rows()


def skyband(group: np.ndarray, whole: np.ndarray, term: np.ndarray, k: int) -> np.ndarray:
    """Places of the items that fewer than ``k`` others dominate.

    An item dominates those with no higher ``group``, no lower ``whole`` and a
    higher ``term`` (distinct). It is enough to count the dominators that were
    kept themselves: whoever has k dominators has k of them in the skyband.
    """
    order = np.lexsort((term, whole, -group))
    whole, term = whole[order], term[order]
    kept = np.empty(0, np.int64)
    for start in range(0, len(order), BLOCK):
        block = np.arange(start, min(start + BLOCK, len(order)))
        rivals = np.append(kept, block)
        ahead = (whole[rivals] <= whole[block, None]) & (term[rivals] < term[block, None]) & (rivals < block[:, None])
        kept = np.append(kept, block[ahead.sum(axis=1) < k])
    return order[kept]


def keep_skybands(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """The k-skyband of each group, from rows (lang, source, term, n, lang_n) sorted by lang and source."""
    held: pa.Table | None = None

    def reduced(table: pa.Table) -> pa.Table:
        place = np.empty(len(table), np.int64)
        place[pc.sort_indices(table["term"]).to_numpy()] = np.arange(len(table))
        return table.take(np.sort(skyband(table["n"].to_numpy(), table["lang_n"].to_numpy(), place, k)))

    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        keys = [pc.rank(table[c], tiebreaker="dense").to_numpy() for c in ("lang", "source")]
        starts = np.flatnonzero(np.append(True, (keys[0][1:] != keys[0][:-1]) | (keys[1][1:] != keys[1][:-1])))
        for start, end in zip(starts, np.append(starts[1:], len(table))):
            part = table.slice(start, end - start)
            if held is not None and all(held[c][0] == part[c][0] for c in ("lang", "source")):
                part = pa.concat_tables([held, part])
            elif held is not None:
                yield from held.combine_chunks().to_batches()
            held = reduced(part)
    if held is not None:
        yield from held.combine_chunks().to_batches()


def share(n: str | Column, total: str, terms: str) -> Column:
    """A term's smoothed share in billionths, rounded down, plus one; exact at any count."""
    wide = "decimal(38,0)"
    n = F.col(n) if isinstance(n, str) else n
    top = ((n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")).cast(wide)
    return F.call_function("div", top, (F.col(total) + SMOOTHING * F.col(terms)).cast(wide)) + 1


def source_distances(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Per language and ordered pair of its sources (``source``, ``item``), the summed difference of their shares.

    ``shares`` has (lang, source, term, p) for the terms that a source uses,
    ``groups`` (lang, source, unused), the share that a source gives any other
    kept term. Terms are dealt out in parts; each part compares all sources of
    a language over its own terms, and only sums leave it.
    """
    parts = 8 + shares.count() // TERM_ROWS
    terms = shares.withColumn("part", F.pmod(F.xxhash64("term"), F.lit(parts)))
    sides = groups.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))).withColumn("part", F.col("part").cast("long"))

    def compare(used: pa.Table, sources: pa.Table) -> pa.Table:
        names = sources["source"].combine_chunks()
        sums = np.zeros((len(names), len(names)), np.int64)
        if len(used) and len(names):
            coded = used["term"].combine_chunks().dictionary_encode()
            column, row = coded.indices.to_numpy(), pc.index_in(used["source"], names).to_numpy()
            unused, p = sources["unused"].to_numpy(), used["p"].to_numpy()
            step = max(1, CELLS // len(names))
            for start in range(0, len(coded.dictionary), step):
                here = (column >= start) & (column < start + step)
                table = np.repeat(unused[:, None], min(step, len(coded.dictionary) - start), axis=1)
                table[row[here], column[here] - start] = p[here]
                for i in range(len(names)):
                    sums[i] += np.abs(table - table[i]).sum(axis=1)
        a, b = np.nonzero(sums)
        lang = (sources if len(sources) else used)["lang"][0].as_py()
        return pa.table({"lang": pa.array([lang] * len(a), pa.string()), "source": names.take(a), "item": names.take(b), "value": sums[a, b]})

    compared = terms.groupBy("lang", "part").cogroup(sides.groupBy("lang", "part")).applyInArrow(
        compare, "lang string, source string, item string, value long"
    )
    return compared.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def source_divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """How far each source's use of words lies from its language's other sources, and by which terms.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``. Part
    ``pair`` has every other source of the language, by the sum over all kept
    terms of the difference in share. Part ``term`` has the ``top`` terms whose
    share exceeds the language's most. Equal values rank by item in UTF-8 order.

    Null ``lang``, ``source`` and ``text`` count as empty, repeated rows each
    count, texts may be of any length, and an empty table gives no rows. A
    language without kept terms has pairs of value 0. Other columns are not read.
    """
    scratch = Scratch.new(docs.sparkSession, "divergence")
    filled = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    found = filled.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
    counts = scratch.keep(
        found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "counts"
    )
    of_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
    kept = scratch.keep(counts.drop("docs").join(of_lang.where(F.col("docs") >= min_docs).drop("docs"), ["lang", "term"]), "kept")

    langs = kept.groupBy("lang", "term").agg(F.first("lang_n").alias("lang_n"))
    langs = langs.groupBy("lang").agg(F.count("term").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = kept.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = filled.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    groups = scratch.keep(groups.fillna(0, ["total", "terms", "lang_total"]), "groups")

    used = groups.where("terms > 0").withColumn("unused", share(F.lit(0), "total", "terms"))
    shares = kept.join(used, ["lang", "source"]).select("lang", "source", "term", share("n", "total", "terms").alias("p"))
    pairs = groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source <> item")
    pairs = pairs.join(source_distances(shares, used.select("lang", "source", "unused")), ["lang", "source", "item"], "left")
    pairs = pairs.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))

    rows = kept.select("lang", "source", "term", "n", "lang_n")
    best = rows.sortWithinPartitions("lang", "source").mapInArrow(lambda b: keep_skybands(b, top), rows.schema)
    merged = best.repartition("lang", "source").sortWithinPartitions("lang", "source")
    merged = merged.mapInArrow(lambda b: keep_skybands(b, top), rows.schema)
    over = merged.join(groups, ["lang", "source"]).select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        (share("n", "total", "terms") - share("lang_n", "lang_total", "terms")).alias("value"),
    )

    place = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = over.where("value > 0").withColumn("rank", place).where(F.col("rank") <= top)
    return pairs.withColumn("rank", place).unionByName(ranked)
