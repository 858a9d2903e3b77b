"""Vocabulary divergence, importance draws and similar groups equal brute force on built rows."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from niaga.llm.divergence import skyband, source_divergence
from niaga.llm.jaccard import similar_document_groups
from niaga.llm.resampling import importance_draw

SCHEMA = "doc_id long, text string, lang string, source string, n long, set long, rank int"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, near copies, ties, nulls, a hot source and columns named like results."""
    draw = random.Random(6)
    words = ["Über", "the", "The", "漢字", "a1b", "x-y", "tea", "milk", "rain", "sun", "wind", "tree", "ét", "zo", "ka", "mu"]
    made = []
    for i in range(120):
        text = " ".join(draw.choices(words, k=draw.choice([3, 5, 8, 30, 60])))
        made.append((text, draw.choice(["en", "de", None]), draw.choice(["a", "a", "a", "b", "é", ""])))
    base = " ".join(f"w{i}" for i in range(100)).split()
    for i in range(60):  # A family of near copies, some of which differ too much from all others.
        copy = list(base)
        for at in draw.sample(range(100), draw.choice([0, 1, 1, 2, 3, 6])):
            copy[at] = f"new{i}x{at}"
        made.append((" ".join(copy[draw.choice([0, 0, 9]) :]), "en", "a"))
    made += [(None, "en", "b"), ("", None, None), (" \t\n", "fr", "only"), ("one two", "en", "b"), ("ONE\ttwo", "en", "b"),
             ("one two three four five", "en", "b"), (" ".join(f"long{i}" for i in range(20_000)), "en", "long")]
    made += [made[130], made[130]]
    return [(i, *row, 1, 2, 3) for i, row in enumerate(made)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame([*rows, rows[3]], SCHEMA).repartition(5)


def test_skyband_keeps_whatever_fewer_than_k_dominate():
    draw = np.random.default_rng(5)
    group, whole, term = draw.integers(0, 30, 1500), draw.integers(0, 30, 1500), draw.permutation(1500)
    dominated = [((group >= g) & (whole <= w) & (term < t)).sum() for g, w, t in zip(group, whole, term)]
    assert sorted(skyband(group, whole, term, 4)) == np.flatnonzero(np.array(dominated) < 4).tolist()


def test_divergence(spark, rows, docs):
    uses, holders = defaultdict(Counter), defaultdict(Counter)
    for _, text, lang, source, *_ in [*rows, rows[3]]:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(text))
        uses[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    expected = []
    for lang in holders:
        kept = [t for t, n in holders[lang].items() if n >= 5]
        sources = {source: counts for (of, source), counts in uses.items() if of == lang}

        def shares(counts):
            total = sum(counts[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // total for t in kept}

        whole, own = shares(sum(sources.values(), Counter())), {s: shares(c) for s, c in sources.items()}
        for source, p in own.items():
            parts = {
                "pair": [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in own.items() if other != source],
                "term": [(p[t] - whole[t], t) for t in kept if sources[source][t] and p[t] > whole[t]],
            }
            for part, found in parts.items():
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                ranked = enumerate(found[: 4 if part == "term" else None], 1)
                expected += [(lang, source, part, item, value, rank) for rank, (value, item) in ranked]
    assert Counter(map(tuple, source_divergence(docs, min_docs=5, top=4).collect())) == Counter(expected)
    assert source_divergence(docs.limit(0)).count() == 0
    assert {r.part for r in source_divergence(docs, min_docs=10_000).collect()} == {"pair"}


def test_importance_draw(spark, rows, docs):
    benchmark = [("tea milk tea milk rain",), (None,), ("",)]
    target = spark.createDataFrame(benchmark, "text string")

    def features(text):
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))
        runs = words + [" ".join(pair) for pair in zip(words, words[1:])]
        return len(words), [zlib.crc32(run.encode()) % 500 for run in runs]

    table = [*rows, rows[3]]
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([r[1] for r in table], [r[0] for r in benchmark]))
    gains = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    scored = []
    for doc_id, text, *_ in table:
        words, found = features(text)
        weight = sum(gains[b] for b in found) // len(found) if found else 0
        chance = (int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        scored.append((words >= 20, doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(chance)))))
    fit = sorted((r for r in scored if r[0]), key=lambda r: (-r[4], r[1]))
    ranks = {r[1]: i for i, r in enumerate(fit[: 25 * len(fit) // 100], 1)}
    drawn = importance_draw(docs, target, buckets=500)
    assert Counter(map(tuple, drawn.collect())) == Counter((*r[1:], ranks.get(r[1])) for r in scored)
    assert importance_draw(docs.limit(0), target).count() == 0
    assert importance_draw(docs, target.limit(0)).count() == len(table)


@pytest.mark.parametrize("percent", [80, 60])
def test_similar_groups(rows, docs, percent):
    sets = {}
    for doc_id, text, *_ in rows:
        words = lower(text).encode().split()
        sets[doc_id] = {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            if group[a] != group[b]:
                group[a] = group[b] = min(group[a], group[b])
                changed = True
    found = Counter(map(tuple, similar_document_groups(docs, percent=percent).collect()))
    assert found == Counter((r[0], len(sets[r[0]]), group[r[0]]) for r in [*rows, rows[3]])
    assert similar_document_groups(docs.limit(0)).count() == 0
