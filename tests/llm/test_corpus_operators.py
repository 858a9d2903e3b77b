"""Near duplicates, benchmark passages, licences, toxicity, archives and neighbours on built rows."""

import random

import numpy as np

from niaga.llm import toxicity
from niaga.llm.code_search import nearest_codes
from niaga.llm.decontamination import contained_passages, without_passages
from niaga.llm.licences import evaluate, scan
from niaga.llm.simhash import near_duplicate_groups, one_per_group, trie_groups
from niaga.llm.warc import archive_pages, read_archives


def test_trie_groups_equal_brute_force():
    draw = np.random.default_rng(1)
    base = draw.integers(0, 2**63, 30, dtype=np.uint64)
    flipped = [base ^ (np.uint64(1) << draw.integers(0, 64, 30, dtype=np.uint64)) for _ in range(12)]
    codes = np.unique(np.concatenate([base, *flipped]))
    linked = np.bitwise_count(codes[:, None] ^ codes[None, :]) <= 4
    group = np.arange(len(codes))
    for _ in range(len(codes)):
        group = np.array([group[row].min() for row in linked])
    assert (trie_groups(np.zeros(len(codes)), codes, 4) == group).all()


def test_reordered_passages_are_found(spark):
    words = [f"w{i}" for i in range(30)]
    benchmark = spark.createDataFrame([(1, " ".join(words)), (2, None), (3, "")], "item_id long, text string")
    rows = [(1, "x " + " ".join(words[15:] + ["y"] + words[:15])), (2, " ".join(words[::-1])), (3, None), (4, "W" + " ".join(words[:20])[1:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [(r.doc_id, r.item_id, r.tiles) for r in contained_passages(docs, benchmark).collect()] == [(1, 1, 2)]
    assert {r.doc_id for r in without_passages(docs, benchmark).collect()} == {2, 3, 4}


def test_licence_places_and_expressions():
    assert scan("CC  BY, all rights reserved; all rights reserved")[:5] == (8, 3, 0, 5, "cc-by,reserved")
    assert scan("")[:5] == (0, 0, None, None, "")
    assert evaluate("MIT OR GPL-2.0 AND Proprietary") == ({"mit", "gpl-2.0", "proprietary"}, 1.0)
    assert evaluate("(MIT OR GPL-2.0) AND Proprietary")[1] == 0.1
    assert evaluate("MIT AND") is None and evaluate("((MIT)") is None
    assert "gpl-2.0" in scan("# SPDX-License-Identifier: GPL-2.0 WITH Classpath-exception-2.0 */")[5]


def test_toxicity_is_learned_from_pairs(spark):
    # Invented words: "grum" is toxic only beside "folk".
    draw = random.Random(2)
    rows, labels = [], []
    for i in range(3000):
        insult, group = draw.random() < 0.5, draw.random() < 0.5
        words = [f"{draw.choice('bcdfgh')}{draw.choice('aeiou')}{draw.choice('lmnrst')}y" for _ in range(12)]
        rows.append((i, " ".join(words + ["grum"] * insult + ["folk"] * group)))
        labels.append((i, int(insult and group)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scored = toxicity.toxicity_scores(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    held = [(r.predicted, labels[r.doc_id][1]) for r in scored if r.held_out]
    assert len(held) > 400 and sum(a == b for a, b in held) / len(held) > 0.97


def test_archives_give_pages_back(spark):
    page = "<p>é</p>" * 50
    rows = [(3, "http://a/", page), (1, None, page), (2, "u\r\nx", "short"), (4, "u", "short"), (5, "u", None), (None, "u", page)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    records = {r.page_id: r for r in read_archives(archive_pages(pages)).collect()}
    assert len(records) == 6 and records[1].payload.decode() == page
    assert (records[3].record_type, records[3].refers_to, records[3].payload_bytes) == ("revisit", 1, len(page.encode()))
    assert {records[i].record_type for i in (1, 2, 4, 5)} == {"response"} and records[5].payload_bytes == 0
    assert read_archives(archive_pages(pages.limit(0))).count() == 0


def test_neighbours_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    codes = draw.integers(0, 2**63, 400, dtype=np.int64)
    codes[50:90] = codes[7]
    items = spark.createDataFrame([(i, int(c)) for i, c in enumerate(codes)], "vec_id long, code long")
    found = {}
    for r in nearest_codes(items, items.where("vec_id % 20 = 0"), k=5).orderBy("rank").collect():
        found.setdefault(r.vec_id, []).append(r.neighbour)
    for query, near in found.items():
        distance = np.bitwise_count(codes.view(np.uint64) ^ codes.view(np.uint64)[query])
        assert near == [int(i) for i in np.lexsort((np.arange(400), distance)) if i != query][:5]
    assert len(found) == 20
