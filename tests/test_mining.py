"""Sketches, mining and models checked against brute force or held-out data."""

from __future__ import annotations

import datetime as dt
import os
import re
from collections import defaultdict

from builders import frame, ts
from niaga.operators.approx import approx_lead_time_percentiles
from niaga.operators.analytics import fulfilment_lead_times
from niaga.operators.mining import customer_identity_clusters, customer_master, stratified_order_sample
from niaga.sources.tables import Tables


def _union_find_clusters(contacts):
    parent = {c["contact_id"]: c["contact_id"] for c in contacts}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for c in contacts:
        keys = []
        if c["email"] is not None and c["email"].strip().lower():
            keys.append("e:" + c["email"].strip().lower())
        if c["phone"] is not None and re.sub(r"[^0-9]", "", c["phone"]):
            keys.append("p:" + re.sub(r"[^0-9]", "", c["phone"]))
        for k in keys:
            if k in owner:
                a, b = find(owner[k]), find(c["contact_id"])
                parent[max(a, b)] = min(a, b)
            else:
                owner[k] = c["contact_id"]
    members = defaultdict(list)
    for cid in parent:
        members[find(cid)].append(cid)
    return {cid: (min(m), len(m)) for m in members.values() for cid in m}


def test_identity_clusters_match_union_find(spark, data_dir):
    contact = Tables.at(spark, os.path.join(data_dir, "sf0.01")).contact
    rows = [r.asDict() for r in contact.select("contact_id", "email", "phone").collect()]
    # A chain through alternating email and phone links, made up for the test.
    extra = [
        dict(contact_id=900001, email=" Chain@Example.test ", phone=None),
        dict(contact_id=900002, email="chain@example.test", phone="+62 811-000"),
        dict(contact_id=900003, email=None, phone="62811000"),
        dict(contact_id=900004, email="", phone="--"),
    ]
    extra_df = frame(spark, "contact", [dict(e, contact_name="test") for e in extra])
    all_contacts = contact.unionByName(extra_df)
    got = {r["contact_id"]: (r["cluster_id"], r["cluster_size"]) for r in customer_identity_clusters(all_contacts).collect()}
    assert got == _union_find_clusters(rows + extra)
    assert got[900003] == (900001, 3) and got[900004] == (900004, 1)


def test_stratified_sample_sizes_and_repeatability(spark, data_dir):
    header = Tables.at(spark, os.path.join(data_dir, "sf0.1")).salesorder_header
    sizes = {r["source"]: r["count"] for r in header.groupBy("source").count().collect()}
    sample = stratified_order_sample(header, 0.01, seed=3)
    rows = sample.collect()
    per = defaultdict(int)
    for r in rows:
        per[r["source"]] += 1
    for source, n in sizes.items():
        target = max(1, int(0.01 * n + 0.5))
        assert per[source] == target, (source, per[source], target)
    assert len({r["salesorder_id"] for r in rows}) == len(rows)
    again = {r["salesorder_id"] for r in stratified_order_sample(header, 0.01, seed=3).collect()}
    assert again == {r["salesorder_id"] for r in rows}


def test_percentiles_are_within_one_percent_rank(spark, data_dir):
    t = Tables.at(spark, os.path.join(data_dir, "sf0.01"))
    got = approx_lead_time_percentiles(t.salesorder_header, t.salesorder_status).collect()
    lead = fulfilment_lead_times(t.salesorder_header, t.salesorder_status).join(
        t.salesorder_header.select("salesorder_id", "location_id", "transaction_date"), "salesorder_id"
    ).collect()
    values = defaultdict(list)
    for r in lead:
        if r["paid_to_rts"] is not None and r["paid_to_rts"] >= 0:
            d = r["transaction_date"]
            values[(r["location_id"], dt.date(d.year, d.month, 1))].append(r["paid_to_rts"])
    assert len(got) == len(values)
    for r in got:
        vals = sorted(values[(r["location_id"], r["month"])])
        n = len(vals)
        assert r["n"] == n
        for q, v in ((0.5, r["p50"]), (0.95, r["p95"])):
            below = sum(1 for x in vals if x < v)
            at_most = sum(1 for x in vals if x <= v)
            assert below - 0.01 * n - 1 <= q * n <= at_most + 0.01 * n + 1


def _auc(rows):
    pos = [r["cancel_probability"] for r in rows if r["cancelled"] == 1]
    neg = [r["cancel_probability"] for r in rows if r["cancelled"] == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_identity_clusters_settle_long_chains(spark):
    import random

    # Made-up contacts: two chains of 40 contacts with shuffled ids, each
    # contact sharing an email with one neighbour and a phone with the other.
    rng = random.Random(11)
    ids = rng.sample(range(1, 10_000), 80)
    rows = []
    for chain, members in enumerate((ids[:40], ids[40:])):
        for pos, cid in enumerate(members):
            rows.append(dict(
                contact_id=cid,
                email=f"c{chain}-{pos // 2}@example.test" if pos % 2 == 0 else f"c{chain}-{(pos + 1) // 2}@example.test",
                phone=f"62{chain}{(pos + 1) // 2:05d}" if pos % 2 == 0 else f"62{chain}{pos // 2:05d}",
            ))
    df = frame(spark, "contact", [dict(r, contact_name="test") for r in rows])
    got = {r["contact_id"]: (r["cluster_id"], r["cluster_size"]) for r in customer_identity_clusters(df).collect()}
    want = _union_find_clusters(rows)
    assert got == want
    assert sorted({v for v in want.values()}) == sorted({(min(ids[:40]), 40), (min(ids[40:]), 40)})


def test_customer_master_takes_each_detail_from_the_latest_buyer_that_has_it(spark):
    # Contacts 1 to 3 are made up as one customer, linked by email and then phone.
    contact = frame(spark, "contact", [
        dict(contact_id=1, contact_name="Old", email="a@example.test", phone=None, s_address="Street 1", s_city="X"),
        dict(contact_id=2, contact_name="New", email=" A@example.test", phone="+62 1", s_address="  ", s_city="Y"),
        dict(contact_id=3, contact_name="Silent", email=None, phone="621", s_address="Street 3", s_city=None),
        dict(contact_id=4, contact_name="Alone", email=" ", phone="-"),
    ])
    header = frame(spark, "salesorder_header", [
        dict(salesorder_id=10, contact_id=1, transaction_date=ts("2025-01-01 00:00")),
        dict(salesorder_id=11, contact_id=1, transaction_date=ts("2025-01-02 00:00")),
        dict(salesorder_id=12, contact_id=2, transaction_date=ts("2025-02-01 00:00")),
        dict(salesorder_id=13, contact_id=None, transaction_date=ts("2025-03-01 00:00")),
        dict(salesorder_id=14, contact_id=99, transaction_date=ts("2025-03-01 00:00")),
    ])
    got = {r.customer_id: r for r in customer_master(contact, header).collect()}
    one, alone = got[1], got[4]
    assert len(got) == 2
    assert tuple(one)[:8] == (1, [1, 2, 3], "New", "a@example.test", "621", "Street 1", "X", 3)
    assert one.last_order_at == dt.datetime(2025, 2, 1)
    assert tuple(alone) == (4, [4], "Alone", None, None, None, None, 0, None)
