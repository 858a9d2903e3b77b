"""Native span search equals a plain search of each text, and secrets are scanned once."""

import hashlib
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from niaga.llm import pii, secrets
from niaga.llm.secrets import RULES, find_secrets, secret_report, without_secrets
from niaga.session import Scratch

# Made-up parts of texts that look like credentials and personal data.
PARTS = ["token", "secret", "=", ":", " ", "'", '"', "deadbeef" * 4, "deadbeef", "AKIA", "ABCD1234EFGH", "é", "𝒳", "\n",
         "PASSWORD", "api_key", "x" * 9, "a.b", "@", ".", "com", "_", "12", "256", "255", "007", "-", "4111111111111111",
         "5500 0000 0000 0004", "+1 (377) 555-0271", "+", "(", "1.2.3.4"]


def digest(spans):
    return hashlib.sha256(",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(spans)).encode()).hexdigest()


def plain_secrets(text):
    assign = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    spans = [(m.start(), 0, "assign", m.end()) for m in re.finditer(assign, text, re.ASCII) if len(m[2]) >= 8]
    spans += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return spans + [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]


def luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


def plain_personal_data(text):
    spans = [(m.start(), 0, "email", m.end()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(part) <= 255 for part in m[0].split(".")):
            spans.append((m.start(), 1, "ip", m.end()))
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = re.sub("[^0-9]", "", m[0])
        if 12 <= len(digits) <= 19 and luhn(digits):
            spans.append((m.start(), 2, "card", m.end()))
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            spans.append((m.start(), 3, "phone", m.end()))
    return spans


def built(spark):
    draw = random.Random(5)
    rows = [(i, "".join(draw.choices(PARTS, k=draw.randint(0, 25)))) for i in range(1500)]
    rows += [(None, None), rows[7], rows[7], (9001, "1" * 20000), (9002, "1 " * 20000), (9003, "a.b" * 20000 + "@x.y"),
             (9004, "token=abcdefgh1 é " * 50000), (9005, "a@b.cd 𝒳 " * 50000)]
    return rows, spark.createDataFrame(rows, "doc_id long, text string")


def test_spans_equal_a_plain_search(spark):
    rows, docs = built(spark)
    for report, plain in ((secret_report, plain_secrets), (pii.personal_data_report, plain_personal_data)):
        got = Counter(r.base_sha256 for r in report(docs).select("base_sha256").collect())
        assert got == Counter(digest(plain(text or "")) for _, text in rows), plain.__name__


def test_ledger_scans_only_what_is_new(spark):
    docs = spark.createDataFrame([(1, "token=abcdefgh1"), (2, "token=abcdefgh1"), (3, "clean")], "doc_id long, text string")
    ledger = Scratch.new(spark, "ledger-test").path("ledger")
    first = find_secrets(docs, ledger, RULES[:1]).collect()
    assert spark.read.parquet(ledger).count() == 2
    assert find_secrets(docs, ledger, RULES[:1]).collect() == first
    assert spark.read.parquet(ledger).count() == 2
    find_secrets(docs, ledger, RULES[:2]).collect()
    assert [r.rules for r in spark.read.parquet(ledger).collect()].count(["access@1"]) == 2
    assert {r.doc_id for r in first if r.spans} == {1, 2}


def test_redaction_of_very_many_and_overlapping_secrets(spark):
    # Made-up credentials; the hex digits of the last one are found twice, within each other.
    many, nested = "é token=abcdefgh1 𝒳" * 50000, "a token=" + "deadbeef" * 4 + "_x b"
    docs = spark.createDataFrame([(1, many, "x"), (2, nested, "y")], "doc_id long, text string, found_in string")
    left = {r.doc_id: r.text for r in without_secrets(docs).collect()}
    assert left == {1: "é <secret> 𝒳" * 50000, 2: "a <secret> b"}


def test_no_part_of_a_private_key_is_left(spark):
    # The keys are made up for the test: random characters in the form of key files.
    draw = random.Random(3)
    lines = ["".join(draw.choices("ABCDEFGHabcdefgh0123456789+/", k=64)) for _ in range(20)] + ["Qx7+aB9="]
    body = "\n".join(lines)
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    pgp = "-----BEGIN PGP PRIVATE KEY BLOCK-----\nVersion: 1\n\n" + body + "\n=aB3d\n"
    sealed = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n"
    escaped = "\\n".join([begin, *lines])
    keys = [f"{begin}\n{body}\n{end}", f"{begin}\n{sealed}{body}\n{end}", pgp + "-----END PGP PRIVATE KEY BLOCK-----",
            escaped + "\\n" + end, f"{begin} {' '.join(lines)} {end}", begin + "\n> " + "\n> ".join(lines) + "\n> " + end,
            # Without an END line.
            f"{begin}\n{body}", f"{begin}\n{sealed}{body}", pgp.rstrip(), escaped, f"{begin} {' '.join(lines)}",
            f"{begin}\r\n" + "\r\n".join(lines), begin, f"{begin}\n" + "A" * 200000, f"{begin}\n" + "Ab12\n" * 20000 + "Ab12"]
    texts = [f"Before it. {key}\n\nAfter it - all of this stays." for key in keys]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    left = {r.doc_id: r.text for r in without_secrets(docs).collect()}
    assert left == {i: "Before it. <secret>\n\nAfter it - all of this stays." for i in range(len(keys))}
    two = spark.createDataFrame([(1, f"{begin}\n{body}\n\nRegards\nand more\n{keys[0]}\nlast words")], "doc_id long, text string")
    assert without_secrets(two).first().text == "<secret>\n\nRegards\nand more\n<secret>\nlast words"


def test_numbers_side_by_side_are_single_ones(spark):
    # All numbers are made up for the test.
    lists = [["030 1234567", " / ", "030 7654321"], ["(212) 555-0187", " ", "(212) 555-0188", " ", "(212) 555-0189"],
             ["123456780", " ", "223456781", " ", "323456782"], ["030/1234567", " / ", "030/7654321"],
             ["212-555-0187", "   ", "212-555-0188"], ["01 23 45 67 89", " ", "01 23 45 67 90", " ", "01 23 45 67 91"],
             ["12345678", "/", "12345679", "/", "12345670"], ["1 (212) 555-0187", " ", "1 (212) 555-0188"],
             # Single numbers stay whole.
             ["030/1234567"], ["030 1234567/68"], ["21/815/08150"], ["3704 0044 0532 0130 00"], ["0049 (0)30 1234567"]]
    texts = [(i, "phone " + "".join(parts) + " and so on") for i, parts in enumerate(lists)]
    # Enough plain cases for the labelers to be told apart.
    texts += [(100 + i, f"Please call 030 55512{i:02} today") for i in range(60)]
    texts += [(200 + i, f"see page 2001-{i:02} of it") for i in range(60)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    matches = F.regexp_extract_all("text", F.lit(pii.NUMBER), F.lit(0))
    found = {r.doc_id: r.matches for r in docs.select("doc_id", matches.alias("matches")).collect()}
    assert [found[i] for i in range(len(lists))] == [parts[::2] for parts in lists]
    spans = {r.doc_id: [(s.start, s.end) for s in r.spans] for r in pii.find_personal_data(docs).collect()}
    for i in (0, 1, 3):
        text = texts[i][1]
        assert [text[start:end] for start, end in spans[i]] == lists[i][::2]


def test_reliable_labelers_are_believed():
    counts = {(1, 1, 0): 80, (-1, -1, 0): 100, (1, -1, 0): 3, (-1, 1, 1): 4}
    learned = pii.estimate_reliabilities(counts)
    assert learned.probability((1, 1, 0)) > 0.9 and learned.probability((-1, -1, 0)) < 0.1
