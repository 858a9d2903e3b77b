"""Finding personal data by weak supervision, with DataFrame operations only.

Strict patterns find e-mail and IP addresses, payment cards and international
phone numbers. Other long numbers are only candidates: three labelers (format,
gazetteer and context) each vote for, against or not at all. Expectation-
maximisation over the counts of their vote patterns estimates how reliable each
one is, and a classifier fitted on the resulting probabilities decides.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.llm.spans import SPAN, Rule, places, span_report, with_spans
from niaga.session import Scratch


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_ip(match: Column) -> Column:
    return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.|$)){4}$")


def _is_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(12, 19) & F.call_function("luhn_check", digits)


# A match starts where the run it begins with starts, or where the last match ended; so no run is searched twice.
BASE_RULES = [
    Rule("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    Rule("ip", r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", _is_ip),
    Rule("card", r"[0-9](?:[\x20-]?[0-9]){11}(?:[\x20-]?[0-9])*+", _is_card),
    Rule("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda match: F.length(_digits(match)).between(9, 15)),
]
BASE_KINDS = [rule.kind for rule in BASE_RULES]
DIGITS = r"[0-9]++(?![A-Za-z])"
# Seven or more digits can be a number of their own. Written without spaces, they are one if as many digits follow.
MORE = r"(?=(?:[\x20()./-]*+[0-9]){7})"
ENDED = rf"(?<=[0-9]{'[.-]?[0-9]' * 6})(?=[).-]*+[\x20/(]){MORE}"
ENDED_SLASHED = rf"(?<=[0-9]{'[./-]?[0-9]' * 6})(?=[).-]*+[\x20(]){MORE}"
# Customary groups with spaces between, which say where a number ends if another one follows: cards and phones.
GROUPED = (
    r"(?:[3-6][0-9]{3}(?:\x20[0-9]{4}){3}|0[1-9](?:\x20[0-9]{2}){4}|[5-9][0-9]{2}(?:\x20[0-9]{3}){2}"
    r"|[0-9]{2,3}\x20[0-9]{2,4}\x20[0-9]{4}|[0-9]{4}\x20[0-9]{3}\x20[0-9]{3,4}|0[0-9]{1,4}\x20[0-9]{5,6})(?![0-9A-Za-z])"
)
# A single number, also where several stand side by side: customary groups before another number; seven or more digits
# up to a slash or bracket, with a short extension after the last one; or groups that slashes and brackets join.
NUMBER = (
    r"(?:(?<![0-9A-Za-z.])|(?<=[0-9])(?=\())(?=[\x20().0-9/-]{7})(?:"
    rf"{GROUPED}(?=\x20++(?:{GROUPED}|[0-9]{{7}}|\())"
    r"|(?=(?:[0-9]{1,4}\x20?(?=\())?\(?(?:[0-9][\x20).-]*+){7})"
    rf"(?:[0-9]{{1,4}}\x20?(?=\())?\(?{DIGITS}(?:(?!{ENDED})[\x20).-]++{DIGITS})*+"
    r"(?:/[0-9]{1,6}+(?![0-9A-Za-z]|[\x20()./-]*+[0-9]))?+"
    rf"|\(?{DIGITS}(?:(?!{ENDED}|{ENDED_SLASHED})[\x20()./-]++{DIGITS})*+)"
)
# Shorter matches, in characters, are what is left beside other numbers.
SHORTEST = 7
KIND = "number"
# Words before a number that tell whether it is likely to belong to a person.
PERSONAL = (
    "account call card carte compte contact cuenta fax handy iban karte konto mobile passport phone ssn tarjeta tel "
    "telefon telefono telephone visa whatsapp"
).split()
IMPERSONAL = "article figure invoice isbn issn item no order page part price ref section serial total version year".split()
# Characters on either side of a candidate that its labelers look at.
NEARBY = 40
LABELERS = ["format_vote", "gazetteer_vote", "context_vote"]
FEATURES = ["n_digits", "grouped", "bracketed", *LABELERS]
CANDIDATE = "struct<start:int,end:int," + ",".join(f"{name}:int" for name in FEATURES) + ">"


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes & ~no, 1).when(no & ~yes, -1).otherwise(0)


def _candidates(text: Column, matches: Column, base: Column) -> Column:
    """Numbers outside the base spans, with features and votes."""

    def described(p: Column) -> Column:
        match, digits = p["match"], _digits(p["match"])
        first = F.greatest(p["start"] - NEARBY, F.lit(0))
        before = F.lower(F.substring(text, first + 1, p["start"] - first))
        after = F.substring(text, p["end"] + 1, F.lit(NEARBY))
        count = F.length(digits)
        grouped = match.rlike(r"[0-9][^0-9]+[0-9]")
        regular = count.between(8, 12) & grouped | count.between(12, 19) & ~grouped
        odd = (count < 7) | (count > 19) | match.rlike(r"^(19|20)[0-9]{2}[-/][0-9]") | digits.rlike(r"^([0-9])\1+$")
        near = F.exists(base, lambda b: (b["start"] < p["end"] + NEARBY) & (b["end"] > p["start"] - NEARBY))
        crowded = F.length(_digits(before)) + F.length(_digits(after)) > 12
        votes = [
            _vote(regular, odd),
            _vote(before.rlike(rf"\b({'|'.join(PERSONAL)})\W*$"), before.rlike(rf"\b({'|'.join(IMPERSONAL)})\W*$")),
            _vote(near, crowded),
        ]
        values = [count, grouped.cast("int"), match.contains("(").cast("int"), *votes]
        return F.struct(p["start"], p["end"], *[v.cast("int").alias(name) for name, v in zip(FEATURES, values)])

    apart = F.filter(
        places(text, matches, NUMBER),
        lambda p: (F.length(p["match"]) >= SHORTEST)
        & ~F.exists(base, lambda b: (b["start"] < p["end"]) & (b["end"] > p["start"])),
    )
    return F.transform(apart, described).cast(f"array<{CANDIDATE}>")


@dataclass
class Reliabilities:
    """What expectation-maximisation learned: the share of personal numbers, and each labeler's votes by class."""

    share: float
    votes: list[dict[int, tuple[float, float]]]

    def probability(self, votes: tuple[int, ...]) -> float:
        """How likely a candidate with these votes is personal."""
        yes, no = self.share, 1 - self.share
        for labeler, vote in zip(self.votes, votes):
            yes, no = yes * labeler[vote][0], no * labeler[vote][1]
        return yes / (yes + no)


def estimate_reliabilities(counts: dict[tuple[int, ...], int], rounds: int = 50) -> Reliabilities:
    """Expectation-maximisation over how often each pattern of votes occurs, starting from the sum of votes."""
    belief = {votes: 1 / (1 + math.exp(-2 * sum(votes))) for votes in counts}
    learned = Reliabilities(0.5, [])
    for _ in range(rounds):
        yes = sum(n * belief[v] for v, n in counts.items())
        no = sum(counts.values()) - yes
        learned = Reliabilities((yes + 1) / (yes + no + 2), [])
        for i in range(len(next(iter(counts)))):
            rates = {}
            for vote in (-1, 0, 1):
                cast = [(n, belief[v]) for v, n in counts.items() if v[i] == vote]
                rates[vote] = (
                    (sum(n * b for n, b in cast) + 1) / (yes + 3),
                    (sum(n * (1 - b) for n, b in cast) + 1) / (no + 3),
                )
            learned.votes.append(rates)
        belief = {votes: learned.probability(votes) for votes in counts}
    return learned


def fit_classifier(candidates: DataFrame) -> tuple[float, list[float]] | None:
    """Intercept and feature weights fitted to the estimated probabilities; None without candidates.

    Votes take three values each and the features few more, so their
    combinations, with counts, are a small table whatever the number of texts.
    """
    patterns = candidates.groupBy(*LABELERS).count().collect()
    if not patterns:
        return None
    learned = estimate_reliabilities({tuple(row[:-1]): row["count"] for row in patterns})
    votes = F.concat_ws(",", *LABELERS)
    belief = F.create_map(
        *[F.lit(x) for row in patterns for x in (",".join(map(str, row[:-1])), learned.probability(tuple(row[:-1])))]
    )
    combined = candidates.groupBy(*FEATURES).count().withColumn("belief", belief[votes])
    weighed = combined.select(*FEATURES, F.lit(1.0).alias("label"), (F.col("count") * F.col("belief")).alias("weight"))
    against = combined.select(
        *FEATURES, F.lit(0.0).alias("label"), (F.col("count") * (1 - F.col("belief"))).alias("weight")
    )
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(weighed.union(against))
    rows = rows.coalesce(1).cache()
    model = LogisticRegression(weightCol="weight", regParam=1e-3, maxIter=30).fit(rows)
    rows.unpersist()
    return model.intercept, list(model.coefficients)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id and ``spans``, each with kind, start and end in characters, by start.

    Kinds are ``email``, ``ip``, ``card``, ``phone`` and, decided by the
    classifier, ``number``. Null texts count as empty ones and have no spans.
    Repeated rows each appear, rows may have null ids, an empty table gives an
    empty result, and other columns are not read.
    """
    scratch = Scratch.new(docs.sparkSession, "personal-data")
    rows = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    rows = rows.withColumn("numbers", F.regexp_extract_all("text", F.lit(NUMBER), F.lit(0)))
    rows = with_spans(rows, BASE_RULES, "text", "base")
    described = F.when(F.size("numbers") > 0, _candidates(F.col("text"), F.col("numbers"), F.col("base"))).otherwise(
        F.array().cast(f"array<{CANDIDATE}>")
    )
    found = scratch.keep(rows.select("doc_id", "base", described.alias("candidates")), "found")
    candidates = found.where(F.size("candidates") > 0).select(F.inline("candidates"))
    fitted = fit_classifier(candidates)
    if fitted is None:
        return found.select("doc_id", F.col("base").alias("spans"))
    intercept, weights = fitted

    def accepted(c: Column) -> Column:
        return sum((c[name] * weight for name, weight in zip(FEATURES, weights)), F.lit(intercept)) > 0

    def as_span(c: Column) -> Column:
        return F.struct(
            c["start"].alias("start"), F.lit(len(BASE_RULES)).alias("rank"), F.lit(KIND).alias("kind"), c["end"].alias("end")
        )

    further = F.transform(F.filter("candidates", accepted), as_span).cast(f"array<{SPAN}>")
    return found.select("doc_id", F.array_sort(F.concat("base", further)).alias("spans"))


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Per document, the personal data of each base kind counted, a digest of its places, and all spans written out."""
    return span_report(find_personal_data(docs), "spans", BASE_KINDS)
