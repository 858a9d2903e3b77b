"""Finding credentials in every version of a text collection, with a ledger of what was scanned.

Texts are addressed by the digest of their content. The ledger, a Parquet
table, records which rule versions have seen which content and what they
found. A run scans only pairs of content and rule version that the ledger
lacks, each content once, and joins the findings back to all documents that
have it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from niaga.llm.spans import SPAN, Rule, in_blocks, let, running, span_report, with_spans
from niaga.session import Scratch

ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
BASE_RULES = [
    Rule("assign", ASSIGN, lambda match: F.length(F.regexp_extract(match, ASSIGN, 2)) >= 8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
]
# What may stand between the lines of a key: white space, escaped line ends, quotes and marks of comments.
GAP = r"""(?:\\[nrt]|[\s"'>#*,;|+\\])*+"""
BLANK_LINE = r"[^\S\n]*+\n[^\S\n]*+\n"
# A short word is a line of a key only if it is padded or fills the line, and no blank line stands before it.
KEY_LINE = (
    rf"(?:{GAP}[A-Za-z0-9+/]{{16,}}+=*+"
    rf"|(?!{BLANK_LINE}){GAP}=?[A-Za-z0-9+/]++(?:={{1,2}}(?![A-Za-z0-9+/=])|(?=[\x20\t\r\"']*+(?:\\[nr]|\n|\z))))"
)
KEY_NAME = r"[A-Z0-9\x20]*PRIVATE\x20KEY(?:\x20BLOCK)?-----"
# Up to the END line if that is the next such mark; otherwise header fields and the lines of the key that follow.
PRIVATE_KEY = (
    rf"-----BEGIN\x20{KEY_NAME}"
    rf"(?:(?:[^-]++|-(?!----(?:BEGIN|END)\x20))*+-----END\x20{KEY_NAME}"
    rf"|(?:{GAP}[A-Za-z][A-Za-z0-9-]*+:\x20[^\n\\]*+)*+(?:[^\S\n]*+\n(?=[^\S\n]*+\n))?+{KEY_LINE}++)?+"
)
# Public formats of tokens and keys that name themselves by a fixed beginning.
RULES = [
    *BASE_RULES,
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("platform_token", r"gh[pousr]_[A-Za-z0-9]{36,}|xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+"),
]
BASE_KINDS = [rule.kind for rule in BASE_RULES]
LEDGER = f"blob string, rules array<string>, spans array<{SPAN}>"
REDACTED = "<secret>"


def _text(text: str = "text") -> Column:
    return F.coalesce(F.col(text).cast("string"), F.lit(""))


def _blob(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def _ledger(scratch: Scratch, path: str) -> DataFrame:
    try:
        return scratch.spark.read.schema(LEDGER).parquet(path)
    except AnalysisException:
        return scratch.spark.createDataFrame([], LEDGER)


def update_ledger(docs: DataFrame, ledger: str, rules: list[Rule], scratch: Scratch) -> None:
    """Scan what the ledger at path ``ledger`` lacks and append it; the append is all or nothing."""
    texts = docs.select("doc_id", _text().alias("text")).withColumn("blob", _blob(F.col("text")))
    keys = F.array(*[F.lit(rule.key) for rule in rules])
    # One document stands for all that have the same content.
    blobs = texts.groupBy("blob").agg(F.min("doc_id").alias("one"))
    known = _ledger(scratch, ledger).select("blob", F.explode("rules").alias("rule"))
    known = known.groupBy("blob").agg(F.collect_set("rule").alias("known"))
    due = (
        blobs.join(known, "blob", "left")
        .select(F.col("blob").alias("due"), "one", F.array_except(keys, F.coalesce("known", F.array().cast("array<string>"))).alias("rules"))
        .where(F.size("rules") > 0)
    )
    due = texts.join(due.hint("shuffle_hash"), (F.col("blob") == F.col("due")) & F.col("doc_id").eqNullSafe(F.col("one")))
    scanned = with_spans(due.select("blob", "rules", "text"), rules, "text", "spans", wanted="rules")
    scanned.select("blob", "rules", "spans").write.mode("append").parquet(ledger)


def current_findings(ledger: str, rules: list[Rule], scratch: Scratch) -> DataFrame:
    """``__found_in`` (content digest) and ``spans`` of all content in which the current rule versions found something."""
    kinds = {rule.kind: rule.key for rule in rules}
    versions = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])
    rows = _ledger(scratch, ledger).where(F.size("spans") > 0)
    current = F.filter("spans", lambda s: F.array_contains("rules", versions[s["kind"]]))
    merged = rows.select("blob", current.alias("spans")).groupBy("blob").agg(F.collect_list("spans").alias("spans"))
    # Content that two runs scanned at once has its spans twice.
    once = let(F.array_sort(F.flatten("spans")), lambda x: F.filter(x, lambda s, i: (i == 0) | (s != F.get(x, i - 1))))
    found = merged.select(F.col("blob").alias("__found_in"), once.alias("spans"))
    return scratch.keep(found.where(F.size("spans") > 0), "findings")


def find_secrets(docs: DataFrame, ledger: str | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """Per row of ``docs``: doc_id and ``spans``, each with kind, start and end in characters, by start.

    ``ledger`` is the path of the ledger, which must be shared by the cluster
    and outlive the run to save later ones work; by default a new one is
    written. Null texts count as empty ones and have no spans. Repeated rows
    and rows with equal texts, null ids among them, get the same spans. An
    empty table gives an empty result; other columns are not read.
    """
    scratch = Scratch.new(docs.sparkSession, "secrets")
    ledger = ledger or scratch.path("ledger")
    update_ledger(docs, ledger, rules, scratch)
    rows = docs.select("doc_id", _blob(_text()).alias("blob"))
    joined = rows.join(current_findings(ledger, rules, scratch), F.col("blob") == F.col("__found_in"), "left")
    return joined.select("doc_id", F.coalesce("spans", F.array().cast(f"array<{SPAN}>")).alias("spans"))


def secret_report(docs: DataFrame, ledger: str | None = None) -> DataFrame:
    """Per document, the secrets of each base kind counted, a digest of their places, and all spans written out."""
    return span_report(find_secrets(docs, ledger), "spans", BASE_KINDS)


def redact(text: Column, spans: Column) -> Column:
    """The text with ``REDACTED`` in place of each stretch that spans cover; spans are sorted by start.

    What stays is cut out in two steps, a block of stretches and then each of
    them: finding a place in a long text takes time in proportion to it.
    """

    def stretches(found: Column) -> Column:
        """Start and end of what lies before, between and after the covered stretches."""
        covered = F.concat(F.array(F.lit(0)), running(F.transform(found, lambda s: s["end"]), F.greatest))
        starts = F.concat(F.transform(found, lambda s: s["start"]), F.array(F.length(text)))
        between = F.zip_with(covered, starts, lambda a, b: F.struct(a.alias("start"), b.alias("end")))
        return F.filter(between, lambda s: s["start"] <= s["end"])

    def pieces(block: Column) -> Column:
        first = block[0]["start"]
        part = F.substring(text, first + 1, F.element_at(block, -1)["end"] - first)
        return let(
            F.struct(part.alias("part"), first.alias("first")),
            lambda x: F.transform(block, lambda s: F.substring(x["part"], s["start"] - x["first"] + 1, s["end"] - s["start"])),
        )

    kept = let(let(spans, stretches), lambda found: F.flatten(in_blocks(found, lambda block: let(block, pieces))))
    return F.array_join(kept, REDACTED)


def without_secrets(docs: DataFrame, ledger: str | None = None, rules: list[Rule] = RULES) -> DataFrame:
    """``docs`` with secrets replaced in their texts; ``n_chars``, if there is such a column, is counted anew there."""
    scratch = Scratch.new(docs.sparkSession, "secrets")
    ledger = ledger or scratch.path("ledger")
    update_ledger(docs, ledger, rules, scratch)
    found = current_findings(ledger, rules, scratch).select("__found_in", F.col("spans").alias("__spans"))
    # Only texts that some pattern matches can have findings; the others need not move to meet them.
    matches = F.coalesce(reduce(Column.__or__, [F.col("text").rlike(rule.pattern) for rule in rules]), F.lit(False))
    rows = docs.where(matches).withColumn("__blob", _blob(_text()))
    rows = rows.join(found, F.col("__blob") == F.col("__found_in"), "left")
    has = F.col("__spans").isNotNull()
    rows = rows.withColumn("text", F.when(has, redact(F.col("text"), F.col("__spans"))).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        length = F.length("text").cast(docs.schema["n_chars"].dataType)
        rows = rows.withColumn("n_chars", F.when(has, length).otherwise(F.col("n_chars")))
    return docs.where(~matches).union(rows.select(*docs.columns))
