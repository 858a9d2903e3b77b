"""Licence statements in texts: an Aho-Corasick search for notice phrases and tags, and licence expressions.

All phrases are found in one pass over a text's words. Where the identifier
tag stands, the expression after it is read by a shunting-yard parser, which
gives the licences it names and how freely it allows reuse.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from niaga.llm.documents import plain_text, texts_of, with_text_columns

# Phrases that are always counted, and the label each one gives.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
# Further notice phrases and the licence each one names.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache-2.0",
    "apache license version 2 0": "apache-2.0",
    "bsd license": "bsd-3-clause",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "mozilla public license": "mpl-2.0",
    "eclipse public license": "epl-2.0",
    "lesser general public license": "lgpl-3.0",
    "affero general public license": "agpl-3.0",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "cc by sa": "cc-by-sa-4.0",
    "cc by nc": "cc-by-nc-4.0",
    "cc by nd": "cc-by-nd-4.0",
    "cc0": "cc0-1.0",
    "public domain": "public-domain",
}
TAG = "spdx license identifier"
EXPRESSION = re.compile(r"spdx-license-identifier\s*:[^\S\n]*([^\n]*)", re.IGNORECASE)
SYMBOL = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+:-]*")
# How freely licences allow reuse, by the start of their identifier; the first that fits counts.
FREEDOM = {
    "public-domain": 1.0,
    "cc0": 1.0,
    "mit": 1.0,
    "apache": 1.0,
    "bsd": 1.0,
    "isc": 1.0,
    "cc-by-nc": 0.2,
    "cc-by-nd": 0.2,
    "cc-by-sa": 0.6,
    "cc-by": 0.9,
    "mpl": 0.7,
    "epl": 0.7,
    "lgpl": 0.6,
    "agpl": 0.3,
    "gpl": 0.4,
    "reserved": 0.0,
}
UNKNOWN_FREEDOM = 0.1
EXCEPTION_BONUS = 0.2
PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def freedom(licence: str) -> float:
    return next((v for start, v in FREEDOM.items() if licence.startswith(start)), UNKNOWN_FREEDOM)


def evaluate(expression: str) -> tuple[set[str], float] | None:
    """The licences an expression names and how freely it allows reuse; None if it is not well formed.

    ``with`` binds closest, then ``and``, then ``or``. Of licences joined by
    ``and`` the strictest holds, of those joined by ``or`` the freest; an
    exception after ``with`` loosens its licence. Text after a complete
    expression, such as the end of a comment, is ignored.
    """
    operands: list[tuple[set[str], float]] = []
    operators: list[str] = []

    def apply() -> None:
        operator = operators.pop()
        (right, b), (left, a) = operands.pop(), operands.pop()
        value = {"or": max(a, b), "and": min(a, b), "with": min(1.0, a + EXCEPTION_BONUS)}[operator]
        operands.append((left if operator == "with" else left | right, value))

    expects_operand = True
    for symbol in SYMBOL.findall(expression.lower()):
        if expects_operand and symbol == "(":
            operators.append(symbol)
        elif expects_operand and symbol != ")" and symbol not in PRECEDENCE:
            operands.append(({symbol}, freedom(symbol)))
            expects_operand = False
        elif not expects_operand and symbol in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[symbol]:
                apply()
            operators.append(symbol)
            expects_operand = True
        elif not expects_operand and symbol == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif expects_operand:
            return None
        else:
            break
    if expects_operand or "(" in operators:
        return None
    while operators:
        apply()
    return operands[0]


@cache
def phrases() -> ahocorasick.Automaton:
    """The automaton over all phrases, each between spaces, with (words, base label, licence)."""
    automaton = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICES, TAG: ""}:
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, BASE_PHRASES.get(phrase), NOTICES.get(phrase)))
    automaton.make_automaton()
    return automaton


def scan(text: str) -> tuple[int, int, int | None, int | None, str, str, float]:
    """Words, base places, first and last place, base labels, all labels and freedom of reuse of one text."""
    words = plain_text(text).split()
    joined = f" {b' '.join(words).decode()} "
    starts, base, labels, values = [], set(), set(), []
    counted = spaces = 0
    tagged = False
    for end, (size, base_label, licence) in phrases().iter(joined):
        spaces += joined.count(" ", counted, end)
        counted = end
        if base_label:
            starts.append(spaces - size)
            base.add(base_label)
        labels.update(x for x in (base_label, licence) if x)
        tagged |= not (base_label or licence)
    if labels:
        # A phrase within a longer one does not count against it: "cc by" in "cc by nc".
        values.append(min(map(freedom, labels)))
    if tagged:
        for named, value in filter(None, map(evaluate, EXPRESSION.findall(text))):
            labels |= named
            values.append(value)
    return (
        len(words),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(base)),
        ",".join(sorted(labels)),
        min(values, default=0.0),
    )


STATEMENTS = StructType(
    [StructField(name, LongType()) for name in ("n_words", "n_base", "first_word", "last_word")]
    + [StructField(name, StringType()) for name in ("base_labels", "labels")]
    + [StructField("score", DoubleType())]
)


def licence_statements(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns (default: all) with the licence statements of each text.

    * ``n_words``: words, which are runs of letters, digits and non-ASCII characters, A-Z as a-z;
    * ``n_base``, ``first_word``, ``last_word``: places of ``BASE_PHRASES``, and the first and last word they start at;
    * ``base_labels``, ``labels``: the labels of these phrases, and with those of notices and licence expressions;
    * ``score``: how freely the statements together allow reuse, 0 to 1; 0 where there is none.

    Null and empty texts have no words and no labels, and null places.
    Repeated rows are each scanned, an empty table gives an empty result, and
    columns of the same names are replaced.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        found = list(zip(*map(scan, texts_of(column)))) or [()] * len(STATEMENTS)
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        return [pa.array(values, kind) for values, kind in zip(found, kinds)]

    return with_text_columns(docs, STATEMENTS, compute, text, keep)
