"""Applying a per-document function to Arrow batches of a table, one text in memory at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Characters of text that are handled together before results are sent on.
GROUP_CHARS = 4_000_000


def texts_of(column: pa.Array) -> Iterator[str]:
    """The texts of a column in order; a null text counts as an empty one."""
    for value in column:
        yield value.as_py() or ""


def text_groups(column: pa.Array, limit: int = GROUP_CHARS) -> Iterator[list[str]]:
    """The texts of a column in consecutive groups of about ``limit`` characters."""
    group, size = [], 0
    for text in texts_of(column):
        group.append(text)
        size += len(text)
        if size >= limit:
            yield group
            group, size = [], 0
    if group:
        yield group


def with_text_columns(
    df: DataFrame,
    added: StructType,
    compute: Callable[[pa.Array], list[pa.Array]],
    text: str = "text",
    keep: list[str] | None = None,
) -> DataFrame:
    """``keep`` columns of ``df`` plus the ``added`` ones, which ``compute`` derives from a column of texts.

    ``compute`` returns one array for each added field, as long as the texts.
    An added column replaces a kept one of the same name.
    """
    keep = [c for c in (df.columns if keep is None else keep) if c not in added.names]
    source = df.select(*keep, df[text].cast("string").alias("__text"))
    schema = StructType([source.schema[c] for c in keep] + added.fields)
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [batch.column(i) for i in range(len(keep))]
            columns += compute(batch.column(len(keep)))
            yield pa.RecordBatch.from_arrays(
                [c.cast(f.type) if c.type != f.type else c for c, f in zip(columns, arrow)], schema=arrow
            )

    return source.mapInArrow(run, schema)


# Letters and digits stay, A-Z in lower case, and so do all bytes of non-ASCII characters; the rest separates words.
PLAIN = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256)
)


def plain_text(text: str) -> bytes:
    """The text in UTF-8 with A-Z in lower case and a space for every other ASCII character but letters and digits."""
    return text.encode().translate(PLAIN)
