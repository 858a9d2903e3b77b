"""Exact decimal arithmetic for prorating money.

Spark keeps at most 38 digits in a decimal and, when a product or quotient
would need more, drops scale down to six places. Spreading a charge as
``charge * gross / total`` therefore loses money on ordinary data. These
helpers instead work on *scaled integers*: a ``decimal(18,4)`` amount becomes
the integer count of its 1e-4 units, held in ``decimal(38,0)``, where
products are exact. A quotient is rounded once, half away from zero, with
integer division. If a product ever overflows 38 digits, the ``try_``
arithmetic yields NULL and callers fall back to Spark's decimal division.

The helpers return SQL expression text over *column names*: callers first
materialise the scaled integers as named columns, then combine them, so
each expression stays small and is built with one call into the JVM.
"""

from __future__ import annotations

INT38 = "DECIMAL(38,0)"


def units_sql(amount: str, scale: int = 4) -> str:
    """SQL for the integer number of 10^-scale units in a ``decimal(18,4)`` amount."""
    return f"CAST(({amount}) * {10**scale} AS {INT38})"


def div_half_away_sql(n: str, d: str) -> str:
    """SQL for round(n / d), half away from zero, for integer columns; NULL when d is 0 or NULL.

    ``(2|n| + |d|) div (2|d|)`` with the sign restored, so nothing is
    rounded before the final step.
    """
    two = f"CAST(2 AS {INT38})"
    return (
        f"CASE WHEN {d} <> 0 THEN CAST("
        f"(try_add(try_multiply(abs({n}), {two}), abs({d})) div try_multiply(abs({d}), {two}))"
        f" * (CASE WHEN ({n} < 0) <> ({d} < 0) THEN -1 ELSE 1 END) AS {INT38}) END"
    )


def from_units_sql(n: str, scale: int) -> str:
    """SQL turning an integer count of 10^-scale units into ``decimal(38, scale)``.

    Exact for scales up to 6, the least scale Spark keeps in a product.
    """
    if scale > 6:
        raise ValueError("from_units keeps at most 6 decimal places exactly")
    return f"CAST({n} * CAST(1E-{scale} AS DECIMAL({scale},{scale})) AS DECIMAL(38,{scale}))"
