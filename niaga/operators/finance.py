"""Money: cost of goods, average cost, prorated charges, net sales, gross profit.

Charges recorded on a document header (service fee, additional fee,
shipping, insurance, additional discount) are spread over the document's
lines by gross share, ``charge * gross / total``, with exact decimal
arithmetic (see ``niaga.functions.exact``). The document total is the sum of
gross over every line carrying the same document *number*, so two headers
that share a number share one total.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from niaga.functions import exact
from niaga.operators.joins import left_join_grouped

# Header charges spread over lines, each shown as its own prorated column.
SHOWN_CHARGES = ("service_fee", "add_fee", "shipping_cost", "insurance_cost")
# Charges that raise net sales and those that lower it.
ADDED_CHARGES = ("add_fee", "shipping_cost", "insurance_cost")
SUBTRACTED_CHARGES = ("add_disc", "service_fee")


def cogs_by_transaction(item_movement: DataFrame) -> DataFrame:
    """Cost of goods per document number: minus the summed value of postings of invoice lines."""
    return (
        item_movement.where(F.col("invoice_detail_id").isNotNull())
        .groupBy("trx_no")
        .agg((-F.sum("amount")).cast("decimal(38,4)").alias("cogs"))
    )


def item_unit_cost() -> Column:
    """Sum of an item's cost records; NULL without any."""
    cost_type = "decimal(19,4)"
    return F.aggregate(
        F.filter("average_costs", lambda c: c.isNotNull()),
        F.lit(None).cast(cost_type),
        lambda acc, c: (F.coalesce(acc, F.lit(0).cast(cost_type)) + c).cast(cost_type),
    )


def line_average_cost(detail: DataFrame, item: DataFrame) -> DataFrame:
    """Average-cost value of each order line: sum over the item's cost records of cost x quantity.

    The cost sum is kept at ``decimal(19,4)`` so that its product with a
    ``decimal(18,4)`` quantity is exact at eight places (a wider operand
    would make Spark drop scale).
    """
    costs = item.select("item_id", item_unit_cost().alias("cost_sum"))
    lines = detail.select("salesorder_detail_id", "item_id", "qty_in_base")
    return lines.join(costs, "item_id", "left").select(
        "salesorder_detail_id",
        "item_id",
        (F.col("cost_sum") * F.col("qty_in_base")).cast("decimal(38,8)").alias("average_cost"),
    )


def with_line_amounts(lines: DataFrame, doc_key: str, cogs: DataFrame | None = None) -> DataFrame:
    """Add rounded line amounts, prorated charges and net sales.

    ``lines`` carries ``price``, ``qty_in_base``, ``disc_amount``,
    ``tax_amount`` and the header charges, one row per (possibly expanded)
    line. Adds ``unit_price``, ``qty``, ``discount``, ``tax`` and
    ``line_total`` (whole numbers), the four shown charges prorated to four
    places (``<charge>_share``), and ``net_sales`` rounded once to two
    places. Rounding is half away from zero.

    Work is in scaled integers: gross ``g`` and the document total ``t`` in
    1e-8 units, charges in 1e-4 units. A charge's share is ``c * g / t``;
    net sales in cents are ``(b * t + k * 1e4 * g) / (t * 1e6)`` with ``b``
    the line's gross less discount plus tax (1e-8 units) and ``k`` the net
    of the charges (1e-4 units), so each is one rounding of one quotient.

    The document total is a grouped sum over the document number, combined
    map-side, joined back to the lines on that number. Unlike a window, the
    join lets adaptive execution split a document number that carries a
    large share of all lines (headers sharing a number share one total)
    over several tasks. ``cogs`` (``trx_no``, ``cogs``) joins the totals, one
    row per number, and so reaches the lines by the same join.
    """
    charges = {c: f"_c_{c}" for c in SHOWN_CHARGES}
    added = " + ".join(f"coalesce({c}, 0)" for c in ADDED_CHARGES)
    subtracted = " - ".join(f"coalesce({c}, 0)" for c in SUBTRACTED_CHARGES)
    scaled = lines.selectExpr(
        "*",
        f"try_multiply({exact.units_sql('price')}, {exact.units_sql('qty_in_base')}) AS _g8",
        *[f"{exact.units_sql(f'coalesce({c}, 0)')} AS {name}" for c, name in charges.items()],
        f"{exact.units_sql(f'{added} - {subtracted}')} AS _k4",
        f"{exact.units_sql('disc_amount', 8)} AS _d8",
        f"{exact.units_sql('tax_amount', 8)} AS _x8",
    )
    totals = scaled.groupBy(F.col(doc_key).alias("_doc")).agg(F.sum("_g8").alias("_t8"))
    if cogs is not None:
        totals = totals.join(cogs.withColumnRenamed("trx_no", "_doc"), "_doc", "left")
    joined = scaled.join(totals, scaled[doc_key].eqNullSafe(totals["_doc"])).drop("_doc")
    with_num = joined.selectExpr(
        "*",
        *[f"CAST({name} * _g8 AS {exact.INT38}) AS _n{name}" for name in charges.values()],
        f"CAST(_k4 * CAST(10000 AS {exact.INT38}) * _g8 AS {exact.INT38}) AS _n_net",
    )
    # Net sales in units of 1e-8: the whole units, and the sign of what the division leaves over.
    with_num = with_num.selectExpr("*", f"CASE WHEN _t8 <> 0 THEN CAST(_n_net div _t8 AS {exact.INT38}) END AS _q_net")
    with_num = with_num.selectExpr(
        "*",
        f"CAST(_g8 - _d8 + _x8 + _q_net AS {exact.INT38}) AS _a_net",
        "sign(_n_net - _q_net * _t8) * sign(_t8) AS _f_net",
    )
    valid = "_g8 IS NOT NULL AND _t8 IS NOT NULL AND _t8 <> 0"
    gross = "price * qty_in_base"

    def share(c: str, name: str) -> str:
        exact_share = exact.from_units_sql(exact.div_half_away_sql(f"_n{name}", "_t8"), 4)
        return f"CASE WHEN {valid} THEN {exact_share} END AS {c}_share"

    net_ok = f"{valid} AND disc_amount IS NOT NULL AND tax_amount IS NOT NULL"
    # The remainder only matters where the whole units lie exactly between two cents.
    tie = "abs(_a_net) % 1000000 = 500000 AND _f_net * sign(_a_net) < 0"
    cents = f"((abs(_a_net) + 500000) div 1000000) - (CASE WHEN {tie} THEN 1 ELSE 0 END)"
    net = exact.from_units_sql(f"CAST(({cents}) * (CASE WHEN _a_net < 0 THEN -1 ELSE 1 END) AS {exact.INT38})", 2)
    out = with_num.selectExpr(
        "*",
        "CAST(round(coalesce(price, 0), 0) AS DECIMAL(38,0)) AS unit_price",
        "CAST(round(coalesce(qty_in_base, 0), 0) AS DECIMAL(38,0)) AS qty",
        "CAST(round(coalesce(disc_amount, 0), 0) AS DECIMAL(38,0)) AS discount",
        "CAST(round(coalesce(tax_amount, 0), 0) AS DECIMAL(38,0)) AS tax",
        f"CAST(round({gross} - coalesce(disc_amount, 0), 0) AS DECIMAL(38,0)) AS line_total",
        *[share(c, name) for c, name in charges.items()],
        f"CASE WHEN {net_ok} THEN {net} END AS net_sales",
    )
    scratch = ["_g8", "_t8", "_k4", "_d8", "_x8", "_n_net", "_q_net", "_a_net", "_f_net", *charges.values(), *[f"_n{n}" for n in charges.values()]]
    return out.drop(*scratch)


def gross_profit(sub_total="sub_total", total_disc="total_disc", add_disc="add_disc", add_fee="add_fee", cogs="cogs"):
    """Document gross profit: sub_total - total_disc - add_disc + add_fee - cogs (unrounded)."""
    return (
        F.col(sub_total)
        - F.col(total_disc)
        - F.coalesce(F.col(add_disc), F.lit(0))
        + F.coalesce(F.col(add_fee), F.lit(0))
        - F.col(cogs)
    ).cast("decimal(38,4)")


def order_line_net_sales(header: DataFrame, detail: DataFrame, item_movement: DataFrame) -> DataFrame:
    """Per order line: rounded amounts, prorated charges, net sales and gross profit."""
    hdr = header.select(
        "salesorder_id", "salesorder_no", "sub_total", "total_disc", "add_disc", "add_fee",
        "service_fee", "shipping_cost", "insurance_cost",
    )
    lines = detail.select("salesorder_detail_id", "salesorder_id", "price", "qty_in_base", "disc_amount", "tax_amount")
    amounts = with_line_amounts(lines.join(hdr, "salesorder_id"), "salesorder_no", cogs_by_transaction(item_movement))
    return amounts.select(
        "salesorder_detail_id",
        "salesorder_no",
        "unit_price",
        "qty",
        "discount",
        "tax",
        "line_total",
        *[F.col(f"{c}_share").alias(c) for c in SHOWN_CHARGES],
        "net_sales",
        gross_profit().alias("gross_profit"),
    )


def invoice_line_net_sales(invoice_header: DataFrame, invoice_detail: DataFrame) -> DataFrame:
    """Per invoice line: rounded amounts, prorated invoice charges and net sales."""
    hdr = invoice_header.select(
        "invoice_id", "invoice_no", "add_disc", "add_fee", "service_fee", "shipping_cost", "insurance_cost",
    )
    lines = invoice_detail.select("invoice_detail_id", "invoice_id", "price", "qty_in_base", "disc_amount", "tax_amount")
    amounts = with_line_amounts(lines.join(hdr, "invoice_id"), "invoice_no")
    return amounts.select(
        "invoice_detail_id",
        "invoice_no",
        "unit_price",
        "qty",
        "discount",
        "tax",
        "line_total",
        *[F.col(f"{c}_share").alias(c) for c in SHOWN_CHARGES],
        "net_sales",
    )


def order_gross_profit(header: DataFrame, item_movement: DataFrame) -> DataFrame:
    """Per order: cost of goods (rounded to cents) and gross profit after discounts and fees."""
    hdr = header.select("salesorder_id", "salesorder_no", "sub_total", "total_disc", "add_disc", "add_fee")
    return left_join_grouped(hdr, cogs_by_transaction(item_movement), "salesorder_no", "trx_no").select(
        "salesorder_id",
        "salesorder_no",
        F.round("cogs", 2).cast("decimal(38,2)").alias("cogs"),
        gross_profit().alias("gross_profit"),
    )
