"""Connected components of a graph held in tables, by rounds of hooking and contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from niaga.session import Scratch


def components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """``node`` and ``root``, one row per node that has an edge; nodes of a component share the root.

    ``edges`` has two node columns, ``a`` and ``b``. Each round every node
    takes the least of itself and its neighbours, and then that node's own
    choice; edges are redrawn between the choices, and those within one choice
    go. Each round's tables are written and read back, so a node with very many
    edges can be split over tasks and a lost executor costs one round at most.
    """
    links = edges.select("a", "b").where("a <> b").distinct()
    edges = scratch.keep(links.union(links.select("b", "a")).distinct(), "edges-0")
    roots, turn = None, 0
    while not edges.isEmpty():
        turn += 1
        least = edges.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("via"))
        least = scratch.keep(least, f"least-{turn}")
        onward = least.select(F.col("a").alias("via"), F.col("via").alias("onward"))
        choice = scratch.keep(least.join(onward, "via").select("a", F.col("onward").alias("root")), f"choice-{turn}")
        to = choice.select(F.col("a").alias("b"), F.col("root").alias("b_root"))
        redrawn = edges.join(choice, "a").join(to, "b").where("root <> b_root")
        edges = scratch.keep(
            redrawn.select(F.col("root").alias("a"), F.col("b_root").alias("b")).distinct(), f"edges-{turn}"
        )
        if roots is None:
            roots = choice.select(F.col("a").alias("node"), "root")
        else:
            further = choice.select(F.col("a").alias("root"), F.col("root").alias("further"))
            roots = scratch.keep(
                roots.join(further, "root", "left").select("node", F.coalesce("further", "root").alias("root")),
                f"roots-{turn}",
            )
        scratch.drop(f"edges-{turn - 1}", f"least-{turn}", f"roots-{turn - 1}", *([f"choice-{turn}"] if turn > 1 else []))
    return roots if roots is not None else links.select(F.col("a").alias("node"), F.col("b").alias("root"))
