"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirelake.llm.storage import stored

# Odd-looking bit masks; each round compares node numbers under another one,
# so that chains of neighbours don't fall one node at a time.
ROUND_MASKS = (0x1E3779B97F4A7C15, 0x3F58476D1CE4E5B9, 0x54D049BB133111EB, 0x2545F4914F6CDD1D)


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node in ``links(a, b)``, both long.

    Nodes have the same root exactly if a path of links joins them.  Each round
    hooks every node to its smallest neighbour under that round's mask and
    replaces the links by links between the hooks, until no link is left.  The
    number of nodes shrinks by a constant factor a round.  Null ends and links
    of a node to itself add nothing; no links give an empty table."""
    links = stored(
        links.where("a is not null and b is not null and a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct(),
        "links",
    )
    levels: list[DataFrame] = []
    while not links.isEmpty():
        mask = F.lit(ROUND_MASKS[len(levels) % len(ROUND_MASKS)])
        both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        hooks = stored(
            both.groupBy(F.col("a").alias("node"))
            .agg(F.min(F.col("b").bitwiseXOR(mask)).alias("low"))
            .select("node", F.least("low", F.col("node").bitwiseXOR(mask)).bitwiseXOR(mask).alias("hook")),
            "hooks",
        )
        levels.append(hooks)
        first = hooks.select(F.col("node").alias("a"), F.col("hook").alias("hook_a"))
        second = hooks.select(F.col("node").alias("b"), F.col("hook").alias("hook_b"))
        links = stored(
            links.join(first, "a")
            .join(second, "b")
            .where("hook_a <> hook_b")
            .select(F.least("hook_a", "hook_b").alias("a"), F.greatest("hook_a", "hook_b").alias("b"))
            .distinct(),
            "links",
        )
    if not levels:
        return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    roots = levels.pop()
    while levels:
        upper = roots.select(F.col("node").alias("hook"), F.col("hook").alias("root"))
        roots = stored(
            levels.pop().join(upper, "hook", "left").select("node", F.coalesce("root", "hook").alias("hook")),
            "roots",
        )
    return roots.select("node", F.col("hook").alias("root"))
