"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketlens.llm.tables import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the ``a``, ``b`` links.

    A component's id is its smallest node.  Each pass points every node to
    the neighbour with the lowest hashed rank (or itself) and contracts the
    links to those; hashed ranks halve long chains too, so the passes grow
    with the logarithm of the links.  Passes are written tables, links never
    leave the executors.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct(), "links")
    passes = []
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        rank = F.struct(F.xxhash64(F.lit(len(passes)), "b").alias("rank"), F.col("b").alias("to"))
        own = F.struct(F.xxhash64(F.lit(len(passes)), "a").alias("rank"), F.col("a").alias("to"))
        nearest = both.groupBy("a").agg(F.min(rank).alias("best")).select("a", F.least("best", own)["to"].alias("to"))
        nearest = materialize(nearest, "component-pass")
        passes.append(nearest)
        links = materialize(
            links.join(nearest.withColumnRenamed("to", "ta"), "a")
            .join(nearest.select(F.col("a").alias("b"), F.col("to").alias("tb")), "b")
            .where("ta <> tb")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"))
            .distinct(),
            "links",
        )
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = passes[-1]
    for earlier in reversed(passes[:-1]):
        later = roots.select(F.col("a").alias("to"), F.col("to").alias("root"))
        roots = earlier.join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    roots = materialize(roots, "component-roots")
    smallest = materialize(roots.groupBy("to").agg(F.min("a").alias("component")), "component-ids")
    return roots.join(smallest, "to").select(F.col("a").alias("node"), "component")
