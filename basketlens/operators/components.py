"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """(node, component) for every node of the ``a``, ``b`` links; a component's id is its smallest node.

    Each pass points every node to the neighbour with the lowest hashed rank
    (or itself) and contracts the links to those, so the passes grow with the
    logarithm of the links, also for long chains.  Every pass is a table below
    ``folder``: a lost executor repeats only reads of written files, and links
    never leave the executors.  The result reads from there as well, so
    ``folder`` must stay until it is used.
    """
    spark = links.sparkSession

    def written(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    links = written(links.select("a", "b").where("a <> b").distinct(), "links")
    passes: list[DataFrame] = []
    while not links.isEmpty():
        n = len(passes)

        def ranked(node: str) -> F.Column:
            return F.struct(F.xxhash64(F.lit(n), node).alias("rank"), F.col(node).alias("node"))

        both = links.union(links.select("b", "a"))
        lowest = F.least(F.min(ranked("b")), F.min(ranked("a")))
        passes.append(written(both.groupBy("a").agg(lowest["node"].alias("to")), f"pass-{n}"))
        target = passes[-1]
        contracted = (
            links.join(target.withColumnRenamed("to", "ta"), "a")
            .join(target.select(F.col("a").alias("b"), F.col("to").alias("tb")), "b")
            .where("ta <> tb")
            .select(F.least("ta", "tb").alias("a"), F.greatest("ta", "tb").alias("b"))
        )
        links = written(contracted.distinct(), f"links-{n}")
    if not passes:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = passes[-1]
    for earlier in reversed(passes[:-1]):
        later = roots.select(F.col("a").alias("to"), F.col("to").alias("root"))
        roots = earlier.join(later, "to", "left").select("a", F.coalesce("root", "to").alias("to"))
    roots = written(roots, "roots")
    smallest = roots.groupBy("to").agg(F.min("a").alias("component"))
    return roots.join(smallest, "to").select(F.col("a").alias("node"), "component")
