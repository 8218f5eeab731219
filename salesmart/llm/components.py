"""Connected components of a graph too large for one machine, with DataFrame operations only."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges``, root being the smallest node of its component.

    ``edges`` holds two columns of ids in either direction, repeats allowed.
    Large-star and small-star steps alternate until every node hangs on its
    root, in a number of rounds that grows with the logarithm of the longest
    path. Minimums are combined before each shuffle and the joins that
    follow can be split by adaptive execution, so one node with very many
    neighbours doesn't hold up a task. Null ids and edges from a node to
    itself are ignored.
    """
    a, b = edges.columns
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
    links = stored(links.distinct(), "links")
    before = None
    while (now := _fingerprint(links)) != before:
        before = now
        links = stored(_small_star(_large_star(links)), "links")
    roots = links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
    return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(roots)


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first())


def _large_star(links: DataFrame) -> DataFrame:
    """Hang each node's larger neighbours on the smallest node of its neighbourhood."""
    both = links.select("high", "low").union(links.select("low", "high")).toDF("node", "other")
    smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("smallest"))
    larger = both.where("other > node").join(smallest, "node")
    return larger.select(F.col("other").alias("high"), F.col("smallest").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    """Hang each node and its smaller neighbours on the smallest of them."""
    smallest = links.groupBy("high").agg(F.min("low").alias("smallest"))
    others = links.join(smallest, "high").where("low != smallest").select(F.col("low").alias("high"), "smallest")
    return others.union(smallest).toDF("high", "low").distinct()
