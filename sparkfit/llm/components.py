"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkfit.session import new_output_dir, write_table


def _to_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link neighbours of each node to the smallest of them and itself.

    With ``larger_only``, link the neighbours above the node; otherwise the
    node and its neighbours below it.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        both = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    both = write_table(both.distinct(), new_output_dir(edges.sparkSession, "links"))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    smallest = write_table(smallest, new_output_dir(edges.sparkSession, "smallest"))
    linked = both.join(smallest.hint("merge"), "a")
    if larger_only:
        linked = linked.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        linked = linked.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            smallest.select("a", F.col("low").alias("b")))
    return linked.where("a != b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it is connected to.

    Alternates two steps that keep what is connected connected: nodes link
    their larger neighbours, then their smaller ones, to the smallest node they
    know.  The links end as stars around the smallest nodes after a number of
    rounds that grows with the logarithm of the graph.  Each round is written,
    so a lost executor costs no earlier round.  All joins are merge joins, since a
    broadcast would gather a table of nodes on the driver.  Returns (node, component).
    """
    spark = edges.sparkSession
    state, links = None, write_table(edges.where("a != b").select("a", "b"), new_output_dir(spark, "links"))
    while True:
        now = links.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))"), F.expr("sum(cast(a as decimal(38)))")).first()
        if now == state:
            break
        state = now
        links = _to_smallest(_to_smallest(links, larger_only=True), larger_only=False)
        links = write_table(links, new_output_dir(spark, "links"))
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b")).distinct()
