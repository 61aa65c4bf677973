"""Graph jobs expressed as iterated joins and aggregations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rillet.workspace import materialize


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def linked_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Components of an undirected graph given as an edge list.

    Alternates two star contractions: every node first points its larger
    neighbours, then its smaller ones, at its smallest neighbour.  Each round
    keeps the components and at least halves long chains, so the number of
    rounds grows with the logarithm of the longest path.  Returns node and
    component (its smallest node) for every node that has an edge to another;
    edges with a NULL end or from a node to itself link nothing.
    """
    stars = materialize(edges.select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo"))
                        .filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("hi") > F.col("lo")))
                        .distinct())
    state = _state(stars)

    def pair(hi: str, lo: str) -> Column:
        return F.struct(F.col(hi).alias("hi"), F.col(lo).alias("lo"))

    while state[0]:
        both = stars.select(F.inline(F.array(pair("hi", "lo"), pair("lo", "hi"))))
        nearest = both.groupBy("hi").agg(F.min("lo").alias("_m"))
        larger = (both.filter("lo > hi").join(nearest, "hi")
                  .select(F.col("lo").alias("hi"), F.least("_m", "hi").alias("lo")).distinct())
        lowest = larger.groupBy("hi").agg(F.min("lo").alias("_m"))
        smaller = (larger.join(lowest, "hi").select(F.inline(F.array(pair("lo", "_m"), pair("hi", "_m"))))
                   .filter("hi > lo"))
        stars = materialize(smaller.distinct())
        before, state = state, _state(stars)
        if state == before:
            break
    return stars.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(
        stars.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct())


def connected_components(memberships: DataFrame, node: str = "node",
                         group: str = "group") -> DataFrame:
    """Components of the graph linking nodes that share a group.

    Pairs within a group are never built: each member is linked to the
    smallest member of its group.  A component's label is its smallest node;
    a node that shares no group is a component of its own.  Returns node,
    component, size.
    """
    pairs = materialize(memberships.select(F.col(node).alias("n"), F.col(group).alias("g")).distinct())
    heads = pairs.groupBy("g").agg(F.min("n").alias("head"), F.count(F.lit(1)).alias("_k")).filter("_k > 1")
    found = linked_components(pairs.join(heads, "g"), "n", "head")
    labels = (pairs.select("n").distinct().join(found.withColumnRenamed("node", "n"), "n", "left")
              .select("n", F.coalesce("component", "n").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(F.col("n").alias(node),
                                              F.col("label").alias("component"), "size")


def follow_chains(edges: DataFrame, keys: list[str]) -> DataFrame:
    """Follow single-successor chains from every source to its end.

    `edges` has `keys`, src and dst with one row per (keys, src).  From each
    src the walk follows dst while the current title has an edge and the next
    title was not visited on this path.  Returns keys, start, final, hops.
    Each round extends every unfinished walk by one hop; finished walks leave
    the loop, so the rounds equal the longest chain.
    """
    e = materialize(edges.select(*keys, "src", "dst"))
    walks = e.select(*keys, F.col("src").alias("start"), F.col("dst").alias("cur"),
                     F.lit(1).alias("hops"), F.array("src", "dst").alias("seen"))
    done = None
    while True:
        nxt = walks.join(e.withColumnRenamed("src", "cur"), [*keys, "cur"], "left")
        stop = F.col("dst").isNull() | F.array_contains("seen", F.col("dst"))
        step = materialize(nxt.withColumn("_stop", stop))
        finished = step.filter("_stop").select(*keys, "start", F.col("cur").alias("final"), "hops")
        done = finished if done is None else done.unionByName(finished)
        walks = step.filter(~F.col("_stop")).select(
            *keys, "start", F.col("dst").alias("cur"), (F.col("hops") + 1).alias("hops"),
            F.concat("seen", F.array("dst")).alias("seen"))
        if walks.limit(1).count() == 0:
            return done
