"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cobalt.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """For links ``(a, b)`` between comparable node ids: ``(node, root)``, root the smallest node reachable.

    Every step replaces the links by links to the smallest neighbour, first of larger and then of smaller
    nodes, until nothing but stars around each root is left; the number of steps grows with the logarithm
    of the longest path. Nodes without a link have no row. Links of one node are never gathered: its
    smallest neighbour comes from a partial aggregation, and the join that spreads it can be split.
    """
    current = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                     .distinct(), "component-links")
    state = None
    while True:
        # Links run from the larger node a to the smaller b. Larger neighbours first.
        both = current.select(F.col("b").alias("u"), F.col("a").alias("v")).unionByName(
            current.select(F.col("a").alias("u"), F.col("b").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b")).distinct()
        # Then each node and its smaller neighbours.
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        current = stored(small.where("a <> b").distinct(), "component-links")
        found = tuple(current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if found == state:
            return current.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                current.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        state = found


def classes_in_cells(cells: DataFrame, linked: Callable[[DataFrame], DataFrame], may: Callable[[Column, Column], Column]) -> DataFrame:
    """Components of nodes that share a cell, for rows ``(node, cell, about)``; nodes without a link have no row.

    ``linked`` keeps the true links among pairs ``(a, b)``. ``may`` tells from what two rows of a cell say ``about`` their
    nodes whether these can be linked at all. Members of a cell are first compared with two of them only,
    which joins most of a large group of near copies. All others are then compared within cells that still
    hold several components, and only across components, so no group yields all its pairs.
    """
    pair = lambda a, b: (F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))
    ends = cells.groupBy("cell").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    members = stored(cells.join(ends, "cell"), "cells")
    pivots = members.select("node", F.explode(F.array("low", "high")).alias("pivot")).where("node <> pivot").select(*pair("node", "pivot"))
    first = stored(linked(pivots.distinct()).select("a", "b"), "links-to-pivots")
    known = components(first).withColumnRenamed("node", "known")
    rooted = members.join(known, F.col("node") == F.col("known"), "left").select("cell", "node", "about", F.coalesce("root", "node").alias("root"))
    mixed = rooted.groupBy("cell").agg(F.min("root").alias("x"), F.max("root").alias("y")).where("x < y").select("cell")
    rooted = stored(rooted.join(mixed, "cell", "left_semi"), "mixed-cells")
    other = rooted.select("cell", F.col("node").alias("other"), F.col("root").alias("other_root"), F.col("about").alias("other_about"))
    across = rooted.join(other, "cell").where((F.col("root") < F.col("other_root")) & may(F.col("about"), F.col("other_about"))).select(*pair("node", "other")).distinct()
    return components(first.unionByName(linked(across).select("a", "b")))
