"""Connected components of links between numbered rows."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carelens.llm.workspace import Workspace


def forest(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes 0 to ``size`` - 1 linked pairwise, the smallest node each one can reach."""
    label = np.arange(size)
    while len(left):
        low = np.minimum(label[left], label[right])
        np.minimum.at(label, label[left], low)
        np.minimum.at(label, label[right], low)
        while not np.array_equal(label, label[label]):
            label = label[label]
        open_ = label[left] != label[right]
        left, right = left[open_], right[open_]
    return label


def meetings(block: str, blocks: str) -> Column:
    """Pairs of blocks in which a row of ``block`` takes part, as structs ``low``, ``high``.

    Every block meets every other one; a group of one block is compared with itself.
    """
    return F.expr(f"""case when {blocks} = 1 then array(struct(0 as low, 0 as high)) else
        transform(filter(sequence(0, {blocks} - 1), i -> i <> {block}),
                  i -> struct(least(i, {block}) as low, greatest(i, {block}) as high)) end""")


def components(space: Workspace, links: DataFrame) -> DataFrame:
    """Rows ``node``, ``root`` for every node in ``links`` (longs ``a``, ``b``).

    ``root`` is the smallest node reachable. Each turn hooks every node to its smallest
    neighbour, follows the hooks to their ends, and keeps only links between different ends, so
    the number of turns grows with the logarithm of a component's size. Joins read stored tables,
    whose hot keys Spark splits.
    """
    roots, turn = None, 0
    links = space.store(links.filter("a <> b").distinct(), "links")
    while not links.isEmpty():
        both = links.select("a", "b").union(links.select("b", "a"))
        hooks = space.store(both.groupBy(F.col("a").alias("node")).agg(
            F.least(F.min("b"), F.col("node")).alias("root")), "hooks")
        while True:
            ends = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            ends = ends.filter("root <> next")
            further = space.store(hooks.join(ends, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root"),
                F.col("next").isNotNull().alias("moved")), "hooks")
            moved = not further.filter("moved").isEmpty()
            space.drop(hooks)
            hooks = further
            if not moved:
                break
        ends_a = hooks.select(F.col("node").alias("a"), F.col("root").alias("to_a"))
        ends_b = hooks.select(F.col("node").alias("b"), F.col("root").alias("to_b"))
        remaining = space.store(links.join(ends_a, "a").join(ends_b, "b").filter("to_a <> to_b")
                                .select(F.col("to_a").alias("a"), F.col("to_b").alias("b"))
                                .distinct(), "links")
        space.drop(links)
        links = remaining
        if roots is None:
            roots = hooks.select("node", "root")
        else:
            moves = hooks.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = space.store(roots.join(moves, "root", "left").select(
                "node", F.coalesce("next", "root").alias("root")), "roots")
        turn += 1
    if roots is None:
        roots = links.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return roots
