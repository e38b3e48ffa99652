"""Mixing of sources to target weights over a tree of domains, languages and sources.

A token budget flows down the tree in proportion to the weights. What a node cannot fill goes to
its siblings first; only what a whole branch cannot fill moves to the branch's own siblings. Each
leaf then supplies whole seeded epochs of its documents and a token-prefix of the next one.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelens.llm.workspace import Workspace

#: Slices of an epoch's order whose token sums locate the end of a prefix.
SLICES = 4096


def count_tokens(text: Column) -> Column:
    """Runs of characters other than white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def _slice_of(place: str) -> Column:
    """Slice of a 64-bit place in an epoch's order."""
    return F.floor((F.col(place) / F.lit(2.0 ** 64) + 0.5) * SLICES)


def allocate(leaves: DataFrame, levels: Sequence[str], budget: Column | float,
             weights: Mapping[str, Mapping[str, float]], other_weight: float = 1.0) -> DataFrame:
    """Give each leaf (``levels`` and ``capacity``) its share of the budget as ``share``.

    Within a parent, node k gets min(capacity_k, x * weight_k) with the one x that spends the
    parent's share, or all capacities if they fall short of it.
    """
    nodes = leaves.withColumn("share", F.lit(budget).cast("double"))
    for depth, level in enumerate(levels):
        above, path = list(levels[:depth]), list(levels[:depth + 1])
        stated = weights.get(level) or {}
        weight = F.lit(float(other_weight))
        for value, w in stated.items():
            weight = F.when(F.col(level) == value, F.lit(float(w))).otherwise(weight)
        # A row per node, not per document: at most as many as the tree has leaves.
        level_nodes = (nodes.groupBy(*path).agg(F.sum("capacity").alias("node_capacity"),
                                                F.max("share").alias("parent_share"))
                       .withColumn("weight", weight).filter("weight > 0"))
        parent = Window.partitionBy(*above) if above else Window.partitionBy(F.lit(0))
        tightest = parent.orderBy(F.col("node_capacity") / F.col("weight"), level)
        earlier = tightest.rowsBetween(Window.unboundedPreceding, -1)
        rate = ((F.col("parent_share") - F.coalesce(F.sum("node_capacity").over(earlier), F.lit(0)))
                / F.sum("weight").over(tightest.rowsBetween(0, Window.unboundedFollowing)))
        shared = (level_nodes.withColumn("rate", rate)
                  .withColumn("node_share", F.greatest(F.lit(0.0), F.least(
                      F.col("node_capacity").cast("double"),
                      F.max("rate").over(parent) * F.col("weight"))))
                  .select(*path, "node_share"))
        nodes = (nodes.join(shared, path).drop("share")
                 .withColumnRenamed("node_share", "share"))
    return nodes


def mix_to_weights(docs: DataFrame, levels: Mapping[str, Column],
                   weights: Mapping[str, Mapping[str, float]], fraction: float = 1.0,
                   max_epochs: int = 3, seed: int = 11, other_weight: float = 1.0,
                   count_name: str = "copies") -> DataFrame:
    """Select documents so that their tokens follow the weights.

    ``levels`` names the tree's levels from the root and gives each as an expression over
    ``docs``; a null value forms the node ``unknown``. ``weights`` holds weights by level and
    value; values without one get ``other_weight``. The budget is ``fraction`` of all tokens, by
    default all, so that only the weights leave documents out; a leaf supplies at most
    ``max_epochs`` times its own tokens. Returns the columns of ``docs`` and
    ``copies`` (1 or more): how often the document is used. The partial epoch takes documents in
    seeded order while their tokens fit, so a leaf stays below its share by less than one
    document. Documents without tokens are taken with their place in the order. Rows equal in id
    and text share one place and are used equally often; rows that only lack an id, or repeat one,
    do not. A column of ``docs`` that is called ``copies`` is replaced; name the count otherwise
    with ``count_name`` to keep it. An empty table gives no rows.
    """
    space = Workspace(docs.sparkSession, "mixing")
    names = [f"_level_{i}" for i in range(len(levels))]
    order = F.xxhash64(F.col("doc_id").cast("long"), F.col("text"), F.lit(seed))
    keys = [F.coalesce(c.cast("string"), F.lit("unknown")).alias(n)
            for n, c in zip(names, levels.values(), strict=True)]
    by_name = {n: weights.get(level, {}) for n, level in zip(names, levels, strict=True)}
    sizes = space.store(docs.select(*keys, order.alias("place"),
                                    count_tokens(F.col("text")).alias("tokens")), "sizes")
    slices = space.store(sizes.groupBy(*names, _slice_of("place").alias("slice"))
                         .agg(F.sum("tokens").alias("tokens")), "slices")
    leaves = (slices.groupBy(*names).agg(F.sum("tokens").alias("leaf_tokens"))
              .withColumn("capacity", F.col("leaf_tokens") * max_epochs))
    budget = fraction * (slices.agg(F.sum("tokens")).first()[0] or 0)
    shares = (allocate(leaves, names, budget, by_name, other_weight)
              .withColumn("epochs", F.when(F.col("leaf_tokens") > 0, F.floor(
                  F.col("share") / F.col("leaf_tokens") + 1e-9)).otherwise(0).cast("long"))
              .withColumn("rest", F.col("share") - F.col("epochs") * F.col("leaf_tokens"))
              .select(*names, "epochs", "rest"))
    shares = space.store(shares, "shares")
    # The slice in which the prefix ends, then the last document within it that still fits.
    run = Window.partitionBy(*names).orderBy("slice")
    ends = (slices.join(shares, names)
            .withColumn("before", F.sum("tokens").over(run) - F.col("tokens"))
            .filter(F.col("before") <= F.col("rest"))
            .groupBy(*names).agg(F.max("slice").alias("slice"), F.max("before").alias("before"),
                                 F.first("rest").alias("rest")))
    ends = space.store(ends, "ends")
    within = Window.partitionBy(*names).orderBy("place").rangeBetween(
        Window.unboundedPreceding, Window.currentRow)
    last = (sizes.withColumn("slice", _slice_of("place")).join(ends, [*names, "slice"])
            .withColumn("until", F.col("before") + F.sum("tokens").over(within))
            .filter(F.col("until") <= F.col("rest"))
            .groupBy(*names).agg(F.max("place").alias("last_place")))
    plan = (shares.join(ends.select(*names, "slice"), names, "left").join(last, names, "left")
            .select(*[F.col(n).alias(f"{n}_key") for n in names], F.col("epochs").alias("_epochs"),
                    F.col("slice").alias("_slice"), F.col("last_place").alias("_last")))
    plan = space.store(plan, "plan")
    # The documents' own columns travel in a struct, apart from the names used here.
    placed = docs.select(F.struct("*").alias("_document"), *keys, order.alias("_place"))
    joined = placed.join(plan, [F.col(n) == F.col(f"{n}_key") for n in names])
    partial = ((_slice_of("_place") < F.col("_slice")) | F.coalesce(F.col("_place") <= F.col("_last"),
                                                       F.lit(False)))
    copies = F.col("_epochs") + F.coalesce(partial, F.lit(False)).cast("long")
    own = [F.col("_document")[c].alias(c) for c in docs.columns if c.lower() != count_name.lower()]
    return (joined.withColumn("_copies", copies).filter("_copies > 0")
            .select(*own, F.col("_copies").alias(count_name)))
