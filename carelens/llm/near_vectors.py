"""Near-duplicate vectors by product quantisation.

A coarse quantiser deals unit vectors to inverted lists; residuals are stored as one code per
subspace. A query visits every list that can hold a vector within the wanted distance, sums table
lookups over the codes, and computes exact cosines for the vectors that the quantisation error
leaves possible. So no link is lost to the index, whatever its codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelens.llm.components import components, forest
from carelens.llm.workspace import Workspace

#: About so many vectors of a list meet as many queries in one task.
BLOCK = 1000
#: Allowance for rounding where distances decide what to look at; exact cosines decide links.
SLACK = 1e-6


def k_means(x: np.ndarray, k: int, rng: np.random.Generator, turns: int = 8) -> np.ndarray:
    centres = x[rng.choice(len(x), min(k, len(x)), replace=False)].copy()
    for _ in range(turns):
        near = nearest(x, centres)
        counts = np.bincount(near, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, near, x)
        centres[counts > 0] = sums[counts > 0] / counts[counts > 0, None]
    return centres


def nearest(x: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * x @ centres.T).argmin(1)


@dataclass(frozen=True)
class ProductQuantiser:
    """``lists`` are the coarse centres, ``codebooks`` the centres of residuals by subspace."""

    lists: np.ndarray
    codebooks: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, lists: int, subspaces: int = 8, codes: int = 256,
            seed: int = 9) -> ProductQuantiser:
        rng = np.random.default_rng(seed)
        coarse = k_means(sample, lists, rng)
        rest = sample - coarse[nearest(sample, coarse)]
        return cls(coarse, [k_means(part, codes, rng)
                            for part in np.array_split(rest, min(subspaces, sample.shape[1]), 1)])

    def _split(self, x: np.ndarray) -> list[np.ndarray]:
        return np.array_split(x, len(self.codebooks), -1)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """List, codes and the distance between each vector and its quantised form."""
        near = nearest(x, self.lists)
        rest = x - self.lists[near]
        codes = np.stack([nearest(p, b) for p, b in
                          zip(self._split(rest), self.codebooks, strict=True)], 1)
        back = np.concatenate([b[c] for b, c in zip(self.codebooks, codes.T, strict=True)], 1)
        return near, codes.astype(np.uint8), np.linalg.norm(rest - back, axis=1)

    def probes(self, x: np.ndarray, near: np.ndarray, reach: float) -> np.ndarray:
        """Which lists can hold a vector within ``reach``: those whose cell begins within it.

        A vector in another list lies beyond the plane halfway between the two centres.
        """
        distance = ((x[:, None, :] - self.lists[None]) ** 2).sum(2)
        own = distance[np.arange(len(x)), near][:, None]
        apart = np.linalg.norm(self.lists[near][:, None] - self.lists[None], axis=2)
        return distance - own <= 2 * apart * (reach + SLACK) + SLACK

    def distances(self, queries: np.ndarray, number: int, codes: np.ndarray) -> np.ndarray:
        """Distances between queries and quantised members of one list, by table lookup."""
        total = np.zeros((len(queries), len(codes)))
        for part, book, code in zip(self._split(queries - self.lists[number]), self.codebooks,
                                    codes.T, strict=True):
            total += ((part[:, None] - book[None]) ** 2).sum(2)[:, code]
        return np.sqrt(total)


def _padded(column: pa.Array, width: int) -> np.ndarray:
    """Lists of numbers as rows of a matrix, filled up with zeros."""
    lengths = np.array(column.value_lengths())
    x = np.zeros((len(column), width))
    x[np.arange(width) < lengths[:, None]] = np.array(column.flatten(), dtype=float)
    return x


def _units(column: pa.Array, width: int) -> np.ndarray:
    """Vectors of length 1; dividing by the largest component first keeps squares finite."""
    x = _padded(column, width)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def _index(quantiser: ProductQuantiser, width: int, reach: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                x = _units(part.column("x"), width)
                near, codes, error = quantiser.encode(x)
                visits = [np.flatnonzero(v).tolist() for v in quantiser.probes(x, near, reach)]
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(x.tolist()), pa.array(near, pa.int32()),
                     pa.array([c.tobytes() for c in codes], pa.binary()), pa.array(error),
                     pa.array(visits, pa.list_(pa.int32()))],
                    [*part.schema.names[:-1], "unit", "list", "codes", "error", "visits"])

    return run


def _search(quantiser: ProductQuantiser, width: int, cosine: float, reach: float):
    """Links between the queries and the members of one block, counted per query."""

    def run(frame: pd.DataFrame) -> pd.DataFrame:
        x = _padded(pa.array(frame["unit"]), width)
        ids, copies = frame["vec_id"].to_numpy(), frame["copies"].to_numpy()
        asks = frame["asks"].to_numpy()
        ask, member = np.flatnonzero(asks), np.flatnonzero(~asks)
        if not len(ask) or not len(member):
            return pd.DataFrame({"vec_id": [], "links": [], "root": []})
        codes = np.frombuffer(b"".join(frame["codes"].to_numpy()[member]), np.uint8)
        near = quantiser.distances(x[ask], int(frame["number"].iloc[0]),
                                   codes.reshape(len(member), -1))
        q, m = np.nonzero(near - frame["error"].to_numpy()[member] <= reach + SLACK)
        exact = np.zeros(len(q))
        for at in range(0, len(q), 100_000):
            some = slice(at, at + 100_000)
            exact[some] = np.einsum("ij,ij->i", x[ask[q[some]]], x[member[m[some]]])
        linked = (exact >= cosine) & (ids[ask[q]] != ids[member[m]])
        left, right = ask[q[linked]], member[m[linked]]
        links = np.bincount(left, copies[right], len(ids)).astype(np.int64)
        names, place = np.unique(ids, return_inverse=True)
        root = names[forest(len(names), place[left], place[right])][place]
        told = (links > 0) | (root != ids)
        return pd.DataFrame({"vec_id": ids[told], "links": links[told], "root": root[told]})

    return run


def near_vectors(vectors: DataFrame, cosine: float = 0.98, sample: int = 20_000) -> DataFrame:
    """Group vectors of equal, non-null ``label`` whose cosine is at least ``cosine``.

    Expects ``vec_id``, ``embedding`` (a list of numbers) and ``label``. Returns a row per
    vector: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id`` (the
    smallest ``vec_id`` reachable) and ``kept`` (whether that is its own). Vectors that are null,
    zero or hold null or non-finite components link with nothing, nor do vectors of different
    lengths. Equal vectors are searched once and count as often as they occur, rows that repeat a
    ``vec_id`` included. The codebooks are fitted on at most ``sample`` vectors, drawn by a hash
    of ``vec_id``; every vector is indexed. Other columns are ignored.
    """
    space = Workspace(vectors.sparkSession, "near-vectors")
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                          F.col("embedding").cast("array<double>").alias("x"))
    largest = F.array_max(F.transform("x", F.abs))
    usable = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (largest > 0)
              & (largest < float("inf")) & ~F.exists("x", lambda v: v.isNull() | F.isnan(v)))
    distinct = space.store(
        rows.filter(F.coalesce(usable, F.lit(False))).groupBy("label", "x")
        .agg(F.min("vec_id").alias("vec_id"), F.count(F.lit(1)).alias("copies")), "distinct")
    size = distinct.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    groups = None
    if size[0]:
        drawn = (distinct.select("vec_id", "label", "x")
                 .orderBy(F.xxhash64("vec_id"), "vec_id", "label").limit(sample).toArrow())
        width, reach = size[1], float(np.sqrt(2 - 2 * cosine))
        units = _units(drawn["x"].combine_chunks(), width)
        lists = max(1, min(int(size[0] ** 0.5 / 2), len(units) // 32))
        quantiser = ProductQuantiser.fit(units, lists)
        indexed = space.store(
            distinct.select("vec_id", "label", F.size("x").alias("width"), "copies", "x")
            .mapInArrow(_index(quantiser, width, reach),
                        "vec_id long, label string, width int, copies long, unit array<double>, "
                        "list int, codes binary, error double, visits array<int>"), "index")
        cell = ["label", "width", "number"]
        members = indexed.withColumn("number", F.col("list")).drop("list", "visits")
        queries = indexed.withColumn("number", F.explode("visits")).drop("list", "visits")
        blocks = (members.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK).alias("m_blocks"))
                  .join(queries.groupBy(*cell).agg(F.ceil(F.count(F.lit(1)) / BLOCK)
                                                   .alias("q_blocks")), cell))
        blocks = space.store(blocks, "blocks")

        def dealt(side: DataFrame, own: str, other: str, asks: bool) -> DataFrame:
            """Every row goes to its own block and to all blocks of the other side."""
            place = F.pmod(F.xxhash64("vec_id"), F.col(f"{own}_blocks"))
            return (side.join(blocks, cell).withColumn(own, place)
                    .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"),
                                                            F.col(f"{other}_blocks") - 1)))
                    .withColumn("asks", F.lit(asks)).drop("m_blocks", "q_blocks"))

        met = dealt(members, "m", "q", False).unionByName(dealt(queries, "q", "m", True))
        found = space.store(met.groupBy(*cell, "m", "q").applyInPandas(
            _search(quantiser, width, cosine, reach), "vec_id long, links long, root long"),
            "found")
        roots = components(space, found.select(F.col("vec_id").alias("a"),
                                               F.col("root").alias("b")))
        links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
        groups = space.store(
            distinct.select("vec_id", F.col("label").alias("g_label"), F.col("x").alias("g_x"),
                            "copies").join(links, "vec_id", "left")
            .join(roots.withColumnRenamed("node", "vec_id"), "vec_id", "left")
            .select("g_label", "g_x", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                    .alias("links"), F.coalesce("root", "vec_id").alias("root")), "groups")
        rows = rows.join(groups, (F.col("label") == F.col("g_label")) & (F.col("x") == F.col("g_x")),
                         "left")
    else:
        rows = rows.withColumns({"links": F.lit(0), "root": F.lit(None).cast("long")})
    component = F.coalesce("root", "vec_id")
    return rows.select("vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                       component.alias("component_id"),
                       component.eqNullSafe(F.col("vec_id")).alias("kept"))
