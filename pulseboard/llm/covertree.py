"""Exact near-duplicate vectors by dual traversal of cover trees.

A cover tree holds points in nested levels: every node's points lie within its
covering radius of its centre, and each level halves the radius that chooses
the centres of the next. Two nodes can hold a linked pair only if their centres
are no farther apart than the link distance plus both covering radii, so one
comparison drops whole subtrees. What is left is compared exactly in double
precision.

Over a cluster, the top of the tree is a small set of centres fitted on a
bounded sample. Every vector joins its nearest centre's cell; cells are cut
into blocks of bounded size, and each pair of blocks whose cells can touch is
one task's work. Where vectors have no clusters nothing can be pruned and the
work is that of comparing all blocks.

Equal vectors are merged before any comparing. Null vectors, zero vectors and
those with null or non-finite components link with nothing; neither do vectors
of different lengths.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.llm.components import Forest, components
from pulseboard.llm.staging import stored

LEAF_POINTS = 48
TILE_ROWS = 512


def net(points: np.ndarray, radius: float, at_once: int = 256) -> tuple[list[int], np.ndarray]:
    """Centres more than ``radius`` apart that cover all unit vectors, and each one's centre."""
    least = 1 - radius * radius / 2
    centres: list[int] = []
    owner = np.full(len(points), -1)
    left = np.arange(len(points))
    while len(left):
        some = left[:at_once]
        close = points[some] @ points[some].T >= least
        free = np.ones(len(some), bool)
        new = []
        for i in range(len(some)):
            if free[i]:
                new.append(i)
                free &= ~close[i]
        picked = some[new]
        near = points[left] @ points[picked].T
        best = near.argmax(axis=1)
        covered = near[np.arange(len(left)), best] >= least
        covered[new] = True
        best[new] = np.arange(len(new))
        owner[left[covered]] = len(centres) + best[covered]
        centres.extend(picked.tolist())
        left = left[~covered]
    return centres, owner


class Node:
    """A centre, the points it covers and, unless these are few, its children."""

    def __init__(self, points: np.ndarray, members: np.ndarray, centre: int, radius: float):
        self.centre, self.members, self.reach = centre, members, 0.0
        self.children = [self]
        if len(members) > 1:
            self.reach = math.sqrt(max(0.0, 2 - 2 * (points[members] @ points[centre]).min()))
        if len(members) > LEAF_POINTS and self.reach > 1e-7:
            while radius >= 2 * self.reach:
                radius /= 2
            centres, owner = net(points[members], radius / 2)
            order = np.argsort(owner, kind="stable")
            groups = np.split(members[order], np.cumsum(np.bincount(owner))[:-1])
            self.children = [Node(points, g, int(members[c]), radius / 2) for c, g in zip(centres, groups)]


class Links:
    """Links found between the points of one pair of blocks."""

    def __init__(self, points: np.ndarray, copies: np.ndarray, least: float):
        self.points, self.copies, self.least = points, copies, least
        self.distance = math.sqrt(2 - 2 * least)
        self.forest = Forest(len(points))
        self.count = np.zeros(len(points), np.int64)

    def add(self, a: np.ndarray, b: np.ndarray, both: bool) -> None:
        """``both``: the pairs come in one order only."""
        a, b = a[a != b], b[a != b]
        self.forest.link(a, b)
        n = len(self.points)
        self.count += np.bincount(a, self.copies[b], n).astype(np.int64)
        if both:
            self.count += np.bincount(b, self.copies[a], n).astype(np.int64)

    def compare(self, a: np.ndarray, b: np.ndarray, both: bool) -> None:
        for start in range(0, len(a), TILE_ROWS):
            rows = a[start : start + TILE_ROWS]
            i, j = np.nonzero(self.points[rows] @ self.points[b].T >= self.least)
            self.add(rows[i], b[j], both)

    def traverse(self, ones: list[Node], twos: list[Node], both: bool) -> None:
        """Compare all points below two sets of nodes, dropping pairs of nodes too far apart.

        Where a level drops too little, the next one is compared as a whole,
        which costs one matrix product instead of a visit to every pair.
        """
        reach_1, reach_2 = (np.array([n.reach for n in nodes]) for nodes in (ones, twos))
        at_1, at_2 = (np.array([n.centre for n in nodes]) for nodes in (ones, twos))
        one_point = np.array([len(n.members) == 1 for n in ones]), np.array([len(n.members) == 1 for n in twos])
        visits, pairs = [], []
        for start in range(0, len(ones), TILE_ROWS):
            part = slice(start, start + TILE_ROWS)
            nearness = self.points[at_1[part]] @ self.points[at_2].T
            limit = np.minimum(self.distance + reach_1[part, None] + reach_2, 2)
            i, j = np.nonzero(nearness >= 1 - limit * limit / 2 - 1e-12)
            points = one_point[0][i + start] & one_point[1][j]
            exact = points & (nearness[i, j] >= self.least)
            pairs.append((at_1[i[exact] + start], at_2[j[exact]]))
            visits.extend(zip((i[~points] + start).tolist(), j[~points].tolist()))
            if len(visits) > 2 * (len(ones) + len(twos)):
                finer = [[c for n in nodes for c in n.children] for nodes in (ones, twos)]
                if len(finer[0]) + len(finer[1]) > len(ones) + len(twos):
                    self.traverse(*finer, both)
                else:
                    self.compare(*(np.concatenate([n.members for n in nodes]) for nodes in finer), both)
                return
        for a, b in pairs:
            self.add(a, b, both)
        for x, y in visits:
            x, y = ones[x], twos[y]
            if x.children == [x] and y.children == [y]:
                self.compare(x.members, y.members, both)
            else:
                self.traverse(x.children, y.children, both)


def block_links(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links between two blocks, or within one, as a count and a root per vector."""
    rows = rows.sort_values("id", ignore_index=True)
    points = np.stack(rows["vector"].to_numpy()).astype(np.float64)
    # Scaling by the largest component first keeps squares in range.
    points /= np.abs(points).max(axis=1, keepdims=True)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    links = Links(points, rows["copies"].to_numpy(), least)
    sides = [np.flatnonzero(rows["own"].to_numpy() == b) for b in sorted(set(rows["own"]))]
    trees = [Node(points, side, int(side[0]), 2.0) for side in sides]
    if rows["lo"].iloc[0] == rows["hi"].iloc[0]:
        links.traverse(trees, trees, both=False)
    elif len(trees) == 2:
        links.traverse(trees[:1], trees[1:], both=True)
    ids = rows["id"].to_numpy()
    found = np.flatnonzero(links.count)
    return pd.DataFrame({"id": ids[found], "links": links.count[found], "root": ids[links.forest.root[found]]})


def top_centres(vectors: DataFrame, most: int, sample: int) -> list[list[float]]:
    """The finest level of the tree's top with at most ``most`` centres, from a bounded sample."""
    chosen = vectors.orderBy(F.xxhash64("vector"), "id").limit(sample).select("vector").toPandas()["vector"]
    length = max(map(len, chosen))
    points = np.stack([v for v in chosen if len(v) == length]).astype(np.float64)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    best, radius = [0], 1.0
    while len(best) < most and radius > 0.05:
        centres, _ = net(points, radius)
        if len(centres) > most:
            break
        best, radius = centres, radius / 2
    return points[best].tolist()


def linked_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.9,
    rows_per_block: int = 8192,
    most_cells: int = 256,
    sample: int = 4096,
    key: str = "vec_id",
    vector: str = "embedding",
) -> DataFrame:
    """Link count and component of every vector.

    Returns ``key``, ``n_links`` (other vectors at a cosine of at least
    ``least_cosine``), ``component_id`` (the smallest key in reach over links)
    and ``kept`` (whether that is the vector itself).
    """
    spark = vectors.sparkSession
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = F.coalesce(F.forall(vector, number) & F.exists(vector, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).cast("long").alias("key"), F.when(usable, F.col(vector)).alias("vector"))
    distinct = stored(
        rows.where("vector is not null and key is not null").groupBy("vector")
        .agg(F.min("key").alias("id"), F.count("*").alias("copies")),
        "vectors",
    )
    total = distinct.count()
    if total:
        blocks = -(-total // rows_per_block)
        centres = np.array(top_centres(distinct, min(blocks, most_cells), sample))

        @F.pandas_udf("cell int, away double")
        def place(values: pd.Series) -> pd.DataFrame:
            out = np.zeros((len(values), 2))
            for i, v in enumerate(values):
                v = np.asarray(v, np.float64)
                if len(v) == centres.shape[1]:
                    near = centres @ (v / np.linalg.norm(v))
                    out[i] = near.argmax(), math.sqrt(max(0.0, 2 - 2 * near.max()))
            return pd.DataFrame({"cell": out[:, 0].astype(np.int32), "away": out[:, 1]})

        placed = distinct.withColumn("at", place("vector")).select(
            "*", F.size("vector").alias("length"), F.col("at.cell"), F.col("at.away")
        ).drop("at")
        placed = stored(placed, "vector-cells")
        cells = placed.groupBy("length", "cell").agg(
            F.max("away").alias("reach"), F.ceil(F.count("*") / rows_per_block).cast("int").alias("parts")
        )
        apart = np.sqrt(np.maximum(0, 2 - 2 * centres @ centres.T))
        gaps = spark.createDataFrame(
            [(i, j, float(apart[i, j])) for i in range(len(centres)) for j in range(len(centres))],
            "cell int, other int, gap double",
        )
        others = cells.select("length", F.col("cell").alias("other"), F.col("reach").alias("reach2"), F.col("parts").alias("parts2"))
        distance = math.sqrt(2 - 2 * least_cosine) + 1e-9
        touching = (
            cells.join(F.broadcast(gaps), "cell").join(others, ["length", "other"])
            .where((F.col("length") != centres.shape[1]) | (F.col("gap") <= distance + F.col("reach") + F.col("reach2")))
            .select("length", "cell", "parts", "other", F.explode(F.sequence(F.lit(0), F.col("parts2") - 1)).alias("part2"))
        )
        name = lambda cell, part: F.col(cell).cast("long") * (1 << 32) + part
        paired = placed.join(touching, ["length", "cell"]).select(
            "id", "copies", "vector", "length",
            name("cell", F.pmod(F.xxhash64("id"), "parts")).alias("own"), name("other", F.col("part2")).alias("with"),
        ).select("*", F.least("own", "with").alias("lo"), F.greatest("own", "with").alias("hi"))
        found = stored(
            paired.groupBy("length", "lo", "hi").applyInPandas(
                lambda rows: block_links(rows, least_cosine), "id long, links long, root long"
            ),
            "vector-links",
        )
        roots = components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), "vector-components")
        counts = found.groupBy("id").agg(F.sum("links").alias("links"))
        distinct = (
            distinct.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
            .select("vector", "copies", F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("root", "id").alias("root"))
        )
    else:
        distinct = distinct.select("vector", "copies", F.lit(0).cast("long").alias("links"), F.col("id").alias("root"))
    component = F.coalesce("root", "key")
    return rows.join(distinct, "vector", "left").select(
        F.col("key").alias(key),
        F.coalesce(F.col("links") + F.col("copies") - 1, F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("key")).alias("kept"),
    )
