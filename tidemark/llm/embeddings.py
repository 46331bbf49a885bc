"""Near-duplicate embeddings by dual traversal of cover trees.

All pairs of vectors with the same label and a cosine above a threshold are
found exactly. Unit vectors have cosine ``c`` when they are ``sqrt(2 - 2c)``
apart, so a metric tree applies. The top level is built over the whole table:
pivots are sampled, every vector goes to the cell of its nearest pivot, and each
cell's covering radius is measured. Two cells are compared only if their pivots
are close enough for a pair to exist. The comparison builds a cover tree on
either side, with nested centres and halving radii, and walks both at once: a
pair of nodes that can hold no link is dropped whole, and one whose points are
all linked is counted whole.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.common import connected_components, stored, table

# One vector in this many is a pivot; in larger tables, so many that about MAX_PIVOTS are.
PER_PIVOT = 1000
MAX_PIVOTS = 20_000
# Larger cells are dealt over blocks of about this many vectors.
BLOCK = 1500
LEAF = 8
SLACK = 1e-7  # keeps rounding from pruning a pair at the threshold


@dataclass
class Node:
    """A ball of a cover tree: its centre and the points it covers, or the balls they are in."""

    center: int
    radius: float
    points: np.ndarray
    children: list[Node] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, center: int = 0, points: np.ndarray | None = None, away: np.ndarray | None = None) -> Node:
    """Build a tree: children have half the radius at most, and the first keeps its parent's centre."""
    if points is None:
        points = np.arange(len(vectors))
        away = np.linalg.norm(vectors - vectors[center], axis=1)
    node = Node(center, float(away.max()), points)
    if len(points) <= LEAF or node.radius < SLACK:
        return node
    while len(points):
        near = away <= node.radius / 2
        node.children.append(cover_tree(vectors, center, points[near], away[near]))
        points = points[~near]
        if len(points):
            center = int(points[0])
            away = np.linalg.norm(vectors[points] - vectors[center], axis=1)
    return node


class Links:
    """Links between two blocks: how many rows each vector is linked to, and edges that connect the same groups."""

    def __init__(self, left: np.ndarray, right: np.ndarray, weights: tuple[np.ndarray, np.ndarray], same: bool, cosine: float):
        self.left, self.right, self.same, self.cosine = left, right, same, cosine
        self.weights = weights
        self.reach = math.sqrt(2 - 2 * cosine)
        self.linked = (np.zeros(len(left)), np.zeros(len(right)))
        self.edges: list[tuple[int, int]] = []
        self.root = list(range(len(left) + (0 if same else len(right))))
        if len(left) and len(right):
            a = cover_tree(left)
            self.visit(a, a if same else cover_tree(right))

    def visit(self, a: Node, b: Node) -> None:
        """Find the links between two nodes; a node met with itself counts every pair in both directions."""
        apart = float(np.linalg.norm(self.left[a.center] - self.right[b.center]))
        if apart > a.radius + b.radius + self.reach + SLACK:
            return
        if apart + a.radius + b.radius < self.reach - SLACK:
            self.count(a.points, b.points, None)
        elif not a.children and not b.children:
            self.count(a.points, b.points, self.left[a.points] @ self.right[b.points].T >= self.cosine)
        else:
            above, below = a.children or [a], b.children or [b]
            centers = self.left[[n.center for n in above]] @ self.right[[n.center for n in below]].T
            apart = np.sqrt(np.maximum(2 - 2 * centers, 0))
            bound = np.add.outer([n.radius for n in above], [n.radius for n in below]) + self.reach + SLACK
            for i, j in np.argwhere(apart <= bound):
                self.visit(above[i], below[j])

    def count(self, a: np.ndarray, b: np.ndarray, linked: np.ndarray | None) -> None:
        if linked is None:
            self.linked[0][a] += self.weights[1][b].sum()
            self.linked[1][b] += self.weights[0][a].sum()
            pairs = [(a[0], x) for x in b] + [(x, b[0]) for x in a]
        else:
            self.linked[0][a] += linked @ self.weights[1][b]
            self.linked[1][b] += self.weights[0][a] @ linked
            pairs = [(a[i], b[j]) for i, j in np.argwhere(linked)]
        shift = 0 if self.same else len(self.left)
        for x, y in pairs:
            x, y = self.find(int(x)), self.find(int(y) + shift)
            if x != y:
                self.root[y] = x
                self.edges.append((x, y))

    def find(self, x: int) -> int:
        while self.root[x] != x:
            self.root[x] = self.root[self.root[x]]
            x = self.root[x]
        return x


def _unit_vectors(table: DataFrame, id_col: str, vector_col: str, label_col: str) -> DataFrame:
    """``id, kind, unit``: the label with the number of dimensions, and the vector at length one.

    Both are null for rows that can't be compared: those without a label, and
    vectors that are null, zero, or hold null or non-finite components.
    """
    vector = F.col("vector")
    finite = ~F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    # Dividing by the largest component first keeps squares from overflowing.
    scaled = F.transform("vector", lambda x: x / F.array_max(F.transform("vector", F.abs)))
    length = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.col("label").isNotNull() & vector.isNotNull() & finite & F.exists("vector", lambda x: x != 0)
    return (
        table.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
        .withColumn("kind", F.when(usable, F.struct("label", F.size("vector").alias("size"))))
        .withColumn("scaled", F.when(F.col("kind").isNotNull(), scaled))
        .select("id", "kind", F.transform("scaled", lambda x: x / length).alias("unit"))
    )


def _with_cells(vectors: DataFrame, pivots: pd.DataFrame) -> DataFrame:
    """Every vector with the nearest pivot of its kind, as ``cell``, and the distance to it.

    Kinds without a pivot form cell -1, whose radius covers everything.
    """
    by_kind = {kind: (rows.index.to_numpy(), np.stack(rows["unit"])) for kind, rows in pivots.groupby("kind")}

    @F.pandas_udf("cell int, away double")
    def nearest(kinds: pd.Series, units: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame({"cell": -1, "away": 2.0}, index=range(len(kinds)))
        for kind, rows in kinds.reset_index(drop=True).groupby(kinds.to_numpy()).groups.items():
            if kind in by_kind:
                numbers, centers = by_kind[kind]
                given = np.stack(units.iloc[rows])
                best = (given @ centers.T).argmax(axis=1)
                found.loc[rows, "cell"] = numbers[best]
                found.loc[rows, "away"] = np.linalg.norm(given - centers[best], axis=1)
        return found

    # The kind as text is a plain key for the tasks.
    return vectors.withColumn("near", nearest(F.to_json("kind"), "unit")).select("*", "near.*").drop("near")


def _block_pairs(cells: DataFrame, pivots: pd.DataFrame, cosine: float) -> DataFrame:
    """Pairs ``a <= b`` of blocks in cells that can hold a link. ``cells`` has ``kind, cell, blocks, radius``."""
    reach = math.sqrt(2 - 2 * cosine) + SLACK
    radius = np.full(len(pivots), -np.inf)
    for r in cells.where("cell >= 0").select("cell", "radius").collect():  # at most one per pivot
        radius[r.cell] = r.radius
    by_kind = {kind: (rows.index.to_numpy(), np.stack(rows["unit"])) for kind, rows in pivots.groupby("kind")}
    kinds = pivots["kind"].to_numpy()

    @F.pandas_udf("array<int>")
    def partners(cell: pd.Series) -> pd.Series:
        found = []
        for c in cell:
            if c < 0:
                found.append([c])
                continue
            numbers, centers = by_kind[kinds[c]]
            apart = np.linalg.norm(centers - centers[np.searchsorted(numbers, c)], axis=1)
            found.append(numbers[(numbers >= c) & (apart <= radius[c] + radius[numbers] + reach)].tolist())
        return pd.Series(found)

    block = lambda side: F.struct("kind", F.col(f"cell_{side}").alias("cell"), F.col(f"block_{side}").alias("block"))
    blocks = lambda side: cells.select("kind", F.col("cell").alias(f"cell_{side}"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias(f"block_{side}"))
    near = blocks("a").withColumn("cell_b", F.explode(partners("cell_a")))
    ordered = (F.col("cell_a") < F.col("cell_b")) | (F.col("block_a") <= F.col("block_b"))
    return near.join(blocks("b"), ["kind", "cell_b"]).where(ordered).select(block("a").alias("a"), block("b").alias("b"))


def _links_of_pair(cosine: float):
    def find(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("node")
        sides = [rows[rows["side"] == s] for s in (0, 1)]
        same = sides[1].empty
        if same:
            sides[1] = sides[0]
        units = [np.stack(side["unit"]) for side in sides]
        found = Links(*units, tuple(side["n"].to_numpy(float) for side in sides), same, cosine)
        counted = [(node, int(n), None) for side, linked in zip(sides[: 1 if same else 2], found.linked) for node, n in zip(side["node"], linked) if n]
        nodes = sides[0]["node"].tolist() + ([] if same else sides[1]["node"].tolist())
        return pd.DataFrame(counted + [(nodes[x], 0, nodes[y]) for x, y in found.edges], columns=["node", "linked", "other"]).astype({"other": "Int64"})

    return find


def near_duplicates(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    cosine: float = 0.98,
) -> DataFrame:
    """Links and groups of near-duplicate vectors with equal labels.

    Returns one row per input row: ``vec_id``, ``n_links`` (other rows with a
    cosine of at least ``cosine``), ``component_id`` (smallest id reachable by
    links, its own included) and ``kept`` (whether that is its own id).

    Rows without a label, and vectors that are null, zero, of another length or
    hold null or non-finite components, link with nothing. Equal vectors are
    compared once and counted as often as they occur. Rows with a null id take
    part but never name a group and are not kept. Other columns are not read.
    """
    rows = stored(_unit_vectors(vectors, id_col, vector_col, label_col), "vectors")
    usable = rows.where("kind is not null")
    distinct = stored(
        usable.groupBy("kind", "unit").agg(F.count("*").alias("n"), F.min("id").alias("first_id")).withColumn("node", F.monotonically_increasing_id()),
        "distinct-vectors",
    )
    per_pivot = max(PER_PIVOT, distinct.count() // MAX_PIVOTS)
    pivots = distinct.where(F.pmod(F.xxhash64("node"), F.lit(per_pivot)) == 0).select(F.to_json("kind").alias("kind"), "unit").toPandas()
    placed = stored(_with_cells(distinct, pivots), "cells")
    cells = stored(
        placed.groupBy("kind", "cell").agg(F.ceil(F.count("*") / BLOCK).alias("blocks"), F.max("away").alias("radius")), "cell-sizes"
    )
    own_block = F.pmod(F.xxhash64("node", F.lit("block")), "blocks")
    dealt = placed.join(cells.drop("radius"), ["kind", "cell"]).select(
        F.struct("kind", "cell", own_block.alias("block")).alias("block"), "node", "unit", "n"
    )
    pairs = stored(_block_pairs(cells, pivots, cosine), "block-pairs")
    sides = pairs.select("a", "b", F.lit(0).alias("side"), F.col("a").alias("block")).union(
        pairs.where("a != b").select("a", "b", F.lit(1), F.col("b"))
    )
    found = stored(
        sides.join(dealt, "block")
        .groupBy("a", "b")
        .applyInPandas(_links_of_pair(cosine), "node long, linked long, other long"),
        "vector-links",
    )
    edges = found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b"))
    component = F.coalesce("component", "node").alias("component")
    groups = (
        distinct.join(found.groupBy("node").agg(F.sum("linked").alias("linked")), "node")
        .join(connected_components(edges), "node", "left")
        .select("kind", "unit", "first_id", F.col("linked") - 1, component)
        .toDF("kind", "unit", "first_id", "n_links", "component")
    )
    named = groups.groupBy("component").agg(F.min("first_id").alias("component_id"))
    groups = groups.join(named, "component").select("kind", "unit", "n_links", "component_id")
    alone = rows.where("kind is null").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    linked = usable.join(groups, ["kind", "unit"]).select("id", "n_links", "component_id")
    return linked.union(alone).select(
        F.col("id").alias("vec_id"), "n_links", "component_id", F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")
    )


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` at a cosine of 0.98."""
    return near_duplicates(table(spark, folder, "embeddings"))
