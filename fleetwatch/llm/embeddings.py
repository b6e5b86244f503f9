"""Near-duplicate embeddings: all pairs above a cosine, found by traversing pairs of cover trees.

Vectors are dealt to blocks, and each block becomes a tree of nested levels
whose nodes cover their points within halving radii. Trees are built once. For
every pair of blocks the two are descended together: a pair of nodes whose
distance exceeds their covering radii plus the threshold holds no pair of points
and is pruned. A task compares two groups of blocks, and pairs of groups take
turns, so that only a few copies of the trees are on disk at a time.
"""

from __future__ import annotations

import pickle
from functools import reduce
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetwatch.llm.components import connected_components
from fleetwatch.llm.storage import stored

BLOCK = 4096
#: Groups of blocks that are compared with each other: this many, or more if they would hold too many blocks for a task.
GROUPS, GROUP_BLOCKS = 16, 8
#: A turn sends every tree to two tasks, or to more while that makes no more vectors than this.
TURN_VECTORS = 1 << 18
#: Wider nodes would prune nothing: two of radius 1 may hold close points wherever they lie.
RADII = (0.5, 0.25)
#: Rounding errors of double and of single precision, in which the top levels are compared first.
_SLACK, _COARSE = 1e-9, 1e-5


class CoverTree:
    """Unit vectors under nested levels; level ``k`` covers within ``RADII[k]``, the last level is the points."""

    def __init__(self, points: np.ndarray):
        self.points = points
        centres, self.levels = np.zeros(0, np.int64), []
        for radius in RADII:
            centres = self._cover(centres, radius)
            self.levels.append(centres)
        self.levels.append(np.arange(len(points)))
        self.children: list[tuple[np.ndarray, np.ndarray]] = []  # per level: children by node, and where each node's begin
        below = np.arange(len(points))  # the node above each point, from the last level up
        self.reach = [np.zeros(len(points))]
        for upper, lower in reversed(list(pairwise(self.levels))):
            parent = self._nearest(lower, upper)
            order = np.argsort(parent, kind="stable")
            self.children.insert(0, (order, np.searchsorted(parent[order], np.arange(len(upper) + 1))))
            below = parent[below]
            reach = np.zeros(len(upper))
            np.maximum.at(reach, below, np.linalg.norm(points - points[upper[below]], axis=1))
            self.reach.insert(0, reach)

    def _cover(self, centres: np.ndarray, radius: float) -> np.ndarray:
        """Add centres until every point is within ``radius`` of one."""
        least = 1 - radius * radius / 2
        for low in range(0, len(self.points), 256):
            part = np.arange(low, min(low + 256, len(self.points)))
            open_ = part[(self.points[part] @ self.points[centres].T).max(1, initial=-2) < least]
            near = self.points[open_] @ self.points[open_].T >= least
            new: list[int] = []
            for i in range(len(open_)):
                if not near[i, new].any():
                    new.append(i)
            centres = np.append(centres, open_[new])
        return centres

    def _nearest(self, lower: np.ndarray, upper: np.ndarray) -> np.ndarray:
        return np.concatenate([
            (self.points[lower[i : i + 512]] @ self.points[upper].T).argmax(1) for i in range(0, len(lower), 512)
        ])


def close_pairs(a: CoverTree, b: CoverTree, cosine: float):
    """Blocks of index pairs (points of a, points of b) whose cosine is ``cosine`` or more."""
    apart = np.sqrt(2 - 2 * cosine)

    def descend(level: int, x: np.ndarray, y: np.ndarray):
        if level == len(a.levels) - 1:
            yield x, y
            return
        (order_a, begin_a), (order_b, begin_b) = a.children[level], b.children[level]
        n_a, n_b = np.diff(begin_a)[x], np.diff(begin_b)[y]
        total = np.cumsum(n_a * n_b)
        low = 0
        while low < len(x):  # expand as many node pairs at once as give about a million child pairs
            high = max(low + 1, int(np.searchsorted(total, (total[low - 1] if low else 0) + (1 << 20), "right")))
            p, q, size = x[low:high], y[low:high], (n_a * n_b)[low:high]
            within = np.arange(int(size.sum())) - np.repeat(np.cumsum(size) - size, size)
            width = np.repeat(n_b[low:high], size)
            i = order_a[np.repeat(begin_a[p], size) + within // width]
            j = order_b[np.repeat(begin_b[q], size) + within % width]
            yield from descend(level + 1, *keep(level + 1, i, j))
            low = high

    def keep(level: int, i: np.ndarray, j: np.ndarray):
        dot = np.einsum("nd,nd->n", a.points[a.levels[level][i]], b.points[b.levels[level][j]])
        if level == len(a.levels) - 1:
            near = dot >= cosine
        else:
            near = np.sqrt(np.maximum(0, 2 - 2 * dot)) <= a.reach[level][i] + b.reach[level][j] + apart + _SLACK
        return i[near], j[near]

    # Most nodes of the top level cover a single point. Nodes are taken in order of
    # reach, so that one bound on the cosine holds for a whole stretch of them.
    order_a, order_b = np.argsort(a.reach[0]), np.argsort(b.reach[0])
    top_a, top_b = (t.points[t.levels[0][o]].astype(np.float32) for t, o in ((a, order_a), (b, order_b)))
    for low in range(0, len(order_a), 512):
        i = order_a[low : low + 512]
        for at in range(0, len(order_b), 512):
            j = order_b[at : at + 512]
            far = min(2.0, a.reach[0][i[-1]] + b.reach[0][j[-1]] + apart)
            near = np.flatnonzero(top_a[low : low + 512] @ top_b[at : at + 512].T >= 1 - far * far / 2 - _COARSE)
            yield from descend(0, *keep(0, i[near // len(j)], j[near % len(j)]))


def _unit(vectors: np.ndarray) -> np.ndarray:
    points = vectors.astype(np.float64)
    points /= np.abs(points).max(1, keepdims=True)
    return points / np.linalg.norm(points, axis=1, keepdims=True)


def _packed(tree: CoverTree, vectors: np.ndarray, *columns: np.ndarray) -> bytes:
    """A tree with the vectors as they were given, which take half the space of its points or less."""
    tree.points = vectors
    return pickle.dumps((tree, *columns))


def _unpacked(data: bytes) -> tuple:
    tree, *columns = pickle.loads(data)
    tree.points = _unit(tree.points)
    return tree, *columns


def _roots(n: int, x: np.ndarray, y: np.ndarray, root: np.ndarray) -> np.ndarray:
    """Labels after joining the ends of each link; ``root`` has the labels so far."""
    while True:
        least = np.minimum(root[x], root[y])
        before = root.copy()
        for end in (x, y):
            np.minimum.at(root, root[end], least)
            np.minimum.at(root, end, least)
        while (root[root] != root).any():
            root = root[root]
        if (root == before).all():
            return root


def near_duplicate_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", cosine: float = 0.9) -> DataFrame:
    """Links and groups of vectors by cosine: (``key``, n_links, component_id, kept), a row per input row.

    Two rows are linked when their cosine, in double precision, is ``cosine``
    or more. component_id is the smallest key reachable by links, and that row
    is kept. Vectors that are NULL or zero or hold NULL or non-finite numbers
    have no links, nor have vectors of different lengths with each other. Equal
    vectors are compared once and counted as often as they occur. Rows may
    share a key or have none; a group's NULL keys count for its component_id
    only if it has no other. All pairs of blocks are compared, so work grows
    with the square of the number of different vectors.
    """
    kind = "array<float>" if dict(vectors.dtypes)[vector] == "array<float>" else "array<double>"
    rows = vectors.select(F.col(key).alias("id"), F.col(vector).cast(kind).alias("v"))
    sound = "coalesce(forall(v, x -> x is not null and not isnan(x) and abs(x) < double('infinity')) and exists(v, x -> x != 0), false)"
    rows = rows.withColumn("v", F.when(F.expr(sound), F.col("v")))
    # 128 bits stand for a vector where rows meet their results, so that vectors are not shuffled again.
    digest = [F.when(F.col("v").isNotNull(), F.xxhash64(F.lit(i), "v")).alias(d) for i, d in enumerate(("high", "low"))]
    distinct = rows.where("v is not null").groupBy("v").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    distinct = stored(distinct.withColumn("node", F.monotonically_increasing_id()), "vectors")
    n_distinct = max(1, distinct.count())
    blocks = -(-n_distinct // BLOCK)
    groups = max(min(blocks, GROUPS), -(-blocks // GROUP_BLOCKS))

    def build(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        given = group["v"].combine_chunks().flatten().to_numpy().reshape(len(group), -1)
        tree = _packed(CoverTree(_unit(given)), given, group["node"].to_numpy(), group["n"].to_numpy())
        return pa.table({"size": group["size"][:1], "block": group["block"][:1], "tree": [tree]})

    dealt = distinct.select("v", "node", "n", F.size("v").alias("size"), F.pmod(F.xxhash64("node"), F.lit(blocks)).cast("int").alias("block"))
    trees = stored(dealt.groupBy("size", "block").applyInArrow(build, "size int, block int, tree binary"), "cover-trees")

    def compare(pair: pa.Table) -> pa.Table:
        trees = [(block % groups, *_unpacked(tree.as_py())) for block, tree in zip(pair["block"].to_pylist(), pair["tree"])]
        a, b = pair["a"][0].as_py(), pair["b"][0].as_py()
        nodes, n = (np.concatenate([t[i] for t in trees]) for i in (2, 3))
        start = np.cumsum([0, *(len(t[2]) for t in trees)])
        links, root = np.zeros(len(nodes), np.int64), np.arange(len(nodes))
        for i, j in combinations_with_replacement(range(len(trees)), 2):
            if sorted((trees[i][0], trees[j][0])) != [a, b]:
                continue
            for x, y in close_pairs(trees[i][1], trees[j][1], cosine):
                x, y = x + start[i], y + start[j]
                if i == j:
                    x, y = x[x < y], y[x < y]
                if len(x):
                    np.add.at(links, x, n[y])
                    np.add.at(links, y, n[x])
                    root = _roots(len(nodes), x, y, root)
        some = links > 0
        return pa.table([pa.array(nodes[some]), pa.array(nodes[root][some]), pa.array(links[some])], names=["node", "with", "links"])

    # Groups whose numbers add up to the same, modulo their count, meet in the same round: each group has one partner in it.
    rounds = max(2, TURN_VECTORS // n_distinct)
    turns = []
    for first in range(0, groups, rounds):
        meet = F.explode(F.sequence(F.lit(first), F.lit(min(first + rounds, groups) - 1))).alias("round")
        group = F.col("block") % groups
        other = F.pmod(F.col("round") - group, F.lit(groups))
        pairs = trees.select("*", meet).select("size", "block", "tree", F.least(group, other).alias("a"), F.greatest(group, other).alias("b"))
        turns.append(stored(pairs.groupBy("size", "a", "b").applyInArrow(compare, "node bigint, with bigint, links bigint"), "vector-links"))
    found = reduce(DataFrame.unionByName, turns)
    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("with").alias("b")))
    named = groups.join(distinct.select("node", "first"), "node").groupBy("component").agg(F.min("first").alias("least"))
    known = distinct.join(counts, "node", "left").join(groups.join(named, "component"), "node", "left").select(
        *digest, (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("links"), F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("least")).alias("least")
    )
    component = F.when(F.col("high").isNull(), F.col("id")).otherwise(F.col("least"))
    return rows.select("id", *digest).join(known, ["high", "low"], "left").select(
        F.col("id").alias(key), F.coalesce("links", F.lit(0)).cast("bigint").alias("n_links"),
        component.alias("component_id"), F.col("id").eqNullSafe(component).alias("kept"),
    )
