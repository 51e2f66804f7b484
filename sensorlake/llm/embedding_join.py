"""Near-duplicate embeddings: all pairs above a cosine, found by traversing
cover trees in pairs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake.llm.components import connected_components
from sensorlake.session import materialize

MIN_COSINE = 0.9
BLOCK_VECTORS = 4096
"""Vectors of one cover tree; every two trees meet in a task."""
STEP_PAIRS = 100_000
"""Node pairs measured at once; bounds a task's memory."""
SLACK = 1e-7
"""Widens the pruning bounds beyond rounding errors; cosines decide every pair."""
SINGLE_SLACK = 1e-5
"""The same for products in single precision."""


def cover_tree(points: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Nested levels over unit vectors, with radii halving from 1/2 to 1/8 (two
    nodes of radius 1 could never be ruled out).

    Each level is ``(centers, radii, parents)``: positions of its nodes'
    centres in ``points``, the greatest distance from a centre to any point
    below it, and the nodes above.  Each level keeps all centres of the level
    above; the last level holds every point as a node of radius 0.
    """
    levels, above = [], np.zeros(len(points), np.intp)
    rough = points.astype(np.float32)  # good enough to choose centres; radii are measured exactly
    centers = np.empty(0, np.intp)
    for reach in (0.5, 0.25, 0.125, None):
        if reach is None:
            centers, node = np.arange(len(points)), np.arange(len(points))
        else:
            centers, node = _cover(rough, centers, above, reach)
        away = np.sqrt(np.maximum(0, 2 - 2 * np.einsum("ij,ij->i", points, points[centers[node]])))
        radii = np.zeros(len(centers))
        np.maximum.at(radii, node, away)
        levels.append((centers, radii if reach else np.zeros(len(centers)), above[centers]))
        above = node
    return levels


def _cover(points: np.ndarray, centers: np.ndarray, above: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """Centres such that each point lies within ``reach`` of one below the same parent."""
    order = np.argsort(above, kind="stable")
    families = np.split(order, np.flatnonzero(np.diff(above[order])) + 1)
    single = [x[0] for x in families if len(x) == 1]
    chosen, node = list(single), np.full(len(points), -1)
    node[single] = np.arange(len(single))
    kept = np.zeros(len(points), bool)
    kept[centers] = True
    for members in families:
        if len(members) < 2:
            continue
        members = members[np.argsort(~kept[members], kind="stable")]  # the parent's centre stays a centre
        while len(members):
            some = members[:64]
            near = points[members] @ points[some].T >= 1 - reach * reach / 2
            free = np.ones(len(members), bool)
            alone = np.count_nonzero(near, axis=0) == 1
            for k, center in enumerate(some):
                if alone[k]:
                    node[center] = len(chosen)
                    chosen.append(center)
                    free[k] = False
                elif free[k]:
                    below = near[:, k] & free
                    below[k] = True
                    node[members[below]] = len(chosen)
                    chosen.append(center)
                    free &= ~below
            members = members[free]
    return np.array(chosen, np.intp), node


def close_pairs(left: np.ndarray, right: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions ``(i, j)`` of all pairs of unit vectors with at least this cosine.

    Both trees are descended level by level.  A pair of nodes goes on only if
    its centres are no further apart than both covering radii and the distance
    that the cosine allows.
    """
    limit = np.sqrt(2 - 2 * cosine) + SLACK
    left_tree = cover_tree(left)
    right_tree = left_tree if left is right else cover_tree(right)
    pairs = None
    for (a, a_radii, a_above), (b, b_radii, b_above) in zip(left_tree, right_tree):
        if pairs is None:
            pairs = _near_tops(left[a], a_radii, right[b], b_radii, limit)
            continue
        found = [np.empty((2, 0), np.intp)]
        for x, y, products in _nodes_below(pairs, a_above, b_above, left[a], right[b]):
            near = products >= 1 - (limit + a_radii[x] + b_radii[y]) ** 2 / 2  # as distances of unit vectors
            found.append(np.stack([x[near], y[near]]))
        pairs = np.concatenate(found, axis=1)
    exact = [np.einsum("ij,ij->i", left[i], right[j]) >= cosine for i, j in np.array_split(pairs, pairs.shape[1] // STEP_PAIRS + 1, axis=1)]
    return tuple(pairs[:, np.concatenate(exact)])


def _near_tops(a: np.ndarray, a_radii: np.ndarray, b: np.ndarray, b_radii: np.ndarray, limit: float) -> np.ndarray:
    """Every two top nodes that may hold close points, as two rows of positions.

    Nodes of one point come first: a step of them shares one row of bounds."""
    order = np.argsort(a_radii, kind="stable")
    a, b = a.astype(np.float32), b.astype(np.float32)
    found = [np.empty((2, 0), np.intp)]
    for x in np.array_split(order, len(a) * len(b) // (8 * STEP_PAIRS) + 1):
        radii = a_radii[x][:, None] if a_radii[x].any() else 0.0
        bounds = 1 - (limit + radii + b_radii) ** 2 / 2 - SINGLE_SLACK
        i, j = np.nonzero(a[x] @ b.T >= bounds.astype(np.float32))
        found.append(np.stack([x[i], j]))
    return np.concatenate(found, axis=1)


def _nodes_below(pairs: np.ndarray, a_above: np.ndarray, b_above: np.ndarray, a: np.ndarray, b: np.ndarray):
    """Every two nodes below the given pairs and the products of their centres, in steps."""
    a_order, b_order = np.argsort(a_above, kind="stable"), np.argsort(b_above, kind="stable")
    a_ends, b_ends = (np.append(0, np.cumsum(np.bincount(above))) for above in (a_above, b_above))
    wide = np.diff(b_ends)[pairs[1]]
    many = np.diff(a_ends)[pairs[0]] * wide
    ends = np.append(0, np.cumsum(many))
    for start in range(0, int(ends[-1]), STEP_PAIRS):
        at = np.arange(start, min(start + STEP_PAIRS, ends[-1]))
        of = np.searchsorted(ends, at, "right") - 1
        at -= ends[of]
        x = a_order[a_ends[pairs[0, of]] + at // wide[of]]
        y = b_order[b_ends[pairs[1, of]] + at % wide[of]]
        yield x, y, np.einsum("ij,ij->i", a[x], b[y])


def embedding_groups(vectors: DataFrame, cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links`` (other vectors with
    at least this cosine), ``component_id`` (smallest id reachable through such
    links) and ``kept`` (whether that is its own).

    Vectors that are null, empty, zero or hold a null or non-finite component
    link with nothing, and neither do vectors of different length.  Rows that
    repeat an id count as further vectors.  Other columns are ignored.

    Equal vectors are joined first and weigh as many as they are.  The others
    are dealt into blocks, and a task builds and traverses the cover trees of
    two blocks; it returns counts and one link per joined group, never a
    group's pairs.
    """
    vectors = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = F.coalesce(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0), F.lit(False)
    )
    vectors = vectors.withColumn("vector", F.when(usable, F.transform("vector", lambda x: x + F.lit(0.0))))
    distinct = vectors.where("vector IS NOT NULL").groupBy("vector").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"))
    # different vectors may share an id, so each gets a number of its own
    distinct = materialize(distinct.withColumn("node", F.monotonically_increasing_id()), "distinct-vectors")
    sizes = {r.n: r.vectors for r in distinct.groupBy(F.size("vector").alias("n")).agg(F.count("*").alias("vectors")).collect()}

    blocks = F.create_map(*(F.lit(x) for n, count in sizes.items() for x in (n, -(-count // BLOCK_VECTORS)))) if sizes else F.lit(None)
    dealt = distinct.select("node", "copies", "vector", F.size("vector").alias("length"))
    dealt = dealt.withColumn("blocks", blocks[F.col("length")].cast("int") if sizes else F.lit(1))
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node"), "blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = dealt.select("length", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "own", "node", "copies", "vector")
    found = dealt.groupBy("length", "left", "right").applyInArrow(_linker(cosine), "node long, links long, root long")
    found = materialize(found, "vector-links")

    counts = found.groupBy("node").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("node").alias("a"), F.col("root").alias("b")))
    smallest = distinct.join(groups, "node").groupBy("component").agg(F.min("first_id").alias("component_id"))
    whole = distinct.join(counts, "node", "left").join(groups, "node", "left").join(smallest, "component", "left").select(
        "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "first_id").alias("component_id")
    )
    component = F.coalesce("component_id", "vec_id")
    return vectors.join(whole, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (F.col("vec_id") == component).alias("kept")
    )


def _linker(cosine: float):
    def link(table: pa.Table) -> pa.Table:
        left, right = table["left"][0].as_py(), table["right"][0].as_py()
        ids, copies, own = (table[c].to_numpy() for c in ("node", "copies", "own"))
        points = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        points = points / np.abs(points).max(axis=1, keepdims=True)  # keeps squares of extreme values finite
        points /= np.linalg.norm(points, axis=1, keepdims=True)
        a = np.flatnonzero(own == left)
        b = a if left == right else np.flatnonzero(own == right)
        i, j = close_pairs(*([points[a]] * 2 if left == right else [points[a], points[b]]), cosine)
        i, j = a[i], b[j]
        apart = i != j
        i, j = i[apart], j[apart]
        if left != right:
            i, j = np.append(i, j), np.append(j, i)
        links = np.bincount(i, weights=copies[j], minlength=len(ids)).astype(np.int64)
        roots = np.arange(len(ids))
        while True:  # each vector takes its links' smallest root until none changes
            lower = roots.copy()
            np.minimum.at(lower, i, roots[j])
            lower = lower[lower]
            if (lower == roots).all():
                break
            roots = lower
        some = links > 0
        return pa.table({"node": ids[some], "links": links[some], "root": ids[roots[some]]})

    return link


def near_duplicate_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embedding_groups(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
