"""Exact near-copy groups inside candidate clusters: which token sets reach a
Jaccard similarity, found with prefix filters under several token orders."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.shingles import mix, shingle_sets

BLOCK_MEMBERS = 2048
BLOCK_CHARACTERS = 3_000_000
"""Members of a cluster, and their text, that one task compares with as many
others; larger clusters meet block by block."""
ORDERS = (1, 2, 3)
"""Seeds of the token orders whose prefixes two similar sets must both share."""


def prefix_length(size, percent: int):
    """How many of a set's first tokens, in any order, every set at ``percent``
    similarity or more shares at least one of."""
    return size + (-percent * size) // 100 + 1


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the position of its group's first member; a group holds
    all sets reachable by pairs with 100 * intersection >= percent * union.

    Tokens are ordered by how many sets hold them, rarest first, and ties by a
    different scramble per order.  Two sets are compared only if they share a
    prefix token under every order and are not yet in one group.
    """
    n, sizes = len(sets), np.array([len(x) for x in sets])
    group = np.arange(n)
    if n < 2:
        return group
    owner = np.repeat(np.arange(n, dtype=np.int32), sizes)
    values, token, held = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    token = token.astype(np.int32)
    starts = np.append(0, np.cumsum(sizes))
    indexes = []
    for seed in ORDERS:
        place = np.empty(len(values), np.int32)
        place[np.lexsort((mix(values, seed), held))] = np.arange(len(values), dtype=np.int32)
        first = np.lexsort((place[token], owner))
        first = first[np.arange(len(first)) - starts[owner] < prefix_length(sizes, percent)[owner]]
        of, by = token[first], owner[first]
        listed = by[np.argsort(of, kind="stable")]
        bounds = np.append(0, np.cumsum(np.bincount(of, minlength=len(values))))
        indexes.append((of, np.searchsorted(by, np.arange(n + 1)), listed, bounds))
    marked = np.zeros(len(values), bool)
    done = np.zeros(n, bool)
    alone = np.bincount(owner, weights=held[token] == 1, minlength=n)
    for i in np.argsort(alone, kind="stable"):  # sets with few tokens of their own link most others
        near = done & (group != group[i])
        near &= (100 * np.minimum(sizes, sizes[i]) >= percent * np.maximum(sizes, sizes[i])) & (sizes > 0)
        done[i] = True
        for of, begins, listed, bounds in indexes:
            if not near.any():
                break
            shares = np.zeros(n, bool)
            for t in of[begins[i] : begins[i + 1]]:
                shares[listed[bounds[t] : bounds[t + 1]]] = True
            near &= shares
        left = np.flatnonzero(near)
        marked[token[starts[i] : starts[i + 1]]] = True
        while len(left):
            now, left = left[:16], left[16:]
            common = np.array([np.count_nonzero(marked[token[starts[j] : starts[j + 1]]]) for j in now])
            for j in now[100 * common >= percent * (sizes[i] + sizes[now] - common)]:
                a, b = sorted((group[i], group[j]))
                group[group == b] = a
            left = left[group[left] != group[i]]
        marked[token[starts[i] : starts[i + 1]]] = False
    return group


def links_in_clusters(members: DataFrame, percent: int, words: int) -> DataFrame:
    """``(a, b)`` links that connect exactly the similar members of each cluster.

    ``members(cluster, id, text)`` holds each text once.  A cluster larger
    than a block is cut into blocks and every two blocks meet in a task of
    their own, so no task holds more than two blocks.
    """

    def compare(table: pa.Table) -> pa.Table:
        ids = table["id"].to_numpy()
        sets = [x for part in table["text"].chunks for x in shingle_sets(part, words)]
        group = similar_groups(sets, percent)
        linked = group != np.arange(len(ids))
        return pa.table({"a": ids[linked], "b": ids[group[linked]]})

    blocks = members.groupBy("cluster").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_MEMBERS, F.sum(F.length("text")) / BLOCK_CHARACTERS, F.lit(1))).cast("int").alias("blocks")
    )
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    other = F.explode(F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("blocks") - 1)))
    dealt = (
        members.join(blocks, "cluster")
        .select("cluster", "id", "text", "blocks", own.alias("own"), other.alias("other"))
        .where("blocks = 1 OR own != other")
        .select("cluster", F.least("own", "other").alias("left"), F.greatest("own", "other").alias("right"), "id", "text")
    )
    return dealt.groupBy("cluster", "left", "right").applyInArrow(compare, "a long, b long")
