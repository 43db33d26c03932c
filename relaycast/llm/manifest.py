"""A manifest of a dataset as a tree of SHA-256 hashes.

The leaves of a source, in the order of their keys, are hashed in runs of three until one
node is left, the source's root; the roots of all sources are then hashed in the same way
to the root of the dataset. Whoever holds that root can tell for any row, from its path of
sibling hashes alone, whether the row is still the same.

Each parent keeps a copy of its hash state from before every child. To see what root a
changed child leads to, the matching copy goes on with the new hash and the siblings to
its right; nothing to its left is hashed again.

Trees are cut into subtrees of ``3 ** LEVELS`` nodes, which tasks hash independently of
each other, however large a source is. Subtree roots are the leaves of the next layer.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaycast.operators.joins import join_small
from relaycast.operators.ranking import global_rank
from relaycast.session import ship_library

FANOUT = 3
LEVELS = 7
SPAN = FANOUT ** LEVELS
_DIGEST = 64   # characters


def row_hash(*columns: Column) -> Column:
    """SHA-256 of the values in lowercase hex: ``-`` for null, else length in UTF-8, colon and value."""
    texts = [c.cast("string") for c in columns]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Parent:
    """A node over up to three children, given as one string of their hashes."""

    def __init__(self, children: str):
        self.children = children
        state = sha256()
        self.before = []
        for i in range(0, len(children), _DIGEST):
            self.before.append(state.copy())
            state.update(children[i:i + _DIGEST].encode())
        self.digest = state.hexdigest()

    def replaced(self, slot: int, digest: str) -> str:
        """This node's hash if the child in ``slot`` had another one."""
        state = self.before[slot].copy()
        state.update((digest + self.children[(slot + 1) * _DIGEST:]).encode())
        return state.hexdigest()

    def siblings(self, slot: int) -> list[str]:
        """Hashes of the other children."""
        starts = range(0, len(self.children), _DIGEST)
        return [self.children[i:i + _DIGEST] for i in starts if i != slot * _DIGEST]


class Subtree:
    """All parents above up to ``SPAN`` neighbouring nodes of a layer with ``size`` nodes."""

    def __init__(self, nodes: list[str], size: int):
        self.layers: list[list[Parent]] = []
        while size > 1 and len(self.layers) < LEVELS:
            parents = [Parent("".join(nodes[i:i + FANOUT])) for i in range(0, len(nodes), FANOUT)]
            self.layers.append(parents)
            nodes, size = [p.digest for p in parents], -(-size // FANOUT)
        self.root = nodes[0]

    def path(self, node: int) -> Iterator[tuple[Parent, int]]:
        """The node's parents from the bottom up, each with the slot that leads to the node."""
        for parents in self.layers:
            yield parents[node // FANOUT], node % FANOUT
            node //= FANOUT


def _lifted(nodes: DataFrame) -> DataFrame:
    """The next layer: the root of each subtree."""

    def root(key, group):
        group = group.sort_values("place")
        size = group["size"].iloc[0]
        return pd.DataFrame({"tree": key[0], "place": key[1], "size": -(-size // SPAN),
                             "hash": Subtree(group["hash"].tolist(), size).root}, index=[0])

    grouped = nodes.select("tree", "place", "size", "hash").groupBy("tree", F.expr(f"place div {SPAN}"))
    return grouped.applyInPandas(root, "tree long, place long, size long, hash string")


def _layers(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and all layers above them, up to the one with a single node for each tree."""
    layers = [nodes, _lifted(nodes).checkpoint()]
    while (layers[-1].agg(F.max("size")).first()[0] or 0) > 1:
        layers.append(_lifted(layers[-1]).checkpoint())
    return layers


_PATH = "children array<string>, slots array<int>, subroot string, root string"


def _paths(nodes: DataFrame, above: DataFrame) -> DataFrame:
    """Each node's path to the root, from the paths of the layer above."""

    def extend(key, group, up):
        group, up = group.sort_values("place"), up.iloc[0]
        tree = Subtree(group["hash"].tolist(), group["size"].iloc[0])
        paths = [list(tree.path(i)) for i in range(len(group))]
        return pd.DataFrame({
            "tree": key[0], "place": group["place"],
            "children": [[p.children for p, _ in path] + list(up["children"]) for path in paths],
            "slots": [[slot for _, slot in path] + list(up["slots"]) for path in paths],
            "subroot": up["subroot"], "root": up["root"]})

    grouped = nodes.groupBy("tree", F.expr(f"place div {SPAN}"))
    return grouped.cogroup(above.groupBy("tree", "place")).applyInPandas(extend, f"tree long, place long, {_PATH}")


def manifest(docs: DataFrame, leaf: Column, changed: Column | None = None, key: str = "doc_id",
             source: str = "source") -> DataFrame:
    """One row per input row: ``key``, ``leaf``, ``subroot``, ``root``, ``proof`` and ``folded_root``.

    ``leaf`` is a row's hash, as :func:`row_hash` makes it. ``proof`` lists the hashes of
    its siblings up to the root, from left to right within each run. ``folded_root`` is the
    root that follows from ``changed`` (by default the leaf itself) in place of the leaf.

    Leaves are ordered by key, nulls first; rows that repeat a key follow by their hash, so
    a rerun gives the same root. A missing source is a source like any other and comes
    first. Other columns play no part unless ``leaf`` reads them. An empty table gives an
    empty result.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.struct(F.col(source).alias("name")).alias("origin"), F.col(key).alias("id"), leaf.alias("hash"),
                       (leaf if changed is None else changed).alias("changed"))
    # The last column only spreads rows that repeat in full over several tasks.
    ranked = global_rank(rows.withColumn("spread", F.monotonically_increasing_id()),
                         ["origin", "id", "hash", "changed", "spread"])
    sources = ranked.groupBy("origin").agg(F.min("rank").alias("tree"), F.count(F.lit(1)).alias("size"))
    leaves = join_small(ranked, sources, "origin").select(
        "tree", (F.col("rank") - F.col("tree")).alias("place"), "size",
        F.col("id").cast("string").alias("id"), "hash", "changed")

    layers = _layers(leaves)
    subroots = global_rank(layers[-1].select("tree", "hash"), ["tree"])
    n = subroots.count()
    tops = _layers(subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("rank") - 1).alias("place"),
                                   F.lit(n).cast("long").alias("size"), "hash"))
    paths = tops[-1].select("tree", "place", F.array().cast("array<string>").alias("children"),
                            F.array().cast("array<int>").alias("slots"), F.lit("").alias("subroot"), F.col("hash").alias("root"))
    for nodes in reversed(tops[:-1]):
        paths = _paths(nodes, paths)
    paths = subroots.join(paths.withColumn("rank", F.col("place") + 1).drop("tree"), "rank").select(
        "tree", F.lit(0).cast("long").alias("place"), "children", "slots", F.col("hash").alias("subroot"), "root")
    for nodes in reversed(layers[1:-1]):
        paths = _paths(nodes, paths)

    def prove(_, group, up):
        group, up = group.sort_values("place"), up.iloc[0]
        tree = Subtree(group["hash"].tolist(), group["size"].iloc[0])
        above = [(Parent(children), slot) for children, slot in zip(up["children"], up["slots"])]
        proofs, folded = [], []
        for i, digest in enumerate(group["changed"]):
            path = [*tree.path(i), *above]
            proofs.append([digest for parent, slot in path for digest in parent.siblings(slot)])
            for parent, slot in path:
                digest = parent.replaced(slot, digest)
            folded.append(digest)
        return pd.DataFrame({"id": group["id"], "leaf": group["hash"], "subroot": up["subroot"], "root": up["root"],
                             "proof": proofs, "folded_root": folded})

    kind = docs.schema[key].dataType.simpleString()
    grouped = leaves.groupBy("tree", F.expr(f"place div {SPAN}")).cogroup(paths.groupBy("tree", "place"))
    proved = grouped.applyInPandas(prove, "id string, leaf string, subroot string, root string, proof array<string>, "
                                          "folded_root string")
    return proved.select(F.col("id").cast(kind).alias(key), "leaf", "subroot", "root", "proof", "folded_root")
