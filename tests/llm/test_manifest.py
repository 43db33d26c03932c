"""The hash tree against a plain tree over small made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from relaycast.llm import manifest

SCHEMA = "doc_id long, text string, source string, hash string, root string"


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def row_digest(*values) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values])


def top(nodes: list[str], path: list[tuple[list[str], int]] | None = None, at: int = 0) -> str:
    """Root over ``nodes``; ``path`` gets the run and the slot above node ``at`` in each layer."""
    while len(nodes) > 1:
        runs = [nodes[i:i + 3] for i in range(0, len(nodes), 3)]
        if path is not None:
            path.append((runs[at // 3], at % 3))
            at //= 3
        nodes = [digest(*run) for run in runs]
    return nodes[0]


def expected(rows):
    """Root, and for each row its key, leaf, subroot, proof and the root after its text was changed to ``x``."""
    sources = {}
    for doc_id, text, source, *_ in rows:
        sources.setdefault(source, []).append((doc_id is not None, doc_id or 0, row_digest(doc_id, text), doc_id))
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    leaves = {s: [r[2] for r in sorted(sources[s])] for s in names}
    subroots = [top(leaves[s]) for s in names]
    found = []
    for number, s in enumerate(names):
        for place, (*_, leaf, doc_id) in enumerate(sorted(sources[s], key=lambda r: r[:3])):
            path = []
            top(leaves[s], path, place)
            top(subroots, path, number)
            folded = row_digest(doc_id, "x")
            for run, slot in path:
                folded = digest(*run[:slot], folded, *run[slot + 1:])
            proof = [h for run, slot in path for i, h in enumerate(run) if i != slot]
            found.append((doc_id, leaf, subroots[number], top(subroots), proof, folded))
    return found


@pytest.mark.parametrize("sizes", [[1], [9, 10, 1, 2], [85, 0, 27, 28]])
def test_hashes_match_a_plain_tree(spark, monkeypatch, sizes):
    # Subtrees of nine leaves, so that few rows already make several layers of them.
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "SPAN", 9)
    names = [None, "b", "ä", "", "c"]
    rows = [(100 * s + i, ["é\n", None, "", "long " * 500][i % 4], names[s], "h", "r") for s, n in enumerate(sizes) for i in range(n)]
    rows += [rows[0], (None, "no key", None, "h", "r")]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    hashes = [manifest.row_hash(F.col("doc_id"), text) for text in (F.col("text"), F.lit("x"))]
    found = manifest.manifest(docs, *hashes).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows)))
    assert all(r.folded_root == r.root for r in manifest.manifest(docs, hashes[0]).collect())


def test_empty_table(spark):
    assert manifest.manifest(spark.createDataFrame([], SCHEMA), manifest.row_hash(F.col("text"))).count() == 0
