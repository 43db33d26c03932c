"""Near-duplicate documents by SimHash, found with covering locality-sensitive hashing.

A SimHash has 64 bits, each the majority vote of that bit over the hashes of a text's
word shingles. Documents are linked when their fingerprints differ in few bits.

Links are searched in ``2^(radius+1) - 1`` tables, each with a bit mask of its own. Every
bit position gets a non-zero vector of radius + 1 bits, and mask v covers the positions
whose vector has an odd dot product with v. For any ``radius`` positions there is a
non-zero v that is orthogonal to all their vectors, so one mask leaves out all of them:
two fingerprints that differ in no other positions are equal under that mask. No link
within the radius can be missed.

Documents with equal fingerprints are one node of the graph, so copies cost nothing. A
table cell with many different fingerprints is not compared pair by pair: the 64
positions are split into ``radius + 1`` groups, in one of which close fingerprints must
agree, and the cell is divided by the bits of each group. That repeats until cells are
small. After ``LEVELS`` divisions so few positions are left open that a cell cannot hold
more than a few hundred different fingerprints.
"""

from __future__ import annotations

import random
from itertools import repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.llm.components import component_roots
from relaycast.session import checkpoint_root, ship_library

SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
CELL = 24       # most fingerprints of a cell that are compared with each other
LEVELS = 8
_BLOCK = 1 << 15


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The text's fingerprint as an unsigned integer; 0 for null and for texts without words."""
    # bytes.lower and bytes.split treat ASCII letters and ASCII white space only.
    tokens = (text or "").encode("utf-8", "replace").lower().split()
    if not tokens:
        return 0
    if len(tokens) > words:
        shingles = map(b" ".join, zip(*(tokens[i:] for i in range(words))))
    else:
        shingles = iter([b" ".join(tokens)])
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    votes = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        block = hashes[start:start + _BLOCK].astype(">u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(votes * 2 > len(hashes)).tobytes(), "big")


def _signed(n: int) -> int:
    return n - (1 << 64) if n >> 63 else n


def fingerprints(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS):
    """Column with each text's SimHash as a signed long."""
    ship_library(docs.sparkSession)

    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        return pd.Series([_signed(simhash(t, words)) for t in texts], dtype="int64")

    return prints(docs[text])


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any two numbers within ``radius`` bits are equal under one of them."""
    vectors = (1 << (radius + 1)) - 1
    shuffled = random.Random(radius).sample(range(64), 64)
    owner = {bit: 1 + i % vectors for i, bit in enumerate(shuffled)}
    return [sum(1 << bit for bit in range(64) if (owner[bit] & v).bit_count() % 2)
            for v in range(1, vectors + 1)]


def _groups(radius: int, level: int) -> list[int]:
    """The 64 positions dealt into ``radius + 1`` groups, differently at each level."""
    shuffled = random.Random(f"{radius}/{level}").sample(range(64), 64)
    return [sum(1 << bit for bit in shuffled[g::radius + 1]) for g in range(radius + 1)]


def _literals(numbers):
    return F.array(*[F.lit(_signed(n)).cast("long") for n in numbers])


def close_pairs(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Pairs ``a`` < ``b`` of different fingerprints that are within ``radius`` bits.

    ``prints`` has one row per different ``print``. A pair may be returned more than once.
    """
    cells = prints.select("print", F.explode(_literals(covering_masks(radius))).alias("mask"))
    found = None
    for level in range(LEVELS + 1):
        keyed = cells.withColumn("cell", F.col("print").bitwiseAND(F.col("mask")))
        shared = keyed.groupBy("mask", "cell").agg(F.count(F.lit(1)).alias("prints")).filter("prints > 1")
        busy = keyed.join(shared, ["mask", "cell"]).checkpoint()
        last = level == LEVELS
        members = (busy if last else busy.filter(F.col("prints") <= CELL)).groupBy("mask", "cell").agg(
            F.collect_set("print").alias("members"))
        near = members.select("members", F.explode("members").alias("a")).select(
            "a", F.explode(F.filter(
                "members", lambda b: (b > F.col("a")) & (F.bit_count(b.bitwiseXOR(F.col("a"))) <= radius))).alias("b"))
        found = near if found is None else found.unionByName(near)
        crowded = busy.filter(F.col("prints") > CELL)
        if last or crowded.isEmpty():
            return found
        cells = crowded.select("print", F.explode(F.array(*[
            F.col("mask").bitwiseOR(F.lit(_signed(g)).cast("long")) for g in _groups(radius, level)])).alias("mask")
        ).distinct()
    return found


def near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", words: int = SHINGLE_WORDS,
                    radius: int = RADIUS, also=()) -> DataFrame:
    """One row per input row: ``key``, ``print``, ``component_id`` and the columns of ``also``.

    ``component_id`` is the smallest key that can be reached over links, the row's own
    included; null keys are passed over unless a component has no other. Null texts and
    texts without words have fingerprint 0 and are linked like others. ``also`` takes
    further columns, by name or made from the input. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    named = docs.select(F.col(key), fingerprints(docs, text, words).alias("print"), *also).checkpoint()
    prints = named.groupBy("print").agg(F.min(key).alias("first"))
    roots = component_roots(close_pairs(prints.select("print"), radius), "a", "b")
    rooted = prints.join(roots.withColumnRenamed("node", "print"), "print", "left").withColumn(
        "root", F.coalesce("root", "print"))
    lowest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    return named.join(rooted.join(lowest, "root").select("print", "component_id"), "print")


def drop_near_duplicates(docs: DataFrame, text: str = "text", key: str = "doc_id", **options) -> DataFrame:
    """The input with one document of each component, the one with the smallest key.

    Whole rows with all their columns. Rows that repeat both key and text count as one
    document and stay or go together. Takes the options of :func:`near_duplicates`.
    """
    row_key = F.struct(F.col(key).alias("key"), F.xxhash64(F.col(text)).alias("hash")).alias("row_key")
    named = near_duplicates(docs, text, key, also=(row_key,), **options)
    order = F.struct(F.col("row_key.key").isNull(), F.col("row_key"))
    stays = named.groupBy("component_id").agg(F.min(order).alias("first"), F.count(F.lit(1)).alias("rows")).filter("rows > 1")
    others = (
        named.join(stays.withColumnRenamed("component_id", "of"), F.col("component_id").eqNullSafe(F.col("of")))
        .filter(order != F.col("first")).select(F.col("row_key").alias("dropped")).distinct()
    )
    rows = docs.select(F.struct("*").alias("row"), row_key)
    return rows.join(others, F.col("row_key") == F.col("dropped"), "left_anti").select("row.*")
