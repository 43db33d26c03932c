"""Reproducible shuffle into shards: a Feistel permutation over global row numbers.

Rows are numbered 0..n-1 in the order of their key. A keyed permutation of 0..n-1 then
gives each row its place in the shuffled corpus; shard and slot follow from the place by
division. Anyone who knows n, the seed and a row's number can compute where the row is,
without a lookup table.

The permutation works on a grid of ``width`` x ``height`` cells that holds at least n
cells: each round shifts one coordinate by a hash of the other, which can be undone and
so never maps two cells to one. A row that lands on a cell beyond n walks on along its
cycle until it is back among the first n. A walk visits each of the grid's spare cells
once at most, so that many steps always suffice; the grid is chosen with few of them.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaycast.llm.words import content
from relaycast.operators.ranking import global_rank

ROUNDS = 6


def grid(n: int) -> tuple[int, int]:
    """Sides of a nearly square grid with at least ``n`` cells and few spare ones."""
    side = max(1, isqrt(max(n, 1) - 1) + 1)
    width = min(range(side, side + 1000), key=lambda w: (-n % w, w))
    return width, max(1, -(-n // width))


def _step(cell: Column, width: int, height: int, seed: int) -> Column:
    """One application of the permutation to a cell number of the grid."""

    def turn(state: Column, i: Column) -> Column:
        x, y = state["x"], state["y"]
        moved_x = (x + F.pmod(F.xxhash64(y, i, F.lit(seed)), F.lit(width))) % width
        moved_y = (y + F.pmod(F.xxhash64(x, i, F.lit(seed)), F.lit(height))) % height
        even = i % 2 == 0
        return F.struct(F.when(even, moved_x).otherwise(x).alias("x"), F.when(even, y).otherwise(moved_y).alias("y"))

    start = F.struct((cell % width).alias("x"), F.floor(cell / width).cast("long").alias("y"))
    rounds = F.array(*[F.lit(i).cast("long") for i in range(ROUNDS)])
    return F.aggregate(rounds, start, turn, lambda s: s["x"] + s["y"] * width)


def permuted(df: DataFrame, number: str, n: int, seed: int, place: str) -> DataFrame:
    """Add ``place``: where row ``number`` of 0..n-1 comes in the shuffled order of 0..n-1."""
    width, height = grid(n)
    spare = width * height - n
    first = df.withColumn(place, _step(F.col(number), width, height, seed))
    if not spare:
        return first
    walked = F.aggregate(
        F.sequence(F.lit(1), F.lit(spare)), F.col(place),
        lambda cell, _: F.when(cell < n, cell).otherwise(_step(cell, width, height, seed)))
    return first.withColumn(place, F.when(F.col(place) < n, F.col(place)).otherwise(walked))


def shuffled_shards(docs: DataFrame, shards: int = 24, seed: int = 0, key: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``size``, ``text_crc32``, ``row_number``, ``shard`` and ``slot``.

    Shards differ by one row at most and slots count from 0 without gaps. ``size`` is the
    text's length in UTF-8 plus 8 bytes for its record; null has no bytes and the checksum
    of the empty text. Rows are numbered by key (nulls first), then checksum and size; rows
    equal in all three are interchangeable, so a rerun gives the same result. Other columns
    are ignored. An empty table gives an empty result.
    """
    body = content(F.col(text))
    slim = docs.select(F.col(key), (F.octet_length(body) + 8).cast("long").alias("size"),
                       F.crc32(body).alias("text_crc32"))
    # The last column only spreads rows that repeat in full over several tasks.
    numbered = global_rank(slim.withColumn("spread", F.monotonically_increasing_id()),
                           [key, "text_crc32", "size", "spread"], "rank")
    n = numbered.agg(F.max("rank")).first()[0] or 0
    placed = permuted(numbered.withColumn("row_number", F.col("rank") - 1), "row_number", n, seed, "place")
    return placed.select(
        key, "size", "text_crc32", "row_number", (F.col("place") % shards).cast("int").alias("shard"),
        F.expr(f"place div {shards}").alias("slot"))
