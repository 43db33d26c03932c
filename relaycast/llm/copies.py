"""Exact deduplication by progressive refinement.

Two texts can only be equal when they have the same length and the same first
characters, so the full digest is computed just for texts that share both with
another one:

1. one scan counts texts by length and by a hash of their first characters;
2. the pairs that occur more than once are folded into a bitmap of fixed size, which
   every task gets (a broadcast of at most ``_WORDS`` rows, whatever the input);
3. a second scan hashes the full content of the texts that the bitmap selects, and
   groups them by that digest.

Two pairs may share a bit. That costs a digest that was not needed and changes no
result: only equal SHA-256 digests make a group. Texts that are not selected never
take part in a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.llm.words import content
from relaycast.session import checkpoint_root

HEAD_CHARS = 256
_BITS = 1 << 24
_WORDS = _BITS // 64


def _slot(text) -> F.Column:
    """Bit that stands for a text's length and first characters."""
    return F.pmod(F.xxhash64(F.octet_length(text), F.substring(text, 1, HEAD_CHARS)), F.lit(_BITS))


def _may_have_copy(docs: DataFrame, text: str) -> DataFrame:
    """Columns ``row`` (the whole input row), ``body`` (its text) and ``shared``.

    ``shared`` is true for every text whose length and first characters occur again.
    """
    body = content(F.col(text))
    repeated = (
        docs.groupBy(F.octet_length(body).alias("size"), F.xxhash64(F.substring(body, 1, HEAD_CHARS)).alias("head"),
                     _slot(body).alias("slot"))
        .agg(F.count(F.lit(1)).alias("texts"))
        .filter("texts > 1")
    )
    bitmap = repeated.groupBy(F.expr("slot div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(slot % 64 as int))")).alias("bits"))
    rows = docs.select(F.struct("*").alias("row"), body.alias("body"), _slot(body).alias("slot"))
    return (
        rows.withColumn("word", F.expr("slot div 64"))
        .join(F.broadcast(bitmap), "word", "left")
        .select("row", "body",
                F.coalesce(F.expr("shiftright(bits, cast(slot % 64 as int)) & 1L") == 1, F.lit(False)).alias("shared"))
    )


def copy_groups(docs: DataFrame, text: str = "text", key: str = "doc_id", all_digests: bool = False) -> DataFrame:
    """One row per input row: ``key``, ``keep_id``, ``group_size``, ``kept`` and ``digest``.

    Rows with equal texts form a group, null counting as the empty text; the row with the
    largest key stays (null keys come before all others) and, of rows that repeat that
    key, one. ``digest`` is the SHA-256 of the text in lowercase hex; rows that cannot
    have a copy get it only with ``all_digests``. Other columns of the input, whatever
    their names, play no part. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    digest = F.sha2("body", 256)
    # The row numbers tell repeated keys apart; the checkpoint fixes them.
    hashed = (
        _may_have_copy(docs, text)
        .select(F.col(f"row.{key}").alias("id"), "shared",
                (digest if all_digests else F.when(F.col("shared"), digest)).alias("digest"),
                F.monotonically_increasing_id().alias("number"))
        .checkpoint()
    )
    groups = (
        hashed.filter("shared").groupBy("digest")
        .agg(F.max(F.struct("id", "number")).alias("last"), F.count(F.lit(1)).alias("size"))
    )
    alone = hashed.filter("not shared").select(
        F.col("id").alias(key), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"),
        F.lit(True).alias("kept"), "digest")
    grouped = hashed.filter("shared").join(groups, "digest").select(
        F.col("id").alias(key), F.col("last.id").alias("keep_id"), F.col("size").alias("group_size"),
        (F.col("number") == F.col("last.number")).alias("kept"), "digest")
    return alone.unionByName(grouped)


def drop_copies(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """The input without its exact copies, whole rows with all their columns.

    One row stays of every group of equal texts, the same one as in :func:`copy_groups`
    (of rows that repeat the key too, the one whose other columns come last as JSON).
    Copies are reduced to one row within each task before anything is shuffled.
    """
    rows = _may_have_copy(docs, text)
    others = [c for c in docs.columns if c != text]
    order = F.struct(F.col(f"row.{key}"), F.to_json(F.struct(*[F.col(f"row.`{c}`") for c in others])))
    kept = (
        rows.filter("shared").groupBy(F.sha2("body", 256).alias("digest"))
        .agg(F.max_by("row", order).alias("row"))
    )
    return rows.filter("not shared").select("row.*").unionByName(kept.select("row.*"))
