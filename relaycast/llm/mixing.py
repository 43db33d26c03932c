"""Mixing sources to target weights by Sainte-Laguë apportionment.

The mix is made of blocks of ``BLOCK_WORDS`` words. Each block is a seat that sources
compete for: source i with target t_i gets its k-th block at quotient t_i / (2k - 1), and
the highest quotients win. Shards are filled one after the other from that ranking, so
every shard has whole-number quotas that follow the targets as closely as blocks allow.

The documents of a source are laid end to end in a seeded order. The quota takes them from
the front, and starts over when the source is used up. Documents are taken whole or not at
all: each quota ends at the document border next to it. So that a very long document does
not lead far off, long ones are laid out by themselves; they get their share of the quota,
and short ones make up for what that leaves open.

A source may hold a large share of all rows. Its documents are therefore spread over
buckets by their place in the seeded order: bucket totals show which bucket a border falls
into, and only that bucket's documents are summed up one by one. The borders are all that
is needed to pick the documents, so no text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaycast.llm.words import WORD, content, word_count
from relaycast.operators.joins import join_small
from relaycast.session import checkpoint_root

BLOCK_WORDS = 32
WEIGHTS = (5, 2, 1)
SHARE = 1.5       # words of the mix for each word of the corpus
MOST_COPIES = 2   # times a document may be used
LONG = 25          # a text is long if it has more bytes than this part of its source's target in words
_ORDER_BITS = 62


def source_targets(totals: DataFrame, weights=WEIGHTS, share: float = SHARE) -> DataFrame:
    """One row per source with ``rank``, ``weight`` and ``target``, from its ``origin`` and ``source_size``.

    ``origin`` is the source wrapped in a struct, which lets a missing source be joined and
    grouped like any other.

    Sources take the weights in turn, by code point with null last. ``share`` times all
    words are dealt out by weight. No target exceeds ``MOST_COPIES`` times the source's
    words; what is over goes to the other sources by weight. Sources sorted by the level
    at which they are full give that final level in one pass: the first source that
    stays below its limit sets it.
    """
    cap = F.col("source_size") * F.lit(float(MOST_COPIES))
    every = Window.partitionBy(F.lit(0))
    by_name = every.orderBy(F.col("origin.source").asc_nulls_last())
    by_level = every.orderBy("full_at", "rank")
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    from_here = by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    listed = F.array(*[F.lit(float(w)) for w in weights])
    levels = (
        totals.withColumn("rank", F.row_number().over(by_name))
        .withColumn("weight", F.element_at(listed, ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
        .withColumn("full_at", cap / F.col("weight"))
        .withColumn("pool", F.sum("source_size").over(every) * F.lit(float(share)))
        .withColumn("level", (F.col("pool") - F.coalesce(F.sum(cap).over(before), F.lit(0.0)))
                    / F.sum("weight").over(from_here))
        .withColumn("level", F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(every))
    )
    target = F.least(cap, F.coalesce(F.col("level") * F.col("weight"), cap))
    return levels.select("origin", "source_size", "rank", "weight", target.alias("target"))


def shard_quotas(targets: DataFrame, shards: int, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Blocks of each source up to and including each shard: ``rank``, ``shard``, ``blocks``.

    Highest quotients win; equal ones go to the source that comes first. All but the last
    few seats are counted at once: with S sources and n seats, every quotient of at least
    total / (2n - S) is sure to win, and none under total / (2n + S) can. Only the seats
    between, S or so, are ranked.
    """
    every = Window.partitionBy(F.lit(0))
    seats = F.floor(F.col("total") / block_words + 0.5)
    houses = (
        targets.withColumn("total", F.sum("target").over(every)).withColumn("sources", F.count(F.lit(1)).over(every))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
        .withColumn("seats", F.floor(seats * (F.col("shard") + 1) / shards))
    )

    def won(n):
        fair = F.col("target") * n / F.nullif(F.col("total"), F.lit(0.0))
        return F.greatest(F.floor(F.coalesce(fair, F.lit(0.0)) + 0.5), F.lit(0)).cast("long")

    sure = houses.withColumn("sure", won(F.col("seats") - F.col("sources") / 2)).withColumn(
        "most", won(F.col("seats") + F.col("sources") / 2) + 1)
    per_shard = Window.partitionBy("shard")
    open_seats = (
        sure.withColumn("left", F.col("seats") - F.sum("sure").over(per_shard))
        .withColumn("seat", F.explode(F.sequence(F.col("sure") + 1, F.col("most"))))
        .withColumn("place", F.row_number().over(
            per_shard.orderBy((F.col("target") / (2 * F.col("seat") - 1)).desc(), "rank", "seat")))
    )
    return open_seats.groupBy("rank", "shard").agg(
        (F.first("sure") + F.count(F.when((F.col("place") <= F.col("left")) & (F.col("target") > 0), 1))).alias("blocks"))


def _laid_out(docs: DataFrame, seed: int, key: str, text: str, source: str, *columns) -> DataFrame:
    """``columns`` and what decides on a document: ``origin``, ``order`` and ``bytes``."""
    order = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key), F.col(text)), 64 - _ORDER_BITS)
    return docs.select(*columns, F.struct(F.col(source).alias("source")).alias("origin"), order.alias("order"),
                       F.octet_length(content(F.col(text))).alias("bytes"))


def _borders(rows: DataFrame, cuts: DataFrame, bucket_bits: int) -> DataFrame:
    """The document border for each cut, ``at`` words from the start of its origin's ``rows``.

    Adds ``stop`` (documents before it in the order belong to the cut) and ``words`` (theirs).
    The document that a cut falls into belongs to it if half of its words do.
    """
    spare = _ORDER_BITS - bucket_bits
    rows = rows.withColumn("bucket", F.shiftright("order", spare))
    earlier = Window.partitionBy("origin").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("origin", "bucket").agg(F.sum("size").alias("in_bucket")).withColumn(
        "before", F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)))
    hit = cuts.join(sums, "origin").filter((F.col("at") > F.col("before")) & (F.col("at") <= F.col("before") + F.col("in_bucket")))
    hit = hit.select("origin", "cut", "bucket", "before", "at").checkpoint()
    within = Window.partitionBy("origin", "bucket").orderBy("order").rowsBetween(Window.unboundedPreceding, -1)
    summed = join_small(rows, hit.select("origin", "bucket").distinct(), ["origin", "bucket"]).select(
        "origin", "bucket", "order", "size", F.coalesce(F.sum("size").over(within), F.lit(0)).alias("start"))
    belongs = F.col("before") + F.col("start") + F.col("size") / 2 <= F.col("at")
    last = F.max(F.when(belongs, F.struct("order", (F.col("start") + F.col("size")).alias("end"))))
    found = summed.join(hit, ["origin", "bucket"]).groupBy("origin", "cut", "bucket", "before").agg(last.alias("last"))
    found = found.select(
        "origin", "cut", F.coalesce(F.col("last.order") + 1, F.shiftleft("bucket", spare)).alias("stop"),
        (F.col("before") + F.coalesce("last.end", F.lit(0))).alias("words"))
    return cuts.join(found, ["origin", "cut"], "left").fillna(0, ["stop", "words"])


def _source_plan(laid: DataFrame, shards: int, block_words: int, weights, share: float) -> DataFrame:
    """One row per origin: ``source_size``, ``target``, and ``cuts`` with the end of each shard.

    ``laid`` also has each document's ``size`` in words. A cut names the pass that it falls
    into and how far long and short documents go in it.
    """
    totals = laid.groupBy("origin").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share).checkpoint()
    bucket_bits = (laid.count().bit_length() + 1) // 2
    sized = join_small(laid, targets.select("origin", "target"), "origin").withColumn(
        "long", F.col("bytes") * LONG > F.col("target"))
    in_long = sized.groupBy("origin").agg(F.sum(F.when(F.col("long"), F.col("size")).otherwise(0)).alias("in_long"))

    words = F.least(F.col("blocks") * block_words, F.col("source_size") * MOST_COPIES)
    number = F.when(F.col("words") > F.col("source_size"), 1).otherwise(0)
    cuts = shard_quotas(targets, shards, block_words).join(targets, "rank").join(in_long, "origin").select(
        "origin", F.col("shard").alias("cut"), "source_size", "in_long", words.alias("words")).withColumn("pass", number)
    cuts = cuts.withColumn("words", F.col("words") - F.col("pass") * F.col("source_size")).checkpoint()
    part = F.floor(F.col("words") * F.col("in_long") / F.greatest("source_size", F.lit(1)))
    long = _borders(sized.filter("long"), cuts.select("origin", "cut", part.alias("at")), bucket_bits).select(
        "origin", "cut", F.col("stop").alias("long"), F.col("words").alias("taken"))
    left = F.greatest(F.col("words") - F.col("taken"), F.lit(0))
    rest = cuts.join(long, ["origin", "cut"]).withColumn("at", F.least(left, F.col("source_size") - F.col("in_long"))).checkpoint()
    short = _borders(sized.filter("not long"), rest.select("origin", "cut", "pass", "long", "at"), bucket_bits)
    ends = short.groupBy("origin").agg(F.sort_array(F.collect_list(F.struct("cut", "pass", "long", F.col("stop").alias("short")))).alias("cuts"))
    return targets.join(ends, "origin").select("origin", "source_size", "target", "cuts").checkpoint()


def _shards_taken(shards: int):
    """The shard that takes a document in each pass which does so, from its place and its source's cuts."""
    def shard(number):
        own = F.when(F.col("bytes") * LONG > F.col("target"), "long").otherwise("short")
        stop = lambda cut: F.when(own == "long", cut["long"]).otherwise(cut["short"])
        return F.size(F.filter("cuts", lambda cut: (cut["pass"] < number) | ((cut["pass"] == number) & (F.col("order") >= stop(cut)))))

    return F.filter(F.array(*[shard(i) for i in range(MOST_COPIES)]), lambda s: s < shards)


def mix_plan(docs: DataFrame, shards: int = 24, seed: int = 0, block_words: int = BLOCK_WORDS,
             weights=WEIGHTS, share: float = SHARE, key: str = "doc_id", text: str = "text",
             source: str = "source") -> DataFrame:
    """How often the mix takes every document.

    One row per input row: ``key``, ``size`` and ``source_size`` in words, ``target`` (its
    source's), ``shards`` (one for each time the document is taken) and ``taken`` (words,
    repeats counted). Null texts and texts without words have size 0 and are never taken.
    Rows equal in key and text are interchangeable. An empty table gives an empty result.
    """
    checkpoint_root(docs.sparkSession)
    laid = _laid_out(docs, seed, key, text, source, F.col(key).alias("id"), word_count(F.col(text)).alias("size")).checkpoint()
    plan = _source_plan(laid, shards, block_words, weights, share)
    taken = F.when(F.col("size") > 0, _shards_taken(shards)).otherwise(F.array().cast("array<int>"))
    return join_small(laid, plan, "origin").withColumn("shards", taken).select(
        F.col("id").alias(key), "size", "source_size", "target", "shards", (F.col("size") * F.size("shards")).alias("taken"))


def mix(docs: DataFrame, shards: int = 24, seed: int = 0, block_words: int = BLOCK_WORDS, weights=WEIGHTS,
        share: float = SHARE, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mixed corpus: whole documents with the input's columns, one row for each time they are taken.

    Takes exactly what :func:`mix_plan` says.
    """
    checkpoint_root(docs.sparkSession)
    laid = _laid_out(docs, seed, key, text, source, word_count(F.col(text)).alias("size")).checkpoint()
    plan = _source_plan(laid, shards, block_words, weights, share)
    rows = _laid_out(docs.filter(F.col(text).rlike(WORD)), seed, key, text, source, F.struct("*").alias("row"))
    return join_small(rows, plan, "origin").select("row", F.explode(_shards_taken(shards))).select("row.*")
