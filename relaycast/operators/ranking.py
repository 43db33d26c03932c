"""Distributed ranking: positions in a sorted order without a one-task window.

``Window.orderBy`` with no partition, or a window partitioned by a low-cardinality
key (run, channel, zone), moves a whole group into one task. These helpers rank
with a range-partitioned sort instead: every task sorts one key range, per-task
row counts (one row per task) give each task's starting offset, and per-group
counts (one row per group) turn the global position into a position within the
group. The range-partitioned data is checkpointed before it is counted, so the
partition boundaries are not sampled twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaycast.session import checkpoint_root

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _order_exprs(order_cols, descending=()):
    return [F.col(c).desc() if c in descending else F.col(c).asc() for c in order_cols]


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank",
                descending: tuple[str, ...] = (), num_partitions: int | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position of each row in the order of ``order_cols``.

    The order must be total (unique per row) for the ranks to be deterministic.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    exprs = _order_exprs(order_cols, descending)
    ordered = (
        df.repartitionByRange(n, *exprs)
        .sortWithinPartitions(*exprs)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    starts = counts.select(
        "_pid",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_start"),
    )
    ranked = ordered.join(F.broadcast(starts), "_pid")
    within = F.col("_row") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return ranked.withColumn(rank_col, F.col("_start") + within + 1).drop("_pid", "_row", "_start")


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str], rank_col: str = "rank",
                descending: tuple[str, ...] = (), group_total_col: str | None = None) -> DataFrame:
    """Add ``rank_col`` = 1-based position within ``group_cols`` in the order of ``order_cols``.

    Optionally also ``group_total_col`` = rows in the group. Groups may be large and
    few (one per run); no task ever holds more than one key range of the sort.
    """
    ranked = global_rank(df, list(group_cols) + list(order_cols), "_grank", descending)
    groups = ranked.groupBy(*group_cols).agg(F.min("_grank").alias("_gfirst"),
                                             F.count(F.lit(1)).alias("_gtotal"))
    out = ranked.join(groups, list(group_cols))
    out = out.withColumn(rank_col, F.col("_grank") - F.col("_gfirst") + 1)
    if group_total_col:
        out = out.withColumn(group_total_col, F.col("_gtotal"))
    return out.drop("_grank", "_gfirst", "_gtotal")


def prefix_bucket_slice(pool: DataFrame, group_cols: list[str], key: str, bounds: DataFrame,
                        slice_cols: list[str] = (), rank_col: str = "rank", bucket_len: int = 8) -> DataFrame:
    """Rows of ``pool`` whose rank by ``key`` within ``group_cols`` lies in ``(lo, hi]``.

    ``bounds`` holds ``group_cols`` + ``slice_cols`` + ``lo`` + ``hi``: one slice per
    row, several slices may cut the same group (for example several runs sharing
    one pool). Keys are fixed-width digit strings (canonical numbers), so the first
    ``bucket_len`` characters split a group into buckets of bounded size (at most
    10^(width - bucket_len) keys each). Counts per bucket (a partial aggregate) give
    each bucket's starting rank; only buckets that overlap a slice are shuffled and
    ranked row by row, in windows no larger than one bucket.
    """
    g, s = list(group_cols), list(slice_cols)
    b = pool.withColumn("_bucket", F.substring(F.col(key), 1, bucket_len))
    counts = b.groupBy(*g, "_bucket").agg(F.count(F.lit(1)).alias("_bn"))
    w = Window.partitionBy(*g).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("_bstart", F.coalesce(F.sum("_bn").over(w), F.lit(0)))
    touched = (
        starts.join(bounds.select(*g, *s, "lo", "hi").filter(F.col("hi") > F.col("lo")), g)
        .filter((F.col("_bstart") < F.col("hi")) & (F.col("_bstart") + F.col("_bn") > F.col("lo")))
        .select(*g, *s, "_bucket", "_bstart", "lo", "hi")
    )
    # One row per group: keys outside its slices are dropped before any row moves.
    spans = touched.groupBy(*g).agg(F.min("_bucket").alias("_first"), F.max("_bucket").alias("_last"))
    near = b.join(F.broadcast(spans), g).filter(F.col("_bucket").between(F.col("_first"), F.col("_last"))).drop("_first", "_last")
    rows = near.join(touched, g + ["_bucket"])
    wr = Window.partitionBy(*g, *s, "_bucket").orderBy(key)
    rows = rows.withColumn(rank_col, F.col("_bstart") + F.row_number().over(wr))
    return rows.filter((F.col(rank_col) > F.col("lo")) & (F.col(rank_col) <= F.col("hi"))).drop(
        "_bucket", "_bstart", "lo", "hi")
