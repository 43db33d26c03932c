"""Send pacing: trailing throughput against channel ceilings, per-second ceiling breaches
and the earliest send time of each claimable message at strict per-channel spacing.

Ceilings: 140 SMS, 40 IVR and 20 doctor calls per second, 200 per second overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.operators.delivery import ATTEMPT_KEY
from relaycast.operators.ranking import rank_within

CHANNEL_CEILINGS = {"SMS": 140, "IVR": 40, "DOCTOR": 20}
GLOBAL_CEILING = 200
ALL = "ALL"
WINDOW_SECONDS = 5
DEFAULT_PRIORITY = 100


def ceilings_table(spark) -> DataFrame:
    rows = list(CHANNEL_CEILINGS.items()) + [(ALL, GLOBAL_CEILING)]
    return spark.createDataFrame(rows, "channel string, ceiling int")


def attempts_with_channel(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Distinct attempts (re-delivered copies once) with the channel of their message."""
    d = attempts.select(*ATTEMPT_KEY).distinct()
    return d.join(messages.select("message_id", "channel"), "message_id")


def trailing_throughput(attempts: DataFrame, messages: DataFrame, as_of=None,
                        window_seconds: int = WINDOW_SECONDS) -> DataFrame:
    """Attempts in ``(as_of - window, as_of]`` per channel (zero-filled) and overall.
    ``as_of`` defaults to the newest attempt in the log."""
    spark = attempts.sparkSession
    if as_of is None:
        newest = attempts.agg(F.unix_micros(F.max("attempted_at"))).first()[0]
    else:
        newest = spark.range(1).select(F.unix_micros(F.lit(as_of).cast("timestamp"))).first()[0]
    # As literals, the bounds reach the scan, which skips all older rows.
    until = F.timestamp_micros(F.lit(newest).cast("long"))
    after = F.timestamp_micros(F.lit(None if newest is None else newest - window_seconds * 1_000_000).cast("long"))
    recent = (attempts.select(*ATTEMPT_KEY).filter((F.col("attempted_at") > after) & (F.col("attempted_at") <= until))
              .select(*ATTEMPT_KEY).distinct()
              .join(messages.select("message_id", "channel"), "message_id"))
    per = recent.rollup("channel").agg(F.count(F.lit(1)).alias("attempts"), F.grouping("channel").alias("_g"))
    per = per.select(F.when(F.col("_g") == 1, F.lit(ALL)).otherwise(F.col("channel")).alias("channel"), "attempts")
    out = ceilings_table(spark).join(per, "channel", "left").fillna(0, ["attempts"])
    return out.select("channel", "attempts", F.round(F.col("attempts") / window_seconds, 2).alias("rate"), "ceiling")


def per_second_counts(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Attempts per (channel, whole UTC second), plus channel ALL for all channels together."""
    a = attempts_with_channel(attempts, messages).withColumn("second", F.date_trunc("second", "attempted_at"))
    per = a.groupBy("channel", "second").agg(F.count(F.lit(1)).alias("attempts"))
    total = per.groupBy("second").agg(F.sum("attempts").cast("long").alias("attempts")).withColumn(
        "channel", F.lit(ALL))
    return per.unionByName(total)


def pacing_audit(attempts: DataFrame, messages: DataFrame) -> DataFrame:
    """Seconds in which a channel (or the platform) exceeded its ceiling, with the channel's peak."""
    spark = attempts.sparkSession
    counts = per_second_counts(attempts, messages).join(F.broadcast(ceilings_table(spark)), "channel")
    peaks = counts.groupBy("channel").agg(F.max("attempts").alias("peak"))
    over = counts.filter(F.col("attempts") > F.col("ceiling"))
    return over.join(peaks, "channel").select(
        "channel", "second", "attempts", "ceiling", (F.col("attempts") - F.col("ceiling")).alias("excess"), "peak")


def pacing_plan(claimable: DataFrame, start, rates: dict[str, int] | None = None) -> DataFrame:
    """Earliest send time per claimable message at strict spacing 1/rate within its channel,
    in (run, message) order, and the planned finish of each run."""
    spark = claimable.sparkSession
    rates = rates or CHANNEL_CEILINGS
    rate_df = F.broadcast(spark.createDataFrame(sorted(rates.items()), "channel string, _rate int"))
    m = claimable.select("message_id", "campaign_run_id", "channel").join(rate_df, "channel")
    ranked = rank_within(m, ["channel"], ["campaign_run_id", "message_id"], "_k")
    offset_us = F.expr("((_k - 1) * 1000000) div _rate")
    planned = ranked.withColumn("planned_at", F.timestamp_micros(
        F.unix_micros(F.lit(start).cast("timestamp")) + offset_us))
    finish = planned.groupBy("campaign_run_id").agg(F.max("planned_at").alias("run_finish"))
    return planned.join(F.broadcast(finish), "campaign_run_id").select(
        "message_id", "campaign_run_id", "channel", "planned_at", "run_finish")


def pacing_plan_by_priority(claimable: DataFrame, runs: DataFrame, channels: DataFrame, start) -> DataFrame:
    """Like :func:`pacing_plan`, but campaigns with a smaller priority number go first.

    Rates and priorities come from the channel table. Campaigns that a channel does not list
    have priority ``DEFAULT_PRIORITY``. Messages of a channel without a positive rate are
    ranked, too, but get no time.
    """
    listed = channels.select("channel", F.explode("campaign_priorities").alias("_p")).groupBy(
        "channel", F.col("_p.campaign_id").alias("campaign_id")).agg(F.min("_p.priority").alias("priority"))
    rates = channels.select("channel", F.when(F.col("tps_allocation") > 0, F.col("tps_allocation")).alias("_rate"))
    urgent = (
        claimable.select("message_id", "campaign_run_id", "channel")
        .join(F.broadcast(runs.select("campaign_run_id", "campaign_id")), "campaign_run_id")
        .join(F.broadcast(listed), ["channel", "campaign_id"], "left")
        .join(F.broadcast(rates), "channel", "left")
        .withColumn("priority", F.coalesce("priority", F.lit(DEFAULT_PRIORITY)))
    )
    ranked = rank_within(urgent, ["channel"], ["priority", "campaign_run_id", "message_id"], "_k")
    planned = ranked.withColumn("planned_at", F.timestamp_micros(
        F.unix_micros(F.lit(start).cast("timestamp")) + F.expr("((_k - 1) * 1000000) div _rate")))
    finish = planned.groupBy("campaign_run_id").agg(F.max("planned_at").alias("run_finish"))
    return planned.join(F.broadcast(finish), "campaign_run_id").select(
        "message_id", "campaign_run_id", "channel", "priority", "planned_at", "run_finish")
