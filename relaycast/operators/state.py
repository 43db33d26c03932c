"""State tables maintained from facts: subscription sync and cooldown refresh.

Each operator reads the old snapshot and the delta and returns the whole new
snapshot (never deleting rows), so the caller can replace the table atomically.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.functions.gateway import add_seconds
from relaycast.functions.text import is_canonical_msisdn

BATCH_SYNC = "BATCH_SYNC"
STATE_COLUMNS = ["customer_msisdn", "product_code", "is_subscribed", "source", "synced_at"]


def subscriber_source(feed: DataFrame) -> DataFrame:
    """Distinct feed values that are already canonical; other values are ignored, not repaired."""
    return (feed.filter(F.coalesce(is_canonical_msisdn(F.col("customer_msisdn")), F.lit(False)))
            .select("customer_msisdn").distinct())


def subscription_sync(feed: DataFrame, state: DataFrame, product_code: str, synced_at) -> DataFrame:
    """New subscription state for ``product_code`` merged from the feed; other products unchanged."""
    at = F.lit(synced_at).cast("timestamp")
    src = subscriber_source(feed).withColumn("_in", F.lit(True))
    mine = state.filter(F.col("product_code") == product_code)
    others = state.filter(~(F.col("product_code") == product_code) | F.col("product_code").isNull())
    j = mine.join(src, "customer_msisdn", "full_outer")
    present = F.col("_in").isNotNull()
    flip = ~present & F.col("is_subscribed")
    touched = present | flip
    merged = j.select(
        "customer_msisdn", F.lit(product_code).alias("product_code"),
        F.when(present, F.lit(True)).when(flip, F.lit(False)).otherwise(F.col("is_subscribed")).alias("is_subscribed"),
        F.when(touched, F.lit(BATCH_SYNC)).otherwise(F.col("source")).alias("source"),
        F.when(touched, at).otherwise(F.col("synced_at")).alias("synced_at"))
    return merged.unionByName(others.select(*STATE_COLUMNS))


def subscription_sync_counts(feed: DataFrame, state: DataFrame, product_code: str) -> DataFrame:
    """One row: ``upserted`` = distinct source numbers, ``unsubscribed`` = rows flipped to false."""
    src = subscriber_source(feed)
    flipped = (state.filter((F.col("product_code") == product_code) & F.col("is_subscribed"))
               .join(src, "customer_msisdn", "left_anti"))
    up = src.agg(F.count(F.lit(1)).alias("upserted")).withColumn("_k", F.lit(1))
    down = flipped.agg(F.count(F.lit(1)).alias("unsubscribed")).withColumn("_k", F.lit(1))
    return up.join(down, "_k").drop("_k")


def cooldown_refresh(messages: DataFrame, runs: DataFrame, cooldowns: DataFrame) -> DataFrame:
    """New cooldown table: existing ends extended by SENT messages of runs with a category."""
    cat = F.broadcast(runs.filter(F.col("cooldown_category").isNotNull()).select(
        "campaign_run_id", F.col("cooldown_category").alias("campaign_category"), "cooldown_days"))
    sent = messages.filter(F.col("status") == "SENT").select("campaign_run_id", "customer_msisdn", "updated_at")
    ends = (sent.join(cat, "campaign_run_id")
            .select("customer_msisdn", "campaign_category",
                    add_seconds(F.col("updated_at"), F.col("cooldown_days").cast("long") * 86400).alias("_end"))
            .groupBy("customer_msisdn", "campaign_category").agg(F.max("_end").alias("_end")))
    j = cooldowns.select("customer_msisdn", "campaign_category", "cooldown_until").join(
        ends, ["customer_msisdn", "campaign_category"], "full_outer")
    until = F.greatest(F.col("cooldown_until"), F.col("_end"))
    return j.select("customer_msisdn", "campaign_category", until.alias("cooldown_until"))
