"""Operator listings and exports: latest runs, paged audiences and messages, base-version
manifest and audience headers. Paging positions come from the distributed ranking
helpers, so exporting a multi-million-row run never funnels through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaycast.operators.ranking import rank_within


def latest_runs(runs: DataFrame, n: int = 200) -> DataFrame:
    """The ``n`` most recent runs (run_date, then id, descending) with their position."""
    top = runs.orderBy(F.col("run_date").desc(), F.col("campaign_run_id").desc()).limit(n)
    w = Window.orderBy(F.col("run_date").desc(), F.col("campaign_run_id").desc())
    return top.select("campaign_run_id", "campaign_name", "run_date", "status",
                      F.row_number().over(w).cast("int").alias("position"))


def paged(df: DataFrame, group_cols: list[str], order_cols: list[str], page_size: int,
          total_col: str = "run_total") -> DataFrame:
    """Add ``position`` (1-based within the group), ``page`` and the group's row total."""
    ranked = rank_within(df, group_cols, order_cols, "position", group_total_col=total_col)
    return ranked.withColumn("page", ((F.col("position") - 1) / page_size).cast("long") + 1)


def audience_export_pages(audience: DataFrame, page_size: int = 1000) -> DataFrame:
    a = audience.select("campaign_run_id", "customer_msisdn", "zone", "eligible")
    return paged(a, ["campaign_run_id"], ["customer_msisdn"], page_size).select(
        "campaign_run_id", "customer_msisdn", "zone", "eligible", "position", "page", "run_total")


def message_listing_pages(messages: DataFrame, status: str | None = None, page_size: int = 1000) -> DataFrame:
    m = messages.select("message_id", "campaign_run_id", "customer_msisdn", "channel", "status")
    if status is not None:
        m = m.filter(F.col("status") == status)
    return paged(m, ["campaign_run_id"], ["message_id"], page_size).select(
        "message_id", "campaign_run_id", "customer_msisdn", "channel", "status", "position", "page", "run_total")


def current_base_versions(members: DataFrame) -> DataFrame:
    """Per base version: member count, first commit time, and whether it is its base's latest."""
    per = members.groupBy("base_version_id").agg(F.count(F.lit(1)).alias("member_count"),
                                                 F.min("created_at").alias("first_committed_at"))
    per = per.withColumn("base_id", F.floor(F.col("base_version_id") / 100).cast("long"))
    latest = F.max("base_version_id").over(Window.partitionBy("base_id"))
    return per.select("base_version_id", "base_id", "member_count", "first_committed_at",
                      (F.col("base_version_id") == latest).alias("is_current"))


def audience_snapshot_header(audience: DataFrame, runs: DataFrame) -> DataFrame:
    """Per run: candidates, eligible, exclusions by reason and distinct zones."""
    r = F.col("exclusion_reason")
    per = audience.groupBy("campaign_run_id").agg(
        F.count(F.lit(1)).alias("total_candidates"), F.count_if(F.col("eligible")).alias("total_eligible"),
        F.count_if(r == "DND").alias("excluded_dnd"), F.count_if(r == "ALREADY_SUBSCRIBED").alias("excluded_subscribed"),
        F.count_if(r == "COOLDOWN").alias("excluded_cooldown"), F.count_if(r == "INVALID").alias("excluded_invalid"),
        F.count_distinct("zone").alias("zones"))
    cols = ["total_candidates", "total_eligible", "excluded_dnd", "excluded_subscribed", "excluded_cooldown",
            "excluded_invalid", "zones"]
    return runs.select("campaign_run_id").join(per, "campaign_run_id", "left").fillna(0, cols)
