"""Run analytics: core metrics, breakdowns, chat and provider engagement, conversion,
the per-run rollup and the campaign summary.

All runs are computed in one job. Fact tables are pre-aggregated before any join
that could meet a hot key (one chat test number carries a tenth of the chat log),
and audience scoping is a join, never a list of numbers shipped through the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.functions import chat
from relaycast.functions.gateway import PENDING_STATUSES

HIGHLY_ENGAGED_MIN_MESSAGES = 6  # more than five human messages in the window
# Doctor-discovery event kinds: a provider shown to the customer, a provider viewed.
PROVIDER_EVENT_KINDS = ("APPEARANCE", "IMPRESSION")
PIVOT_STATUSES = ("QUEUED", "SUBMITTING", "SENT", "RETRYING", "DEAD", "FAILED_UNCONFIRMED", "CANCELLED")


def _safe_ratio(num, den):
    return F.when(den > 0, num.cast("double") / den.cast("double"))


def eligible_audience(audience: DataFrame) -> DataFrame:
    return audience.filter(F.col("eligible")).select("campaign_run_id", "customer_msisdn", "zone")


# --- message metrics ---------------------------------------------------------------

def message_status_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("campaign_run_id", "status").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_distinct("customer_msisdn").alias("customers"))


def approx_customers_messaged(messages: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per run and over all runs (null run)."""
    per = messages.rollup("campaign_run_id").agg(F.approx_count_distinct("customer_msisdn", rsd).alias("customers"))
    return per.select("campaign_run_id", F.col("customers").cast("long"))


def channel_status_breakdown(messages: DataFrame) -> DataFrame:
    return messages.groupBy("campaign_run_id", "channel", "status").agg(F.count(F.lit(1)).alias("messages"))


def zone_status_breakdown(audience: DataFrame, messages: DataFrame) -> DataFrame:
    """Message counts by the customer's audience zone and status (eligible audience only)."""
    m = messages.groupBy("campaign_run_id", "customer_msisdn", "status").agg(F.count(F.lit(1)).alias("_n"))
    j = m.join(eligible_audience(audience), ["campaign_run_id", "customer_msisdn"])
    return j.groupBy("campaign_run_id", "zone", "status").agg(F.sum("_n").alias("messages"))


def demographic_status_breakdown(runs: DataFrame, audience: DataFrame, messages: DataFrame,
                                 members: DataFrame) -> DataFrame:
    """Counts by gender x status and ARPU segment x status, over eligible audience members
    found in the run's base version. Null or empty labels become UNKNOWN."""
    m = messages.groupBy("campaign_run_id", "customer_msisdn", "status").agg(F.count(F.lit(1)).alias("_n"))
    aud = eligible_audience(audience).select("campaign_run_id", "customer_msisdn")
    version = F.broadcast(runs.select("campaign_run_id", "base_version_id"))
    j = (m.join(aud, ["campaign_run_id", "customer_msisdn"]).join(version, "campaign_run_id")
         .join(members.select("base_version_id", "customer_msisdn", "gender", "arpu_segment"),
               ["base_version_id", "customer_msisdn"]))

    def label(c):
        return F.coalesce(F.when(F.col(c) != "", F.col(c)), F.lit("UNKNOWN"))

    dims = F.explode(F.array(
        F.struct(F.lit("gender").alias("dimension"), label("gender").alias("value")),
        F.struct(F.lit("arpu_segment").alias("dimension"), label("arpu_segment").alias("value"))))
    return (j.select("campaign_run_id", "status", "_n", dims.alias("_d"))
            .groupBy("campaign_run_id", "_d.dimension", "_d.value", "status")
            .agg(F.sum("_n").alias("messages")))


def run_core_metrics(runs: DataFrame, audience: DataFrame, messages: DataFrame, as_of) -> DataFrame:
    """One metrics row per run: audience, reach, status counts, success rate, duration, TPS."""
    aud = (audience.groupBy("campaign_run_id")
           .agg(F.count_if(F.col("eligible")).alias("total_audience")))
    st = F.col("status")
    msg = messages.groupBy("campaign_run_id").agg(
        F.count_distinct("customer_msisdn").alias("unique_customers_messaged"),
        F.count_if(st == "SENT").alias("sent"),
        F.count_if(st == "DEAD").alias("dead"),
        F.count_if(st == "FAILED_UNCONFIRMED").alias("failed_unconfirmed"),
        F.count_if(st == "CANCELLED").alias("cancelled"),
        F.count_if(st.isin(*PENDING_STATUSES)).alias("pending"))
    counts = ["total_audience", "unique_customers_messaged", "sent", "dead", "failed_unconfirmed",
              "cancelled", "pending"]
    r = runs.select("campaign_run_id", "campaign_id", "campaign_name", F.col("status").alias("run_status"),
                    "run_date", "started_at", "completed_at")
    j = r.join(aud, "campaign_run_id", "left").join(msg, "campaign_run_id", "left").fillna(0, counts)
    finished = F.coalesce(F.col("completed_at"), F.lit(as_of).cast("timestamp"))
    duration = (F.unix_micros(finished) - F.unix_micros(F.col("started_at"))) / F.lit(1_000_000.0)
    terminal = F.col("sent") + F.col("dead") + F.col("failed_unconfirmed")
    return j.select(
        "campaign_run_id", "campaign_id", "campaign_name", "run_status", "run_date", *counts,
        _safe_ratio(F.col("sent"), terminal).alias("success_rate"),
        duration.alias("duration_seconds"),
    ).withColumn("actual_tps", F.when(F.col("duration_seconds") > 0,
                                      F.bround(F.col("sent") / F.col("duration_seconds"), 3)))


def status_pivot_report(messages: DataFrame) -> DataFrame:
    """Counts per run and channel with one zero-filled column per status, other and total."""
    st = F.col("status")
    aggs = [F.count_if(st == s).alias(s.lower()) for s in PIVOT_STATUSES]
    aggs.append(F.count_if(~st.isin(*PIVOT_STATUSES)).alias("other"))
    aggs.append(F.count(F.lit(1)).alias("total"))
    return messages.groupBy("campaign_run_id", "channel").agg(*aggs)


# --- engagement --------------------------------------------------------------------

def run_windows(runs: DataFrame, as_of) -> DataFrame:
    """Engagement window per run: started_at (or as_of) to completed_at (or as_of)."""
    ts = F.lit(as_of).cast("timestamp")
    return runs.select("campaign_run_id",
                       F.coalesce("started_at", ts).alias("window_start"),
                       F.coalesce("completed_at", ts).alias("window_end"))


def decode_chat(chat_history: DataFrame, *kept: str) -> DataFrame:
    """Every chat row with its session decoded and the human-message flag, and the columns ``kept`` as they are."""
    sid = F.col("session_id")
    return chat_history.select(
        "id", chat.session_well_formed(sid).alias("well_formed"), chat.session_msisdn(sid).alias("msisdn"),
        chat.session_day(sid).alias("day"), chat.is_human(F.col("message")).alias("is_human"), *kept)


def chat_daily_activity(chat_history: DataFrame) -> DataFrame:
    """Human messages per (number, day). Pre-aggregating here bounds any hot number
    to one row per day before it meets the audience."""
    d = decode_chat(chat_history).filter(F.col("is_human") & F.col("day").isNotNull())
    return d.groupBy("msisdn", "day").agg(F.count(F.lit(1)).alias("n"))


def chat_engagement_per_user(chat_history: DataFrame, audience: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    daily = chat_daily_activity(chat_history)
    win = F.broadcast(run_windows(runs, as_of).select(
        "campaign_run_id", F.to_date("window_start").alias("d0"), F.to_date("window_end").alias("d1")))
    aud = eligible_audience(audience).select("campaign_run_id", F.col("customer_msisdn").alias("msisdn")) \
        .join(win, "campaign_run_id")
    j = aud.join(daily, "msisdn").filter((F.col("day") >= F.col("d0")) & (F.col("day") <= F.col("d1")))
    return j.groupBy("campaign_run_id", F.col("msisdn").alias("customer_msisdn")).agg(
        F.sum("n").alias("messages"), F.count(F.lit(1)).alias("active_days"))


def chat_engagement_summary(per_user: DataFrame, runs: DataFrame) -> DataFrame:
    s = per_user.groupBy("campaign_run_id").agg(
        F.count(F.lit(1)).alias("apu"),
        F.count_if(F.col("messages") >= HIGHLY_ENGAGED_MIN_MESSAGES).alias("hgu"),
        F.sum("messages").alias("_msgs"), F.sum("active_days").alias("_days"))
    j = runs.select("campaign_run_id").join(s, "campaign_run_id", "left").fillna(0, ["apu", "hgu"])
    return j.select("campaign_run_id", "apu", "hgu",
                    _safe_ratio(F.col("hgu"), F.col("apu")).alias("engagement_rate"),
                    _safe_ratio(F.col("_msgs"), F.col("apu")).alias("avg_messages_per_user"),
                    _safe_ratio(F.col("_days"), F.col("apu")).alias("avg_active_days_per_user"))


def active_days_histogram(per_user: DataFrame) -> DataFrame:
    return per_user.groupBy("campaign_run_id", "active_days").agg(F.count(F.lit(1)).alias("users"))


def provider_engagement(activity: DataFrame, audience: DataFrame, runs: DataFrame, as_of) -> DataFrame:
    """Audience customers with a provider appearance or impression inside the run window."""
    events = activity.filter(F.col("customer_msisdn").isNotNull()
                             & F.col("activity_kind").isin(*PROVIDER_EVENT_KINDS)).groupBy(
        "customer_msisdn", "occurred_at").agg(F.count(F.lit(1)).alias("_n"))
    win = F.broadcast(run_windows(runs, as_of))
    aud = eligible_audience(audience).select("campaign_run_id", "customer_msisdn")
    per_user = (aud.join(win, "campaign_run_id").join(events, "customer_msisdn")
                .filter((F.col("occurred_at") >= F.col("window_start")) & (F.col("occurred_at") <= F.col("window_end")))
                .groupBy("campaign_run_id", "customer_msisdn").agg(F.sum("_n").alias("_events")))
    engaged = per_user.groupBy("campaign_run_id").agg(F.count(F.lit(1)).alias("engaged_count"),
                                                      F.sum("_events").alias("total_events"))
    size = aud.groupBy("campaign_run_id").agg(F.count(F.lit(1)).alias("audience_size"))
    j = (runs.select("campaign_run_id").join(size, "campaign_run_id", "left")
         .join(engaged, "campaign_run_id", "left")
         .fillna(0, ["audience_size", "engaged_count", "total_events"]))
    return j.select("campaign_run_id", "audience_size", "engaged_count", "total_events",
                    _safe_ratio(F.col("engaged_count"), F.col("audience_size")).alias("engagement_rate"))


def subscription_conversion(audience: DataFrame, subscriptions: DataFrame, runs: DataFrame,
                            product_code: str) -> DataFrame:
    """Share of each run's eligible audience currently subscribed to ``product_code``.
    A correlation on current state, not a causal conversion."""
    subs = (subscriptions.filter((F.col("product_code") == product_code) & F.col("is_subscribed"))
            .select("customer_msisdn").distinct().withColumn("_sub", F.lit(1)))
    aud = eligible_audience(audience).select("campaign_run_id", "customer_msisdn")
    j = aud.join(subs, "customer_msisdn", "left")
    agg = j.groupBy("campaign_run_id").agg(F.count(F.lit(1)).alias("audience_size"),
                                           F.count("_sub").alias("subscribed_count"))
    out = runs.select("campaign_run_id").join(agg, "campaign_run_id", "left").fillna(
        0, ["audience_size", "subscribed_count"])
    return out.select("campaign_run_id", F.lit(product_code).alias("product_code"), "audience_size",
                      "subscribed_count",
                      _safe_ratio(F.col("subscribed_count"), F.col("audience_size")).alias("conversion_rate"))


# --- rollup ------------------------------------------------------------------------

ROLLUP_COLUMNS = ["campaign_run_id", "total_audience", "unique_customers_messaged", "sent", "dead",
                  "failed_unconfirmed", "success_rate", "actual_tps", "apu", "hgu", "engagement_rate",
                  "engaged_count", "total_events", "provider_engagement_rate", "computed_at"]


def run_analytics_rollup(runs: DataFrame, audience: DataFrame, messages: DataFrame, chat_history: DataFrame,
                         activity: DataFrame, as_of, computed_at=None) -> DataFrame:
    """Core metrics + chat engagement + provider engagement, one row per run."""
    core = run_core_metrics(runs, audience, messages, as_of)
    per_user = chat_engagement_per_user(chat_history, audience, runs, as_of)
    chat_sum = chat_engagement_summary(per_user, runs).select("campaign_run_id", "apu", "hgu", "engagement_rate")
    prov = provider_engagement(activity, audience, runs, as_of).select(
        "campaign_run_id", "engaged_count", "total_events",
        F.col("engagement_rate").alias("provider_engagement_rate"))
    stamp = F.current_timestamp() if computed_at is None else F.lit(computed_at).cast("timestamp")
    j = core.join(chat_sum, "campaign_run_id", "left").join(prov, "campaign_run_id", "left")
    return j.withColumn("computed_at", stamp).select(*ROLLUP_COLUMNS)


ROLLED_UP_STATUSES = ("COMPLETED", "CANCELLED")


def campaign_summary(runs: DataFrame, core: DataFrame, chat_summary: DataFrame) -> DataFrame:
    """Per campaign: totals over rolled-up runs and unweighted means of per-run rates."""
    r = runs.select("campaign_run_id", "campaign_id", F.col("status").isin(*ROLLED_UP_STATUSES).alias("_rolled"))
    j = (r.join(core.select("campaign_run_id", "sent", "dead", "failed_unconfirmed", "total_audience",
                            "success_rate"), "campaign_run_id", "left")
         .join(chat_summary.select("campaign_run_id", "engagement_rate"), "campaign_run_id", "left"))

    def rolled(c):
        return F.when(F.col("_rolled"), F.col(c))

    return j.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("total_runs"),
        F.count_if(F.col("_rolled")).alias("rolled_up_runs"),
        F.coalesce(F.sum(rolled("sent")), F.lit(0)).cast("long").alias("total_sent"),
        F.coalesce(F.sum(rolled("dead")), F.lit(0)).cast("long").alias("total_dead"),
        F.coalesce(F.sum(rolled("failed_unconfirmed")), F.lit(0)).cast("long").alias("total_failed_unconfirmed"),
        F.coalesce(F.sum(rolled("total_audience")), F.lit(0)).cast("long").alias("total_audience"),
        F.avg(rolled("success_rate")).alias("avg_success_rate"),
        F.avg(rolled("engagement_rate")).alias("avg_engagement_rate"))
