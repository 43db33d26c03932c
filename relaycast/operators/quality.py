"""Data-quality reports: phone-number normalisation, subscriber-feed profile, storage-rule
violations of the committed tables and campaign-configuration faults."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relaycast.functions import msisdn as ms
from relaycast.functions.gateway import ALL_STATUSES, CHANNELS
from relaycast.functions.text import is_canonical_msisdn

# Zone codes a campaign may allocate quota to.
KNOWN_ZONES = ("COAST", "LAKE", "NORTH", "CENTRAL", "SOUTHERN", "WESTERN", "HIGHLANDS", "ISLANDS")
QUOTA_MODES = ("PERCENT", "ABSOLUTE")
PERCENT_LIMIT = 100.0001


def normalize_values(values: DataFrame, column: str) -> DataFrame:
    """Every value of ``column`` (repeats kept) with its canonical number or rejection reason."""
    out = ms.with_normalized(values.select(F.col(column).alias("raw")), "raw", "msisdn", "reason")
    return out.select("raw", "msisdn", "reason")


def subscriber_feed_profile(feed: DataFrame) -> DataFrame:
    """Counts of usable, repeated, null, repairable and rejected feed values."""
    raw = F.col("customer_msisdn")
    canonical = F.coalesce(is_canonical_msisdn(raw), F.lit(False))
    norm = ms.with_normalized(feed.select("customer_msisdn"), "customer_msisdn", "_m", "_r")
    category = (F.when(raw.isNull(), F.lit("null")).when(canonical, F.lit("canonical"))
                .when(F.col("_m").isNotNull(), F.lit("repairable")).otherwise(F.col("_r")))
    per = norm.select(category.alias("category"), F.when(canonical, raw).alias("_c"))
    counts = per.groupBy("category").agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("_c").alias("_d"))
    expanded = counts.select(F.explode(F.when(
        F.col("category") == "canonical",
        F.array(F.struct(F.lit("canonical_distinct").alias("category"), F.col("_d").alias("rows")),
                F.struct(F.lit("canonical_repeats").alias("category"), (F.col("rows") - F.col("_d")).alias("rows"))))
        .otherwise(F.array(F.struct(F.col("category").alias("category"), F.col("rows").alias("rows"))))).alias("_e"))
    return expanded.select("_e.category", F.col("_e.rows").cast("long").alias("rows")).filter(F.col("rows") > 0)


def _rule(name: str, df: DataFrame, bad) -> DataFrame:
    return df.agg(F.count_if(F.coalesce(bad, F.lit(False))).alias("violations")).select(
        F.lit(name).alias("rule"), "violations")


def _extra_rows(name: str, df: DataFrame, keys: list[str]) -> DataFrame:
    per = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return per.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(name).alias("rule"), "violations")


def schema_invariant_report(members: DataFrame, dnd: DataFrame, subs: DataFrame, cooldowns: DataFrame,
                            audience: DataFrame, messages: DataFrame) -> DataFrame:
    """One row per storage rule with its violation count (0 included)."""
    def bad_number(df):
        return ~F.coalesce(is_canonical_msisdn(F.col("customer_msisdn")), F.lit(False))

    parts = [
        _rule("base_msisdn_format", members, bad_number(members)),
        _rule("dnd_msisdn_format", dnd, bad_number(dnd)),
        _rule("subscription_msisdn_format", subs, bad_number(subs)),
        _rule("cooldown_msisdn_format", cooldowns, bad_number(cooldowns)),
        _rule("audience_msisdn_format", audience, bad_number(audience)),
        _rule("message_msisdn_format", messages, bad_number(messages)),
        _rule("message_channel_enum", messages, ~F.coalesce(F.col("channel").isin(*CHANNELS), F.lit(False))),
        _rule("message_status_enum", messages, ~F.coalesce(F.col("status").isin(*ALL_STATUSES), F.lit(False))),
        _extra_rows("base_member_unique", members, ["base_version_id", "customer_msisdn"]),
        _extra_rows("message_unique", messages, ["campaign_run_id", "customer_msisdn", "channel"]),
        _extra_rows("audience_unique", audience, ["campaign_run_id", "customer_msisdn"]),
        _rule("retrying_without_time", messages,
              (F.col("status") == "RETRYING") & F.col("next_attempt_at").isNull()),
    ]
    return reduce(DataFrame.unionByName, parts).select("rule", F.col("violations").cast("long"))


def campaign_config_validation(runs: DataFrame, members: DataFrame) -> DataFrame:
    """Configuration faults per run that would block audience generation."""
    r = runs
    empty = F.lit("")

    def one(cond, fault, detail=empty):
        return F.when(cond, F.array(F.struct(F.lit(fault).alias("fault"), detail.cast("string").alias("detail"))))

    bad_channels = F.filter(F.coalesce("channels", F.array().cast("array<string>")),
                            lambda c: ~F.coalesce(c.isin(*CHANNELS), F.lit(False)))
    zones = F.transform(F.coalesce("zone_allocations", F.array().cast(
        "array<struct<zone_code:string,allocation_value:double>>")), lambda a: a["zone_code"])
    unknown = F.filter(zones, lambda z: ~F.coalesce(z.isin(*KNOWN_ZONES), F.lit(False)))
    pct = F.aggregate(F.coalesce("zone_allocations", F.array().cast(
        "array<struct<zone_code:string,allocation_value:double>>")), F.lit(0.0),
        lambda acc, a: acc + F.coalesce(a["allocation_value"], F.lit(0.0)))
    is_pct = F.col("zone_quota_mode") == "PERCENT"
    faults = F.flatten(F.array(
        F.coalesce(one(F.size(F.coalesce("channels", F.array())) == 0, "NO_CHANNELS"), F.array()),
        F.transform(bad_channels, lambda c: F.struct(F.lit("BAD_CHANNEL").alias("fault"), c.alias("detail"))),
        F.coalesce(one(~F.coalesce(F.col("zone_quota_mode").isin(*QUOTA_MODES), F.lit(False)), "BAD_QUOTA_MODE",
                       F.coalesce(F.col("zone_quota_mode"), empty)), F.array()),
        F.coalesce(one(F.size(zones) == 0, "NO_ALLOCATIONS"), F.array()),
        F.transform(unknown, lambda z: F.struct(F.lit("UNKNOWN_ZONE").alias("fault"), z.alias("detail"))),
        F.coalesce(one(is_pct & ~F.coalesce(F.col("daily_target") > 0, F.lit(False)), "MISSING_TARGET"), F.array()),
        F.coalesce(one(is_pct & (pct > PERCENT_LIMIT), "PERCENT_OVER_100", pct.cast("string")), F.array()),
    ))
    versions = members.select("base_version_id").distinct().withColumn("_has_base", F.lit(True))
    j = r.join(versions, "base_version_id", "left")
    no_base = F.coalesce(one(F.col("_has_base").isNull(), "NO_BASE_VERSION"), F.array())
    all_faults = F.concat(faults, no_base)
    return j.select("campaign_run_id", F.explode(all_faults).alias("_f")).select(
        "campaign_run_id", "_f.fault", "_f.detail").distinct()
