"""Audits: what changed between base versions, which contacts broke a rule, and where the
message table and the gateway log disagree."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaycast.functions import gateway as gw

MEMBER_FIELDS = ("territory", "commercial_region", "gender", "age", "arpu_segment")
# Statuses that only an attempt can give a message.
ATTEMPTED_STATUSES = ("SENT", "DEAD", "FAILED_UNCONFIRMED", "RETRYING")


def base_version_changes(members: DataFrame) -> DataFrame:
    """Numbers that each base version adds, removes or changes against the version before it.

    The versions of a base are ordered by id, and its first has nothing to compare. Members
    are shuffled once, by number: a number's versions then lie side by side, and a version
    missing between two neighbours shows as a removal and a later addition.
    """
    base = F.floor(F.col("base_version_id") / 100)
    order = Window.partitionBy("base").orderBy("base_version_id")
    versions = members.select("base_version_id").distinct().withColumn("base", base).select(
        "base", "base_version_id", F.lag("base_version_id").over(order).alias("older"),
        F.lead("base_version_id").over(order).alias("newer"))
    fields = F.struct(*MEMBER_FIELDS)
    same_number = Window.partitionBy("customer_msisdn", "base").orderBy("base_version_id")
    neighbours = (
        members.select("base_version_id", "customer_msisdn", fields.alias("now"))
        .repartition("customer_msisdn").dropDuplicates(["customer_msisdn", "base_version_id"])
        .join(F.broadcast(versions), "base_version_id")
        .withColumn("seen", F.lag("base_version_id").over(same_number))
        .withColumn("was", F.lag("now").over(same_number))
        .withColumn("next_seen", F.lead("base_version_id").over(same_number))
    )
    differing = F.filter(
        F.array(*[F.when(~F.col(f"was.{f}").eqNullSafe(F.col(f"now.{f}")), F.lit(f)) for f in MEMBER_FIELDS]),
        lambda name: name.isNotNull())
    none = F.array().cast("array<string>")
    nothing = F.lit(None).cast("string")

    def change(version, kind, names, old, new):
        return F.struct(version.alias("base_version_id"), F.lit(kind).alias("change"), names.alias("changed_fields"),
                        old.alias("old_territory"), new.alias("new_territory"))

    stayed = F.col("seen").eqNullSafe(F.col("older"))
    arrived = F.when(F.col("older").isNotNull() & ~stayed,
                     change(F.col("base_version_id"), "ADDED", none, nothing, F.col("now.territory")))
    altered = F.when(F.col("older").isNotNull() & stayed & (F.size(differing) > 0),
                     change(F.col("base_version_id"), "CHANGED", differing, F.col("was.territory"), F.col("now.territory")))
    left = F.when(F.col("newer").isNotNull() & ~F.col("next_seen").eqNullSafe(F.col("newer")),
                  change(F.col("newer"), "REMOVED", none, F.col("now.territory"), nothing))
    return (neighbours.select("customer_msisdn", F.explode(F.array(arrived, altered, left)).alias("c"))
            .filter("c is not null")
            .select("c.base_version_id", "customer_msisdn", "c.change", "c.changed_fields", "c.old_territory",
                    "c.new_territory"))


def contact_compliance_audit(messages: DataFrame, runs: DataFrame, audience: DataFrame,
                             dnd_records: DataFrame) -> DataFrame:
    """Sent messages to numbers on do-not-disturb, or within the cooldown of an earlier contact.

    Only contacts of a run's eligible audience count, which exempts staff copies. For the
    cooldown, a number's contacts of one category are gathered: at most one for each run and
    channel, as runs never message a number twice on a channel.
    """
    key = ["campaign_run_id", "customer_msisdn"]
    contacts = (
        messages.filter("status = 'SENT'").select("message_id", *key, F.col("updated_at").alias("sent_at"))
        .join(audience.filter("eligible").select(*key), key, "left_semi")
    )
    listed = dnd_records.filter("is_active").groupBy("customer_msisdn").agg(F.min("created_at").alias("since"))
    on_dnd = contacts.join(listed, "customer_msisdn").filter("since <= sent_at").withColumn("breach", F.lit("DND"))

    rules = runs.filter("cooldown_category is not null").select("campaign_run_id", "cooldown_category", "cooldown_days")
    ends = F.timestamp_micros(F.unix_micros("sent_at") + F.col("cooldown_days").cast("long") * 86_400_000_000)
    history = contacts.join(F.broadcast(rules), "campaign_run_id").groupBy("customer_msisdn", "cooldown_category").agg(
        F.collect_list(F.struct("message_id", "campaign_run_id", "sent_at", ends.alias("ends"))).alias("history"))
    earlier = F.filter("history", lambda h: (h["sent_at"] < F.col("c.sent_at")) & (h["ends"] > F.col("c.sent_at"))
                       & (h["campaign_run_id"] != F.col("c.campaign_run_id")))
    too_soon = (
        history.filter(F.size("history") > 1).select("customer_msisdn", "history", F.explode("history").alias("c"))
        .select("c.message_id", "c.campaign_run_id", "customer_msisdn", "c.sent_at",
                F.array_max(F.transform(earlier, lambda h: h["sent_at"])).alias("since"))
        .filter("since is not null").withColumn("breach", F.lit("COOLDOWN"))
    )
    columns = ["message_id", "breach", "campaign_run_id", "customer_msisdn", "sent_at", "since"]
    return on_dnd.select(*columns).unionByName(too_soon.select(*columns))


def message_state_reconciliation(messages: DataFrame, attempts: DataFrame, channels: DataFrame) -> DataFrame:
    """Messages whose stored state the gateway log contradicts or outdates, with the finding.

    Re-delivered log rows are one attempt with the largest status and body among them. Two
    maxima per message find the last attempt's, so the log is reduced before its only shuffle.
    """
    def last(column):
        return F.max(F.struct("attempted_at", "attempt_number", column))

    log = attempts.groupBy("message_id").agg(last("http_status").alias("s"), last("response_body").alias("b")).select(
        "message_id", F.col("s.attempted_at").alias("last_attempt_at"), F.col("s.attempt_number").alias("attempt_number"),
        gw.dispatch_outcome(F.col("s.http_status"), F.col("b.response_body")).alias("outcome"))
    limits = channels.select("channel", "max_attempts")
    stored = messages.select("message_id", "channel", F.col("status").alias("stored_status"), "updated_at").join(
        F.broadcast(limits), "channel", "left")
    spent = F.col("attempt_number") >= F.coalesce("max_attempts", F.lit(gw.DEFAULT_MAX_ATTEMPTS))
    by_log = (
        F.when(F.col("outcome") == gw.FAILED_PERMANENT, "DEAD")
        .when(F.col("outcome") == gw.FAILED_TRANSIENT, F.when(spent, "DEAD").otherwise("RETRYING"))
        .otherwise(F.col("outcome"))
    )
    attempted = F.col("stored_status").isin(*ATTEMPTED_STATUSES)
    finding = (
        F.when(F.col("stored_status").isNull(), "NO_MESSAGE")
        .when(F.col("last_attempt_at").isNull(), F.when(attempted, "NO_ATTEMPT"))
        .when(F.col("last_attempt_at") > F.col("updated_at"), "BEHIND")
        .when(attempted & (F.col("stored_status") != F.col("log_status")), "CONFLICT")
    )
    return (stored.join(log, "message_id", "full").withColumn("log_status", by_log).withColumn("finding", finding)
            .filter("finding is not null")
            .select("message_id", "finding", "stored_status", "log_status", "last_attempt_at"))
