"""The customer's side of the data: one profile per customer, and the contact that each response followed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaycast.operators.analytics import decode_chat

NUMBER = "customer_msisdn"
COUNTS = ("messages_sent", "messages_failed", "chat_messages", "provider_events")


def human_chats(chat_history: DataFrame) -> DataFrame:
    """Chat messages that a customer wrote, with the number and day of their session."""
    return decode_chat(chat_history, "created_at").filter("is_human and day is not null").withColumnRenamed("msisdn", NUMBER)


def contact_profiles(members: DataFrame, dnd_records: DataFrame, subscriptions: DataFrame, cooldowns: DataFrame,
                     messages: DataFrame, chat_history: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """One row per number in ``members``: consent, subscriptions, cooldowns, messages and engagement.

    A number in several base versions has the territory of the latest. Every source is reduced
    to partial counts per number before the shuffle, so a number with very many rows costs no
    more than others. Numbers outside ``members`` are left out.
    """
    def one_if(condition):
        return F.when(condition, 1).otherwise(0).cast("long")

    failed = F.col("status").isin("DEAD", "FAILED_UNCONFIRMED")
    one = F.lit(1).cast("long")
    sources = [
        members.select(NUMBER, "base_version_id", "territory"),
        dnd_records.filter("is_active").select(NUMBER, F.lit(True).alias("on_dnd")),
        messages.filter((F.col("status") == "SENT") | failed).select(
            NUMBER, one_if(F.col("status") == "SENT").alias("messages_sent"), one_if(failed).alias("messages_failed"),
            F.when(F.col("status") == "SENT", F.col("updated_at")).alias("last_sent_at")),
        human_chats(chat_history).select(NUMBER, one.alias("chat_messages"), F.col("day").alias("last_chat_day")),
        activity.select(NUMBER, one.alias("provider_events")),
    ]
    facts = sources[0]
    for source in sources[1:]:
        facts = facts.unionByName(source, allowMissingColumns=True)
    profiles = facts.groupBy(NUMBER).agg(
        F.max(F.struct("base_version_id", "territory")).alias("member"), F.coalesce(F.max("on_dnd"), F.lit(False)).alias("on_dnd"),
        F.max("last_sent_at").alias("last_sent_at"), F.max("last_chat_day").alias("last_chat_day"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS]).filter("member.base_version_id is not null")

    # Products and categories are few, and a number has each of them once.
    products = subscriptions.filter("is_subscribed").select(NUMBER, F.col("product_code").alias("product"))
    cooling = cooldowns.filter(F.col("cooldown_until") > F.lit(as_of).cast("timestamp")).select(
        NUMBER, F.col("campaign_category").alias("category"))
    lists = products.unionByName(cooling, allowMissingColumns=True).groupBy(NUMBER).agg(
        F.sort_array(F.collect_set("product")).alias("products"), F.sort_array(F.collect_set("category")).alias("categories"))
    none = F.array().cast("array<string>")
    return profiles.join(lists, NUMBER, "left").select(
        NUMBER, "member.territory", "on_dnd", F.coalesce("products", none).alias("subscribed_products"),
        F.coalesce("categories", none).alias("cooling_categories"), "messages_sent", "last_sent_at", "messages_failed",
        "chat_messages", "last_chat_day", "provider_events")


def attribute_responses(messages: DataFrame, audience: DataFrame, chat_history: DataFrame, activity: DataFrame) -> DataFrame:
    """Every chat message and provider event with the last campaign message its customer had received by then.

    Only messages to a run's eligible audience count. Of messages sent at the same time, the one
    with the smallest id is credited. Responses without a number or time are credited to none.

    Customers' days are worked on apart from each other, each starting from the last message of
    the days before, so a customer with very many events is spread over tasks.
    """
    key = ["campaign_run_id", NUMBER]
    contact = F.struct("message_id", "campaign_run_id", "channel", F.col("updated_at").alias("contacted_at"))
    contacts = (messages.filter("status = 'SENT'").join(audience.filter("eligible").select(*key), key, "left_semi")
                .select(NUMBER, F.col("updated_at").alias("at"), contact.alias("contact")))
    responses = human_chats(chat_history).select(
        F.lit("CHAT").alias("source"), F.col("id").alias("response_id"), NUMBER, F.col("created_at").alias("at")).unionByName(
        activity.select(F.lit("PROVIDER").alias("source"), F.col("activity_id").alias("response_id"), NUMBER,
                        F.col("occurred_at").alias("at")))
    placed = F.col(NUMBER).isNotNull() & F.col("at").isNotNull()
    day = F.to_date("at").alias("day")
    events = contacts.filter(placed).unionByName(responses.filter(placed), allowMissingColumns=True).select("*", day)

    order = F.struct("contact.contacted_at", -F.col("contact.message_id"))
    days = events.groupBy(NUMBER, "day").agg(F.max_by("contact", F.when(F.col("contact").isNotNull(), order)).alias("newest"))
    before = Window.partitionBy(NUMBER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    carried = days.select(NUMBER, "day", F.last("newest", ignorenulls=True).over(before).alias("contact")).filter("contact is not null")

    so_far = Window.partitionBy(NUMBER, "day").orderBy(
        F.col("at").asc_nulls_first(), F.col("source").asc_nulls_first(), F.col("contact.message_id").desc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    credited = (events.unionByName(carried, allowMissingColumns=True)
                .withColumn("credit", F.last("contact", ignorenulls=True).over(so_far)).filter("source is not null"))
    return credited.unionByName(responses.filter(~placed), allowMissingColumns=True).select(
        "source", "response_id", NUMBER, F.col("at").alias("responded_at"), "credit.message_id", "credit.campaign_run_id",
        "credit.channel", "credit.contacted_at")
