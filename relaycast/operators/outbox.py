"""Delivery outcomes as events, and the relay that publishes each of them once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relaycast.functions import gateway as gw
from relaycast.sources.commits import CommitLog

OUTCOME, DEAD_LETTER = "message.attempt_outcome", "message.dead_lettered"
EVENTS_TOPIC = "campaign.message-events"


def distinct_attempts(attempts: DataFrame, messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Attempts of known messages, re-delivered log rows merged, with ``outcome`` and ``status``.

    ``status`` is what the attempt makes of the message: transient failures are retried
    until the channel's limit of attempts.
    """
    merged = attempts.groupBy("message_id", "attempt_number", "attempted_at").agg(
        gw.dispatch_outcome(F.max("http_status"), F.max("response_body")).alias("outcome"))
    limits = channels.select("channel", "max_attempts")
    known = messages.select("message_id", "channel", "customer_msisdn").join(F.broadcast(limits), "channel", "left")
    spent = F.col("attempt_number") >= F.coalesce("max_attempts", F.lit(gw.DEFAULT_MAX_ATTEMPTS))
    status = (
        F.when(F.col("outcome") == gw.FAILED_PERMANENT, "DEAD")
        .when(F.col("outcome") == gw.FAILED_TRANSIENT, F.when(spent, "DEAD").otherwise("RETRYING"))
        .otherwise(F.col("outcome")))
    return merged.join(known, "message_id").withColumn("status", status).drop("max_attempts")


def delivery_events(attempts: DataFrame, messages: DataFrame, channels: DataFrame) -> DataFrame:
    """The outbox: an event for each attempt, followed by a dead letter where it was the last.

    ``position`` numbers a message's events from 1; ``value`` is the JSON envelope to publish.
    """
    tried = distinct_attempts(attempts, messages, channels)

    def event(kind, topic, key):
        return F.struct(F.lit(kind).alias("event_type"), topic.alias("topic"), key.alias("event_key"))

    outcome = event(OUTCOME, F.lit(EVENTS_TOPIC), F.col("message_id").cast("string"))
    dead = event(DEAD_LETTER, F.concat(F.lit(gw.DISPATCH_TOPIC_PREFIX), F.lower("channel"), F.lit(".dlq")), F.col("customer_msisdn"))
    events = tried.select("*", F.posexplode(F.when(F.col("status") == "DEAD", F.array(outcome, dead)).otherwise(F.array(outcome))))
    order = Window.partitionBy("message_id").orderBy("attempted_at", "attempt_number", "pos")
    payload = F.struct("attempt_number", "attempted_at", "outcome", "status", "channel", "customer_msisdn")
    envelope = F.struct("col.event_type", F.lit("message").alias("aggregate_type"), F.col("message_id").alias("aggregate_id"),
                        payload.alias("payload"))
    return events.select(
        "message_id", F.row_number().over(order).alias("position"), "col.event_type", "attempt_number", "attempted_at",
        "col.topic", "col.event_key", "outcome", "status", F.to_json(envelope).alias("value"))


def relay(outbox: DataFrame, published: CommitLog) -> int:
    """Publish the events that are not yet in ``published`` and return how many there were.

    The published events are their own ledger: both appear with one commit, so a relay that
    was stopped has published all of its events or none. Of two relays at work at the same
    time, one fails and can be run again. Each message's events are written in order.
    """
    number = published.number()
    done = published.read("events")
    if done is not None:
        outbox = outbox.join(done.select("message_id", "position"), ["message_id", "position"], "left_anti")
    ordered = outbox.repartition("message_id").sortWithinPartitions("message_id", "position")
    if ordered.isEmpty():
        return 0
    published.commit(f"relay-{number + 1}", {"events": ordered}, expected=number)
    return published.read("events", f"relay-{number + 1}").count()


def retry_effectiveness(attempts: DataFrame, messages: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel and attempt number: attempts by outcome, share sent and mean wait since the attempt before."""
    tried = distinct_attempts(attempts, messages, channels)
    before = F.lag("attempted_at").over(Window.partitionBy("message_id").orderBy("attempted_at", "attempt_number"))
    waited = tried.withColumn("wait", (F.unix_micros("attempted_at") - F.unix_micros(before)) / 1e6)
    classes = [gw.SENT, gw.FAILED_PERMANENT, gw.FAILED_TRANSIENT, gw.FAILED_UNCONFIRMED]
    return waited.groupBy("channel", "attempt_number").agg(
        F.count(F.lit(1)).alias("attempts"), *[F.count_if(F.col("outcome") == c).alias(c.lower()) for c in classes],
        F.avg((F.col("outcome") == gw.SENT).cast("double")).alias("sent_rate"), F.avg("wait").alias("avg_wait_seconds"))
