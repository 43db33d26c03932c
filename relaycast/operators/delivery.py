"""Delivery: message materialisation, dispatch commands, attempt outcomes, retries,
dead letters, run completion and operator actions on runs and messages.

Every operator works on whole tables at once (all runs, all messages) and returns
the new rows or the new state as a DataFrame; writing them is left to the sinks.
Run-level inputs have one row per run and are broadcast;
message-level work is keyed by ``message_id`` or ``(run, number, channel)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relaycast.functions import gateway as gw

ATTEMPT_KEY = ["message_id", "attempt_number", "attempted_at"]

# Sender used when a run does not override it, per channel.
DEFAULT_SENDERS = {"SMS": "15723", "IVR": "15723", "DOCTOR": "KLINIKI"}
# Attempts before a transient failure becomes DEAD, per channel.
DEFAULT_MAX_ATTEMPTS = {"SMS": 3, "IVR": 5, "DOCTOR": 5}

# Allowed run status changes: action -> (statuses it may start from, status it leads to).
RUN_TRANSITIONS = {
    "START": (("READY", "SCHEDULED"), "RUNNING"),
    "PAUSE": (("RUNNING",), "PAUSED"),
    "RESUME": (("PAUSED",), "RUNNING"),
    "STOP": (("PENDING", "AUDIENCE_GENERATING", "READY", "SCHEDULED", "RUNNING", "PAUSED"), "CANCELLED"),
}
# Message statuses a stop cancels; real outcomes and in-flight submissions are kept.
CANCELLABLE_STATUSES = ("CREATED", "QUEUED", "RETRYING")
# Statuses an operator may send back to the queue.
MANUALLY_RETRYABLE = ("DEAD", "FAILED_UNCONFIRMED")


def runs_with_status(runs: DataFrame, *statuses: str) -> DataFrame:
    return runs.filter(F.col("status").isin(*statuses)).select("campaign_run_id")


def _of_runs(messages: DataFrame, run_ids: DataFrame) -> DataFrame:
    return messages.join(F.broadcast(run_ids), "campaign_run_id", "left_semi")


# --- attempts ----------------------------------------------------------------------

def distinct_attempts(attempts: DataFrame) -> DataFrame:
    """One row per logged attempt; re-delivered copies collapse to the first received."""
    payload = F.struct("http_status", "response_body", "campaign_run_id", "received_at")
    first = F.min_by(payload, F.struct("received_at", "attempt_id"))
    return (attempts.groupBy(*ATTEMPT_KEY).agg(first.alias("_a"))
            .select(*ATTEMPT_KEY, "_a.*"))


def classify_attempts(attempts: DataFrame) -> DataFrame:
    """Distinct attempts with ``dispatch_outcome`` and ``audit_outcome``."""
    d = distinct_attempts(attempts)
    outcome = gw.dispatch_outcome(F.col("http_status"), F.col("response_body"))
    return d.withColumn("dispatch_outcome", outcome).withColumn(
        "audit_outcome", gw.audit_outcome(F.col("dispatch_outcome")))


def next_status(outcome: Column, attempt_number: Column, max_attempts: Column) -> Column:
    return (
        F.when(outcome == gw.SENT, F.lit("SENT"))
        .when(outcome == gw.FAILED_PERMANENT, F.lit("DEAD"))
        .when(outcome == gw.FAILED_UNCONFIRMED, F.lit("FAILED_UNCONFIRMED"))
        .when(attempt_number >= max_attempts, F.lit("DEAD"))
        .otherwise(F.lit("RETRYING"))
    )


def latest_new_attempts(messages: DataFrame, attempts: DataFrame) -> DataFrame:
    """Per message, the newest attempt logged after its snapshot time.

    Columns: message_id, attempt_number, attempted_at, dispatch_outcome, max_new_attempt.
    Copies of an attempt carry the same key, so they need no separate de-duplication here.
    """
    snap = messages.select("message_id", "updated_at")
    newer = (attempts.select(*ATTEMPT_KEY, "http_status", "response_body")
             .join(snap, "message_id")
             .filter(F.col("attempted_at") > F.col("updated_at")))
    latest = F.max_by(F.struct("attempt_number", "attempted_at", "http_status", "response_body"),
                      F.struct("attempted_at", "attempt_number"))
    agg = newer.groupBy("message_id").agg(latest.alias("_l"),
                                          F.max("attempt_number").alias("max_new_attempt"))
    return agg.select(
        "message_id", "_l.attempt_number", "_l.attempted_at", "max_new_attempt",
        gw.dispatch_outcome(F.col("_l.http_status"), F.col("_l.response_body")).alias("dispatch_outcome"),
    )


def apply_attempt_outcomes(messages: DataFrame, attempts: DataFrame,
                           max_attempts: dict[str, int] | None = None) -> DataFrame:
    """New message state after the attempts newer than each message's ``updated_at``.

    Returns every message with all its columns; only status, attempt_count,
    next_attempt_at and updated_at change, and only for messages with new attempts.
    """
    limits = max_attempts or DEFAULT_MAX_ATTEMPTS
    latest = latest_new_attempts(messages, attempts)
    m = messages.join(latest.withColumnRenamed("attempted_at", "_att_at"), "message_id", "left")
    has_new = F.col("_att_at").isNotNull()
    max_att = gw.channel_limit(F.col("channel"), limits, gw.DEFAULT_MAX_ATTEMPTS)
    new_status = next_status(F.col("dispatch_outcome"), F.col("attempt_number"), max_att)
    retry_at = gw.add_seconds(F.col("_att_at"), gw.backoff_seconds(F.col("attempt_number")))
    out = (
        m.withColumn("_new_status", new_status)
        .withColumn("next_attempt_at", F.when(~has_new, F.col("next_attempt_at"))
                    .when(F.col("_new_status") == "RETRYING", retry_at))
        .withColumn("status", F.when(has_new, F.col("_new_status")).otherwise(F.col("status")))
        .withColumn("attempt_count", F.when(has_new, F.greatest(F.col("attempt_count"), F.col("max_new_attempt")))
                    .otherwise(F.col("attempt_count")).cast("int"))
        .withColumn("updated_at", F.when(has_new, F.col("_att_at")).otherwise(F.col("updated_at")))
    )
    return out.select(*messages.columns)


def dead_letter_messages(state: DataFrame, attempts: DataFrame) -> DataFrame:
    """DEAD messages routed to their channel's dead-letter topic with the final outcome."""
    last = (attempts.groupBy("message_id")
            .agg(F.max_by(F.struct("http_status", "response_body"),
                          F.struct("attempted_at", "attempt_number")).alias("_l")))
    last = last.select("message_id",
                       gw.dispatch_outcome(F.col("_l.http_status"), F.col("_l.response_body")).alias("final_outcome"))
    dead = state.filter(F.col("status") == "DEAD").select("message_id", "campaign_run_id",
                                                          "customer_msisdn", "channel")
    return dead.join(last, "message_id", "left").select(
        "message_id", "campaign_run_id", "customer_msisdn", "channel",
        gw.dead_letter_topic(F.col("channel")).alias("topic"),
        F.col("customer_msisdn").alias("key"), "final_outcome")


# --- queue selection --------------------------------------------------------------

def claimable_messages(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """QUEUED messages whose run is RUNNING: what a dispatcher may claim now."""
    queued = messages.filter(F.col("status") == "QUEUED")
    return _of_runs(queued, runs_with_status(runs, "RUNNING"))


def dispatch_commands(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Keyed commands ``(topic, key, value)`` for the claimable messages."""
    return commands_of(claimable_messages(messages, runs))


def commands_of(m: DataFrame) -> DataFrame:
    """The command that sends each of the given messages, keyed for its channel's topic.

    ``value`` is a JSON object; a null body is written as JSON null. Republishing the
    same messages produces the same commands, which the consumer treats idempotently.
    """
    body = F.struct("message_id", "campaign_run_id", "customer_msisdn", "channel",
                    F.col("message_body").alias("text"), "sender_id")
    return m.select("message_id", gw.dispatch_topic(F.col("channel")).alias("topic"),
                    F.col("customer_msisdn").alias("key"),
                    F.to_json(body, {"ignoreNullFields": "false"}).alias("value"))


def due_retries(messages: DataFrame, as_of) -> DataFrame:
    """RETRYING messages whose retry time has come, in due order, back to QUEUED."""
    from relaycast.operators.ranking import global_rank

    due = messages.filter((F.col("status") == "RETRYING") & (F.col("next_attempt_at") <= F.lit(as_of).cast("timestamp")))
    due = due.select("message_id", "campaign_run_id", "channel", "next_attempt_at",
                     F.lit("QUEUED").alias("new_status"), gw.dispatch_topic(F.col("channel")).alias("topic"))
    return global_rank(due, ["next_attempt_at", "message_id"], "due_rank")


# --- run lifecycle ------------------------------------------------------------------

def run_completion(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """RUNNING runs with their message and pending counts; ``completes`` when none is pending."""
    per_run = messages.groupBy("campaign_run_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status").isin(*gw.PENDING_STATUSES)).alias("pending"),
        F.max("updated_at").alias("_last"))
    running = runs_with_status(runs, "RUNNING")
    out = running.join(per_run, "campaign_run_id", "left").fillna(0, ["messages", "pending"])
    completes = (F.col("messages") > 0) & (F.col("pending") == 0)
    return out.select("campaign_run_id", "messages", "pending", completes.alias("completes"),
                      F.when(completes, F.col("_last")).alias("completed_at"))


def stop_runs(messages: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Messages of the stopped runs with unsent ones CANCELLED; real outcomes kept."""
    m = _of_runs(messages, run_ids)
    cancel = F.col("status").isin(*CANCELLABLE_STATUSES)
    return m.select("message_id", "campaign_run_id", F.col("status").alias("old_status"),
                    F.when(cancel, F.lit("CANCELLED")).otherwise(F.col("status")).alias("status"),
                    F.when(cancel, F.lit(None).cast("timestamp")).otherwise(F.col("next_attempt_at"))
                    .alias("next_attempt_at"))


def pause_report(messages: DataFrame, run_ids: DataFrame) -> DataFrame:
    """What pausing each run means for its messages: ``held`` back until it resumes,
    ``retrying`` later, and ``in_flight`` at the gateway, which finish. Messages stay as they are."""
    status = F.col("status")
    counts = _of_runs(messages, run_ids).groupBy("campaign_run_id").agg(
        F.count_if(status == "QUEUED").alias("held"), F.count_if(status == "RETRYING").alias("retrying"),
        F.count_if(status == "SUBMITTING").alias("in_flight"))
    return (run_ids.select("campaign_run_id", F.lit("PAUSED").alias("status"))
            .join(counts, "campaign_run_id", "left").fillna(0, ["held", "retrying", "in_flight"]))


def resume_commands(messages: DataFrame, run_ids: DataFrame) -> DataFrame:
    """Still-QUEUED messages of resumed runs, to publish again on their channel topic."""
    m = _of_runs(messages.filter(F.col("status") == "QUEUED"), run_ids)
    return m.select("message_id", "campaign_run_id", "channel",
                    gw.dispatch_topic(F.col("channel")).alias("topic"),
                    F.col("customer_msisdn").alias("key"))


def manual_retry(messages: DataFrame, requested_ids: DataFrame) -> DataFrame:
    """Operator retry requests: accepted only from DEAD or FAILED_UNCONFIRMED."""
    m = messages.join(requested_ids.select("message_id").distinct(), "message_id", "left_semi")
    ok = F.col("status").isin(*MANUALLY_RETRYABLE)
    return m.select("message_id", F.col("status").alias("old_status"),
                    F.when(ok, F.lit("QUEUED")).otherwise(F.col("status")).alias("new_status"),
                    ok.alias("accepted"),
                    F.when(ok, F.lit(None).cast("timestamp")).otherwise(F.col("next_attempt_at"))
                    .alias("next_attempt_at"),
                    "attempt_count")


def run_transition_guard(runs: DataFrame, actions: tuple[str, ...] = tuple(RUN_TRANSITIONS)) -> DataFrame:
    """One request per run and action, accepted when the lifecycle allows it."""
    req = runs.select("campaign_run_id", F.col("status").alias("from_status"),
                      F.explode(F.array(*[F.lit(a) for a in actions])).alias("action"))
    accepted = F.lit(False)
    target = F.lit(None).cast("string")
    for action, (sources, to) in RUN_TRANSITIONS.items():
        allowed = (F.col("action") == action) & F.col("from_status").isin(*sources)
        accepted = accepted | allowed
        target = F.when(allowed, F.lit(to)).otherwise(target)
    return req.select("campaign_run_id", "action", "from_status", accepted.alias("accepted"),
                      F.coalesce(target, F.col("from_status")).alias("to_status"))


def _set_status(runs: DataFrame, run_ids: DataFrame, from_statuses: tuple[str, ...], to_status: str,
                extra: dict | None = None) -> DataFrame:
    """Runs table with ``to_status`` applied to the selected runs currently in ``from_statuses``."""
    chosen = run_ids.select("campaign_run_id").distinct().withColumn("_chosen", F.lit(True))
    r = runs.join(F.broadcast(chosen), "campaign_run_id", "left")
    hit = F.coalesce(F.col("_chosen"), F.lit(False)) & F.col("status").isin(*from_statuses)
    out = r.withColumn("_hit", hit).withColumn("status", F.when(F.col("_hit"), F.lit(to_status))
                                                 .otherwise(F.col("status")))
    for col, value in (extra or {}).items():
        out = out.withColumn(col, F.when(F.col("_hit"), value).otherwise(F.col(col)))
    return out.select(*runs.columns)


def start_runs(runs: DataFrame, run_ids: DataFrame, at) -> DataFrame:
    """READY runs become RUNNING; an earlier start time is kept."""
    ts = F.lit(at).cast("timestamp")
    return _set_status(runs, run_ids, RUN_TRANSITIONS["START"][0], "RUNNING",
                       {"started_at": F.coalesce(F.col("started_at"), ts)})


def cancel_runs(runs: DataFrame, run_ids: DataFrame, at) -> DataFrame:
    """Stopped runs become CANCELLED with a completion time (no completion event)."""
    return _set_status(runs, run_ids, RUN_TRANSITIONS["STOP"][0], "CANCELLED",
                       {"completed_at": F.lit(at).cast("timestamp")})


def pause_runs(runs: DataFrame, run_ids: DataFrame, at) -> DataFrame:
    """RUNNING runs become PAUSED with their pause time; runs paused before keep theirs."""
    return _set_status(runs, run_ids, ("RUNNING",), "PAUSED", {"paused_at": F.lit(at).cast("timestamp")})


def resume_runs(runs: DataFrame, run_ids: DataFrame) -> DataFrame:
    """PAUSED runs become RUNNING again and lose their pause time."""
    return _set_status(runs, run_ids, RUN_TRANSITIONS["RESUME"][0], "RUNNING",
                       {"paused_at": F.lit(None).cast("timestamp")})


def complete_runs(runs: DataFrame, completions: DataFrame) -> DataFrame:
    """RUNNING runs with a completion row become COMPLETED at its ``completed_at``."""
    done = completions.select("campaign_run_id", F.col("completed_at").alias("_done_at"))
    r = runs.join(F.broadcast(done), "campaign_run_id", "left")
    hit = F.col("_done_at").isNotNull() & (F.col("status") == "RUNNING")
    return (r.withColumn("completed_at", F.when(hit, F.col("_done_at")).otherwise(F.col("completed_at")))
            .withColumn("status", F.when(hit, F.lit("COMPLETED")).otherwise(F.col("status")))
            .select(*runs.columns))


def queue_messages(messages: DataFrame, run_ids: DataFrame) -> DataFrame:
    """CREATED messages of the given runs become QUEUED."""
    chosen = F.broadcast(run_ids.select("campaign_run_id").distinct().withColumn("_chosen", F.lit(True)))
    m = messages.join(chosen, "campaign_run_id", "left")
    hit = F.coalesce(F.col("_chosen"), F.lit(False)) & (F.col("status") == "CREATED")
    return m.withColumn("status", F.when(hit, F.lit("QUEUED")).otherwise(F.col("status"))).select(*messages.columns)


def run_status_summary(messages: DataFrame) -> DataFrame:
    return messages.groupBy("campaign_run_id", "status").agg(F.count(F.lit(1)).alias("messages"))


# --- materialisation ----------------------------------------------------------------

def channel_config(spark, senders: dict[str, str] | None = None) -> DataFrame:
    """Small channel table: channel -> default sender."""
    senders = senders or DEFAULT_SENDERS
    return spark.createDataFrame(sorted(senders.items()), "channel string, default_sender string")


def materialize_run_messages(runs: DataFrame, audience: DataFrame, staff_numbers: list[str],
                             channels: DataFrame) -> DataFrame:
    """Queued messages for READY runs: eligible audience x channels, plus staff copies.

    ``staff_numbers`` are the active staff numbers notified on runs that ask for it;
    ``channels`` holds ``channel, default_sender``. A channel without a configured
    sender yields no rows. A staff number already in the audience yields one message.
    """
    ready = runs.filter(F.col("status") == "READY")
    run_channels = (ready.select("campaign_run_id", "sender_id", "message_template",
                                 "include_staff_notifications",
                                 F.explode(F.array_distinct("channels")).alias("channel"))
                    .join(F.broadcast(channels), "channel")
                    .select("campaign_run_id", "channel", "message_template", "include_staff_notifications",
                            F.coalesce("sender_id", "default_sender").alias("sender_id")))
    run_channels = F.broadcast(run_channels)
    eligible = audience.filter(F.col("eligible")).select("campaign_run_id", "customer_msisdn")
    from_audience = eligible.join(run_channels, "campaign_run_id")
    staff = sorted(set(staff_numbers))
    staff_runs = (run_channels.filter(F.col("include_staff_notifications"))
                  .withColumn("customer_msisdn",
                              F.explode(F.array(*[F.lit(s) for s in staff]).cast("array<string>"))))
    staff_runs = F.broadcast(staff_runs)
    staff_keys = F.broadcast(staff_runs.select("campaign_run_id", "customer_msisdn").distinct())
    in_audience = eligible.join(staff_keys, ["campaign_run_id", "customer_msisdn"], "left_semi")
    staff_only = staff_runs.join(in_audience, ["campaign_run_id", "customer_msisdn"], "left_anti")
    cols = ["campaign_run_id", "customer_msisdn", "channel", "message_template", "sender_id"]
    rows = from_audience.select(*cols).unionByName(staff_only.select(*cols))
    return rows.select("campaign_run_id", "customer_msisdn", "channel", F.lit("QUEUED").alias("status"),
                       F.lit(0).cast("int").alias("attempt_count"),
                       F.col("message_template").alias("message_body"), "sender_id")


def insert_ignore(new_rows: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``new_rows`` whose key is not yet in ``existing`` (first per key)."""
    return new_rows.dropDuplicates(keys).join(existing.select(*keys), keys, "left_anti")
