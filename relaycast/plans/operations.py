"""Jobs that change messages, runs and customer state, and store what they changed.

Each reads the tables below ``folder`` with all changes that earlier jobs stored in ``out``,
and stores its own changes together with the commands and events it publishes, in one
commit. A job that was stopped has changed nothing and can be run again; of two jobs that
work at the same time, the later one fails instead of undoing the other's changes. Without
``out``, changes go to a new folder below the shared checkpoint folder.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.operators import delivery as dl
from relaycast.operators import state
from relaycast.operators.ranking import global_rank
from relaycast.plans import params
from relaycast.session import checkpoint_root
from relaycast.sources.changes import ChangedTables

MESSAGE_STATE = ["message_id", "campaign_run_id", "channel", "status", "attempt_count", "next_attempt_at", "updated_at"]


def open_tables(spark: SparkSession, folder: str, out: str | None = None) -> ChangedTables:
    """The tables below ``folder`` with the changes stored in ``out``."""
    root = checkpoint_root(spark)
    return ChangedTables(spark, folder, out or f"{root}/operations-{uuid4().hex}")


def _changed_messages(messages: DataFrame, changes: DataFrame, at) -> DataFrame:
    """Whole rows of the messages in ``changes`` (``message_id, status, next_attempt_at``), changed at ``at``.

    Attempts logged before the change no longer count for a message's state.
    """
    rows = messages.drop("status", "next_attempt_at").join(changes, "message_id")
    return rows.withColumn("updated_at", F.greatest("updated_at", F.lit(at).cast("timestamp"))).select(*messages.columns)


def _only(runs: DataFrame, run_ids: DataFrame) -> DataFrame:
    return runs.join(run_ids, "campaign_run_id", "left_semi")


def materialize_run_messages(spark: SparkSession, folder: str, out: str | None = None, staff=params.STAFF_NUMBERS,
                             at=params.ANALYTICS_AS_OF) -> DataFrame:
    """Starts every READY run: queues its messages, publishes their commands and sets it RUNNING.

    Messages that a run has already are kept as they are.
    """
    t = open_tables(spark, folder, out)
    runs, messages = t.read("campaign_runs"), t.read("messages")
    wanted = dl.materialize_run_messages(runs, t.given.audience_members, list(staff), dl.channel_config(spark)).checkpoint()
    key = ["campaign_run_id", "customer_msisdn", "channel"]
    now, used = F.lit(at).cast("timestamp"), messages.agg(F.max("message_id")).first()[0] or 0
    new = (global_rank(dl.insert_ignore(wanted, messages, key), key, "position")
           .withColumn("message_id", F.col("position") + used).withColumn("next_attempt_at", F.lit(None).cast("timestamp"))
           .withColumn("created_at", now).withColumn("updated_at", now).select(*messages.columns).checkpoint())
    ready = dl.runs_with_status(runs, "READY")
    t.commit("start", {"messages": new, "campaign_runs": dl.start_runs(_only(runs, ready), ready, at)}, commands=dl.commands_of(new))
    return wanted


def dispatch_commands(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publishes the commands of all messages that may be sent now; publishing them again is harmless."""
    t = open_tables(spark, folder, out)
    commands = dl.dispatch_commands(t.read("messages"), t.read("campaign_runs")).checkpoint()
    t.commit("dispatch", {}, commands=commands)
    return commands


def apply_attempt_outcomes(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Brings messages up to date with the gateway log, with an event for each applied attempt and dead letters."""
    t = open_tables(spark, folder, out)
    messages, attempts = t.read("messages"), t.given.message_attempts
    before = messages.select("message_id", F.col("status").alias("old_status"), F.col("updated_at").alias("known_at"))
    changed = dl.apply_attempt_outcomes(messages, attempts).join(before, "message_id").filter("updated_at > known_at").checkpoint()
    died = changed.filter("status = 'DEAD' and old_status <> 'DEAD'")
    t.commit("attempts", {"messages": changed.select(*messages.columns)},
             events=changed.select(*MESSAGE_STATE, "old_status"), dead_letters=dl.dead_letter_messages(died, attempts))
    return t.read("messages").select(*MESSAGE_STATE)


def due_retries(spark: SparkSession, folder: str, out: str | None = None, as_of=params.RETRY_AS_OF) -> DataFrame:
    """Queues the messages whose retry time has come and publishes their commands."""
    t = open_tables(spark, folder, out)
    messages = t.read("messages")
    due = dl.due_retries(messages, as_of).checkpoint()
    queued = due.select("message_id", F.col("new_status").alias("status"), F.lit(None).cast("timestamp").alias("next_attempt_at"))
    changed = _changed_messages(messages, queued, as_of).checkpoint()
    t.commit("retries", {"messages": changed}, commands=dl.commands_of(changed))
    return due


def manual_retry(spark: SparkSession, folder: str, out: str | None = None, every: int = params.MANUAL_RETRY_EVERY,
                 at=params.ANALYTICS_AS_OF) -> DataFrame:
    """Queues the failed messages that operators ask to send again and publishes their commands."""
    t = open_tables(spark, folder, out)
    messages = t.read("messages")
    answers = dl.manual_retry(messages, messages.filter(F.col("message_id") % every == 0)).checkpoint()
    queued = answers.filter("accepted").select("message_id", F.col("new_status").alias("status"), "next_attempt_at")
    changed = _changed_messages(messages, queued, at).checkpoint()
    t.commit("manual-retry", {"messages": changed}, commands=dl.commands_of(changed))
    return answers


def run_completion(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sets the runs COMPLETED that have no message left to send, with one event for each."""
    t = open_tables(spark, folder, out)
    runs = t.read("campaign_runs")
    progress = dl.run_completion(t.read("messages"), runs).checkpoint()
    done = progress.filter("completes")
    t.commit("completion", {"campaign_runs": dl.complete_runs(_only(runs, done), done)}, completions=done)
    return progress


def stop_run(spark: SparkSession, folder: str, out: str | None = None, at=params.ANALYTICS_AS_OF) -> DataFrame:
    """Cancels all paused runs with their unsent messages; no completion event follows."""
    t = open_tables(spark, folder, out)
    runs, messages = t.read("campaign_runs"), t.read("messages")
    paused = dl.runs_with_status(runs, "PAUSED").checkpoint()
    stopped = dl.stop_runs(messages, paused).checkpoint()
    cancelled = stopped.filter("status <> old_status").select("message_id", "status", "next_attempt_at")
    t.commit("stop", {"messages": _changed_messages(messages, cancelled, at),
                      "campaign_runs": dl.cancel_runs(_only(runs, paused), paused, at)})
    return stopped


def pause_run(spark: SparkSession, folder: str, out: str | None = None, at=params.ANALYTICS_AS_OF) -> DataFrame:
    """Pauses all running runs; their messages stay as they are."""
    t = open_tables(spark, folder, out)
    runs = t.read("campaign_runs")
    running = dl.runs_with_status(runs, "RUNNING").checkpoint()
    report = dl.pause_report(t.read("messages"), running).checkpoint()
    t.commit("pause", {"campaign_runs": dl.pause_runs(_only(runs, running), running, at)})
    return report


def resume_paused_runs(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Sets all paused runs RUNNING again and publishes the commands of their queued messages."""
    t = open_tables(spark, folder, out)
    runs, messages = t.read("campaign_runs"), t.read("messages")
    paused = dl.runs_with_status(runs, "PAUSED").checkpoint()
    resumed = dl.resume_runs(_only(runs, paused), paused).checkpoint()
    queued = dl.resume_commands(messages, paused).checkpoint()
    t.commit("resume", {"campaign_runs": resumed}, commands=dl.dispatch_commands(messages, resumed))
    return queued


def subscription_sync(spark: SparkSession, folder: str, out: str | None = None, product=params.SYNC_PRODUCT,
                      synced_at=params.SYNC_TIME) -> DataFrame:
    """Merges the subscriber extract into the subscription state, with a report of what changed."""
    t = open_tables(spark, folder, out)
    known, feed = t.read("subscription_state"), t.given.subscriber_feed
    merged = state.subscription_sync(feed, known, product, synced_at)
    t.commit("sync", {"subscription_state": merged.subtract(known.select(*merged.columns))},
             report=state.subscription_sync_counts(feed, known, product))
    return t.read("subscription_state").select(*merged.columns)


def cooldown_refresh(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Extends contact cooldowns by the messages sent since."""
    t = open_tables(spark, folder, out)
    known = t.read("cooldowns")
    extended = state.cooldown_refresh(t.read("messages"), t.read("campaign_runs"), known)
    t.commit("cooldowns", {"cooldowns": extended.subtract(known.select(*extended.columns))})
    return t.read("cooldowns").select(*extended.columns)
