"""Streaming run completion: one completion event per running run, emitted when its
last pending message reaches a terminal status.

Input is the ``update`` events of the message-state stream; each carries the message's
previous and new status, so a run's pending count moves by +1/-1 per event (a message
leaving a terminal status through a manual retry counts as pending again). Each
micro-batch sums these changes per run and writes the new counts of all running runs, one
row per run, next to its completion events. A batch starts from the counts of the one
before, so a stopped stream goes on where it was, and a repeated batch repeats nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.functions.gateway import PENDING_STATUSES
from relaycast.operators import delivery as dl
from relaycast.streaming.message_state import EVENT_SCHEMA
from relaycast.streaming.sinks import batch_folder_writer, read_batches, to_ts

# ``emitted``: the run's completion event has been written.
PROGRESS_SCHEMA = "campaign_run_id long, messages long, pending long, last_us long, emitted boolean"


def snapshot_progress(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """Message counts of all running runs before the first event."""
    per = messages.groupBy("campaign_run_id").agg(
        F.count(F.lit(1)).alias("messages"),
        F.count_if(F.col("status").isin(*PENDING_STATUSES)).alias("pending"),
        F.max(F.unix_micros("updated_at")).alias("last_us"))
    running = dl.runs_with_status(runs, "RUNNING").join(per, "campaign_run_id", "left")
    return running.fillna(0, ["messages", "pending"]).withColumn("emitted", F.lit(False))


def _write(progress: DataFrame, out_dir: str, batch_id: int) -> None:
    """Completion events of runs that have none yet, then the counts."""
    complete = (F.col("messages") > 0) & (F.col("pending") == 0)
    batch_folder_writer(f"{out_dir}/completions")(
        progress.filter(complete & ~F.col("emitted")).select(
            "campaign_run_id", "messages", F.col("last_us").alias("completed_us")), batch_id)
    batch_folder_writer(f"{out_dir}/run_progress")(progress.withColumn("emitted", F.col("emitted") | complete), batch_id)


def _count_changes(out_dir: str):
    def handle(updates: DataFrame, batch_id: int) -> None:
        before = read_batches(updates.sparkSession, f"{out_dir}/run_progress", PROGRESS_SCHEMA).filter(
            F.col("batch") == batch_id - 1).drop("batch")

        def pending(status):
            return F.coalesce(F.col(status).isin(*PENDING_STATUSES), F.lit(False)).cast("long")

        changes = updates.groupBy("campaign_run_id").agg(
            F.sum(pending("status") - pending("old_status")).alias("change"), F.max("updated_us").alias("newest_us"))
        now = before.join(changes, "campaign_run_id", "left").select(
            "campaign_run_id", "messages", (F.col("pending") + F.coalesce("change", F.lit(0))).alias("pending"),
            F.greatest("last_us", "newest_us").alias("last_us"), "emitted")
        _write(now, out_dir, batch_id)

    return handle


def start_run_completion_stream(spark: SparkSession, events_glob: str, messages: DataFrame, runs: DataFrame,
                                out_dir: str, checkpoint: str, available_now: bool = True):
    """Stream completion events into ``out_dir/completions`` from message-state events.

    Runs that are already complete in the snapshot get their event at the first start.
    """
    if read_batches(spark, f"{out_dir}/run_progress", PROGRESS_SCHEMA).isEmpty():
        _write(snapshot_progress(messages, runs), out_dir, -1)
    updates = (spark.readStream.schema(EVENT_SCHEMA).parquet(events_glob)
               .filter(F.col("kind") == "update").select("campaign_run_id", "status", "old_status", "updated_us"))
    writer = updates.writeStream.foreachBatch(_count_changes(out_dir)).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_completions(spark: SparkSession, out_dir: str) -> DataFrame:
    """Runs that are complete by the newest counts; a run that was reopened is left out."""
    progress = read_batches(spark, f"{out_dir}/run_progress", PROGRESS_SCHEMA)
    latest = progress.groupBy("campaign_run_id").agg(
        F.max_by(F.struct("messages", "pending", "last_us"), "batch").alias("_p")).select("campaign_run_id", "_p.*")
    return latest.filter("messages > 0 and pending = 0").select("campaign_run_id", "messages", to_ts("last_us").alias("completed_at"))
