"""Rollup refresh: whenever a run completes, or attempts that arrive later move its completion
time, its analytics rollup is computed again from the current message state and replaces the
stored one. A run that is reopened loses its rollup until it completes again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.operators import analytics as an
from relaycast.session import checkpoint_root
from relaycast.sources.sinks import overwrite_partitions
from relaycast.streaming.message_state import final_message_state, read_events
from relaycast.streaming.run_completion import PROGRESS_SCHEMA, read_completions
from relaycast.streaming.sinks import read_batches

REFRESH_COLUMNS = ["campaign_run_id", "sent", "dead", "failed_unconfirmed", "success_rate", "apu", "hgu",
                   "engaged_count"]


def refresh_rollups(completions: DataFrame, runs: DataFrame, audience: DataFrame, messages: DataFrame,
                    chat_history: DataFrame, activity: DataFrame, as_of) -> DataFrame:
    """Full rollup rows for the completed runs (``campaign_run_id``, ``completed_at``), closed at that time."""
    done = completions.select("campaign_run_id", "completed_at")
    closed = runs.drop("completed_at").join(F.broadcast(done), "campaign_run_id").withColumn("status", F.lit("COMPLETED"))
    scoped = messages.join(F.broadcast(done.select("campaign_run_id")), "campaign_run_id", "left_semi")
    aud = audience.join(F.broadcast(done.select("campaign_run_id")), "campaign_run_id", "left_semi")
    return an.run_analytics_rollup(closed, aud, scoped, chat_history, activity, as_of)


def start_rollup_refresh_stream(spark: SparkSession, state_dir: str, runs: DataFrame, audience: DataFrame,
                                messages: DataFrame, chat_history: DataFrame, activity: DataFrame, as_of,
                                out_dir: str, checkpoint: str, available_now: bool = True):
    """``state_dir`` is the output folder of the message-state and run-completion streams."""
    checkpoint_root(spark)

    def handle(_: DataFrame, batch_id: int) -> None:
        key = ["campaign_run_id", "completed_at"]
        # The checkpoint also ends the reading of the stored rollups before some are replaced.
        changed = read_completions(spark, state_dir).join(_stored(spark, out_dir).select(*key), key, "left_anti").checkpoint()
        if changed.isEmpty():
            return
        state = final_message_state(messages, read_events(spark, state_dir))
        rows = refresh_rollups(changed, runs, audience, state, chat_history, activity, as_of)
        overwrite_partitions(rows.join(F.broadcast(changed.select(*key)), "campaign_run_id"), f"{out_dir}/rollups", "campaign_run_id")

    # Every batch of counts may hold completions, later completion times or reopened runs.
    src = spark.readStream.schema(PROGRESS_SCHEMA).parquet(f"{state_dir}/run_progress/*/*.parquet")
    writer = src.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


ROLLUP_SCHEMA = (
    "total_audience long, unique_customers_messaged long, sent long, dead long, failed_unconfirmed long, "
    "success_rate double, actual_tps double, apu long, hgu long, engagement_rate double, engaged_count long, "
    "total_events long, provider_engagement_rate double, computed_at timestamp, completed_at timestamp, campaign_run_id long")


def _stored(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/rollups", ROLLUP_SCHEMA)


def read_rollups(spark: SparkSession, out_dir: str, state_dir: str) -> DataFrame:
    """Stored rollups of the runs that are complete now (empty when there are none)."""
    complete = read_completions(spark, state_dir).select("campaign_run_id")
    return _stored(spark, out_dir).join(complete, "campaign_run_id", "left_semi").select(*an.ROLLUP_COLUMNS)
