"""Rolling per-channel send rate: attempts in every sliding five-second window that
advances by one second, from the distinct attempts of the message-state stream.

Windows are ``[end - 5 s, end)`` with ``end`` on whole UTC seconds. Each micro-batch
writes its own counts per window, and readers add them up. No state is kept between
batches, and an attempt counts however late it arrives.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.streaming.message_state import EVENT_SCHEMA
from relaycast.streaming.sinks import batch_folder_writer, read_batches

WINDOW = "5 seconds"
SLIDE = "1 second"
WINDOW_SECONDS = 5
WINDOW_SCHEMA = "channel string, window_end timestamp, attempts long"


def start_rolling_throughput_stream(spark: SparkSession, events_glob: str, out_dir: str, checkpoint: str,
                                    available_now: bool = True):
    attempts = (spark.readStream.schema(EVENT_SCHEMA).parquet(events_glob)
                .filter(F.col("kind") == "attempt")
                .select("channel", F.timestamp_micros("attempted_us").alias("attempted_at")))
    write = batch_folder_writer(f"{out_dir}/windows")

    def count(batch: DataFrame, batch_id: int) -> None:
        # Windows begin and end on whole seconds, so they add up the counts of their seconds.
        seconds = batch.groupBy("channel", F.date_trunc("second", "attempted_at").alias("second")).agg(
            F.count(F.lit(1)).alias("attempts"))
        counts = seconds.groupBy(F.window("second", WINDOW, SLIDE).alias("w"), "channel").agg(
            F.sum("attempts").alias("attempts"))
        write(counts.select("channel", F.col("w.end").alias("window_end"), "attempts"), batch_id)

    writer = attempts.writeStream.foreachBatch(count).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def read_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Attempts of all batches per (channel, window_end) with ``rate`` = attempts / 5."""
    w = read_batches(spark, f"{out_dir}/windows", WINDOW_SCHEMA)
    total = w.groupBy("channel", "window_end").agg(F.sum("attempts").alias("attempts"))
    return total.select("channel", "window_end", "attempts", (F.col("attempts") / WINDOW_SECONDS).alias("rate"))
