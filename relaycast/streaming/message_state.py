"""Streaming message state from the gateway attempt log.

The attempt log lands as files in arrival order (late rows arrive hours after their
attempt; re-delivered copies repeat an attempt). A first, stateless stream stamps
every attempt with the event time reached just before it arrived (the largest
``attempted_at`` of all earlier arrivals), using a range-partitioned prefix maximum
per micro-batch and the high-water mark of earlier batches. A second stream joins
the stamped attempts to the message states that the batches before left (at first,
the message snapshot) and walks each message's attempts in arrival order:

* drops re-delivered copies (a state lists the attempts it has seen);
* applies attempts newer than the state: status, attempt count, retry time;
* emits ``update`` events (with the previous status), ``dead`` events when a message
  turns DEAD, ``attempt`` events for each distinct attempt with its channel, and
  ``retry`` events for every RETRYING state whose retry time was reached before a
  newer attempt replaced it, or is reached by the event time at the end of a batch.

The walk is a set of window expressions over each message's attempts. Every batch
stores the states it changed, and every ``WHOLE_EVERY``-th batch the states of all
messages, so a batch reads a bounded number of earlier ones and a stopped stream goes
on where it was.

The result after the whole log equals the batch ``apply_attempt_outcomes``.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from relaycast.functions import gateway as gw
from relaycast.operators.delivery import DEFAULT_MAX_ATTEMPTS, next_status
from relaycast.session import checkpoint_root
from relaycast.streaming.sinks import batch_folder_writer, read_batches, to_ts, wait

EVENT_SCHEMA = (
    "kind string, message_id long, campaign_run_id long, customer_msisdn string, channel string, status string, "
    "old_status string, attempt_count int, next_attempt_us long, updated_us long, attempt_number int, "
    "attempted_us long, dispatch_outcome string"
)
_EVENT_TYPES = dict(f.split() for f in EVENT_SCHEMA.split(", "))
_MESSAGE = ["message_id", "campaign_run_id", "customer_msisdn", "channel"]

# ``applied_number``: number of the attempt that gave the state (-1: the snapshot). ``retry_open``: its retry has
# not been emitted. ``retry_due``: it is emitted by the batch that wrote the row.
STATE_SCHEMA = (
    "message_id long, campaign_run_id long, customer_msisdn string, channel string, snapshot_us long, "
    "attempt_count int, updated_us long, applied_number int, status string, next_attempt_us long, retry_open boolean, "
    "seen array<struct<attempt_number:int,attempted_us:long>>, retry_due boolean"
)
_STATE_COLUMNS = [f.split()[0] for f in STATE_SCHEMA.split(", ")]
_APPLIED = ["updated_us", "applied_number", "status", "next_attempt_us", "retry_open"]
WHOLE_EVERY = 20


def _snapshot_states(messages: DataFrame) -> DataFrame:
    updated, retry_at = F.unix_micros("updated_at"), F.unix_micros("next_attempt_at")
    return messages.dropDuplicates(["message_id"]).select(
        *_MESSAGE, updated.alias("snapshot_us"), "attempt_count", updated.alias("updated_us"),
        F.lit(-1).alias("applied_number"), "status", retry_at.alias("next_attempt_us"),
        ((F.col("status") == "RETRYING") & retry_at.isNotNull()).alias("retry_open"),
        F.array().cast("array<struct<attempt_number:int,attempted_us:long>>").alias("seen"), F.lit(False).alias("retry_due"))


def _states_before(spark: SparkSession, out_dir: str, messages: DataFrame, batch_id: int) -> DataFrame:
    """One state per message, as the batches before ``batch_id`` left it."""
    if batch_id == 0:
        return _snapshot_states(messages)
    last = batch_id - 1
    stored = read_batches(spark, f"{out_dir}/states", STATE_SCHEMA).filter(
        F.col("batch").between(last - last % WHOLE_EVERY, last))
    return stored.groupBy("message_id").agg(F.max_by(F.struct(*_STATE_COLUMNS[1:]), "batch").alias("_s")).select(
        "message_id", "_s.*")


def walk_attempts(states: DataFrame, attempts: DataFrame, max_attempts: dict[str, int] | None = None) -> DataFrame:
    """Distinct new attempts of known messages, each with its message's state before (``_old``,
    ``_old_count``) and after it (``_now``, ``_count``)."""
    arrival = ["received_us", "attempt_id"]
    copies = Window.partitionBy("message_id", "attempt_number", "attempted_us").orderBy(*arrival)
    earlier = Window.partitionBy("message_id").orderBy(*arrival).rowsBetween(Window.unboundedPreceding, -1)
    known = F.array_contains("seen", F.struct("attempt_number", "attempted_us"))
    number, at = F.col("attempt_number"), F.col("attempted_us")
    limit = gw.channel_limit(F.col("channel"), max_attempts or DEFAULT_MAX_ATTEMPTS, gw.DEFAULT_MAX_ATTEMPTS)
    retry_at = at + (gw.backoff_seconds(number) * 1_000_000).cast("long")
    again = F.col("_status") == "RETRYING"
    fresh = (attempts.select("message_id", *arrival, "attempt_number", "attempted_us", "dispatch_outcome", "event_before_us")
             .join(states, "message_id").filter(~known)
             .withColumn("_copy", F.row_number().over(copies)).filter("_copy = 1")
             .withColumn("_status", next_status(F.col("dispatch_outcome"), number, limit))
             # Attempts up to the snapshot's time are part of it already.
             .withColumn("_own", F.when(at > F.col("snapshot_us"), F.struct(
                 at.alias("updated_us"), number.alias("applied_number"), F.col("_status").alias("status"),
                 F.when(again, retry_at).alias("next_attempt_us"), again.alias("retry_open")))))
    return (fresh.withColumn("_old", F.greatest(F.struct(*_APPLIED), F.max("_own").over(earlier)))
            .withColumn("_old_count", F.greatest("attempt_count", F.max("_own.applied_number").over(earlier)))
            .withColumn("_now", F.greatest("_old", "_own"))
            .withColumn("_count", F.greatest("_old_count", "_own.applied_number"))
            .select(*_MESSAGE, "attempt_number", "attempted_us", "dispatch_outcome", "event_before_us",
                    "_old", "_old_count", "_now", "_count"))


def _event(kind: str, **values: Column) -> Column:
    """One event without the message's own columns; values not given are null."""
    given = {"kind": F.lit(kind), **values}
    return F.struct(*[given.get(c, F.lit(None)).cast(t).alias(c) for c, t in _EVENT_TYPES.items() if c not in _MESSAGE])


def _attempt_events(walked: DataFrame) -> DataFrame:
    old, now = F.col("_old"), F.col("_now")
    changed = (F.col("_count") != F.col("_old_count")) | (now["updated_us"] != old["updated_us"]) | ~(
        now["status"].eqNullSafe(old["status"]) & now["next_attempt_us"].eqNullSafe(old["next_attempt_us"]))
    applied = (now["applied_number"] != old["applied_number"]) | (now["updated_us"] != old["updated_us"])
    due = applied & old["retry_open"] & (old["next_attempt_us"] <= F.col("event_before_us"))
    state = {"status": now["status"], "old_status": old["status"], "attempt_count": F.col("_count"),
             "next_attempt_us": now["next_attempt_us"], "updated_us": now["updated_us"],
             "attempt_number": now["applied_number"]}
    events = F.array(
        _event("attempt", attempt_number=F.col("attempt_number"), attempted_us=F.col("attempted_us"),
               dispatch_outcome=F.col("dispatch_outcome")),
        F.when(due, _event("retry", status=old["status"], next_attempt_us=old["next_attempt_us"],
                           updated_us=old["updated_us"])),
        F.when(changed, _event("update", **state)),
        F.when(changed & (now["status"] == "DEAD") & ~old["status"].eqNullSafe("DEAD"),
               _event("dead", **state, dispatch_outcome=F.col("dispatch_outcome"))))
    return (walked.select(*_MESSAGE, F.explode(events).alias("_e")).filter(F.col("_e").isNotNull())
            .select(*_MESSAGE, "_e.*").select(*_EVENT_TYPES))


def _states_after(states: DataFrame, walked: DataFrame, event_time_us: int | None) -> DataFrame:
    """All states after the batch with ``_changed``; retries reached by the event time are due."""
    last = walked.groupBy("message_id").agg(
        F.max("_now").alias("_last"), F.max("_count").alias("_last_count"),
        F.collect_list(F.struct("attempt_number", "attempted_us")).alias("_new"))
    now = states.join(last, "message_id", "left").withColumn("_now", F.coalesce("_last", F.struct(*_APPLIED)))
    due = F.coalesce(F.col("_now.retry_open") & (F.col("_now.next_attempt_us") <= F.lit(event_time_us).cast("long")), F.lit(False))
    return now.select(
        *_MESSAGE, "snapshot_us", F.coalesce("_last_count", "attempt_count").alias("attempt_count"),
        *[F.col(f"_now.{c}").alias(c) for c in _APPLIED[:-1]], (F.col("_now.retry_open") & ~due).alias("retry_open"),
        F.when(F.col("_new").isNull(), F.col("seen")).otherwise(F.concat("seen", "_new")).alias("seen"),
        due.alias("retry_due"), (F.col("_last").isNotNull() | due).alias("_changed"))


def _advance_states(messages: DataFrame, out_dir: str, max_attempts: dict[str, int] | None):
    def handle(attempts: DataFrame, batch_id: int) -> None:
        spark = attempts.sparkSession
        event_time = attempts.agg(F.max(F.greatest("attempted_us", "event_before_us"))).first()[0]
        before = _states_before(spark, out_dir, messages, batch_id)
        walked = walk_attempts(before, attempts, max_attempts).persist(StorageLevel.MEMORY_AND_DISK)
        after = _states_after(before, walked, event_time)
        if batch_id % WHOLE_EVERY:
            after = after.filter("_changed")
        batch_folder_writer(f"{out_dir}/states")(after.drop("_changed"), batch_id)
        due = read_batches(spark, f"{out_dir}/states", STATE_SCHEMA).filter((F.col("batch") == batch_id) & F.col("retry_due"))
        retries = due.select(*_MESSAGE, _event("retry", status=F.col("status"), next_attempt_us=F.col("next_attempt_us"),
                                               updated_us=F.col("updated_us")).alias("_e")).select(*_MESSAGE, "_e.*")
        batch_folder_writer(f"{out_dir}/events")(_attempt_events(walked).unionByName(retries), batch_id)
        walked.unpersist()

    return handle


STAMPED_SCHEMA = ("message_id long, attempt_id long, attempt_number int, attempted_at timestamp, "
                  "attempted_us long, received_us long, dispatch_outcome string, event_before_us long, batch long")


def stamp_event_time(batch: DataFrame, previous_max_us: int | None, partitions: int) -> DataFrame:
    """Each attempt with ``event_before_us``: the largest attempted time among all attempts
    that arrived before it (earlier micro-batches included).

    The batch is range-partitioned by arrival order and checkpointed; a window inside
    each range gives the running maximum, and the maxima of earlier ranges (one row
    per range) are added on top, so no task ever holds more than one range.
    """
    keyed = batch.select(
        "message_id", "attempt_id", "attempt_number", "attempted_at",
        F.unix_micros("attempted_at").alias("attempted_us"), F.unix_micros("received_at").alias("received_us"),
        gw.dispatch_outcome(F.col("http_status"), F.col("response_body")).alias("dispatch_outcome"))
    ranged = (keyed.repartitionByRange(partitions, "received_us", "attempt_id")
              .withColumn("_pid", F.spark_partition_id()).checkpoint(eager=True))
    earlier = Window.partitionBy("_pid").orderBy("received_us", "attempt_id").rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("attempted_us").over(earlier))
    tops = ranged.groupBy("_pid").agg(F.max("attempted_us").alias("_top"))
    prefix = tops.select("_pid", F.max("_top").over(
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)).alias("_prefix"))
    stamped = local.join(F.broadcast(prefix), "_pid")
    before = F.greatest(F.lit(previous_max_us).cast("long"), F.col("_prefix"), F.col("_local"))
    return stamped.withColumn("event_before_us", before).drop("_pid", "_local", "_prefix")


def _stamp_batches(out_dir: str, partitions: int):
    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        marks = read_batches(spark, f"{out_dir}/high_water", "max_us long")
        prev = marks.filter(F.col("batch") < batch_id).agg(F.max("max_us")).first()[0]
        stamped = stamp_event_time(batch, prev, partitions).withColumn("batch", F.lit(batch_id).cast("long"))
        stamped.write.mode("overwrite").parquet(f"{out_dir}/stamped/batch={batch_id}")
        top = batch.agg(F.max(F.unix_micros("attempted_at")).alias("m")).first()["m"]
        mark = prev if top is None else (top if prev is None else max(prev, top))
        spark.createDataFrame([(mark,)], "max_us long").write.mode("overwrite").parquet(
            f"{out_dir}/high_water/batch={batch_id}")

    return handle


def start_stamping_stream(spark: SparkSession, landing: str, attempts_schema, out_dir: str, checkpoint: str,
                          files_per_trigger: int | None = 1, available_now: bool = True):
    """Stamp attempt-log files at ``landing`` (a path or glob) as they arrive.

    Each file counts as one arrival; without ``files_per_trigger``, all files that are new
    when a batch starts do.
    """
    checkpoint_root(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    src = spark.readStream.schema(attempts_schema)
    if files_per_trigger:
        src = src.option("maxFilesPerTrigger", files_per_trigger)
    stamper = src.parquet(landing).writeStream.foreachBatch(_stamp_batches(out_dir, partitions)).option(
        "checkpointLocation", f"{checkpoint}/stamp")
    stamper = stamper.trigger(availableNow=True) if available_now else stamper.trigger(processingTime="5 seconds")
    return stamper.start()


def start_message_state_stream(spark: SparkSession, landing: str, attempts_schema, messages: DataFrame,
                               out_dir: str, checkpoint: str, max_attempts: dict[str, int] | None = None,
                               files_per_trigger: int | None = 1, available_now: bool = True):
    """Run the two streams over attempt-log files at ``landing`` (a path or glob).

    Stamped attempts go to ``out_dir/stamped``, message states to ``out_dir/states`` and
    events to ``out_dir/events``; restart with the same ``checkpoint`` folder to resume without losing or doubling
    updates. With ``available_now`` the stamping stream drains the landing folder
    before the state stream starts; otherwise both keep running. Returns the state
    stream's query.
    """
    first = start_stamping_stream(spark, landing, attempts_schema, out_dir, checkpoint, files_per_trigger, available_now)
    if available_now:
        wait(first)
    stamped = spark.readStream.schema(STAMPED_SCHEMA).parquet(f"{out_dir}/stamped/*/*.parquet")
    writer = stamped.writeStream.foreachBatch(_advance_states(messages, out_dir, max_attempts)).option(
        "checkpointLocation", f"{checkpoint}/state")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="5 seconds")
    return writer.start()


def read_events(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_batches(spark, f"{out_dir}/events", EVENT_SCHEMA)


def final_message_state(messages: DataFrame, events: DataFrame) -> DataFrame:
    """The snapshot with each message's latest streamed update applied."""
    upd = events.filter(F.col("kind") == "update").groupBy("message_id").agg(
        F.max_by(F.struct("status", "attempt_count", "next_attempt_us", "updated_us"),
                 F.struct("updated_us", "attempt_number", "attempt_count")).alias("_u"))
    j = messages.join(upd, "message_id", "left")
    has = F.col("_u").isNotNull()
    out = (j.withColumn("status", F.when(has, F.col("_u.status")).otherwise(F.col("status")))
           .withColumn("attempt_count", F.when(has, F.col("_u.attempt_count")).otherwise(F.col("attempt_count")))
           .withColumn("next_attempt_at", F.when(has, to_ts("_u.next_attempt_us")).otherwise(F.col("next_attempt_at")))
           .withColumn("updated_at", F.when(has, to_ts("_u.updated_us")).otherwise(F.col("updated_at"))))
    return out.select(*messages.columns)


def dead_letters(events: DataFrame) -> DataFrame:
    d = events.filter(F.col("kind") == "dead")
    return d.select("message_id", "campaign_run_id", "customer_msisdn", "channel",
                    gw.dead_letter_topic(F.col("channel")).alias("topic"), F.col("customer_msisdn").alias("key"),
                    F.col("dispatch_outcome").alias("final_outcome"), to_ts("updated_us").alias("dead_at"))


def due_retries(events: DataFrame) -> DataFrame:
    r = events.filter(F.col("kind") == "retry")
    return r.select("message_id", to_ts("next_attempt_us").alias("next_attempt_at"), "channel",
                    gw.dispatch_topic(F.col("channel")).alias("topic")).dropDuplicates(["message_id", "next_attempt_at"])


def distinct_attempts(events: DataFrame) -> DataFrame:
    a = events.filter(F.col("kind") == "attempt")
    return a.select("message_id", "channel", "attempt_number", to_ts("attempted_us").alias("attempted_at"))
