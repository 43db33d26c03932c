"""Business rules on small rows built here: quotas, backoff, gateway classes, engagement,
DND de-duplication, run lifecycle and the distributed ranking helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from relaycast.functions import gateway as gw
from relaycast.operators import analytics as an
from relaycast.operators import delivery as dl
from relaycast.operators.ranking import global_rank, prefix_bucket_slice, rank_within

RUN_SCHEMA = ("campaign_run_id long, zone_quota_mode string, daily_target long, "
              "zone_allocations array<struct<zone_code:string,allocation_value:double>>")


def test_backoff_doubles_up_to_five_minutes(spark):
    df = spark.createDataFrame([(n,) for n in range(1, 7)], "n int")
    got = [r.s for r in df.select(gw.backoff_seconds(F.col("n")).alias("s")).orderBy("n").collect()]
    assert got == [30, 60, 120, 240, 300, 300]


def test_gateway_response_classes(spark):
    cases = [(200, "0: Accepted for delivery", "SENT"), (202, "  0: ok", "SENT"),
             (200, "3: Queued for later delivery", "FAILED_UNCONFIRMED"), (200, None, "FAILED_UNCONFIRMED"),
             (400, "bad", "FAILED_PERMANENT"), (401, "", "FAILED_PERMANENT"), (403, "", "FAILED_PERMANENT"),
             (404, "", "FAILED_PERMANENT"), (500, "", "FAILED_TRANSIENT"), (503, "", "FAILED_TRANSIENT"),
             (None, None, "FAILED_UNCONFIRMED"), (302, "0: x", "FAILED_UNCONFIRMED")]
    df = spark.createDataFrame([(s, b) for s, b, _ in cases], "s int, b string")
    got = [r.o for r in df.select(gw.dispatch_outcome(F.col("s"), F.col("b")).alias("o")).collect()]
    assert got == [c[2] for c in cases]


def test_exactly_five_messages_is_not_highly_engaged(spark):
    per_user = spark.createDataFrame([(1, "a", 5, 2), (1, "b", 6, 1)],
                                     "campaign_run_id long, customer_msisdn string, messages long, active_days long")
    runs = spark.createDataFrame([(1,), (2,)], "campaign_run_id long")
    got = {r.campaign_run_id: r for r in an.chat_engagement_summary(per_user, runs).collect()}
    assert (got[1].apu, got[1].hgu, got[1].engagement_rate) == (2, 1, 0.5)
    assert got[1].avg_active_days_per_user == 1.5
    assert (got[2].apu, got[2].hgu, got[2].engagement_rate) == (0, 0, None)


def test_run_transitions(spark):
    runs = spark.createDataFrame([(1, "READY"), (2, "PAUSED"), (3, "COMPLETED")], "campaign_run_id long, status string")
    got = {(r.campaign_run_id, r.action): (r.accepted, r.to_status) for r in dl.run_transition_guard(runs).collect()}
    assert got[(1, "START")] == (True, "RUNNING") and got[(1, "PAUSE")] == (False, "READY")
    assert got[(2, "RESUME")] == (True, "RUNNING") and got[(2, "STOP")] == (True, "CANCELLED")
    assert got[(3, "STOP")] == (False, "COMPLETED")


def test_distributed_ranks_equal_window_ranks(spark):
    rows = [(g, f"{(i * 7919) % 1000:012d}") for g in ("x", "y", "z") for i in range(200 if g == "x" else 30)]
    df = spark.createDataFrame(rows, "g string, k string").dropDuplicates()
    w = Window.partitionBy("g").orderBy("k")
    want = {(r.g, r.k): r.rn for r in df.withColumn("rn", F.row_number().over(w)).collect()}
    got = {(r.g, r.k): r.rank for r in rank_within(df, ["g"], ["k"]).collect()}
    assert got == want
    glob = {(r.g, r.k): r.rank for r in global_rank(df, ["g", "k"]).collect()}
    ordered = sorted(want)
    assert glob == {key: i + 1 for i, key in enumerate(ordered)}
    bounds = spark.createDataFrame([("x", 1, 10, 25), ("y", 1, 0, 5), ("y", 2, 29, 40)],
                                   "g string, slice long, lo long, hi long")
    sliced = {(r.slice, r.k, r.rank) for r in prefix_bucket_slice(df, ["g"], "k", bounds, ["slice"],
                                                                   bucket_len=10).collect()}
    expect = {(s, k, want[(g, k)]) for g, s, lo, hi in [("x", 1, 10, 25), ("y", 1, 0, 5), ("y", 2, 29, 40)]
              for (gg, k) in want if gg == g and lo < want[(g, k)] <= hi}
    assert sliced == expect


def test_due_retry_order_and_completion(spark):
    t0 = dt.datetime(2026, 11, 1)
    msgs = spark.createDataFrame([
        (1, 1, "SMS", "RETRYING", t0 + dt.timedelta(hours=2), t0), (2, 1, "IVR", "RETRYING", t0, t0),
        (3, 1, "SMS", "RETRYING", None, t0), (4, 2, "SMS", "SENT", None, t0 + dt.timedelta(hours=5)),
    ], "message_id long, campaign_run_id long, channel string, status string, next_attempt_at timestamp, "
       "updated_at timestamp")
    due = [(r.message_id, r.due_rank, r.topic) for r in dl.due_retries(msgs, "2026-11-20 00:00:00").orderBy("due_rank")
           .collect()]
    assert due == [(2, 1, "campaign.dispatch.ivr"), (1, 2, "campaign.dispatch.sms")]
    runs = spark.createDataFrame([(1, "RUNNING"), (2, "RUNNING"), (3, "RUNNING")], "campaign_run_id long, status string")
    done = {r.campaign_run_id: (r.messages, r.pending, r.completes, r.completed_at)
            for r in dl.run_completion(msgs, runs).collect()}
    assert done[1] == (3, 3, False, None) and done[2] == (1, 0, True, t0 + dt.timedelta(hours=5))
    assert done[3] == (0, 0, False, None)
