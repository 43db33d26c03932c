"""Sinks, run lifecycle changes and landed files, on small rows built here
(numbers, names and templates are made up)."""

from __future__ import annotations

import datetime as dt
import tempfile

from relaycast.operators import delivery as dl
from relaycast.operators import ingest as ig
from relaycast.sources import sinks
from relaycast.streaming import landing

LINES = "import_id long, import_kind string, file_name string, line_no long, line string"
RUNS = ("campaign_run_id long, status string, channels array<string>, sender_id string, message_template string, "
        "include_staff_notifications boolean, started_at timestamp, paused_at timestamp, completed_at timestamp")


def test_version_commit_writes_members_then_manifest(spark):
    lines = spark.createDataFrame([(101, "BASE", "a.csv", 1, "MSISDN,AGE"), (101, "BASE", "a.csv", 2, "0712345678,n/a"),
                                   (101, "BASE", "a.csv", 3, "0712345679,40")], LINES)
    members = ig.commit_base_versions(ig.stage(lines), lines)
    out = tempfile.mkdtemp(prefix="relaycast-commit-")
    manifest = sinks.commit_versions(members, f"{out}/members", f"{out}/manifest").collect()
    assert [(r.base_version_id, r.member_count, r.unparseable_ages) for r in manifest] == [(101, 2, 1)]
    sinks.commit_versions(members, f"{out}/members", f"{out}/manifest")
    assert spark.read.parquet(f"{out}/members").count() == 2
    current = sinks.current_versions(spark.read.parquet(f"{out}/manifest")).collect()
    assert [(r.base_id, r.base_version_id) for r in current] == [(1, 101)]


def test_run_lifecycle_changes(spark):
    t = dt.datetime(2026, 11, 1, 9)
    runs = spark.createDataFrame([
        (1, "READY", ["SMS"], None, "x", False, None, None, None),
        (2, "PAUSED", ["SMS"], None, "x", False, t, t, None),
        (3, "COMPLETED", ["SMS"], None, "x", False, t, None, t),
        (4, "RUNNING", ["SMS"], None, "x", False, t, None, None),
    ], RUNS)
    ids = spark.createDataFrame([(1,), (2,), (3,), (4,)], "campaign_run_id long")
    started = {r.campaign_run_id: (r.status, r.started_at) for r in dl.start_runs(runs, ids, t).collect()}
    assert started[1] == ("RUNNING", t) and started[3][0] == "COMPLETED" and started[4] == ("RUNNING", t)
    resumed = {r.campaign_run_id: (r.status, r.paused_at) for r in dl.resume_runs(runs, ids).collect()}
    assert resumed[2] == ("RUNNING", None)
    cancelled = {r.campaign_run_id: r.status for r in dl.cancel_runs(runs, ids, t).collect()}
    assert cancelled == {1: "CANCELLED", 2: "CANCELLED", 3: "COMPLETED", 4: "CANCELLED"}
    done = spark.createDataFrame([(4, t), (3, t)], "campaign_run_id long, completed_at timestamp")
    completed = {r.campaign_run_id: r.status for r in dl.complete_runs(runs, done).collect()}
    assert completed[4] == "COMPLETED" and completed[1] == "READY"


def test_insert_ignore_topics_and_partition_overwrite(spark):
    new = spark.createDataFrame([(7, "255700000001", "SMS", "a"), (7, "255700000001", "SMS", "b"),
                                 (7, "255700000002", "SMS", "c")],
                                "campaign_run_id long, customer_msisdn string, channel string, body string")
    existing = spark.createDataFrame([(7, "255700000002", "SMS")],
                                     "campaign_run_id long, customer_msisdn string, channel string")
    keys = ["campaign_run_id", "customer_msisdn", "channel"]
    added = dl.insert_ignore(new, existing, keys).collect()
    assert [(r.customer_msisdn, r.channel) for r in added] == [("255700000001", "SMS")]
    out = tempfile.mkdtemp(prefix="relaycast-sinks-")
    records = spark.createDataFrame([("campaign.dispatch.sms", "255700000001", '{"message_id": 1}')],
                                    "topic string, key string, value string")
    sinks.write_topic_records(records, f"{out}/topics")
    assert [r.key for r in spark.read.json(f"{out}/topics/topic=campaign.dispatch.sms").collect()] == ["255700000001"]
    first = spark.createDataFrame([(1, 10), (2, 20)], "campaign_run_id long, sent long")
    sinks.store_rollups(first, f"{out}/rollups")
    sinks.store_rollups(spark.createDataFrame([(2, 25)], "campaign_run_id long, sent long"), f"{out}/rollups")
    stored = sorted((int(r.campaign_run_id), r.sent) for r in spark.read.parquet(f"{out}/rollups").collect())
    assert stored == [(1, 10), (2, 25)]


def test_landed_file_in_two_parts_keeps_all_lines(spark):
    schema = "import_id long, import_kind string, file_name string, line_no long, line string"
    rows = [(5, "DND", "f", i, f"2557000000{i:02d}") for i in range(1, 41)]
    out = tempfile.mkdtemp(prefix="relaycast-landing-")
    stage = landing._stage_batch(out)
    for batch, part in enumerate((rows[:20], rows[20:], rows[:5])):
        stage(spark.createDataFrame(part, schema), batch)
    assert landing.read_staging(spark, out).count() == 40
