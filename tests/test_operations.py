"""Jobs that store what they change: one after the other, run again, stopped and at the same time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from relaycast.plans import operations
from relaycast.sources.commits import CommitConflict


def statuses(table):
    return dict(table.groupBy("status").count().collect())


def test_each_job_sees_what_the_one_before_changed(spark, sf0001, tmp_path):
    out = str(tmp_path)

    def stored(name):
        return operations.open_tables(spark, sf0001, out).read(name)

    given = operations.open_tables(spark, sf0001, out)
    runs, messages = statuses(given.read("campaign_runs")), given.read("messages").count()

    new = operations.materialize_run_messages(spark, sf0001, out).count()
    assert new > 0 and stored("messages").count() == stored("messages").select("message_id").distinct().count() == messages + new
    assert statuses(stored("campaign_runs"))["RUNNING"] == runs["RUNNING"] + runs["READY"]
    # No run is READY any more, so starting again changes nothing.
    assert operations.materialize_run_messages(spark, sf0001, out).count() == 0 and stored("messages").count() == messages + new

    held = operations.pause_run(spark, sf0001, out)
    assert held.count() == runs["RUNNING"] + runs["READY"] and operations.pause_run(spark, sf0001, out).count() == 0
    queued = operations.resume_paused_runs(spark, sf0001, out).count()
    assert queued >= new and statuses(stored("campaign_runs")).get("PAUSED", 0) == 0
    assert operations.dispatch_commands(spark, sf0001, out).count() == queued

    operations.pause_run(spark, sf0001, out)
    stopped = operations.stop_run(spark, sf0001, out)
    assert stopped.filter("status = 'CANCELLED'").count() >= queued and operations.run_completion(spark, sf0001, out).count() == 0
    assert operations.dispatch_commands(spark, sf0001, out).count() == 0


def test_attempts_and_retries_apply_once(spark, sf001, tmp_path):
    out = str(tmp_path)
    first = operations.apply_attempt_outcomes(spark, sf001, out)
    log = operations.open_tables(spark, sf001, out).log
    events = log.read_parts("events").count()
    assert events > 0 and operations.apply_attempt_outcomes(spark, sf001, out).exceptAll(first).isEmpty()
    assert log.read_parts("events").count() == events
    assert log.read_parts("dead_letters").count() == log.read_parts("events").filter("status = 'DEAD' and old_status <> 'DEAD'").count()

    due = operations.due_retries(spark, sf001, out).count()
    again = operations.manual_retry(spark, sf001, out).filter("accepted").count()
    assert due > 0 and again > 0 and log.read_parts("commands").count() == due + again
    assert operations.due_retries(spark, sf001, out).count() == operations.manual_retry(spark, sf001, out).filter("accepted").count() == 0
    # A message that was queued again keeps that state, whatever older attempts say.
    queued = operations.open_tables(spark, sf001, out).read("messages").filter("status = 'QUEUED'").count()
    operations.apply_attempt_outcomes(spark, sf001, out)
    assert operations.open_tables(spark, sf001, out).read("messages").filter("status = 'QUEUED'").count() == queued


def test_small_changes_write_little_and_survive_folding(spark, sf0001, tmp_path):
    out = str(tmp_path)
    whole = operations.subscription_sync(spark, sf0001, out).count()
    t = operations.open_tables(spark, sf0001, out)
    changed = t.log.read_parts("subscription_state").count()
    report = t.log.read_parts("report").first()
    assert 0 < changed <= report.upserted + report.unsubscribed and changed < whole
    operations.subscription_sync(spark, sf0001, out)
    assert t.log.read_parts("subscription_state").count() == changed

    before = operations.open_tables(spark, sf0001, out).read("subscription_state")
    folding = operations.open_tables(spark, sf0001, out)
    folding.fold("subscription_state")
    assert folding.read("subscription_state").exceptAll(before).isEmpty() and folding.read("subscription_state").count() == whole


def test_a_job_that_read_outdated_tables_fails(spark, sf0001, tmp_path):
    one, other = (operations.open_tables(spark, sf0001, str(tmp_path)) for _ in range(2))
    run = one.read("campaign_runs").limit(1).withColumn("status", F.lit("CANCELLED"))
    # What a stopped job wrote without finishing is never read.
    run.withColumn("_commit", F.lit(9)).write.parquet(f"{one.log.path}/data/stopped/campaign_runs")
    assert one.read("campaign_runs").exceptAll(one.given.campaign_runs).isEmpty()
    one.commit("cancel", {"campaign_runs": run})
    with pytest.raises(CommitConflict):
        other.commit("cancel", {"campaign_runs": run})
    assert other.read("campaign_runs").exceptAll(other.given.campaign_runs).isEmpty()
