"""Jobs that commit their results: reruns, conflicts and stopped jobs, and results against plain versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from relaycast.operators import consolidation, outbox
from relaycast.plans import audience, ingest, publishing
from relaycast.sources.commits import CommitConflict, CommitLog
from relaycast.sources.tables import Tables


def test_commits_are_whole_and_numbered_once(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path / "table"))
    assert log.read("rows") is None and log.number() == 0
    assert log.commit("a", {"rows": spark.range(3)}) == 1
    # What a stopped job wrote without adding an entry is never read.
    spark.range(50).write.parquet(f"{log.path}/data/stopped/rows")
    assert log.commit("a", {"rows": spark.range(9)}, once=True) == 1 and log.read("rows").count() == 3
    assert log.commit("b", {"rows": spark.range(5)}, expected=1) == 2
    with pytest.raises(CommitConflict):
        log.commit("c", {"rows": spark.range(7)}, expected=1)
    assert log.commit("a", {"rows": spark.range(4)}) == 3
    assert log.read("rows").count() == 9 and log.read("rows", "b").count() == 5 and len(log.entries()) == 3


def test_relay_goes_on_where_it_stopped(spark, tmp_path):
    at = dt.datetime(2026, 10, 1, 12)
    made = [(1, 1, at, 500, None), (1, 1, at, 500, None), (1, 2, at + dt.timedelta(minutes=1), 400, "x"), (2, 1, at, 200, "0: ok"),
            (9, 1, at, 200, "0: ok")]
    schema = "message_id long, attempt_number int, attempted_at timestamp, http_status int, response_body string"
    messages = spark.createDataFrame([(1, "SMS", "255700000001"), (2, "IVR", "255700000002")],
                                     "message_id long, channel string, customer_msisdn string")
    channels = spark.createDataFrame([("SMS", None), ("IVR", 3)], "channel string, max_attempts int")

    def events(rows):
        return outbox.delivery_events(spark.createDataFrame(rows, schema), messages, channels)

    log = CommitLog(spark, str(tmp_path / "relay"))
    assert outbox.relay(events(made[:2]), log) == 1
    assert outbox.relay(events(made), log) == 3
    assert outbox.relay(events(made[::-1]), log) == 0
    found = [(r.message_id, r.position, r.event_type, r.topic, r.event_key, r.status) for r in log.read("events").collect()]
    assert sorted(found) == [
        (1, 1, outbox.OUTCOME, outbox.EVENTS_TOPIC, "1", "RETRYING"), (1, 2, outbox.OUTCOME, outbox.EVENTS_TOPIC, "1", "DEAD"),
        (1, 3, outbox.DEAD_LETTER, "campaign.dispatch.sms.dlq", "255700000001", "DEAD"),
        (2, 1, outbox.OUTCOME, outbox.EVENTS_TOPIC, "2", "SENT")]


def test_reach_is_near_the_exact_count(spark, sf001, tmp_path):
    t = Tables(spark, sf001)
    reached = defaultdict(set)
    for run, number in t.messages.select("campaign_run_id", "customer_msisdn").distinct().collect():
        reached[run].add(number)
    campaigns = defaultdict(list)
    for r in sorted(t.campaign_runs.collect(), key=lambda r: (r.run_date, r.campaign_run_id)):
        campaigns[r.campaign_id].append(r.campaign_run_id)
    exact = {(runs[i], runs[j]): len(set().union(*(reached[x] for x in runs[i:j + 1])))
             for runs in campaigns.values() for i in range(len(runs)) for j in range(i, len(runs))}
    for _ in range(2):
        found = {(r.first_run_id, r.last_run_id): r.customers for r in publishing.reach_over_run_ranges(spark, sf001, str(tmp_path)).collect()}
        assert found.keys() == exact.keys()
        assert all(abs(n - exact[k]) <= max(10, 0.05 * exact[k]) for k, n in found.items())


def test_one_base_from_all_files(spark, sf0001, tmp_path):
    out = str(tmp_path / "base")
    found = {r.customer_msisdn: r for r in publishing.consolidated_contact_base(spark, sf0001, out).collect()}
    assert publishing.consolidated_contact_base(spark, sf0001, out).count() == len(found)
    log = CommitLog(spark, out)
    assert log.number() == 1 and log.read("report").agg(F.sum("rows_used")).first()[0] == sum(r.imports for r in found.values())
    newest = {}
    t = Tables(spark, sf0001)
    staged = consolidation.contact_sources(t.contact_lines, t.partner_lines).filter("validation_status = 'VALID'").collect()
    for r in sorted(staged, key=lambda r: (r.import_id, r.partner)):
        known = newest.setdefault(r.normalized_msisdn, {})
        known |= {k: v for k, v in r.raw.items() if v and k in ("territory", "gender", "arpu_segment")}
    assert newest.keys() == found.keys()
    for number, known in newest.items():
        assert all(found[number][k] == known.get(k) for k in ("territory", "gender", "arpu_segment"))


STORED = [
    (publishing.staged_imports, ingest.stage_contact_import, "imports"),
    (publishing.staged_partner_files, ingest.profiled_contact_import, "imports"),
    (publishing.base_versions, ingest.commit_base_version, "versions"),
    (publishing.dnd_lists, ingest.commit_dnd_list, "versions"),
    (publishing.run_audiences, audience.generate_run_audience, "cursors"),
]


@pytest.mark.parametrize("job,plain,part", STORED, ids=[c[0].__name__ for c in STORED])
def test_stored_rows_survive_reruns(spark, sf0001, tmp_path, job, plain, part):
    def rows(found):
        return sorted(str(r) for r in found.collect())

    out, expected = str(tmp_path), plain(spark, sf0001)
    found = job(spark, sf0001, out)
    assert found.columns == expected.columns and rows(found) == rows(expected) != []
    assert rows(job(spark, sf0001, out)) == rows(found)
    log = CommitLog(spark, out)
    assert log.number() == 1 and log.read(part).count() > 0


def test_rollups_keep_results_of_runs_that_ended(spark, sf0001, tmp_path):
    out = str(tmp_path)
    first = {r.campaign_run_id: r for r in publishing.run_rollups(spark, sf0001, out).collect()}
    log = CommitLog(spark, out)
    families = ("zones", "channels", "demographics", "chat", "providers")
    counts = [log.read(name).count() for name in families]
    again = {r.campaign_run_id: r for r in publishing.run_rollups(spark, sf0001, out).collect()}
    assert [log.read(name).count() for name in families] == counts and all(counts) and again.keys() == first.keys()
    running = {r[0] for r in Tables(spark, sf0001).campaign_runs.filter("status = 'RUNNING'").select("campaign_run_id").collect()}
    assert running and {run for run in first if again[run].computed_at > first[run].computed_at} == running
    assert all(again[run][:-1] == first[run][:-1] for run in first)


def test_reasons_are_replaced(spark, sf0001, tmp_path):
    found = [publishing.exclusion_reasons(spark, sf0001, str(tmp_path)).count() for _ in range(2)]
    assert found[0] == found[1] == CommitLog(spark, str(tmp_path)).read("headers").agg(F.sum("total_candidates")).first()[0]
