"""Files staged by a declared profile, and pausing runs."""

from __future__ import annotations

import datetime as dt

from relaycast.operators import delivery, ingest

SCHEMA = ("import_id long, line_no long, line string, delimiter string, "
          "by_header array<struct<field string, source_header string>>, by_position array<struct<field string, position int>>")


def _staged(spark, lines, delimiter, by_header=(), by_position=()):
    rows = [(1, i + 1, line, delimiter, list(by_header), list(by_position)) for i, line in enumerate(lines)]
    return sorted(ingest.stage_profiled(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r.row_number)


def test_columns_by_header_and_position(spark):
    # Made-up numbers and zones.
    lines = [" Kontakt |X|Ort", '0712345678|a|"COAST|NORTH"', " | |", "+255712345678|b|LAKE", "0712345679", "12|c|LAKE"]
    rows = _staged(spark, lines, "|", [("msisdn", "KONTAKT"), ("territory", "X"), ("gender", "missing")], [("territory", 2)])
    assert [(r.row_number, r.validation_status) for r in rows] == [(2, "VALID"), (4, "DUPLICATE"), (5, "VALID"), (6, "INVALID")]
    assert rows[0].raw == {"msisdn": "0712345678", "territory": "COAST|NORTH"}
    assert rows[0].normalized_msisdn == rows[1].normalized_msisdn == "255712345678"
    assert rows[2].raw == {"msisdn": "0712345679", "territory": ""}


def test_any_delimiter_and_no_number_column(spark):
    for delimiter in ";^]\\x\t.":
        rows = _staged(spark, ["A" + delimiter + "B", f'"0712{delimiter}"{delimiter}0712345678'], delimiter, [("msisdn", "b")])
        assert [(r.raw, r.normalized_msisdn) for r in rows] == [({"msisdn": "0712345678"}, "255712345678")], delimiter
    [row] = _staged(spark, ["A;B", "0712345678;LAKE"], ";", [("territory", "b"), ("msisdn", "c")])
    assert (row.raw, row.validation_status) == ({"territory": "LAKE"}, "INVALID")


def test_pausing_again_changes_nothing(spark):
    runs = spark.createDataFrame([(1, "RUNNING", None), (2, "READY", None)],
                                 "campaign_run_id long, status string, paused_at timestamp")
    once = delivery.pause_runs(runs, runs, "2026-12-01 00:00:00")
    twice = delivery.pause_runs(once, runs, "2026-12-02 00:00:00")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert {r.campaign_run_id: (r.status, r.paused_at and r.paused_at.date()) for r in once.collect()} == {
        1: ("PAUSED", dt.date(2026, 12, 1)), 2: ("READY", None)}
