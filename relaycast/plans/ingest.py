"""Ingest jobs over a table folder (landed lines in ``contact_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaycast.operators import ingest as ig
from relaycast.sources.tables import Tables


def _staged(spark: SparkSession, folder: str):
    t = Tables(spark, folder)
    return t, ig.stage(t.contact_lines)


def stage_contact_import(spark: SparkSession, folder: str) -> DataFrame:
    return _staged(spark, folder)[1]


def profiled_contact_import(spark: SparkSession, folder: str) -> DataFrame:
    return ig.stage_profiled(Tables(spark, folder).partner_lines)


def import_staging_summary(spark: SparkSession, folder: str) -> DataFrame:
    return ig.staging_summary(_staged(spark, folder)[1])


def import_zone_distribution(spark: SparkSession, folder: str) -> DataFrame:
    return ig.zone_distribution(_staged(spark, folder)[1]).select("import_id", "zone", "row_count", "rank_in_import")


def import_preview_samples(spark: SparkSession, folder: str) -> DataFrame:
    return ig.preview_samples(_staged(spark, folder)[1])


def commit_base_version(spark: SparkSession, folder: str) -> DataFrame:
    t, staged = _staged(spark, folder)
    return ig.commit_base_versions(staged, t.contact_lines)


def commit_dnd_list(spark: SparkSession, folder: str) -> DataFrame:
    t, staged = _staged(spark, folder)
    return ig.commit_dnd_lists(staged, t.contact_lines, t.dnd_records)


def detect_file_format(spark: SparkSession, folder: str) -> DataFrame:
    return ig.file_formats(Tables(spark, folder).contact_lines).drop("import_kind")


def import_dnd_impact(spark: SparkSession, folder: str) -> DataFrame:
    t, staged = _staged(spark, folder)
    return ig.dnd_impact(staged, t.dnd_records)


def landing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return ig.landing_inventory(Tables(spark, folder).contact_lines)


def duplicate_file_detection(spark: SparkSession, folder: str) -> DataFrame:
    return ig.duplicate_files(Tables(spark, folder).contact_lines)


# Reference SQL (DuckDB dialect, tables registered as views under their own names).

# Python's str.isspace set, spelled out for RE2.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"

LANDING_INVENTORY_SQL = """
select import_id, max(file_name) as file_name, max(import_kind) as import_kind,
  case when contains(max(file_name), '.') then upper(split_part(max(file_name), '.', -1)) else '' end as format,
  count(*) as lines, sum(strlen(line) + 1)::bigint as bytes,
  count(*) filter (where regexp_replace(line, '""" + _WS + """', '', 'g') = '') as blank_lines
from contact_lines group by import_id
"""

DUPLICATE_FILE_DETECTION_SQL = """
with h as (select import_id, sha256(string_agg(line, chr(10) order by line_no)) as content_hash
           from contact_lines group by import_id)
select import_id, content_hash,
  case when min(import_id) over (partition by content_hash) < import_id
       then min(import_id) over (partition by content_hash) end as duplicate_of
from h
"""
