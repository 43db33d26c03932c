"""Jobs that store what they compute, in whole commits, and return what is stored.

Each takes the folder ``out`` that holds its results; running a job again with the same
folder goes on from there and repeats nothing. Without ``out``, a new folder below the
shared checkpoint folder is used.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.operators import analytics, consolidation, eligibility, ingest, lifecycle, outbox, reach, rotation
from relaycast.plans import audience, params
from relaycast.session import checkpoint_root
from relaycast.sources.commits import CommitLog
from relaycast.sources.sinks import overwrite_partitions
from relaycast.sources.tables import Tables


def _folder(spark: SparkSession, name: str, out: str | None) -> str:
    return out or f"{checkpoint_root(spark)}/{name}-{uuid4().hex}"


def _store_staging(log: CommitLog, lines: DataFrame, stage) -> DataFrame:
    """Staged rows of the landed ``lines``; rows, summaries and the imports' new status appear together."""
    key = f"staging-{consolidation.files_digest(lines)}"
    if all(e.key != key for e in log.entries()):
        rows = stage(lines).checkpoint()
        imports = ingest.staging_summary(rows).withColumn("status", F.lit("PREVIEW_READY"))
        log.commit(key, {"rows": rows, "imports": imports}, once=True)
    return log.read("rows", key)


def staged_imports(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stages all landed contact files; the same files are staged once."""
    checkpoint_root(spark)
    return _store_staging(CommitLog(spark, _folder(spark, "staging", out)), Tables(spark, folder).contact_lines, ingest.stage)


def staged_partner_files(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stages all landed partner files by their declared columns; the same files are staged once."""
    checkpoint_root(spark)
    return _store_staging(CommitLog(spark, _folder(spark, "partners", out)), Tables(spark, folder).partner_lines, ingest.stage_profiled)


def dnd_lists(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Makes every staged do-not-disturb import the next version of its list, once."""
    log = CommitLog(spark, _folder(spark, "dnd", out))
    t = Tables(spark, folder)
    key = f"dnd-{consolidation.files_digest(t.contact_lines)}"
    checkpoint_root(spark)
    if all(e.key != key for e in log.entries()):
        rows = ingest.commit_dnd_lists(ingest.stage(t.contact_lines), t.contact_lines, t.dnd_records).checkpoint()
        versions = rows.groupBy("dnd_list_id", "list_name", "list_version").agg(F.count(F.lit(1)).alias("records"))
        log.commit(key, {"rows": rows, "versions": versions.withColumn("status", F.lit("READY"))}, once=True)
    return log.read("rows", key)


def base_versions(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Commits every approved base import as a version and lists it once, however often the job runs."""
    log = CommitLog(spark, _folder(spark, "versions", out))
    lines = Tables(spark, folder).contact_lines
    key = f"versions-{consolidation.files_digest(lines)}"
    members = ingest.commit_base_versions(ingest.stage(lines), lines).checkpoint()
    unread = F.col("age").isNull() & F.coalesce(F.col("source_snapshot")["age"] != "", F.lit(False))
    versions = members.groupBy("base_version_id").agg(
        F.count(F.lit(1)).alias("member_count"), F.count_if(unread).alias("unparseable_ages")).withColumn("status", F.lit("READY"))
    log.commit(key, {"members": members, "versions": versions}, once=True)
    return log.read("members", key)


def run_audiences(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stores the next audience of every run with its cursors, header and new status, in one commit.

    The commit fails if another job has stored audiences since this one started, so no two
    jobs hand out the same slice. Runs that have an audience keep it.
    """
    log = CommitLog(spark, _folder(spark, "audiences", out))
    number = log.number()
    if number == 0:
        checkpoint_root(spark)
        runs, reasons = audience.eligibility(spark, folder)
        reasons = reasons.checkpoint()
        members, cursors = rotation.generate_run_audience(runs, reasons)
        members = members.checkpoint()
        ready = members.groupBy("campaign_run_id").agg(F.count(F.lit(1)).alias("selected")).withColumn("status", F.lit("READY"))
        log.commit("audiences", {"members": members, "cursors": cursors, "runs": ready, "headers": eligibility.funnel(runs, reasons)},
                   expected=number)
    return log.read("members")


def exclusion_reasons(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stores why each candidate of each run is excluded, with the counts by reason; replaces what was stored before."""
    log = CommitLog(spark, _folder(spark, "reasons", out))
    checkpoint_root(spark)
    runs, reasons = audience.eligibility(spark, folder)
    reasons = reasons.checkpoint()
    log.commit("reasons", {"reasons": eligibility.reasons_per_run(runs, reasons), "headers": eligibility.funnel(runs, reasons)})
    return log.read("reasons")


def run_rollups(spark: SparkSession, folder: str, out: str | None = None, as_of=params.ANALYTICS_AS_OF,
                refresh: bool = False) -> DataFrame:
    """Stores every run's metrics with their breakdowns by zone, channel, customer group, chat and provider.

    Results stored before are kept for runs that are not RUNNING, unless ``refresh`` is set.
    """
    log = CommitLog(spark, _folder(spark, "rollups", out))
    number, stored, t = log.number(), log.read("rollup"), Tables(spark, folder)
    key, runs, kept = "campaign_run_id", t.campaign_runs, None
    if stored is not None and not refresh:
        kept = stored.select(key).join(runs.filter("status <> 'RUNNING'").select(key), key)
        runs = runs.join(kept, key, "left_anti")
    members, messages = (rows.join(runs.select(key), key, "left_semi") for rows in (t.audience_members, t.messages))
    per_user = analytics.chat_engagement_per_user(t.chat_history, members, runs, as_of)
    parts = {
        "rollup": analytics.run_analytics_rollup(runs, members, messages, t.chat_history, t.provider_activity, as_of),
        "zones": analytics.zone_status_breakdown(members, messages),
        "channels": analytics.channel_status_breakdown(messages),
        "demographics": analytics.demographic_status_breakdown(runs, members, messages, t.base_members),
        "chat": analytics.chat_engagement_summary(per_user, runs),
        "providers": analytics.provider_engagement(t.provider_activity, members, runs, as_of),
    }
    if kept is not None:
        parts = {name: rows.unionByName(log.read(name).join(kept, key, "left_semi")) for name, rows in parts.items()}
    log.commit("rollups", parts, expected=number)
    return log.read("rollup")


def consolidated_contact_base(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Merges all landed customer and partner files into one base version.

    The members, the rejected rows with their reasons and a report per file form one commit;
    the same files never make a second one.
    """
    log = CommitLog(spark, _folder(spark, "base", out))
    t = Tables(spark, folder)
    key = f"base-{consolidation.files_digest(t.contact_lines, t.partner_lines)}"
    if all(e.key != key for e in log.entries()):
        staged = consolidation.contact_sources(t.contact_lines, t.partner_lines).checkpoint()
        rejected = staged.filter(F.col("validation_status") == ingest.INVALID).select(
            "import_id", "partner", "row_number", "rejection_reason", "raw")
        log.commit(key, {"members": consolidation.consolidated_base(staged), "rejected": rejected,
                         "report": consolidation.import_report(staged)}, once=True)
    return log.read("members", key)


def outbox_event_relay(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Publishes delivery outcomes and dead letters that were not published yet; returns all published ones."""
    log = CommitLog(spark, _folder(spark, "relay", out))
    t = Tables(spark, folder)
    events = outbox.delivery_events(t.message_attempts, t.messages, t.channel_configs)
    if outbox.relay(events, log) == 0 and log.number() == 0:
        return events.limit(0).drop("value")
    return log.read("events").drop("value")


def retry_effectiveness(spark: SparkSession, folder: str) -> DataFrame:
    """What each attempt number achieves on each channel, to set retry limits by."""
    t = Tables(spark, folder)
    return outbox.retry_effectiveness(t.message_attempts, t.messages, t.channel_configs)


def command_log_replay(spark: SparkSession, folder: str) -> DataFrame:
    """What each command in the log did to its run or import."""
    t = Tables(spark, folder)
    imports = t.contact_lines.select("import_id").union(t.partner_lines.select("import_id")).distinct()
    targets = t.campaign_runs.select(F.lit("run").alias("kind"), F.col("campaign_run_id").alias("target_id")).union(
        imports.select(F.lit("import"), "import_id"))
    return lifecycle.replay(t.command_events, targets)


def reach_over_run_ranges(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Stores a summary of the customers that each run reached, and answers every range of runs from them."""
    path = _folder(spark, "reach", out)
    t = Tables(spark, folder)
    overwrite_partitions(reach.reach_summaries(t.messages), path, "campaign_run_id")
    return reach.reach_over_ranges(t.campaign_runs, spark.read.parquet(path))


RETRY_EFFECTIVENESS_SQL = """
with tried as (
  select message_id, attempt_number, attempted_at, max(http_status) as http, max(response_body) as body
  from message_attempts group by all),
classed as (
  select m.channel, t.*, case
      when http in (200, 202) and ltrim(body) like '0:%' then 'SENT'
      when http in (400, 401, 403, 404) then 'FAILED_PERMANENT'
      when http in (500, 503) then 'FAILED_TRANSIENT' else 'FAILED_UNCONFIRMED' end as outcome,
    (epoch_us(attempted_at) - epoch_us(lag(attempted_at) over (
      partition by t.message_id order by attempted_at, attempt_number))) / 1e6 as wait
  from tried t join messages m using (message_id))
select channel, attempt_number, count(*) as attempts, count(*) filter (where outcome = 'SENT') as sent,
  count(*) filter (where outcome = 'FAILED_PERMANENT') as failed_permanent,
  count(*) filter (where outcome = 'FAILED_TRANSIENT') as failed_transient,
  count(*) filter (where outcome = 'FAILED_UNCONFIRMED') as failed_unconfirmed,
  avg((outcome = 'SENT')::int) as sent_rate, avg(wait) as avg_wait_seconds
from classed group by channel, attempt_number
"""
