"""Delivery jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relaycast.operators import delivery as dl
from relaycast.plans import params
from relaycast.sources.tables import Tables


def materialize_run_messages(spark: SparkSession, folder: str, staff=params.STAFF_NUMBERS) -> DataFrame:
    t = Tables(spark, folder)
    return dl.materialize_run_messages(t.campaign_runs, t.audience_members, list(staff),
                                       dl.channel_config(spark))


def dispatch_commands(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dl.dispatch_commands(t.messages, t.campaign_runs)


def classify_gateway_response(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dl.classify_attempts(t.message_attempts).select(
        "message_id", "attempt_number", "attempted_at", "http_status", "dispatch_outcome", "audit_outcome")


def apply_attempt_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dl.apply_attempt_outcomes(t.messages, t.message_attempts).select(
        "message_id", "campaign_run_id", "channel", "status", "attempt_count", "next_attempt_at", "updated_at")


def dead_letter_messages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    state = dl.apply_attempt_outcomes(t.messages, t.message_attempts)
    return dl.dead_letter_messages(state, t.message_attempts)


def due_retries(spark: SparkSession, folder: str, as_of=params.RETRY_AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return dl.due_retries(t.messages, as_of)


def run_completion(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dl.run_completion(t.messages, t.campaign_runs)


def stop_run(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dl.stop_runs(t.messages, dl.runs_with_status(t.campaign_runs, "PAUSED"))


def pause_run(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dl.pause_report(t.messages, dl.runs_with_status(t.campaign_runs, "RUNNING"))


def resume_paused_runs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dl.resume_commands(t.messages, dl.runs_with_status(t.campaign_runs, "PAUSED"))


def manual_retry(spark: SparkSession, folder: str, every: int = params.MANUAL_RETRY_EVERY) -> DataFrame:
    t = Tables(spark, folder)
    requests = t.messages.filter(F.col("message_id") % every == 0).select("message_id")
    return dl.manual_retry(t.messages, requests)


def claimable_messages(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return dl.claimable_messages(t.messages, t.campaign_runs).select(
        "message_id", "campaign_run_id", "customer_msisdn", "channel", "sender_id")


def run_status_summary(spark: SparkSession, folder: str) -> DataFrame:
    return dl.run_status_summary(Tables(spark, folder).messages)


def run_transition_guard(spark: SparkSession, folder: str) -> DataFrame:
    return dl.run_transition_guard(Tables(spark, folder).campaign_runs)


# Reference SQL (DuckDB dialect, tables registered as views under their own names).

_OUTCOME_SQL = """case when http_status is null then 'FAILED_UNCONFIRMED'
    when http_status in (200, 202) then case when coalesce(starts_with(trim(response_body), '0:'), false)
      then 'SENT' else 'FAILED_UNCONFIRMED' end
    when http_status in (400, 401, 403, 404) then 'FAILED_PERMANENT'
    when http_status in (500, 503) then 'FAILED_TRANSIENT' else 'FAILED_UNCONFIRMED' end"""

CLASSIFY_GATEWAY_RESPONSE_SQL = """
with d as (select distinct on (message_id, attempt_number, attempted_at) message_id, attempt_number, attempted_at,
             http_status, response_body
           from message_attempts order by message_id, attempt_number, attempted_at, received_at, attempt_id),
c as (select *, """ + _OUTCOME_SQL + """ as dispatch_outcome from d)
select message_id, attempt_number, attempted_at, http_status, dispatch_outcome,
  case dispatch_outcome when 'SENT' then 'SENT' when 'FAILED_UNCONFIRMED' then 'AMBIGUOUS' else 'FAILED' end
    as audit_outcome
from c
"""

_LATEST_OUTCOME_SQL = _OUTCOME_SQL.replace("http_status", "l.http_status").replace("response_body", "l.response_body")

APPLY_ATTEMPT_OUTCOMES_SQL = """
with n as (select a.message_id, a.attempt_number, a.attempted_at, a.http_status, a.response_body
           from message_attempts a join messages m using (message_id) where a.attempted_at > m.updated_at),
l as (select message_id, arg_max(struct_pack(attempt_number, attempted_at, http_status, response_body),
             struct_pack(attempted_at, attempt_number)) as l, max(attempt_number) as max_new from n group by 1),
c as (select message_id, l.attempt_number as att_no, l.attempted_at as att_at, max_new,
        """ + _LATEST_OUTCOME_SQL + """ as outcome from l),
s as (select m.*, c.att_no, c.att_at, c.max_new,
        case when c.message_id is null then null
          when outcome = 'SENT' then 'SENT' when outcome = 'FAILED_PERMANENT' then 'DEAD'
          when outcome = 'FAILED_UNCONFIRMED' then 'FAILED_UNCONFIRMED'
          when att_no >= case m.channel when 'SMS' then 3 else 5 end then 'DEAD' else 'RETRYING' end as new_status
      from messages m left join c using (message_id))
select message_id, campaign_run_id, channel, coalesce(new_status, status) as status,
  case when new_status is null then attempt_count else greatest(attempt_count, max_new) end::int as attempt_count,
  case when new_status is null then next_attempt_at
    when new_status = 'RETRYING' then att_at + to_microseconds(cast(least(30 * pow(2, greatest(att_no - 1, 0)), 300)
      * 1000000 as bigint)) end as next_attempt_at,
  case when new_status is null then updated_at else att_at end as updated_at
from s
"""

DUE_RETRIES_SQL = """
select message_id, campaign_run_id, channel, next_attempt_at, 'QUEUED' as new_status,
  'campaign.dispatch.' || lower(channel) as topic,
  row_number() over (order by next_attempt_at, message_id) as due_rank
from messages where status = 'RETRYING' and next_attempt_at <= timestamptz '2026-11-20 00:00:00+00'
"""

RUN_COMPLETION_SQL = """
with g as (select campaign_run_id, count(*) as messages,
             count(*) filter (where status in ('CREATED','QUEUED','SUBMITTING','RETRYING')) as pending,
             max(updated_at) as last from messages group by 1)
select r.campaign_run_id, coalesce(messages, 0) as messages, coalesce(pending, 0) as pending,
  coalesce(messages, 0) > 0 and coalesce(pending, 0) = 0 as completes,
  case when coalesce(messages, 0) > 0 and coalesce(pending, 0) = 0 then last end as completed_at
from campaign_runs r left join g using (campaign_run_id) where r.status = 'RUNNING'
"""

STOP_RUN_SQL = """
select m.message_id, m.campaign_run_id, m.status as old_status,
  case when m.status in ('CREATED','QUEUED','RETRYING') then 'CANCELLED' else m.status end as status,
  case when m.status in ('CREATED','QUEUED','RETRYING') then null else m.next_attempt_at end as next_attempt_at
from messages m join campaign_runs r using (campaign_run_id) where r.status = 'PAUSED'
"""

PAUSE_RUN_SQL = """
select r.campaign_run_id, 'PAUSED' as status, count(*) filter (where m.status = 'QUEUED') as held,
  count(*) filter (where m.status = 'RETRYING') as retrying, count(*) filter (where m.status = 'SUBMITTING') as in_flight
from campaign_runs r left join messages m using (campaign_run_id) where r.status = 'RUNNING' group by r.campaign_run_id
"""

RESUME_PAUSED_RUNS_SQL = """
select m.message_id, m.campaign_run_id, m.channel, 'campaign.dispatch.' || lower(m.channel) as topic,
  m.customer_msisdn as key
from messages m join campaign_runs r using (campaign_run_id) where r.status = 'PAUSED' and m.status = 'QUEUED'
"""

MANUAL_RETRY_SQL = """
select message_id, status as old_status,
  case when status in ('DEAD','FAILED_UNCONFIRMED') then 'QUEUED' else status end as new_status,
  status in ('DEAD','FAILED_UNCONFIRMED') as accepted,
  case when status in ('DEAD','FAILED_UNCONFIRMED') then null else next_attempt_at end as next_attempt_at,
  attempt_count
from messages where message_id % 50 = 0
"""

CLAIMABLE_MESSAGES_SQL = """
select m.message_id, m.campaign_run_id, m.customer_msisdn, m.channel, m.sender_id
from messages m join campaign_runs r using (campaign_run_id) where r.status = 'RUNNING' and m.status = 'QUEUED'
"""

RUN_STATUS_SUMMARY_SQL = """
select campaign_run_id, status, count(*) as messages from messages group by 1, 2
"""

RUN_TRANSITION_GUARD_SQL = """
with req as (select r.campaign_run_id, a.action, r.status as from_status
             from campaign_runs r, (values ('START'), ('PAUSE'), ('RESUME'), ('STOP')) a(action)),
t as (select *, case action
        when 'START' then case when from_status in ('READY','SCHEDULED') then 'RUNNING' end
        when 'PAUSE' then case when from_status = 'RUNNING' then 'PAUSED' end
        when 'RESUME' then case when from_status = 'PAUSED' then 'RUNNING' end
        when 'STOP' then case when from_status in ('PENDING','AUDIENCE_GENERATING','READY','SCHEDULED','RUNNING',
          'PAUSED') then 'CANCELLED' end end as target from req)
select campaign_run_id, action, from_status, target is not null as accepted, coalesce(target, from_status) as to_status
from t
"""

MATERIALIZE_RUN_MESSAGES_SQL = """
with rc as (select r.campaign_run_id, r.message_template, r.include_staff_notifications, c.channel,
              coalesce(r.sender_id, c.default_sender) as sender_id
            from campaign_runs r, unnest(list_distinct(r.channels)) as u(channel)
            join (values ('SMS', '15723'), ('IVR', '15723'), ('DOCTOR', 'KLINIKI')) c(channel, default_sender)
              on c.channel = u.channel
            where r.status = 'READY'),
rows as (select a.campaign_run_id, a.customer_msisdn, rc.channel, rc.message_template, rc.sender_id
         from audience_members a join rc using (campaign_run_id) where a.eligible
         union
         select rc.campaign_run_id, s.msisdn, rc.channel, rc.message_template, rc.sender_id
         from rc, (values ('255800000101'), ('255800000102'), ('255800000103'), ('255800000104')) s(msisdn)
         where rc.include_staff_notifications)
select campaign_run_id, customer_msisdn, channel, 'QUEUED' as status, 0::int as attempt_count,
  message_template as message_body, sender_id from rows
"""

DEAD_LETTER_MESSAGES_SQL = """
with s as (""" + APPLY_ATTEMPT_OUTCOMES_SQL + """),
l as (select message_id, arg_max(struct_pack(http_status, response_body), struct_pack(attempted_at, attempt_number))
        as l from message_attempts group by 1),
o as (select message_id, """ + _LATEST_OUTCOME_SQL + """ as final_outcome from l)
select s.message_id, s.campaign_run_id, m.customer_msisdn, s.channel,
  'campaign.dispatch.' || lower(s.channel) || '.dlq' as topic, m.customer_msisdn as key, o.final_outcome
from s join messages m using (message_id) left join o using (message_id)
where s.status = 'DEAD'
"""
