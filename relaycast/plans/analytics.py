"""Analytics jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaycast.operators import analytics as an
from relaycast.plans import params
from relaycast.sources.tables import Tables

AS_OF = params.ANALYTICS_AS_OF


def run_core_metrics(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return an.run_core_metrics(t.campaign_runs, t.audience_members, t.messages, as_of)


def message_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return an.message_status_counts(Tables(spark, folder).messages)


def approx_customers_messaged(spark: SparkSession, folder: str) -> DataFrame:
    return an.approx_customers_messaged(Tables(spark, folder).messages)


def zone_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return an.zone_status_breakdown(t.audience_members, t.messages)


def channel_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return an.channel_status_breakdown(Tables(spark, folder).messages)


def demographic_status_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return an.demographic_status_breakdown(t.campaign_runs, t.audience_members, t.messages, t.base_members)


def chat_session_decode(spark: SparkSession, folder: str) -> DataFrame:
    return an.decode_chat(Tables(spark, folder).chat_history)


def chat_engagement_per_user(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return an.chat_engagement_per_user(t.chat_history, t.audience_members, t.campaign_runs, as_of)


def chat_engagement_summary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    per_user = an.chat_engagement_per_user(t.chat_history, t.audience_members, t.campaign_runs, as_of)
    return an.chat_engagement_summary(per_user, t.campaign_runs)


def active_days_histogram(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return an.active_days_histogram(
        an.chat_engagement_per_user(t.chat_history, t.audience_members, t.campaign_runs, as_of))


def provider_engagement(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return an.provider_engagement(t.provider_activity, t.audience_members, t.campaign_runs, as_of)


def subscription_conversion(spark: SparkSession, folder: str, product=params.CONVERSION_PRODUCT) -> DataFrame:
    t = Tables(spark, folder)
    return an.subscription_conversion(t.audience_members, t.subscription_state, t.campaign_runs, product)


def run_analytics_rollup(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return an.run_analytics_rollup(t.campaign_runs, t.audience_members, t.messages, t.chat_history,
                                   t.provider_activity, as_of)


def campaign_summary(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    core = an.run_core_metrics(t.campaign_runs, t.audience_members, t.messages, as_of)
    per_user = an.chat_engagement_per_user(t.chat_history, t.audience_members, t.campaign_runs, as_of)
    return an.campaign_summary(t.campaign_runs, core, an.chat_engagement_summary(per_user, t.campaign_runs))


def status_pivot_report(spark: SparkSession, folder: str) -> DataFrame:
    return an.status_pivot_report(Tables(spark, folder).messages)


# Reference SQL (DuckDB dialect, tables registered as views under their own names)
# stating what each job returns; the tests compare the jobs with it.

RUN_CORE_METRICS_SQL = """
with aud as (select campaign_run_id, count(*) filter (where eligible) as total_audience
             from audience_members group by 1),
msg as (select campaign_run_id, count(distinct customer_msisdn) as unique_customers_messaged,
          count(*) filter (where status = 'SENT') as sent, count(*) filter (where status = 'DEAD') as dead,
          count(*) filter (where status = 'FAILED_UNCONFIRMED') as failed_unconfirmed,
          count(*) filter (where status = 'CANCELLED') as cancelled,
          count(*) filter (where status in ('CREATED','QUEUED','SUBMITTING','RETRYING')) as pending
        from messages group by 1),
j as (select r.campaign_run_id, r.campaign_id, r.campaign_name, r.status as run_status, r.run_date,
        coalesce(total_audience, 0) as total_audience, coalesce(unique_customers_messaged, 0) as unique_customers_messaged,
        coalesce(sent, 0) as sent, coalesce(dead, 0) as dead, coalesce(failed_unconfirmed, 0) as failed_unconfirmed,
        coalesce(cancelled, 0) as cancelled, coalesce(pending, 0) as pending,
        (epoch_us(coalesce(r.completed_at, timestamptz '2026-12-01 00:00:00+00')) - epoch_us(r.started_at)) / 1e6
          as duration_seconds
      from campaign_runs r left join aud using (campaign_run_id) left join msg using (campaign_run_id))
select campaign_run_id, campaign_id, campaign_name, run_status, run_date, total_audience, unique_customers_messaged,
  sent, dead, failed_unconfirmed, cancelled, pending,
  case when sent + dead + failed_unconfirmed > 0 then sent / (sent + dead + failed_unconfirmed) end as success_rate,
  duration_seconds,
  case when duration_seconds > 0 then round_even(sent / duration_seconds, 3) end as actual_tps
from j
"""

MESSAGE_STATUS_COUNTS_SQL = """
select campaign_run_id, status, count(*) as messages, count(distinct customer_msisdn) as customers
from messages group by 1, 2
"""

CHANNEL_STATUS_BREAKDOWN_SQL = """
select campaign_run_id, channel, status, count(*) as messages from messages group by 1, 2, 3
"""

ZONE_STATUS_BREAKDOWN_SQL = """
select m.campaign_run_id, a.zone, m.status, count(*) as messages
from messages m join audience_members a
  on a.campaign_run_id = m.campaign_run_id and a.customer_msisdn = m.customer_msisdn and a.eligible
group by 1, 2, 3
"""

DEMOGRAPHIC_STATUS_BREAKDOWN_SQL = """
with j as (
  select m.campaign_run_id, m.status, b.gender, b.arpu_segment
  from messages m
  join audience_members a on a.campaign_run_id = m.campaign_run_id and a.customer_msisdn = m.customer_msisdn
    and a.eligible
  join campaign_runs r on r.campaign_run_id = m.campaign_run_id
  join base_members b on b.base_version_id = r.base_version_id and b.customer_msisdn = m.customer_msisdn)
select campaign_run_id, 'gender' as dimension, coalesce(nullif(gender, ''), 'UNKNOWN') as value, status,
  count(*) as messages from j group by all
union all
select campaign_run_id, 'arpu_segment', coalesce(nullif(arpu_segment, ''), 'UNKNOWN'), status, count(*)
from j group by all
"""

CHAT_SESSION_DECODE_SQL = """
with c as (select id, session_id, message,
             coalesce(regexp_full_match(session_id, '[0-9]{9,15}-[0-9]{2}-[0-9]{2}-[0-9]{4}'), false) as wf
           from chat_history)
select id, wf as well_formed, case when wf then split_part(session_id, '-', 1) end as msisdn,
  case when wf then try_strptime(split_part(session_id, '-', 2) || '-' || split_part(session_id, '-', 3) || '-'
    || split_part(session_id, '-', 4), '%d-%m-%Y')::date end as day,
  coalesce(json_extract_string(try_cast(message as json), '$.type') = 'human', false) as is_human
from c
"""

CHAT_ENGAGEMENT_PER_USER_SQL = """
with c as (
  select split_part(session_id, '-', 1) as msisdn,
    try_strptime(split_part(session_id, '-', 2) || '-' || split_part(session_id, '-', 3) || '-'
      || split_part(session_id, '-', 4), '%d-%m-%Y')::date as day
  from chat_history
  where regexp_full_match(session_id, '[0-9]{9,15}-[0-9]{2}-[0-9]{2}-[0-9]{4}')
    and json_extract_string(try_cast(message as json), '$.type') = 'human'),
w as (select campaign_run_id,
        cast(timezone('UTC', coalesce(started_at, timestamptz '2026-12-01 00:00:00+00')) as date) as d0,
        cast(timezone('UTC', coalesce(completed_at, timestamptz '2026-12-01 00:00:00+00')) as date) as d1
      from campaign_runs)
select a.campaign_run_id, a.customer_msisdn, count(*) as messages, count(distinct c.day) as active_days
from audience_members a join w using (campaign_run_id) join c on c.msisdn = a.customer_msisdn
where a.eligible and c.day between w.d0 and w.d1
group by 1, 2
"""

CHAT_ENGAGEMENT_SUMMARY_SQL = """
with u as (""" + CHAT_ENGAGEMENT_PER_USER_SQL + """),
s as (select campaign_run_id, count(*) as apu, count(*) filter (where messages > 5) as hgu,
        sum(messages) as msgs, sum(active_days) as days from u group by 1)
select r.campaign_run_id, coalesce(apu, 0) as apu, coalesce(hgu, 0) as hgu,
  case when apu > 0 then hgu / apu end as engagement_rate,
  case when apu > 0 then msgs / apu end as avg_messages_per_user,
  case when apu > 0 then days / apu end as avg_active_days_per_user
from campaign_runs r left join s using (campaign_run_id)
"""

ACTIVE_DAYS_HISTOGRAM_SQL = """
with u as (""" + CHAT_ENGAGEMENT_PER_USER_SQL + """)
select campaign_run_id, active_days, count(*) as users from u group by 1, 2
"""

PROVIDER_ENGAGEMENT_SQL = """
with w as (select campaign_run_id, coalesce(started_at, timestamptz '2026-12-01 00:00:00+00') as t0,
             coalesce(completed_at, timestamptz '2026-12-01 00:00:00+00') as t1 from campaign_runs),
a as (select campaign_run_id, customer_msisdn from audience_members where eligible),
e as (select a.campaign_run_id, a.customer_msisdn, count(*) as n
      from a join w using (campaign_run_id) join provider_activity p on p.customer_msisdn = a.customer_msisdn
      where p.occurred_at between w.t0 and w.t1 and p.activity_kind in ('APPEARANCE', 'IMPRESSION') group by 1, 2),
s as (select campaign_run_id, count(*) as audience_size from a group by 1),
g as (select campaign_run_id, count(*) as engaged_count, sum(n) as total_events from e group by 1)
select r.campaign_run_id, coalesce(audience_size, 0) as audience_size, coalesce(engaged_count, 0) as engaged_count,
  coalesce(total_events, 0)::bigint as total_events,
  case when audience_size > 0 then coalesce(engaged_count, 0) / audience_size end as engagement_rate
from campaign_runs r left join s using (campaign_run_id) left join g using (campaign_run_id)
"""

SUBSCRIPTION_CONVERSION_SQL = """
with a as (select campaign_run_id, customer_msisdn from audience_members where eligible),
s as (select distinct customer_msisdn from subscription_state where product_code = 'CARE' and is_subscribed),
g as (select campaign_run_id, count(*) as audience_size, count(s.customer_msisdn) as subscribed_count
      from a left join s using (customer_msisdn) group by 1)
select r.campaign_run_id, 'CARE' as product_code, coalesce(audience_size, 0) as audience_size,
  coalesce(subscribed_count, 0) as subscribed_count,
  case when audience_size > 0 then subscribed_count / audience_size end as conversion_rate
from campaign_runs r left join g using (campaign_run_id)
"""

STATUS_PIVOT_REPORT_SQL = """
select campaign_run_id, channel,
  count(*) filter (where status = 'QUEUED') as queued, count(*) filter (where status = 'SUBMITTING') as submitting,
  count(*) filter (where status = 'SENT') as sent, count(*) filter (where status = 'RETRYING') as retrying,
  count(*) filter (where status = 'DEAD') as dead,
  count(*) filter (where status = 'FAILED_UNCONFIRMED') as failed_unconfirmed,
  count(*) filter (where status = 'CANCELLED') as cancelled,
  count(*) filter (where status not in ('QUEUED','SUBMITTING','SENT','RETRYING','DEAD','FAILED_UNCONFIRMED',
    'CANCELLED')) as other,
  count(*) as total
from messages group by 1, 2
"""

CAMPAIGN_SUMMARY_SQL = """
with core as (""" + RUN_CORE_METRICS_SQL + """),
chat as (""" + CHAT_ENGAGEMENT_SUMMARY_SQL + """),
j as (select r.campaign_id, r.status in ('COMPLETED', 'CANCELLED') as rolled, c.*, ch.engagement_rate
      from campaign_runs r join core c using (campaign_run_id) join chat ch using (campaign_run_id))
select campaign_id, count(*) as total_runs, count(*) filter (where rolled) as rolled_up_runs,
  coalesce(sum(sent) filter (where rolled), 0)::bigint as total_sent,
  coalesce(sum(dead) filter (where rolled), 0)::bigint as total_dead,
  coalesce(sum(failed_unconfirmed) filter (where rolled), 0)::bigint as total_failed_unconfirmed,
  coalesce(sum(total_audience) filter (where rolled), 0)::bigint as total_audience,
  avg(success_rate) filter (where rolled) as avg_success_rate,
  avg(engagement_rate) filter (where rolled) as avg_engagement_rate
from j group by 1
"""
