"""Quality, state-maintenance, listing and pacing jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaycast.operators import delivery as dl
from relaycast.operators import listing as ls
from relaycast.operators import pacing as pc
from relaycast.operators import quality as qa
from relaycast.operators import state as st
from relaycast.plans import params
from relaycast.sources.tables import Tables


def normalize_msisdn(spark: SparkSession, folder: str) -> DataFrame:
    return qa.normalize_values(Tables(spark, folder).subscriber_feed, "customer_msisdn")


def subscriber_feed_profile(spark: SparkSession, folder: str) -> DataFrame:
    return qa.subscriber_feed_profile(Tables(spark, folder).subscriber_feed)


def schema_invariant_report(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return qa.schema_invariant_report(t.base_members, t.dnd_records, t.subscription_state, t.cooldowns,
                                      t.audience_members, t.messages)


def campaign_config_validation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return qa.campaign_config_validation(t.campaign_runs, t.base_members)


def subscription_sync(spark: SparkSession, folder: str, product=params.SYNC_PRODUCT,
                      synced_at=params.SYNC_TIME) -> DataFrame:
    t = Tables(spark, folder)
    return st.subscription_sync(t.subscriber_feed, t.subscription_state, product, synced_at)


def cooldown_refresh(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return st.cooldown_refresh(t.messages, t.campaign_runs, t.cooldowns)


def latest_runs(spark: SparkSession, folder: str, n: int = params.LATEST_RUNS) -> DataFrame:
    return ls.latest_runs(Tables(spark, folder).campaign_runs, n)


def audience_export_pages(spark: SparkSession, folder: str) -> DataFrame:
    return ls.audience_export_pages(Tables(spark, folder).audience_members, params.PAGE_SIZE)


def message_listing_pages(spark: SparkSession, folder: str, status=params.LISTING_STATUS) -> DataFrame:
    return ls.message_listing_pages(Tables(spark, folder).messages, status, params.PAGE_SIZE)


def current_base_versions(spark: SparkSession, folder: str) -> DataFrame:
    return ls.current_base_versions(Tables(spark, folder).base_members)


def audience_snapshot_header(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return ls.audience_snapshot_header(t.audience_members, t.campaign_runs)


def trailing_throughput(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pc.trailing_throughput(t.message_attempts, t.messages)


def pacing_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return pc.pacing_audit(t.message_attempts, t.messages)


def pacing_plan(spark: SparkSession, folder: str, start=params.PACING_START) -> DataFrame:
    t = Tables(spark, folder)
    return pc.pacing_plan(dl.claimable_messages(t.messages, t.campaign_runs), start)


# Reference SQL (DuckDB dialect, tables registered as views under their own names).

# Python's str.isspace set, spelled out for RE2.
_WS = r"[\t\n\x{0B}\f\r \x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def _normalize_sql(col: str) -> str:
    """DuckDB text of (v, digits, candidate) columns for raw column ``col``."""
    strip = "regexp_replace(@X@, '^" + _WS + "+|" + _WS + "+$', '', 'g')"
    v = strip.replace("@X@", "regexp_replace(" + strip.replace("@X@", col) + ", '^\"+|\"+$', '', 'g')")
    return f"""{v} as v"""


NORMALIZE_MSISDN_SQL = """
with a as (select customer_msisdn as raw, """ + _normalize_sql("customer_msisdn") + """ from subscriber_feed),
b as (select *, regexp_replace(v, '\\P{Nd}', '', 'g') as digits from a),
c as (select *, case when starts_with(digits, '255') and length(digits) = 12 then digits
          when starts_with(digits, '0') and length(digits) = 10 then '255' || substr(digits, 2)
          when length(digits) = 9 then '255' || digits end as cand from b),
d as (select raw, cand, case when raw is null or v = '' then 'EMPTY' when digits = '' then 'NON_NUMERIC'
          when cand is null then 'INVALID_LENGTH' when not regexp_full_match(cand, '255[0-9]{9}')
          then 'INVALID_FORMAT' end as reason from c)
select raw, case when reason is null then cand end as msisdn, reason from d
"""

SUBSCRIBER_FEED_PROFILE_SQL = """
with n as (""" + NORMALIZE_MSISDN_SQL + """),
k as (select raw, msisdn, reason, coalesce(regexp_full_match(raw, '255[0-9]{9}'), false) as canon from n),
g as (select 'canonical_distinct' as category, count(distinct raw) as rows from k where canon
      union all select 'canonical_repeats', count(*) - count(distinct raw) from k where canon
      union all select 'null', count(*) from k where raw is null
      union all select 'repairable', count(*) from k where raw is not null and not canon and msisdn is not null
      union all select reason, count(*) from k where raw is not null and not canon and msisdn is null group by reason)
select category, rows from g where rows > 0
"""

_CANON = "coalesce(regexp_full_match(customer_msisdn, '255[0-9]{9}'), false)"

SCHEMA_INVARIANT_REPORT_SQL = """
select 'base_msisdn_format' as rule, count(*) filter (where not """ + _CANON + """) as violations from base_members
union all select 'dnd_msisdn_format', count(*) filter (where not """ + _CANON + """) from dnd_records
union all select 'subscription_msisdn_format', count(*) filter (where not """ + _CANON + """) from subscription_state
union all select 'cooldown_msisdn_format', count(*) filter (where not """ + _CANON + """) from cooldowns
union all select 'audience_msisdn_format', count(*) filter (where not """ + _CANON + """) from audience_members
union all select 'message_msisdn_format', count(*) filter (where not """ + _CANON + """) from messages
union all select 'message_channel_enum', count(*) filter (where channel is null or channel not in ('SMS','IVR','DOCTOR'))
  from messages
union all select 'message_status_enum', count(*) filter (where status is null or status not in ('CREATED','QUEUED',
  'SUBMITTING','SENT','FAILED','RETRYING','DEAD','FAILED_UNCONFIRMED','CANCELLED')) from messages
union all select 'base_member_unique', count(*) - count(distinct (base_version_id, customer_msisdn)) from base_members
union all select 'message_unique', count(*) - count(distinct (campaign_run_id, customer_msisdn, channel)) from messages
union all select 'audience_unique', count(*) - count(distinct (campaign_run_id, customer_msisdn)) from audience_members
union all select 'retrying_without_time', count(*) filter (where status = 'RETRYING' and next_attempt_at is null)
  from messages
"""

COOLDOWN_REFRESH_SQL = """
with e as (select m.customer_msisdn, r.cooldown_category as campaign_category,
             max(m.updated_at + to_days(r.cooldown_days)) as e
           from messages m join campaign_runs r using (campaign_run_id)
           where m.status = 'SENT' and r.cooldown_category is not null group by 1, 2)
select coalesce(c.customer_msisdn, e.customer_msisdn) as customer_msisdn,
  coalesce(c.campaign_category, e.campaign_category) as campaign_category,
  greatest(c.cooldown_until, e.e) as cooldown_until
from cooldowns c full join e on c.customer_msisdn = e.customer_msisdn and c.campaign_category = e.campaign_category
"""

SUBSCRIPTION_SYNC_SQL = """
with src as (select distinct customer_msisdn from subscriber_feed
             where regexp_full_match(customer_msisdn, '255[0-9]{9}')),
mine as (select * from subscription_state where product_code = 'CARE'),
j as (select coalesce(m.customer_msisdn, s.customer_msisdn) as customer_msisdn, m.is_subscribed, m.source,
        m.synced_at, s.customer_msisdn is not null as present
      from mine m full join src s on m.customer_msisdn = s.customer_msisdn)
select customer_msisdn, 'CARE' as product_code,
  case when present then true when is_subscribed then false else is_subscribed end as is_subscribed,
  case when present or is_subscribed then 'BATCH_SYNC' else source end as source,
  case when present or is_subscribed then timestamptz '2026-12-01 00:00:00+00' else synced_at end as synced_at
from j
union all
select customer_msisdn, product_code, is_subscribed, source, synced_at from subscription_state
where product_code <> 'CARE'
"""

LATEST_RUNS_SQL = """
select campaign_run_id, campaign_name, run_date, status,
  row_number() over (order by run_date desc, campaign_run_id desc)::int as position
from campaign_runs order by run_date desc, campaign_run_id desc limit 200
"""

AUDIENCE_EXPORT_PAGES_SQL = """
select campaign_run_id, customer_msisdn, zone, eligible,
  row_number() over (partition by campaign_run_id order by customer_msisdn) as position,
  (row_number() over (partition by campaign_run_id order by customer_msisdn) - 1) // 1000 + 1 as page,
  count(*) over (partition by campaign_run_id) as run_total
from audience_members
"""

MESSAGE_LISTING_PAGES_SQL = """
select message_id, campaign_run_id, customer_msisdn, channel, status,
  row_number() over (partition by campaign_run_id order by message_id) as position,
  (row_number() over (partition by campaign_run_id order by message_id) - 1) // 1000 + 1 as page,
  count(*) over (partition by campaign_run_id) as run_total
from messages where status = 'RETRYING'
"""

CURRENT_BASE_VERSIONS_SQL = """
with v as (select base_version_id, base_version_id // 100 as base_id, count(*) as member_count,
             min(created_at) as first_committed_at from base_members group by 1)
select base_version_id, base_id, member_count, first_committed_at,
  base_version_id = max(base_version_id) over (partition by base_id) as is_current
from v
"""

AUDIENCE_SNAPSHOT_HEADER_SQL = """
with g as (select campaign_run_id, count(*) as total_candidates, count(*) filter (where eligible) as total_eligible,
             count(*) filter (where exclusion_reason = 'DND') as excluded_dnd,
             count(*) filter (where exclusion_reason = 'ALREADY_SUBSCRIBED') as excluded_subscribed,
             count(*) filter (where exclusion_reason = 'COOLDOWN') as excluded_cooldown,
             count(*) filter (where exclusion_reason = 'INVALID') as excluded_invalid,
             count(distinct zone) as zones
           from audience_members group by 1)
select r.campaign_run_id, coalesce(total_candidates, 0) as total_candidates,
  coalesce(total_eligible, 0) as total_eligible, coalesce(excluded_dnd, 0) as excluded_dnd,
  coalesce(excluded_subscribed, 0) as excluded_subscribed, coalesce(excluded_cooldown, 0) as excluded_cooldown,
  coalesce(excluded_invalid, 0) as excluded_invalid, coalesce(zones, 0) as zones
from campaign_runs r left join g using (campaign_run_id)
"""

_DISTINCT_ATTEMPTS_SQL = """
select d.*, m.channel from (select distinct message_id, attempt_number, attempted_at from message_attempts) d
join messages m using (message_id)
"""

TRAILING_THROUGHPUT_SQL = """
with t as (select max(attempted_at) as t1 from message_attempts),
a as (select x.channel from (""" + _DISTINCT_ATTEMPTS_SQL + """) x, t
      where x.attempted_at > t.t1 - interval 5 second and x.attempted_at <= t.t1),
c as (select * from (values ('SMS', 140), ('IVR', 40), ('DOCTOR', 20)) v(channel, ceiling)),
per as (select c.channel, count(a.channel) as attempts, c.ceiling from c left join a using (channel)
        group by c.channel, c.ceiling)
select channel, attempts, round(attempts / 5, 2) as rate, ceiling::int as ceiling from per
union all
select 'ALL', count(*), round(count(*) / 5, 2), 200 from a
"""

PACING_AUDIT_SQL = """
with a as (""" + _DISTINCT_ATTEMPTS_SQL + """),
per as (select channel, date_trunc('second', attempted_at) as second, count(*) as attempts from a group by 1, 2
        union all select 'ALL', date_trunc('second', attempted_at), count(*) from a group by 2),
c as (select * from (values ('SMS', 140), ('IVR', 40), ('DOCTOR', 20), ('ALL', 200)) v(channel, ceiling)),
j as (select per.*, c.ceiling, max(attempts) over (partition by per.channel) as peak from per join c using (channel))
select channel, second, attempts, ceiling::int as ceiling, attempts - ceiling as excess, peak
from j where attempts > ceiling
"""

PACING_PLAN_SQL = """
with m as (select m.message_id, m.campaign_run_id, m.channel from messages m join campaign_runs r
             using (campaign_run_id) where r.status = 'RUNNING' and m.status = 'QUEUED'),
k as (select m.*, row_number() over (partition by channel order by campaign_run_id, message_id) as k,
        case channel when 'SMS' then 140 when 'IVR' then 40 when 'DOCTOR' then 20 end as rate from m),
p as (select message_id, campaign_run_id, channel,
        timestamptz '2026-12-01 00:00:00+00' + to_microseconds(((k - 1) * 1000000) // rate) as planned_at
      from k where rate is not null)
select *, max(planned_at) over (partition by campaign_run_id) as run_finish from p
"""

CAMPAIGN_CONFIG_VALIDATION_SQL = """
with r as (select * from campaign_runs),
f as (
  select campaign_run_id, 'NO_CHANNELS' as fault, '' as detail from r where len(channels) = 0
  union all select campaign_run_id, 'BAD_CHANNEL', c from r, unnest(r.channels) u(c)
    where c is null or c not in ('SMS','IVR','DOCTOR')
  union all select campaign_run_id, 'BAD_QUOTA_MODE', coalesce(zone_quota_mode, '') from r
    where zone_quota_mode is null or zone_quota_mode not in ('PERCENT','ABSOLUTE')
  union all select campaign_run_id, 'NO_ALLOCATIONS', '' from r where len(zone_allocations) = 0
  union all select campaign_run_id, 'UNKNOWN_ZONE', a.zone_code from r, unnest(r.zone_allocations) u(a)
    where a.zone_code is null or a.zone_code not in ('COAST','LAKE','NORTH','CENTRAL','SOUTHERN','WESTERN',
      'HIGHLANDS','ISLANDS')
  union all select campaign_run_id, 'MISSING_TARGET', '' from r
    where zone_quota_mode = 'PERCENT' and not coalesce(daily_target > 0, false)
  union all select campaign_run_id, 'PERCENT_OVER_100', cast(list_sum([a.allocation_value for a in zone_allocations])
      as varchar) from r
    where zone_quota_mode = 'PERCENT' and list_sum([a.allocation_value for a in zone_allocations]) > 100.0001
  union all select campaign_run_id, 'NO_BASE_VERSION', '' from r
    where not exists (select 1 from base_members b where b.base_version_id = r.base_version_id))
select distinct campaign_run_id, fault, detail from f
"""
