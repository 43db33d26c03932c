"""Audit jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaycast.operators import audits
from relaycast.operators import delivery as dl
from relaycast.operators import pacing as pc
from relaycast.plans import params
from relaycast.sources.tables import Tables


def base_version_changes(spark: SparkSession, folder: str) -> DataFrame:
    return audits.base_version_changes(Tables(spark, folder).base_members)


def contact_compliance_audit(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.contact_compliance_audit(t.messages, t.campaign_runs, t.audience_members, t.dnd_records)


def message_state_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return audits.message_state_reconciliation(t.messages, t.message_attempts, t.channel_configs)


def pacing_plan_by_priority(spark: SparkSession, folder: str, start=params.PACING_START) -> DataFrame:
    t = Tables(spark, folder)
    return pc.pacing_plan_by_priority(dl.claimable_messages(t.messages, t.campaign_runs), t.campaign_runs,
                                      t.channel_configs, start)


BASE_VERSION_CHANGES_SQL = """
with m as (select distinct on (base_version_id, customer_msisdn) * from base_members),
v as (select base_version_id as id, lag(base_version_id) over (partition by base_version_id // 100
        order by base_version_id) as older from (select distinct base_version_id from m)),
n as (select v.id, m.* from v join m on m.base_version_id = v.id where older is not null),
o as (select v.id, m.* from v join m on m.base_version_id = v.older),
d as (select coalesce(n.id, o.id) as base_version_id, coalesce(n.customer_msisdn, o.customer_msisdn) as customer_msisdn,
        case when o.id is null then 'ADDED' when n.id is null then 'REMOVED' else 'CHANGED' end as change,
        case when o.id is null or n.id is null then [] else list_filter([
          case when o.territory is distinct from n.territory then 'territory' end,
          case when o.commercial_region is distinct from n.commercial_region then 'commercial_region' end,
          case when o.gender is distinct from n.gender then 'gender' end,
          case when o.age is distinct from n.age then 'age' end,
          case when o.arpu_segment is distinct from n.arpu_segment then 'arpu_segment' end],
          lambda x: x is not null) end as changed_fields,
        o.territory as old_territory, n.territory as new_territory
      from n full join o on n.id = o.id and n.customer_msisdn = o.customer_msisdn)
select * from d where change <> 'CHANGED' or len(changed_fields) > 0
"""

CONTACT_COMPLIANCE_AUDIT_SQL = """
with c as (select message_id, campaign_run_id, customer_msisdn, updated_at as sent_at, cooldown_category as category,
             updated_at + to_hours(24 * cooldown_days) as ends
           from messages m join campaign_runs r using (campaign_run_id)
           where m.status = 'SENT' and exists (select 1 from audience_members a where a.eligible
             and a.campaign_run_id = m.campaign_run_id and a.customer_msisdn = m.customer_msisdn))
select message_id, 'DND' as breach, campaign_run_id, c.customer_msisdn, sent_at, min(d.created_at) as since
from c join dnd_records d on d.customer_msisdn = c.customer_msisdn and d.is_active and d.created_at <= sent_at
group by all
union all
select c.message_id, 'COOLDOWN', c.campaign_run_id, c.customer_msisdn, c.sent_at, max(e.sent_at)
from c join c e on e.customer_msisdn = c.customer_msisdn and e.category = c.category
  and e.campaign_run_id <> c.campaign_run_id and e.sent_at < c.sent_at and e.ends > c.sent_at
group by all
"""

MESSAGE_STATE_RECONCILIATION_SQL = """
with a as (select message_id, attempt_number, attempted_at, max(http_status) as http, max(response_body) as body
           from message_attempts group by all),
l as (select * from a qualify row_number() over (partition by message_id
        order by attempted_at desc, attempt_number desc) = 1),
j as (select coalesce(m.message_id, l.message_id) as message_id, m.status as stored_status, m.updated_at,
        l.attempted_at as last_attempt_at,
        case when l.message_id is null then null
             when http in (200, 202) and ltrim(body, E' \\t\\n\\r\\x0B\\x0C') like '0:%' then 'SENT'
             when http in (400, 401, 403, 404) then 'DEAD'
             when http in (500, 503) then case when attempt_number >= coalesce(c.max_attempts, 5) then 'DEAD'
                                               else 'RETRYING' end
             else 'FAILED_UNCONFIRMED' end as log_status
      from messages m full join l on m.message_id = l.message_id left join channel_configs c on c.channel = m.channel),
f as (select *, case when stored_status is null then 'NO_MESSAGE'
        when last_attempt_at is null then
          case when stored_status in ('SENT', 'DEAD', 'FAILED_UNCONFIRMED', 'RETRYING') then 'NO_ATTEMPT' end
        when last_attempt_at > updated_at then 'BEHIND'
        when stored_status in ('SENT', 'DEAD', 'FAILED_UNCONFIRMED', 'RETRYING') and stored_status <> log_status
          then 'CONFLICT' end as finding from j)
select message_id, finding, stored_status, log_status, last_attempt_at from f where finding is not null
"""

PACING_PLAN_BY_PRIORITY_SQL = """
with p as (select channel, e.campaign_id, e.priority from channel_configs, unnest(campaign_priorities) u(e)),
m as (select m.message_id, m.campaign_run_id, m.channel, coalesce(p.priority, 100) as priority, c.tps_allocation as rate
      from messages m join campaign_runs r using (campaign_run_id)
      left join p on p.channel = m.channel and p.campaign_id = r.campaign_id
      left join channel_configs c on c.channel = m.channel
      where r.status = 'RUNNING' and m.status = 'QUEUED'),
k as (select *, row_number() over (partition by channel order by priority, campaign_run_id, message_id) as k from m),
t as (select message_id, campaign_run_id, channel, priority, case when rate > 0 then
        timestamptz '2026-12-01 00:00:00+00' + to_microseconds(((k - 1) * 1000000) // rate) end as planned_at from k)
select *, max(planned_at) over (partition by campaign_run_id) as run_finish from t
"""
