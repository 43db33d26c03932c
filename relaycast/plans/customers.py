"""Customer jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaycast.operators import customers, listing
from relaycast.plans import params
from relaycast.plans.analytics import CHAT_SESSION_DECODE_SQL
from relaycast.plans.quality import CURRENT_BASE_VERSIONS_SQL
from relaycast.sources.tables import Tables


def customer_contact_profile(spark: SparkSession, folder: str, as_of=params.ANALYTICS_AS_OF) -> DataFrame:
    """All that is known of each customer in the current base versions, in one row."""
    t = Tables(spark, folder)
    current = listing.current_base_versions(t.base_members).filter("is_current").select("base_version_id")
    members = t.base_members.join(current, "base_version_id", "left_semi")
    return customers.contact_profiles(members, t.dnd_records, t.subscription_state, t.cooldowns, t.messages,
                                      t.chat_history, t.provider_activity, as_of)


def engagement_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Which campaign message each chat message and provider event followed."""
    t = Tables(spark, folder)
    return customers.attribute_responses(t.messages, t.audience_members, t.chat_history, t.provider_activity)


# Reference SQL (DuckDB dialect, tables registered as views under their own names).

CUSTOMER_CONTACT_PROFILE_SQL = """
with v as (""" + CURRENT_BASE_VERSIONS_SQL + """),
b as (select customer_msisdn, arg_max(struct_pack(t := territory), base_version_id).t as territory
      from base_members join v using (base_version_id) where is_current group by 1),
p as (select customer_msisdn, list_sort(list(distinct product_code)) as l from subscription_state where is_subscribed group by 1),
k as (select customer_msisdn, list_sort(list(distinct campaign_category)) as l from cooldowns
      where cooldown_until > timestamptz '2026-12-01 00:00:00+00' group by 1),
m as (select customer_msisdn, count(*) filter (where status = 'SENT') as sent, max(updated_at) filter (where status = 'SENT') as last,
        count(*) filter (where status in ('DEAD', 'FAILED_UNCONFIRMED')) as failed from messages group by 1),
c as (select msisdn as customer_msisdn, count(*) as n, max(day) as last from (""" + CHAT_SESSION_DECODE_SQL + """)
      where is_human and day is not null group by 1),
a as (select customer_msisdn, count(*) as n from provider_activity group by 1)
select b.customer_msisdn, b.territory,
  b.customer_msisdn in (select customer_msisdn from dnd_records where is_active) as on_dnd,
  coalesce(p.l, []) as subscribed_products, coalesce(k.l, []) as cooling_categories, coalesce(m.sent, 0) as messages_sent,
  m.last as last_sent_at, coalesce(m.failed, 0) as messages_failed, coalesce(c.n, 0) as chat_messages, c.last as last_chat_day,
  coalesce(a.n, 0) as provider_events
from b left join p using (customer_msisdn) left join k using (customer_msisdn) left join m using (customer_msisdn)
  left join c using (customer_msisdn) left join a using (customer_msisdn)
"""

ENGAGEMENT_ATTRIBUTION_SQL = """
with contact as (
  select customer_msisdn, updated_at as contacted_at, min(message_id) as message_id from messages m
  where status = 'SENT' and exists (select 1 from audience_members a where a.eligible
    and a.campaign_run_id = m.campaign_run_id and a.customer_msisdn = m.customer_msisdn)
  group by all),
response as (
  select 'CHAT' as source, id as response_id, msisdn as customer_msisdn, created_at as responded_at
  from (""" + CHAT_SESSION_DECODE_SQL + """) join chat_history using (id) where is_human and day is not null
  union all select 'PROVIDER', activity_id, customer_msisdn, occurred_at from provider_activity)
select r.source, r.response_id, r.customer_msisdn, r.responded_at, c.message_id, m.campaign_run_id, m.channel, c.contacted_at
from response r asof left join contact c on r.customer_msisdn = c.customer_msisdn and r.responded_at >= c.contacted_at
  left join messages m on m.message_id = c.message_id
"""
