"""Eligibility and rotation jobs over a table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from relaycast.operators import eligibility as el
from relaycast.operators import listing
from relaycast.operators import rotation as rot
from relaycast.plans import params
from relaycast.sources.tables import Tables

AS_OF = params.ELIGIBILITY_AS_OF


def eligibility(spark: SparkSession, folder: str, as_of=AS_OF):
    """Runs with their eligibility profiles, and each profile's candidates with the reason that excludes them."""
    t = Tables(spark, folder)
    runs_p = el.with_profiles(t.campaign_runs, as_of)
    reasons = el.candidate_reasons(runs_p, t.base_members, t.dnd_records, t.subscription_state, t.cooldowns)
    return runs_p, reasons


def eligibility_funnel(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    runs_p, reasons = eligibility(spark, folder, as_of)
    return el.funnel(runs_p, reasons)


def eligible_by_zone(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    runs_p, reasons = eligibility(spark, folder, as_of)
    return el.eligible_by_zone(runs_p, reasons)


def zone_rollup_by_parent(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    """Eligible and messaged customers per run and parent zone."""
    t = Tables(spark, folder)
    return el.zone_rollup_by_parent(eligible_by_zone(spark, folder, as_of), t.audience_members, t.messages, t.zone_configs)


def dnd_impact_by_list(spark: SparkSession, folder: str) -> DataFrame:
    """What each do-not-disturb list takes out of the current base versions."""
    t = Tables(spark, folder)
    current = listing.current_base_versions(t.base_members).filter("is_current").select("base_version_id")
    return el.dnd_impact_by_list(t.base_members.join(current, "base_version_id", "left_semi"), t.dnd_records)


def candidate_exclusion_reasons(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    runs_p, reasons = eligibility(spark, folder, as_of)
    return el.reasons_per_run(runs_p, reasons)


def dnd_membership(spark: SparkSession, folder: str) -> DataFrame:
    return el.dnd_membership(Tables(spark, folder).dnd_records)


def dnd_list_sizes(spark: SparkSession, folder: str) -> DataFrame:
    return el.dnd_list_sizes(Tables(spark, folder).dnd_records)


def zone_quota_resolution(spark: SparkSession, folder: str) -> DataFrame:
    return rot.zone_quotas(Tables(spark, folder).campaign_runs)


def generate_run_audience(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    runs_p, reasons = eligibility(spark, folder, as_of)
    audience, _ = rot.generate_run_audience(runs_p, reasons)
    return audience


def rotation_cursor_advance(spark: SparkSession, folder: str, as_of=AS_OF) -> DataFrame:
    runs_p, reasons = eligibility(spark, folder, as_of)
    _, cursors = rot.generate_run_audience(runs_p, reasons)
    return cursors.select("campaign_run_id", "zone_code", "total_eligible", "selected", "last_offset",
                          "cycle_number", "wrapped")


def multi_run_rotation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rot.multi_run_rotation(t.campaign_runs, t.base_members, t.dnd_records, t.subscription_state,
                                  t.cooldowns)


def key_based_rotation(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return rot.key_based_rotation(t.campaign_runs, t.base_members, t.dnd_records, t.subscription_state,
                                  t.cooldowns)


# Reference SQL (DuckDB dialect, tables registered as views under their own names).

CANDIDATE_FLAGS_SQL = """
select r.campaign_run_id, r.base_version_id, b.customer_msisdn, b.territory,
  exists (select 1 from dnd_records d where d.customer_msisdn = b.customer_msisdn and d.is_active) as dnd,
  exists (select 1 from subscription_state s where s.customer_msisdn = b.customer_msisdn and s.is_subscribed
          and list_contains(r.product_exclusion_codes, s.product_code)) as sub,
  exists (select 1 from cooldowns k where k.customer_msisdn = b.customer_msisdn
          and k.campaign_category = r.cooldown_category
          and k.cooldown_until > timestamptz '2026-10-15 00:00:00+00') as cool
from campaign_runs r join base_members b on b.base_version_id = r.base_version_id
"""

ELIGIBILITY_FUNNEL_SQL = """
with c as (""" + CANDIDATE_FLAGS_SQL + """),
g as (select campaign_run_id, count(*) as total_candidates, count(*) filter (where dnd) as dnd_excluded,
        count(*) filter (where not dnd and sub) as subscriber_excluded,
        count(*) filter (where not dnd and not sub and cool) as cooldown_excluded,
        count(*) filter (where not dnd and not sub and not cool) as eligible
      from c group by 1)
select r.campaign_run_id, r.base_version_id, coalesce(total_candidates, 0) as total_candidates,
  coalesce(dnd_excluded, 0) as dnd_excluded, coalesce(subscriber_excluded, 0) as subscriber_excluded,
  coalesce(cooldown_excluded, 0) as cooldown_excluded, coalesce(eligible, 0) as eligible
from campaign_runs r left join g using (campaign_run_id)
"""

ELIGIBLE_BY_ZONE_SQL = """
with c as (""" + CANDIDATE_FLAGS_SQL + """)
select campaign_run_id, coalesce(territory, '(unspecified)') as zone, count(*) as eligible
from c where not dnd and not sub and not cool group by 1, 2
"""

CANDIDATE_EXCLUSION_REASONS_SQL = """
with c as (""" + CANDIDATE_FLAGS_SQL + """)
select campaign_run_id, customer_msisdn, territory as zone, not (dnd or sub or cool) as eligible,
  case when dnd then 'DND' when sub then 'ALREADY_SUBSCRIBED' when cool then 'COOLDOWN' end as exclusion_reason
from c
"""

DND_MEMBERSHIP_SQL = """
select customer_msisdn, count(distinct dnd_list_id) as active_lists from dnd_records where is_active group by 1
"""

DND_LIST_SIZES_SQL = """
select dnd_list_id, min(list_name) as list_name, min(list_version) as list_version, count(*) as records,
  count(*) filter (where is_active) as active_records
from dnd_records group by 1
"""

ZONE_QUOTA_RESOLUTION_SQL = """
with z as (select r.campaign_run_id, r.zone_quota_mode, r.daily_target, a.zone_code, a.allocation_value,
             row_number() over (partition by r.campaign_run_id order by a.zone_code) as pos,
             count(*) over (partition by r.campaign_run_id) as nz
           from campaign_runs r, unnest(r.zone_allocations) u(a)),
s as (select *, floor(daily_target * allocation_value / 100.0)::bigint as share from z)
select campaign_run_id, zone_code,
  case when zone_quota_mode = 'PERCENT' then
    case when pos = nz then daily_target - coalesce(sum(share) filter (where pos < nz)
      over (partition by campaign_run_id), 0) else share end
  else trunc(allocation_value)::bigint end as quota
from s where zone_quota_mode <> 'PERCENT' or daily_target > 0
"""

_POOL_SQL = """
c as (""" + CANDIDATE_FLAGS_SQL + """),
q as (""" + ZONE_QUOTA_RESOLUTION_SQL + """),
p as (select campaign_run_id, territory as zone, customer_msisdn,
        row_number() over (partition by campaign_run_id, territory order by customer_msisdn) as rk,
        count(*) over (partition by campaign_run_id, territory) as n
      from c where not dnd and not sub and not cool and territory is not null)
"""

GENERATE_RUN_AUDIENCE_SQL = """
with """ + _POOL_SQL + """
select p.campaign_run_id, p.customer_msisdn, p.zone, true as eligible
from p join q on q.campaign_run_id = p.campaign_run_id and q.zone_code = p.zone
where p.rk <= q.quota
"""

ROTATION_CURSOR_ADVANCE_SQL = """
with """ + _POOL_SQL + """,
n as (select campaign_run_id, zone, count(*) as n from p group by 1, 2)
select q.campaign_run_id, q.zone_code, coalesce(n.n, 0) as total_eligible,
  greatest(least(q.quota, coalesce(n.n, 0)), 0) as selected,
  greatest(least(q.quota, coalesce(n.n, 0)), 0) as last_offset,
  case when coalesce(n.n, 0) = 0 then 2 else 1 end::int as cycle_number,
  coalesce(n.n, 0) = 0 as wrapped
from q left join n on n.campaign_run_id = q.campaign_run_id and n.zone = q.zone_code
"""
