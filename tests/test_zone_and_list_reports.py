"""Zone roll-up and list impact: their totals against the reports they break down."""

from __future__ import annotations

from collections import Counter, defaultdict

from relaycast.plans import audience
from relaycast.sources.tables import Tables


def test_parent_zones_add_up_to_the_funnel(spark, sf0001):
    rows = audience.zone_rollup_by_parent(spark, sf0001).collect()
    eligible, messaged = Counter(), Counter()
    for r in rows:
        eligible[r.campaign_run_id] += r.eligible
        messaged[r.campaign_run_id, r.parent_zone] += r.messaged
    assert all(eligible[r.campaign_run_id] == r.eligible for r in audience.eligibility_funnel(spark, sf0001).collect())
    t = Tables(spark, sf0001)
    parent = {z.zone_code: z.parent_zone_code for z in t.zone_configs.collect() if z.parent_zone_code}
    sent = {(m.campaign_run_id, m.customer_msisdn) for m in t.messages.select("campaign_run_id", "customer_msisdn").collect()}
    expected = defaultdict(set)
    for a in t.audience_members.filter("eligible").collect():
        if (a.campaign_run_id, a.customer_msisdn) in sent:
            zone = "(unspecified)" if a.zone is None else a.zone
            expected[a.campaign_run_id, parent.get(zone, zone)].add(a.customer_msisdn)
    assert {k: n for k, n in messaged.items() if n} == {k: len(v) for k, v in expected.items()}


def test_lists_exclude_each_member_once(spark, sf0001):
    t = Tables(spark, sf0001)
    on = defaultdict(set)
    for r in t.dnd_records.filter("is_active").collect():
        on[r.customer_msisdn].add(r.dnd_list_id)
    found = audience.dnd_impact_by_list(spark, sf0001).collect()
    lists = t.dnd_records.select("dnd_list_id").distinct().count()
    for version in {r.base_version_id for r in found}:
        numbers = [m.customer_msisdn for m in t.base_members.filter(f"base_version_id = {version}").collect()]
        rows = [r for r in found if r.base_version_id == version]
        assert len(rows) == lists
        for r in rows:
            assert r.on_list == sum(r.dnd_list_id in on[n] for n in numbers)
            assert r.newly_excluded == sum(bool(on[n]) and min(on[n]) == r.dnd_list_id for n in numbers)
