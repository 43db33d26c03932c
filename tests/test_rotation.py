"""Multi-run rotations against a brute-force replay: pools from DuckDB (as of each run
date), cursors walked run by run in plain Python."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from relaycast.operators.ranking import prefix_bucket_slice
from relaycast.plans import audience as pu
from tests.conftest import data_root, duck

POOLS_SQL = """
select r.campaign_id, r.campaign_run_id, r.run_date, b.territory as zone, b.customer_msisdn
from campaign_runs r join base_members b on b.base_version_id = r.base_version_id
where b.territory is not null
  and not exists (select 1 from dnd_records d where d.customer_msisdn = b.customer_msisdn and d.is_active)
  and not exists (select 1 from subscription_state s where s.customer_msisdn = b.customer_msisdn
                  and s.is_subscribed and list_contains(r.product_exclusion_codes, s.product_code))
  and not exists (select 1 from cooldowns k where k.customer_msisdn = b.customer_msisdn
                  and k.campaign_category = r.cooldown_category
                  and k.cooldown_until > cast(r.run_date as timestamp) at time zone 'UTC')
"""


def _inputs(folder):
    con = duck(folder)
    pools = defaultdict(list)
    runs = {}
    for campaign, run, day, zone, msisdn in con.execute(POOLS_SQL).fetchall():
        pools[(run, zone)].append(msisdn)
    for run, campaign, day in con.execute("select campaign_run_id, campaign_id, run_date from campaign_runs").fetchall():
        runs[run] = (campaign, day)
    quotas = defaultdict(dict)
    for run, zone, quota in con.execute(pu.ZONE_QUOTA_RESOLUTION_SQL).fetchall():
        quotas[run][zone] = quota
    for k in pools:
        pools[k].sort()
    return runs, pools, quotas


def _walk(runs, pools, quotas, key_based):
    expected = set()
    cursors = {}
    for run in sorted(runs, key=lambda r: (runs[r][1], r)):
        campaign = runs[run][0]
        for zone, quota in quotas.get(run, {}).items():
            pool = pools.get((run, zone), [])
            pos, cycle = cursors.get((campaign, zone), (None if key_based else 0, 1))
            if key_based:
                start = sum(1 for m in pool if pos is not None and m <= pos)
            else:
                start = pos
            if start >= len(pool):
                start, cycle = 0, cycle + 1
            taken = pool[start:start + quota]
            for m in taken:
                expected.add((run, m, zone, cycle))
            if key_based:
                cursors[(campaign, zone)] = (taken[-1] if taken else pos, cycle)
            else:
                cursors[(campaign, zone)] = (min(start + quota, len(pool)), cycle)
    return expected


@pytest.mark.parametrize("key_based", [False, True], ids=["offset_cursor", "key_cursor"])
def test_multi_run_rotation_matches_brute_force(spark, key_based):
    folder = f"{data_root()}/sf0.01"
    job = pu.key_based_rotation if key_based else pu.multi_run_rotation
    actual = {tuple(r) for r in job(spark, folder).collect()}
    assert actual == _walk(*_inputs(folder), key_based=key_based)


def test_offset_rotation_never_repeats_within_a_cycle(spark):
    folder = f"{data_root()}/sf0.01"
    rows = pu.multi_run_rotation(spark, folder).collect()
    runs, pools, _ = _inputs(folder)
    seen = defaultdict(set)
    for run, msisdn, zone, cycle in rows:
        key = (runs[run][0], zone, cycle, tuple(pools[(run, zone)]))
        assert msisdn not in seen[key]
        seen[key].add(msisdn)


def _shuffled_rows(df):
    """Collects ``df``; rows that its run wrote to shuffles."""
    df.collect()

    def count(plan):
        kind = plan.getClass().getSimpleName()
        if kind == "AdaptiveSparkPlanExec":
            return count(plan.executedPlan())
        if kind.endswith("QueryStageExec"):
            return count(plan.plan())
        own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
        return own + sum(count(plan.children().apply(i)) for i in range(plan.children().size()))

    return count(df._jdf.queryExecution().executedPlan())


def test_slice_moves_only_the_numbers_around_it(spark):
    numbers = [(f"25570{i:07d}",) for i in range(0, 400000, 20)]
    pool = spark.createDataFrame(numbers, "customer_msisdn string").withColumn("zone", F.lit("Z"))
    bounds = spark.createDataFrame([("Z", 1, 7000, 7010)], "zone string, run long, lo long, hi long")
    taken = prefix_bucket_slice(pool, ["zone"], "customer_msisdn", bounds, ["run"])
    assert _shuffled_rows(taken) < 5000  # the pool has 20,000 numbers in 40 buckets
    assert sorted(r.customer_msisdn for r in taken.collect()) == [n for n, in numbers[7000:7010]]
