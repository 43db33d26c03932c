"""Distinct-customer estimates stay within 5 % of the exact count (or within 10 for
counts under 1000), per run and over all runs."""

from __future__ import annotations

import pytest

from relaycast.plans import analytics as pa
from tests.conftest import data_root, duck


@pytest.mark.parametrize("folder_name", ["sf0.01", "sf0.1", "odd"])
def test_approx_customers_messaged_error_bound(spark, folder_name):
    folder = f"{data_root()}/{folder_name}"
    got = {r.campaign_run_id: r.customers for r in pa.approx_customers_messaged(spark, folder).collect()}
    exact = dict(duck(folder).execute(
        "select campaign_run_id, count(distinct customer_msisdn) from messages group by rollup(campaign_run_id)")
        .fetchall())
    assert set(got) == set(exact)
    for run, n in exact.items():
        if n >= 1000:
            assert abs(got[run] - n) <= 0.05 * n, (run, got[run], n)
        else:
            assert abs(got[run] - n) <= 10, (run, got[run], n)
