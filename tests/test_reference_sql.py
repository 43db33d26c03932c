"""Each job equals its reference SQL, evaluated by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from relaycast.plans import analytics as pa
from relaycast.plans import audience as pu
from relaycast.plans import audits as pt
from relaycast.plans import customers as pc
from relaycast.plans import delivery as pd_
from relaycast.plans import ingest as pi
from relaycast.plans import operations as po
from relaycast.plans import publishing as pp
from relaycast.plans import quality as pq
from tests.conftest import assert_same_rows, duck

CASES = [
    (pa.run_core_metrics, pa.RUN_CORE_METRICS_SQL),
    (pa.message_status_counts, pa.MESSAGE_STATUS_COUNTS_SQL),
    (pa.channel_status_breakdown, pa.CHANNEL_STATUS_BREAKDOWN_SQL),
    (pa.zone_status_breakdown, pa.ZONE_STATUS_BREAKDOWN_SQL),
    (pa.demographic_status_breakdown, pa.DEMOGRAPHIC_STATUS_BREAKDOWN_SQL),
    (pa.chat_session_decode, pa.CHAT_SESSION_DECODE_SQL),
    (pa.chat_engagement_per_user, pa.CHAT_ENGAGEMENT_PER_USER_SQL),
    (pa.chat_engagement_summary, pa.CHAT_ENGAGEMENT_SUMMARY_SQL),
    (pa.active_days_histogram, pa.ACTIVE_DAYS_HISTOGRAM_SQL),
    (pa.provider_engagement, pa.PROVIDER_ENGAGEMENT_SQL),
    (pa.subscription_conversion, pa.SUBSCRIPTION_CONVERSION_SQL),
    (pa.status_pivot_report, pa.STATUS_PIVOT_REPORT_SQL),
    (pa.campaign_summary, pa.CAMPAIGN_SUMMARY_SQL),
    (pd_.classify_gateway_response, pd_.CLASSIFY_GATEWAY_RESPONSE_SQL),
    (pd_.apply_attempt_outcomes, pd_.APPLY_ATTEMPT_OUTCOMES_SQL),
    (pd_.due_retries, pd_.DUE_RETRIES_SQL),
    (pd_.run_completion, pd_.RUN_COMPLETION_SQL),
    (pd_.stop_run, pd_.STOP_RUN_SQL),
    (pd_.pause_run, pd_.PAUSE_RUN_SQL),
    (pd_.resume_paused_runs, pd_.RESUME_PAUSED_RUNS_SQL),
    (pd_.manual_retry, pd_.MANUAL_RETRY_SQL),
    (pd_.claimable_messages, pd_.CLAIMABLE_MESSAGES_SQL),
    (pd_.run_status_summary, pd_.RUN_STATUS_SUMMARY_SQL),
    (pd_.run_transition_guard, pd_.RUN_TRANSITION_GUARD_SQL),
    (pd_.materialize_run_messages, pd_.MATERIALIZE_RUN_MESSAGES_SQL),
    (pd_.dead_letter_messages, pd_.DEAD_LETTER_MESSAGES_SQL),
    (pp.retry_effectiveness, pp.RETRY_EFFECTIVENESS_SQL),
    (pi.landing_inventory, pi.LANDING_INVENTORY_SQL),
    (pi.duplicate_file_detection, pi.DUPLICATE_FILE_DETECTION_SQL),
    (pu.eligibility_funnel, pu.ELIGIBILITY_FUNNEL_SQL),
    (pu.eligible_by_zone, pu.ELIGIBLE_BY_ZONE_SQL),
    (pu.candidate_exclusion_reasons, pu.CANDIDATE_EXCLUSION_REASONS_SQL),
    (pu.dnd_membership, pu.DND_MEMBERSHIP_SQL),
    (pu.dnd_list_sizes, pu.DND_LIST_SIZES_SQL),
    (pu.zone_quota_resolution, pu.ZONE_QUOTA_RESOLUTION_SQL),
    (pu.generate_run_audience, pu.GENERATE_RUN_AUDIENCE_SQL),
    (pu.rotation_cursor_advance, pu.ROTATION_CURSOR_ADVANCE_SQL),
    (pq.normalize_msisdn, pq.NORMALIZE_MSISDN_SQL),
    (pq.subscriber_feed_profile, pq.SUBSCRIBER_FEED_PROFILE_SQL),
    (pq.schema_invariant_report, pq.SCHEMA_INVARIANT_REPORT_SQL),
    (pq.cooldown_refresh, pq.COOLDOWN_REFRESH_SQL),
    (pq.subscription_sync, pq.SUBSCRIPTION_SYNC_SQL),
    (pq.latest_runs, pq.LATEST_RUNS_SQL),
    (pq.audience_export_pages, pq.AUDIENCE_EXPORT_PAGES_SQL),
    (pq.message_listing_pages, pq.MESSAGE_LISTING_PAGES_SQL),
    (pq.current_base_versions, pq.CURRENT_BASE_VERSIONS_SQL),
    (pq.audience_snapshot_header, pq.AUDIENCE_SNAPSHOT_HEADER_SQL),
    (pq.trailing_throughput, pq.TRAILING_THROUGHPUT_SQL),
    (pq.pacing_audit, pq.PACING_AUDIT_SQL),
    (pq.pacing_plan, pq.PACING_PLAN_SQL),
    (pt.base_version_changes, pt.BASE_VERSION_CHANGES_SQL),
    (pt.contact_compliance_audit, pt.CONTACT_COMPLIANCE_AUDIT_SQL),
    (pt.message_state_reconciliation, pt.MESSAGE_STATE_RECONCILIATION_SQL),
    (pt.pacing_plan_by_priority, pt.PACING_PLAN_BY_PRIORITY_SQL),
    (pc.customer_contact_profile, pc.CUSTOMER_CONTACT_PROFILE_SQL),
    (pc.engagement_attribution, pc.ENGAGEMENT_ATTRIBUTION_SQL),
    (po.materialize_run_messages, pd_.MATERIALIZE_RUN_MESSAGES_SQL),
    (po.apply_attempt_outcomes, pd_.APPLY_ATTEMPT_OUTCOMES_SQL),
    (po.due_retries, pd_.DUE_RETRIES_SQL),
    (po.manual_retry, pd_.MANUAL_RETRY_SQL),
    (po.run_completion, pd_.RUN_COMPLETION_SQL),
    (po.stop_run, pd_.STOP_RUN_SQL),
    (po.pause_run, pd_.PAUSE_RUN_SQL),
    (po.resume_paused_runs, pd_.RESUME_PAUSED_RUNS_SQL),
    (po.subscription_sync, pq.SUBSCRIPTION_SYNC_SQL),
    (po.cooldown_refresh, pq.COOLDOWN_REFRESH_SQL),
    (pq.campaign_config_validation, pq.CAMPAIGN_CONFIG_VALIDATION_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[f"{c[0].__module__}.{c[0].__name__}" for c in CASES])
@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
def test_job_matches_reference_sql(spark, job, sql, folder_name):
    from tests.conftest import data_root

    folder = f"{data_root()}/{folder_name}"
    actual = job(spark, folder)
    expected = duck(folder).execute(sql)
    names = [d[0] for d in expected.description]
    assert actual.columns == names
    assert_same_rows(actual.collect(), expected.fetchall())
