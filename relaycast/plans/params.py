"""Reporting parameters used by the standard jobs (all times UTC)."""

ANALYTICS_AS_OF = "2026-12-01 00:00:00+00:00"  # end of the reporting period
ELIGIBILITY_AS_OF = "2026-10-15 00:00:00+00:00"  # audience planning date
RETRY_AS_OF = "2026-11-20 00:00:00+00:00"  # retry scheduler clock
PACING_START = "2026-12-01 00:00:00+00:00"  # start of the next send window
SYNC_PRODUCT = "CARE"                        # product whose subscribers are synced
SYNC_TIME = "2026-12-01 00:00:00+00:00"
CONVERSION_PRODUCT = "CARE"
# Active staff numbers notified on runs that ask for staff copies.
STAFF_NUMBERS = ("255800000101", "255800000102", "255800000103", "255800000104")
# Operator retry requests: every message whose id is a multiple of this.
MANUAL_RETRY_EVERY = 50
# Message listing filter (None lists all statuses).
LISTING_STATUS = "RETRYING"
PAGE_SIZE = 1000
LATEST_RUNS = 200
