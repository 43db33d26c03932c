"""Gateway-response classification, retry backoff and topic naming."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from relaycast.functions.text import strip_ws

SENT = "SENT"
FAILED_PERMANENT = "FAILED_PERMANENT"
FAILED_TRANSIENT = "FAILED_TRANSIENT"
FAILED_UNCONFIRMED = "FAILED_UNCONFIRMED"

# HTTP statuses of the SMS gateway and what they mean for a submission.
ACCEPTED_HTTP = (200, 202)
PERMANENT_HTTP = (400, 401, 403, 404)
TRANSIENT_HTTP = (500, 503)

# Message statuses.
TERMINAL_STATUSES = ("SENT", "DEAD", "FAILED_UNCONFIRMED", "CANCELLED")
PENDING_STATUSES = ("CREATED", "QUEUED", "SUBMITTING", "RETRYING")
ALL_STATUSES = ("CREATED", "QUEUED", "SUBMITTING", "SENT", "FAILED", "RETRYING", "DEAD",
                "FAILED_UNCONFIRMED", "CANCELLED")
CHANNELS = ("SMS", "IVR", "DOCTOR")

DISPATCH_TOPIC_PREFIX = "campaign.dispatch."
DEFAULT_MAX_ATTEMPTS = 5
BACKOFF_BASE_SECONDS = 30
BACKOFF_CAP_SECONDS = 300


def dispatch_outcome(http_status: Column, response_body: Column) -> Column:
    """SENT / FAILED_PERMANENT / FAILED_TRANSIENT / FAILED_UNCONFIRMED for one attempt.

    A 200/202 counts as sent only when the body starts with ``0:`` (accepted for
    delivery); any other body, or no response at all, is unconfirmed and never retried.
    """
    accepted_body = F.coalesce(strip_ws(response_body).startswith("0:"), F.lit(False))
    return (
        F.when(http_status.isNull(), F.lit(FAILED_UNCONFIRMED))
        .when(http_status.isin(*ACCEPTED_HTTP),
              F.when(accepted_body, F.lit(SENT)).otherwise(F.lit(FAILED_UNCONFIRMED)))
        .when(http_status.isin(*PERMANENT_HTTP), F.lit(FAILED_PERMANENT))
        .when(http_status.isin(*TRANSIENT_HTTP), F.lit(FAILED_TRANSIENT))
        .otherwise(F.lit(FAILED_UNCONFIRMED))
    )


def audit_outcome(outcome: Column) -> Column:
    """Coarse outcome kept in the attempt log: SENT, FAILED or AMBIGUOUS."""
    return (
        F.when(outcome == SENT, F.lit("SENT"))
        .when(outcome.isin(FAILED_PERMANENT, FAILED_TRANSIENT), F.lit("FAILED"))
        .when(outcome == FAILED_UNCONFIRMED, F.lit("AMBIGUOUS"))
    )


def backoff_seconds(attempt_number: Column) -> Column:
    """least(30 * 2^(n-1), 300) seconds before retry n+1."""
    exp = F.greatest(attempt_number - 1, F.lit(0))
    return F.least(F.lit(BACKOFF_BASE_SECONDS) * F.pow(F.lit(2.0), exp), F.lit(float(BACKOFF_CAP_SECONDS)))


def add_seconds(ts: Column, seconds: Column) -> Column:
    return F.timestamp_micros(F.unix_micros(ts) + (seconds * 1_000_000).cast("long"))


def channel_limit(channel: Column, limits: dict[str, int], default: int | None = None) -> Column:
    """Look up a per-channel setting from a small literal mapping."""
    expr = None
    for name, value in limits.items():
        expr = (F.when(channel == name, F.lit(value)) if expr is None
                else expr.when(channel == name, F.lit(value)))
    if default is not None:
        expr = expr.otherwise(F.lit(default))
    return expr


def dispatch_topic(channel: Column) -> Column:
    return F.concat(F.lit(DISPATCH_TOPIC_PREFIX), F.lower(channel))


def dead_letter_topic(channel: Column) -> Column:
    return F.concat(dispatch_topic(channel), F.lit(".dlq"))
