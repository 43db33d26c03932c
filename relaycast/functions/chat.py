"""Decoding chat-log rows: session ids carry the customer number and the chat day."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A usable session id: digits of the number, then day, month and year.
SESSION_ID_PATTERN = r"\A[0-9]{9,15}-[0-9]{2}-[0-9]{2}-[0-9]{4}\z"


def session_well_formed(session_id: Column) -> Column:
    return F.coalesce(session_id.rlike(SESSION_ID_PATTERN), F.lit(False))


def session_msisdn(session_id: Column) -> Column:
    return F.when(session_well_formed(session_id), F.substring_index(session_id, "-", 1))


def session_day(session_id: Column) -> Column:
    """Chat day from the session id; null when malformed or not a real calendar date."""
    parts = F.split(session_id, "-")
    iso = F.concat_ws("-", F.get(parts, 3), F.get(parts, 2), F.get(parts, 1))
    return F.when(session_well_formed(session_id), F.try_to_date(iso, "yyyy-MM-dd"))


def message_type(message: Column) -> Column:
    """Top-level ``type`` of a JSON chat message (null when the text is not a JSON object)."""
    return F.get_json_object(message, "$.type")


def is_human(message: Column) -> Column:
    """Whether the text is valid JSON of type ``human``; path lookups alone also accept text that only resembles it."""
    return F.coalesce((message_type(message) == F.lit("human")) & F.try_parse_json(message).isNotNull(), F.lit(False))
