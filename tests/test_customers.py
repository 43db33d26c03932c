"""Which message a response is credited to, against a search over all messages."""

from __future__ import annotations

import datetime as dt
import random

from relaycast.operators import customers

NOON = dt.datetime(2026, 10, 1, 12)


def test_credit_matches_a_search_over_all_messages(spark):
    # Made-up rows over four days: equal times, a busy customer, missing numbers and times.
    draw = random.Random(3)
    numbers = ["255700000001"] * 6 + ["255700000002", "255700000003"]

    def moment():
        return NOON + dt.timedelta(hours=6 * draw.randrange(16))

    messages = [(i, draw.randrange(3), draw.choice(numbers), "SMS", draw.choice(["SENT", "SENT", "DEAD"]), moment()) for i in range(60)]
    audience = [(run, number, run != 2) for run in range(3) for number in set(numbers) if number != "255700000003"]
    events = [(i, draw.choice([*numbers, None]), draw.choice([moment(), moment(), None])) for i in range(80)]
    found = customers.attribute_responses(
        spark.createDataFrame(messages, "message_id long, campaign_run_id long, customer_msisdn string, channel string, status string, "
                                        "updated_at timestamp"),
        spark.createDataFrame(audience, "campaign_run_id long, customer_msisdn string, eligible boolean"),
        spark.createDataFrame([(1, "255700000001-01-10-2026", '{"type":"human"}', None)],
                              "id long, session_id string, message string, created_at timestamp"),
        spark.createDataFrame(events, "activity_id long, customer_msisdn string, occurred_at timestamp")).collect()
    credited = {(r.source, r.response_id): r.message_id for r in found}
    assert len(found) == len(credited) == 81 and credited.pop(("CHAT", 1)) is None
    able = {(run, number) for run, number, eligible in audience if eligible}
    for i, number, at in events:
        before = [(m[5], -m[0]) for m in messages
                  if at and m[2] == number and m[4] == "SENT" and (m[1], number) in able and m[5] <= at]
        assert credited["PROVIDER", i] == (-max(before)[1] if before else None)
    assert sum(m is not None for m in credited.values()) > 20
