"""Boundary tests for two-step patterns, the daily click quota, funnels and sessions."""

from collections import Counter

import pytest

from clickweir.plans.ads.quota import blacklist, build_click_quota
from clickweir.plans.audience.visits import visits
from clickweir.plans.carts.conversion import compute_item_funnels
from clickweir.plans.logins.pairs import failure_pairs
from clickweir.plans.orders.payments import payment, payment_status
from clickweir.sources.tables import BEHAVIOR_EVENTS
from tests.support import at, make_login_attempts, make_dataframe, rows

FAILURE_PAIR_CASES = {
    "F0 F500": [(0, 500)],
    "F0 F500 F1000": [(0, 500), (500, 1000)],
    "F0 S500 F1000": [],
    "F0 F2000": [],
    "F0 F0 F1999": [(0, 0), (0, 1999)],
    "F0 F60000 F60500": [(60000, 60500)],
}
PAYMENT_CASES = {
    "create@0 modify@1 pay@14": [14],
    "create@0 pay@15": [None],
    "create@0 pay@3 pay@4": [3],
    "create@0 create@5 pay@10": [10, 10],
    "pay@0 create@0": [None],
    "create@0 pay@0": [0],
    "pay@0": [],
}
FUNNEL_CASES = {
    "pv@0 cart@0 buy@0": (1, 1, 1),
    "pv@0 buy@1 cart@2": (1, 1, 0),
    "cart@0 pv@1 buy@2": (1, 0, 0),
    "pv@0 cart@1 buy@86400": (1, 1, 0),
    "pv@0 pv@1 cart@1 buy@86400": (1, 1, 1),
    "pv@0 cart@1 pv@2 buy@86401": (1, 1, 0),
}


def steps(event_spec: str):
    pairs = (step.split("@") for step in event_spec.split())
    return [(event_type, at(int(second))) for event_type, second in pairs]


def test_failure_pairs_are_consecutive_and_under_two_seconds_apart(spark):
    actual_df = failure_pairs(make_login_attempts(spark, FAILURE_PAIR_CASES)).select(
        "user_id", "first_ts", "second_ts"
    )
    assert rows(actual_df) == [
        (user, at(first_ms / 1000), at(second_ms / 1000))
        for user, pairs in enumerate(FAILURE_PAIR_CASES.values())
        for first_ms, second_ms in pairs
    ]


def test_each_create_event_matches_next_payment_within_timeout(spark):
    events = [
        (order_id, *step, "tx")
        for order_id, event_spec in enumerate(PAYMENT_CASES)
        for step in steps(event_spec)
    ]
    schema = (
        "seq bigint, order_id bigint, event_type string, ts timestamp, tx_id string"
    )
    events_df = make_dataframe(
        spark, schema, [(seq, *event) for seq, event in enumerate(events)]
    )
    assert rows(
        payment_status(payment().outcomes(events_df)).select(
            "order_id", "pay_ts", "msg"
        )
    ) == [
        (
            (order_id, None, "timeout")
            if second is None
            else (order_id, at(second), "payed success")
        )
        for order_id, payment_times in enumerate(PAYMENT_CASES.values())
        for second in payment_times
    ]


@pytest.fixture
def clicks(spark):
    events = (
        [(1, 1, 5)] * 100
        + [(2, 1, 86_399)] * 150
        + [(2, 1, 86_400), (2, 2, 9), (None, 1, 9)]
    )
    records = [
        (seq, user, ad, at(second)) for seq, (user, ad, second) in enumerate(events)
    ]
    return make_dataframe(
        spark, "seq bigint, user_id bigint, ad_id bigint, ts timestamp", records
    )


def test_quota_is_per_ad_and_resets_at_midnight(clicks):
    assert Counter(
        rows(build_click_quota().tag(clicks).select("user_id", "status"))
    ) == {
        (1, "pass"): 100,
        (2, "pass"): 102,
        (2, "alert"): 1,
        (2, "drop"): 49,
        (None, "invalid"): 1,
    }


def test_only_first_click_over_limit_emits_warning(clicks):
    assert rows(blacklist(clicks)) == [(2, 1, at(86_399), 200, "点击超过每日上限100")]
    assert rows(blacklist(clicks, limit=0).select("seq")) == [
        (0,),
        (100,),
        (250,),
        (251,),
    ]


def test_funnel_starts_at_any_view_and_requires_ordered_steps(spark):
    events = [
        (1, item, 7, *step)
        for item, event_spec in enumerate(FUNNEL_CASES)
        for step in steps(event_spec)
    ]
    actual_df = compute_item_funnels(
        make_dataframe(spark, BEHAVIOR_EVENTS.schema, events)
    )
    assert rows(actual_df) == [
        (item, *counts) for item, counts in enumerate(FUNNEL_CASES.values())
    ]


def test_gap_of_exactly_thirty_minutes_does_not_end_session(spark):
    events = [(1, 5, 7, *step) for step in steps("pv@0 pv@0 cart@1800 buy@3601")]
    assert rows(visits(make_dataframe(spark, BEHAVIOR_EVENTS.schema, events))) == [
        (1, at(0), at(1800), 3, 2, 1, 0, 1),
        (1, at(3601), at(3601), 1, 0, 0, 1, 1),
    ]
