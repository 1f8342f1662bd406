"""Small edge-case tables: hot keys, ties, duplicates, nulls, extreme IDs and boundary timestamps.

All data is synthetic, including the IP addresses and malformed lines.
"""

import math
from datetime import datetime
from random import Random

from tests.support import MIDNIGHT, at, log_line

LOWEST, HIGHEST = -(2**63), 2**63 - 1

# 108001 and 360690 hash to the same bit in the visitor bitmap.
USERS = [1] * 8 + [2, 2, 3, 4, 5, 6, -1, 108001, 360690, LOWEST, HIGHEST]
ITEMS = [10] * 5 + [11, 11, 12, 13, 14, -3, LOWEST, HIGHEST]
URLS = ["/"] * 4 + [
    "/a",
    "/A",
    "/a?x=1",
    "/a#top",
    "?q",
    "/x.PNG",
    "/x.js?v=2",
    "/\uffee",
    "/😀",
]
ADDRESSES = ["192.0.2.1"] * 6 + ["192.0.2.2", "192.0.2.3", "2001:db8::1", "-"]

BAD_BEHAVIOR_LINES = [
    None,
    "",
    " \t\r",
    "1,2,3,pv",
    "1;2;3;pv;100",
    "user,item,category,behavior,time",
    "\ufeff1,2,3,pv,100",
    '"1",2,3,pv,100',
    "12.0,2,3,pv,100",
    "\x7f1,2,3,pv,100",
    "１,2,3,pv,100",
    "9223372036854775808,2,3,pv,100",
    "1,2,2147483648,pv,100",
    "1,2,3,pv,-1",
    "1,2,3,pv,4102444800",
    "1,2,3,pv,1743292800000",
    "1,2,3,pv,",
]
BAD_LOG_LINES = [
    None,
    "",
    "# rotated",
    " 192.0.2.1 - - 30/03/2025:00:00:01 +0000 GET /",
    "192.0.2.1\t-\t-\t30/03/2025:00:00:01\t+0000\tGET\t/",
    "192.0.2.1 - - 32/03/2025:00:00:01 +0000 GET /",
    "192.0.2.1 - - 29/02/2025:00:00:01 +0000 GET /",
    "192.0.2.1 - - 30/3/2025:00:00:01 +0000 GET /",
    "192.0.2.1 - - 30/Mar/2025:00:00:01 +0000 GET /",
    "192.0.2.1 - - 30/03/2025:24:00:00 +0000 GET /",
    "192.0.2.1 - - 30/03/2025:23:59:60 +0000 GET /",
    "192.0.2.1 - - 31/12/1969:23:59:59 +0000 GET /",
    "192.0.2.1 - - 01/01/2100:00:00:00 +0000 GET /",
    "192.0.2.1 - - 30/03/2025:00:00:01 +0000 GET  \r",
]
BAD_ORDER_LINES = [
    None,
    "",
    "1,create,",
    "x,create,,100",
    "\ufeff1,create,,100",
    "1,pay,t,soon",
]


def make_edge_case_tables(seed: int = 0) -> dict[str, list[tuple]]:
    """Generate edge-case rows for every table, keyed by table name."""
    rng = Random(seed)
    return {
        "behavior_lines": _behavior_lines(rng),
        "access_lines": _access_lines(rng),
        "order_file_lines": _order_lines(rng),
        "behavior_events": _behavior_events(rng),
        "marketing_events": _marketing_events(rng),
        "ad_click_events": _ad_clicks(rng),
        "ad_user_labels": [
            (1, True, False),
            (2, False, False),
            (3, None, False),
            (99, True, True),
        ],
        "login_events": _logins(rng),
        "events": _generic_events(rng),
    }


def _random_epoch_second(rng: Random) -> int:
    """Return an epoch second, usually near ``MIDNIGHT`` and otherwise offset by whole minutes."""
    if rng.random() < 0.7:
        return MIDNIGHT + rng.randint(-40, 40)
    return MIDNIGHT + rng.choice([-1440, -60, -30, -10, 2, 30, 60, 90, 1440]) * 60


def _random_timestamp(rng: Random) -> datetime | None:
    if rng.random() < 0.06:
        return rng.choice([None, at(0), at(-1.5), at(-0.000_001)])
    return at(_random_epoch_second(rng) + rng.choice([0, 0, 0, 0.5, 0.000_25]))


def _random_choice_or_null(rng: Random, values: list):
    return None if rng.random() < 0.04 else rng.choice(values)


def _with_duplicates(rng: Random, values: list) -> list:
    return [
        value
        for value in values
        for _ in range(rng.choices([1, 2, 25], [90, 9, 0.5])[0])
    ]


def _add_sequence_numbers(records: list[tuple]) -> list[tuple]:
    """Prepend a non-contiguous ``seq`` and return the rows in reverse arrival order."""
    return [(3 * seq - 50, *row) for seq, row in enumerate(records)][::-1]


def _out_of_order_seconds(rng: Random, count: int) -> list[int]:
    """Return roughly ascending epoch seconds with some late arrivals."""
    seconds = [_random_epoch_second(rng) for _ in range(count)]
    return sorted(
        seconds, key=lambda second: second + rng.choice([0, 0, 0, 3, 50, 200, 5000])
    )


def _make_messages(lines: list[str | None]) -> list[tuple]:
    return _add_sequence_numbers(
        [(at(MIDNIGHT - 4000 + 20.001 * i), line) for i, line in enumerate(lines)]
    )


def _behavior_lines(rng: Random) -> list[tuple]:
    behaviors = ["pv"] * 8 + [" pv\t", "PV", "", "cart", "buy"]
    lines = [
        f"{rng.choice(USERS)},{rng.choice(ITEMS)},7,{rng.choice(behaviors)},{second}"
        + rng.choice(["", "", "\r", ",extra,fields"])
        for second in _out_of_order_seconds(rng, 400)
    ]
    edge_case_lines = ["+001, 10 ,+7,pv,0", "1,10,7,pv,-0", "2,11,-7,pv,4102444799"]
    return _make_messages(
        BAD_BEHAVIOR_LINES + _with_duplicates(rng, lines) + edge_case_lines
    )


def _access_lines(rng: Random) -> list[tuple]:
    offsets = ["+0000"] * 5 + [
        "+0800",
        "-0330",
        "+1800",
        "+1801",
        "+0060",
        "UTC",
        "",
        "+0000 web1",
    ]
    lines = [
        log_line(second, rng.choice(URLS), rng.choice(ADDRESSES)).replace(
            "+0000", rng.choice(offsets)
        )
        + rng.choice(["", "", " \r"])
        for second in [*_out_of_order_seconds(rng, 400), 0, 1800]
    ]
    return _make_messages(_with_duplicates(rng, lines) + BAD_LOG_LINES)


def _order_lines(rng: Random) -> list[tuple]:
    order_ids = [1] * 20 + [LOWEST, HIGHEST, *range(2, 40)]
    event_types = ["create"] * 4 + ["pay"] * 3 + [" pay ", "PAY", "modify", ""]
    lines = [
        f"{rng.choice(order_ids)},{rng.choice(event_types)},"
        f"{rng.choice(['', 'shared', 'shared', f't{i}', f't{i}'])},{second}"
        for i, second in enumerate([*_out_of_order_seconds(rng, 300), 0, 0])
    ]
    file_names = ["a.txt"] * 3 + ["A.txt", "b c.txt", "", "ü/%41.txt"]
    file_lines = [
        (rng.choice(file_names), line) for line in _with_duplicates(rng, lines)
    ]
    return _add_sequence_numbers(
        file_lines + [("broken.txt", line) for line in BAD_ORDER_LINES]
    )


def _behavior_events(rng: Random) -> list[tuple]:
    behaviors = ["pv"] * 8 + ["cart"] * 3 + ["buy", "fav", "pv ", "PV", ""]
    events = [
        tuple(
            _random_choice_or_null(rng, values)
            for values in (USERS, ITEMS, [7, 7, 8, -1], behaviors)
        )
        + (_random_timestamp(rng),)
        for _ in range(600)
    ]
    return_visits = [
        (rng.choice(USERS), 10, 7, "pv", at(MIDNIGHT - 86_400 * n)) for n in range(20)
    ]
    return _with_duplicates(rng, events) + return_visits


def _marketing_events(rng: Random) -> list[tuple]:
    users = ["0"] * 15 + ["", "a", "A", *map(str, range(1, 30))]
    behaviors = ["click"] * 5 + [
        "download",
        "download",
        "install",
        "uninstall",
        "Uninstall",
    ]
    channels = ["store", "store", "store ", "mail", "", "a", "\uffee", "😀"]
    events = [
        (
            *(
                _random_choice_or_null(rng, values)
                for values in (users, behaviors, channels)
            ),
            _random_timestamp(rng),
        )
        for _ in range(300)
    ]
    return _with_duplicates(rng, events)


def _ad_clicks(rng: Random) -> list[tuple]:
    def make_click(user_id, ad_id, ts):
        return (
            user_id,
            ad_id,
            _random_choice_or_null(rng, ["北", "北 ", "南", ""]),
            _random_choice_or_null(rng, ["城", ""]),
            ts,
        )

    clicks = [
        make_click(
            _random_choice_or_null(rng, USERS),
            _random_choice_or_null(rng, [5, 6]),
            _random_timestamp(rng),
        )
        for _ in range(200)
    ]
    clicks += [make_click(1, 5, _random_timestamp(rng)) for _ in range(330)]
    clicks += [
        make_click(70 + extra, 5, at(MIDNIGHT))
        for extra in (0, 1)
        for _ in range(100 + extra)
    ]
    rng.shuffle(clicks)
    return _add_sequence_numbers(clicks)


def _logins(rng: Random) -> list[tuple]:
    outcomes = ["fail"] * 9 + ["success"] * 3 + ["FAIL", "fail "]
    attempts = [
        tuple(
            _random_choice_or_null(rng, values)
            for values in (USERS, [*ADDRESSES, ""], outcomes)
        )
        + (_random_timestamp(rng),)
        for _ in range(600)
    ]
    shared_ip_chain = [
        (100 + n + offset, f"198.51.100.{n}", "fail", None)
        for n in range(20)
        for offset in (0, 1)
    ]
    return _add_sequence_numbers(
        _with_duplicates(rng, attempts)
        + shared_ip_chain
        + [(200, "203.0.113.9", "fail", None)]
    )


def _generic_events(rng: Random) -> list[tuple]:
    events = [
        (
            n % 50,
            _random_timestamp(rng),
            1,
            _random_choice_or_null(rng, ["view", "View"]),
            _random_choice_or_null(rng, [0.25, -3]),
        )
        for n in range(100)
    ]
    edge_cases = {"nan": [math.nan, 1.0], "infinite": [math.inf, 1.0], "none": [None]}
    events += [
        (0, at(MIDNIGHT), 1, event_type, value)
        for event_type in edge_cases
        for value in edge_cases[event_type]
    ]
    return [(*event, "{}") for event in events]
