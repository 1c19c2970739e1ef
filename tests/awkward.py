"""Generate a small synthetic dataset that consists mostly of edge cases.

The data is skewed: one ICAO address accounts for a third of the events. Values are coarse-grained,
so ties and exact threshold values are common. Timestamps cross midnight, the first contact times
predate the Unix epoch, and positions cover a pole, the equator and both sides of the antimeridian.
"""

import random
from pathlib import Path

from tests.builders import MIDNIGHT, archive, message, make_poll, state
from wakeline.schema import FLIGHT_DEFAULTS
from wakeline.sources.feeds import (
    FLIGHT_EVENTS,
    POLL_RESPONSES,
    STORED_FLIGHTS,
    TOPIC_MESSAGES,
    Feed,
)

# The last two sort differently by code point than by UTF-16 code unit.
_ADDRESSES = ["000000"] * 4 + [
    None,
    "",
    "abc12c",
    "ABC12C",
    "abc12c ",
    "~00beef",
    "\uffe0",
    "𝔞",
]
_CALLSIGNS = [
    "WKL1    ",
    "wkl1",
    " WKL2",
    "",
    "    ",
    "straße",
    "STRASSE",
    'A"\\\t' * 300,
]
_COUNTRIES = [
    "",
    " ",
    "Unknown",
    "Aland",
    "aland",
    "Aland ",
    "C\u00f4te",
    "Co\u0302te",
    "青, 国",
]
_POSITIONS = [
    (0, 0.375),
    (0, 0.5),
    (10.0, 179.99),
    (10.0, -179.99),
    (89.99, 20.0),
    (89.99, -160.0),
]

# Intentionally malformed or unusual message payloads.
_MALFORMED_PAYLOADS = [
    None,
    b"",
    b"{}",
    b"null",
    b"[1]",
    b"\xff\xfe",
    b'{"icao24": "abc12c", "last_con',
    b"{'icao24': 'abc12c'}",
    b'{"icao24": "abc12c", "velocity": NaN}',
    b'{"icao24": "abc12c", "last_contact": "5"}',
    b'{"icao24": 12}',
    b' {"ICAO24": "x", "icao24": "abc12c", "extra": {"icao24": 1}, "velocity": 7}',
]


def write_edge_case_data(data_dir: Path, size: int = 1500, seed: int = 1) -> None:
    rng = random.Random(seed)

    def write_feed(feed: Feed, rows: list[dict], n_duplicates: int = 0) -> None:
        records = [
            {feed.order: 2**40 + 3 * index, **row} for index, row in enumerate(rows)
        ]
        records += rng.choices(records, k=n_duplicates)
        rng.shuffle(records)
        archive(data_dir, feed, records)

    events = _generate_events(rng, size)
    for event, pre_epoch_time in zip(events, (-100, -90, -1)):
        event["last_contact"] = pre_epoch_time
    write_feed(FLIGHT_EVENTS, events)
    write_feed(
        STORED_FLIGHTS,
        _to_stored_flights(events[::3] + _generate_events(rng, size // 2)),
        n_duplicates=50,
    )
    write_feed(TOPIC_MESSAGES, [_make_message(rng, event) for event in events])
    write_feed(POLL_RESPONSES, _generate_polls(rng, events), n_duplicates=15)


def _generate_events(rng: random.Random, size: int) -> list[dict]:
    timestamp = MIDNIGHT - 3000
    latest_reports = {}
    events = []
    for _ in range(size):
        timestamp += rng.choices(
            [0, 1, 2, 5, 30, 300, 1800], [300, 300, 200, 100, 10, 5, 2]
        )[0]
        address = rng.choice(_ADDRESSES)
        latest_reports[address] = _generate_next_report(
            rng, latest_reports.get(address), timestamp
        )
        event = {
            name: value
            for name, value in latest_reports[address].items()
            if rng.random() > 0.05
        }
        event["icao24"] = address
        if events and rng.random() < 0.1:
            event = rng.choice(events[-20:] if rng.random() < 0.8 else events)
        events.append({**event, "at": timestamp + timestamp % 2 / 1e6})
    return events


def _generate_next_report(
    rng: random.Random, previous: dict | None, timestamp: int
) -> dict:
    def keep_or_resample(name: str, choices: list, resample_prob: float):
        return (
            previous[name]
            if previous and rng.random() > resample_prob
            else rng.choice(choices)
        )

    contact_time = (
        timestamp - rng.choices([0, 1, 5, 6, 65, 2400, -2], [70, 10, 5, 5, 4, 2, 4])[0]
    )
    latitude, longitude = base_position = keep_or_resample("place", _POSITIONS, 0.15)
    previous_track = previous["true_track"] if previous else 0
    return {
        "place": base_position,
        "callsign": keep_or_resample("callsign", _CALLSIGNS, 0.01),
        "origin_country": keep_or_resample("origin_country", _COUNTRIES, 0.05),
        "time_position": keep_or_resample(
            "time_position", [contact_time] * 8 + [contact_time + 1], 0.85
        ),
        "last_contact": contact_time,
        "latitude": latitude + rng.randint(-2, 2) / 128,
        "longitude": longitude + rng.randint(-2, 2) / 128,
        "baro_altitude": keep_or_resample(
            "baro_altitude", [-30, 0, 30, 250, 300, 312.5, 9e6], 0.6
        ),
        "on_ground": keep_or_resample("on_ground", [False, False, True], 0.15),
        "velocity": rng.choice([0.0, 120.5, 400.0, 2400.0, -1.0]),
        "true_track": rng.choices(
            [(previous_track + 45.5) % 360, 360, 180, -1], [30, 1, 1, 1]
        )[0],
        "vertical_rate": rng.choice([0.0, -0.0, 5.9, 6.0, -6.0, 150.0]),
    }


def _to_stored_flights(events: list[dict]) -> list[dict]:
    return [
        {**FLIGHT_DEFAULTS, **event} for event in events if event["icao24"] is not None
    ]


def _make_message(rng: random.Random, event: dict) -> dict:
    row = message(event)
    if rng.random() < 0.1:
        row["msg_value"] = rng.choice(_MALFORMED_PAYLOADS)
    if rng.random() < 0.05:
        row["msg_key"] = rng.choice([None, b"other"])
    return row


def _generate_polls(rng: random.Random, events: list[dict]) -> list[dict]:
    def sample_states(count: int) -> list:
        squawks = [None, "1200", "7500", "7700", 7600]
        return [
            state(event, rng.choice(squawks)) for event in rng.sample(events, count)
        ]

    (valid,) = sample_states(1)
    mistyped_states = [
        [5, *valid[1:]],
        [*valid[:7], "9", *valid[8:]],
        [*valid[:3], 5.0, *valid[4:]],
    ]
    malformed_states = [
        valid[:11],
        valid[:12],
        None,
        "text",
        {"a": 1},
        *mistyped_states,
    ]
    polls = [
        make_poll(sample_states(count)) for count in (1, 5, 30, 199, 200, 201, 260)
    ]
    polls += [
        make_poll([*sample_states(index), malformed, *sample_states(3)])
        for malformed in malformed_states
        for index in (0, 4)
    ]
    polls += [
        make_poll([*sample_states(index), None, *sample_states(3)])
        for index in (199, 200)
    ]
    polls += [make_poll(states) for states in (None, [], "none", {"a": []}, 0)]
    polls += [
        make_poll(sample_states(2), http_status=status)
        for status in (None, 304, 399, 400, 503)
    ]
    # Intentionally malformed response bodies.
    valid_body = make_poll(sample_states(2))["body"]
    bodies = [
        None,
        "",
        "{}",
        "[]",
        "null",
        "<html>",
        valid_body[:-1],
        valid_body + "}",
        valid_body + " more",
    ]
    bodies += [
        valid_body + ',"x":1',
        valid_body.replace("], [", '], {"a": 1, "a": 2}, ['),
    ]
    polls += [make_poll(None, body=body) for body in bodies]
    rng.shuffle(polls)
    return [
        {**row, "at": MIDNIGHT - 3000 + 150.5 * index}
        for index, row in enumerate(polls)
    ]
