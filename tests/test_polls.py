"""Test the producer and the poll archive. The malformed polls here are deliberately synthetic."""

import json

import pytest

from tests.builders import (
    MIDNIGHT,
    archive,
    make_df,
    make_event,
    make_poll,
    state,
    values,
)
from wakeline.plans.polls import (
    backfill_events,
    find_emergencies,
    publish_polls,
    parse_polls,
)
from wakeline.schema import EVENT_FIELDS
from wakeline.sources.feeds import POLL_RESPONSES

EVENT = {
    "icao24": "4b1a2c",
    "callsign": "WKL42   ",
    "origin_country": "Île d'Or",
    "time_position": MIDNIGHT,
    "last_contact": MIDNIGHT + 3,
    "longitude": -179.9998,
    "latitude": 1e-05,
    "baro_altitude": 9144.0,
    "on_ground": False,
    "velocity": 231,
    "true_track": 0.1 + 0.2,
    "vertical_rate": None,
}
STATE = state(EVENT)
VALID_BODY = make_poll([STATE])["body"]
DUPLICATE_KEY_JSON = '{"a": 1, "a": 2}'
MALFORMED_STATE_POLL = make_poll(
    None, body=make_poll([STATE, {}, STATE])["body"].replace("{}", DUPLICATE_KEY_JSON)
)

# Each case is (poll, expected outcome, state count, published count), with a cap of 3.
OUTCOME_CASES = [
    (make_poll([STATE] * 3), "complete", 3, 3),
    (make_poll([STATE[:12]], http_status=399), "complete", 1, 1),
    (make_poll([STATE] * 4), "capped", 4, 3),
    (make_poll([STATE] * 3 + [None]), "capped", 4, 3),
    (make_poll([STATE, STATE[:11], STATE, STATE]), "aborted", 4, 1),
    (make_poll([json.dumps(STATE), STATE]), "aborted", 2, 0),
    (MALFORMED_STATE_POLL, "aborted", 3, 1),
    (
        make_poll(None, body=VALID_BODY.replace("[7, 8]", DUPLICATE_KEY_JSON)),
        "complete",
        1,
        1,
    ),
    (make_poll([]), "empty", 0, 0),
    (make_poll(None), "empty", 0, 0),
    (make_poll(None, body=" {}\n"), "empty", 0, 0),
    (make_poll("none"), "unreadable", 0, 0),
    (make_poll(None, body=None), "unreadable", 0, 0),
    (make_poll(None, body='{"states": []'), "unreadable", 0, 0),
    (make_poll(None, body='{"states": []} <!-- -->'), "unreadable", 0, 0),
    (make_poll(None, body='{"states": [[NaN]]}'), "unreadable", 0, 0),
    (make_poll(None, body=VALID_BODY + ',"x":1'), "unreadable", 0, 0),
    (make_poll(None, body=f"{VALID_BODY},{VALID_BODY}]"), "unreadable", 0, 0),
    (make_poll(None, body=f"[{VALID_BODY}]"), "unreadable", 0, 0),
    (make_poll(None, body='"text"'), "unreadable", 0, 0),
    (make_poll([STATE], http_status=400), "failed", 0, 0),
    (make_poll([STATE], http_status=None), "failed", 0, 0),
]


@pytest.fixture
def publish(spark, tmp_path):
    def run(*polls, **options):
        paths = (
            archive(tmp_path, POLL_RESPONSES, polls),
            f"{tmp_path}/topic",
            f"{tmp_path}/log",
        )
        return publish_polls(spark, *paths, **options)

    return run


def test_parse_polls_assigns_first_matching_outcome(spark):
    outcomes_df = parse_polls(
        make_df(spark, POLL_RESPONSES, [case[0] for case in OUTCOME_CASES]), cap=3
    )
    actual = values(outcomes_df, "poll_id", "outcome", "states", "published")
    assert [row[1:] for row in actual] == [case[1:] for case in OUTCOME_CASES]


def test_message_contains_exactly_the_event_fields_with_values_unchanged(publish):
    null_key_event = {**EVENT, "icao24": None, "velocity": "fast"}
    messages = values(
        publish(make_poll([STATE, state(null_key_event)])),
        "state_no",
        "msg_key",
        "msg_value",
    )
    assert [key for _, key, _ in messages] == [b"4b1a2c", b""]
    assert [json.loads(value) for *_, value in messages] == [EVENT, null_key_event]
    assert tuple(json.loads(messages[0][2])) == tuple(EVENT) == EVENT_FIELDS


def test_offsets_follow_poll_order_and_duplicate_polls_are_dropped(publish):
    second_poll = make_poll([STATE] * 2, poll_id=90)
    first_poll = make_poll([STATE] * 201, poll_id=7)
    topic_df = publish(second_poll, first_poll, second_poll, make_poll([], poll_id=50))
    state_keys = [(7, n) for n in range(200)] + [(90, 0), (90, 1)]
    expected = [(offset, *state_key) for offset, state_key in enumerate(state_keys)]
    assert values(topic_df, "msg_offset", "poll_id", "state_no") == expected


def test_cap_can_be_disabled(publish):
    assert publish(make_poll([STATE] * 250), cap=None).count() == 250


def test_logs_number_of_states_dropped_by_cap(publish, caplog):
    publish(make_poll([STATE] * 250), make_poll([STATE] * 201))
    assert "The cap dropped 51 states" in caplog.text


def test_body_is_parsed_once_without_shuffle(spark, awkward_dir, capsys):
    parse_polls(POLL_RESPONSES.load(spark, awkward_dir)).filter(
        "published > 0"
    ).explain()
    plan = capsys.readouterr().out
    assert plan.count("from_json(") == 1
    assert "Exchange" not in plan


def test_backfill_quarantines_only_the_element_with_duplicate_json_key(spark, home):
    valid_df, quarantined_df = backfill_events(
        make_df(spark, POLL_RESPONSES, [MALFORMED_STATE_POLL]), home.path
    )
    assert (values(valid_df, "state_no"), values(quarantined_df, "state_no")) == (
        [0, 2],
        [1],
    )


def test_poll_failures_are_logged_with_reason(spark, tmp_path, publish, caplog):
    assert (
        publish(
            make_poll([], http_status=503), make_poll([STATE, 1]), make_poll([STATE])
        ).count()
        == 2
    )
    assert values(spark.read.parquet(f"{tmp_path}/log"), "poll_id", "problem") == [
        (0, "HTTP status 503"),
        (1, "element 1 is not a complete state"),
        (2, None),
    ]
    assert "2 polls failed" in caplog.text


def test_backfill_quarantines_malformed_elements_and_continues(spark, home):
    mistyped_state = state(make_event(17, 5.5, "high", callsign="A", on_ground=1))
    responses_df = make_df(
        spark, POLL_RESPONSES, [make_poll([[1], STATE, "text", mistyped_state])]
    )
    valid_df, quarantined_df = backfill_events(responses_df, home.path)
    assert values(valid_df, "state_no", *EVENT_FIELDS) == [
        (1, *EVENT.values()),
        (3, None, "A", *[None] * 10),
    ]
    assert values(quarantined_df, "poll_id", "state_no", "reason", "element") == [
        (0, 0, "too_short", "[1]"),
        (0, 2, "not_a_list", '"text"'),
    ]


def test_find_emergencies_detects_unicode_escaped_squawk(spark):
    escaped_body = make_poll([state(EVENT, "7700")])["body"].replace(
        '"7700"', '"7\\u003700"'
    )
    polls = [
        make_poll(None, body=escaped_body),
        make_poll([state(EVENT, 7500), state({"callsign": "7600"})]),
    ]
    emergencies_df = find_emergencies(make_df(spark, POLL_RESPONSES, polls))
    assert values(emergencies_df, "icao24", "squawk", "polls") == [
        ("4b1a2c", "7700", 1)
    ]
