"""Fuzz message and poll parsing with randomly corrupted JSON, using Python's parser as the reference."""

import json
import random

from tests.builders import make_df, make_event, make_poll, state, values
from wakeline.plans.polls import parse_polls
from wakeline.schema import EVENT_SCHEMA, EVENT_FIELDS
from wakeline.sources.feeds import POLL_RESPONSES

REPORT = make_event(
    "4b1a2c", 1700, 91.5, callsign='W"é ', on_ground=False, velocity=7, latitude=-0.5
)
JSON_FRAGMENTS = [
    *"{}[]\",:\\ \n.-+e01x'",
    "null",
    "true",
    "NaN",
    '""',
    "[]",
    "{}",
    '"a":1,',
    "\\u00",
]
PYTHON_TYPES = {
    "string": [str],
    "long": [int],
    "double": [int, float],
    "boolean": [bool],
}


def refuse(constant):
    raise ValueError(f"{constant} is not JSON")


STRICT_DECODER = json.JSONDecoder(parse_constant=refuse)


def generate_corrupted_texts(text: str, count: int) -> list[str]:
    rng = random.Random(len(text))

    def corrupt(original: str) -> str:
        position = rng.randrange(len(original) + 1)
        n_deleted = rng.choice([0, 0, 1, 1, 2, 4, 6, 9])
        return (
            original[:position]
            + rng.choice(["", rng.choice(JSON_FRAGMENTS)])
            + original[position + n_deleted :]
        )

    return [corrupt(corrupt(text) if i % 2 else text) for i in range(count)]


def reference_parse_message(text: str) -> tuple:
    try:
        document, _ = STRICT_DECODER.raw_decode(text.lstrip())
    except ValueError:
        return ("unparsable",)
    if not isinstance(document, dict):
        return ("unparsable",)
    field_values = [document.get(name) for name in EVENT_FIELDS]
    for value, field in zip(field_values, EVENT_SCHEMA):
        if (
            value is not None
            and type(value) not in PYTHON_TYPES[field.dataType.typeName()]
        ):
            return ("wrong_type",)
    return None, *field_values


def reference_parse_poll(text: str) -> tuple:
    try:
        states = STRICT_DECODER.decode(text).get("states")
    except (ValueError, AttributeError):
        return "unreadable", 0, 0
    if states is not None and not isinstance(states, list):
        return "unreadable", 0, 0
    if not states:
        return "empty", 0, 0
    for index, element in enumerate(states):
        if not isinstance(element, list) or len(element) < 12:
            return "aborted", len(states), index
    return "complete", len(states), len(states)


def test_parsing_corrupted_polls_matches_python_reference(spark):
    texts = generate_corrupted_texts(
        make_poll([state(REPORT)] * 2)["body"], 6000
    ) + generate_corrupted_texts(make_poll([[]])["body"], 3000)
    responses_df = make_df(
        spark, POLL_RESPONSES, [make_poll(None, body=text) for text in texts]
    )
    rows = values(
        parse_polls(responses_df), "poll_id", "outcome", "states", "published"
    )
    actual = {text: row[1:] for text, row in zip(texts, rows, strict=True)}
    assert {
        text: parsed
        for text, parsed in actual.items()
        if parsed != reference_parse_poll(text)
    } == {}
