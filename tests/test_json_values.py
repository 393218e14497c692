"""Test JSON parsing and type conversions against Python's parser and hand-written cases. All inputs are synthetic."""

import json
from datetime import UTC, datetime
from random import Random

import pytest

from ridelake.functions import convert, json_sql
from ridelake.functions.records import INTEGER, QUOTED_TEXT, TEXT, parse_records
from ridelake.functions.sql_text import bind
from tests.support import records

SCALARS = [
    "null",
    "true",
    "0",
    "-0",
    "7",
    "-7",
    "12.50",
    "7.0",
    "1e2",
    "1E+400",
    "0.1234567890123456789012",
    "9" * 30,
]
STRINGS = [
    "",
    "Loop",
    "true",
    "null",
    "7",
    "12.50",
    "[2]",
    '{"a":1}',
    "~",
    "~#1",
    "~=x",
]
STRINGS += ['a"[b', "a\\", ": 1.5", "é\n𝄞"]
ESCAPED = [r'"[1]"', r'"{}"', r'"7"', r'"~=x"', r'"\"Infinity\""']
VALUES = [
    *SCALARS,
    *map(json.dumps, STRINGS),
    *ESCAPED,
    "[]",
    "{}",
    '[1.50,"[x]"]',
    '{"name":"7","id":2.5}',
]
MALFORMED = ["", " ", "{", '{"a":1} x', "{}{}", "[1],[2]", "[1,]", "{'a':1}"]
MALFORMED += ["NaN", "01", "1.", '"a\nb"', "tru", "1],[2"]
MALFORMED += [
    '{"id":1,"name":"Docks"}],"rides":[{"id":2}',
    '[{"id":1}]],"x":[',
    '{}],"read_to_end":true}',
]
MALFORMED += ["{},{}]}", "[],[]]}", "1,2]}", '"open', '{"a":[1']


class Number(str):
    """A JSON number that preserves its original literal text."""


def load(text):
    return json.loads(text, parse_float=Number, parse_int=Number)


def scalar(value):
    if isinstance(value, bool):
        return json.dumps(value)
    return value if isinstance(value, str) else None


def evaluate(spark, expression, texts):
    df = spark.createDataFrame(enumerate(texts), "place INT, text STRING").selectExpr(
        "place", f"{expression} AS it"
    )
    return [row["it"] for row in sorted(records(df), key=lambda row: row["place"])]


def objects(rng, count):
    def generate_object():
        space = rng.choice(["", "", " ", "\n\t"])
        keys = rng.sample(
            ["id", "name", "Name", "rides", "7", "_rejected"], rng.randint(0, 3)
        )
        return (
            "{"
            + ",".join(
                f'"{key}"{space}:{space}{rng.choice(VALUES)}{space}' for key in keys
            )
            + "}"
        )

    return [generate_object() for _ in range(count)]


def generate_arrays(rng, count):
    def generate_array():
        extra_values = rng.sample(VALUES, rng.choice([0, 0, 1]))
        return f"[{', '.join(objects(rng, rng.randint(0, 3)) + extra_values)}]"

    return [generate_array() for _ in range(count)]


def test_is_valid_json_requires_single_complete_value(spark):
    valid_texts = [*VALUES, *(f" {text}\r\n" for text in VALUES)]
    actual = evaluate(
        spark, json_sql.is_valid_json("text"), [*valid_texts, *MALFORMED, None]
    )
    assert actual == [True] * len(valid_texts) + [False] * (len(MALFORMED) + 1)


def test_validity_matches_python_parser_for_all_snapshot_substrings(spark):
    snapshot = '{"lands":[{"id":1,"name":"Do\\"cks","rides":[{"id":2,"w":-1.50},null]},[]],"rides":[{"o":true}, {}]}'
    substrings = sorted(
        {
            snapshot[start:end]
            for end in range(len(snapshot) + 1)
            for start in range(end)
        }
    )

    def get_json_type(text):
        try:
            return type(json.loads(text))
        except ValueError:
            return None

    parse_exprs = (
        parse_records("text", {"id": INTEGER}),
        json_sql.parse_object("text", ["id"]),
    )
    expression = f"array({json_sql.is_valid_json('text')}, {', '.join(f'{expr} IS NOT NULL' for expr in parse_exprs)})"
    expected = [
        [type_ is not None, type_ is list, type_ is dict]
        for type_ in map(get_json_type, substrings)
    ]
    assert evaluate(spark, expression, substrings) == expected


def test_parse_records_matches_python_parser(spark):
    texts = generate_arrays(Random(1), 2000)
    projection = "it -> struct(it.id AS id, it.name AS name, it._rejected.id AS raw_id)"
    parsed = evaluate(
        spark,
        f"transform({parse_records('text', {'id': INTEGER, 'name': TEXT})}, {projection})",
        texts,
    )
    for text, actual in zip(texts, parsed, strict=True):
        for element, record in zip(load(text), actual, strict=True):
            source = element if isinstance(element, dict) else {}
            raw_id = scalar(source.get("id"))
            is_integer = raw_id in ("0", "-0", "7", "-7")
            assert record["name"] == scalar(source.get("name")), text
            assert (record["id"], record["raw_id"]) == (
                (int(raw_id), None) if is_integer else (None, raw_id)
            ), text


def test_parse_records_returns_null_for_non_arrays(spark):
    texts = [*MALFORMED, *SCALARS, '{"id":1}', '"[]"', None]
    assert evaluate(spark, parse_records("text", {"id": INTEGER}), texts) == [
        None
    ] * len(texts)


def test_quoted_text_accepts_only_strings(spark):
    actual = evaluate(
        spark,
        parse_records("text", {"name": QUOTED_TEXT}),
        [f'[{{"name":{text}}}]' for text in VALUES],
    )
    assert [record["name"] for (record,) in actual] == [
        json.loads(text) if text[0] == '"' else None for text in VALUES
    ]


def test_array_elements_round_trip_to_json(spark):
    texts = generate_arrays(Random(2), 2000)
    expression = f"transform({json_sql.parse_array('text')}, node -> {json_sql.to_json_text('node')})"
    for text, actual in zip(texts, evaluate(spark, expression, texts), strict=True):
        assert repr([load(element or "null") for element in actual]) == repr(load(text))
        assert [json.loads(element or "null") for element in actual] == json.loads(text)


def test_parse_object_preserves_top_level_values(spark):
    texts = objects(Random(3), 2000)
    fields = json_sql.parse_object("text", ["name", "rides"])
    expression = bind(
        "it",
        fields,
        f"array({json_sql.scalar('it.name')}, {json_sql.to_json_text('it.rides')})",
    )
    for text, (name, rides) in zip(
        texts, evaluate(spark, expression, texts), strict=True
    ):
        assert name == scalar(load(text).get("name")), text
        assert json.loads(rides or "null") == json.loads(text).get("rides"), text
        assert repr(load(rides or "null")) == repr(load(text).get("rides")), text


def utc(*parts):
    return datetime(*parts, tzinfo=UTC)


CONVERSIONS = {
    convert.integer: (
        {"15": 15, "+4": 4, "-007": -7, str(-(2**63)): -(2**63)},
        ["", " 5", "5\n", "7.0", "1e2", "0x1A", "١", str(2**63)],
    ),
    convert.decimal: (
        {"48.125": 48.125, "-.5": -0.5, "+3.": 3.0, "1e2": 100.0},
        ["", "48,125", "12d", "NaN", "Infinity", " 1", "."],
    ),
    convert.boolean: (
        {"true": True, "TRUE": True, "False": False},
        ["", "yes", "1", "t", " true"],
    ),
    convert.instant: (
        {
            "2025-03-09T02:30:00": utc(2025, 3, 9, 2, 30),
            "2025-03-30T10:00:01.250Z": utc(2025, 3, 30, 10, 0, 1, 250_000),
            "2025-03-30T10:00:00+05:30": utc(2025, 3, 30, 4, 30),
            "2025-03-30 10:00-0200": utc(2025, 3, 30, 12),
            "2025-03-30": utc(2025, 3, 30),
        },
        [
            "",
            "2025",
            "now",
            "10:00:00",
            "2025-02-30T10:00:00Z",
            "2025-03-30T10:00:00 Europe/Paris",
            "1743328800",
        ],
    ),
}


@pytest.mark.parametrize(
    "conversion", CONVERSIONS, ids=lambda conversion: conversion.__name__
)
def test_conversions_enforce_strict_formats(spark, conversion):
    valid, invalid = CONVERSIONS[conversion]
    assert evaluate(spark, conversion("text"), [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_folder_time_parses_padded_and_unpadded_partition_values(spark):
    valid = ["2025/03/09/02/05", "2025/3/9/2/5"]
    invalid = [
        "2025/04/31/00/00",
        "2025/03/09/24/00",
        "2025/03/09/02/60",
        "2025/03/09/02/tmp",
        "2025/03/09/02/",
    ]
    expression = convert.folder_time(
        *(f"split_part(text, '/', {index})" for index in range(1, 6))
    )
    assert evaluate(spark, expression, valid + invalid) == [
        utc(2025, 3, 9, 2, 5)
    ] * 2 + [None] * len(invalid)
