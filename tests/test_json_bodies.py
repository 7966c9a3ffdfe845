"""Test JVM parsing of request bodies against Python's strict JSON decoder. The malformed bodies are synthetic."""

import json
from itertools import product

from sheafcast.sources import json_bodies
from sheafcast.sources.json_bodies import decode_bodies

VALID_BODY = (
    '{"year": 2027, "month": "June", "crop": "R\\u00e9d \\"x\\"", "district": "Hill"}'
)
JSON_NUMBERS = ["1", "-0.1", "2027.99999999999999999", "1e3", "1e999", "9" * 60]
JSON_VALUES = [*JSON_NUMBERS, '"7"', '""', '"\\ud800"', "true", "null", "[1]"]
WELL_FORMED_BODIES = [
    *[
        VALID_BODY,
        f" \n{VALID_BODY}\t",
        "{}",
        "[]",
        "7",
        '"x"',
        "null",
        f"[{VALID_BODY}]",
        json.dumps(VALID_BODY),
    ],
    VALID_BODY.upper().replace("\\U", ""),
    *(
        f'{{"{key}": {value}}}'
        for key, value in product(("year", "crop", "lag_values"), JSON_VALUES)
    ),
    *(
        f'{{"lag_values": {{"lag_2": {value}, "mean_3": 1}}, "rolling_values": {{"mean_6": 2}}}}'
        for value in JSON_VALUES
    ),
]
EDGE_CASE_BODIES = [
    *[
        VALID_BODY + suffix
        for suffix in (
            " x",
            ",",
            "]",
            ',"x"',
            f",{VALID_BODY}",
            ',"x"]',
            "// note",
            "\x0c",
        )
    ],
    *[
        VALID_BODY.replace("2027", year)
        for year in (
            "NaN",
            "02027",
            "+1",
            "1.",
            "'x'",
            '"\t"',
            "9" * 5000,
            '1, "year": 2',
        )
    ],
    *["", " ", "﻿" + VALID_BODY, VALID_BODY[:-1], "[" + VALID_BODY, '"', "[" * 100_000],
]


def decoded(spark, texts: list) -> list:
    rows = decode_bodies(
        spark.createDataFrame([(text,) for text in texts], "body_text string")
    ).collect()
    return [row.body and row.body.asDict() for row in rows]


def by_python(text: str) -> dict | None:
    body = json_bodies._decode(text)
    if body is None:
        return None
    required_fields = {
        key: body[key].decode() if key in body else None
        for key in json_bodies.REQUIRED_KEYS
    }
    return body | required_fields | {"overrides": dict(body["overrides"])}


def test_well_formed_bodies_skip_python_fallback(spark, monkeypatch):
    expected = list(map(by_python, WELL_FORMED_BODIES))
    monkeypatch.setattr(
        json_bodies, "_decode", lambda _: {"absent": ["reached Python"]}
    )
    assert decoded(spark, WELL_FORMED_BODIES) == expected


def test_malformed_and_edge_case_bodies_match_python_decoder(spark):
    assert decoded(spark, [None, *EDGE_CASE_BODIES, VALID_BODY]) == [
        None,
        *map(by_python, EDGE_CASE_BODIES),
        by_python(VALID_BODY),
    ]
