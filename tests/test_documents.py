"""Tests for parsing JSON bodies. The malformed inputs are intentional."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skytally.functions import documents as doc
from tests.building import evaluate

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "12",
    '"{}"',
    "[]",
    '[{"a": 1}]',
    '{"a": 1',
    '{"a": 1,}',
    '{"a": 1} junk',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, {"a": 2}',
    '{"a": 1}]',
    '{"a": 1},{"end_of_document":0}] junk',
    '{"a": 1, "b": tru}',
    '{"a": 1, "b": "\\x"}',
    '{"a": NaN}',
    '{"a": 01}',
    "{'a': 1}",
    "{a: 1}",
    "<html>{}</html>",
]


def test_invalid_json_objects_parse_to_null(spark):
    for field_types in ({}, {"a": doc.NUMBER}):
        null_flags = evaluate(
            spark,
            doc.parse_json_object("value", field_types).isNull(),
            INVALID_JSON_OBJECTS,
        )
        assert null_flags == dict.fromkeys(INVALID_JSON_OBJECTS, True)


def test_handles_whitespace_escapes_and_extra_keys(spark):
    bodies = [
        '{"a":"ồ"}',
        '\r\n\t {\n "z": [1, {"a": 2}],\n "a" : "\\u1ed3"\n}\n',
        '{"a": null, "a": "ồ"}',
    ]
    assert set(
        evaluate(
            spark, doc.parse_json_object("value", {"a": doc.TEXT})["a"], bodies
        ).values()
    ) == {"ồ"}


@pytest.mark.parametrize(
    ("kind", "expected"),
    [
        (
            doc.NUMBER,
            {
                "12": 12.0,
                "-1.5e2": -150.0,
                '"12"': None,
                '"NaN"': None,
                "true": None,
                "[1]": None,
            },
        ),
        (
            doc.INTEGER,
            {
                "12": 12,
                "12.0": 12,
                "12.5": None,
                '"12"': None,
                str(2**63 - 1): 2**63 - 1,
                str(2**64): None,
            },
        ),
        (
            doc.TEXT,
            {
                '"12"': "12",
                '"true"': "true",
                '"{}"': "{}",
                '""': "",
                "12": None,
                "1e999": None,
                "{}": None,
            },
        ),
        (
            doc.JSON,
            {
                '{"b": [1]}': '{"b":[1]}',
                '"{}"': '"{}"',
                "[1, 2]": "[1,2]",
                "7": "7",
                "null": None,
            },
        ),
    ],
    ids=["number", "integer", "text", "json"],
)
def test_type_mismatch_returns_null(spark, kind, expected):
    expected_by_body = {
        f'{{"a": {value}}}': result for value, result in expected.items()
    }
    assert (
        evaluate(
            spark, doc.parse_json_object("value", {"a": kind})["a"], expected_by_body
        )
        == expected_by_body
    )


def test_accepts_deep_nesting_and_long_numbers_in_valid_json(spark):
    def make_nested_json(leaf: str, depth: int = 1100) -> str:
        return (
            '{"z": '
            + '[{"]":' * (depth // 2)
            + leaf
            + "}]" * (depth // 2)
            + ', "a": 7}'
        )

    valid = [
        make_nested_json("1"),
        make_nested_json("[]", 998),
        make_nested_json('"\\u0001"'),
        '{"z": -0.' + "1" * 1500 + ', "a": 7.' + "0" * 1500 + "}",
    ]
    malformed = [
        make_nested_json("1,"),
        make_nested_json("tru"),
        make_nested_json("[}"),
        make_nested_json("1\x01"),
        make_nested_json("1")[:-1],
        make_nested_json("1") + "}",
        make_nested_json("1") + "{}",
    ]
    malformed.append('{"a": 7, "z": 0' + "1" * 1500 + "}")
    actual = evaluate(
        spark, doc.parse_json_object("value", {"a": doc.NUMBER})["a"], valid + malformed
    )
    assert [actual[body] for body in valid] == [7.0] * len(valid)
    assert [actual[body] for body in malformed] == [None] * len(malformed)


def test_json_values_preserve_numeric_literals(spark):
    nested_array = "[" * 1100 + "1e400" + "]" * 1100
    expected = {
        '{"raw": {"a": 1e400, "b": [0.10000000000000000001, "} ]"]}}': '{"a":1e400,"b":[0.10000000000000000001,"} ]"]}',
        '{"z": {"raw": [1]}, "raw" : -1E-400, "y": ", \\"raw\\": 2"}': "-1E-400",
        '{"raw": [1e400], "\\u0072aw": {"raw": 2e400}, "not raw": [3]}': '{"raw":2e400}',
        f'{{"raw": {nested_array}}}': nested_array,
        '{"z": 1e400}': None,
    }
    assert (
        evaluate(
            spark, doc.parse_json_object("value", {"raw": doc.JSON})["raw"], expected
        )
        == expected
    )


def test_lists_missing_keys_and_treats_null_as_present(spark):
    absent_col = doc.parse_json_object(
        "value", {"b": doc.TEXT, "a": doc.NUMBER, "c": doc.IGNORED}
    )["absent"]
    expected = {
        '{"a": null, "b": null, "c": null}': "",
        '{"A": 1, "c": 5}': "a,b",
        '{"b": "", "a": 1}': "c",
    }
    assert evaluate(spark, absent_col, expected) == expected


@pytest.mark.parametrize(
    "paths", [{"x": "a..b", "y": "c"}, {"x": "a'", "y": "c"}, {"x": "a", "y": "a.b"}]
)
def test_rejects_malformed_or_conflicting_paths(spark, paths):
    with pytest.raises(ValueError, match="path"):
        doc.parse_json_object("value", {"x": doc.TEXT, "y": doc.NUMBER}, paths)


JSON_SCALARS = st.sampled_from(
    [None, True, 0, -7, 1.25, 1e30, "", "rain", "n/a", "12", "true", "{", "[1]", 'ồ"\\']
)
JSON_KEYS = st.sampled_from(["a", "b", "c"])
JSON_VALUES = st.recursive(
    JSON_SCALARS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEYS, children),
    max_leaves=6,
)
NESTED_OBJECTS = st.fixed_dictionaries(
    {}, optional={"b": JSON_VALUES, "c": JSON_SCALARS}
)
JSON_DOCUMENTS = st.fixed_dictionaries(
    {},
    optional={
        "a": NESTED_OBJECTS | JSON_VALUES,
        "b": st.lists(NESTED_OBJECTS | JSON_SCALARS) | JSON_VALUES,
    },
)


def reference_extract_fields(document: dict) -> dict:
    def get_typed_value(parent, key, allowed_types):
        value = parent.get(key) if isinstance(parent, dict) else None
        return value if type(value) in allowed_types else None

    nested = document.get("a")
    entries = document.get("b")
    texts = (
        [get_typed_value(entry, "c", [str]) for entry in entries]
        if isinstance(entries, list)
        else None
    )
    present = {
        "a.b": isinstance(nested, dict) and "b" in nested,
        "b[0].c": bool(texts) and isinstance(entries[0], dict) and "c" in entries[0],
        "b[].c": "b" in document,
    }
    absent = ",".join(path for path, found in present.items() if not found)
    return {
        "number": get_typed_value(nested, "b", [int, float]),
        "text": (texts or [None])[0],
        "texts": texts,
        "absent": absent,
    }


@settings(max_examples=12, deadline=None, derandomize=True, database=None)
@given(st.lists(JSON_DOCUMENTS, min_size=25, max_size=25))
def test_nested_path_extraction_matches_python_reference(spark, documents):
    field_types = {"number": doc.NUMBER, "text": doc.TEXT, "texts": doc.TEXT}
    parsed_col = doc.parse_json_object(
        "value", field_types, {"number": "a.b", "text": "b[0].c", "texts": "b[].c"}
    )
    expected = {
        json.dumps(document): reference_extract_fields(document)
        for document in documents
    }
    assert evaluate(spark, parsed_col, expected) == expected


def test_detects_empty_json_bodies(spark):
    expected = {
        None: True,
        "": True,
        " \n": True,
        "null": True,
        "{ }": True,
        " [\n] ": True,
        "0": False,
        "{": False,
    }
    assert evaluate(spark, doc.is_empty_json(F.col("value")), expected) == expected


def test_strip_line_breaks_preserves_json_value(spark):
    document = {"a": ["two\nlines", "  spaced  "], "b": None}
    [line] = evaluate(
        spark, doc.strip_line_breaks(F.col("value")), [json.dumps(document, indent=2)]
    ).values()
    assert "\n" not in line
    assert json.loads(line) == document
