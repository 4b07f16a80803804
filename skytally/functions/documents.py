"""Strict reading of JSON bodies, whose senders declare no schema.

Three cases must stay apart: a key is absent, it holds null, or it holds a value of the wrong type.
A variant tells them apart. A typed `from_json` does not, but is much faster. So every body
gets the typed reading, and only a body on which that leaves any doubt is read again as a variant.

Paths look like `main.temp`, `weather[0].description` or, for all elements, `weather[].description`.
"""

from __future__ import annotations

import re
import secrets
from collections import defaultdict
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skytally.functions import json_text

_WHITESPACE = r"[ \t\r\n]*"
_PATH_PATTERN = re.compile(r"[\w -]+(\.[\w -]+|\[\d*\])*")
_PATH_SEGMENT_PATTERN = re.compile(r"[\w -]+|\[\d*\]")
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
# No body can forge a marker that it does not know.
_END_MARKER = f"end_{secrets.token_hex(12)}"


class FieldType(NamedTuple):
    """A type that a field can be read as.

    In its SQL, `:value` stands for the value, `:written` for its own text and `:body` for the whole text.
    """

    sql_type: str
    from_variant: str
    is_certain: str = ":value IS NOT NULL"


NUMBER = FieldType(
    "double",
    "IF(schema_of_variant(:value) IN ('STRING', 'BOOLEAN'), NULL, try_cast(:value AS double))",
)
INTEGER = FieldType(
    "bigint", f"IF({NUMBER.from_variant} % 1 = 0, try_cast(:value AS bigint), NULL)"
)
# The typed reading turns any value into text, so text that looks like another type is in doubt.
TEXT = FieldType(
    "string",
    "IF(schema_of_variant(:value) = 'STRING', CAST(:value AS string), NULL)",
    r""":value NOT RLIKE r'^([\[{"]|(-?\d[\d.eE+-]*+|true|false)$)'""",
)
# Any top-level value but null, as JSON text. In the typed reading, a string that opens with a brace would pass
# for an object, and numbers go through doubles.
JSON = FieldType(
    "string",
    """CASE WHEN is_variant_null(:value) THEN NULL
        WHEN schema_of_variant(:value) IN ('STRING', 'BOOLEAN') THEN to_json(:value)
        WHEN :value IS NOT NULL THEN :written END""",
    f"""startswith(:value, '{{') AND NOT contains(:body, '"{{') AND NOT {json_text.may_lose_precision(":body")}""",
)
# A value that has to be there but is not needed. Passing over an object is much cheaper than copying it.
IGNORED = FieldType("struct<>", "NULL")


def parse_json_object(
    column: str, kinds: Mapping[str, FieldType], paths: Mapping[str, str] | None = None
) -> Column:
    """A struct of the fields in `kinds`; null unless `column` holds exactly one well-formed JSON object.

    A value that is absent, null or of another type becomes null and spoils no other. The extra field
    `absent` lists the paths that do not exist, alphabetically and between commas. A field's path is
    its name, unless `paths` is given; a field that `paths` leaves out is null without being absent.
    """
    paths = {name: name for name in kinds} if paths is None else paths
    fields = {
        name: _FieldSql(paths[name], kind, column)
        for name, kind in kinds.items()
        if name in paths
    }

    body = f"`{column}`"
    reading = _typed_parse_sql(
        body, kinds, fields, if_in_doubt=_strict_parse_sql(body, kinds, fields)
    )
    opens_object = (
        rf"startswith(`{column}`, '{{') OR `{column}` RLIKE r'^{_WHITESPACE}\{{'"
    )
    return F.expr(f"IF({opens_object}, {reading}, NULL)")


def parse_json_by_source(
    column: str,
    sender: str,
    kinds: Mapping[str, FieldType],
    paths: Mapping[str, Mapping[str, str]],
) -> Column:
    """`read_object` with the paths listed for the row's value of `sender`; null for any other sender."""
    return F.coalesce(
        *[
            F.when(F.col(sender) == name, parse_json_object(column, kinds, own))
            for name, own in paths.items()
        ]
    )


def is_json_object(column: str) -> Column:
    """Whether the column holds exactly one well-formed JSON object."""
    return parse_json_object(column, {}).isNotNull()


def starts_with_json_key(text: Column) -> Column:
    """Whether the text begins like an object that has at least one key."""
    return text.rlike(rf'^{_WHITESPACE}\{{{_WHITESPACE}"')


def is_empty_json(text: Column) -> Column:
    """Whether the text is null, blank, JSON null, an empty object or an empty array."""
    return text.isNull() | text.rlike(
        rf"^(\s*|{_WHITESPACE}(null|\{{{_WHITESPACE}\}}|\[{_WHITESPACE}\]){_WHITESPACE})\z"
    )


def strip_line_breaks(text: Column) -> Column:
    """Well-formed JSON without its line breaks, which can only stand between tokens."""
    has_breaks = text.contains("\n") | text.contains("\r")
    return F.when(
        has_breaks, F.regexp_replace(text, r"[\r\n][ \t\r\n]*", "")
    ).otherwise(text)


def to_json_object(*columns: Column | str) -> Column:
    """The columns as a JSON object, with nulls written out."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


class _FieldSql(NamedTuple):
    """SQL for one field of a framed body, whose typed reading is `typed` and whose variant is `loose`."""

    path: str
    kind: FieldType
    column: str

    def steps(self) -> list[str]:
        if not _PATH_PATTERN.fullmatch(self.path):
            raise ValueError(f"Not a path into a JSON object: {self.path!r}")
        return _PATH_SEGMENT_PATTERN.findall(self.path)

    def typed_value(self) -> str:
        value = "get(typed, 0)"
        for step in self.steps():
            if step != "[]":
                value = (
                    f"get({value}, {step[1:-1]})"
                    if step.startswith("[")
                    else f"{value}.`{step}`"
                )
        return value

    def is_certain(self) -> str:
        if "[]" in self.path:
            return f"forall({self.typed_value()}, element -> {self._about(self.kind.is_certain, 'element')})"
        return self._about(self.kind.is_certain, self.typed_value())

    def strict_value(self) -> str:
        if "[]" in self.path:
            each = self._about(
                self.kind.from_variant,
                f"try_variant_get(element, '${self.path.partition('[]')[2]}')",
            )
            reread = f"transform(try_cast({self._variant()} AS array<variant>), element -> {each})"
        else:
            reread = self._about(self.kind.from_variant, self._variant())
        return f"IF({self.is_certain()}, {self.typed_value()}, {reread})"

    def name_if_absent(self) -> str:
        return f"IF({self.typed_value()} IS NULL AND {self._variant()} IS NULL, '{self.path}', NULL)"

    def _about(self, template: str, value: str) -> str:
        body = f"`{self.column}`"
        if ":written" in template:
            if len(self.steps()) > 1:
                raise ValueError(
                    f"The path of a value that is kept as JSON must be one key: {self.path!r}"
                )
            template = template.replace(
                ":written", json_text.extract_raw_member(body, self.path)
            )
        return template.replace(":body", body).replace(":value", value)

    def _variant(self) -> str:
        """SQL null only if the path, up to any `[]`, is absent. A JSON null is a variant of its own."""
        return f"try_variant_get(loose, '$[0].{self.path.partition('[]')[0]}')"


def _wrap_with_end_marker(body: str) -> str:
    """Both parsers ignore whatever follows the first value.

    So text is one whole value only if a marker placed after it comes out as the second of two array elements.
    """
    return f"""concat('[', {body}, ',{{"{_END_MARKER}":0}}]')"""


def _typed_parse_sql(
    body: str,
    kinds: Mapping[str, FieldType],
    fields: Mapping[str, _FieldSql],
    if_in_doubt: str,
) -> str:
    element = _nested_type(
        [
            *((field.steps(), field.kind.sql_type) for field in fields.values()),
            ([_END_MARKER], "int"),
        ]
    )
    certain = [
        f"get(typed, 1).{_END_MARKER} = 0 AND size(typed) = 2",
        *(field.is_certain() for field in fields.values()),
    ]
    record = _record(
        kinds, {name: field.typed_value() for name, field in fields.items()}, absent=[]
    )
    parsed = f"from_json({_wrap_with_end_marker(body)}, 'array<{element}>', {_STRICT_JSON_OPTIONS})"
    return _let(
        "typed", parsed, f"IF({' AND '.join(certain)}, {record}, {if_in_doubt})"
    )


def _strict_parse_sql(
    body: str, kinds: Mapping[str, FieldType], fields: Mapping[str, _FieldSql]
) -> str:
    whole = f"try_variant_get(loose, '$[1].{_END_MARKER}') IS NOT NULL AND try_variant_get(loose, '$[2]') IS NULL"
    absent = [field.name_if_absent() for field in sorted(set(fields.values()))]
    record = _record(
        kinds, {name: field.strict_value() for name, field in fields.items()}, absent
    )
    reduced = f"IF({json_text.may_exceed_parser_limits(body)}, {json_text.truncate_to_parser_limits(body)}, NULL)"
    parsed = f"coalesce(try_parse_json({_wrap_with_end_marker(body)}), try_parse_json({_wrap_with_end_marker(reduced)}))"
    return _let("loose", parsed, f"IF({whole}, {record}, NULL)")


def _record(
    kinds: Mapping[str, FieldType], values: Mapping[str, str], absent: Sequence[str]
) -> str:
    entries = {
        name: values.get(name, f"CAST(NULL AS {kind.sql_type})")
        for name, kind in kinds.items()
    }
    entries["absent"] = f"concat_ws(',', {', '.join(absent)})" if absent else "''"
    return (
        "named_struct("
        + ", ".join(f"'{name}', {value}" for name, value in entries.items())
        + ")"
    )


def _let(name: str, value: str, body: str) -> str:
    """`body` with `value` computed once and known as `name`."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _nested_type(leaves: Sequence[tuple[list[str], str]]) -> str:
    """The type in which each list of steps leads to a value of the type given beside it."""
    below = defaultdict(list)
    for steps, sql_type in leaves:
        if steps:
            below["[]" if steps[0].startswith("[") else steps[0]].append(
                (steps[1:], sql_type)
            )
    types = {sql_type for steps, sql_type in leaves if not steps}
    if "[]" in below:
        types.add(f"array<{_nested_type(below.pop('[]'))}>")
    if below:
        types.add(
            "struct<"
            + ", ".join(
                f"`{key}`: {_nested_type(inner)}" for key, inner in below.items()
            )
            + ">"
        )
    if len(types) > 1:
        raise ValueError(
            f"The paths ask for one value as {' and as '.join(sorted(types))}."
        )
    return types.pop()
