"""Discover the JSON paths and types present in provider payloads."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions import json_text
from skytally.plans.collection.payloads import filter_with_payload
from skytally.session import ship_module_to_executors

ship_module_to_executors(__name__)

_TOKEN = re.compile(rf"{json_text.STRING_PATTERN}:?|[a-z]+|[^,]")
# Maps the first character of a masked value to its JSON type.
_TYPES = {
    "{": "object",
    "[": "array",
    '"': "string",
    "0": "number",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def discover_paths(responses: DataFrame) -> DataFrame:
    """Return every JSON path and type per source, with its response count and first and last seen times.

    Paths look like `weather[].id`. Values are masked before the shuffle, reducing each body to a skeleton.
    Most bodies share a few skeletons, so responses are counted per skeleton and only distinct skeletons
    are expanded into paths.
    """
    skeletons = (
        filter_with_payload(responses)
        .select(
            "response_id",
            "source",
            "ingest_ts",
            F.expr(json_text.mask_json_values("body")).alias("skeleton"),
        )
        .distinct()
        .groupBy("source", "skeleton")
        .agg(
            F.count("*").alias("responses"),
            F.min("ingest_ts").alias("first"),
            F.max("ingest_ts").alias("last"),
        )
    )
    path_types_udf = F.arrow_udf(
        _extract_path_types, "array<struct<json_path: string, json_type: string>>"
    )
    return (
        skeletons.select("*", F.inline(path_types_udf("skeleton")))
        .groupBy("source", "json_path", "json_type")
        .agg(
            F.sum("responses").alias("responses"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
    )


def _extract_path_types(skeletons: pa.Array) -> pa.Array:
    entry_type = pa.struct({"json_path": pa.string(), "json_type": pa.string()})
    return pa.array(
        [list(set(_walk(skeleton))) for skeleton in skeletons.to_pylist()],
        pa.list_(entry_type),
    )


def _walk(skeleton: str) -> Iterator[tuple[str, str]]:
    """Yield the path and type of every value in a JSON object. Uses a stack to avoid the recursion limit."""
    path, stack = "", [("", "")]
    for token in _TOKEN.findall(skeleton, 1):
        if token.endswith(":"):
            path = (
                stack[-1][1] + json.loads(token[:-1]).encode(errors="replace").decode()
            )
        elif token in "]}":
            path = stack.pop()[0]
        else:
            yield path, _TYPES[token[0]]
            if token in "[{":
                stack.append((path, f"{path}."))
                path += "[]"
