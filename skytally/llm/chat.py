"""Format conversations for training with vectorized byte operations, and parse the result.

A turn is serialized as `<|im_start|>role\\ntext<|im_end|>\\n`. In roles and texts, every `<|` is escaped
by inserting a backslash between its characters, even if backslashes are already there. Input therefore
cannot inject a marker, other backslashes are unchanged, and escaping is always reversible.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skytally.llm.batches import (
    to_binary_array,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
)
from skytally.llm.frames import with_struct_fields
from skytally.session import ship_module_to_executors

ship_module_to_executors(__name__)

TURN_START = "<|im_start|>"
ROLE_END = "\n"
TURN_END = "<|im_end|>\n"

_ESCAPED_MARKER = re.compile(r"<\\(\\*)\|")
_FORMATTED_SCHEMA = "formatted string, loss_spans array<struct<start: long, end: long>>"
_DIGEST_SCHEMA = "n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
_ROWS_PER_BATCH = 4096


def format_chats(
    turns: DataFrame,
    *,
    loss_role: str = "assistant",
    part_turns: int = 256,
    part_bytes: int = 4 << 20,
) -> DataFrame:
    """Format turns `(conv_id, turn, role, text)` as rows `(conv_id, part, formatted, loss_spans)`.

    `loss_spans` locates the texts of `loss_role` in `formatted`, as end-exclusive code point offsets. Most
    conversations produce one row. To limit row and task size, long ones are split at turn boundaries,
    every `part_turns` turn numbers and roughly every `part_bytes`. Concatenating the rows in `part`
    order gives the full conversation. Turns are never truncated.

    Turns are ordered by `turn`, nulls last, with ties broken by role and then text. Duplicate rows are
    preserved. A null role or text is treated as empty, and rows with a null `conv_id` form one
    conversation. Other columns are ignored, and empty input produces empty output.
    """
    role, text = (
        F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit("")))
        for name in ("role", "text")
    )
    turn_number = F.coalesce(F.col("turn").cast("long"), F.lit(2**63 - 1))
    turns = turns.select(
        "conv_id", turn_number.alias("turn"), role.alias("role"), text.alias("text")
    )

    turn_window = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "text")
    turn_bytes = (
        F.octet_length("role")
        + F.octet_length("text")
        + len(TURN_START + ROLE_END + TURN_END)
    )
    with_offsets = turns.withColumn("block", F.expr(f"turn div {part_turns}")).select(
        "conv_id",
        "block",
        (
            F.sum(turn_bytes).over(
                turn_window.rowsBetween(Window.unboundedPreceding, 0)
            )
            - turn_bytes
        ).alias("at"),
        _escape_markers(_escape_role(F.col("role"))).alias("role"),
        _escape_markers(F.col("text")).alias("text"),
        (F.col("role") == loss_role).alias("trained"),
    )
    parts = with_offsets.groupBy(
        "conv_id", "block", F.expr(f"at div {part_bytes}").alias("piece")
    ).agg(
        F.sort_array(F.collect_list(F.struct("at", "role", "text", "trained"))).alias(
            "turns"
        )
    )
    parts = parts.select("conv_id", F.struct("block", "piece").alias("part"), "turns")
    return with_struct_fields(
        parts, F.arrow_udf(_assemble, _FORMATTED_SCHEMA)("turns")
    ).drop("turns")


def _escape_markers(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def _escape_role(role: Column) -> Column:
    return F.replace(
        F.replace(role, F.lit("%"), F.lit("%25")), F.lit(ROLE_END), F.lit("%0A")
    )


def _assemble(parts: pa.Array) -> pa.Array:
    """Build each part's text and loss spans, scattering the five segments of every turn into one buffer."""
    turns = parts.flatten()
    turn_offsets = list_offsets(parts)
    prefix, separator, suffix = (
        pa.repeat(marker, len(turns)) for marker in (TURN_START, ROLE_END, TURN_END)
    )
    segments = [prefix, turns.field("role"), separator, turns.field("text"), suffix]
    num_segments, text_segment = len(segments), 3

    byte_lengths = np.column_stack(
        [pc.binary_length(segment).to_numpy() for segment in segments]
    )
    byte_offsets = lengths_to_offsets(byte_lengths.ravel())
    buffer = pa.allocate_buffer(int(byte_offsets[-1]))
    output = np.frombuffer(buffer, np.uint8)
    for i, segment in enumerate(segments):
        output[concat_ranges(byte_offsets[i:-1:num_segments], byte_lengths[:, i])] = (
            raw_bytes(segment)[0]
        )
    formatted = to_binary_array(buffer, byte_offsets[num_segments * turn_offsets]).cast(
        pa.string()
    )

    char_offsets = lengths_to_offsets(
        np.column_stack(
            [pc.utf8_length(segment).to_numpy() for segment in segments]
        ).ravel()
    )
    loss_mask = turns.field("trained").to_numpy(zero_copy_only=False)
    part_starts = np.repeat(
        char_offsets[num_segments * turn_offsets[:-1]], np.diff(turn_offsets)
    )[loss_mask]
    text_indices = num_segments * np.flatnonzero(loss_mask) + text_segment
    bounds = [
        char_offsets[text_indices] - part_starts,
        char_offsets[text_indices + 1] - part_starts,
    ]
    spans = to_list_array(
        pa.StructArray.from_arrays(bounds, ["start", "end"]),
        lengths_to_offsets(loss_mask)[turn_offsets],
    )
    return pa.StructArray.from_arrays([formatted, spans], ["formatted", "loss_spans"])


def unescape(text: str) -> str:
    """Reverse the marker escaping applied during formatting."""
    return _ESCAPED_MARKER.sub(r"<\1|", text)


def parse_turns(formatted: str) -> Iterator[tuple[str, str]]:
    """Yield the original role and text of each turn in a formatted conversation."""
    for turn in formatted.split(TURN_START)[1:]:
        role, _, text = turn.removesuffix(TURN_END).partition(ROLE_END)
        yield unescape(role).replace("%0A", ROLE_END).replace("%25", "%"), unescape(
            text
        )


def audit_chats(formatted: DataFrame) -> DataFrame:
    """Parse the output of `format_chats` and return one row of counts and digests per conversation.

    `turns_sha256` covers each turn's role and text, each followed by a newline. `loss_chars` and
    `loss_sha256` cover the unescaped text in the loss spans. SHA-256 is sequential, so all parts
    of a conversation stream through a single task, which holds only one batch in memory at a time.
    """
    schema = StructType(
        [formatted.schema["conv_id"], *StructType.fromDDL(_DIGEST_SCHEMA)]
    )
    arrow_schema = to_arrow_schema(schema)

    def audit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (part for batch in batches for part in batch.to_pylist())
        rows = (
            {"conv_id": key, **_compute_digests(group)}
            for key, group in groupby(parts, lambda part: part["conv_id"])
        )
        while batch_rows := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    return (
        formatted.repartition("conv_id")
        .sortWithinPartitions("conv_id", "part")
        .mapInArrow(audit_partition, schema)
    )


def _compute_digests(parts: Iterable[dict]) -> dict:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    counts = {"n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        counts["formatted_chars"] += len(part["formatted"])
        for role, text in parse_turns(part["formatted"]):
            counts["n_turns"] += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = unescape(part["formatted"][span["start"] : span["end"]])
            counts["loss_chars"] += len(text)
            loss_hash.update(text.encode())
    return {
        **counts,
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
