"""Encode and decode corpora with a SentencePiece model. Neither operation requires a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    iter_chunks,
    to_binary_array,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    raw_bytes,
    iter_releasing_memory,
)
from skytally.llm.frames import with_struct_fields
from skytally.llm.piece_models import SPACE_MARK, PieceModel, parse_model
from skytally.llm.transducer import PieceTransducer
from skytally.session import ship_module_to_executors

ship_module_to_executors(__name__)

DEFAULT_MODEL = "piece_bpe_32k.model"

_TEXT_CHUNK_BYTES = 2 << 20
_LATTICE_CHUNK_BYTES = 64 << 10


def load_model(path: str | None = None) -> PieceModel:
    """Load a model from a local file on the driver, defaulting to `DEFAULT_MODEL` in `$TOKENIZER_DIR`."""
    return parse_model(
        Path(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)
        ).read_bytes()
    )


def encode(docs: DataFrame, model: PieceModel) -> DataFrame:
    """Tokenize each full `text`, adding its SentencePiece `token_ids`, `n_tokens` and `round_trips`.

    `round_trips` is true if decoding the ids reproduces the text. This holds unless the text contains the
    whitespace marker U+2581, which decodes to a space. Control strings such as `<s>` are treated as plain text.
    An empty text has no ids. A null text has null ids, 0 tokens and a true `round_trips`. Invalid UTF-8 is
    replaced with U+FFFD before encoding. Rows are encoded independently, so duplicates get identical results.
    """
    encoder = _Encoder(model)
    decoder = _Decoder(model)

    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (
            chunk
            for batch in iter_releasing_memory(batches)
            for chunk in iter_chunks(batch, _TEXT_CHUNK_BYTES)
        ):
            ids = encoder.encode(texts)
            columns = {
                "token_ids": ids,
                "n_tokens": np.diff(list_offsets(ids)),
                "round_trips": pc.equal(
                    decoder.decode(ids), texts.cast(pa.large_binary())
                ).fill_null(True),
            }
            yield pa.record_batch(columns).to_struct_array()

    encode_udf = F.arrow_udf(
        encode_batches, "token_ids array<int>, n_tokens long, round_trips boolean"
    )
    return with_struct_fields(
        docs, encode_udf(F.make_valid_utf8(F.col("text").cast("string")))
    )


def decode(df: DataFrame, model: PieceModel) -> DataFrame:
    """Decode `token_ids` into a `text` column.

    A null list decodes to null. Control, null and out-of-vocabulary ids are skipped, and byte pieces that
    form invalid UTF-8 decode to U+FFFD.
    """
    decoder = _Decoder(model)

    def decode_batch(ids: pa.Array) -> pa.Array:
        return decoder.decode(ids).cast(pa.binary())

    return df.withColumn(
        "text",
        F.make_valid_utf8(
            F.arrow_udf(decode_batch, "binary")("token_ids").cast("string")
        ),
    )


class _Encoder:
    """Splits texts at boundaries no piece can cross, so each distinct word in a batch is tokenized only once."""

    def __init__(self, model: PieceModel):
        self.transducer = PieceTransducer(model)
        self.prefix = " " if model.dummy_prefix else ""

    def encode(self, texts: pa.Array) -> pa.Array:
        non_null_texts = texts.fill_null("")
        prefixed = pc.if_else(
            pc.equal(non_null_texts, ""),
            non_null_texts,
            pc.utf8_replace_slice(non_null_texts, 0, 0, self.prefix),
        )
        data, offsets = raw_bytes(prefixed)

        is_boundary = np.zeros(len(data) + 1, bool)
        if not self.transducer.spans_words:
            is_space = data == ord(" ")
            is_boundary[1:-1] = (
                is_space[1:] & ~is_space[:-1] & (data[:-1] != SPACE_MARK.encode()[-1])
            )
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = (
            to_binary_array(data, boundaries)
            .view(pa.large_string())
            .dictionary_encode()
        )
        encoded_chunks = [
            self.transducer.transduce(chunk)
            for chunk in iter_chunks(words.dictionary, _LATTICE_CHUNK_BYTES, 1)
        ]
        ids = (
            pa.chunked_array(encoded_chunks, pa.list_(pa.int32()))
            .combine_chunks()
            .take(words.indices)
        )
        return to_list_array(
            ids.flatten(),
            list_offsets(ids)[np.searchsorted(boundaries, offsets)],
            texts.is_null(),
        )


class _Decoder:
    """Decodes token ids with an id-to-bytes lookup table, since the inverse transducer is deterministic."""

    def __init__(self, model: PieceModel):
        self.silent = len(model.surfaces)
        space_prefixed_ids = {
            token_id
            for piece, token_id in model.ids.items()
            if model.dummy_prefix and piece[0] == SPACE_MARK
        }
        first_token_surfaces = [
            surface[token_id in space_prefixed_ids :]
            for token_id, surface in enumerate(model.surfaces)
        ]
        self.surfaces = pa.array(
            [*model.surfaces, b"", *first_token_surfaces], pa.large_binary()
        )
        self.spells = np.array([*map(bool, model.surfaces), False])

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = list_offsets(id_lists)
        ids = np.where((ids >= 0) & (ids < self.silent), ids, self.silent)
        if not (has_surface := self.spells[ids]).all():
            ids = ids[has_surface]
            offsets = lengths_to_offsets(has_surface)[offsets]
        ids[offsets[:-1][np.diff(offsets) > 0]] += self.silent + 1
        data, byte_offsets = raw_bytes(self.surfaces.take(ids))
        return pc.if_else(
            id_lists.is_valid(), to_binary_array(data, byte_offsets[offsets]), None
        )
