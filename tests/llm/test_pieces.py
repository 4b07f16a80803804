"""Test the transducer against the SentencePiece library and check encode/decode round trips."""

import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor

from skytally.llm.piece_models import parse_model
from skytally.llm.pieces import DEFAULT_MODEL, decode, encode, load_model
from skytally.llm.queries import sentencepiece_ids
from skytally.llm.transducer import PieceTransducer
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_clashes,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def content():
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@pytest.fixture(scope="module")
def model():
    return load_model()


def test_token_ids_match_sentencepiece_and_round_trip(spark, model, library):
    rng = random.Random(10)
    pieces = [piece.replace("▁", " ") for piece in model.ids]
    fragments = [
        " ",
        "  ",
        " " * 17,
        "\n",
        "\t",
        "a",
        "aa",
        "=",
        "-",
        ".",
        "\U0010ffff",
        "́",
        "<s>",
        "<0x41>",
        "ā",
    ]
    texts = ["".join(rng.choices(pieces, k=30)) for _ in range(1500)]
    texts += ["".join(rng.choices(fragments, k=30)) for _ in range(500)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        " ",
        "a▁ b▁▁c",
        " " * 1000,
        "a" * 20_001,
        "=" * 5000,
        generate_text(rng, 200_000),
    ]
    texts += [generate_text(rng, 60_000).replace(" ", ""), " " * 140_000]
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "token_ids"
    )
    encoded_df = encode(docs, model)
    rows = decode(encoded_df.drop("text"), model).orderBy("doc_id").collect()
    assert all(map(kept_its_clashes, rows))
    for text, row in zip(texts, rows, strict=True):
        assert row.token_ids == (None if text is None else library.encode(text))
        assert row.n_tokens == len(row.token_ids or [])
        assert row.text == (text and text.replace("▁", " "))
        assert row.round_trips == (row.text == text)


def test_decodes_null_special_and_invalid_token_ids(spark, model, library):
    hello_ids = library.encode("Hello you")
    id_sequences = [
        None,
        [],
        [1, *hello_ids, 2],
        [None, -1, 99_999, *hello_ids],
        [0],
        [model.byte_ids[0xFF]],
    ]
    rows = (
        decode(
            spark.createDataFrame(
                enumerate(id_sequences), "n int, token_ids array<int>"
            ),
            model,
        )
        .orderBy("n")
        .collect()
    )
    assert [row.text for row in rows] == [
        None,
        "",
        "Hello you",
        "Hello you",
        library.decode([0]),
        "�",
    ]


def test_unigram_model_selects_highest_scoring_segmentation(content):
    # Synthetic model: the same pieces and scores, with the model type patched to unigram.
    unigram_proto = content.replace(b"\x18\x02 \x80\xfa\x01", b"\x18\x01 \x80\xfa\x01")
    model = parse_model(unigram_proto)
    processor = SentencePieceProcessor(model_proto=unigram_proto)
    assert not model.is_bpe
    words = generate_text(random.Random(11), 2000).split()
    segmentations = (
        PieceTransducer(model)
        .transduce(pa.array([f" {word}" for word in words]))
        .to_pylist()
    )
    for word, token_ids in zip(words, segmentations, strict=True):
        assert processor.decode(token_ids) == word
        assert sum(model.scores[token_id] for token_id in token_ids) == sum(
            model.scores[token_id] for token_id in processor.encode(word)
        )


def test_rejects_lossy_normaliser(content):
    with pytest.raises(ValueError, match="lossless normaliser"):
        parse_model(
            content.replace(
                b"identity\x12\x00\x18\x01 \x00", b"identity\x12\x00\x18\x01 \x01"
            )
        )


@pytest.mark.parametrize("rows", [[], [(None, None)], [(1, "")]])
def test_empty_or_null_input_produces_no_tokens(spark, model, rows):
    assert [
        row.n_tokens for row in encode(make_documents(spark, rows), model).collect()
    ] == [0] * len(rows)


def test_sample_documents_match_sentencepiece(spark, data_dir, library):
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    actual = {
        row.doc_id: (row.token_ids, row.round_trips)
        for row in sentencepiece_ids(spark, data_dir).collect()
    }
    assert actual == {
        doc_id: (library.encode(text), True) for doc_id, text in texts.items()
    }
