"""Test language-model scores against a bit-level reference implementation and on held-out documents."""

import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from skytally.llm import context_mixing, scoring
from skytally.llm.context_mixing import TextScorer, train_model, initial_weights
from skytally.llm.queries import lm_scores
from skytally.llm.scoring import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)


def get_bit_contexts(text):
    """Yield (previous four bytes, preceding bits of the current byte, bit) for each bit of the text."""
    data = b"\xfe" * 4 + ascii_lower(text).encode() + b"\xff"
    for offset in range(4, len(data)):
        bits = f"{data[offset]:08b}"
        yield from (
            (data[offset - 4 : offset], bits[:bit_index], int(bits[bit_index]))
            for bit_index in range(8)
        )


def reference_code_length(training, weights, text):
    """Compute the code length in bits as a sequential coder would, predicting each bit before observing it."""
    training_samples = (
        sample
        for training_text in training
        for sample in get_bit_contexts(training_text)
    )
    counts = Counter(
        (context[-n:], bit_prefix, bit)
        for context, bit_prefix, bit in training_samples
        for n in range(1, 5)
    )
    scales = np.ones(17)
    biases = np.zeros(4093)
    samples = list(get_bit_contexts(text))
    total_bits = 0.0
    for start in range(0, len(samples), 1024):
        scale_gradients = np.zeros(17)
        bias_gradients = np.zeros(4093)
        for context, bit_prefix, bit in samples[start : start + 1024]:
            smoothed_prob, logits = 0.5, []
            for n in range(1, 5):
                zeros = counts[context[-n:], bit_prefix, 0]
                ones = counts[context[-n:], bit_prefix, 1]
                smoothed_prob = (ones + 2 * smoothed_prob) / (zeros + ones + 2)
                logits.append(
                    np.clip(math.log(smoothed_prob / (1 - smoothed_prob)), -16, 16)
                )
            prev_byte = context[-1:]
            byte_class = [
                prev_byte.isspace() or prev_byte == b"\xfe",
                prev_byte.islower(),
                prev_byte.isascii(),
                True,
            ].index(True)
            mixed_logit = np.clip(
                weights[byte_class, len(bit_prefix)] @ logits, -16, 16
            )
            scale_index = int(abs(mixed_logit))
            bias_index = (256 * context[-1] + int(f"1{bit_prefix}", 2)) % 4093
            prob_one = 1 / (
                1
                + math.exp(
                    -np.clip(
                        scales[scale_index] * mixed_logit + biases[bias_index], -16, 16
                    )
                )
            )
            total_bits -= math.log2(prob_one if bit else 1 - prob_one)
            scale_gradients[scale_index] += (bit - prob_one) * mixed_logit
            bias_gradients[bias_index] += bit - prob_one
        biases += 0.05 * bias_gradients
        scales = np.clip(
            scales + np.clip(0.002 * scale_gradients, -0.05, 0.05), 0.25, 2
        )
    return total_bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(6)
    return [generate_text(rng, 60) for _ in range(20)]


@pytest.fixture(scope="module")
def model(spark, training):
    return train_model(make_documents(spark, enumerate(training)))


def test_code_lengths_match_reference(model, training, monkeypatch):
    rng = random.Random(7)
    texts = [
        *EDGE_CASE_TEXTS[1:],
        generate_text(rng, 150).title(),
        generate_text(rng, 100, "zy é xq, w9"),
        "ta " * 200,
    ]
    expected = [reference_code_length(training, model.weights, text) for text in texts]
    assert TextScorer(model).code_lengths(pa.array(texts)) == pytest.approx(
        expected, rel=1e-4
    )
    for name, value in {
        "_TEXTS_PER_STEP": 3,
        "_CHUNK_BYTES": 256,
        "_REMEMBERED_GRAMS": 50,
    }.items():
        monkeypatch.setattr(context_mixing, name, value)
        assert TextScorer(model).code_lengths(pa.array(texts)) == pytest.approx(
            expected, rel=1e-4
        )


def test_trained_weights_outperform_initial_weights_on_unseen_text(model):
    unseen_text = pa.array([generate_text(random.Random(23), 3000)])
    baseline_model = model._replace(weights=initial_weights(len(model.orders)))
    assert TextScorer(model).code_lengths(unseen_text) < 0.99 * TextScorer(
        baseline_model
    ).code_lengths(unseen_text)


def test_model_adapts_to_out_of_domain_text(model):
    out_of_domain_text = generate_text(random.Random(8), 300, "zy é xq, w9")
    single_bits, doubled_bits = TextScorer(model).code_lengths(
        pa.array([out_of_domain_text, out_of_domain_text * 2])
    )
    assert doubled_bits - single_bits < 0.95 * single_bits


def test_max_entries_limit_preserves_all_counts(spark, model, training):
    capped_model = train_model(
        make_documents(spark, enumerate(training)), max_entries=1024
    )
    assert len(capped_model.keys) <= 1024 < len(model.keys)
    entries = [
        *zip(capped_model.keys, np.diff(capped_model.totals), strict=True),
        *capped_model.rare.select("key", "n").collect(),
    ]
    assert (
        sum(n for _, n in entries)
        == model.totals[-1]
        == 4 * sum(len(text) + 1 for text in training)
    )
    assert sorted(entries) == list(zip(model.keys, np.diff(model.totals), strict=True))
    assert capped_model.weights == pytest.approx(model.weights, rel=1e-12)
    with pytest.raises(ValueError, match="joined_code_lengths"):
        TextScorer(capped_model)


def test_scores_are_independent_of_broadcast_size(spark, training, monkeypatch):
    for name in (
        "_CHUNK_BYTES",
        "_BYTES_PER_GROUP",
        "_KEYS_PER_BUCKET",
        "_GRAMS_PER_STREAM",
    ):
        monkeypatch.setattr(context_mixing, name, 1024)
    monkeypatch.setattr(scoring, "_CHUNK_BYTES", 1024)
    rng = random.Random(10)
    texts = [
        *training,
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, 400, "zy é xq, w9") for _ in range(4)),
        "ta " * 400,
    ]
    docs = make_documents(
        spark,
        [*enumerate(texts), (1, texts[1]), (400, "Unseen: JQXZ?"), (None, "no id")],
    )

    def collect_scores(**kwargs):
        rows = score_documents(docs, F.col("doc_id") % 4 == 0, **kwargs).collect()
        return [row.score for row in sorted(rows, key=lambda row: str(row.doc_id))]

    expected = collect_scores()
    for n_entries in (0, 1024):
        assert collect_scores(common_entries=n_entries) == pytest.approx(
            expected, rel=1e-9
        )


@pytest.mark.parametrize("common_bytes", [0, 300, 1 << 20])
def test_base_scores_with_edge_case_rows(spark, training, common_bytes):
    rows = list(
        enumerate(
            [
                *training,
                *EDGE_CASE_TEXTS,
                "TA Mi É é",
                *EDGE_CASE_TEXTS,
                generate_text(random.Random(9), 50_000),
            ]
        )
    )
    rows += [rows[1], (None, "no id"), (1, "same id")]
    docs = with_conflicting_columns(
        make_documents(spark, rows), "held_out", "score", "reading"
    )
    scored_rows = score_documents(
        docs, F.col("doc_id") % 4 == 0, common_bytes=common_bytes
    ).collect()

    doc_tokens = [
        (
            doc_id,
            doc_id is not None and doc_id % 4 == 0,
            [*split_words(ascii_lower(text)), None],
        )
        for doc_id, text in rows
    ]
    token_counts = Counter(
        token for _, held_out, tokens in doc_tokens if not held_out for token in tokens
    )
    total_tokens = token_counts.total()
    expected = [
        (
            doc_id,
            held_out,
            len(tokens),
            sum(token in token_counts for token in tokens),
            total_tokens,
        )
        + (
            sum(
                math.log10(
                    (token_counts[token] + 0.1)
                    / (total_tokens + 0.1 * (len(token_counts) + 1))
                )
                for token in tokens
            ),
        )
        for doc_id, held_out, tokens in doc_tokens
    ]
    for row, expected_row in zip(
        sorted((row[:6] for row in scored_rows), key=str),
        sorted(expected, key=str),
        strict=True,
    ):
        assert row == (*expected_row[:5], pytest.approx(expected_row[5], rel=1e-9))
    assert all(-math.inf < row.score < 0 for row in scored_rows)


def test_empty_training_set(spark):
    assert score_documents(make_documents(spark, []), F.lit(False)).collect() == []
    [row] = score_documents(make_documents(spark, [(1, "a b")]), F.lit(True)).collect()
    assert (
        row.n_known,
        row.train_tokens,
        row.base_score,
        row.bits_per_byte,
    ) == pytest.approx((0, 0, 0, 8), abs=1e-5)


def test_held_out_documents_compress(spark, data_dir):
    rows = lm_scores(spark, data_dir).filter("held_out AND n_tokens > 20").collect()
    assert len(rows) > 50
    assert np.median([row.bits_per_byte for row in rows]) < 2.6
