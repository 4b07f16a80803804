"""Test secret scanning. All keys and passwords in this file are synthetic."""

import hashlib
import random
import re

import pytest

from skytally.llm.queries import secret_spans
from skytally.llm.secret_scan import (
    ENCODINGS,
    randomness_test,
    scan_secrets,
    screen_tokens,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
)

PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 18),
    "hex": ("[0-9a-f]+", 0, 16),
}


def plain_spans(text):
    spans = [
        (match.start(), match.end(), kind)
        for kind, (pattern, group, min_length) in PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def test_pattern_spans_match_python_regex(spark):
    rng = random.Random(17)
    fragments = [
        "token",
        "API_Key",
        "ſecret",
        "passwd",
        "=",
        ": ",
        '"',
        " ",
        "\n",
        "😀",
    ]
    fragments += ["AKIA", "0123456", "abcdef012", "XY"]
    texts = ["".join(rng.choices(fragments, k=60)) for _ in range(400)]
    texts += [
        *EDGE_CASE_TEXTS,
        "token: secret: hidden-by-the-first",
        "a" * 15,
        "a" * 16,
        "0123456789abcdef é " * 20_000,
    ]
    docs = with_conflicting_columns(
        make_documents(spark, enumerate(texts)), "spans", "matches", "kind"
    )
    rows = scan_secrets(docs).orderBy("doc_id").collect()
    actual = [
        [tuple(span) for span in row.spans if span.kind != "random"] for row in rows
    ]
    assert actual == list(map(plain_spans, texts))
    assert {span.kind for row in rows for span in row.spans} >= set(PATTERNS)


def test_detects_random_keys_without_false_positives(spark):
    rng = random.Random(18)
    keys = [
        "".join(rng.choices(alphabet, k=rng.randint(26, 90)))
        for alphabet in ENCODINGS.values()
        for _ in range(60)
    ]
    keys.append("".join(rng.choices(ENCODINGS["base64"], k=300_000)))
    non_secrets = [
        generate_text(rng, 8).replace(" ", separator)
        for separator in ("", "_", "-", "/")
        for _ in range(60)
    ]
    non_secrets += [
        "getUserAccountDetailsByIdentifier",
        "X" * 40,
        "0123456789abcdef" * 3,
        "ab12" * 10,
        "-" * 50,
        "0" * 64,
    ]
    texts = [f"é😀 {token}." for token in keys + non_secrets]
    rows = (
        scan_secrets(make_documents(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    flagged = [
        (3, len(text) - 1, "random") in row.spans
        for text, row in zip(texts, rows, strict=True)
    ]
    assert sum(flagged[: len(keys)]) >= 0.98 * len(keys) and flagged[len(keys) - 1]
    assert [
        token
        for token, is_flagged in zip(non_secrets, flagged[len(keys) :])
        if is_flagged
    ] == []


@pytest.mark.parametrize(("min_bits", "base62", "base32"), [(80, 14, 16), (64, 11, 13)])
def test_detects_shortest_keys_meeting_entropy_threshold(
    spark, min_bits, base62, base32
):
    rng = random.Random(25)
    min_lengths = {
        "base62": base62,
        "base64": base62,
        "base32": base32,
        "base36": base32,
    }
    key_specs = [
        (ENCODINGS[name], length)
        for name in min_lengths
        for length in range(min_lengths[name], 20)
    ]
    keys = [
        "".join(rng.choices(alphabet, k=length)) for alphabet, length in key_specs * 10
    ]
    non_secrets = [key[: base62 - 1] for key in keys] + [
        "responsibilities",
        "characteristically",
        "Administrations",
    ]
    texts = [f"é {token}." for token in keys + non_secrets]
    rows = (
        scan_secrets(make_documents(spark, enumerate(texts)), min_bits=min_bits)
        .orderBy("doc_id")
        .collect()
    )
    flagged = [
        (2, len(text) - 1, "random") in row.spans
        for text, row in zip(texts, rows, strict=True)
    ]
    assert sum(flagged[: len(keys)]) >= 0.98 * len(keys)
    assert not any(flagged[len(keys) :])


def test_p_values_are_calibrated_for_random_tokens(spark):
    rng = random.Random(19)
    rows = [
        (name, "".join(rng.choices(alphabet, k=200)))
        for name, alphabet in ENCODINGS.items()
        for _ in range(250)
    ]
    tokens_df = spark.createDataFrame(rows, "name string, token string")
    results_df = tokens_df.select(
        "name", randomness_test(tokens_df.token).alias("test")
    )
    assert not uses_python_udf(results_df)
    results = results_df.collect()
    assert sum(row.name == row.test.encoding for row in results) >= 0.99 * len(results)
    assert 0.02 < sum(row.test.p_value <= 0.05 for row in results) / len(results) < 0.06


def test_step_up_threshold_is_computed_per_token_length(spark):
    short_p_values = [2**-9, 2**-6, 2**-5, 2**-5, 2**-3, 1.0]
    long_p_values = [0.0, 2**-5, 1.0, 1.0, 1.0, 1.0]
    rows = [
        (("hex", length, p),)
        for length, p_values in ((20, short_p_values), (40, long_p_values))
        for p in p_values
    ]
    tests_df = spark.createDataFrame(
        rows, "test struct<encoding: string, symbols: int, p_value: double>"
    )
    non_random_df = (
        screen_tokens(tests_df, tests_df, 0.05)
        .filter("NOT is_random")
        .select("test.symbols", "test.p_value")
    )
    assert sorted(non_random_df.collect()) == [
        (20, 2**-9),
        (20, 2**-6),
        (20, 2**-5),
        (20, 2**-5),
        (40, 0.0),
    ]


def test_handles_null_ids_duplicate_ids_and_empty_table(spark):
    rows = [
        (None, "0" * 16),
        (None, "clean"),
        (1, " " + "0" * 16),
        (1, " " + "0" * 16),
        (1, None),
    ]
    actual = [
        (row.doc_id, list(map(tuple, row.spans)))
        for row in scan_secrets(make_documents(spark, rows)).collect()
    ]
    assert sorted(actual, key=str) == sorted(
        ((doc_id, plain_spans(text)) for doc_id, text in rows), key=str
    )
    assert scan_secrets(make_documents(spark, [])).collect() == []


def test_sample_span_digests_match_reference(spark, data_dir):
    texts = dict(
        spark.read.parquet(f"{data_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    rows = secret_spans(spark, data_dir).collect()
    assert len(rows) == len(texts)
    for row in rows:
        spans = [
            f"{kind}:{start}:{end}"
            for start, end, kind in plain_spans(texts[row.doc_id])
        ]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans) >= row.n_random
        assert set(spans) <= set(row.spans.split(","))
