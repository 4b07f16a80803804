"""Tests for language identification against a reference hypervector implementation and on held-out documents."""

import random
from collections import Counter

import numpy as np
import pytest

from skytally.llm.language import identify_languages, train_profiles, letter_signs
from skytally.llm.queries import language_id
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_clashes,
    generate_text,
    with_conflicting_columns,
)

# Two synthetic languages.
SYLLABLES = {"aa": "ta mi ro ke lu", "bb": "schö pf ung ach ei"}


def count_trigrams(text):
    letters = "".join(char.lower()[0] if char.isalpha() else " " for char in text or "")
    padded = f" {' '.join(letters.split())} "
    return Counter(padded[start : start + 3] for start in range(len(padded) - 2))


def build_normalized_profile(counts):
    profile = np.zeros(2048)
    for trigram, count in counts.items():
        vectors = 1 - 2.0 * letter_signs(
            np.array([0 if char == " " else ord(char) for char in trigram]), 2048
        )
        profile += (
            round(4 * count**0.5)
            * np.roll(vectors[0], 2)
            * np.roll(vectors[1], 1)
            * vectors[2]
        )
    return profile / np.linalg.norm(profile)


@pytest.fixture(scope="module")
def training():
    rng = random.Random(2)
    rows = [
        (n, generate_text(rng, 80, SYLLABLES[lang]), lang)
        for n, lang in enumerate(["aa", "bb"] * 10)
    ]
    return [
        *rows,
        rows[0],
        (None, None, "aa"),
        (50, "123", "digits"),
        (51, "unlabelled", None),
    ]


def test_predictions_match_reference_cosine_similarity(spark, training):
    rng = random.Random(3)
    profiles = train_profiles(make_documents(spark, training))
    assert profiles.languages == ("aa", "bb")
    prototypes = {
        lang: build_normalized_profile(
            sum(
                (count_trigrams(text) for _, text, label in training if label == lang),
                Counter(),
            )
        )
        for lang in SYLLABLES
    }
    unknown_lang_text = generate_text(rng, 200, "ша ми ро ке лю жи да")
    texts = [
        *EDGE_CASE_TEXTS,
        "42 !",
        "TAMI, roke",
        "Schöpfung",
        unknown_lang_text,
        unknown_lang_text,
        generate_text(rng, 120_000, SYLLABLES["bb"]),
    ]
    docs = with_conflicting_columns(
        make_documents(spark, [(None, text, "wrong") for text in texts]), "score"
    )
    rows = identify_languages(docs, profiles).collect()
    assert len(rows) == len(texts) and all(map(kept_its_clashes, rows))
    for row in rows:
        if not (counts := count_trigrams(row.text)):
            assert (row.lang_pred, row.score, row.rejected) == ("und", 0, True)
            continue
        similarities = {
            lang: build_normalized_profile(counts) @ prototype
            for lang, prototype in prototypes.items()
        }
        assert row.lang_pred == max(similarities, key=similarities.get)
        assert row.score == pytest.approx(max(0, *similarities.values()), abs=1e-8)
        assert row.rejected == (row.text == unknown_lang_text)


def test_breaks_ties_alphabetically(spark):
    docs = make_documents(spark, [(1, "same text", "zz"), (2, "same text", "yy")])
    assert {
        row.lang_pred
        for row in identify_languages(docs, train_profiles(docs)).collect()
    } == {"yy"}


def test_empty_training_set(spark):
    profiles = train_profiles(make_documents(spark, []))
    assert identify_languages(make_documents(spark, []), profiles).collect() == []
    rows = (
        identify_languages(make_documents(spark, [(1, "words"), (2, "7")]), profiles)
        .orderBy("doc_id")
        .collect()
    )
    assert [(row.lang_pred, row.rejected) for row in rows] == [
        ("und", False),
        ("und", True),
    ]


def test_raises_when_max_languages_exceeded(spark, training):
    with pytest.raises(ValueError, match="more than 2 values"):
        train_profiles(make_documents(spark, training), max_languages=2)


def test_held_out_accuracy(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    rows = (
        language_id(spark, data_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
        .collect()
    )
    assert len(rows) > 200
    assert np.mean([row.lang == row.lang_pred for row in rows]) >= 0.97
