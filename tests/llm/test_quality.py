"""Test quality metrics against a pure-Python reference, and calibration against exact binomial sums."""

import math
import random
from collections import Counter
from fractions import Fraction
from itertools import accumulate

from skytally.llm.quality import calibrate_cutoffs, evaluate_quality, with_text_metrics
from skytally.llm.queries import quality_verdicts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_clashes,
    generate_text,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)

EXAMPLE_SCHEMA = "stratum string, severity double, is_good boolean"
LABEL_SCHEMA = "doc_id long, quality int"


def reference_quality_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_text_metrics_match_reference(spark):
    rng = random.Random(12)
    fragments = ["a ", "b ", "é😀 ", "<#>", "\n", "\r\n", " \n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(90))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        "a a a a a",
        "a a a a a a",
        "1 2 3 4 5 x 1 2 3 4 5",
        generate_text(rng, 100_000) + " z" * 9,
    ]
    metrics_df = with_text_metrics(
        with_conflicting_columns(make_documents(spark, enumerate(texts)), "n_words")
    )
    assert not uses_python_udf(metrics_df)
    for row in metrics_df.collect():
        counts = (
            row.n_words,
            row.word_chars,
            row.n_symbols,
            row.n_dup_lines,
            row.n_repeat_words,
        )
        assert counts == reference_quality_counts(row.text)
        assert kept_its_clashes(row)


def test_tolerated_rejections_match_exact_binomial_bounds(spark):
    stratum_sizes = {
        "too few": 89,
        "just enough": 90,
        "some": 400,
        "many": 3000,
        None: 1000,
    }
    rows = [
        (stratum, 0.5, True)
        for stratum, size in stratum_sizes.items()
        for _ in range(size)
    ]
    cutoffs_df = calibrate_cutoffs(
        spark.createDataFrame(rows, EXAMPLE_SCHEMA), 0.05, 0.05
    )
    actual = {row.stratum: row.tolerated for row in cutoffs_df.collect()}

    def compute_binomial_bound(n):
        pmf = (Fraction(math.comb(n, k) * 19 ** (n - k), 20**n) for k in range(n // 10))
        return (
            sum(cdf <= Fraction(1, 20) / len(stratum_sizes) for cdf in accumulate(pmf))
            - 1
        )

    assert compute_binomial_bound(89) == -1 and compute_binomial_bound(90) == 0
    assert actual == {
        stratum: compute_binomial_bound(size)
        for stratum, size in stratum_sizes.items()
        if size > 89
    }


def test_false_rejection_rate_is_bounded_when_classes_overlap(spark):
    rng = random.Random(13)
    rows = [(str(n % 40), 2 ** rng.uniform(-2, 8), True) for n in range(12_000)]
    rows += [(str(n % 40), 2 ** rng.uniform(3, 8), False) for n in range(24_000)]
    cutoffs = calibrate_cutoffs(
        spark.createDataFrame(rows, EXAMPLE_SCHEMA), 0.2, 0.05
    ).collect()
    false_rejection_rates = [(8 - math.log2(row.cutoff)) / 10 for row in cutoffs]
    assert (
        len(false_rejection_rates) == 40
        and 0.05 < min(false_rejection_rates)
        and max(false_rejection_rates) <= 0.2
    )


def test_evaluate_quality_with_edge_case_rows_and_labels(spark):
    rng = random.Random(14)

    def generate_noisy_text():
        """Return synthetic text corrupted with symbols."""
        return generate_text(rng, 40).replace(" ", "### ")

    clean_rows = [(n, generate_text(rng, 40), None) for n in range(120)]
    rows = [
        *clean_rows,
        (200, generate_noisy_text(), None),
        (None, generate_noisy_text(), None),
        (201, generate_noisy_text(), "rare"),
        (202, None, None),
        (203, "", None),
    ]
    rows += [(204, generate_text(rng, 40), "rare")] * 150
    labels = (
        [(n, 1) for n in range(120)]
        + [(200, 0), (200, 1), (201, None), (None, 1)]
        + [(204, 1)] * 150
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows), "kept", "stratum", "severity"
    )
    evaluated_rows = evaluate_quality(
        docs, spark.createDataFrame(labels, LABEL_SCHEMA)
    ).collect()
    assert len(evaluated_rows) == len(rows)
    assert {row.doc_id for row in evaluated_rows if not row.kept} == {
        200,
        None,
        202,
        203,
    }
    assert {row.doc_id for row in evaluated_rows if row.base_failed} == {202, 203}
    assert {row.stratum: row.cutoff for row in evaluated_rows} == {
        None: 1.0,
        "rare": None,
    }
    assert {row.worst_rule for row in evaluated_rows if row.doc_id in (200, 201)} == {
        "symbols"
    }


def test_empty_tables(spark):
    assert (
        evaluate_quality(
            make_documents(spark, []), spark.createDataFrame([], LABEL_SCHEMA)
        ).collect()
        == []
    )


def test_sample_filtering_agrees_with_quality_labels(spark, data_root):
    sample_dir = str(data_root / "sf0.1")
    evaluated_df = quality_verdicts(spark, sample_dir).join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    outcomes_df = evaluated_df.filter("NOT base_failed").selectExpr(
        "quality", "int(kept)"
    )
    retention_rates = dict(outcomes_df.groupBy("quality").avg("kept").collect())
    assert retention_rates[1] > 0.98 and retention_rates[0] < 0.1
