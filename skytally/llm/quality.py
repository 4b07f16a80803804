"""Quality filters with cutoffs calibrated by Learn-then-Test to bound false rejections (Angelopoulos et al., 2021).

Each rule compares a text metric with a nominal threshold, and a document's `severity` is its highest
metric-to-threshold ratio. The severity cutoff is then calibrated per stratum on labelled documents.
Uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.frames import null_safe_key, join_lookup, with_struct_fields
from skytally.llm.text import (
    WORD_PATTERN,
    document_key,
    let,
    count_matches,
    text_or_empty,
    split_words,
)
from skytally.session import materialize

# Maps each rule to a SQL expression over the `with_text_metrics` columns and its nominal threshold.
RULES = {
    "symbols": ("try_divide(n_symbols, n_words)", 0.1),
    "exclamations": ("try_divide(n_exclamations, n_words)", 0.1),
    "capitals": ("try_divide(n_capitals, word_chars)", 0.3),
    "digits": ("try_divide(n_digits, word_chars)", 0.4),
    "long_words": ("try_divide(word_chars, n_words)", 10.0),
    "short_words": ("try_divide(n_words, word_chars)", 0.4),
    "repeated_lines": ("try_divide(n_dup_lines, n_lines)", 0.5),
    "repeated_phrases": ("try_divide(n_repeat_words, n_words)", 0.2),
}

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW_WORDS = 5

# Candidate cutoffs are the severities 2 ** (rung / 8), from 0.25 to 256, where `rung` is the bin index.
_BINS_PER_DOUBLING = 8
_LOWEST_RUNG, _HIGHEST_RUNG = -16, 64


def with_text_metrics(docs: DataFrame) -> DataFrame:
    """Add the count columns used by the quality rules. All counts are 0 for a null `text`.

    `n_dup_lines` counts non-blank lines that duplicate an earlier line. `n_repeat_words` counts words
    covered by a word 5-gram that occurs more than once in the text.
    """
    text = text_or_empty()

    def build_metrics(words: Column, lines: Column) -> Column:
        metrics = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": count_matches(text, "[#*$%&|<>]"),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": F.size(lines),
            "n_capitals": count_matches(text, r"\p{Lu}"),
            "n_digits": count_matches(text, "[0-9]"),
            "n_exclamations": count_matches(text, "!"),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in metrics.items())
        )

    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return with_struct_fields(
        docs,
        let(
            split_words(text),
            lambda words: let(
                non_blank_lines, lambda lines: build_metrics(words, lines)
            ),
        ),
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    A hash check rules out duplicates for most texts, so only the rest need their n-grams sorted and compared exactly.
    """
    starts = F.sequence(F.lit(0), F.size(words) - WINDOW_WORDS)

    def get_ngram(values: Column, start: Column) -> list[Column]:
        return [F.get(values, start + offset) for offset in range(WINDOW_WORDS)]

    def find_duplicate_starts(ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                F.get(ngrams, i - 1)["words"], F.get(ngrams, i + 1)["words"]
            )

        return F.sort_array(F.filter(ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        increments = F.transform(
            duplicate_starts,
            lambda start, i: F.least(
                start - F.get(duplicate_starts, i - 1), F.lit(WINDOW_WORDS)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def build_entry(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", *get_ngram(words, start)).alias("words"),
            start.alias("start"),
        )

    hashes = F.transform(starts, lambda start: F.xxhash64(*get_ngram(words, start)))
    return (
        F.when(F.size(words) <= WINDOW_WORDS, 0)
        .when(F.size(F.array_distinct(hashes)) == F.size(words) - WINDOW_WORDS + 1, 0)
        .otherwise(
            let(
                let(
                    F.sort_array(F.transform(starts, build_entry)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    *,
    stratum: str = "lang",
    rules: Mapping[str, tuple[str, float]] = RULES,
    max_false_rejection: float = 0.05,
    error_level: float = 0.05,
) -> DataFrame:
    """Flag which documents `(doc_id, text, <stratum>)` are `kept`, calibrating on `labels` `(doc_id, quality)`.

    A text with fewer than 10 words, or more than 20% of its words in duplicate n-grams, is `base_failed` and
    always rejected. Other texts are kept unless their `severity` exceeds their stratum's `cutoff`; see
    `calibrate_cutoffs`. Labels are used only for calibration, so all of them are held out from rule design.

    Returns one row per input row: `doc_id`, `stratum`, the counts from `with_text_metrics`, `base_failed`,
    `severity`, `worst_rule` (the last by name in a tie), `cutoff` and `kept`. Null and empty texts fail the
    base rule. A null stratum is its own group. Null and conflicting labels are ignored, and labels and
    documents are deduplicated for calibration. Other columns are ignored.
    """
    metrics = with_text_metrics(
        docs.select("doc_id", F.col(stratum).alias("stratum"), "text")
    )
    rule_severities = (
        F.struct(
            F.zeroifnull(F.expr(metric_expr) / threshold).alias("severity"),
            F.lit(name).alias("worst_rule"),
        )
        for name, (metric_expr, threshold) in rules.items()
    )
    base_failed = F.expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    )
    metrics = metrics.withColumns(
        {"document": document_key(), "base_failed": base_failed}
    ).drop("text")
    metrics = materialize(
        with_struct_fields(metrics, F.array_max(F.array(*rule_severities)))
    )

    consistent_labels = labels.groupBy("doc_id").agg(
        F.every(F.col("quality") > 0).alias("is_good"), F.max("quality").alias("top")
    )
    consistent_labels = materialize(consistent_labels.filter("is_good = (top > 0)"))
    examples = metrics.filter(~F.col("base_failed")).select(
        "doc_id", "document", "stratum", "severity"
    )
    cutoffs = calibrate_cutoffs(
        examples.join(consistent_labels, "doc_id").distinct(),
        max_false_rejection,
        error_level,
    )

    def apply_cutoff(entry: Column) -> dict[str, Column]:
        within_cutoff = F.coalesce(
            _severity_bin(F.col("severity")) <= entry["rung"], F.lit(True)
        )
        return {
            "cutoff": entry["cutoff"],
            "kept": ~F.col("base_failed") & within_cutoff,
        }

    cutoffs = materialize(
        cutoffs.select(null_safe_key("stratum").alias("key"), "rung", "cutoff")
    )
    return join_lookup(
        metrics.drop("document"),
        null_safe_key("stratum"),
        cutoffs,
        apply_cutoff,
        few_keys=True,
    )


def _severity_bin(severity: Column) -> Column:
    """Return the lowest bin whose cutoff is at least `severity`, or the highest bin plus one if there is none."""
    bin_index = F.greatest(
        F.ceil(_BINS_PER_DOUBLING * F.log2(severity)), F.lit(_LOWEST_RUNG)
    )
    return F.least(bin_index, F.lit(_HIGHEST_RUNG + 1)).cast("int")


def calibrate_cutoffs(
    examples: DataFrame, max_false_rejection: float, error_level: float
) -> DataFrame:
    """Choose each stratum's `cutoff` from labelled examples `(stratum, severity, is_good)`.

    If the examples are a random sample, then with probability 1 - `error_level` no stratum's cutoff rejects
    more than `max_false_rejection` of its good documents. Each cutoff is checked with an exact binomial test.
    A Bonferroni correction splits the significance level across strata. Within a stratum, fixed-sequence
    testing from loosest to strictest needs no further correction. The passing cutoff with the fewest
    misclassified examples is selected, with ties going to the one closest to the nominal thresholds. A stratum
    with too few good examples to validate any cutoff is omitted, and so rejects nothing.
    """
    if not (0 < max_false_rejection < 1 and 0 < error_level < 1):
        raise ValueError(
            "max_false_rejection and error_level must lie between 0 and 1."
        )
    bin_counts = examples.groupBy(
        null_safe_key("stratum").alias("key"),
        _severity_bin(F.col("severity")).alias("rung"),
    ).agg(
        F.count_if("is_good").alias("good"), F.count_if(~F.col("is_good")).alias("bad")
    )
    bin_counts = materialize(bin_counts)
    strata = (
        bin_counts.groupBy("key")
        .agg(F.sum("good").alias("n_good"))
        .filter("n_good > 0")
    )
    rejection_limits = _max_allowed_rejections(
        strata, max_false_rejection, error_level / max(strata.count(), 1)
    )

    cutoff_grid = strata.selectExpr(
        "key", f"explode(sequence({_LOWEST_RUNG}, {_HIGHEST_RUNG + 1})) AS rung"
    )
    cumulative_window = Window.partitionBy("key").orderBy("rung")
    error_counts = (
        cutoff_grid.join(bin_counts, ["key", "rung"], "left")
        .join(rejection_limits, "key")
        .withColumns(
            {
                "good_rejected": F.col("n_good")
                - F.zeroifnull(F.sum("good").over(cumulative_window)),
                "bad_kept": F.zeroifnull(F.sum("bad").over(cumulative_window)),
            }
        )
    )
    valid_cutoffs = error_counts.filter(
        f"good_rejected <= tolerated AND rung <= {_HIGHEST_RUNG}"
    )
    sort_key = F.expr("struct(good_rejected + bad_kept, abs(rung), -rung)")
    best = F.min_by(
        F.struct("rung", "n_good", "tolerated", "good_rejected", "bad_kept"), sort_key
    )
    best_cutoffs = (
        valid_cutoffs.groupBy("key")
        .agg(best.alias("best"))
        .select(F.col("key.value").alias("stratum"), "best.*")
    )
    return best_cutoffs.withColumn(
        "cutoff", F.pow(2, F.col("rung") / _BINS_PER_DOUBLING)
    )


def _max_allowed_rejections(strata: DataFrame, rate: float, alpha: float) -> DataFrame:
    """Return the largest k with P(Binomial(n_good, rate) <= k) <= alpha for each stratum where one exists.

    The PMF is computed from the ratio between consecutive terms. Terms more than 12 standard deviations plus
    40 from the mean are negligible in double precision, so the row count grows only as sqrt(`n_good`).
    """
    trials, k = F.col("n_good"), F.col("k")
    mean = trials * rate
    half_width = 12 * F.sqrt(trials * rate * (1 - rate)) + 40
    k_values = F.sequence(
        F.greatest(F.floor(mean - half_width), F.lit(0)),
        F.least(F.ceil(mean + half_width), trials),
    )
    log_ratio = F.zeroifnull(F.log(F.try_divide(trials - k + 1, k))) + math.log(
        rate / (1 - rate)
    )

    stratum_window = Window.partitionBy("key")
    cumulative_window = stratum_window.orderBy("k")
    terms = strata.withColumn("k", F.explode(k_values)).withColumn(
        "log_mass", F.sum(log_ratio).over(cumulative_window)
    )
    terms = terms.withColumn(
        "mass", F.exp(F.col("log_mass") - F.max("log_mass").over(stratum_window))
    )
    terms = terms.withColumn(
        "tail",
        F.sum("mass").over(cumulative_window) / F.sum("mass").over(stratum_window),
    )
    return (
        terms.filter(F.col("tail") <= alpha)
        .groupBy("key", "n_good")
        .agg(F.max("k").alias("tolerated"))
    )
