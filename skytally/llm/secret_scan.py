"""Detect secrets in text using known patterns and randomness tests on long tokens.

The symbols of a generated key are independent and uniform over its encoding's alphabet, unlike those of
words, names and placeholders. This module uses only built-in Spark SQL functions.
"""

from __future__ import annotations

import math
import re
import string
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.text import let, text_or_empty
from skytally.session import materialize

# Maps each span kind, in tie-breaking order, to (regex, capture group of the secret, minimum secret length).
# Assignments below the minimum still consume the text they match. A `random` match is only a candidate, and its
# minimum length is derived from `min_bits`.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    "access": ("AKIA[A-Z0-9]{14,}", 0, 18),
    "hex": ("[0-9a-f]{16,}", 0, 16),
    "random": ("(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{%d,}", 0, None),
}

# Encoding alphabets, smallest first, with the symbols of each ordered by value.
ENCODINGS = {
    "decimal": string.digits,
    "hex": string.digits + "abcdef",
    "upper_hex": string.digits + "ABCDEF",
    "base32": string.ascii_uppercase + "234567",
    "base36": string.digits + string.ascii_lowercase,
    "upper_base36": string.digits + string.ascii_uppercase,
    "base62": string.digits + string.ascii_uppercase + string.ascii_lowercase,
    "base64": string.ascii_uppercase + string.ascii_lowercase + string.digits + "+/",
}

_SYMBOL_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/]")
# P-values are rounded up to 2 ** (-step / 8), which keeps FDR control conservative and the histogram small.
_STEPS_PER_HALVING, _LAST_STEP = 8, 512
# Constants for approximating the complementary error function (Abramowitz and Stegun, formula 7.1.26).
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def scan_secrets(
    docs: DataFrame, *, false_discovery_rate: float = 0.01, min_bits: float = 80
) -> DataFrame:
    """Scan the full text of each document `(doc_id, text)` and return one `(doc_id, spans)` row for each.

    A span is `(start, end, kind)`, with zero-based code point offsets and an exclusive end. Spans are sorted by start,
    then in `SECRET_PATTERNS` order. Matches of one kind are leftmost and non-overlapping, but kinds may overlap.
    Matches of the three known patterns are always kept. A candidate becomes a `random` span if it is long enough to
    hold `min_bits` in its encoding and passes `screen_tokens`. For 80 bits, that requires at least 14 characters.
    The tests have low statistical power at that length, so short mixed-case names can be false positives.

    Null or empty text has no spans. Null and duplicate ids are preserved, and each row gets the spans of its
    own text. Other columns are ignored. Text is read once and never shuffled, and secret values are never stored.
    """
    text = text_or_empty()
    matches = F.concat(
        *(_find_matches(text, kind, min_bits) for kind in SECRET_PATTERNS)
    )
    scanned = materialize(
        docs.select(
            "doc_id",
            F.monotonically_increasing_id().alias("row"),
            matches.alias("matches"),
        )
    )
    matches = scanned.select("row", F.inline("matches"))

    # Each match stores its gap from the previous one, so a running sum per document and kind gives its end offset.
    end = F.sum(F.col("gap") + F.col("length")).over(
        Window.partitionBy("row", "kind").orderBy("nth")
    )
    with_offsets = (
        matches.repartition("row").withColumn("end", end).filter("is_long_enough")
    )
    candidates = matches.filter("kind = 'random' AND is_long_enough")
    with_offsets = screen_tokens(with_offsets, candidates, false_discovery_rate).filter(
        "kind != 'random' OR is_random"
    )

    span = F.struct((F.col("end") - F.col("length")).alias("start"), "end", "kind")
    sortable = F.struct(
        span["start"],
        F.array_position(F.lit(list(SECRET_PATTERNS)), F.col("kind")),
        span.alias("span"),
    )
    spans = with_offsets.groupBy("row").agg(
        F.sort_array(F.collect_list(sortable))["span"].alias("spans")
    )
    return scanned.join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.array()).alias("spans")
    )


def _find_matches(text: Column, kind: str, min_bits: float) -> Column:
    pattern, group, min_length = SECRET_PATTERNS[kind]
    if kind == "random":
        min_length = max(
            1, math.ceil(min_bits / math.log2(max(map(len, ENCODINGS.values()))))
        )
        pattern %= min_length

    def to_struct(match: Column, index: Column, gaps: Column, test: Column) -> Column:
        secret = F.regexp_extract(match, pattern, group) if group else match
        return F.struct(
            F.lit(kind).alias("kind"),
            index.alias("nth"),
            F.length(F.get(gaps, index)).alias("gap"),
            F.length(match).alias("length"),
            F.coalesce(test["bits"] >= min_bits, F.length(secret) >= min_length).alias(
                "is_long_enough"
            ),
            test.alias("test"),
        )

    def to_structs(matches: Column, gaps: Column) -> Column:
        if kind == "random":
            return F.transform(
                matches,
                lambda m, i: let(
                    randomness_test(m), lambda test: to_struct(m, i, gaps, test)
                ),
            )
        null_test = F.lit(None).cast(
            "struct<encoding: string, symbols: int, bits: double, p_value: double>"
        )
        return F.transform(
            matches, lambda match, i: to_struct(match, i, gaps, null_test)
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: let(
            F.when(F.size(matches) > 0, F.split(text, pattern)),
            lambda gaps: to_structs(matches, gaps),
        ),
    )


def randomness_test(token: Column) -> Column:
    """Return `(encoding, symbols, bits, p_value)` under the null hypothesis that the token is random in its encoding.

    Hyphens and underscores are treated as separators and ignored. The encoding is the smallest that contains every
    symbol, but a token without digits is tested as at least base62, because any long word would look nearly
    uniform over a letters-only alphabet. The p-value is Bonferroni-corrected over five tests: chi-squared on
    symbols and on character classes, a runs test around the alphabet's midpoint, serial correlation, and the exact
    probability of word-like casing, which separates short words from keys where chi-squared lacks power.
    """

    def build_encoding(name: str, alphabet: str) -> Column:
        class_sizes = [
            len(re.findall(pattern, alphabet)) for pattern in _SYMBOL_CLASSES
        ]
        return F.expr(
            f"struct('{name}' AS name, '{alphabet}' AS alphabet, array{tuple(class_sizes)} AS class_sizes)"
        )

    def infer_encoding(symbols: Column) -> Column:
        case_expr = F
        for name, alphabet in ENCODINGS.items():
            digit_lookahead = (
                "(?=.*[0-9])" if len(alphabet) < len(ENCODINGS["base62"]) else ""
            )
            case_expr = case_expr.when(
                symbols.rlike(f"^{digit_lookahead}[{alphabet}]*+$"),
                build_encoding(name, alphabet),
            )
        return case_expr

    def run_tests(symbols: Column, encoding: Column) -> Column:
        alphabet = encoding["alphabet"]
        n, base = F.length(symbols), F.length(alphabet)
        values = F.transform(
            F.split(symbols, ""),
            lambda symbol: F.position(symbol, alphabet) - (base + 1) / 2,
        )
        frequency_z = F.greatest(
            _uniformity_score(symbols, alphabet),
            _class_score(symbols, encoding["class_sizes"]),
        )
        frequency_p = let(frequency_z, _normal_upper_tail)
        order_p = 2 * let(
            let(values, lambda centred: _order_score(centred, base)), _normal_upper_tail
        )
        casing_p = F.when(
            symbols.rlike("^([A-Z]?[a-z]++|[A-Z]++)$"), 3 * F.pow(26 / base, n)
        )
        p_value = F.least(F.lit(1.0), 5 * F.least(frequency_p, order_p, casing_p))
        return F.struct(
            encoding["name"].alias("encoding"),
            n.alias("symbols"),
            (n * F.log2(base)).alias("bits"),
            F.when(n > 1, p_value).otherwise(1.0).alias("p_value"),
        )

    stripped = F.regexp_replace(token, "[_-]", "")
    return let(
        stripped,
        lambda symbols: let(
            infer_encoding(symbols), lambda encoding: run_tests(symbols, encoding)
        ),
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _chi_squared_score(statistic: Column, dof: Column) -> Column:
    """Convert a chi-squared statistic to a z-score using the Wilson-Hilferty cube root transformation."""
    variance = 2 / (9 * dof)
    return (F.cbrt(statistic / dof) - 1 + variance) / F.sqrt(variance)


def _uniformity_score(symbols: Column, alphabet: Column) -> Column:
    n = F.octet_length(symbols)
    base = F.octet_length(alphabet)
    squares = F.transform(
        F.split(alphabet, ""),
        lambda symbol: (n - F.octet_length(F.replace(symbols, symbol))) ** 2,
    )
    return _chi_squared_score(_array_sum(squares) * base / n - n, base - 1)


def _class_score(symbols: Column, class_sizes: Column) -> Column:
    """Return the chi-squared z-score of the character class counts, or null if the alphabet has only one class."""
    n = F.octet_length(symbols)
    counts = (F.regexp_count(symbols, F.lit(pattern)) for pattern in _SYMBOL_CLASSES)
    sum_squares = reduce(
        add,
        (
            F.zeroifnull(F.try_divide(count**2, class_sizes[i]))
            for i, count in enumerate(counts)
        ),
    )
    dof = F.nullif(F.size(F.array_remove(class_sizes, 0)) - 1, F.lit(0))
    return _chi_squared_score(sum_squares * _array_sum(class_sizes) / n - n, dof)


def _order_score(values: Column, base: Column) -> Column:
    """Return the larger absolute z-score of the runs test and the lag-1 serial correlation test."""
    n_pairs = F.size(values) - 1

    def compute_z_score(products: Column) -> Column:
        sign_changes = F.size(F.filter(products, lambda product: product < 0))
        return F.greatest(
            F.abs(2 * sign_changes - n_pairs),
            F.abs(_array_sum(products)) * 12 / (base * base - 1),
        ) / F.sqrt(n_pairs)

    return let(
        F.transform(
            F.slice(values, 2, n_pairs), lambda value, i: value * F.get(values, i)
        ),
        compute_z_score,
    )


def _normal_upper_tail(score: Column) -> Column:
    """Return the probability that a standard normal variable exceeds `score`."""
    x = F.abs(score) / math.sqrt(2)
    t = 1 / (1 + _ERFC_SCALE * x)
    tail = (
        reduce(lambda acc, coeff: t * (acc + coeff), reversed(_ERFC_COEFFICIENTS), 0)
        * F.exp(-x * x)
        / 2
    )
    return F.abs((score < 0).cast("int") - tail)


def screen_tokens(
    df: DataFrame, candidates: DataFrame, false_discovery_rate: float
) -> DataFrame:
    """Add `is_random` based on each row's `test`, using thresholds computed from all `candidates` in the corpus.

    The Benjamini-Hochberg procedure identifies non-random tokens, so the expected fraction of real secrets
    among the rejected tokens is at most `false_discovery_rate`. Statistical power grows with length, so each
    encoding and power-of-two length bucket is a separate test family. Otherwise, many easily rejected long tokens
    would relax the threshold for short ones. There are at most 8 x 31 families, so the thresholds are broadcast.
    """
    family = F.struct(
        F.col("test.encoding"), F.length(F.bin("test.symbols")).alias("magnitude")
    )
    step = F.least(
        F.floor(-_STEPS_PER_HALVING * F.log2("test.p_value")), F.lit(_LAST_STEP)
    )
    window = Window.partitionBy("family")
    rank_share = F.sum("count").over(window.orderBy(F.desc("step"))) / F.sum(
        "count"
    ).over(window)
    counts = (
        candidates.groupBy(family.alias("family"), step.alias("step"))
        .count()
        .withColumn("rank_share", rank_share)
    )
    rejected = counts.filter(
        F.pow(2, -F.col("step") / _STEPS_PER_HALVING)
        <= false_discovery_rate * F.col("rank_share")
    )
    thresholds = rejected.groupBy("family").agg(F.min("step").alias("bar"))
    joined = df.withColumn("family", family).join(
        F.broadcast(thresholds), "family", "left"
    )
    return joined.withColumn(
        "is_random", F.coalesce(step < F.col("bar"), F.lit(True))
    ).drop("family", "bar")
