"""Remove exact and near-duplicate lines across a corpus with a deletion-neighbourhood join.

A variant of a line is the result of deleting zero or one characters at a position, tagged with that
position (Bocek, Hunt and Stiller, 2007). Two lines share a variant if and only if their edit distance is
at most one, so each line only needs to be compared with the earliest line for each of its variants.

A corpus has two variants per character, and nearly all are unique. These are pruned in bulk, with no
false negatives, by deleting whole segments first: if no other line matches a line outside a segment,
then none shares a variant whose position is inside that segment.

The same applies to words, so the join runs once at character level and once at word level.

Join keys are computed from exploded rows with short expressions. Spark interprets array lambdas, and the
JVM interprets generated methods larger than 8,000 bytes; either roughly doubles the cost.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.functions.evaluation import evaluate_once
from skytally.llm.frames import join_lookup, with_group_totals
from skytally.llm.text import document_key, let, text_or_empty, split_words
from skytally.session import materialize

_SEGMENTS_PER_STEP = 16
_SHORT_SEGMENT_LENGTH = 32
_OTHER_WHITESPACE = "\t\v\f\r"


class _EditUnit(NamedTuple):
    """Operations for one edit distance unit (character or word). `spelled` normalizes a line for the other functions."""

    name: str
    spelled: Callable[[Column], Column]
    length: Callable[[Column], Column]
    first: Callable[[Column, Column], Column]
    last: Callable[[Column, Column], Column]
    within_one_edit: Callable[[Column, Column], Column]


def _is_non_blank(line: Column) -> Column:
    return F.ltrim(line, F.lit(f" {_OTHER_WHITESPACE}")) != ""


def _normalize_whitespace(line: Column) -> Column:
    has_irregular_whitespace = reduce(
        or_, map(line.contains, ("  ", *_OTHER_WHITESPACE))
    )
    return F.when(
        has_irregular_whitespace, F.array_join(split_words(line), " ")
    ).otherwise(F.trim(line))


def _first_words(text: Column, count: Column) -> Column:
    """Return the first `count` words, or the last `-count` words if `count` is negative."""
    return F.call_function("substring_index", text, F.lit(" "), count)


def _within_one_word_edit(text: Column, other_text: Column) -> Column:
    def suffix_after_edit(
        words: Column, other_words: Column, prefix_length: Column
    ) -> Column:
        return F.slice(
            words,
            prefix_length + 1 + (F.size(words) >= F.size(other_words)).cast("int"),
            F.size(words),
        )

    def is_within_one_edit(a: Column, b: Column) -> Column:
        return F.exists(
            F.sequence(F.lit(0), F.least(F.size(a), F.size(b))),
            lambda i: (F.slice(a, 1, i) == F.slice(b, 1, i))
            & (suffix_after_edit(a, b, i) == suffix_after_edit(b, a, i)),
        )

    return let(
        split_words(text),
        lambda a: let(split_words(other_text), lambda b: is_within_one_edit(a, b)),
    )


_CHARACTERS = _EditUnit(
    "chars",
    lambda line: line,
    F.length,
    F.left,
    F.right,
    lambda a, b: F.levenshtein(a, b, 1) >= 0,
)
_WORDS = _EditUnit(
    "words",
    _normalize_whitespace,
    lambda text: F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" "))) + 1,
    _first_words,
    lambda text, count: _first_words(text, -count),
    _within_one_word_edit,
)


def dedup_lines(
    docs: DataFrame,
    *,
    max_edits: int = 1,
    min_near_chars: int = 16,
    min_near_words: int = 8,
) -> DataFrame:
    """Remove from each `text` every line within `max_edits` (0 or 1) edits of an earlier line in the corpus.

    Lines are split on line feeds and ordered by `doc_id`, then by position. An edit inserts, deletes or
    replaces one code point (if both lines have at least `min_near_chars`) or one word (if both have at least
    `min_near_words`); in shorter lines a single edit changes the meaning. Word comparison ignores differences
    in ASCII whitespace. An earlier line counts as a match even if it is itself removed.
    Blank lines are always kept. Lines are compared in full, regardless of length.

    Replaces `text` and adds `n_lines` (non-blank lines before removal), `removed_lines` (zero-based indices)
    and `n_near` (removed lines with no earlier exact duplicate). Null and empty texts are unchanged.
    Null ids sort last, and different texts with the same id are ordered by hash. Rows with the same id and
    text are treated as one document and all get the same result.
    """
    if max_edits not in (0, 1):
        raise ValueError("max_edits must be 0 or 1.")
    texts = docs.select(document_key().alias("doc"), text_or_empty().alias("text"))
    min_lengths = {_CHARACTERS: min_near_chars, _WORDS: min_near_words}
    first_occurrences = materialize(_first_occurrences(texts, min_lengths))
    line_flags = first_occurrences.select("place.*", F.lit(False).alias("is_near"))
    if max_edits:
        candidates = materialize(
            _join_line_text(_find_half_matches(first_occurrences), texts)
        )
        for unit, min_length in min_lengths.items():
            normalized = candidates.withColumn(
                "line", evaluate_once(unit.spelled(F.col("line")))
            )
            segments = _find_candidate_segments(normalized, unit, min_length)
            near_duplicates = _verify_pairs(
                _candidate_pairs(segments, unit), normalized, unit
            )
            line_flags = line_flags.unionByName(
                materialize(
                    near_duplicates.select("place.*", F.lit(True).alias("is_near"))
                )
            )
    # Repartition first: a document's rows are spread across partitions, so map-side aggregation
    # would only build single-element lists.
    repartitioned = line_flags.repartition("doc")
    by_document = repartitioned.groupBy(F.col("doc").alias("key")).agg(
        F.collect_list(F.when(~F.col("is_near"), F.col("number"))).alias("first"),
        F.collect_set(F.when(F.col("is_near"), F.col("number"))).alias("near"),
    )
    return join_lookup(docs, document_key(), materialize(by_document), _rebuild_text)


def _first_occurrences(
    texts: DataFrame, min_lengths: Mapping[_EditUnit, int]
) -> DataFrame:
    """Return each distinct line's first position (`place`) and blocking keys (`halves`).

    Lines are shuffled as 128-bit hashes rather than full text.
    """
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("number", "line")
    )
    line = F.col("line")
    lines = lines.filter(_is_non_blank(line))
    blocking_keys = []
    for unit, min_length in min_lengths.items():
        text_col, length_col, bucket_col, lower_bucket_col = (
            f"{unit.name}_{suffix}" for suffix in ("text", "length", "own", "shorter")
        )
        lines = lines.withColumn(text_col, unit.spelled(line)).withColumn(
            length_col, unit.length(F.col(text_col))
        )
        lines = lines.withColumns(
            dict(
                zip(
                    (bucket_col, lower_bucket_col),
                    _length_buckets(F.col(length_col), 2, min_length),
                    strict=True,
                )
            )
        )
        blocking_keys += [
            key
            for size_col in (bucket_col, lower_bucket_col)
            for key in _half_keys(F.col(text_col), F.col(size_col), unit)
        ]
    hashed = lines.select(
        F.xxhash64(line).alias("high"),
        F.xxhash64(F.octet_length(line), line).alias("low"),
        F.struct("doc", "number").alias("place"),
        F.array(*blocking_keys).alias("halves"),
    )
    first_occurrences = hashed.groupBy("high", "low").agg(
        F.min("place").alias("place"), F.first("halves").alias("halves")
    )
    return first_occurrences.select("place", F.array_compact("halves").alias("halves"))


def _half_keys(text: Column, size: Column, unit: _EditUnit) -> list[Column]:
    """Return hash keys for the prefix and suffix of `size // 2` units. Both are null if `size` is null."""
    half = F.shiftright(size, 1)
    affixes = {"first": unit.first(text, half), "last": unit.last(text, half)}
    return [
        F.when(size.isNotNull(), F.xxhash64(F.lit(side + unit.name), size, affix))
        for side, affix in affixes.items()
    ]


def _deletion(prefix_length: Column, suffix_length: Column) -> Column:
    """Build a struct describing a deletion by the number of units kept before (`head`) and after (`tail`) it."""
    return F.struct(
        prefix_length.cast("int").alias("head"), suffix_length.cast("int").alias("tail")
    )


def _length_buckets(
    length: Column, n_segments: int, min_length: int
) -> tuple[Column, Column]:
    """Return the two length buckets that determine a string's segment boundaries.

    The first is `length` rounded down to a few significant bits. The second is the bucket for `length - 1`,
    so that adjacent lengths on either side of a boundary share a bucket; it is null if redundant.
    Lengths below `min_length` have a null bucket.
    """

    def round_down(size: Column) -> Column:
        dropped_bits = F.greatest(
            F.length(F.bin(size)) - (n_segments.bit_length() + 1), F.lit(0)
        )
        return size.bitwiseAND(F.call_function("shiftleft", F.lit(-1), dropped_bits))

    bucket = round_down(length)
    return F.when(length >= min_length, bucket), F.when(
        (length > min_length) & (bucket == length), round_down(length - 1)
    )


def _segment_deletion(size: Column, index: Column, n_segments: int) -> Column:
    """Return the deletion of segment `index` out of `n_segments` evenly sized segments.

    Two strings one edit apart match outside one segment of a shared length bucket.
    """
    width = size / n_segments
    return _deletion(F.floor(width * index), size - F.floor(width * (index + 1)))


def _single_deletion(length: Column, index: Column) -> Column:
    """Return the deletion at position `index // 2`: empty for an even `index`, one unit for an odd `index`."""
    return _deletion(F.shiftright(index, 1), length - F.shiftright(index + 1, 1))


def _outside_deletion(text: Column, deletion: Column, unit: _EditUnit) -> Column:
    return F.array(
        unit.first(text, deletion["head"]), unit.last(text, deletion["tail"])
    )


def _inside_deletion(
    text: Column, length: Column, deletion: Column, unit: _EditUnit
) -> Column:
    return unit.last(
        unit.first(text, length - deletion["tail"]),
        length - deletion["head"] - deletion["tail"],
    )


def _variant_key(
    context: Column, text: Column, deletion: Column, unit: _EditUnit
) -> Column:
    prefix_length = deletion["head"]
    suffix_length = deletion["tail"]
    return F.xxhash64(
        context,
        prefix_length,
        suffix_length,
        unit.first(text, prefix_length),
        unit.last(text, suffix_length),
    )


def _filter_shared_variants(variants: DataFrame, *aggregates: Column) -> DataFrame:
    """Keep rows whose `variant` occurs more than once, adding any `aggregates` computed per variant."""
    return with_group_totals(
        variants, "variant", F.count("*").alias("n"), *aggregates, having="n > 1"
    ).drop("n")


def _find_half_matches(first_occurrences: DataFrame) -> DataFrame:
    return _filter_shared_variants(
        first_occurrences.select("place", F.explode("halves").alias("variant"))
    ).select("place")


def _join_line_text(positions: DataFrame, texts: DataFrame) -> DataFrame:
    """Look up the `line` text at each position."""
    indices_by_doc = (
        positions.select("place.*")
        .groupBy("doc")
        .agg(F.collect_set("number").alias("numbers"))
    )
    selected_lines = let(
        F.split("text", "\n"),
        lambda lines: F.transform(
            "numbers",
            lambda n: F.struct(n.alias("number"), F.get(lines, n).alias("line")),
        ),
    )
    joined = texts.join(materialize(indices_by_doc), "doc").select(
        "doc", F.inline(selected_lines)
    )
    return joined.select(F.struct("doc", "number").alias("place"), "line").distinct()


def _find_candidate_segments(
    candidates: DataFrame, unit: _EditUnit, min_length: int
) -> DataFrame:
    """Find the short segments outside which a line matches another line.

    `stretch` holds the segment, `cut` its position, and `variant` a hash of the rest of the line. Each
    iteration splits long segments into much shorter ones, so the cost per line stays linear in its length.
    """
    segment, length, deletion, size, inner_deletion = map(
        F.col, ("stretch", "length", "cut", "size", "inner")
    )
    segments = candidates.select(
        "place",
        F.lit(0).cast("long").alias("variant"),
        _deletion(F.lit(0), F.lit(0)).alias("cut"),
        F.col("line").alias("stretch"),
        evaluate_once(unit.length(F.col("line"))).alias("length"),
    )
    levels = [segments.filter(length >= min_length)]
    while not (
        long_segments := levels[-1].filter(length >= _SHORT_SEGMENT_LENGTH)
    ).isEmpty():
        buckets = F.array(
            *_length_buckets(length, _SEGMENTS_PER_STEP, _SHORT_SEGMENT_LENGTH)
        )
        bucketed = long_segments.withColumn("size", F.explode(buckets)).filter(
            size.isNotNull()
        )
        indexed = bucketed.withColumn(
            "nth", F.explode(F.sequence(F.lit(0), F.lit(_SEGMENTS_PER_STEP - 1)))
        )
        subsegments = indexed.withColumn(
            "inner", _segment_deletion(size, F.col("nth"), _SEGMENTS_PER_STEP)
        ).select(
            "place",
            _variant_key(
                F.xxhash64("variant", size), segment, inner_deletion, unit
            ).alias("variant"),
            _deletion(
                deletion["head"] + inner_deletion["head"],
                deletion["tail"] + inner_deletion["tail"],
            ).alias("cut"),
            _inside_deletion(segment, length, inner_deletion, unit).alias("stretch"),
            (length - inner_deletion["head"] - inner_deletion["tail"]).alias("length"),
        )
        levels.append(materialize(_filter_shared_variants(subsegments)))
    return reduce(DataFrame.unionByName, levels).filter(length <= _SHORT_SEGMENT_LENGTH)


def _candidate_pairs(segments: DataFrame, unit: _EditUnit) -> DataFrame:
    """Generate all variants within the segments and pair each line with the `earliest` line sharing each variant."""
    segment = F.col("stretch")
    length = F.col("length")
    key = _variant_key(
        F.col("variant"), segment, _single_deletion(length, F.col("nth")), unit
    )
    indexed = segments.withColumn("nth", F.explode(F.sequence(F.lit(0), 2 * length)))
    variants = indexed.select("place", "cut", key.alias("variant"))
    pairs = _filter_shared_variants(variants, F.min("place").alias("earliest"))
    return (
        pairs.filter("earliest < place").select("place", "earliest", "cut").distinct()
    )


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, unit: _EditUnit
) -> DataFrame:
    """Keep the candidate pairs whose lines are within one edit.

    A common prefix and suffix do not affect edit distance, so it is computed only on the segments between them.
    """
    joined = pairs.join(candidates, "place").join(
        candidates.toDF("earliest", "other"), "earliest"
    )
    line = F.col("line")
    other_line = F.col("other")
    deletion = F.col("cut")
    segments = (
        _inside_deletion(text, unit.length(text), deletion, unit)
        for text in (line, other_line)
    )
    return joined.filter(
        (
            _outside_deletion(line, deletion, unit)
            == _outside_deletion(other_line, deletion, unit)
        )
        & unit.within_one_edit(*segments)
    )


def _rebuild_text(verdict: Column) -> Column:
    empty_array = F.array().cast("array<int>")
    first_indices = F.coalesce(verdict["first"], empty_array)
    near_dup_indices = F.coalesce(verdict["near"], empty_array)

    def build_result(
        lines: Column, indices: Column, non_blank_indices: Column
    ) -> Column:
        removed_indices = F.array_except(
            non_blank_indices, F.array_except(first_indices, near_dup_indices)
        )
        text = F.array_join(
            F.transform(
                F.array_except(indices, removed_indices), lambda n: F.get(lines, n)
            ),
            "\n",
        )
        return F.struct(
            F.when(F.size(removed_indices) > 0, text)
            .otherwise(F.col("text"))
            .alias("text"),
            F.size(non_blank_indices).cast("long").alias("n_lines"),
            removed_indices.alias("removed_lines"),
            F.size(near_dup_indices).cast("long").alias("n_near"),
        )

    def rebuild_from_lines(lines: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(lines) - 1)
        non_blank_indices = F.filter(indices, lambda n: _is_non_blank(F.get(lines, n)))
        return let(
            non_blank_indices, lambda non_blank: build_result(lines, indices, non_blank)
        )

    return let(F.split(text_or_empty(), "\n"), rebuild_from_lines)
