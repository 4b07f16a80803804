"""Mix sources to target weights by weighted sampling without replacement (Efraimidis and Spirakis, 2006)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.frames import null_safe_key, join_lookup, with_prefix_sum
from skytally.llm.text import WORD_PATTERN, count_matches, safe_ratio, text_or_empty
from skytally.operators.joins import LookupTable
from skytally.session import materialize

_QUALITY_RANGE = (1e-12, 1e12)


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: tuple[float, ...]
) -> DataFrame:
    """Return one `(source, weight)` row per source, assigning weights round-robin in code point order, nulls last."""
    sources = (
        docs.select("source", F.lit(1).alias("one"))
        .distinct()
        .withColumn("all", F.lit(0))
    )
    ranked = with_prefix_sum(sources, "all", F.asc_nulls_last("source"), "one")
    weights = F.lit([float(weight) for weight in weight_cycle])
    return ranked.select(
        "source",
        F.get(weights, (F.col("before") % len(weight_cycle)).cast("int")).alias(
            "weight"
        ),
    )


def prose_quality() -> Column:
    """Return a cheap quality heuristic: 1 for plain prose, falling to 0.1 as markup symbols approach 10% of the bytes."""
    text = text_or_empty()
    return F.greatest(
        F.lit(0.1),
        1 - 10 * safe_ratio(count_matches(text, "[#*$%&|<>!]"), F.octet_length(text)),
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    *,
    size: Column | None = None,
    quality: Column | None = None,
    budget_share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many `copies` of each document `(doc_id, text, source)` to include in a training mix.

    The budget is `budget_share` of the total `size` (word count by default), allocated in proportion to
    `weights` `(source, weight)`. Each `target` is capped at `max_epochs` times its `source_size`, and the excess
    is redistributed to the other sources by weight. Each source first contributes as many full epochs as fit
    its target. To fill the remainder, each document gets an exponential sampling key divided by its `quality`,
    and documents are selected in key order as long as that brings the total closer to the target.

    Adds `size`, `source_size`, `target` and `copies`. Random draws depend only on the seed, id and text, so
    results are deterministic. A null text or size counts as size 0. A null source is its own group. A source
    with no positive weight or with zero size contributes nothing; duplicate weight entries are summed.
    Documents with null or non-positive quality are sampled last. Duplicate rows all count and share a sampling
    key, so they are selected or skipped together. Texts are scanned twice and are not shuffled unless there
    are millions of sources.
    """
    size = (
        count_matches(text_or_empty(), WORD_PATTERN)
        if size is None
        else F.greatest(size.cast("long"), F.lit(0))
    )
    sampling_key = _exponential_key(F.lit(1.0) if quality is None else quality, seed)
    draws = docs.select(
        null_safe_key("source").alias("key"),
        sampling_key.alias("draw"),
        size.alias("size"),
    )
    draws = materialize(draws.groupBy("key", "draw").agg(F.sum("size").alias("size")))
    budgets = _allocate_budgets(draws, weights, budget_share, max_epochs)

    running_totals = LookupTable(budgets, ["key"]).attach(
        with_prefix_sum(draws, "key", F.col("draw"), "size")
    )
    thresholds = (
        running_totals.filter("before + size / 2 < remainder")
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    sampling_plans = materialize(budgets.join(thresholds, "key", "left"))

    def build_output_columns(plan: Column) -> dict[str, Column]:
        copies = plan["epochs"] + F.when(
            sampling_key <= plan["last_draw"], 1
        ).otherwise(0)
        return {
            "size": size,
            "source_size": plan["source_size"],
            "target": plan["target"],
            "copies": copies,
        }

    return join_lookup(
        docs,
        null_safe_key("source"),
        sampling_plans,
        build_output_columns,
        few_keys=True,
    )


def explode_copies(mixed_docs: DataFrame) -> DataFrame:
    """Repeat each row `copies` times, adding a one-based `epoch` column."""
    return mixed_docs.filter("copies > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "copies"))
    )


def _exponential_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2.0**52
    min_quality, max_quality = map(F.lit, _QUALITY_RANGE)
    return -F.log(uniform) / F.least(
        F.greatest(F.nanvl(quality.cast("double"), min_quality), min_quality),
        max_quality,
    )


def _allocate_budgets(
    draws: DataFrame, weights: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Compute each source's target size and split it into full `epochs` and a `remainder`."""
    valid_weights = weights.filter("weight > 0 AND NOT isnan(weight)")
    valid_weights = valid_weights.groupBy(null_safe_key("source").alias("key")).agg(
        F.sum("weight").cast("double").alias("weight")
    )
    sizes = draws.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = materialize(
        sizes.join(valid_weights, "key", "left").fillna({"weight": 0.0})
    )

    size_cap = F.col("source_size") * float(max_epochs)
    target = F.least(
        size_cap, F.col("weight") * _size_per_weight(sources, size_cap, budget_share)
    )
    epochs = F.floor(safe_ratio(target, F.col("source_size")))
    remainder = target - epochs * F.col("source_size")
    return sources.withColumns(
        {"target": target, "epochs": epochs, "remainder": remainder}
    )


def _size_per_weight(
    sources: DataFrame, size_cap: Column, budget_share: float
) -> float:
    """Return the size allocated per unit of weight after redistributing the excess from capped sources."""
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = size_cap <= F.col("weight") * rate
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, size_cap).otherwise(0.0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return rate
        rate = (budget_share * total_size - capped_size) / uncapped_weight
        prev_n_capped = n_capped
