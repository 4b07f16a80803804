"""Approximate aggregations using mergeable sketches, which use fixed memory regardless of group size."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.functions.times import utc_date
from skytally.plans.analytics.readings import filter_valid_temperatures


def temperature_quantiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the 5th, 50th and 95th temperature percentiles per source and UTC date, within `rank_error`."""
    quantiles = F.percentile_approx(
        "temp_c", [0.05, 0.5, 0.95], math.ceil(1 / rank_error)
    )
    by_source_date = filter_valid_temperatures(readings).groupBy(
        "source", utc_date("obs_time_utc").alias("obs_date")
    )
    return by_source_date.agg(
        F.count("*").alias("readings"),
        quantiles[0].alias("p05"),
        quantiles[1].alias("p50"),
        quantiles[2].alias("p95"),
    )


def distinct_counts(lake: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Count rows and estimate distinct cities and readings per source and date. Source totals have a null date.

    Theta sketches keep the smallest hashes, so row order and duplicates do not affect the estimates.
    Totals are computed by merging the daily sketches. The standard error is 2 ** (-log2_entries / 2).
    """
    log2_size = F.lit(log2_entries)
    daily_sketches = (
        lake.filter(F.col("city").isNotNull())
        .groupBy("source", utc_date("obs_time_utc").alias("obs_date"))
        .agg(
            F.count("*").alias("row_count"),
            F.theta_sketch_agg(F.xxhash64("city"), log2_size).alias("cities"),
            F.theta_sketch_agg(F.xxhash64("city", "obs_time_utc"), log2_size).alias(
                "readings"
            ),
        )
    )
    return daily_sketches.groupingSets(
        [["source", "obs_date"], ["source"]], "source", "obs_date"
    ).agg(
        F.sum("row_count").alias("row_count"),
        F.theta_sketch_estimate(F.theta_union_agg("cities", log2_size)).alias(
            "approx_cities"
        ),
        F.theta_sketch_estimate(F.theta_union_agg("readings", log2_size)).alias(
            "approx_readings"
        ),
    )


def most_polled_cities(
    polls: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return all cities with at least `min_share` of a source's calls, and none below `min_share - max_error`."""
    # A frequent-items sketch with m counters is off by at most 3.5 / m of all rows; target half of `max_error`.
    num_counters = math.ceil(3.5 / (max_error / 2))
    max_cities = math.ceil(1 / (min_share - max_error))
    top_cities = F.call_function(
        "approx_top_k", F.col("city"), F.lit(max_cities), F.lit(num_counters)
    )
    return (
        polls.groupBy("source")
        .agg(F.count("*").alias("source_calls"), top_cities.alias("leaders"))
        .select(
            "source", F.inline("leaders").alias("city", "approx_calls"), "source_calls"
        )
        .filter(
            F.col("approx_calls") >= F.col("source_calls") * (min_share - max_error / 2)
        )
    )
