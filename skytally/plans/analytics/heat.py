"""Hottest-city rankings, heat spells and heat stress metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.functions.measures import heat_index_c, is_plausible
from skytally.functions.times import hour_number, hour_of_day, utc_date

# Minimum heat index, in degrees Celsius, for each heat stress level.
STRESS_LEVELS = {"caution": 27.0, "extreme_caution": 32.0, "danger": 41.0}


def rank_hottest(daily: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each date's hottest cities; ties share a rank. Spark applies the top-N limit per task before the shuffle."""
    heat_rank = F.rank().over(
        Window.partitionBy("obs_date").orderBy(F.desc("max_temp_c"))
    )
    ranked = daily.select(
        "obs_date", "city", "max_temp_c", heat_rank.alias("heat_rank")
    )
    return ranked.filter(F.col("heat_rank") <= top_n)


def find_heat_spells(
    daily: DataFrame, threshold_c: float = 35.0, min_days: int = 2
) -> DataFrame:
    """Find each city's runs of consecutive hot days, with the peak temperature and the first date it was reached."""
    # Gaps and islands: a date minus its row number among the city's hot days is constant within a run.
    spell_id = F.unix_date("obs_date") - F.row_number().over(
        Window.partitionBy("city").orderBy("obs_date")
    )
    return (
        daily.filter(F.col("max_temp_c") >= threshold_c)
        .withColumn("spell", spell_id)
        .groupBy("city", "spell")
        .agg(
            F.min("obs_date").alias("first_date"),
            F.max("obs_date").alias("last_date"),
            F.count("*").alias("hot_days"),
            F.max("max_temp_c").alias("peak_temp_c"),
            F.min_by("obs_date", F.struct(-F.col("max_temp_c"), "obs_date")).alias(
                "peak_date"
            ),
        )
        .filter(F.col("hot_days") >= min_days)
        .drop("spell")
    )


def measure_heat_stress(readings: DataFrame) -> DataFrame:
    """Compute the peak heat index and the number of clock hours reaching each stress level, per city and UTC date."""
    heat_index = F.round(heat_index_c(F.col("temp_c"), F.col("humidity")), 6)
    # A day's hours fit in an integer bitmask, which avoids a distinct aggregate.
    hour_bit = F.call_function(
        "shiftleft", F.lit(1), hour_of_day(hour_number("obs_time_utc"))
    )
    stress_hour_counts = [
        F.bit_count(
            F.bit_or(F.when(F.col("index") >= threshold_c, hour_bit).otherwise(0))
        ).alias(f"{level}_hours")
        for level, threshold_c in STRESS_LEVELS.items()
    ]
    return (
        readings.filter(is_plausible("temp_c") & is_plausible("humidity"))
        .withColumn("index", heat_index)
        .groupBy("city", utc_date("obs_time_utc").alias("obs_date"))
        .agg(
            F.max("temp_c").alias("max_temp_c"),
            F.max("index").alias("max_heat_index_c"),
            *stress_hour_counts,
        )
    )
