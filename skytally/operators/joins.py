"""Joins between a large, skewed table and a lookup table with one or two rows per key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


class LookupTable:
    """A table with one or two rows per key, for joining to data whose join key may be skewed.

    Spark would shuffle the large side before discovering that the lookup table is small, so its size is
    measured once up front. Up to `broadcast_limit` bytes it is broadcast. Otherwise both sides are shuffled and
    adaptive query execution (AQE) splits skewed partitions, replicating only the matching lookup partitions.
    """

    def __init__(
        self,
        entries: DataFrame,
        key: Sequence[str],
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ):
        self.entries = entries
        self.key = list(key)
        self.broadcast_limit = broadcast_limit

    @cached_property
    def _is_small(self) -> bool:
        size_bytes = self.entries.agg(
            F.sum(F.octet_length(F.to_json(F.struct("*"))))
        ).first()[0]
        return (size_bytes or 0) <= self.broadcast_limit

    def attach(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join `df` to the lookup table, broadcasting the table if it is small enough."""
        return df.join(
            F.broadcast(self.entries) if self._is_small else self.entries, self.key, how
        )


def null_safe_left_join(
    df: DataFrame, entries: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join on `key`, treating nulls as equal. Relies on AQE to split skewed partitions."""
    key_aliases = {column: f"matched_{column}" for column in key}
    condition: list[Column] = [
        F.col(column).eqNullSafe(F.col(alias)) for column, alias in key_aliases.items()
    ]
    return df.join(entries.withColumnsRenamed(key_aliases), condition, "left").drop(
        *key_aliases.values()
    )
