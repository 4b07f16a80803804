"""Group near-duplicate documents by SimHash, using an index of segment variants with one wildcard bit.

If fingerprints within Hamming distance d are split into d // 2 + 1 segments, some segment differs in at most
one bit. Masking each bit of each segment in turn therefore gives such fingerprints a shared bucket key.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, pairwise, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.batches import list_offsets, iter_releasing_memory, union_sets
from skytally.llm.frames import with_group_totals
from skytally.llm.text import document_key, text_or_empty
from skytally.operators.components import connected_components
from skytally.session import materialize, ship_module_to_executors

ship_module_to_executors(__name__)

HASH_SEED = 42

_ALL_BITS = 2**64 - 1
_VOTE_BATCH_SIZE = 2**15


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of non-null text as a signed long.

    The text is ASCII-lowercased, and each shingle of `shingle_words` space-joined words is hashed with XXH64.
    A shorter text forms a single shingle. A bit is set if it is set in more than half of the hashes, counting
    duplicates, so tied bits are 0 and a text with no words has fingerprint 0.
    """

    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in iter_releasing_memory(batches):
            yield pa.array(
                [_fingerprint(text.as_py(), shingle_words) for text in texts],
                pa.int64(),
            )

    return F.arrow_udf(compute_fingerprints, "long")(text.cast("binary"))


def _fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _VOTE_BATCH_SIZE), np.uint64)):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(batch)
    return np.packbits(2 * bit_counts > n_hashes).view(np.int64).item()


def simhash_groups(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return one `(doc_id, fingerprint, component_id)` row per document `(doc_id, text)`.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and `component_id` is
    the smallest id in the connected component. The search is exact. Null and empty texts have fingerprint 0 and
    are matched normally. Rows with duplicate ids are separate documents. Documents with null ids are matched too,
    but `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    labelled = with_group_totals(
        members, "component", F.min("doc_id").alias("component_id")
    )
    return labelled.select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, *, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Deduplicate documents, keeping exactly one unmodified row per `simhash_groups` component.

    The row with the smallest id is kept, nulls last. Ties are broken by text hash, then by the other columns.
    """
    min_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("component")
        .agg(F.min("key").alias("key"))
    )
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.to_json(F.col("row").dropFields("text")))
    )
    return (
        keyed_docs.withColumn("rank", rank)
        .filter("rank = 1")
        .join(min_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    simhashes = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    simhashes = materialize(
        docs.select("doc_id", document_key().alias("key"), simhashes)
    )
    components = connected_components(
        hamming_links(simhashes, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    members = simhashes.join(components, "fingerprint", "left")
    return materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )


class _Variant(NamedTuple):
    """Bit masks for a segment variant: the key bits, the wildcard bit, and the remaining bits outside the segment."""

    kept: int
    wildcard: int
    free: int
    is_first: bool


def hamming_links(
    simhashes: DataFrame, max_distance: int, *, bucket_size: int = 1024
) -> DataFrame:
    """Return edges `(a, b)` with the same connected components as all `fingerprint` pairs within `max_distance`.

    Fingerprints are deduplicated first. Those that share a variant are compared pairwise, and only a spanning
    forest of their edges is emitted. Buckets larger than `bucket_size` are split by segmenting and indexing the
    remaining bits in the same way, which keeps buckets small without missing any matches.
    """
    if not 0 <= max_distance < 64:
        raise ValueError("max_distance must be from 0 to 63.")
    n_segments = max_distance // 2 + 1
    # Each entry explodes into 64 rows, so the partition count must not be based on the small input size.
    n_partitions = int(simhashes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    entries = materialize(
        simhashes.select("fingerprint")
        .distinct()
        .repartition(n_partitions, F.xxhash64("fingerprint"))
    )
    entries = entries.selectExpr("fingerprint", "0L AS bucket", "-1L AS free")
    free_masks, edge_dfs = {_ALL_BITS}, []
    while True:
        variants_by_mask = {
            mask: _build_variants(mask, n_segments) for mask in free_masks
        }
        free_masks = {
            variant.free
            for variants in variants_by_mask.values()
            for variant in variants
        }
        can_split = F.lit(min(mask.bit_count() for mask in free_masks) >= n_segments)
        needs_split = can_split & (F.col("members") > bucket_size)

        index = _explode_variants(entries, variants_by_mask)
        buckets = index.groupBy("bucket").agg(
            F.count("*").alias("members"), F.bit_or("sides").alias("sides")
        )
        buckets = materialize(buckets.filter("members > 1 AND sides = 3").drop("sides"))
        grouped = (
            index.join(buckets.filter(~needs_split), "bucket")
            .groupBy("bucket")
            .agg(F.collect_list("fingerprint"))
        )
        edge_dfs.append(
            grouped.drop("bucket").mapInArrow(
                partial(_spanning_links, max_distance), "a long, b long"
            )
        )
        if buckets.filter(needs_split).isEmpty():
            return reduce(DataFrame.union, edge_dfs)
        entries = materialize(
            index.join(buckets.filter(needs_split), "bucket", "left_semi")
        )


def _build_variants(free_mask: int, n_segments: int) -> list[_Variant]:
    bits = [1 << position for position in range(64) if free_mask >> position & 1]
    segments = (
        bits[start:end]
        for start, end in pairwise(
            len(bits) * i // n_segments for i in range(n_segments + 1)
        )
    )
    return [
        _Variant(sum(seg) - bit, bit, free_mask - sum(seg), bit == seg[0])
        for seg in segments
        for bit in seg
    ]


def _explode_variants(
    entries: DataFrame, variants_by_mask: dict[int, list[_Variant]]
) -> DataFrame:
    """Explode each entry into one row per variant of its free bits.

    Identical segments collide in every variant, but only need comparing in the first. `sides` records the
    value of the wildcard bit, so the other variants' buckets can be skipped unless they contain both values.
    """

    def to_long_sql(mask: int) -> str:
        return f"{mask - (mask >> 63 << 64)}L"

    def to_structs_sql(variants: list[_Variant]) -> str:
        return ", ".join(
            f"struct({to_long_sql(v.kept)}, {to_long_sql(v.wildcard)}, {to_long_sql(v.free)}, {v.is_first})"
            for v in variants
        )

    cases = " ".join(
        f"WHEN {to_long_sql(mask)} THEN array({to_structs_sql(variants)})"
        for mask, variants in variants_by_mask.items()
    )
    exploded = entries.selectExpr(
        "fingerprint",
        "bucket",
        f"inline(CASE free {cases} END) AS (kept, wildcard, free, is_first)",
    )
    return exploded.selectExpr(
        "fingerprint",
        "xxhash64(bucket, wildcard, fingerprint & kept) AS bucket",
        "free",
        "CASE WHEN is_first THEN 3 WHEN (fingerprint & wildcard) = 0 THEN 1 ELSE 2 END AS sides",
    )


def _spanning_links(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compare fingerprints pairwise within each bucket and emit an edge from each one to its union-find root."""
    for batch in batches:
        members = batch[0].flatten().to_numpy()
        offsets = list_offsets(batch[0])
        distinct, nodes = np.unique(members, return_inverse=True)
        roots = np.arange(len(distinct))
        bits = members.view(np.uint64)
        bucket_ends = np.repeat(offsets[1:], np.diff(offsets))
        left, step = np.arange(len(members)), 1
        while len(left := left[left + step < bucket_ends[left]]):
            matches = left[
                np.bitwise_count(bits[left] ^ bits[left + step]) <= max_distance
            ]
            union_sets(roots, nodes[matches], nodes[matches + step])
            step += 1
        is_non_root = roots != np.arange(len(distinct))
        yield pa.record_batch(
            {"a": distinct[is_non_root], "b": distinct[roots[is_non_root]]}
        )
