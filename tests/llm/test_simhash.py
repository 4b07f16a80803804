"""Test SimHash clustering against a brute-force pairwise reference implementation."""

import random
from itertools import combinations

import pytest
import xxhash

from skytally.llm.queries import simhash_components
from skytally.llm.simhash import drop_near_duplicates, hamming_links, simhash_groups
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_documents,
    kept_its_clashes,
    generate_text,
    find_connected_components,
    with_conflicting_columns,
    split_words,
)


def reference_fingerprint(text):
    words = split_words(ascii_lower(text))
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_clusters(fingerprints, max_distance=3):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


@pytest.mark.parametrize(
    ("max_distance", "bucket_size"), [(3, 1024), (3, 24), (0, 1024), (1, 1), (4, 64)]
)
def test_hamming_link_components_match_brute_force(spark, max_distance, bucket_size):
    rng, values = random.Random(15), set()

    def flip_random_bits(value, positions):
        return value ^ sum(1 << bit for bit in rng.sample(positions, rng.randint(1, 5)))

    for _ in range(300):
        values |= {
            (base_value := rng.getrandbits(64)),
            flip_random_bits(base_value, range(64)),
        }
    values |= {
        flip_random_bits(flip_random_bits(2**63, range(24)), range(36))
        for _ in range(200)
    }
    fingerprints = {value - (value >> 63 << 64): value for value in values}
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in fingerprints] * 2, "fingerprint long"
    )
    edges = hamming_links(
        fingerprints_df, max_distance, bucket_size=bucket_size
    ).collect()
    assert find_connected_components(fingerprints, edges) == reference_clusters(
        fingerprints, max_distance
    )


def test_clusters_near_duplicates_and_edge_case_texts(spark):
    rng = random.Random(16)
    original_words = generate_text(rng, 900).split()
    near_duplicates = [
        " ".join(
            [*original_words[:position], "CHANGED", *original_words[position + 1 :]]
        )
        for position in range(0, 900, 30)
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *near_duplicates,
                near_duplicates[0].upper(),
                "a b c d",
                "ÉA",
                "éa",
                generate_text(rng, 70_000),
            ]
        )
    )
    fingerprints = {
        doc_id: reference_fingerprint(text) for doc_id, text in texts.items()
    }
    clusters = reference_clusters(fingerprints)
    rows = simhash_groups(
        with_conflicting_columns(
            make_documents(spark, texts.items()), "fingerprint", "component"
        )
    ).collect()
    assert {
        row.doc_id: (row.fingerprint % 2**64, row.component_id) for row in rows
    } == {doc_id: (fingerprints[doc_id], clusters[doc_id]) for doc_id in texts}
    assert len(set(clusters.values())) < len(texts) - 20


def test_deduplication_keeps_one_row_per_cluster(spark):
    rows = [
        (5, "a b c"),
        (None, "A  B C"),
        (3, "a b c", "fr"),
        (3, "a b c", "de"),
        (3, "a b c", "de"),
    ]
    rows += [(None, "nameless"), (None, "nameless"), (3, "same id"), (8, None), (9, "")]
    docs = with_conflicting_columns(make_documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns and all(
        map(kept_its_clashes, deduplicated_df.collect())
    )
    expected = [
        (3, "a b c", "de"),
        (3, "same id", "en"),
        (8, None, "en"),
        (None, "nameless", "en"),
    ]
    assert sorted((row[:3] for row in deduplicated_df.collect()), key=str) == expected
    cluster_assignments = {
        (row.doc_id, row.component_id) for row in simhash_groups(docs).collect()
    }
    assert cluster_assignments == {
        (5, 3),
        (None, 3),
        (3, 3),
        (None, None),
        (8, 8),
        (9, 8),
    }


def test_empty_table(spark):
    assert simhash_groups(make_documents(spark, [])).collect() == []


def test_sample_documents_match_brute_force(spark, tiny_dir):
    texts = (
        spark.read.parquet(f"{tiny_dir}/documents.parquet")
        .select("doc_id", "text")
        .collect()
    )
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    expected = {
        (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in reference_clusters(fingerprints).items()
    }
    assert set(map(tuple, simhash_components(spark, tiny_dir).collect())) == expected
