"""Test source mixing: targets, epochs, weighted sampling and edge cases."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from skytally.llm.frames import with_prefix_sum
from skytally.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from skytally.llm.queries import source_mix, standard_mix
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_clashes,
    uses_python_udf,
    with_conflicting_columns,
    split_words,
)


def create_weights_df(spark, *rows):
    return spark.createDataFrame(list(rows), "source string, weight double")


def test_prefix_sums_carry_across_range_partitions(spark):
    df = spark.range(20_000).selectExpr(
        "id", "int(id % 7 = 0) AS kind", "id % 5 AS amount"
    )
    totals = Counter()
    for row in (
        with_prefix_sum(df, "kind", F.col("id"), "amount").orderBy("id").collect()
    ):
        assert row.before == totals[row.kind]
        totals[row.kind] += row.amount


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    docs = make_documents(
        spark, [(1, "x", "en", source) for source in ["b", None, "😀", "B", "￮", "b"]]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == {
        "B": 5,
        "b": 2,
        "￮": 1,
        "😀": 5,
        None: 2,
    }


def test_redistributes_excess_budget_and_allocates_full_epochs_first(spark):
    sources = ["a"] * 2 + ["b"] * 10 + ["c"] * 20 + ["d"] * 68
    docs = make_documents(
        spark, [(n, "w " * 10, "en", source) for n, source in enumerate(sources)]
    )
    mixed_df = mix_sources(
        docs, create_weights_df(spark, ("a", 5.0), ("b", 2.0), ("c", 1.0), ("d", 1.0))
    )
    rows = mixed_df.collect()
    assert {row.source: row.target for row in rows} == {
        "a": 60,
        "b": 300,
        "c": 320,
        "d": 320,
    }
    assert Counter((row.source, row.copies) for row in rows) == {
        ("a", 3): 2,
        ("b", 3): 10,
        ("c", 2): 12,
        ("c", 1): 8,
        ("d", 1): 32,
        ("d", 0): 36,
    }
    assert explode_copies(mixed_df).select("doc_id", "epoch").distinct().count() == 100


def test_sampling_is_quality_weighted_and_independent_of_partitioning(spark):
    docs = make_documents(spark, [(n, "w") for n in range(8000)])

    def sample_doc_ids(df):
        quality = F.when(F.col("doc_id") % 2 == 0, 3).otherwise(1)
        mixed_df = mix_sources(
            df,
            create_weights_df(spark, ("web", 1.0)),
            quality=quality,
            budget_share=0.1,
        )
        return {row.doc_id for row in mixed_df.filter("copies = 1").collect()}

    sampled_ids = sample_doc_ids(docs)
    assert len(sampled_ids) == 800
    assert sum(n % 2 == 0 for n in sampled_ids) / 800 == pytest.approx(0.74, abs=0.05)
    assert sample_doc_ids(docs.repartition(7)) == sampled_ids


def test_edge_case_rows(spark):
    rows = [
        (n, text, None, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, "long " * 200_000])
    ]
    rows += [(None, "a b", None, "twins")] * 2 + [
        (1, None, None, "wordless"),
        (2, "c", None, "unweighted"),
    ]
    weights_df = create_weights_df(
        spark, (None, 1.0), ("twins", 1.0), ("wordless", 1.0), ("unweighted", None)
    )
    docs = with_conflicting_columns(
        make_documents(spark, rows), "size", "copies", "weight"
    )
    mixed_rows = mix_sources(docs, weights_df, quality=F.lit(None)).collect()
    assert len(mixed_rows) == len(rows) and all(map(kept_its_clashes, mixed_rows))
    assert all(row.size == len(split_words(row.text)) for row in mixed_rows)
    source_copies = {(row.source, row.copies) for row in mixed_rows if row.source}
    assert source_copies == {("twins", 3), ("wordless", 0), ("unweighted", 0)}
    assert [row.copies for row in mixed_rows if row.size == 200_000] == [1]


def test_empty_table(spark):
    assert standard_mix(make_documents(spark, [])).collect() == []


def test_sample_source_totals_are_within_half_a_document_of_target(spark, tiny_dir):
    mixed_df = source_mix(spark, tiny_dir)
    rows_by_source = defaultdict(list)
    for row in mixed_df.collect():
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken <= 3 * row.size for row in rows)
    first_rows = [rows[0] for rows in rows_by_source.values()]
    assert sum(row.target for row in first_rows) == pytest.approx(
        sum(row.source_size for row in first_rows)
    )
    assert not uses_python_udf(mixed_df)
