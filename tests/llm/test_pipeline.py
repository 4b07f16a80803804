"""Per-stage and end-to-end tests for the corpus pipeline."""

import random
from collections import Counter

import corpus_pipeline
from skytally.session import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    kept_its_clashes,
    generate_text,
    with_conflicting_columns,
)

RESULT_COLUMNS = (
    "score",
    "rejected",
    "n_lines",
    "removed_lines",
    "fingerprint",
    "size",
    "copies",
    "epoch",
    "target",
)


def test_each_stage_transforms_documents_and_preserves_extra_columns(spark):
    rng = random.Random(22)
    footer = "Subscribe to our made-up newsletter today"
    clean_rows = [
        (n, generate_text(rng, 1500), "en", "large" if n else "a small one")
        for n in range(12)
    ]
    rows = [
        *clean_rows,
        clean_rows[3],
        (None, generate_text(rng, 30), None, None),
        *((20, text) for text in EDGE_CASE_TEXTS[:3]),
    ]
    rows += [
        (21, generate_text(rng, 200, "ша ми ро ке лю жи да"), None),
        (22, clean_rows[1][1]),
        (23, clean_rows[2][1].upper()),
    ]
    rows += [(24, f"{generate_text(rng, 50)}\n{footer}"), (25, f"own words\n{footer}!")]
    docs = with_conflicting_columns(make_documents(spark, rows), *RESULT_COLUMNS)

    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_dtypes = docs.dtypes
        docs = materialize(stage(spark, docs, "unused"))
        assert docs.dtypes == input_dtypes or name == "sentencepiece"
        results[name] = docs.collect()
        assert all(
            kept_its_clashes(row)
            and {row[column] for column in RESULT_COLUMNS} == {"mine"}
            for row in results[name]
        )

    id_counts = {
        name: Counter(row.doc_id for row in stage_rows)
        for name, stage_rows in results.items()
    }
    assert Counter(row[0] for row in rows) - id_counts["language_id"] == {20: 3, 21: 1}
    assert id_counts["language_id"] - id_counts["line_dedup"] == {22: 1}
    assert [
        (row.text, row.n_chars) for row in results["line_dedup"] if row.doc_id == 25
    ] == [("own words", 9)]
    assert id_counts["line_dedup"] - id_counts["simhash_dedup"] == {3: 1, 23: 1}
    assert (
        id_counts["source_mix"][0] == 3
        and 0 < sum(id_counts["source_mix"][n] for n in range(1, 12)) < 11
    )
    assert id_counts["sentencepiece"] == id_counts["source_mix"]
    assert all(row.round_trips and row.n_tokens for row in results["sentencepiece"])


def test_run_on_sample_documents(spark, tiny_dir):
    result_df = corpus_pipeline.run(spark, tiny_dir)
    assert result_df.columns == [
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "token_ids",
        "n_tokens",
        "round_trips",
    ]
    assert (
        result_df.count()
        == result_df.filter("round_trips AND n_tokens > 0").count()
        > 100
    )


def test_run_on_empty_table(spark, tmp_path):
    make_documents(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
