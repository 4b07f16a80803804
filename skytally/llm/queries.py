"""Queries that run the corpus operators with production settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skytally.llm import (
    chat,
    embeddings,
    language,
    lines,
    mixing,
    pieces,
    quality,
    scoring,
    secret_scan,
    simhash,
)
from skytally.llm.text import in_fold
from skytally.session import configure
from skytally.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels`, `conversations` or `embeddings` table."""
    return configure(spark).read.parquet(table_path(data_dir, name))


def standard_mix(docs: DataFrame) -> DataFrame:
    """Build a corpus-sized data mix that cycles through source weights 5, 2 and 1 and favours plain prose."""
    return mixing.mix_sources(
        docs,
        mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS),
        quality=mixing.prose_quality(),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the standard mix, including repeats."""
    mixed = standard_mix(load(spark, data_dir, "documents"))
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, then parse them back to audit their turns and training text."""
    return chat.audit_chats(chat.format_chats(turns))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles trained on 75% of the documents."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", in_fold(4, 2))
    predictions = language.identify_languages(
        docs, language.train_profiles(docs.filter("NOT held_out"))
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "rejected")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, allowing a difference of one character or word."""
    deduplicated = lines.dedup_lines(load(spark, data_dir, "documents"))
    n_removed = F.size("removed_lines").cast("long").alias("n_removed")
    return deduplicated.select(
        "doc_id", "text", "n_lines", n_removed, "n_near", "removed_lines"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the documents."""
    return scoring.score_documents(load(spark, data_dir, "documents"), in_fold(10, 0))


def sentencepiece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = pieces.encode(load(spark, data_dir, "documents"), pieces.load_model())
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trips")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check documents against the quality rules, with per-language thresholds calibrated on the labels."""
    return quality.evaluate_quality(
        load(spark, data_dir, "documents"), load(spark, data_dir, "labels")
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and near-duplicate group."""
    groups = simhash.simhash_groups(load(spark, data_dir, "documents"))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret spans as `kind:start:end`, counts by kind and a hash of the pattern-based spans."""

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return secret_scan.scan_secrets(load(spark, data_dir, "documents")).select(
        "doc_id",
        *map(count_spans, secret_scan.SECRET_PATTERNS),
        F.sha2(
            format_spans(F.filter("spans", lambda span: span["kind"] != "random")), 256
        ).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate count within its label, its group, and whether deduplication keeps it."""
    return embeddings.embedding_groups(load(spark, data_dir, "embeddings"))
