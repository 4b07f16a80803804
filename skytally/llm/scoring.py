"""Score documents with a language model trained on the same corpus and with a unigram baseline."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    chunk_bounds,
    iter_chunks,
    to_list_array,
    list_offsets,
    lengths_to_offsets,
    count_values,
)
from skytally.llm.context_mixing import (
    TextScorer,
    MixingModel,
    joined_code_lengths,
    train_model,
    has_rare_contexts,
)
from skytally.llm.text import text_or_empty
from skytally.session import materialize, ship_module_to_executors

ship_module_to_executors(__name__)

SMOOTHING = 0.1

# Words are never empty, so the empty string is a safe end-of-text sentinel.
_END_TOKEN = b""
_CHUNK_BYTES = 4 << 20
_TEXT_STATS_SCHEMA = "bits double, waiting string, n_bytes long, n_tokens long, n_common long, common_logs double, rare array<binary>"


@dataclass(frozen=True)
class Vocabulary:
    """Training token counts: the full `(token, n)` table and a size-limited copy of its most frequent tokens."""

    counts: DataFrame
    common: pa.Table
    tokens: int
    distinct: int


def score_documents(
    docs: DataFrame,
    held_out: Column,
    *,
    orders: tuple[int, ...] = (1, 2, 3, 4),
    common_bytes: int = 16 << 20,
    common_entries: int = 2**22,
) -> DataFrame:
    """Train on the documents `(doc_id, text)` that are not `held_out`, then score the full text of every document.

    `score` is the log10 probability under the context-mixing model, and `bits_per_byte` is its code length per
    byte, including the end marker. `base_score` is the log10 probability under a smoothed unigram model, whose
    tokens are the ASCII-lowercased words plus one end token. `n_tokens` counts a document's tokens, `n_known`
    counts those seen in training, and `train_tokens` is the total number of training tokens.

    Returns one row per input row, with `doc_id`, `held_out` and the columns above. Null text is treated as empty
    and null `held_out` as false. Null and duplicate ids are preserved, and duplicate rows each count in training.
    With no training data, every byte costs eight bits. Other columns are ignored. `common_bytes` limits
    the broadcast part of the vocabulary, and `common_entries` limits the broadcast part of the context counts.
    The remainder of each is joined, so neither setting affects the results.
    """
    docs = docs.select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        text_or_empty().alias("text"),
    )
    train_docs = docs.filter(~F.col("held_out"))
    vocabulary = count_tokens(train_docs, common_bytes)
    model = train_model(train_docs, orders=orders, max_entries=common_entries)
    stats_col = _compute_text_stats(docs, model, vocabulary.common).alias("reading")
    stats = docs.select("doc_id", "held_out", stats_col).select(
        "doc_id", "held_out", "reading.*"
    )
    stats = materialize(stats.withColumn("row", F.monotonically_increasing_id()))
    scored = stats
    if model.rare is not None:
        deferred_texts = stats.select("row", F.col("waiting").alias("text")).dropna()
        deferred_bits = materialize(
            joined_code_lengths(deferred_texts, model)
        ).withColumnRenamed("bits", "late_bits")
        scored = stats.join(deferred_bits, "row", "left").withColumn(
            "bits", F.coalesce("bits", "late_bits")
        )

    rare = stats.select("row", F.explode("rare").alias("token")).join(
        vocabulary.counts, "token"
    )
    rare = rare.groupBy("row").agg(
        F.count("*").alias("n_rare"),
        F.sum(F.log10(F.col("n") + SMOOTHING)).alias("logs"),
    )
    log_denominator = math.log10(
        vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)
    )
    n_known = F.col("n_common") + F.zeroifnull("n_rare")
    log_count_sum = (
        F.col("common_logs")
        + F.zeroifnull("logs")
        + (F.col("n_tokens") - n_known) * math.log10(SMOOTHING)
    )
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (log_count_sum - F.col("n_tokens") * log_denominator).alias("base_score"),
        (-F.col("bits") * math.log10(2)).alias("score"),
        (F.col("bits") / F.col("n_bytes")).alias("bits_per_byte"),
    )


def count_tokens(docs: DataFrame, common_bytes: int) -> Vocabulary:
    """Compute exact token counts and collect the most frequent tokens that fit in `common_bytes`."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from count_values(
                "token",
                (_tokenize(texts)[0] for texts in iter_chunks(batch[0], _CHUNK_BYTES)),
            )

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_partition, "token binary, n long"
    )
    counts = materialize(partial_counts.groupBy("token").agg(F.sum("n").alias("n")))

    # Counts are longs, so bucketing by bit length collects at most 64 rows.
    bit_length = F.length(F.bin("n")).alias("magnitude")
    bucket_stats = (
        counts.groupBy(bit_length)
        .agg(F.sum(F.length("token") + 12), F.sum("n"), F.count("*"))
        .collect()
    )
    common_buckets = []
    n_bytes = 0
    n_tokens = 0
    n_distinct = 0
    for bucket, bucket_bytes, bucket_tokens, bucket_distinct in sorted(
        bucket_stats, reverse=True
    ):
        n_bytes = n_bytes + bucket_bytes
        n_tokens = n_tokens + bucket_tokens
        n_distinct = n_distinct + bucket_distinct
        if n_bytes <= common_bytes:
            common_buckets.append(bucket)
    return Vocabulary(
        counts,
        counts.filter(bit_length.isin(common_buckets)).toArrow(),
        n_tokens,
        n_distinct,
    )


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of all tokens and each text's offset into it."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts), pa.scalar("", texts.type), pa.scalar(" ", texts.type)
    )
    token_lists = pc.ascii_split_whitespace(padded)
    tokens = token_lists.flatten().cast(pa.binary())
    offsets = list_offsets(token_lists)
    is_token = pc.not_equal(tokens, _END_TOKEN).to_numpy(zero_copy_only=False)
    is_token[offsets[1:] - 1] = True
    return tokens.filter(is_token), lengths_to_offsets(is_token)[offsets]


def _compute_text_stats(
    docs: DataFrame, model: MixingModel, common_counts: pa.Table
) -> Column:
    """Compute per-text statistics in one pass. Common tokens are looked up here to keep hot keys out of the join.

    A text that needs rare context counts is deferred: `bits` is null and the text is returned in `waiting`.
    """
    broadcast = docs.sparkSession.sparkContext.broadcast(
        (model.common_part(), common_counts)
    )
    has_rare = model.rare is not None

    def compute_stats(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = MixingModel(*broadcast.value[0])
        vocab = broadcast.value[1]
        scorer = TextScorer(local_model)
        tokens = vocab["token"].combine_chunks()
        log_counts = np.append(np.log10(vocab["n"].to_numpy() + SMOOTHING), 0)
        for batch in filter(len, batches):
            is_deferred = (
                has_rare_contexts(local_model, batch)
                if has_rare
                else np.zeros(len(batch), bool)
            )
            bits = np.zeros(len(batch))
            if not is_deferred.all():
                bits[~is_deferred] = scorer.code_lengths(batch.filter(~is_deferred))
            for chunk in chunk_bounds(batch, _CHUNK_BYTES):
                texts = batch[chunk]
                deferred_texts = texts.take(
                    pa.array(np.arange(len(texts)), mask=~is_deferred[chunk])
                )
                model_stats = {
                    "bits": pa.array(bits[chunk], mask=is_deferred[chunk]),
                    "waiting": deferred_texts,
                }
                yield pa.record_batch(
                    model_stats | _word_totals(texts, tokens, log_counts)
                ).to_struct_array()

    return F.arrow_udf(compute_stats, _TEXT_STATS_SCHEMA)("text")


def _word_totals(
    texts: pa.Array, common_tokens: pa.Array, log_counts: np.ndarray
) -> dict[str, np.ndarray | pa.Array]:
    tokens, offsets = _tokenize(texts)
    vocab_indices = (
        pc.index_in(tokens, common_tokens).fill_null(len(common_tokens)).to_numpy()
    )
    is_rare = vocab_indices == len(common_tokens)
    rare_offsets = lengths_to_offsets(is_rare)[offsets]
    return {
        "n_bytes": pc.binary_length(texts).to_numpy().astype(np.int64) + 1,
        "n_tokens": np.diff(offsets),
        "n_common": np.diff(offsets - rare_offsets),
        "common_logs": np.add.reduceat(log_counts[vocab_indices], offsets[:-1]),
        "rare": to_list_array(tokens.filter(is_rare), rare_offsets),
    }
