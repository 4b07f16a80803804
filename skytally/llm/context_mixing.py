"""A byte-level language model using online logistic context mixing (based on Mahoney, 2005).

Each text is encoded as UTF-8 with A-Z lowercased and an end byte appended. Each byte is modeled as eight
binary decisions. One predictor per context length estimates each bit from the corpus counts for that
hashed context. Two layers of gated weights then combine the log-odds:

1. The static layer mixes those predictors, gated by the previous byte's class and the bit position. It is
   trained online on the corpus.
2. The adaptive layer rescales the result, gated by its confidence, and adds a predictor trained on the
   preceding bytes of the current text. Its state is reset for each text and updated during scoring, so
   a score never depends on the other texts in the batch.

Log-odds are signed in favor of the observed bit. Both layers are odd functions of the log-odds, so this
gives the same probabilities as predicting a 1 and then evaluating against the observed bit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skytally.llm.batches import (
    chunk_bounds,
    iter_chunks,
    to_binary_array,
    lengths_to_offsets,
    concat_ranges,
    raw_bytes,
    splitmix64,
    count_values,
)
from skytally.llm.text import text_or_empty
from skytally.session import materialize, ship_module_to_executors

ship_module_to_executors(__name__)

# Neither sentinel byte occurs in valid UTF-8.
_BEFORE_START, _END = b"\xfe", b"\xff"
_MAX_CONTEXT_BYTES = 7
_HASH_BITS = 48

_CHUNK_BYTES = 2 << 20
_BYTES_PER_GROUP, _KEYS_PER_BUCKET = 2**19, 2**17
_TEXTS_PER_STEP = 48
_REMEMBERED_GRAMS = 600_000
_GRAM_BATCH_SIZE = 2**15

# Pseudo-count given to the next shorter context's estimate.
_BACK_OFF_WEIGHT = 2.0
_MAX_LOG_ODDS = 16
_GRAMS_PER_STREAM, _GRAMS_PER_UPDATE = 2**17, 2**8
_PRIOR_CURVATURE = 10.0
_LARGEST_NEWTON_STEP = 0.25
_BYTES_PER_UPDATE = 128
_SCALE_RATE = 0.002
_OWN_RATE = 0.05
_LARGEST_STEP = 0.05
_ADAPTIVE_SLOTS = 4093

# Byte classes: 0 for whitespace and the start sentinel, 1 for a-z, 2 for other ASCII, and 3 for the rest.
_BYTE_CLASSES = np.full(256, 3)
_BYTE_CLASSES[:128] = 2
_BYTE_CLASSES[ord("a") : ord("z") + 1] = 1
_BYTE_CLASSES[list(b" \t\n\v\f\r" + _BEFORE_START)] = 0


class MixingModel(NamedTuple):
    """Next-byte counts per hashed context, and mixing `weights` indexed by byte class, bit and predictor.

    `keys` are sorted and pack the context length, context hash and next byte. `totals` holds the prefix sums
    of their counts, so counting all bytes with a given bit prefix takes one subtraction.

    These arrays hold every entry of the most frequent contexts. Any others are in the `rare` DataFrame. A task
    receives the ones it needs as `fetched`: sorted keys and their `_counts_by_prefix`.
    """

    orders: tuple[int, ...]
    keys: np.ndarray
    totals: np.ndarray
    weights: np.ndarray
    rare: DataFrame | None = None
    fetched: tuple[np.ndarray, np.ndarray] | None = None

    def common_part(self) -> tuple:
        """Return the fields to broadcast."""
        return self.orders, self.keys, self.totals, self.weights


def train_model(
    docs: DataFrame, *, orders: tuple[int, ...] = (1, 2, 3, 4), max_entries: int = 2**22
) -> MixingModel:
    """Train on every byte of the `text` column, using the context lengths in `orders`. Nulls are treated as empty.

    The count table grows with the corpus. At most `max_entries` entries, of 16 bytes each, are broadcast.
    The rest are joined, so this limit affects neither the weights nor the scores.
    """
    orders = tuple(sorted(set(orders)))
    if (
        not orders
        or orders[0] < 1
        or orders[-1] > _MAX_CONTEXT_BYTES
        or max_entries < 0
    ):
        raise ValueError(
            f"orders must be from 1 to {_MAX_CONTEXT_BYTES}, and max_entries must not be negative."
        )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            segments = (
                segment
                for texts in iter_chunks(batch[0], _CHUNK_BYTES)
                for segment in _gram_segments(texts, orders[-1])
            )
            yield from count_values(
                "key", (ngrams.view(np.int64) for ngrams, _ in segments)
            )

    def count_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for order in orders:
                keys = _context_keys(batch["key"].to_numpy().view(np.uint64), order)
                yield pa.record_batch({"key": keys, "n": batch["n"]})

    partial_counts = docs.select(text_or_empty()).mapInArrow(
        count_ngrams, "key long, n long"
    )
    ngram_counts = materialize(partial_counts.groupBy("key").agg(F.sum("n").alias("n")))
    context_counts = (
        ngram_counts.mapInArrow(count_contexts, "key long, n long")
        .groupBy("key")
        .agg(F.sum("n").alias("n"))
    )
    common, rare = _split_by_frequency(materialize(context_counts), max_entries)
    untrained = MixingModel(
        orders,
        *_cumulative_counts(common.toArrow()),
        initial_weights(len(orders)),
        rare,
    )
    return untrained._replace(weights=_train_weights(ngram_counts, untrained))


def _split_by_frequency(
    counts: DataFrame, max_entries: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split counts into the most frequent contexts that fit `max_entries`, and any others with their context `total`."""
    if counts.count() <= max_entries:
        return counts, None
    counts = materialize(
        counts.withColumn(
            "total", F.sum("n").over(Window.partitionBy(F.shiftright("key", 8)))
        )
    )
    # Totals are longs, so there are at most 64 distinct bit lengths to collect.
    bit_length = F.length(F.bin("total"))
    bit_lengths, sizes = np.transpose(
        sorted(counts.groupBy(bit_length).count().collect(), reverse=True)
    )
    is_common = bit_length.isin(bit_lengths[sizes.cumsum() <= max_entries].tolist())
    return counts.where(is_common).drop("total"), counts.where(~is_common)


def _cumulative_counts(entries: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    entries = entries.sort_by("key")
    return entries["key"].to_numpy(), lengths_to_offsets(entries["n"].to_numpy())


def initial_weights(num_predictors: int) -> np.ndarray:
    """Return weights that sum to 1, giving each context four times the weight of the next shorter one."""
    weights = 4.0 ** np.arange(num_predictors)
    return np.tile(weights / weights.sum(), (_BYTE_CLASSES.max() + 1, 8, 1))


def _train_weights(ngram_counts: DataFrame, model: MixingModel) -> np.ndarray:
    """Hash-partition the n-gram counts into bounded groups, train online on each, and average the weights."""

    def iter_ngrams(group: pa.Table) -> Iterator[np.ndarray]:
        yield group["key"].to_numpy().view(np.uint64)

    def train_group(group_model: MixingModel, group: pa.Table) -> pa.Table:
        [ngrams] = iter_ngrams(group)
        permutation = np.argsort(splitmix64(ngrams))
        weights = _train_online(
            group_model, ngrams[permutation], group["n"].to_numpy()[permutation]
        )
        return pa.table({"cell": np.arange(weights.size), "weight": weights.ravel()})

    bucketed = ngram_counts.withColumn(
        "group",
        F.pmod(F.xxhash64("key"), F.lit(ngram_counts.count() // _GRAMS_PER_STREAM + 1)),
    )
    group_weights = _apply_per_group(
        bucketed, model, iter_ngrams, train_group, "cell long, weight double"
    )
    indices, means = group_weights.groupBy("cell").avg("weight").toArrow().columns
    weights = model.weights.copy()
    weights.flat[indices.to_numpy()] = means.to_numpy()
    return weights


def joined_code_lengths(texts: DataFrame, model: MixingModel) -> DataFrame:
    """Return code lengths `(row, bits)` for non-null texts `(row, text)`, using both common and rare counts."""
    order = model.orders[-1]

    def iter_ngrams(group: pa.Table) -> Iterator[np.ndarray]:
        for chunk in iter_chunks(group["text"].combine_chunks(), _CHUNK_BYTES):
            yield from (pd.unique(ngrams) for ngrams, _ in _gram_segments(chunk, order))

    def score_group(group_model: MixingModel, group: pa.Table) -> pa.Table:
        return pa.table(
            {
                "row": group["row"],
                "bits": TextScorer(group_model).code_lengths(
                    group["text"].combine_chunks()
                ),
            }
        )

    total_bytes = texts.agg(F.zeroifnull(F.sum(F.octet_length("text") + 16))).first()[0]
    bucketed = texts.withColumn(
        "group", F.pmod(F.xxhash64("row"), F.lit(total_bytes // _BYTES_PER_GROUP + 1))
    )
    return _apply_per_group(
        bucketed, model, iter_ngrams, score_group, "row long, bits double"
    )


def _apply_per_group(
    df: DataFrame,
    model: MixingModel,
    iter_ngrams: Callable[[pa.Table], Iterator[np.ndarray]],
    func: Callable[[MixingModel, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply `func` to each `group` of rows, passing a model with all the counts that the group's n-grams need."""
    broadcast_model = df.sparkSession.sparkContext.broadcast(model.common_part())
    groups = df.groupBy("group")
    if model.rare is None:
        return groups.applyInArrow(
            lambda group: func(MixingModel(*broadcast_model.value), group), schema
        )

    def find_rare_keys(group: pa.Table) -> pa.Table:
        common_model = MixingModel(*broadcast_model.value)
        key_batches = (
            pd.unique(_context_keys(ngrams, order))
            for ngrams in iter_ngrams(group)
            for order in common_model.orders
        )
        keys = pd.unique(
            np.concatenate([keys[_is_rare(common_model, keys)] for keys in key_batches])
        )
        return pa.table({"group": pa.repeat(group["group"][0], len(keys)), "key": keys})

    def apply_with_rare_counts(group: pa.Table, rare_counts: pa.Table) -> pa.Table:
        rare_counts = rare_counts.select(["key", "seen"]).sort_by("key")
        fetched = None
        if len(rare_counts):
            packed, offsets = raw_bytes(rare_counts["seen"].combine_chunks())
            fetched = rare_counts["key"].to_numpy(), packed.view(
                f"<u{offsets[1] // 9}"
            ).reshape(-1, 9)
        return func(MixingModel(*broadcast_model.value, fetched=fetched), group)

    rare_counts = _join_rare_counts(
        materialize(groups.applyInArrow(find_rare_keys, "group long, key long")),
        model.rare,
    )
    return groups.cogroup(rare_counts.groupBy("group")).applyInArrow(
        apply_with_rare_counts, schema
    )


def _join_rare_counts(lookup_keys: DataFrame, rare: DataFrame) -> DataFrame:
    """Join each `(group, key)` with a known context to its nine `_counts_by_prefix` values, packed as `seen`.

    Keys are cogrouped with their context's entries, so each match is one row however many entries the context has.
    """
    num_entries, max_total = rare.agg(F.count("*"), F.max("total")).first()
    width = np.min_scalar_type(max_total).itemsize

    def lookup_bucket(bucket_keys: pa.Table, counts: pa.Table) -> pa.Table:
        prefix_counts = _counts_by_prefix(
            *_cumulative_counts(counts), bucket_keys["key"].to_numpy()
        )
        packed = to_binary_array(
            prefix_counts.astype(f"<u{width}").ravel(),
            np.arange(len(prefix_counts) + 1) * 9 * width,
        )
        return (
            bucket_keys.select(["group", "key"])
            .append_column("seen", packed.cast(pa.binary()))
            .filter(prefix_counts[:, 0] > 0)
        )

    bucket = F.shiftright("key", 8) % (
        (num_entries + lookup_keys.count()) // _KEYS_PER_BUCKET + 1
    )
    grouped_keys, grouped_counts = (
        df.withColumn("bucket", bucket).groupBy("bucket")
        for df in (lookup_keys, rare.drop("total"))
    )
    return materialize(
        grouped_keys.cogroup(grouped_counts).applyInArrow(
            lookup_bucket, "group long, key long, seen binary"
        )
    )


def _is_rare(model: MixingModel, keys: np.ndarray) -> np.ndarray:
    """Return a mask of the keys whose context is not among the model's common contexts."""
    contexts, inverse = np.unique(keys & ~255, return_inverse=True)
    return (
        np.searchsorted(model.keys, contexts)
        == np.searchsorted(model.keys, contexts + 256)
    )[inverse]


def has_rare_contexts(model: MixingModel, texts: pa.Array) -> np.ndarray:
    """Return a mask of the texts with any context outside the model's common contexts. Texts must be non-null."""
    has_rare = np.zeros(len(texts), bool)
    for rows in chunk_bounds(texts, _CHUNK_BYTES):
        for ngrams, lengths in _gram_segments(texts[rows], model.orders[-1]):
            codes, contexts = pd.factorize(ngrams >> 8, size_hint=_GRAM_BATCH_SIZE)
            is_rare = np.any(
                [
                    _is_rare(model, _context_keys(contexts << 8, order))
                    for order in model.orders
                ],
                axis=0,
            )
            has_rare[
                rows.start
                + np.searchsorted(
                    np.cumsum(lengths), np.flatnonzero(is_rare[codes]), "right"
                )
            ] = True
    return has_rare


def _train_online(
    model: MixingModel, ngrams: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Fit the weights with online Newton steps on the logistic loss, using leave-one-out counts."""
    weights = model.weights.copy()
    hessian = np.tile(
        _PRIOR_CURVATURE * np.eye(len(model.orders)), (*weights.shape[:2], 1, 1)
    )
    log_odds = _predictor_log_odds(model, ngrams, left_out=1)
    gates = _BYTE_CLASSES[ngrams >> 8 & 255]
    for start in range(0, len(ngrams), _GRAMS_PER_UPDATE):
        for gate in range(len(weights)):
            rows = start + np.flatnonzero(
                gates[start : start + _GRAMS_PER_UPDATE] == gate
            )
            inputs = log_odds[rows].transpose(1, 2, 0).astype(np.float64)
            errors = 1 / (1 + np.exp(weights[gate, :, None] @ inputs))
            gradients = inputs * errors * counts[rows]
            hessian[gate] += (gradients * (1 - errors)) @ inputs.transpose(0, 2, 1)
            step = np.linalg.solve(hessian[gate], gradients.sum(axis=2, keepdims=True))[
                ..., 0
            ]
            weights[gate] += step / np.maximum(
                np.abs(step).max(axis=1, keepdims=True) / _LARGEST_NEWTON_STEP, 1
            )
    return weights


def _context_keys(ngrams: np.ndarray, order: int) -> np.ndarray:
    context_hash = splitmix64(ngrams >> 8 & (1 << 8 * order) - 1)
    return (order << 56 | context_hash >> 64 - _HASH_BITS << 8 | ngrams & 255).view(
        np.int64
    )


def _gram_segments(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield packed n-grams (a byte and the `order` bytes before it) and their count per text. Long texts are chunked."""
    pad_length = _MAX_CONTEXT_BYTES
    prefix, suffix, separator = (
        pa.scalar(marker, pa.large_binary())
        for marker in (_BEFORE_START * pad_length, _END, b"")
    )
    padded = pc.binary_join_element_wise(
        prefix, pc.ascii_lower(texts).cast(pa.large_binary()), suffix, separator
    )
    for start in range(
        0, pc.max(pc.binary_length(padded)).as_py() - pad_length, _CHUNK_BYTES
    ):
        data, offsets = raw_bytes(
            pc.binary_slice(padded, start, start + _CHUNK_BYTES + pad_length)
        )
        context_lengths = np.minimum(np.diff(offsets), pad_length)
        is_target = np.ones(len(data), bool)
        is_target[concat_ranges(offsets[:-1], context_lengths)] = False
        windows = np.ndarray(len(data) - pad_length, ">u8", data, strides=(1,))
        yield (windows & np.uint64((1 << 8 * order + 8) - 1))[
            is_target[pad_length:]
        ], np.diff(offsets) - context_lengths


def _predictor_log_odds(
    model: MixingModel, ngrams: np.ndarray, left_out: int = 0
) -> np.ndarray:
    """Return the log-odds of the bits in each n-gram's last byte, indexed by n-gram, bit and predictor."""
    log_odds = np.empty((len(ngrams), 8, len(model.orders)), np.float32)
    backoff_probs = np.full((1, 8), 0.5)
    rows = np.zeros(len(ngrams), np.intp)
    min_prob = 1 / (1 + np.exp(_MAX_LOG_ODDS))
    for predictor, order in enumerate(model.orders):
        codes, distinct = pd.factorize(ngrams & np.uint64((1 << 8 * order + 8) - 1))
        backoff_rows = np.empty(len(distinct), np.intp)
        backoff_rows[codes] = rows
        counts = _lookup_counts(model, _context_keys(distinct, order)) - left_out
        probs = (
            counts[:, 1:] + _BACK_OFF_WEIGHT * backoff_probs.take(backoff_rows, axis=0)
        ) / (counts[:, :-1] + _BACK_OFF_WEIGHT)
        backoff_probs, rows = probs, codes
        probs = probs.clip(min_prob, 1 - min_prob)
        log_odds[:, :, predictor] = np.log(probs / (1 - probs), dtype=np.float32).take(
            rows, axis=0
        )
    return log_odds


def _lookup_counts(model: MixingModel, keys: np.ndarray) -> np.ndarray:
    counts = _counts_by_prefix(model.keys, model.totals, keys)
    if model.fetched is not None:
        rare_keys, rare_counts = model.fetched
        rows = np.searchsorted(rare_keys, keys).clip(max=len(rare_keys) - 1)
        found = rare_keys[rows] == keys
        counts[found] = rare_counts[rows[found]]
    return counts


def _counts_by_prefix(
    table_keys: np.ndarray, totals: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Count how often each key's context was followed by the first 0, 1, ... 8 bits of its byte."""
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    low = np.searchsorted(table_keys, keys & ~255)
    high = np.searchsorted(table_keys, (keys | 255) + 1)
    prefix_counts = [totals[high] - totals[low]]
    for bit in reversed(range(8)):
        middle = np.searchsorted(table_keys, (keys >> bit | 1) << bit)
        is_set = keys >> bit & 1 == 1
        low = np.where(is_set, middle, low)
        high = np.where(is_set, high, middle)
        prefix_counts.append(totals[high] - totals[low])
    counts = np.empty((len(keys), len(prefix_counts)))
    counts[sort_order] = np.transpose(prefix_counts)
    return counts


class _StaticLayer:
    """Cache of corpus-based predictions, with one row per n-gram. Row 0 is all zeros and used for padding.

    For each bit, a row stores the mixed `log_odds`, the bit value as +1 or -1, and its adaptive predictor slot.
    """

    def __init__(self, model: MixingModel):
        self.model = model
        self.known = pd.Index([], np.uint64)
        self._make_room(_REMEMBERED_GRAMS)

    def _make_room(self, capacity: int) -> None:
        self.log_odds, self.signs, self.slots = (
            np.zeros((capacity + 1, 8), dtype) for dtype in ("f4", "i1", "u2")
        )

    def rows_of(self, ngrams: np.ndarray) -> np.ndarray:
        """Return each n-gram's cache row, valid until the next call. The cache is cleared when it overflows."""
        rows = self.known.get_indexer(ngrams).astype(np.int32)
        is_miss = rows < 0
        codes, uncached = pd.factorize(ngrams[is_miss], size_hint=_GRAM_BATCH_SIZE)
        if len(self.known) + len(uncached) >= len(self.slots):
            if len(self.known):
                self.known = self.known[:0]
                return self.rows_of(ngrams)
            self._make_room(len(uncached))
        rows[is_miss] = codes + len(self.known)
        for start in range(0, len(uncached), _GRAM_BATCH_SIZE):
            self._mix(
                uncached[start : start + _GRAM_BATCH_SIZE],
                first_row=1 + len(self.known) + start,
            )
        self.known = pd.Index(np.concatenate([self.known, uncached]))
        return rows + 1

    def _mix(self, ngrams: np.ndarray, first_row: int) -> None:
        rows = slice(first_row, first_row + len(ngrams))
        bigrams = ngrams.astype(np.uint16)[:, None]
        weights = self.model.weights.astype(np.float32).take(
            _BYTE_CLASSES[bigrams[:, 0] >> 8], axis=0
        )
        mixed = np.einsum(
            "gbp,gbp->gb", _predictor_log_odds(self.model, ngrams), weights
        )
        remaining_bits = np.arange(8, 0, -1, dtype=np.uint16)
        self.log_odds[rows] = mixed.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS)
        self.signs[rows] = (bigrams >> remaining_bits - 1 & 1).astype(np.int8) * 2 - 1
        self.slots[rows] = (
            bigrams & 0xFF00 | (bigrams & 255 | 256) >> remaining_bits
        ) % _ADAPTIVE_SLOTS


class _AdaptiveLayer:
    """Per-text adaptive state for a small batch of texts, scored in lockstep one block at a time."""

    def __init__(self, texts: int):
        self.scales = np.ones((texts, _MAX_LOG_ODDS + 1), np.float32)
        self.own_log_odds = np.zeros(texts * _ADAPTIVE_SLOTS, np.float32)
        text_indices = np.arange(texts, dtype=np.int32).repeat(8 * _BYTES_PER_UPDATE)
        self.first_levels = text_indices * self.scales.shape[1]
        self.first_slots = text_indices * _ADAPTIVE_SLOTS

    def read(self, static_layer: _StaticLayer, blocks: np.ndarray) -> np.ndarray:
        """Score one block, in nats, for each of the first `len(blocks)` texts, then update the adaptive state."""
        tables = static_layer.log_odds, static_layer.signs, static_layer.slots
        log_odds, signs, slots = (
            table.take(blocks, axis=0, mode="clip").ravel() for table in tables
        )
        levels = (
            np.abs(log_odds).astype(np.int32) + self.first_levels[: len(slots)]
        ).astype(np.intp)
        slots = (slots + self.first_slots[: len(slots)]).astype(np.intp)
        signs = signs.astype(np.float32)
        refined = (
            self.scales.take(levels, mode="clip") * log_odds
            + self.own_log_odds.take(slots, mode="clip") * signs
        )
        odds_against = np.exp(-refined.clip(-_MAX_LOG_ODDS, _MAX_LOG_ODDS))
        inverse_probs = 1 + odds_against
        errors = odds_against / inverse_probs

        np.add.at(self.own_log_odds, slots, _OWN_RATE * errors * signs)
        gradients = np.bincount(levels, errors * log_odds, self.scales.size).reshape(
            self.scales.shape
        )
        self.scales[:] = (
            self.scales + (_SCALE_RATE * gradients).clip(-_LARGEST_STEP, _LARGEST_STEP)
        ).clip(0.25, 2)
        # Multiply in groups small enough not to overflow a double, so that fewer logarithms are needed.
        return np.log(
            inverse_probs.reshape(len(blocks), 16, -1).prod(axis=1, dtype=np.float64)
        ).sum(axis=1)


class TextScorer:
    """Scores texts with a model. Predictions are cached for speed, which never affects a score."""

    def __init__(self, model: MixingModel):
        if model.rare is not None:
            raise ValueError(
                "Some of this model's counts are in a table; use joined_code_lengths."
            )
        self.order = model.orders[-1]
        self.corpus = _StaticLayer(model)

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return each text's code length in bits, including the end byte. Texts must be non-null."""
        longest_first = np.argsort(-pc.binary_length(texts).to_numpy())
        bits = np.empty(len(texts))
        chunks = iter_chunks(texts.take(longest_first), _CHUNK_BYTES, row_bytes=1024)
        bits[longest_first] = np.concatenate([self._bits(chunk) for chunk in chunks])
        return bits

    def _bits(self, texts: pa.Array) -> np.ndarray:
        """Score a chunk of texts. They must be sorted longest first, so each group's unfinished texts form a prefix."""
        layers = {
            start: _AdaptiveLayer(_TEXTS_PER_STEP)
            for start in range(0, len(texts), _TEXTS_PER_STEP)
        }
        bits = np.zeros(len(texts))
        for ngrams, lengths in _gram_segments(texts, self.order):
            padding = -lengths % _BYTES_PER_UPDATE
            blocks = np.insert(
                self.corpus.rows_of(ngrams), np.repeat(np.cumsum(lengths), padding), 0
            )
            blocks = blocks.reshape(-1, _BYTES_PER_UPDATE)
            block_counts = (lengths + padding) // _BYTES_PER_UPDATE
            block_offsets = lengths_to_offsets(block_counts)
            for start, layer in layers.items():
                for step in range(block_counts[start]):
                    active = slice(
                        start,
                        start
                        + np.count_nonzero(
                            block_counts[start : start + _TEXTS_PER_STEP] > step
                        ),
                    )
                    bits[active] += layer.read(
                        self.corpus,
                        blocks[block_offsets[active] + step].astype(np.intp),
                    ) / np.log(2)
            # Padding does not update the state, and each padding bit adds exactly one bit to the code length.
            bits -= 8 * padding
        return bits
