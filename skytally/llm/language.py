"""Identify languages with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1. A trigram vector binds its letter vectors by rotating
each by its position and multiplying them element-wise. A profile is the sum of its trigram vectors,
weighted by the square roots of their counts so that frequent trigrams do not dominate. Text is
lowercased, and each run of non-letter characters is collapsed into a single word separator.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skytally.llm.batches import (
    chunk_bounds,
    iter_chunks,
    code_points,
    iter_releasing_memory,
    splitmix64,
)
from skytally.llm.frames import with_struct_fields
from skytally.llm.text import text_or_empty
from skytally.session import ship_module_to_executors

ship_module_to_executors(__name__)

UNDETERMINED = "und"

_CHUNK_BYTES = 512 << 10
_TRIGRAMS_PER_BLOCK = 1024
_LETTER_BITS = 21
_PREDICTION = "lang_pred string, score double, rejected boolean"


@dataclass(frozen=True)
class LanguageProfiles:
    """One L2-normalized prototype vector per language, sorted by language name."""

    languages: tuple[str, ...]
    prototypes: np.ndarray


def train_profiles(
    docs: DataFrame, *, dimensions: int = 2048, max_languages: int = 8192
) -> LanguageProfiles:
    """Train a prototype vector for each non-null `lang` from its `text` values.

    Trigram counts are pre-aggregated and then shuffled by language and trigram, which avoids skew
    from a dominant language. The result has `dimensions` values per language, regardless of corpus
    size. Raises ValueError if `lang` has more than `max_languages` distinct values, since it is then
    unlikely to be a language column. Duplicate rows are all counted, and languages whose texts
    contain no letters are omitted.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64.")
    labelled = docs.select(
        F.col("lang").cast("string"), F.make_valid_utf8(text_or_empty()).alias("text")
    )
    labelled = labelled.filter("lang IS NOT NULL")
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(f"lang has more than {max_languages} values.")

    def count_partition_trigrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_releasing_memory(batches):
            lang_ids = pc.index_in(
                batch["lang"], pa.array(languages, batch["lang"].type)
            ).to_numpy()
            for row_slice in chunk_bounds(batch["text"], _CHUNK_BYTES):
                unique_lang_ids, group_ids = np.unique(
                    lang_ids[row_slice], return_inverse=True
                )
                group_ids, trigrams, counts = _count_trigrams(
                    batch["text"][row_slice], group_ids
                )
                yield pa.record_batch(
                    {
                        "language": unique_lang_ids[group_ids],
                        "trigram": trigrams,
                        "n": counts,
                    }
                )

    def sum_partition_vectors(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang_ids, trigrams, counts = (column.to_numpy() for column in batch.columns)
            unique_lang_ids, group_ids = np.unique(lang_ids, return_inverse=True)
            sums = _accumulate_trigram_vectors(
                group_ids,
                trigrams,
                counts,
                np.zeros((len(unique_lang_ids), dimensions)),
            )
            flat_indices = unique_lang_ids[:, None].astype(
                np.int64
            ) * dimensions + np.arange(dimensions)
            yield pa.record_batch({"cell": flat_indices.ravel(), "value": sums.ravel()})

    trigram_counts = (
        labelled.mapInArrow(
            count_partition_trigrams, "language int, trigram long, n long"
        )
        .groupBy("language", "trigram")
        .sum("n")
    )
    flat_indices, values = (
        trigram_counts.mapInArrow(sum_partition_vectors, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
        .columns
    )
    prototypes = np.zeros((len(languages), dimensions))
    prototypes.flat[flat_indices.to_numpy()] = values.to_numpy()
    trained_ids = np.flatnonzero(prototypes.any(axis=1))
    return LanguageProfiles(
        tuple(languages[lang_id] for lang_id in trained_ids),
        _normalize_rows(prototypes[trained_ids]),
    )


def identify_languages(
    docs: DataFrame,
    profiles: LanguageProfiles,
    *,
    min_score: float = 0.1,
    min_trigrams: int = 64,
) -> DataFrame:
    """Add `lang_pred`, `score` and `rejected`, based only on each row's full `text`.

    `lang_pred` is the language whose prototype has the highest cosine similarity to the text's profile,
    with ties going to the first by name. `score` is that similarity, clipped at 0. A text that is null or
    has no letters is labelled `und` with score 0 and rejected. A text scoring below `min_score` keeps its
    prediction, but is rejected if it has at least `min_trigrams` distinct trigrams; shorter texts score low
    in any language. If `profiles` is empty, every text is `und` and only those without letters are rejected.
    """
    labels = [*profiles.languages, UNDETERMINED]
    broadcast_prototypes = docs.sparkSession.sparkContext.broadcast(profiles.prototypes)

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        prototypes = broadcast_prototypes.value
        for texts in (
            chunk
            for batch in iter_releasing_memory(batches)
            for chunk in iter_chunks(batch, _CHUNK_BYTES)
        ):
            row_ids, trigrams, counts = _count_trigrams(texts, np.arange(len(texts)))
            n_distinct_trigrams = np.bincount(row_ids, minlength=len(texts))
            label_ids = np.full(len(texts), len(prototypes))
            scores = np.zeros(len(texts))
            rejected = n_distinct_trigrams == 0
            if len(prototypes):
                sums = _accumulate_trigram_vectors(
                    row_ids,
                    trigrams,
                    counts,
                    np.zeros((len(texts), prototypes.shape[1]), np.float32),
                )
                similarities = (
                    _normalize_rows(sums.astype(np.float64)) @ prototypes.T
                ).round(9)
                label_ids = np.where(rejected, label_ids, similarities.argmax(axis=1))
                scores = similarities.max(axis=1).clip(0, 1)
                rejected |= (n_distinct_trigrams >= min_trigrams) & (scores < min_score)
            columns = [pa.array(labels).take(label_ids), scores, rejected]
            yield pa.StructArray.from_arrays(
                columns, ["lang_pred", "score", "rejected"]
            )

    return with_struct_fields(
        docs, F.arrow_udf(predict, _PREDICTION)(F.make_valid_utf8(text_or_empty()))
    )


def _count_trigrams(
    texts: pa.Array, group_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return `(group_id, trigram, count)` arrays. Each trigram packs three code points, with 0 for a word separator."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    points, offsets = code_points(
        pc.binary_join_element_wise(space, texts, space, empty)
    )
    unique_points = np.flatnonzero(np.bincount(points))
    normalized_points = [
        ord(char.lower()[0]) if char.isalpha() else 0
        for char in map(chr, unique_points)
    ]
    alphabet_index = np.zeros(unique_points[-1] + 1, np.int64)
    alphabet, alphabet_index[unique_points] = np.unique(
        normalized_points, return_inverse=True
    )

    letters = alphabet_index[points]
    keep_mask = letters != 0
    keep_mask[1:] |= letters[:-1] != 0
    keep_mask[offsets[:-1]] = True
    letters = letters[keep_mask]
    row_ids = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets))[
        keep_mask
    ]

    base = len(alphabet)
    keys = (
        (group_ids[row_ids[2:]] * base + letters[:-2]) * base + letters[1:-1]
    ) * base + letters[2:]
    keys, counts = np.unique(keys[row_ids[:-2] == row_ids[2:]], return_counts=True)
    group_id, first, second, third = np.unravel_index(
        keys, (len(texts), base, base, base)
    )
    return (
        group_id,
        (alphabet[first] << _LETTER_BITS | alphabet[second]) << _LETTER_BITS
        | alphabet[third],
        counts,
    )


def letter_signs(letters: np.ndarray, dimensions: int) -> np.ndarray:
    """Return a pseudorandom bit vector per code point. 1 encodes -1 and 0 encodes +1, so binding is XOR."""
    hashes = splitmix64(letters[:, None] << 32 | np.arange(dimensions // 64))
    return np.unpackbits(hashes.view(np.uint8), axis=1)


def _accumulate_trigram_vectors(
    group_ids: np.ndarray, trigrams: np.ndarray, counts: np.ndarray, sums: np.ndarray
) -> np.ndarray:
    """Add trigram vectors to each group's row of `sums` in place. Integer weights make the sum order-independent."""
    unique_trigrams, trigram_indices = np.unique(trigrams, return_inverse=True)
    weights = np.rint(4 * np.sqrt(counts))
    for start in range(0, len(unique_trigrams), _TRIGRAMS_PER_BLOCK):
        block = unique_trigrams[start : start + _TRIGRAMS_PER_BLOCK]
        packed_vectors = np.zeros((len(block), sums.shape[1] // 8), np.uint8)
        for position in range(3):
            letters, letter_indices = np.unique(
                block >> position * _LETTER_BITS & (1 << _LETTER_BITS) - 1,
                return_inverse=True,
            )
            packed_vectors ^= np.packbits(
                np.roll(letter_signs(letters, sums.shape[1]), position, axis=1), axis=1
            )[letter_indices]
        in_block = (trigram_indices >= start) & (trigram_indices < start + len(block))
        weight_matrix = np.zeros((len(sums), len(block)), sums.dtype)
        weight_matrix[group_ids[in_block], trigram_indices[in_block] - start] = weights[
            in_block
        ]
        sums += weight_matrix.sum(axis=1, keepdims=True) - 2 * (
            weight_matrix @ np.unpackbits(packed_vectors, axis=1).astype(sums.dtype)
        )
    return sums


def _normalize_rows(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
