"""A SentencePiece model as a weighted transducer from characters to piece ids, over the tropical semiring.

It is the composition of three transducers. The normaliser maps spaces to `SPACE_MARK`. The lexicon is a
trie that emits a piece wherever one ends, with byte fallback for characters that have no arc. The
grammar weights each piece given the previous piece.

For a unigram model, that weight is the piece's negated score. BPE scores are merge ranks, which cannot be
meaningfully summed, so the BPE grammar instead assigns infinite weight to adjacent pieces that BPE would have
merged differently. Exactly one path has no such pair, and it is the BPE segmentation (Berglund, Martens and
van der Merwe, 2024).
"""

from __future__ import annotations

from itertools import pairwise, starmap

import numpy as np
import pandas as pd
import pyarrow as pa

from skytally.llm.batches import code_points, to_list_array, lengths_to_offsets
from skytally.llm.piece_models import SPACE_MARK, PieceModel
from skytally.session import ship_module_to_executors

ship_module_to_executors(__name__)

_LABEL_BITS = 21
# Sentinel outside the Unicode range that stops arcs from crossing input boundaries.
_SEPARATOR = 0x110000
# The first code points that take 1, 2, 3 and 4 bytes in UTF-8.
_UTF8_BOUNDARIES = (0, 0x80, 0x800, 0x10000)
_PAIR_CACHE_SIZE = 1_048_573
_WINDOW_CHARS = 1 << 17


class _UnigramGrammar:
    """Unigram grammar, whose weights are independent of the previous piece."""

    def __init__(self, model: PieceModel):
        self.pieces = model.ids
        self.costs = -np.append(model.scores, 0.0)

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        return self.costs[pieces]


class _MergeGrammar:
    """BPE grammar: weight 1 for pairs that BPE keeps separate, else infinity. Its billion arcs are expanded lazily."""

    def __init__(self, model: PieceModel):
        self.size = len(model.scores) + 1
        ranks = {
            piece: -model.scores[piece_id] for piece, piece_id in model.ids.items()
        }
        splits = [
            (piece[:pos], piece[pos:])
            for piece in ranks
            for pos in range(1, len(piece))
        ]
        splits = [
            (left, right) for left, right in splits if left in ranks and right in ranks
        ]
        self.merges = pd.Index(
            [model.ids[left] * self.size + model.ids[right] for left, right in splits],
            np.int64,
        )
        self.merge_ranks = np.array(
            [*(ranks[left + right] for left, right in splits), np.inf]
        )

        # Record the BPE merge stages that build each piece. Stage 0 is reserved for non-pieces, which never merge.
        stages = [(self.size - 1, self.size - 1, np.inf)]
        self.first_stages = np.zeros(self.size, np.int64)
        self.pieces = {}
        for piece, piece_id in model.ids.items():
            self.first_stages[piece_id], parts = len(stages), list(piece)
            while True:
                candidates = [
                    (ranks.get(left + right, np.inf), i)
                    for i, (left, right) in enumerate(pairwise(parts))
                ]
                rank, pos = min(candidates, default=(np.inf, 0))
                stages.append((model.ids[parts[0]], model.ids[parts[-1]], rank))
                if rank == np.inf:
                    break
                parts[pos : pos + 2] = [parts[pos] + parts[pos + 1]]
            if len(parts) == 1:
                self.pieces[piece] = piece_id
        self.first_parts, self.last_parts, self.next_ranks = map(np.array, zip(*stages))
        self.memory = None

    def weights(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self.memory is None:
            self.memory = np.full(_PAIR_CACHE_SIZE, -1)
        pairs = prev_pieces * self.size + pieces
        cached = self.memory[pairs % _PAIR_CACHE_SIZE]
        if len(misses := (cached >> 1 != pairs).nonzero()[0]):
            keys, inverse = np.unique(pairs[misses], return_inverse=True)
            self.memory[keys % _PAIR_CACHE_SIZE] = entries = (
                keys << 1 | self._stay_apart(*np.divmod(keys, self.size))
            )
            cached[misses] = entries[inverse]
        return np.array([np.inf, 1.0])[cached & 1]

    def _stay_apart(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Check that no merge crosses each pair's boundary by replaying merges in rank order, leftmost first on ties."""
        is_separate = np.ones(len(left_ids), bool)
        active = np.arange(len(left_ids))
        left = self.first_stages[left_ids]
        right = self.first_stages[right_ids]
        while len(active):
            left_rank = self.next_ranks[left]
            right_rank = self.next_ranks[right]
            boundary_merge = self.merges.get_indexer(
                self.last_parts[left] * self.size + self.first_parts[right]
            )
            crosses = (self.merge_ranks[boundary_merge] < left_rank) & (
                self.merge_ranks[boundary_merge] <= right_rank
            )
            is_separate[active[crosses]] = False
            pending = ~crosses & (np.minimum(left_rank, right_rank) < np.inf)
            advance_left = left_rank <= right_rank
            active = active[pending]
            left = (left + advance_left)[pending]
            right = (right + ~advance_left)[pending]
        return is_separate


class PieceTransducer:
    """A compiled SentencePiece model that tokenizes inputs in batches."""

    def __init__(self, model: PieceModel):
        self.grammar = _MergeGrammar(model) if model.is_bpe else _UnigramGrammar(model)
        self.fallback = len(model.scores)
        self.byte_ids = np.array(model.byte_ids, np.int32)
        self.lengths = np.ones(self.fallback + 1, np.int32)
        self.spans_words = any(
            SPACE_MARK in piece.lstrip(SPACE_MARK) for piece in model.ids
        )

        states = {"": 0}
        for piece, piece_id in self.grammar.pieces.items():
            self.lengths[piece_id] = len(piece)
            for end in range(1, len(piece) + 1):
                states.setdefault(piece[:end], len(states))
        arcs = [
            (states[prefix[:-1]], prefix[-1], state)
            for prefix, state in states.items()
            if prefix
        ]
        arcs += [
            (source, " ", state) for source, label, state in arcs if label == SPACE_MARK
        ]
        self.arcs = pd.Index(
            [source << _LABEL_BITS | ord(label) for source, label, _ in arcs], np.int64
        )
        self.targets = np.array([state for *_, state in arcs], np.int64)
        self.outputs = np.array(
            [self.grammar.pieces.get(prefix, -1) for prefix in states], np.int32
        )

    def transduce(self, inputs: pa.Array) -> pa.Array:
        """Return the piece ids on the shortest path for each input string."""
        codepoints, offsets = code_points(inputs)
        labels = np.insert(codepoints, offsets[1:], _SEPARATOR)
        ends, pieces = self._shortest_path(labels)

        is_fallback = pieces == self.fallback
        unknown = labels[ends[is_fallback]]
        id_counts = np.ones(len(pieces), np.int64)
        id_counts[is_fallback] = np.searchsorted(
            _UTF8_BOUNDARIES, unknown, side="right"
        ) * (unknown != _SEPARATOR)
        fallback_bytes = (
            unknown[unknown != _SEPARATOR].tobytes().decode("utf-32-le").encode()
        )
        ids = np.repeat(pieces, id_counts).astype(np.int32)
        ids[ids == self.fallback] = self.byte_ids[
            np.frombuffer(fallback_bytes, np.uint8)
        ]
        return to_list_array(
            ids,
            lengths_to_offsets(id_counts)[
                np.searchsorted(ends, offsets + np.arange(len(offsets)))
            ],
        )

    def _composed(
        self, labels: np.ndarray, starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start position and piece id of every lattice arc that begins at one of `starts`."""
        states = np.zeros(len(starts), np.int64)
        length = 0
        matches = []
        while len(starts):
            arcs = self.arcs.get_indexer(
                states << _LABEL_BITS | labels[starts + length]
            )
            if length == 0:
                matches.append(
                    (
                        unknown := starts[arcs < 0],
                        np.full(len(unknown), self.fallback, np.int32),
                    )
                )
            active = np.flatnonzero(arcs >= 0)
            starts = starts[active]
            states = self.targets[arcs[active]]
            length = length + 1
            pieces = self.outputs[states]
            complete = np.flatnonzero(pieces >= 0)
            matches.append((starts[complete], pieces[complete]))
        starts, pieces = map(np.concatenate, zip(*matches))
        return starts, pieces

    def _shortest_path(self, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the inclusive end position and piece id of each arc on the shortest path.

        The lattice is built one window at a time and splits into independent sections at positions no arc crosses.
        Arc relaxation is vectorised across sections, one character per step. State `i` follows character `i`, and
        one extra state is the shared start state of all sections.
        """
        size, max_end = len(labels), -1
        distances = np.append(np.full(size, np.inf), 0.0)
        best_pieces = np.full(size + 1, self.fallback)
        source_states = np.empty(size, np.int64)
        for window_start in range(0, size, _WINDOW_CHARS):
            window = np.arange(window_start, min(window_start + _WINDOW_CHARS, size))
            starts, pieces = self._composed(labels, window)
            ends = starts + self.lengths[pieces] - 1
            max_ends = np.full(len(window) + 1, max_end)
            np.maximum.at(max_ends, starts - window_start + 1, ends)
            max_ends = np.maximum.accumulate(max_ends)
            is_section_start = max_ends[:-1] < window
            max_end = max_ends[-1]
            source_states[window] = np.where(is_section_start, size, window - 1)

            depths = window - np.maximum.accumulate(
                np.where(is_section_start, window, window_start)
            )
            depths = depths.astype(np.min_scalar_type(depths.max()))[
                starts - window_start
            ]
            depth_order = np.argsort(depths, kind="stable")
            sources = source_states[starts[depth_order]]
            ends = ends[depth_order]
            pieces = pieces[depth_order]
            for arcs in starmap(
                slice, pairwise(lengths_to_offsets(np.bincount(depths)).tolist())
            ):
                source = sources[arcs]
                target = ends[arcs]
                piece = pieces[arcs]
                new_distances = distances[source] + self.grammar.weights(
                    best_pieces[source], piece
                )
                improved = (new_distances < distances[target]).nonzero()
                distances[target[improved]], best_pieces[target[improved]] = (
                    new_distances[improved],
                    piece[improved],
                )

        on_path = np.zeros(size, bool)
        states = np.flatnonzero(np.roll(source_states == size, -1))
        while len(states):
            on_path[states] = True
            states = source_states[states + 1 - self.lengths[best_pieces[states]]]
            states = states[states != size]
        return np.flatnonzero(on_path), best_pieces[:-1][on_path]
