"""Vectorized Viterbi segmentation of equal-length words into subword pieces.

For a unigram model, the best path maximizes the sum of piece scores.

BPE scores are merge priorities, so their sum is meaningless. However, a sequence of pieces is the
BPE encoding of its text if and only if every adjacent pair is the BPE encoding of that pair's text
(Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). Disallowing all other transitions
leaves one path to each position, so the same recurrence yields the same ids as applying the merges.
"""

from collections.abc import Mapping

import numpy as np

_HASH_BASE = 0x9E3779B97F4A7C15
_NO_PIECE = -1
_NO_MERGE_RANK = np.iinfo(np.int32).max
_PAIR_CACHE_BITS = 21


def _prefix_hashes(text: str) -> list[int]:
    hashes = [0]
    for character in text:
        hashes.append((hashes[-1] * _HASH_BASE + ord(character) + 1) % 2**64)
    return hashes[1:]


def _find_last_merge(text: str, scores: Mapping[str, float]) -> list[str] | None:
    """Return the two pieces left before the final BPE merge of ``text``, or None if unreachable."""
    parts = list(text)
    while len(parts) > 2:
        pair_scores = [
            scores.get(left + right, -np.inf) for left, right in zip(parts, parts[1:])
        ]
        best = pair_scores.index(max(pair_scores))
        if pair_scores[best] == -np.inf:
            return None
        parts[best : best + 2] = [parts[best] + parts[best + 1]]
    return parts


class Segmenter:
    """Viterbi segmenter that indexes a vocabulary (``ids`` and ``scores``) by sorted hash keys.

    Arrays indexed by piece id have a trailing sentinel entry, addressed by ``_NO_PIECE``.
    """

    def __init__(
        self, ids: Mapping[str, int], scores: Mapping[str, float], is_bpe: bool
    ):
        merges = {}
        if is_bpe:
            merges = {
                text: _find_last_merge(text, scores) for text in ids if len(text) > 1
            }
            ids = {text: ids[text] for text in ids if merges.get(text, True)}
        size = max(ids.values()) + 2
        self._scores = np.full(size, -np.inf, np.float64)
        self._lengths = np.zeros(size, np.int64)
        self._hashes, self._shifts = np.zeros((2, size), np.uint64)

        # Index piece prefixes too, so a substring can be pruned as soon as its lookup misses.
        piece_by_hash = {2**64 - 1: _NO_PIECE}
        for text, piece_id in ids.items():
            *prefixes, piece_hash = _prefix_hashes(text)
            piece_by_hash.update(
                (prefix, _NO_PIECE)
                for prefix in prefixes
                if prefix not in piece_by_hash
            )
            piece_by_hash[piece_hash] = piece_id
            self._scores[piece_id], self._lengths[piece_id] = scores[text], len(text)
            self._hashes[piece_id], self._shifts[piece_id] = piece_hash, pow(
                _HASH_BASE, len(text), 2**64
            )
        self._keys = np.array(sorted(piece_by_hash), np.uint64)
        self._key_pieces = np.array(
            [piece_by_hash[key] for key in sorted(piece_by_hash)], np.int32
        )

        self._by_merges = is_bpe
        if is_bpe:
            self._learn_merges(
                {
                    ids[text]: [ids[p] for p in parts]
                    for text, parts in merges.items()
                    if parts
                }
            )

    def _learn_merges(self, merges: Mapping[int, list[int]]) -> None:
        """Build the merge tables. Ranks give the merge order; single characters rank first (-1)."""
        merged_ids = np.array(list(merges), np.int64)
        self._parts = np.zeros((len(self._scores), 2), np.int32)
        self._parts[merged_ids] = np.array(list(merges.values()), np.int32).reshape(
            -1, 2
        )
        self._ranks = np.full(len(self._scores), -1, np.int32)
        self._ranks[merged_ids] = np.unique(
            -self._scores[merged_ids], return_inverse=True
        )[1]
        self._ranks[_NO_PIECE] = _NO_MERGE_RANK
        if (self._ranks[self._parts[merged_ids]] > self._ranks[merged_ids, None]).any():
            raise ValueError("the model ranks a piece before one of its parts")
        self._remembered: np.ndarray | None = None

    def segment(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Segment a code point matrix, returning piece ids in word order and the count per word.

        A word containing an out-of-vocabulary character yields no pieces.
        """
        n_words, length = words.shape
        lattice = self._lattice(words)
        word_indices = np.arange(n_words)
        best_scores = np.zeros((length + 1, n_words))
        backpointers = np.full((length + 1, n_words), _NO_PIECE, np.int32)
        for end in range(1, length + 1):
            min_start = max(0, end - len(lattice))
            candidates = lattice[: end - min_start, end - 1][::-1]
            path_scores = best_scores[min_start:end] + self._scores[candidates]
            if self._by_merges:
                previous = backpointers[min_start:end]
                pairs = np.nonzero((candidates != _NO_PIECE) & (previous != _NO_PIECE))
                would_merge = self._would_merge(previous[pairs], candidates[pairs])
                path_scores[pairs[0][would_merge], pairs[1][would_merge]] = -np.inf
            best = path_scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                path_scores[best, word_indices],
                candidates[best, word_indices],
            )

        on_path = np.zeros(backpointers.shape, bool)
        active_words = np.flatnonzero(best_scores[length] > -np.inf)
        ends = np.full(len(active_words), length)
        while active_words.size:
            on_path[ends, active_words] = True
            ends = ends - self._lengths[backpointers[ends, active_words]]
            active_words = active_words[ends > 0]
            ends = ends[ends > 0]
        return backpointers.T[on_path.T], on_path.sum(axis=0)

    def _lattice(self, words: np.ndarray) -> np.ndarray:
        """Build the lattice: ``[k, p, w]`` is the length k + 1 piece ending at index p of word w."""
        n_words, length = words.shape
        symbols = words.T.ravel() + np.uint64(1)
        end_indices = np.arange(len(symbols))
        hashes = symbols
        layers = []
        while end_indices.size:
            slots = np.searchsorted(self._keys, hashes)
            is_key = self._keys[slots] == hashes
            layers.append(np.full(len(symbols), _NO_PIECE, np.int32))
            layers[-1][end_indices] = np.where(
                is_key, self._key_pieces[slots], _NO_PIECE
            )
            can_extend = is_key & (end_indices < len(symbols) - n_words)
            end_indices = end_indices[can_extend] + n_words
            hashes = hashes[can_extend] * np.uint64(_HASH_BASE) + symbols[end_indices]
        return np.stack(layers).reshape(-1, length, n_words)

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Memoize ``_merges_across`` with a fixed-size, direct-mapped cache of recent pairs."""
        if self._remembered is None:
            self._remembered = np.full(1 << _PAIR_CACHE_BITS, -1, np.int64)
        pair_keys = left.astype(np.int64) * len(self._scores) + right
        hashes = pair_keys.view(np.uint64) * np.uint64(_HASH_BASE)
        slots = (hashes >> 64 - _PAIR_CACHE_BITS).view(np.int64)
        entries = self._remembered[slots]
        if (misses := np.flatnonzero(entries >> 1 != pair_keys)).size:
            entries[misses] = pair_keys[misses] << 1 | self._merges_across(
                left[misses], right[misses]
            )
            self._remembered[slots[misses]] = entries[misses]
        return entries & 1 == 1

    def _merges_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return whether BPE would apply any merge across the boundary between two pieces.

        Each piece's own merges are undone in reverse order. At each step, the two parts at the
        boundary merge if their merge ranks before the merges that consume either part. Ties go to
        the leftmost merge.
        """
        would_merge = np.zeros(len(left), bool)
        pending = np.arange(len(left))
        left_parent_rank = right_parent_rank = np.full(len(left), _NO_MERGE_RANK)
        while pending.size:
            merged_hashes = (
                self._hashes[left] * self._shifts[right] + self._hashes[right]
            )
            slots = np.searchsorted(self._keys, merged_hashes)
            rank = np.where(
                self._keys[slots] == merged_hashes,
                self._ranks[self._key_pieces[slots]],
                _NO_MERGE_RANK,
            )
            would_merge[pending] = (rank < left_parent_rank) & (
                rank <= right_parent_rank
            )

            left_rank = self._ranks[left]
            right_rank = self._ranks[right]
            undo_left = left_rank > right_rank
            next_state = (
                pending,
                np.where(undo_left, self._parts[left, 1], left),
                np.where(undo_left, right, self._parts[right, 0]),
                np.where(undo_left, left_rank, left_parent_rank),
                np.where(undo_left, right_parent_rank, right_rank),
            )
            unresolved = ~would_merge[pending] & (
                np.maximum(left_rank, right_rank) >= 0
            )
            pending, left, right, left_parent_rank, right_parent_rank = (
                array[unresolved] for array in next_state
            )
        return would_merge
