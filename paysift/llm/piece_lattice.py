"""Segment words into vocabulary pieces using a lattice built from a suffix array.

The words are concatenated and their suffixes sorted. Two binary searches per piece locate all its
occurrences, which are stored as lattice edges indexed by position and length. Unigram models use Viterbi
decoding, relaxing edges in position order to maximise the total score. BPE models apply merges in score
order, since BPE segmentation is defined by merge priority rather than by the highest-scoring path.
"""

import heapq

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from paysift.llm.batches import positions_within_groups

NO_PIECE = -1

_UNKNOWN_PENALTY = 10
_LONG_WORD_LENGTH = 64


def to_code_points(text: str) -> np.ndarray:
    """Return the text's code points offset by 1, reserving 0 as the word separator."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4") + 1


class PieceMatcher:
    """Matches and segments words, given vocabulary pieces by id and a score for every id."""

    def __init__(self, pieces: dict[int, str], scores: np.ndarray):
        pieces = dict(sorted(pieces.items(), key=lambda item: item[1]))
        self._ids = np.array(list(pieces), np.int32)
        self._lengths = np.array(list(map(len, pieces.values())))
        self._width = int(self._lengths.max())
        padded = np.zeros((len(pieces), self._width), np.uint32)
        padded[np.arange(self._width) < self._lengths[:, None]] = to_code_points(
            "".join(pieces.values())
        )
        self._lowest, self._highest = self._as_keys(padded), self._as_keys(
            np.where(padded, padded, 0x7FFFFFFF)
        )
        # Append a sentinel so that NO_PIECE (-1) indexes the last score and rank.
        self._scores = np.append(scores, -np.inf)
        self._ranks = np.unique(-self._scores, return_inverse=True)[1]
        self._unknown_score = scores[self._ids].min() - _UNKNOWN_PENALTY

    def lattice(self, code_points: np.ndarray) -> np.ndarray:
        """Return piece ids indexed by ``[position, length]``. The last column, for oversized spans, is empty."""
        suffixes = self._as_keys(
            sliding_window_view(np.pad(code_points, (0, self._width - 1)), self._width)
        )
        suffix_array = np.argsort(suffixes)
        suffixes = suffixes[suffix_array]
        range_starts = np.searchsorted(suffixes, self._lowest, "left")
        counts = np.searchsorted(suffixes, self._highest, "right") - range_starts
        positions = suffix_array[
            np.repeat(range_starts, counts) + positions_within_groups(counts)
        ]
        edges = np.full((len(code_points), self._width + 2), NO_PIECE, np.int32)
        edges[positions, np.repeat(self._lengths, counts)] = np.repeat(
            self._ids, counts
        )
        return edges

    def best_paths(
        self, edges: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Run Viterbi decoding, vectorised across words, and return a mask of piece start positions."""
        best_scores = np.full(len(edges) + self._width, -np.inf)
        backpointers = np.zeros(len(edges) + self._width, np.intp)
        best_scores[starts] = 0
        pos, active_ends = starts, ends
        while len(pos):
            scores = self._scores[edges[pos, 1:-1]]
            scores[edges[pos, 1] == NO_PIECE, 0] = self._unknown_score
            word_idx, length_idx = np.nonzero(
                best_scores[pos, None] + scores
                > best_scores[pos[:, None] + np.arange(1, self._width + 1)]
            )
            best_scores[pos[word_idx] + length_idx + 1] = (
                best_scores[pos[word_idx]] + scores[word_idx, length_idx]
            )
            backpointers[pos[word_idx] + length_idx + 1] = pos[word_idx]
            pos, active_ends = (
                pos[pos + 1 < active_ends] + 1,
                active_ends[pos + 1 < active_ends],
            )
        is_start, pos = np.zeros(len(edges), bool), ends
        while len(pos):
            pos = backpointers[pos]
            is_start[pos] = True
            pos, starts = pos[pos > starts], starts[pos > starts]
        return is_start

    def merged_paths(
        self, edges: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        """Apply all BPE merges by descending score, leftmost first on ties, and return a mask of piece starts."""
        is_start = np.ones(len(edges), bool)
        is_start[ends] = False
        is_long = ends - starts > _LONG_WORD_LENGTH
        for start, end in zip(starts[is_long], ends[is_long]):
            self._merge_by_queue(edges[start:end], is_start[start:end])
        # Each iteration applies one merge per short word. Word ends are kept as boundaries that no edge can cross.
        sizes = (ends - starts + 1)[~is_long]
        boundaries = np.repeat(starts[~is_long], sizes) + positions_within_groups(sizes)
        while len(boundaries):
            pair_lengths = np.minimum(
                np.append(boundaries[2:], [len(edges) + self._width] * 2) - boundaries,
                self._width + 1,
            )
            merge_keys = self._ranks[edges[boundaries, pair_lengths]] << 32 | np.arange(
                len(boundaries)
            )
            best_keys = np.minimum.reduceat(merge_keys, np.cumsum(sizes) - sizes)
            has_merge = best_keys >> 32 != self._ranks[NO_PIECE]
            removed_idx = (best_keys[has_merge] & 0xFFFFFFFF) + 1
            is_start[boundaries[removed_idx]] = False
            keep_mask = np.repeat(has_merge, sizes)
            keep_mask[removed_idx] = False
            boundaries = boundaries[keep_mask]
            sizes = sizes[has_merge] - 1
        return is_start

    def _merge_by_queue(self, edges: np.ndarray, is_start: np.ndarray) -> None:
        """Apply BPE merges to one long word with a priority queue, since rescanning per merge would be quadratic."""
        n, queue = len(edges), []
        next_pos = list(range(1, n + 3))
        prev_pos = list(range(-1, n + 1))

        def enqueue_merge(left: int) -> None:
            end = next_pos[next_pos[left]]
            if (
                left >= 0
                and end <= n
                and (piece_id := edges[left, min(end - left, self._width + 1)])
                != NO_PIECE
            ):
                heapq.heappush(queue, (int(self._ranks[piece_id]), left, end))

        for position in range(n):
            enqueue_merge(position)
        while queue:
            _, left, end = heapq.heappop(queue)
            if is_start[left] and next_pos[next_pos[left]] == end:
                is_start[next_pos[left]] = False
                next_pos[left], prev_pos[end] = end, left
                enqueue_merge(left)
                if left:
                    enqueue_merge(prev_pos[left])

    def _as_keys(self, rows: np.ndarray) -> np.ndarray:
        return np.ascontiguousarray(rows, np.uint32).view(f"U{self._width}").ravel()
