"""Re-Pair compression (Larsson and Moffat, 1999): encode a sequence of ids using rules that expand to symbol pairs.

Each round replaces a batch of the most frequent pairs. When two pairs overlap, the more frequent one takes
priority, as it would with sequential replacement. Compression stops when no pair saves more space than its rule
costs. An existing pair's count can only decrease, so each round scans only the positions whose pair is new or
was previously frequent.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paysift.llm.batches import to_binary_array, to_flat_bytes, mix64, sizes_to_offsets
from paysift.llm.tokens import ID_TYPE

# A rule costs as much storage as four symbols, and each use saves one symbol.
_MIN_PAIR_COUNT = 5
_PAIRS_PER_ROUND = 16384
_NO_PAIR = _PAIRS_PER_ROUND


class Grammar(NamedTuple):
    """A compressed sequence and the rules needed to expand it.

    Symbol ``s`` is the id ``terminals[s]`` if ``s < len(terminals)``, otherwise the pair ``rules[s - len(terminals)]``.
    """

    terminals: np.ndarray
    rules: np.ndarray
    rule_lengths: np.ndarray
    sequence: np.ndarray

    def expand_all(self) -> np.ndarray:
        """Decompress the full id sequence, expanding each rule once in bottom-up order."""
        expansions = to_binary_array(
            self.terminals, np.arange(len(self.terminals) + 1)
        ).cast(pa.large_binary())
        max_dependency = np.maximum.accumulate(self.rules.max(axis=1, initial=0))
        while (n_expanded := len(expansions) - len(self.terminals)) < len(self.rules):
            left, right = self.rules[
                n_expanded : np.searchsorted(max_dependency, len(expansions))
            ].T
            new_expansions = pc.binary_join_element_wise(
                expansions.take(left),
                expansions.take(right),
                pa.scalar(b"", expansions.type),
            )
            expansions = pa.concat_arrays([expansions, new_expansions])
        return to_flat_bytes(expansions.take(self.sequence))[0].view(ID_TYPE)

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the ids in ``[start, stop)``, using the stored rule lengths to skip symbols outside the range."""
        lengths = np.concatenate(
            [np.ones(len(self.terminals), np.int64), self.rule_lengths]
        )
        symbols, position = self.sequence, 0
        while True:
            offsets = position + sizes_to_offsets(lengths[symbols])
            overlapping_indices = np.flatnonzero(
                (offsets[1:] > start) & (offsets[:-1] < stop) & (start < stop)
            )
            symbols = symbols[overlapping_indices]
            position = offsets[overlapping_indices[:1]].sum()
            is_rule = symbols >= len(self.terminals)
            if not is_rule.any():
                return self.terminals[symbols]
            pairs = self.rules[symbols[is_rule].astype(np.int64) - len(self.terminals)]
            symbols = np.repeat(symbols, 1 + is_rule)
            symbols[np.repeat(is_rule, 1 + is_rule)] = pairs.ravel()


def compress(ids: np.ndarray) -> Grammar:
    """Compress ``ids`` into a grammar of 32-bit symbols, adding rules as long as they save space."""
    is_present = np.zeros(int(ids.max(initial=0)) + 1, bool)
    is_present[ids] = True
    terminals = np.flatnonzero(is_present).astype(ID_TYPE)
    sequence = _LinkedSymbols((np.cumsum(is_present) - 1).astype(ID_TYPE).take(ids))
    lengths = np.ones(len(terminals), ID_TYPE)
    rules = [np.empty((0, 2), ID_TYPE)]
    while len(pairs := sequence.replace_pairs(len(lengths))):
        rules.append(pairs)
        lengths = np.concatenate([lengths, lengths[pairs[:, 0]] + lengths[pairs[:, 1]]])
    return Grammar(
        terminals,
        np.concatenate(rules),
        lengths[len(terminals) :],
        sequence.remaining(),
    )


class _LinkedSymbols:
    """A doubly linked list of symbols that tracks the sorted positions where a frequent pair may start."""

    def __init__(self, symbols: np.ndarray):
        self._symbols, self._end = symbols, len(symbols)
        self._stays = np.ones(self._end, bool)
        self._next, self._previous = (
            np.arange(step, self._end + 1 + step, dtype=np.int32) for step in (1, -1)
        )
        self._open = np.arange(self._end - 1, dtype=np.int32)

    def remaining(self) -> np.ndarray:
        return self._symbols.compress(self._stays)

    def replace_pairs(self, first_symbol: int) -> np.ndarray:
        """Run one replacement round and return the pair for each new symbol, numbered from ``first_symbol``."""
        positions, right_positions = self._open, self._next.take(self._open)
        keys = (
            np.column_stack(
                [self._symbols.take(positions), self._symbols.take(right_positions)]
            )
            .view("<u8")
            .ravel()
        )
        is_countable = _countable_pair_mask(keys, right_positions[:-1] == positions[1:])
        frequent_keys = _find_frequent_keys(keys.compress(is_countable))
        ranks = pc.index_in(keys, pa.array(frequent_keys)).fill_null(-1).to_numpy()
        frequent_indices = np.flatnonzero(ranks >= 0)
        positions, right_positions, ranks, is_countable = (
            values.take(frequent_indices)
            for values in (positions, right_positions, ranks, is_countable)
        )

        candidate_ranks = np.where(
            is_countable, np.minimum(ranks, _NO_PAIR), _NO_PAIR
        ).astype(np.int16)
        selected = _select_non_overlapping_pairs(
            candidate_ranks, right_positions[:-1] == positions[1:]
        )
        meets_min_count = (
            np.bincount(ranks.take(selected), minlength=len(frequent_keys))
            >= _MIN_PAIR_COUNT
        )
        selected = selected.compress(meets_min_count.take(ranks.take(selected)))
        left_positions, right_positions = positions.take(
            selected
        ), right_positions.take(selected)
        self._symbols[left_positions] = (
            first_symbol - 1 + np.cumsum(meets_min_count)
        ).take(ranks.take(selected))
        self._stays[right_positions] = False
        self._next[left_positions] = successors = self._next.take(right_positions)
        self._previous[successors] = left_positions

        positions = np.sort(
            np.concatenate(
                [
                    positions.compress(self._stays.take(positions)),
                    self._previous.take(left_positions),
                ]
            )
        )
        self._open = positions.compress(
            (np.diff(positions, prepend=np.int32(-1)) > 0)
            & (self._next[positions] < self._end)
        )
        return frequent_keys[meets_min_count].view(ID_TYPE).reshape(-1, 2)


def _countable_pair_mask(keys: np.ndarray, overlaps_next: np.ndarray) -> np.ndarray:
    """Return a mask of the pairs to count, excluding every second pair in a run of identical symbols."""
    run_indices = np.flatnonzero(overlaps_next & (keys[1:] == keys[:-1])) + 1
    run_starts = np.maximum.accumulate(
        np.where(np.diff(run_indices, prepend=-1) > 1, run_indices, 0)
    )
    is_countable = np.ones(len(keys), bool)
    is_countable[run_indices[(run_indices - run_starts) % 2 == 0]] = False
    return is_countable


def _find_frequent_keys(keys: np.ndarray) -> np.ndarray:
    """Return keys that occur at least ``_MIN_PAIR_COUNT`` times, most frequent first. Sorts ``keys`` in place."""
    keys.sort()
    repeated_keys = keys[_MIN_PAIR_COUNT - 1 :].compress(
        keys[_MIN_PAIR_COUNT - 1 :] == keys[: 1 - _MIN_PAIR_COUNT]
    )
    if not len(repeated_keys):
        return repeated_keys
    starts = np.flatnonzero(
        np.concatenate([[True], repeated_keys[1:] != repeated_keys[:-1]])
    )
    # Break ties by hash. Ordering by value would replace only the first pair of a repeated ascending run each round.
    frequent_keys = repeated_keys[starts]
    counts = np.diff(starts, append=len(repeated_keys))
    return frequent_keys[np.lexsort((mix64(frequent_keys).astype(np.uint16), -counts))]


def _select_non_overlapping_pairs(
    ranks: np.ndarray, overlaps_next: np.ndarray
) -> np.ndarray:
    """Return the indices of pairs that outrank their overlapping neighbours.

    A second pass adds pairs whose higher-priority neighbours were eliminated in the first.
    """
    is_selected = np.zeros(len(ranks), bool)
    is_disjoint = ~overlaps_next
    for _ in range(2):
        mask = ranks != _NO_PAIR
        mask[1:] &= is_disjoint | (ranks[1:] < ranks[:-1])
        mask[:-1] &= is_disjoint | (ranks[:-1] < ranks[1:])
        is_selected |= mask
        mask[1:] |= overlaps_next & is_selected[:-1]
        mask[:-1] |= overlaps_next & is_selected[1:]
        ranks = np.maximum(ranks, mask * np.int16(_NO_PAIR))
    return np.flatnonzero(is_selected)
