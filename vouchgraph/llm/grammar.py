"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999).

Frequent pairs of adjacent symbols are iteratively replaced by new symbols. Each pass replaces many
pairs at once. When two candidates overlap, the more frequent takes priority, as it would in the
sequential algorithm. Each rule stores its expanded length to support random access: any range of
ids can be decoded without decoding the preceding ones.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd

from vouchgraph.llm.batches import lengths_to_offsets

# A rule costs three integers to store, and each use saves one.
MIN_PAIR_COUNT = 4

# Stop after the first pass that shortens the sequence by less than this fraction.
_MIN_COMPRESSION_GAIN = 0.01


@dataclass(frozen=True)
class Grammar:
    """A compressed ``sequence``. Symbols below ``n_terminals`` are token ids; the rest are rules.

    Rule ``i`` has the symbol ``n_terminals + i``. It expands to ``lefts[i]`` followed by
    ``rights[i]``, and yields ``lengths[i]`` token ids when fully expanded.
    """

    n_terminals: int
    lefts: np.ndarray
    rights: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.n_terminals, np.int32), self.lengths])

    @cached_property
    def _offsets(self) -> np.ndarray:
        return lengths_to_offsets(self._symbol_lengths.take(self.sequence))

    def expand(self, start: int = 0, stop: int | None = None) -> np.ndarray:
        """Decode the token ids in ``[start:stop]``, expanding only the symbols that overlap it."""
        start, stop, _ = slice(start, stop).indices(self._offsets[-1])
        start_index = np.searchsorted(self._offsets, start, "right") - 1
        end_index = np.searchsorted(self._offsets, max(start, stop))
        base_offset = self._offsets[start_index]
        token_ids = np.empty(self._offsets[end_index] - base_offset, np.int32)
        symbols = self.sequence[start_index:end_index]
        positions = self._offsets[start_index:end_index] - base_offset
        while len(symbols):
            token_ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.n_terminals)
            rules = symbols.take(nonterminal_indices) - self.n_terminals
            positions = positions.take(nonterminal_indices)
            lefts = self.lefts.take(rules)
            symbols = np.concatenate([lefts, self.rights.take(rules)])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths.take(lefts)]
            )
        return token_ids[start - base_offset : max(start, stop) - base_offset]


def compress(token_ids: np.ndarray) -> Grammar:
    """Compress non-negative token ids. Each rule replaces at least ``MIN_PAIR_COUNT`` pairs."""
    sequence = np.array(token_ids, np.int32)
    n_terminals = int(sequence.max(initial=-1)) + 1
    lengths = np.ones(n_terminals, np.int32)
    lefts = rights = np.empty(0, np.int32)
    # If a pair is rare, so is every longer pair across the same boundary, so that position is pruned.
    candidates = np.arange(len(sequence) - 1)
    while len(candidates):
        n_symbols = len(lengths)
        pair_codes = sequence.take(candidates) * np.int64(n_symbols) + sequence[
            1:
        ].take(candidates)
        pair_ids, unique_pairs = pd.factorize(
            pair_codes, size_hint=len(pair_codes) // 4
        )
        ranks = _rank_pairs(np.bincount(pair_ids)).take(pair_ids)
        selected = _select_non_overlapping_pairs(candidates, ranks)
        is_rule = (
            np.bincount(pair_ids.take(selected), minlength=len(unique_pairs))
            >= MIN_PAIR_COUNT
        )
        selected = selected.compress(is_rule.take(pair_ids.take(selected)))

        positions = candidates.take(selected)
        sequence[positions] = (n_symbols - 1 + np.cumsum(is_rule)).take(
            pair_ids.take(selected)
        )
        sequence[positions + 1] = -1
        sequence = sequence.compress(sequence >= 0)
        new_lefts, new_rights = np.array(
            np.divmod(unique_pairs[is_rule], n_symbols), np.int32
        )
        lefts = np.append(lefts, new_lefts)
        rights = np.append(rights, new_rights)
        lengths = np.append(lengths, lengths[new_lefts] + lengths[new_rights])
        if len(positions) < _MIN_COMPRESSION_GAIN * len(sequence):
            break

        is_replaced = np.zeros(len(candidates), bool)
        is_replaced[selected] = True
        candidates = (candidates - np.cumsum(is_replaced)).compress(
            (ranks > 0) & ~is_replaced
        )
    return Grammar(n_terminals, lefts, rights, lengths[n_terminals:], sequence)


def _rank_pairs(counts: np.ndarray) -> np.ndarray:
    """Assign frequent pairs distinct even ranks that increase with count; rare pairs get zero.

    Ties are broken by hash. In index order, a repeated passage would get one replacement per pass.
    """
    frequent_ids = np.flatnonzero(counts >= MIN_PAIR_COUNT)
    tiebreakers = frequent_ids.astype(np.uint32) * np.uint32(0x9E3779B1)
    order = np.argsort(counts.take(frequent_ids) << 32 | tiebreakers)
    ranks = np.zeros(len(counts), np.int32)
    ranks[frequent_ids.take(order)] = 2 * np.arange(1, len(frequent_ids) + 1)
    return ranks


def _select_non_overlapping_pairs(
    positions: np.ndarray, ranks: np.ndarray
) -> np.ndarray:
    """Return the indices of frequent pairs that outrank the pairs they overlap.

    In a run of one repeated symbol, every other pair is selected.
    """
    priority = ranks.copy()
    priority[::2] += 1
    is_disjoint = np.diff(positions) > 1
    is_increasing = priority[1:] > priority[:-1]
    is_selected = ranks > 0
    is_selected[1:] &= is_disjoint | is_increasing
    is_selected[:-1] &= is_disjoint | ~is_increasing
    return np.flatnonzero(is_selected)
