"""Re-Pair grammar compression (Larsson and Moffat, 1999) of one shard of token ids."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from civiclake.llm.batches import sizes_to_offsets, run_start_mask
from civiclake.llm.words import mix64

# Frequencies flatten as the top pairs are replaced, so each pass replaces four times as many pairs as the previous one.
_PAIRS_IN_FIRST_PASS = 1 << 8
_MAX_PAIRS_PER_PASS = 1 << 14
_SLOT_BITS = 18

# Pairs are looked up in blocks of this size so that intermediate arrays stay in the CPU cache.
_PAIRS_PER_LOOKUP = 1 << 15


@dataclass
class Grammar:
    """A compressed token sequence and its production rules.

    Symbols below `first_rule` are token ids. Symbol ``first_rule + i`` is replaced by the pair ``rules[i]`` and fully
    expands to ``lengths[i]`` token ids.
    """

    first_rule: int
    rules: np.ndarray
    lengths: np.ndarray
    sequence: np.ndarray

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.first_rule, np.int64), self.lengths])

    @cached_property
    def _bounds(self) -> np.ndarray:
        return sizes_to_offsets(self._symbol_lengths.take(self.sequence))

    def expand(self, start: int, stop: int) -> np.ndarray:
        """Decompress the token ids from `start` to `stop`, using symbol lengths to expand only overlapping symbols."""
        symbol_start = np.searchsorted(self._bounds, start, "right") - 1
        symbol_stop = np.searchsorted(self._bounds, stop)
        base_offset = self._bounds[symbol_start]
        token_ids = np.empty(self._bounds[symbol_stop] - base_offset, "<u4")
        symbols = self.sequence[symbol_start:symbol_stop]
        positions = self._bounds[symbol_start:symbol_stop] - base_offset
        while len(symbols):
            token_ids[positions] = symbols
            nonterminal_indices = np.flatnonzero(symbols >= self.first_rule)
            left, right = self.rules.take(
                symbols.take(nonterminal_indices) - self.first_rule, axis=0
            ).T
            positions = positions.take(nonterminal_indices)
            symbols = np.concatenate([left, right])
            positions = np.concatenate(
                [positions, positions + self._symbol_lengths.take(left)]
            )
        return token_ids[start - base_offset : stop - base_offset]


def compress(token_ids: np.ndarray, vocabulary_size: int, min_uses: int = 5) -> Grammar:
    """Replace frequent pairs with new symbols until no pair occurs `min_uses` times or the symbol space is exhausted.

    Symbols are 16-bit if the vocabulary leaves room for rules, and 32-bit otherwise. Pairs of similar frequency are
    replaced in the same pass; where they overlap, the more frequent pair takes precedence.
    """
    symbol_bits = 16 if vocabulary_size <= 60_000 else 32
    sequence = token_ids.astype(f"<u{symbol_bits // 8}")
    rules = np.empty((0, 2), sequence.dtype)
    lengths = np.ones(vocabulary_size, "<u4")
    pairs_per_pass = _PAIRS_IN_FIRST_PASS
    while len(lengths) < 1 << symbol_bits and len(sequence) > min_uses:
        pairs = np.left_shift(sequence[:-1], symbol_bits, dtype=f"u{symbol_bits // 4}")
        pairs |= sequence[1:]
        top_pairs = _most_frequent_pairs(pairs, min_uses, pairs_per_pass)
        pairs_per_pass = min(4 * pairs_per_pass, _MAX_PAIRS_PER_PASS)
        positions, ranks = _remove_overlaps(*_find_occurrences(pairs, top_pairs))
        selected_ranks = np.flatnonzero(np.bincount(ranks) >= min_uses)[
            : (1 << symbol_bits) - len(lengths)
        ]
        if not len(selected_ranks):
            break
        rank_to_symbol = np.zeros(len(top_pairs), sequence.dtype)
        rank_to_symbol[selected_ranks] = len(lengths) + np.arange(len(selected_ranks))
        symbols = rank_to_symbol.take(ranks)
        positions = positions[symbols > 0]
        sequence[positions] = symbols[symbols > 0]
        keep_mask = np.ones(len(sequence), bool)
        keep_mask[positions + 1] = False
        sequence = sequence.compress(keep_mask)
        new_rules = np.stack(
            [top_pairs[selected_ranks] >> symbol_bits, top_pairs[selected_ranks]],
            axis=1,
        ).astype(sequence.dtype)
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1, dtype="<u4")])
    return Grammar(vocabulary_size, rules, lengths[vocabulary_size:], sequence)


def _most_frequent_pairs(
    pairs: np.ndarray, min_uses: int, max_pairs: int
) -> np.ndarray:
    """Return up to `max_pairs` pairs in descending order of frequency. Only the top-k candidates are ranked."""
    sorted_pairs = np.sort(pairs)
    shifted_pairs = sorted_pairs[min_uses - 1 :]
    # Each frequent pair produces one run of matches, separated from the next run by at least one mismatch.
    run_edges = np.flatnonzero(
        np.diff(
            shifted_pairs == sorted_pairs[: len(shifted_pairs)],
            prepend=False,
            append=False,
        )
    )
    frequent_pairs = shifted_pairs.take(run_edges[::2])
    run_lengths = run_edges[1::2] - run_edges[::2]
    if min_uses == 1:
        frequent_pairs, run_lengths = np.unique(sorted_pairs, return_counts=True)
    if len(frequent_pairs) > max_pairs:
        candidates = np.flatnonzero(
            run_lengths >= np.partition(run_lengths, -max_pairs)[-max_pairs]
        )
        frequent_pairs = frequent_pairs.take(candidates)
        run_lengths = run_lengths.take(candidates)
    # Break ties by hash. With ties in token id order, a repeated passage might shrink by only one pair per pass.
    return frequent_pairs[
        np.lexsort((mix64(frequent_pairs.astype(np.uint64)), -run_lengths))[:max_pairs]
    ]


def _find_occurrences(
    pairs: np.ndarray, top_pairs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the position and rank of each occurrence of `top_pairs`.

    On a hash collision, the less frequent pair is deferred to the next pass.
    """
    if not len(top_pairs):
        return np.empty(0, np.int64), np.empty(0, np.uint16)
    pair_bits = 8 * pairs.itemsize
    multiplier = 0x9E3779B97F4A7C15 >> (64 - pair_bits)
    shift = pair_bits - _SLOT_BITS
    slot_to_rank = np.zeros(1 << _SLOT_BITS, np.uint16)
    slots, best_ranks = np.unique(top_pairs * multiplier >> shift, return_index=True)
    slot_to_rank[slots] = best_ranks
    ranks = np.empty(len(pairs), np.uint16)
    is_match = np.empty(len(pairs), bool)
    for start in range(0, len(pairs), _PAIRS_PER_LOOKUP):
        block = slice(start, start + _PAIRS_PER_LOOKUP)
        ranks[block] = slot_to_rank.take(
            (pairs[block] * multiplier >> shift).astype(np.intp)
        )
        is_match[block] = top_pairs.take(ranks[block]) == pairs[block]
    positions = np.flatnonzero(is_match)
    return positions, ranks.take(positions)


def _remove_overlaps(
    positions: np.ndarray, ranks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Keep every other occurrence in a run of one pair, then the more frequent of any two pairs that still overlap."""
    overlaps_next = np.diff(positions) == 1
    repeat_indices = np.flatnonzero(overlaps_next & (ranks[1:] == ranks[:-1])) + 1
    run_starts = np.maximum.accumulate(
        repeat_indices * run_start_mask(repeat_indices - np.arange(len(repeat_indices)))
    )
    keep_mask = np.ones(len(positions), bool)
    keep_mask[repeat_indices] = (repeat_indices - run_starts) & 1
    overlaps_next &= keep_mask[1:] & keep_mask[:-1]
    keep_mask[1:] &= ~(overlaps_next & (ranks[1:] > ranks[:-1]))
    keep_mask[:-1] &= ~(overlaps_next & (ranks[:-1] > ranks[1:]))
    return positions.compress(keep_mask), ranks.compress(keep_mask)
