"""Index-level and answer-level skipping for an exact set similarity join (Wang, Qin, Lin, Zhang and Chang, 2017).

Index level: entries of similar size form blocks sorted by position, and a probe stops scanning a block at the first
entry that fails the position filter. Answer level: a set's overlaps are derived from a similar set's and their delta.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from civiclake.llm.batches import (
    sizes_to_offsets,
    find_sorted,
    run_start_mask,
    concat_ranges,
)

# Inverted index entry: `unit` has `token` in the prefix of a set of `size`. `reach` is the largest set size it can match.
INDEX_ENTRY_DTYPE = np.dtype(
    [("token", "<i8"), ("unit", "<i8"), ("size", "<u4"), ("reach", "<u4")]
)

_BLOCKS_PER_DOUBLING = 16
_PAIRS_PER_BATCH = 1 << 19
_TOKENS_PER_BATCH = 4096


def are_linked(overlap, size, other_size, percent: int):
    return (overlap > 0) & (100 * overlap >= percent * (size + other_size - overlap))


def is_close(overlap, pivot_size, size, percent: int):
    """Check whether a set is within half the allowed difference from the pivot. Any two such sets meet the threshold.

    Their intersection is at least the pivot minus both sets' missing tokens, and their union is at most the pivot plus
    both sets' added tokens.
    """
    n_missing = pivot_size - overlap
    n_added = size - overlap
    return (overlap > n_missing) & (
        2 * (100 * n_missing + percent * n_added) <= (100 - percent) * pivot_size
    )


def min_prefix_matches(size, percent: int):
    """Return how many prefix tokens a set of `size` must share with one at least as large to become a candidate.

    One match is enough for correctness. Slightly longer prefixes allow requiring more, which prunes long texts that
    only share a passage.
    """
    return size * percent // 2500 + 1


def prefix_length(size: int, percent: int) -> int:
    """Return the prefix length within which two sets that meet the threshold share `min_prefix_matches` tokens."""
    return min(size, size * (100 - percent) // 100 + min_prefix_matches(size, percent))


def build_index_entries(
    prefixes: np.ndarray, offsets: np.ndarray, units, sizes, percent: int
) -> np.ndarray:
    """Build inverted index entries from concatenated set prefixes.

    If two sets share a token at position p and m tokens before it, their overlap is at most ``size - p + m``. That
    bounds the size of the other set, so for sets of equal size a later position gives a smaller ``reach``.
    """
    lengths = np.diff(offsets)
    size = np.repeat(sizes, lengths)
    max_overlap = size - np.maximum(
        concat_ranges(1, lengths) - min_prefix_matches(size, percent), 0
    )
    entries = np.empty(len(prefixes), INDEX_ENTRY_DTYPE)
    entries["token"], entries["unit"], entries["size"] = (
        prefixes,
        np.repeat(units, lengths),
        size,
    )
    entries["reach"] = max_overlap * (100 + percent) // percent - size
    return entries


def merge_entries(entries: np.ndarray) -> np.ndarray:
    """Merge entries by (token, unit), keeping the minimum ``size`` and maximum ``reach`` so that no match is lost."""
    entries = entries.take(np.lexsort((entries["unit"], entries["token"])))
    group_starts = np.flatnonzero(run_start_mask(entries["token"], entries["unit"]))
    merged = entries.take(group_starts)
    merged["size"] = np.minimum.reduceat(entries["size"], group_starts)
    merged["reach"] = np.maximum.reduceat(entries["reach"], group_starts)
    return merged


def candidate_pairs(
    entries: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield batches of (unit, unit, smaller size) for each shared token where both sizes fit the other's ``reach``."""
    tokens = np.sort(entries["token"])
    entries = merge_entries(
        entries.compress(
            find_sorted(tokens[~run_start_mask(tokens)], entries["token"])[0]
        )
    )
    size_bucket = _size_bucket(entries["size"])
    order = np.lexsort((~entries["reach"], size_bucket, entries["token"]))
    entries = entries.take(order)
    size_bucket = size_bucket.take(order)
    size = entries["size"]
    max_match_size = entries["reach"]
    unit = entries["unit"]

    posting_list_key = np.cumsum(run_start_mask(entries["token"])) << 16
    block_keys, entry_block = np.unique(
        posting_list_key | size_bucket, return_inverse=True
    )
    block_starts = np.flatnonzero(run_start_mask(entry_block))
    position_keys = entry_block << 32 | ~max_match_size

    # Each entry probes its own block and blocks of larger sets up to its `reach`. Smaller sets find it with their probes.
    end_block = np.searchsorted(
        block_keys, posting_list_key | _size_bucket(max_match_size), "right"
    )
    n_probed_blocks = np.maximum(end_block - entry_block, 0)
    probe = np.repeat(np.arange(len(entries)), n_probed_blocks)
    block = concat_ranges(entry_block, n_probed_blocks)
    scan_starts = np.maximum(block_starts[block], probe + 1)
    scan_ends = np.searchsorted(position_keys, block << 32 | ~size[probe], "right")
    scan_lengths = np.maximum(scan_ends - scan_starts, 0)

    batch_starts = np.flatnonzero(
        run_start_mask(sizes_to_offsets(scan_lengths)[:-1] // _PAIRS_PER_BATCH)
    )
    for batch in np.split(np.arange(len(probe)), batch_starts[1:]):
        a = np.repeat(probe[batch], scan_lengths[batch])
        b = concat_ranges(scan_starts[batch], scan_lengths[batch])
        a, b = np.compress(size[b] <= max_match_size[a], [a, b], axis=1)
        yield unit[a], unit[b], np.minimum(size[a], size[b]).astype(np.int64)


def _size_bucket(sizes: np.ndarray) -> np.ndarray:
    return (np.log2(np.maximum(sizes, 1)) * _BLOCKS_PER_DOUBLING).astype(np.int64)


@dataclass
class Relatives:
    """A group of sets, delta-encoded against one `pivot` set.

    `changes` concatenates each set's symmetric difference with the pivot, and `change_counts` holds their lengths.
    """

    pivot: np.ndarray
    doc_ids: np.ndarray
    sizes: np.ndarray
    changes: np.ndarray
    change_counts: np.ndarray

    @cached_property
    def _changed_set(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.sizes)), self.change_counts)

    @cached_property
    def _signs(self) -> np.ndarray:
        return np.where(find_sorted(self.pivot, self.changes)[0], -1, 1)

    def overlaps(self, other: "Relatives") -> np.ndarray:
        """Return the matrix of intersection sizes between the sets in this group and those in `other`.

        Only the pivots are intersected in full. Applying the deltas of `other` gives this pivot's overlap with each of
        its sets, which is then adjusted for the tokens that each set in this group adds or removes.
        """
        pivot_overlaps = find_sorted(self.pivot, other.pivot)[
            0
        ].sum() + other._gain_against(self.pivot)
        overlap_matrix = pivot_overlaps + self._gain_against(other.pivot)[:, None]
        changed_in_both = np.intersect1d(self.changes, other.changes)
        for start in range(0, len(changed_in_both), _TOKENS_PER_BATCH):
            tokens = changed_in_both[start : start + _TOKENS_PER_BATCH]
            overlap_matrix += (
                self._signs_on(tokens) @ other._signs_on(tokens).T
            ).astype(np.int64)
        return overlap_matrix

    def links(self, other: "Relatives", percent: int) -> np.ndarray:
        return are_linked(
            self.overlaps(other), self.sizes[:, None], other.sizes, percent
        )

    def _gain_against(self, tokens: np.ndarray) -> np.ndarray:
        """Return each set's overlap with `tokens` minus the pivot's overlap with `tokens`."""
        deltas = self._signs * find_sorted(tokens, self.changes)[0]
        return np.bincount(self._changed_set, deltas, len(self.sizes)).astype(np.int64)

    def _signs_on(self, tokens: np.ndarray) -> np.ndarray:
        found, indices = find_sorted(tokens, self.changes)
        signs = np.zeros((len(self.sizes), len(tokens)), np.float32)
        signs[self._changed_set[found], indices[found]] = self._signs[found]
        return signs
