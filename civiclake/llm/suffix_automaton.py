"""Generalised suffix automaton (Blumer et al., 1987) for word-level matching against benchmark items."""

import pickle
from collections import defaultdict
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from civiclake.llm.batches import Lexicon, find_sorted
from civiclake.llm.words import NOT_ALPHANUMERIC, TokenizedTexts

_ROOT_STATE = 0


class ItemAutomaton:
    """Suffix automaton that recognises every word n-gram of every benchmark item.

    A window is an n-gram of `window` words from an item, or the entire item if it is shorter. Each state represents the
    n-grams that share the same end positions; its suffix ``link`` points to the state of their next shorter suffix.
    """

    def __init__(self, item_ids: Sequence[str], texts: pa.Array, window: int):
        words = TokenizedTexts(texts, NOT_ALPHANUMERIC)
        lexicon = Lexicon()
        symbols = lexicon.number(words.spellings()).astype(np.int64)
        items = [item.tolist() for item in np.split(symbols, words.bounds[1:-1])]
        self._window = window
        self._vocabulary = lexicon.entries
        self._moves = [{}]
        self._link = [-1]
        self._length = [0]
        for item in items:
            state = _ROOT_STATE
            for symbol in item:
                state = self._extend(state, symbol)
        self._mark_windows(item_ids, items)
        self._pairs = np.unique(symbols[:-1] << 32 | symbols[1:])
        self._shortest_ending_in = np.full(len(self._vocabulary), window)
        for item in filter(None, items):
            self._shortest_ending_in[item[-1]] = min(
                self._shortest_ending_in[item[-1]], len(item)
            )

    def to_bytes(self) -> bytes:
        return pickle.dumps(vars(self))

    @classmethod
    def from_bytes(cls, serialized: bytes) -> "ItemAutomaton":
        """Deserialize the output of `to_bytes`. This uses pickle, so only pass data written by the same job."""
        automaton = cls.__new__(cls)
        vars(automaton).update(pickle.loads(serialized))
        return automaton

    def matches(
        self, words: TokenizedTexts
    ) -> Iterator[tuple[int, list[tuple[int, int]], set[str], int]]:
        """Yield a tuple for each text segment that contains a window: the text index, the word spans of the matches
        within that text, the matched item ids, and the length of the longest match."""
        symbols = (
            pc.index_in(words.spellings(), self._vocabulary).fill_null(-1).to_numpy()
        )
        for start, stop in self._stretches(symbols, words.bounds):
            text_index = int(np.searchsorted(words.bounds, start, "right")) - 1
            spans, matched_states, max_match_length = [], set(), 0
            steps = enumerate(
                self._walk(symbols[start:stop].tolist()),
                int(start - words.bounds[text_index]) + 1,
            )
            for end, (state, match_length) in steps:
                if window_states := self._windows_ending(state, match_length):
                    spans.append(
                        (end - min(self._length[window_states[0]], self._window), end)
                    )
                    matched_states.update(window_states)
                    max_match_length = max(max_match_length, match_length)
            if spans:
                yield text_index, spans, set().union(
                    *(self._items[state] for state in matched_states)
                ), max_match_length

    def _stretches(
        self, symbols: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Return the (start, stop) ranges of candidate segments. A match cannot span a bigram that occurs in no item,
        so texts are split at those bigrams, and segments in which no word can complete a window are skipped.
        """
        in_vocab = symbols >= 0
        bigram_starts = np.flatnonzero(in_vocab[:-1] & in_vocab[1:])
        continues_segment = np.zeros(len(symbols) + 1, bool)
        continues_segment[bigram_starts + 1] = find_sorted(
            self._pairs,
            symbols[bigram_starts].astype(np.int64) << 32 | symbols[bigram_starts + 1],
        )[0]
        continues_segment[offsets] = False
        starts = np.flatnonzero(in_vocab > continues_segment[:-1])
        stops = np.flatnonzero(in_vocab > continues_segment[1:]) + 1
        segment_ids = np.repeat(np.arange(len(starts)), stops - starts)
        positions = np.flatnonzero(in_vocab)
        can_end_window = positions - starts.take(
            segment_ids
        ) + 1 >= self._shortest_ending_in.take(symbols.take(positions))
        candidates = np.unique(segment_ids.compress(can_end_window))
        return zip(starts[candidates], stops[candidates])

    def _walk(self, symbols: list[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each symbol. Symbols must be in the vocabulary."""
        state = match_length = 0
        for symbol in symbols:
            while symbol not in self._moves[state]:
                state = self._link[state]
                match_length = self._length[state]
            state = self._moves[state][symbol]
            match_length = match_length + 1
            yield state, match_length

    def _windows_ending(self, state: int, match_length: int) -> list[int]:
        """Return the states of the windows that are suffixes of a match, longest first."""
        window_states = []
        state = self._nearest_window[state]
        while state != _ROOT_STATE:
            if match_length >= min(self._length[state], self._window):
                window_states.append(state)
            state = self._nearest_window[self._link[state]]
        return window_states

    def _mark_windows(self, item_ids: Sequence[str], items: list[list[int]]) -> None:
        self._items = defaultdict(set)
        for item_id, item in zip(item_ids, items):
            if 0 < len(item) < self._window:
                *_, (state, _) = self._walk(item)
                self._items[state].add(item_id)
        self._nearest_window = [_ROOT_STATE] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._length.__getitem__):
            suffix_state = self._link[state]
            is_window_state = (
                state in self._items
                or self._length[suffix_state] < self._window <= self._length[state]
            )
            self._nearest_window[state] = (
                state if is_window_state else self._nearest_window[suffix_state]
            )
        for item_id, item in zip(item_ids, items):
            for state, match_length in self._walk(item):
                if match_length >= self._window:
                    self._items[self._nearest_window[state]].add(item_id)

    def _extend(self, last: int, symbol: int) -> int:
        if symbol in self._moves[last]:
            return self._exact_target(last, symbol)
        new_state = self._add_state({}, _ROOT_STATE, self._length[last] + 1)
        while last >= 0 and symbol not in self._moves[last]:
            self._moves[last][symbol] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_target(last, symbol)
        return new_state

    def _exact_target(self, state: int, symbol: int) -> int:
        """Return the state whose longest n-gram is that of `state` plus `symbol`, cloning the target if necessary."""
        target = self._moves[state][symbol]
        if self._length[target] == self._length[state] + 1:
            return target
        clone = self._add_state(
            dict(self._moves[target]), self._link[target], self._length[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(symbol) == target:
            self._moves[state][symbol] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._link.append(suffix_link)
        self._length.append(length)
        return len(self._link) - 1
