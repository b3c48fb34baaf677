"""Greedy longest-match parsing of texts against a reference text, using a suffix automaton."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

# Pads texts to a common length. It must not occur in any text and is never counted.
PADDING = 0


class SuffixAutomaton(NamedTuple):
    """Edge list of the minimal automaton whose paths from state 0 match a text's substrings.

    A text of n bytes has fewer than 2n states and 3n edges (Blumer et al., 1985).
    """

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray

    @classmethod
    def of(cls, text: bytes) -> SuffixAutomaton:
        """Build the automaton incrementally, one byte at a time."""
        edges: list[dict[int, int]] = [{}]
        suffix_link, max_length, last = [-1], [0], 0
        for symbol in text:
            state, last = last, len(edges)
            edges.append({})
            suffix_link.append(0)
            max_length.append(max_length[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_link[state]
            if state < 0:
                continue
            target = suffix_link[last] = edges[state][symbol]
            if max_length[target] > max_length[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_link.append(suffix_link[target])
                max_length.append(max_length[state] + 1)
                suffix_link[target] = suffix_link[last] = clone
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = suffix_link[state]
        edge_list = [
            (state, *edge) for state, out in enumerate(edges) for edge in out.items()
        ]
        return cls(*np.array(edge_list, np.int32).reshape(-1, 3).T.copy())

    def count_phrases(self, columns: np.ndarray) -> np.ndarray:
        """Count the phrases in the greedy longest-match parse of each column of bytes.

        A byte missing from the reference text counts as its own phrase. Parsing is vectorised
        across columns, so each byte costs one NumPy lookup.
        """
        codes, transitions = self._parser()
        width = transitions.shape[1]
        # Represent states as row offsets to save a multiplication per byte.
        offsets = np.multiply(transitions, width, out=transitions).ravel()
        states = np.zeros(columns.shape[1], np.int32)
        phrase_counts = np.zeros(columns.shape[1], np.int32)
        encoded = np.frombuffer(columns.tobytes().translate(codes), np.uint8).reshape(
            columns.shape
        )
        for symbols in encoded:
            states = offsets.take(states + symbols)
            phrase_counts += states < width * width
        return phrase_counts

    def _parser(self) -> tuple[bytes, np.ndarray]:
        """Build the byte codes and a dense transition table where a mismatch starts a new phrase.

        Code 0 is for unknown bytes and code 1 for padding. The first rows are extra states, one per
        code, that mean "a phrase has just begun with this code"; the automaton's states follow.
        """
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = len(alphabet) + 2
        codes = np.zeros(256, np.uint8)
        codes[PADDING], codes[alphabet] = 1, np.arange(2, width)
        transitions = np.empty(
            (width + self.targets.max(initial=0) + 1, width), np.int32
        )
        transitions[:] = [0, width, *range(2, width)]
        transitions[width + self.sources, codes[self.symbols]] = width + self.targets
        transitions[2:width] = transitions[transitions[width, 2:]]
        return codes.tobytes(), transitions
