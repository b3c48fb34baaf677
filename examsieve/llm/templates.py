"""Compile template markup into word-level automata.

A template is plain text, matched on its words only, with these special regions:

- ``<<beginOptional>> ... <<endOptional>>`` is optional. Optional regions may be nested.
- ``<<var;name=holder;words=1-20>>`` matches any 1 to 20 words.
- ``<<var;name=spelling;match=license|licence>>`` matches any one of the listed alternatives.

Everything else is mandatory and must match word for word.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator, Sequence

_MARKUP = re.compile(r"<<(.*?)>>", re.S)
_ANY_WORD = None
_WORD_TRANSLATION_TABLE = bytes(
    (
        byte
        if byte > 127 or chr(byte) in string.ascii_letters + string.digits
        else ord(" ")
    )
    for byte in range(256)
).lower()


def split_words(text: bytes) -> list[bytes]:
    """Split text into runs of digits, letters and non-ASCII characters, lowercasing A-Z."""
    return text.translate(_WORD_TRANSLATION_TABLE).split()


class Template:
    """A nondeterministic automaton (NFA) with a state per markup word and no epsilon transitions."""

    def __init__(self, name: str, label: str, markup: str) -> None:
        self.name, self.label = name, label
        self._mandatory: set[bytes] = set()
        self._moves: list[dict[bytes | None, list[int]]] = [{}]
        # End states of the markup parsed so far, and the entry states of each open optional region.
        end_states, optional_stack = {0}, []
        for i, part in enumerate(_MARKUP.split(markup)):
            if i % 2 == 0:
                words = split_words(part.encode())
                end_states = self._chain(end_states, words)
                self._mandatory.update(() if optional_stack else words)
            elif part == "beginOptional":
                optional_stack.append(end_states)
            elif part == "endOptional" and optional_stack:
                end_states = end_states | optional_stack.pop()
            else:
                end_states = set().union(*self._replacements(end_states, part))
        if optional_stack or 0 in end_states:
            raise ValueError(
                f"Template {name} has an unclosed region, or no mandatory wording."
            )
        self._accepting = end_states

    def telling_words(self) -> set[bytes]:
        """Return the words that the :meth:`may_match` prefilter checks for."""
        return self._mandatory | self._moves[0].keys() - {_ANY_WORD}

    def may_match(self, words: set[bytes]) -> bool:
        """Return whether ``words`` has all mandatory words and one that can start a match."""
        initial = self._moves[0]
        return self._mandatory <= words and (
            _ANY_WORD in initial or not words.isdisjoint(initial)
        )

    def find(self, words: Sequence[bytes]) -> list[tuple[int, int]]:
        """Return the start index and length, in words, of each maximal match.

        Matches may overlap. The input is always scanned in a single pass.
        """
        lengths: dict[int, int] = {}
        active: dict[int, int] = {}
        initial = self._moves[0]
        for position, word in enumerate(words):
            if not (active or word in initial or _ANY_WORD in initial):
                continue
            previous, active = active | {0: position}, {}
            # States stay ordered by match start, so each target keeps its earliest start.
            for state, start in previous.items():
                transitions = self._moves[state]
                for target in (
                    *transitions.get(word, ()),
                    *transitions.get(_ANY_WORD, ()),
                ):
                    active.setdefault(target, start)
            if accepted := self._accepting.intersection(active):
                start = min(active[state] for state in accepted)
                lengths[start] = position + 1 - start
        return sorted(lengths.items())

    def _chain(self, end_states: set[int], words: Sequence[bytes | None]) -> set[int]:
        for word in words:
            for state in end_states:
                self._moves[state].setdefault(word, []).append(len(self._moves))
            end_states = {len(self._moves)}
            self._moves.append({})
        return end_states

    def _replacements(self, end_states: set[int], region: str) -> Iterator[set[int]]:
        """Compile a ``var`` region, yielding the end states of each alternative."""
        kind, *settings = region.split(";")
        options = dict(setting.strip().partition("=")[::2] for setting in settings)
        if kind == "var" and "match" in options:
            for alternative in options["match"].split("|"):
                yield self._chain(end_states, split_words(alternative.encode()))
        elif kind == "var" and (
            bounds := re.fullmatch(r"(\d+)-(\d+)", options.get("words", ""))
        ):
            min_words, max_words = map(int, bounds.groups())
            yield (end_states := self._chain(end_states, [_ANY_WORD] * min_words))
            for _ in range(min_words, max_words):
                yield (end_states := self._chain(end_states, [_ANY_WORD]))
        else:
            raise ValueError(
                f"Template {self.name} has markup out of place: <<{region}>>"
            )
