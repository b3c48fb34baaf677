"""The perfect binary Golay code, used as a locality-sensitive hash that tolerates two bit flips.

Every 23-bit word is within Hamming distance 3 of exactly one of the 4,096 codewords. Decoding a
word and its 23 neighbours yields either one codeword or six. Two words within Hamming distance 2
have a common neighbour, so they always share one of those codewords.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

WORD_BITS = 23
INDEX_BITS = 12
CHECK_BITS = WORD_BITS - INDEX_BITS
# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b1100_0111_0101
NEARBY = 6


class GolayCode:
    """Syndrome decoder backed by a lookup table of error patterns."""

    def __init__(self) -> None:
        flips = (
            bits
            for weight in range(5)
            for bits in combinations(range(WORD_BITS), weight)
        )
        errors = np.array([sum(1 << bit for bit in bits) for bits in flips])
        errors_by_syndrome: list[list[int]] = [[] for _ in range(1 << CHECK_BITS)]
        for error, syndrome in zip(errors.tolist(), compute_syndromes(errors).tolist()):
            errors_by_syndrome[syndrome].append(error)
        self._errors = np.array(
            [(patterns * NEARBY)[:NEARBY] for patterns in errors_by_syndrome]
        )

    def nearby_indices(self, words: np.ndarray) -> np.ndarray:
        """Return the indices of six codewords within Hamming distance 4 of each word.

        The nearest comes first. If there is only one such codeword, its index is repeated.
        """
        return (words[:, None] ^ self._errors[compute_syndromes(words)]) >> CHECK_BITS


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial; 0 for codewords."""
    for shift in reversed(range(INDEX_BITS)):
        words = words ^ (words >> (shift + CHECK_BITS) & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words
