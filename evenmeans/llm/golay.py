"""Fuzzy hashing with the binary Golay code.

The code is perfect: each 23-bit word is within Hamming distance 3 of exactly one of 4,096
codewords. A word's keys are the indices of the codewords that it and its 23 one-bit neighbors
decode to. Two words that differ in at most two bits share a neighbor, and therefore a key.
"""

from itertools import combinations

import numpy as np

WORD_BITS, INDEX_BITS = 23, 12
MAX_KEYS = 6

_CHECK_BITS = WORD_BITS - INDEX_BITS
_CHECK_MASK = (1 << _CHECK_BITS) - 1
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR = 0b110001110101


def _build_check_table() -> np.ndarray:
    """Return the 11 check bits for each codeword index."""
    remainders = np.arange(1 << INDEX_BITS) << _CHECK_BITS
    for bit in reversed(range(INDEX_BITS)):
        remainders ^= (remainders >> (bit + _CHECK_BITS)) * (_GENERATOR << bit)
    return remainders


_CHECK_TABLE = _build_check_table()


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    return _CHECK_TABLE[words >> _CHECK_BITS] ^ (words & _CHECK_MASK)


def _build_correction_table() -> np.ndarray:
    """Map each syndrome to the index-bit XOR masks for all codewords within Hamming distance 4.

    A word has one such codeword, or six if its nearest is at distance 3. Rows are padded with -1.
    """
    flips = (
        bits for weight in range(5) for bits in combinations(range(WORD_BITS), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in flips])
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    slots = np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)
    table = np.full((1 << _CHECK_BITS, MAX_KEYS), -1, np.int16)
    table[syndromes, slots] = errors >> _CHECK_BITS
    return table


_CORRECTION_TABLE = _build_correction_table()


def fuzzy_keys(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all 12-bit keys of the 23-bit `words`, as parallel arrays of word indices and keys."""
    corrections = _CORRECTION_TABLE[_compute_syndromes(words)]
    word_idx, slots = np.nonzero(corrections >= 0)
    return word_idx, (words[word_idx] >> _CHECK_BITS) ^ corrections[word_idx, slots]
