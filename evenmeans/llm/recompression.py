"""Executor-side word-level recompression of texts into symbols with globally consistent hashes.

Each round first collapses every run of equal symbols into one symbol. It then partitions the
symbols into left and right sets, and merges each left symbol with an immediately following right
symbol (Jez, "Recompression: A Simple and Powerful Technique for Word Equations", 2016). Both steps
depend only on a symbol's neighbors, so equal passages produce equal symbols except near their ends.

A symbol is identified by a 128-bit hash of the symbols it replaces, and one bit of that hash
determines its side in each round. This avoids shuffling a global symbol dictionary every round.
"""

import math
from dataclasses import dataclass

import numpy as np
import xxhash

from evenmeans.functions.draws import SPLITMIX_INCREMENT, SPLITMIX_STAGES
from evenmeans.llm.texts import Words

# Target average symbol length, in windows. Each round shrinks a text by 1/4.
_WINDOWS_PER_SYMBOL = 6
_OUT_OF_BOUNDS = 1 << 29
_RUN, _PAIR = 1, 2


def _combine_hashes(
    left: np.ndarray, right: np.ndarray, kind: int = _PAIR
) -> np.ndarray:
    combined = left * np.uint64(SPLITMIX_INCREMENT) + right + np.uint64(kind)
    for shift, multiplier in SPLITMIX_STAGES:
        combined ^= combined >> np.uint64(shift)
        combined *= np.uint64(multiplier)
    return combined


def hash_words(words: Words) -> np.ndarray:
    """Return the 128-bit hash of each word as a row of two 64-bit integers."""
    vocabulary, indices = words.distinct()
    digests = b"".join(
        map(xxhash.xxh3_128_digest, vocabulary.to_numpy(zero_copy_only=False))
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2).take(indices, axis=0)


def hash_passages(
    word_hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Hash the passages of `width` words at `starts`, given the hashes of all words."""
    hashes = word_hashes.take(starts, axis=0)
    for offset in range(1, width):
        hashes = _combine_hashes(hashes, word_hashes.take(starts + offset, axis=0))
    return hashes


@dataclass(frozen=True)
class Symbols:
    """A symbol sequence. Symbol i has hash `names[i]` and covers words `bounds[i]:bounds[i + 1]`.

    It is determined by the words from `context_from[i]` to `context_to[i]`: wherever those words
    occur, the same symbol forms at the same offset. `opens` flags the first symbol of each text.
    """

    names: np.ndarray
    bounds: np.ndarray
    opens: np.ndarray
    context_from: np.ndarray
    context_to: np.ndarray

    @classmethod
    def of_words(cls, word_hashes: np.ndarray, text_offsets: np.ndarray) -> "Symbols":
        bounds = np.arange(len(word_hashes) + 1, dtype=np.int32)
        is_text_start = np.zeros(len(bounds), np.bool_)
        is_text_start[text_offsets] = True
        return cls(word_hashes, bounds, is_text_start[:-1], bounds[:-1], bounds[1:])

    def name_runs(self) -> "Symbols":
        differs = self.names[1:] != self.names[:-1]
        offsets = self._edges(differs[:, 0] | differs[:, 1])
        hashes = self.names.take(offsets[:-1], axis=0)
        lengths = np.diff(offsets)
        runs = np.flatnonzero(lengths > 1)
        hashes[runs] = _combine_hashes(
            hashes[runs], lengths[runs, None].astype(np.uint64), _RUN
        )
        # A run's context includes both neighbors, since they determine its boundaries.
        return self._merged(hashes, offsets, offsets[:-1] - 1, offsets[1:])

    def name_pairs(self, round_no: int) -> "Symbols":
        is_left = self.names[:, 0] & np.uint64(1 << round_no) != 0
        offsets = self._edges(~is_left[:-1] | is_left[1:])
        heads, tails = offsets[:-1], offsets[1:] - 1
        hashes = self.names.take(heads, axis=0)
        pairs = np.flatnonzero(heads != tails)
        hashes[pairs] = _combine_hashes(
            hashes.take(pairs, axis=0), self.names.take(tails[pairs], axis=0)
        )
        # An unpaired symbol's context includes the one neighbor it could have merged with.
        return self._merged(
            hashes, offsets, heads - ~is_left[heads], tails + is_left[tails]
        )

    def _edges(self, is_boundary: np.ndarray) -> np.ndarray:
        return np.flatnonzero(
            np.concatenate([[True], is_boundary | self.opens[1:], [True]])
        )

    def _merged(
        self,
        hashes: np.ndarray,
        offsets: np.ndarray,
        ctx_first: np.ndarray,
        ctx_last: np.ndarray,
    ) -> "Symbols":
        context_from = np.append(self.context_from, np.int32(-_OUT_OF_BOUNDS))[
            ctx_first
        ]
        context_to = np.append(self.context_to, self.bounds[-1] + _OUT_OF_BOUNDS)[
            ctx_last
        ]
        return Symbols(
            hashes,
            self.bounds[offsets],
            self.opens[offsets[:-1]],
            context_from,
            context_to,
        )


def anchor_length(window: int) -> int:
    """Return the length of a window's anchor, in words."""
    return max(1, window // 2)


def recompress(
    word_hashes: np.ndarray, text_offsets: np.ndarray, window: int
) -> tuple[Symbols, np.ndarray]:
    """Return the final symbols and the anchor start position for the window at each word.

    A window's anchor is the half-length subwindow that determines the longest symbol, with ties
    broken by hash and position. This depends only on the window's contents, so equal windows have
    equal anchors. Adjacent windows usually share an anchor.
    """
    symbols = Symbols.of_words(word_hashes, text_offsets)
    width = anchor_length(window)
    scores = np.zeros(len(word_hashes), np.uint64)
    _score_anchors(scores, symbols, width)
    for round_no in range(math.ceil(math.log(_WINDOWS_PER_SYMBOL * window, 4 / 3))):
        symbols = symbols.name_runs().name_pairs(round_no)
        _score_anchors(scores, symbols, width)

    best = scores << np.uint64(32) | np.arange(len(word_hashes), dtype=np.uint64)
    num_candidates, covered = window - width + 1, 1
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        best = np.maximum(best[:-step], best[step:])
        covered = covered + step
    return symbols, best.astype(np.uint32)


def _score_anchors(scores: np.ndarray, symbols: Symbols, width: int) -> None:
    """Update `scores` in place for the `width`-word anchor around each symbol context that fits."""
    slack = width - (symbols.context_to - symbols.context_from)
    starts = symbols.context_from - (slack >> 1)
    valid = np.flatnonzero((slack >= 0) & (starts >= 0))
    lengths = np.minimum(symbols.bounds[valid + 1] - symbols.bounds[valid], 255).astype(
        np.uint64
    )
    symbol_scores = lengths << np.uint64(24) | symbols.names[valid, 1] >> np.uint64(40)
    np.maximum.at(scores, starts[valid], symbol_scores)
