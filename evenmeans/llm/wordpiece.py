"""Linear-time token counting for greedy longest-match (WordPiece) tokenization.

The vocabulary is compiled into a trie. Each node stores a failure link, followed when no edge
matches the next byte, and the number of tokens popped when following it (Song et al., "Fast
WordPiece Tokenization", 2021). Precomputing these transitions gives an automaton that reads each
byte once and only accumulates counts, without backtracking or materializing tokens.
"""

import base64
import string
from collections import deque
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from evenmeans.llm.columns import with_struct_fields
from evenmeans.llm.texts import Words, in_byte_set, byte_set, slice_by_bytes, sums

# States for the start of a word, the start of a continuation piece, and an untokenizable word.
_WORD_START, _PIECE_START, _UNKNOWN = 0, 1, 2
# Each transition is packed into 32 bits: the next state, with the pop count in these low bits.
_POP_BITS = 10
_POP_MASK = (1 << _POP_BITS) - 1
# Each vectorized step advances all active words by one byte. With fewer words, a loop is faster.
_MIN_WORDS_PER_STEP = 32

_PUNCTUATION = byte_set(string.punctuation)


@dataclass(frozen=True)
class Vocabulary:
    """Word-initial and continuation pieces, stored as UTF-8 bytes."""

    initial: frozenset[bytes]
    continuing: frozenset[bytes]

    @classmethod
    def from_pieces(cls, pieces: Iterable[str], marker: str = "##") -> "Vocabulary":
        """Build a vocabulary from a WordPiece list where `marker` prefixes continuation pieces."""
        pieces, prefix = {piece.encode() for piece in pieces}, marker.encode()
        suffixes = {piece for piece in pieces if piece.startswith(prefix)}
        return cls(
            frozenset(pieces - suffixes),
            frozenset(p.removeprefix(prefix) for p in suffixes),
        )

    @classmethod
    def from_rank_file(cls, path: str) -> "Vocabulary":
        """Load a byte-level `.tiktoken` file, where a leading space marks word-initial pieces.

        Single-byte pieces are allowed at any position, so every word can be tokenized.
        """
        lines = Path(path).read_bytes().splitlines()
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line}
        prefixed = {piece for piece in pieces if piece.startswith(b" ")}
        initial = {piece[1:] for piece in prefixed} | {
            piece for piece in pieces if len(piece) == 1
        }
        return cls(frozenset(initial), frozenset(pieces - prefixed))


@dataclass(frozen=True)
class Trie:
    """Array-backed trie storing each node's incoming edge, depth, failure link and pop count."""

    parent: np.ndarray
    byte: np.ndarray
    depth: np.ndarray
    failure: np.ndarray
    pops: np.ndarray

    @classmethod
    def of(cls, vocabulary: Vocabulary) -> "Trie":
        children: list[dict[int, int]] = [{}, {}, {}]
        edges = [(_UNKNOWN, 0, 0)] * len(children)
        terminal_nodes = set()
        roots = {_WORD_START: vocabulary.initial, _PIECE_START: vocabulary.continuing}
        for root, pieces in roots.items():
            for piece in sorted(pieces):
                if len(piece) > _POP_MASK:
                    raise ValueError(f"a piece may have at most {_POP_MASK} bytes")
                node = root
                for depth, byte in enumerate(piece, start=1):
                    if byte not in children[node]:
                        children[node][byte] = len(children)
                        children.append({})
                        edges.append((node, byte, depth))
                    node = children[node][byte]
                terminal_nodes.add(node)
        if len(children) >> (32 - _POP_BITS):
            raise ValueError("the vocabulary has too many different prefixes")

        failure = [_UNKNOWN] * len(children)
        pops = [0] * len(children)
        queue = deque(roots)
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                queue.append(node)
                if node in terminal_nodes:
                    failure[node], pops[node] = _PIECE_START, 1
                    continue
                fallback = failure[parent]
                pop_count = pops[parent]
                while fallback != _UNKNOWN and byte not in children[fallback]:
                    fallback, pop_count = failure[fallback], pop_count + pops[fallback]
                if fallback != _UNKNOWN:
                    failure[node], pops[node] = children[fallback][byte], pop_count
        columns = (*zip(*edges, strict=True), failure, pops)
        return cls(*(np.array(column, np.uint32) for column in columns))


class Automaton:
    """Executor-side automaton with failure links resolved for every byte and for end of word."""

    def __init__(self, trie: Trie):
        n_states = len(trie.depth)
        transitions = np.empty((n_states, 256), np.uint32)
        transitions[trie.depth == 0] = _UNKNOWN << _POP_BITS
        self._closing_pops = np.zeros(n_states, np.int64)
        self._may_close = np.arange(n_states) == _PIECE_START
        # Failure links always point to shallower nodes, whose transitions are already computed.
        for depth in range(1, int(trie.depth.max()) + 1):
            nodes = np.flatnonzero(trie.depth == depth)
            failure = trie.failure[nodes]
            pops = trie.pops[nodes]
            transitions[trie.parent[nodes], trie.byte[nodes]] = nodes << _POP_BITS
            transitions[nodes] = transitions[failure] + pops[:, None]
            self._closing_pops[nodes] = self._closing_pops[failure] + pops
            self._may_close[nodes] = self._may_close[failure]
        self._steps = transitions.ravel()

    def count(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return per-word token counts and a mask of unknown words, which count as one token."""
        states = np.full(len(words), _WORD_START, np.uint32)
        token_counts = np.zeros(len(words), np.int64)
        active = np.arange(len(words))
        positions = words.starts
        while len(active) >= _MIN_WORDS_PER_STEP:
            transitions = self._steps[states[active] << 8 | words.data[positions]]
            states[active] = transitions >> _POP_BITS
            token_counts[active] += transitions & _POP_MASK
            has_next = positions + 1 < words.ends[active]
            active = active[has_next]
            positions = positions[has_next] + 1
        for word_idx, start in zip(active, positions, strict=True):
            suffix = words.data[start : words.ends[word_idx]].tobytes()
            states[word_idx], pop_count = self._read(int(states[word_idx]), suffix)
            token_counts[word_idx] += pop_count
        is_known = self._may_close[states]
        return (
            np.where(is_known, token_counts + self._closing_pops[states], 1),
            ~is_known,
        )

    def _read(self, state: int, data: bytes) -> tuple[int, int]:
        transitions = memoryview(self._steps)
        pop_count = 0
        for byte in data:
            transition = transitions[state << 8 | byte]
            state = transition >> _POP_BITS
            pop_count = pop_count + (transition & _POP_MASK)
        return state, pop_count


def _punctuation_boundaries(data: np.ndarray) -> np.ndarray:
    is_punctuation = in_byte_set(data, _PUNCTUATION)
    return is_punctuation[:-1] | is_punctuation[1:]


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, text_column: str = "text"
) -> DataFrame:
    """Add `n_words`, `n_tokens` and `n_unknown` to every row, in one pass without a shuffle.

    Text is split on ASCII whitespace, and each ASCII punctuation mark is a separate word. Words
    are tokenized by greedy longest match. If no piece matches at some position, the whole word
    counts as one unknown token. Words and texts have no length limit. Null and empty texts have
    zero counts, and duplicate rows are counted independently.
    """
    trie = Trie.of(vocabulary)

    @F.arrow_udf("n_words bigint, n_tokens bigint, n_unknown bigint")
    def token_counts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = None
        for texts in batches:
            automaton = automaton or Automaton(trie)
            for rows in slice_by_bytes(texts):
                words = Words.of(texts[rows], _punctuation_boundaries)
                totals = (
                    sums(values, words.offsets) for values in automaton.count(words)
                )
                names = ["n_words", "n_tokens", "n_unknown"]
                yield pa.StructArray.from_arrays([words.counts, *totals], names)

    return with_struct_fields(docs, token_counts(text_column))
