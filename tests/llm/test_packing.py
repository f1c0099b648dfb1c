import os
import random
import zlib
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from evenmeans.llm import encoding as encoding_module
from evenmeans.llm import joins, packing, queries
from evenmeans.llm.encoding import Encoding
from evenmeans.llm.packing import Rota, assemble_sequences, pack_documents
from tests.llm.corpus import (
    sorted_rows,
    documents,
    edge_case_rows,
    random_text,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def encoding():
    return queries.training_encoding()


@pytest.fixture(scope="module")
def ids_of(encoding):
    tokenizer = Tokenizer.from_str(encoding.definition)
    return lambda text: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


@pytest.fixture(scope="module")
def encoder(encoding):
    return encoding_module._Encoder(encoding)


def deficit_round_robin(sizes, weights, window):
    """Return the queue index of each token in the stream, using sequential deficit round robin."""
    remaining = list(sizes)
    deficits = [0] * len(sizes)
    stream = []
    while active := [queue for queue, size in enumerate(remaining) if size]:
        quanta = packing._apportion(
            window << 16, [packing.Fraction(weights[q]) for q in active]
        )
        for queue, quantum in zip(active, quanta.tolist(), strict=True):
            deficits[queue] += quantum
            emitted = min(deficits[queue] >> 16, remaining[queue])
            deficits[queue] -= emitted << 16
            remaining[queue] -= emitted
            stream += [queue] * emitted
    return stream


def check_pieces(pieces, rows, ids_of, sequence_length):
    """Assert that pieces cover each token once and fill all but the last sequence without gaps."""
    ids_by_doc = defaultdict(list)
    for doc_id, text, *_ in rows:
        ids_by_doc[doc_id].append(np.array(ids_of(text), "<u4"))
    pieces = sorted(pieces, key=lambda p: (repr(p.source), p.queue_position, p.start))
    for (doc_id, *_), doc_pieces in groupby(
        pieces, lambda p: (p.doc_id, p.source, p.queue_position)
    ):
        doc_pieces = list(doc_pieces)
        bounds = np.cumsum([0, *(piece.length for piece in doc_pieces)])
        assert [piece.start for piece in doc_pieces] == bounds[:-1].tolist()
        assert {piece.doc_tokens for piece in doc_pieces} == {bounds[-1]}
        checksums = [
            [zlib.crc32(part) for part in np.split(ids, bounds[1:-1])]
            for ids in ids_by_doc[doc_id]
        ]
        del ids_by_doc[doc_id][
            checksums.index([piece.ids_crc32 for piece in doc_pieces])
        ]
    assert not any(ids_by_doc.values())

    position = 0
    for piece in sorted(pieces, key=lambda piece: (piece.sequence_id, piece.offset)):
        assert divmod(position, sequence_length) == (piece.sequence_id, piece.offset)
        assert 0 < piece.length <= sequence_length - piece.offset
        position += piece.length


queues_strategy = st.lists(
    st.tuples(
        st.lists(st.integers(1, 40), max_size=5), st.sampled_from([0.01, 0.3, 1, 2, 7])
    ),
    min_size=1,
    max_size=5,
)


@settings(max_examples=200, deadline=None)
@given(queues_strategy, st.integers(1, 30))
def test_token_positions_match_sequential_round_robin(queues, window):
    sizes = [sum(lengths) for lengths, _ in queues]
    weights = [weight for _, weight in queues]
    schedule = Rota.of(sizes, weights, window)
    stream = deficit_round_robin(sizes, weights, window)
    for queue, (lengths, _) in enumerate(queues):
        if lengths:
            starts = np.cumsum([0, *lengths[:-1]])
            turns = schedule.turns(queue, starts, np.array(lengths)).T
            actual = [
                (starts[doc] + s + k, pos + k)
                for doc, s, n, pos in turns
                for k in range(n)
            ]
            assert actual == list(
                enumerate(pos for pos, q in enumerate(stream) if q == queue)
            )


fragments_strategy = st.sampled_from(
    [*"aZé1 .,!'s\n\t  \x1f\x85Σİ日😀<|>$", "é", "̸", "'ll", "<|endoftext|>"]
)


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.none() | st.text() | st.lists(fragments_strategy).map("".join), min_size=1
    )
)
def test_cached_word_encoding_matches_full_text_encoding(encoder, ids_of, texts):
    actual = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    assert [np.frombuffer(ids, "<u2").tolist() for ids in actual] == list(
        map(ids_of, texts)
    )


def test_word_cache_eviction_does_not_change_token_ids(encoding, ids_of, monkeypatch):
    monkeypatch.setattr(encoding_module, "MAX_REMEMBERED_WORDS", 10)
    encoder = encoding_module._Encoder(encoding)
    rng = random.Random(1)
    assert encoding.wordwise
    for text in (random_text(rng, 900) for _ in range(3)):
        (ids,) = encoder.encode(pa.array([text])).to_pylist()
        assert np.frombuffer(ids, "<u2").tolist() == ids_of(text)


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "Two  spaces,\n a break."
    encoding = Encoding.from_file(path, 70_000)
    actual = encoding_module._Encoder(encoding).encode(pa.array([text]))[0].as_py()
    expected = Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids
    assert np.frombuffer(actual, encoding.dtype).tolist() == [*expected, 70_000]


@pytest.mark.parametrize("rows", [edge_case_rows(), []], ids=["odd", "empty"])
def test_packs_edge_case_rows(spark, encoding, ids_of, rows):
    pieces = pack_documents(
        with_clashing_columns(documents(spark, rows)), encoding, 500
    ).collect()
    check_pieces(pieces, rows, ids_of, 500)
    assert all(
        zlib.crc32(np.array(piece.ids, "<u4")) == piece.ids_crc32 for piece in pieces
    )


def test_windows_match_target_mixture_regardless_of_partitioning(
    spark, encoding, ids_of, monkeypatch
):
    monkeypatch.setattr(packing, "TOKENS_PER_STRETCH", 700)
    rng = random.Random(2)
    sources = ["a", "b", None, "other", "another"] * 30
    rows = [
        (i, random_text(rng, rng.randint(1, 200)), "en", name)
        for i, name in enumerate(sources)
    ]
    weights = {"a": 5, "b": 2, None: 1, "absent": 9}

    def collect_pieces(num_partitions):
        docs = documents(spark, rows, num_partitions)
        return pack_documents(
            docs, encoding, 128, weights, window_sequences=2
        ).collect()

    pieces = collect_pieces(7)
    check_pieces(pieces, rows, ids_of, 128)
    assert sorted_rows(pieces) == sorted_rows(collect_pieces(1))
    window_counts = defaultdict(Counter)
    cumulative_counts = Counter()
    for piece in pieces:
        window_counts[piece.sequence_id // 2][
            weights.get(piece.source, "rest")
        ] += piece.length
    num_full_windows = max(i for i, tokens in window_counts.items() if tokens[5])
    assert num_full_windows > 30
    for i in range(num_full_windows):
        cumulative_counts += window_counts[i]
        for queue, weight in {5: 5, 2: 2, 1: 1, "rest": 1}.items():
            assert abs(window_counts[i][queue] - 256 * weight / 9) < 4
            assert abs(cumulative_counts[queue] - (i + 1) * 256 * weight / 9) < 4


def test_sources_over_queue_limit_lose_no_tokens(spark, encoding, ids_of, monkeypatch):
    monkeypatch.setattr(packing, "MAX_QUEUES", 3)
    rows = [(i, random_text(random.Random(i), i), "en", f"s{i % 9}") for i in range(40)]
    check_pieces(
        pack_documents(documents(spark, rows), encoding, 64).collect(), rows, ids_of, 64
    )


def tokens_by_sequence(pieces, num_sources):
    """Return a sequence-by-source token count matrix, where source is doc_id % num_sources."""
    token_counts = np.zeros(
        (max(piece.sequence_id for piece in pieces) + 1, num_sources)
    )
    for piece in pieces:
        token_counts[piece.sequence_id, piece.doc_id % num_sources] += piece.length
    return token_counts


def test_many_sources_get_proportional_share_of_each_window(spark, encoding, ids_of):
    rng = random.Random(3)
    sources = [None, *(f"s{i}" for i in range(999))] * 2
    rows = [
        (i, random_text(rng, rng.randint(10, 20)), "en", name)
        for i, name in enumerate(sources)
    ]
    pieces = pack_documents(documents(spark, rows), encoding, 4096).collect()
    check_pieces(pieces, rows, ids_of, 4096)
    actual = tokens_by_sequence(pieces, 1000)
    expected = np.outer(actual.sum(axis=1), actual.sum(axis=0) / actual.sum())
    # A window may end mid-round, so allow each source one round-robin turn of error plus rounding.
    assert np.abs((actual - expected).cumsum(axis=0)).max() < expected.max() + 3


def test_unlisted_sources_split_weight_by_size_regardless_of_partitioning(
    spark, encoding, ids_of, monkeypatch
):
    sources = ["a", None, "b", "c", "d", "e"] * 3
    rows = [
        (i, random_text(random.Random(i), 9 * i), "en", name)
        for i, name in enumerate(sources)
    ]

    def collect_pieces(num_partitions):
        return pack_documents(
            documents(spark, rows, num_partitions), encoding, 64, {"a": 1}
        ).collect()

    pieces = collect_pieces(1)
    check_pieces(pieces, rows, ids_of, 64)
    cumulative_counts = tokens_by_sequence(pieces, 6)[:, 1:].cumsum(axis=0)
    shares = cumulative_counts[-1] / cumulative_counts[-1].sum()
    assert (
        np.abs(cumulative_counts - np.outer(cumulative_counts.sum(axis=1), shares))
        < 64 * shares + 3
    ).all()
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert sorted_rows(pieces) == sorted_rows(collect_pieces(5))


@given(*[st.integers(1, 2**46)] * 3)
def test_shares_are_exact_for_large_sources(left_size, right_size, emitted):
    total, docs = left_size + right_size, np.arange(2)
    paths = packing.SourcePaths(
        np.array([[[0, left_size, total]], [[1, right_size, total]]])
    )
    emitted = emitted % total
    preceding_counts, source_counts = paths.shares(docs, np.full(2, emitted))
    expected_left = emitted * left_size // total
    assert preceding_counts.tolist() == [
        0,
        expected_left,
    ] and source_counts.tolist() == [expected_left, emitted - expected_left]
    assert paths.in_queue(docs, source_counts).min() == emitted


@pytest.mark.parametrize(("count", "lengths"), [(14, [10, 10]), (13, [10, 4])])
def test_sequences_are_padded_unless_length_is_power_of_two(
    spark, encoding, ids_of, count, lengths
):
    text = "a b " * 6 + "c " * (count - 12)
    pieces = pack_documents(documents(spark, [(1, text)]), encoding, 10)
    first, last = (
        assemble_sequences(pieces, 10, pad_id=-1).orderBy("sequence_id").collect()
    )
    assert [len(first.ids), len(last.ids)] == lengths
    assert [token_id for token_id in first.ids + last.ids if token_id >= 0] == ids_of(
        text
    )


def test_packed_pieces_query_on_sample_table(spark, data_dir, ids_of):
    rows = spark.read.parquet(f"{data_dir}/documents.parquet").collect()
    check_pieces(queries.packed_pieces(spark, data_dir).collect(), rows, ids_of, 4096)


def test_weights_must_be_positive(spark, encoding):
    with pytest.raises(ValueError, match="positive"):
        pack_documents(documents(spark, []), encoding, 8, {"a": 0})
