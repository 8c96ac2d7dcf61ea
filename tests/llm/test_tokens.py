"""Tests for token packing, storage and counting, checked against the reference tokenizer run on full texts."""

import random
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetframe.llm.joins import BROADCAST_LIMIT_BYTES
from fleetframe.llm.packing import (
    Piece,
    SumOfSquaresPacker,
    assemble_sequences,
    pack_documents,
)
from fleetframe.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from fleetframe.llm.token_counts import count_tokens
from fleetframe.llm.token_store import TokenStore
from fleetframe.llm.tokenization import ID_TYPE, resolve_tokenizer_path
from fleetframe.llm.wavelet_matrix import WaveletMatrix
from tests.compare import assert_rows_equal, rows
from tests.llm.corpus import make_edge_case_documents, generate_text, table
from tests.physical import plan_of

PLAIN_DOCUMENTS = [
    (i * 7 % 101, f"The {generate_text(1 + i % 13, i)}, the end.") for i in range(101)
]
DOCUMENTS = PLAIN_DOCUMENTS + make_edge_case_documents()


@cache
def library(name):
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def ids_of(text, name=BYTE_TOKENIZER):
    return library(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(buffer):
    return np.frombuffer(buffer, ID_TYPE).tolist()


def test_each_placement_minimises_sum_of_squares():
    capacity, rng = 16, random.Random(1)
    packer = SumOfSquaresPacker(capacity)

    def compute_placement_cost(level, length):
        counts = packer.open_at_level.copy()
        counts[level] -= 1
        counts[level + length] += 1
        return (counts[1:capacity] ** 2).sum()

    for length in rng.choices(range(1, capacity + 1), k=500):
        levels = [
            level
            for level in range(capacity - length + 1)
            if not level or packer.open_at_level[level]
        ]
        assert packer.best_level(length) == min(
            levels, key=lambda level: (compute_placement_cost(level, length), -level)
        )
        list(packer.add(Piece(0, length, 0, np.zeros(length))))


def test_packs_every_token_exactly_once_without_gaps(spark):
    packed_df = pack_documents(
        table(spark, DOCUMENTS).coalesce(2),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        0,
        sequence_length=100,
    )
    assert "Exchange" not in plan_of(packed_df)
    packed_tokens = Counter()
    sequence_lengths = defaultdict(int)
    for doc_id, start, length, doc_tokens, sequence_id, offset, ids in sorted(
        rows(packed_df), key=lambda row: row[4:6]
    ):
        assert (
            offset == sequence_lengths[sequence_id]
            and length == len(unpack_token_ids(ids)) > 0
        )
        sequence_lengths[sequence_id] += length
        packed_tokens.update(
            (doc_id, doc_tokens, *token)
            for token in enumerate(unpack_token_ids(ids), start)
        )
    tokenized_docs = [(doc_id, [*ids_of(text), 0]) for doc_id, text in DOCUMENTS]
    assert packed_tokens == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    assert (
        max(sequence_lengths.values()) == 100
        and sum(size < 100 for size in sequence_lengths.values()) <= 2
    )


def test_packing_is_independent_of_row_order(spark):
    def pack_and_collect(documents):
        docs_df = table(spark, documents).coalesce(1)
        return rows(
            pack_documents(
                docs_df,
                resolve_tokenizer_path(BYTE_TOKENIZER),
                0,
                sequence_length=100,
                max_open_windows=3,
            )
        )

    assert pack_and_collect(PLAIN_DOCUMENTS) == pack_and_collect(PLAIN_DOCUMENTS[::-1])


def test_unsplit_documents_are_padded_unless_length_is_power_of_two(spark):
    docs_df = table(spark, [(1, "a" + " a" * 6), (2, "a" + " a" * 5)]).coalesce(1)
    packed_df = pack_documents(
        docs_df,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        0,
        sequence_length=10,
        fill_gaps=False,
    )
    sequences_df = assemble_sequences(packed_df, pad_id=9, sequence_length=10).select(
        "doc_ids", "ids"
    )
    actual = [(doc_ids, unpack_token_ids(ids)) for doc_ids, ids in rows(sequences_df)]
    assert_rows_equal(
        actual, [([1], [64, *[257] * 6, 0]), ([2], [64, *[257] * 5, 0, 9, 9, 9])]
    )


@settings(deadline=None, database=None)
@given(
    st.integers(1, 600), st.integers(1, 700), st.integers(-5, 700), st.integers(-5, 700)
)
def test_wavelet_matrix_queries_match_numpy(alphabet_size, length, start, end):
    ids = (
        np.random.default_rng(length).integers(alphabet_size, size=length) * 150
    ).astype(ID_TYPE)
    matrix = WaveletMatrix.of(ids)
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == ids.tolist()
    )
    for token_id in (*ids[:3], 1):
        assert (
            matrix.occurrences(token_id).tolist()
            == np.flatnonzero(ids == token_id).tolist()
        )
        assert (
            matrix.count(token_id, start, end)
            == (ids[max(start, 0) : max(end, 0)] == token_id).sum()
        )


def test_token_store_round_trips_corpus_in_order_and_supports_lookups(spark, tmp_path):
    TokenStore.write(
        table(spark, DOCUMENTS),
        tmp_path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
        shard_tokens=200,
    )
    assert (
        len(list(tmp_path.glob("shards/*.zstd.parquet")))
        == spark.read.parquet(f"{tmp_path}/shards").count()
        > 8
    )

    store = TokenStore(spark, tmp_path)
    stored_docs = sorted(rows(store.documents()), key=lambda row: row[1])
    doc_ids, starts, sizes, _ = zip(*stored_docs, strict=True)
    assert_rows_equal(
        [(row[0], unpack_token_ids(row[3])) for row in stored_docs],
        [(doc_id, [*ids_of(text), 2]) for doc_id, text in DOCUMENTS],
    )
    assert list(doc_ids) == [None, None, *sorted(doc_ids[2:])]
    assert list(starts) == [0, *accumulate(sizes[:-1])]

    tokens = [
        (start + offset, doc_id, offset, token)
        for doc_id, start, _, ids in stored_docs
        for offset, token in enumerate(unpack_token_ids(ids))
    ]
    assert_rows_equal(store.tokens(150, 900), tokens[150:900])
    assert_rows_equal(
        store.occurrences(2), [token[:3] for token in tokens if token[3] == 2]
    )
    counts = Counter(token[3] for token in tokens[150:900])
    assert_rows_equal(
        store.counts([2, 262, 60_000], 150, 900), [(2, counts[2]), (262, counts[262])]
    )


def test_position_range_query_prunes_partitions(spark, tmp_path):
    store = TokenStore.write(
        table(spark, PLAIN_DOCUMENTS),
        tmp_path,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        end_id=2,
        shard_tokens=200,
    )
    tokens = list(
        enumerate(
            token for _, text in sorted(PLAIN_DOCUMENTS) for token in [*ids_of(text), 2]
        )
    )
    (prev_part, _), (part, part_start), (next_part, part_end) = sorted(
        rows(spark.read.parquet(f"{tmp_path}/parts"))
    )[2:5]
    for start, stop, min_part, max_part in [
        (part_start, part_end, part, part),
        (part_start - 1, part_end + 1, prev_part, next_part),
    ]:
        tokens_df = store.tokens(start, stop)
        assert (
            f"GreaterThanOrEqual(part,{min_part}), LessThanOrEqual(part,{max_part})"
            in plan_of(tokens_df)
        )
        assert_rows_equal(tokens_df.select("position", "token_id"), tokens[start:stop])
    assert (
        rows(store.tokens(0, 0))
        == rows(store.tokens(len(tokens), len(tokens) + 5))
        == []
    )


@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        (WORD_TOKENIZER, BROADCAST_LIMIT_BYTES),
        (WORD_TOKENIZER, 500),
        (BYTE_TOKENIZER, 0),
    ],
)
def test_token_counts_match_reference_regardless_of_broadcast_limit(
    spark, name, broadcast_bytes
):
    expected = [
        (doc_id, len((text or "").encode()), len(ids_of(text, name)))
        for doc_id, text in DOCUMENTS
    ]
    assert_rows_equal(
        count_tokens(
            table(spark, DOCUMENTS), resolve_tokenizer_path(name), broadcast_bytes
        ),
        expected,
    )


@pytest.mark.parametrize("documents", [[], [(1, None)]])
def test_handles_empty_input_and_null_text(spark, tmp_path, documents):
    docs_df = table(spark, documents)
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert rows(pack_documents(docs_df, tokenizer_path, 0).select("length", "ids")) == [
        (1, bytes(4))
    ] * len(documents)
    assert rows(TokenStore.write(docs_df, tmp_path, tokenizer_path, 0).documents()) == [
        (1, 0, 1, bytes(4))
    ] * len(documents)
    assert rows(TokenStore(spark, tmp_path).tokens(0, 5)) == [(0, 1, 0, 0)] * len(
        documents
    )
    assert rows(count_tokens(docs_df, tokenizer_path)) == [(1, 0, 0)] * len(documents)
