"""Test tokenization and sequence packing: lossless round trips and local search improvements."""

import math
import random
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetlake.functions.text import WHITE_SPACE
from fleetlake.llm.bin_search import best_fit_decreasing, improve_packing
from fleetlake.llm.packing import assemble_sequences, pack_pieces
from fleetlake.llm.queries import TOKENIZER_FILENAME
from fleetlake.llm.tokenization import (
    TOKEN_DTYPE,
    bytes_per_token,
    tokenize_and_split,
    encode_texts,
    resolve_tokenizer_path,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.records import make_df, collect_sorted

CHUNK_SCHEMA = "doc_id bigint, length bigint"


def validate_and_count_sequences(packed_df, capacity: int) -> int:
    """Assert that each sequence's chunks are contiguous and within capacity; return the sequence count."""
    sequence_lengths = {}
    for sequence_id, offset, length in collect_sorted(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert (
            offset == sequence_lengths.get(sequence_id, 0)
            and offset + length <= capacity
        )
        sequence_lengths[sequence_id] = offset + length
    return len(sequence_lengths)


@pytest.mark.parametrize(
    "name, by_word", [(TOKENIZER_FILENAME, True), ("word_bpe_49k.json", False)]
)
def test_token_ids_match_full_text_tokenization(name, by_word):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    rng = random.Random(1)
    fragments = [
        *WHITE_SPACE,
        *"    \n\n\x00\x1c.,'",
        *"s ll a The 7 é — 😀 <|endoftext|>".split(),
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(3000)]
    token_bytes = bytes_per_token(tokenizer)
    assert (token_bytes is not None) == by_word
    for batch in (texts, [""], ["a"], [prose(3000, seed=1)]):
        encoded = encode_texts(pa.array(batch), tokenizer, token_bytes)
        actual = [np.frombuffer(ids, TOKEN_DTYPE).tolist() for ids in encoded]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


def test_documents_round_trip_through_packed_sequences(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        " a" * 127,
        *(prose(3 * i, i) for i in range(40)),
    ]
    docs = with_colliding_columns(documents(spark, texts), "length", "tokens")
    packed_df = pack_pieces(
        tokenize_and_split(
            docs, resolve_tokenizer_path(TOKENIZER_FILENAME), 64, end_id=0
        ),
        64,
    )
    chunks = {
        (doc_id, chunk_index): np.frombuffer(row.tokens, TOKEN_DTYPE)[
            offset : offset + length
        ]
        for row in assemble_sequences(packed_df).collect()
        for offset, length, doc_id, chunk_index in row.pieces
    }
    restored = [[] for _ in texts]
    for doc_id, chunk_index, start, length in collect_sorted(
        packed_df, "doc_id", "piece", "start", "length"
    ):
        assert start == len(restored[doc_id]) and (chunk_index == 0 or length == 64)
        restored[doc_id] += chunks[doc_id, chunk_index].tolist()
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(TOKENIZER_FILENAME))
    assert restored == [[*tokenizer.encode(text or "").ids, 0] for text in texts]
    assert (
        validate_and_count_sequences(packed_df, 64)
        <= math.ceil(sum(map(len, restored)) / 64) + 2
    )


def test_local_search_uses_fewer_bins_than_best_fit():
    initial_bins = best_fit_decreasing([4, 4, 3, 3, 3, 3], 10)
    assert (
        len(initial_bins),
        sorted(map(sorted, improve_packing(initial_bins, 10))),
    ) == (3, [[3, 3, 4]] * 2)


@settings(max_examples=200, deadline=None, database=None)
@given(lengths=st.lists(st.integers(1, 30), max_size=25))
def test_local_search_reaches_local_maximum_of_squared_bin_loads(lengths):
    initial_bins = best_fit_decreasing(lengths, 30)
    bins = improve_packing(initial_bins, 30)
    assert sorted(sum(bins, [])) == sorted(lengths) and len(bins) <= len(initial_bins)
    assert all(0 < sum(contents) <= 30 for contents in bins)

    def get_subset_sums(contents):
        return {
            sum(subset) for size in range(3) for subset in combinations(contents, size)
        }

    for fuller_bin, emptier_bin in permutations(bins, 2):
        if sum(fuller_bin) >= sum(emptier_bin):
            gains = {
                added - removed
                for added in get_subset_sums(emptier_bin)
                for removed in get_subset_sums(fuller_bin)
            }
            assert not gains & set(range(1, 31 - sum(fuller_bin)))


def test_extra_rounds_reclaim_unused_capacity_across_groups(spark):
    rng = random.Random(2)
    rows = [(doc_id, rng.randint(1, 60)) for doc_id in range(600)]

    def pack(chunks, rounds):
        chunks_df = with_colliding_columns(
            make_df(spark, CHUNK_SCHEMA, chunks), "sequence_id", "offset", "_group"
        )
        return pack_pieces(chunks_df, 100, group_pieces=40, rounds=rounds)

    one_round_df = pack(rows, rounds=1)
    three_rounds_df = pack(rows, rounds=3)
    lower_bound = math.ceil(sum(length for _, length in rows) / 100)
    assert (
        validate_and_count_sequences(three_rounds_df, 100)
        <= lower_bound + 2
        < validate_and_count_sequences(one_round_df, 100)
    )
    assert collect_sorted(three_rounds_df, "doc_id", "length") == rows
    assert collect_sorted(pack(rows[::-1], rounds=1)) == collect_sorted(one_round_df)


def test_duplicate_rows_are_distributed_across_groups(spark):
    packed_df = pack_pieces(
        make_df(spark, CHUNK_SCHEMA, [(None, 1)] * 400), 1000, group_pieces=50, rounds=1
    )
    assert (packed_df.count(), validate_and_count_sequences(packed_df, 1000)) == (
        400,
        8,
    )


def test_empty_input_produces_no_sequences(spark):
    chunks_df = tokenize_and_split(
        documents(spark, []), resolve_tokenizer_path(TOKENIZER_FILENAME), 64, end_id=0
    )
    assert assemble_sequences(pack_pieces(chunks_df, 64)).collect() == []


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length"):
        pack_pieces(make_df(spark, CHUNK_SCHEMA, [(1, length)]), 10)
