"""Tests for tokenization and the DataFrame helpers shared by the operators."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyarrow import compute as pc

from fleetlake.llm.frames import materialize_join_keys
from fleetlake.llm.texts import Words, iter_batch_slices, map_texts
from tests.llm.corpus import plain_words
from tests.records import collect_sorted


@settings(max_examples=200, deadline=None, database=None)
@given(texts=st.lists(st.text("aaab é😀\0.\n", max_size=40), max_size=6))
def test_tokens_match_reference_and_hash_consistently(texts):
    words = Words.of(pa.array(texts, pa.string()))
    expected = list(map(plain_words, texts))
    tokens = words.strings().cast(pa.string()).to_pylist()
    assert (tokens, words.counts.tolist()) == (
        sum(expected, []),
        list(map(len, expected)),
    )
    hashes = words.hashes().tolist()
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))


def test_batches_cover_each_text_once_without_splitting():
    texts = pa.array(["abcd", "", "abc", "x" * 99, "a"])
    assert list(iter_batch_slices(texts, size=10)) == [
        slice(0, 3),
        slice(3, 4),
        slice(4, 5),
    ]


def test_map_texts_decodes_invalid_utf8_as_replacement_character(spark):
    # The corrupted bytes are synthetic.
    df = spark.range(1).selectExpr("string(X'41FF42') AS text")
    assert collect_sorted(df.select(map_texts(pc.utf8_lower, "string", "text"))) == [
        ("a�b",)
    ]


@pytest.mark.parametrize("broadcast_bytes, is_broadcast", [(80, True), (79, False)])
def test_join_keys_are_broadcast_only_within_threshold(
    crowded_spark, capsys, broadcast_bytes, is_broadcast
):
    joined_df = crowded_spark.range(99).join(
        materialize_join_keys(crowded_spark.range(10), broadcast_bytes), "id"
    )
    joined_df.explain()
    assert (joined_df.count(), "Broadcast" in capsys.readouterr().out) == (
        10,
        is_broadcast,
    )
