"""Test benchmark decontamination against a brute-force n-gram search."""

import random

import pyarrow as pa
import pytest

from fleetlake.llm.decontamination import find_contamination
from fleetlake.llm.texts import Words
from fleetlake.llm.wu_manber import WuManber
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    plain_words,
    prose,
    with_colliding_columns,
)
from tests.records import make_df, collect_sorted

ITEM_SCHEMA = "item_id bigint, text string"


def reference_contamination(text: str | None, items: list[tuple]) -> tuple:
    def tokenize(raw_text: str | None) -> list[str]:
        return plain_words((raw_text or "").encode().lower().decode())

    item_ids_by_ngram = {}
    for item_id, item_text in items:
        words = tokenize(item_text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram.setdefault(tuple(words[start : start + 10]), set()).add(
                item_id
            )
    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for length in set(map(len, item_ids_by_ngram)):
        for start in range(len(words) - length + 1):
            if item_ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                matched_positions.update(range(start, start + length))
                matched_ids.update(item_ids - {None})
    return len(words), len(matched_positions), sorted(map(str, matched_ids))


@pytest.mark.parametrize("bytes_per_pass", [8 << 20, 1000])
def test_contamination_matches_brute_force(spark, bytes_per_pass):
    rng = random.Random(4)

    def generate_text(num_words: int) -> str:
        return "".join(rng.choices(["a ", "A, ", "é\n", "é-"], k=num_words))

    items = [(item_id, generate_text(rng.randint(6, 14))) for item_id in range(25)]
    items += [
        (3, "ONE"),
        (None, "two words"),
        (100, None),
        (101, "?!"),
        (102, "straße"),
        items[9],
    ]
    items += [(103, prose(30, seed=1)), (104, prose(30, seed=1))]
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng.randrange(300)) for _ in range(150)),
        "two",
        "words",
    ]
    texts += [prose(200_000, seed=2) + prose(12, seed=1), prose(9, seed=1)] * 2

    docs = with_colliding_columns(
        documents(spark, texts), "n_words", "hit_spans", "item_ids"
    )
    result_df = find_contamination(
        docs, make_df(spark, ITEM_SCHEMA, items), bytes_per_pass=bytes_per_pass
    )
    expected = [
        (doc_id, *reference_contamination(text, items))
        for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(result_df, "doc_id", "n_words", "n_hit", "item_ids") == expected
    )


def test_hit_spans_locate_matched_passages(spark):
    texts = ["blue sky", "😀 é: BLUE sky, blue-sky! So is the blue\nsky"]
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, ITEM_SCHEMA, [(1, "Blue sky.")])
    )
    passages = [
        (span.first_word, span.n_words, text[span.start : span.end])
        for text, spans in collect_sorted(result_df, "text", "hit_spans")
        for span in spans
    ]
    assert passages == [
        (0, 2, "blue sky"),
        (2, 4, "BLUE sky, blue-sky"),
        (9, 2, "blue\nsky"),
    ]


@pytest.mark.parametrize(
    "texts, items", [([], [(1, "a")]), (["a"], []), ([None], [(1, "a")])]
)
def test_empty_inputs_produce_no_matches(spark, texts, items):
    result_df = find_contamination(
        documents(spark, texts), make_df(spark, ITEM_SCHEMA, items)
    )
    assert collect_sorted(result_df, "n_hit", "hit_spans", "item_ids") == [
        (0, [], [])
    ] * len(texts)


def test_wu_manber_skips_most_positions_and_rejects_hash_collisions():
    item = Words.of(pa.array([prose(10, seed=1)]))
    text = Words.of(pa.array([prose(9999, seed=2) + prose(10, seed=1)]))
    searcher = WuManber.of(item.strings(), item.hashes(), item.bounds[:1], 10)
    assert len(searcher.stops(text.hashes())) < 30

    colliding_searcher = WuManber.of(
        item.strings(), 0 * item.hashes(), item.bounds[:1], 10
    )
    starts, _ = colliding_searcher.search(text.strings(), 0 * text.hashes())
    assert starts.tolist() == [9999]
