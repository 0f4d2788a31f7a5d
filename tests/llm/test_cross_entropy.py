"""Test cross-entropy difference against reference models refitted for each document."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql.functions import col, lit

from fleetlake.llm.cross_entropy import ModelSettings, cross_entropy_difference
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.records import make_df, collect_sorted

TOKEN_PATTERN = r"[0-9A-Za-z\x80-\U0010ffff]+|[!-/:-@\[-`{-~]+"


def reference_cross_entropy(
    document: list[str], training_docs: list[list[str]], vocabulary_size: int
) -> float:
    bigrams = Counter(
        pair for doc in training_docs for pair in pairwise(["", *doc, ""])
    )
    context_counts = Counter()
    distinct_successors = Counter()
    for (context, _), count in bigrams.items():
        context_counts[context] += count
        distinct_successors[context] += 1
    bits, total_count = 0.0, context_counts.total()
    for context, word in pairwise(["", *document, ""]):
        probability = (context_counts[word] + 1) / (total_count + vocabulary_size)
        if context_counts[context]:
            discounted_count = max(bigrams[context, word] - 0.7, 0)
            probability = (
                discounted_count + 0.7 * distinct_successors[context] * probability
            ) / context_counts[context]
        bits -= math.log2(probability)
    return bits / (len(document) + 1)


@pytest.mark.parametrize(
    "settings",
    [
        ModelSettings(),
        ModelSettings(head_words=0),
        ModelSettings(min_uses=4, block_bytes=900, shard_tokens=999, head_words=5),
    ],
)
def test_losses_match_leave_one_out_reference(crowded_spark, settings):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(40 + seed, seed % 25) for seed in range(30)),
        prose(20_000, 99),
    ]
    tokens = [re.findall(TOKEN_PATTERN, text or "") for text in texts]
    target_counts = Counter(token for document in tokens[::2] for token in document)
    vocabulary = {
        token for token, count in target_counts.items() if count >= settings.min_uses
    }
    masked_docs = [
        [token if token in vocabulary else " " for token in doc] for doc in tokens
    ]

    docs = with_colliding_columns(
        documents(crowded_spark, texts), "score", "block", "in_target"
    )
    actual = collect_sorted(
        cross_entropy_difference(docs, col("doc_id") % 2 == 0, settings)
    )
    assert len(actual) == len(texts)
    for doc_id, (document, row) in enumerate(zip(masked_docs, actual)):
        target_loss, corpus_loss = (
            reference_cross_entropy(
                document,
                [masked_docs[i] for i in training_ids if i != doc_id],
                len(vocabulary) + 2,
            )
            for training_ids in (range(0, len(masked_docs), 2), range(len(masked_docs)))
        )
        expected = (
            doc_id,
            len(document) + 1,
            target_loss,
            corpus_loss,
            target_loss - corpus_loss,
        )
        assert row == pytest.approx(expected, abs=1e-9)


def test_word_seen_twice_stays_in_vocabulary_of_large_target(spark):
    # The words are synthetic test data.
    target_texts = [*["a " * 100_000] * 25, "axle", "axle"]
    docs = documents(spark, [*target_texts, "axle", "xqzv"])
    in_target = col("doc_id") < len(target_texts)
    scores_df = cross_entropy_difference(docs, in_target).where(~in_target)
    (_, seen_loss), (_, unseen_loss) = collect_sorted(
        scores_df, "doc_id", "target_loss"
    )
    assert seen_loss < unseen_loss - 1


@pytest.mark.parametrize(
    "rows", [[], [(None, None)], [(1, "a b"), (1, "a b"), (None, "c")]]
)
def test_scores_every_row_when_target_is_empty(spark, rows):
    docs = make_df(spark, "doc_id bigint, text string", rows)
    scores = cross_entropy_difference(docs, lit(None)).collect()
    assert len(scores) == len(rows) and all(math.isfinite(row.score) for row in scores)
