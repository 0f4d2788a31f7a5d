"""Tests for the toxicity model and training data sampling. All insults are synthetic."""

import math
from collections import defaultdict
from zlib import crc32

import numpy as np
import pytest

from fleetlake.llm.toxicity import (
    FtrlSettings,
    fit_toxicity,
    fit_ftrl_proximal,
    score_toxicity,
)
from fleetlake.llm.training import SampleLimit, is_held_out, sample_labelled_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.records import make_df, collect_sorted

LABEL_SCHEMA = "doc_id bigint, label int"


def test_ftrl_updates_match_published_algorithm():
    settings = FtrlSettings(slot_bits=5, l1=1.0, l2=0.5, epochs=2)
    rng = np.random.RandomState(2)
    examples = [np.unique(rng.geometric(0.06, 6) % 64) for _ in range(80)]
    labels = np.array([3 in slots or 35 in slots for slots in examples], int)
    z, n = defaultdict(float), defaultdict(float)

    def get_weight(slot):
        thresholded = max(abs(z[slot]) - (0 if slot == "bias" else settings.l1), 0)
        learning_rate = 1 / (
            (settings.beta + math.sqrt(n[slot])) / settings.alpha + settings.l2
        )
        return -math.copysign(thresholded, z[slot]) * learning_rate

    shuffle_rng = np.random.RandomState(0)
    feature_values = [1] * 32 + [settings.pair_value] * 32
    for i in [*shuffle_rng.permutation(80), *shuffle_rng.permutation(80)]:
        x = {"bias": 1, **{slot: feature_values[slot] for slot in examples[i]}}
        error = (
            1 / (1 + math.exp(-sum(get_weight(slot) * x[slot] for slot in x)))
            - labels[i]
        )
        for slot in x:
            g = error * x[slot]
            sigma = (math.sqrt(n[slot] + g * g) - math.sqrt(n[slot])) / settings.alpha
            z[slot], n[slot] = z[slot] + g - sigma * get_weight(slot), n[slot] + g * g

    model = fit_ftrl_proximal(np.arange(64), examples, labels, settings)
    expected = {
        slot: get_weight(slot) * feature_values[slot]
        for slot in range(64)
        if get_weight(slot)
    }
    assert dict(zip(model.slots.tolist(), model.weights)) == pytest.approx(expected)
    assert model.bias == pytest.approx(get_weight("bias"))


def test_learns_unigrams_bigrams_and_skip_grams_with_sparse_weights(spark):
    phrase_labels = {"Blarg": 1, "rotten egg": 1, "go {} yourself": 1}
    phrase_labels |= {"egg rotten": 0, "yourself {} go": 0, "{}": 0}
    cases = list(phrase_labels.items()) * 150
    texts = [
        f"{prose(20, i)} {phrase.format(i)}" for i, (phrase, _) in enumerate(cases)
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(i, label) for i, (_, label) in enumerate(cases)]
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    assert len(model.slots) < 100

    unseen_texts = [
        f"{phrase.format('there')}! {prose(20, 999)}" for phrase in phrase_labels
    ]
    texts = [
        *unseen_texts,
        "quiet " * 300_000 + "BLARG",
        *EDGE_CASE_TEXTS,
        "rotten",
        "egg",
    ]
    scored_df = score_toxicity(
        with_colliding_columns(documents(spark, texts), "score"), model
    )
    predictions = [
        int(score >= 0.5) for _, score in collect_sorted(scored_df, "doc_id", "score")
    ]
    assert predictions == [
        *phrase_labels.values(),
        1,
        *[0] * (len(EDGE_CASE_TEXTS) + 2),
    ]


def test_learns_rare_insult_from_three_long_examples(spark):
    insults = ["blarg"] * 30 + ["zonk"] * 3 + [""] * 300
    texts = [f"{prose(300, i)} {insult}" for i, insult in enumerate(insults)]
    labels_df = make_df(
        spark,
        LABEL_SCHEMA,
        [(i, int(bool(insult))) for i, insult in enumerate(insults)],
    )
    model = fit_toxicity(documents(spark, texts), labels_df)
    unseen_df = documents(spark, [prose(300, 999), f"{prose(300, 999)} zonk"])
    (_, clean_score), (_, toxic_score) = collect_sorted(
        score_toxicity(unseen_df, model), "doc_id", "score"
    )
    assert clean_score < 0.05 and toxic_score > 10 * clean_score


def test_all_toxic_training_set_scores_every_document_as_toxic(spark):
    docs_df = documents(spark, ["a b", "a c", None])
    model = fit_toxicity(docs_df, docs_df.selectExpr("doc_id", "1 AS label"))
    assert all(
        0.5 < score <= 1
        for (score,) in collect_sorted(score_toxicity(docs_df, model), "score")
    )


def test_empty_training_set_yields_zero_scores(spark):
    model = fit_toxicity(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    assert collect_sorted(
        score_toxicity(documents(spark, [None, "a b"]), model), "score"
    ) == [(0,), (0,)]
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_sampling_ignores_invalid_labels_and_deduplicates_ids(spark):
    texts = [(1, "b"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "e"), (None, "f")]
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, None),
        (4, 0),
        (4, 1),
        (5, 7),
        (6, 1),
        (None, 1),
    ]
    docs_df = with_colliding_columns(
        make_df(spark, "doc_id bigint, text string", texts), "label", "draw"
    )
    sample_df = sample_labelled_documents(
        docs_df, make_df(spark, LABEL_SCHEMA, labels), SampleLimit(9, 99)
    )
    assert collect_sorted(sample_df, "label", "text") == [(0, ""), (1, "a")]


@pytest.mark.parametrize(
    "bound, size", [(SampleLimit(7, 999), 7), (SampleLimit(20, 55), 5)]
)
def test_sampling_respects_row_and_byte_limits(spark, bound, size):
    docs_df = documents(spark, ["ten bytes!"] * 30)
    assert (
        sample_labelled_documents(
            docs_df, docs_df.selectExpr("doc_id", "1 AS label"), bound
        ).count()
        == size
    )


def test_holdout_split_uses_crc32_of_doc_id(spark):
    ids_df = make_df(spark, "doc_id bigint", [(None,), *zip(range(-5, 40))])
    expected = [
        (doc_id,) for doc_id in range(-5, 40) if crc32(str(doc_id).encode()) % 4 == 2
    ]
    assert collect_sorted(ids_df.where(is_held_out())) == expected
