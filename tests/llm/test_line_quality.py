"""Test exact inference and training for the line-level conditional random field (CRF)."""

from itertools import pairwise, product

import numpy as np
import pytest

from fleetlake.llm.chain_crf import fit_chain_crf, forward_backward
from fleetlake.llm.line_quality import fit_line_quality, score_line_quality
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.records import make_df, collect_sorted

LABEL_SCHEMA = "doc_id bigint, label int"


def junk(count: int, seed: int) -> str:
    """Generate deliberately corrupted synthetic text."""
    return prose(count, seed).upper().replace(" ", "$$ ")


@pytest.mark.parametrize("coupling", [0.0, 2.5, -1.0, 25.0])
def test_forward_backward_matches_brute_force(coupling):
    chains = [np.random.RandomState(size).normal(0, 4, size) for size in (1, 9, 2, 5)]
    marginals, agreements, log_partition = [], 0, 0
    for unary_scores in chains:
        labellings = np.array(list(product((0, 1), repeat=len(unary_scores))))
        agreement_counts = np.array(
            [sum(a == b for a, b in pairwise(labels)) for labels in labellings]
        )
        weights = np.exp(labellings @ unary_scores + coupling * agreement_counts)
        marginals.extend(weights @ labellings / weights.sum())
        agreements += weights @ agreement_counts / weights.sum()
        log_partition += np.log(weights.sum())

    is_chain_start = np.concatenate(
        [np.arange(len(unary_scores)) == 0 for unary_scores in chains]
    )
    actual = forward_backward(np.concatenate(chains), is_chain_start, coupling)
    assert actual.marginals == pytest.approx(marginals)
    assert (actual.agreements, actual.log_partition) == pytest.approx(
        (agreements, log_partition)
    )


@pytest.mark.parametrize("shift", [1, -1], ids=["previous", "next"])
def test_crf_learns_labels_from_adjacent_line_features(shift):
    features = np.random.RandomState(1).normal(size=(2000, 2))
    is_chain_start = np.arange(1000) == 0
    labels = np.roll(features[:, 0], shift) > 0
    model = fit_chain_crf(
        features[:1000], 1.0 * labels[:1000], is_chain_start, l2=1.0, iterations=50
    )
    assert (
        (model.marginals(features[1000:], is_chain_start) > 0.5) == labels[1000:]
    ).mean() > 0.95


def test_mixed_quality_document_gets_per_line_scores(spark):
    training_texts = [
        (prose if doc_id % 3 else junk)(72, doc_id) for doc_id in range(150)
    ]
    labels_df = make_df(
        spark, LABEL_SCHEMA, [(doc_id, min(doc_id % 3, 1)) for doc_id in range(150)]
    )
    model = fit_line_quality(documents(spark, training_texts), labels_df)

    mixed_text = "\n\n".join([prose(36, 201), junk(24, 202), prose(36, 203)])
    texts = [
        mixed_text,
        mixed_text,
        prose(12, 204).join(["\n"] * 100_001),
        *EDGE_CASE_TEXTS,
    ]
    scored_df = score_line_quality(
        with_colliding_columns(documents(spark, texts), "score"), model
    )
    rows = [
        row[1:] for row in collect_sorted(scored_df, "doc_id", "score", "line_scores")
    ]
    (
        (score, line_scores),
        duplicate_row,
        (long_doc_score, long_doc_line_scores),
        *edge_case_rows,
    ) = rows
    assert [round(probability) for probability in line_scores] == [
        1,
        1,
        1,
        0,
        0,
        1,
        1,
        1,
    ]
    lengths = [len(line.replace(" ", "")) for line in mixed_text.split("\n") if line]
    assert (
        score
        == pytest.approx(np.average(line_scores, weights=lengths))
        == duplicate_row[0]
    )
    assert len(long_doc_line_scores) == 100_000 and 0 <= long_doc_score <= 1
    assert edge_case_rows[:3] == [(0, [])] * 3 and all(
        0 <= score <= 1 for score, _ in edge_case_rows
    )


def test_line_scores_default_to_one_half_without_labels(spark):
    model = fit_line_quality(documents(spark, []), make_df(spark, LABEL_SCHEMA, []))
    scored_df = score_line_quality(documents(spark, [None, "a"]), model)
    assert collect_sorted(scored_df, "score") == [(0,), (0.5,)]
    assert score_line_quality(documents(spark, []), model).collect() == []
