"""Test quality signals against a brute-force reference, and check host-level verdicts."""

import random
import re
from collections import Counter

import pytest

from fleetlake.llm.quality_rules import (
    BASE_SIGNALS,
    fit_beta_prior,
    extract_host,
    apply_quality_rules,
    compute_quality_signals,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_colliding_columns
from tests.records import make_df, collect_sorted

SCHEMA = "doc_id bigint, source string, text string"
CLEAN_TEXT = prose(60, seed=1)
TABLE_TEXT = CLEAN_TEXT.replace(" ", " | ")


def reference_quality_signals(text: str | None) -> tuple[int, ...]:
    word_pattern, text = r"[^\x20\x09-\x0D]+", text or ""
    words = re.findall(word_pattern, text)
    lines = [line for line in text.split("\n") if re.search(word_pattern, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeat_starts = [
        start for start, trigram in enumerate(trigrams) if counts[trigram] > 1
    ]
    repeat_positions = {
        start + offset for start in repeat_starts for offset in range(3)
    }
    num_symbols = sum(map(text.count, "#*$%&|<>"))
    return (
        len(words),
        len("".join(words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeat_positions),
    )


def test_signals_match_reference(spark):
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "ab c d a bc d",
        prose(150_000, seed=2),
    ]
    texts += [
        "".join(rng.choices("aab #\n\t", k=rng.randrange(120))) for _ in range(200)
    ]
    signals_df = compute_quality_signals(
        with_colliding_columns(documents(spark, texts), "n_words", "_words")
    )
    expected = [
        (doc_id, *reference_quality_signals(text)) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted(signals_df.where("n_repeat_words >= 0"), "doc_id", *BASE_SIGNALS)
        == expected
    )


def test_base_rules_at_threshold_boundaries(spark):
    distinct_words = [f"word{i}" for i in range(100)]
    word_lists = [
        distinct_words[:49],
        distinct_words[:50],
        distinct_words[:50] + ["on"] * 50,
        distinct_words[:49] + ["on"] * 51,
    ]
    docs = make_df(
        spark,
        SCHEMA,
        [(doc_id, "a", " ".join(words)) for doc_id, words in enumerate(word_lists)],
    )
    actual = collect_sorted(
        apply_quality_rules(compute_quality_signals(docs)),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert actual == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
        (3, True, False),
    ]


def test_host_verdict_overrides_style_rules_given_enough_documents(spark):
    counts_by_source = {
        "https://www.Spam.example/a": (10, 290),
        "good.example": (599, 1),
        "forum.example": (70, 30),
        "new.example": (1, 4),
        None: (1, 100),
    }
    rows = [
        (None, source, text)
        for source, (num_clean, num_tables) in counts_by_source.items()
        for text in [CLEAN_TEXT] * num_clean + [TABLE_TEXT] * num_tables
    ]
    docs = with_colliding_columns(
        make_df(spark, SCHEMA, rows), "host", "host_verdict", "kept", "n_docs"
    )
    result_df = apply_quality_rules(compute_quality_signals(docs))
    assert collect_sorted(
        result_df.select("host", "host_verdict", "style_failed", "kept").distinct()
    ) == [
        (None, "mixed", False, True),
        (None, "mixed", True, False),
        ("forum.example", "mixed", False, True),
        ("forum.example", "mixed", True, False),
        ("good.example", "trusted", False, True),
        ("good.example", "trusted", True, True),
        ("new.example", "mixed", False, True),
        ("new.example", "mixed", True, False),
        ("spam.example", "blocked", False, False),
        ("spam.example", "blocked", True, False),
    ]
    assert result_df.count() == len(rows)


def test_beta_prior_recovers_host_failure_rate_distribution(spark):
    rng = random.Random(3)
    hosts = []
    for _ in range(3000):
        num_docs, failure_rate = rng.randint(1, 80), rng.betavariate(2, 8)
        hosts.append(
            (num_docs, sum(rng.random() < failure_rate for _ in range(num_docs)))
        )
    prior = fit_beta_prior(make_df(spark, "n_docs bigint, n_failed bigint", hosts))
    assert (prior.mean, prior.strength) == pytest.approx((0.2, 10), rel=0.1)


@pytest.mark.parametrize("hosts", [[], [(9, 9)], [(1, 0), (1, 1)], [(50, 0), (70, 0)]])
def test_beta_prior_is_valid_when_variance_cannot_be_estimated(spark, hosts):
    prior = fit_beta_prior(make_df(spark, "n_docs bigint, n_failed bigint", hosts))
    assert 0 < prior.mean < 1 and 2 <= prior.strength <= 1000.001


def test_extracts_host_from_urls_and_bare_hostnames(spark):
    # The URL contains dummy credentials.
    expected_hosts = {
        "HTTP://u:p@www.A.example:80/x?y": "a.example",
        "crawl7": "crawl7",
        " ": None,
    }
    sources_df = make_df(
        spark, "source string", [(source,) for source in expected_hosts]
    )
    assert (
        dict(sources_df.select("source", extract_host(sources_df.source)).collect())
        == expected_hosts
    )


def test_empty_input_produces_no_verdicts(spark):
    assert (
        apply_quality_rules(compute_quality_signals(make_df(spark, SCHEMA, []))).count()
        == 0
    )


def test_signals_plan_has_no_shuffle_or_python_udf(spark, samples, capsys):
    compute_quality_signals(
        spark.read.parquet(f"{samples}/sf0.001/documents.parquet")
    ).explain()
    assert not re.search("Exchange|Python|Arrow", capsys.readouterr().out)
