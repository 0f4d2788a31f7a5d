"""Test the corpus queries on the sample tables."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_distinct

from fleetlake.llm import queries
from fleetlake.llm.quality_rules import BASE_SIGNALS
from fleetlake.llm.tables import DOCUMENTS, LABELS
from fleetlake.llm.training import is_held_out
from fleetlake.plans.sql_definitions import load_definition
from tests.records import collect_sorted
from tests.sql_comparison import assert_matches_sql


@pytest.fixture
def data_dir(samples):
    return str(samples / "sf0.01")


def test_rule_signals_match_sql_and_style_rules_filter_low_quality_text(
    spark, data_dir
):
    verdicts_df = queries.host_rule_verdicts(spark, data_dir)
    signals_df = verdicts_df.select("doc_id", *BASE_SIGNALS, "base_failed")
    assert_matches_sql(signals_df, load_definition("rule_signals"), data_dir)
    labelled_df = verdicts_df.where("NOT base_failed").join(
        LABELS.load(spark, data_dir), "doc_id"
    )
    retention_rates = dict(
        collect_sorted(labelled_df.groupBy("quality").agg(avg(col("kept").cast("int"))))
    )
    assert retention_rates[0] <= 0.05 and retention_rates[1] >= 0.99


def test_benchmark_overlap_matches_sql(spark, data_dir):
    overlap_df = queries.benchmark_overlap(spark, data_dir)
    assert_matches_sql(overlap_df, load_definition("benchmark_overlap"), data_dir)


@pytest.mark.parametrize(
    "query, label, least_recall",
    [
        (queries.line_quality_scores, "quality", 0.98),
        (queries.toxicity_scores, "toxic", 0.8),
    ],
)
def test_classifiers_meet_precision_and_recall_targets_on_held_out_documents(
    spark, samples, query, label, least_recall
):
    data_dir = str(samples / "sf0.1")
    held_out_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(LABELS.load(spark, data_dir), "doc_id")
    )
    counts = {
        row[:2]: row[2]
        for row in held_out_df.groupBy(label, "predicted").count().collect()
    }
    assert counts[1, 1] >= least_recall * (counts[1, 1] + counts.get((1, 0), 0))
    assert counts[1, 1] >= 0.95 * (counts[1, 1] + counts.get((0, 1), 0))
    assert counts[0, 0] >= 0.95 * (counts[0, 0] + counts.get((0, 1), 0))


@pytest.mark.parametrize(
    "query", [queries.line_quality_scores, queries.toxicity_scores]
)
def test_scores_are_independent_of_held_out_labels_and_metadata(
    spark, samples, tmp_path, query
):
    data_dir = str(samples / "sf0.001")
    modified_dir = str(tmp_path)
    held_out_flag = is_held_out().cast("int")
    flipped_labels = {
        name: F.abs(col(name) - held_out_flag) for name in ("quality", "toxic")
    }
    LABELS.load(spark, data_dir).withColumns(flipped_labels).write.parquet(
        LABELS.location(modified_dir)
    )
    texts_df = DOCUMENTS.load(spark, data_dir).select("doc_id", "text")
    texts_df.repartition(3).write.parquet(DOCUMENTS.location(modified_dir))
    before, after = (
        collect_sorted(query(spark, path), "doc_id", "score")
        for path in (data_dir, modified_dir)
    )
    assert dict(after) == pytest.approx(dict(before))


def test_low_quality_text_is_less_target_like_after_excluding_near_duplicates(
    spark, data_dir
):
    texts = collect_sorted(DOCUMENTS.load(spark, data_dir), "doc_id", "text")
    ngrams_by_doc = {
        doc_id: set(zip(*(text.split()[i:] for i in range(5))))
        for doc_id, text in texts
    }
    doc_freq = Counter(ngram for ngrams in ngrams_by_doc.values() for ngram in ngrams)
    duplicate_ids = [
        doc_id
        for doc_id, ngrams in ngrams_by_doc.items()
        if 4 * sum(doc_freq[ngram] > 1 for ngram in ngrams) > len(ngrams)
    ]

    scored_df = queries.target_likeness(spark, data_dir).join(
        LABELS.load(spark, data_dir), "doc_id"
    )
    rows = collect_sorted(
        scored_df.where(~col("doc_id").isin(duplicate_ids)), "quality", "score"
    )
    low_quality, high_quality = (
        [score for label, score in rows if label == quality] for quality in (0, 1)
    )
    assert sum(a > b for a in low_quality for b in high_quality) >= 0.9 * len(
        low_quality
    ) * len(high_quality)


def test_packed_sequence_count_is_near_optimal(spark, data_dir):
    packed_df = queries.packed_documents(spark, data_dir)
    num_tokens, num_sequences = packed_df.agg(
        F.sum("length"), count_distinct("sequence_id")
    ).first()
    assert num_sequences <= math.ceil(num_tokens / queries.SEQUENCE_LENGTH) + 1


def test_adding_shard_moves_documents_only_to_new_shard(spark, data_dir):
    assignments = collect_sorted(
        queries.document_shards(spark, data_dir), "shard", "grown_shard"
    )
    assert {shard for shard, _ in assignments} == set(range(queries.NUM_SHARDS))
    assert {new_shard for shard, new_shard in assignments if new_shard != shard} == {
        queries.NUM_SHARDS
    }


def test_page_texts_contain_no_markup(spark, data_dir):
    texts_df = queries.page_texts(spark, data_dir)
    assert texts_df.where(col("text").rlike(r"\A\z|</|&copy;|track\(")).count() == 0
