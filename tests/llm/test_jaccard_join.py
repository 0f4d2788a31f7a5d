"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pyarrow as pa
import pytest

from fleetlake.llm import jaccard_join
from fleetlake.llm.jaccard_join import (
    JoinSettings,
    keep_one_per_class,
    similarity_classes,
)
from fleetlake.llm.ngram_sets import sketch_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_words,
    plain_words,
    prose,
    with_colliding_columns,
)
from tests.records import make_df, collect_sorted


def brute_force_clusters(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    def extract_ngrams(text: str | None) -> set:
        words = plain_words((text or "").lower())
        return set(zip(*(words[i:] for i in range(5)))) or {tuple(words) or text or ""}

    def is_similar(a: set, b: set) -> bool:
        intersection_size = len(a & b)
        return 5 * intersection_size >= 4 * (len(a) + len(b) - intersection_size)

    ngrams = {doc_id: extract_ngrams(text) for doc_id, text in texts.items()}
    neighbours = {
        a: [b for b in ngrams if a != b and is_similar(ngrams[a], ngrams[b])]
        for a in ngrams
    }
    cluster_ids = {}
    for root_id in sorted(ngrams):
        queue = [root_id]
        for doc_id in queue:
            if doc_id not in cluster_ids:
                cluster_ids[doc_id] = root_id
                queue += neighbours[doc_id]
    return [
        (doc_id, cluster_ids[doc_id], len(neighbours[doc_id]))
        for doc_id in sorted(ngrams)
    ]


def replace_random_words(words: list[str], num_edits: int, seed: int) -> str:
    positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"edit{seed}" if i in positions else word for i, word in enumerate(words)
    )


def make_varied_texts() -> list[str | None]:
    chain_words, cluster_words, long_doc_words = (
        generate_words(size, size) for size in (700, 150, 30_000)
    )
    distinct_words = [f"w{i}" for i in range(105)]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "two, words!",
        # Sliding windows form a chain in which only adjacent texts are similar.
        *(" ".join(chain_words[start : start + 100]) for start in range(0, 600, 8)),
        # Sets of 80, 100 and 101 n-grams: exactly at the threshold, and just below it.
        *(" ".join(distinct_words[:size]) for size in (84, 104, 105)),
        *(replace_random_words(cluster_words, seed % 5, seed) for seed in range(120)),
        *(
            replace_random_words(long_doc_words, num_edits, num_edits)
            for num_edits in (0, 100, 3000)
        ),
        *(prose(60, seed=7) + prose(10 + seed, seed) for seed in range(30)),
    ]


@pytest.mark.parametrize("cell_nodes", [256, 7])
def test_clusters_and_edge_counts_match_brute_force(spark, crowded_spark, cell_nodes):
    texts = make_varied_texts()
    docs = documents(spark if cell_nodes == 256 else crowded_spark, texts)
    docs = with_colliding_columns(docs, "class_id", "digest", "text_hash", "keys")
    result_df = similarity_classes(docs, JoinSettings(cell_nodes=cell_nodes))
    assert collect_sorted(result_df) == brute_force_clusters(dict(enumerate(texts)))


def test_deduplication_keeps_lowest_id_per_cluster(crowded_spark):
    texts = make_varied_texts()
    deduplicated_df = keep_one_per_class(
        documents(crowded_spark, texts), JoinSettings(cell_nodes=7)
    )
    representative_ids = {
        class_id for _, class_id, _ in brute_force_clusters(dict(enumerate(texts)))
    }
    assert collect_sorted(deduplicated_df, "doc_id") == sorted(zip(representative_ids))


def make_cluster_and_outliers() -> tuple[list[str], list[str]]:
    words = [f"w{i}" for i in range(104)]
    cluster = [" ".join([*words, f"end{i}"]) for i in range(600)]
    # The first outlier matches only text 599, sharing 101 of 126 n-grams; the second matches none.
    return cluster, [
        " ".join([cluster[-1], *generate_words(size, size)]) for size in (25, 26)
    ]


@pytest.fixture
def seats_taken(monkeypatch) -> list[int]:
    """Record the number of rows each join in the test assigns to its tiles."""
    assign_tiles, row_counts = jaccard_join._seats, []

    def assign_tiles_spy(*args):
        assignments_df = assign_tiles(*args)
        row_counts.append(assignments_df.count())
        return assignments_df

    monkeypatch.setattr(jaccard_join, "_seats", assign_tiles_spy)
    return row_counts


def test_counts_dense_cluster_edges_without_full_self_join(spark, seats_taken):
    cluster, outliers = make_cluster_and_outliers()
    texts = cluster + outliers + cluster[:3] * 2
    result_df = similarity_classes(documents(spark, texts), JoinSettings(cell_nodes=10))
    assert collect_sorted(result_df) == brute_force_clusters(dict(enumerate(texts)))
    assert sum(seats_taken) < 2 * len(cluster)


def test_similarity_is_not_assumed_to_be_transitive(spark):
    words = [f"w{i}" for i in range(150)]
    texts = [replace_random_words(words, seed % 4, seed) for seed in range(160)]
    expected = brute_force_clusters(dict(enumerate(texts)))
    assert expected[0] == (0, 0, 159) and min(degree for _, _, degree in expected) < 80
    result_df = similarity_classes(documents(spark, texts), JoinSettings(cell_nodes=9))
    assert collect_sorted(result_df) == expected


def test_deduplicates_dense_cluster_without_full_self_join(spark, seats_taken):
    cluster, outliers = make_cluster_and_outliers()
    deduplicated_df = keep_one_per_class(
        documents(spark, cluster + outliers), JoinSettings(cell_nodes=10)
    )
    assert collect_sorted(deduplicated_df, "doc_id") == [(0,), (601,)]
    assert sum(seats_taken) < 2 * len(cluster)


def test_keeps_one_row_per_cluster_with_duplicate_or_null_ids(spark):
    first, second, third = (prose(100, seed) for seed in range(3))
    rows = [(5, first), (3, first + " more"), (None, first)]
    rows += [(7, second), (7, second), (None, third)]
    docs = with_colliding_columns(
        make_df(spark, "doc_id bigint, text string", rows), "text_hash"
    )
    expected = [
        (None, third, "extra"),
        (3, first + " more", "extra"),
        (7, second, "extra"),
    ]
    assert collect_sorted(keep_one_per_class(docs)) == expected


def test_empty_input_produces_no_clusters(spark):
    assert keep_one_per_class(documents(spark, [])).count() == 0


@pytest.mark.parametrize("threshold, recall", [(0.8, 0.9999), (0.5, 0.9), (0.95, 0.99)])
def test_banding_maximizes_rows_per_band_for_target_recall(threshold, recall):
    settings = JoinSettings(threshold=threshold, recall=recall)
    bands, rows = settings.banding()
    assert (
        bands * rows <= settings.max_hashes
        and 1 - (1 - threshold**rows) ** bands >= recall
    )
    assert (
        1 - (1 - threshold ** (rows + 1)) ** (settings.max_hashes // (rows + 1))
        < recall
    )


def test_banding_rejects_unreachable_recall():
    with pytest.raises(ValueError, match="cannot reach"):
        JoinSettings(threshold=0.1, max_hashes=8).banding()


def test_band_collision_rate_at_threshold_matches_theory():
    settings, num_pairs = JoinSettings(), 2000
    bands, rows = settings.banding()
    word_lists = [[f"w{pair}x{i}" for i in range(104)] for pair in range(num_pairs)]
    texts = pa.array(
        [" ".join(words[:size]) for words in word_lists for size in (84, 104)]
    )
    buckets = sketch_sets(5, bands, rows, texts).field("buckets").values.to_numpy()
    shorter, longer = buckets.reshape(num_pairs, 2, bands).transpose(1, 0, 2)
    assert (shorter == longer).mean() == pytest.approx(0.8**rows, abs=0.01)
    assert (shorter == longer).any(axis=1).mean() >= 0.999
