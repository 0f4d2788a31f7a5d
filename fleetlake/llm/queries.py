"""Queries that run the corpus operators on a directory of raw tables with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    octet_length,
    sha2,
    size,
)

from fleetlake.llm.cross_entropy import cross_entropy_difference
from fleetlake.llm.decontamination import find_contamination
from fleetlake.llm.frames import materialize_join_keys
from fleetlake.llm.html_text import extract_text
from fleetlake.llm.jaccard_join import similarity_classes
from fleetlake.llm.line_quality import fit_line_quality, score_line_quality
from fleetlake.llm.packing import pack_pieces
from fleetlake.llm.quality_rules import (
    BASE_SIGNALS,
    apply_quality_rules,
    compute_quality_signals,
)
from fleetlake.llm.sharding import assign_shards, shard_for_key
from fleetlake.llm.tables import BENCHMARK, DOCUMENTS, LABELS, PAGES
from fleetlake.llm.tokenization import tokenize_and_split, resolve_tokenizer_path
from fleetlake.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from fleetlake.llm.training import is_held_out

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3
NUM_SHARDS = 24
TOKENIZER_FILENAME = "byte_bpe_50k.json"
SEQUENCE_LENGTH = 2048
EOD_TOKEN_ID = 0


def host_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals, host verdict and ``kept`` flag."""
    signals_df = compute_quality_signals(
        DOCUMENTS.load(spark, data_dir).select("doc_id", "source", "text")
    )
    return apply_quality_rules(signals_df.drop("text")).select(
        "doc_id",
        *BASE_SIGNALS,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_verdict"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that are covered by a 10-gram from a benchmark item.

    ``items_sha256`` is the hash of the matching item ids, sorted as strings and joined by commas.
    """
    overlap_df = find_contamination(
        DOCUMENTS.load(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )
    return overlap_df.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def line_quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a line-level model trained without held-out labels."""
    docs = DOCUMENTS.load(spark, data_dir)
    model = fit_line_quality(docs, _load_training_labels(spark, data_dir, "quality"))
    return _select_predictions(score_line_quality(docs, model), QUALITY_THRESHOLD)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the corpus, excluding held-out labels."""
    docs = DOCUMENTS.load(spark, data_dir)
    return fit_toxicity(docs, _load_training_labels(spark, data_dir, "toxic"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of being toxic."""
    scored_df = score_toxicity(
        DOCUMENTS.load(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    return _select_predictions(scored_df, TOXICITY_THRESHOLD)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page."""
    return extract_text(PAGES.load(spark, data_dir)).select("page_id", "url", "text")


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = NUM_SHARDS
) -> DataFrame:
    """Return each document's shard and slot, and the shard it would map to if one were added.

    ``size`` is the text length in bytes plus 8 for the id. ``law`` records that sharding is by key.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    metadata_df = DOCUMENTS.load(spark, data_dir).select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("key").alias("law"),
    )
    return assign_shards(metadata_df, shards).withColumn(
        "grown_shard", shard_for_key("doc_id", shards + 1)
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (word 5-gram Jaccard >= 0.8)."""
    return similarity_classes(DOCUMENTS.load(spark, data_dir))


def packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return each document piece's sequence and offset, with a checksum instead of token ids."""
    tokenizer_path = resolve_tokenizer_path(TOKENIZER_FILENAME, tokenizer_dir)
    pieces = tokenize_and_split(docs, tokenizer_path, SEQUENCE_LENGTH, EOD_TOKEN_ID)
    checksummed_df = pieces.withColumn("ids_crc32", crc32("tokens")).drop("tokens")
    return pack_pieces(checksummed_df, SEQUENCE_LENGTH)


def packed_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the ``packing_plan`` for all documents."""
    return packing_plan(DOCUMENTS.load(spark, data_dir), tokenizer_dir)


def target_likeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by cross-entropy difference against a target set.

    The target set is the documents labelled high quality and not labelled toxic. A lower ``score``
    means the document is more similar to it.
    """
    target_labels = LABELS.load(spark, data_dir).where(
        "quality = 1 AND toxic IS DISTINCT FROM 1"
    )
    target_ids = materialize_join_keys(
        target_labels.select(col("doc_id").alias("target_id")).distinct()
    )
    docs = DOCUMENTS.load(spark, data_dir).join(
        target_ids, expr("doc_id = target_id"), "left"
    )
    return cross_entropy_difference(docs, in_target=col("target_id").isNotNull())


def _load_training_labels(
    spark: SparkSession, data_dir: str, label_column: str
) -> DataFrame:
    labels = LABELS.load(spark, data_dir).where(~is_held_out())
    return labels.select("doc_id", col(label_column).alias("label"))


def _select_predictions(scored_df: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return scored_df.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted
    )
