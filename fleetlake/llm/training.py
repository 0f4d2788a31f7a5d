"""Sampling of labelled documents for classifier training."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, crc32, octet_length, xxhash64

from fleetlake.llm.texts import sanitize_text
from fleetlake.operators.best_rows import top_n_per_key
from fleetlake.plans.scratch import materialize

NUM_FOLDS = 4
HELD_OUT_FOLD = 2


@dataclass(frozen=True)
class SampleLimit:
    """Maximum size of a training sample, regardless of how many documents are labelled."""

    documents: int
    text_bytes: int


def is_held_out() -> Column:
    """Return whether ``doc_id`` is in the evaluation fold (a quarter of ids); false for null."""
    fold = crc32(col("doc_id").cast("string").cast("binary")) % NUM_FOLDS
    return fold.eqNullSafe(HELD_OUT_FOLD)


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, limit: SampleLimit
) -> DataFrame:
    """Sample whole texts and their labels in ``doc_id`` hash order, up to ``limit``.

    ``labels`` has ``doc_id`` and ``label``. Labels other than 0 and 1, ids with conflicting labels
    and ids without a document are ignored. Documents are deduplicated by id, keeping the text that
    sorts first. Returns ``draw`` (a reproducible random sort key), ``label`` and ``text``.
    """
    consistent_labels = (
        labels.where(col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("greatest"))
        .where("label = greatest")
    )
    sampled_ids = (
        consistent_labels.join(docs.select("doc_id").distinct(), "doc_id")
        .select("doc_id", "label", xxhash64("doc_id").alias("draw"))
        .orderBy("draw")
        .limit(limit.documents)
    )
    text_bytes = octet_length("text")
    texts = docs.select("doc_id", sanitize_text("text").alias("text")).join(
        broadcast(sampled_ids), "doc_id"
    )
    sample = materialize(
        top_n_per_key(texts, ["draw"], ["text"]).select("draw", "label", "text")
    )
    sample = sample.where(text_bytes <= limit.text_bytes)
    # The global window and the broadcast hold one number per row, for at most ``limit.documents`` rows.
    within_limit = (
        sample.select("draw", text_bytes.alias("size"))
        .withColumn("total", F.sum("size").over(Window.orderBy("draw")))
        .where(col("total") <= limit.text_bytes)
    )
    return sample.join(broadcast(within_limit), "draw", "semi")
