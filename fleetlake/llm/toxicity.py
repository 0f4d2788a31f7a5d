"""Toxicity scoring with a sparse logistic regression, trained with FTRL-proximal.

The features of a text are its distinct lower-cased unigrams, bigrams and one-skip bigrams, hashed
into a fixed number of slots. Features are binary, so an insult is not diluted by the length of the
surrounding text. Each feature is scaled by its log-count ratio in the training sample, as in Wang
and Manning, "Baselines and Bigrams" (2012), so that a rare insult is learned from a few examples
before the model attributes their labels to common words.

The optimizer follows McMahan et al., "Ad Click Prediction: a View from the Trenches" (2013): every
slot has its own learning rate, and L1 regularization sets all but a few weights to exactly zero.
Only the non-zero weights are stored and broadcast.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, log, when

from fleetlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    list_array,
    mix64,
    run_offsets,
    sum_lists,
)
from fleetlake.llm.texts import Words, map_texts
from fleetlake.llm.training import SampleLimit, sample_labelled_documents
from fleetlake.plans.metrics import compute_metrics

DEFAULT_SAMPLE = SampleLimit(documents=12_000, text_bytes=48 << 20)
_PAIR_DISTANCES = (1, 2)


@dataclass(frozen=True)
class FtrlSettings:
    slot_bits: int = 22
    """Unigrams hash into the first ``2 ** slot_bits`` slots, bigrams into the next as many."""
    pair_value: float = 0.25
    """Feature value of a bigram. Unigrams have value 1, so bigrams need more evidence."""
    prior_examples: float = 4.0
    """Additive smoothing: the pseudo-count of average-toxicity texts added to each slot."""
    alpha: float = 1.0
    beta: float = 1.5
    """A slot's learning rate is ``alpha / (beta + norm of its gradients so far)``."""
    l1: float = 3.0
    l2: float = 0.0
    epochs: int = 5

    def values(self, slots: np.ndarray) -> np.ndarray:
        return np.where(slots >> self.slot_bits, self.pair_value, 1.0)


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse log-odds weights by feature slot, with at most ``2 ** (slot_bits + 1)`` entries."""

    slot_bits: int
    bias: float
    slots: np.ndarray
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    limit: SampleLimit = DEFAULT_SAMPLE,
    settings: FtrlSettings = FtrlSettings(),
) -> ToxicityModel:
    """Train on a sample, capped by ``limit``, of documents whose ``label`` is 1 (toxic) or 0.

    Sampling, feature hashing and feature selection run on the executors. The sequential updates
    then run on the driver. If the sample has no toxic example, the model scores everything 0.
    """
    sample = sample_labelled_documents(docs, labels, limit)
    slots, scales = _select_informative_slots(sample, settings)
    slot_indices = map_texts(
        partial(_find_slot_indices, slots, settings.slot_bits), "array<int>", "text"
    )
    table = sample.select("draw", "label", slot_indices.alias("places")).toArrow()
    order = np.argsort(table["draw"].to_numpy())
    examples = [table["places"][row].values.to_numpy() for row in order]
    return fit_ftrl_proximal(
        slots, examples, table["label"].to_numpy()[order], settings, scales
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``score``, the probability that the whole ``text`` is toxic.

    Rows are scored independently, including duplicates, without a shuffle. A null or empty text
    is scored from the bias alone.
    """
    slot_bits, bias = model.slot_bits, model.bias
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.slots, model.weights)
    )

    def score(texts: pa.Array) -> pa.Array:
        slots, weights = broadcast_model.value
        indices = _find_slot_indices(slots, slot_bits, texts)
        log_odds = sum_lists(
            weights[indices.values.to_numpy()], indices.offsets.to_numpy()
        )
        return pa.array(_sigmoid(bias + log_odds))

    return docs.withColumn("score", map_texts(score, "double", "text"))


def _extract_feature_slots(texts: pa.Array, slot_bits: int) -> pa.ListArray:
    """Return the distinct feature slots of each text in ascending order."""
    words = Words.of(pc.utf8_lower(texts))
    hashes = words.hashes()
    text_keys = words.owners() << 32

    def to_slots(feature_hashes: np.ndarray) -> np.ndarray:
        return (feature_hashes >> np.uint64(64 - slot_bits)).view(np.int64)

    keys = [text_keys | to_slots(hashes)]
    for distance in _PAIR_DISTANCES:
        pair_hashes = mix64(
            hashes[:-distance] * GOLDEN_GAMMA + hashes[distance:] + np.uint64(distance)
        )
        is_same_text = text_keys[:-distance] == text_keys[distance:]
        keys.append(
            (text_keys[distance:] | 1 << slot_bits | to_slots(pair_hashes))[
                is_same_text
            ]
        )
    sorted_keys = np.sort(np.concatenate(keys))
    distinct_keys = sorted_keys[run_offsets(sorted_keys)[:-1]]
    offsets = distinct_keys.searchsorted(np.arange(len(texts) + 1) << 32)
    return list_array(distinct_keys.astype(np.int32), offsets)


def _find_slot_indices(
    slots: np.ndarray, slot_bits: int, texts: pa.Array
) -> pa.ListArray:
    """Return each text's features as indices into ``slots``, dropping those not found there."""
    text_slots = _extract_feature_slots(texts, slot_bits)
    indices = pc.index_in(text_slots.values, pa.array(slots))
    match_offsets = lengths_to_offsets(
        indices.is_valid().to_numpy(zero_copy_only=False)
    )
    return list_array(indices.drop_null(), match_offsets[text_slots.offsets.to_numpy()])


def _select_informative_slots(
    sample: DataFrame, settings: FtrlSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted slots that raise the odds of toxicity, and their log-count ratios.

    A slot is selected only if its feature values sum to more than 1, the value of one unigram.
    """
    totals = compute_metrics(
        sample, texts=count("*"), toxic=count_if(col("label") == 1)
    )
    toxic_rate = (totals["toxic"] + 0.5) / (totals["texts"] + 1)
    text_slots = map_texts(
        partial(_extract_feature_slots, slot_bits=settings.slot_bits),
        "array<int>",
        "text",
    )
    counts = (
        sample.select("label", explode(text_slots).alias("slot"))
        .groupBy("slot")
        .agg(count("*").alias("texts"), F.sum("label").alias("toxic"))
    )
    num_texts = col("texts")
    num_toxic = col("toxic")
    prior = settings.prior_examples
    scale = log(
        (num_toxic / toxic_rate + prior)
        / ((num_texts - num_toxic) / (1 - toxic_rate) + prior)
    )
    value = when(col("slot") < 1 << settings.slot_bits, 1.0).otherwise(
        settings.pair_value
    )
    selected = counts.where((num_texts * value > 1) & (scale > 0)).select(
        "slot", scale.alias("scale")
    )
    table = selected.toArrow().sort_by("slot")
    return table["slot"].to_numpy(), table["scale"].to_numpy()


def fit_ftrl_proximal(
    slots: np.ndarray,
    examples: list[np.ndarray],
    labels: np.ndarray,
    settings: FtrlSettings,
    scales: np.ndarray | float = 1.0,
) -> ToxicityModel:
    """Train with FTRL-proximal on examples given as indices into ``slots``.

    ``scales`` multiply the feature values. The bias is an extra coordinate that is active in every
    example and exempt from the L1 penalty.
    """
    if not labels.any():
        return ToxicityModel(
            settings.slot_bits, -np.inf, np.zeros(0, np.int32), np.zeros(0)
        )
    values = np.append(settings.values(slots) * scales, 1.0)
    linear_terms, grad_norms = np.zeros((2, len(values)))

    def compute_weights(linear: np.ndarray, norm: np.ndarray) -> np.ndarray:
        thresholded = linear - linear.clip(-settings.l1, settings.l1)
        thresholded[-1] = linear[-1]
        return -thresholded / ((settings.beta + norm) / settings.alpha + settings.l2)

    rng = np.random.RandomState(0)
    for _ in range(settings.epochs):
        for row in rng.permutation(len(examples)):
            active = np.append(examples[row], len(slots))
            linear, norm, value = (
                linear_terms[active],
                grad_norms[active],
                values[active],
            )
            weights = compute_weights(linear, norm)
            gradient = (_sigmoid(weights @ value) - labels[row]) * value
            grad_norms[active] = new_norm = np.sqrt(norm * norm + gradient * gradient)
            linear_terms[active] = (
                linear + gradient - (new_norm - norm) / settings.alpha * weights
            )

    log_odds = compute_weights(linear_terms, grad_norms) * values
    nonzero = np.flatnonzero(log_odds[:-1])
    return ToxicityModel(
        settings.slot_bits, float(log_odds[-1]), slots[nonzero], log_odds[nonzero]
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -log_odds))
