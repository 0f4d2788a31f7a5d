"""Bigram extraction and per-token bigram model losses for blocks of encoded documents."""

import math
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard

from fleetlake.llm.arrays import lengths_to_offsets, mix64


@dataclass(frozen=True)
class Block:
    """A block of tokenized documents, each terminated by the boundary token."""

    lengths: np.ndarray
    tokens: np.ndarray
    in_target: np.ndarray
    """For each token, whether its document belongs to the target corpus."""
    bigrams: np.ndarray
    shard_bounds: np.ndarray
    """Shard offsets into the distinct bigrams, sorted by shard then value (request/response order)."""
    bigram_at: np.ndarray
    """For each token, the index in ``bigrams`` of the bigram ending at that token."""

    @classmethod
    def read(
        cls, table: pa.Table, tokens: np.ndarray, vocab_size: int, n_shards: int
    ) -> "Block":
        lengths = table["lengths"][0].values.to_numpy()
        in_target = table["in_target"][0].values.to_numpy(zero_copy_only=False)
        codes, bigrams = pd.factorize(np.roll(tokens, 1) * vocab_size + tokens)
        shard_ids = mix64(bigrams.view(np.uint64)) % np.uint64(n_shards)
        shard_ids = shard_ids.astype(np.min_scalar_type(n_shards))
        order = np.argsort(bigrams)
        order = order[np.argsort(shard_ids[order], kind="stable")]
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        shard_offsets = lengths_to_offsets(np.bincount(shard_ids))
        in_target = np.repeat(in_target, lengths)
        return cls(
            lengths,
            tokens,
            in_target,
            bigrams[order],
            shard_offsets,
            inverse_order[codes],
        )


@dataclass(frozen=True)
class OwnCounts:
    """For each token, its document's contribution to the model counts, for leave-one-out scoring."""

    bigram: np.ndarray
    word: np.ndarray
    context: np.ndarray
    tokens: np.ndarray
    context_group: np.ndarray
    """Group ID shared by tokens that follow the same word in the same document."""

    @classmethod
    def of(cls, block: Block, vocab_size: int) -> "OwnCounts":
        doc_indices = np.repeat(np.arange(len(block.lengths)), block.lengths)
        bigram_group, _ = pd.factorize(
            doc_indices * len(block.bigrams) + block.bigram_at
        )
        word_group, _ = pd.factorize(doc_indices * vocab_size + block.tokens)
        # Each document wraps around: its final boundary token is the context of its first word.
        offsets = lengths_to_offsets(block.lengths)
        context_group = np.roll(word_group, 1)
        context_group[offsets[:-1]] = word_group[offsets[1:] - 1]
        word_counts = np.bincount(word_group)
        bigram_counts = np.bincount(bigram_group)[bigram_group]
        doc_lengths = block.lengths[doc_indices]
        return cls(
            bigram_counts,
            word_counts[word_group],
            word_counts[context_group],
            doc_lengths,
            context_group,
        )


def token_losses(
    block: Block,
    doc_counts: OwnCounts,
    in_training: np.ndarray | bool,
    bigram_totals: np.ndarray,
    word_counts: np.ndarray,
    successor_counts: np.ndarray,
    smoothed_total: int,
    discount: float,
) -> np.ndarray:
    """Compute per-token loss in bits under a discounted bigram model with add-one unigram backoff.

    ``word_counts`` and ``successor_counts`` give each token's word frequency and number of distinct
    successors. ``smoothed_total`` is the total token count plus the vocabulary size.
    """
    bigram_counts = bigram_totals[block.bigram_at] - doc_counts.bigram * in_training
    context_counts = np.roll(word_counts, 1) - doc_counts.context * in_training
    only_in_doc = (bigram_counts == 0) & in_training
    doc_successors = np.bincount(
        doc_counts.context_group, only_in_doc / doc_counts.bigram
    )[doc_counts.context_group]
    p_unigram = (word_counts - doc_counts.word * in_training + 1) / (
        smoothed_total - doc_counts.tokens * in_training
    )
    backoff_mass = discount * (np.roll(successor_counts, 1) - doc_successors)
    p_bigram = (
        np.maximum(bigram_counts - discount, 0) + backoff_mass * p_unigram
    ) / np.maximum(context_counts, 1)
    return -np.log2(np.where(context_counts > 0, p_bigram, p_unigram))


def compress(values: np.ndarray) -> bytes:
    """Compress non-negative integers with Zstandard after splitting them into byte planes."""
    byte_width = max(1, math.ceil(int(values.max()).bit_length() / 8))
    planes = values.astype("<i8").view(np.uint8).reshape(-1, 8)[:, :byte_width].T
    return bytes([byte_width]) + zstandard.compress(planes.tobytes(), 1)


def decompress(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data[1:]), np.uint8).reshape(
        data[0], -1
    )
    return sum(
        plane.astype(np.int64) << 8 * byte_index
        for byte_index, plane in enumerate(planes)
    )
