"""Score documents by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models are trained with the same vocabulary and smoothing: a target model on the target
documents and a background model on the whole corpus. A document's score is its mean token loss
under the target model minus that under the background model, so lower means closer to the target.

Bigram counts grow with the corpus, so they are neither pruned nor broadcast. Documents are encoded
in blocks; each block sends its distinct bigrams and their counts to the shards that own them, and
receives the global totals. A frequent bigram is thus shuffled once per block, not per occurrence.

The vocabulary also grows, so it and the per-word statistics are kept in DataFrames. Only the head
(the most frequent words) is broadcast; the rest are deduplicated per block and looked up by joins.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    posexplode,
)

from fleetlake.functions.columns import total
from fleetlake.llm.arrays import lengths_to_offsets, sum_lists
from fleetlake.llm.bigram_blocks import (
    Block,
    OwnCounts,
    compress,
    decompress,
    token_losses,
)
from fleetlake.llm.texts import (
    WORD_AND_PUNCTUATION_BYTE_CLASSES,
    Words,
    sanitize_text,
    iter_batch_slices,
)
from fleetlake.operators.joins import lookup_join
from fleetlake.operators.ordered import OrderedGroups, row_number
from fleetlake.plans.scratch import materialize, materialize_with_metrics

_BOUNDARY, _UNKNOWN, _FIRST_WORD = range(3)
# A slot is a block-local word index: head tokens come first, followed by the ``rare_words``.
_BLOCK_SCHEMA = """
    doc_ids array<bigint>, in_target array<boolean>, lengths array<bigint>, slots binary,
    rare_words array<bigint>
"""
_REQUEST_SCHEMA = "block bigint, shard bigint, gaps binary, counts binary"
_WORD_STAT_COLUMNS = (
    "target_uses",
    "background_uses",
    "target_followers",
    "background_followers",
)
_RESPONSE_SCHEMA = """
    block bigint, shard bigint, totals binary, token bigint, target_uses bigint,
    background_uses bigint, target_followers bigint, background_followers bigint
"""
_SCORE_SCHEMA = "doc_id bigint, n_tokens bigint, target_loss double, background_loss double, score double"


@dataclass(frozen=True)
class ModelSettings:
    min_uses: int = 2
    """Minimum count in the target for a word to enter the vocabulary, regardless of target size.
    Both models map all other words to a single unknown token."""
    discount: float = 0.7
    """Amount subtracted from each observed bigram count by interpolated absolute discounting."""
    block_bytes: int = 4 << 20
    shard_tokens: int = 1 << 20
    head_words: int = 1 << 16
    """Text bytes per block, tokens per shard, and the number of words broadcast instead of joined.
    These only control task size and do not affect scores."""


def cross_entropy_difference(
    docs: DataFrame, in_target: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Score every row of ``docs`` against the rows where ``in_target`` is true.

    Returns ``doc_id``, ``n_tokens``, ``target_loss`` and ``background_loss`` in bits per token, and
    ``score`` (target minus background loss). Scoring is leave-one-out: a document's own counts are
    excluded from both models so they cannot bias its score. Its duplicates still count and bias it
    toward whichever set they are in, so deduplicate first if that is not wanted.

    A token is a run of ASCII punctuation, a run of letters, digits and non-ASCII characters, or the
    end-of-text marker, the only token of a null or empty text. Duplicate rows are each counted and
    scored. With no target rows, the vocabulary is empty and the target model is uniform.
    """
    sc = docs.sparkSession.sparkContext
    corpus = docs.select(
        col("doc_id").cast("bigint"),
        sanitize_text("text").alias("text"),
        coalesce(in_target, lit(False)).alias("in_target"),
    )
    vocabulary, vocab_size = _build_vocabulary(corpus.where("in_target"), settings)
    head_size = min(vocab_size, _FIRST_WORD + settings.head_words)
    in_head = col("token") < head_size
    head_hashes = (
        vocabulary.where(in_head).toArrow().sort_by("token")["word"].to_numpy()
    )
    encoded = corpus.mapInArrow(
        _make_encoder(sc.broadcast(head_hashes), settings), _BLOCK_SCHEMA
    )
    blocks, metrics = materialize_with_metrics(
        encoded.withColumn("block", monotonically_increasing_id()),
        tokens=total(
            aggregate("lengths", lit(0).cast("bigint"), lambda acc, x: acc + x)
        ),
    )
    num_shards = max(1, math.ceil(metrics["tokens"] / settings.shard_tokens))
    rare_words = blocks.select("block", posexplode("rare_words").alias("place", "word"))
    rare_tokens = materialize(
        lookup_join(rare_words, vocabulary.where(~in_head), ["word"], "inner").select(
            "block", (col("place") + head_size).alias("slot"), "token"
        )
    )
    responses = materialize(
        blocks.drop("doc_ids", "rare_words")
        .groupBy("block")
        .cogroup(rare_tokens.groupBy("block"))
        .applyInArrow(
            _make_request_builder(head_size, vocab_size, num_shards), _REQUEST_SCHEMA
        )
        .groupBy("shard")
        .applyInArrow(_make_shard_counter(vocab_size), _RESPONSE_SCHEMA)
    )
    word_stats, total_tokens = _compute_word_stats(responses)
    head_stats = _build_stats_matrix(
        word_stats.where(in_head).toArrow(), "token", head_size
    )
    rare_stats = lookup_join(
        rare_tokens, word_stats.where(~in_head), ["token"], "inner"
    )
    totals = responses.where("block IS NOT NULL").select("block", "shard", "totals")
    score_block = _make_block_scorer(
        sc.broadcast(head_stats),
        total_tokens,
        vocab_size,
        num_shards,
        settings.discount,
    )
    return (
        blocks.drop("rare_words")
        .groupBy("block")
        .cogroup(
            totals.unionByName(rare_stats, allowMissingColumns=True).groupBy("block")
        )
        .applyInArrow(score_block, _SCORE_SCHEMA)
    )


def _build_vocabulary(
    target_docs: DataFrame, settings: ModelSettings
) -> tuple[DataFrame, int]:
    """Return ``word`` hashes with ``token`` IDs, most frequent first, and the vocabulary size."""

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"]
            hashes = [
                _token_hashes(texts[row_slice])[0]
                for row_slice in iter_batch_slices(texts)
            ]
            batch_counts = pa.chunked_array(hashes, pa.int64()).value_counts()
            yield pa.record_batch(batch_counts.flatten(), ["word", "uses"])

    partial_counts = target_docs.select("text").mapInArrow(
        count_words, "word bigint, uses bigint"
    )
    counts = partial_counts.groupBy("word").agg(F.sum("uses").alias("uses"))
    words = counts.where(col("uses") >= settings.min_uses).selectExpr(
        "word", "-uses AS rarity"
    )
    ranked = (
        OrderedGroups.of(words, [], ["rarity", "word"]).scan(rank=row_number()).rows
    )
    vocabulary, metrics = materialize_with_metrics(
        ranked.select("word", (col("rank") - 1 + _FIRST_WORD).alias("token")),
        words=count("*"),
    )
    vocab_size = _FIRST_WORD + metrics["words"]
    if vocab_size**2 > np.iinfo(np.int64).max:
        raise OverflowError(
            f"the bigrams of {vocab_size} words cannot be numbered in 64 bits"
        )
    return vocabulary, vocab_size


def _token_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = Words.of(texts, WORD_AND_PUNCTUATION_BYTE_CLASSES)
    return words.hashes().view(np.int64), words.bounds


def _make_encoder(head_hashes: Broadcast, settings: ModelSettings) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head_index = pd.Index(head_hashes.value)
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], settings.block_bytes):
                hashes, bounds = _token_hashes(batch["text"][row_slice])
                codes = head_index.get_indexer(hashes)
                is_rare = codes < 0
                rare_codes, rare_words = pd.factorize(hashes[is_rare])
                codes[is_rare] = len(head_index) + rare_codes
                yield pa.record_batch(
                    {
                        "doc_ids": _single_list_array(batch["doc_id"][row_slice]),
                        "in_target": _single_list_array(batch["in_target"][row_slice]),
                        "lengths": _single_list_array(np.diff(bounds) + 1),
                        "slots": [
                            compress(
                                np.insert(_FIRST_WORD + codes, bounds[1:], _BOUNDARY)
                            )
                        ],
                        "rare_words": _single_list_array(rare_words),
                    }
                )

    return encode


def _decode(
    encoded_block: pa.Table, rare_tokens: pa.Table, head_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode a block into slots and token IDs, mapping out-of-vocabulary words to ``_UNKNOWN``."""
    slots = decompress(encoded_block["slots"][0].as_py())
    slot_to_token = np.arange(slots.max() + 1)
    slot_to_token[head_size:] = _UNKNOWN
    slot_to_token[rare_tokens["slot"].to_numpy()] = rare_tokens["token"].to_numpy()
    tokens = slot_to_token[slots]
    return np.where(tokens == _UNKNOWN, _UNKNOWN, slots), tokens


def _make_request_builder(head_size: int, vocab_size: int, num_shards: int) -> Callable:
    def build_requests(encoded_block: pa.Table, rare_tokens: pa.Table) -> pa.Table:
        _, tokens = _decode(encoded_block, rare_tokens, head_size)
        block = Block.read(encoded_block, tokens, vocab_size, num_shards)
        target_counts = np.bincount(
            block.bigram_at[block.in_target], minlength=len(block.bigrams)
        )
        counts = np.array([target_counts, np.bincount(block.bigram_at)])
        shard_ids = np.flatnonzero(np.diff(block.shard_bounds))
        parts = [slice(*block.shard_bounds[shard : shard + 2]) for shard in shard_ids]
        return pa.table(
            {
                "block": pa.repeat(encoded_block["block"][0], len(shard_ids)),
                "shard": shard_ids,
                "gaps": [
                    compress(np.diff(block.bigrams[part], prepend=0)) for part in parts
                ],
                "counts": [compress(counts[:, part].ravel()) for part in parts],
            }
        )

    return build_requests


def _make_shard_counter(vocab_size: int) -> Callable[[pa.Table], pa.Table]:
    def aggregate_counts(requests: pa.Table) -> pa.Table:
        """Return one row of ``totals`` per request and one row of stats per leading ``token``."""
        requested = [
            np.cumsum(decompress(deltas)) for deltas in requests["gaps"].to_pylist()
        ]
        codes, bigrams = pd.factorize(np.concatenate(requested))
        totals = _sum_by_group(codes, _unpack_model_counts(requests["counts"]))
        request_totals = np.split(
            totals[:, codes],
            lengths_to_offsets(list(map(len, requested)))[1:-1],
            axis=1,
        )
        responses = requests.select(["block", "shard"]).append_column(
            "totals", pa.array([compress(part.ravel()) for part in request_totals])
        )
        context_codes, context_tokens = pd.factorize(bigrams // vocab_size)
        stats = _sum_by_group(context_codes, np.vstack([totals, totals > 0]))
        word_stats = pa.table(
            {"token": context_tokens, **dict(zip(_WORD_STAT_COLUMNS, stats))}
        )
        return pa.concat_tables([responses, word_stats], promote_options="default")

    return aggregate_counts


def _compute_word_stats(responses: DataFrame) -> tuple[DataFrame, np.ndarray]:
    """Aggregate each token's occurrence count and distinct successor count for both models.

    Also returns the total token count of each model.
    """
    sums = (F.sum(name).alias(name) for name in _WORD_STAT_COLUMNS)
    word_stats, metrics = materialize_with_metrics(
        responses.where("token IS NOT NULL").groupBy("token").agg(*sums),
        target=total("target_uses"),
        background=total("background_uses"),
    )
    return word_stats, np.array([metrics["target"], metrics["background"]])


def _build_stats_matrix(stats: pa.Table, index_col: str, length: int) -> np.ndarray:
    """Build a matrix with one row per word statistic and columns indexed by ``index_col``."""
    matrix = np.zeros((len(_WORD_STAT_COLUMNS), length), np.int64)
    matrix[:, stats[index_col].to_numpy()] = [
        stats[name].to_numpy() for name in _WORD_STAT_COLUMNS
    ]
    return matrix


def _make_block_scorer(
    head_stats: Broadcast,
    total_tokens: np.ndarray,
    vocab_size: int,
    num_shards: int,
    discount: float,
) -> Callable:
    def score_block(encoded_block: pa.Table, lookups: pa.Table) -> pa.Table:
        rare_stats, responses = (
            lookups.filter(lookups[name].is_valid()) for name in ("slot", "shard")
        )
        head_size = head_stats.value.shape[1]
        slots, tokens = _decode(encoded_block, rare_stats, head_size)
        block = Block.read(encoded_block, tokens, vocab_size, num_shards)
        word_stats = _build_stats_matrix(
            rare_stats, "slot", max(head_size, slots.max() + 1)
        )
        word_stats[:, :head_size] = head_stats.value
        unigram_counts, successor_counts = np.split(word_stats.take(slots, axis=1), 2)
        totals = _unpack_model_counts(responses.sort_by("shard")["totals"])
        own_counts = OwnCounts.of(block, vocab_size)
        bounds = lengths_to_offsets(block.lengths)
        target_loss, background_loss = (
            sum_lists(token_losses(block, own_counts, *model, discount), bounds)
            / block.lengths
            for model in zip(
                (block.in_target, True),
                totals,
                unigram_counts,
                successor_counts,
                total_tokens + vocab_size,
            )
        )
        return pa.table(
            {
                "doc_id": encoded_block["doc_ids"][0].values,
                "n_tokens": block.lengths,
                "target_loss": target_loss,
                "background_loss": background_loss,
                "score": target_loss - background_loss,
            }
        )

    return score_block


def _unpack_model_counts(packed: pa.ChunkedArray) -> np.ndarray:
    """Decompress and concatenate packed counts into one target row and one background row."""
    return np.hstack([decompress(part).reshape(2, -1) for part in packed.to_pylist()])


def _sum_by_group(group_ids: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return np.array([np.bincount(group_ids, row) for row in rows], np.int64)


def _single_list_array(values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays([0, len(values)], values)
