"""Score document quality with a conditional random field that labels each line good or bad.

Each line is classified from its own and its neighbours' surface features (length, case, symbols,
repetition), so the model needs no vocabulary and works for any whitespace-delimited language. A
document's score is the expected fraction of its characters that are in good lines.
"""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode, xxhash64

from fleetlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    enumerate_lists,
    list_array,
    mix64,
    struct_array,
    sum_lists,
)
from fleetlake.llm.chain_crf import ChainCrf, fit_chain_crf
from fleetlake.llm.frames import with_struct_fields
from fleetlake.llm.texts import (
    NON_WHITESPACE_BYTE_CLASSES,
    Words,
    build_byte_class_table,
    map_texts,
)
from fleetlake.llm.training import SampleLimit, sample_labelled_documents

DEFAULT_SAMPLE = SampleLimit(documents=5_000, text_bytes=32 << 20)
FEATURE_COUNT = 12

_RUN_LINES = 16
_RUNS_PER_CHAIN = 3
_SHORT_WORD_BYTES = 3
_PROSE_PUNCTUATION = b".,;:'\"()-?"
_UPPER, _DIGIT, _MARK, _SYMBOL, _CONTINUATION = range(1, 6)
_BYTE_CLASSES = build_byte_class_table(
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    _PROSE_PUNCTUATION,
    string.punctuation.encode().translate(None, _PROSE_PUNCTUATION),
    bytes(range(0x80, 0xC0)),
)
_SCORE_SCHEMA = "struct<score double, line_scores array<double>>"


@dataclass(frozen=True)
class _LineBatch:
    """Features of the non-blank lines in a batch of texts."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def fit_line_quality(
    docs: DataFrame,
    labels: DataFrame,
    sample_limit: SampleLimit = DEFAULT_SAMPLE,
    max_lines: int = 128_000,
    l2: float = 1.0,
    iterations: int = 60,
) -> ChainCrf:
    """Fit the model on documents whose ``label`` is 1 (good) or 0 (bad), up to ``sample_limit``.

    Lines inherit their document's label, so a single document has no label transitions. Documents
    are therefore split into chunks of lines, and chunks from different documents are concatenated
    so that the model also sees transitions between good and bad text. Features are computed on the
    executors, and at most ``max_lines`` lines are passed to the optimiser. With no training lines,
    the model predicts a probability of 0.5 for every line.
    """
    chunks = map_texts(_extract_feature_chunks, "array<array<double>>", "text")
    sample = (
        sample_labelled_documents(docs, labels, sample_limit)
        .select("draw", "label", posexplode(chunks).alias("run", "features"))
        .orderBy(xxhash64("draw", "run"))
        .limit(max_lines // _RUN_LINES)
        .toArrow()
    )
    if not sample.num_rows:
        zeros = np.zeros(FEATURE_COUNT)
        return ChainCrf(zeros, zeros + 1, np.zeros((FEATURE_COUNT, 3)), 0.0, 0.0)
    features = sample["features"].combine_chunks()
    chunk_index, line_index = enumerate_lists(
        features.value_lengths().to_numpy() // FEATURE_COUNT
    )
    return fit_chain_crf(
        features.flatten().to_numpy().reshape(-1, FEATURE_COUNT),
        labels=sample["label"].to_numpy()[chunk_index].astype(float),
        opens=(line_index == 0) & (chunk_index % _RUNS_PER_CHAIN == 0),
        l2=l2,
        iterations=iterations,
    )


def score_line_quality(docs: DataFrame, model: ChainCrf) -> DataFrame:
    """Add or replace the ``line_scores`` and ``score`` columns, computed from the full ``text``.

    ``line_scores`` holds the probability that each non-blank line is good. ``score`` is their mean
    weighted by character count, or 0 for null, empty or blank text. Each row, including
    duplicates, is scored independently, without a shuffle.
    """
    return with_struct_fields(
        docs, map_texts(partial(_score_batch, model), _SCORE_SCHEMA, "text")
    )


def _score_batch(model: ChainCrf, texts: pa.Array) -> pa.Array:
    lines = _extract_line_features(texts)
    _, line_index = enumerate_lists(np.diff(lines.bounds))
    line_scores = model.marginals(lines.features, opens=line_index == 0)
    char_counts = np.maximum(sum_lists(lines.lengths, lines.bounds), 1)
    score = sum_lists(line_scores * lines.lengths, lines.bounds) / char_counts
    return struct_array(
        score=score.clip(0, 1), line_scores=list_array(line_scores, lines.bounds)
    )


def _extract_feature_chunks(texts: pa.Array) -> pa.Array:
    """Return each text's line features as flattened chunks of up to ``_RUN_LINES`` lines."""
    lines = _extract_line_features(texts)
    _, line_index = enumerate_lists(np.diff(lines.bounds))
    chunk_starts = np.flatnonzero(line_index % _RUN_LINES == 0)
    chunks = list_array(
        lines.features.ravel(), np.append(chunk_starts, len(line_index)) * FEATURE_COUNT
    )
    return list_array(chunks, chunk_starts.searchsorted(lines.bounds))


def _extract_line_features(texts: pa.Array) -> _LineBatch:
    words = Words.of(texts, NON_WHITESPACE_BYTE_CLASSES)
    data = np.frombuffer(words.data, np.uint8)
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASSES), np.uint8)
    words_per_line = np.diff(
        words.starts.searchsorted(np.flatnonzero(data == 10)), prepend=0
    )
    n_words = words_per_line[words_per_line > 0]
    line_offsets = lengths_to_offsets(n_words)
    first_words = line_offsets[:-1]
    last_words = line_offsets[1:] - 1
    byte_offsets = np.append(words.starts[first_words], len(data))

    def count_bytes(byte_class: int) -> np.ndarray:
        return np.diff(
            np.flatnonzero(byte_classes == byte_class).searchsorted(byte_offsets)
        )

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_lists(mask, line_offsets) / n_words

    word_bytes = words.ends - words.starts
    lengths = sum_lists(word_bytes, line_offsets) - count_bytes(_CONTINUATION)
    # Salt word hashes with the text index so that duplicates are only detected within a text.
    hashes = mix64(words.hashes() + words.owners().view(np.uint64))
    previous_hashes = np.roll(hashes, 1)
    previous_hashes[first_words] = 0
    bigram_hashes = mix64(previous_hashes * GOLDEN_GAMMA + hashes)
    features = [
        np.log(n_words).clip(max=6),
        np.log(lengths / n_words).clip(max=4),
        *(
            np.sqrt(count_bytes(byte_class) / lengths)
            for byte_class in (_UPPER, _DIGIT, _MARK, _SYMBOL)
        ),
        word_fraction(word_bytes <= _SHORT_WORD_BYTES),
        word_fraction(byte_classes[words.ends - 1] == _SYMBOL),
        word_fraction(hashes == previous_hashes),
        word_fraction(_is_duplicate(bigram_hashes)),
        byte_classes[words.starts[first_words]] == _UPPER,
        np.isin(data[words.ends[last_words] - 1], list(b".!?")),
    ]
    return _LineBatch(
        np.column_stack(features), lengths, first_words.searchsorted(words.bounds)
    )


def _is_duplicate(values: np.ndarray) -> np.ndarray:
    """Return a mask of the values that already occurred earlier in the array.

    Dictionary codes are assigned in order, so only a new value's code exceeds all earlier ones.
    """
    codes = pa.array(values).dictionary_encode().indices.to_numpy()
    return np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
