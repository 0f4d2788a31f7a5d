"""Text processing with NumPy: size-bounded batching and vectorized word splitting."""

import string
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from fleetlake.functions.columns import ColumnOrName
from fleetlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    enumerate_lists,
    mix64,
    run_offsets,
    sum_lists,
)

BATCH_BYTES = 1 << 20
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)


def build_byte_class_table(*byte_classes: bytes) -> bytes:
    """Build a ``bytes.translate`` table mapping bytes to 1-based class ids, or 0 if unlisted."""
    class_ids = {
        byte: class_id
        for class_id, members in enumerate(byte_classes, 1)
        for byte in members
    }
    return bytes(class_ids.get(byte, 0) for byte in range(256))


_WORD_BYTES = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

WORD_BYTE_CLASSES = build_byte_class_table(_WORD_BYTES)
"""Split words on any non-alphanumeric ASCII character."""
WORD_AND_PUNCTUATION_BYTE_CLASSES = build_byte_class_table(
    _WORD_BYTES, string.punctuation.encode()
)
"""Like ``WORD_BYTE_CLASSES``, but a run of ASCII punctuation also counts as a word."""
NON_WHITESPACE_BYTE_CLASSES = build_byte_class_table(
    bytes(set(range(256)) - set(string.whitespace.encode()))
)
"""Split words on ASCII whitespace only."""


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, indexed consecutively across the batch."""

    data: bytes
    """The concatenated UTF-8 texts, each followed by a newline."""
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    """Byte offsets into ``data``: the start of each text, and the start and end of each word."""
    bounds: np.ndarray
    """The index of each text's first word, followed by the total word count."""

    @classmethod
    def of(cls, texts: pa.Array, class_table: bytes = WORD_BYTE_CLASSES) -> "Words":
        """Split texts into words: maximal byte runs of one nonzero class. Texts must be non-null."""
        encoded = texts.cast(pa.large_binary()).to_pylist()
        data = b"\n".join([*encoded, b""])
        class_ids = np.frombuffer(data.translate(class_table), np.uint8)
        offsets = run_offsets(class_ids)
        word_runs = np.flatnonzero(class_ids[offsets[:-1]])
        starts = offsets[word_runs]
        text_offsets = lengths_to_offsets([len(text) + 1 for text in encoded])
        return cls(
            data,
            text_offsets[:-1],
            starts,
            offsets[word_runs + 1],
            starts.searchsorted(text_offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.text_starts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across processes."""
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.column_stack([self.starts, self.ends]), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_separators = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_separators.take(np.arange(0, len(offsets) - 1, 2))


def hash_spans(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range, reading eight bytes at a time."""
    uint64_view = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    lengths = ends - starts
    chunk_counts = (lengths + 7) >> 3
    span_indices, chunk_indices = enumerate_lists(chunk_counts)
    offsets = starts[span_indices] + 8 * chunk_indices
    chunks = (
        uint64_view[offsets]
        & _LOW_BYTE_MASKS[np.minimum(ends[span_indices] - offsets, 8)]
    )
    sums = sum_lists(
        mix64(chunks + chunk_indices.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(chunk_counts),
        np.uint64,
    )
    return mix64(sums + lengths.view(np.uint64))


def sanitize_text(column: ColumnOrName) -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def iter_batch_slices(texts: pa.Array, size: int = BATCH_BYTES) -> Iterator[slice]:
    """Yield row slices of about ``size`` bytes of text. Individual texts are never split."""
    byte_offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + 1)[:-1]
    return (
        slice(*bounds)
        for bounds in pairwise(run_offsets(byte_offsets // size).tolist())
    )


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    text: ColumnOrName,
    *extra_columns: ColumnOrName
) -> Column:
    """Apply ``func(texts, *extra_columns)`` as an Arrow UDF.

    The function receives about a megabyte of text per call, so its memory use is independent of
    the session's batch settings. Only the given columns are transferred out of the JVM.
    """

    def apply_in_batches(*columns: pa.Array) -> pa.Array:
        results = [
            func(*(column[row_slice] for column in columns))
            for row_slice in iter_batch_slices(columns[0])
        ]
        return pa.concat_arrays(results)

    return arrow_udf(apply_in_batches, return_type)(sanitize_text(text), *extra_columns)
