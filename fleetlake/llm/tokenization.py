"""Tokenize documents and split them into pieces that fit in a training sequence."""

import json
import os
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fleetlake.llm.arrays import lengths_to_offsets, enumerate_lists
from fleetlake.llm.texts import sanitize_text, iter_batch_slices

TOKEN_DTYPE = np.dtype("<u4")
"""The dtype of ids in ``tokens`` columns. Decode with ``np.frombuffer(tokens, TOKEN_DTYPE)``."""

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, tokens binary"
_BATCH_BYTES = 16 << 20
_TEXTS_PER_CALL = 256
_WORDS_PER_TEXT = 256


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each full ``text``, append ``end_id`` and split into pieces of up to ``max_tokens``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``tokens``. Every piece after a document's first has exactly ``max_tokens`` ids. Null or
    empty text yields only ``end_id``. Rows are processed independently, regardless of ``doc_id``.

    The tokenizer file, in ``tokenizers`` library format, is loaded on the driver and broadcast. The
    tokenizer adds no special tokens, but any that appear literally in the text get their ids.
    """
    tokenizer = Tokenizer.from_file(tokenizer_path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        (tokenizer, bytes_per_token(tokenizer))
    )
    end_token = np.array([end_id], TOKEN_DTYPE).tobytes()

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Disable tokenizer threading because Spark already runs one task per core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        for batch in batches:
            for row_slice in iter_batch_slices(batch["text"], _BATCH_BYTES):
                encoded = encode_texts(
                    batch["text"][row_slice], *tokenizer_broadcast.value
                )
                yield _build_pieces_batch(
                    batch["doc_id"][row_slice], encoded, end_token, max_tokens
                )

    texts = docs.select(
        docs["doc_id"].cast("bigint"), sanitize_text("text").alias("text")
    )
    return texts.mapInArrow(tokenize_partition, _PIECES_SCHEMA)


def _build_pieces_batch(
    doc_ids: pa.Array, encoded: list[bytes], end_token: bytes, max_tokens: int
) -> pa.RecordBatch:
    token_counts = np.array([len(ids) // TOKEN_DTYPE.itemsize + 1 for ids in encoded])
    doc_indices, piece_indices = enumerate_lists(-(-token_counts // max_tokens))
    stop = ((token_counts - 1) % max_tokens + 1)[
        doc_indices
    ] + piece_indices * max_tokens
    start = np.maximum(stop - max_tokens, 0)
    tokens = _array_from_buffer(
        end_token.join([*encoded, b""]),
        lengths_to_offsets(stop - start) * TOKEN_DTYPE.itemsize,
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": start,
            "length": stop - start,
            "tokens": tokens.cast(pa.binary()),
        }
    )


def encode_texts(
    texts: pa.Array, tokenizer: Tokenizer, token_byte_lengths: np.ndarray | None
) -> list[bytes]:
    """Return the serialized token ids of each text.

    Most words in a batch are duplicates. If the tokenizer never looks across word boundaries, each
    distinct word is tokenized only once, which yields the same ids several times faster.
    """
    if token_byte_lengths is None:
        return [
            np.array(ids, TOKEN_DTYPE).tobytes()
            for ids in _iter_token_ids(texts, tokenizer)
        ]
    utf8_texts = texts.cast(pa.large_binary()).to_pylist()
    data = b"".join(utf8_texts)
    text_offsets = lengths_to_offsets([len(text) for text in utf8_texts])
    is_split = _find_safe_split_offsets(data)
    is_split[text_offsets] = True
    split_offsets = np.flatnonzero(is_split)
    words = _array_from_buffer(data, split_offsets).dictionary_encode()
    encoded_words = _encode_words(words.dictionary, tokenizer, token_byte_lengths).take(
        words.indices
    )
    ids, word_offsets = _array_to_buffer(encoded_words)
    return _array_from_buffer(
        ids, word_offsets[split_offsets.searchsorted(text_offsets)]
    ).to_pylist()


def _encode_words(
    words: pa.Array, tokenizer: Tokenizer, token_byte_lengths: np.ndarray
) -> pa.Array:
    """Tokenize words in chunks joined at safe split points; recover per-word ids by byte offset."""
    data, offsets = _array_to_buffer(words)
    is_chunk_start = ~_find_safe_split_offsets(data)[offsets]
    is_chunk_start[::_WORDS_PER_TEXT] = True
    chunks = _array_from_buffer(data, offsets[is_chunk_start]).cast(pa.large_string())
    ids = np.fromiter(
        chain.from_iterable(_iter_token_ids(chunks, tokenizer)), TOKEN_DTYPE
    )
    return _array_from_buffer(
        ids,
        lengths_to_offsets(token_byte_lengths[ids]).searchsorted(offsets)
        * TOKEN_DTYPE.itemsize,
    )


def _iter_token_ids(texts: pa.Array, tokenizer: Tokenizer) -> Iterator[list[int]]:
    for start in range(0, len(texts), _TEXTS_PER_CALL):
        batch = texts[start : start + _TEXTS_PER_CALL].to_pylist()
        for encoding in tokenizer.encode_batch_fast(batch, add_special_tokens=False):
            yield encoding.ids


def _find_safe_split_offsets(data: bytes | pa.Buffer) -> np.ndarray:
    """Return a boolean mask of byte offsets at which a byte-level pre-tokenizer always splits.

    A split is safe before a space or newline that follows non-whitespace, and before a comma or
    period that follows an ASCII letter.
    """
    byte_values = np.frombuffer(data, np.uint8)
    next_byte = byte_values[2:]
    prev_byte = byte_values[1:-1]
    prev2_byte = byte_values[:-2]
    # In UTF-8, every non-ASCII whitespace character has one of these as its second-to-last byte.
    may_be_whitespace = (
        (prev2_byte == 0xC2) | (prev2_byte == 0x9A) | (prev2_byte & 0xFE == 0x80)
    )
    follows_non_whitespace = (prev_byte > 0x20) & (
        (prev_byte < 0x80) | ~may_be_whitespace
    )
    follows_letter = (prev_byte | 0x20) - ord("a") < 26
    is_split = np.zeros(len(byte_values) + 1, bool)
    is_split[2:-1] = follows_non_whitespace & (
        (next_byte == ord(" ")) | (next_byte == ord("\n"))
    )
    is_split[2:-1] |= follows_letter & (
        (next_byte == ord(",")) | (next_byte == ord("."))
    )
    return is_split


def bytes_per_token(tokenizer: Tokenizer) -> np.ndarray | None:
    """Return the byte length of each token's text, indexed by token id.

    Returns None if ``_find_safe_split_offsets`` is not known to be valid for this tokenizer.
    """
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    added_tokens = config["added_tokens"]
    required_settings = {
        "type": "ByteLevel",
        "use_regex": True,
        "add_prefix_space": False,
    }
    unsupported_options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    if (
        config["normalizer"]
        or not required_settings.items() <= pre_tokenizer.items()
        or model["type"] != "BPE"
        or any(model.get(option) for option in unsupported_options)
        or any(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in added_tokens
        )
        or any(set(token["content"]) & set(" \n,.") for token in added_tokens)
    ):
        return None
    byte_lengths = {token_id: len(token) for token, token_id in model["vocab"].items()}
    byte_lengths |= {
        token["id"]: len(token["content"].encode()) for token in added_tokens
    }
    return np.array(
        [byte_lengths.get(token_id, 0) for token_id in range(max(byte_lengths) + 1)]
    )


def _array_from_buffer(
    data: bytes | pa.Buffer | np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Build a zero-copy binary array of the byte ranges between consecutive offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _array_to_buffer(values: pa.LargeBinaryArray) -> tuple[pa.Buffer, np.ndarray]:
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(values) + 1)
    return data[: int(offsets[-1])], offsets
