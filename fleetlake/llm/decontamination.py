"""Detect benchmark contamination in documents by n-gram overlap.

Word windows (n-grams) from the benchmark items are the patterns of a Wu-Manber search that each
task runs on its own partition, avoiding a shuffle. Hashes only select candidates; matches are exact.
"""

import math
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, octet_length, pmod, xxhash64

from fleetlake.functions.columns import total
from fleetlake.llm.arrays import (
    lengths_to_offsets,
    enumerate_lists,
    list_array,
    run_offsets,
    struct_array,
    sum_lists,
)
from fleetlake.llm.frames import with_struct_fields
from fleetlake.llm.texts import Words, sanitize_text, map_texts
from fleetlake.llm.wu_manber import WuManber
from fleetlake.plans.metrics import compute_metrics
from fleetlake.plans.scratch import materialize

_SPANS_SCHEMA = (
    "array<struct<first_word bigint, n_words bigint, start bigint, end bigint>>"
)
_MATCH_SCHEMA = f"struct<n_words bigint, n_hit bigint, hit_spans {_SPANS_SCHEMA}, item_ids array<string>>"
_BYTES_PER_ITEM = 16


@dataclass(frozen=True)
class _WindowIndex:
    """Inverted index from distinct windows of one length to the IDs of items containing them."""

    searcher: WuManber
    item_ids: pa.ListArray


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window_words: int = 10,
    bytes_per_pass: int = 8 << 20,
) -> DataFrame:
    """Flag the words in each document's full ``text`` that match a window of a benchmark item.

    A-Z are lowercased, and words are split on non-alphanumeric ASCII characters. ``items`` must
    have ``item_id`` and ``text`` columns. A window is ``window_words`` consecutive words of an
    item, or the whole item if it is shorter. Adds or replaces these columns:

    * ``n_words`` and ``n_hit``: the word count and the number of words covered by any match;
    * ``hit_spans``: maximal runs of matched words, given as ``first_word`` and ``n_words`` and as
      the code point range ``[start, end)``, with zero-based offsets;
    * ``item_ids``: the distinct IDs of the matched items, as sorted strings.

    Null texts have no words, and an item with no words matches nothing. An item with a null ID
    flags words but is not listed. Each document row is checked independently, including duplicates.

    The search index is sent to every executor, so the item size is measured first. Above roughly
    ``bytes_per_pass``, items are hash-partitioned into buckets, with one document pass per bucket.
    """
    items = items.select(
        col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    total_bytes = compute_metrics(
        items, size=total(octet_length("text") + _BYTES_PER_ITEM)
    )["size"]
    num_passes = max(1, math.ceil(total_bytes / bytes_per_pass))
    result = docs.withColumns(
        {
            "hit_spans": array().cast(_SPANS_SCHEMA),
            "item_ids": array().cast("array<string>"),
        }
    )
    for pass_id in range(num_passes):
        bucket = items.where(
            pmod(xxhash64("item_id", "text"), num_passes) == pass_id
        ).distinct()
        search = partial(_search_index, _build_index(bucket.toArrow(), window_words))
        matches = map_texts(search, _MATCH_SCHEMA, "text", "hit_spans", "item_ids")
        result = with_struct_fields(materialize(result) if pass_id else result, matches)
    return result


def _build_index(items: pa.Table, window_words: int) -> list[_WindowIndex]:
    """Build one searcher per window length, so short items do not limit shifts for longer ones."""
    words = Words.of(pc.ascii_lower(items["text"].combine_chunks()))
    strings = words.strings()
    hashes = words.hashes()
    counts = words.counts
    codes = strings.dictionary_encode().indices.to_numpy()
    item_ids = items["item_id"].combine_chunks().dictionary_encode()
    lengths = np.minimum(counts, window_words)
    index = []
    for length in np.unique(lengths[lengths > 0]).tolist():
        item_indices, offsets = enumerate_lists(
            np.where(lengths == length, counts - length + 1, 0)
        )
        starts = words.bounds[item_indices] + offsets
        windows = sliding_window_view(codes, length)[starts].view(
            f"V{codes.itemsize * length}"
        )
        _, first_indices, window_ids = np.unique(
            windows.ravel(), return_index=True, return_inverse=True
        )
        window_item_ids = item_ids.take(item_indices[np.argsort(window_ids)])
        searcher = WuManber.of(strings, hashes, starts[first_indices], length)
        index.append(
            _WindowIndex(
                searcher,
                list_array(
                    window_item_ids, lengths_to_offsets(np.bincount(window_ids))
                ),
            )
        )
    return index


def _search_index(
    index: list[_WindowIndex],
    texts: pa.Array,
    known_spans: pa.Array,
    known_items: pa.Array,
) -> pa.Array:
    """Search the texts for one bucket of items and merge in the matches from earlier passes."""
    words = Words.of(pc.ascii_lower(texts))
    strings = words.strings()
    hashes = words.hashes()
    doc_indices = words.owners()
    is_hit = np.zeros(len(hashes), bool)
    for start, spans in zip(words.bounds, known_spans.to_pylist()):
        for span in spans:
            is_hit[start + span["first_word"] :][: span["n_words"]] = True
    item_ids = [set(known_ids) for known_ids in known_items.to_pylist()]

    for window_index in index:
        length = window_index.searcher.length
        match_starts, pattern_ids = window_index.searcher.search(strings, hashes)
        in_same_doc = (
            doc_indices[match_starts] == doc_indices[match_starts + length - 1]
        )
        match_starts = match_starts[in_same_doc]
        pattern_ids = pattern_ids[in_same_doc]
        for offset in range(length):
            is_hit[match_starts + offset] = True
        match_rows = doc_indices[match_starts]
        for start, end in pairwise(run_offsets(match_rows)):
            matched_ids = window_index.item_ids.take(
                np.unique(pattern_ids[start:end])
            ).flatten()
            item_ids[match_rows[start]].update(
                matched_ids.unique().drop_null().to_pylist()
            )

    return struct_array(
        n_words=words.counts,
        n_hit=sum_lists(is_hit, words.bounds, np.int64),
        hit_spans=_build_hit_spans(words, doc_indices, np.flatnonzero(is_hit)),
        item_ids=pa.array(map(sorted, item_ids), pa.list_(pa.string())),
    )


def _build_hit_spans(
    words: Words, doc_indices: np.ndarray, hits: np.ndarray
) -> pa.ListArray:
    """Merge consecutive matched words into spans within each document."""
    gapped_positions = hits + doc_indices[hits]
    first = hits[np.diff(gapped_positions, prepend=-np.inf) > 1]
    last = hits[np.diff(gapped_positions, append=np.inf) > 1]
    continuation_bytes = np.flatnonzero(
        np.frombuffer(words.data, np.uint8) & 0xC0 == 0x80
    )

    def to_code_point_offsets(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - continuation_bytes.searchsorted(byte_offsets)

    doc_starts = to_code_point_offsets(words.text_starts[doc_indices[first]])
    spans = struct_array(
        first_word=first - words.bounds[doc_indices[first]],
        n_words=last - first + 1,
        start=to_code_point_offsets(words.starts[first]) - doc_starts,
        end=to_code_point_offsets(words.ends[last]) - doc_starts,
    )
    return list_array(spans, first.searchsorted(words.bounds))
