"""Executor-side helpers for the Jaccard join: build, MinHash and compare n-gram sets."""

import hashlib
import math
from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow import compute as pc

from fleetlake.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    hash_windows,
    list_array,
    mix64,
    run_offsets,
    struct_array,
)
from fleetlake.llm.texts import Words, hash_spans

_TILE_LINKS_SCHEMA = pa.schema(
    {"node": pa.int64(), "n_links": pa.int64(), "linked_to": pa.int64()}
)
_MATRIX_COLUMNS = 4096


def _build_ngram_sets(words_per_ngram: int, texts: pa.Array) -> list[np.ndarray]:
    """Return the sorted, distinct n-gram hashes of each text. Every set is non-empty."""
    words = Words.of(pc.utf8_lower(texts))
    word_hashes = words.hashes()
    ngrams = hash_windows(
        word_hashes, np.arange(len(word_hashes) - words_per_ngram + 1), words_per_ngram
    )
    text_offsets = np.append(words.text_starts, len(words.data))
    sets = []
    for row, (first_word, end_word) in enumerate(pairwise(words.bounds.tolist())):
        if end_word - first_word >= words_per_ngram:
            sorted_ngrams = np.sort(ngrams[first_word : end_word - words_per_ngram + 1])
            sets.append(sorted_ngrams[run_offsets(sorted_ngrams)[:-1]])
        elif end_word > first_word:
            sets.append(
                hash_windows(word_hashes, np.array([first_word]), end_word - first_word)
            )
        else:
            start, stop = text_offsets[row : row + 2]
            sets.append(
                hash_spans(
                    words.data[start:stop], np.array([0]), np.array([stop - start])
                )
            )
    return sets


def _hash_ngram_sets(sets: list[np.ndarray]) -> pa.Array:
    return pa.array(
        [hashlib.blake2b(ngrams, digest_size=16).digest() for ngrams in sets]
    )


def encode_sets(words_per_ngram: int, texts: pa.Array) -> pa.Array:
    """Return the ``digest`` and serialized ``ngrams`` of each text's n-gram set."""
    sets = _build_ngram_sets(words_per_ngram, texts)
    return struct_array(
        digest=_hash_ngram_sets(sets),
        ngrams=pa.array([ngrams.tobytes() for ngrams in sets]),
    )


def sketch_sets(
    words_per_ngram: int, bands: int, rows: int, texts: pa.Array
) -> pa.Array:
    """Return the ``digest``, ``size`` and LSH ``buckets`` (one per band) of each text's n-gram set.

    Multiplying well-mixed hashes by an odd number permutes them, so each multiplier yields one
    MinHash value.
    """
    sets = _build_ngram_sets(words_per_ngram, texts)
    offsets = lengths_to_offsets([len(ngrams) for ngrams in sets])
    hashes = np.concatenate(sets).astype(np.uint32)
    seeds = np.arange(1, bands * rows + 1, dtype=np.uint64) * GOLDEN_GAMMA
    multipliers = mix64(seeds).astype(np.uint32) | 1
    minhashes = np.array(
        [
            np.minimum.reduceat(hashes * multiplier, offsets[:-1])
            for multiplier in multipliers
        ]
    )
    buckets = np.arange(bands, dtype=np.uint64)[:, None]
    for row in minhashes.reshape(rows, bands, len(sets)):
        buckets = mix64(buckets * GOLDEN_GAMMA + row)
    return struct_array(
        digest=_hash_ngram_sets(sets),
        size=np.diff(offsets),
        buckets=list_array(
            buckets.T.ravel().view(np.int64), np.arange(len(sets) + 1) * bands
        ),
    )


def make_tile_verifier(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Build a function that verifies a tile's candidate pairs by exact Jaccard similarity.

    Nodes are compared across the tile's two cells, or within the cell if it has only one. For each
    linked node, the function returns the number of rows it links to, including duplicates, and the
    representative node of its connected component within the tile.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        if tile.num_rows < 2:
            return _TILE_LINKS_SCHEMA.empty_table()
        nodes, cells, copies = (
            tile[name].to_numpy() for name in ("node", "cell", "copies")
        )
        adjacency = _pairwise_jaccard(tile) >= threshold
        is_single_cell = tile["low_cell"][0] == tile["high_cell"][0]
        join_sides = nodes if is_single_cell else cells
        adjacency &= join_sides[:, None] != join_sides
        linked_rows = np.flatnonzero(adjacency.any(axis=1))
        roots = nodes[_local_connected_components(adjacency)]
        columns = [
            nodes[linked_rows],
            adjacency[linked_rows] @ copies,
            roots[linked_rows],
        ]
        return pa.Table.from_arrays(columns, schema=_TILE_LINKS_SCHEMA)

    return verify_tile


def clique_finder(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Build a function that finds a cell's nodes close enough to the pivot to guarantee a clique."""
    return _make_core_finder(
        lambda similarities: similarities[0] >= (1 + threshold) / 2
    )


def component_finder(threshold: float) -> Callable[[pa.Table], pa.Table]:
    """Build a function that finds a cell's nodes in the pivot's connected component."""
    return _make_core_finder(
        lambda similarities: _local_connected_components(similarities >= threshold) == 0
    )


def _make_core_finder(
    core_predicate: Callable[[np.ndarray], np.ndarray],
) -> Callable[[pa.Table], pa.Table]:
    """Build a function that links the nodes selected by ``core_predicate`` to the pivot.

    The predicate receives the cell's similarity matrix with the pivot (the ``is_guest`` row) first.
    """

    def find_core(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("is_guest", "descending")])
        nodes = cell["node"].to_numpy()
        core_nodes = nodes[1:][core_predicate(_pairwise_jaccard(cell))[1:]]
        return pa.table(
            {"node": core_nodes, "linked_to": np.full_like(core_nodes, nodes[0])}
        )

    return find_core


def _pairwise_jaccard(rows: pa.Table) -> np.ndarray:
    """Return the Jaccard similarity matrix of the rows' ``ngrams``; valid only off the diagonal."""
    sets = [np.frombuffer(ngrams, np.uint64) for ngrams in rows["ngrams"].to_pylist()]
    sizes = np.array([len(ngrams) for ngrams in sets])
    intersection_sizes = _pairwise_intersection_sizes(sets, sizes)
    return intersection_sizes / (sizes[:, None] + sizes - intersection_sizes)


def _pairwise_intersection_sizes(
    sets: list[np.ndarray], sizes: np.ndarray
) -> np.ndarray:
    """Compute pairwise intersection sizes by multiplying the incidence matrix by its transpose.

    Only off-diagonal entries are valid.
    """
    element_ids = pa.array(np.concatenate(sets)).dictionary_encode().indices.to_numpy()
    is_shared = np.bincount(element_ids) > 1
    shared_indices = np.flatnonzero(is_shared[element_ids])
    rows = np.repeat(np.arange(len(sets)), sizes)[shared_indices]
    blocks, columns = np.divmod(
        (np.cumsum(is_shared) - 1)[element_ids[shared_indices]], _MATRIX_COLUMNS
    )
    intersection_sizes = np.zeros((len(sets), len(sets)))
    for block in range(math.ceil(is_shared.sum() / _MATRIX_COLUMNS)):
        in_block = blocks == block
        incidence = np.zeros((len(sets), columns[in_block].max() + 1), np.float32)
        incidence[rows[in_block], columns[in_block]] = 1
        intersection_sizes += incidence @ incidence.T
    return intersection_sizes


def _local_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.minimum(
            labels, np.where(adjacency, labels, len(labels)).min(axis=1)
        )
        if (new_labels == labels).all():
            return labels
        labels = new_labels[new_labels]
