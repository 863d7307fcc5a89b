"""Tree ensemble leaves represented as bounding boxes in feature space, for evaluation on executors.

A row reaches a leaf if and only if each of its values lies within the leaf's bounds for that feature.
Features can therefore be looked up one at a time, for all trees at once (QuickScorer; Lucchese et al., 2015).
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np

NO_CHILD = -1

_WORD_BITS = 64
_WORDS_PER_LOOKUP = 32
_ROW_BATCH_SIZE = 1_024


class LeafTable(NamedTuple):
    """One row per leaf, ordered by tree. The matrices have one column per feature.

    A leaf matches values in ``(low, high]``, where ``low`` is NaN if there is no lower bound. ``share`` is
    the fraction of training cover that passes the leaf's splits on the feature, or 1 if there are none.
    """

    tree_no: np.ndarray
    value: np.ndarray
    low: np.ndarray
    high: np.ndarray
    admits_missing: np.ndarray
    share: np.ndarray

    def admit(
        self, leaf: int | np.ndarray, feature: int, values: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the values that satisfy every split on ``feature`` along the path to ``leaf``."""
        in_bounds = ~(values <= self.low[leaf, feature]) & (
            values <= self.high[leaf, feature]
        )
        return in_bounds | (np.isnan(values) & self.admits_missing[leaf, feature])


class LeafLookup(NamedTuple):
    """Bitmask index over a group of leaves. Per feature, ``masks`` marks the leaves matching each bin of ``edges``.

    A 64-bit word never spans two trees, so at most one bit per word remains set after ANDing all feature masks.
    """

    edges: list[np.ndarray]
    masks: list[np.ndarray]
    value_by_bit: np.ndarray

    def leaf_sum(self, values: np.ndarray) -> np.ndarray:
        """Sum the values of the leaves each sample reaches, given a matrix with one row per feature."""
        bin_indices = [
            np.searchsorted(edges, column) for edges, column in zip(self.edges, values)
        ]
        word_offsets = np.arange(len(self.value_by_bit)) * (_WORD_BITS + 1)
        sums = np.empty(values.shape[1])
        for start in range(0, len(sums), _ROW_BATCH_SIZE):
            batch = slice(start, start + _ROW_BATCH_SIZE)
            leaf_mask = self.masks[0].take(bin_indices[0][batch], axis=0)
            for masks, feature_bins in zip(self.masks[1:], bin_indices[1:]):
                leaf_mask &= masks.take(feature_bins[batch], axis=0)
            sums[batch] = self.value_by_bit.take(
                word_offsets + np.bitwise_count(leaf_mask - 1)
            ).sum(axis=1)
        return sums


def extract_leaves(nodes: Mapping[str, np.ndarray], features: np.ndarray) -> LeafTable:
    """Build a leaf table by breadth-first traversal of node table columns. ``features`` holds the sorted names."""
    node_keys = (nodes["tree_no"].astype(np.int64) << 32) + nodes["node_no"]
    key_order = np.argsort(node_keys)
    frontier = np.flatnonzero(nodes["node_no"] == 0)
    path_state = [
        np.full((len(frontier), max(len(features), 1)), initial)
        for initial in (np.nan, np.inf, True, 1.0)
    ]

    leaves_by_level = []
    while frontier.size:
        is_leaf = nodes["left_no"][frontier] == NO_CHILD
        leaves_by_level.append([array[is_leaf] for array in (frontier, *path_state)])
        parent, *path_state = (
            np.repeat(array[~is_leaf], 2, axis=0) for array in (frontier, *path_state)
        )
        is_left = np.arange(len(parent)) % 2 == 0
        child_no = np.where(
            is_left, nodes["left_no"][parent], nodes["right_no"][parent]
        )
        child_keys = node_keys[parent] - nodes["node_no"][parent] + child_no
        frontier = key_order[np.searchsorted(node_keys, child_keys, sorter=key_order)]

        low, high, admits_missing, cover_fraction = path_state
        split_index = np.arange(len(parent)), np.searchsorted(
            features, nodes["feature"][parent]
        )
        low[split_index] = np.fmax(
            low[split_index], np.where(is_left, np.nan, nodes["threshold"][parent])
        )
        high[split_index] = np.fmin(
            high[split_index], np.where(is_left, nodes["threshold"][parent], np.nan)
        )
        admits_missing[split_index] &= nodes["missing_left"][parent] == is_left
        cover_fraction[split_index] *= nodes["cover"][frontier] / nodes["cover"][parent]

    leaf, *path_state = (np.concatenate(arrays) for arrays in zip(*leaves_by_level))
    order = np.argsort(node_keys[leaf])
    return LeafTable(
        *(
            array[order]
            for array in (
                nodes["tree_no"][leaf],
                nodes["leaf_value"][leaf],
                *path_state,
            )
        )
    )


def build_leaf_lookups(leaves: LeafTable) -> list[LeafLookup]:
    """Index the leaves in groups of bounded size, so that mask memory grows linearly with model size."""
    bit = (
        np.arange(len(leaves.value)) - np.searchsorted(leaves.tree_no, leaves.tree_no)
    ) % _WORD_BITS
    lookup_no, word = np.divmod(np.cumsum(bit == 0) - 1, _WORDS_PER_LOOKUP)
    groups = (np.flatnonzero(lookup_no == index) for index in range(lookup_no[-1] + 1))
    return [
        _build_lookup(leaves, leaf_indices, word[leaf_indices], bit[leaf_indices])
        for leaf_indices in groups
    ]


def _build_lookup(
    leaves: LeafTable, leaf_indices: np.ndarray, word: np.ndarray, bit: np.ndarray
) -> LeafLookup:
    # The extra column is a zero sentinel, read when a word has no bit set.
    value_by_bit = np.zeros((word[-1] + 1, _WORD_BITS + 1))
    value_by_bit[word, bit] = leaves.value[leaf_indices]
    all_edges, masks = [], []
    for feature in range(leaves.low.shape[1]):
        # Bins are right-inclusive, so the upper edge can represent its bin. NaN sorts last and gets its own bin.
        edges = np.unique(
            [
                *leaves.low[leaf_indices, feature],
                *leaves.high[leaf_indices, feature],
                np.inf,
                np.nan,
            ]
        )
        in_bounds = np.zeros((len(edges), len(value_by_bit) * _WORD_BITS), dtype=bool)
        in_bounds[:, word * _WORD_BITS + bit] = leaves.admit(
            leaf_indices, feature, edges[:, None]
        )
        all_edges.append(edges)
        masks.append(np.packbits(in_bounds, axis=1, bitorder="little").view("<u8"))
    return LeafLookup(all_edges, masks, value_by_bit)
