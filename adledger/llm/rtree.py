"""An R-tree over set count vectors, used to generate candidate pairs for set similarity joins.

A set's count vector holds the number of its tokens that hash into each bucket. The overlap of two sets is at most
the sum of the element-wise minima of their vectors, and the same bound holds for the upper corners of two bounding
boxes. See Zhang, Li, Wang, Zhang, Xing and Yuan, "An Efficient Framework for Exact Set Similarity Search Using
Tree Structure Indexes", ICDE 2017.
"""

from __future__ import annotations

from fractions import Fraction
from typing import NamedTuple

import numpy as np

FANOUT = 8
PAIR_BATCH_SIZE = 4096


class Level(NamedTuple):
    """One tree level, holding the upper corner of each node's bounding box and the size of its smallest set."""

    corners: np.ndarray
    sizes: np.ndarray


def meets_jaccard_threshold(
    overlap: np.ndarray, total_size: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Return whether two sets with this overlap and summed size have a Jaccard similarity of at least `threshold`."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


class CountTree:
    """A bulk-loaded R-tree. The children of node i are the nodes `i * FANOUT ...` of the level below."""

    def __init__(self, points: np.ndarray, height: int):
        self.order = _packing_order(
            points, np.arange(len(points)), FANOUT ** (height - 1)
        )
        self.levels = [
            Level(points[self.order], points[self.order].sum(axis=1, dtype=np.int64))
        ]
        for _ in range(height):
            children = self.levels[-1]
            offsets = np.arange(0, len(children.sizes), FANOUT)
            self.levels.append(
                Level(
                    np.maximum.reduceat(children.corners, offsets),
                    np.minimum.reduceat(children.sizes, offsets),
                )
            )


def _packing_order(
    points: np.ndarray, indices: np.ndarray, child_size: int
) -> np.ndarray:
    """Order `indices` by sort-tile packing, recursively splitting them into slabs along the widest dimension."""
    if child_size == 1:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[np.argsort(points[indices, split_dim], kind="stable")]
    slabs = np.split(indices, range(child_size, len(indices), child_size))
    return np.concatenate(
        [_packing_order(points, slab, child_size // FANOUT) for slab in slabs]
    )


def find_candidate_pairs(
    left: np.ndarray, right: np.ndarray, threshold: Fraction, pair_mask: np.ndarray
) -> np.ndarray:
    """Return a mask of the count vector pairs in `pair_mask` that may meet the threshold.

    Both `pair_mask` and the result are boolean matrices with one row per left point. The two trees are traversed
    together, and a node pair is pruned if the upper bound from its bounding boxes rules out a match.
    """
    height = 1
    while FANOUT**height < max(len(left), len(right)):
        height += 1
    left_tree = CountTree(left, height)
    right_tree = left_tree if right is left else CountTree(right, height)
    a = b = np.zeros(1, np.int64)
    child_a, child_b = np.divmod(np.arange(FANOUT * FANOUT), FANOUT)
    for level in reversed(range(height)):
        left_level = left_tree.levels[level]
        right_level = right_tree.levels[level]
        a = (a[:, None] * FANOUT + child_a).ravel()
        b = (b[:, None] * FANOUT + child_b).ravel()
        keep = (a < len(left_level.sizes)) & (b < len(right_level.sizes))
        if level == 0:
            keep[keep] = pair_mask[left_tree.order[a[keep]], right_tree.order[b[keep]]]
        keep[keep] = _may_match(left_level, right_level, a[keep], b[keep], threshold)
        a, b = a[keep], b[keep]
    candidates = np.zeros_like(pair_mask)
    candidates[left_tree.order[a], right_tree.order[b]] = True
    return candidates


def _may_match(
    left_level: Level,
    right_level: Level,
    a: np.ndarray,
    b: np.ndarray,
    threshold: Fraction,
) -> np.ndarray:
    overlap_bounds = np.empty(len(a), np.int64)
    for start in range(0, len(a), PAIR_BATCH_SIZE):
        batch = slice(start, start + PAIR_BATCH_SIZE)
        overlap_bounds[batch] = np.minimum(
            left_level.corners[a[batch]], right_level.corners[b[batch]]
        ).sum(axis=1)
    return meets_jaccard_threshold(
        overlap_bounds, left_level.sizes[a] + right_level.sizes[b], threshold
    )
