"""Vectorized orientation and bounding-box overlap tests used for polygon validation."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np

from episurv.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# A double-precision determinant has the correct sign if its magnitude exceeds this fraction of the summed
# magnitudes of its two products (Shewchuk, 1997).
ORIENTATION_ERROR_BOUND = 4e-16
BOXES_PER_NODE = 4
PAIRS_PER_BATCH = 1 << 15


def orientation(start: np.ndarray, end: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Return 1 for points left of the line from ``start`` to ``end``, -1 for right, and 0 for exactly collinear."""
    segment_vec = end - start
    point_vec = point - start
    det_left = segment_vec[:, 0] * point_vec[:, 1]
    det_right = segment_vec[:, 1] * point_vec[:, 0]
    signs = (det_left > det_right).astype(np.int8) - (det_left < det_right)
    uncertain = np.flatnonzero(
        ~(
            np.abs(det_left - det_right)
            > ORIENTATION_ERROR_BOUND * (np.abs(det_left) + np.abs(det_right)) + 1e-300
        )
    )
    is_trivially_collinear = (
        (segment_vec[uncertain] == 0) | (point_vec[uncertain, ::-1] == 0)
    ).all(axis=1) | (point[uncertain] == end[uncertain]).all(axis=1)
    for row in uncertain[~is_trivially_collinear]:
        ax, ay, bx, by, px, py = map(Fraction, (*start[row], *end[row], *point[row]))
        exact_det = (bx - ax) * (py - ay) - (by - ay) * (px - ax)
        signs[row] = (exact_det > 0) - (exact_det < 0)
    return signs


def bounding_boxes(group_ids: np.ndarray, *corners: np.ndarray) -> np.ndarray:
    """Return one bounding box per column, as (group, min x, min y, -group, -max x, -max y).

    The group id acts as an extra dimension, so boxes in different groups never overlap.
    """
    min_xy = np.minimum.reduce(corners)
    max_xy = np.maximum.reduce(corners)
    return np.vstack([group_ids, min_xy.T, -group_ids, -max_xy.T])


def find_overlapping_boxes(
    queries: np.ndarray, boxes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of (query, box) indices for the ``bounding_boxes`` that overlap or touch.

    Consecutive segments are spatially close, so adjacent boxes are packed into a bounding volume hierarchy that is
    traversed for all queries at once.
    """
    levels = [boxes]
    while levels[-1].shape[1] > 1:
        levels.append(
            np.minimum.reduceat(
                levels[-1], np.arange(0, levels[-1].shape[1], BOXES_PER_NODE), axis=1
            )
        )
    query_bounds = -np.roll(queries, 3, axis=0)
    stack = [
        (len(levels) - 1, np.arange(queries.shape[1]), np.zeros(queries.shape[1], int))
    ]
    while stack:
        level, query_idx, node_idx = stack.pop()
        in_range = node_idx < levels[level].shape[1]
        query_idx = query_idx[in_range]
        node_idx = node_idx[in_range]
        overlaps = (
            levels[level].take(node_idx, axis=1) <= query_bounds.take(query_idx, axis=1)
        ).all(axis=0)
        query_idx = query_idx[overlaps]
        node_idx = node_idx[overlaps]
        for start in range(0, len(query_idx), PAIRS_PER_BATCH):
            batch = slice(start, start + PAIRS_PER_BATCH)
            if level == 0:
                yield query_idx[batch], node_idx[batch]
            else:
                children = node_idx[batch, None] * BOXES_PER_NODE + np.arange(
                    BOXES_PER_NODE
                )
                stack.append(
                    (
                        level - 1,
                        query_idx[batch].repeat(BOXES_PER_NODE),
                        children.ravel(),
                    )
                )
