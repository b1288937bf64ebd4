"""Multipolygon validation and topology-preserving simplification.

Validity follows OGC Simple Features, evaluated in the plane with exact predicates. Rings are simple and touch each
other only at single points; holes lie inside their shell and are not nested; a polygon's interior is connected; and no
two interiors overlap. Consecutive duplicate points are allowed. Outlines are independent, so Spark distributes them
across tasks, and each task processes them in vectorized batches.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from episurv.functions.geometry import (
    MULTIPOLYGON_TYPE,
    MIN_RING_POINTS,
    find_farthest_points,
    filter_points,
    flatten_points,
)
from episurv.functions.planar import bounding_boxes, find_overlapping_boxes, orientation
from episurv.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

VALIDITY_ERROR_TYPE = pa.struct(
    {"reason": pa.string(), "x": pa.float64(), "y": pa.float64()}
)
# Approximate batch size in points, which bounds task memory. An outline is never split across batches.
POINTS_PER_PASS = 1 << 15


class _Points(NamedTuple):
    """Ordered points, each with the index of its outline, its polygon's shell (exterior ring) and its own ring."""

    xy: np.ndarray
    outline: np.ndarray
    shell: np.ndarray
    ring: np.ndarray

    def take(self, places: np.ndarray) -> "_Points":
        return _Points(*(column[places] for column in self))

    def ring_sizes(self) -> np.ndarray:
        return np.bincount(self.ring)[self.ring]

    def segments_near(
        self, places: np.ndarray, *vertices: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (query index, segment start index) arrays for shapes and segments whose bounding boxes overlap.

        Each query shape is defined by ``vertices`` and matched only within the outline of its point in ``places``.
        """
        starts = np.flatnonzero(self.ring[:-1] == self.ring[1:])
        boxes = bounding_boxes(
            self.outline[starts], self.xy[starts], self.xy[starts + 1]
        )
        for query_idx, segment_idx in find_overlapping_boxes(
            bounding_boxes(self.outline[places], *vertices), boxes
        ):
            yield query_idx, starts[segment_idx]


def outline_fault(outline: Column) -> Column:
    """Validate a drawable outline, returning null if valid, or the error's ``reason`` and a nearby ``x`` and ``y``.

    The reason is the first that applies of 'too_few_points', 'intersection', 'misplaced_ring' and 'split_interior'.
    """

    @F.arrow_udf("struct<reason: string, x: double, y: double>")
    def find_validity_errors(outlines: pa.Array) -> pa.Array:
        points, errors = _extract_points(outlines), {}
        for batch in map(points.take, _batch_point_indices(points)):
            for reason, indices in _faults(batch):
                outline_ids, first_indices = np.unique(
                    batch.outline[indices], return_index=True
                )
                locations = zip(
                    outline_ids.tolist(),
                    batch.xy[indices[first_indices]].tolist(),
                    strict=True,
                )
                errors = {
                    outline_id: (reason, *xy) for outline_id, xy in locations
                } | errors
        return pa.array(map(errors.get, range(len(outlines))), VALIDITY_ERROR_TYPE)

    return find_validity_errors(outline)


def simplify_preserving_topology(
    outline: Column, is_valid: Column, tolerance: float
) -> Column:
    """Simplify a valid outline until no more points can be removed. Invalid outlines are returned unchanged.

    The result is valid and retains every polygon and ring. Each ring keeps its endpoints and at least four points, no
    point moves, and each removed point lies within ``tolerance`` of the segment that replaces it.
    """

    @F.arrow_udf(MULTIPOLYGON_TYPE)
    def simplify(outlines: pa.Array, validity: pa.Array) -> pa.Array:
        points = _extract_points(outlines)
        keep_mask = ~validity.to_numpy(zero_copy_only=False)[points.outline]
        for indices in _batch_point_indices(points):
            valid_indices = indices[~keep_mask[indices]]
            keep_mask[valid_indices] = _simplify_points(
                points.take(valid_indices), tolerance
            )
        return filter_points(outlines, keep_mask)

    return simplify(outline, is_valid)


def _extract_points(outlines: pa.Array) -> _Points:
    xy, offsets = flatten_points(outlines)
    ring, polygon, outline = (
        np.arange(len(starts) - 1).repeat(np.diff(starts)) for starts in offsets
    )
    return _Points(xy, outline[polygon][ring], offsets[1][polygon][ring], ring)


def _batch_point_indices(points: _Points) -> list[np.ndarray]:
    """Split point indices into batches of whole outlines, dropping consecutive duplicate points."""
    is_duplicate = (points.xy[1:] == points.xy[:-1]).all(axis=1) & (
        points.ring[1:] == points.ring[:-1]
    )
    indices = np.delete(np.arange(len(points.xy)), np.flatnonzero(is_duplicate) + 1)
    batch_ids = (
        np.searchsorted(points.outline, points.outline[indices]) // POINTS_PER_PASS
    )
    return np.split(indices, np.flatnonzero(np.diff(batch_ids)) + 1)


def _faults(points: _Points) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each validity error reason with the sorted indices of the points where it occurs."""
    yield "too_few_points", np.flatnonzero(points.ring_sizes() < MIN_RING_POINTS)
    intersections, contacts = _find_intersections(points)
    yield "intersection", intersections
    yield "misplaced_ring", _find_ring_nesting_errors(points, *contacts)
    yield "split_interior", _find_interior_disconnections(points, *contacts)


def _in_bounding_box(point: np.ndarray, *vertices: np.ndarray) -> np.ndarray:
    return (
        (np.minimum.reduce(vertices) <= point) & (point <= np.maximum.reduce(vertices))
    ).all(axis=-1)


def _find_intersections(points: _Points) -> tuple[np.ndarray, np.ndarray]:
    """Return the start indices of segments with invalid intersections, and the contacts between different rings.

    Contacts form a two-row array: the contact point's index, then the start index of a segment that touches it.
    """
    xy = points.xy
    ring = points.ring
    sizes = points.ring_sizes()
    starts = np.flatnonzero(ring[:-1] == ring[1:])
    is_invalid = np.zeros(len(xy), bool)
    contacts = [np.empty((2, 0), int)]
    for query_idx, second in points.segments_near(starts, xy[starts], xy[starts + 1]):
        first, second = np.stack([starts[query_idx], second])[
            :, starts[query_idx] < second
        ]
        ends, lines = np.stack([second, second + 1, first, first + 1]), np.stack(
            [first, first, second, second]
        )
        sides = np.array(
            [
                orientation(xy[line], xy[line + 1], xy[end])
                for line, end in zip(lines, ends, strict=True)
            ]
        )
        on_segment = (sides == 0) & _in_bounding_box(xy[ends], xy[lines], xy[lines + 1])
        contact, touches = np.choose(on_segment.argmax(axis=0), ends), on_segment.any(
            axis=0
        )
        crosses = (sides[0] * sides[1] < 0) & (sides[2] * sides[3] < 0)
        overlaps = (on_segment & (xy[ends] != xy[contact]).any(axis=2)).any(axis=0)
        same_ring, adjacent = ring[first] == ring[second], (second - first == 1) | (
            second - first == sizes[first] - 2
        )
        is_invalid[first[crosses | overlaps | (touches & same_ring & ~adjacent)]] = True
        contacts += [
            np.stack([contact, segment])[:, touches & ~same_ring & ~overlaps]
            for segment in (first, second)
        ]
    return np.flatnonzero(is_invalid), np.hstack(contacts)


def _find_ring_nesting_errors(
    points: _Points, contact: np.ndarray, segment: np.ndarray
) -> np.ndarray:
    """Return the point indices where a ring runs outside its shell, inside a hole of its polygon or in another polygon.

    Uses ray casting with the even-odd rule. A ring can change sides only where it touches another, so it is probed just
    after its start and on both sides of each contact. A ray must cross each other polygon and each other ring of its
    own polygon an even number of times, except that a ray from a hole must cross its shell an odd number of times.
    """
    xy, _, shell, ring = points
    ring_starts = np.flatnonzero(
        (np.diff(ring, prepend=-1) > 0) & (points.ring_sizes() > 1)
    )
    probes = np.hstack(
        [[ring_starts, ring_starts + 1], [contact, segment], [contact, segment + 1]]
    )
    origin, target = probes[:, (xy[probes[0]] != xy[probes[1]]).any(axis=1)]
    hole_probes = np.flatnonzero(ring[target] != shell[target])
    num_rings = ring.max(initial=0) + 1
    odd_keys = hole_probes * num_rings + shell[target[hole_probes]]
    for probe, start in points.segments_near(
        origin, xy[origin], xy[origin] + [np.inf, 0]
    ):
        target_idx = target[probe]
        origin_xy = xy[origin[probe]]
        target_xy = xy[target[probe]]
        end_y = xy[[start, start + 1], 1]
        is_above = (end_y > origin_xy[:, 1]) | (
            (end_y == origin_xy[:, 1]) & (target_xy[:, 1] < origin_xy[:, 1])
        )
        side = 2 * orientation(xy[start], xy[start + 1], origin_xy) + orientation(
            xy[start], xy[start + 1], target_xy
        )
        crosses = (
            (is_above[0] != is_above[1])
            & ((side > 0) == is_above[1])
            & (ring[start] != ring[target_idx])
        )
        part_id = np.where(shell[start] == shell[target_idx], ring[start], shell[start])
        keys, crossings = np.unique(
            np.append(odd_keys, (probe * num_rings + part_id)[crosses]),
            return_counts=True,
        )
        odd_keys = keys[crossings % 2 == 1]
    return np.unique(origin[odd_keys // num_rings])


def _find_interior_disconnections(
    points: _Points, contact: np.ndarray, segment: np.ndarray
) -> np.ndarray:
    """Use union-find to return the contacts that close a cycle of touching rings, disconnecting a polygon's interior."""
    parents, cycle_contacts = {}, []

    def find_root(node: int | tuple) -> int | tuple:
        while node in parents:
            parents[node] = node = parents.get(parents[node], parents[node])
        return node

    edges = zip(
        points.ring[segment].tolist(),
        points.shell[segment].tolist(),
        *points.xy[contact].T.tolist()
    )
    for (ring, *contact_key), point_idx in sorted(
        dict(zip(edges, contact.tolist(), strict=True)).items()
    ):
        roots = find_root(ring), find_root(tuple(contact_key))
        if roots[0] == roots[1]:
            cycle_contacts.append(point_idx)
        else:
            parents[roots[0]] = roots[1]
    return np.array(sorted(cycle_contacts), int)


def _simplify_points(points: _Points, tolerance: float) -> np.ndarray:
    """Return a boolean mask of the points to keep when simplifying valid outlines.

    Each iteration removes many vertices, lowest error first, but never two adjacent ones. An outline is excluded from
    later iterations once it has no removable vertices.
    """
    keep_mask = np.ones(len(points.xy), bool)
    active = np.arange(len(points.xy))
    # Break ties between similar errors pseudo-randomly, so each iteration can remove about a third of those vertices.
    tiebreaker = (
        (active - np.searchsorted(points.ring, points.ring)) ** 2 * np.sqrt(2) % 1
    )
    while len(active):
        current = points.take(active)
        max_removals = current.ring_sizes() - MIN_RING_POINTS
        candidates = 1 + np.flatnonzero(
            (current.ring[:-2] == current.ring[2:]) & (max_removals[1:-1] > 0)
        )
        _, error = find_farthest_points(
            points.xy, active[candidates - 1], active[candidates + 1]
        )
        candidates = candidates[error <= tolerance]
        error = error[error <= tolerance]
        has_conflict, may_conflict = _check_removal_conflicts(current, candidates)

        rank = np.full(len(active), np.inf)
        error_score = (
            np.frexp(error + np.finfo(float).tiny)[1] + tiebreaker[active[candidates]]
        )
        rank[candidates] = np.where(has_conflict | may_conflict, np.inf, error_score)
        removed = candidates[
            (rank[candidates] < rank[candidates - 1])
            & (rank[candidates] <= rank[candidates + 1])
        ]
        removed = removed[
            np.arange(len(removed))
            - np.searchsorted(current.ring[removed], current.ring[removed])
            < max_removals[removed]
        ]
        fallbacks = candidates[
            may_conflict
            & ~has_conflict
            & ~np.isin(current.outline[candidates], current.outline[removed])
        ]
        removed = np.append(removed, _find_first_removable_vertices(current, fallbacks))
        keep_mask[active[removed]] = False
        active = active[
            keep_mask[active] & np.isin(current.outline, current.outline[removed])
        ]
    return keep_mask


def _check_removal_conflicts(points: _Points, candidates: np.ndarray) -> np.ndarray:
    """Return two masks: whether removing each candidate vertex definitely invalidates its outline, and whether it may.

    A conflict is definite if the new segment crosses another segment or touches its own ring, or if part of another
    ring changes sides. Removal is safe if nothing else touches the triangle formed by the vertex and its neighbors.
    """
    xy = points.xy
    conflicts = np.zeros((2, len(candidates)), bool)
    for query_idx, start in points.segments_near(
        candidates, xy[candidates - 1], xy[candidates], xy[candidates + 1]
    ):
        is_non_incident = (start < candidates[query_idx] - 1) | (
            start > candidates[query_idx]
        )
        query_idx = query_idx[is_non_incident]
        start = start[is_non_incident]
        vertex, start_xy, end_xy = candidates[query_idx], xy[start], xy[start + 1]
        prev_xy, vertex_xy, next_xy = xy[vertex - 1], xy[vertex], xy[vertex + 1]
        sides = np.array(
            [
                orientation(*edge, start_xy)
                for edge in pairwise([prev_xy, vertex_xy, next_xy, prev_xy])
            ]
        )
        end_side = orientation(next_xy, prev_xy, end_xy)
        same_ring = points.ring[start] == points.ring[vertex]
        touches = (np.ptp(sides, axis=0) < 2) & _in_bounding_box(
            start_xy, prev_xy, vertex_xy, next_xy
        )
        touches &= ~(same_ring & (start_xy == next_xy).all(axis=1))
        crosses = (sides[2] * end_side < 0) & (
            orientation(start_xy, end_xy, prev_xy)
            * orientation(start_xy, end_xy, next_xy)
            < 0
        )
        conflicts[
            0,
            query_idx[
                crosses
                | (touches & np.where(same_ring, sides[2] == 0, sides.all(axis=0)))
            ],
        ] = True
        conflicts[
            1, query_idx[touches | (~same_ring & (sides[2] == 0) & (end_side == 0))]
        ] = True
    return conflicts


def _find_first_removable_vertices(
    points: _Points, candidates: np.ndarray
) -> np.ndarray:
    """Return each outline's first candidate vertex whose removal leaves the outline valid, if any."""
    vertex_by_outline = {}
    for vertex, outline in zip(
        candidates.tolist(), points.outline[candidates].tolist(), strict=True
    ):
        if outline not in vertex_by_outline:
            start, stop = np.searchsorted(points.outline, [outline, outline + 1])
            if not any(
                len(indices)
                for _, indices in _faults(
                    points.take(np.r_[start:vertex, vertex + 1 : stop])
                )
            ):
                vertex_by_outline[outline] = vertex
    return np.array(list(vertex_by_outline.values()), int)
