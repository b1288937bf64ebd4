"""Brute-force reference checks for multipolygon validity (in exact arithmetic) and simplification."""

from fractions import Fraction
from itertools import combinations, groupby, pairwise


def _cross(origin, a, b):
    return (a[0] - origin[0]) * (b[1] - origin[1]) - (a[1] - origin[1]) * (
        b[0] - origin[0]
    )


def _is_on_segment(point, a, b):
    return min(a, b) <= point <= max(a, b) and _cross(a, b, point) == 0


def _ring_contains(ring, point):
    straddling_edges = [
        (a, b) for a, b in pairwise(ring) if (a[1] > point[1]) != (b[1] > point[1])
    ]
    return (
        sum((_cross(a, b, point) > 0) == (a[1] < b[1]) for a, b in straddling_edges) % 2
        == 1
    )


def _scale_to_even_integers(outline):
    """The rings by polygon and place, without repeated points, scaled so that midpoints are whole numbers too."""
    scale = 2 * max(
        Fraction(v).denominator
        for polygon in outline
        for ring in polygon
        for point in ring
        for v in point
    )
    return {
        (polygon_idx, ring_idx): [
            tuple(int(Fraction(value) * scale) for value in point)
            for point, _ in groupby(ring)
        ]
        for polygon_idx, polygon in enumerate(outline)
        for ring_idx, ring in enumerate(polygon)
    }


def _find_touch_points(rings):
    """Return the (ring ID, point) pairs where rings touch, or None if any segments form an invalid intersection."""
    segments = [
        (ring_id, idx, *endpoints)
        for ring_id, ring in rings.items()
        for idx, endpoints in enumerate(pairwise(ring))
    ]
    touch_points = set()
    for (left_id, i, a, b), (right_id, j, c, d) in combinations(segments, 2):
        if max(a, b) < min(c, d) or max(c, d) < min(a, b):
            continue
        shared = {p for p in (a, b) if _is_on_segment(p, c, d)} | {
            p for p in (c, d) if _is_on_segment(p, a, b)
        }
        crosses = (
            _cross(a, b, c) * _cross(a, b, d) < 0
            and _cross(c, d, a) * _cross(c, d, b) < 0
        )
        if (
            crosses
            or len(shared) > 1
            or (
                shared
                and left_id == right_id
                and j - i not in (1, len(rings[left_id]) - 2)
            )
        ):
            return None
        touch_points |= {
            (ring_id, point)
            for ring_id in (left_id, right_id)
            for point in shared
            if left_id != right_id
        }
    return touch_points


def _has_cycle(edges):
    """Detect a cycle by repeatedly pruning leaf edges and checking whether any edges remain."""
    endpoints = [node for edge in edges for node in edge]
    inner_edges = {edge for edge in edges if min(map(endpoints.count, edge)) > 1}
    return bool(inner_edges) and (inner_edges == edges or _has_cycle(inner_edges))


def is_valid(outline):
    """Return whether the outline is a valid multipolygon."""
    rings = _scale_to_even_integers(outline)
    if (
        min(map(len, rings.values())) < 4
        or (touch_points := _find_touch_points(rings)) is None
    ):
        return False
    for ring_id, ring in rings.items():
        for a, b in pairwise(ring):
            for start, end in pairwise(
                sorted(
                    {a, b}
                    | {
                        point
                        for _, point in touch_points
                        if _is_on_segment(point, a, b)
                    }
                )
            ):
                midpoint = ((start[0] + end[0]) // 2, (start[1] + end[1]) // 2)
                enclosing_ids = {
                    other_id
                    for other_id in rings
                    if other_id != ring_id and _ring_contains(rings[other_id], midpoint)
                }
                for polygon_idx in range(len(outline)):
                    ring_indices = {
                        ring_idx
                        for parent_idx, ring_idx in enclosing_ids
                        if parent_idx == polygon_idx
                    }
                    if (
                        ring_indices != ({0} if ring_id[1] else set())
                        if polygon_idx == ring_id[0]
                        else ring_indices == {0}
                    ):
                        return False
    return not _has_cycle(
        {(ring_id, (ring_id[0], point)) for ring_id, point in touch_points}
    )


def distance_to_segment(point, start, end):
    """Return the Euclidean distance from a point to a segment."""
    direction = complex(*end) - complex(*start)
    offset = complex(*point) - complex(*start)
    return (
        abs(offset - min(max((offset / direction).real, 0), 1) * direction)
        if direction
        else abs(offset)
    )


def assert_simplified(original, simplified, tolerance):
    """Assert that ``simplified`` is valid, is within ``tolerance`` of ``original``, and has no removable vertex."""

    def max_deviation(ring, first, last):
        return max(
            distance_to_segment(point, ring[first], ring[last])
            for point in ring[first:last]
        )

    assert is_valid(simplified) and [*map(len, simplified)] == [*map(len, original)]
    for polygon_idx, polygon in enumerate(simplified):
        for ring_idx, ring in enumerate(polygon):
            original_ring = original[polygon_idx][ring_idx]
            retained_indices = [
                *map(original_ring.index, ring[:-1]),
                len(original_ring) - 1,
            ]
            assert (
                len(ring) >= 4
                and ring[0] == ring[-1] == original_ring[0]
                and retained_indices == sorted(set(retained_indices))
            )
            assert all(
                max_deviation(original_ring, *endpoints) <= tolerance + 1e-9
                for endpoints in pairwise(retained_indices)
            )
            for vertex_idx in range(1, len(ring) - 1) if len(ring) > 4 else ():
                if (
                    max_deviation(
                        original_ring,
                        retained_indices[vertex_idx - 1],
                        retained_indices[vertex_idx + 1],
                    )
                    <= tolerance - 1e-9
                ):
                    reduced_polygon = [
                        *polygon[:ring_idx],
                        ring[:vertex_idx] + ring[vertex_idx + 1 :],
                        *polygon[ring_idx + 1 :],
                    ]
                    assert not is_valid(
                        [
                            *simplified[:polygon_idx],
                            reduced_polygon,
                            *simplified[polygon_idx + 1 :],
                        ]
                    )
