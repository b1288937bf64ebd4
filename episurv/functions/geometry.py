"""Functions for multipolygons, stored as nested arrays of polygons, rings, points and [x, y] coordinates."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from episurv.functions.numeric import finite
from episurv.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

POLYGON_TYPE = "array<array<array<double>>>"
MULTIPOLYGON_TYPE = f"array<{POLYGON_TYPE}>"
# The smallest valid ring is a triangle plus its closing point.
MIN_RING_POINTS = 4


def parse_multipolygon(geojson: Column) -> Column:
    """Parse a GeoJSON Polygon or MultiPolygon into an array of polygons; null for any other input."""

    def parse_coordinates(data_type: str) -> Column:
        json_options = {
            "allowSingleQuotes": "false",
            "columnNameOfCorruptRecord": "unreadable",
        }
        parsed = F.from_json(
            geojson, f"coordinates {data_type}, unreadable string", json_options
        )
        return F.get(
            F.filter(F.array(parsed), lambda record: record["unreadable"].isNull()), 0
        )["coordinates"]

    # Spark's JSON functions ignore trailing content after the first value, so wrap the input in an array to detect it.
    is_single_value = (
        F.json_array_length(F.concat(F.lit("["), geojson, F.lit("]"))) == 1
    )
    geom_type = F.when(is_single_value, F.get_json_object(geojson, "$.type"))
    return F.when(
        geom_type == "Polygon", F.array(parse_coordinates(POLYGON_TYPE))
    ).when(geom_type == "MultiPolygon", parse_coordinates(MULTIPOLYGON_TYPE))


def is_well_formed(multipolygon: Column) -> Column:
    """Check that a multipolygon and its polygons are non-empty, and each ring is closed with enough finite points."""

    def is_point(point: Column) -> Column:
        return (F.array_size(point) >= 2) & F.forall(
            point, lambda value: finite(value).isNotNull()
        )

    def is_ring(ring: Column) -> Column:
        is_closed = F.get(ring, 0) == F.try_element_at(ring, F.lit(-1))
        return (
            (F.array_size(ring) >= MIN_RING_POINTS)
            & is_closed
            & F.forall(ring, is_point)
        )

    def is_polygon(polygon: Column) -> Column:
        return (F.array_size(polygon) > 0) & F.forall(polygon, is_ring)

    return F.coalesce(
        (F.array_size(multipolygon) > 0) & F.forall(multipolygon, is_polygon),
        F.lit(False),
    )


def point_count(multipolygon: Column) -> Column:
    """Count the points in a multipolygon, including each ring's closing point."""
    return F.array_size(F.flatten(F.flatten(multipolygon)))


def simplify_multipolygon(multipolygon: Column, tolerance: float) -> Column:
    """Simplify each ring of a well-formed multipolygon independently with planar Douglas-Peucker (1973).

    Points are never moved, and rings that would collapse are left unchanged, so holes and islands are preserved.
    """

    @F.arrow_udf(MULTIPOLYGON_TYPE)
    def simplify(multipolygons: pa.Array) -> pa.Array:
        xy, (ring_offsets, _, _) = flatten_points(multipolygons)
        return filter_points(
            multipolygons, _douglas_peucker(xy, ring_offsets, tolerance)
        )

    return simplify(multipolygon)


def flatten_points(multipolygons: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Flatten a batch of well-formed multipolygons into xy coordinates and ring, polygon and multipolygon offsets."""
    polygons = multipolygons.flatten()
    rings = polygons.flatten()
    points = rings.flatten()
    values = points.flatten().to_numpy()
    x_indices = _list_offsets(points)[:-1]
    return np.column_stack([values[x_indices], values[x_indices + 1]]), [
        *map(_list_offsets, (rings, polygons, multipolygons))
    ]


def filter_points(multipolygons: pa.Array, keep_mask: np.ndarray) -> pa.Array:
    """Rebuild the multipolygons from the points selected by ``keep_mask``, given in ``flatten_points`` order."""
    xy, (ring_offsets, *outer_offsets) = flatten_points(multipolygons)
    cumulative_counts = np.concatenate([[0], np.cumsum(keep_mask)])
    nested = pa.array(xy[keep_mask].ravel())
    for offsets in (
        2 * np.arange(cumulative_counts[-1] + 1),
        cumulative_counts[ring_offsets],
        *outer_offsets,
    ):
        nested = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), nested)
    return nested


def find_farthest_points(
    xy: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index and distance of each span's farthest point from the segment joining its endpoints.

    Every span from ``first`` to ``last`` must have an interior point. Ties resolve to the lowest index.
    """
    sizes = last - first - 1
    starts = np.cumsum(sizes) - sizes
    span_ids = np.repeat(np.arange(len(sizes)), sizes)
    interior_indices = np.arange(len(span_ids)) + (first + 1 - starts)[span_ids]
    distance = _distance_to_segment(
        xy[interior_indices], xy[first][span_ids], xy[last][span_ids]
    )
    max_distance = np.maximum.reduceat(distance, starts)
    return (
        np.minimum.reduceat(
            np.where(distance == max_distance[span_ids], interior_indices, len(xy)),
            starts,
        ),
        max_distance,
    )


def _list_offsets(lists: pa.Array) -> np.ndarray:
    """Return each list's start offset in the flattened values, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])


def _douglas_peucker(
    xy: np.ndarray, ring_offsets: np.ndarray, tolerance: float
) -> np.ndarray:
    """Return a mask of the points to keep. Each iteration is vectorized over all remaining spans in the batch."""
    keep_mask = np.zeros(len(xy), bool)
    first = ring_offsets[:-1]
    last = ring_offsets[1:] - 1
    keep_mask[first] = keep_mask[last] = True
    while (has_interior := last - first > 1).any():
        first = first[has_interior]
        last = last[has_interior]
        farthest, max_distance = find_farthest_points(xy, first, last)
        should_split = max_distance > tolerance
        keep_mask[farthest[should_split]] = True
        first = np.append(first[should_split], farthest[should_split])
        last = np.append(farthest[should_split], last[should_split])
    is_collapsed = np.add.reduceat(keep_mask, ring_offsets[:-1]) < MIN_RING_POINTS
    return keep_mask | np.repeat(is_collapsed, np.diff(ring_offsets))


def _distance_to_segment(
    point: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    segment_vec = end - start
    point_vec = point - start
    squared_length = (segment_vec**2).sum(axis=1)
    projection = np.clip(
        (point_vec * segment_vec).sum(axis=1)
        / np.where(squared_length > 0, squared_length, 1),
        0,
        1,
    )
    return np.hypot(*(point_vec - projection[:, None] * segment_vec).T)
