"""Test geometry validation and topology-preserving simplification against a brute-force pairwise segment check."""

import json
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from episurv import cli
from episurv.functions import topology
from episurv.functions.geometry import MULTIPOLYGON_TYPE, simplify_multipolygon
from episurv.functions.planar import orientation
from episurv.functions.topology import outline_fault, simplify_preserving_topology
from episurv.jobs.exports import publish_valid_outlines
from episurv.session import session_conf
from tests.helpers import read_published, run_sql, tuples, values, write_files
from tests.plain_geometry import assert_simplified, is_valid


def ring(*coordinates):
    points = [
        [float(x), float(y)]
        for x, y in zip(coordinates[::2], coordinates[1::2], strict=True)
    ]
    return [*points, points[0]]


def box(left, bottom, right, top):
    return ring(left, bottom, right, bottom, right, top, left, top)


OUTER_RING = box(0, 0, 10, 10)
SHAPES = {
    "hole": ([[OUTER_RING, box(2, 2, 4, 4)]], None),
    "repeated points": ([[ring(0, 0, 0, 0, 1, 0, 1, 1, 1, 1, 0, 0)]], None),
    "hole touching its shell": ([[OUTER_RING, ring(0, 5, 3, 4, 3, 6)]], None),
    "three rings at one point": (
        [[OUTER_RING, ring(0, 5, 3, 2, 3, 4), ring(3, 6, 3, 8, 0, 5)]],
        None,
    ),
    "island in a lake": (
        [[OUTER_RING, box(1, 1, 9, 9)], [ring(1, 5, 5, 1, 9, 5, 5, 9)]],
        None,
    ),
    "polygons touching twice": (
        [[OUTER_RING], [ring(10, 2, 14, 5, 10, 8, 12, 5)]],
        None,
    ),
    "two distinct points": ([[ring(0, 0, 1, 1, 1, 1)]], "too_few_points"),
    "one distinct point": ([[OUTER_RING, ring(1, 1, 1, 1, 1, 1)]], "too_few_points"),
    "bow tie": ([[ring(0, 0, 2, 2, 2, 0, 0, 2)]], "intersection"),
    "spike": ([[ring(0, 0, 4, 0, 2, 0, 2, 2)]], "intersection"),
    "line": ([[ring(0, 0, 1, 1, 2, 2)]], "intersection"),
    "ring touching itself": ([[ring(0, 0, 4, 0, 4, 4, 2, 0, 0, 4)]], "intersection"),
    "shared edge": ([[OUTER_RING], [box(10, 2, 12, 4)]], "intersection"),
    "hole outside": ([[OUTER_RING, box(12, 2, 14, 4)]], "misplaced_ring"),
    "hole in a hole": (
        [[OUTER_RING, box(1, 1, 9, 9), box(2, 2, 4, 4)]],
        "misplaced_ring",
    ),
    "shell in its hole": ([[box(2, 2, 4, 4), OUTER_RING]], "misplaced_ring"),
    "polygon in a polygon": (
        [[OUTER_RING], [ring(0, 5, 5, 0, 10, 5)]],
        "misplaced_ring",
    ),
    "crossing at its points": (
        [[OUTER_RING, ring(8, 5, 10, 4, 12, 5, 10, 6)]],
        "misplaced_ring",
    ),
    "hole from side to side": (
        [[OUTER_RING, ring(0, 5, 5, 4, 10, 5)]],
        "split_interior",
    ),
    "chain of holes": (
        [[OUTER_RING, ring(0, 5, 2, 4, 5, 5), ring(5, 5, 7, 4, 10, 5)]],
        "split_interior",
    ),
}
# Geometries that become invalid if each ring is simplified independently with a tolerance of 1.
SIMPLIFICATION_EDGE_CASES = [
    [[ring(0, 0, 5, -0.9, 10, 0, 10, 10, 0, 10), ring(4, -0.5, 6, -0.5, 5, 2)]],
    [[ring(0, 0, 5, -0.9, 10, 0, 10, 10, 0, 10), ring(4, -0.5, 6, -0.5, 5, -0.2)]],
    [[ring(0, 0, 5, 0.9, 10, 0, 10, 10, 0, 10)], [ring(4, 0.5, 6, 0.5, 5, 0.2)]],
    [[ring(0, 0, 5, -0.9, 10, 0, 10, 10, 6, 10, 5, -0.5, 4, 10, 0, 10)]],
]


def apply_to_outlines(spark, outlines, column_fn):
    df = spark.createDataFrame(
        list(enumerate(outlines)), f"id int, outline {MULTIPOLYGON_TYPE}"
    )
    return values(df.withColumn("result", column_fn(F.col("outline"))), "result", "id")


def simplify_test_outlines(spark, outlines, tolerance):
    return apply_to_outlines(
        spark,
        outlines,
        lambda outline: simplify_preserving_topology(
            outline, outline_fault(outline).isNull(), tolerance
        ),
    )


def generate_lattice_outline(rng):
    """Generate a few star-shaped rings on a coarse lattice, so vertices often lie exactly on other segments."""

    def make_star_ring(radius, num_points):
        x, y = (rng.randint(radius - 7, 7 - radius) for _ in "xy")
        offsets = [
            complex(rng.randint(-radius, radius), rng.randint(-radius, radius))
            for _ in range(num_points)
        ]
        return ring(
            *[
                value
                for offset in sorted(offsets, key=np.angle)
                for value in (x + offset.real, y + offset.imag)
            ]
        )

    shell = rng.choice(
        [
            make_star_ring(7, 12),
            box(-6, -6, 6, 6),
            ring(-7, 0, -5, -5, 0, -7, 5, -5, 7, 0, 5, 5, 0, 7, -5, 5),
        ]
    )
    holes = [
        make_star_ring(rng.choice([2, 3]), rng.randint(3, 6))
        for _ in range(rng.randint(0, 2))
    ]
    return [
        [shell, *holes],
        *[[make_star_ring(2, 4)] for _ in range(rng.choice([0, 0, 1]))],
    ]


def test_reports_reason_for_each_invalid_geometry(spark):
    outlines, expected_reasons = zip(*SHAPES.values(), strict=True)
    actual_reasons = [
        fault and fault.reason
        for fault in apply_to_outlines(spark, outlines, outline_fault)
    ]
    assert dict(zip(SHAPES, actual_reasons, strict=True)) == dict(
        zip(SHAPES, expected_reasons, strict=True)
    )
    assert [*map(is_valid, outlines)] == [reason is None for reason in expected_reasons]


def test_orientation_is_exact_for_nearly_collinear_points():
    offsets = np.indices((40, 40)).reshape(2, -1).T
    start = 0.5 + offsets * 2.0**-53
    end = np.full(offsets.shape, 12.0)
    point = np.full(offsets.shape, 24.0)
    assert (
        orientation(start, end, point).tolist()
        == np.sign(offsets[:, 1] - offsets[:, 0]).tolist()
    )


def test_preserves_validity_where_per_ring_simplification_fails(spark):
    assert all(map(is_valid, SIMPLIFICATION_EDGE_CASES))
    assert not any(
        map(
            is_valid,
            apply_to_outlines(
                spark,
                SIMPLIFICATION_EDGE_CASES,
                lambda outline: simplify_multipolygon(outline, 1),
            ),
        )
    )
    for before, after in zip(
        SIMPLIFICATION_EDGE_CASES,
        simplify_test_outlines(spark, SIMPLIFICATION_EDGE_CASES, 1),
        strict=True,
    ):
        assert_simplified(before, after, 1)


@pytest.mark.parametrize("tolerance", [0, 1.7, 50])
def test_validates_and_simplifies_outlines_with_touching_segments(spark, tolerance):
    rng = random.Random(tolerance)
    outlines = [generate_lattice_outline(rng) for _ in range(2500)] + [
        outline for outline, _ in SHAPES.values()
    ]
    validity = [*map(is_valid, outlines)]
    assert [
        fault is None for fault in apply_to_outlines(spark, outlines, outline_fault)
    ] == validity
    assert 400 < sum(validity) < 2000
    for before, was_valid, after in zip(
        outlines,
        validity,
        simplify_test_outlines(spark, outlines, tolerance),
        strict=True,
    ):
        if was_valid:
            assert_simplified(before, after, tolerance)
        else:
            assert after == before


def test_simplification_is_independent_of_batch_size_and_order(spark, monkeypatch):
    rng = random.Random(3)
    outlines = [generate_lattice_outline(rng) for _ in range(200)]
    batched_result = simplify_test_outlines(spark, outlines, 2)
    monkeypatch.setattr(topology, "POINTS_PER_PASS", 1)
    assert simplify_test_outlines(spark, outlines[::-1], 2)[::-1] == batched_result


def test_simplifies_dense_spiral_to_few_vertices(spark):
    angles = np.linspace(0, 8 * np.pi, 30_000)
    boundary = np.append(
        (3 + angles) * np.exp(1j * angles), ((2.7 + angles) * np.exp(1j * angles))[::-1]
    )
    (((simplified_ring,),),) = simplify_test_outlines(
        spark, [[[ring(*boundary.view(float))]]], 2
    )
    assert len(simplified_ring) < 400 and is_valid([[simplified_ring]])


def make_feature(zip_code, plant, geometry):
    return {
        "type": "Feature",
        "properties": {"zip": zip_code, "plant": plant},
        "geometry": geometry,
    }


def write_feature_collection(folder, features):
    return (
        write_files(folder, {"zips.geojson": json.dumps({"features": features})})
        + "/zips.geojson"
    )


def test_publishes_generated_areas_at_both_detail_levels(
    spark, generated_dir, tmp_path
):
    geometries = run_sql(
        generated_dir, "SELECT geojson FROM zip_areas WHERE json_valid(geojson)"
    )["geojson"].to_pylist()
    geometries = [
        geometry
        for geometry in map(json.loads, geometries)
        if geometry["type"] != "Point"
    ]
    path = write_feature_collection(
        tmp_path,
        [make_feature(str(n), None, geometry) for n, geometry in enumerate(geometries)],
    )
    with session_conf(spark, {"spark.sql.files.maxPartitionBytes": "20k"}):
        rows = publish_valid_outlines(spark, path).collect()
    assert (
        len({(row.zip, row.level) for row in rows}) == len(rows) == 2 * len(geometries)
    )
    for row in rows:
        geometry = geometries[int(row.zip)]
        before = (
            [geometry["coordinates"]]
            if geometry["type"] == "Polygon"
            else geometry["coordinates"]
        )
        point_counts = [
            sum(len(ring) for polygon in outline for ring in polygon)
            for outline in (before, row.outline)
        ]
        assert [row.plant, row.was_valid, row.points_before, row.points_after] == [
            "Other",
            is_valid(before),
            *point_counts,
        ]
        if row.was_valid:
            assert_simplified(
                before, row.outline, {"detail": 0.002, "overview": 0.02}[row.level]
            )


def test_cli_accepts_custom_property_names(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _master: spark)
    geometry = {"type": "Polygon", "coordinates": [OUTER_RING]}
    feature = {
        "properties": {"ZIP": 92037, "plant.name": "North"},
        "geometry": geometry,
    }
    options = [
        "--output",
        str(tmp_path),
        "--set",
        "titles",
        "{zip: ZIP, plant: plant.name}",
    ]
    cli.main(
        [
            "run",
            "publish_valid_outlines",
            "--input",
            write_feature_collection(tmp_path, [feature]),
            *options,
        ]
    )
    outlines_df = read_published(spark, str(tmp_path), "valid_outlines", "outlines")
    assert (
        tuples(outlines_df, "zip", "plant", "outline")
        == [("92037", "North", [[OUTER_RING]])] * 2
    )


def test_publish_overwrites_output_and_reports_invalid_and_unusable_areas(
    spark, tmp_path
):
    bow_tie = SHAPES["bow tie"][0]
    output_dir = str(tmp_path / "out")
    features = [
        make_feature(
            "1", "Old Works", {"type": "MultiPolygon", "coordinates": bow_tie}
        ),
        make_feature(
            "1",
            "North Works",
            {"type": "Polygon", "coordinates": [ring(0, 0, 1, 0.1, 2, 0, 2, 2)]},
        ),
        make_feature(
            "2",
            None,
            {
                "type": "Polygon",
                "coordinates": [[[*point, 9] for point in bow_tie[0][0]]],
            },
        ),
        make_feature("3", None, {"type": "Point", "coordinates": [0, 0]}),
    ]
    assert tuples(
        publish_valid_outlines(
            spark,
            write_feature_collection(tmp_path, features),
            output_dir,
            {"coarse": 0.5},
        )
    ) == [
        ("1", "coarse", "North Works", True, [[ring(0, 0, 2, 0, 2, 2)]], 5, 4),
        ("2", "coarse", "Other", False, bow_tie, 5, 5),
    ]
    assert tuples(
        read_published(spark, output_dir, "valid_outlines", "invalid_areas")
    ) == [("2", "Other", "intersection", 0, 0)]
    assert tuples(
        read_published(spark, output_dir, "valid_outlines", "unusable_areas"), "zip"
    ) == [("3",)]
    publish_valid_outlines(spark, write_feature_collection(tmp_path, []), output_dir)
    assert (
        read_published(spark, output_dir, "valid_outlines", "outlines").collect() == []
    )
