"""Tests for file readers and writers. All file contents are synthetic and intentionally dirty."""

import json
from datetime import date
from functools import partial
from hashlib import sha1

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from episurv.jobs import ingest, wastewater
from episurv.plans import lookups, state_cases
from episurv.plans.catchment_map import parse_areas
from episurv.sources import csv_files, map_layers, site_files, text_files
from episurv.sources.folder_names import build_partitioned_writer
from episurv.sources.regional_tables import read_by_region, write_by_region
from episurv.workspace import new_scratch_path
from tests.helpers import read_published, tuples, write_files

LONG_NAMES = [
    ("Центральная станция аэрации " * 4)[:100],
    "下水処理場" * 20,
    "plain" * 60,
]


@settings(max_examples=8, deadline=None, database=None, derandomize=True)
@example(
    [
        None,
        "",
        " ",
        '"',
        '""',
        "\\",
        '\\"',
        "a,b",
        " a ",
        "#a",
        "a\nb",
        "a\r\nb",
        "\r",
        "007",
        "null",
        "\ufeff",
    ]
)
@given(st.lists(st.none() | st.text(' ,"\\\n\r\t#aé\x00'), min_size=50, max_size=100))
def test_snapshot_round_trips_arbitrary_text(spark, texts):
    schema = "first string, id int, count double, last string"
    path = new_scratch_path(spark, "csv")
    df = spark.createDataFrame(
        [(text, i, i / 7 if i else None, text) for i, text in enumerate(texts)], schema
    )
    csv_files.write_snapshot(df, path)
    assert tuples(csv_files.read_snapshot(spark, path, schema)) == tuples(df)


def test_read_snapshot_rejects_header_mismatch(spark, tmp_path):
    input_dir = write_files(tmp_path, {"part.csv": "b,a\n1,2\n"})
    with pytest.raises(Exception, match="header does not conform"):
        csv_files.read_snapshot(spark, input_dir, "a int, b int").collect()


def test_reads_csv_columns_by_header_name(spark, tmp_path):
    lines = [
        "\ufeffDay,unused,ZIP,Total pop.,ct",
        '2022-06-1,x,02139,"12,345",ND',
        "2022-06-02 23:00-08:00,,ND,n/a,35.5",
        ",,,,NaN",
    ]
    headers = {"day": "Day", "zip": "ZIP", "people": "Total pop."}
    input_dir = write_files(tmp_path, {"sheet.csv": "\n".join(lines)})
    df = csv_files.read_csv_by_header(
        spark,
        input_dir,
        "day date, zip string, people bigint, ct double",
        headers,
        ["ND"],
    )
    assert tuples(df) == [
        (None, None, None, None),
        (date(2022, 6, 1), "02139", 12345, None),
        (date(2022, 6, 2), None, None, 35.5),
    ]


def test_reads_and_parses_lookup_files(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"voc.txt": "\ufeffA,1\r\nB,2,3\r\n\r\nA,4\r\n", "voi.txt": "A,5"}
    )
    lines_df = text_files.read_lookup_files(spark, input_dir)
    assert lines_df.count() == 5
    assert tuples(lookups.parse_lookups(lines_df)) == [
        ("voc.txt", "A", "4", 2),
        ("voc.txt", "B", "2,3", 1),
        ("voi.txt", "A", "5", 1),
    ]


def test_read_id_lists_trims_and_deduplicates(spark, tmp_path):
    assert text_files.read_id_lists(spark, str(tmp_path)).collect() == []
    input_dir = write_files(
        tmp_path, {"list_name=excluded/ids.txt": " SEQ-1\t\r\n\nSEQ-1\nSEQ-2"}
    )
    assert tuples(text_files.read_id_lists(spark, input_dir)) == [
        ("excluded", "SEQ-1"),
        ("excluded", "SEQ-2"),
    ]


def test_curates_state_cases_from_snapshot_files(spark, tmp_path):
    contents = {
        "north feed/daily_cases_20240119.csv": "code,people,name,18-01-2024\n1,900,Upland,1\n",
        "north feed/daily_cases_20240120.csv": "code,people,name,19-01-2024,18-01-2024\r\n1,900,Upland,3,2\r\n",
        "north feed/daily_cases_20240121.csv.tmp": "code,peo",
    }
    files_df = text_files.read_snapshot_files(spark, write_files(tmp_path, contents))
    assert dict(tuples(files_df)) == contents
    assert tuples(state_cases.curate_state_cases(files_df)) == [
        ("Upland", date(2024, 1, 18), 2, 2, 900, 2),
        ("Upland", date(2024, 1, 19), 3, 5, 900, 1),
    ]


def test_group_files_fall_back_when_primary_is_missing(spark, tmp_path):
    def read_active_groups():
        return tuples(
            lookups.get_active_groups(text_files.read_group_files(spark, str(tmp_path)))
        )

    write_files(
        tmp_path,
        {
            "fallback.yml": "Z:\n  name: Zed\n  members: [Z.2, Z.1]\n  parent: Other\nOther:\n"
        },
    )
    assert read_active_groups() == [
        ("Other", None, None, [], 2),
        ("Z", "Zed", "Other", ["Z.1", "Z.2"], 1),
    ]
    write_files(
        tmp_path, {"primary.yml": "Other: {name: Rest, members: null, color: grey}"}
    )
    assert read_active_groups() == [("Other", "Rest", None, [], 1)]


def test_viral_load_reader_parses_partitions_from_path_and_columns_by_position(
    spark, tmp_path
):
    contents = {
        "region=R%C3%ADo d'Or/site=007/a.csv": "id,Day,Mean copies\n1,2022-01-01,5.5\n1,2022-01-01,5.5\n2,,NaN\n",
        "region=Ashby/site=A+B/b.csv": "run,date,gc/L\n3,2022-01-02,Infinity\n",
    }
    assert tuples(
        site_files.read_viral_load_files(spark, write_files(tmp_path, contents))
    ) == [
        (1, "Río d'Or", "007", date(2022, 1, 1), 5.5),
        (2, "Río d'Or", "007", None, None),
        (3, "Ashby", "A+B", date(2022, 1, 2), None),
    ]


def test_arbitrary_partition_values_round_trip(spark, tmp_path):
    names = [
        *LONG_NAMES,
        "Ashby",
        "",
        ".",
        "~QQ",
        "%41",
        "a/site=b",
        " x ",
        "__HIVE_DEFAULT_PARTITION__",
    ]
    assays = [
        (i, region, site, None, None)
        for i, (region, site) in enumerate(zip(names, names[1:] + names[:1]))
    ]
    df = spark.createDataFrame(
        assays, "id int, region string, site string, day date, copies double"
    )
    build_partitioned_writer(df, ["region", "site"]).csv(
        f"{tmp_path}/sites", header=True
    )
    assert (
        tuples(site_files.read_viral_load_files(spark, f"{tmp_path}/sites")) == assays
    )
    assert [
        row[:3]
        for row in tuples(site_files.read_lineage_sheets(spark, f"{tmp_path}/sites"))
    ] == [assay[:3] for assay in assays]


def test_each_lineage_sheet_is_parsed_with_its_own_header(spark, tmp_path):
    contents = {
        "region=A/site=n/sheet.csv": "row,Date,B.1,B.2\r\n1,2022-01-01,60,\r\n2,never,NA,4,9\r\n",
        "region=A/site=s/sheet.csv": 'row,Date,"X,Y",B.1\n3,2022-01-02,7.5\n',
    }
    assert tuples(
        site_files.read_lineage_sheets(spark, write_files(tmp_path, contents))
    ) == [
        (1, "A", "n", date(2022, 1, 1), [("B.1", 60)]),
        (2, "A", "n", None, [("B.2", 4)]),
        (3, "A", "s", date(2022, 1, 2), [("X,Y", 7.5)]),
    ]


def test_read_case_layers_parses_and_deduplicates_features(spark, tmp_path):
    report = {
        "object_id": 1,
        "region": "A",
        "pathogen": "covid",
        "ziptext": "02139",
        "case_count": 5,
        "extra": 1,
    }
    features = [{"attributes": {**report, "updatedate": 1641081599999}}] * 2 + [
        {"attributes": {"object_id": 2}}
    ]
    input_dir = write_files(
        tmp_path, {"page.json": json.dumps({"features": features}, indent=2)}
    )
    assert tuples(map_layers.read_case_layers(spark, input_dir, multi_line=True)) == [
        (1, "A", "covid", "02139", 5, date(2022, 1, 1)),
        (2, None, None, None, None, None),
    ]


def test_feature_collections_support_polygon_and_multipolygon(spark, tmp_path):
    polygon = [[[0, 0], [1, 0], [1, 1.5], [0, 0]]]
    geometries = [
        {"type": "Polygon", "coordinates": polygon},
        {"type": "MultiPolygon", "coordinates": [polygon]},
        None,
    ]
    features = [
        {"properties": {"area_id": i, "zip": 92000 + i}, "geometry": geometry}
        for i, geometry in enumerate(geometries)
    ]
    input_dir = write_files(
        tmp_path,
        {
            "zips.geojson": json.dumps(
                {"type": "FeatureCollection", "features": features}
            )
        },
    )
    areas_df = parse_areas(map_layers.read_area_collections(spark, input_dir))
    assert tuples(areas_df, "zip", "outline") == [
        ("92000", [polygon]),
        ("92001", [polygon]),
        ("92002", None),
    ]


def test_read_by_region_prunes_other_partitions(spark, tmp_path):
    names = ["Ashby", "ashby", "007", "", "Río/=%+ *", *LONG_NAMES]
    df = spark.createDataFrame(list(enumerate(names)), "id int, region string")
    write_by_region(df, str(tmp_path))
    assert tuples(read_by_region(spark, str(tmp_path))) == tuples(df)

    (file,) = tmp_path.glob(f"**/*={sha1(b'Ashby').hexdigest()}/*.parquet")
    file.write_text("no longer Parquet")
    for i, name in list(enumerate(names))[1:]:
        assert tuples(read_by_region(spark, str(tmp_path), name)) == [(i, name)]
    assert read_by_region(spark, str(tmp_path), "Nowhere").collect() == []


def test_many_regions_keep_bounded_file_count_and_partition_pruning(spark, tmp_path):
    df = spark.range(3000).selectExpr("id", "string(id % 1000) AS region")
    write_by_region(df, str(tmp_path), regions=1000)
    files = list(tmp_path.glob("regions/*/*.parquet"))
    assert len(files) <= 256
    assert tuples(read_by_region(spark, str(tmp_path))) == tuples(df)

    for file in files:
        if not file.parent.name.endswith(sha1(b"7").hexdigest()[:2]):
            file.write_text("no longer Parquet")
    assert tuples(read_by_region(spark, str(tmp_path), "7")) == [
        (7, "7"),
        (1007, "7"),
        (2007, "7"),
    ]


def test_jobs_read_raw_feed_files(spark, tmp_path):
    report = {
        "object_id": 1,
        "region": "A",
        "pathogen": "covid",
        "ziptext": "02139",
        "case_count": 5,
        "updatedate": 0,
    }
    contents = {
        "case_reports/page1.json": json.dumps(
            {"features": [{"attributes": report}]}, indent=2
        ),
        "zip_areas.csv": 'zip,plant,total_population,geojson,area_id\n02139,North Works,"1,200",,1\n',
        "state_case_files/feed/daily_cases_20240120.csv": "code,people,name,19-01-2024\n1,900,Upland,3\n",
        "wastewater_lineages/region=A/site=n/sheet.csv": "row,Date,B.1,B.2\n1,2022-01-01,60,10\n",
        "lineage_groups/fallback.yml": "B: {name: B, members: [B.1]}",
        "wastewater_assays.csv": "assay_id,region,site,pathogen,sample_date,copies,received_at,ct_replicates\n"
        '1,A,n,hepatitis,2022-01-01,,,"[35,""ND"",37]"\n',
    }
    input_dir = write_files(tmp_path, contents)
    sample_date = date(2022, 1, 1)
    cases = tuples(
        ingest.build_cases(spark, input_dir),
        "region",
        "case_count",
        "population",
        "catchment",
    )
    assert cases == [("A", 5, 1200, "NorthWorks"), ("Upland", 3, 900, None)]
    groups = tuples(
        wastewater.wastewater_prevalence(spark, input_dir), "group_key", "prevalence"
    )
    assert groups == [("B", 60), ("Other", 40)]
    assert tuples(wastewater.ct_daily_means(spark, input_dir)) == [
        ("A", "n", sample_date, 36, 36, 36)
    ]
    with pytest.raises(FileNotFoundError, match="no table lookup_lines"):
        ingest.load_lookups(spark, input_dir)


def test_wastewater_jobs_read_site_files(spark, tmp_path):
    site_partition = "region=A/site=n"
    jan = partial(date, 2022, 1)
    contents = {
        f"wastewater_assays/pathogen=covid/{site_partition}/2.csv": "Day,gc/L\r\n2022-01-01,7\r\n2022-01-02,1\r\n2022-01-02,\r\n",
        f"wastewater_assays/pathogen=covid/{site_partition}/1.csv": "date,copies\n,9\n\n2022-01-03,NaN\n2022-01-01,5\n",
        f"wastewater_assays/pathogen=mpox/{site_partition}/all.csv": 'date,plant,ratio\n2022-1-1,"North, ""old""",1.25e-300',
        f"wastewater_assays/pathogen=hepatitis/{site_partition}/a.csv": 'Date,A,B,C\n2022-01-01,35,"re-\nrun, 5"" late",37,99\n'
        '2022-01-02,ND,3" short\n2022-01-03, 34 \n',
        "wastewater_assays/pathogen=hepatitis/region=A/site=s/a.csv": "Date\n2022-01-01,30\n",
        "wastewater_assays/pathogen=hepatitis/region=A/site=s/empty.csv": "",
    }
    input_dir = write_files(tmp_path, contents)
    loads_df = wastewater.refresh_wastewater_from_files(
        spark, input_dir, f"{input_dir}/out"
    )
    assert tuples(loads_df, "pathogen", "sample_date", "copies") == [
        ("covid", jan(1), 7),
        ("covid", jan(2), None),
        ("covid", jan(3), None),
        ("mpox", jan(1), 1.25e-300),
    ]
    short_series_df = read_published(
        spark, f"{input_dir}/out", "site_loads", "short_series"
    )
    assert tuples(short_series_df, "pathogen", "measurements") == [
        ("covid", 1),
        ("mpox", 1),
    ]
    assert tuples(
        wastewater.ingest_hepatitis_sheets(spark, input_dir).drop(
            "region", "ct_trailing"
        )
    ) == [
        ("n", jan(1), 2, 36, 36),
        ("n", jan(2), 0, None, 37),
        ("n", jan(3), 1, 34, 34),
        ("s", jan(1), 0, None, None),
    ]


def test_sequence_refresh_reads_id_lists_and_provider_sheets(spark, tmp_path):
    header = "notes,host,zipcode,sample_id,record_id,collection_date,location,originating_lab,authors,"
    lines = [
        f"x,,02139,SEQ-{n},{n},2024-01-02,Veloria/T/A,Campus Lab,,,"
        for n in range(1, 7)
    ]
    contents = {
        "sample_metadata.csv": "\n".join(
            [f"{header}percent_coverage_cds,received_at", *lines]
        ),
        "lineage_calls.csv": 'taxon,lineage,call_id,received_at\r\nSEQ-2,"",1,\r\nSEQ-3,,2,\r\n',
        "lookup_lines/voc.txt": "",
        "sample_lists/list_name=excluded/ids.txt": "\ufeffSEQ-1 \r\n",
        "sample_lists/list_name=public_lab/ids.txt": "SEQ-2\nSEQ-2\n",
        "sample_lists/list_name=provider/a.csv": "supplied_by,room,sample_id\nOld,1,SEQ-3\nOld,1,SEQ-4\nOld,1,SEQ-5\n",
        "sample_lists/list_name=provider/b.csv": 'supplied_by,room,sample_id\n" Née, ""B""\n",2, SEQ-5\n,2,SEQ-3\n'
        'First,2,SEQ-6\n"",2,SEQ-6\n',
    }
    sequences_df = ingest.refresh_sequences_from_files(
        spark, write_files(tmp_path, contents)
    )
    assert tuples(
        sequences_df, "sample_id", "zipcode", "sequencer", "provider", "lineage"
    ) == [
        ("SEQ-2", "02139", "Public Lab", "Public Lab", ""),
        ("SEQ-3", "02139", "Campus Lab", "Campus Lab", None),
        ("SEQ-4", "02139", "Campus Lab", "Old", None),
        ("SEQ-5", "02139", "Campus Lab", ' Née, "B"\n', None),
        ("SEQ-6", "02139", "Campus Lab", "", None),
    ]
