"""Test parallel reads of CSV files and GeoJSON feature collections against Python's parsers. All data is synthetic."""

import csv
import gzip
import io
import itertools
import json
import random
import re
import tracemalloc

import pyarrow as pa
import pytest

from episurv.jobs import exports, ingest
from episurv.operators.guards import DataQualityError
from episurv.session import session_conf
from episurv.sources import csv_files, csv_syntax, map_layers, split_records
from episurv.sources.csv_syntax import CSV_SYNTAX
from episurv.sources.feature_syntax import FEATURE_SYNTAX
from episurv.sources.split_records import read_records
from tests.helpers import get_query_plan, tuples, write_files

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
EDGE_CASE_FRAGMENTS = [
    *' ,,"""\\\n\n\r{}[]:#é\x00\uffff\U0001f9ea',
    "007",
    '"features": [',
    '","',
]


def override_split_size(spark, size):
    return session_conf(
        spark,
        {MAX_PARTITION_BYTES_KEY: str(size), "spark.sql.files.openCostInBytes": "0"},
    )


def generate_edge_case_text(rng, max_fragments=8):
    return "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(0, max_fragments)))


def csv_field(text):
    needs_quotes = text is not None and (text == "" or set(text) & set(',"\r\n'))
    return '"{}"'.format(text.replace('"', '""')) if needs_quotes else text or ""


def generate_edge_case_csv(line_end="\n"):
    """Return CSV text and its expected rows: file number, record number, starting line number and fields."""
    rng = random.Random(0)
    records = [
        [rng.choice([None, "plain", generate_edge_case_text(rng)]) for _ in "abc"]
        for _ in range(150)
    ]
    records.insert(70, ["longer than many splits", 'x,y,z\n\n"quoted",\n' * 30, None])
    text, expected = f'a,"b",c{line_end}', []
    for record_number, fields in enumerate(records, 1):
        expected.append((1, record_number, text.count("\n") + 1, *fields))
        text += ",".join(map(csv_field, fields)) + line_end * rng.choice([1, 1, 1, 2])
    return text, expected


def read_with_positions(spark, path):
    return csv_files.read_csv_by_header(
        spark, path, "a string, b string, c string", placed=True
    )


@pytest.mark.parametrize(
    ("split_bytes", "line_end"), [(61, "\n"), (97, "\r\n"), (1 << 20, "\n")]
)
def test_csv_records_are_independent_of_split_size(
    spark, tmp_path, split_bytes, line_end
):
    text, expected = generate_edge_case_csv(line_end)
    with override_split_size(spark, split_bytes):
        df = read_with_positions(
            spark,
            write_files(tmp_path, {"one.csv": "\ufeff" + text.removesuffix(line_end)}),
        )
    assert tuples(df) == expected
    reference_rows = [
        fields for fields in csv.reader(io.StringIO(text, newline="")) if fields
    ]
    assert [
        [field or "" for field in record[3:]] for record in expected
    ] == reference_rows[1:]


def quote_state_after(line, in_quotes):
    """Return whether a line ends inside a quoted field, scanning one character at a time."""
    state = "quoted" if in_quotes else "field start"
    for character in line:
        if state == "quoted":
            state = "just closed" if character == '"' else "quoted"
        elif character == '"' and state != "bare":
            state = "quoted"
        else:
            state = "field start" if character == "," else "bare"
    return state == "quoted"


def test_quote_states_match_reference_parser_for_all_short_lines():
    lines = [
        "".join(line) + "\n"
        for length in range(8)
        for line in itertools.product('a,"', repeat=length)
    ]
    rng = random.Random(2)
    for batch in [
        *([line] for line in lines),
        *(rng.choices(lines, k=6) for _ in range(500)),
    ]:
        expected = [
            list(
                itertools.accumulate(
                    batch,
                    lambda in_quotes, line: quote_state_after(line, in_quotes),
                    initial=start,
                )
            )
            for start in (False, True)
        ]
        assert (
            csv_syntax._compute_quote_states(pa.array(batch, pa.binary())).tolist()
            == expected
        )


def test_fields_match_python_csv_reader_for_all_short_records():
    texts = [
        "".join(text)
        for length in range(1, 10)
        for text in itertools.product('a,"', repeat=length)
    ]
    records = [text for text in texts if not quote_state_after(text, False)]
    parsed = CSV_SYNTAX.parse(pa.array(records)).to_pylist()
    assert [[field or "" for field in fields] for fields in parsed] == list(
        csv.reader(records)
    )
    assert CSV_SYNTAX.parse(pa.array([',"",', None, '""'])).to_pylist() == [
        [None, "", None],
        [],
        [""],
    ]
    assert CSV_SYNTAX.parse(pa.array([], pa.string())).to_pylist() == []


@pytest.mark.parametrize("split_bytes", [9, 1 << 20])
def test_non_utf8_bytes_are_preserved_and_later_scans_do_not_reparse(
    spark, tmp_path, split_bytes
):
    (tmp_path / "one.csv").write_bytes('a,b,c\né,"é\nNée é",x\n'.encode("latin-1"))
    with override_split_size(spark, split_bytes):
        df = read_with_positions(spark, str(tmp_path))
    assert tuples(df.selectExpr("hex(a)", "hex(b)", "c")) == [
        ("E9", "E90A4EE96520E9", "x")
    ]
    assert not re.search("from_csv|Python|Arrow|hashpartitioning", get_query_plan(df))


@pytest.mark.parametrize(
    ("split_bytes", "read_twice"), [(300, ["large.csv"]), (1 << 20, [])]
)
def test_only_files_larger_than_a_split_are_read_twice(
    spark, tmp_path, monkeypatch, split_bytes, read_twice
):
    text, expected = generate_edge_case_csv()
    input_dir = write_files(
        tmp_path, {"large.csv": text, "small.csv": 'c,b,a\n"x\ny",2,1\n'}
    )
    prescanned_files = []
    original_split_starts = split_records._split_starts

    def spy_split_starts(lines, syntax):
        file_keys = [row.file for row in lines.select("file").distinct().collect()]
        paths_df = split_records.list_file_paths(spark, input_dir)
        prescanned_files.extend(
            row.path.rsplit("/")[-1]
            for row in paths_df.filter(paths_df.file.isin(file_keys)).collect()
        )
        return original_split_starts(lines, syntax)

    monkeypatch.setattr(split_records, "_split_starts", spy_split_starts)
    with session_conf(spark, {MAX_PARTITION_BYTES_KEY: str(split_bytes)}):
        assert tuples(read_with_positions(spark, input_dir)) == [
            *expected,
            (2, 1, 2, "1", "2", "x\ny"),
        ]
    assert prescanned_files == read_twice


def test_single_file_is_read_by_multiple_tasks(spark, tmp_path):
    text, expected = generate_edge_case_csv()
    with override_split_size(spark, 200):
        records_df = read_records(
            spark, write_files(tmp_path, {"one.csv": text}), CSV_SYNTAX
        )
    assert records_df.count() == len(expected) + 1
    assert len(records_df.inputFiles()) >= len(text) // 200


def test_single_partition_snapshot_has_bounded_rows_per_file(spark, tmp_path):
    csv_files.write_snapshot(
        spark.range(600_000, numPartitions=1), f"{tmp_path}/numbers"
    )
    df = csv_files.read_snapshot(spark, f"{tmp_path}/numbers", "id bigint")
    assert tuples(
        df.filter("id >= 0").groupBy("_metadata.file_name").count(), "count"
    ) == [
        (100_000,),
        (250_000,),
        (250_000,),
    ]


def test_records_are_unchanged_with_small_batches_and_no_broadcast(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(split_records, "fits_broadcast", lambda _table: False)
    monkeypatch.setattr(
        split_records,
        "BATCH_CONF",
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    )
    text, expected = generate_edge_case_csv()
    with override_split_size(spark, 300), session_conf(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        assert (
            tuples(read_with_positions(spark, write_files(tmp_path, {"one.csv": text})))
            == expected
        )


def test_both_passes_use_same_splits_when_session_conf_changes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        split_records,
        "fits_broadcast",
        lambda _table: spark.conf.set(MAX_PARTITION_BYTES_KEY, "333") or True,
    )
    text, expected = generate_edge_case_csv()
    with override_split_size(spark, 300):
        assert (
            tuples(read_with_positions(spark, write_files(tmp_path, {"one.csv": text})))
            == expected
        )


def test_quotes_in_unquoted_fields_do_not_affect_later_records(spark, tmp_path):
    lines = ['3" pipe,"two\nlines",x', '1,2,5" and 6"', '"a ""b""",,'] * 20
    with override_split_size(spark, 150):
        df = read_with_positions(
            spark, write_files(tmp_path, {"one.csv": "\n".join(["a,b,c", *lines])})
        )
    expected = [
        ('3" pipe', "two\nlines", "x"),
        ("1", "2", '5" and 6"'),
        ('a "b"', None, None),
    ]
    assert [row[3:] for row in tuples(df)] == expected * 20


def test_column_order_can_differ_between_files(spark, tmp_path):
    contents = {
        "1.csv": "c,b,a\n3,2,1\n6\n",
        "2.csv": 'a,"two\nlines",c,b\n7,x,9,8,spare\n',
        "3.csv": "b,a,c",
    }
    (tmp_path / "4.csv.gz").write_bytes(gzip.compress(b'b,c,a\n"x\ny",,z\n'))
    assert tuples(
        read_with_positions(spark, write_files(tmp_path, contents | {"5.csv": ""}))
    ) == [
        (1, 1, 2, "1", "2", "3"),
        (1, 2, 3, None, None, "6"),
        (2, 1, 3, "7", "8", "9"),
        (4, 1, 2, "z", "x\ny", None),
    ]


@pytest.mark.parametrize(
    ("text", "finding"),
    [('a,b,c\n1,2,"thr', "cut short"), ("a,c\n1,2\n", "titled 'b'")],
)
def test_rejects_truncated_csv_or_missing_column(spark, tmp_path, text, finding):
    with pytest.raises(DataQualityError, match=f"bad.csv.*{finding}"):
        read_with_positions(
            spark,
            write_files(tmp_path, {"good.csv": "a,b,c\n1,2,3\n", "bad.csv": text}),
        )


@pytest.mark.parametrize("split_bytes", [61, 1 << 20])
def test_rejects_csv_when_truncated_line_spans_final_splits(
    spark, tmp_path, split_bytes
):
    input_dir = write_files(
        tmp_path, {"bad.csv": "a,b,c\n" + "1,2,3\n" * 30 + '1,2,"' + "x" * 200}
    )
    with session_conf(
        spark, {MAX_PARTITION_BYTES_KEY: str(split_bytes)}
    ), pytest.raises(DataQualityError, match="cut short"):
        read_with_positions(spark, input_dir)


def test_metadata_export_preserves_record_positions_on_hadoop_filesystem(
    spark, tmp_path
):
    header = "host,unused,percent_coverage_cds,zipcode,originating_lab,authors,location,collection_date,sample_id"
    record = '"",x,99.5,02139, Lab\\ ,"Née, A.\n""B""",,2024-1-2,SEQ-1'
    write_files(
        tmp_path,
        {
            "metadata.csv": "\n".join(
                [header, record, record, ",,NaN,,,,,,", ",,-Infinity,,,,,,"]
            )
        },
    )
    with override_split_size(spark, 50), session_conf(
        spark, {"fs.viewfs.mounttable.exports.link./in": f"file://{tmp_path}"}
    ):
        records_df = exports.load_metadata_export(
            spark, "viewfs://exports/in/metadata.csv"
        )
    fields = ("SEQ-1", "2024-1-2", None, 'Née, A.\n"B"', " Lab\\ ", "02139", "", 99.5)
    assert tuples(records_df) == [
        (1, 2, *fields),
        (2, 4, *fields),
        (3, 6, *[None] * 8),
        (4, 7, *[None] * 8),
    ]


def test_exports_without_ids_are_deduplicated_by_file_order(spark, tmp_path):
    header = "sample_id,collection_date,location,authors,originating_lab,zipcode,host,percent_coverage_cds\n"
    submissions = [
        f'SEQ-1,2024-01-0{day},Veloria/T/A,"One\nTwo",Lab,02139,,99\n'
        for day in (9, 8, 7)
    ]
    contents = {
        "sample_metadata.csv": header + "".join(submissions),
        "lineage_calls.csv/1.csv": "taxon,lineage\nSEQ-1,Z.1\nSEQ-1,Z.2\n",
        "lineage_calls.csv/2.csv": "lineage,note,taxon\nA.1,,run|SEQ-1\n",
        "lookup_lines/voc.txt": "",
        "sample_lists/list_name=excluded/ids.txt": "",
    }
    sequences_df = ingest.build_sequences(spark, write_files(tmp_path, contents))
    assert [
        (row.collection_date.day, row.lineage) for row in sequences_df.collect()
    ] == [(7, "A.1")]


def generate_edge_case_features():
    rng = random.Random(1)
    return [
        {
            "type": "Feature",
            "properties": {
                "area_id": n,
                "zip": generate_edge_case_text(rng),
                "features": [{"plant": "not this one"}],
            },
            "geometry": rng.choice(
                [
                    None,
                    {
                        "coordinates": [[[n, 0.5]] * rng.choice([1, 1, 60])],
                        "type": "Polygon",
                    },
                ]
            ),
            "note": generate_edge_case_text(rng, 40),
        }
        for n in range(30)
    ]


def collect_areas(df):
    return [(*row[:-1], json.loads(row[-1] or "null")) for row in tuples(df)]


@pytest.mark.parametrize(
    ("split_bytes", "indent"), [(131, None), (709, 1), (1 << 20, None)]
)
def test_feature_collection_matches_paginated_input_for_any_split_size(
    spark, tmp_path, split_bytes, indent
):
    features = generate_edge_case_features()
    decoy = [{"properties": {"area_id": -1}}]
    collection = {
        "name": "features",
        'x"features': decoy,
        "crs": {"features": decoy},
        "features": features,
        "}": decoy,
    }
    pages = [
        json.dumps({"features": features[start : start + 7]})
        for start in range(0, 30, 7)
    ]
    collection_json = json.dumps(collection, indent=indent, ensure_ascii=False) + "\n"
    input_dir = write_files(
        tmp_path, {"one.geojson": collection_json, "pages.json": "\n".join(pages)}
    )
    expected = collect_areas(
        map_layers.read_area_collections(spark, f"{input_dir}/pages.json")
    )
    assert [area[1::3] for area in expected] == [
        (feature["properties"]["zip"], feature["geometry"]) for feature in features
    ]
    with override_split_size(spark, split_bytes):
        combined_df = map_layers.read_area_collections(
            spark, input_dir, multi_line=True
        )
    assert collect_areas(combined_df) == [area for area in expected for _ in range(2)]


@pytest.mark.parametrize("split_bytes", [7, 1 << 20])
@pytest.mark.parametrize("rest", ["{}},", "{}}\n", '{"zip": "}}]}'])
def test_rejects_truncated_feature_collection(spark, tmp_path, rest, split_bytes):
    input_dir = write_files(
        tmp_path, {"one.geojson": '{"features": [{"properties": ' + rest}
    )
    with session_conf(
        spark, {MAX_PARTITION_BYTES_KEY: str(split_bytes)}
    ), pytest.raises(DataQualityError, match="cut short"):
        map_layers.read_area_collections(spark, input_dir, multi_line=True)


@pytest.mark.parametrize("split_bytes", [16, 1 << 20])
def test_error_response_is_not_treated_as_empty_collection(
    spark, tmp_path, split_bytes
):
    contents = {
        "empty.json": '{"crs": {}, "features": [], "extent": {"x": {}, "y": {}}, "more": {}}\n',
        "error.json": '{"name": "features", "error": {"code": {}, "features": [{}]}, "more": {}}\n',
    }
    input_dir = write_files(tmp_path, contents)
    with override_split_size(spark, split_bytes):
        assert map_layers.read_area_collections(
            spark, f"{input_dir}/empty.json", multi_line=True
        ).isEmpty()
        with pytest.raises(
            DataQualityError, match="error.json has no member 'features'"
        ):
            exports.publish_valid_outlines(
                spark, f"{input_dir}/error.json", str(tmp_path / "out")
            )
    assert not (tmp_path / "out").exists()


def test_feature_collection_is_parsed_in_batches_with_bounded_memory():
    feature = json.dumps(
        {"geometry": {"coordinates": [[[0.123456, 1.234567]] * 100]}}
    ).encode()
    lines = [line + b"}" for line in (b"," + feature).split(b"}")[:-1]] * 500
    state = {
        "quoted": 0,
        "depth": 1,
        "in_features": True,
        "has_features": True,
        "records": 1,
    }
    constants = {
        "file": 1,
        "split": 1,
        "start": {"state": state, "lines_before": 2, "ends_file": False},
    }
    batch = pa.RecordBatch.from_pylist([constants | {"line": line} for line in lines])
    schema = pa.schema(
        split_records.FRAGMENT_FIELDS | {"record": FEATURE_SYNTAX.record_type}
    )
    tracemalloc.start()
    try:
        parsed_batches = split_records._parse_splits(
            [batch] * 200,
            FEATURE_SYNTAX.cut,
            FEATURE_SYNTAX.first_state,
            FEATURE_SYNTAX.parse,
            schema,
        )
        parsed_bytes = sum(
            parsed["record"].view(pa.binary()).total_values_length
            for parsed in parsed_batches
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert parsed_bytes == 100_000 * len(feature) and peak_bytes < parsed_bytes / 20
