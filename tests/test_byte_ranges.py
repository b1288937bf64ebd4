"""Test byte-range reads of large files and lazy record parsing. All file contents are synthetic."""

import gzip
import itertools
import json
from codecs import BOM_UTF8

import pytest

from episurv.jobs import exports
from episurv.operators.guards import DataQualityError
from episurv.session import session_conf
from episurv.sources import byte_ranges, csv_files, split_records
from episurv.sources.csv_syntax import CSV_SYNTAX
from episurv.sources.feature_syntax import FEATURE_SYNTAX
from tests.helpers import NO_BROADCAST_CONF, get_query_plan, tuples, write_files
from tests.test_large_files import (
    MAX_PARTITION_BYTES_KEY,
    generate_edge_case_features,
    generate_edge_case_csv,
    override_split_size,
)

CSV_HEADER = "sample_id,collection_date,location,authors,originating_lab,zipcode,host,percent_coverage_cds\n"


def read_single_use(spark, path):
    return csv_files.read_csv_by_header(
        spark, path, "a string, b string, c string", placed=True, single_use=True
    )


def test_large_export_avoids_full_materialization_and_text_scan(
    spark, tmp_path, monkeypatch
):
    text = CSV_HEADER + "".join(
        f'SEQ-{n},,,"One\nTwo",,007,"",{n}\n' for n in range(5000)
    )
    materialized_dfs = []
    original_materialize = split_records.materialize
    monkeypatch.setattr(
        split_records,
        "materialize",
        lambda *args: materialized_dfs.append(args[0]) or original_materialize(*args),
    )
    with override_split_size(spark, 20_000):
        records_df = exports.load_metadata_export(
            spark, write_files(tmp_path, {"a b+%20é.csv": text})
        )
    assert tuples(records_df) == [
        (n + 1, 2 * n + 2, f"SEQ-{n}", None, None, "One\nTwo", None, "007", "", n)
        for n in range(5000)
    ]
    assert sum(df.count() for df in materialized_dfs) < 50
    assert not any(
        "Scan text" in get_query_plan(df) for df in [*materialized_dfs, records_df]
    )
    assert (
        records_df.selectExpr("spark_partition_id()").distinct().count()
        >= len(text) // 20_000
    )


def test_header_lookup_does_not_reparse_file(spark, tmp_path):
    with override_split_size(spark, 300):
        records_df = split_records.read_records(
            spark,
            write_files(tmp_path, {"1.csv": generate_edge_case_csv()[0]}),
            CSV_SYNTAX,
            True,
        )
    header_df = records_df.filter("record_no = 1")
    assert "Arrow" in get_query_plan(records_df) and "Arrow" not in get_query_plan(
        header_df
    )
    assert tuples(header_df, "record") == [(["a", "b", "c"],)]


@pytest.mark.parametrize("mark", [b"", BOM_UTF8])
def test_lines_are_read_exactly_once_across_range_and_block_boundaries(
    tmp_path, monkeypatch, mark
):
    monkeypatch.setattr(byte_ranges, "BLOCK_BYTES", 3)
    monkeypatch.setattr(byte_ranges, "SEARCH_BYTES", 2)
    path = tmp_path / "one.txt"
    for text in (
        bytes(text)
        for length in range(8)
        for text in itertools.product(b"a\n", repeat=length)
    ):
        size = path.write_bytes(mark + text)
        for step in range(1, size + 1):
            ranges = [
                (start, min(start + step, size)) for start in range(0, size, step)
            ]
            batches = [
                lines
                for bounds in ranges
                for lines in byte_ranges.read_lines(str(path), size, *bounds, b"\n")
            ]
            assert [line.as_py() for lines in batches for line in lines] == [
                line + b"\n" for line in text.splitlines()
            ]


def test_rejects_file_that_grew_after_listing(tmp_path):
    write_files(tmp_path, {"one.csv": "a\nb\nc\n"})
    with pytest.raises(OSError, match="one.csv has changed"):
        list(byte_ranges.read_lines(f"{tmp_path}/one.csv", 4, 0, 4, b"\n"))


@pytest.mark.parametrize(("split_bytes", "line_end"), [(97, "\r\n"), (700, "\n")])
def test_single_use_read_returns_all_records_for_any_split_size(
    spark, tmp_path, monkeypatch, split_bytes, line_end
):
    monkeypatch.setattr(byte_ranges, "BLOCK_BYTES", 40)
    text, expected = generate_edge_case_csv(line_end)
    long_header_csv = "\n" * 100 + '"{}",c,b,a\n,3,2,1'.format("spare\n" * 30)
    contents = {
        "1.csv": "\ufeff" + text,
        "2.csv": long_header_csv,
        "3.csv": "b,a,c\n5,4,6\n",
        "4.csv": "",
    }
    with override_split_size(spark, split_bytes):
        df = read_single_use(spark, write_files(tmp_path, contents))
    assert tuples(df) == [
        *expected,
        (2, 1, 132, "1", "2", "3"),
        (3, 1, 2, "4", "5", "6"),
    ]


@pytest.mark.parametrize(
    ("header", "end", "finding"),
    [("a,b,c", '"x', "cut short"), ("a,d,c", "x", "titled 'b'")],
)
def test_single_use_read_rejects_malformed_file_eagerly(
    spark, tmp_path, header, end, finding
):
    csv_dir = write_files(tmp_path, {"bad.csv": f"{header}\n" + "1,2,3\n" * 30 + end})
    with override_split_size(spark, 61), pytest.raises(
        DataQualityError, match=f"bad.csv.*{finding}"
    ):
        read_single_use(spark, csv_dir)


@pytest.mark.parametrize("is_small", [True, False])
def test_possibly_compressed_files_fall_back_to_spark_text_source(
    spark, tmp_path, monkeypatch, is_small
):
    monkeypatch.setattr(
        split_records,
        "fits_broadcast",
        lambda _df: spark.conf.set(MAX_PARTITION_BYTES_KEY, "333") or is_small,
    )
    monkeypatch.setattr(
        split_records,
        "BATCH_CONF",
        {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"},
    )
    text, expected = generate_edge_case_csv()
    (tmp_path / "2.csv.gz").write_bytes(gzip.compress(text.encode()))
    with override_split_size(spark, 300), session_conf(spark, NO_BROADCAST_CONF):
        df = read_single_use(spark, write_files(tmp_path, {"1.csv": text}))
    assert tuples(df) == [
        (file_no, *record[1:]) for file_no in (1, 2) for record in expected
    ]


def test_byte_range_features_match_spark_text_source(spark, tmp_path):
    file_names = ["one.geojson", "one.unknown"]
    write_files(
        tmp_path,
        dict.fromkeys(
            file_names, json.dumps({"features": generate_edge_case_features()}) + "\n"
        ),
    )
    with override_split_size(spark, 709):
        dfs = [
            split_records.read_records(
                spark, f"{tmp_path}/{name}", FEATURE_SYNTAX
            ).drop("file")
            for name in file_names
        ]
    byte_range_rows, text_source_rows = map(tuples, dfs)
    assert byte_range_rows == text_source_rows and len(byte_range_rows) == 30
