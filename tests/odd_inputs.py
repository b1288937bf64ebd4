"""Generate small raw tables in which nearly every row contains an edge case or invalid value.

All names and values are synthetic, and the malformed text is intentional. Rows are sampled with a fixed seed
from pools of edge-case values, then partially duplicated and shuffled.
"""

import json
import math
import random
from datetime import date, datetime, time, timedelta

REGIONS = [
    "Ashby",
    "Ashby",
    "Ashby",
    "ashby",
    "Río d'Or",
    " 007",
    'A, "B" = 100%+',
    "\U0001f9ea",
    "Ａ",
]
SITES = ["NorthWorks", "NorthWorks", "Other", "Río+/ %41", "007", ""]
ZIPS = ["02139", "2139", "92037", "92038", "92039", "100000"]
LINEAGES = [
    *(f"ONA.{n}" for n in (1, 1, 2, 3, 4, 5, 10)),
    "ona.1",
    "DOL.1",
    "LAP.1",
    "X`,1",
    "Other",
    "epiweek",
    "",
]
NULL_AND_NON_FINITE_VALUES = [None, math.nan, math.inf, -math.inf]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Return the rows of every raw table, keyed by table name."""
    rng = random.Random(seed)
    log_tables = {
        "sample_metadata": ("record_id", _generate_sample_metadata(rng)),
        "lineage_calls": ("call_id", _generate_lineage_calls(rng)),
        "case_reports": ("object_id", _generate_case_reports(rng)),
        "wastewater_assays": ("assay_id", _generate_wastewater_assays(rng)),
        "wastewater_lineages": ("row_id", _generate_wastewater_lineages(rng)),
        "sgtf_tests": ("row_id", _generate_sgtf_tests(rng)),
    }
    return {
        **{
            table: _add_ingestion_metadata(rng, id_column, rows)
            for table, (id_column, rows) in log_tables.items()
        },
        "sample_lists": _generate_sample_lists(rng),
        "lookup_lines": _generate_lookup_lines(),
        "lineage_groups": _generate_lineage_groups(),
        "zip_areas": _generate_zip_areas(rng),
        "state_case_files": _generate_state_case_files(rng),
        "growth_reports": _generate_growth_reports(rng),
    }


def _add_ingestion_metadata(
    rng: random.Random, id_column: str, rows: list[dict]
) -> list[dict]:
    """Assign uncorrelated IDs and ingestion timestamps, and duplicate some rows to simulate redelivery."""
    ids = rng.sample(range(-len(rows), len(rows)), len(rows))
    ingested_rows = [
        {
            **row,
            id_column: row_id,
            "received_at": datetime(2023, 6, 1)
            + timedelta(days=rng.choice([0, 0, 30, 214])),
        }
        for row_id, row in zip(ids, rows, strict=True)
    ]
    ingested_rows += rng.choices(ingested_rows, k=len(ingested_rows) // 10)
    rng.shuffle(ingested_rows)
    return ingested_rows


def _sample_with_edge_cases(
    rng: random.Random, default: object, edge_cases: list, edge_rate: float = 0.15
) -> object:
    return rng.choice(edge_cases) if rng.random() < edge_rate else default


def _random_recent_date(rng: random.Random, lookback_days: int = 60) -> date:
    return date(2024, 1, 22) - timedelta(days=rng.randrange(lookback_days))


def _random_sample_id(rng: random.Random) -> str | None:
    number = rng.randrange(700)
    edge_cases = [
        f"SEQ-0{number}",
        f"SEQ-{number}-R2",
        f"seq-{number}",
        f"SEQ-x SEQ-{number}",
        "SEQ-٣",
        "",
        None,
    ]
    return _sample_with_edge_cases(
        rng,
        f"SEQ-{number}",
        [*edge_cases, f"PHL-{number % 20}", f' "{number % 5}", \\'],
    )


def _generate_sample_metadata(rng: random.Random) -> list[dict]:
    dates = [
        "2024-1-5",
        "2023-02-29",
        "1999-12-31",
        "2000-01-01",
        "2023-12",
        "1/2/24",
        " 2024-01-02",
        "2024-01-02\n",
    ]
    locations = [
        "Veloria/Tarnmark",
        "Veloria//Ashby",
        "Veloria/T//Town",
        "veloria/T/Ashby",
        "Elsewhere/T/Ashby",
        None,
    ]
    zips = [
        " 92037 -12",
        "92037:1",
        "02139.0",
        "92037.00",
        "9 2",
        "nan",
        " nan-1",
        "NaN",
        "",
        "-1",
        "92037\n",
        "٩",
    ]
    labs = [
        "Campus Lab",
        "Campus desk",
        "Public Lab",
        "Public",
        "Chain",
        ' Lab "A", Río ',
        "Two\r\nlines\n",
        "",
        None,
    ]
    return [
        {
            "sample_id": _random_sample_id(rng),
            "collection_date": _sample_with_edge_cases(
                rng,
                str(_random_recent_date(rng, rng.choice([40, 400]))),
                [*dates, "NaT", None],
            ),
            "location": _sample_with_edge_cases(
                rng,
                f"Veloria/Tarnmark/{rng.choice(REGIONS)}{rng.choice(['', '/Town'])}",
                locations,
            ),
            "authors": rng.choice(
                ["A team", "A team", "Contract Lab", "Contract Lab ", None]
            ),
            "originating_lab": rng.choice(labs),
            "zipcode": _sample_with_edge_cases(
                rng, rng.choice(ZIPS), [*zips, None], 0.3
            ),
            "host": _sample_with_edge_cases(
                rng, "Human", ["Environment", "Environmental", "environment", None]
            ),
        }
        for _ in range(1500)
    ]


def _generate_lineage_calls(rng: random.Random) -> list[dict]:
    return [
        {
            "taxon": _sample_with_edge_cases(
                rng,
                _random_sample_id(rng),
                [f"run1|{_random_sample_id(rng)}_S1", "CONTROL"],
            ),
            "lineage": _sample_with_edge_cases(
                rng, rng.choice(LINEAGES), ["None", "Unassigned", "none", None]
            ),
        }
        for _ in range(1500)
    ]


def _generate_sample_lists(rng: random.Random) -> list[dict]:
    padding_templates = ["{}", "{}", " {}\t", "\x0b{}\r\f", "\xa0{}"]
    return [
        {
            "list_name": rng.choice(
                [
                    "excluded",
                    "public_lab",
                    "provider",
                    "provider",
                    "provider",
                    "Excluded",
                ]
            ),
            "sample_id": _sample_with_edge_cases(
                rng,
                rng.choice(padding_templates).format(_random_sample_id(rng)),
                [None, " "],
                0.05,
            ),
            "supplied_by": rng.choice(["DORM", "Schools", "", None]),
        }
        for _ in range(500)
    ]


def _generate_lookup_lines() -> list[dict]:
    onyx_lines = [f"ONA.{number},Onyx-like" for number in (1, 2, 3, 4, 10)]
    other_label_lines = ["Other,Onyx", "ona.1,Other"]
    files = {
        "voc.txt": [
            *onyx_lines,
            "ONA.5,Dol",
            "\tONA.5,Onyx,mixed\r",
            "DOL.1,Dol",
            "DOL.1,",
            ",x",
            "",
            *other_label_lines,
        ],
        "voi.txt": [
            "LAP.1,Lapis-like",
            "DOL.1,Lapis-like",
            "ONA.2 ,Lapis-like",
            "LAP.2",
            "LAP.2",
        ],
        "lab_aliases.txt": [
            "Campus desk,Campus Lab",
            "Public,Public Lab",
            "Chain,Public",
        ],
        "provider_aliases.txt": [
            "DORM, Residences",
            "Core Lab,Never",
            "Public,Public Lab (east)",
        ],
        "VOC.txt": ["LAP.1,Onyx-like", "no comma"],
    }
    return [
        {"file_name": name, "line_text": line}
        for name, lines in files.items()
        for line in lines
    ]


def _generate_lineage_groups() -> list[dict]:
    entries = [
        ("primary", "ONA", "First try", ["DOL.1"], None, "#111111"),
        ("fallback", "All", None, ["ONA.1", "GONE.1", "GONE.1", None], "ONA", None),
        ("primary", "Mixed", "Mixed", ["ONA.2", "X`,1", ""], "ONA", None),
        (
            "primary",
            "ONA",
            "Onyx",
            ["ONA.2", "ONA.10", None, "ONA.1", "ONA.1", "GONE.2"],
            None,
            "#222222",
        ),
        ("primary", "Other", "Other", ["LAP.1", "GONE.3"], None, None),
        ("primary", "Empty", "Empty", [], "Nobody", None),
        ("Primary", "Other", "Other", None, None, "#333333"),
    ]
    columns = ["config", "group_key", "display_name", "members", "parent", "color"]
    return [dict(zip(columns, entry, strict=True)) for entry in entries]


def _generate_case_reports(rng: random.Random) -> list[dict]:
    rows = []
    for _ in range(50):
        pathogen = rng.choice(["covid", "covid", "covid", "mpox", "COVID"])
        region = rng.choice([*REGIONS, ""])
        zip_code = rng.choice([*ZIPS, "", None])
        series_key = {"region": region, "pathogen": pathogen, "ziptext": zip_code}
        day = rng.choice(
            [date(2021, 6, 20), date(2021, 6, 28), date(2023, 11, 1), date(2023, 12, 1)]
        )
        cumulative_cases = 0.0
        for _ in range(rng.choice([1, 3, 25])):
            cumulative_cases += rng.choice([0, 0.0005, 2.5, 14, 70, -9])
            updated_at = datetime.combine(
                day, rng.choice([time.min, time(12), time.max])
            )
            count = _sample_with_edge_cases(
                rng, cumulative_cases, NULL_AND_NON_FINITE_VALUES
            )
            rows.append(
                {
                    **series_key,
                    "case_count": count,
                    "updatedate": _sample_with_edge_cases(
                        rng, updated_at, [None], 0.05
                    ),
                }
            )
            day += timedelta(days=rng.choice([0, 1, 1, 3, 7, 10]))
    return rows


def _generate_zip_areas(rng: random.Random) -> list[dict]:
    square = [[0, 0], [0.5, 0.001], [1, 0], [1, 1], [0, 1], [0, 0]]
    geometries = [
        json.dumps({"type": "Polygon", "coordinates": [square]}),
        '{"type":"Polygon","coordinates":[[[0,',
        None,
    ]
    populations = ["0", "n/a", "-5", "1 000", "12\n", "1234567890123", "", None]
    return [
        {
            "zip": rng.choice([*ZIPS[:-1], " 92037", "1", "2", "3", "4", None]),
            "total_population": _sample_with_edge_cases(
                rng, rng.choice(["12,345", " 1,0,00 ", "007"]), populations, 0.4
            ),
            "plant": rng.choice(["North Works", " North  Works", "007", " ", None]),
            "geojson": rng.choice(geometries),
        }
        for _ in range(30)
    ]


def _generate_state_case_files(rng: random.Random) -> list[dict]:
    edge_case_cells = ["", "NA", "-3", "+1", "1.0", " 2", "9" * 16]

    def generate_csv() -> str:
        days = [f"{_random_recent_date(rng, 15):%d-%m-%Y}" for _ in range(12)]
        headers = [
            _sample_with_edge_cases(
                rng, day, ["31-02-2024", "1-01-2024", "2024-01-01", "total", ""]
            )
            for day in days
        ]
        lines = [
            ",".join(
                [rng.choice(["code", "\ufeffcode"]), "01-01-2024", "name", *headers]
            )
        ]
        for _ in range(5):
            cells = [
                _sample_with_edge_cases(rng, str(rng.randrange(4)), edge_case_cells)
                for _ in range(13)
            ]
            fields = [
                "01",
                rng.choice(["1000", "2000", "x"]),
                rng.choice(["Ashby", "Upland", "Upland ", ""]),
                *cells,
            ]
            lines.append(",".join(fields[: rng.choice([0, 2, 8, 15, 15, 16])]))
        return rng.choice(["\n", "\r\n"]).join([*lines, *rng.choice([[], [""]])])

    days_by_feed = {
        "a": [11, 12],
        "b": [15, 21, 22],
        "c": [21],
        "": [13],
        "old": [11, 22],
        "unreal": [32],
    }
    names = [
        f"{feed}/daily_cases_202401{day}.csv"
        for feed, days in days_by_feed.items()
        for day in days
    ]
    names += [
        "a/daily_cases_20240120.csv.tmp",
        "a/Daily_cases_20240120.csv",
        "a/x/daily_cases_20240120.csv",
        "notes",
    ]
    files = [
        {"file_name": name, "file_text": generate_csv()}
        for name in [*names, "a/daily_cases_20240119.csv\n"]
    ]
    return [*files, {"file_name": "blank/daily_cases_20240120.csv", "file_text": ""}]


def _generate_wastewater_assays(rng: random.Random) -> list[dict]:
    ct_values = [
        "35.2",
        " 38 ",
        "40.000000",
        "36.55",
        "ND",
        "ND",
        "",
        None,
        "37.",
        ".5",
        "-1",
        "1e1",
        "36\n",
    ]
    return [
        {
            "region": rng.choice([*REGIONS[:6], ""]),
            "site": rng.choice(SITES),
            "pathogen": rng.choice(["covid", "covid", "mpox", "hepatitis", "Covid"]),
            "sample_date": _sample_with_edge_cases(
                rng, _random_recent_date(rng), [None, date(2024, 2, 1)], 0.05
            ),
            "copies": _sample_with_edge_cases(
                rng,
                rng.lognormvariate(3, 2),
                [*NULL_AND_NON_FINITE_VALUES, 0.0, 0.0, -0.0, -4.0],
                0.25,
            ),
            "ct_replicates": _sample_with_edge_cases(
                rng, rng.choices(ct_values, k=3), [None, []]
            ),
        }
        for _ in range(1500)
    ]


def _generate_wastewater_lineages(rng: random.Random) -> list[dict]:
    def random_share() -> dict | None:
        pct = _sample_with_edge_cases(
            rng, rng.randrange(240) / 4, [*NULL_AND_NON_FINITE_VALUES, 0.0, -2.0], 0.25
        )
        return _sample_with_edge_cases(
            rng, {"lineage": rng.choice([*LINEAGES, None]), "pct": pct}, [None], 0.05
        )

    return [
        {
            "region": rng.choice(REGIONS[:5]),
            "site": rng.choice(SITES),
            "sample_date": _sample_with_edge_cases(
                rng, _random_recent_date(rng, 50), [None], 0.05
            ),
            "shares": _sample_with_edge_cases(
                rng, [random_share() for _ in range(rng.randrange(7))], [None], 0.05
            ),
        }
        for _ in range(450)
    ]


def _generate_sgtf_tests(rng: random.Random) -> list[dict]:
    def random_count(upper_bound: int) -> int | None:
        return _sample_with_edge_cases(rng, rng.randrange(upper_bound), [None, 0, -1])

    return [
        {
            "region": _sample_with_edge_cases(
                rng, rng.choice(REGIONS[:5]), REGIONS[5:], 0.08
            ),
            "test_date": _sample_with_edge_cases(
                rng, _random_recent_date(rng, 300), [None], 0.05
            ),
            "sgtf_all": random_count(12),
            "sgtf_likely": random_count(9),
            "sgtf_unlikely": _sample_with_edge_cases(rng, None, [1], 0.02),
            "total_positive": random_count(40),
        }
        for _ in range(400)
    ]


def _generate_growth_reports(rng: random.Random) -> list[dict]:
    return [
        {
            "region": rng.choice([*REGIONS, ""]),
            "feed": rng.choice(["clinical", "clinical", "wastewater", "Clinical"]),
            "lineage": rng.choice(
                ["ONA.1", "Recombinants", "recombinants", "Recombinants ", None]
            ),
            "total_count": rng.choice([5, 6, 100, None]),
            "growth_rate": rng.choice(
                [0.05, -0.05, 0.051, -0.2, 0.0, *NULL_AND_NON_FINITE_VALUES]
            ),
            "first_date": _sample_with_edge_cases(
                rng, _random_recent_date(rng), [None], 0.3
            ),
            "last_date": _random_recent_date(rng),
            "advantage": rng.choice(["12.5%", "nan%", None]),
        }
        for _ in range(120)
    ]
