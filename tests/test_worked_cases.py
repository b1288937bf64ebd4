"""Test jobs on small inputs. Expected rows are calculated by hand from the business rules, not generated by code.

All places, labs and figures are fictional. 2 May 2021 and 7 January 2024 are Sundays.
"""

from datetime import date, datetime, time, timedelta
from functools import partial

import pytest

from episurv.cli import JOBS
from tests.helpers import run_jobs_concurrently, sorted_rows, write_inputs

CASES = {}


def register_case(job, columns, expected, **tables):
    """Register a job's input tables and its expected output rows for the given columns."""
    CASES[job] = (tables, columns.split(), expected)


def table(columns, rows, **constants):
    return [dict(zip(columns.split(), row, strict=True)) | constants for row in rows]


def may(day):
    return date(2021, 5, 1) + timedelta(days=day - 1)


def jan(day):
    return date(2024, 1, 1) + timedelta(days=day - 1)


def noon(day):
    return datetime.combine(day, time(12))


def make_case_reports(rows, pathogen="covid", region="A"):
    timestamped_rows = [(zip_code, noon(day), count) for zip_code, day, count in rows]
    return table(
        "ziptext updatedate case_count",
        timestamped_rows,
        region=region,
        pathogen=pathogen,
    )


def make_assays(pathogen, rows):
    return table("site sample_date copies", rows, region="A", pathogen=pathogen)


def make_wastewater_lineages(rows):
    nested_rows = [
        (site, day, table("lineage pct", shares.items())) for site, day, shares in rows
    ]
    return table("site sample_date shares", nested_rows, region="A")


def lookups(**files):
    return table(
        "file_name line_text",
        [(f"{name}.txt", line) for name, lines in files.items() for line in lines],
    )


def make_sequence_tables(rows):
    """Build the sample metadata and lineage call tables from (region, collection date, lineage, ZIP code) tuples."""
    samples = [
        (f"SEQ-{n}", f"Veloria/T/{region}", str(day), zip_code)
        for n, (region, day, _, zip_code) in enumerate(rows)
    ]
    return {
        "sample_metadata": table("sample_id location collection_date zipcode", samples),
        "lineage_calls": table(
            "taxon lineage", [(f"run|SEQ-{n}", row[2]) for n, row in enumerate(rows)]
        ),
    }


VALID_SAMPLE_FIELDS = {"location": "Veloria/T/A", "collection_date": "2024-01-02"}

# Input validation

register_case(
    "check_lookup_lines",
    "line_id line_text field_count",
    [(2, "", 1), (4, '"B,1",x', 3), (5, "C", 1), (6, "C", 1)],
    lookup_lines=lookups(
        voc=["A,x", "", "A,", '"B,1",x'], voi=["C", "C"], lab_aliases=["unchecked"]
    ),
)
register_case(
    "check_zip_codes",
    "record_id raw_zipcode",
    [(4, "9210A"), (5, "٠٢١٣٩")],
    sample_metadata=table(
        "record_id sample_id zipcode",
        [
            (1, "a", "02139-4307"),
            (2, "b", " nan :1"),
            (3, "c", None),
            (4, "d", "9210A"),
            (4, "d", "9210A"),
        ]
        + [(5, "e", "٠٢١٣٩"), (6, "f", "mistyped"), (7, "f", "92101.0")],
        **VALID_SAMPLE_FIELDS,
    ),
)
register_case(
    "check_join_keys",
    "side join_key record_count newest_id",
    [("calls", "7", 2, 2), ("samples", "7", 2, 3), ("zips", "01", 2, 3)],
    sample_metadata=table(
        "record_id sample_id",
        [(1, "SEQ-7"), (2, "SEQ-07"), (2, "SEQ-07"), (3, "SEQ-7-R2")],
    ),
    lineage_calls=table("taxon", [("x/SEQ-7/y",), ("SEQ-7",), (None,), (None,)]),
    zip_areas=table("zip", [("01",), ("1",), ("01",)]),
)
register_case(
    "check_lineage_groups",
    "config group_key problem detail",
    [
        ("fallback", "Other", "no_other", ""),
        ("fallback", "Y", "no_color_or_parent", ""),
        ("fallback", "Y", "no_members", ""),
        ("primary", "X", "no_name", ""),
        ("primary", "X", "unknown_member", "x.1"),
        ("primary", "X", "unknown_parent", "Y"),
    ],
    lineage_groups=table(
        "config group_key display_name members parent color",
        [
            ("primary", "X", "Replaced", [], None, None),
            ("primary", "X", None, ["X.1", "x.1", None], "Y", None),
            ("primary", "Other", "Rest", None, None, "grey"),
            ("fallback", "Y", "Why", [], None, None),
        ],
    ),
    wastewater_lineages=make_wastewater_lineages([("n", None, {"X.1": 0})]),
)

# Timeliness

register_case(
    "feed_freshness",
    "feed pathogen last_date days_behind series silent_series",
    [
        ("case_reports", "covid", jan(20), 1, 3, 1),
        ("case_reports", "mpox", jan(10), 11, 1, 0),
        ("wastewater_assays", "covid", jan(-9), 30, 1, 1),
    ],
    case_reports=make_case_reports(
        [
            ("1", jan(20), 1),
            ("2", jan(0), 1),
            ("3", jan(-1), 1),
            ("3", jan(22), 1),
            (None, may(1), 1),
        ]
    )
    + make_case_reports([(None, jan(10), 1), ("stray", may(1), 1)], "mpox"),
    wastewater_assays=make_assays(
        "covid", [("n", jan(-9), None), ("undated", None, 1)]
    ),
)
register_case(
    "sequencing_turnaround",
    "month_start sequences median_days p90_days",
    # Sample 1 takes 10 days to get its first valid call. Sample 2 takes 2 days after its collection date is
    # corrected. Sample 3 has an invalid collection date (later than its receipt date).
    [(jan(1), 2, 6, 9.2)],
    sample_metadata=table(
        "sample_id collection_date received_at",
        [
            ("SEQ-1", "2024-01-01", noon(jan(4))),
            ("SEQ-2", "2023-11-01", noon(jan(-50))),
            ("SEQ-2", "2024-01-05", noon(jan(7))),
            ("SEQ-3", "2024-01-20", noon(jan(2))),
        ],
        location="Veloria/T/A",
    ),
    lineage_calls=table(
        "taxon lineage received_at",
        [
            ("SEQ-1", "None", noon(jan(5))),
            ("SEQ-1", "X", noon(jan(11))),
            ("SEQ-1", "X.1", noon(jan(19))),
        ]
        + [("SEQ-2", "X", noon(jan(-43))), ("SEQ-3", "X", noon(jan(3)))],
    ),
)
register_case(
    "wastewater_early_warning",
    "lineage first_in_wastewater lead_days",
    [
        ("EARLY", jan(3), 6),
        ("LATE", jan(8), -3),
        ("OLD", jan(3), None),
        ("UNSEEN", jan(8), None),
    ],
    wastewater_lineages=make_wastewater_lineages(
        [
            ("n", jan(3), {"OLD": 90, "EARLY": 1, "LATE": 0}),
            ("s", jan(8), {"LATE": 5, "UNSEEN": 1}),
        ]
    ),
    **make_sequence_tables(
        [
            ("A", jan(1), "OLD", None),
            ("A", jan(9), "EARLY", None),
            ("A", jan(5), "LATE", None),
        ]
    ),
)

# Samples and variants

register_case(
    "attribute_samples",
    "sample_id lab sequencer provider",
    [
        ("PHL-5", "Clinic", "Public Lab", "Town Clinic"),
        ("SEQ-1", None, "Core Lab", "Core Lab"),
        ("SEQ-2", "Campus Lab", "Campus Lab", "Town Clinic"),
        ("SEQ-3", "Campus Lab", "Contract Lab", "Contract Lab"),
        ("SEQ-4", "campus", "Public Lab", "campus"),
    ],
    sample_metadata=table(
        "sample_id originating_lab authors",
        [
            ("SEQ-1", None, None),
            ("SEQ-2", "CAMPUS", None),
            ("SEQ-3", "Campus Lab", "Contract Lab"),
        ]
        + [("SEQ-4", "campus", "Contract Lab"), ("PHL-5", "Clinic", None)],
        **VALID_SAMPLE_FIELDS,
    ),
    sample_lists=table(
        "list_name sample_id supplied_by",
        [
            ("provider", "SEQ-2", "Dorms"),
            ("provider", " SEQ-2\t", "Clinic"),
            ("public_lab", "SEQ-4\r", None),
        ]
        + [("provider", "SEQ-3", "Dorms"), ("provider", "SEQ-3", None)],
    ),
    lookup_lines=lookups(
        lab_aliases=["CAMPUS,Campus Lab"],
        provider_aliases=["Clinic,Town Clinic", "Town Clinic,No"],
    ),
)
register_case(
    "lineage_catalog",
    "position section lineage",
    [
        (1, "voc", "A.10"),
        (2, "voc", "A.2"),
        (3, "voi", "A.2"),
        (4, "other", "A.2.1"),
        (5, "other", "a.2"),
    ],
    lookup_lines=lookups(voc=["A.2,x", "A.10,x", "UNSEEN,x"], voi=["A.2,y"]),
    **make_sequence_tables(
        [
            ("A", jan(1), name, None)
            for name in ["a.2", "A.2", "A.2", "A.2.1", "A.10", None]
        ]
    ),
)
register_case(
    "lineage_ancestry_rollup",
    "lineage parent sequences clade_sequences first_date listed_as family needs_listing",
    [
        ("", None, 1, 1, jan(7), None, None, False),
        (".B", None, 0, 1, jan(6), None, None, False),
        (".B.", ".B", 1, 1, jan(6), None, None, False),
        ("A", None, 0, 5, jan(1), None, None, False),
        ("A.1", "A", 1, 4, jan(2), "A.1", "Onyx", False),
        ("A.1.5", "A.1", 0, 3, jan(2), "A.1", "Onyx", False),
        ("A.1.5.1", "A.1.5", 2, 2, jan(2), "A.1", "Onyx", True),
        ("A.1.5.2", "A.1.5", 1, 1, jan(4), "A.1.5.2", "Jade", False),
        ("A.10", "A", 1, 1, jan(1), None, None, False),
    ],
    lookup_lines=lookups(voc=["A.1,Onyx", "A.1.5.2,Jade"], voi=["A,Ruby"]),
    **make_sequence_tables(
        [
            ("A", jan(day), name, None)
            for day, name in enumerate(
                ["A.10", "A.1.5.1", "A.1.5.1", "A.1.5.2", "A.1", ".B.", ""], 1
            )
        ]
    ),
)

# In region A, Onyx accounts for one of two sequences in week 1 and both in week 3. Region B detects it a week earlier.
TAKEOVER_TABLES = {
    "lookup_lines": lookups(voc=["O.1,Onyx"], voi=["J.1,Jade"]),
    "case_reports": make_case_reports(
        [
            ("1", may(1), 100),
            ("1", may(3), 140),
            ("1", may(10), 200),
            ("1", may(17), 230),
        ]
    ),
    **make_sequence_tables(
        [
            ("A", may(2), "O.1", None),
            ("A", may(8), "J.1", None),
            ("A", may(9), None, None),
        ]
        + [
            ("A", may(16), "O.1", None),
            ("A", may(17), "O.1", None),
            ("B", may(1), "O.1", None),
        ]
    ),
}
register_case(
    "variant_over_time",
    "region epiweek position family sequences share",
    [("A", may(2), 1, "Onyx", 1, 0.5), ("A", may(2), 2, "Other", 1, 0.5)]
    + [("A", may(16), 1, "Onyx", 2, 1), ("A", may(16), 2, "Other", 0, 0)]
    + [("B", may(-5), 1, "Onyx", 1, 1), ("B", may(-5), 2, "Other", 0, 0)],
    **TAKEOVER_TABLES,
)
register_case(
    "variant_takeover_weeks",
    "region family first_week week50 week99 delay_days",
    [
        ("A", "Onyx", may(2), may(16), may(16), 7),
        ("B", "Onyx", may(-5), may(-5), may(-5), 0),
    ],
    **TAKEOVER_TABLES,
)
register_case(
    "variant_case_estimates",
    "region family epiweek new_cases variant_cases cumulative_cases",
    [("A", "Onyx", may(2), 40, 20, 20), ("A", "Onyx", may(16), 30, 30, 50)]
    + [("A", "Other", may(2), 40, 20, 20), ("A", "Other", may(16), 30, 0, 20)]
    + [("B", "Onyx", may(-5), 0, 0, 0), ("B", "Other", may(-5), 0, 0, 0)],
    **TAKEOVER_TABLES,
)
register_case(
    "variant_focus_over_time",
    "position label sequences share",
    [
        (1, "G", 2, 0.2),
        *[(position, name, 1, 0.1) for position, name in enumerate("ABCD", 2)],
    ]
    + [(6, "Other Onyx lineages", 2, 0.2), (7, "Other", 2, 0.2)],
    lookup_lines=lookups(voc=[*[f"{name},Onyx-like" for name in "ABCDEFG"], "X,onyx"]),
    **make_sequence_tables([("A", jan(1), name, None) for name in "GGFEDCBAXY"]),
)
register_case(
    "filter_cube",
    "recency zipcode provider sequencer sequences lineages",
    # The samples are 0, 7 and 200 days old. All come from the core lab, so filtering on it leaves the counts unchanged.
    [
        (recency, zip_code, provider, sequencer, *counts)
        for recency, includes_oldest in [
            ("183", False),
            ("30", False),
            ("365", True),
            ("7", False),
            ("all", True),
        ]
        for zip_code, counts in [
            (None, (3, 2) if includes_oldest else (2, 1)),
            ("1", (2, 1) if includes_oldest else (1, 0)),
        ]
        for provider in (None, "Core Lab")
        for sequencer in (None, "Core Lab")
    ],
    **make_sequence_tables(
        [("A", jan(8), "X", None), ("A", jan(1), None, "1"), ("A", jan(-192), "Y", "1")]
    ),
)
register_case(
    "backfill_variant_history",
    "as_of epiweek family sequences delta",
    # The sample gets a lineage call, an updated call at midnight on a Sunday and a corrected collection date, and is
    # then withdrawn. A late-arriving older call has no effect.
    [
        (jan(7), jan(0), "Other", 1, 1),
        (jan(14), jan(0), "Onyx", 1, 1),
        (jan(14), jan(0), "Other", 0, -1),
    ]
    + [
        (jan(28), jan(-7), "Onyx", 1, 1),
        (jan(28), jan(0), "Onyx", 0, -1),
        (jan(35), jan(-7), "Onyx", 0, -1),
    ],
    lookup_lines=lookups(voc=["O.1,Onyx"]),
    sample_metadata=table(
        "collection_date received_at",
        [
            ("2024-01-01", noon(jan(2))),
            ("2023-12-30", noon(jan(22))),
            ("Unknown", noon(jan(29))),
        ],
        sample_id="SEQ-1",
        location="Veloria/T/A",
    ),
    lineage_calls=table(
        "call_id lineage received_at",
        [
            (2, "X", noon(jan(6))),
            (3, "O.1", datetime(2024, 1, 7)),
            (1, "None", noon(jan(15))),
        ],
        taxon="SEQ-1",
    ),
)

# Cases

register_case(
    "seqs_per_case_filtered",
    "ziptext date cases new_cases new_sequences sequences",
    # ZIP 2 stopped reporting long ago but still gets per-ZIP rows; ZIP 3 never reported and gets none.
    [
        (None, jan(1), 0, 0, 2, 2),
        (None, jan(2), 10, 10, 0, 2),
        ("1", jan(2), 10, 0, 0, 0),
        ("2", jan(1), 0, 0, 1, 1),
    ],
    case_reports=make_case_reports([("1", jan(2), 70), ("2", may(1), 5)]),
    sample_metadata=table(
        "sample_id zipcode originating_lab collection_date",
        [("a", "2", "Public Lab", "2024-01-01"), ("b", "3", "Public Lab", "2024-01-01")]
        + [("c", "1", "Clinic", "2024-01-01"), ("d", "1", "Public Lab", "2022-01-01")],
        location="Veloria/T/A",
    ),
)
register_case(
    "state_case_revisions",
    "region updatedate snapshots first_cases last_cases revisions last_revised",
    [("Upland", jan(1), 4, 5, 5, 2, jan(5))],
    state_case_files=table(
        "file_name file_text",
        [
            (
                f"feed/daily_cases_2024010{day}.csv",
                f"code,people,name,01-01-2024,02-01-2024\n1,9,Upland,{cells}\n",
            )
            for day, cells in [(2, "5"), (3, "7,1"), (4, "NA,1"), (5, "5,1"), (6, "5,")]
        ],
    ),
)
# The cumulative count for ZIP 09 drops and recovers during daily reporting. ZIP 1 is in the weekly reporting period,
# with a ten-day gap between its reports.
IRREGULAR_REPORT_TABLES = {
    "case_reports": make_case_reports(
        [
            ("09", may(1), 10),
            ("09", may(2), 6),
            ("09", may(3), 12),
            ("1", jan(1), 7),
            ("1", jan(11), 21),
        ]
    ),
    "zip_areas": table("zip total_population plant", [("09", "1,000", "North Works")]),
}
register_case(
    "case_total_reconciliation",
    "ziptext reported_total increment_total rebuilt_total difference falls gap_days",
    [("09", 12, 16, 16, 4, 1, 0), ("1", 21, 21, 15, -6, 0, 3)],
    **IRREGULAR_REPORT_TABLES,
)
register_case(
    "latest_zip_status",
    "position ziptext updatedate new_cases case_count population catchment",
    [
        (1, "09", may(3), 6, 16, 1000, "NorthWorks"),
        (2, "1", jan(11), 2, 15, None, "Other"),
    ],
    **IRREGULAR_REPORT_TABLES,
)

# Wastewater. On day d of 21, site n has a viral load of 1000 * d, d percent of lineage X.1 and d new cases in a
# population of 1,000. Smoothing leaves these linear series unchanged.

DAYS = range(1, 22)
RISING_CASES_TABLES = {
    "case_reports": make_case_reports([("1", may(d), d * (d + 1) / 2) for d in DAYS]),
    "zip_areas": table("zip total_population plant", [("1", "1000", "n")]),
    "wastewater_assays": make_assays(
        "covid", [("n", may(d), 1000 * d) for d in DAYS if d <= 11]
    ),
    "wastewater_lineages": make_wastewater_lineages(
        [("n", may(d), {"X.1": d, "UNLISTED": 5}) for d in DAYS]
    ),
    "lineage_groups": table("config group_key members", [("primary", "X", ["X.1"])]),
}
register_case(
    "catchment_case_rate",
    "date catchment reported_cases population cases_rolling case_rate",
    [(may(d), "n", d, 1000, d, d / 1000) for d in DAYS],
    **RISING_CASES_TABLES,
)
register_case(
    "wastewater_vs_cases",
    "date gene_copies_rolling cases_per_100k has_lineage_data",
    [
        (may(d), 1000 * d if d <= 11 else None, 100 * d if d > 1 else None, 3 <= d <= 5)
        for d in DAYS
    ],
    **RISING_CASES_TABLES
    | {
        "wastewater_lineages": make_wastewater_lineages(
            [("n", may(3), {}), ("n", may(5), {})]
        )
    },
)
register_case(
    "wastewater_lead_time",
    "lead_days pair_count correlation is_best",
    [
        (lead, min(11, 21 - lead), 1 if lead <= 18 else None, lead == 0)
        for lead in range(21)
    ],
    **RISING_CASES_TABLES,
)
register_case(
    "wastewater_prevalence_smoothed",
    "group_key sample_date prevalence",
    # A linear fit to 42 on the middle day and 0 on the other twenty days is a constant 2.
    [(group, may(d), pct) for group, pct in (("Other", 98), ("X", 2)) for d in DAYS],
    **RISING_CASES_TABLES
    | {
        "wastewater_lineages": make_wastewater_lineages(
            [("n", may(d), {"X.1": 42 * (d == 11)}) for d in DAYS]
        )
    },
)
register_case(
    "wastewater_variant_cases",
    "sample_date group_key variant_cases",
    [
        (may(d), group, pct / 100 * d)
        for d in DAYS[:11]
        for group, pct in (("Other", 100 - d), ("X", d))
    ],
    **RISING_CASES_TABLES,
)
register_case(
    "wastewater_variant_load_raw",
    "sample_date group_key variant_copies",
    [
        (may(2), "Other", 0),
        (may(2), "X", 2400),
        (may(3), "Other", 3000),
        (may(3), "X", 0),
    ],
    **RISING_CASES_TABLES
    | {
        "wastewater_lineages": make_wastewater_lineages(
            [("n", may(2), {"X.1": 120}), ("n", may(3), {}), ("n", may(12), {})]
        )
    },
)
register_case(
    "clinical_vs_wastewater",
    "epiweek group_key wastewater_pct clinical_count clinical_total clinical_pct",
    [(may(2), "Other", 80, 3, 4, 75), (may(2), "X", 20, 1, 4, 25)]
    + [(may(9), "Other", 100, 0, 0, None), (may(9), "X", 0, 0, 0, None)],
    **RISING_CASES_TABLES
    | {
        "wastewater_lineages": make_wastewater_lineages(
            [("n", may(2), {"X.1": 10}), ("n", may(8), {"X.1": 30}), ("n", may(9), {})]
        )
    }
    | make_sequence_tables(
        [("A", may(3), name, "1") for name in ("X.1", "Y", "Y", "Z", None)]
        + [("A", may(3), "X.1", "2")]
    ),
)
register_case(
    "series_extents",
    "pathogen first_date last_date sample_days range_start range_end",
    [("covid", jan(-3), jan(1), 2, date(2023, 12, 1), date(2024, 2, 1))],
    wastewater_assays=make_assays(
        "covid", [("n", jan(-3), None), ("n", jan(1), 1), ("n", jan(1), 2)]
    )
    + make_assays("mpox", [("n", None, 1)]),
)
register_case(
    "newest_site_pages",
    "site measure group_key date value",
    [("b", "copies", "", jan(4), 0.5), ("b", "gene_copies", "", jan(2), 20)],
    wastewater_assays=make_assays(
        "covid",
        [("a", jan(1), 10), ("c", jan(2), 30), ("b", jan(2), 20), ("b", jan(3), None)],
    )
    + make_assays("mpox", [("b", jan(4), 0.5), ("z", jan(9), 0.5)]),
)

# The cumulative count rises by 7 in the first week and by 14 in the second, after a decrease that is ignored.
MPOX_TABLES = {
    "case_reports": make_case_reports(
        [(None, jan(0), 3), (None, jan(2), 10), (None, jan(8), 6), (None, jan(9), 20)],
        "mpox",
    ),
    "wastewater_assays": make_assays(
        "mpox",
        [("main", jan(d), 1) for d in (-2, 1, 2, 3)]
        + [
            ("minor", jan(1), 0),
            ("minor", jan(2), -1),
            ("minor", jan(3), float("nan")),
            ("minor", jan(9), 4),
        ],
    ),
}
register_case(
    "mpox_load",
    "site sample_date window_length copies_rolling below_detection",
    [("main", jan(d), 11, None, False) for d in (-2, 1, 2, 3)]
    + [
        ("minor", jan(d), 3, value, d == 1)
        for d, value in [(1, 0), (2, 0), (3, None), (9, 4)]
    ],
    **MPOX_TABLES,
)
register_case(
    "mpox_cases",
    "date cases cases_rolling",
    [(jan(0), 1, None), *[(jan(d), 2, None) for d in range(1, 8)]],
    **MPOX_TABLES,
)
register_case(
    "sampling_calendar",
    "site date sampled below_limit",
    [("main", jan(d), d in (-2, 1, 2, 3), False) for d in range(-2, 8)]
    + [("minor", jan(d), d in (1, 2, 3, 9), d == 1) for d in range(10)],
    **MPOX_TABLES,
)
register_case(
    "mpox_load_vs_cases",
    "date copies below_detection cases_rolling",
    [
        (jan(-3), 5, False, None),
        (jan(0), 0, True, 1),
        *[(jan(d), None, None, 1) for d in range(1, 15)],
    ],
    case_reports=make_case_reports(
        [(None, jan(day), count) for day, count in [(0, 0), (1, 7), (8, 14), (15, 21)]],
        "mpox",
    ),
    wastewater_assays=make_assays("mpox", [("n", jan(-3), 5), ("n", jan(0), 0)]),
)

# Growth

register_case(
    "sgtf_daily",
    "ndays sgtf_share share_smoothed",
    # The seven non-null shares form a single spike, whose quadratic fit is 0.21 * (-2, 3, 6, 7, 6, 3, -2) / 21.
    [(1, 0, -0.02), (2, 0, 0.03), (3, None, None), (4, 0, 0.06)]
    + [(5, 0.21, 0.07), (6, 0, 0.06), (7, 0, 0.03), (20, 0, -0.02)],
    sgtf_tests=table(
        "test_date sgtf_all total_positive",
        [
            (jan(1), 9, 10),
            (jan(1), None, 10),
            (jan(2), 0, 0),
            (jan(3), 4, 0),
            (jan(4), 3, None),
            (jan(5), 21, 100),
        ]
        + [(jan(6), 0, 5), (jan(7), 0, 5), (jan(20), 0, 5), (None, 1, 1)],
        region="A",
    ),
)
register_case(
    "growth_table",
    "row_id trend report_date",
    [
        (2, "rising", jan(1)),
        (3, "steady", jan(1)),
        (4, "falling", jan(1)),
        (5, None, jan(1)),
    ],
    growth_reports=table(
        "total_count growth_rate report_date",
        [
            (5, 0.9, jan(1)),
            (6, 0.051, jan(2)),
            (6, 0.05, None),
            (9, -0.06, None),
            (9, float("nan"), None),
        ]
        + [(None, 0.9, None)],
        region="A",
        feed="clinical",
    ),
)
register_case(
    "wastewater_growth_table",
    "region position lineage",
    [("A", 1, "Other recombinants"), ("A", 2, None), ("B", 1, "recombinants")],
    growth_reports=table(
        "region feed lineage",
        [
            ("A", "clinical", "X"),
            ("A", "wastewater", "Recombinants"),
            ("B", "wastewater", "recombinants"),
        ]
        + [("A", "wastewater", None)],
    ),
)


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_job(job, session, base_dir):
        return JOBS[job](session, write_inputs(base_dir / job, **CASES[job][0]))

    return run_jobs_concurrently(
        spark,
        tmp_path_factory.mktemp("worked"),
        {job: partial(run_job, job) for job in CASES},
    )


@pytest.mark.parametrize("job", CASES)
def test_job_output_matches_expected_rows(results, job):
    _, columns, expected = CASES[job]
    assert sorted_rows(results[job].result().select(columns)) == [
        pytest.approx(row, abs=1e-7) for row in expected
    ]
