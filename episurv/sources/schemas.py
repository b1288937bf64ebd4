"""Explicit schemas for the raw inputs and the curated tables. No schema is inferred at read time.

The leading id column of a raw table reflects ingestion order: of two rows for the same entity, the one with the
higher id is more recent, and rows with equal ids are duplicates.
"""

RAW_TABLE_SCHEMAS = {
    "sample_metadata": """
        record_id bigint, sample_id string, collection_date string, location string, authors string,
        originating_lab string, zipcode string, host string, percent_coverage_cds double,
        received_at timestamp_ntz""",
    "lineage_calls": "call_id bigint, taxon string, lineage string, received_at timestamp_ntz",
    "sample_lists": "entry_id bigint, list_name string, sample_id string, supplied_by string",
    "lookup_lines": "line_id bigint, file_name string, line_text string",
    "lineage_groups": """
        entry_id bigint, config string, group_key string, display_name string, members array<string>,
        parent string, color string""",
    "case_reports": """
        object_id bigint, region string, pathogen string, ziptext string, case_count double,
        updatedate timestamp_ntz, received_at timestamp_ntz""",
    "zip_areas": "area_id bigint, zip string, total_population string, plant string, geojson string",
    "state_case_files": "file_name string, file_text string",
    "wastewater_assays": """
        assay_id bigint, region string, site string, pathogen string, sample_date date, copies double,
        ct_replicates array<string>, received_at timestamp_ntz""",
    "wastewater_lineages": """
        row_id bigint, region string, site string, sample_date date,
        shares array<struct<lineage: string, pct: double>>""",
    "sgtf_tests": """
        row_id bigint, region string, test_date date, sgtf_all bigint, sgtf_likely bigint,
        sgtf_unlikely bigint, no_sgtf bigint, total_positive bigint, spare string""",
    "growth_reports": """
        row_id bigint, region string, feed string, lineage string, variant_name string, total_count bigint,
        recent_counts bigint, est_proportion double, now_proportion double, now_proportion_str string,
        growth_rate double, growth_rate_str string, first_date date, last_date date, report_date date,
        advantage string, advantage_interval string""",
}

# Per-submission metadata in a lab's export, without the id and arrival timestamp added at ingestion.
METADATA_EXPORT_SCHEMA = """
    sample_id string, collection_date string, location string, authors string, originating_lab string,
    zipcode string, host string, percent_coverage_cds double"""

CURATED_TABLE_SCHEMAS = {
    "sequences": """
        sample_id string, collection_date date, zipcode string, epiweek date, days_past int,
        sequencer string, provider string, lineage string, region string""",
    "cases": """
        grain string, region string, ziptext string, updatedate date, new_cases double, case_count double,
        population bigint, catchment string, days_past int""",
}

SGTF_FITS_SCHEMA = """
    region string, first_date date, n_days int, params array<double>, stderr array<double>, sse double,
    converged boolean, error_factor array<double>"""

VARIANT_REVISIONS_SCHEMA = "region string, epiweek date, family string, as_of date, sequences bigint, delta bigint"
