"""Configuration for a surveillance service: its geography, labs and reporting calendar."""

from dataclasses import dataclass
from datetime import date
from pathlib import Path

import yaml


@dataclass(frozen=True)
class Settings:
    """Deployment-specific settings. No job reads the system clock, so the same settings give the same results."""

    # Reference date for computing the age of case reports and snapshots.
    as_of: date = date(2024, 1, 21)

    # Sample inclusion criteria, and how samples are matched to their lineage calls.
    continent: str = "Veloria"
    earliest_collection: date = date(2000, 1, 1)
    environmental_hosts: tuple[str, ...] = ("Environment", "Environmental")
    sample_key_prefix: str = "SEQ-"
    failed_calls: tuple[str, ...] = ("None", "Unassigned")

    # Sequencing labs.
    core_lab: str = "Core Lab"
    campus_lab: str = "Campus Lab"
    contract_lab: str = "Contract Lab"
    public_lab: str = "Public Lab"
    public_lab_prefix: str = "PHL-"

    # ZIP reports were daily through this date and roughly weekly afterwards.
    last_daily_report: date = date(2021, 6, 28)
    # A state feed is stale if it has no snapshot within this many days, including the as-of date.
    snapshot_days: int = 10

    # Only dates after this one are searched for the latest wave of S-gene target failures.
    latest_wave_after: date = date(2023, 7, 1)

    # Output directory of the refresh job. If set, analyses read their sequences and cases from there instead
    # of rebuilding them from the raw inputs.
    refreshed_dir: str | None = None

    # Bucket count for a new merged or live table. A batch reads whole buckets, so aim for a few hundred
    # megabytes each.
    store_buckets: int = 8
    # Bucket count for a new or compacted sample archive, which is also the number of tasks in a rebuild. Defaults
    # to the session's number of shuffle partitions.
    archive_buckets: int | None = None

    @classmethod
    def from_yaml(cls, path: str) -> "Settings":
        """Load settings from a YAML mapping that overrides the defaults."""
        overrides = yaml.safe_load(Path(path).read_text(encoding="utf-8")) or {}
        return cls(
            **{
                name: tuple(v) if isinstance(v, list) else v
                for name, v in overrides.items()
            }
        )


DEFAULT_SETTINGS = Settings()
