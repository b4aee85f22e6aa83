"""Load source systems and their options from a JSON file or a configuration table."""

from __future__ import annotations

import hashlib
import json
import logging
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, replace
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame

from feedsift.layout import CONTRACT_FEED, FeedLayout

log = logging.getLogger(__name__)

OUTPUT_FORMATS = ("csv", "xlsx", "parquet")
MATCHERS = ("exact", "vector")
# Modes for reading typed cells as text; see ``feedsift.sources.cell_text``. The first is the default.
CELL_TEXT_MODES = ("canonical", "stored")

# System settings are embedded as literals in query plans, so the system count is validated on load.
MAX_SYSTEMS = 10_000


@dataclass(frozen=True)
class MatchOptions:
    """Options for fuzzy matching a system's part numbers against spend data.

    Attributes:
        cutoff: minimum similarity ratio for a match, from 0 to 100.
        tolerance: maximum length difference, as a fraction of the query length.
        min_length: minimum normalized key length for a match. At 0, a blank key matches a punctuation-only key.
        matcher: ``exact`` finds the true best match; ``vector`` verifies only the nearest string vectors.
        neighbours: number of nearest neighbours that the vector matcher re-ranks per query.
        top_k: number of re-ranked candidates to verify.
        vector_dim: dimension of the vector matcher's string vectors.
        formula: the vector matcher's re-ranking formula.
    """

    cutoff: float = 90
    tolerance: float = 0.25
    min_length: int = 0
    matcher: str = "exact"
    neighbours: int = 75
    top_k: int = 10
    vector_dim: int = 16
    formula: str = "corrected"

    def __post_init__(self) -> None:
        if self.matcher not in MATCHERS:
            raise ValueError(
                f"unknown matcher {self.matcher!r}; choose one of {MATCHERS}"
            )

    @classmethod
    def with_defaults(cls, **overrides: Any) -> MatchOptions:
        """Build options, using defaults for missing or None values.

        A ``vector_dim`` too small for the four feature groups also falls back to the default.
        """
        if (overrides.get("vector_dim") or 0) < 4:
            overrides["vector_dim"] = None
        return cls(
            **{name: value for name, value in overrides.items() if value is not None}
        )


@dataclass(frozen=True)
class SourceSystem:
    """Configuration for one feed source. Ledgers, archives and outputs are isolated per system."""

    system_id: int
    domain: str
    name: str
    keyword: str = ""
    output_format: str = "csv"
    enrichment_enabled: bool = False
    spending_enabled: bool = False
    matching: MatchOptions = MatchOptions()
    vendor_master_file: str | None = None
    spend_file: str | None = None
    cell_text: str = CELL_TEXT_MODES[0]
    spend_required: bool = True

    def __post_init__(self) -> None:
        if self.cell_text not in CELL_TEXT_MODES:
            raise ValueError(
                f"{self} has the unknown cell_text {self.cell_text!r}; choose one of {CELL_TEXT_MODES}"
            )

    def __str__(self) -> str:
        return f"{self.domain}/{self.name}"

    def extension(self) -> str:
        """Return the output file extension. An unknown format falls back to CSV with a warning."""
        if self.output_format.lower() in OUTPUT_FORMATS:
            return self.output_format.lower()
        log.warning(
            "%s asks for the unknown output format %r; writing CSV",
            self,
            self.output_format,
        )
        return "csv"


@dataclass(frozen=True)
class Config:
    """Installation-wide configuration: source systems in routing order, feed layout and folder names."""

    systems: tuple[SourceSystem, ...]
    layout: FeedLayout = CONTRACT_FEED
    retention_days: int = 5
    inbox_folder: str = "daily_files"
    output_folder: str = "output_files"
    state_folder: str = "db_files"
    drop_folder: str = "daily_zipped"


def get_system_ids(systems: Sequence[SourceSystem]) -> list[int]:
    return [system.system_id for system in systems]


def select_systems(
    systems: Sequence[SourceSystem],
    domains: Collection[str] | None = None,
    names: Collection[str] | None = None,
) -> list[SourceSystem]:
    """Filter systems by domain and name. An omitted filter matches all systems."""
    unknown = set(domains or ()) - {s.domain for s in systems} | set(names or ()) - {
        s.name for s in systems
    }
    if unknown:
        raise ValueError(f"not in the configuration: {sorted(unknown)}")
    return [
        s
        for s in systems
        if (not domains or s.domain in domains) and (not names or s.name in names)
    ]


def load_systems_from_table(config_df: DataFrame) -> list[SourceSystem]:
    """Load systems from a configuration table, sorted by ``system_id``. Null flags are treated as false."""
    rows = config_df.limit(MAX_SYSTEMS + 1).collect()
    if len(rows) > MAX_SYSTEMS:
        raise ValueError(f"more than {MAX_SYSTEMS} systems are configured")
    return [
        SourceSystem(
            system_id=row.system_id,
            domain=row.domain_name,
            name=row.system_name,
            keyword=row.match_keyword,
            output_format=row.output_format,
            enrichment_enabled=bool(row.enrichment_enabled),
            spending_enabled=bool(row.spending_enabled),
            matching=MatchOptions.with_defaults(
                cutoff=row.score_cutoff,
                tolerance=row.length_tolerance,
                top_k=row.top_k,
                vector_dim=row.vector_dim,
            ),
        )
        for row in sorted(rows, key=lambda row: row.system_id)
    ]


def load_config(path: str | Path) -> Config:
    """Load a JSON configuration with a ``global`` section and one section of systems per domain."""
    sections = json.loads(Path(path).read_text(encoding="utf-8"))
    global_conf = sections.pop("global", {})
    systems = tuple(
        _parse_system(
            domain,
            name,
            {
                "cell_text": global_conf.get("cell_text", SourceSystem.cell_text),
                **entry,
            },
        )
        for domain, entries in sections.items()
        for name, entry in entries.items()
    )
    if duplicate_ids := [
        system_id
        for system_id, count in Counter(get_system_ids(systems)).items()
        if count > 1
    ]:
        raise ValueError(f"several systems have the ids {duplicate_ids}")
    folders = global_conf.get("function_dirs", {})
    layout = CONTRACT_FEED.with_digests(
        global_conf.get("hash_daily_columns"),
        global_conf.get("hash_historical_columns"),
    )
    return Config(
        systems=systems,
        layout=replace(
            layout, unambiguous=global_conf.get("unambiguous_digests", False)
        ),
        retention_days=global_conf.get("retention_days", Config.retention_days),
        inbox_folder=folders.get("daily_files", Config.inbox_folder),
        output_folder=folders.get("output_files", Config.output_folder),
        state_folder=folders.get("db_files", Config.state_folder),
        drop_folder=folders.get("daily_zipped", Config.drop_folder),
    )


def _parse_system(domain: str, name: str, entry: Mapping[str, Any]) -> SourceSystem:
    enrichment, spending = (
        entry.get("extra_functions", {}).get(s, {}) for s in ("enrichment", "spending")
    )
    fuzzy_conf = spending.get("fuzzy_matching", {})

    def get_reference_path(stage_conf: Mapping[str, Any], file_key: str) -> str | None:
        filename = stage_conf.get("reference_files", {}).get(file_key)
        return (
            f"{domain}/{filename}" if filename and stage_conf.get("enabled") else None
        )

    return SourceSystem(
        system_id=entry.get("system_id", _derive_system_id(domain, name)),
        domain=domain,
        name=name,
        keyword=entry.get("match_keyword", ""),
        output_format=entry.get("output_format", SourceSystem.output_format),
        enrichment_enabled=bool(enrichment.get("enabled")),
        spending_enabled=bool(spending.get("enabled")),
        matching=MatchOptions.with_defaults(
            cutoff=fuzzy_conf.get("score_cutoff"),
            tolerance=fuzzy_conf.get("length_tolerance"),
            min_length=fuzzy_conf.get("min_length"),
            matcher=fuzzy_conf.get("matcher"),
            neighbours=fuzzy_conf.get("neighbours"),
            top_k=fuzzy_conf.get("top_k", fuzzy_conf.get("faiss_k")),
            vector_dim=fuzzy_conf.get("vector_dim", fuzzy_conf.get("faiss_dim")),
            formula=fuzzy_conf.get("formula"),
        ),
        vendor_master_file=get_reference_path(enrichment, "vendor_master"),
        spend_file=get_reference_path(spending, "spending_data"),
        cell_text=entry["cell_text"],
        spend_required=spending.get("required", SourceSystem.spend_required),
    )


def _derive_system_id(domain: str, name: str) -> int:
    """Hash the domain and name into an id. All state is keyed by it, so it must not depend on config order."""
    return int.from_bytes(
        hashlib.sha256(json.dumps([domain, name]).encode()).digest()[:6], "big"
    )
