"""Run the daily job against an installation's directory layout.

::

    base/daily_zipped/                      zip drops for all systems
    base/<domain>/daily_files/<system>/     workbooks delivered to one system
    base/<domain>/<lookup files>            lookup files named in the configuration
    base/<domain>/output_files/<system>/    output bundles, one folder per date
    base/<domain>/db_files/<system>/        legacy (pre-Spark) state, if any
    base/db_files/                          state store: ledger, archives, runs and rejects
    base/_drafts/                           staging area for bundles being written
"""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from feedsift.config import Config, SourceSystem
from feedsift.plans.file_run import run_files
from feedsift.plans.multi_system import run_systems
from feedsift.plans.sifting import Setup
from feedsift.plans.takeover import import_legacy_state
from feedsift.sinks.bundles import BundleTarget
from feedsift.sources.folders import list_drops, list_inboxes
from feedsift.sources.lookups import SPEND_HEADERS, VENDOR_MASTER_HEADERS, read_lookup
from feedsift.storage.store import Store

log = logging.getLogger(__name__)


def open_store(spark: SparkSession, config: Config, base_dir: str) -> Store:
    return Store(spark, f"{base_dir}/{config.state_folder}")


def import_installation(
    spark: SparkSession,
    config: Config,
    base_dir: str,
    selected_systems: Sequence[SourceSystem],
) -> int:
    """Import the selected systems' legacy single-machine state and return the store version."""
    state_dirs = {
        system: f"{base_dir}/{system.domain}/{config.state_folder}/{system.name}"
        for system in selected_systems
    }
    return import_legacy_state(
        open_store(spark, config, base_dir), state_dirs, config.layout
    )


def run_installation(
    spark: SparkSession,
    config: Config,
    base_dir: str,
    selected_systems: Sequence[SourceSystem],
) -> DataFrame:
    """Process the selected systems' pending files and return the ``run_systems`` report."""
    store = open_store(spark, config, base_dir)

    def read_optional_lookup(
        relative_path: str | None, headers: Mapping[str, str]
    ) -> DataFrame | None:
        return (
            read_lookup(spark, f"{base_dir}/{relative_path}", headers)
            if relative_path
            else None
        )

    def process_systems(systems: Sequence[SourceSystem]) -> DataFrame:
        try:
            spend_df = read_optional_lookup(systems[0].spend_file, SPEND_HEADERS)
        except Exception as error:
            if any(system.spend_required for system in systems):
                raise
            log.warning(
                "Delivering without spend, since %s is unusable: %s",
                systems[0].spend_file,
                error,
            )
            spend_df, systems = None, [
                replace(system, spending_enabled=False) for system in systems
            ]
        setup = Setup(
            systems,
            vendor_master=read_optional_lookup(
                systems[0].vendor_master_file, VENDOR_MASTER_HEADERS
            ),
            spend=spend_df,
            layout=config.layout,
            index_root=f"{store.root}/_indexes",
        )
        inbox_dirs = {
            s.system_id: f"{base_dir}/{s.domain}/{config.inbox_folder}/{s.name}"
            for s in systems
        }
        return run_files(
            store,
            list_drops(spark, f"{base_dir}/{config.drop_folder}"),
            list_inboxes(spark, inbox_dirs),
            setup,
            BundleTarget(base_dir, config.output_folder),
            routing=config.systems,
        )

    return run_systems(store, selected_systems, process_systems)
