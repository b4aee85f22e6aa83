"""Command-line entry point: ``python -m feedsift --config FILE --base FOLDER COMMAND``."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from feedsift.config import MAX_SYSTEMS, load_config, select_systems, get_system_ids
from feedsift.plans.installation import (
    import_installation,
    open_store,
    run_installation,
)
from feedsift.plans.ledger_log import fold_ledger


def parse_arguments(argv: Sequence[str] | None) -> argparse.Namespace:
    filter_parser = argparse.ArgumentParser(add_help=False)
    filter_parser.add_argument("--domains", nargs="+", help="only these domains")
    filter_parser.add_argument(
        "--systems", nargs="+", help="only the systems with these names"
    )

    parser = argparse.ArgumentParser(
        prog="feedsift", description="Deduplicate daily contract feeds on Spark."
    )
    parser.add_argument(
        "--config", required=True, help="the JSON file that lists the systems"
    )
    parser.add_argument(
        "--base", required=True, help="the installation's folder on shared storage"
    )
    parser.set_defaults(domains=None, systems=None)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser(
        "run", parents=[filter_parser], help="process the waiting files"
    )
    subparsers.add_parser(
        "import",
        parents=[filter_parser],
        help="take over state that was kept on a single machine",
    )
    subparsers.add_parser("history", help="list the committed states")
    restore_parser = subparsers.add_parser(
        "restore", parents=[filter_parser], help="go back to a committed state"
    )
    restore_parser.add_argument("version", type=int)
    subparsers.add_parser(
        "fold",
        help="merge the ledger changes from before the retention period into its base",
    )
    subparsers.add_parser(
        "expired",
        help="list the folders that no state within the retention period needs",
    )
    return parser.parse_args(argv)


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 1 if any system failed, otherwise 0."""
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedsift").setLevel(logging.INFO)
    config = load_config(args.config)
    systems = select_systems(config.systems, args.domains, args.systems)
    builder = SparkSession.builder.appName("feedsift").config("spark.ui.enabled", False)
    spark = SparkSession.getActiveSession() or builder.getOrCreate()
    store = open_store(spark, config, args.base)

    if args.command == "run":
        report_df = run_installation(spark, config, args.base, systems)
        report_df.orderBy("domain_name", "system_name").show(
            MAX_SYSTEMS, truncate=False
        )
        return 0 if report_df.filter("status = 'failed'").isEmpty() else 1
    if args.command == "import":
        print("Now at version", import_installation(spark, config, args.base, systems))
    elif args.command == "history":
        for commit in map(store.commit_at, store.versions()):
            print(commit.version, commit.committed_at, commit.note, sep="\t")
    elif args.command == "restore":
        is_partial = bool(args.domains or args.systems)
        print(
            "Now at version",
            store.restore(
                args.version, get_system_ids(systems) if is_partial else None
            ),
        )
    elif args.command == "fold":
        print("Now at version", fold_ledger(store, config.retention_days))
    else:
        for folder in store.expired_folders(config.retention_days):
            print(folder)
    return 0


if __name__ == "__main__":
    sys.exit(main())
