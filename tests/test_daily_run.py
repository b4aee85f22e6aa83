"""End-to-end tests for the daily job: state, recovery, source system isolation, file handling and the CLI."""

from __future__ import annotations

import json
import re
import sqlite3
import zipfile
from dataclasses import replace

import pyarrow as pa
import pyarrow.csv as csv
import pyarrow.parquet as parquet
import pytest

from feedsift.__main__ import main
from feedsift.config import MatchOptions, SourceSystem, load_config, select_systems
from feedsift.layout import CONTRACT_FEED
from feedsift.plans import state
from feedsift.plans.installation import open_store, run_installation
from tests.building import (
    HEADERS,
    make_feed_workbook,
    line,
    table,
    make_workbook,
    make_zip,
)
from tests.comparing import assert_same_rows, records

NORTH = SourceSystem(1, "contracts", "North")


def items(store, state_table):
    return sorted(
        f"{row.item_id}{row.run_id}" for row in store.read(state_table).collect()
    )


@pytest.fixture
def installation(tmp_path):
    def make_stage_config(reference_key, path, **options):
        return {"enabled": True, "reference_files": {reference_key: path}, **options}

    north = {
        "match_keyword": "N1",
        "extra_functions": {
            "enrichment": make_stage_config("vendor_master", "lookups/vendors.xlsx"),
            "spending": make_stage_config(
                "spending_data",
                "lookups/Spend 2025.csv",
                fuzzy_matching={"score_cutoff": 80},
            ),
        },
    }
    config = {
        "global": {"hash_daily_columns": ["Business Central VI"]},
        "contracts": {"North": north},
        "services": {"South": {"match_keyword": "S1", "output_format": "xlsx"}},
    }
    vendor_workbook = make_workbook(
        ["Contract Number", "Distributor Check"], ["C1", "1 Contract Vendor"]
    )
    extra_column_workbook = make_workbook(
        [*HEADERS, "Buyer"], [None, "B", *[None] * 19, "Kim"]
    )
    # All files are synthetic, including the corrupt ones.
    files = {
        "config.json": json.dumps(config).encode(),
        "contracts/lookups/vendors.xlsx": vendor_workbook,
        "contracts/lookups/Spend 2025.csv": b"VPN\nAB1239\n",
        "contracts/daily_files/North/N1_contract_20250402.xlsx": make_feed_workbook(
            line("replaced by the drop")
        ),
        "contracts/daily_files/North/z 100% 20250402.xlsx": extra_column_workbook,
        "contracts/daily_files/North/empty_20250402.xlsx": b"",
        "contracts/daily_files/North/_broken_20250402.xlsx": b"made up",
        "contracts/daily_files/North/undated.xlsx": make_feed_workbook(line()),
        "contracts/daily_files/North/old/N1_contract_20250101.xlsx": make_feed_workbook(
            line()
        ),
        "daily_zipped/broken.zip": b"made up",
        "daily_zipped/monday.zip": make_zip(
            {
                "export/N1_contract_20250402.xlsx": make_feed_workbook(
                    line("A", vendor_part_no="AB-1234"), line("B")
                ),
                "S1_contract_20250402.xlsx": make_feed_workbook(line("S")),
            }
        ),
    }
    for name, content in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_bytes(content)
    return tmp_path


def test_cli_end_to_end(spark, installation, capsys):
    def run_cli(*args):
        assert (
            main(
                [
                    "--config",
                    str(installation / "config.json"),
                    "--base",
                    str(installation),
                    *args,
                ]
            )
            == 0
        )
        return capsys.readouterr().out

    store = open_store(
        spark, load_config(installation / "config.json"), str(installation)
    )
    assert re.search(r"North *\|done", run_cli("run", "--domains", "contracts"))
    bundle = zipfile.ZipFile(
        installation / "contracts/output_files/North/20250402/North_20250402_0.zip"
    )
    header, first_row, second_row = (
        bundle.read("North_historical_deduped_20250402_0.csv").decode().splitlines()
    )
    assert header.endswith(
        '"Enriched","main_rec_type","Match_Key","Matched_String","Similarity_Score"'
    )
    assert first_row.endswith('"20250402","0","true","LN","AB-1234","AB1239","0.83"')
    assert '"Buyer"' in header and '"Kim"' in second_row
    assert sorted(row.status for row in store.read(state.REJECTED_FILES).collect()) == [
        "corrupt",
        "empty",
        "undated",
    ]

    assert re.search(r"North *\|skipped.*\n.*South *\|done", run_cli("run"))
    assert [row.zip_name for row in store.read(state.REJECTED_DROPS).collect()] == [
        "broken.zip"
    ]
    assert "done" not in run_cli("run")
    assert items(store, state.DEDUPED_ARCHIVE) == ["A0", "B0", "S0"]
    assert len(run_cli("history").splitlines()) == 2 and run_cli("expired") == ""
    assert run_cli("fold") == "Now at version 2\n"

    run_cli("restore", "0", "--systems", "North")
    assert items(store, state.DEDUPED_ARCHIVE) == ["S0"]


def test_invalid_spend_file_fails_only_systems_that_require_spend(
    spark, installation, caplog
):
    (installation / "contracts/lookups/Spend 2025.csv").write_text("Other\n1\n")
    config = load_config(installation / "config.json")
    north = config.systems[0]
    systems = [
        replace(north, spend_required=False),
        replace(north, system_id=7, name="Strict"),
    ]
    report_df = run_installation(spark, config, str(installation), systems)
    assert_same_rows(
        report_df["system_name", "status"], [("North", "done"), ("Strict", "failed")]
    )
    assert "Delivering without spend" in caplog.text


def test_loads_config_and_selects_systems(installation):
    config = load_config(installation / "config.json")
    north, south = config.systems
    assert config.layout.key_columns == ("item_id",) and north.matching == MatchOptions(
        cutoff=80
    )
    assert (north.spend_file, south.spend_file) == (
        "contracts/lookups/Spend 2025.csv",
        None,
    )
    assert select_systems(config.systems, names=["South"]) == [south]
    with pytest.raises(ValueError, match="West"):
        select_systems(config.systems, names=["West"])
    assert "Buyer No." in CONTRACT_FEED.with_digests(["Buyer No."], None).required
