"""Small synthetic versions of all tables, built from edge-case values, plus an empty copy of each."""

from __future__ import annotations

import random
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as parquet

from feedsift.layout import CONTRACT_FEED
from tests import brute_force
from tests.building import make_feed_workbook, line, make_zip

_LEGACY_COLUMNS = [
    column
    for column in CONTRACT_FEED.columns
    if column not in ("pack_qty", "currency_code")
]
_ARCHIVE_SCHEMA = (
    f"system_id bigint, processing_date string, run_id int, {' string, '.join(_LEGACY_COLUMNS)} string, "
    "pack_qty int, buyer_code string"
)

_BLANKS = [None, "", " ", "\t", "\u00a0", "\u2003\n"]
_DATES = [
    "20250301",
    "20250304",
    "20250306",
    "20250229",
    "03052025",
    "٢٠٢٥٠٣٠١",
    "",
    "a/b c%20=[x]",
]
_ARRIVALS = [
    datetime(2025, 3, 2, 6),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 9, 2, 30, 0, 1),
]
_NOTES = [
    None,
    "",
    'say "hi", twice',
    "a\\b\\",
    "two\nlines",
    "dos\r\nend\r",
    " <&> ",
    "😀",
    "_x0041_",
    "\x01",
    '""',
]


def _build_edge_case_rows() -> dict[str, list]:
    rng = random.Random(7)
    pick = rng.choice
    parts = brute_force.generate_text_variants(
        7, [3, 6, 8, 10, 11, 14, 30, 70], 6, "aB01٣"
    ) + [None, "", " ", "---", "K", "𝟘1"]
    spellings = [f"{'.' * dots}AB-1234-56" for dots in range(60)]

    def make_feed_row(row_id: int) -> dict:
        return line(
            item_id=pick([None, "None", "I|1", "I"]),
            day=pick(_DATES[:3] * 3 + _DATES),
            row_id=row_id,
            system_id=pick([1, 1, 1, 2, -3, 99]),
            delivered_at=pick(_ARRIVALS),
            contract_no=pick(["C1", "C1", "C2", None]),
            plant_id=pick(["1|P", "P"]),
            distributor_no=pick(_BLANKS[:3] + ["V1"]),
            price=pick([None, "", "1.0", "01.00"]),
            vendor_part_no=pick(parts + spellings[:3] + ["AB-1234-57"] + [None] * 60),
            distributor_part_no=pick(_BLANKS + [None] * 9 + parts[18:21]),
            record_type=pick(["Line"] * 6 + ["Header", "line", None]),
            maintenance_type=pick(
                [None, None, "Contract Line Removal", "line removal"]
            ),
            awarded_vendor_no=pick(["V1", "V1", None]),
            item_description=pick(_NOTES),
        )

    feed = [make_feed_row(row_id) for row_id in rng.sample(range(-(2**40), 2**40), 500)]
    feed += [
        line("hot", "20250304", row_id=2**41 + copy, vendor_part_no="AB123456")
        for copy in range(250)
    ]
    for delivery_day, items in enumerate(["xy", "xy", "yx", "x", "yx"], 11):
        metadata = {
            "delivered_at": datetime(2025, 3, delivery_day),
            "file_name": f"take_{delivery_day}_20250310.xlsx",
        }
        feed += [
            line(i, "20250310", row_id=2**42 + 2 * delivery_day + n, **metadata)
            for n, i in enumerate(items)
        ]
    archive = [
        row | {"run_id": pick([0, 2]), "pack_qty": pick([None, 7]), "buyer_code": None}
        for row in feed[:90]
    ]
    ledger_keys = sorted(
        {(row["system_id"], brute_force.fingerprint(row)) for row in feed[30:160]}
    )
    timestamps = [None, datetime(2025, 2, 1), datetime(2025, 3, 1)]
    return {
        "source_systems": [
            (2, "services", "North", "", "XLSX", None, True, 75, 0.5, None, 2),
            (1, "contracts", "North", "N1", "tsv", True, True, None, None, None, None),
            (-3, "contracts", "../é", "S1", "Parquet", True, None, 90, 0.25, 10, 32),
            (4, "contracts", "Idle", "I1", "csv", False, False, None, None, None, None),
        ],
        "contract_feed": feed,
        "vendor_master": [
            (contract, "1 Contract Vendor") for contract in ("C1", "C2", "C2", None)
        ]
        + [("C3", None)],
        "spend_lines": [
            (
                vpn,
                pick([None, "V1"]),
                pick([None, date(2025, 1, 31)]),
                pick(timestamps),
                pick([None, Decimal("-2.50")]),
            )
            for vpn in rng.choices(parts, k=70) + spellings + ["...", "AB1234560"]
        ]
        + [
            (vpn, "V1", date(2025, 3, day), None, Decimal(9), day, 3)
            for vpn in parts[::5]
            for day in (1, 4, 4, 6)
        ],
        "match_reviews": [
            (review_id, a, b, pick(timestamps), pick([None, True, False]))
            for review_id, (a, b) in enumerate(zip(parts, parts[1:]))
        ],
        "hash_ledger": [
            (*key, "20250201", pick([None, "20250202"]), pick(_DATES[:4]))
            for key in ledger_keys
        ],
        "raw_archive": archive,
        "deduped_archive": archive + archive[40:50],
        "inbox_files": [
            (1, 1, "20250311.xlsx", make_feed_workbook(line())),
            (2, 99, "20250311.xlsx", b""),
        ],
        "typed_workbooks": [
            (
                1,
                1,
                "20250311.xlsx",
                make_feed_workbook(line(price="<c><v>1E+0</v></c>")),
            )
        ],
        "zip_drops": [
            (
                1,
                "a.zip",
                make_zip({"s1_contract_20250311.xlsx": make_feed_workbook(line())}),
            ),
            (2, "b.zip", b""),
        ],
        "lookup_files": [(1, "a.csv", b"VPN\n1\n")],
    }
