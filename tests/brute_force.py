"""Brute-force reference implementations in plain Python, used to compute expected test results."""

from __future__ import annotations

import hashlib
import html
import io
import random
import re
import zipfile
from collections.abc import Iterable, Sequence

from feedsift.layout import CONTRACT_FEED


def clean(text: str) -> str:
    return "".join(
        c for c in text if c.isdecimal() or c.isascii() and c.isalpha()
    ).lower()


def lcs_length(a: str, b: str) -> int:
    previous = [0] * (len(b) + 1)
    for x in a:
        current = [0]
        for index, y in enumerate(b):
            current.append(
                previous[index] + 1 if x == y else max(previous[index + 1], current[-1])
            )
        previous = current
    return previous[-1]


def ratio(a: str, b: str) -> float:
    return 200 * lcs_length(a, b) / (len(a) + len(b)) if a or b else 100.0


def in_band(query: str, candidate: str, tolerance: float) -> bool:
    min_tolerance = 0.4 if len(query) <= 6 else 0.3 if len(query) <= 10 else tolerance
    return abs(len(candidate) - len(query)) <= len(query) * max(
        tolerance, min_tolerance
    )


def find_similar_pairs(
    queries: Iterable[str],
    candidates: Iterable[str],
    cutoff: float = 90,
    tolerance: float = 0.25,
) -> list[tuple[str, str, float]]:
    cleaned_candidates = set(map(clean, candidates))
    pairs = (
        (q, c, ratio(q, c))
        for q in set(map(clean, queries))
        for c in cleaned_candidates
        if in_band(q, c, tolerance)
    )
    return [pair for pair in pairs if pair[2] >= cutoff]


def match_greedily(
    pairs: Iterable[tuple[str, str, float]],
) -> dict[str, tuple[str, float]]:
    matches, matched_candidates = {}, set()
    for query, candidate, score in sorted(pairs, key=lambda pair: (-pair[2], pair)):
        if query not in matches and candidate not in matched_candidates:
            matches[query] = (candidate, score)
            matched_candidates.add(candidate)
    return matches


def generate_text_variants(
    seed: int, lengths: Sequence[int], n_variants: int, alphabet: str = "ab01٣"
) -> list[str]:
    """For each length, generate variants of a random string by applying a few insertions and deletions."""
    rng = random.Random(seed)
    texts = []
    for length in lengths:
        base = rng.choices(alphabet, k=length)
        for _ in range(n_variants):
            variant = list(base)
            for _ in range(rng.randint(0, length // 5 + 1)):
                pos = rng.randint(0, len(variant))
                variant[pos : pos + rng.randint(0, 1)] = rng.choices(
                    alphabet, k=rng.randint(0, 1)
                )
            texts.append("".join(variant))
    return texts


def digest(row: dict, columns: Sequence[str]) -> str:
    return hashlib.md5(
        "|".join(str(row.get(column)) for column in columns).encode()
    ).hexdigest()


def fingerprint(row: dict) -> str:
    is_removal = "Line Removal" in (row.get("maintenance_type") or "")
    main_rec_type = {"Header": "H", "Line": "LR" if is_removal else "LN"}.get(
        row.get("record_type")
    )
    return digest(
        {**row, "main_rec_type": main_rec_type}, CONTRACT_FEED.fingerprint_columns
    )


def enrich_row(row: dict, single_vendor_contracts: set[str]) -> dict:
    if row["record_type"] != "Line" or (row["distributor_part_no"] or "").strip():
        return row
    if (row["distributor_no"] or "").strip():
        vendor_is_distributor = row["distributor_no"] == row["awarded_vendor_no"]
    else:
        vendor_is_distributor = row["contract_no"] in single_vendor_contracts
    fill_values = {
        "distributor_part_no": row["vendor_part_no"],
        "distributor_no": row["awarded_vendor_no"],
    }
    return row | fill_values if vendor_is_distributor else row


def route_members(
    drops: Sequence[dict], systems: Sequence[dict]
) -> list[tuple[int, int, int | None, str, bytes]]:
    """Return the drop ID, member number, target system ID, path and bytes of each contract workbook."""
    routed = []
    for drop in sorted(drops, key=lambda drop: drop["drop_id"]):
        if not drop["zip_name"].endswith(".zip") or not zipfile.is_zipfile(
            io.BytesIO(drop["file_bytes"])
        ):
            continue
        archive = zipfile.ZipFile(io.BytesIO(drop["file_bytes"]))
        for member_no, name in enumerate(archive.namelist(), 1):
            if re.fullmatch(r".*(?i:contract).*\.xlsx", name):
                matched_systems = [
                    s
                    for s in systems
                    if s["match_keyword"] and s["match_keyword"].lower() in name.lower()
                ]
                system_by_domain = {
                    s["domain_name"]: s["system_id"]
                    for s in sorted(matched_systems, key=lambda s: -s["system_id"])
                }
                routed += [
                    (drop["drop_id"], member_no, s, name, archive.read(name))
                    for s in system_by_domain.values() or [None]
                ]
    return routed


def read_workbook(data: bytes) -> tuple[str, dict[str, str], dict[int, dict[str, str]]]:
    """Parse a generated workbook into its status, column letters by header, and cells by row number and header."""
    if not zipfile.is_zipfile(io.BytesIO(data)):
        return "corrupt" if data else "empty", {}, {}
    archive = zipfile.ZipFile(io.BytesIO(data))
    parts = {name: archive.read(name).decode() for name in archive.namelist()}

    def extract_text(xml: str) -> str:
        return html.unescape(re.sub("<[^>]*>", "", xml))

    shared_strings = list(
        map(
            extract_text,
            re.findall(
                "<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
            ),
        )
    )
    rel_id = re.search('r:id="(.*?)"', parts["xl/workbook.xml"])[1]
    sheet = parts[
        "xl/"
        + re.search(
            f'Id="{rel_id}".*?Target="(.*?)"', parts["xl/_rels/workbook.xml.rels"]
        )[1]
    ]
    grid: dict[int, dict[str, str]] = {}
    for letter, row_no, attrs, xml in re.findall(
        r'<c r="([A-Z]+)(\d+)"([^>/]*)>(.+?)</c>', sheet, re.DOTALL
    ):
        grid.setdefault(int(row_no), {})[letter] = (
            shared_strings[int(extract_text(xml))]
            if 't="s"' in attrs
            else extract_text(xml)
        )

    letters = {
        header: letter
        for letter, header in reversed(grid.pop(min(grid, default=0), {}).items())
    }
    rows = {
        n: {header: cells[col] for header, col in letters.items() if col in cells}
        for n, cells in grid.items()
    }
    has_required_columns = all(
        CONTRACT_FEED.headers[column] in letters for column in CONTRACT_FEED.required
    )
    return (
        "no_rows" if not rows else "ok" if has_required_columns else "missing_columns",
        letters,
        rows,
    )
