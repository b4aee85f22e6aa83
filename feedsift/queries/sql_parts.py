"""Shared SQL expressions and subqueries used to build the DuckDB reference queries.

This module imports nothing from the rest of the library, so the reference queries validate it independently.
"""

from __future__ import annotations

BUSINESS_KEY_COLUMNS = "contract_no, item_id, plant_id, local_contract_no, distributor_no, distributor_name"
CONTENT_COLUMNS = (
    "item_id, contract_no, plant_id, price, price_uom, start_date, end_date, target_value, payment_terms, "
    "freight_terms, vendor_part_no, distributor_part_no, local_contract_no, distributor_no, distributor_name, "
    "main_rec_type"
)
SHEET_COLUMNS = (
    f"{BUSINESS_KEY_COLUMNS}, price, price_uom, start_date, end_date, target_value, payment_terms, freight_terms, vendor_part_no, "
    "distributor_part_no, record_type, maintenance_type, awarded_vendor_no, item_description, pack_qty, currency_code"
)
RECORD_CLASS = """CASE WHEN record_type = 'Header' THEN 'H'
                WHEN record_type = 'Line' AND maintenance_type LIKE '%Line Removal%' THEN 'LR'
                WHEN record_type = 'Line' THEN 'LN' END"""
MATCH_KEY = "CASE WHEN distributor_part_no <> '' THEN distributor_part_no ELSE vendor_part_no END"
WHITESPACE_PATTERN = r"[\x{9}-\x{d}\x{85}\pZ]"


def digest(columns: str) -> str:
    return f"md5(array_to_string([coalesce(v, 'None') FOR v IN [{columns}]], '|'))"


def is_blank(value: str) -> str:
    return f"({value} IS NULL OR regexp_full_match({value}, '{WHITESPACE_PATTERN}*'))"


def clean(value: str) -> str:
    return rf"lower(regexp_replace({value}, '[^a-zA-Z\p{{Nd}}]', '', 'g'))"


def trim_whitespace(value: str) -> str:
    return f"regexp_replace({value}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def amount(value: str) -> str:
    is_valid = f"regexp_full_match({trim_whitespace(value)}, '-?[0-9]{{1,14}}([.][0-9]{{1,4}}|,[0-9]{{1,2}})?')"
    return f"CASE WHEN {is_valid} THEN replace({trim_whitespace(value)}, ',', '.') END::DECIMAL(18, 4)"


def date(value: str) -> str:
    """Build an expression that parses a date only if the trimmed string round-trips through a supported format."""
    formats = ("%Y-%m-%d", "%Y%m%d", "%m/%d/%Y", "%Y-%m-%d 00:00:00")
    parsed = [
        (f"try_strptime({trim_whitespace(value)}, '{fmt}')", fmt) for fmt in formats
    ]
    cases = (
        f"WHEN strftime({d}, '{fmt}') = {trim_whitespace(value)} AND year({d}) >= 1900 THEN {d}"
        for d, fmt in parsed
    )
    return f"CASE {' '.join(cases)} END::DATE"


def with_hash_keys(table: str) -> str:
    """Build a subquery that adds the record class, business key hash and content fingerprint to a table."""
    return f"""(SELECT *, {digest(BUSINESS_KEY_COLUMNS)} AS hash_key_daily, {digest(CONTENT_COLUMNS)} AS hash_key_historical
                FROM (SELECT *, {RECORD_CLASS} AS main_rec_type FROM {table}))"""


def with_enrichment(table: str, condition: str = "true") -> str:
    """Build a subquery that backfills distributor fields and adds the ``rule1``, ``rule2`` and ``enriched`` flags."""
    missing_part_no = f"record_type = 'Line' AND {is_blank('distributor_part_no')}"
    return f"""(
        SELECT * REPLACE (
                   CASE WHEN rule1 OR rule2 THEN vendor_part_no ELSE distributor_part_no END AS distributor_part_no,
                   CASE WHEN rule2 THEN awarded_vendor_no ELSE distributor_no END AS distributor_no),
               rule1 OR rule2 AS enriched
        FROM (SELECT *,
                CASE WHEN {condition} THEN {missing_part_no} AND NOT {is_blank("distributor_no")}
                     AND distributor_no = awarded_vendor_no END AS rule1,
                CASE WHEN {condition} THEN {missing_part_no} AND {is_blank("distributor_no")}
                     AND CASE WHEN contract_no IS NOT NULL THEN contract_no IN ({SINGLE_VENDOR_CONTRACTS}) END END AS rule2
              FROM {table}))"""


def upserted(
    source: str, ledger: str = "hash_ledger", order_by: str = "processing_date"
) -> str:
    """Build a subquery for the ledger after sequentially upserting the fingerprinted rows in ``source``."""
    return f"""(
        SELECT system_id, hash_key_historical, e[1] AS first_date_str, e[2] AS last_date_str, e[3] AS recent_date_str
        FROM (SELECT *, list_reduce(
                  list_prepend([first_date_str, last_date_str, recent_date_str], coalesce(dates, [])),
                  lambda e, d: CASE WHEN e[1] IS NULL THEN [d[1], NULL, d[1]]
                                    WHEN e[3] < d[1] THEN [e[1], e[3], d[1]] ELSE e END) AS e
              FROM (SELECT system_id, hash_key_historical, list([processing_date] ORDER BY {order_by}) AS dates
                    FROM {source} GROUP BY ALL)
              FULL JOIN {ledger} USING (system_id, hash_key_historical)))"""


def lcs_length(a: str, b: str) -> str:
    """Build an expression for the LCS length, computed as the longest increasing subsequence of matching positions."""
    match_positions = f"""flatten([[[i] FOR i IN range(length({a}), 0, -1) IF {a}[i] = {b}[j]]
                           FOR j IN range(1, length({b}) + 1)])"""
    return f"""len(list_reduce(list_prepend([]::BIGINT[], {match_positions}), lambda ends, p:
                   [x FOR x IN ends IF x < p[1]] || p || list_slice([x FOR x IN ends IF x >= p[1]], 2, -1)))"""


def ratio(a: str, b: str) -> str:
    total_length = f"(length({a}) + length({b}))"
    return f"CASE WHEN {total_length} = 0 THEN 100 ELSE 200 * {lcs_length(a, b)} / {total_length} END"


def slack(query: str, tolerance: str = "0.25") -> str:
    min_tolerance = f"CASE WHEN length({query}) <= 6 THEN 0.4 WHEN length({query}) <= 10 THEN 0.3 END"
    return f"length({query}) * greatest({tolerance}::DOUBLE, {min_tolerance})"


def in_band(query: str, candidate: str, tolerance: str = "0.25") -> str:
    return f"abs(length({candidate}) - length({query})) <= {slack(query, tolerance)}"


def matching_pairs(queries: str, cutoff: str = "90", tolerance: str = "0.25") -> str:
    """Build a subquery of all matching query-candidate pairs. ``queries`` must have a normalized column ``q``."""
    return f"""(
        SELECT * FROM (
            WITH near AS MATERIALIZED (
                SELECT * FROM {queries} JOIN {CANDIDATES} ON {in_band("q", "c", tolerance)}
                WHERE 100 * levenshtein({_mask_non_alphanumeric("q")}, {_mask_non_alphanumeric("c")})
                      <= (100 - {cutoff}) * (length(q) + length(c)))
            SELECT *, {ratio("q", "c")} AS ratio FROM near)
        WHERE ratio >= {cutoff})"""


def best(
    queries: str, pairs: str, per: str = "original_string", tie_break: str = "candidate"
) -> str:
    """Build a subquery of each query's top-scoring match in ``pairs``. Unmatched queries get a null match."""
    return f"""(
        SELECT {per}, candidate AS matched_string, ratio, coalesce(round_even(ratio, 0) / 100, 0) AS similarity_score
        FROM {queries} LEFT JOIN (
            SELECT {per}, candidate, ratio FROM {pairs}
            QUALIFY row_number() OVER (PARTITION BY {per} ORDER BY ratio DESC, {tie_break}) = 1) USING ({per}))"""


def _mask_non_alphanumeric(value: str) -> str:
    # DuckDB's edit distance counts bytes. Masking multibyte digits can only lower it, so the prefilter loses no matches.
    return f"regexp_replace({value}, '[^a-z0-9]', '?', 'g')"


SINGLE_VENDOR_CONTRACTS = """SELECT contract_no FROM vendor_master WHERE contract_no IS NOT NULL GROUP BY contract_no
                   HAVING count(*) = 1 AND max(distributor_check) = '1 Contract Vendor'"""
HASHED_FEED = with_hash_keys("contract_feed")
DEDUPLICATED_FEED = f"""(SELECT * FROM {HASHED_FEED}
                 QUALIFY row_id = max(row_id) OVER (PARTITION BY system_id, processing_date, hash_key_daily))"""
QUERIES = f"""(SELECT DISTINCT vendor_part_no AS original_string, {clean("vendor_part_no")} AS q
               FROM contract_feed WHERE vendor_part_no IS NOT NULL)"""
LINE_KEYS = f"""(SELECT DISTINCT {MATCH_KEY} AS match_key, {clean(MATCH_KEY)} AS q
                 FROM contract_feed WHERE record_type = 'Line' AND {MATCH_KEY} IS NOT NULL)"""
CANDIDATES = f"(SELECT DISTINCT vpn AS candidate, {clean('vpn')} AS c FROM spend_lines WHERE vpn IS NOT NULL)"
BEST_MATCHES = best(QUERIES, matching_pairs(QUERIES))
KEY_MATCHES = best(LINE_KEYS, matching_pairs(LINE_KEYS), per="match_key")
