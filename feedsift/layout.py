"""Contract feed schema and the names of the columns added by the pipeline."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

SYSTEM = "system_id"
DATE = "processing_date"
RUN = "run_id"
DELIVERED_AT = "delivered_at"
ROW_ID = "row_id"
BUSINESS_KEY = "hash_key_daily"
FINGERPRINT = "hash_key_historical"
RECORD_CLASS = "main_rec_type"
# A workbook row's cells whose headers are not in the layout, as an array of (``header``, ``value``) structs.
EXTRA_CELLS = "extra_cells"

# A batch is one system's data for one date; a delivery is the subset of a batch that arrived together.
# In each key, the columns after the system define the processing order.
BATCH_KEYS = (SYSTEM, DATE)
DELIVERY_KEYS = (SYSTEM, DELIVERED_AT, DATE)


@dataclass(frozen=True)
class FeedLayout:
    """A feed's schema, including its business key and content fingerprint columns.

    Attributes:
        headers: mapping from column name to workbook header, in sheet order.
        required: columns that must be present, or the workbook is rejected.
        key_columns: business key columns, in digest order.
        fingerprint_columns: content fingerprint columns, in digest order.
        unambiguous: use length-prefixed digests, which avoid delimiter and null collisions. Existing ledgers use
            delimited digests and must be migrated first.
    """

    headers: Mapping[str, str]
    required: tuple[str, ...]
    key_columns: tuple[str, ...]
    fingerprint_columns: tuple[str, ...]
    unambiguous: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        return tuple(self.headers)

    def with_digests(
        self, key_cols: Sequence[str] | None, fingerprint_cols: Sequence[str] | None
    ) -> FeedLayout:
        """Return a copy of this layout with the given digest columns, specified by name or workbook header.

        An unknown header is added as a required column with the same name.
        """
        name_by_header = {header: name for name, header in self.headers.items()}
        key_cols = tuple(name_by_header.get(c, c) for c in key_cols or self.key_columns)
        fingerprint_cols = tuple(
            name_by_header.get(c, c)
            for c in fingerprint_cols or self.fingerprint_columns
        )
        source_cols = [c for c in key_cols + fingerprint_cols if c != RECORD_CLASS]
        return replace(
            self,
            headers={
                **self.headers,
                **{c: c for c in source_cols if c not in self.headers},
            },
            required=tuple(dict.fromkeys([*self.required, *source_cols])),
            key_columns=key_cols,
            fingerprint_columns=fingerprint_cols,
        )


# Column names mapped to the workbook headers used by the source systems.
_REQUIRED_HEADERS = {
    "contract_no": "Business Central Contract Number",
    "item_id": "Business Central VI",
    "plant_id": "Plant ID",
    "local_contract_no": "Local Contract Number",
    "distributor_no": "MMC Distributor No.",
    "distributor_name": "Distributor",
    "price": "Purchase UOM Price",
    "price_uom": "Purchase Order Price Unit of Measure",
    "start_date": "Contract Start Date",
    "end_date": "Contract End Date",
    "target_value": "Target Value of Contract",
    "payment_terms": "Payment Terms",
    "freight_terms": "Freight Terms",
    "vendor_part_no": "Vendor Part Number",
    "distributor_part_no": "Distributor Part Number",
    "record_type": "Record Type",
    "maintenance_type": "Maintenance Type",
    "awarded_vendor_no": "MMC Awarded Vendor No.",
}
_OPTIONAL_HEADERS = {
    "item_description": "Item Description",
    "pack_qty": "Pack Quantity",
    "currency_code": "Currency",
}

# The order of the digest columns is part of the ledger format: changing it changes every digest.
CONTRACT_FEED = FeedLayout(
    headers=_REQUIRED_HEADERS | _OPTIONAL_HEADERS,
    required=tuple(_REQUIRED_HEADERS),
    key_columns=(
        "contract_no",
        "item_id",
        "plant_id",
        "local_contract_no",
        "distributor_no",
        "distributor_name",
    ),
    fingerprint_columns=(
        "item_id",
        "contract_no",
        "plant_id",
        "price",
        "price_uom",
        "start_date",
        "end_date",
        "target_value",
        "payment_terms",
        "freight_terms",
        "vendor_part_no",
        "distributor_part_no",
        "local_contract_no",
        "distributor_no",
        "distributor_name",
        RECORD_CLASS,
    ),
)
