"""Sale record schema and key column definitions."""

from typing import NamedTuple


class SaleField(NamedTuple):
    """A sale column, its published CSV header, and its position in each raw record layout that has it."""

    name: str
    type: str
    header: str
    current: int | None
    archived: int | None


# The published record format, in output order. Positions are zero-based, with the record type tag at position 0.
SALE_FIELDS = (
    SaleField("property_id", "string", "Property ID", 2, 4),
    SaleField("sale_counter", "string", "Sale counter", 3, None),
    SaleField("download_datetime", "string", "Download date / time", 4, None),
    SaleField("property_name", "string", "Property name", 5, None),
    SaleField("unit_number", "string", "Property unit number", 6, 5),
    SaleField("house_number", "string", "Property house number", 7, 6),
    SaleField("street_name", "string", "Property street name", 8, 7),
    SaleField("locality", "string", "Property locality", 9, 8),
    SaleField("post_code", "int", "Property post code", 10, 9),
    SaleField("area", "double", "Area", 11, 13),
    SaleField("area_type", "string", "Area type", 12, 14),
    SaleField("contract_date", "date", "Contract date", 13, 10),
    SaleField("settlement_date", "date", "Settlement date", 14, None),
    SaleField("purchase_price", "double", "Purchase price", 15, 11),
    SaleField("zoning", "string", "Zoning", 16, 17),
    SaleField("nature_of_property", "string", "Nature of property", 17, None),
    SaleField("primary_purpose", "string", "Primary purpose", 18, None),
    SaleField("strata_lot_number", "string", "Strata lot number", 19, None),
    SaleField("dealing_number", "string", "Dealing number", 23, None),
    SaleField("legal_description", "string", "Property legal description", None, 12),
)

SALE_COLUMNS = tuple(field.name for field in SALE_FIELDS)
TEXT_COLUMNS = tuple(field.name for field in SALE_FIELDS if field.type == "string")
SALE_SCHEMA = ", ".join(f"{field.name} {field.type}" for field in SALE_FIELDS)

# Lineage columns for an archive line. Sorting by them restores the original read order.
LINE_ORIGIN_COLUMNS = ("source_path", "member_no", "line_no")
LINE_ORIGIN_SCHEMA = "source_path string, member_no int, line_no int"
MEMBER_KEY = ("source_path", "member_no")

# Join key between a legal description line and its sale.
LEGAL_KEY = ("district_code", "property_id", "sale_counter")

STREET_KEY = ("locality", "street_name")
DWELLING_KEY = ("property_id", "unit_number")

# Business key shared by all published versions of a sale, provided the property ID and dealing number are not null.
SALE_KEY = ("property_id", "unit_number", "dealing_number")
HAS_SALE_KEY = "(property_id IS NOT NULL AND dealing_number IS NOT NULL)"
