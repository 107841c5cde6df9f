"""Convert raw text records into typed, filtered and normalized sales."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from deedflow.functions.coercion import from_compact_date, to_number, to_whole_number
from deedflow.functions.general import prevent_inlining
from deedflow.functions.text import blank_to_null, title_case
from deedflow.schema import SALE_FIELDS, TEXT_COLUMNS

# The start date of the published series, and the area type code for hectares.
MIN_CONTRACT_DATE = date(1990, 1, 1)
HECTARE_AREA_TYPE = "H"
SQUARE_METRES_PER_HECTARE = 10_000

TITLE_CASE_COLUMNS = ("property_name", "street_name", "locality", "primary_purpose")

DATE_CONVERSIONS = {
    "contract_date": from_compact_date,
    "settlement_date": from_compact_date,
}
NUMBER_CONVERSIONS = {
    "purchase_price": to_number,
    "area": to_number,
    "post_code": to_whole_number,
}


@dataclass(frozen=True)
class DateRules:
    """Validation rules for contract dates.

    ``drop_future`` keeps only sales dated on or before ``run_date``, so it also drops null dates.
    ``drop_early`` drops sales dated before ``earliest`` and ignores null dates.
    """

    run_date: date | Column
    earliest: date = MIN_CONTRACT_DATE
    drop_future: bool = True
    drop_early: bool = True

    def fault(self) -> Column:
        """Return the rejection reason for ``contract_date``: ``no_date``, ``future_date``, ``early_date`` or null."""
        contract_date = col("contract_date")
        return (
            when(contract_date.isNull() & self.drop_future, "no_date")
            .when((contract_date > self.run_date) & self.drop_future, "future_date")
            .when((contract_date < self.earliest) & self.drop_early, "early_date")
        )


def parse_dates(records: DataFrame) -> DataFrame:
    """Parse the contract and settlement dates from ``YYYYMMDD`` strings; blank and invalid values become null."""
    for name, convert in DATE_CONVERSIONS.items():
        records = records.withColumn(name, prevent_inlining(convert(col(name))))
    return records


def type_numbers(records: DataFrame) -> DataFrame:
    """Cast price, area and post code to numeric types; blank and invalid values become null."""
    return records.withColumns(
        {name: convert(col(name)) for name, convert in NUMBER_CONVERSIONS.items()}
    )


def filter_dates(sales: DataFrame, rules: DateRules) -> DataFrame:
    """Keep the sales whose contract date passes ``rules``."""
    return sales.filter(rules.fault().isNull())


def area_in_square_metres(sales: DataFrame) -> DataFrame:
    """Convert hectares to square metres. Not idempotent: ``area_type`` is left unchanged, so apply it only once."""
    factor = when(
        col("area_type") == HECTARE_AREA_TYPE, SQUARE_METRES_PER_HECTARE
    ).otherwise(1)
    return sales.withColumn("area", col("area") * factor)


def title_case_names(sales: DataFrame) -> DataFrame:
    """Convert place names and purposes to title case, so that exact-match searches find them."""
    return sales.withColumns({name: title_case(name) for name in TITLE_CASE_COLUMNS})


def clean_records(records: DataFrame, rules: DateRules) -> DataFrame:
    """Apply all cleaning steps to the sale columns and convert blank strings to null. Other columns pass through."""
    filtered = filter_dates(parse_dates(records), rules)
    normalized = (
        filtered.transform(type_numbers)
        .transform(area_in_square_metres)
        .transform(title_case_names)
    )
    return normalized.withColumns({name: blank_to_null(name) for name in TEXT_COLUMNS})


def conform_to_schema(sales: DataFrame, *leading_cols: str) -> DataFrame:
    """The ``leading`` columns and the 20 sale columns in published order; absent sale columns are null."""
    existing_cols = set(sales.columns)
    select_exprs = (
        f.name if f.name in existing_cols else f"CAST(NULL AS {f.type}) AS {f.name}"
        for f in SALE_FIELDS
    )
    return sales.selectExpr(*leading_cols, *select_exprs)
