"""Test record parsing and cleaning on synthetic lines with hand-computed expected results."""

from datetime import date

import pytest

from deedflow.operators.audits import count_stages, find_rejected_lines
from deedflow.operators.cleaning import DateRules, clean_records, conform_to_schema
from deedflow.operators.legal import (
    extract_records_with_descriptions,
    parse_lines,
    reassemble_legal_texts,
)
from deedflow.operators.records import ALPHANUMERIC_TAG_PATTERN
from deedflow.schema import SALE_FIELDS
from tests.support import column, make_lines_df

RUN_DATE = date(2024, 3, 4)

LINES = """\
A;header
B;7;101;1;20240108 01:00;;;12; O'BRIMM ST ;VELMOOR;2783;650;M;20231101;20231215;800000;R2;R;RESIDENCE;;;;;D1;
C;7;101;1;x;LOT 1;
C;7;101;1;x; LOT 2 ;
B;7;102;1;20240108 01:00;HILL-TOP;;3A;3RD AVE;VELMOOR;2778;1.5;H;20240304;bad;1,000;;V;VACANT LAND;;;;;D2;
C;7; 102;1;x;PADDED KEY;
C;7;102;1;x
B;7;103;1;20240108 01:00;;;5;MILL LANE;VELMOOR;2783;500;M;20240305;;700000;R2;R;RESIDENCE;;;;;D3;
B;7;104;1;20240108 01:00;;;6;MILL LANE;VELMOOR;2783;500;M;20230230;;700000;R2;R;RESIDENCE;;;;;D4;
B;7;105;1;20240108 01:00;;;7;MILL LANE;VELMOOR;2783;500;M;20230301;;700000;R2;R;RESIDENCE;;;;;D5
B;7;ARCHIVE;x;201;;8;RIDGE ST;ASHKETTLE;2778;5/3/1995;120000;LOT 8;700;M;;;A
B;7;ARCHIVE;x;202;;9;RIDGE ST;ASHKETTLE;2778;19900101;0;LOT 9;2;H;;;A
B;7;ARCHIVE;x;203;;10;RIDGE ST;ASHKETTLE;2778;31/12/1989;90000;LOT 10;700;M;;;A
B;7;REGNET1;x;204;;11;RIDGE ST;ASHKETTLE;2778;01/06/1998;150000;LOT 11;700;M;;;A
B;7;ARCHIVE;x;205;;12;RIDGE ST;ASHKETTLE;2778;01/06/1998;150000;LOT 12;700;M;;
Z;trailer""".splitlines()


@pytest.fixture(scope="module")
def lines(spark):
    return make_lines_df(spark, *LINES)


def clean(lines, rules, **options):
    records = extract_records_with_descriptions(lines, ["line_id"], **options)
    return {sale.property_id: sale for sale in clean_records(records, rules).collect()}


def test_cleaning_normalizes_field_values(lines):
    sales = clean(lines, DateRules(RUN_DATE))
    expected = {
        "101": {
            "street_name": "O'Brimm St",
            "legal_description": "LOT 2",
            "property_name": None,
            "post_code": 2783,
        },
        "102": {
            "property_name": "Hill-Top",
            "street_name": "3Rd Ave",
            "area": 15000,
            "area_type": "H",
            "settlement_date": None,
            "purchase_price": None,
            "legal_description": None,
        },
        "201": {
            "contract_date": date(1995, 3, 5),
            "primary_purpose": None,
            "legal_description": "LOT 8",
        },
        "202": {"contract_date": date(1990, 1, 1), "area": 20000, "purchase_price": 0},
    }
    assert {
        key: {name: sale[name] for name in expected[key]} for key, sale in sales.items()
    } == expected


@pytest.mark.parametrize(
    ("rules", "also_kept"),
    [
        (DateRules(RUN_DATE, drop_future=False), {"103", "104"}),
        (DateRules(RUN_DATE, drop_early=False), {"203"}),
        (DateRules(date(2024, 3, 5), earliest=date(1989, 12, 31)), {"103", "203"}),
    ],
)
def test_date_rules_can_be_adjusted_or_disabled(lines, rules, also_kept):
    assert set(clean(lines, rules)) == {"101", "102", "201", "202"} | also_kept
    assert column(count_stages(parse_lines(lines), rules), "n_exported") == [
        4 + len(also_kept)
    ]


def test_alphanumeric_pattern_accepts_source_tags_with_digits(lines):
    assert (
        clean(lines, DateRules(RUN_DATE), archived_tag=ALPHANUMERIC_TAG_PATTERN)[
            "204"
        ].purchase_price
        == 150000
    )


def test_stage_counts(lines):
    assert count_stages(parse_lines(lines), DateRules(RUN_DATE)).first()[1:] == (
        16,
        3,
        4,
        3,
        1,
        1,
        1,
        4,
    )


def test_every_rejected_line_has_a_reason(lines):
    rejected = find_rejected_lines(lines, ["line_id"], DateRules(RUN_DATE))
    assert dict(rejected.select("line_id", "reason").collect()) == {
        6: "orphan_legal",
        7: "short_legal",
        8: "future_date",
        9: "no_date",
        10: "short_sale",
        13: "early_date",
        14: "short_sale",
        15: "short_sale",
    }


def test_non_continuation_line_terminates_legal_text(spark):
    lines = make_lines_df(
        spark,
        "C;1;2;3;x; LOTS 1, ",
        "C;1;2;3;x;2 ;",
        "C;1;2;3;short",
        "C;1;2;3;x;LOT 3",
        "C;1;2; 3;x;",
    )
    assert column(reassemble_legal_texts(lines), "full_text", "first_line_id") == [
        "LOTS 1, 2",
        "LOT 3",
        "",
    ]


def test_conform_to_schema_adds_missing_columns_with_correct_types(spark):
    conformed = conform_to_schema(spark.sql("SELECT '7' AS district_code, 5D AS area"))
    assert conformed.dtypes == [(field.name, field.type) for field in SALE_FIELDS]
    assert [value for value in conformed.first() if value is not None] == [5]
