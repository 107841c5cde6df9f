"""Tests for address standardization and legal description parsing. All names and typos are synthetic."""

from pyspark.sql import functions as F

from deedflow.operators.addresses import (
    build_canonical_spellings,
    standardize_addresses,
)
from deedflow.operators.parcels import split_parcels
from deedflow.queries.presets import BUYER_SEARCH
from deedflow.queries.properties import (
    canonical_addresses,
    legal_description_parcels,
    respelt_area_search,
)
from deedflow.queries.searches import area_search
from deedflow.sources.storage import checkpoint_dataframe
from tests.support import (
    assert_same_rows,
    column,
    connect_duckdb,
    parametrize_query_results,
    make_sales_df,
)

# (locality, street, post code, number of sales, expected canonical address or None if unchanged)
SPELLING_CASES = [
    ("Quillmere", "Harvest Rd", 2771, 40, None),
    ("Quillmere", "Harvest Road", 2771, 30, ("Quillmere", "Harvest Rd")),
    ("QUILLMERE ", "harvest  rd.", 2771, 1, ("Quillmere", "Harvest Rd")),
    ("Quilmere", "Harvst Rd", 2771, 2, ("Quillmere", "Harvest Rd")),
    ("Quillemre", "Harvesst Road", 2771, 1, ("Quillmere", "Harvest Rd")),
    ("Quillmere", "Harvast Rd", 2771, 1, ("Quillmere", "Harvest Rd")),
    ("Quilmere", None, 2771, 1, ("Quillmere", None)),
    ("Quillmere", "Harvest St", 2771, 1, None),
    ("Quillmere", "Carvest Rd", 2771, 25, None),
    ("Quillmere", "4Th Harvest Rd", 2771, 20, None),
    ("Quillmere", "5Th Harvest Rd", 2771, 1, None),
    ("Quillmere", "Oak St", 2771, 20, None),
    ("Quillmere", "Oat St", 2771, 1, None),
    ("Quillmere", "Brook St", 2771, 20, None),
    ("Quillmere", "Brok St", 2771, 1, ("Quillmere", "Brook St")),
    ("Quillmore", "Harvst Rd", 2100, 3, None),
    (None, "Harvst Rd", None, 1, None),
    (None, None, None, 1, None),
]

PARCEL_CASES = {
    "12/34567": ["12//DP34567"],
    "7/SP678": ["7//SP678"],
    "12A/3/456": ["12A/3/DP456"],
    "5//DP99": ["5//DP99"],
    "Lot 31 Plan 250": ["31//DP250"],
    "LOT B IN STRATA PLAN 8": ["B//SP8"],
    "1/10 2/20, LOT 3 DP 30": ["1//DP10", "2//DP20", "3//DP30"],
    "LOTS 1-3 AND 7 TO 8 SECTION 2 DP5": [
        "1/2/DP5",
        "2/2/DP5",
        "3/2/DP5",
        "7/2/DP5",
        "8/2/DP5",
    ],
    "LOT 4 PLAN 9 EXCL LOT 5 PLAN 9": ["4//DP9"],
    "LOTS 9999-10001 DP 5": ["9999//DP5", "10000//DP5", "10001//DP5"],
    "LOT 1 SEC 2 & LOT 3 SEC 4 DP 5": ["1/2/DP5", "3/4/DP5"],
    "1/2 SHARE IN LOT 4 DP 9": ["4//DP9"],
    "LOT 1 LOT 2 DP 8": ["1//DP8", "2//DP8"],
    "LOT 1 DP 5 EXCL ROAD, LOT 2 DP 6": ["1//DP5", "2//DP6"],
    "LOT 7 D.P. 123": ["7//DP123"],
    "LOT 07 DP 0123": ["7//DP123"],
    "LOTS 1-25000 S.P. 4": [f"{lot}//SP4" for lot in range(1, 25_001)],
    None: [],
}
PARTIALLY_PARSED_CASES = {
    "LOT 1 DP 5 AND PORTION 17": ["1//DP5"],
    "LOT 1 DP 5 EXCL LOT 2 DP 5, LOT 3 DP 6": ["1//DP5"],
    "LOTS 1-99999999999999999 DP 5": ["1-99999999999999999//DP5"],
    "LOTS 1-99999999999999999999 DP 5": ["1-99999999999999999999//DP5"],
    "THE OLD MILL": [None],
    "LOTS 1, 2": [None],
    "": [None],
}


def test_corrects_typos_without_merging_distinct_addresses(spark, both_routes):
    rows = [
        (*raw_address, canonical or raw_address[:2])
        for *raw_address, count, canonical in SPELLING_CASES
        for _ in range(count)
    ]
    localities, streets, post_codes, expected_addresses = map(list, zip(*rows))
    sales = make_sales_df(
        spark, locality=localities, street_name=streets, post_code=post_codes
    )
    standardized = standardize_addresses(
        sales, checkpoint_dataframe(build_canonical_spellings(sales))
    )
    expected = [
        (sale_id, *address) for sale_id, address in enumerate(expected_addresses, 1)
    ]
    assert_same_rows(
        standardized.select("sale_id", "locality", "street_name"), expected
    )


@parametrize_query_results(canonical_addresses, ordinary="medium")
def test_address_mapping_covers_each_address_once_and_is_idempotent(data_dir, result):
    raw_addresses_sql = "SELECT locality, street_name, count(*) AS n_sales FROM sale_history GROUP BY ALL"
    assert_same_rows(
        result.select(["locality", "street_name", "n_sales"]),
        connect_duckdb(data_dir).sql(raw_addresses_sql),
    )
    mapping = {row[:2]: row[2:4] for row in zip(*result.to_pydict().values())}
    for address, canonical in mapping.items():
        assert [part is None for part in address] == [
            part is None for part in canonical
        ]
        assert mapping.get(canonical, canonical) == canonical


def test_standardized_search_also_matches_misspelled_localities(spark, medium_dir):
    baseline_ids, standardized_ids = (
        set(column(query(spark, medium_dir), "sale_id"))
        for query in (area_search, respelt_area_search)
    )
    assert baseline_ids < standardized_ids
    extra_matches_sql = f"SELECT locality FROM sale_history WHERE sale_id IN {sorted(standardized_ids - baseline_ids)}"
    edit_distance_sql = f"list_min([levenshtein(locality, wanted) FOR wanted IN {list(BUYER_SEARCH.localities)}])"
    assert connect_duckdb(medium_dir).sql(
        f"SELECT DISTINCT {edit_distance_sql} FROM ({extra_matches_sql})"
    ).fetchall() == [(1,)]


def test_normalizes_parcel_ids_and_flags_partial_parses(spark):
    cases = PARCEL_CASES | PARTIALLY_PARSED_CASES
    parcels = split_parcels(make_sales_df(spark, legal_description=list(cases)))
    expected = [
        (sale_id, parcel, text in PARTIALLY_PARSED_CASES)
        for sale_id, text in enumerate(cases, 1)
        for parcel in cases[text]
    ]
    assert_same_rows(parcels.select("sale_id", "parcel_id", "is_partly_read"), expected)


def test_very_long_description_is_fully_parsed(spark):
    text = f'LOTS {", ".join(map(str, range(1, 5000)))} & PT 5000 SEC 15 PLAN 848 EXCL "STOCK ROUTE"'
    parcels = split_parcels(make_sales_df(spark, legal_description=[text]))
    expected = [
        (str(lot), "15", "848", "deposited", lot == 5000, "STOCK ROUTE")
        for lot in range(1, 5001)
    ]
    assert_same_rows(
        parcels.select("lot", "section", "plan", "plan_kind", "is_part", "excluded"),
        expected,
    )


def test_parses_all_well_formed_descriptions(spark, medium_dir):
    counts = (
        legal_description_parcels(spark, medium_dir)
        .groupBy("sale_id")
        .agg(F.count("parcel_id").alias("lots"))
    )
    expected_sql = """
        SELECT sale_id, len(regexp_split_to_array(legal_description, '[,&]')) AS lots FROM sale_history WHERE lots > 0
    """
    assert_same_rows(counts, connect_duckdb(medium_dir).sql(expected_sql))
