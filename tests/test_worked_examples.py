"""Query tests on small synthetic inputs, with expected results hand-computed from the rules for ties, nulls and duplicates."""

from datetime import date

import pytest

from deedflow.queries import audits, jobs, markets, properties, searches, series, stored
from tests.support import assert_same_rows, column, write_tables

JAN, FEB, MAR, APR = (date(2023, month, 1) for month in range(1, 5))

ID_COLUMNS = {
    "sale_history": "sale_id",
    "dat_lines": "line_id",
    "saved_searches": "search_id",
    "snapshot_rows": "row_id",
    "plan_notices": "notice_id",
    "lot_sales": "lot_sale_id",
}


def table(columns, *rows):
    return [dict(zip(columns.split(), row)) for row in rows]


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables, assigning sequential row IDs from 1."""

    def run_query(query, **tables):
        tables_with_ids = {
            name: [
                {ID_COLUMNS.get(name, "id"): row_id} | row
                for row_id, row in enumerate(rows, 1)
            ]
            for name, rows in tables.items()
        }
        return query(spark, write_tables(tmp_path, tables_with_ids))

    return run_query


def make_sale_line(district="7", day="20230115", price="100"):
    return f"B;{district};1;1;;;;1;MILL LANE;VELMOOR;2771;600;M;{day};;{price};R2;R;RESIDENCE;;;;;D1;"


def members(*contents):
    return [
        {
            "source_path": "a/2023.zip",
            "member_no": member_no,
            "line_no": line_no,
            "line": line,
        }
        for member_no, lines in enumerate(contents, 1)
        for line_no, line in enumerate(lines, 1)
    ]


def test_dealing_price_is_allocated_by_area_with_equal_split_fallback(run):
    sales = table(
        "dealing_number property_id unit_number area purchase_price",
        *[
            ("A", "1", None, 5, 9999),
            ("A", "1", None, 100, 800),
            ("A", "1", "2", 300, None),
        ],
        *[
            ("B", "2", None, 100, 90),
            ("B", "3", None, 0, 60),
            ("C", "4", None, 1, None),
            ("C", "5", None, 1, None),
        ],
        *[("D", "6", None, 1, 5), ("D", "6", None, 1, 5), ("D", None, None, 1, 5)],
    )
    expected = [(2, "A", 2, 800.0, "area", 200.0), (3, "A", 2, 800.0, "area", 600.0)]
    expected += [(sale_id, "B", 2, 90.0, "equal", 45.0) for sale_id in (4, 5)]
    expected += [(sale_id, "C", 2, None, "area", None) for sale_id in (6, 7)]
    assert_same_rows(
        run(properties.multi_property_dealings, sale_history=sales), expected
    )


def test_comparables_are_five_latest_sales_from_earlier_dates(run):
    same_day_sales = [("V", "Mill", JAN, price) for price in (1000, 10, 20, 30, 40, 50)]
    later_sales = [
        ("V", "Mill", FEB, 60),
        ("V", "Mill", FEB, 0),
        ("V", "mill", FEB, 7),
        ("V", "Mill", MAR, 20),
    ]
    sales = table(
        "locality street_name contract_date purchase_price",
        *same_day_sales,
        *later_sales,
    )
    without_comparables = [
        (sale_id, 0, None, None, None) for sale_id in (1, 2, 3, 4, 5, 6, 9)
    ]
    expected = [*without_comparables, (7, 5, 6, 30.0, 2.0), (10, 5, 7, 40.0, 0.5)]
    assert_same_rows(run(properties.street_comparables, sale_history=sales), expected)


def test_last_price_is_indexed_by_locality_with_market_fallback(run):
    base_date = date(2020, 1, 1)
    sales = table(
        "property_id locality contract_date purchase_price",
        *[
            ("1", "V", base_date, 50),
            ("1", "V", base_date, 150),
            ("2", "W", base_date, 400),
            ("2", "W", date(2024, 1, 1), 9),
        ],
        *[(None, "V", JAN, 200), (None, None, JAN, 700)],
    )
    expected = [
        (2, "1", None, 150.0, "locality", 150 * 200 / 100),
        (3, "2", None, 400.0, "market", 400 * 450 / 150),
    ]
    assert_same_rows(
        run(properties.indexed_dwelling_values, sale_history=sales), expected
    )


def test_republished_sales_are_deduplicated_by_key_with_content_fallback(run):
    sales = table(
        "property_id dealing_number unit_number sale_counter purchase_price",
        *[
            ("1", "A", None, "1", 10),
            ("1", "A", None, "2", None),
            ("1", "A", "", "1", 10),
        ],
        *[
            ("1", None, None, "1", 10),
            ("1", None, None, "2", 10),
            ("1", None, None, "1", 11),
        ],
    )
    result_df = run(properties.dedupe_republished_sales, sale_history=sales).select(
        "sale_id", "n_copies", "purchase_price"
    )
    assert_same_rows(
        result_df, [(2, 2, None), (3, 1, 10.0), (5, 2, 10.0), (6, 1, 11.0)]
    )


def test_new_version_is_created_only_on_change_including_reverts(run):
    rows = (
        (4, APR, 10, "R2"),
        (1, JAN, 10, "R2"),
        (2, FEB, 10, "R3"),
        (3, MAR, None, "R3"),
        (3, MAR, None, "R3"),
    )
    key = {"property_id": "1", "dealing_number": "A"}
    feed = [
        key | row for row in table("feed_id release_date purchase_price zoning", *rows)
    ]
    result_df = run(
        stored.sale_revision_history,
        weekly_feed=[*feed, {"feed_id": 5, "release_date": APR}],
    )
    expected = [(1, 1, JAN, MAR), (3, 2, MAR, APR), (4, 3, APR, None)]
    assert_same_rows(
        result_df.select("feed_id", "version_no", "valid_from", "valid_to"), expected
    )


def test_outliers_are_detected_relative_to_year_and_locality(run):
    inliers = (
        [("V", date(1990, 1, 1), 1)] * 8
        + [("V", JAN, 100)] * 8
        + [("W", JAN, 9000)] * 3
    )
    sales = table(
        "locality contract_date purchase_price",
        ("V", date(1990, 1, 1), 5),
        *inliers,
        ("V", JAN, 0),
    )
    # A value that differs from 16 identical values is sqrt(16) standard deviations from the mean.
    expected = [(1, "V", date(1990, 1, 1), 5.0, 5.0, 4.0)]
    assert_same_rows(run(markets.locality_price_outliers, sale_history=sales), expected)


def test_growth_ranking_shares_tied_ranks_and_excludes_low_volume_or_nonconsecutive_years(
    run,
):
    yearly_sales = [
        ("U", 2022, 5, 10),
        ("V", 2022, 5, 30),
        ("W", 2022, 5, 60),
        ("X", 2022, 4, 1),
        ("Y", 2021, 5, 1),
    ]
    yearly_sales += [
        ("U", 2023, 6, 20),
        *((locality, 2023, 5, 60) for locality in "VWXY"),
    ]
    rows = [
        (locality, date(year, 1, 1), price)
        for locality, year, count, price in yearly_sales
        for _ in range(count)
    ]
    result_df = run(
        markets.locality_growth_ranking,
        sale_history=table("locality contract_date purchase_price", *rows),
    )
    expected = [
        ("U", 6, 20.0, 10.0, 2.0, 1),
        ("V", 5, 60.0, 30.0, 2.0, 1),
        ("W", 5, 60.0, 60.0, 1.0, 3),
    ]
    assert_same_rows(result_df.drop("contract_year"), expected)


def test_growth_fit_is_log_linear_and_requires_at_least_one_year(run):
    start, end = date(2019, 1, 1), date(2023, 1, 1)
    rows = (
        ("V", start, 50),
        ("V", start, 200),
        ("V", end, 1600),
        ("W", end, 1),
        ("W", date(2023, 12, 31), 2),
    )
    result_df = run(
        markets.locality_growth_fit,
        sale_history=table("locality contract_date purchase_price", *rows),
    )
    assert_same_rows(result_df, [("V", 3, 2.0, end, 1600.0)])


def test_price_per_sqm_quartiles_are_interpolated_and_unmapped_zonings_are_unknown(run):
    rows = (
        ("R2", JAN, 100, 10),
        ("R2", JAN, 100, 2),
        ("R2", JAN, 100, 0),
        ("r2", JAN, 8, 2),
        (None, JAN, 4, 1),
    )
    result_df = run(
        markets.zone_price_per_sqm,
        sale_history=table("zoning contract_date purchase_price area", *rows),
        zone_codes=table("zoning zone_group", ("R2", "homes")),
    )
    assert_same_rows(
        result_df,
        [("homes", 2023, 2, 20.0, 30.0, 40.0), ("unknown", 2023, 2, 4.0, 4.0, 4.0)],
    )


def test_district_codes_are_strings_and_roll_up_to_grand_total(run):
    lines = [
        make_sale_line(" 003 "),
        make_sale_line("003", "20220101", "300"),
        make_sale_line("3", price=""),
        make_sale_line(day=""),
    ]
    district_names = table("district_code district_name", ("003", "Highfold"))
    result_df = run(
        markets.district_year_rollup, dat_lines=members(lines), districts=district_names
    )
    expected = [
        ("district_year", "003", 2022, "Highfold", 1, 300.0, 300.0),
        ("district_year", "003", 2023, "Highfold", 1, 100.0, 100.0),
        ("district_year", "3", 2023, None, 1, None, None),
        ("district", "003", None, "Highfold", 2, 400.0, 200.0),
        ("district", "3", None, None, 1, None, None),
        ("total", None, None, None, 3, 400.0, 200.0),
    ]
    assert_same_rows(result_df, expected)


def test_reporting_lag_can_be_negative_and_is_late_above_90_days(run):
    report_dates = (
        ("20221222 01:00", None),
        ("20230401", FEB),
        ("20230411 01:00", None),
        ("20230230 01:00", MAR),
    )
    sales = table(
        "contract_date download_datetime settlement_date",
        *((JAN, *row) for row in report_dates),
    )
    assert_same_rows(
        run(markets.reporting_lag_profile, sale_history=sales),
        [(2023, 3, 90.0, 98.0, 1, 31.0)],
    )


def test_quality_profile_counts_empty_string_as_non_null(run):
    sales = table(
        "sale_counter locality",
        ("1", "V"),
        ("1", "V"),
        ("1", "v"),
        ("", ""),
        ("2", None),
        (None, None),
    )
    result_df = run(audits.column_quality_profile, sale_history=sales)
    expected = [
        ("current", "locality", 5, 1, 3, 2),
        ("archived", "locality", 1, 1, 0, 0),
    ]
    assert_same_rows(result_df.filter("column_name = 'locality'"), expected)
    assert result_df.count() == 40


def test_trailer_check_uses_last_trailer_record(run):
    lines = members(
        ["B;", "Z;;9", "B;", "b;", "Z;;002"],
        ["B;1", "Z;;2"],
        ["B;1", "Z;;1", "Z;; 1"],
        ["B;1", "z;;1"],
    )
    result_df = run(audits.member_trailer_check, dat_lines=lines).drop("source_path")
    expected = [
        (1, 2, 2, "ok"),
        (2, 1, 2, "mismatch"),
        (3, 1, None, "bad_trailer"),
        (4, 1, None, "no_trailer"),
    ]
    assert_same_rows(result_df, expected)


def test_duplicate_members_must_match_line_for_line(run):
    lines = members(
        ["B;1", "A"],
        ["A", "B;1"],
        ["B;1", "A"],
        ["B;1", "A", ""],
        ["B;1A", ""],
        ["B;1", "A"],
    )
    expected = [
        ("a/2023.zip", member_no, "a/2023.zip", 1, 2, 1) for member_no in (3, 6)
    ]
    assert_same_rows(run(audits.repeated_members, dat_lines=lines), expected)


def test_coercion_report_classifies_fields_as_blank_invalid_or_valid(run):
    lines = [
        make_sale_line(day="20230230", price="NaN"),
        make_sale_line(day="18000101", price="12d"),
        make_sale_line(price=" "),
    ]
    result_df = run(audits.field_coercion_report, dat_lines=members(lines)).drop(
        "source_path"
    )
    expected = [
        ("contract_date", 0, 1, 2, "20230230"),
        ("settlement_date", 3, 0, 0, None),
        ("area", 0, 0, 3, None),
    ]
    assert_same_rows(
        result_df,
        [*expected, ("purchase_price", 1, 2, 0, "12d"), ("post_code", 0, 0, 3, None)],
    )


SAVED_SEARCH_TABLES = {
    "sale_history": table(
        "locality zoning area purchase_price contract_date",
        *[
            ("V", "R2", 100, 30, JAN),
            ("V", None, 300, None, MAR),
            ("V", "B1", 100, 30, JAN),
            ("V", "R2", None, 9, JAN),
        ],
        *[("v", "R2", 100, 30, None), (None, "R2", 100, 3, JAN)],
    ),
    "saved_searches": [
        {
            "localities": ["V", "V", None],
            "area_min": 100,
            "price_max": 0,
            "exclude_zonings": ["B1"],
        },
        {"street_names": []},
        {"localities": [None]},
    ],
}


def test_search_funnel_applies_filters_cumulatively(run):
    funnel_df = run(searches.search_filter_funnel, **SAVED_SEARCH_TABLES)
    assert column(funnel_df, "n_kept", ["search_id", "step_no"]) == [
        6,
        4,
        4,
        *[3] * 6,
        *[2] * 5,
        *[6] * 15,
        *[0] * 13,
    ]
    removals_df = funnel_df.filter("search_id = 1 AND n_removed > 0").select(
        "setting", "n_removed", "n_cells"
    )
    assert_same_rows(
        removals_df,
        [("localities", 2, 80), ("area_min", 1, 60), ("exclude_zonings", 1, 40)],
    )


def test_search_summary_covers_every_search_and_treats_nulls_as_zero(run):
    expected = [
        (1, 2, 1, 15.0, 200.0, 15.0, MAR),
        (2, 6, 1, 19.5, 100.0, 17.0, MAR),
        (3, 0, 0, None, None, None, None),
    ]
    assert_same_rows(
        run(searches.saved_search_summary, **SAVED_SEARCH_TABLES), expected
    )


def test_search_trend_includes_months_without_sales(run):
    monthly_df = run(
        series.saved_search_monthly_trend, **SAVED_SEARCH_TABLES
    ).selectExpr("search_id", "month(month_end)", "n_sales", "median_price")
    expected = [
        (1, 1, 1, 30.0),
        (1, 2, 0, None),
        (1, 3, 1, 0.0),
        (2, 1, 4, 19.5),
        (2, 2, 0, None),
        (2, 3, 1, 0.0),
    ]
    assert_same_rows(monthly_df, expected)


def test_search_top_sales_break_price_ties_by_lowest_id(run):
    top_sales_df = run(searches.saved_search_top_sales, **SAVED_SEARCH_TABLES)
    assert column(top_sales_df, "sale_id", ["search_id", "position"]) == [
        1,
        2,
        1,
        3,
        5,
        4,
        6,
    ]
    assert sum(column(top_sales_df.filter("search_id = 1"), "purchase_price")) == 30


def test_backfill_uses_nearest_recorded_value(run):
    first_date, middle_date, last_date = (date(2023, 1, day) for day in (1, 11, 21))
    sales = table(
        "property_id contract_date area zoning post_code",
        *[
            ("1", first_date, 10, "", 0),
            ("1", first_date, 20, None, None),
            ("1", middle_date, 0, None, -1),
        ],
        *[
            ("1", last_date, 30, "R2", None),
            ("1", None, None, "B1", 2771),
            (None, middle_date, None, None, None),
        ],
    )
    expected = [
        (1, 10.0, "R2", 0, None, 4, None),
        (2, 20.0, "R2", None, None, 4, None),
        (3, 20.0, "R2", -1, 2, 4, None),
    ]
    unchanged = [(4, 30.0, "R2", None), (5, None, "B1", 2771), (6, None, None, None)]
    expected += [(*row, None, None, None) for row in unchanged]
    assert_same_rows(
        run(properties.backfill_sale_attributes, sale_history=sales), expected
    )


def test_backfill_preserves_row_count_with_duplicates_and_missing_keys(
    run, both_routes
):
    donor_sale = {"sale_id": 1, "property_id": "1", "contract_date": date(2023, 1, 1)}
    donor_sale |= {"area": 5, "zoning": "A", "post_code": 7}
    recipient_sale = donor_sale | {"sale_id": 2, "area": None}
    edge_cases = [
        {"property_id": None},
        {"property_id": ""},
        {"contract_date": None},
        {"unit_number": ""},
    ]
    sales = [
        donor_sale,
        donor_sale,
        recipient_sale,
        recipient_sale,
        *(recipient_sale | overrides for overrides in edge_cases),
    ]
    expected = [(1, 5.0, None)] * 2 + [(2, 5.0, 1)] * 2 + [(2, None, None)] * 4
    result_df = run(properties.backfill_sale_attributes, sale_history=sales)
    assert_same_rows(
        result_df,
        [
            (sale_id, area, "A", 7, donor_id, None, None)
            for sale_id, area, donor_id in expected
        ],
    )


def test_parcel_subdivisions_traverse_chains_and_cycles(run):
    notices = table(
        "registered_on legal_description",
        *[
            (FEB, "lots 01-2 plan 20 replaces 1/10"),
            (JAN, "1/20 REPLACES 1/SP30"),
            (None, "1/SP030 REPLACES 1/20"),
        ],
        (JAN, "9-8/40 REPLACES 2/20"),
    )
    expected = [
        ("1/10", "1/20", 1, JAN, False),
        ("1/10", "2/20", 1, FEB, True),
        ("1/10", "1/SP30", 2, None, False),
    ]
    expected += [("1/20", "1/SP30", 1, None, False), ("1/SP30", "1/20", 1, JAN, False)]
    assert_same_rows(
        run(properties.parcel_subdivisions, plan_notices=notices), expected
    )


def test_parcel_lineage_uses_nearest_sales_before_and_after_subdivision(run):
    notices = table(
        "registered_on legal_description",
        (MAR, "1-3/20 REPLACES 1/10"),
        (None, "1/30 REPLACES 1/20"),
    )
    columns = "contract_date purchase_price area legal_description"
    history = table(
        columns,
        (JAN, 1, 1, "1/10"),
        (FEB, 0, 1, "1/10"),
        (FEB, 7, 1, "1/10"),
        (APR, 60, 0, "2/20 & 1/30"),
    )
    lot_sales = table(
        columns,
        *[
            (FEB, 9, 1, "1/10"),
            (FEB, 100, 50, "lots 01-2 plan 10"),
            (MAR, 8, 1, "1/10"),
            (FEB, 5, 1, "PT 1/10"),
        ],
        *[
            (FEB, 4, 1, "1-3/20"),
            (MAR, 80, 10, "1/20"),
            (APR, 3, 1, "1/20"),
            (APR, 2, 1, "3/SP20"),
        ],
    )
    parent_fields = 1, MAR, FEB, 100.0, 2.0
    assert_same_rows(
        run(
            properties.parcel_sale_lineage,
            plan_notices=notices,
            sale_history=history,
            lot_sales=lot_sales,
        ),
        [
            ("1/10", "1/20", *parent_fields, MAR, 80.0, 8.0, 0.8, 4.0),
            ("1/10", "2/20", *parent_fields, APR, 60.0, None, 0.6, None),
        ],
    )


DEFAULT_AREA_FIELDS = {"locality": "Velmoor", "post_code": 2771, "area": 600}


def test_period_report_detects_outliers_using_only_sales_in_period(run):
    # A price that differs from 44 identical prices is sqrt(44) standard deviations from the mean.
    period_start = date(2014, 7, 1)
    period_end = date(2023, 6, 30)
    sales = table(
        "contract_date purchase_price house_number street_name area",
        *[(period_end, 4600, "1", "Mill Lane", 1600), *[(period_start, 100)] * 44],
        *[
            (date(2014, 6, 30), 9999),
            (date(2023, 7, 1), 9999),
            (None, 9999),
            (period_start, 9999, None, None, 99),
        ],
    )
    expected = [
        (sale_id, period_start, 100.0, "None", 600.0, 600.0, None, None, False)
        for sale_id in range(2, 46)
    ]
    expected.append(
        (
            1,
            period_end,
            4600.0,
            "None",
            1600.0,
            601.0,
            "1 Mill Lane, Velmoor",
            200.0,
            True,
        )
    )
    assert_same_rows(
        run(
            jobs.yearly_store_report,
            sale_history=[DEFAULT_AREA_FIELDS | sale for sale in sales],
        ),
        expected,
    )


def test_latest_snapshot_report_counts_outliers_by_month(run):
    # The two high-priced sales out of 22 are sqrt(10) standard deviations from the mean.
    old_date = date(2023, 9, 4)
    new_date = date(2024, 3, 4)
    rows = table(
        "snapshot_date contract_date purchase_price",
        *[(new_date, JAN, 100)] * 19,
        *[
            (new_date, MAR, 100),
            (new_date, MAR, 900),
            (new_date, MAR, 900),
            (old_date, FEB, 5000),
        ],
    )
    monthly_df = run(
        jobs.latest_snapshot_report,
        snapshot_rows=[DEFAULT_AREA_FIELDS | row for row in rows],
    )
    assert_same_rows(
        monthly_df.selectExpr(
            "snapshot_date", "month(month_end)", "n_sales", "n_outliers", "median_price"
        ),
        [
            (new_date, 1, 19, 0, 100.0),
            (new_date, 2, 0, 0, None),
            (new_date, 3, 3, 2, 900.0),
        ],
    )


def test_snapshot_changes_compare_latest_published_versions(run):
    old_date = date(2023, 9, 4)
    new_date = date(2024, 3, 4)
    rows = table(
        "snapshot_date property_id dealing_number download_datetime purchase_price zoning",
        *[
            (old_date, "1", "A", "2", 10, "R2"),
            (old_date, "1", "A", None, 99, "R2"),
            (new_date, "1", "A", "3", 20, None),
        ],
        *[(old_date, "2", "B", "1", 10, ""), (new_date, "2", "B", "2", 10, None)],
        *[
            (old_date, "3", "", "1", 10, None),
            (new_date, "3", None, "1", 11, None),
            (date(2023, 3, 6), "4", "D", "1", 1, None),
        ],
    )
    result_df = run(stored.snapshot_changes, snapshot_rows=rows)
    expected = [("corrected", "purchase_price,zoning", 10.0, "1", 20.0)]
    expected += [("withdrawn", None, None, "3", 10.0), ("added", None, None, "3", 11.0)]
    assert_same_rows(
        result_df.select(*result_df.columns[:4], "purchase_price"), expected
    )
