"""Tests for archive queries, using single-process unpacking plus the staged-line SQL as the reference."""

import io
import re
from collections import Counter
from dataclasses import dataclass, field
from zipfile import ZipFile

import pandas as pd
import pytest

from deedflow.queries import downloads, jobs, properties, streams
from deedflow.queries.cleaning import CLEAN_SALE_RECORDS_SQL, CONFORM_SCHEMA_SQL
from deedflow.queries.searches import BUYER_CONDITION_SQL, FILLED_COLUMNS_SQL
from deedflow.queries.series import monthly_trend_sql
from deedflow.schema import SALE_COLUMNS
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    connect_duckdb,
    parametrize_query_results,
)

LINE_BREAK = re.compile(
    "\r\n|[\n\r\x0b\x0c\x1c-\x1e\x85\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}]"
)

SALES_WITH_ORIGIN_SQL = f"""
    SELECT source_path, member_no::INT AS member_no, line_no, sale.* EXCLUDE (line_id)
    FROM ({CLEAN_SALE_RECORDS_SQL}) AS sale JOIN dat_lines USING (line_id)
"""


@dataclass
class UnpackedArchive:
    """Archive members as (outer entry, lines or None if not UTF-8) pairs, and any error that aborted unpacking."""

    members: list = field(default_factory=list)
    damage: tuple | None = None

    def lines(self):
        return [line for _, lines in self.members for line in lines or ()]


def _decode_lines(data):
    text = data.decode(errors="replace")
    lines = LINE_BREAK.split(text)
    return None if text.encode() != data else lines if lines[-1] else lines[:-1]


def _unpack(content):
    unpacked = UnpackedArchive(damage=("bad_archive", None))

    def read_members(data, outer_name):
        archive = ZipFile(io.BytesIO(data))
        for entry in archive.infolist():
            name = outer_name or entry.filename
            extension = entry.filename[-4:].lower()
            unpacked.damage = ("bad_entry", name)
            if extension == ".dat":
                unpacked.members.append((name, _decode_lines(archive.read(entry))))
            if extension == ".zip" and not outer_name:
                read_members(archive.read(entry), name)

    try:
        read_members(content, None)
    except Exception:
        return unpacked
    return UnpackedArchive(unpacked.members)


class ReferenceArchiveReader:
    """Reference implementation that unpacks the archives in a data directory without Spark."""

    def __init__(self, data_dir):
        self.tables = connect_duckdb(data_dir)
        archives_sql = f"SELECT source_path, content FROM release_archives NATURAL JOIN ({downloads.ARCHIVE_SCAN_SQL})"
        self.archives = {
            path: _unpack(content)
            for path, content in sorted(self.tables.sql(archives_sql).fetchall())
        }

    def lines(self, paths=None, outer_suffix=""):
        return [
            (path, member_no, line_no, line)
            for path in sorted(self.archives if paths is None else paths)
            for member_no, (entry, lines) in enumerate(self.archives[path].members, 1)
            for line_no, line in enumerate(lines or (), 1)
            if entry.lower().endswith(outer_suffix)
        ]

    def over_lines(self, sql, paths=None):
        columns = ("line_id", "source_path", "member_no", "line_no", "line")
        rows = [
            dict(zip(columns, (line_id, *line)))
            for line_id, line in enumerate(self.lines(paths))
        ]
        self.tables.register("dat_lines", make_arrow_table("dat_lines", rows))
        return self.tables.sql(sql).to_arrow_table()


@pytest.fixture
def folders(data_dir):
    return ReferenceArchiveReader(data_dir)


@parametrize_query_results(
    downloads.unzip_release_lines,
    downloads.zip_lines,
    downloads.nested_zip_lines,
    ordinary="medium",
)
def test_unpacked_lines_match_reference(query, folders, result):
    outer_suffix = {
        downloads.zip_lines: ".dat",
        downloads.nested_zip_lines: ".zip",
    }.get(query, "")
    assert_same_rows(result, folders.lines(outer_suffix=outer_suffix))


@parametrize_query_results(downloads.ingest_rejects, ordinary="medium")
def test_rejects_match_reference(folders, result):
    expected = []
    for path, archive in folders.archives.items():
        undecodable = [
            (index, entry)
            for index, (entry, lines) in enumerate(archive.members)
            if lines is None
        ]
        expected += [
            (path, index, "bad_encoding", entry) for index, entry in undecodable
        ]
        expected += (
            [(path, len(archive.members), *archive.damage)] if archive.damage else []
        )
    assert_same_rows(result.drop_columns("detail"), expected)


@parametrize_query_results(downloads.archive_inventory, ordinary="medium")
def test_inventory_matches_reference(folders, result):
    expected = []
    for path, size in folders.tables.sql(
        "SELECT source_path, size_bytes FROM release_archives"
    ).fetchall():
        archive = folders.archives.get(path, UnpackedArchive())
        n_decoded = sum(lines is not None for _, lines in archive.members)
        status_conditions = {
            "ignored": path not in folders.archives,
            "damaged": archive.damage,
            "partial": n_decoded < len(archive.members),
        }
        status = next(filter(status_conditions.get, status_conditions), "ok")
        prefix_counts = Counter(line[:2] for line in archive.lines())
        expected.append(
            (
                path,
                status,
                size,
                n_decoded,
                prefix_counts.total(),
                prefix_counts["B;"],
                prefix_counts["C;"],
            )
        )
    assert_same_rows(result, expected)


@parametrize_query_results(downloads.supersede_weekly_releases, ordinary="medium")
def test_superseded_weekly_releases_match_reference(folders, result):
    valid_dates = set(pd.date_range("1989-01-01", "2024-12-31").strftime("%Y%m%d"))
    expected = []
    for path, archive in folders.archives.items():
        yearly_archives = [
            other for name, other in folders.archives.items() if name[:-4] == path[:-8]
        ]
        if path.split("/")[1][:-4] in valid_dates and yearly_archives:
            yearly_lines = {line for other in yearly_archives for line in other.lines()}
            covered = [
                line in yearly_lines
                for line in archive.lines()
                if line.startswith("B;")
            ]
            expected.append(
                (path, len(covered), sum(covered), bool(covered) and all(covered))
            )
    assert_same_rows(result, expected)


@parametrize_query_results(
    jobs.clean_sales, jobs.extract_clean_sales, ordinary="medium"
)
def test_extraction_matches_reference(folders, result):
    assert_same_rows(result, folders.over_lines(CONFORM_SCHEMA_SQL))


@parametrize_query_results(jobs.curate_sales_table, ordinary="medium")
def test_curation_matches_sequential_dedupe_backfill_and_allocation(folders, result):
    def run_sql(sql):
        return folders.tables.sql(sql).to_arrow_table()

    columns = ", ".join(SALE_COLUMNS)
    extracted = folders.over_lines(
        f"SELECT line_id AS sale_id, {columns} FROM ({CLEAN_SALE_RECORDS_SQL})"
    )
    backfill_sql = f"""
        SELECT sale.* REPLACE (given.area AS area, given.zoning AS zoning, given.post_code AS post_code),
            list_count([area_from, zoning_from, post_code_from])::INT AS n_filled
        FROM sale_history AS sale JOIN ({properties.BACKFILL_SALE_ATTRIBUTES_SQL}) AS given USING (sale_id)
    """
    curated_sql = f"""
        SELECT source_path, member_no::INT AS member_no, line_no, n_copies, n_filled,
            if(basis IS NULL, purchase_price, allocated_price) AS allocated_price,
            sale.* EXCLUDE (sale_id, n_copies, n_filled)
        FROM sale_history AS sale JOIN dat_lines ON line_id = sale_id
        LEFT JOIN ({properties.MULTI_PROPERTY_DEALINGS_SQL}) USING (sale_id)
    """
    folders.tables.register("sale_history", extracted)
    for sql in (properties.DEDUPE_REPUBLISHED_SALES_SQL, backfill_sql):
        folders.tables.register("sale_history", run_sql(sql))
    assert_same_rows(result, run_sql(curated_sql))
    assert sum(result["n_copies"].to_pylist()) == len(extracted)


@parametrize_query_results(jobs.refresh_and_report, ordinary="medium")
def test_refresh_reports_on_due_releases_only(folders, result):
    due_paths = [
        path for path, _ in folders.tables.sql(downloads.RELEASE_SELECT_SQL).fetchall()
    ]
    filtered_sql = f"FROM ({CONFORM_SCHEMA_SQL}) WHERE {BUYER_CONDITION_SQL}"
    trend_sql = monthly_trend_sql(f"SELECT {FILLED_COLUMNS_SQL} FROM ({filtered_sql})")
    assert_same_rows(result, folders.over_lines(trend_sql, due_paths))


@parametrize_query_results(jobs.incremental_archive_ingest, ordinary="medium")
def test_incremental_extraction_matches_full_extraction(folders, result):
    archive_stats_sql = f"""
        SELECT source_path, if(modified_at < TIMESTAMPTZ '2024-01-01 00:00:00+00', 1, 2) AS run_no,
            coalesce(any_value(n_lines), 0) AS n_lines, count(line_no) AS n_sales,
            count(legal_description) AS n_described,
            coalesce(sum(length(legal_description)), 0)::BIGINT AS legal_chars
        FROM release_archives SEMI JOIN ({downloads.ARCHIVE_SCAN_SQL}) USING (source_path)
        LEFT JOIN (SELECT source_path, count(*) AS n_lines FROM dat_lines GROUP BY ALL) USING (source_path)
        LEFT JOIN ({SALES_WITH_ORIGIN_SQL}) USING (source_path) GROUP BY ALL
    """
    assert_same_rows(result, folders.over_lines(archive_stats_sql))


@parametrize_query_results(streams.stream_archive_ingest)
def test_streaming_ingest_processes_each_archive_independently(folders, result):
    sales_per_archive = (
        folders.over_lines(SALES_WITH_ORIGIN_SQL, [path]) for path in folders.archives
    )
    expected = [
        row.values() for sales in sales_per_archive for row in sales.to_pylist()
    ]
    assert_same_rows(result, expected)
