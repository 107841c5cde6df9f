"""Build a curated sales table from release archives: deduplicate, backfill missing values and allocate joint prices."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct

from deedflow.operators.backfill import HAS_VALUE_CONDITIONS, backfill_attributes
from deedflow.operators.cleaning import DateRules, clean_records, conform_to_schema
from deedflow.operators.legal import select_records_with_descriptions, parse_lines
from deedflow.operators.properties import split_joint_dealings
from deedflow.operators.versions import get_latest_versions
from deedflow.scaling.joins import lookup_join
from deedflow.schema import LINE_ORIGIN_COLUMNS
from deedflow.session import run_concurrently
from deedflow.sources.archives import get_archive_lines, get_archive_rejects, unpack
from deedflow.sources.storage import ScratchFolder, materialize, write_table


def curate_sales(sales: DataFrame) -> DataFrame:
    """Keep each sale's latest version, backfill it from the dwelling's other sales, and allocate joint prices.

    Order matters: superseded versions must not supply backfill values, and prices are allocated by the backfilled
    areas. ``sale_id`` may be any orderable type. The result adds ``n_copies``, ``n_filled`` and ``allocated_price``,
    which is the row's share of a joint dealing, or otherwise its own price.
    """
    backfilled = backfill_attributes(materialize(get_latest_versions(sales), "kept"))
    allocations = split_joint_dealings(backfilled).select(
        "sale_id", struct("allocated_price").alias("share")
    )
    joined = lookup_join(
        backfilled,
        materialize(allocations, "shares"),
        ["sale_id"],
        "left",
        spread_by=["sale_id"],
    )
    return joined.selectExpr(
        "n_copies",
        f"{' + '.join(f'int({name}_from IS NOT NULL)' for name in HAS_VALUE_CONDITIONS)} AS n_filled",
        "IF(share IS NULL, purchase_price, share.allocated_price) AS allocated_price",
        *sales.columns,
    )


def curate_archives(files: DataFrame, output_dir: str, rules: DateRules) -> DataFrame:
    """Extract and curate the archives in ``files``, and return the written sales table.

    Overwrites ``sales`` and ``rejects`` under ``output_dir``. Each sale row starts with the origin columns of its
    source line, whose read order determines the latest version.
    """
    with ScratchFolder(files.sparkSession, "curation"):
        unpacked = unpack(files, parse=parse_lines)

        def write_sales() -> DataFrame:
            cleaned = clean_records(
                select_records_with_descriptions(
                    get_archive_lines(unpacked), LINE_ORIGIN_COLUMNS
                ),
                rules,
            )
            curated = curate_sales(
                conform_to_schema(
                    cleaned, f"struct({', '.join(LINE_ORIGIN_COLUMNS)}) AS sale_id"
                )
            )
            table = conform_to_schema(
                curated, "sale_id.*", "n_copies", "n_filled", "allocated_price"
            )
            return write_table(table, f"{output_dir}/sales")

        jobs = [
            write_sales,
            lambda: write_table(get_archive_rejects(unpacked), f"{output_dir}/rejects"),
        ]
        return run_concurrently(files.sparkSession, jobs)[0]
